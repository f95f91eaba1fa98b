"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lakeward.llm.components import find_connected_components
from lakeward.llm.jaccard_join import drop_near_duplicates, jaccard_self_join
from lakeward.llm.minhash import Banding, compute_ngram_sets
from lakeward.llm.runtime import map_groups
from lakeward.operators.joins import BROADCAST_BYTES_KEY
from tests.helpers import assert_rows_equal
from tests.llm.helpers import documents, random_text, table, words


def brute_force(rows: list[tuple]) -> list[tuple]:
    def get_shingles(text: str | None) -> frozenset:
        tokens = (text or "").lower().split()
        return frozenset(
            " ".join(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, 1))
        )

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(text) for _, text in rows]
    class_ids, degrees = list(ids), [0] * len(rows)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if 0.8 <= len(left) / len(right) <= 1.25:
            overlap = len(left & right)
            if 5 * overlap >= 4 * (len(left) + len(right) - overlap):
                degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
                min_label, max_label = sorted((class_ids[i], class_ids[j]))
                class_ids = [
                    min_label if label == max_label else label for label in class_ids
                ]
    canonical_ids = [
        min(i for i, other in zip(ids, shingle_sets) if other == shingles)
        for shingles in shingle_sets
    ]
    return list(zip(ids, class_ids, degrees, canonical_ids))


def replace_random_words(base_words: list[str], num_changes: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(base_words)), num_changes)
    return " ".join(
        f"new{seed}" if i in positions else word for i, word in enumerate(base_words)
    )


def test_selects_most_selective_banding_that_meets_recall():
    assert Banding.for_recall(0.8, 0.99999, 256) == Banding(bands=38, rows=6)
    assert (
        Banding(37, 6).recall(0.8) < 0.99999
        and Banding(256 // 7, 7).recall(0.8) < 0.99999
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.999, 8)


def test_band_collision_rate_matches_theory():
    texts = [
        " ".join(words(94, seed)[shift:][:84])
        for seed in range(400)
        for shift in (0, 10)
    ]
    hashes = Banding(38, 6).band_hashes(compute_ngram_sets(pa.array(texts), 5))
    collisions = (hashes[::2] == hashes[1::2]).sum(axis=1)
    probability = (70 / 90) ** 6
    assert np.mean(collisions) == pytest.approx(38 * probability, rel=0.05)
    assert np.var(collisions) == pytest.approx(
        38 * probability * (1 - probability), rel=0.25
    )


def test_handles_edge_cases_exact_threshold_and_long_text(spark):
    base_words = words(54, 1)
    long_doc_words = words(330_000, 2)
    rows = [
        (1, " ".join(base_words)),
        (2, " ".join(base_words[:44])),
        (3, " ".join(base_words[11:])),
        (-4, "\n\t".join(base_words).upper()),
        (5, None),
        (6, " "),
        (7, "two words"),
        (7, "two words"),
        (8, "two words more"),
        (9, " ".join(long_doc_words)),
        (10, " ".join(long_doc_words[9000:])),
        (11, " ".join(long_doc_words[:150_000])),
    ]
    result_df = jaccard_self_join(documents(spark, [*rows, (None, "two words")]))
    assert_rows_equal(result_df, [*brute_force(rows), (None, None, 0, None)])


def make_near_duplicate_rows() -> list[tuple]:
    base_words = words(120, 3)
    chain_words = words(300, 4)
    texts = [
        replace_random_words(base_words, 1 + seed % 3, seed) for seed in range(90)
    ] + [" ".join(base_words)] * 60
    texts += [" ".join(chain_words[shift : shift + 100]) for shift in range(0, 100, 8)]
    texts += [random_text(40, seed) for seed in range(10, 40)]
    return list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize("max_broadcast_bytes", [2**26, 0])
def test_handles_large_clusters_and_chains_across_cells(
    spark, setting, max_broadcast_bytes
):
    setting(BROADCAST_BYTES_KEY, max_broadcast_bytes)
    rows = make_near_duplicate_rows()
    assert_rows_equal(
        jaccard_self_join(documents(spark, rows), cell_docs=8), brute_force(rows)
    )


def test_class_ids_are_unchanged_without_exact_counts(spark):
    rows = make_near_duplicate_rows()
    result_df = jaccard_self_join(
        documents(spark, rows), cell_docs=8, exact_counts=False
    )
    assert_rows_equal(
        result_df.select("doc_id", "class_id"), [row[:2] for row in brute_force(rows)]
    )


def test_skew_from_near_duplicates_and_shared_passage_needs_no_tiles(
    spark, monkeypatch
):
    base_words = words(300, 6)
    passage = random_text(80, 7)
    texts = [replace_random_words(base_words, 1, seed) for seed in range(150)]
    texts += [f"{passage} {random_text(30, seed)}" for seed in range(200, 350)]
    texts += [random_text(30, seed) for seed in range(400, 550)]
    rows = [*enumerate(texts), (0, texts[0])]
    tile_row_counts = []

    def map_groups_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr("lakeward.llm.jaccard_join.map_groups", map_groups_spy)
    assert_rows_equal(
        jaccard_self_join(documents(spark, rows), cell_docs=1), brute_force(rows)
    )
    assert tile_row_counts == [0]


def test_finds_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [sorted(pair, reverse=True) for pair in zip(path, path[1:])]
    edges += [(200, leaf) for leaf in range(100, 200)]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 201)
    ]
    assert_rows_equal(
        find_connected_components(table(spark, edges, "node long, parent long")),
        expected,
    )


def test_deduplication_keeps_one_row_per_class(spark):
    text = random_text(100, 5)
    rows = [
        (3, text),
        (2, text + " end"),
        (2, text + " end"),
        (4, "other"),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [(2,), (4,), (None,)])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(jaccard_self_join(documents(spark, [])), [])
