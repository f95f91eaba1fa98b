"""Tests for tokenisation and packing against the base tokenizer, naive best fit and the optimum."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeward.llm.jobs import resolve_tokenizer_path
from lakeward.llm.packing import assemble_sequences, pack_pieces
from lakeward.llm.packing_plan import (
    best_fit_decreasing,
    plan_packing,
    reduce_by_dominance,
)
from lakeward.llm.tokenisation import CachingEncoder, tokenise_into_pieces
from tests.helpers import assert_rows_equal
from tests.llm.helpers import documents, random_text, table

CAPACITY = 20
PIECE_SCHEMA = "doc_id long, piece int, length long"
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "\x1c",
    "'s",
    "'",
    "the",
    "É",
    "42",
    "!",
    "あ",
]


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name: str) -> CachingEncoder:
    return CachingEncoder(tokenizer(name))


def build_histogram(lengths: list[int]) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)


def optimal_bin_count(lengths: list[int]) -> int:
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*loads[:i], load + length, *loads[i + 1 :])))
            for loads in packings
            for i, load in enumerate((*loads, 0))
            if load + length <= CAPACITY
        }
    return min(map(len, packings))


def assert_gapless(packed_rows: list, capacity: int) -> int:
    """Assert that sequences are contiguous from offset 0 and within capacity; return their count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(4, 10), max_size=9))
def test_reduction_preserves_optimality_and_plan_covers_all_pieces(lengths):
    fixed_patterns, remaining_counts = reduce_by_dominance(build_histogram(lengths))
    remaining_lengths = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sum(pattern.copies for pattern in fixed_patterns) + optimal_bin_count(
        remaining_lengths
    ) == optimal_bin_count(lengths)

    planned_counts = Counter()
    for runs, copies, free_space in plan_packing(build_histogram(lengths)):
        assert (
            0 <= free_space == CAPACITY - sum(length * count for length, count in runs)
        )
        for length, count in runs:
            planned_counts[length] += count * copies
    assert planned_counts == Counter(lengths)


def test_reduction_finds_better_packing_than_best_fit_alone():
    histogram = build_histogram([8, 8, 6, 6, 6, 6])
    assert sum(pattern.copies for pattern in best_fit_decreasing(histogram)) == 3
    assert sum(pattern.copies for pattern in plan_packing(histogram)) == 2


@settings(deadline=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_naive_best_fit(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if not any(space >= length for space in free_space):
            free_space.append(CAPACITY)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    plan = best_fit_decreasing(build_histogram(lengths))
    assert sorted(p.room for p in plan for _ in range(p.copies)) == sorted(free_space)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_caching_encoder_matches_tokenizer(name, texts):
    token_ids, offsets = encoder(name).encode(pa.array(texts))
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [None, "", " a" * 63, " a" * 64, " a" * 127, random_text(20_000, 1)]
    texts += [random_text(seed, seed) for seed in range(40)]
    pieces_df = tokenise_into_pieces(
        documents(spark, enumerate(texts)),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        max_tokens=64,
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    rows = sorted(packed_df.collect())
    restored = defaultdict(list)
    for row in rows:
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        token_ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored[row.doc_id] += token_ids[row.offset : row.offset + row.length].tolist()
    expected = [
        tokenizer().encode(t or "", add_special_tokens=False).ids + [0] for t in texts
    ]
    assert list(restored.values()) == expected
    assert_gapless(rows, 64)


def test_packs_skewed_lengths_and_duplicate_or_null_ids(spark):
    rows = [(i, 0, 7) for i in range(600)] + [(1, 0, 6)] * 200 + [(None, None, 6)] * 100
    pieces_df = table(spark, rows, PIECE_SCHEMA)
    packed_df = pack_pieces(pieces_df.withColumn("offset", pieces_df["salt"]), CAPACITY)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert_rows_equal(packed_df.select("doc_id", "piece", "length"), rows)
    assert assert_gapless(packed_df.collect(), CAPACITY) == 300


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    empty_df = tokenise_into_pieces(
        documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
    )
    assert_rows_equal(pack_pieces(empty_df), [])
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(spark, [(1, 0, 0), (2, 0, 21), (3, 0, None)], PIECE_SCHEMA), CAPACITY
        )
