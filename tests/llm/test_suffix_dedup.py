"""Tests for passage deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.llm.multikey_quicksort import multikey_quicksort
from lakeward.llm.suffix_dedup import remove_repeated_passages
from lakeward.llm.suffixes import SuffixFormat
from tests.llm.helpers import documents, random_text


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + length]] < doc_id:
                mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        results.append(
            (doc_id, len(data), spans, bytes(b for b, x in zip(data, mask) if not x))
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int = 50, **options
) -> None:
    result_rows = remove_repeated_passages(
        documents(spark, rows), length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result_rows
    ]
    assert Counter(actual) == Counter(brute_force(rows, length))


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 2)] * 3), max_size=60))
def test_multikey_quicksort_sorts_rows_and_groups_duplicates(rows):
    order, run_offsets = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert [rows[index] for index in order] == sorted(rows)
    assert np.diff(run_offsets).tolist() == [
        count for _, count in sorted(Counter(rows).items())
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=70), max_size=5), st.integers(8, 50))
def test_every_window_belongs_to_exactly_one_record(texts, length):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    starts = [
        (row, position - lead - offsets[row])
        for anchors in SuffixFormat(length).anchors(data, offsets)
        for row, position, min_lead, max_lead, _ in zip(*anchors)
        for lead in range(min_lead, max_lead + 1)
    ]
    expected = [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - length + 1)
    ]
    assert sorted(starts) == expected


def test_handles_edge_cases_and_match_boundaries(spark):
    min_length_text = "".join(map(chr, range(60, 110)))
    passage = random_text(60, 1)
    rows = [
        (-5, f"<{min_length_text}>"),
        (1, f"a{min_length_text}b"),
        (2, f"a{min_length_text[:49]}b"),
        (3, min_length_text[:25]),
        (4, min_length_text[25:]),
        (5, passage + passage),
        (5, passage + passage),
        (6, f"é{passage}"),
        (6, f"{random_text(20, 2)}©{passage}"),
        (7, f"ĩ{passage}"),
        (8, None),
        (9, ""),
        (10, "\0" * 120),
        (11, "\0" * 50),
        (None, passage),
        (2**62, min_length_text),
    ]
    assert_matches_brute_force(spark, rows)


def test_handles_frequent_passages_and_prefixes_across_bucket_boundaries(spark):
    rng = random.Random(0)
    shared_passage = random_text(15, 3)
    prefix = random_text(20, 4)[:44]
    fragments = [random_text(3, seed) for seed in range(40)]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    rng.choice(fragments),
                    shared_passage,
                    random_text(2, doc_id),
                    prefix,
                    rng.choice(fragments),
                ]
            ),
        )
        for doc_id in rng.sample(range(10_000), 300)
    ]
    assert_matches_brute_force(spark, rows, bucket_records=16)


def test_custom_match_length_with_small_alphabet(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(400))))
        for doc_id in range(40)
    ]
    assert_matches_brute_force(spark, rows, length=17, bucket_records=64)


def test_very_long_and_periodic_texts(spark):
    long_text = random_text(330_000, 5)
    rows = [
        (1, "ha " * 40),
        (2, long_text),
        (3, "ha " * 50_000 + long_text[-400_000:] + random_text(9, 6)),
    ]
    assert_matches_brute_force(spark, rows)


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [])
