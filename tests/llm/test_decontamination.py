"""Tests for benchmark overlap detection, checked against a brute-force n-gram search."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from lakeward.llm.decontamination import drop_contaminated, find_benchmark_overlap
from tests.helpers import assert_rows_equal
from tests.llm.helpers import documents, random_text, table, words

ITEM_SCHEMA = "item_id long, text string"
QUESTION = words(14, 1)
BENCHMARK = [
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[2:]) + "?"),
    (10, "Answer: Über 42"),
    (11, " ... "),
    (12, None),
    (None, "nameless item"),
]


def brute_force(text: str | None) -> tuple:
    def tokenize(value: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (value or "").encode().lower())

    doc_words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK:
        item_words = tokenize(item_text)
        n = min(10, len(item_words))
        ngrams = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
        for i in range(len(doc_words) if n else 0):
            if tuple(doc_words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                item_ids.add("" if item_id is None else str(item_id))
    return len(doc_words), tuple(sorted(matched_positions)), tuple(sorted(item_ids))


@pytest.mark.parametrize("automaton_bytes", [2**19, 100])
def test_overlap_matches_brute_force_search(spark, automaton_bytes):
    texts = [
        ",\n ".join(QUESTION[:10]),
        " ".join(QUESTION[:9]),
        "x" + " ".join(QUESTION[:10]),
        " ".join(QUESTION * 2) + " ANSWER über 42 - answer_Über_42",
        f"{random_text(350_000, 2)} {' '.join(QUESTION[3:])}",
        "a Nameless item",
        None,
        "",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[3])]
    overlap_df = find_benchmark_overlap(
        documents(spark, rows),
        table(spark, BENCHMARK, ITEM_SCHEMA),
        automaton_bytes=automaton_bytes,
    )
    results = [
        (
            r.doc_id,
            r.n_words,
            tuple(i for s in r.word_spans for i in range(*s)),
            tuple(r.item_ids),
        )
        for r in overlap_df.collect()
    ]
    assert Counter(results) == Counter((i, *brute_force(text)) for i, text in rows)


def test_char_spans_index_into_original_text(spark):
    text = "𝔘né\t\tsaid:  ANSWER -- Über\n42! And again, answer Über 42"
    overlap_df = find_benchmark_overlap(
        documents(spark, [(1, text)]), table(spark, BENCHMARK, ITEM_SCHEMA)
    )
    matched_texts = [text[start:end] for start, end in overlap_df.first().char_spans]
    assert matched_texts == ["ANSWER -- Über\n42", "answer Über 42"]


def test_drops_only_contaminated_rows_and_handles_empty_inputs(spark):
    docs_df = documents(
        spark, [(1, "answer Über 42"), (2, None), (2, None), (None, "nameless item")]
    )
    benchmark_df = table(spark, BENCHMARK, ITEM_SCHEMA)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id"), [(2,), (2,)])
    assert drop_contaminated(docs_df, table(spark, [], ITEM_SCHEMA)).count() == 4
    assert_rows_equal(find_benchmark_overlap(documents(spark, []), benchmark_df), [])
