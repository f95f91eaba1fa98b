"""Tests for the corpus pipeline on injected cases. The junk text and the credential are fake."""

from __future__ import annotations

import pytest

import corpus_pipeline
from lakeward.llm.runtime import materialise
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.helpers import random_text, table
from tests.llm.test_packing import assert_gapless, tokenizer
from tests.llm.test_quality import LABEL_SCHEMA, make_document_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = random_text(15, 1000)
CLEAN_DOC_IDS = {doc_id for doc_id in range(150) if doc_id % 3}
INJECTED_DOCS = {
    200: make_document_text(1),
    201: make_document_text(2) + " more",
    202: f"{random_text(40, 1001)} {QUESTION}",
    203: f"{random_text(900, 1002)} token = madeupvalueforthetest",
}


def write_corpus(spark, output_dir, texts: list[tuple]) -> str:
    tables = {
        "documents": (
            [(i, text, None, None, len(text or "")) for i, text in texts],
            DOCUMENT_SCHEMA,
        ),
        "labels": (
            [(doc_id, int(doc_id in CLEAN_DOC_IDS)) for doc_id in range(150)],
            LABEL_SCHEMA,
        ),
        "benchmark": ([(1, QUESTION)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    texts = [
        *((i, make_document_text(i)) for i in range(150)),
        *INJECTED_DOCS.items(),
        (4, make_document_text(4)),
    ]
    return write_corpus(spark, tmp_path, texts)


def test_each_stage_handles_injected_cases_and_keeps_clean_documents(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    expected_ids_by_stage = [
        [*CLEAN_DOC_IDS, *INJECTED_DOCS, 4],
        [*CLEAN_DOC_IDS, 202, 203],
        [*CLEAN_DOC_IDS, 203],
        [*CLEAN_DOC_IDS, 203],
    ]
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        cleaning_stages, expected_ids_by_stage, strict=True
    ):
        input_df = docs_df
        docs_df = materialise(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(docs_df.select("doc_id"), zip(expected))

    redacted = docs_df.filter("doc_id = 203").first()
    assert redacted.text.endswith("token = [SECRET]") and redacted.n_chars == len(
        redacted.text
    )
    packed_df = pack(spark, docs_df, corpus)
    texts = collect_rows(docs_df.select("doc_id", "text"))
    lengths = [
        (doc_id, len(tokenizer().encode(text).ids) + 1) for doc_id, text in texts
    ]
    assert_rows_equal(packed_df.groupBy("doc_id").sum("length"), lengths)
    assert_gapless(packed_df.collect(), 2048)


def test_pipeline_handles_edge_cases_end_to_end(spark, tmp_path):
    edge_cases = [
        (300, None),
        (301, ""),
        (None, "no id"),
        (302, random_text(100_000, 1)),
        *[(303, "a")] * 2,
    ]
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, edge_cases))
    assert_rows_equal(
        packed_df.filter("piece = 0").select("doc_id"), zip([300, None, 302, 303])
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])), [])
