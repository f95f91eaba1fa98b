"""Tests for the built-in jobs on an exported corpus against SQL or brute-force references."""

from __future__ import annotations

import html
import re
import zlib
from hashlib import sha256
from statistics import mean

import numpy as np
import pytest

from lakeward.llm import jobs, jobs_sql
from lakeward.llm.secret_rules import BASE_RULES, REPORT_RULES
from tests.helpers import assert_rows_equal, query_export, collect_rows
from tests.llm import test_jaccard_join, test_secret_scan, test_suffix_dedup
from tests.llm.test_chat_windows import expected_digests
from tests.llm.test_packing import assert_gapless, tokenizer
from tests.llm.test_token_counts import expected_counts


@pytest.fixture(scope="module")
def corpus(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def texts(corpus) -> list[tuple]:
    return collect_rows(query_export(corpus, "SELECT doc_id, text FROM documents"))


@pytest.mark.parametrize("name", ["nearest_embeddings", "benchmark_overlap"])
def test_job_matches_reference_sql(spark, corpus, name):
    result = getattr(jobs, name)(spark, str(corpus)).toArrow()
    expected = query_export(corpus, getattr(jobs_sql, name.upper()))
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_rows_equal(result, collect_rows(expected))


def test_repeated_passages(spark, corpus, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in test_suffix_dedup.brute_force(
            texts, 50
        )
    ]
    assert_rows_equal(jobs.repeated_passages(spark, str(corpus)), expected)


def test_token_counts(spark, corpus, texts):
    ids, contents = zip(*texts)
    counts_df = jobs.unigram_token_counts(spark, str(corpus)).drop("n_bytes")
    assert_rows_equal(counts_df, zip(ids, expected_counts(contents)))


def test_quality_scores_predict_held_out_labels(spark, corpus, texts):
    labels = dict(
        collect_rows(query_export(corpus, "SELECT doc_id, quality FROM labels"))
    )
    scored_rows = jobs.quality_scores(spark, str(corpus)).collect()
    assert len(scored_rows) == len(texts)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    held_out = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    assert mean(row.predicted == labels[row.doc_id] for row in held_out) >= 0.95


def test_packing_is_lossless_and_within_one_percent_of_lower_bound(
    spark, corpus, texts
):
    token_ids = {
        i: tokenizer().encode(text, add_special_tokens=False).ids + [0]
        for i, text in texts
    }
    packed_rows = jobs.packed_documents(spark, str(corpus)).collect()
    for row in packed_rows:
        piece_token_ids = np.array(
            token_ids[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(piece_token_ids)
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in packed_rows) == total_tokens
    assert assert_gapless(packed_rows, 2048) <= 1.01 * total_tokens / 2048


def test_secret_findings(spark, corpus, texts):
    def format_findings(findings: tuple) -> str:
        return ",".join(":".join(map(str, finding)) for finding in findings)

    expected = []
    for doc_id, text in texts:
        base_findings = test_secret_scan.brute_force(
            text, REPORT_RULES[: len(BASE_RULES)]
        )
        counts = [
            sum(kind == rule.kind for kind, *_ in base_findings) for rule in BASE_RULES
        ]
        digest = sha256(format_findings(base_findings).encode()).hexdigest()
        spans = format_findings(test_secret_scan.brute_force(text, REPORT_RULES))
        expected.append((doc_id, *counts, digest, spans))
    assert any(row[-1] for row in expected)
    assert_rows_equal(jobs.secret_findings(spark, str(corpus)), expected)


def test_assignment_finding_spans_name_and_value(spark, tmp_path):
    # These credentials are fake test data.
    cases = [
        ("𝔘 Token = '0123456789abcdef'", (1, 0, 1), "assign:2:27,hex:11:27"),
        ("api_key:AKIAMADEUP00MADEUP", (1, 1, 0), "assign:0:26,access:8:26"),
        ("password = 'only_eleven'", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    rows = [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    docs_df.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    assert_rows_equal(jobs.secret_findings(spark, str(tmp_path)), expected)


def test_conversations_round_trip_through_small_windows(spark, corpus):
    turns_df = jobs.read_table(spark, str(corpus), "conversations")
    digests_df = jobs.chat_round_trip(turns_df, budget=512).drop(
        "formatted_chars", "n_windows"
    )
    assert_rows_equal(digests_df, expected_digests(collect_rows(turns_df)))


def test_page_texts_extracts_article_blocks(spark, corpus):
    expected = []
    for page_id, url, page in collect_rows(query_export(corpus, "FROM pages")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (re.sub("<.*?>", "", block) for block in article.split("<p>"))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(
        jobs.page_texts(spark, str(corpus)).drop("n_template_blocks"), expected
    )


def test_near_duplicate_classes(spark, corpus, texts):
    result_df = jobs.near_duplicate_classes(spark, str(corpus))
    assert_rows_equal(result_df, test_jaccard_join.brute_force(texts))
