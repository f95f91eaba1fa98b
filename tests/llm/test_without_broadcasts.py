"""Tests that jobs return the same rows when broadcast joins are disabled."""

from __future__ import annotations

from collections import Counter

import pytest

from lakeward.llm import jobs
from lakeward.operators.joins import BROADCAST_BYTES_KEY


@pytest.mark.parametrize(
    "job", [jobs.secret_findings, jobs.page_texts, jobs.near_duplicate_classes]
)
def test_shuffle_joins_match_broadcast_joins(spark, data_root, setting, job):
    corpus_dir = str(data_root / "sf0.01")
    expected = Counter(job(spark, corpus_dir).collect())
    setting(BROADCAST_BYTES_KEY, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert expected and Counter(job(spark, corpus_dir).collect()) == expected
