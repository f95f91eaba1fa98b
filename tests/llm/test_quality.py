"""Tests for text statistics, boosted trees and the quality classifier, using synthetic junk text."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lakeward.llm.boosted_trees import BoostingParams, fit_forest
from lakeward.llm.quality import keep_good_documents, score_quality, train_classifier
from lakeward.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.helpers import documents, random_text, table, words

LABEL_SCHEMA = "doc_id long, quality int"


def make_document_text(doc_id: int) -> str:
    """Generate document text. Every third ID gets one of three kinds of low-quality text."""
    tokens = words(30 + doc_id % 50, doc_id)
    junk_variants = (
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * len(tokens)),
    )
    return " ".join(tokens) if doc_id % 3 else junk_variants[doc_id // 3 % 3]


def test_statistics_are_computed_independently_per_text():
    texts = ["go go go on.\ngo go go on.", None, "", "go"]
    batch_stats = compute_text_statistics(pa.array(texts))
    actual = dict(zip(STATISTICS, batch_stats[0]))
    expected = {"bytes": 25, "words": 8, "lines": 2, "doubled_word_share": 0.5}
    expected |= {
        "top_word_share": 5 / 8,
        "repeated_line_share": 0.5,
        "stopped_line_share": 1,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not batch_stats[1:3].any()
    for text, row in zip(texts, batch_stats):
        assert (
            compute_text_statistics(pa.array([text], pa.string()))[0].tolist()
            == row.tolist()
        )


def test_forest_learns_feature_interaction_and_matches_naive_traversal():
    rows = np.random.default_rng(0).random((4000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)).astype(float)
    forest = fit_forest(rows[:3000], labels[:3000], BoostingParams(trees=30))
    assert np.mean((forest.predict(rows[3000:]) > 0.5) == labels[3000:]) > 0.97

    def predict_row(row: np.ndarray) -> float:
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + math.exp(-margin))

    assert forest.predict(rows[:50]) == pytest.approx(
        [predict_row(row) for row in rows[:50]]
    )


def test_model_trained_on_sample_classifies_held_out_texts_and_scores_edge_cases(spark):
    edge_cases = [
        (900, None),
        (901, ""),
        (None, random_text(40, 1)),
        (902, random_text(400_000, 2)),
        (1, make_document_text(1)),
    ]
    docs_df = documents(
        spark, [*((i, make_document_text(i)) for i in range(600)), *edge_cases]
    )
    labels = [
        *((i, int(i % 3 > 0)) for i in range(450)),
        (1, 1),
        (2, None),
        (None, 0),
        (5000, 0),
    ]
    model = train_classifier(
        docs_df, table(spark, labels, LABEL_SCHEMA), max_training_rows=300
    )

    name_collision_df = docs_df.withColumn("score", lit("own"))
    filtered_df = keep_good_documents(
        name_collision_df.filter("doc_id BETWEEN 450 AND 599"), model
    )
    assert filtered_df.columns == name_collision_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "score"),
        [(i, "own") for i in range(450, 600) if i % 3],
    )

    scores = collect_rows(
        score_quality(name_collision_df, model).select("doc_id", "score")
    )
    assert len(scores) == 605 and len(set(scores)) == 604
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[900] == dict(scores)[901]


def test_score_is_neutral_without_labels_and_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [(1, "a")])
    model = train_classifier(docs_df, table(spark, [], LABEL_SCHEMA))
    assert_rows_equal(score_quality(docs_df, model).select("score"), [(0.5,)])
    assert_rows_equal(score_quality(documents(spark, []), model), [])
