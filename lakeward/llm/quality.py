"""A quality classifier using gradient-boosted trees on document-level text statistics."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, lit, pmod, xxhash64

from lakeward.llm import arrays
from lakeward.llm.boosted_trees import BoostingParams, Forest, fit_forest
from lakeward.llm.runtime import SMALL_BATCH_CONF, map_column
from lakeward.llm.text_statistics import STATISTICS, compute_text_statistics
from lakeward.session import temporary_settings

# Dropping good text costs more than keeping some low-quality text, so keep borderline documents.
DEFAULT_THRESHOLD = 0.3


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 200_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``docs.text``, joined on ``doc_id``.

    Spark computes features for at most ``max_training_rows`` labelled documents, sampled by a hash
    of their id. Only the features, about 100 bytes per document, are collected to the driver.
    Null labels and labels with no matching document are ignored, and duplicates are averaged.
    Without any labels, the model scores every text 0.5.
    """
    valid_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    bucket = pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1)))
    sample = (
        valid_labels.filter(bucket < max_training_rows)
        .orderBy(bucket, "doc_id")
        .limit(max_training_rows)
    )
    features_udf = map_column(docs.sparkSession, _compute_feature_blobs, "binary")
    training_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", features_udf("text").alias("statistics"), "quality")
        .orderBy("doc_id", "statistics")
        .limit(max_training_rows)
    )
    with temporary_settings(docs.sparkSession, SMALL_BATCH_CONF):
        examples = training_df.toArrow()
    features = arrays.from_blobs(examples["statistics"], np.float32).reshape(
        -1, len(STATISTICS)
    )
    return fit_forest(features, examples["quality"].to_numpy(), boosting_params)


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add a ``score`` column from 0 to 1, replacing any existing column of that name.

    The score depends only on ``text``, so duplicates score the same. Null is scored as empty text.
    """
    return docs.withColumn("score", _build_score_column(docs, model))


def keep_good_documents(
    docs: DataFrame, model: Forest, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter to rows scoring at least ``threshold``, keeping all columns. Needs no shuffle."""
    return docs.filter(_build_score_column(docs, model) >= threshold)


def _build_score_column(docs: DataFrame, model: Forest) -> Column:
    return map_column(docs.sparkSession, partial(_predict, model), "double")("text")


def _predict(model: Forest, texts: pa.Array) -> pa.Array:
    return pa.array(model.predict(compute_text_statistics(texts)))


def _compute_feature_blobs(texts: pa.Array) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in compute_text_statistics(texts)], pa.binary()
    )
