"""Predict the field names of a delimited file from its value patterns.

Mappings bind by position, so swapped columns load without an error. This naive Bayes classifier
trains on value patterns from files whose header lists the expected columns in any order, then
classifies the fields of other files without using their header or field positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    expr,
    lit,
    min_by,
    pmod,
    posexplode,
    regexp_replace,
    sort_array,
    when,
)

from lakeward.mapping import TableMapping
from lakeward.operators.row_numbers import drop_first_lines
from lakeward.operators.transform import remove_quotes
from lakeward.profiling.raw_zone import header_names
from lakeward.sources.fields import split_fields
from lakeward.sources.line_tables import filter_table_lines
from lakeward.sqltext import literal

MODEL_SCHEMA = "feature int, log_odds array<double>"

# Features are hashed into this many buckets to bound the model size regardless of training data.
_NUM_FEATURES = 2**16
_SMOOTHING = 0.1


def train_field_model(
    lines: DataFrame, mapping: TableMapping, names: Sequence[str]
) -> DataFrame:
    """Learn the log probability of each of ``names`` per ``feature`` from labelled files."""
    labels = _labelled_fields(lines, mapping, names).dropna(subset="header_name")
    examples = _feature_counts(lines, mapping).join(labels, ["file_path", "field_no"])
    label_counts = (
        f"sum(if(header_name = {literal(name)}, count, 0))" for name in names
    )
    smoothed_total = f"sum(count) + {_SMOOTHING * len(names)}D"
    log_odds = ", ".join(
        f"ln(({n} + {_SMOOTHING}D) / ({smoothed_total}))" for n in label_counts
    )
    return examples.groupBy("feature").agg(expr(f"array({log_odds}) AS log_odds"))


def predict_field_names(
    lines: DataFrame,
    mapping: TableMapping,
    names: Sequence[str],
    model: DataFrame,
    line_count_threshold: int = 10,
) -> DataFrame:
    """Return the ``predicted_name`` per file and field, with its ``header_name`` if labelled.

    ``confidence`` is the predicted name's probability for the field's average value. A field with
    only unseen patterns falls back to a uniform distribution.
    """
    features = _feature_counts(lines, mapping).join(broadcast(model), "feature")
    means = (f"exp(sum(count * log_odds[{i}]) / sum(count))" for i in range(len(names)))
    scores = features.groupBy("file_path", "field_no").agg(
        expr(f"array({', '.join(means)}) AS odds")
    )
    fields = _labelled_fields(lines, mapping, names).filter(
        f"line_count > {line_count_threshold}"
    )
    return (
        fields.join(scores, ["file_path", "field_no"], "left")
        .withColumn("odds", expr(f"coalesce(odds, array_repeat(1D, {len(names)}))"))
        .selectExpr(
            "file_path",
            "field_no",
            "header_name",
            f"elt(int(array_position(odds, array_max(odds))), {', '.join(map(literal, names))})"
            " AS predicted_name",
            "array_max(odds) / aggregate(odds, 0D, (so_far, one) -> so_far + one) AS confidence",
        )
    )


def _labelled_fields(
    lines: DataFrame, mapping: TableMapping, names: Sequence[str]
) -> DataFrame:
    """Return one row per file and field, with ``header_name`` if the first line has all names."""
    files = lines.groupBy("file_path").agg(
        min_by("line", "byte_offset").alias("first_line"),
        count("*").alias("line_count"),
    )
    header = header_names("first_line", mapping, len(names))
    labels = when(sort_array(header) == lit(sorted(names)), header)
    return (
        filter_table_lines(files, mapping.raw)
        .withColumn("labels", labels)
        .selectExpr("*", f"explode(sequence(1, {len(names)})) AS field_no")
        .selectExpr(
            "file_path", "line_count", "field_no", "labels[field_no - 1] AS header_name"
        )
    )


def _feature_counts(lines: DataFrame, mapping: TableMapping) -> DataFrame:
    """Count feature occurrences per file and field, skipping each file's first line.

    A value's pattern (``shape``) masks digits as 9 and letters as A or a. Its features are the
    pattern, the pattern with runs collapsed, and the latter with the value's first character.
    """
    fields = mapping.raw.fields
    records = split_fields(
        drop_first_lines(lines).select("file_path", "line"), mapping.raw
    )
    patterns = (
        remove_quotes(records, mapping.remove_quotes, fields)
        .select("file_path", posexplode(array(*fields)).alias("place", "text"))
        .groupBy(
            "file_path",
            expr("place + 1 AS field_no"),
            expr("mask(text, 'A', 'a', '9') AS shape"),
            expr("ascii(text) AS initial"),
        )
        .count()
        .withColumn("outline", regexp_replace("shape", r"(.)\1++", "$1"))
    )
    features = "array(hash(1, shape), hash(2, outline), hash(3, outline, initial))"
    return (
        patterns.selectExpr(
            "file_path", "field_no", "count", f"explode({features}) AS feature"
        )
        .groupBy(
            "file_path",
            "field_no",
            pmod("feature", lit(_NUM_FEATURES)).alias("feature"),
        )
        .agg(F.sum("count").alias("count"))
    )
