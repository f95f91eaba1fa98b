"""Profile raw string fields to help write or review a mapping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    length,
    lit,
)

from lakeward.functions.conversion import parse_as_type
from lakeward.mapping import ColumnType, RawTable
from lakeward.mapping.slices import slice_id
from lakeward.operators.totals import total
from lakeward.sources.fields import explode_json_members
from lakeward.sources.line_tables import filter_table_lines
from lakeward.sqltext import identifier, literal


def suggest_types(
    records: DataFrame,
    fields: Sequence[str],
    candidates: Sequence[ColumnType],
    min_percent: int = 80,
) -> DataFrame:
    """Suggest the first candidate type that parses at least ``min_percent`` of a field's values.

    Null and empty values are excluded. Falls back to ``varchar`` if no candidate qualifies.
    """
    text = col("text")
    counts = (
        _unpivot_fields(records, fields)
        .groupBy("place")
        .agg(
            count_if(text != "").alias("filled_rows"),
            count("is_value").alias("values"),
            coalesce(F.max(length(text)), lit(0)).alias("max_length"),
            array(*(count(parse_as_type(text, dtype)) for dtype in candidates)).alias(
                "readable"
            ),
        )
    )
    branches = " ".join(
        f"WHEN readable[{i}] * 100 >= greatest(filled_rows, 1) * {min_percent}"
        f" THEN named_struct('kind', {literal(candidate.kind)}, 'rows', readable[{i}])"
        for i, candidate in enumerate(candidates)
    )
    case_sql = (
        f"CASE {branches} ELSE named_struct('kind', 'varchar', 'rows', filled_rows) END"
    )
    return counts.selectExpr("*", f"{case_sql} AS choice").selectExpr(
        _field_name(fields),
        "choice.kind AS suggested_type",
        "filled_rows",
        "values - filled_rows AS blank_rows",
        "choice.rows AS readable_rows",
        "max_length",
    )


def field_widths(
    records: DataFrame, fields: Sequence[str], percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the non-null count, maximum length and ``p<percent>_length`` for each field.

    Lengths have low cardinality regardless of table size, so their histogram is both exact and
    smaller than a quantile sketch.
    """
    lengths = _unpivot_fields(records, fields).groupBy(
        "place", length("text").alias("length")
    )
    field_window = Window.partitionBy("place")
    histogram = lengths.agg(count("text").alias("rows")).withColumns(
        {
            "so_far": F.sum("rows").over(field_window.orderBy("length")),
            "filled": F.sum("rows").over(field_window),
        }
    )
    quantiles = {
        f"p{percent}_length": f"min(length) FILTER (WHERE so_far * 100 >= filled * {percent})"
        for percent in percentiles
    }
    summary = histogram.groupBy("place").agg(
        total("rows").alias("filled_rows"),
        F.max("length").alias("max_length"),
        *(expr(f"{quantile} AS {name}") for name, quantile in quantiles.items()),
    )
    return summary.selectExpr(_field_name(fields), "* EXCEPT (place)")


def profile_json_keys(lines: DataFrame, raw: RawTable) -> DataFrame:
    """Report each top-level JSON key's frequency, number of spellings, and first and last slice.

    This reveals new, misspelled and unmapped fields that a fixed schema drops.
    """
    partitions = raw.partition_columns
    members = explode_json_members(
        filter_table_lines(lines, raw).select("line", *partitions)
    )
    counts = members.groupBy("key", "spelling", *partitions).agg(
        count_if("is_last").alias("lines"),
        expr("count_if(is_last AND text IS NULL) AS nulls"),
    )
    return counts.groupBy(col("key").alias("key_name")).agg(
        F.sum("lines").alias("line_count"),
        F.sum("nulls").alias("null_lines"),
        count_distinct("spelling").alias("spellings"),
        bool_or(col("key").isin(*raw.fields)).alias("is_mapped"),
        F.min(slice_id(partitions)).alias("first_slice"),
        F.max(slice_id(partitions)).alias("last_slice"),
    )


def _unpivot_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot each record into one (``place``, ``text``) row per field, flagged by ``is_value``.

    Adds an unflagged placeholder row per field so every field is reported even for empty input.
    """
    values = records.selectExpr(
        f"posexplode(array({', '.join(map(identifier, fields))})) AS (place, text)",
        "true AS is_value",
    )
    placeholders = records.sparkSession.range(0, len(fields), 1, 1).selectExpr(
        "int(id) AS place"
    )
    return values.unionByName(placeholders, allowMissingColumns=True)


def _field_name(fields: Sequence[str]) -> str:
    return f"array({', '.join(map(literal, fields))})[place] AS field_name"
