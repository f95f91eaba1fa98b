"""Comparisons of delivered rows with the lake or a master table, showing what a load would change.

Both sides are unioned and counted in one aggregation instead of being joined, so comparisons are
null-safe and heavily duplicated rows or keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from lakeward.mapping import TableMapping
from lakeward.mapping.slices import slice_id
from lakeward.operators.barrier import add_pushdown_barrier
from lakeward.operators.totals import exact_sum, union_by_name, total
from lakeward.operators.transform import partition_columns
from lakeward.plans.typed import typed_rows
from lakeward.sources.line_tables import summarize_files, filter_table_lines
from lakeward.sqltext import identifier, literal

# These bound each side's CDF error at 1/250 + 1/5000, keeping the drift error below 0.01.
_DRIFT_QUANTILES = 250
_DRIFT_ACCURACY = 5_000


def count_rows_by_side(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count each distinct row of ``columns`` on both sides, as ``old_rows`` and ``new_rows``."""
    combined_df = old_df.select(*columns, lit(False).alias("_is_new")).union(
        new_df.select(*columns, lit(True))
    )
    return combined_df.groupBy(*columns).agg(
        expr("count_if(NOT _is_new) AS old_rows"), expr("count_if(_is_new) AS new_rows")
    )


def reconcile(
    lines: DataFrame, lake: DataFrame, mapping: TableMapping, amount: str
) -> DataFrame:
    """Reconcile each lake slice against the rows its raw files would currently load.

    Reports row counts and sums of ``amount``. ``missing_rows`` and ``extra_rows`` count the rows
    missing from the lake and found only in the lake, as multiset differences.
    """
    partitions = mapping.partitions
    row_counts = count_rows_by_side(
        lake, typed_rows(lines, mapping), mapping.lake.columns
    )
    files = filter_table_lines(summarize_files(lines), mapping.raw)
    line_counts = files.select(
        *partition_columns(mapping.raw), col("line_count").alias("_lines")
    )
    scale = lake.schema[amount].dataType.scale
    old_count = col("old_rows")
    new_count = col("new_rows")
    return (
        union_by_name([row_counts, line_counts])
        .groupBy(*partitions)
        .agg(
            total("_lines").alias("raw_lines"),
            total(new_count).alias("typed_rows"),
            total(old_count).alias("lake_rows"),
            exact_sum(col(amount) * new_count, scale).alias("typed_sum"),
            exact_sum(col(amount) * old_count, scale).alias("lake_sum"),
            total(when(new_count > old_count, new_count - old_count)).alias(
                "missing_rows"
            ),
            total(when(old_count > new_count, old_count - new_count)).alias(
                "extra_rows"
            ),
        )
    )


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, mapping: TableMapping
) -> DataFrame:
    """Return the non-null keys added, removed or changed between ``old_df`` and ``new_df``.

    For keys with exactly one row on each side, ``changed_columns`` lists the columns that differ.
    """
    key = mapping.require_key()
    columns = mapping.column_names
    dfs = (
        add_pushdown_barrier(df.select(*columns)).dropna(subset=key)
        for df in (old_df, new_df)
    )
    row_struct = f"struct({', '.join(map(identifier, columns))})"
    per_key = (
        count_rows_by_side(*dfs, columns)
        .groupBy(*key)
        .agg(
            expr("bool_or(old_rows <> new_rows) AS _differs"),
            expr(f"max({row_struct}) FILTER (WHERE old_rows > 0) AS _old"),
            expr(f"max({row_struct}) FILTER (WHERE new_rows > 0) AS _new"),
            F.sum("old_rows").alias("old_rows"),
            F.sum("new_rows").alias("new_rows"),
        )
    )
    diff_sql = ", ".join(
        f"if(_old.{identifier(name)} <=> _new.{identifier(name)}, NULL, {literal(name)})"
        for name in columns
    )
    return per_key.filter("_differs").selectExpr(
        *map(identifier, key),
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END"
        " AS change_kind",
        "old_rows",
        "new_rows",
        f"if(old_rows = 1 AND new_rows = 1, concat_ws(',', {diff_sql}), NULL) AS changed_columns",
    )


def amount_drift(
    old_df: DataFrame, new_df: DataFrame, amount: str, by: Sequence[str]
) -> DataFrame:
    """Estimate the two-sample Kolmogorov-Smirnov distance between old and new amounts per group.

    Detects swapped columns or a wrong decimal format, which null checks miss. A mergeable sketch
    reduces each side to evenly spaced quantiles, so the amounts are never shuffled or sorted.
    """
    combined_df = union_by_name(
        df.select(*by, col(amount).cast("double").alias(name))
        for name, df in (("_old", old_df), ("_new", new_df))
    )
    quantiles = ", ".join(
        f"{i / _DRIFT_QUANTILES}D" for i in range(1, _DRIFT_QUANTILES + 1)
    )
    summaries = combined_df.groupBy(*by).agg(
        count("_old").alias("old_values"),
        count("_new").alias("new_values"),
        *(
            expr(
                f"percentile_approx({side}, array({quantiles}), {_DRIFT_ACCURACY}) AS {side}"
            )
            for side in ("_old", "_new")
        ),
    )
    cdf_diff = (
        "x -> abs(size(filter(_old, q -> q <= x)) - size(filter(_new, q -> q <= x)))"
    )
    drift = expr(
        f"array_max(transform(concat(_old, _new), {cdf_diff})) / {_DRIFT_QUANTILES} AS drift"
    )
    comparable_groups = summaries.filter("old_values > 0 AND new_values > 0")
    return comparable_groups.select(*by, "old_values", "new_values", drift)


def find_orphan_keys(
    df: DataFrame,
    master_df: DataFrame,
    key: str,
    amount: str,
    partitions: Sequence[str],
) -> DataFrame:
    """Return the non-null values of ``key`` in ``df`` that are missing from ``master_df``.

    Each key is reported with its ``row_count``, affected ``amount_sum`` and ``first_slice``.
    """
    scale = df.schema[amount].dataType.scale
    fact_df = add_pushdown_barrier(df.select(key, amount, *partitions))
    master_keys = add_pushdown_barrier(master_df.select(key, lit(True).alias("_known")))
    per_slice = (
        union_by_name([fact_df, master_keys])
        .dropna(subset=key)
        .groupBy(key, "_known", *partitions)
        .agg(count("*").alias("_rows"), exact_sum(amount, scale).alias("_sum"))
    )
    per_key = per_slice.groupBy(key).agg(
        count("_known").alias("_known"),
        F.sum("_rows").alias("row_count"),
        exact_sum("_sum", scale).alias("amount_sum"),
        F.min(slice_id(partitions)).alias("first_slice"),
    )
    return per_key.filter("_known = 0").drop("_known")
