"""Not-null and key uniqueness checks declared by a mapping.

A key must be unique within a slice, but may recur in other slices. Checks use map-side partial
aggregation, so a heavily skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, isnotnull, lit

from lakeward.mapping import TableMapping
from lakeward.mapping.slices import slice_id
from lakeward.operators.totals import aggregate
from lakeward.sqltext import identifier, literal

NOT_NULL = "not_null"
UNIQUE = "unique"
UNIQUE_COMBINATION = "unique_combination"

_CHECK_RESULTS_TYPE = (
    "array<struct<check_name: string, column_names: string, failures: bigint>>"
)


def null_columns_sql(columns: Sequence[str]) -> str:
    """Build SQL giving the comma-separated names of a row's null ``columns``, or null if none."""
    names = (
        f", if({identifier(name)} IS NULL, {literal(name)}, NULL)" for name in columns
    )
    return f"nullif(concat_ws(','{''.join(names)}), '')"


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, identified by ``column_name``."""
    any_null = " OR ".join(f"{identifier(name)} IS NULL" for name in columns) or "false"
    column_name_sql = f"explode(split({null_columns_sql(columns)}, ',')) AS column_name"
    return df.filter(any_null).selectExpr(column_name_sql, "*")


def check_unique(df: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Return the duplicate non-null keys ``within`` each group, with their ``row_count``."""
    return check_unique_combination(df.filter(isnotnull(key)), [key], within)


def check_unique_combination(
    df: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the duplicate composite keys ``within`` each group, treating nulls as equal."""
    counts = df.groupBy(*within, *keys).agg(count("*").alias("row_count"))
    return counts.filter("row_count > 1")


def build_check_report(
    df: DataFrame, mapping: TableMapping, by: Sequence[str] = ()
) -> DataFrame:
    """Run all of a mapping's checks in one scan, returning a row per check and ``by`` group.

    ``failures`` counts null rows for a not-null check, and duplicate keys for a key check. Without
    ``by``, the input is checked as one slice and every check is reported even for empty input.
    """
    return _build_report(df, mapping.name, mapping.required, mapping.key, by)


def build_raw_check_report(records: DataFrame, mapping: TableMapping) -> DataFrame:
    """Like :func:`build_check_report`, but check required columns' raw source fields for nulls."""
    return _build_report(
        records, mapping.name, _required_fields(mapping), key=(), by=()
    )


def _required_fields(mapping: TableMapping) -> list[str]:
    return list(
        dict.fromkeys(column.field for column in mapping.columns if not column.nullable)
    )


def _build_report(
    df: DataFrame,
    table_name: str,
    required: Sequence[str],
    key: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    null_aliases = {name: f"_nulls_{i}" for i, name in enumerate(required)}
    checks = [(NOT_NULL, name, alias) for name, alias in null_aliases.items()]
    agg_exprs = {
        alias: f"count_if({identifier(name)} IS NULL)"
        for name, alias in null_aliases.items()
    }
    agg_exprs["rows_checked"] = "count(*)"
    if key:
        df = aggregate(df.groupBy(*by, *key), agg_exprs)
        agg_exprs = {name: f"coalesce(sum({name}), 0)" for name in agg_exprs}
        key_filter = f"{identifier(key[0])} IS NOT NULL" if len(key) == 1 else "true"
        agg_exprs["_repeats"] = f"count_if(rows_checked > 1 AND {key_filter})"
        checks.append(
            (UNIQUE if len(key) == 1 else UNIQUE_COMBINATION, ",".join(key), "_repeats")
        )
    check_structs = ", ".join(
        f"({literal(check_name)} AS kind, {literal(columns)} AS columns, {alias} AS failures)"
        for check_name, columns, alias in checks
    )
    results = aggregate(df.groupBy(*by), agg_exprs).selectExpr(
        f"{literal(table_name)} AS table_name",
        *map(identifier, by),
        f"inline(CAST(array({check_structs}) AS {_CHECK_RESULTS_TYPE}))",
        "rows_checked",
    )
    return results.selectExpr(
        "* EXCEPT (rows_checked)", "failures = 0 AS passed", "rows_checked"
    )


def build_raw_null_report(records: DataFrame, mapping: TableMapping) -> DataFrame:
    """Count nulls in the raw source fields of required columns, per slice and before cleaning."""
    fields = _required_fields(mapping)
    null_counts = (
        f"{literal(name)}, count_if({identifier(name)} IS NULL)" for name in fields
    )
    totals = records.groupBy(*mapping.raw.partition_columns).agg(
        count("*").alias("line_count"),
        expr(f"CAST(map({', '.join(null_counts)}) AS map<string, bigint>) AS nulls"),
    )
    return totals.select(
        lit(mapping.name).alias("table_name"),
        slice_id(mapping.raw.partition_columns).alias("slice_id"),
        explode("nulls").alias("field_name", "failures"),
        "line_count",
    ).selectExpr("* EXCEPT (failures)", "failures", "failures = 0 AS passed")


def find_cross_slice_duplicates(df: DataFrame, mapping: TableMapping) -> DataFrame:
    """Return fully non-null keys that occur in multiple slices, which per-slice checks miss."""
    per_slice = (
        df.dropna(subset=mapping.key).groupBy(*mapping.key, *mapping.partitions).count()
    )
    slice_id_col = slice_id(mapping.partitions)
    key_stats = per_slice.groupBy(*mapping.key).agg(
        count("*").alias("slice_count"),
        F.sum("count").alias("row_count"),
        F.min(slice_id_col).alias("first_slice"),
        F.max(slice_id_col).alias("last_slice"),
    )
    return key_stats.filter("slice_count > 1")
