"""Control totals: the counts and exact sums used to reconcile a load."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from lakeward.operators.dealing import repartition_by_size
from lakeward.sqltext import identifier

# Memory per (group, id) pair across the two hash tables used for deduplication.
_BYTES_PER_ID = 192


def exact_sum(amount: Column | str, scale: int = 2) -> Column:
    """Sum non-null decimals at maximum precision to avoid overflow; return 0 if there are none."""
    decimal_type = f"decimal(38,{scale})"
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(amount.cast(decimal_type)), lit(0).cast(decimal_type))


def total(count: Column | str) -> Column:
    """Sum counts, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def count_distinct_ids(df: DataFrame, group: str, key: str) -> DataFrame:
    """Count distinct non-null ``key`` values exactly, as ``distinct_ids``, for groups with any.

    Ids are mostly unique, so they are repartitioned first. ``count_distinct`` would hold every id
    a task reads in memory, each alongside the other measures of the same aggregation.
    """
    ids = df.select(group, key).filter(col(key).isNotNull())
    distinct_ids = repartition_by_size(
        ids, df.count() * _BYTES_PER_ID, group, key
    ).distinct()
    return distinct_ids.groupBy(group).agg(F.count("*").alias("distinct_ids"))


def aggregate(grouped: GroupedData, measures: Mapping[str, str]) -> DataFrame:
    """Aggregate using SQL expressions keyed by output column name."""
    return grouped.agg(
        *(expr(f"{sql} AS {identifier(name)}") for name, sql in measures.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Unioning per-slice metrics and summing them by slice replaces a full outer join.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
