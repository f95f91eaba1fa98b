"""Key cardinality estimation and candidate key discovery."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import batched, combinations
from math import prod
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    nullif,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, LongType, StructField

from lakeward.mapping import LakeTable, TableMapping
from lakeward.mapping.slices import WHOLE_TABLE_ID, slice_id
from lakeward.operators import catalog
from lakeward.plans.typed import list_delivered_slices, typed_rows
from lakeward.sinks.lake import replace_slices

# A HyperLogLog sketch of 2^14 registers takes 16 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14

# More grouping sets in one pass would generate too much code to compile.
_SETS_PER_PASS = 24

ColumnSet = frozenset[str]


class CandidateKey(NamedTuple):
    """Sorted key columns, their distinct count, and the number of rows beyond one per key."""

    columns: tuple[str, ...]
    distinct_keys: int
    surplus_rows: int


def key_summary_table(mapping: TableMapping, columns: Sequence[str]) -> LakeTable:
    """Define the table holding a ``filled_<column>`` count and a ``sketch_<column>`` per slice."""
    metrics = (("filled", LongType()), ("sketch", BinaryType()))
    fields = tuple(
        StructField(f"{metric}_{name}", dtype)
        for name in columns
        for metric, dtype in metrics
    )
    return replace(mapping.lake.companion("key_summaries"), data_fields=fields)


def store_key_summaries(
    lines: DataFrame, mapping: TableMapping, columns: Sequence[str]
) -> LakeTable:
    """Overwrite the column summaries of the delivered slices, leaving other slices unchanged."""
    table = key_summary_table(mapping, columns)
    catalog.ensure_lake_table(lines.sparkSession, table)
    counts = (F.count(name).alias(f"filled_{name}") for name in columns)
    sketches = (
        hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _SKETCH_BITS).alias(
            f"sketch_{name}"
        )
        for name in columns
    )
    summaries = (
        typed_rows(lines, mapping).groupBy(*mapping.partitions).agg(*counts, *sketches)
    )
    replace_slices(summaries, table, list_delivered_slices(lines, mapping))
    return table


def estimate_distinct(
    summaries: DataFrame, columns: Sequence[str], partitions: Sequence[str]
) -> DataFrame:
    """Roll up ``filled_<column>`` counts and ``distinct_<column>`` estimates for every scope.

    A scope is a slice, a partition prefix such as a year, or ``all``. Only summaries are read.
    """
    scopes = summaries.rollup(*partitions).agg(
        *(F.sum(f"filled_{name}").alias(f"filled_{name}") for name in columns),
        *(
            hll_sketch_estimate(hll_union_agg(f"sketch_{name}")).alias(
                f"distinct_{name}"
            )
            for name in columns
        ),
    )
    scope_id = coalesce(nullif(slice_id(partitions), lit("")), lit(WHOLE_TABLE_ID))
    return scopes.select(scope_id.alias("scope_id"), "*").drop(*partitions)


def discover_keys(
    rows: DataFrame,
    columns: Sequence[str],
    within: Sequence[str] = (),
    min_percent: int = 95,
    smallest_only: bool = False,
) -> list[CandidateKey]:
    """Find the minimal column sets that, with ``within``, are at least ``min_percent`` unique.

    Distinct counts are exact, treat nulls as equal, and start with the smallest sets. Only two
    exact bounds prune the search: every subset of a failing set fails, and a set's cardinality is
    at most the product of its parts'. ``smallest_only`` stops at the first size that yields a key.
    """
    all_columns = ColumnSet(columns)
    row_count = rows.count()
    threshold = -(-row_count * min_percent // 100)
    counts: dict[ColumnSet, int] = {}
    keys: list[ColumnSet] = []

    def update_counts(column_sets: Sequence[ColumnSet]) -> None:
        uncounted = dict.fromkeys(cols for cols in column_sets if cols not in counts)
        for batch in batched(uncounted, _SETS_PER_PASS):
            counts.update(_count_keys(rows, batch, within))

    def may_qualify(cols: ColumnSet) -> bool:
        bounds = [count for other, count in counts.items() if cols <= other]
        for subset in (subset for subset in counts if subset < cols):
            bounds.append(
                counts[subset] * prod(counts[ColumnSet([c])] for c in cols - subset)
            )
        return min(bounds, default=threshold) >= threshold and not any(
            key < cols for key in keys
        )

    for size in range(1, len(columns) + 1):
        candidates = list(
            filter(may_qualify, map(ColumnSet, combinations(columns, size)))
        )
        if len(candidates) > len(columns):
            # Count the few largest sets first, since any that fails prunes all of its subsets.
            largest_sets = [
                all_columns,
                *(all_columns - {name} for name in columns if size > 2),
            ]
            update_counts(largest_sets)
            candidates = list(filter(may_qualify, candidates))
        update_counts(candidates)
        keys += [cols for cols in candidates if counts[cols] >= threshold]
        if (keys and smallest_only) or counts.get(all_columns, threshold) < threshold:
            break
    return sorted(
        CandidateKey(tuple(sorted(k)), counts[k], row_count - counts[k]) for k in keys
    )


def _count_keys(
    rows: DataFrame, column_sets: Sequence[ColumnSet], within: Sequence[str]
) -> dict[ColumnSet, int]:
    columns = sorted(set().union(*column_sets))
    groups = rows.groupingSets(
        [[*within, *sorted(cols)] for cols in column_sets], *within, *columns
    )
    grouping_flags = array(*map(grouping, columns)).alias("_left_out")
    counts = dict.fromkeys(column_sets, 0)
    for flags, count in (
        groups.agg(grouping_flags).groupBy("_left_out").count().collect()
    ):
        counts[
            ColumnSet(name for name, excluded in zip(columns, flags) if not excluded)
        ] = count
    return counts
