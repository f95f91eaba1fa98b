"""Upserts by key instead of by slice, so that updated rows replace their earlier versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, max_by, struct

from lakeward import storage
from lakeward.mapping import LakeTable, Slice
from lakeward.operators.joins import Lookup
from lakeward.sinks.lake import replace_slices
from lakeward.sources.lake import distinct_slices, filter_slices, scan_lake


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by ``order_by``, with the key's row count as ``versions``.

    Null keys compare equal, and nulls sort first. This uses an aggregation rather than a window,
    so hot keys are partially aggregated before the shuffle. It also works on streams.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_latest"),
        count("*").alias("versions"),
    )
    return latest.select(*keys, "_latest.*", "versions").select(*df.columns, "versions")


def merge_rows(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union ``updates``, which has one row per key, with the existing rows of all other keys."""
    unchanged = Lookup(updates.select(*keys), keys).join(existing, "left_anti")
    return unchanged.unionByName(updates.select(*existing.columns)).select(
        *existing.columns
    )


def upsert(updates: DataFrame, table: LakeTable, keys: Sequence[str]) -> list[Slice]:
    """Upsert ``updates`` into a lake table, replacing all rows with a matching key in any slice.

    ``updates`` must have one row per key, and null keys never match. Only slices that gain or lose
    a row are rewritten and returned. Reapplying the same updates is idempotent.
    """
    existing = scan_lake(updates.sparkSession, table)
    with storage.staged(updates.select(*table.columns)) as staged_updates:
        update_keys = Lookup(staged_updates.select(*keys), keys)
        matched = update_keys.join(existing, "left_semi")
        changes = matched.select(*table.partitions).union(
            staged_updates.select(*table.partitions)
        )
        affected_slices = distinct_slices(changes, table.partitions)
        unchanged = update_keys.join(
            filter_slices(existing, table.partitions, affected_slices), "left_anti"
        )
        replace_slices(unchanged.unionByName(staged_updates), table, affected_slices)
    return affected_slices
