"""Loads that place rows by key or event time rather than by raw folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, coalesce, col, lpad
from pyspark.sql.types import LongType, StringType, StructField

from lakeward.mapping import LakeTable, Slice, TableMapping
from lakeward.mapping.slices import CALENDAR_WIDTHS, slice_id
from lakeward.mapping.tables import ARRIVAL_ORDER
from lakeward.operators import catalog
from lakeward.operators.barrier import add_pushdown_barrier
from lakeward.operators.merge import get_latest_per_key, upsert
from lakeward.plans.typed import list_delivered_slices, typed_rows
from lakeward.sinks.lake import full_refresh, replace_slices


def load_latest_per_key(lines: DataFrame, mapping: TableMapping) -> LakeTable:
    """Load the delivered slices, deduplicating each to the last delivered row per key.

    Corrections supersede earlier rows, so the key check passes. Returns the table, registered if
    needed, with an extra ``versions`` column holding the number of source lines for each key.
    """
    table = mapping.lake.with_fields(StructField("versions", LongType()))
    catalog.ensure_lake_table(lines.sparkSession, table, mapping)
    typed = typed_rows(lines, mapping, keep=ARRIVAL_ORDER)
    latest = get_latest_per_key(
        typed, [*mapping.partitions, *mapping.require_key()], ARRIVAL_ORDER
    )
    replace_slices(latest, table, list_delivered_slices(lines, mapping))
    return table


def merge_by_key(lines: DataFrame, mapping: TableMapping) -> list[Slice]:
    """Upsert the last delivered row per key, replacing that key's lake rows across all slices.

    Delivered rows with a null key column are skipped. Returns the slices that were rewritten.
    """
    key = mapping.require_key()
    typed = add_pushdown_barrier(typed_rows(lines, mapping, keep=ARRIVAL_ORDER))
    return upsert(
        get_latest_per_key(typed.dropna(subset=key), key, ARRIVAL_ORDER),
        mapping.lake,
        key,
    )


def repartition_by_event_time(
    df: DataFrame, mapping: TableMapping, time_column: str
) -> DataFrame:
    """Derive calendar partition values from event time, keeping the originals where it is null.

    The row's source slice is preserved in ``raw_slice``.
    """
    event_partitions = {
        name: coalesce(
            lpad(call_function(name, time_column).cast("string"), width, "0"), col(name)
        )
        for name, width in CALENDAR_WIDTHS.items()
        if name in mapping.partitions
    }
    return df.withColumns(
        {"raw_slice": slice_id(mapping.partitions), **event_partitions}
    )


def load_by_event_time(
    lines: DataFrame, mapping: TableMapping, time_column: str
) -> LakeTable:
    """Rebuild a table from all its lines, partitioned by event time.

    Any raw slice can feed any partition, so this is a full refresh. Returns the table, registered
    if needed, with an extra ``raw_slice`` column.
    """
    table = mapping.lake.with_fields(StructField("raw_slice", StringType()))
    catalog.ensure_lake_table(lines.sparkSession, table, mapping)
    full_refresh(
        repartition_by_event_time(typed_rows(lines, mapping), mapping, time_column),
        table,
    )
    return table
