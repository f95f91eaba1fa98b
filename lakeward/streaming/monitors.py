"""Streaming monitors that update report tables as lines arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, TimestampNTZType

from lakeward import storage
from lakeward.functions.times import seconds_between, truncate_to_hour
from lakeward.mapping import LakeTable, TableMapping
from lakeward.operators import catalog
from lakeward.operators.barrier import add_pushdown_barrier
from lakeward.operators.totals import union_by_name, total
from lakeward.sinks.lake import full_refresh, replace_slices, write_lake
from lakeward.sources.lake import distinct_slices, filter_slices, scan_lake
from lakeward.streaming.loads import typed_stream

ONE_DAY_SECONDS = 86_400


def _counter_fields(*names: str) -> tuple[StructField, ...]:
    return tuple(StructField(name, LongType()) for name in names)


def running_checks_table(mapping: TableMapping) -> LakeTable:
    """Return the :func:`keep_running_checks` report table, with one row per slice."""
    null_count_columns = (f"null_{name}" for name in mapping.required)
    fields = _counter_fields("row_count", *null_count_columns, "repeated_keys")
    return replace(mapping.lake.companion("running_checks"), data_fields=fields)


def repeated_keys_table(mapping: TableMapping) -> LakeTable:
    """Return the table where :func:`keep_running_checks` logs each duplicate key at least once."""
    fields = tuple(
        field for field in mapping.lake.data_fields if field.name in mapping.key
    )
    return replace(mapping.lake.companion("repeated_keys"), data_fields=fields)


def keep_running_checks(lines: DataFrame, mapping: TableMapping) -> DataStreamWriter:
    """Maintain per-slice counts of rows, nulls in required columns, and duplicate keys.

    A single stateful aggregation counts both per slice and per key. Each batch emits only updated
    counts, so it processes only its input lines and the duplicate keys in the affected slices.
    """
    key = mapping.require_key()
    partitions = list(mapping.partitions)
    report_table = running_checks_table(mapping)
    duplicates_table = repeated_keys_table(mapping)
    for table in (report_table, duplicates_table):
        catalog.ensure_lake_table(lines.sparkSession, table)

    checked_columns = dict.fromkeys([*partitions, *key, *mapping.required])
    grouping_key = explode(array(struct(*key), lit(None))).alias("_key")
    counts_df = (
        typed_stream(lines, mapping)
        .select(*checked_columns, grouping_key)
        .groupBy(*partitions, "_key")
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(isnull(name)).alias(f"null_{name}")
                for name in mapping.required
            ),
        )
    )

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        with storage.staged(
            batch_df.filter("_key IS NULL OR row_count > 1")
        ) as updates_df:
            duplicates_df = updates_df.filter("_key IS NOT NULL").select(
                "_key.*", *partitions
            )
            write_lake(
                duplicates_df.dropna(subset=key) if len(key) == 1 else duplicates_df,
                duplicates_table,
            )
            slice_counts_df = updates_df.filter("_key IS NULL").drop("_key")
            affected_slices = distinct_slices(slice_counts_df, partitions)
            all_duplicates_df = filter_slices(
                scan_lake(batch_df.sparkSession, duplicates_table),
                partitions,
                affected_slices,
            )
            duplicate_flags_df = all_duplicates_df.distinct().select(
                *partitions, lit(1).alias("repeated_keys")
            )
            sum_exprs = (total(name).alias(name) for name in report_table.data_columns)
            report_df = (
                union_by_name([slice_counts_df, duplicate_flags_df])
                .groupBy(*partitions)
                .agg(*sum_exprs)
            )
            replace_slices(report_df, report_table, affected_slices)

    return counts_df.writeStream.outputMode("update").foreachBatch(update_report)


def arrival_lag_table(mapping: TableMapping) -> LakeTable:
    """Return the :func:`keep_arrival_lag` report table, with one row per event-time hour."""
    counters = _counter_fields("event_count", "late_events", "max_lag_seconds")
    fields = (StructField("hour_start", TimestampNTZType()), *counters)
    return replace(
        mapping.lake.companion("arrival_lag"), data_fields=fields, partitions=()
    )


def keep_arrival_lag(
    lines: DataFrame,
    mapping: TableMapping,
    time_column: str,
    late_after_seconds: int = ONE_DAY_SECONDS,
) -> DataStreamWriter:
    """Track the lag from event time to arrival time, in whole seconds, per event-time hour.

    The report shows how long a slice must stay open for reloads. State holds one row per hour.
    """
    report_table = arrival_lag_table(mapping)
    catalog.ensure_lake_table(lines.sparkSession, report_table)
    timestamps_df = typed_stream(lines, mapping, ["arrived_at"]).select(
        "arrived_at", time_column
    )
    event_time = col(time_column)
    lag_seconds = floor(seconds_between(event_time, col("arrived_at"))).cast("bigint")
    hourly_lag_df = (
        add_pushdown_barrier(timestamps_df)
        .filter(event_time.isNotNull())
        .groupBy(truncate_to_hour(event_time).alias("hour_start"))
        .agg(
            count("*").alias("event_count"),
            count_if(lag_seconds > late_after_seconds).alias("late_events"),
            F.max(lag_seconds).alias("max_lag_seconds"),
        )
    )

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        full_refresh(batch_df, report_table)

    return hourly_lag_df.writeStream.outputMode("complete").foreachBatch(update_report)
