"""Jobs that replay a feed as a stream, stop and resume the query, and return the final state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeward.jobs.feeds import (
    CUSTOMERS,
    EVENTS,
    MARCH_2024,
    ORDERS,
    POSTINGS,
    READINGS,
    Sandbox,
)
from lakeward.sinks.upload import to_upload_rows, upload_lines
from lakeward.streaming import loads, monitors
from lakeward.streaming.replay import replay
from lakeward.streaming.runner import run_available_now


def stream_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming event lines to the lake with exactly-once semantics."""
    with Sandbox(spark, data_dir) as sandbox:
        replay(
            sandbox.lines(EVENTS),
            partial(loads.append_typed_rows, mapping=sandbox.mapping(EVENTS)),
        )
        return sandbox.read_back(EVENTS)


def stream_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream from the raw meter directory, loading each new plain or gzip file once.

    March 2024 is uploaded first, followed by the full feed, so the March files are redelivered.
    """
    with Sandbox(spark, data_dir) as sandbox:
        mapping = sandbox.mapping(READINGS)
        for upload_slice in (MARCH_2024, {}):
            upload_lines(
                to_upload_rows(sandbox.lines(READINGS), mapping.raw, upload_slice),
                mapping.raw,
            )
            run_available_now(
                spark,
                loads.append_typed_files(spark, mapping),
                f"{sandbox.folder}/checkpoint",
            )
        return sandbox.read_back(READINGS)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events on load, including those redelivered in a later file or on a later day."""
    with Sandbox(spark, data_dir) as sandbox:
        mapping = sandbox.mapping(EVENTS)
        replay(
            sandbox.lines(EVENTS), partial(loads.append_distinct_rows, mapping=mapping)
        )
        return sandbox.read_back(loads.distinct_rows_table(mapping))


def stream_reload_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the orders up to date by reloading each monthly partition that receives new lines."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(ORDERS, lake_rows=[ORDERS])
        replay(
            sandbox.lines(ORDERS),
            partial(loads.reload_touched_slices, mapping=sandbox.mapping(ORDERS)),
        )
        return sandbox.read_back(ORDERS)


def stream_upsert_customers(
    spark: SparkSession, data_dir: str, buckets: int = 16
) -> DataFrame:
    """Upsert extract lines into the customer master, keeping the latest change per customer."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(CUSTOMERS, lake_rows=[CUSTOMERS])
        mapping = sandbox.mapping(CUSTOMERS)
        replay(
            sandbox.lines(CUSTOMERS),
            lambda lines: loads.merge_into_buckets(
                lines, mapping, "changed_at", buckets
            ),
        )
        return sandbox.read_back(loads.bucketed_master_table(mapping)).drop(
            loads.KEY_BUCKET
        )


def stream_check_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running null and duplicate key counts per month as postings arrive."""
    with Sandbox(spark, data_dir) as sandbox:
        mapping = sandbox.mapping(POSTINGS)
        replay(
            sandbox.lines(POSTINGS),
            partial(monitors.keep_running_checks, mapping=mapping),
        )
        checks_table = monitors.running_checks_table(mapping)
        return sandbox.read_back(checks_table).select(
            *checks_table.partitions, *checks_table.data_columns
        )


def stream_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track event arrival lag per hour of event time."""
    with Sandbox(spark, data_dir) as sandbox:
        mapping = sandbox.mapping(EVENTS)
        track_lag = partial(
            monitors.keep_arrival_lag, mapping=mapping, time_column="ts"
        )
        replay(sandbox.lines(EVENTS), track_lag)
        return sandbox.read_back(monitors.arrival_lag_table(mapping))
