"""Load jobs with data quality checks, deduplication, upserts or event-time partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeward.jobs.feeds import EVENTS, ORDERS, POSTINGS, Sandbox
from lakeward.operators.totals import union_by_name
from lakeward.plans import gated, keyed


def load_events_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only daily event partitions with no malformed lines, and report each day's status."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.amend(EVENTS, tolerate_bad_lines=False)
        sandbox.prepare(EVENTS, raw_files=[EVENTS])
        sandbox.discover_raw_partitions(EVENTS)
        status_df = gated.load_valid_json_slices(spark, sandbox.mapping(EVENTS))
        counts_df = sandbox.slice_sizes(EVENTS)
    return status_df.join(counts_df, ["year", "month", "day"], "left").fillna(
        0, "lake_rows"
    )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings, quarantine rows missing required values, and report each row's destination."""
    with Sandbox(spark, data_dir) as sandbox:
        gated.load_with_quarantine(sandbox.lines(POSTINGS), sandbox.mapping(POSTINGS))
        tables = zip(
            ("lake", "quarantine"), gated.quarantine_tables(sandbox.mapping(POSTINGS))
        )
        combined_df = union_by_name(
            sandbox.read_back(table).withColumn("destination", lit(dest))
            for dest, table in tables
        )
    return combined_df.select(
        "file_path",
        "byte_offset",
        "destination",
        "failed_columns",
        "document_id",
        "item_no",
        "amount",
        "year",
        "month",
    )


def publish_checked_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the monthly order partitions that pass their data quality checks."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(ORDERS, lake_rows=[ORDERS])
        status_df = gated.publish_checked_slices(
            sandbox.lines(ORDERS), sandbox.mapping(ORDERS)
        )
        counts_df = sandbox.slice_sizes(ORDERS)
    return status_df.join(counts_df, ["year", "month"], "full").fillna(
        {"outcome": "untouched", "staged_rows": 0, "failures": 0, "lake_rows": 0}
    )


def load_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate postings, keeping the latest arrival per month, document and item."""
    with Sandbox(spark, data_dir) as sandbox:
        return sandbox.read_back(
            keyed.load_latest_per_key(
                sandbox.lines(POSTINGS), sandbox.mapping(POSTINGS)
            )
        )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming orders by ID, replacing matching rows across all monthly partitions."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(ORDERS, lake_rows=[ORDERS])
        keyed.merge_by_key(sandbox.lines(ORDERS), sandbox.mapping(ORDERS))
        return sandbox.read_back(ORDERS)


def refile_events_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events partitioned by event date rather than by the date of their source directory."""
    with Sandbox(spark, data_dir) as sandbox:
        return sandbox.read_back(
            keyed.load_by_event_time(
                sandbox.lines(EVENTS), sandbox.mapping(EVENTS), "ts"
            )
        )
