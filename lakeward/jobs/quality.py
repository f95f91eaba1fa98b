"""Jobs that run the declared data quality checks and detect issues single-slice checks miss."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeward.errors import ChecksFailed
from lakeward.ingestion import Ingestion
from lakeward.jobs.feeds import (
    CUSTOMERS,
    EVENTS,
    MARCH_2024,
    ORDERS,
    POSTINGS,
    READINGS,
    SALES_TABLES,
    Feeds,
    Sandbox,
)
from lakeward.operators import checks
from lakeward.operators.totals import union_by_name
from lakeward.profiling.comparison import find_orphan_keys
from lakeward.profiling.losses import trace_nulls
from lakeward.session import create_report_df, run_all
from lakeward.sinks.upload import to_upload_rows

log = logging.getLogger(__name__)

_ZONE_CHECK_SCHEMA = (
    "table_name string, column_name string, field_name string, raw_lines bigint,"
    " raw_failures bigint, lake_rows bigint, lake_failures bigint, passed boolean"
)


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all sales flow checks for March 2024, and log an error if any fail."""
    feeds = Feeds(spark, data_dir)
    snapshots = {table: feeds.snapshot(table) for table in SALES_TABLES}
    return _run_march_checks(Ingestion(spark, feeds.project), snapshots).drop(
        "rows_checked"
    )


def run_flow_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision the sales flow on empty storage, then upload, load and validate March 2024."""
    with Sandbox(spark, data_dir) as sandbox:
        ingestion = sandbox.ingestion

        def upload(table: str, partition_args: dict) -> None:
            upload_rows = to_upload_rows(
                sandbox.lines(table), sandbox.mapping(table).raw, partition_args
            )
            ingestion.upload("sales", table, partition_args, upload_rows)

        ingestion.provision("sales")
        run_all(
            spark, [partial(upload, ORDERS, MARCH_2024), partial(upload, CUSTOMERS, {})]
        )
        ingestion.load_flow(
            "sales", MARCH_2024, lines={POSTINGS: sandbox.lines(POSTINGS)}
        )
        return _run_march_checks(ingestion)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored orders with a null in a required column, one row per violation."""
    feeds = Feeds(spark, data_dir)
    return checks.check_not_null(feeds.snapshot(ORDERS), feeds.mapping(ORDERS).required)


def check_not_null_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per slice in the required raw fields of orders and events, before cleaning."""
    feeds = Feeds(spark, data_dir)
    return union_by_name(
        checks.build_raw_null_report(feeds.fields(table), feeds.mapping(table))
        for table in (ORDERS, EVENTS)
    )


def check_raw_and_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load four feeds for March 2024, and count nulls in both their raw and lake tables."""
    tables = (ORDERS, CUSTOMERS, EVENTS, READINGS)
    with Sandbox(spark, data_dir) as sandbox:
        reports = run_all(
            spark, [partial(_load_and_check_zones, sandbox, table) for table in tables]
        )
    return create_report_df(
        spark, [row for rows in reports for row in rows], _ZONE_CHECK_SCHEMA
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs within each monthly partition."""
    orders = Feeds(spark, data_dir).snapshot(ORDERS)
    return checks.check_unique(orders, "order_id", within=["year", "month"])


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (document, item) composite keys within each monthly ledger partition."""
    feeds = Feeds(spark, data_dir)
    mapping = feeds.mapping(POSTINGS)
    return checks.check_unique_combination(
        feeds.snapshot(POSTINGS), mapping.key, mapping.partitions
    )


def check_all_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all order and ledger checks on every monthly partition to locate data quality issues."""
    feeds = Feeds(spark, data_dir)
    report_df = union_by_name(
        checks.build_check_report(
            feeds.snapshot(table), feeds.mapping(table), by=["year", "month"]
        )
        for table in (ORDERS, POSTINGS)
    )
    return report_df.selectExpr("* EXCEPT (failures, passed)", "failures", "passed")


def check_keys_across_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs that appear in more than one monthly partition."""
    feeds = Feeds(spark, data_dir)
    return checks.find_cross_slice_duplicates(
        feeds.snapshot(ORDERS), feeds.mapping(ORDERS)
    )


def check_customer_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs in the source orders that are missing from the source customer snapshot."""
    feeds = Feeds(spark, data_dir)
    orders, customers = run_all(
        spark, [partial(feeds.typed, table) for table in (ORDERS, CUSTOMERS)]
    )
    orphans_df = find_orphan_keys(
        orders, customers, "customer_id", "total", ["year", "month"]
    )
    return orphans_df.withColumnsRenamed(
        {"row_count": "order_rows", "amount_sum": "total_sum"}
    )


def trace_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each not-null violation in orders to its source file, line and raw value."""
    feeds = Feeds(spark, data_dir)
    return trace_nulls(feeds.lines(ORDERS), feeds.mapping(ORDERS))


def _load_and_check_zones(sandbox: Sandbox, table: str) -> list[tuple]:
    mapping = sandbox.mapping(table)
    ingestion = sandbox.ingestion
    sandbox.store_raw_files(table)
    ingestion.provision(mapping.flow, [table])
    ingestion.load(mapping.flow, table, MARCH_2024, add_partition=False)

    def count_nulls(zone: str) -> dict[str, tuple[int, int]]:
        try:
            report_df = ingestion.check(
                mapping.flow, MARCH_2024, zone=zone, tables=[table]
            )
        except ChecksFailed as exc:
            log.error("the %s zone does not pass: %s", zone, exc)
            report_df = exc.report
        null_checks = (
            row for row in report_df.collect() if row.check_name == checks.NOT_NULL
        )
        return {
            row.column_names: (row.rows_checked, row.failures) for row in null_checks
        }

    raw_counts = count_nulls("raw")
    lake_counts = count_nulls("lake")
    rows = []
    for column in (column for column in mapping.columns if not column.nullable):
        (raw_total, raw_nulls), (lake_total, lake_nulls) = (
            raw_counts[column.field],
            lake_counts[column.name],
        )
        passed = raw_nulls == lake_nulls == 0
        rows.append(
            (
                table,
                column.name,
                column.field,
                raw_total,
                raw_nulls,
                lake_total,
                lake_nulls,
                passed,
            )
        )
    return rows


def _run_march_checks(
    ingestion: Ingestion, snapshots: dict[str, DataFrame] | None = None
) -> DataFrame:
    try:
        return ingestion.check("sales", MARCH_2024, snapshots=snapshots)
    except ChecksFailed as exc:
        log.error("flow sales does not pass: %s", exc)
        return exc.report
