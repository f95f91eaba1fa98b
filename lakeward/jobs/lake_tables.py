"""Jobs that register, read, extend, purge and compact lake tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from lakeward import storage
from lakeward.jobs.feeds import (
    CUSTOMERS,
    MARCH_2024,
    ORDERS,
    POSTINGS,
    SALES_TABLES,
    Sandbox,
    expecting_refusal,
)
from lakeward.mapping.slices import slice_id
from lakeward.operators import catalog
from lakeward.operators.compaction import compact, get_file_stats
from lakeward.operators.totals import exact_sum, union_by_name
from lakeward.plans.migrate import migrate_table
from lakeward.session import create_report_df, run_all
from lakeward.sinks.lake import write_lake
from lakeward.sources.lake import scan_lake_files

_CHANNEL_COLUMN = {
    "new_name": "channel",
    "data_type": "varchar",
    "length": 10,
    "nullable": True,
}
_WIDENED_TYPES = {
    "customer_id": {"data_type": "varchar", "length": 20},
    "total": {"length": "22,3"},
    "priority": {"length": 20},
}


def provision_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register orders and customers over existing files, and count rows through the catalog.

    A dry run followed by two real runs demonstrates that provisioning is idempotent.
    """
    tables = (ORDERS, CUSTOMERS)
    with Sandbox(spark, data_dir) as sandbox:
        writers = (sandbox.store_raw_files, sandbox.store_lake_files)
        run_all(
            spark, [partial(writer, table) for table in tables for writer in writers]
        )
        for dry_run in (True, False, False):
            sandbox.ingestion.provision("sales", tables, dry_run=dry_run)
        count_dfs = []
        for mapping in map(sandbox.mapping, tables):
            for zone, name in (
                ("raw", mapping.raw.identifier),
                ("lake", mapping.lake.identifier),
            ):
                by_partition = spark.table(name).groupBy(
                    lit(zone).alias("zone_name"),
                    lit(mapping.name).alias("table_name"),
                    slice_id(mapping.partitions).alias("slice_id"),
                )
                count_dfs.append(by_partition.agg(count("*").alias("row_count")))
        return storage.checkpoint(union_by_name(count_dfs))


def provision_selected_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop, create and repair two of three sales tables, reporting table states at each stage."""
    selected_tables = (ORDERS, CUSTOMERS)
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(*SALES_TABLES, lake_rows=SALES_TABLES)
        with expecting_refusal():
            sandbox.ingestion.provision("sales", [*selected_tables, "sales_invoices"])
        mappings = [sandbox.mapping(table) for table in selected_tables]
        table_states = _collect_table_states(sandbox, "before")
        catalog.drop_tables(spark, mappings)
        table_states += _collect_table_states(sandbox, "dropped")
        sandbox.ingestion.provision("sales", selected_tables, repair=False)
        table_states += _collect_table_states(sandbox, "created")
        catalog.repair_partitions(spark, mappings)
        table_states += _collect_table_states(sandbox, "repaired")
    schema = "stage string, table_name string, registered boolean, row_count bigint"
    return create_report_df(spark, table_states, schema)


def reprovision_with_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``channel`` column to orders and load May 2024 without rewriting other partitions."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(ORDERS, raw_files=[ORDERS], lake_rows=[ORDERS])
        old_columns = sandbox.project.definition("sales", "orders")["columns"]
        sandbox.amend(ORDERS, columns=[*old_columns, _CHANNEL_COLUMN])
        sandbox.ingestion.provision("sales", ["orders"])
        sandbox.ingestion.load("sales", "orders", {"year": 2024, "month": 5})
        return sandbox.read_back(ORDERS)


def migrate_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen three order columns in all partitions, reloading from raw files where available."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(ORDERS, lake_rows=[ORDERS])
        columns = sandbox.project.definition("sales", "orders")["columns"]
        sandbox.amend(
            ORDERS, columns=[c | _WIDENED_TYPES.get(c["new_name"], {}) for c in columns]
        )
        migrate_table(sandbox.lines(ORDERS), sandbox.mapping(ORDERS))
        return sandbox.read_back(ORDERS)


def document_flow_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales flow's data dictionary, with documentation and statistics per column."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(*SALES_TABLES, lake_rows=SALES_TABLES)
        return storage.checkpoint(sandbox.ingestion.document("sales"))


def scan_lake_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read 2024 postings directly from storage, using a partition spec with an empty month."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.store_lake_files(POSTINGS)
        return scan_lake_files(
            spark, sandbox.mapping(POSTINGS).lake, {"year": "2024", "month": ""}
        )


def append_lake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all typed postings to the lake, reversing the columns to show they resolve by name."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(POSTINGS, lake_rows=[POSTINGS])
        postings_df = sandbox.typed(POSTINGS)
        table = sandbox.mapping(POSTINGS).lake
        with expecting_refusal():
            write_lake(postings_df.drop("memo"), table)
        write_lake(postings_df.select(*reversed(postings_df.columns)), table)
        return sandbox.read_back(POSTINGS)


def purge_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge orders for 2023, March 2024 and a month with no data; return the remaining rows."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(ORDERS, lake_rows=[ORDERS])
        for partition_spec in ({"year": 2023}, MARCH_2024, {"year": 2031, "month": 1}):
            sandbox.ingestion.purge("sales", "orders", partition_spec)
        with expecting_refusal():
            sandbox.ingestion.purge("sales", "orders", {"month": 4})
        return sandbox.read_back(ORDERS)


def compact_lake_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact postings stored as eight files per month, and show that the rows are unchanged."""
    partitions = ["year", "month"]
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(POSTINGS)
        table = sandbox.mapping(POSTINGS).lake
        sandbox.snapshot(POSTINGS).repartition(8).write.insertInto(table.identifier)
        before_df = compact(spark, table).selectExpr(
            *partitions, "files AS files_before"
        )
        after_df = get_file_stats(spark, table).selectExpr(
            *partitions, "files AS files_after"
        )
        row_counts_df = sandbox.read_back(POSTINGS).groupBy(*table.columns).count()
    summary_df = row_counts_df.groupBy(*partitions).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        exact_sum(expr("amount * count")).alias("amount_sum"),
    )
    return summary_df.join(before_df, partitions).join(after_df, partitions)


def _collect_table_states(sandbox: Sandbox, stage: str) -> list[tuple]:
    def get_table_state(table: str) -> tuple:
        name = sandbox.mapping(table).lake.identifier
        registered = sandbox.spark.catalog.tableExists(name)
        return (
            stage,
            table,
            registered,
            sandbox.spark.table(name).count() if registered else None,
        )

    return run_all(
        sandbox.spark, [partial(get_table_state, table) for table in SALES_TABLES]
    )
