"""Jobs that run one of a load's storage or catalog operations alone, as in a manual repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lakeward import storage
from lakeward.jobs.feeds import (
    CUSTOMERS,
    EVENTS,
    MARCH_2024,
    ORDERS,
    POSTINGS,
    READINGS,
    Sandbox,
)
from lakeward.mapping import RawTable
from lakeward.operators import catalog
from lakeward.plans.typed import parse_scanned_lines, typed_rows
from lakeward.sinks import lake as lake_sink
from lakeward.sinks import raw as raw_sink
from lakeward.sources.raw_files import scan_lines, scan_raw


def scan_hive_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event lines in each Hive-style daily partition, without using the catalog."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.store_raw_files(EVENTS)
        raw_table = sandbox.mapping(EVENTS).raw
        return _count_lines_per_partition(scan_lines(spark, raw_table), raw_table)


def scan_positional_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the raw meter files with positional partitions ``partition_0`` to ``partition_2``."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.store_raw_files(READINGS)
        return scan_raw(spark, sandbox.mapping(READINGS).raw)


def scan_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the March 2024 orders from the registered lake table."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(ORDERS, lake_rows=[ORDERS])
        return storage.checkpoint(sandbox.ingestion.read("sales", "orders", MARCH_2024))


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed events as gzip JSON files and read them back to show they round-trip."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.amend(EVENTS, compression_type="gzip")
        mapping = sandbox.mapping(EVENTS)
        catalog.create_raw_table(spark, mapping)
        raw_sink.land_raw(sandbox.typed(EVENTS), mapping)
        return parse_scanned_lines(scan_lines(spark, mapping.raw), mapping)


def write_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming customers to the unpartitioned master table, keeping existing rows."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(CUSTOMERS, lake_rows=[CUSTOMERS])
        lake_sink.write_lake(sandbox.typed(CUSTOMERS), sandbox.mapping(CUSTOMERS).lake)
        return sandbox.read_back(CUSTOMERS)


def overwrite_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the 2023 postings with typed rows, clearing months that have no incoming rows."""
    year_slice = {"year": 2023}
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(POSTINGS, lake_rows=[POSTINGS])
        mapping = sandbox.mapping(POSTINGS)
        typed_df = typed_rows(sandbox.lines(POSTINGS), mapping, year_slice)
        lake_sink.overwrite_partition(typed_df, mapping.lake, year_slice)
        return sandbox.read_back(POSTINGS)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the postings table with its distinct rows, e.g. after an append that ran twice."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(POSTINGS, lake_rows=[POSTINGS])
        distinct_df = sandbox.ingestion.read("sales", "postings").distinct()
        lake_sink.full_refresh(distinct_df, sandbox.mapping(POSTINGS).lake)
        return sandbox.read_back(POSTINGS)


def create_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the customer files as a raw table and read its string columns via the catalog."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.store_raw_files(CUSTOMERS)
        mapping = sandbox.mapping(CUSTOMERS)
        catalog.create_raw_table(spark, mapping)
        return storage.checkpoint(spark.table(mapping.raw.identifier))


def create_lake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the customer master table over its existing Parquet files and read it by name."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.store_lake_files(CUSTOMERS)
        mapping = sandbox.mapping(CUSTOMERS)
        catalog.create_lake_table(spark, mapping.lake, mapping)
        return storage.checkpoint(spark.table(mapping.lake.identifier))


def drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the order tables from the catalog and count the rows left in storage per month."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(ORDERS, lake_rows=[ORDERS])
        mapping = sandbox.mapping(ORDERS)
        catalog.drop_tables(spark, [mapping])
        is_registered = spark.catalog.tableExists(mapping.lake.identifier)
        return sandbox.slice_sizes(ORDERS).withColumn("registered", lit(is_registered))


def repair_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the raw meter table's positional partitions and count the lines in each."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(READINGS, raw_files=[READINGS])
        mapping = sandbox.mapping(READINGS)
        catalog.repair_partitions(spark, [mapping])
        lines = spark.table(mapping.raw.identifier)
        return storage.checkpoint(_count_lines_per_partition(lines, mapping.raw))


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load March for one site by its untruncated name, plus any site that shares its partition."""
    site_slice = {**MARCH_2024, "site": "talvessa_harbour_works_east"}
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(READINGS, raw_files=[READINGS])
        sandbox.ingestion.load("plant", "readings", site_slice)
        return sandbox.read_back(READINGS)


def _count_lines_per_partition(lines: DataFrame, raw_table: RawTable) -> DataFrame:
    return lines.groupBy(*raw_table.partition_columns).agg(
        count("*").alias("line_count")
    )
