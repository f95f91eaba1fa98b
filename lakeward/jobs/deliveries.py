"""Jobs that profile delivered files and assess their impact on the lake before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeward import storage
from lakeward.jobs.feeds import (
    CUSTOMERS,
    EVENTS,
    ORDER_HEADER,
    ORDERS,
    POSTINGS,
    READINGS,
    SALES_TABLES,
    Feeds,
    Sandbox,
)
from lakeward.operators.totals import union_by_name
from lakeward.profiling import (
    comparison,
    deliveries,
    field_names,
    keys,
    raw_zone,
    resends,
)
from lakeward.sources.line_tables import filter_table_lines

_TRAINING_YEAR = "2023"


def inventory_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each raw table by slice, including the volume of data in paths no load reads."""
    feeds = Feeds(spark, data_dir)
    return union_by_name(
        raw_zone.build_inventory(feeds.lines(table), feeds.mapping(table))
        for table in (*SALES_TABLES, EVENTS, READINGS)
    )


def find_merged_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter sites whose long names collide on the same lake partition value."""
    feeds = Feeds(spark, data_dir)
    return raw_zone.find_partition_collisions(
        feeds.lines(READINGS), feeds.mapping(READINGS).raw
    )


def audit_file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each order file's header and field counts against the positional mapping."""
    feeds = Feeds(spark, data_dir)
    return raw_zone.profile_file_structure(
        feeds.lines(ORDERS), feeds.mapping(ORDERS), ORDER_HEADER
    )


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order files that exactly duplicate an earlier file under another name or month."""
    feeds = Feeds(spark, data_dir)
    return resends.find_duplicate_files(feeds.lines(ORDERS), feeds.mapping(ORDERS).raw)


def approx_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate pairs of order files, which share most of their lines."""
    feeds = Feeds(spark, data_dir)
    return resends.find_near_duplicate_files(
        feeds.lines(ORDERS), feeds.mapping(ORDERS).raw, all_pairs=True
    )


def find_slice_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily event slices that are missing or have unusually low or high volume."""
    feeds = Feeds(spark, data_dir)
    return raw_zone.slice_gaps(feeds.lines(EVENTS), feeds.mapping(EVENTS).raw)


def reconcile_raw_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month of orders in the lake with what its raw files would load now."""
    feeds = Feeds(spark, data_dir)
    lines = feeds.lines(ORDERS)
    lake_df = feeds.snapshot(ORDERS)
    return comparison.reconcile(lines, lake_df, feeds.mapping(ORDERS), amount="total")


def diff_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that loading the delivered snapshot would insert, delete or update."""
    feeds = Feeds(spark, data_dir)
    lake_df = feeds.snapshot(CUSTOMERS)
    incoming_df = feeds.typed(CUSTOMERS)
    return comparison.diff_by_key(lake_df, incoming_df, feeds.mapping(CUSTOMERS))


def approx_reload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the drift a reload would cause in each month's distribution of order totals."""
    feeds = Feeds(spark, data_dir)
    lake_df = feeds.snapshot(ORDERS)
    incoming_df = feeds.typed(ORDERS)
    return comparison.amount_drift(
        lake_df, incoming_df, amount="total", by=["year", "month"]
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers by month, by year and overall from stored summaries.

    A distinct order count far below the row count indicates a duplicate delivery.
    """
    key_columns = ["order_id", "customer_id"]
    with Sandbox(spark, data_dir) as sandbox:
        table = keys.store_key_summaries(
            sandbox.lines(ORDERS), sandbox.mapping(ORDERS), key_columns
        )
        summaries = sandbox.read_back(table)
    return keys.estimate_distinct(summaries, key_columns, table.partitions).selectExpr(
        "scope_id",
        "filled_order_id AS keyed_rows",
        "distinct_order_id AS distinct_orders",
        "distinct_customer_id AS distinct_customers",
    )


def learn_field_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a column model on 2023 orders, then predict field names for other files."""
    feeds = Feeds(spark, data_dir)
    mapping = feeds.mapping(ORDERS)
    lines = filter_table_lines(feeds.lines(ORDERS), mapping.raw)
    is_training = col("year") == _TRAINING_YEAR
    model_path = f"{storage.create_app_scratch_folder(spark, 'models')}/order_fields"
    field_names.train_field_model(
        lines.filter(is_training), mapping, ORDER_HEADER
    ).write.parquet(model_path)
    model = spark.read.schema(field_names.MODEL_SCHEMA).parquet(model_path)
    return field_names.predict_field_names(
        lines.filter(~is_training), mapping, ORDER_HEADER, model
    )


def flag_unusual_deliveries(
    spark: SparkSession, data_dir: str, baseline_fraction: float = 0.7
) -> DataFrame:
    """Rank recent files by how far they deviate from their feed's baseline profile.

    The baseline is computed from the earliest ``baseline_fraction`` of files by arrival order.
    """
    feeds = Feeds(spark, data_dir)
    profiles = storage.checkpoint(
        union_by_name(
            deliveries.profile_deliveries(feeds.lines(table), feeds.mapping(table))
            for table in (ORDERS, POSTINGS, EVENTS, READINGS)
        )
    )
    historical_df, recent_df = deliveries.split_by_arrival(profiles, baseline_fraction)
    return deliveries.rank_deliveries(
        recent_df, deliveries.compute_baseline_profiles(historical_df)
    )
