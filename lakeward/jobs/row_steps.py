"""Jobs that run a load up to a given step, to inspect that step's output for a feed.

The type conversion jobs list each distinct raw value of a column with its parsed value and count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.jobs.feeds import CUSTOMERS, EVENTS, ORDERS, POSTINGS, READINGS, Feeds
from lakeward.operators import transform
from lakeward.plans.typed import typed_rows
from lakeward.profiling.losses import spellings
from lakeward.sources import lake
from lakeward.sources.line_tables import summarize_files, filter_table_lines

_POSITION_COLUMNS = ("file_path", "byte_offset")

_PULSE_FORMULAS = [
    {"new_name": "meter_id", "data_type": "bigint", "source_name": "col1"},
    {
        "new_name": "seconds_per_pulse",
        "data_type": "double",
        "source_name": "900 / int(col5)",
    },
    {
        "new_name": "started_at",
        "data_type": "timestamp",
        "length": "unixtime",
        "source_name": "bigint(col2) - 900",
    },
]


def filter_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored March orders of all years, using a slice with no year specified."""
    orders_df = Feeds(spark, data_dir).snapshot(ORDERS)
    return lake.filter_partition(
        orders_df, ["year", "month"], {"year": None, "month": 3}
    )


def remove_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of every customer line, including headers, with double quotes removed."""
    feeds = Feeds(spark, data_dir)
    fields = feeds.mapping(CUSTOMERS).raw.fields
    return transform.remove_quotes(feeds.fields(CUSTOMERS), '"', fields).select(
        *_POSITION_COLUMNS, *fields
    )


def empty_array_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event tags as passed to a filter condition: untruncated arrays, or null if empty."""
    return Feeds(spark, data_dir).records(EVENTS).select(*_POSITION_COLUMNS, "tags")


def filter_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of the meter lines after the filter condition drops comment lines."""
    feeds = Feeds(spark, data_dir)
    mapping = feeds.mapping(READINGS)
    filtered_df = transform.filter_where(
        feeds.fields(READINGS), mapping.options.where_condition
    )
    return filtered_df.select(*_POSITION_COLUMNS, *mapping.raw.fields)


def formula_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each 15-minute interval's start time and seconds per pulse (null if no pulses)."""
    feeds = Feeds(spark, data_dir)
    feeds.amend(READINGS, use_source_name=True, columns=_PULSE_FORMULAS)
    return typed_rows(
        feeds.lines(READINGS), feeds.mapping(READINGS), keep=_POSITION_COLUMNS
    )


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filtered order lines with lake column names, before type casting."""
    feeds = Feeds(spark, data_dir)
    return transform.map_columns(feeds.records(ORDERS), feeds.mapping(ORDERS))


def partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each meter file's lake partition from its positional partition directories."""
    feeds = Feeds(spark, data_dir)
    raw_table = feeds.mapping(READINGS).raw
    files_df = filter_table_lines(summarize_files(feeds.lines(READINGS)), raw_table)
    return files_df.select(
        "file_path", "line_count", *transform.partition_columns(raw_table)
    )


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast posting tax codes to 8-bit integers."""
    return _count_raw_values(spark, data_dir, POSTINGS, "tax_code")


def cast_floating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast meter energy readings to doubles."""
    return _count_raw_values(spark, data_dir, READINGS, "energy")


def cast_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the postings' cleared flags to booleans."""
    return _count_raw_values(spark, data_dir, POSTINGS, "cleared")


def cast_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast customer credit limits to plain decimals."""
    return _count_raw_values(spark, data_dir, CUSTOMERS, "credit_limit")


def parse_sap_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse posting quantities as SAP decimals with a scale of three."""
    return _count_raw_values(spark, data_dir, POSTINGS, "quantity")


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse customer change timestamps with zone offsets and convert them to UTC."""
    return _count_raw_values(spark, data_dir, CUSTOMERS, "changed_at")


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse customer start dates with one- or two-digit days and months."""
    return _count_raw_values(spark, data_dir, CUSTOMERS, "since")


def parse_unixtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse meter reading timestamps from Unix epoch seconds."""
    return _count_raw_values(spark, data_dir, READINGS, "read_at")


def parse_unixtime_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event timestamps from Unix epoch milliseconds."""
    return _count_raw_values(spark, data_dir, EVENTS, "ts")


def _count_raw_values(
    spark: SparkSession, data_dir: str, table: str, column: str
) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return spellings(feeds.records(table), feeds.mapping(table), column)
