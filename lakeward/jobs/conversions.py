"""Jobs that apply a single load step to an entire feed and show the result for each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeward.functions import numbers, text, times
from lakeward.jobs.feeds import EVENTS, ORDERS, POSTINGS, READINGS, Feeds
from lakeward.mapping.types import FLOATING_KINDS, INTEGER_KINDS
from lakeward.operators import row_numbers

_POSITION_COLUMNS = ("file_path", "byte_offset")

_OPEN_ORDERS_2024_FILTER = (
    "row_num > 1 and col3 in ('O', 'P') and col5 >= '20240101' and col4 not like '%-'"
)


def file_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers within each order file of any size, including misplaced files."""
    lines = Feeds(spark, data_dir).lines(ORDERS)
    return row_numbers.add_file_row_number(lines).select(*_POSITION_COLUMNS, "row_num")


def clean_and_filter_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove quotes from the order fields, then filter rows on the cleaned values."""
    feeds = Feeds(spark, data_dir)
    feeds.amend(ORDERS, remove_quotes='"', where_condition=_OPEN_ORDERS_2024_FILTER)
    return feeds.records(ORDERS).select(
        "file_path", "row_num", *feeds.mapping(ORDERS).raw.fields
    )


def cast_number_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the meter pulse field to each integer, floating-point and boolean type for comparison."""
    pulses = col("col5")
    return (
        Feeds(spark, data_dir)
        .fields(READINGS)
        .select(
            *_POSITION_COLUMNS,
            pulses.alias("raw_text"),
            *(
                numbers.cast_integer(pulses, kind).alias(f"as_{kind}")
                for kind in INTEGER_KINDS
            ),
            *(
                numbers.cast_floating(pulses, kind).alias(f"as_{kind}")
                for kind in FLOATING_KINDS
            ),
            numbers.cast_boolean(pulses).alias("as_boolean"),
        )
    )


def parse_decimal_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ledger amounts as plain, SAP and low-precision SAP decimals."""
    amount = col("col4")
    return (
        Feeds(spark, data_dir)
        .fields(POSTINGS)
        .select(
            *_POSITION_COLUMNS,
            amount.alias("raw_text"),
            numbers.cast_decimal(amount, 18, 2).alias("plain_amount"),
            numbers.parse_sap_decimal(amount, 18, 2).alias("sap_amount"),
            numbers.parse_sap_decimal(amount, 5, 2).alias("sap_narrow"),
        )
    )


def cast_bounded_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ledger memos to ``varchar(10)``, ``char(10)`` and the default width."""
    memo = col("col12")
    return (
        Feeds(spark, data_dir)
        .fields(POSTINGS)
        .select(
            *_POSITION_COLUMNS,
            text.cast_bounded_string(memo, 10).alias("as_varchar"),
            text.cast_bounded_string(memo, 10, fixed=True).alias("as_char"),
            text.cast_bounded_string(memo).alias("as_default"),
        )
    )


def cast_string_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove ``#`` from event tags and cast them to ``varchar(5)`` and ``char(5)`` arrays."""
    feeds = Feeds(spark, data_dir)
    feeds.amend(EVENTS, remove_quotes="#")
    tags = col("tags")
    return feeds.records(EVENTS).select(
        *_POSITION_COLUMNS,
        text.cast_string_array(tags, 5).alias("varchar_tags"),
        text.cast_string_array(tags, 5, fixed=True).alias("char_tags"),
    )


def parse_datetime_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ledger posting time with each pattern its source systems have used."""
    posted_at = col("col7")
    return (
        Feeds(spark, data_dir)
        .fields(POSTINGS)
        .select(
            *_POSITION_COLUMNS,
            posted_at.alias("raw_text"),
            times.parse_timestamp(posted_at).alias("default_ts"),
            times.parse_timestamp(posted_at, "YYYY-MM-dd HH:mm:ss").alias("iso_ts"),
            times.parse_timestamp(posted_at, "YYYY-MM-dd'T'HH:mm:ss.SSSZZ").alias(
                "zoned_ts"
            ),
            times.parse_date(posted_at).alias("default_date"),
            times.parse_date(posted_at, "dd-MMM-YYYY").alias("named_date"),
            times.parse_date(posted_at, "YYYYMMdd HH.mm.ss").alias("day_of_ts"),
        )
    )


def parse_epoch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event times as both epoch seconds and milliseconds, since sources mix the units."""
    epoch = col("ts")
    return (
        Feeds(spark, data_dir)
        .fields(EVENTS)
        .select(
            *_POSITION_COLUMNS,
            times.parse_unixtime(epoch).alias("from_seconds"),
            times.parse_unixtime_ms(epoch).alias("from_millis"),
        )
    )
