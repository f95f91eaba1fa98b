"""Build the parsing or formatting expression for a declared column type."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql.functions import floor, when, year
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lakeward.functions import numbers, times
from lakeward.functions.text import cast_bounded_string, cast_string_array
from lakeward.mapping.tables import LoadOptions
from lakeward.mapping.types import (
    EPOCH_MILLISECONDS,
    EPOCH_SECONDS,
    FLOATING_KINDS,
    INTEGER_KINDS,
    SAP_DECIMALS,
    TIME_KINDS,
    ColumnType,
)


def parse_as_type(text: Column, column_type: ColumnType) -> Column:
    """Parse a string or string array as the declared type. Invalid values become null."""
    target_type = LoadOptions().complete(column_type)
    if target_type.is_text:
        return cast_bounded_string(text, target_type.width, target_type.is_padded)
    if target_type.is_array:
        return cast_string_array(text, target_type.width, target_type.is_padded)
    if target_type.kind in INTEGER_KINDS:
        return numbers.cast_integer(text, target_type.kind)
    if target_type.kind in FLOATING_KINDS:
        return numbers.cast_floating(text, target_type.kind)
    if target_type.kind == "boolean":
        return numbers.cast_boolean(text)
    if target_type.kind == "decimal":
        if target_type.format == SAP_DECIMALS:
            return numbers.parse_sap_decimal(text, target_type.width, target_type.scale)
        return numbers.cast_decimal(text, target_type.width, target_type.scale)
    if target_type.kind == "date":
        return times.parse_date(text, target_type.format)
    if target_type.format == EPOCH_SECONDS:
        return times.parse_unixtime(text)
    if target_type.format == EPOCH_MILLISECONDS:
        return times.parse_unixtime_ms(text)
    return times.parse_timestamp(text, target_type.format)


def convert_to_type(
    value: Column, source_type: DataType, column_type: ColumnType
) -> Column:
    """Convert a scalar of any type to the declared type using the string parsing rules.

    For example, 2.9 is not a valid integer, and a number can be parsed as an epoch time. SAP
    separators apply only to string sources, and dates and timestamps convert without a pattern.
    """
    is_temporal = isinstance(source_type, DateType | TimestampType | TimestampNTZType)
    if is_temporal and column_type.kind in TIME_KINDS:
        return when(
            year(value).between(1, 9999), value.try_cast(column_type.spark_type)
        )
    if column_type.kind == "decimal" and not isinstance(source_type, StringType):
        column_type = replace(column_type, format=None)
    return parse_as_type(value.try_cast("string"), column_type)


def to_raw_value(value: Column, column_type: ColumnType) -> Column:
    """Convert a typed value to the raw representation that :func:`parse_as_type` parses.

    Decimals and pattern-formatted times become strings, and epoch times become numbers. Other
    values are left for the file format to serialize.
    """
    resolved_type = LoadOptions().complete(column_type)
    value = value.cast(resolved_type.spark_type)
    if resolved_type.kind == "decimal":
        if resolved_type.format == SAP_DECIMALS:
            return numbers.format_sap_decimal(value)
        return value.try_cast("string")
    if resolved_type.format == EPOCH_SECONDS:
        return times.epoch_seconds(value)
    if resolved_type.format == EPOCH_MILLISECONDS:
        return floor(times.epoch_seconds(value) * 1000).cast("bigint")
    if resolved_type.kind in TIME_KINDS:
        return times.format_time(value, resolved_type.format)
    return value
