"""Transform raw fields into typed lake rows. All steps are row-wise, for batch and streaming.

Order matters: clean the fields, apply the filter, evaluate formulas, rename, and only then cast
to the target types. Filter conditions and formulas therefore operate on cleaned raw strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    to_json,
    transform,
    try_to_binary,
)
from pyspark.sql.types import ArrayType, DataType, StringType

from lakeward.errors import MappingError
from lakeward.functions.conversion import convert_to_type, parse_as_type
from lakeward.functions.json_text import json_array_sql
from lakeward.functions.text import clean_array, delete_token
from lakeward.mapping import ColumnMapping, RawTable, TableMapping
from lakeward.mapping.slices import to_stored_value
from lakeward.mapping.tables import BAD_LINE_FLAG
from lakeward.sqltext import identifier, quoted_col


def fail_on_bad_lines(records: DataFrame) -> DataFrame:
    """Fail the job at the first line that is not a single JSON object, reporting its file."""
    message = "'a line is not one JSON object in ' || file_path"
    return records.filter(f"if({BAD_LINE_FLAG}, raise_error({message}), true)")


def remove_quotes(
    records: DataFrame, token: str | None, fields: Iterable[str]
) -> DataFrame:
    """Remove every occurrence of a literal token from the given string fields."""
    if not token:
        return records
    return records.withColumns(
        {field: delete_token(quoted_col(field), token) for field in fields}
    )


def clean_fields(records: DataFrame, mapping: TableMapping) -> DataFrame:
    """Remove the mapping's quote token and parse the source fields of array columns as arrays."""
    array_fields = sorted(mapping.array_fields)
    string_fields = [field for field in mapping.raw.fields if field not in array_fields]
    records = remove_quotes(records, mapping.remove_quotes, string_fields)
    return records.withColumns(
        {name: _as_array(name, mapping.remove_quotes) for name in array_fields}
    )


def filter_where(records: DataFrame, condition: str | None) -> DataFrame:
    """Keep the records for which a Spark SQL condition is true."""
    if not condition:
        return records
    try:
        return records.filter(condition)
    except AnalysisException as error:
        raise MappingError(
            f"invalid condition {condition!r}: {_error_summary(error)}"
        ) from error


def clean_and_filter_records(records: DataFrame, mapping: TableMapping) -> DataFrame:
    """Clean raw records and apply the mapping's filter condition."""
    if BAD_LINE_FLAG in records.columns and not mapping.tolerate_bad_lines:
        records = fail_on_bad_lines(records)
    return filter_where(clean_fields(records, mapping), mapping.options.where_condition)


def formula_columns(records: DataFrame, mapping: TableMapping) -> dict[str, Column]:
    """Return formula expressions by column name. A formula yields null for rows where it fails."""
    return {
        column.name: _formula_column(records, column)
        for column in mapping.columns
        if column.formula
    }


def partition_columns(raw: RawTable) -> list[Column]:
    """Return the raw partition columns with their lake names, truncated to their lake widths."""
    return [
        to_stored_value(name, col(source)).alias(name)
        for name, source in zip(raw.partitions, raw.partition_columns)
    ]


def map_columns(
    records: DataFrame, mapping: TableMapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the uncast inputs with their lake names and order."""
    inputs = {column.name: quoted_col(column.field) for column in mapping.columns}
    inputs.update(formula_columns(records, mapping))
    # Rename after the select, so that a column alias cannot shadow a raw field in a formula.
    projected = records.select(*keep, *inputs.values(), *partition_columns(mapping.raw))
    return projected.toDF(*keep, *inputs, *mapping.partitions)


def typed_values(
    mapped: DataFrame, mapping: TableMapping, names: Sequence[str] | None = None
) -> dict[str, Column]:
    """Return cast expressions by name for all or some output columns of :func:`map_columns`."""
    return {
        column.name: _cast_column(column, mapped.schema[column.name].dataType, mapping)
        for column in mapping.columns
        if names is None or column.name in names
    }


def cast_records(
    records: DataFrame, mapping: TableMapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast filtered records to the lake schema. Invalid values become null; no row is dropped."""
    mapped = map_columns(records, mapping, keep)
    try:
        return mapped.withColumns(typed_values(mapped, mapping))
    except AnalysisException as error:
        raise MappingError(f"table {mapping.name}: {_error_summary(error)}") from error


def _as_array(name: str, token: str | None = None) -> Column:
    return clean_array(expr(json_array_sql(identifier(name))), token)


def _formula_column(records: DataFrame, column: ColumnMapping) -> Column:
    try:
        value = expr(column.formula)
        result_type = records.select(value).schema[0].dataType
        if not column.formula.isidentifier():
            value = _null_on_error(value, result_type)
            records.select(value)
    except AnalysisException as error:
        raise MappingError(
            f"invalid formula for {column.name}: {_error_summary(error)}"
        ) from error
    return value


def _null_on_error(value: Column, result_type: DataType) -> Column:
    """Wrap an expression so that evaluation errors yield null.

    Spark has no general ``try(...)``, but ``try_to_binary`` also catches errors in its argument.
    The lambda prevents common subexpressions from being evaluated earlier, outside that guard.
    """
    is_array = isinstance(result_type, ArrayType)
    text = to_json(value) if is_array else value.cast("string")
    guarded = transform(array(lit(0)), lambda _: try_to_binary(text, lit("utf-8")))
    result = guarded[0].cast("string")
    return (
        result
        if is_array or result_type.typeName() == "void"
        else result.try_cast(result_type)
    )


def _cast_column(
    column: ColumnMapping, source_type: DataType, mapping: TableMapping
) -> Column:
    value = quoted_col(column.name)
    target_type = mapping.type_of(column)
    if not target_type.is_array:
        return convert_to_type(value, source_type, target_type)
    is_string = isinstance(source_type, StringType)
    return parse_as_type(_as_array(column.name) if is_string else value, target_type)


def _error_summary(error: AnalysisException) -> str:
    return error.getMessage().strip().splitlines()[0]
