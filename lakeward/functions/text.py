"""Truncate or pad strings and string arrays to declared widths, in Unicode code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    nullif,
    replace,
    rpad,
    substring,
    transform,
)

from lakeward.mapping.types import DEFAULT_TEXT_WIDTH


def delete_token(text: Column, token: str | None) -> Column:
    """Delete every occurrence of a literal token, such as a quote character."""
    return replace(text, lit(token)) if token else text


def cast_bounded_string(
    text: Column, width: int = DEFAULT_TEXT_WIDTH, fixed: bool = False
) -> Column:
    """Truncate to ``width`` characters and, if ``fixed``, right-pad with spaces to that width."""
    return rpad(text, width, " ") if fixed else substring(text, 1, width)


def cast_string_array(
    values: Column, width: int = DEFAULT_TEXT_WIDTH, fixed: bool = False
) -> Column:
    """Truncate or pad each element to ``width``, preserving order, duplicates and nulls."""
    return transform(values, lambda element: cast_bounded_string(element, width, fixed))


def empty_array_to_null(values: Column) -> Column:
    return nullif(values, array())


def clean_array(values: Column, token: str | None = None) -> Column:
    """Delete a token from each element and convert empty arrays to null."""
    if token:
        values = transform(values, lambda element: delete_token(element, token))
    return empty_array_to_null(values)
