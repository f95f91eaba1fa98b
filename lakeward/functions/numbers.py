"""Parse numbers and booleans, returning null for invalid input.

Spark's built-in casts accept values that are not valid in an extract (``1d``, ``0x1p3``, ``inf``,
``yes``, non-ASCII digits), so each cast is guarded by a format check. The check also avoids the
cost of Spark constructing an exception for every invalid value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    endswith,
    left,
    length,
    lit,
    lower,
    replace,
    rlike,
    when,
)

ASCII_WHITESPACE = " \t\n\x0b\f\r"

TRUE_VALUES = ("true", "t", "1")
FALSE_VALUES = ("false", "f", "0")

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "integer": 32}
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?\d++"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return rlike(text, lit(rf"\A\s*+(?:{pattern})\s*+\z"))


def cast_integer(text: Column, kind: str = "bigint") -> Column:
    """Parse optionally signed digits as a ``tinyint``, ``smallint``, ``integer`` or ``bigint``."""
    value = when(_matches_pattern(text, r"[+-]?\d++"), text.try_cast("bigint"))
    if kind == "bigint":
        return value
    limit = 2 ** (_INTEGER_BITS[kind] - 1)
    return when(value.between(-limit, limit - 1), value.try_cast(kind))


def cast_floating(text: Column, kind: str = "double") -> Column:
    """Parse to the nearest ``float`` or ``double``. ``NaN`` and infinities are accepted."""
    pattern = rf"{_MANTISSA}(?:{_EXPONENT})?|NaN|-?Infinity"
    return when(_matches_pattern(text, pattern), text.try_cast(kind))


def cast_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Parse an exact decimal, rounding half away from zero. Return null on overflow."""
    decimal_type = f"decimal({precision},{scale})"
    value = text.try_cast(decimal_type)
    # Rescaling a number like 1e-999999999 would take minutes or throw, even inside try_cast.
    magnitude = F.abs(text.try_cast("double"))
    scientific = when(magnitude < 1e-40, lit(0).cast(decimal_type)).when(
        magnitude < 1e40, value
    )
    return when(_matches_pattern(text, _MANTISSA), value).when(
        _matches_pattern(text, _MANTISSA + _EXPONENT), scientific
    )


def normalize_sap_number(text: Column) -> Column:
    """Rewrite ``1.234,56-`` as ``-1234.56``. Every period is treated as a thousands separator."""
    unsigned = btrim(left(text, length(text) - 1), lit(ASCII_WHITESPACE))
    signed = when(endswith(text, lit("-")), concat(lit("-"), unsigned)).otherwise(text)
    return replace(replace(signed, lit(".")), lit(","), lit("."))


def parse_sap_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Parse a decimal with a decimal comma, period thousands separators and a trailing minus."""
    return cast_decimal(normalize_sap_number(text), precision, scale)


def format_sap_decimal(value: Column) -> Column:
    """Format a decimal with a decimal comma, no grouping and a trailing minus: ``1234,50-``."""
    digits = replace(F.abs(value).try_cast("string"), lit("."), lit(","))
    return when(value < 0, concat(digits, lit("-"))).otherwise(digits)


def cast_boolean(text: Column) -> Column:
    """Parse ``true``, ``t``, ``1``, ``false``, ``f`` or ``0``, ignoring case, without trimming."""
    lowered = lower(text)
    return when(lowered.isin(*TRUE_VALUES), True).when(
        lowered.isin(*FALSE_VALUES), False
    )
