"""Column data types supported in table mappings."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from lakeward.errors import MappingError
from lakeward.mapping.patterns import TimePattern

# Defaults for columns that do not declare a length.
DEFAULT_TEXT_WIDTH = 255
DEFAULT_DECIMAL_DIGITS = "18,2"

# Named formats, which are not parsed as patterns.
SAP_DECIMALS = "sap"
EPOCH_SECONDS = "unixtime"
EPOCH_MILLISECONDS = "unixtime_ms"

INTEGER_KINDS = ("tinyint", "smallint", "integer", "bigint")
FLOATING_KINDS = ("float", "double")
TEXT_KINDS = ("char", "varchar")
ARRAY_KINDS = ("array<char>", "array<varchar>")
TIME_KINDS = ("date", "timestamp")

_TYPE_ALIASES = {"real": "float", "double precision": "double"}
_MAX_DECIMAL_PRECISION = 38
_SPARK_TYPES = {
    "boolean": BooleanType(),
    "tinyint": ByteType(),
    "smallint": ShortType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "char": StringType(),
    "varchar": StringType(),
    "array<char>": ArrayType(StringType()),
    "array<varchar>": ArrayType(StringType()),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
}


@dataclass(frozen=True)
class ColumnType:
    """A declared column type and the parameters needed to parse strings into it.

    ``width`` is the string length in characters or the decimal precision. ``format`` is a datetime
    pattern, an epoch unit, or ``sap`` for a decimal.
    """

    kind: str
    width: int | None = None
    scale: int | None = None
    format: str | None = None

    def __post_init__(self) -> None:
        if self.kind != "decimal" and self.kind not in _SPARK_TYPES:
            raise MappingError(f"unknown data type {self.kind!r}")
        if self.kind in TIME_KINDS and self.format and not self.is_epoch:
            TimePattern.parse(self.format)

    @classmethod
    def declared(cls, data_type: str, length: object = None) -> ColumnType:
        """Parse ``data_type`` and ``length`` (a width, precision and scale, or datetime format)."""
        kind = data_type.strip().lower()
        kind = _TYPE_ALIASES.get(kind, kind)
        if kind in TEXT_KINDS + ARRAY_KINDS:
            return cls(kind, _parse_text_width(length or DEFAULT_TEXT_WIDTH))
        if kind == "decimal":
            return cls(
                kind, *_parse_precision_and_scale(length or DEFAULT_DECIMAL_DIGITS)
            )
        if kind in TIME_KINDS and length:
            return cls(kind, format=str(length))
        return cls(kind)

    @property
    def length(self) -> str | None:
        """The ``length`` setting for this type in a column definition."""
        if self.kind == "decimal":
            return f"{self.width},{self.scale}"
        return str(self.width) if self.width else self.format

    @property
    def spark_type(self) -> DataType:
        if self.kind == "decimal":
            return DecimalType(self.width, self.scale)
        return _SPARK_TYPES[self.kind]

    @property
    def is_text(self) -> bool:
        return self.kind in TEXT_KINDS

    @property
    def is_array(self) -> bool:
        return self.kind in ARRAY_KINDS

    @property
    def is_padded(self) -> bool:
        return self.kind in ("char", "array<char>")

    @property
    def is_epoch(self) -> bool:
        return self.kind == "timestamp" and self.format in (
            EPOCH_SECONDS,
            EPOCH_MILLISECONDS,
        )


def _parse_text_width(length: object) -> int:
    if not re.fullmatch(r"\s*0*[1-9][0-9]*\s*", str(length)):
        raise MappingError(f"a text width is a positive number, not {length!r}")
    return int(str(length))


def _parse_precision_and_scale(length: object) -> tuple[int, int]:
    """Parse ``18,2``, ``18.2`` (as spreadsheets tend to store it) or plain ``18``."""
    match = re.fullmatch(r"\s*([0-9]+)\s*(?:[.,]\s*([0-9]+)\s*)?", str(length))
    if match:
        precision = int(match[1])
        scale = int(match[2] or 0)
        if max(scale, 1) <= precision <= _MAX_DECIMAL_PRECISION:
            return precision, scale
    raise MappingError(
        f"decimal digits look like {DEFAULT_DECIMAL_DIGITS!r}, not {length!r}"
    )
