"""Table mapping model: the raw source table, the target lake table and their column mappings."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, replace

from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeward.errors import MappingError
from lakeward.mapping.types import ColumnType
from lakeward.sqltext import identifier

# Default formats, used when none is set on the column, the table or the call.
DEFAULT_DATETIME_FORMAT = "YYYYMMdd HH.mm.ss"
DEFAULT_DATE_FORMAT = "YYYYMMdd"
DEFAULT_FIELD_DELIMITER = "|"

# Any file or folder name that Spark does not treat as hidden.
VISIBLE_NAME_PATTERN = r"[^_./][^/]*"

ROW_NUMBER = "row_num"
BAD_LINE_FLAG = "is_bad"
DEDICATED_TASK_FLAG = "has_own_task"
ARRIVAL_ORDER = ("arrived_at", "file_path", "byte_offset")
SOURCE_POSITION = (
    StructType().add("file_path", StringType()).add("byte_offset", LongType())
)

_JSON_KEY_PREFIX = "$."
_ROW_NUMBER_PATTERN = re.compile(rf"\b{ROW_NUMBER}\b", re.IGNORECASE)
_SKIP_HEADER_PATTERN = re.compile(rf"\s*{ROW_NUMBER}\s*>\s*1\s*", re.IGNORECASE)


@dataclass(frozen=True)
class LoadOptions:
    """Parsing formats and the row filter, configurable per table or per call."""

    datetime_format: str | None = None
    date_format: str | None = None
    decimal_format: str | None = None
    where_condition: str | None = None

    def __post_init__(self) -> None:
        self.complete(ColumnType("timestamp"))
        self.complete(ColumnType("date"))

    def over(self, defaults: LoadOptions) -> LoadOptions:
        """Return a copy with unset options taken from ``defaults``. Filters are never combined."""
        return LoadOptions(
            *(own or other for own, other in zip(astuple(self), astuple(defaults)))
        )

    def complete(self, column_type: ColumnType) -> ColumnType:
        """Fill in a type's missing format from these options, falling back to the default."""
        formats = {
            "timestamp": self.datetime_format or DEFAULT_DATETIME_FORMAT,
            "date": self.date_format or DEFAULT_DATE_FORMAT,
            "decimal": self.decimal_format,
        }
        return replace(
            column_type, format=column_type.format or formats.get(column_type.kind)
        )


@dataclass(frozen=True)
class ColumnMapping:
    """One lake column, read from a raw ``field`` or from a Spark SQL ``formula`` over all fields.

    ``key`` and ``nullable`` declare post-load checks. They are not enforced during the load.
    """

    name: str
    type: ColumnType
    field: str
    formula: str | None = None
    key: bool = False
    nullable: bool = False
    description: str = ""


@dataclass(frozen=True)
class RawTable:
    """Delimited or JSON Lines files under one location, with all fields read as strings.

    ``folder`` is the location relative to the raw zone. ``partitions`` holds the lake column name
    of each folder level; with ``bare_folders`` paths look like ``2024/03``, not ``year=2024/...``.
    A file is unexpected (a *stray*) if its path does not match that layout and ``name_pattern``.
    ``padded_calendar`` also requires a four-digit year and two-digit month, day, hour and minute.
    """

    schema: str
    name: str
    location: str
    folder: str
    fields: tuple[str, ...]
    partitions: tuple[str, ...] = ()
    is_json: bool = False
    delimiter: str = DEFAULT_FIELD_DELIMITER
    bare_folders: bool = False
    compression: str = "none"
    name_pattern: str = VISIBLE_NAME_PATTERN
    padded_calendar: bool = False

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return raw_partition_columns(self.partitions, self.bare_folders)

    @property
    def identifier(self) -> str:
        """Identifier of the catalog view that exposes the parsed fields."""
        return identifier(self.schema, self.name)

    @property
    def lines_identifier(self) -> str:
        """Identifier of the underlying external text table, where partitions are registered."""
        return identifier(self.schema, f"{self.name}__lines")


@dataclass(frozen=True)
class LakeTable:
    """An external Parquet table with typed data columns followed by string partition columns."""

    schema: str
    name: str
    location: str
    data_fields: tuple[StructField, ...]
    partitions: tuple[str, ...] = ()

    @property
    def identifier(self) -> str:
        return identifier(self.schema, self.name)

    @property
    def data_columns(self) -> list[str]:
        return [field.name for field in self.data_fields]

    @property
    def columns(self) -> list[str]:
        return [*self.data_columns, *self.partitions]

    @property
    def struct(self) -> StructType:
        partition_fields = (StructField(name, StringType()) for name in self.partitions)
        return StructType([*self.data_fields, *partition_fields])

    def with_fields(self, *fields: StructField) -> LakeTable:
        """Return a copy with additional data columns, such as each row's source position."""
        return replace(self, data_fields=(*self.data_fields, *fields))

    def companion(self, suffix: str) -> LakeTable:
        """Return a table with the same columns and partitions, and a suffixed name and location."""
        return replace(
            self, name=f"{self.name}__{suffix}", location=f"{self.location}__{suffix}"
        )


@dataclass(frozen=True)
class TableMapping:
    """Mapping from one raw table to one lake table, validated in isolation on construction."""

    flow: str
    name: str
    raw: RawTable
    columns: tuple[ColumnMapping, ...]
    lake_schema: str
    lake_location: str
    options: LoadOptions = LoadOptions()
    remove_quotes: str | None = None
    tolerate_bad_lines: bool = False
    description: str = ""
    tags: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if error := next(self._problems(), None):
            raise MappingError(f"table {self.name}: {error}")

    def _problems(self) -> Iterator[str]:
        if not self.columns:
            yield "it has no columns"
        names = [*self.column_names, *self.partitions]
        for name in (
            self.name,
            self.raw.name,
            self.raw.schema,
            self.lake_schema,
            *names,
        ):
            if not re.fullmatch(r"\w+", name):
                yield f"the name {name!r} may hold only letters, digits and underscores"
        for name, count in Counter(names).items():
            if count > 1:
                yield f"the column name {name!r} is repeated"
        reserved = reserved_fields(self.raw.partition_columns)
        for column in self.columns:
            if column.field in reserved or column.field not in self.raw.fields:
                yield f"{column.field!r} cannot be the source of {column.name}"
            if (
                not (column.formula or column.type.is_array)
                and column.field in self.array_fields
            ):
                yield f"{column.field!r} is read both as an array and as a single value"
        if self.raw.identifier == self.lake.identifier:
            yield "its raw and lake tables have the same name"
        if folders_overlap(self.raw.location, self.lake_location):
            yield "its raw and lake locations overlap"

    @property
    def partitions(self) -> tuple[str, ...]:
        return self.raw.partitions

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def key(self) -> list[str]:
        return [column.name for column in self.columns if column.key]

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.columns if not column.nullable]

    @property
    def array_fields(self) -> set[str]:
        return {c.field for c in self.columns if c.type.is_array and not c.formula}

    @property
    def lake(self) -> LakeTable:
        fields = tuple(
            StructField(column.name, column.type.spark_type) for column in self.columns
        )
        return LakeTable(
            self.lake_schema, self.name, self.lake_location, fields, self.partitions
        )

    @property
    def uses_row_number(self) -> bool:
        """Whether a formula or the filter references ``row_num``, which is expensive to compute."""
        expressions = (
            self.options.where_condition,
            *(column.formula for column in self.columns),
        )
        return any(_ROW_NUMBER_PATTERN.search(expr) for expr in expressions if expr)

    @property
    def only_skips_header(self) -> bool:
        """Whether ``row_num > 1`` is the entire filter and the only use of the row number."""
        header_match = _SKIP_HEADER_PATTERN.fullmatch(
            self.options.where_condition or ""
        )
        return bool(header_match) and not self.with_condition(None).uses_row_number

    def require_key(self) -> list[str]:
        """Return the key columns, raising ``MappingError`` if none are declared."""
        if not self.key:
            raise MappingError(f"table {self.name} declares no key column")
        return self.key

    def type_of(self, column: ColumnMapping) -> ColumnType:
        """Return the column's type with its format resolved against this table's options."""
        return self.options.complete(column.type)

    def with_call_options(self, call_options: LoadOptions | None) -> TableMapping:
        """Merge in per-call options. The table's own options take precedence."""
        return (
            replace(self, options=self.options.over(call_options))
            if call_options
            else self
        )

    def with_condition(self, condition: str | None) -> TableMapping:
        return replace(self, options=replace(self.options, where_condition=condition))


def reserved_fields(partition_columns: Iterable[str]) -> set[str]:
    """Return the metadata and partition column names that raw fields cannot use."""
    source_metadata = (*ARRIVAL_ORDER, "file_bytes", "split_start", DEDICATED_TASK_FLAG)
    return {"", ROW_NUMBER, BAD_LINE_FLAG, *source_metadata, *partition_columns}


def json_field(key: str, partition_columns: Iterable[str]) -> str:
    """Return the field name for a JSON key, escaped as ``$.key`` if it could collide."""
    needs_escape = key in reserved_fields(partition_columns) or key.startswith(
        _JSON_KEY_PREFIX
    )
    return _JSON_KEY_PREFIX + key if needs_escape else key


def json_key(field: str) -> str:
    """Return the JSON key for a field name. Inverse of :func:`json_field`."""
    return field.removeprefix(_JSON_KEY_PREFIX)


def raw_partition_columns(
    partitions: tuple[str, ...], is_positional: bool
) -> tuple[str, ...]:
    """Return a raw table's partition column names, using ``partition_N`` for positional layouts."""
    return (
        tuple(f"partition_{i}" for i in range(len(partitions)))
        if is_positional
        else partitions
    )


def folders_overlap(first: str, second: str) -> bool:
    """Return whether two locations are the same folder or one is nested inside the other."""
    shorter, longer = sorted((f"{first}/", f"{second}/"), key=len)
    return longer.startswith(shorter)
