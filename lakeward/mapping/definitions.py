"""Parse table definitions from a project file and apply their defaults."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any

from lakeward.errors import MappingError
from lakeward.mapping.tables import (
    DEFAULT_FIELD_DELIMITER,
    VISIBLE_NAME_PATTERN,
    ColumnMapping,
    LoadOptions,
    RawTable,
    TableMapping,
    json_field,
    raw_partition_columns,
)
from lakeward.mapping.types import ColumnType

Definition = Mapping[str, Any]

# Case-insensitive flag values parsed as true. Anything else is false.
TRUE_FLAGS = ("yes", "y", "true", "t", "si", "1")

# Values of partitions_style: Hive-style (year=2024/month=03) or positional (2024/03) folders.
HIVE_LAYOUT = "hive"
POSITIONAL_LAYOUT = "non-hive"

_OPTION_SETTINGS = tuple(option.name for option in fields(LoadOptions))
_TABLE_SETTINGS = (
    *_OPTION_SETTINGS,
    "columns",
    "compression_type",
    "description",
    "exclude_table",
    "field_delimiter",
    "name_pattern",
    "padded_calendar",
    "partitions",
    "partitions_style",
    "remove_quotes",
    "source_filename",
    "source_format",
    "source_location",
    "source_schema",
    "source_table",
    "tags",
    "target_location",
    "target_schema",
    "target_table",
    "tolerate_bad_lines",
    "use_source_name",
)
_COLUMN_SETTINGS = (
    "data_type",
    "description",
    "index",
    "key",
    "length",
    "new_name",
    "nullable",
    "source_name",
)


@dataclass(frozen=True)
class Zones:
    """Storage roots and catalog schemas for a project's raw and lake zones."""

    raw_root: str = "raw"
    lake_root: str = "lake"
    raw_schema: str = "raw"
    lake_schema: str = "lake"


def parse_flag(value: object) -> bool:
    return str(value).strip().lower() in TRUE_FLAGS


def flow_table_name(flow: str, table: str) -> str:
    """Return the lower-case table name, prefixed with the flow name."""
    return f"{flow}_{table.strip().lower().removeprefix(f'{flow}_')}"


def target_name(flow: str, definition: Definition) -> str:
    if not definition.get("target_table"):
        raise MappingError(f"flow {flow}: every table needs a target_table")
    return flow_table_name(flow, definition["target_table"])


def reject_unknown_settings(
    definition: Definition, allowed: Collection[str], context: str
) -> None:
    """Raise on unknown settings so that a typo cannot silently fall back to a default."""
    if unknown := sorted(set(definition) - set(allowed)):
        raise MappingError(f"{context}: unknown settings {unknown}")


def define_table(
    flow: str, definition: Definition, zones: Zones = Zones()
) -> TableMapping:
    """Build a validated mapping from a table definition. See the README for the settings."""
    flow = flow.lower()
    name = target_name(flow, definition)
    reject_unknown_settings(definition, _TABLE_SETTINGS, f"table {name}")
    columns = _build_column_mappings(name, definition)
    return TableMapping(
        flow=flow,
        name=name,
        raw=_build_raw_table(flow, name, definition, zones, columns),
        columns=columns,
        lake_schema=definition.get("target_schema") or zones.lake_schema,
        lake_location=_location(
            definition.get("target_location"), zones.lake_root, flow, name
        ),
        options=LoadOptions(
            **{key: definition.get(key) or None for key in _OPTION_SETTINGS}
        ),
        remove_quotes=definition.get("remove_quotes") or None,
        tolerate_bad_lines=parse_flag(definition.get("tolerate_bad_lines")),
        description=definition.get("description") or f"{flow} - {name}",
        tags=_words(definition.get("tags"), separator=None),
    )


def _is_json(definition: Definition) -> bool:
    return str(definition.get("source_format")).lower() == "json"


def _parse_partitions(definition: Definition) -> tuple[str, ...]:
    return tuple(map(str.lower, _words(definition.get("partitions"), separator=",")))


def _build_column_mappings(
    table: str, definition: Definition
) -> tuple[ColumnMapping, ...]:
    is_json = _is_json(definition)
    has_formulas = parse_flag(definition.get("use_source_name")) and not is_json
    is_positional = definition.get("partitions_style") == POSITIONAL_LAYOUT
    reserved = raw_partition_columns(_parse_partitions(definition), is_positional)
    columns = []
    for spec in definition.get("columns", ()):
        reject_unknown_settings(spec, _COLUMN_SETTINGS, f"a column of {table}")
        if "source_name" in spec and not (spec["source_name"] or "").strip():
            continue
        if not spec.get("new_name") or not spec.get("data_type"):
            raise MappingError(
                f"table {table}: column {dict(spec)} needs new_name and data_type"
            )
        source = spec.get("source_name", spec["new_name"]).strip()
        columns.append(
            ColumnMapping(
                name=spec["new_name"].strip().lower(),
                type=ColumnType.declared(spec["data_type"], spec.get("length")),
                field=(
                    json_field(source.lower(), reserved)
                    if is_json
                    else f"col{len(columns) + 1}"
                ),
                formula=source if has_formulas and "source_name" in spec else None,
                key=parse_flag(spec.get("key")),
                nullable=parse_flag(spec.get("nullable")),
                description=spec.get("description") or "",
            )
        )
    return tuple(columns)


def _build_raw_table(
    flow: str,
    table: str,
    definition: Definition,
    zones: Zones,
    columns: Sequence[ColumnMapping],
) -> RawTable:
    layout = definition.get("partitions_style") or HIVE_LAYOUT
    if layout not in (HIVE_LAYOUT, POSITIONAL_LAYOUT):
        raise MappingError(f"table {table}: unknown partitions_style {layout!r}")
    source_name = definition.get("source_table") or _file_stem(
        definition.get("source_filename")
    )
    name = flow_table_name(flow, source_name or table)
    location = _location(definition.get("source_location"), zones.raw_root, flow, name)
    return RawTable(
        schema=definition.get("source_schema") or zones.raw_schema,
        name=name,
        location=location,
        folder=location.removeprefix(zones.raw_root.rstrip("/") + "/"),
        fields=_resolve_raw_fields(definition, columns),
        partitions=_parse_partitions(definition),
        is_json=_is_json(definition),
        delimiter=definition.get("field_delimiter") or DEFAULT_FIELD_DELIMITER,
        bare_folders=layout == POSITIONAL_LAYOUT,
        compression=definition.get("compression_type") or "none",
        name_pattern=definition.get("name_pattern") or VISIBLE_NAME_PATTERN,
        padded_calendar=parse_flag(definition.get("padded_calendar")),
    )


def _resolve_raw_fields(
    definition: Definition, columns: Sequence[ColumnMapping]
) -> tuple[str, ...]:
    """Return the mapped JSON fields, or enough ``colN`` fields for all columns and expressions."""
    if _is_json(definition):
        return tuple(dict.fromkeys(column.field for column in columns))
    expressions = (
        definition.get("where_condition"),
        *(column.formula for column in columns),
    )
    positions = re.findall(
        r"(?i)\bcol([0-9]{1,4})\b", " ".join(filter(None, expressions))
    )
    return tuple(
        f"col{i + 1}" for i in range(max([len(columns), *map(int, positions)]))
    )


def _file_stem(file_pattern: str | None) -> str:
    """Return a file pattern's constant part: ``open_items`` for ``open-items_{{day}}*.csv``."""
    strip_pattern = r"\{\{.*?\}\}|[*?]|\..*"
    return re.sub(strip_pattern, "", file_pattern or "").replace("-", "_").strip("_ ")


def _location(override: str | None, root: str, flow: str, table: str) -> str:
    default = f"{root.rstrip('/')}/{flow}/{table.removeprefix(f'{flow}_')}"
    return (override or default).rstrip("/")


def _words(value: str | Iterable[str] | None, separator: str | None) -> tuple[str, ...]:
    items = value.split(separator) if isinstance(value, str) else value or ()
    return tuple(item.strip() for item in items if item.strip())
