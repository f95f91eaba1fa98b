"""Infer a draft table definition for an unknown feed from its raw lines.

Four aggregations run in sequence, each using the previous result: folder layout, file format,
field profiles and key discovery. Only small aggregate results are collected to the driver.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    lit,
    nullif,
    octet_length,
    percentile,
    posexplode,
    xxhash64,
)

from lakeward import storage
from lakeward.errors import LakewardError
from lakeward.functions.text import delete_token
from lakeward.mapping import ColumnType, RawTable, TableMapping, Zones, define_table
from lakeward.mapping.definitions import POSITIONAL_LAYOUT, HIVE_LAYOUT
from lakeward.mapping.slices import CALENDAR_WIDTHS
from lakeward.mapping.types import INTEGER_KINDS, SAP_DECIMALS, TEXT_KINDS, TIME_KINDS
from lakeward.operators.barrier import add_pushdown_barrier
from lakeward.operators.joins import broadcast_if_small
from lakeward.operators.row_numbers import get_first_line_positions
from lakeward.operators.transform import cast_records
from lakeward.plans.typed import parse_records
from lakeward.profiling.keys import discover_keys
from lakeward.profiling.type_inference import FieldProfile, profile_fields, text_type
from lakeward.sources.fields import NULL_MARKER, explode_json_members, split_line
from lakeward.sources.layout import matches_layout
from lakeward.sources.line_tables import summarize_files, filter_table_lines
from lakeward.sqltext import identifier

DELIMITERS = ("|", ";", "\t", ",")
QUOTE = '"'

# Minimum fraction of lines with quoted fields for quotes to be treated as syntax rather than data.
_QUOTED_RATE_THRESHOLD = 0.02
# Minimum fill rates for required and key columns, relative to the most populated field.
# Blank and truncated lines lack every field, so they do not lower any field's rate.
_REQUIRED_MIN_FILL_RATE = 0.99
_KEY_MIN_FILL_RATE = 0.9
_KEY_KINDS = (*INTEGER_KINDS, *TEXT_KINDS, *TIME_KINDS)


@dataclass(frozen=True)
class MappingDraft:
    """A table ``definition`` that can be listed under ``flow`` in a project file.

    ``losses`` describes, per column, the data loss the inferred type would cause. ``left_out``
    holds the ``file_path`` and ``line_count`` of each file that does not match the inferred layout.
    """

    flow: str
    definition: dict
    losses: dict[str, str]
    left_out: DataFrame

    def to_toml(self) -> str:
        """Render the draft as TOML to paste into a project file and review."""

        def format_settings(settings: dict) -> list[str]:
            return [
                f"{name} = {json.dumps(value, ensure_ascii=False)}"
                for name, value in settings.items()
                if name != "columns" and value not in (None, False)
            ]

        columns = (
            f"  {{ {', '.join(format_settings(c))} }},"
            for c in self.definition["columns"]
        )
        header = f"[[flows.{self.flow}]]"
        notes = [f"# {name}: {loss}" for name, loss in self.losses.items()]
        for path, line_count in self.left_out.orderBy("file_path").toLocalIterator():
            notes.append(
                f"# left out: {json.dumps(path, ensure_ascii=False)}, {line_count} lines"
            )
        return "\n".join(
            [
                header,
                *format_settings(self.definition),
                "columns = [",
                *columns,
                "]",
                *notes,
            ]
        )


def infer_mapping(lines: DataFrame, zones: Zones = Zones()) -> MappingDraft | None:
    """Infer a feed's layout, format, header, quoting, types, widths, required columns and key.

    Every field becomes a column, however sparse, and text columns are sized for their longest
    value. Returns None if no folder contains a non-hidden file or no fields are found.
    """
    levels = _profile_folder_levels(lines)
    if not levels:
        return None
    raw = _infer_layout(levels)
    unmatched_files = (
        summarize_files(lines)
        .filter(~matches_layout(raw))
        .select("file_path", "line_count")
    )
    lines = filter_table_lines(lines, raw).drop(*raw.partition_columns)
    raw, quote = _infer_format(lines, raw)
    profiles = profile_fields(_explode_field_values(lines, raw, quote))
    has_header = not raw.is_json and _has_header(profiles)
    column_profiles = _name_columns(raw, profiles, has_header)
    if not column_profiles:
        return None
    uses_sap = any(
        profile.type.format == SAP_DECIMALS for profile in column_profiles.values()
    )
    flow, settings = _table_settings(raw, quote, has_header, uses_sap, zones)
    max_filled = max(profile.filled_rows for profile in column_profiles.values())

    def build_definition(key: Collection[str]) -> dict:
        columns = []
        for name, profile in column_profiles.items():
            declared_type = _declared_type(profile, uses_sap, has_header)
            is_required = (
                name in key
                or profile.filled_rows >= max_filled * _REQUIRED_MIN_FILL_RATE
            )
            columns.append(
                {
                    "source_name": profile.field,
                    "new_name": name,
                    "data_type": declared_type.kind,
                    "length": declared_type.length,
                    "key": name in key,
                    "nullable": not is_required,
                }
            )
        return {**settings, "columns": columns}

    candidates = [
        name
        for name, profile in column_profiles.items()
        if profile.type.kind in _KEY_KINDS
        and profile.filled_rows >= max_filled * _KEY_MIN_FILL_RATE
    ]
    key = _infer_key(
        lines, define_table(flow, build_definition(key=()), zones), candidates
    )
    losses = {
        name: loss
        for name, profile in column_profiles.items()
        if (
            loss := _describe_losses(
                profile, _declared_type(profile, uses_sap, has_header), has_header
            )
        )
    }
    return MappingDraft(flow, build_definition(key), losses, unmatched_files)


def _infer_layout(levels: list[Row]) -> RawTable:
    """Treat constant leading folders as the table path and the remaining levels as partitions."""
    table_depth = 0
    while table_depth < len(levels) and _is_table_folder(levels[table_depth]):
        table_depth += 1
    folder = "/".join(level.least for level in levels[:table_depth])
    calendar_parts = list(CALENDAR_WIDTHS.items())
    partitions = []
    for i, level in enumerate(levels[table_depth:]):
        if level.label:
            partitions.append(level.label)
        elif calendar_parts and level.digits == calendar_parts[0][1]:
            partitions.append(calendar_parts.pop(0)[0])
        else:
            partitions.append(f"folder_{i}")
    is_positional = any(not level.label for level in levels[table_depth:])
    return RawTable(
        "", "", folder, folder, (), tuple(partitions), bare_folders=is_positional
    )


def _profile_folder_levels(lines: DataFrame) -> list[Row]:
    """Profile each folder level of the layout with the most lines."""
    files = add_pushdown_barrier(lines.groupBy("file_path").count())
    visible_files = files.filter("NOT file_path RLIKE '(^|/)[._]'")
    levels = (
        visible_files.selectExpr(
            "count", "regexp_extract_all(file_path, '([^/]*)/') AS folders"
        )
        .withColumn(
            "labels", expr("transform(folders, f -> regexp_extract(f, '^([^=]*)='))")
        )
        .select("count", "labels", posexplode("folders").alias("place", "folder"))
        .groupBy("labels", "place")
        .agg(
            F.sum("count").alias("lines"),
            F.min("folder").alias("least"),
            F.max("folder").alias("greatest"),
            expr(
                "mode(if(folder RLIKE '^[0-9]+$', length(folder), 0), true) AS digits"
            ),
        )
    )
    level_sql = "struct(place, labels[place] AS label, least, greatest, digits)"
    layouts = levels.groupBy("labels").agg(
        F.max("lines").alias("lines"),
        expr(f"sort_array(collect_list({level_sql})) AS levels"),
    )
    most_common_layout = layouts.orderBy(desc("lines"), "labels").first()
    return most_common_layout.levels if most_common_layout else []


def _is_table_folder(level: Row) -> bool:
    return level.least == level.greatest and not level.label and not level.digits


def _infer_format(lines: DataFrame, raw: RawTable) -> tuple[RawTable, str | None]:
    """Pick JSON if most lines look like objects, else the delimiter with the top median count."""
    size = octet_length("line")
    delimiter_counts = [
        size - octet_length(F.replace("line", lit(sep))) for sep in DELIMITERS
    ]
    opening_quote = f"(?<![^{re.escape(''.join(DELIMITERS))}]){QUOTE}"
    histogram = lines.groupBy(
        col("line").rlike(r"^\s*\{").alias("is_object"),
        (col("line").contains(QUOTE) & col("line").rlike(opening_quote)).alias(
            "is_quoted"
        ),
        *(count.alias(f"uses_{i}") for i, count in enumerate(delimiter_counts)),
    ).count()
    medians = (
        percentile(f"uses_{i}", 0.5, col("count")) for i in range(len(delimiter_counts))
    )
    counts = histogram.agg(
        F.sum("count").alias("lines"),
        expr("sum(if(is_object, count, 0)) AS objects"),
        expr("sum(if(is_quoted, count, 0)) AS quoted"),
        array(*medians).alias("uses"),
    ).first()
    if not counts.lines:
        raise LakewardError(
            "the files do not lie in the named or the bare folders of one table"
        )
    if counts.objects * 2 > counts.lines:
        return replace(raw, is_json=True), None
    delimiter = DELIMITERS[counts.uses.index(max(counts.uses))]
    quote = QUOTE if counts.quoted >= counts.lines * _QUOTED_RATE_THRESHOLD else None
    return replace(raw, delimiter=delimiter), quote


def _explode_field_values(
    lines: DataFrame, raw: RawTable, quote: str | None
) -> DataFrame:
    if raw.is_json:
        members = explode_json_members(lines.select("line", "arrived_at")).filter(
            "is_last"
        )
        return members.selectExpr(
            "key AS field", "text", "false AS is_first", "arrived_at"
        )
    first_lines = broadcast_if_small(
        get_first_line_positions(lines).withColumn("is_first", lit(True))
    )
    flagged = lines.join(first_lines, ["file_path", "byte_offset"], "left").fillna(
        False, "is_first"
    )
    field_values = posexplode(split_line("line", raw.delimiter)).alias("place", "piece")
    return flagged.select("is_first", "arrived_at", field_values).select(
        expr("'col' || (place + 1) AS field"),
        delete_token(nullif("piece", lit(NULL_MARKER)), quote).alias("text"),
        "is_first",
        "arrived_at",
    )


def _has_header(profiles: dict[str, FieldProfile]) -> bool:
    """Detect a header by checking if most first-line values of non-text fields fail to parse."""
    non_text = [profile for profile in profiles.values() if not profile.type.is_text]
    return sum(p.unreadable_first_rows for p in non_text) * 2 > sum(
        p.first_rows for p in non_text
    )


def _table_settings(
    raw: RawTable, quote: str | None, has_header: bool, uses_sap: bool, zones: Zones
) -> tuple[str, dict]:
    """Return the flow name and table settings, omitting optional settings that are not needed."""
    first_folder, _, other_folders = raw.folder.partition("/")
    flow = _normalize_name(first_folder)
    table = _normalize_name(other_folders or first_folder)
    definition = {
        "target_table": table,
        "source_format": "json" if raw.is_json else "csv",
        "partitions": list(raw.partitions),
        "partitions_style": POSITIONAL_LAYOUT if raw.bare_folders else HIVE_LAYOUT,
    }
    optional = {
        "source_location": raw.folder != f"{flow}/{table}"
        and f"{zones.raw_root}/{raw.folder}",
        "field_delimiter": not raw.is_json and raw.delimiter,
        "remove_quotes": quote,
        "where_condition": has_header and "row_num > 1",
        "decimal_format": uses_sap and SAP_DECIMALS,
        "tolerate_bad_lines": raw.is_json,
    }
    definition.update((setting, value) for setting, value in optional.items() if value)
    return flow, definition


def _name_columns(
    raw: RawTable, profiles: dict[str, FieldProfile], has_header: bool
) -> dict[str, FieldProfile]:
    """Map unique column names to profiles, in file order or, for JSON, by descending fill rate."""
    if raw.is_json:
        fields = sorted(
            filter(str.strip, profiles), key=lambda x: (-profiles[x].filled_rows, x)
        )
    else:
        fields = [f"col{i + 1}" for i in range(len(profiles))]
    column_profiles = {}
    for field in fields:
        name = _normalize_name(
            (has_header and profiles[field].usual_first_text) or field
        )
        while name in column_profiles or name in raw.partitions:
            name += "_"
        column_profiles[name] = profiles[field]
    return column_profiles


def _declared_type(
    profile: FieldProfile, uses_sap: bool, has_header: bool
) -> ColumnType:
    if profile.type.is_text and not has_header:
        return text_type(profile.lengths)
    # The SAP format applies to every decimal column in a table and would misparse a decimal point.
    has_decimal_point = (
        profile.type.kind == "decimal" and profile.type.format != SAP_DECIMALS
    )
    return ColumnType("double") if uses_sap and has_decimal_point else profile.type


def _describe_losses(
    profile: FieldProfile, declared_type: ColumnType, has_header: bool
) -> str:
    failed_rows = profile.unreadable_rows - has_header * profile.unreadable_first_rows
    losses = [f"{failed_rows} of {profile.filled_rows} values become null"] * (
        failed_rows > 0
    )
    if declared_type.kind == "decimal" and profile.most_decimals > declared_type.scale:
        losses.append(f"values with up to {profile.most_decimals} decimals are rounded")
    return "; ".join(losses)


def _infer_key(
    lines: DataFrame, mapping: TableMapping, names: list[str]
) -> tuple[str, ...]:
    """Return the smallest subset of ``names`` that is nearly unique within a slice.

    Ties favor the leftmost columns. Rows are deduplicated first, because a redelivered file
    repeats even a valid key.
    """
    if not names:
        return ()
    content_hash = xxhash64(*map(identifier, mapping.raw.fields))
    records = parse_records(lines, mapping).withColumn("_content", content_hash)
    key_mapping = replace(
        mapping, columns=tuple(c for c in mapping.columns if c.name in names)
    )
    deduplicated = cast_records(records, key_mapping, keep=["_content"]).distinct()
    with storage.staged(deduplicated) as rows:
        keys = discover_keys(rows, names, mapping.partitions, smallest_only=True)
    candidates = (key.columns for key in keys)
    return min(
        candidates,
        key=lambda key: (len(key), sorted(map(names.index, key))),
        default=(),
    )


def _normalize_name(text: str) -> str:
    return re.sub(r"\W+", "_", text.lower(), flags=re.ASCII).strip("_") or "unnamed"
