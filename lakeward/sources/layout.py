"""Directory layout of raw tables: convert between slices and partition paths."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    replace,
    rlike,
    str_to_map,
    substr,
    substring,
    substring_index,
    try_url_decode,
)

from lakeward.errors import SliceError
from lakeward.mapping import RawTable, Slice
from lakeward.mapping.slices import (
    CALENDAR_WIDTHS,
    DEFAULT_PARTITION_WIDTH,
    as_stored,
    in_slice,
)
from lakeward.mapping.tables import VISIBLE_NAME_PATTERN
from lakeward.sqltext import (
    identifier,
    in_predicate,
    multi_column_in_predicate,
    literal,
)
from lakeward.storage import escape_glob

# Characters that Spark and Hive percent-encode in Hive-style (name=value) partition values.
_ESCAPED_CHARS = "%\"#'*/:=?[\\]^{"

# A partition value must map to a single non-hidden directory. Bare values (no "name=" prefix) are
# not escaped, so they must already be valid in a Hadoop path.
_NAMED_VALUE = re.compile(r"(?![._])[^\x00-\x1f]+")
_BARE_VALUE = re.compile(r"(?![._])[^/\\%:=\x00-\x1f]+")


def _folder_prefix(raw: RawTable, partition: str) -> str:
    return "" if raw.bare_folders else f"{partition}="


def _fixed_digits(raw: RawTable, partition: str) -> int | None:
    return CALENDAR_WIDTHS.get(partition) if raw.padded_calendar else None


def _is_escaped(raw: RawTable, partition: str) -> bool:
    return not (raw.bare_folders or _fixed_digits(raw, partition))


def _is_valid_folder_value(raw: RawTable, value: str) -> bool:
    return bool((_BARE_VALUE if raw.bare_folders else _NAMED_VALUE).fullmatch(value))


def _folder(raw: RawTable, partition: str, value: str) -> str:
    if _is_escaped(raw, partition):
        value = "".join(
            quote(char, safe="") if char in _ESCAPED_CHARS else char for char in value
        )
    return _folder_prefix(raw, partition) + value


def _value_regex(raw: RawTable, partition: str) -> str:
    digits = _fixed_digits(raw, partition)
    if digits:
        return "[0-9]" * digits
    if raw.bare_folders and partition == "year":
        # With no "year=" prefix, require a digit to exclude working directories such as "tmp".
        return f"(?=[^/]*[0-9]){VISIBLE_NAME_PATTERN}"
    return (
        VISIBLE_NAME_PATTERN
        if partition in CALENDAR_WIDTHS
        else f"(?:{raw.name_pattern})"
    )


def _folder_regexes(raw: RawTable) -> list[str]:
    return [
        _folder_prefix(raw, name) + _value_regex(raw, name) for name in raw.partitions
    ]


def layout_regex(raw: RawTable) -> str:
    """Build a regex that matches valid file paths relative to the table location."""
    return "/".join([*_folder_regexes(raw), f"(?:{raw.name_pattern})"])


def is_stray(raw: RawTable, path: str) -> bool:
    """Return whether a table-relative path fails to match the layout and is ignored by loads."""
    return not re.fullmatch(layout_regex(raw), path)


def folder_slice(raw: RawTable, folder: str) -> Slice | None:
    """Parse a leaf directory into a slice, or return None if it does not match the layout."""
    spec = {}
    levels = folder.split("/")[-len(raw.partitions) :]
    for name, regex, level in zip(raw.partitions, _folder_regexes(raw), levels):
        value = level.removeprefix(_folder_prefix(raw, name))
        spec[name] = unquote(value) if _is_escaped(raw, name) else value
        if not (re.fullmatch(regex, level) and _is_valid_folder_value(raw, spec[name])):
            return None
    return spec


def matches_layout(
    raw: RawTable, path: Column | str = "file_path", folder: str | None = None
) -> Column:
    """Build a predicate for valid paths starting at ``folder`` (default: the table's folder)."""
    return rlike(
        path, lit(rf"\A{re.escape(folder or raw.folder)}/{layout_regex(raw)}\z")
    )


def partition_values(
    raw: RawTable, path: Column | str = "file_path", folder: str | None = None
) -> dict[str, Column]:
    """Extract the raw partition columns from a path that matches the layout under ``folder``.

    Leading fixed-width levels are extracted by position, which is much cheaper than searching
    for path separators.
    """
    partition_exprs = {}
    position = len(folder or raw.folder) + 1
    for level, (name, column) in enumerate(zip(raw.partitions, raw.partition_columns)):
        value_offset = len(_folder_prefix(raw, name)) + 1
        if position and (digits := _fixed_digits(raw, name)):
            partition_exprs[column] = substring(path, position + value_offset, digits)
            position += value_offset + digits
        else:
            path_suffix = substring_index(path, "/", level - len(raw.partitions) - 1)
            value = substr(substring_index(path_suffix, "/", 1), lit(value_offset))
            partition_exprs[column] = (
                decoded_path(value) if _is_escaped(raw, name) else value
            )
            position = None
    return partition_exprs


def decoded_path(uri: Column | str) -> Column:
    """Percent-decode a URI, preserving plus signs. Undecodable input is returned unchanged."""
    return coalesce(try_url_decode(replace(uri, lit("+"), lit("%2B"))), uri)


def named_folder_values(path: Column | str, names: Sequence[str]) -> list[Column]:
    """Extract ``name=value`` partition values from a relative path, undoing Spark's escaping."""
    levels = str_to_map(path, lit("/"), lit("="))
    return [decoded_path(levels[name]).alias(name) for name in names]


def zone_path(raw: RawTable, uri: Column | str = "file_path") -> Column:
    """Convert a scanned file's URI to a path relative to the raw zone."""
    relative_path = substring_index(decoded_path(uri), "/", -len(raw.partitions) - 1)
    return concat(lit(f"{raw.folder}/"), relative_path)


def slice_folders(raw: RawTable, spec: Slice) -> list[str]:
    """Return the table-relative path segments for a slice of leading partition columns."""
    for value in spec.values():
        if not _is_valid_folder_value(raw, value):
            raise SliceError(f"the slice value {value!r} cannot be a folder name")
    return [_folder(raw, name, value) for name, value in spec.items()]


def slice_location(raw: RawTable, spec: Slice) -> str:
    return "/".join([raw.location, *slice_folders(raw, spec)])


def relative_file_path(
    raw: RawTable, values: Mapping[str, Column], file_name: Column
) -> Column:
    """Build a table-relative file path from the partition values and the file name."""
    path_parts = []
    for name in raw.partitions:
        value = values[name]
        for char in _ESCAPED_CHARS if _is_escaped(raw, name) else "":
            value = replace(value, lit(char), lit(quote(char, safe="")))
        path_parts += [lit(_folder_prefix(raw, name)), value, lit("/")]
    return concat(*path_parts, file_name)


def _may_be_truncated(name: str, stored_value: str) -> bool:
    return name not in CALENDAR_WIDTHS and len(stored_value) == DEFAULT_PARTITION_WIDTH


def matches_slice(raw: RawTable, spec: Slice) -> Column:
    """Build a predicate for the raw partitions that map to a lake slice.

    The lake truncates long partition values, so several raw partitions can map to one lake
    partition. All of them are selected; otherwise loading one would overwrite the others' rows.
    """
    raw_columns = dict(zip(raw.partitions, raw.partition_columns))
    stored = as_stored(spec)
    truncated = {
        name for name, value in stored.items() if _may_be_truncated(name, value)
    }
    condition = in_slice(
        {raw_columns[k]: v for k, v in stored.items() if k not in truncated}
    )
    for name in sorted(truncated):
        condition &= col(raw_columns[name]).startswith(stored[name])
    return condition


def is_valid_partition(raw: RawTable, spec: Slice) -> Column:
    """Build a predicate that validates partition values not set in ``spec`` against the layout."""
    predicates = (
        f"{identifier(column)} RLIKE " + literal(rf"\A{_value_regex(raw, name)}\z")
        for name, column in zip(raw.partitions, raw.partition_columns)
        if name not in spec
    )
    return expr(" AND ".join(["true", *predicates]))


def matches_any_slice(raw: RawTable, slices: Sequence[Slice]) -> Column:
    """Build a predicate like :func:`matches_slice` for any number of complete slices."""
    stored = [as_stored(spec) for spec in slices]
    exprs, predicates = [], []
    for name, column in zip(raw.partitions, map(identifier, raw.partition_columns)):
        maybe_truncated = any(_may_be_truncated(name, spec[name]) for spec in stored)
        exprs.append(
            f"left({column}, {DEFAULT_PARTITION_WIDTH})" if maybe_truncated else column
        )
        predicates.append(in_predicate(exprs[-1], (spec[name] for spec in stored)))
    return expr(
        " AND ".join(
            [
                *predicates,
                multi_column_in_predicate(exprs, [spec.values() for spec in stored]),
            ]
        )
    )


def slice_glob(raw: RawTable, spec: Slice) -> str:
    """Build a glob pattern for the leaf directories that :func:`matches_slice` selects."""
    stored = as_stored(spec)
    levels = [escape_glob(raw.location)]
    for name in raw.partitions:
        if name in stored:
            (folder,) = slice_folders(raw, {name: stored[name]})
            levels.append(
                escape_glob(folder)
                + ("*" if _may_be_truncated(name, stored[name]) else "")
            )
        else:
            levels.append(_folder_prefix(raw, name) + "[^._]*")
    return "/".join(levels)


def slice_path_prefix(raw: RawTable, spec: Slice) -> str:
    """Return the path prefix shared by all files in a slice, relative to the raw zone."""
    stored = as_stored(spec)
    prefix = raw.folder
    for name in raw.partitions:
        if name not in stored:
            break
        prefix += f"/{_folder(raw, name, stored[name])}"
    return prefix
