"""Parse the ``line`` column into a raw table's string fields.

Parsing is defined as a chain of SQL projections so that DataFrames and catalog views can share it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import split

from lakeward.errors import MappingError
from lakeward.functions.json_text import json_object_sql, member_values_sql
from lakeward.mapping import RawTable
from lakeward.mapping.tables import BAD_LINE_FLAG, json_key
from lakeward.sqltext import identifier, literal

# The representation of null in delimited text.
NULL_MARKER = "\\N"

# JSON keys and values in reverse order, so a lookup finds the last occurrence of a duplicate key.
_REVERSED_MEMBER_EXPRS = [
    "reverse(transform(map_keys(_members), _key -> lower(_key))) AS _keys",
    f"reverse({member_values_sql('_members')}) AS _values",
]


def split_fields(lines: DataFrame, raw: RawTable) -> DataFrame:
    """Replace the ``line`` column with the table's parsed fields.

    Delimited lines are split at every delimiter, even inside quotes. Missing fields and null
    markers become null, empty fields stay empty strings, and extra fields are dropped.

    JSON fields match top-level keys case-insensitively, using the last value of a duplicate key. A
    line that is not exactly one JSON object gets all-null fields and is flagged in the additional
    ``is_bad`` column.

    Input that is already split into fields is returned unchanged.
    """
    if "line" not in lines.columns:
        if missing := [field for field in raw.fields if field not in lines.columns]:
            raise MappingError(
                f"rows for {raw.name} have neither a line nor the fields {missing}"
            )
        return lines
    other_cols = [identifier(name) for name in lines.columns if name != "line"]
    for projection in _projections(raw):
        lines = lines.selectExpr(*projection, *other_cols)
    return lines


def split_line(line: Column | str, delimiter: str) -> Column:
    """Split a delimited line into an array of all its fields, leaving null markers unchanged."""
    return split(line, re.escape(delimiter))


def explode_json_members(lines: DataFrame) -> DataFrame:
    """Explode ``line`` into one row per top-level JSON member: ``spelling``, ``key`` and ``text``.

    ``spelling`` is the original key and ``key`` is its lowercase form. ``is_last`` marks the last
    occurrence of a key, which supplies the field's value. Lines that are not exactly one JSON
    object produce no rows.
    """
    other_cols = [identifier(name) for name in lines.columns if name != "line"]
    return (
        lines.selectExpr(f"{json_object_sql('line')} AS _members", *other_cols)
        .selectExpr(
            *_REVERSED_MEMBER_EXPRS,
            "reverse(map_keys(_members)) AS _spellings",
            *other_cols,
        )
        .selectExpr("*", "size(array_distinct(_keys)) = size(_keys) AS _all_differ")
        .selectExpr(
            "inline(transform(_keys, (_key, _at) -> named_struct("
            "'spelling', _spellings[_at], 'key', _key, 'text', _values[_at],"
            " 'is_last', _all_differ OR array_position(_keys, _key) = _at + 1)))",
            *other_cols,
        )
    )


def fields_query(lines_query: str, raw: RawTable, other_cols: Sequence[str]) -> str:
    """Build the SQL for :func:`split_fields` over a query returning ``line`` and ``other_cols``."""
    query = lines_query
    for projection in _projections(raw):
        query = f"SELECT {', '.join([*projection, *map(identifier, other_cols)])} FROM ({query})"
    return query


def _projections(raw: RawTable) -> list[list[str]]:
    return _json_projections(raw) if raw.is_json else _delimited_projections(raw)


def _delimited_projections(raw: RawTable) -> list[list[str]]:
    split_expr = (
        f"split(line, {literal(re.escape(raw.delimiter))}, {len(raw.fields) + 1})"
    )
    field_exprs = {
        field: f"nullif(get(_parts, {position}), {literal(NULL_MARKER)})"
        for position, field in enumerate(raw.fields)
    }
    return [[f"{split_expr} AS _parts"], [_as_columns(field_exprs)]]


def _json_projections(raw: RawTable) -> list[list[str]]:
    field_exprs = {
        field: f"get(_values, int(array_position(_keys, {literal(json_key(field))})) - 1)"
        for field in raw.fields
    }
    return [
        [f"{json_object_sql('line')} AS _members"],
        _REVERSED_MEMBER_EXPRS,
        [_as_columns({**field_exprs, BAD_LINE_FLAG: "_keys IS NULL"})],
    ]


def _as_columns(field_exprs: dict[str, str]) -> str:
    """Emit the fields through a generator to block predicate pushdown.

    A filter pushed below a plain projection would re-parse the line for each field it references.
    """
    struct_args = ", ".join(
        f"{literal(name)}, {expr}" for name, expr in field_exprs.items()
    )
    return f"inline(array(named_struct({struct_args})))"
