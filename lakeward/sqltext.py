"""Helpers for quoting identifiers and literals in generated SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A dollar sign is escaped too, because Spark substitutes ${...} before it parses a statement.
_LITERAL_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def identifier(*parts: str) -> str:
    """Quote an identifier, or each part of a qualified identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def literal(value: str) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    return "'" + value.translate(_LITERAL_ESCAPES) + "'"


def properties(values: Mapping[str, str]) -> str:
    """Render ``('key' = 'value', ...)``, omitting empty values."""
    pairs = (
        f"{literal(key)} = {literal(value)}" for key, value in values.items() if value
    )
    return f"({', '.join(pairs)})"


def partition_clause(spec: Mapping[str, str | None]) -> str:
    """Render ``PARTITION (...)``. A value of None marks a dynamic partition column."""
    items = (
        identifier(name) if value is None else f"{identifier(name)} = {literal(value)}"
        for name, value in spec.items()
    )
    return f"PARTITION ({', '.join(items)})"


def in_predicate(expression: str, values: Iterable[str]) -> str:
    """Build a simple ``IN`` predicate that the metastore can use for partition pruning."""
    in_list = ", ".join(map(literal, sorted(set(values))))
    return f"{expression} IN ({in_list})" if in_list else "false"


def multi_column_in_predicate(
    expressions: Iterable[str], rows: Iterable[Iterable[str]]
) -> str:
    """Build an ``IN`` predicate that matches a tuple of string expressions against ``rows``."""
    in_list = [f"array({', '.join(map(literal, row))})" for row in rows]
    return (
        f"array({', '.join(expressions)}) IN ({', '.join(in_list)})"
        if in_list
        else "false"
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains a dot, as JSON keys can."""
    return expr(identifier(name))
