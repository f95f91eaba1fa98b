"""Report silent data loss from lenient casting: values cast to null and truncated text.

The reports take a mapping's filtered and cleaned records before casting, as returned by
:func:`lakeward.plans.typed.parse_records`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, inline, isnull, lit, when

from lakeward.errors import MappingError
from lakeward.mapping import TableMapping
from lakeward.mapping.tables import ROW_NUMBER, SOURCE_POSITION
from lakeward.operators.row_numbers import number_selected_lines
from lakeward.operators.transform import map_columns, typed_values
from lakeward.plans.typed import parse_records
from lakeward.sqltext import identifier, literal, quoted_col


def count_cast_failures(records: DataFrame, mapping: TableMapping) -> DataFrame:
    """Count null, empty, parsed and unparseable values per slice and non-text column."""
    names = _parsed_columns(mapping)
    entries = (
        f"named_struct('column_name', {literal(name)},"
        f" 'null_rows', count_if(_text_{i} IS NULL), 'empty_rows', count_if(_text_{i} = ''),"
        f" 'read_rows', count_if(NOT _lost_{i}),"
        f" 'failed_rows', count_if(_lost_{i} AND _text_{i} <> ''))"
        for i, name in enumerate(names)
    )
    return (
        _flag_null_casts(records, mapping, names)
        .groupBy(*mapping.partitions)
        .agg(expr(f"array({', '.join(entries)}) AS entries"))
        .select(*mapping.partitions, inline("entries"))
        .withColumn(
            "failed_share", expr("try_divide(failed_rows, failed_rows + read_rows)")
        )
    )


def find_frequent_rejected_values(
    records: DataFrame, mapping: TableMapping, min_percent: int = 2
) -> DataFrame:
    """Return raw values that account for at least ``min_percent`` of a column's cast failures.

    These are usually placeholders that a formula should handle. Only rejected values are shuffled,
    each once per task, so ``estimated_rows`` is cheap enough to compute exactly.
    """
    rejected = _unpivot_null_casts(records, mapping, _parsed_columns(mapping)).filter(
        "raw_text <> ''"
    )
    counts = rejected.groupBy("column_name", "raw_text").agg(
        count("*").alias("estimated_rows")
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("estimated_rows").alias("rejected_rows")
    )
    # Safe to broadcast: at most one row per mapped column.
    return counts.join(broadcast(totals), "column_name").filter(
        f"estimated_rows * 100 >= rejected_rows * {min_percent}"
    )


def spellings(records: DataFrame, mapping: TableMapping, column: str) -> DataFrame:
    """Return each distinct ``raw_text`` of a column with its parsed value and ``line_count``."""
    mapped = map_columns(records, mapping)
    counts = mapped.groupBy(column).agg(count("*").alias("line_count"))
    value = typed_values(mapped, mapping, [column])[column]
    return counts.select(
        quoted_col(column).alias("raw_text"), value.alias(column), "line_count"
    )


def trace_nulls(lines: DataFrame, mapping: TableMapping) -> DataFrame:
    """Return the file, line number, raw text and ``reason`` for each null in a required column.

    Takes a line table and computes line numbers only for the offending lines.
    """
    records = parse_records(lines, mapping)
    null_casts = _unpivot_null_casts(
        records, mapping, mapping.required, SOURCE_POSITION.names
    )
    text = col("raw_text")
    reason = (
        when(text.isNull(), "missing").when(text == "", "empty").otherwise("unreadable")
    )
    numbered = number_selected_lines(null_casts, lines)
    return numbered.select(
        "file_path", ROW_NUMBER, "column_name", text, reason.alias("reason")
    )


def truncations(records: DataFrame, mapping: TableMapping) -> DataFrame:
    """Count the values exceeding each text column's width and the characters truncated."""
    columns = [column for column in mapping.columns if column.type.is_text]
    lengths = [
        f"length({identifier(c.name)}) AS _length_{i}" for i, c in enumerate(columns)
    ]
    entries = (
        f"({literal(column.name)}, {column.type.width}, count(_length_{i}),"
        f" count_if(_length_{i} > {column.type.width}),"
        f" coalesce(sum(greatest(_length_{i} - {column.type.width}, 0)), 0), max(_length_{i}))"
        for i, column in enumerate(columns)
    )
    entry_type = (
        "struct<column_name: string, declared_width: int, filled_rows: bigint, cut_rows: bigint,"
        " lost_chars: bigint, max_length: int>"
    )
    return (
        map_columns(records, mapping)
        .selectExpr(*lengths)
        .agg(
            expr(f"CAST(array({', '.join(entries)}) AS array<{entry_type}>) AS entries")
        )
        .select(lit(mapping.name).alias("table_name"), inline("entries"))
    )


def _parsed_columns(mapping: TableMapping) -> list[str]:
    return [c.name for c in mapping.columns if not (c.type.is_text or c.type.is_array)]


def _flag_null_casts(
    records: DataFrame,
    mapping: TableMapping,
    names: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the n-th named column as ``_text_n``, with ``_lost_n`` true if it casts to null."""
    if not names:
        raise MappingError(
            f"table {mapping.name} has no column that this report applies to"
        )
    mapped = map_columns(records, mapping, keep)
    typed = typed_values(mapped, mapping, names)
    return mapped.select(
        *keep,
        *mapping.partitions,
        *(
            quoted_col(name).cast("string").alias(f"_text_{i}")
            for i, name in enumerate(names)
        ),
        *(isnull(typed[name]).alias(f"_lost_{i}") for i, name in enumerate(names)),
    )


def _unpivot_null_casts(
    records: DataFrame,
    mapping: TableMapping,
    names: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one (``column_name``, ``raw_text``) row per record and column that casts to null."""
    entries = ", ".join(
        f"{literal(name)}, _text_{i}, _lost_{i}" for i, name in enumerate(names)
    )
    return (
        _flag_null_casts(records, mapping, names, keep)
        .selectExpr(
            *keep, f"stack({len(names)}, {entries}) AS (column_name, raw_text, _lost)"
        )
        .filter("_lost")
        .drop("_lost")
    )
