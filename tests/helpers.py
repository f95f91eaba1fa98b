"""Helpers for building small test inputs and inspecting results."""

from __future__ import annotations

import gzip
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakeward import TableMapping, Zones, define_table
from lakeward.session import create_report_df
from lakeward.sources.line_tables import LINE_SCHEMA

ITEM_COLUMNS = [
    {"new_name": "id", "data_type": "bigint", "key": "yes"},
    {"new_name": "name", "data_type": "varchar", "length": 5, "nullable": "yes"},
]


def items_definition(**overrides: object) -> dict:
    """Return a table definition with ``id`` and ``name`` columns, partitioned by year and month."""
    return {
        "target_table": "items",
        "partitions": "year,month",
        "columns": ITEM_COLUMNS,
    } | overrides


def items_mapping(zones: Zones = Zones(), **overrides: object) -> TableMapping:
    return define_table("shop", items_definition(**overrides), zones)


def items_path(month: int, name: str = "a.csv", year: int = 2021) -> str:
    return f"shop/items/year={year}/month={month:02d}/{name}"


def write_files(root: str | Path, files: Mapping[str, Sequence[str]]) -> None:
    for name, lines in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        data = "".join(f"{line}\n" for line in lines).encode()
        path.write_bytes(gzip.compress(data) if name.endswith(".gz") else data)


def line_table(
    spark: SparkSession,
    files: Mapping[str, Sequence[str]],
    arrival_times: Mapping[str, datetime] | None = None,
) -> DataFrame:
    """Build a line table in reverse line order, with nonzero, non-contiguous byte offsets."""
    rows = [
        (
            path,
            7 + 100 * index,
            (arrival_times or {}).get(path, datetime(2021, 6, 1)),
            line,
        )
        for path, lines in files.items()
        for index, line in enumerate(lines)
    ]
    return create_report_df(spark, reversed(rows), LINE_SCHEMA)


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect comparable, hashable row tuples, converting lists to tuples and NaN to a string."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicate counts."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(expected)
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])


def stored_files(root: str | Path) -> dict[str, int]:
    """Map the relative path of each non-hidden file under ``root`` to its modification time."""
    paths = (path.relative_to(root) for path in Path(root).rglob("*") if path.is_file())
    visible_paths = (
        path for path in paths if not any(part[0] in "._" for part in path.parts)
    )
    return {str(path): Path(root, path).stat().st_mtime_ns for path in visible_paths}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def query_export(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against an export's Parquet tables."""
    with duckdb.connect() as connection:
        for file in data_dir.glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(value)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
