"""Parsing of raw input, either text files or a line table, into typed rows.

Lines are numbered only if the mapping uses ``row_num``. Otherwise, parsing takes a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeward.mapping import Slice, SliceArguments, TableMapping
from lakeward.mapping.tables import DEDICATED_TASK_FLAG, ROW_NUMBER
from lakeward.operators.barrier import add_pushdown_barrier
from lakeward.operators.row_numbers import (
    drop_first_lines,
    drop_scanned_first_lines,
    add_file_row_number,
    number_scanned_lines,
)
from lakeward.operators.transform import (
    clean_and_filter_records,
    partition_columns,
    cast_records,
)
from lakeward.sources.fields import split_fields
from lakeward.sources.lake import distinct_slices
from lakeward.sources.line_tables import filter_table_lines
from lakeward.sources.raw_files import in_oversized_file
from lakeward.sqltext import identifier


def parse_records(
    lines: DataFrame,
    mapping: TableMapping,
    slice_args: SliceArguments | None = None,
    *,
    numbered: bool = False,
) -> DataFrame:
    """Split, clean and filter a line table according to a mapping, leaving fields as strings.

    Set ``numbered`` to add ``row_num`` even if the mapping does not need it.
    """
    lines = filter_table_lines(lines, mapping.raw, slice_args)
    if mapping.only_skips_header and not numbered:
        lines = drop_first_lines(lines)
        mapping = mapping.with_condition(None)
    elif mapping.uses_row_number or numbered:
        lines = add_file_row_number(lines)
    return clean_and_filter_records(split_fields(lines, mapping.raw), mapping)


def typed_rows(
    lines: DataFrame,
    mapping: TableMapping,
    slice_args: SliceArguments | None = None,
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse a line table into lake rows, prepending the ``keep`` columns (input or ``row_num``)."""
    records = parse_records(lines, mapping, slice_args, numbered=ROW_NUMBER in keep)
    return cast_records(records, mapping, keep)


def list_delivered_slices(lines: DataFrame, mapping: TableMapping) -> list[Slice]:
    """List the lake slices present in a line table, even if the mapping filters out their lines."""
    files = filter_table_lines(
        add_pushdown_barrier(lines.select("file_path").distinct()), mapping.raw
    )
    return distinct_slices(
        files.select(*partition_columns(mapping.raw)), mapping.partitions
    )


def parse_scanned_lines(raw_df: DataFrame, mapping: TableMapping) -> DataFrame:
    """Parse a batch or streaming scan of raw text files into lake rows.

    Compressed files are not splittable, so a large one is decompressed in one task and its lines
    are repartitioned for parallel parsing and writing. Other lines are not shuffled. A scan with
    one task per split is read only once if ``row_num`` is used solely to skip headers.
    """
    skip_headers_in_scan = (
        mapping.only_skips_header and DEDICATED_TASK_FLAG in raw_df.columns
    )
    if skip_headers_in_scan:
        mapping = mapping.with_condition(None)

    def prepare_lines(lines: DataFrame) -> DataFrame:
        if skip_headers_in_scan:
            return drop_scanned_first_lines(lines)
        return number_scanned_lines(lines) if mapping.uses_row_number else lines

    is_oversized = in_oversized_file(raw_df.sparkSession)
    if raw_df.isStreaming or raw_df.filter(is_oversized).isEmpty():
        lines = prepare_lines(raw_df)
    else:
        num_partitions = int(
            raw_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned_df = prepare_lines(raw_df.filter(is_oversized)).repartition(
            num_partitions
        )
        lines = prepare_lines(raw_df.filter(~is_oversized)).union(repartitioned_df)
    return cast_records(
        clean_and_filter_records(split_fields(lines, mapping.raw), mapping), mapping
    )


def validate_mapping(spark: SparkSession, mapping: TableMapping) -> None:
    """Check that Spark can resolve a mapping's formulas and condition, without reading data."""
    has_formulas = any(column.formula for column in mapping.columns)
    if not has_formulas and (
        mapping.only_skips_header or not mapping.options.where_condition
    ):
        return
    string_columns = map(
        identifier, ("file_path", "line", *mapping.raw.partition_columns)
    )
    placeholders = ", ".join(f"'' AS {name}" for name in string_columns)
    empty_df = spark.sql(f"SELECT 0L AS {ROW_NUMBER}, {placeholders} WHERE false")
    records = clean_and_filter_records(split_fields(empty_df, mapping.raw), mapping)
    if has_formulas:
        cast_records(records, mapping)
