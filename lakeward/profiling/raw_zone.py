"""Profile the raw zone: slice inventory, unmatched files, date gaps and file structure."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    explode,
    lit,
    median,
    min_by,
    octet_length,
    replace,
    sequence,
    sort_array,
    transform,
    translate,
    when,
)

from lakeward import storage
from lakeward.errors import MappingError
from lakeward.functions.text import delete_token
from lakeward.functions.times import parse_date
from lakeward.mapping import RawTable, TableMapping
from lakeward.mapping.slices import slice_id
from lakeward.operators.joins import Lookup
from lakeward.operators.transform import partition_columns
from lakeward.sources import layout
from lakeward.sources.fields import split_line
from lakeward.sources.line_tables import summarize_files, filter_table_lines

STRAY_ID = "stray"


def build_inventory(lines: DataFrame, mapping: TableMapping) -> DataFrame:
    """Return file counts, line counts and arrival times per raw slice.

    Files that do not match the layout are never loaded and are grouped under ``stray``.
    """
    raw = mapping.raw
    files = summarize_files(lines).withColumns(layout.partition_values(raw))
    slice_col = when(
        layout.matches_layout(raw), slice_id(raw.partition_columns)
    ).otherwise(STRAY_ID)
    return files.groupBy(
        lit(mapping.name).alias("table_name"), slice_col.alias("slice_id")
    ).agg(
        F.count("*").alias("file_count"),
        F.sum("line_count").alias("line_count"),
        F.max("line_count").alias("largest_file_lines"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )


def find_partition_collisions(lines: DataFrame, raw: RawTable) -> DataFrame:
    """Find lake partitions that multiple raw folders map to once their names are truncated.

    No rows are lost, but the source folders can no longer be distinguished in the lake.
    """
    folders = filter_table_lines(summarize_files(lines), raw).groupBy(
        *raw.partition_columns
    )
    folder = slice_id(raw.partition_columns)
    return (
        folders.agg(F.sum("line_count").alias("line_count"))
        .groupBy(*partition_columns(raw))
        .agg(
            F.count("*").alias("raw_folders"),
            F.sum("line_count").alias("line_count"),
            F.min(folder).alias("first_folder"),
            F.max(folder).alias("last_folder"),
        )
        .filter("raw_folders > 1")
    )


def slice_gaps(
    lines: DataFrame,
    raw: RawTable,
    min_volume_ratio: float = 0.5,
    max_volume_ratio: float = 2.0,
) -> DataFrame:
    """Compare each day's line count to the median, from the first delivered day to the last.

    The ``verdict`` is ``missing``, ``thin``, ``heavy`` or ``usual``.
    """
    raw_columns = dict(zip(raw.partitions, raw.partition_columns))
    if not {"year", "month", "day"} <= raw_columns.keys():
        raise MappingError(f"raw table {raw.name} is not partitioned by day")
    folder_date = concat_ws(
        "-", raw_columns["year"], raw_columns["month"], raw_columns["day"]
    )
    daily_counts = (
        filter_table_lines(summarize_files(lines), raw)
        .groupBy(parse_date(folder_date, "YYYY-M-d").alias("slice_date"))
        .agg(F.sum("line_count").alias("line_count"))
        .dropna(subset="slice_date")
    )
    date_range = daily_counts.agg(
        sequence(F.min("slice_date"), F.max("slice_date")).alias("dates"),
        median("line_count").alias("usual"),
    )
    date_spine = date_range.select(explode("dates").alias("slice_date"), "usual")
    ratio = col("line_count") / col("usual")
    status = (
        when(col("line_count") == 0, "missing")
        .when(ratio < min_volume_ratio, "thin")
        .when(ratio > max_volume_ratio, "heavy")
        .otherwise("usual")
    )
    return (
        date_spine.join(daily_counts, "slice_date", "left")
        .fillna(0, "line_count")
        .select(
            "slice_date",
            "line_count",
            ratio.alias("volume_ratio"),
            status.alias("verdict"),
        )
    )


def header_names(first_line: Column | str, mapping: TableMapping, count: int) -> Column:
    """Return a line's first ``count`` fields with quotes removed and ASCII letters uppercased."""

    def normalize(field: Column) -> Column:
        cleaned = delete_token(field, mapping.remove_quotes)
        return translate(cleaned, string.ascii_lowercase, string.ascii_uppercase)

    return transform(
        F.slice(split_line(first_line, mapping.raw.delimiter), 1, count), normalize
    )


def profile_file_structure(
    lines: DataFrame, mapping: TableMapping, header: Sequence[str]
) -> DataFrame:
    """Check each delimited file's header and field counts against a positional mapping.

    ``header`` holds the expected names in upper case. ``header_state`` is ``usual``, ``reordered``
    (the load would swap columns) or ``absent`` (it would drop a data line). Counts exclude each
    file's first line.
    """
    delimiter = mapping.raw.delimiter
    expected_count = len(header)

    def build_line_checks(line: str) -> dict[str, Column]:
        delimiter_bytes = octet_length(line) - octet_length(
            replace(line, lit(delimiter))
        )
        field_count = delimiter_bytes / len(delimiter.encode()) + 1
        is_blank = col(line) == ""
        return {
            "body_lines": lit(True),
            "blank_lines": is_blank,
            "short_lines": ~is_blank & (field_count < expected_count),
            "long_lines": field_count > expected_count,
        }

    header_checks = build_line_checks("first_line")
    file_stats = lines.groupBy("file_path").agg(
        min_by("line", "byte_offset").alias("first_line"),
        *(
            count_if(check).alias(name)
            for name, check in build_line_checks("line").items()
        ),
    )
    files = storage.checkpoint(file_stats).filter(layout.matches_layout(mapping.raw))
    first_lines = files.select("file_path", col("first_line").alias("line"))
    first_line_matches = Lookup(first_lines, ["file_path", "line"]).join(
        lines, "left_semi"
    )

    names = header_names("first_line", mapping, expected_count)
    header_state = (
        when(names == lit(list(header)), "usual")
        .when(sort_array(names) == lit(sorted(header)), "reordered")
        .otherwise("absent")
    )
    return files.join(
        first_line_matches.groupBy("file_path").count(), "file_path"
    ).select(
        "file_path",
        header_state.alias("header_state"),
        *(
            (col(name) - check.cast("int")).alias(name)
            for name, check in header_checks.items()
        ),
        (col("count") - 1).alias("first_line_repeats"),
    )
