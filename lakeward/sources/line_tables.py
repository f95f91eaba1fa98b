"""Line tables: source files stored as one row per line, as in a collector or message queue.

A line table has ``file_path`` (relative to the raw zone), ``byte_offset`` (a unique sort key within
each file), ``arrived_at``, and either the ``line`` or its pre-split fields.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from pathlib import PurePosixPath
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_replace, startswith

from lakeward import storage
from lakeward.functions.times import to_utc_ntz
from lakeward.mapping import RawTable, Slice, SliceArguments
from lakeward.mapping.slices import any_slice
from lakeward.operators.barrier import add_pushdown_barrier
from lakeward.operators.row_numbers import number_scanned_lines
from lakeward.session import scan_with_task_per_split
from lakeward.sources import layout

POSITION_SCHEMA = "file_path string, byte_offset bigint, arrived_at timestamp_ntz"
LINE_SCHEMA = f"{POSITION_SCHEMA}, line string"


def split_line_schema(field_count: int) -> str:
    """Return the schema of a line table whose fields were already split by the producer."""
    return ", ".join(
        [POSITION_SCHEMA, *(f"col{i + 1} string" for i in range(field_count))]
    )


def read_folder_as_line_table(
    spark: SparkSession, raw_root: str, folder: str
) -> DataFrame:
    """Read all non-hidden text files under a raw zone folder as a line table, regardless of layout.

    ``arrived_at`` is the file's modification time. ``byte_offset`` preserves line order within a
    file but is not the exact byte position, which a text scan does not expose.
    """
    lines = _read_numbered_lines(spark, raw_root, [folder])
    return lines.selectExpr(
        "file_path", "split_start + row_num AS byte_offset", "arrived_at", "line"
    )


def read_paths_as_line_table(
    spark: SparkSession, raw_root: str, paths: Sequence[str]
) -> DataFrame:
    """Read the given raw zone files as a line table, using line numbers for ``byte_offset``."""
    lines = _read_numbered_lines(spark, raw_root, paths)
    return lines.selectExpr("file_path", "row_num AS byte_offset", "arrived_at", "line")


def list_files(spark: SparkSession, raw_root: str, folder: str) -> DataFrame:
    """List the non-hidden files under a folder without opening them.

    The result has the columns ``file_path`` and ``last_arrival``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(storage.escape_glob(f"{raw_root}/{folder}")).select(
        _path_relative_to_root(spark, raw_root).alias("file_path"),
        to_utc_ntz(col("modificationTime")).alias("last_arrival"),
    )


def _path_relative_to_root(spark: SparkSession, raw_root: str) -> Column:
    root_depth = len(
        PurePosixPath(urlsplit(storage.qualified_uri(spark, raw_root)).path).parts
    )
    root_regex = rf"\A[^:]+:(?://[^/]*)?(?:[^/]*/){{{root_depth}}}"
    return layout.decoded_path(regexp_replace("_metadata.file_path", root_regex, ""))


def _read_numbered_lines(
    spark: SparkSession, raw_root: str, paths: Sequence[str]
) -> DataFrame:
    def read(session: SparkSession) -> DataFrame:
        locations = [storage.escape_glob(f"{raw_root}/{path}") for path in paths]
        return session.read.text(locations, recursiveFileLookup=True).select(
            _path_relative_to_root(spark, raw_root).alias("file_path"),
            col("_metadata.file_block_start").alias("split_start"),
            to_utc_ntz(col("_metadata.file_modification_time")).alias("arrived_at"),
            col("value").alias("line"),
        )

    return number_scanned_lines(scan_with_task_per_split(spark, read))


def filter_table_lines(
    lines: DataFrame, raw: RawTable, slice_args: SliceArguments | None = None
) -> DataFrame:
    """Filter lines by the table's layout and an optional slice, and add the raw partition columns.

    The slice is also applied as a ``file_path`` prefix filter to enable Parquet data skipping.
    """
    spec = any_slice(slice_args, raw.partitions)
    if spec:
        lines = lines.filter(
            startswith("file_path", lit(layout.slice_path_prefix(raw, spec)))
        )
    lines = lines.filter(layout.matches_layout(raw)).withColumns(
        layout.partition_values(raw)
    )
    return lines.filter(layout.matches_slice(raw, spec)) if spec else lines


def filter_lines_by_slices(
    lines: DataFrame, raw: RawTable, slices: Sequence[Slice]
) -> DataFrame:
    """Filter a line table to the paths of one or more complete slices."""
    prefixes = sorted(layout.slice_path_prefix(raw, spec) for spec in slices)
    pruned = lines.filter(
        col("file_path").between(prefixes[0], prefixes[-1] + chr(sys.maxunicode))
    )
    with_partitions = pruned.withColumns(layout.partition_values(raw))
    return with_partitions.filter(layout.matches_any_slice(raw, slices)).drop(
        *raw.partition_columns
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return ``line_count`` and the first and last arrival time per file, regardless of layout.

    Pass the result to :func:`filter_table_lines` to parse each path once instead of once per line.
    """
    file_stats = lines.groupBy("file_path").agg(
        count("*").alias("line_count"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return add_pushdown_barrier(file_stats)
