"""Read raw text files as DataFrames using the declared schema, never schema inference.

Plain and compressed files may share a directory; the file extension determines the codec.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import endswith, expr, lit, rlike, substring_index

from lakeward import storage
from lakeward.errors import MappingError
from lakeward.mapping import RawTable, SliceArguments
from lakeward.mapping.slices import any_slice
from lakeward.mapping.tables import DEDICATED_TASK_FLAG, VISIBLE_NAME_PATTERN
from lakeward.session import scan_with_task_per_split
from lakeward.sources import layout
from lakeward.sources.fields import split_fields
from lakeward.sources.lake import describe_table, matches_storage_layout
from lakeward.sqltext import literal

OVERSIZED_SETTING = "spark.lakeward.maxCompressedBytesPerTask"
DEFAULT_OVERSIZED_BYTES = 32 * 2**20

# File extensions that Spark decompresses on read.
_COMPRESSED = r"(?i)\.(?:gz|gzip|zst|zstd|bz2|deflate|snappy|lz4)\z"

# By default, a file stream skips files more than a week older than the newest file it has seen.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

_LINE_COLUMNS = (
    "_metadata.file_path AS file_path",
    "_metadata.file_size AS file_bytes",
    "_metadata.file_block_start AS split_start",
    "value AS line",
)
_EMPTY_LINES_SQL = (
    "SELECT '' file_path, 0L file_bytes, 0L split_start, '' line WHERE false"
)


def scan_registered_lines(
    spark: SparkSession,
    raw: RawTable,
    slice_args: SliceArguments | None = None,
    *,
    task_per_split: bool = False,
) -> DataFrame:
    """Read lines from the partitions registered in the catalog, in file order within each split.

    The columns are ``file_path`` (a URI), ``file_bytes``, ``split_start``, ``line`` and the raw
    partition columns. ``task_per_split`` reads each split in a dedicated task, so a file's first
    line can be identified without counting, and adds the flag column ``has_own_task``.
    """
    _require_registered(spark, raw)
    spec = any_slice(slice_args, raw.partitions)
    predicate = layout.matches_slice(raw, spec) & layout.is_valid_partition(raw, spec)
    if raw.name_pattern != VISIBLE_NAME_PATTERN:
        predicate &= rlike("_metadata.file_name", lit(rf"\A(?:{raw.name_pattern})\z"))

    def read(session: SparkSession) -> DataFrame:
        session.catalog.refreshTable(raw.lines_identifier)
        df = session.table(raw.lines_identifier).filter(predicate)
        return df.selectExpr(*_LINE_COLUMNS, *raw.partition_columns)

    return _scan(spark, read, task_per_split)


def scan_lines(
    spark: SparkSession,
    raw: RawTable,
    slice_args: SliceArguments | None = None,
    *,
    task_per_split: bool = False,
) -> DataFrame:
    """Read lines like :func:`scan_registered_lines`, but from storage, bypassing the catalog.

    Only the slice's directories are listed. Both Hive-style and bare partition directories become
    string columns with leading zeros preserved. Files that do not match the layout are excluded.
    """
    pattern = layout.slice_glob(raw, any_slice(slice_args, raw.partitions))
    folders = [
        storage.escape_glob(folder) for folder in storage.glob_folders(spark, pattern)
    ]

    def read(session: SparkSession) -> DataFrame:
        if not folders:
            return _apply_layout(session.sql(_EMPTY_LINES_SQL), raw)
        df = session.read.text(folders, recursiveFileLookup=True)
        return _apply_layout(df.selectExpr(*_LINE_COLUMNS), raw)

    return _scan(spark, read, task_per_split)


def stream_lines(spark: SparkSession, raw: RawTable, **options: object) -> DataFrame:
    """Stream lines like :func:`scan_lines`, processing each file once, when it first appears.

    ``options`` are passed to the file source; ``maxBytesPerTrigger`` limits the micro-batch size.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, **{**_NO_FILE_AGE_LIMIT, **options}
    )
    return _apply_layout(
        reader.text(layout.slice_glob(raw, {})).selectExpr(*_LINE_COLUMNS), raw
    )


def scan_raw(
    spark: SparkSession, raw: RawTable, slice_args: SliceArguments | None = None
) -> DataFrame:
    """Read the uncleaned raw table, one row per line: string fields, then partition columns."""
    lines = scan_lines(spark, raw, slice_args).select("line", *raw.partition_columns)
    return split_fields(lines, raw)


def scan_delimited(
    spark: SparkSession, raw: RawTable, slice_args: SliceArguments | None = None
) -> DataFrame:
    """Read the files as delimited text, with the fields ``col1``, ``col2`` and so on."""
    return scan_raw(spark, replace(raw, is_json=False), slice_args)


def scan_json_lines(
    spark: SparkSession, raw: RawTable, slice_args: SliceArguments | None = None
) -> DataFrame:
    """Read the files as one JSON object per line, with a field per mapped key and ``is_bad``."""
    return scan_raw(spark, replace(raw, is_json=True), slice_args)


def scan_compressed(
    spark: SparkSession, raw: RawTable, slice_args: SliceArguments | None = None
) -> DataFrame:
    """Read lines from both plain and compressed files. ``compressed`` flags ``*.gz`` files."""
    lines = scan_lines(spark, raw, slice_args)
    return lines.withColumn("compressed", endswith("file_path", lit(".gz")))


def in_oversized_file(spark: SparkSession) -> Column:
    """Build a predicate for lines from compressed files that exceed the per-task size limit.

    Spark evaluates it against the file listing, so a filtered scan opens only matching files.
    """
    max_bytes = int(spark.conf.get(OVERSIZED_SETTING, str(DEFAULT_OVERSIZED_BYTES)))
    return expr(f"file_bytes > {max_bytes} AND file_path RLIKE {literal(_COMPRESSED)}")


def _require_registered(spark: SparkSession, raw: RawTable) -> None:
    if not spark.catalog.tableExists(raw.lines_identifier):
        raise MappingError(
            f"raw table {raw.name} is not registered; provision its flow first"
        )
    entry = describe_table(spark, raw.lines_identifier)
    if not matches_storage_layout(spark, entry, raw.location, raw.partition_columns):
        raise MappingError(
            f"the declaration of {raw.name} has changed; provision it again"
        )


def _scan(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame], task_per_split: bool
) -> DataFrame:
    if not task_per_split:
        return read(spark)
    return scan_with_task_per_split(spark, read).withColumn(
        DEDICATED_TASK_FLAG, lit(True)
    )


def _apply_layout(lines: DataFrame, raw: RawTable) -> DataFrame:
    """Exclude files that do not match the layout and add the partition columns.

    Spark pushes path filters down to the file listing.
    """
    path = layout.decoded_path(
        substring_index("file_path", "/", -len(raw.partitions) - 2)
    )
    table_folder = raw.location.rsplit("/", 1)[-1]
    lines = lines.filter(layout.matches_layout(raw, path, table_folder))
    return lines.withColumns(layout.partition_values(raw, path, table_folder))
