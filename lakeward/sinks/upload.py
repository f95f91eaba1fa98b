"""Upload source files to their partition directories in the raw zone.

File names and lines are preserved. An upload overwrites an existing file with the same name and
leaves all other files unchanged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    inline,
    lit,
    octet_length,
    raise_error,
    rlike,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from lakeward import storage
from lakeward.errors import LakewardError, SliceError
from lakeward.mapping import RawTable, SliceArguments
from lakeward.mapping.slices import any_slice, complete_slice, format_partition_column
from lakeward.operators.dealing import repartition_by_size
from lakeward.operators.row_numbers import file_block_index
from lakeward.session import create_report_df
from lakeward.sinks import file_tasks
from lakeward.sources import layout
from lakeward.sources.line_tables import filter_table_lines

cloudpickle.register_pickle_by_value(file_tasks)

# Compression codecs of Spark's text writer, mapped to the file extensions that select them.
_CODECS = dict(
    gzip="gz|gzip", bzip2="bz2", deflate="deflate", snappy="snappy", lz4="lz4"
)

# Sort overhead per line, excluding its text: the block hash, the byte offset and their pointers.
_SORT_BYTES_PER_LINE = 144


def upload_files(
    spark: SparkSession,
    raw: RawTable,
    slice_args: SliceArguments | None,
    files: Sequence[str],
) -> None:
    """Copy files byte for byte into one slice, in parallel. Executors must be able to read them."""
    folders = layout.slice_folders(raw, complete_slice(slice_args, raw.partitions))
    copies = []
    for file in map(str, files):
        if not storage.exists(spark, file):
            raise LakewardError(f"cannot upload {file}: no such file")
        path = "/".join([*folders, file.rsplit("/", 1)[-1]])
        if layout.is_stray(raw, path):
            raise LakewardError(f"cannot upload {file}: no load would read {path}")
        copies.append((storage.qualified_uri(spark, file), path))
    for path, count in Counter(path for _, path in copies).items():
        if count > 1:
            raise LakewardError(f"cannot upload {count} files to the same path {path}")
    if copies:
        num_tasks = min(len(copies), spark.sparkContext.defaultParallelism)
        df = create_report_df(spark, copies, "source string, path string").repartition(
            num_tasks
        )
        with storage.temporary_folder(
            spark, "_upload", parent=raw.location
        ) as staging_dir:
            writer = _file_writer(spark, raw, staging_dir)
            _run(df.mapInArrow(writer.copy_files, file_tasks.DONE_SCHEMA))


def upload_lines(
    df: DataFrame, raw: RawTable, slice_args: SliceArguments | None = None
) -> None:
    """Write files from rows of ``file_name``, ``byte_offset`` and ``line``.

    Partition values omitted from the slice are read from columns of the same name, so one call can
    write many slices. Integers are zero-padded. Extensions such as ``.gz`` enable compression.
    """
    spec = any_slice(slice_args, raw.partitions)
    layout.slice_folders(raw, spec)
    if missing := [name for name in raw.partitions if name not in (*spec, *df.columns)]:
        raise SliceError(
            f"neither the slice nor the files have a value for {missing[0]!r}"
        )
    partition_exprs = {
        name: lit(spec[name]) if name in spec else format_partition_column(df, name)
        for name in raw.partitions
    }
    path = layout.relative_file_path(raw, partition_exprs, col("file_name"))
    is_valid_path = rlike(
        path, lit(rf"\A(?!.*(?:\A|/)[._]){layout.layout_regex(raw)}\z")
    )
    error = raise_error(
        concat_ws(" ", lit("no load would read the uploaded file"), path)
    )
    upload_df = df.select(
        when(is_valid_path, path).otherwise(error).alias("path"),
        file_block_index(df).alias("block"),
        "byte_offset",
        concat_ws("", "line").alias("line"),
    )
    # Stage the input so that the block listing and every per-codec write see the same rows.
    with storage.staged(upload_df) as staged_df:
        _write_files(staged_df, raw)


def to_upload_rows(
    lines: DataFrame, raw: RawTable, slice_args: SliceArguments | None = None
) -> DataFrame:
    """Convert a line table, or one slice of it, to the input schema of :func:`upload_lines`."""
    partitions = zip(raw.partition_columns, raw.partitions)
    return filter_table_lines(lines, raw, slice_args).select(
        substring_index("file_path", "/", -1).alias("file_name"),
        "byte_offset",
        "line",
        *(col(source).alias(name) for source, name in partitions),
    )


def _write_files(df: DataFrame, raw: RawTable) -> None:
    """Write each block of a file as a separate part file, then concatenate the parts.

    This distributes even very large files across many tasks. A multi-block file is assembled by a
    single task, as a plain byte copy, only if the file system lacks native concatenation.
    """
    spark = df.sparkSession
    cases = (
        when(col("path").rlike(rf"(?i)\.(?:{x})\z"), name)
        for name, x in _CODECS.items()
    )
    # Name the part's directory by hash, since an escaped path may exceed the name length limit.
    key = sha2(concat_ws("/", "path", "block"), 256)
    part_cols = {"codec": coalesce(*cases, lit("none")), "key": key}
    sort_size = F.sum(octet_length("line") + _SORT_BYTES_PER_LINE).alias("sort_bytes")
    blocks = storage.checkpoint(
        df.groupBy("path", "block").agg(sort_size).withColumns(part_cols)
    )

    with storage.temporary_folder(spark, "_upload", parent=raw.location) as staging_dir:
        for codec, sort_bytes in blocks.groupBy("codec").sum("sort_bytes").collect():
            by_block = repartition_by_size(df, sort_bytes, "path", "block").withColumns(
                part_cols
            )
            codec_df = by_block.filter(col("codec") == codec)
            sorted_df = codec_df.sortWithinPartitions("key", "byte_offset").select(
                "key", "line"
            )
            part_writer = sorted_df.write.partitionBy("key").option(
                "maxRecordsPerFile", 0
            )
            part_writer.text(f"{staging_dir}/{codec}", codec)

        writer = _file_writer(spark, raw, staging_dir)
        folders = blocks.withColumn(
            "folder", format_string("%s/key=%s", "codec", "key")
        )
        folders = folders.repartition(spark.sparkContext.defaultParallelism)
        parts = folders.mapInArrow(writer.find_parts, file_tasks.PART_SCHEMA)
        if storage.can_concatenate(spark, staging_dir):
            parts = _concatenate_parts(parts, staging_dir)
        by_file = parts.repartition("path").sortWithinPartitions("path", "block")
        _run(by_file.mapInArrow(writer.join_parts, file_tasks.DONE_SCHEMA))


def _concatenate_parts(parts: DataFrame, staging_dir: str) -> DataFrame:
    """Merge each file's parts using native concatenation and return one part per file."""
    ordered = sort_array(collect_list(struct("block", "part"))).alias("parts")
    files = storage.checkpoint(
        parts.groupBy("path").agg(ordered, F.sum("size").alias("size"))
    )
    for (names,) in (
        files.filter(size("parts") > 1).select("parts.part").toLocalIterator()
    ):
        storage.concatenate(
            parts.sparkSession, [f"{staging_dir}/{name}" for name in names]
        )
    return files.select("path", inline(F.slice("parts", 1, 1)), "size")


def _file_writer(
    spark: SparkSession, raw: RawTable, staging_dir: str
) -> file_tasks.FileWriter:
    return file_tasks.FileWriter(
        storage.qualified_uri(spark, raw.location),
        storage.qualified_uri(spark, staging_dir),
    )


def _run(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
