"""Small-file compaction: rewrite slices fragmented by appends, without changing their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, pmod, substring_index, xxhash64

from lakeward import storage
from lakeward.mapping import LakeTable
from lakeward.operators.joins import Lookup
from lakeward.sinks.lake import full_refresh, overwrite_dynamic_partitions
from lakeward.sources.lake import distinct_slices, filter_slices, scan_lake
from lakeward.sources.layout import named_folder_values

TARGET_FILE_BYTES = 128 * 2**20


def get_file_stats(spark: SparkSession, table: LakeTable) -> DataFrame:
    """Return each slice's number of data ``files`` and total ``bytes``, without reading them."""
    if storage.exists(spark, table.location):
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        listing = reader.load(storage.escape_glob(table.location))
    else:
        listing = spark.createDataFrame([], "path string, length bigint")
    relative_path = substring_index("path", "/", -len(table.partitions) - 1)
    return listing.groupBy(*named_folder_values(relative_path, table.partitions)).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    spark: SparkSession, table: LakeTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite slices with more files than their size requires; return pre-compaction file stats.

    A large slice is written by one task per output file. The old files are kept until the new
    ones are complete. Nothing else may write to a slice while it is being compacted.
    """
    file_stats = storage.checkpoint(get_file_stats(spark, table))
    target_file_count = expr(f"int(ceil(bytes / {target_file_bytes}))")
    fragmented = file_stats.withColumn("_files", target_file_count).filter(
        "files > _files"
    )
    num_tasks = fragmented.agg(F.sum("_files")).first()[0]
    if not num_tasks:
        return file_stats
    df = scan_lake(spark, table)
    partitions = table.partitions
    if not partitions:
        full_refresh(df.repartition(num_tasks), table)
        return file_stats
    # Hash row positions rather than values, so that duplicate rows are also evenly distributed.
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    df = filter_slices(df, partitions, distinct_slices(fragmented, partitions))
    file_counts = Lookup(fragmented.select(*partitions, "_files"), partitions)
    joined = file_counts.join(df.withColumn("_position", position_hash), "left")
    overwrite_dynamic_partitions(
        joined.repartition(num_tasks, *partitions, pmod("_position", "_files")), table
    )
    return file_stats
