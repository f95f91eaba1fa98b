"""Replay a stored line table through a streaming job to test it against real data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from lakeward import storage
from lakeward.streaming.runner import (
    LARGE_STATE_SETTINGS,
    run_available_now,
    read_line_stream,
)


def replay(
    lines: DataFrame, job: Callable[[DataFrame], DataStreamWriter], num_batches: int = 2
) -> None:
    """Replay all lines through a job in batches, restarting from the checkpoint between them.

    Lines are assigned to batches by a hash of file path and byte offset, so files arrive split and
    out of order. This is the worst case for a job that must be independent of batch boundaries.
    """
    spark = lines.sparkSession
    scratch_dir = storage.create_app_scratch_folder(spark, "replay")
    batch_number = pmod(xxhash64("file_path", "byte_offset"), lit(num_batches))
    lines.withColumn("wave", batch_number).write.partitionBy("wave").parquet(
        f"{scratch_dir}/waiting"
    )
    # Adaptive query execution cannot resize state partitions, so default to one per core.
    num_cores = str(spark.sparkContext.defaultParallelism)
    settings = {**LARGE_STATE_SETTINGS, "spark.sql.shuffle.partitions": num_cores}
    escaped_dir = storage.escape_glob(scratch_dir)
    for index, pending_dir in enumerate(
        storage.glob_folders(spark, f"{escaped_dir}/waiting/wave=*")
    ):
        storage.publish(spark, pending_dir, f"{scratch_dir}/arrived/{index}")
        stream_df = read_line_stream(spark, f"{escaped_dir}/arrived/*", lines.schema)
        run_available_now(spark, job(stream_df), f"{scratch_dir}/checkpoint", settings)
