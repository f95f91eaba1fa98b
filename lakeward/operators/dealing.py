"""Size-based repartitioning: scale the task count with the data to bound per-task memory."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

TASK_BYTES_KEY = "spark.lakeward.taskBytes"
DEFAULT_TASK_BYTES = 32 * 2**20


def repartition_by_size(df: DataFrame, memory_bytes: int, *keys: str) -> DataFrame:
    """Repartition by key for an operation that needs ``memory_bytes`` in total.

    Each task gets about ``spark.lakeward.taskBytes``. Adaptive query execution cannot ensure this,
    as it measures compressed bytes and only coalesces the partitions of such a shuffle.
    """
    spark = df.sparkSession
    num_partitions = ceil(
        memory_bytes / int(spark.conf.get(TASK_BYTES_KEY, str(DEFAULT_TASK_BYTES)))
    )
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )
