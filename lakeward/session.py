"""Spark session setup and session-level helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Performance and skew-handling settings. They do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Type conversion costs far more per byte than scanning, so parallelize even small inputs.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Avoid the pre-write sort in tasks that write only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # The JVM does not JIT-compile larger methods, which wide mappings would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Using the JVM's case mappings saves each executor seconds of loading the ICU tables.
    "spark.sql.icu.caseMappings.enabled": "false",
}

_NEW_SESSION_SETTINGS = {
    # The lake stores timestamps in UTC, so user formulas should be evaluated in UTC too.
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpointed intermediate results once no plan references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loads repeat the same plans, so keep their generated code cached across a flow of many tables.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site per expression makes wide mappings several times slower to plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "lakeward",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``spark-submit`` settings override the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**_NEW_SESSION_SETTINGS, **(settings or {})}
    ).getOrCreate()
    apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Like :func:`apply_default_settings`, but unset the added settings when the block exits."""
    added_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def scan_with_task_per_split(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return a file scan with one task per split, regardless of the number of cores.

    Spark bin-packs splits using the settings of the session that opened the files. ``read`` gets
    an isolated session, so the caller's session and any concurrent jobs are unaffected.
    """
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        if scan_session.conf.isModifiable(key) or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    scan_session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    scan_df = read(scan_session)
    # A union uses the session of its left input, which is empty here and gets optimized away.
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in scan_df.schema
    )
    return spark.range(0).select(*null_columns).where("false").union(scan_df)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]], max_parallel: int = 8
) -> list[Future]:
    """Run independent Spark actions concurrently and wait for all of them to finish."""
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_all(spark: SparkSession, actions: Sequence[Callable[[], object]]) -> list:
    """Return the results of :func:`run_concurrently`, or raise the first failed action's error."""
    return [future.result() for future in run_concurrently(spark, actions)]


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small run report, such as one row per table or call."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
