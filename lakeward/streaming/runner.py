"""Helpers for reading line streams and starting streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lakeward.session import apply_default_settings
from lakeward.sources.line_tables import LINE_SCHEMA

# State grows with key cardinality, so store it on disk in RocksDB with changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = threading.Lock()


def read_line_stream(
    spark: SparkSession,
    location: str,
    schema: StructType | str = LINE_SCHEMA,
    **options: object,
) -> DataFrame:
    """Stream delivered lines from a directory of Parquet files using an explicit schema.

    ``options`` are passed to the file source; ``maxBytesPerTrigger`` limits the batch size.
    """
    return spark.readStream.schema(schema).options(**options).parquet(location)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    settings: Mapping[str, str] = LARGE_STATE_SETTINGS,
) -> StreamingQuery:
    """Start or resume a streaming query using a checkpoint directory on shared storage.

    ``settings`` apply only to this query and do not override values already set on the session.
    """
    # A query copies the session config at startup, so the settings can be unset right afterwards.
    with _START_LOCK:
        added_keys = apply_default_settings(spark, settings)
        try:
            return writer.option("checkpointLocation", checkpoint).start()
        finally:
            for key in added_keys:
                spark.conf.unset(key)


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    settings: Mapping[str, str] = LARGE_STATE_SETTINGS,
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    start(
        spark, writer.trigger(availableNow=True), checkpoint, settings
    ).awaitTermination()
