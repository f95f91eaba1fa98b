"""Spark runtime helpers for corpus operators: size-bounded Arrow batches and durable staging."""

from __future__ import annotations

import ctypes
import io
import sys
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeward import storage
from lakeward.llm.arrays import SLICE_BYTES, iter_column_slices, iter_batch_slices
from lakeward.session import temporary_settings

type Columns = Mapping[str, object]

# Tasks process one slice at a time, so larger batches would only use more off-heap memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_library = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in tasks, even if it is not installed on the executors."""
    context = spark.sparkContext
    if context in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for path in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                str(path.relative_to(_PACKAGE_DIR.parent)), path.read_bytes()
            )
    zip_path = (
        f"{storage.create_app_scratch_folder(spark, 'library')}/{uuid.uuid4().hex}.zip"
    )
    storage.write_file(spark, zip_path, archive.getvalue())
    context.addPyFile(zip_path)
    _contexts_with_library.add(context)


def release_free_memory() -> None:
    """Return this process's freed memory to the operating system.

    Allocators retain freed memory, so a reused worker would otherwise hold the sum of their peaks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def build_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named lists, NumPy or Arrow arrays. Missing columns are null."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        (
            pa.array(columns[field.name], field.type)
            if field.name in columns
            else pa.nulls(num_rows, field.type)
        )
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of batches of a few MB each."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_free_memory()
        for columns in func(
            chunk for batch in batches for chunk in iter_batch_slices(batch)
        ):
            if (result := build_record_batch(columns, arrow_schema)).num_rows:
                yield result
        release_free_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch of a few MB. It may yield any number of output batches."""
    return map_partitions(
        df,
        lambda batches: (result for batch in batches for result in func(batch)),
        schema,
    )


def map_column(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF that processes a column in slices of a few MB."""
    ship_library(spark)

    def process_column(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_column_slices(values)])

    return arrow_udf(process_column, return_type)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single table. The caller must keep group sizes bounded."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group):
        batches = [build_record_batch(columns, arrow_schema) for columns in func(group)]
        return pa.Table.from_batches(batches, arrow_schema).combine_chunks()

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a shared scratch table kept for the application's lifetime.

    The table survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    return _write_and_reload(
        df, storage.create_app_scratch_folder(df.sparkSession, "corpus")
    )


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Stage ``df`` like :func:`materialise`, but keep the table only until the block exits."""
    with storage.temporary_folder(df.sparkSession, "corpus") as folder:
        yield _write_and_reload(df, folder)


def append_table(df: DataFrame, folder: str) -> None:
    """Append ``df`` to a Parquet folder and clean up the upstream shuffle files."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF | SMALL_BATCH_CONF):
        df.write.mode("append").option("compression", "zstd").parquet(folder)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    append_table(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(storage.escape_glob(folder))
