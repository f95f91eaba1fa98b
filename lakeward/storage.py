"""Shared storage utilities built on the session's Hadoop FileSystem API.

This module handles metadata only. It deletes nothing but the uniquely named temporary directories
it creates; table data is removed by Spark through ``INSERT OVERWRITE``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from lakeward.errors import LakewardError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    filesystem, path = _resolve(spark, location)
    filesystem.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and its parent directories if the file does not exist."""
    filesystem, path = _resolve(spark, location)
    filesystem.createNewFile(path)


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, path = _resolve(spark, location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(content)


def publish(spark: SparkSession, staging_path: str, location: str) -> None:
    """Atomically rename a staged file or directory so that readers never see partial output."""
    filesystem, source = _resolve(spark, staging_path)
    _, target = _resolve(spark, location)
    filesystem.mkdirs(target.getParent())
    if filesystem.exists(target) or not filesystem.rename(source, target):
        raise LakewardError(f"cannot publish {staging_path} as {location}")


def publish_files(spark: SparkSession, staging_dir: str, location: str) -> None:
    """Move staged part files into the target directory, with one atomic rename per file."""
    filesystem, pattern = _resolve(spark, f"{escape_glob(staging_dir)}/part-*")
    for part in (status.getPath() for status in filesystem.globStatus(pattern)):
        publish(spark, part.toString(), f"{location}/{part.getName()}")


def can_concatenate(spark: SparkSession, location: str) -> bool:
    """Return whether the file system supports native concatenation, as HDFS does."""
    filesystem, path = _resolve(spark, location)
    return filesystem.hasPathCapability(path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, parts: Sequence[str]) -> None:
    """Natively concatenate completed part files, in order, into the first part's path.

    Some file systems append to the target and others overwrite it, so it starts as an empty file.
    """
    filesystem, target = _resolve(spark, parts[0])
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    sources = spark.sparkContext._gateway.new_array(path_class, len(parts))
    for index, part in enumerate(parts):
        # HDFS can only concatenate files in the same directory.
        sibling_path = f"{parts[0]}.{index}"
        publish(spark, part, sibling_path)
        sources[index] = path_class(sibling_path)
    touch(spark, parts[0])
    filesystem.concat(target, sources)


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified Hadoop path of a location, including its scheme."""
    filesystem, path = _resolve(spark, location)
    return filesystem.makeQualified(path).toString()


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified, encoded URI that resolves identically on every node."""
    filesystem, path = _resolve(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def same_location(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths, with or without a scheme, resolve to the same location."""
    return urlsplit(qualified_uri(spark, first)) == urlsplit(
        qualified_uri(spark, second)
    )


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the location is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def glob_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the directories that match a glob pattern, without listing their contents."""
    filesystem, path = _resolve(spark, pattern)
    matches = filesystem.globStatus(path) or []
    return [match.getPath().toString() for match in matches if match.isDirectory()]


def shared_scratch_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, set by ``spark.checkpoint.dir``.

    If none is configured, a local session falls back to a temporary directory. A cluster session
    raises ``LakewardError``, since a node-local directory would be lost if its node failed.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise LakewardError(
                f"set {CHECKPOINT_SETTING} to a folder on shared storage"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lakeward-"))
    return configured_dir or sc.getCheckpointDir()


def _create_unique_folder(spark: SparkSession, parent: str, prefix: str):
    filesystem, path = _resolve(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    filesystem.mkdirs(path)
    return filesystem, filesystem.makeQualified(path)


def create_app_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    filesystem, path = _create_unique_folder(
        spark, shared_scratch_folder(spark), prefix
    )
    filesystem.deleteOnExit(path)
    return path.toString()


@contextmanager
def temporary_folder(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a temporary directory, in shared scratch space by default, and delete it on exit.

    It is retained on error because it may hold the only complete copy of a table's new rows.
    """
    filesystem, path = _create_unique_folder(
        spark, parent or shared_scratch_folder(spark), prefix
    )
    try:
        yield path.toString()
    except Exception as error:
        error.add_note(f"work in progress is kept in {path.toString()}")
        raise
    filesystem.delete(path, True)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame in shared scratch space and yield a copy valid until the context exits."""
    spark = df.sparkSession
    with temporary_folder(spark, "staged") as staging_dir:
        df.write.mode("append").parquet(staging_dir)
        yield spark.read.schema(df.schema).parquet(escape_glob(staging_dir))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared scratch space so that it survives executor loss."""
    shared_scratch_folder(df.sparkSession)
    return df.checkpoint()
