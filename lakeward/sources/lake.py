"""Read typed lake tables as DataFrames. Partition values are strings and keep leading zeros."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from lakeward import storage
from lakeward.errors import MappingError
from lakeward.mapping import LakeTable, Slice, SliceArguments
from lakeward.mapping.slices import any_slice, as_stored, in_slice
from lakeward.sqltext import (
    identifier,
    in_predicate,
    multi_column_in_predicate,
    literal,
)

# The directory name Spark uses for a null or empty partition value.
MISSING_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def filter_partition(
    df: DataFrame, partitions: Sequence[str], slice_args: SliceArguments | None
) -> DataFrame:
    """Filter lake rows to a slice, with partition pruning. Empty slice values are ignored."""
    return df.filter(in_slice(as_stored(any_slice(slice_args, partitions))))


def filter_slices(
    df: DataFrame, partitions: Sequence[str], slices: Iterable[Slice]
) -> DataFrame:
    """Filter rows to any of the given complete slices, with partition pruning."""
    slice_values = [[spec[name] for name in partitions] for spec in slices]
    for name, values in zip(partitions, zip(*slice_values)):
        if MISSING_PARTITION_VALUE not in values:
            df = df.filter(in_predicate(identifier(name), values))
    return df.filter(
        multi_column_in_predicate(_folder_values(partitions), slice_values)
    )


def distinct_slices(df: DataFrame, partitions: Sequence[str]) -> list[Slice]:
    """Return one slice per distinct partition in ``df``, as the catalog would list them."""
    partition_rows = df.selectExpr(*_folder_values(partitions)).distinct().collect()
    return [dict(zip(partitions, row)) for row in sorted(partition_rows)]


def catalog_entry(spark: SparkSession, table: LakeTable) -> dict:
    """Return a lake table's catalog metadata, including its location, comment and properties."""
    if not spark.catalog.tableExists(table.identifier):
        raise MappingError(
            f"lake table {table.name} is not registered; provision its flow first"
        )
    return describe_table(spark, table.identifier)


def describe_table(spark: SparkSession, quoted_name: str) -> dict:
    """Return the catalog metadata of any registered table."""
    (entry,) = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted_name} AS JSON").first()
    return json.loads(entry)


def matches_storage_layout(
    spark: SparkSession, entry: dict, location: str, partitions: Sequence[str]
) -> bool:
    """Return whether a catalog entry has the given location and partition columns."""
    return (
        entry.get("partition_columns", []) == list(partitions)
        and "location" in entry
        and storage.same_location(spark, entry["location"], location)
    )


def is_registered_as_declared(spark: SparkSession, table: LakeTable) -> bool:
    """Return whether a registered table has the declared schema, partitioning and location."""
    return (
        matches_storage_layout(
            spark, catalog_entry(spark, table), table.location, table.partitions
        )
        and spark.table(table.identifier).schema.simpleString()
        == table.struct.simpleString()
    )


def require_registered(spark: SparkSession, table: LakeTable) -> None:
    """Raise ``MappingError`` if the table is unregistered or differs from its declaration."""
    if not is_registered_as_declared(spark, table):
        raise MappingError(
            f"the declaration of {table.name} has changed; provision it again"
        )


def has_stream_log(spark: SparkSession, table: LakeTable) -> bool:
    """Check for a streaming file sink log. If present, Spark reads only the files it lists."""
    return storage.exists(spark, f"{table.location}/_spark_metadata")


def scan_lake(
    spark: SparkSession, table: LakeTable, slice_args: SliceArguments | None = None
) -> DataFrame:
    """Read a registered table, or a slice of it, including data written by other sessions."""
    require_registered(spark, table)
    spark.catalog.refreshTable(table.identifier)
    return filter_partition(spark.table(table.identifier), table.partitions, slice_args)


def scan_lake_files(
    spark: SparkSession, table: LakeTable, slice_args: SliceArguments | None = None
) -> DataFrame:
    """Read a table directly from storage using its declared schema, bypassing the catalog."""
    if not storage.exists(spark, table.location):
        return spark.createDataFrame([], table.struct)
    df = spark.read.schema(table.struct).parquet(storage.escape_glob(table.location))
    return filter_partition(df, table.partitions, slice_args)


def list_stored_slices(
    spark: SparkSession, table: LakeTable, partial_spec: Slice
) -> list[Slice]:
    """List the complete slices in storage that match ``partial_spec``, registered or not."""
    levels = (
        f"{name}={partial_spec[name] if partial_spec.get(name, '').isalnum() else '*'}"
        for name in table.partitions
    )
    pattern = "/".join([storage.escape_glob(table.location), *levels])
    slices = []
    for folder in storage.glob_folders(spark, pattern):
        pairs = (
            level.split("=", 1) for level in folder.split("/")[-len(table.partitions) :]
        )
        slices.append({name: unquote(value) for name, value in pairs})
    return [spec for spec in slices if partial_spec.items() <= spec.items()]


def _folder_values(partitions: Sequence[str]) -> list[str]:
    default = literal(MISSING_PARTITION_VALUE)
    return [
        f"if({name} <> '', {name}, {default})" for name in map(identifier, partitions)
    ]
