"""Append to, overwrite and truncate partitions of a registered lake table.

New files are always fully written before old ones are deleted: Spark stages them in a hidden
per-job folder and swaps partition folders when the job commits. A failed job therefore changes
nothing, and jobs that overwrite different slices do not conflict.

The swap itself is not atomic. If the application crashes during it, rerunning the same load
restores the table. Rows derived from the table itself, as in a merge or a compaction, must then
be recovered from the hidden ``.spark-staging-*`` folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, collect_set, count, expr, lit

from lakeward import storage
from lakeward.errors import LakewardError, MappingError, SliceError
from lakeward.mapping import LakeTable, Slice, SliceArguments
from lakeward.mapping.slices import as_stored, leading_slice, format_partition_column
from lakeward.operators import catalog
from lakeward.session import run_all
from lakeward.sources.lake import (
    MISSING_PARTITION_VALUE,
    filter_slices,
    has_stream_log,
    require_registered,
    list_stored_slices,
)
from lakeward.sqltext import identifier, literal, partition_clause, properties

_SWAP_OPTIONS = properties({"partitionOverwriteMode": "dynamic"})

# A truncate job writes no files, so it need not list or clean up the staging folder that it
# shares with other jobs on the table.
_EMPTYING_OPTIONS = properties(
    {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.algorithm.version": "2",
        "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
)

_WHOLE_TABLE_PARTITION = "whole_table"

_IGNORE_OPTIONS_SETTING = "spark.sql.legacy.readFileSourceTableCacheIgnoreOptions"


def write_lake(df: DataFrame, table: LakeTable) -> None:
    """Append rows to the table with dynamic partitioning, matching columns by name."""
    _require_writable(df.sparkSession, table)
    _rebalance_by_partition(_conform_to_schema(df, table), table).write.insertInto(
        table.identifier
    )


def write_lake_files(df: DataFrame, table: LakeTable) -> None:
    """Like :func:`write_lake`, but write directly to storage, for an unregistered table."""
    writer = _rebalance_by_partition(
        _conform_to_schema(df, table).to(table.struct), table
    ).write
    writer.mode("append").partitionBy(*table.partitions).parquet(table.location)


def overwrite_partition(
    df: DataFrame,
    table: LakeTable,
    slice_args: SliceArguments,
    *,
    grouped: bool = False,
) -> int:
    """Overwrite a complete slice or a slice prefix with ``df``, and return the row count.

    All existing rows in the slice are deleted, even in partitions that get no new rows, and a row
    outside the slice fails the job. Set ``grouped`` if the rows are already clustered by partition,
    as they are when read from raw files, so that no shuffle is needed to avoid many small files.
    """
    values = _resolve_overwrite_slice(table, slice_args)
    df = _conform_to_schema(df, table).withColumns(
        {name: expr(_assert_equal_sql(name, value)) for name, value in values.items()}
    )
    grouped = grouped or len(values) == len(table.partitions)
    return _overwrite_slice(df, table, values, grouped)


def replace_slices(df: DataFrame, table: LakeTable, slices: Sequence[Slice]) -> int:
    """Overwrite several complete slices with the matching rows of ``df``, in a single pass.

    ``df`` may be read from the table itself. Returns the number of rows written.
    """
    if not slices:
        return 0
    if not table.partitions:
        return full_refresh(df, table)
    spark = df.sparkSession
    df = filter_slices(_conform_to_schema(df, table), table.partitions, slices)
    row_count, written_slices = overwrite_dynamic_partitions(
        _rebalance_by_partition(df, table), table
    )
    written_keys = {frozenset(values.items()) for values in written_slices}
    unwritten_keys = {
        tuple(spec.items())
        for spec in slices
        if frozenset(spec.items()) not in written_keys
    }
    stale_slices = [
        values
        for values in map(dict, unwritten_keys)
        if list_stored_slices(spark, table, values)
    ]
    truncate_slices(spark, table, stale_slices)
    return row_count


def truncate_slices(
    spark: SparkSession, table: LakeTable, slices: Sequence[Slice]
) -> None:
    """Truncate several slices concurrently. Partition values must be in their stored format."""
    run_all(spark, [partial(_empty, spark, table, values) for values in slices])


def full_refresh(df: DataFrame, table: LakeTable, *, grouped: bool = False) -> int:
    """Overwrite the whole table with ``df``, which may be read from it. Returns the row count."""
    spark = df.sparkSession
    df = _conform_to_schema(df, table)
    if table.partitions:
        return _overwrite_slice(df, table, {}, grouped)
    _require_writable(spark, table)
    with _as_single_partition_table(spark, table) as temp_table:
        row_count, _ = overwrite_dynamic_partitions(
            df.withColumn(_WHOLE_TABLE_PARTITION, lit(_WHOLE_TABLE_PARTITION)),
            temp_table,
        )
    if not row_count:
        df.limit(0).write.insertInto(table.identifier, overwrite=True)
    spark.catalog.refreshTable(table.identifier)
    return row_count


@contextmanager
def _as_single_partition_table(
    spark: SparkSession, table: LakeTable
) -> Iterator[LakeTable]:
    """Register an unpartitioned table's folder as the only partition of a temporary table.

    On overwrite, Spark deletes an unpartitioned table's old files before writing, but a
    partition's only afterwards.
    """
    location = storage.absolute_path(spark, table.location)
    with storage.temporary_folder(
        spark, "_refresh", location.rpartition("/")[0]
    ) as staging_dir:
        name = f"{table.name}__refresh_{uuid.uuid4().hex[:12]}"
        temp_table = replace(
            table, name=name, location=staging_dir, partitions=(_WHOLE_TABLE_PARTITION,)
        )
        catalog.create_lake_table(spark, temp_table)
        try:
            partition_sql = f"{partition_clause({_WHOLE_TABLE_PARTITION: _WHOLE_TABLE_PARTITION})} LOCATION {literal(location)}"
            spark.sql(f"ALTER TABLE {temp_table.identifier} ADD {partition_sql}")
            yield temp_table
        finally:
            spark.sql(f"DROP TABLE {temp_table.identifier}")


def overwrite_dynamic_partitions(
    df: DataFrame, table: LakeTable
) -> tuple[int, list[Slice]]:
    """Overwrite only the partitions present in ``df``, writing one file per partition per task.

    Returns the number of rows and the slices that were written.
    """
    spark = df.sparkSession
    _require_writable(spark, table)
    if spark.conf.get(_IGNORE_OPTIONS_SETTING, "false").lower() == "true":
        raise LakewardError(
            f"{_IGNORE_OPTIONS_SETTING} would make this replace the whole table"
        )
    observation = Observation()
    observed_df = _conform_to_schema(df, table).observe(
        observation,
        count("*").alias("rows"),
        collect_set(array(*table.partitions)).alias("partitions"),
    )
    statement = f"INSERT OVERWRITE {table.identifier} WITH {_SWAP_OPTIONS} SELECT * FROM {{rows}}"
    spark.sql(statement, rows=observed_df)
    metrics = observation.get
    return metrics["rows"], [
        {
            name: value or MISSING_PARTITION_VALUE
            for name, value in zip(table.partitions, values)
        }
        for values in metrics["partitions"]
    ]


def purge_partition(
    spark: SparkSession, table: LakeTable, slice_args: SliceArguments
) -> None:
    """Delete all rows in a complete slice or under a slice prefix. A missing slice is a no-op."""
    values = _resolve_overwrite_slice(table, slice_args)
    _require_writable(spark, table)
    if list_stored_slices(spark, table, values):
        _empty(spark, table, values)


def _require_writable(spark: SparkSession, table: LakeTable) -> None:
    if has_stream_log(spark, table):
        raise LakewardError(
            f"{table.name} belongs to a stream, whose log would hide other writes"
        )
    require_registered(spark, table)


def _resolve_overwrite_slice(table: LakeTable, slice_args: SliceArguments) -> Slice:
    values = leading_slice(slice_args, table.partitions)
    if not values:
        raise SliceError(
            f"an empty slice is all of {table.name}; ask for a full refresh instead"
        )
    return as_stored(values)


def _conform_to_schema(df: DataFrame, table: LakeTable) -> DataFrame:
    """Select the table's columns in schema order, formatting partition values as strings."""
    input_columns = {name.lower() for name in df.columns}
    if missing := [name for name in table.columns if name not in input_columns]:
        raise MappingError(f"rows for {table.name} lack the columns {missing}")
    df = df.selectExpr(*map(identifier, table.columns))
    non_string_partitions = [
        name
        for name, dtype in df.dtypes
        if name in table.partitions and dtype != "string"
    ]
    return df.withColumns(
        {name: format_partition_column(df, name) for name in non_string_partitions}
    )


def _rebalance_by_partition(df: DataFrame, table: LakeTable) -> DataFrame:
    """Rebalance by partition columns to avoid small files. AQE splits skewed partitions."""
    return df.hint("rebalance", *table.partitions) if table.partitions else df


def _assert_equal_sql(name: str, value: str) -> str:
    message = literal(f"a row lies outside the slice {name} = {value}")
    return f"if({identifier(name)} = {literal(value)}, {identifier(name)}, raise_error({message}))"


def _overwrite_slice(
    df: DataFrame, table: LakeTable, prefix: Slice, grouped: bool
) -> int:
    spark = df.sparkSession
    existing_slices = list_stored_slices(spark, table, prefix)
    row_count, written_slices = overwrite_dynamic_partitions(
        df if grouped else _rebalance_by_partition(df, table), table
    )
    for values in _find_stale_slices(
        existing_slices, written_slices, min_depth=max(len(prefix), 1)
    ):
        _empty(spark, table, values)
    return row_count


def _find_stale_slices(
    existing_slices: Sequence[Slice], written_slices: Sequence[Slice], min_depth: int
) -> list[Slice]:
    """Return existing slices that received no rows, collapsed to their shortest stale prefixes.

    For example, a fully stale year is returned as one slice rather than one per day.
    """

    def list_prefixes(values: Slice) -> list[tuple]:
        return [
            tuple(values.items())[:depth] for depth in range(min_depth, len(values) + 1)
        ]

    written_prefixes = {
        prefix for values in written_slices for prefix in list_prefixes(values)
    }
    stale_prefixes = set()
    for values in existing_slices:
        stale_prefixes.update(
            [
                prefix
                for prefix in list_prefixes(values)
                if prefix not in written_prefixes
            ][:1]
        )
    return [dict(prefix) for prefix in sorted(stale_prefixes)]


def _empty(spark: SparkSession, table: LakeTable, values: Slice) -> None:
    """Truncate a slice by overwriting it with no rows, and drop its partitions from the catalog."""
    dynamic_partitions = {name: None for name in table.partitions if name not in values}
    nulls = ", ".join(["NULL"] * (len(table.data_fields) + len(dynamic_partitions)))
    spark.sql(
        f"INSERT OVERWRITE {table.identifier} WITH {_EMPTYING_OPTIONS}"
        f" {partition_clause({**values, **dynamic_partitions})} SELECT {nulls} WHERE false"
    )
    if not dynamic_partitions:
        spark.sql(
            f"ALTER TABLE {table.identifier} DROP IF EXISTS {partition_clause(values)}"
        )
