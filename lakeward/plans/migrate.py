"""Schema migration: rewrite a lake table's history with the column types of an updated mapping."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from lakeward import storage
from lakeward.mapping import ColumnMapping, Slice, TableMapping
from lakeward.operators import catalog
from lakeward.operators.totals import union_by_name
from lakeward.operators.transform import typed_values
from lakeward.plans.typed import list_delivered_slices, typed_rows
from lakeward.sinks.lake import full_refresh
from lakeward.sources.lake import filter_slices
from lakeward.sources.layout import named_folder_values
from lakeward.sqltext import quoted_col


def migrate_table(lines: DataFrame, mapping: TableMapping) -> int:
    """Register and rewrite the lake table with the mapping's schema, and return the row count.

    Slices with raw lines are reparsed, which recovers values lost to the old types. Stored rows in
    the other slices are cast. Old files are retained until all new ones are complete, but the
    table is unreadable in the meantime. Each slice is read with the schema of its own files, so
    the migration is idempotent and can be rerun after an interruption.
    """
    spark = lines.sparkSession
    history_dfs = _scan_and_cast_history(
        spark, mapping, but=list_delivered_slices(lines, mapping)
    )
    migrated_df = union_by_name([typed_rows(lines, mapping), *history_dfs])
    catalog.ensure_lake_table(spark, mapping.lake, mapping)
    return full_refresh(migrated_df, mapping.lake)


def _scan_and_cast_history(
    spark: SparkSession, mapping: TableMapping, but: Sequence[Slice]
) -> Iterator[DataFrame]:
    """Yield one scan per stored schema, cast to the mapping's types. Skip slices in ``but``."""
    table = mapping.lake
    slices_by_schema = defaultdict(list)
    for spec, path in _one_file_per_slice(spark, mapping):
        if spec not in but:
            slices_by_schema[
                spark.read.parquet(storage.escape_glob(path)).schema
            ].append(spec)
    for schema, slices in slices_by_schema.items():
        reader = spark.read.schema(
            StructType([*schema, *table.struct[len(table.data_fields) :]])
        )
        df = reader.parquet(storage.escape_glob(table.location))
        columns = (
            _cast_stored_column(df, col, mapping).alias(col.name)
            for col in mapping.columns
        )
        yield filter_slices(df, table.partitions, slices).select(
            *columns, *table.partitions
        )


def _one_file_per_slice(
    spark: SparkSession, mapping: TableMapping
) -> Iterator[tuple[Slice, str]]:
    partitions = mapping.partitions
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    relative_path = substring_index("path", "/", -len(partitions) - 1)
    files = reader.load(storage.escape_glob(mapping.lake_location))
    first_files = files.groupBy(*named_folder_values(relative_path, partitions)).agg(
        F.min("path").alias("path")
    )
    for *partition_values, path in first_files.dropna(subset="path").toLocalIterator():
        yield dict(zip(partitions, partition_values)), path


def _cast_stored_column(
    df: DataFrame, column: ColumnMapping, mapping: TableMapping
) -> Column:
    """Cast a stored column to its target type if it differs. New columns are filled with null."""
    if column.name not in df.columns:
        return lit(None).cast(column.type.spark_type)
    if df.schema[column.name].dataType == column.type.spark_type:
        return quoted_col(column.name)
    return typed_values(df, mapping, [column.name])[column.name]
