"""Catalog operations for raw and lake tables. All are external, so no DDL here modifies data files.

A raw table is a view of string fields over an external text table, ``<name>__lines``, which holds
the partitions. This needs no Hive support, and works with any catalog that tracks partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from lakeward import storage
from lakeward.errors import MappingError
from lakeward.mapping import LakeTable, RawTable, Slice, SliceArguments, TableMapping
from lakeward.mapping.slices import complete_slice
from lakeward.sources import layout
from lakeward.sources.fields import fields_query
from lakeward.sources.lake import is_registered_as_declared
from lakeward.sqltext import identifier, literal, partition_clause, properties

_PARTITIONS_PER_STATEMENT = 500


def build_drop_statements(mapping: TableMapping) -> list[str]:
    return [
        f"DROP VIEW IF EXISTS {mapping.raw.identifier}",
        f"DROP TABLE IF EXISTS {mapping.raw.lines_identifier}",
        f"DROP TABLE IF EXISTS {mapping.lake.identifier}",
    ]


def build_raw_table_statements(mapping: TableMapping) -> list[str]:
    raw = mapping.raw
    table_properties = {
        "flow": mapping.flow,
        "format": "json" if raw.is_json else "csv",
        "delimiter": "" if raw.is_json else raw.delimiter,
        "compression_type": raw.compression,
        "tags": " ".join(mapping.tags),
    }
    metadata_sql = f"COMMENT {literal(mapping.description)} TBLPROPERTIES {properties(table_properties)}"
    comments = {column.field: column.description for column in mapping.columns}
    view_columns = [*raw.fields, *raw.partition_columns]
    columns_sql = ", ".join(
        identifier(name) + _build_comment_clause(comments.get(name))
        for name in view_columns
    )
    lines_sql = f"SELECT value AS line, * FROM {raw.lines_identifier}"
    fields_sql = fields_query(lines_sql, raw, raw.partition_columns)
    return [
        _build_create_schema_sql(raw.schema),
        _build_create_table_sql(
            raw.lines_identifier,
            ["value STRING"],
            "text",
            raw.partition_columns,
            raw.location,
        )
        + f" {metadata_sql}",
        f"CREATE OR REPLACE VIEW {raw.identifier} ({columns_sql}) {metadata_sql}"
        f" AS SELECT {', '.join(map(identifier, view_columns))} FROM ({fields_sql})",
    ]


def build_lake_table_statements(
    table: LakeTable, mapping: TableMapping | None = None
) -> list[str]:
    comments = (
        {column.name: column.description for column in mapping.columns}
        if mapping
        else {}
    )
    columns = [
        f"{identifier(field.name)} {field.dataType.simpleString()}"
        + _build_comment_clause(comments.get(field.name))
        for field in table.data_fields
    ]
    create_sql = _build_create_table_sql(
        table.identifier, columns, "parquet", table.partitions, table.location
    )
    if mapping:
        table_properties = {
            "flow": mapping.flow,
            "format": "parquet",
            "key_columns": ",".join(mapping.key),
            "required_columns": ",".join(mapping.required),
            "tags": " ".join(mapping.tags),
        }
        create_sql += f"{_build_comment_clause(mapping.description)} TBLPROPERTIES {properties(table_properties)}"
    return [_build_create_schema_sql(table.schema), create_sql]


def build_repair_statements(spark: SparkSession, mapping: TableMapping) -> list[str]:
    """Build the statements that register the raw and lake partitions currently in storage."""
    return build_raw_repair_statements(
        spark, mapping.raw
    ) + build_lake_repair_statements(spark, mapping.lake)


def build_lake_repair_statements(spark: SparkSession, table: LakeTable) -> list[str]:
    if not table.partitions or not storage.exists(spark, table.location):
        return []
    return [f"REPAIR TABLE {table.identifier}"]


def build_raw_repair_statements(spark: SparkSession, raw: RawTable) -> list[str]:
    """Build the statements that register a raw table's partitions.

    Spark only discovers Hive-style ``key=value`` folders, so bare folders are added explicitly.
    """
    if not raw.partitions or not storage.exists(spark, raw.location):
        return []
    if not raw.bare_folders:
        return [f"REPAIR TABLE {raw.lines_identifier}"]
    return build_add_partition_statements(raw, list_stored_raw_slices(spark, raw, {}))


def list_stored_raw_slices(
    spark: SparkSession, raw: RawTable, values: Slice
) -> list[Slice]:
    """List the untruncated partition values of the raw folders that belong to a lake slice."""
    folders = storage.glob_folders(spark, layout.slice_glob(raw, values))
    return [
        raw_slice
        for folder in folders
        if (raw_slice := layout.folder_slice(raw, folder))
    ]


def build_add_partition_statements(raw: RawTable, slices: Sequence[Slice]) -> list[str]:
    clauses = [
        f"{partition_clause(dict(zip(raw.partition_columns, values.values())))}"
        f" LOCATION {literal(layout.slice_location(raw, values))}"
        for values in slices
    ]
    return [
        f"ALTER TABLE {raw.lines_identifier} ADD IF NOT EXISTS {' '.join(batch)}"
        for batch in batched(dict.fromkeys(clauses), _PARTITIONS_PER_STATEMENT)
    ]


def execute_statements(spark: SparkSession, statements: Iterable[str]) -> None:
    for statement in statements:
        spark.sql(statement)


def create_raw_table(spark: SparkSession, mapping: TableMapping) -> None:
    """Register the all-string raw table and its format properties, without adding partitions."""
    storage.make_folder(spark, mapping.raw.location)
    execute_statements(spark, build_raw_table_statements(mapping))


def create_lake_table(
    spark: SparkSession, table: LakeTable, mapping: TableMapping | None = None
) -> None:
    """Register a typed table if it does not exist, with its mapping's descriptions and tags."""
    storage.make_folder(spark, table.location)
    execute_statements(spark, build_lake_table_statements(table, mapping))


def ensure_lake_table(
    spark: SparkSession, table: LakeTable, mapping: TableMapping | None = None
) -> None:
    """Create or recreate a job-owned table, unless its catalog entry matches its definition."""
    if spark.catalog.tableExists(table.identifier):
        if is_registered_as_declared(spark, table):
            return
        _reject_managed_table(spark, table.identifier)
        spark.sql(f"DROP TABLE {table.identifier}")
    create_lake_table(spark, table, mapping)
    execute_statements(spark, build_lake_repair_statements(spark, table))


def reject_managed_tables(
    spark: SparkSession, mappings: Iterable[TableMapping]
) -> None:
    """Raise if a mapped name belongs to a managed table, as dropping it would delete its files."""
    for mapping in mappings:
        for name in (mapping.raw.lines_identifier, mapping.lake.identifier):
            _reject_managed_table(spark, name)


def drop_tables(spark: SparkSession, mappings: Sequence[TableMapping]) -> None:
    """Drop the mappings' raw and lake tables from the catalog, leaving their files in place."""
    reject_managed_tables(spark, mappings)
    for mapping in mappings:
        execute_statements(spark, build_drop_statements(mapping))


def repair_partitions(spark: SparkSession, mappings: Iterable[TableMapping]) -> None:
    """Register the partitions in storage. Until then, a new partitioned table returns no rows."""
    for mapping in mappings:
        execute_statements(spark, build_repair_statements(spark, mapping))


def repair_raw_partitions(spark: SparkSession, raw: RawTable) -> None:
    execute_statements(spark, build_raw_repair_statements(spark, raw))


def add_source_partition(
    spark: SparkSession, raw: RawTable, slice_args: SliceArguments
) -> None:
    """Register one raw partition, specified by lake partition names, if not already registered."""
    if values := complete_slice(slice_args, raw.partitions):
        execute_statements(spark, build_add_partition_statements(raw, [values]))


def has_source_partition(spark: SparkSession, raw: RawTable, values: Slice) -> bool:
    clause = partition_clause(dict(zip(raw.partition_columns, values.values())))
    return not spark.sql(f"SHOW PARTITIONS {raw.lines_identifier} {clause}").isEmpty()


def list_source_partitions(spark: SparkSession, raw: RawTable) -> DataFrame:
    """Return one row of raw partition values for each partition registered in the catalog."""
    partitions_df = spark.sql(f"SHOW PARTITIONS {raw.lines_identifier}")
    return partitions_df.select(
        *layout.named_folder_values("partition", raw.partition_columns)
    )


def _reject_managed_table(spark: SparkSession, name: str) -> None:
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "MANAGED"
    ):
        raise MappingError(f"{name} is a managed table and will not be dropped")


def _build_create_schema_sql(name: str) -> str:
    return f"CREATE SCHEMA IF NOT EXISTS {identifier(name)}"


def _build_comment_clause(text: str | None) -> str:
    return f" COMMENT {literal(text)}" if text else ""


def _build_create_table_sql(
    name: str,
    columns: Sequence[str],
    file_format: str,
    partitions: Sequence[str],
    location: str,
) -> str:
    partitions = [identifier(partition) for partition in partitions]
    columns_sql = ", ".join(
        [*columns, *(f"{partition} STRING" for partition in partitions)]
    )
    partitioned_by = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
    return (
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_sql}) USING {file_format}{partitioned_by}"
        f" LOCATION {literal(location)}"
    )
