"""Streaming loads that keep lake tables up to date with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, struct, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from lakeward import storage
from lakeward.errors import LakewardError, MappingError
from lakeward.mapping import LakeTable, TableMapping
from lakeward.mapping.tables import ARRIVAL_ORDER, SOURCE_POSITION
from lakeward.operators import catalog
from lakeward.operators.barrier import add_pushdown_barrier
from lakeward.operators.merge import get_latest_per_key, merge_rows
from lakeward.operators.row_numbers import drop_first_lines
from lakeward.operators.transform import partition_columns
from lakeward.plans.typed import parse_scanned_lines, typed_rows
from lakeward.sinks.lake import full_refresh, replace_slices
from lakeward.sources.lake import (
    distinct_slices,
    filter_slices,
    has_stream_log,
    scan_lake,
    scan_lake_files,
)
from lakeward.sources.line_tables import filter_table_lines
from lakeward.sources.raw_files import stream_lines
from lakeward.sqltext import identifier
from lakeward.streaming.archive import BATCH_PARTITION, archive_batch

KEY_BUCKET = "key_bucket"
_TYPED_ROW = "typed_row"


def typed_stream(
    lines: DataFrame, mapping: TableMapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each line of a streaming line table independently into a typed row."""
    _reject_row_numbers(mapping)
    return typed_rows(lines, mapping, keep=keep)


def append_typed_rows(lines: DataFrame, mapping: TableMapping) -> DataStreamWriter:
    """Parse lines into typed rows and append them to the mapping's lake location.

    Spark's file sink commits each batch to a metadata log in that directory, so this stream must be
    the only writer, and the table must be read with :func:`lakeward.sources.lake.scan_lake_files`.
    Tables populated by other writers are rejected, as are batch writes once the stream has started.
    """
    return _build_append_writer(typed_stream(lines, mapping), mapping.lake)


def append_typed_files(
    spark: SparkSession, mapping: TableMapping, **options: object
) -> DataStreamWriter:
    """Like :func:`append_typed_rows`, but stream text files from the mapping's raw directory.

    The stream tracks every file name in memory, unless the source option ``maxFileAge`` lets it
    expire and skip old files. For unbounded history without an age limit, schedule
    :func:`lakeward.plans.incremental.load_new_raw_files`, which tracks processed files in a table.
    """
    _reject_row_numbers(mapping)
    lines = stream_lines(spark, mapping.raw, **options)
    return _build_append_writer(parse_scanned_lines(lines, mapping), mapping.lake)


def distinct_rows_table(mapping: TableMapping) -> LakeTable:
    """Return the target table of :func:`append_distinct_rows`.

    The table is unpartitioned because duplicates can span slices.
    """
    return replace(mapping.lake.companion("distinct"), partitions=())


def append_distinct_rows(lines: DataFrame, mapping: TableMapping) -> DataStreamWriter:
    """Append deduplicated typed rows, regardless of how often or how late duplicates arrive.

    Rows with a null in a required column are dropped.
    """
    typed_df = add_pushdown_barrier(
        typed_stream(lines, mapping).select(*mapping.column_names)
    )
    deduplicated_df = typed_df.dropna(subset=mapping.required).dropDuplicates()
    return _build_append_writer(deduplicated_df, distinct_rows_table(mapping))


def arrived_lines_table(lines: DataFrame, mapping: TableMapping) -> LakeTable:
    """Return the raw-zone archive table used by :func:`reload_touched_slices`.

    The table is partitioned by slice and batch.
    """
    raw = mapping.raw
    fields = tuple(lines.schema)
    partitions = (*mapping.partitions, BATCH_PARTITION)
    if _is_typed_on_arrival(mapping):
        fields += (StructField(_TYPED_ROW, StructType(list(mapping.lake.data_fields))),)
    return LakeTable(raw.schema, raw.name, raw.location, fields, partitions).companion(
        "arrived"
    )


def reload_touched_slices(
    lines: DataFrame, mapping: TableMapping, max_parts: int = 16
) -> DataStreamWriter:
    """Archive each micro-batch and reload the affected slices from all their archived lines.

    This suits mappings that use ``row_num``, since a file's first line may be the last to arrive.
    A replayed batch overwrites its own lines and the same slices, and a stream with a new checkpoint
    starts over without the previous stream's lines. Once a slice's lines span more than
    ``max_parts`` partitions, they are compacted into one.

    If ``row_num`` only skips the headers of delimited files, each line is parsed once and archived
    with its typed row, so a reload only copies rows. A mapping change then needs a new checkpoint.
    """
    archive_table = arrived_lines_table(lines, mapping)
    catalog.ensure_lake_table(lines.sparkSession, archive_table)

    def archive_and_reload(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = _stream_id(batch_df.sparkSession)
        incoming_df = _to_archive(batch_df, mapping)
        slices, archived_df = archive_batch(
            incoming_df, archive_table, stream_id, batch_id, max_parts
        )
        replace_slices(
            _from_archive(archived_df, mapping, lines.columns), mapping.lake, slices
        )

    return lines.writeStream.foreachBatch(archive_and_reload)


def _is_typed_on_arrival(mapping: TableMapping) -> bool:
    """Return whether lines are parsed into typed rows before they are archived.

    A header can be parsed like any other line, unless parsing requires valid JSON.
    """
    return mapping.only_skips_header and not mapping.raw.is_json


def _to_archive(lines: DataFrame, mapping: TableMapping) -> DataFrame:
    """Convert the mapping's lines to the :func:`arrived_lines_table` schema.

    The batch partition column is not included.
    """
    if not _is_typed_on_arrival(mapping):
        table_lines_df = filter_table_lines(lines, mapping.raw)
        return table_lines_df.select(*lines.columns, *partition_columns(mapping.raw))
    with_source_df = lines.withColumn("_arrived", struct("*"))
    typed_df = typed_rows(
        with_source_df, mapping.with_condition(None), keep=["_arrived"]
    )
    typed_row_col = struct(*map(identifier, mapping.lake.data_columns)).alias(
        _TYPED_ROW
    )
    return typed_df.select("_arrived.*", typed_row_col, *mapping.partitions)


def _from_archive(
    archived_df: DataFrame, mapping: TableMapping, line_columns: Sequence[str]
) -> DataFrame:
    """Build lake rows from archived lines. The input must contain all archived lines per slice."""
    if not _is_typed_on_arrival(mapping):
        return typed_rows(archived_df.select(*line_columns), mapping)
    typed_df = archived_df.select(
        *SOURCE_POSITION.names, _TYPED_ROW, *mapping.partitions
    )
    return drop_first_lines(typed_df).select(f"{_TYPED_ROW}.*", *mapping.partitions)


def merge_newest_rows(
    lines: DataFrame, mapping: TableMapping, changed_at: str
) -> DataStreamWriter:
    """Upsert the latest row for each key into a small, unpartitioned master table.

    The streaming state holds the latest row per key, ordered by ``changed_at`` and then delivery
    order, so rows may arrive out of order. Rows with a null key, such as headers, are skipped.
    The merge result is staged in the table ``<name>__merged`` before it overwrites the master, and
    a batch interrupted during the overwrite resumes from that table. Each batch rewrites the whole
    table; for large tables, use :func:`merge_into_buckets`.
    """
    latest_df = _get_latest_rows(lines, mapping, changed_at)
    key_columns = mapping.key
    master_table = mapping.lake
    staging_table = master_table.companion("merged")
    catalog.ensure_lake_table(lines.sparkSession, staging_table)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        success_marker = (
            f"{staging_table.location}/_HOLDS_{_stream_id(spark)}_{batch_id}"
        )
        # Consume the batch even if its merge is already staged, so that Spark commits its state.
        with storage.staged(batch_df) as updates_df:
            if not storage.exists(spark, success_marker):
                merged_df = merge_rows(
                    scan_lake(spark, master_table), updates_df, key_columns
                )
                merged_df.write.insertInto(staging_table.identifier, overwrite=True)
                storage.touch(spark, success_marker)
        scan_lake(spark, staging_table).write.insertInto(
            master_table.identifier, overwrite=True
        )

    return latest_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def bucketed_master_table(mapping: TableMapping) -> LakeTable:
    """Return the target table of :func:`merge_into_buckets`, partitioned by a hash of the key."""
    return replace(mapping.lake.companion("bucketed"), partitions=(KEY_BUCKET,))


def merge_into_buckets(
    lines: DataFrame, mapping: TableMapping, changed_at: str, buckets: int
) -> DataStreamWriter:
    """Like :func:`merge_newest_rows`, but each batch rewrites only the buckets containing its keys.

    Rows are stored in :func:`bucketed_master_table`, which the stream's first batch initializes from
    the master table. The number of ``buckets`` must not change for the lifetime of the checkpoint.
    """
    latest_df = _get_latest_rows(lines, mapping, changed_at)
    key_columns = mapping.key
    table = bucketed_master_table(mapping)
    catalog.ensure_lake_table(lines.sparkSession, table)
    bucket = {KEY_BUCKET: pmod(xxhash64(*key_columns), lit(buckets)).cast("string")}

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with storage.staged(batch_df) as updates_df:
            if batch_id == 0:
                initial_df = scan_lake(spark, mapping.lake).withColumns(bucket)
                full_refresh(merge_rows(initial_df, updates_df, key_columns), table)
            else:
                slices = distinct_slices(updates_df, table.partitions)
                existing_df = filter_slices(
                    scan_lake(spark, table), table.partitions, slices
                )
                replace_slices(
                    merge_rows(existing_df, updates_df, key_columns), table, slices
                )

    return (
        latest_df.withColumns(bucket)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )


def _get_latest_rows(
    lines: DataFrame, mapping: TableMapping, changed_at: str
) -> DataFrame:
    if mapping.partitions:
        raise MappingError(
            f"table {mapping.name} is partitioned, and so no master table"
        )
    key_columns = mapping.require_key()
    header_has_null_key = any(
        column.key and not column.type.is_text for column in mapping.columns
    )
    if mapping.only_skips_header and header_has_null_key:
        mapping = mapping.with_condition(None)
    changes_df = add_pushdown_barrier(
        typed_stream(lines, mapping, ARRIVAL_ORDER)
    ).dropna(subset=key_columns)
    return get_latest_per_key(
        changes_df, key_columns, [changed_at, *ARRIVAL_ORDER]
    ).select(mapping.lake.columns)


def _stream_id(spark: SparkSession) -> str:
    """Return the current batch's streaming query ID, which is stable for a given checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def _reject_row_numbers(mapping: TableMapping) -> None:
    """Raise if the mapping uses ``row_num``.

    Row numbers depend on other lines, which a line-by-line append cannot access.
    """
    if mapping.uses_row_number:
        raise MappingError(
            f"table {mapping.name} uses row_num; stream it by reloading slices"
        )


def _build_append_writer(rows: DataFrame, table: LakeTable) -> DataStreamWriter:
    spark = rows.sparkSession
    if not has_stream_log(spark, table) and storage.exists(spark, table.location):
        if not scan_lake_files(spark, table).isEmpty():
            raise LakewardError(
                f"{table.name} has rows, which the log of a stream would hide"
            )
    writer = rows.writeStream.format("parquet").option("path", table.location)
    return writer.partitionBy(*table.partitions) if table.partitions else writer
