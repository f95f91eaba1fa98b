"""Incremental, exactly-once loading of raw files that no previous run has processed.

A run records its files, appends their rows, and then writes a completion marker. Lake rows store
their source position, so after a crash the next run can identify which rows were already written
and append only the rest. Loads are append-only. Concurrent runs are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from lakeward import storage
from lakeward.functions.times import utc_literal
from lakeward.mapping import LakeTable, Slice, TableMapping
from lakeward.mapping.tables import SOURCE_POSITION
from lakeward.operators import catalog
from lakeward.operators.joins import Lookup
from lakeward.plans.typed import list_delivered_slices, typed_rows
from lakeward.sinks.lake import write_lake
from lakeward.sources.lake import filter_slices, scan_lake
from lakeward.sources.line_tables import (
    summarize_files,
    read_paths_as_line_table,
    filter_lines_by_slices,
    list_files,
    filter_table_lines,
)

# Takes a DataFrame of files and their slices, and returns a line table of only those files.
type LinesOfFiles = Callable[[DataFrame, Sequence[Slice]], DataFrame]


class FileLedger:
    """Tracks loaded files with a Parquet manifest and a completion marker for each run."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def last_run(self) -> int:
        """Return the latest run ID, or 0 if there are no runs."""
        folders = storage.glob_folders(
            self._spark, f"{storage.escape_glob(self._location)}/run=*"
        )
        return max((int(folder.rsplit("=", 1)[1]) for folder in folders), default=0)

    def files(self, run_id: int | None = None) -> DataFrame:
        """Return the ``file_path`` of each file recorded for the given run, or for all runs."""
        folder = self._location if run_id is None else self._folder(run_id)
        manifest = self._spark.read.schema("file_path string").parquet(
            storage.escape_glob(folder)
        )
        return manifest.select("file_path")

    def begin(self, run_id: int, files: DataFrame) -> int:
        """Write the manifest for a new run and return its file count."""
        observation = Observation()
        files.observe(observation, count("*").alias("files")).write.parquet(
            self._folder(run_id)
        )
        return observation.get["files"]

    def finish(self, run_id: int) -> None:
        storage.touch(self._spark, f"{self._folder(run_id)}/_FINISHED")

    def is_finished(self, run_id: int) -> bool:
        return storage.exists(self._spark, f"{self._folder(run_id)}/_FINISHED")

    def _folder(self, run_id: int) -> str:
        return f"{self._location}/run={run_id}"


def incremental_table(mapping: TableMapping) -> LakeTable:
    """Return the mapping's lake table with added ``file_path`` and ``byte_offset`` columns."""
    return mapping.lake.with_fields(*SOURCE_POSITION)


def load_new_files(
    lines: DataFrame,
    mapping: TableMapping,
    ledger: FileLedger,
    cutoff: datetime | None = None,
) -> int:
    """Append a line table's files that are not yet in the ledger, and return the file count.

    Files must be complete. If ``cutoff`` is set, files whose last line did not arrive before it
    are deferred to a later run. An interrupted run's files are finished first and also counted.
    """

    def read_lines(files: DataFrame, slices: Sequence[Slice]) -> DataFrame:
        slice_lines = filter_lines_by_slices(lines, mapping.raw, slices)
        return Lookup(files, ["file_path"]).join(slice_lines, "left_semi")

    return _load_pending_files(
        summarize_files(lines), read_lines, mapping, ledger, cutoff
    )


def load_new_raw_files(
    spark: SparkSession,
    mapping: TableMapping,
    ledger: FileLedger,
    cutoff: datetime | None = None,
) -> int:
    """Append new text files from the mapping's raw folder, like :func:`load_new_files`.

    The folder listing is compared with the ledger, so only new files are opened.
    """
    root, _, folder = storage.absolute_path(spark, mapping.raw.location).rpartition("/")
    mapping = replace(mapping, raw=replace(mapping.raw, folder=folder))

    def read_lines(files: DataFrame, slices: Sequence[Slice]) -> DataFrame:
        return read_paths_as_line_table(
            spark, root, [path for (path,) in files.toLocalIterator()]
        )

    return _load_pending_files(
        list_files(spark, root, folder), read_lines, mapping, ledger, cutoff
    )


def _load_pending_files(
    delivered_files: DataFrame,
    read_lines: LinesOfFiles,
    mapping: TableMapping,
    ledger: FileLedger,
    cutoff: datetime | None,
) -> int:
    catalog.ensure_lake_table(
        delivered_files.sparkSession, incremental_table(mapping), mapping
    )
    last_run_id, resumed_count = ledger.last_run(), 0
    if last_run_id and not ledger.is_finished(last_run_id):
        _append_files(read_lines, mapping, ledger.files(last_run_id), resume=True)
        ledger.finish(last_run_id)
        resumed_count = ledger.files(last_run_id).count()

    files = filter_table_lines(delivered_files, mapping.raw)
    if cutoff:
        files = files.filter(col("last_arrival") < utc_literal(cutoff))
    if last_run_id:
        files = files.join(ledger.files(), "file_path", "left_anti")
    run_id = last_run_id + 1
    if new_count := ledger.begin(run_id, files.select("file_path")):
        _append_files(read_lines, mapping, ledger.files(run_id), resume=False)
    ledger.finish(run_id)
    return resumed_count + new_count


def _append_files(
    read_lines: LinesOfFiles, mapping: TableMapping, files: DataFrame, resume: bool
) -> None:
    """Append the rows of the given files. When resuming, skip rows already in the lake."""
    spark = files.sparkSession
    table = incremental_table(mapping)
    join_keys = SOURCE_POSITION.names
    affected_slices = list_delivered_slices(files, mapping)
    if not affected_slices:
        return
    typed_df = typed_rows(read_lines(files, affected_slices), mapping, keep=join_keys)
    if resume:
        # The interrupted run may have written partitions without registering them.
        catalog.execute_statements(
            spark, catalog.build_lake_repair_statements(spark, table)
        )
        existing_df = filter_slices(
            scan_lake(spark, table), table.partitions, affected_slices
        )
        typed_df = typed_df.join(existing_df.select(*join_keys), join_keys, "left_anti")
    write_lake(typed_df, table)
