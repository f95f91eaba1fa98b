"""Multi-slice reloads for historical backfills and late-arriving files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeward import storage
from lakeward.functions.times import utc_literal
from lakeward.mapping import Slice, SliceArguments, TableMapping
from lakeward.mapping.slices import calendar_range, slice_label
from lakeward.plans.load import load_slices, load_table
from lakeward.plans.typed import list_delivered_slices


def backfill(
    spark: SparkSession,
    mapping: TableMapping,
    first: SliceArguments,
    last: SliceArguments,
    progress_folder: str,
    *,
    lines: DataFrame | None = None,
    slices_per_step: int = 1,
    on_progress: Callable[[Sequence[Slice]], None] | None = None,
) -> list[Slice]:
    """Reload every calendar slice from ``first`` to ``last``, and return those this run loaded.

    A completion marker is written to ``progress_folder`` for each slice, so rerunning with the
    same arguments resumes an interrupted backfill. Use a new folder to start over. Each batch of
    ``slices_per_step`` slices is loaded in one pass and then reported to ``on_progress``.
    """

    def marker_path(spec: Slice) -> str:
        return f"{progress_folder}/{mapping.name}/{slice_label(spec)}.finished"

    pending = [
        s
        for s in calendar_range(first, last)
        if not storage.exists(spark, marker_path(s))
    ]
    for batch in batched(pending, slices_per_step):
        _load_step(spark, mapping, batch, lines)
        for spec in batch:
            storage.touch(spark, marker_path(spec))
        if on_progress:
            on_progress(batch)
    return pending


def reload_late_slices(
    lines: DataFrame, mapping: TableMapping, since: datetime
) -> list[Slice]:
    """Fully reload every slice that received a line at or after ``since``."""
    slices = list_delivered_slices(
        lines.filter(col("arrived_at") >= utc_literal(since)), mapping
    )
    load_slices(lines.sparkSession, mapping, slices, lines=lines)
    return slices


def _load_step(
    spark: SparkSession,
    mapping: TableMapping,
    batch: Sequence[Slice],
    lines: DataFrame | None,
) -> None:
    if len(batch[0]) == len(mapping.partitions):
        load_slices(spark, mapping, batch, lines=lines)
        return
    for partial_slice in batch:
        load_table(spark, mapping, partial_slice, lines=lines, add_partition=False)
