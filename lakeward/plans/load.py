"""Batch loads that parse a slice of a raw table and overwrite the matching lake table slice."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from lakeward.errors import FlowStopped, SliceError, SlicesFailed
from lakeward.mapping import (
    Flow,
    LoadOptions,
    RawTable,
    Slice,
    SliceArguments,
    TableMapping,
)
from lakeward.mapping.slices import (
    as_stored,
    complete_slice,
    leading_slice,
    slice_label,
)
from lakeward.operators import catalog
from lakeward.plans.typed import parse_scanned_lines, typed_rows, validate_mapping
from lakeward.session import run_concurrently
from lakeward.sinks import lake as lake_sink
from lakeward.sources.lake import require_registered
from lakeward.sources.layout import matches_any_slice
from lakeward.sources.line_tables import filter_lines_by_slices
from lakeward.sources.raw_files import scan_lines, scan_registered_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Result of a load. ``rows`` is the lazy DataFrame of typed rows; a dry run writes nothing."""

    table: str
    slice: Slice
    rows: DataFrame
    rows_written: int


def resolve_target_slice(
    mapping: TableMapping,
    slice_args: SliceArguments | None,
    *,
    add_partition: bool = True,
    full_refresh: bool = False,
) -> Slice:
    """Validate the slice arguments and return the slice that the load would overwrite."""
    if not mapping.partitions:
        return {}
    spec = leading_slice(slice_args, mapping.partitions)
    if full_refresh:
        if spec:
            raise SliceError(
                f"a full refresh of {mapping.name} takes no slice, but got {spec}"
            )
        return {}
    if not spec:
        raise SliceError(
            f"an empty slice is all of {mapping.name}; ask for a full refresh instead"
        )
    return complete_slice(spec, mapping.partitions) if add_partition else spec


def load_table(
    spark: SparkSession,
    mapping: TableMapping,
    slice_args: SliceArguments | None = None,
    *,
    options: LoadOptions | None = None,
    lines: DataFrame | None = None,
    add_partition: bool = True,
    full_refresh: bool = False,
    dry_run: bool = False,
) -> LoadResult:
    """Overwrite one slice of a lake table with the typed rows from its raw files.

    The load is idempotent, and an invalid call or a failed job deletes nothing. For an
    unpartitioned table, the slice is ignored and the whole table is overwritten.

    Args:
        options: Default formats and filter condition, used where the column and table set none.
        lines: A line table to read instead of the registered raw files.
        add_partition: Register the slice's raw folders first (all raw folders for a full
            refresh). The slice must be fully specified. If false, only registered partitions
            are read, and the slice may specify just a prefix of the partition columns.
        full_refresh: Overwrite a whole partitioned table. Explicit, to prevent accidents.
        dry_run: Validate and plan as usual, without registering, writing or deleting anything.
    """
    mapping = mapping.with_call_options(options)
    spec = resolve_target_slice(
        mapping, slice_args, add_partition=add_partition, full_refresh=full_refresh
    )
    require_registered(spark, mapping.lake)
    from_files = lines is None
    if from_files:
        validate_mapping(spark, mapping)
        _reject_unpadded_folders(spark, mapping.raw, slice_args, spec)
        df = parse_scanned_lines(
            _read_raw_lines(spark, mapping, spec, add_partition, dry_run), mapping
        )
    else:
        df = typed_rows(lines, mapping, spec)
    if dry_run:
        return LoadResult(mapping.name, spec, df, rows_written=0)
    if spec:
        rows_written = lake_sink.overwrite_partition(
            df, mapping.lake, spec, grouped=from_files
        )
    else:
        rows_written = lake_sink.full_refresh(df, mapping.lake, grouped=from_files)
    log.info(
        "loaded %d rows into slice %s of %s",
        rows_written,
        slice_label(spec),
        mapping.name,
    )
    return LoadResult(mapping.name, spec, df, rows_written)


def load_slices(
    spark: SparkSession,
    mapping: TableMapping,
    slices: Iterable[SliceArguments],
    *,
    lines: DataFrame | None = None,
) -> int:
    """Load several fully specified slices in one pass and return the number of rows written."""
    slices = list(slices)
    specs = [complete_slice(slice_args, mapping.partitions) for slice_args in slices]
    if not specs:
        return 0
    if not mapping.partitions:
        return load_table(spark, mapping, lines=lines).rows_written
    if lines is None:
        for slice_args, spec in zip(slices, specs):
            _reject_unpadded_folders(spark, mapping.raw, slice_args, spec)
        raw_slices = [
            s for spec in specs for s in _find_source_slices(spark, mapping.raw, spec)
        ]
        catalog.execute_statements(
            spark, catalog.build_add_partition_statements(mapping.raw, raw_slices)
        )
        raw_df = scan_registered_lines(
            spark, mapping.raw, task_per_split=mapping.uses_row_number
        )
        df = parse_scanned_lines(
            raw_df.filter(matches_any_slice(mapping.raw, specs)), mapping
        )
    else:
        df = typed_rows(filter_lines_by_slices(lines, mapping.raw, specs), mapping)
    return lake_sink.replace_slices(
        df, mapping.lake, [as_stored(spec) for spec in specs]
    )


def load_flow(
    spark: SparkSession,
    flow: Flow,
    slice_args: SliceArguments | None = None,
    *,
    tables: Iterable[str] | None = None,
    lines: Mapping[str, DataFrame] | None = None,
    **load_kwargs: object,
) -> list[LoadResult]:
    """Load a slice of each table in a flow in mapping order, stopping at the first failure.

    ``lines`` maps table names to line tables to read from, and ``load_kwargs`` is forwarded to
    :func:`load_table`. After :class:`FlowStopped`, rerun the flow from the beginning.
    """
    selected = flow.select(tables)
    line_tables = {flow.table(name).name: df for name, df in (lines or {}).items()}
    results: list[LoadResult] = []
    for mapping in selected:
        table_args = flow.arguments_for(mapping, slice_args)
        try:
            source_df = line_tables.get(mapping.name)
            results.append(
                load_table(spark, mapping, table_args, lines=source_df, **load_kwargs)
            )
        except Exception as error:
            names = [table.name for table in selected]
            loaded, not_run = names[: len(results)], names[len(results) + 1 :]
            raise FlowStopped(mapping.name, error, loaded, not_run) from error
    return results


def load_concurrently(
    spark: SparkSession,
    mapping: TableMapping,
    slices: Sequence[SliceArguments],
    *,
    max_parallel: int = 8,
    **load_kwargs: object,
) -> list[LoadResult]:
    """Load disjoint slices of one table concurrently.

    A failure does not cancel other loads. :class:`SlicesFailed` reports all failures at the end.
    """
    specs = [leading_slice(slice_args, mapping.partitions) for slice_args in slices]
    for first, second in combinations(map(as_stored, specs), 2):
        if first.items() <= second.items() or second.items() <= first.items():
            raise SliceError(f"the slices {first} and {second} overlap")
    loads = [partial(load_table, spark, mapping, spec, **load_kwargs) for spec in specs]
    futures = dict(
        zip(map(slice_label, specs), run_concurrently(spark, loads, max_parallel))
    )
    if errors := {
        label: fut.exception() for label, fut in futures.items() if fut.exception()
    }:
        raise SlicesFailed(errors)
    return [fut.result() for fut in futures.values()]


def _reject_unpadded_folders(
    spark: SparkSession, raw: RawTable, slice_args: SliceArguments | None, spec: Slice
) -> None:
    """Raise if zero-padding (month 3 to ``03``) would silently skip a raw folder named ``3``."""
    unpadded = {name: str(slice_args[name]) for name in spec}
    if not raw.padded_calendar and unpadded != spec:
        if catalog.list_stored_raw_slices(spark, raw, unpadded):
            raise SliceError(
                f"the raw folders spell {spec} as {unpadded}; give it as text"
            )


def _find_source_slices(spark: SparkSession, raw: RawTable, spec: Slice) -> list[Slice]:
    """Return all raw slices for a fully specified lake partition, which long names can share."""
    return catalog.list_stored_raw_slices(spark, raw, spec) or [spec]


def _read_raw_lines(
    spark: SparkSession,
    mapping: TableMapping,
    spec: Slice,
    add_partition: bool,
    dry_run: bool,
) -> DataFrame:
    """Register and read the required raw partitions. A dry run reads them without registering."""
    raw = mapping.raw
    if add_partition and raw.partitions:
        raw_slices = _find_source_slices(spark, raw, spec) if spec else []
        if dry_run:
            is_registered = partial(catalog.has_source_partition, spark, raw)
            if not (raw_slices and all(map(is_registered, raw_slices))):
                return scan_lines(
                    spark, raw, spec, task_per_split=mapping.uses_row_number
                )
        elif raw_slices:
            catalog.execute_statements(
                spark, catalog.build_add_partition_statements(raw, raw_slices)
            )
        else:
            catalog.repair_raw_partitions(spark, raw)
    return scan_registered_lines(
        spark, raw, spec, task_per_split=mapping.uses_row_number
    )
