"""Main API for running a project's ingestion operations by flow, table and slice."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from lakeward.errors import MappingError
from lakeward.mapping import Project, SliceArguments, TableMapping
from lakeward.operators.totals import union_by_name
from lakeward.plans.load import LoadResult, load_flow, load_table
from lakeward.plans.provision import provision_tables
from lakeward.plans.verify import require_passed, run_checks, run_raw_checks
from lakeward.profiling.dictionary import build_data_dictionary
from lakeward.sinks.lake import purge_partition
from lakeward.sinks.upload import upload_files, upload_lines
from lakeward.sources.lake import scan_lake


@dataclass(frozen=True)
class Ingestion:
    """Provision, upload, load, check, read, document and purge the tables of a project."""

    spark: SparkSession
    project: Project

    def mapping(self, flow: str, table: str) -> TableMapping:
        return self.project.flow(flow).table(table)

    def provision(
        self,
        flow: str,
        tables: Iterable[str] | None = None,
        *,
        repair: bool = True,
        dry_run: bool = False,
    ) -> list[str]:
        """Drop, create and repair all or selected tables of a flow, and return the DDL."""
        mappings = self.project.flow(flow).select(tables)
        return provision_tables(self.spark, mappings, repair=repair, dry_run=dry_run)

    def upload(
        self,
        flow: str,
        table: str,
        slice_args: SliceArguments | None,
        files: Sequence[str] | DataFrame,
    ) -> None:
        """Upload files, given as paths or a DataFrame of lines, to a table's raw folder."""
        raw_table = self.mapping(flow, table).raw
        padded_args = self.project.pad(slice_args) if raw_table.partitions else {}
        if isinstance(files, DataFrame):
            upload_lines(files, raw_table, padded_args)
        else:
            upload_files(self.spark, raw_table, padded_args, files)

    def load(
        self,
        flow: str,
        table: str,
        slice_args: SliceArguments | None = None,
        **kwargs: object,
    ) -> LoadResult:
        """Overwrite one slice of one table. ``kwargs`` are passed to :func:`load_table`."""
        mapping = self.mapping(flow, table)
        return load_table(self.spark, mapping, self.project.pad(slice_args), **kwargs)

    def load_flow(
        self, flow: str, slice_args: SliceArguments | None = None, **kwargs: object
    ) -> list[LoadResult]:
        """Overwrite one slice of every table. ``kwargs`` are passed to :func:`load_flow`."""
        return load_flow(
            self.spark, self.project.flow(flow), self.project.pad(slice_args), **kwargs
        )

    def check(
        self,
        flow: str,
        slice_args: SliceArguments | None = None,
        *,
        zone: Literal["raw", "lake"] = "lake",
        tables: Iterable[str] | None = None,
        snapshots: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Return a slice's data quality report, or raise :class:`ChecksFailed` with it attached."""
        padded_args = self.project.pad(slice_args)
        flow_def = self.project.flow(flow)
        if zone == "raw":
            report = run_raw_checks(self.spark, flow_def, padded_args, tables=tables)
        elif zone == "lake":
            report = run_checks(
                self.spark, flow_def, padded_args, tables=tables, snapshots=snapshots
            )
        else:
            raise MappingError(
                f"unknown zone {zone!r}; a check runs on 'raw' or 'lake'"
            )
        return require_passed(report)

    def read(
        self, flow: str, table: str, slice_args: SliceArguments | None = None
    ) -> DataFrame:
        """Read a lake table, optionally filtered to one slice."""
        return scan_lake(
            self.spark, self.mapping(flow, table).lake, self.project.pad(slice_args)
        )

    def document(self, flow: str, tables: Iterable[str] | None = None) -> DataFrame:
        """Build the data dictionary for a flow's lake tables, with one row per column."""
        mappings = self.project.flow(flow).select(tables)
        return union_by_name(
            build_data_dictionary(self.spark, mapping.lake) for mapping in mappings
        )

    def purge(self, flow: str, table: str, slice_args: SliceArguments) -> None:
        """Delete lake rows matching a full partition spec or a prefix of one. Raw files are kept."""
        purge_partition(
            self.spark, self.mapping(flow, table).lake, self.project.pad(slice_args)
        )
