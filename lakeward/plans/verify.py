"""Data quality checks on a loaded slice of a flow, failing the run if any check fails."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lakeward.errors import ChecksFailed
from lakeward.mapping import Flow, SliceArguments
from lakeward.operators.checks import build_check_report, build_raw_check_report
from lakeward.operators.totals import union_by_name
from lakeward.session import create_report_df
from lakeward.sources.fields import split_fields
from lakeward.sources.lake import filter_partition, scan_lake
from lakeward.sources.raw_files import scan_registered_lines

REPORT_SCHEMA = (
    "table_name string, check_name string, column_names string,"
    " failures bigint, passed boolean, rows_checked bigint"
)


def run_checks(
    spark: SparkSession,
    flow: Flow,
    slice_args: SliceArguments | None = None,
    *,
    tables: Iterable[str] | None = None,
    snapshots: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run the checks declared in the flow's mappings on one lake slice, returning a row per check.

    Unpartitioned tables are checked in full. ``snapshots`` maps table names to DataFrames to check
    instead of the registered tables. Checks are read-only, and a failure does not stop the others.
    """
    snapshot_dfs = {flow.table(name).name: df for name, df in (snapshots or {}).items()}
    reports = []
    for mapping in flow.select(tables):
        df = (
            snapshot_dfs[mapping.name]
            if mapping.name in snapshot_dfs
            else scan_lake(spark, mapping.lake)
        )
        table_args = flow.arguments_for(mapping, slice_args)
        reports.append(
            build_check_report(
                filter_partition(df, mapping.partitions, table_args), mapping
            )
        )
    return (
        union_by_name(reports)
        if reports
        else create_report_df(spark, [], REPORT_SCHEMA)
    )


def run_raw_checks(
    spark: SparkSession,
    flow: Flow,
    slice_args: SliceArguments | None = None,
    *,
    tables: Iterable[str] | None = None,
) -> DataFrame:
    """Run the flow's not-null checks on a slice of its registered raw tables, by raw field name.

    All lines are checked before cleaning or filtering, so this shows values missing at the source.
    """
    reports = []
    for mapping in flow.select(tables):
        lines = scan_registered_lines(
            spark, mapping.raw, flow.arguments_for(mapping, slice_args)
        )
        reports.append(
            build_raw_check_report(split_fields(lines, mapping.raw), mapping)
        )
    return (
        union_by_name(reports)
        if reports
        else create_report_df(spark, [], REPORT_SCHEMA)
    )


def require_passed(report: DataFrame) -> DataFrame:
    """Materialize a :func:`run_checks` report and raise :class:`ChecksFailed` on any failure."""
    results = report.collect()
    materialized_report = create_report_df(report.sparkSession, results, REPORT_SCHEMA)
    failures = [
        f"{row.table_name} {row.check_name}({row.column_names}): {row.failures}"
        for row in results
        if not row.passed
    ]
    if failures:
        raise ChecksFailed(failures, materialized_report)
    return materialized_report
