"""Jobs that reload multiple partitions, load them concurrently, or restart after a failure.

The failures are injected: a job deliberately fails a run at a critical point, then reruns it
against the state left by the first attempt.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, desc, lit

from lakeward import storage
from lakeward.errors import FlowStopped
from lakeward.jobs.feeds import (
    CUSTOMERS,
    MARCH_2024,
    ORDERS,
    POSTINGS,
    READINGS,
    SALES_TABLES,
    Sandbox,
)
from lakeward.mapping import LoadOptions, Slice
from lakeward.mapping.slices import in_slice
from lakeward.operators.totals import exact_sum, union_by_name, total
from lakeward.plans import reload
from lakeward.plans.incremental import FileLedger, incremental_table, load_new_files
from lakeward.plans.load import load_concurrently, resolve_target_slice
from lakeward.session import create_report_df
from lakeward.sources.line_tables import filter_table_lines
from lakeward.sqltext import literal

log = logging.getLogger(__name__)

_DRILL = "stopped on purpose"


class SimulatedCrash(Exception):
    """Raised to simulate a crash at a chosen point in a run."""


class _CrashingLedger(FileLedger):
    """Fails a run after its rows are written but before its files are marked as loaded."""

    def finish(self, run: int) -> None:
        raise SimulatedCrash(_DRILL)


@contextmanager
def _expect_failure() -> Iterator[None]:
    """Suppress the injected failure. Raise if none occurs, since recovery would go untested."""
    try:
        yield
    except (SimulatedCrash, SparkRuntimeException) as error:
        if _DRILL not in str(error):
            raise
        log.warning("the first attempt was %s", _DRILL)
    else:
        raise RuntimeError("the drill's first attempt did not stop")


def restart_flow_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales flow with an invalid postings filter, then rerun it without the filter."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(
            *SALES_TABLES, raw_files=[ORDERS, CUSTOMERS], lake_rows=SALES_TABLES
        )
        sandbox.amend(POSTINGS, where_condition="company_code = '1000'")
        first_run_df = _run_sales_flow(sandbox, run_no=1)
        sandbox.amend(POSTINGS, where_condition=None)
        return first_run_df.union(_run_sales_flow(sandbox, run_no=2))


def restart_load_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the write of the March postings on the last line, then rerun the same load."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(POSTINGS, lake_rows=[POSTINGS])
        lines = sandbox.lines(POSTINGS)
        march_lines = filter_table_lines(
            lines, sandbox.mapping(POSTINGS).raw, MARCH_2024
        )
        if last := march_lines.orderBy(desc("file_path"), desc("byte_offset")).first():
            is_last = f"file_path = {literal(last.file_path)} AND byte_offset = {last.byte_offset}"
            failing_options = LoadOptions(
                where_condition=f"if({is_last}, raise_error('{_DRILL}'), true)"
            )
            with _expect_failure():
                sandbox.ingestion.load(
                    "sales",
                    "postings",
                    MARCH_2024,
                    lines=lines,
                    options=failing_options,
                )
        sandbox.ingestion.load("sales", "postings", MARCH_2024, lines=lines)
        return sandbox.read_back(POSTINGS)


def reload_late_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the monthly order partitions that received files since the 15 April 2024 run."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(ORDERS, lake_rows=[ORDERS])
        late_slices = reload.reload_late_slices(
            sandbox.lines(ORDERS), sandbox.mapping(ORDERS), datetime(2024, 4, 15)
        )
        lake_df = sandbox.read_back(ORDERS).select(
            "year", "month", "total", lit(1).alias("rows")
        )
    reloaded_df = create_report_df(
        spark,
        ((*partition.values(), True) for partition in late_slices),
        "year string, month string, due boolean",
    )
    return (
        union_by_name([lake_df, reloaded_df])
        .groupBy("year", "month")
        .agg(
            (count("due") > 0).alias("reloaded"),
            total("rows").alias("row_count"),
            exact_sum("total").alias("total_sum"),
        )
    )


def backfill_slice_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill orders from November 2023 to April 2024, failing after December and resuming."""

    def simulate_crash(completed_slices: Sequence[Slice]) -> None:
        raise SimulatedCrash(f"{_DRILL} after {completed_slices}")

    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(ORDERS, lake_rows=[ORDERS])
        backfill = partial(
            reload.backfill,
            spark,
            sandbox.mapping(ORDERS),
            first={"year": 2023, "month": 11},
            last={"year": 2024, "month": 4},
            progress_folder=f"{sandbox.folder}/progress",
            lines=sandbox.lines(ORDERS),
            slices_per_step=2,
        )
        with _expect_failure():
            backfill(on_progress=simulate_crash)
        backfill()
        return sandbox.read_back(ORDERS)


def load_slices_concurrently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three months of postings into one table concurrently and return control totals."""
    months = [{"year": 2024, "month": month} for month in (2, 3, 5)]
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(POSTINGS, lake_rows=[POSTINGS])
        load_concurrently(
            spark, sandbox.mapping(POSTINGS), months, lines=sandbox.lines(POSTINGS)
        )
        lake_df = sandbox.read_back(POSTINGS)
    return lake_df.groupBy("year", "month").agg(
        count("*").alias("row_count"),
        count_distinct("document_id").alias("distinct_documents"),
        exact_sum("amount").alias("amount_sum"),
    )


def load_new_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load meter files incrementally over four runs. The second run crashes and is retried."""
    cutoffs = (datetime(2024, 3, 1), datetime(2024, 4, 1), None, None)
    report_rows, previous_count = [], 0
    with Sandbox(spark, data_dir) as sandbox:
        lines = sandbox.lines(READINGS)
        mapping = sandbox.mapping(READINGS)
        ledger_path = f"{sandbox.folder}/ledger"
        for run_no, cutoff in enumerate(cutoffs, start=1):
            if run_no == 2:
                with _expect_failure():
                    load_new_files(
                        lines, mapping, _CrashingLedger(spark, ledger_path), cutoff
                    )
            files_loaded = load_new_files(
                lines, mapping, FileLedger(spark, ledger_path), cutoff
            )
            row_count = sandbox.read_back(incremental_table(mapping)).count()
            report_rows.append(
                (run_no, files_loaded, row_count - previous_count, row_count)
            )
            previous_count = row_count
    schema = "run_no int, files_loaded bigint, rows_added bigint, lake_rows bigint"
    return create_report_df(spark, report_rows, schema)


def _run_sales_flow(sandbox: Sandbox, run_no: int) -> DataFrame:
    """Load March 2024 and checkpoint each table's outcome and row counts before later writes."""
    outcomes = dict.fromkeys(SALES_TABLES, "loaded")
    try:
        sandbox.ingestion.load_flow(
            "sales", MARCH_2024, lines={POSTINGS: sandbox.lines(POSTINGS)}
        )
    except FlowStopped as error:
        log.error("run %d: %s", run_no, error)
        outcomes |= {error.table: "failed"} | dict.fromkeys(error.not_run, "not_run")
    summary_dfs = []
    for table, outcome in outcomes.items():
        in_target_slice = in_slice(
            resolve_target_slice(sandbox.mapping(table), MARCH_2024)
        )
        summary_dfs.append(
            sandbox.read_back(table).agg(
                lit(run_no).alias("run_no"),
                lit(table).alias("table_name"),
                lit(outcome).alias("outcome"),
                count_if(in_target_slice).alias("slice_rows"),
                count("*").alias("lake_rows"),
            )
        )
    return storage.checkpoint(union_by_name(summary_dfs))
