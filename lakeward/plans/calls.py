"""Run a queue of load calls and report each call's effect on the lake table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from lakeward.errors import SliceError
from lakeward.mapping import TableMapping
from lakeward.plans.load import load_table
from lakeward.plans.typed import validate_mapping
from lakeward.session import create_report_df
from lakeward.sources.lake import scan_lake_files

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "call_id bigint, outcome string, rows_removed bigint, rows_written bigint, lake_rows bigint"


def run_load_calls(calls: DataFrame, mapping: TableMapping) -> DataFrame:
    """Run queued loads of one table in ``call_id`` order. A rejected call does not stop the rest.

    A call has ``arg_<partition>`` for each partition, ``add_partition`` (true if null) and
    ``dry_run`` (false if null). Its outcome is ``rejected``, ``dry_run`` or ``loaded``. The stored
    table is counted after every call; rows removed = previous count + rows written - new count.
    """
    spark = calls.sparkSession
    validate_mapping(spark, mapping)
    row_count = scan_lake_files(spark, mapping.lake).count()
    report = []
    for call in calls.orderBy("call_id").toLocalIterator():
        slice_args = {name: call[f"arg_{name}"] for name in mapping.partitions}
        flags = {
            "add_partition": call.add_partition is not False,
            "dry_run": bool(call.dry_run),
        }
        try:
            rows_written = load_table(spark, mapping, slice_args, **flags).rows_written
            outcome = "dry_run" if call.dry_run else "loaded"
        except SliceError as error:
            log.warning("call %s is rejected: %s", call.call_id, error)
            outcome, rows_written = "rejected", 0
        previous_count = row_count
        row_count = scan_lake_files(spark, mapping.lake).count()
        report.append(
            (
                call.call_id,
                outcome,
                previous_count + rows_written - row_count,
                rows_written,
                row_count,
            )
        )
    return create_report_df(spark, report, _REPORT_SCHEMA)
