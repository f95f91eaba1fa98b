"""Loads with data quality gates that reject invalid data before it is written to the lake."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, when
from pyspark.sql.types import StringType, StructField

from lakeward import storage
from lakeward.mapping import LakeTable, TableMapping
from lakeward.mapping.slices import slice_label
from lakeward.mapping.tables import BAD_LINE_FLAG, SOURCE_POSITION
from lakeward.operators import catalog
from lakeward.operators.barrier import add_pushdown_barrier
from lakeward.operators.checks import build_check_report, null_columns_sql
from lakeward.operators.totals import union_by_name, total
from lakeward.operators.transform import partition_columns, cast_records
from lakeward.plans.load import load_slices
from lakeward.plans.typed import parse_records, list_delivered_slices, typed_rows
from lakeward.session import create_report_df
from lakeward.sinks.lake import replace_slices
from lakeward.sources.fields import split_fields
from lakeward.sources.lake import distinct_slices, filter_slices, scan_lake
from lakeward.sources.raw_files import scan_registered_lines
from lakeward.sqltext import identifier, quoted_col

log = logging.getLogger(__name__)


def load_valid_json_slices(spark: SparkSession, mapping: TableMapping) -> DataFrame:
    """Load registered JSON slices with no malformed lines, and log an error for each one skipped.

    Equivalent to a separate strict load of each slice, in two passes instead of a job per slice.
    Returns each slice's ``line_count``, ``bad_lines`` and whether it was ``loaded``.
    """
    records = split_fields(scan_registered_lines(spark, mapping.raw), mapping.raw)
    counts = records.groupBy(*partition_columns(mapping.raw)).agg(
        count("*").alias("line_count"), count_if(BAD_LINE_FLAG).alias("bad_lines")
    )
    report = storage.checkpoint(counts.withColumn("loaded", expr("bad_lines = 0")))
    valid_slices = []
    for row in report.toLocalIterator():
        values = {name: row[name] for name in mapping.partitions}
        if row.loaded:
            valid_slices.append(values)
        else:
            label = f"slice {slice_label(values)} of {mapping.name}"
            log.error(
                "%s is not loaded: %d line(s) are no JSON object", label, row.bad_lines
            )
    load_slices(spark, mapping, valid_slices)
    return report


def staging_table(mapping: TableMapping) -> LakeTable:
    """Return the table where :func:`publish_checked_slices` stages each slice's latest rows."""
    return mapping.lake.companion("staged")


def publish_checked_slices(lines: DataFrame, mapping: TableMapping) -> DataFrame:
    """Stage and validate each delivered slice, overwriting lake slices only with those that pass.

    Rows of a failed slice stay in the staging table for inspection. Returns each delivered
    slice's ``outcome`` (``published`` or ``held``), ``staged_rows`` and total check ``failures``.
    """
    spark = lines.sparkSession
    partitions = mapping.partitions
    staging = staging_table(mapping)
    catalog.ensure_lake_table(spark, staging)
    delivered_slices = list_delivered_slices(lines, mapping)
    replace_slices(typed_rows(lines, mapping), staging, delivered_slices)
    staged = filter_slices(scan_lake(spark, staging), partitions, delivered_slices)

    schema = ", ".join(
        [*(f"{identifier(name)} string" for name in partitions), "failures bigint"]
    )
    slice_defaults = create_report_df(
        spark, ([*slice_.values(), 0] for slice_ in delivered_slices), schema
    )
    check_results = build_check_report(staged, mapping, by=partitions)
    row_counts = staged.groupBy(*partitions).count()
    report = storage.checkpoint(
        union_by_name(
            [slice_defaults, check_results.select(*partitions, "failures"), row_counts]
        )
        .groupBy(*partitions)
        .agg(
            when(total("failures") == 0, "published")
            .otherwise("held")
            .alias("outcome"),
            total("count").alias("staged_rows"),
            total("failures").alias("failures"),
        )
    )
    valid_slices = distinct_slices(report.filter("failures = 0"), partitions)
    replace_slices(staged, mapping.lake, valid_slices)
    return report


def quarantine_tables(mapping: TableMapping) -> tuple[LakeTable, LakeTable]:
    """Return the lake table with source position columns, and its quarantine table.

    The quarantine table also has ``failed_columns`` and each field's text as ``raw_<column>``.
    """
    lake = mapping.lake.with_fields(*SOURCE_POSITION)
    diagnostic_columns = [
        "failed_columns",
        *(f"raw_{name}" for name in mapping.column_names),
    ]
    quarantine = lake.companion("quarantine")
    return lake, quarantine.with_fields(
        *(StructField(name, StringType()) for name in diagnostic_columns)
    )


def load_with_quarantine(lines: DataFrame, mapping: TableMapping) -> None:
    """Load the delivered slices, quarantining rows with a null in a required column.

    Both :func:`quarantine_tables` are registered if needed. The same slices are overwritten in
    both, so reruns are idempotent and every line ends up in exactly one table.
    """
    lake, quarantine = quarantine_tables(mapping)
    raw_columns = {
        f"raw_{column.name}": quoted_col(column.field).cast("string")
        for column in mapping.columns
    }
    records = parse_records(lines, mapping).withColumns(raw_columns)
    typed = add_pushdown_barrier(
        cast_records(records, mapping, [*SOURCE_POSITION.names, *raw_columns])
    )
    checked = typed.withColumn(
        "failed_columns", expr(null_columns_sql(mapping.required))
    )
    slices = list_delivered_slices(lines, mapping)
    with storage.staged(checked) as staged:
        for table, predicate in ((quarantine, "IS NOT NULL"), (lake, "IS NULL")):
            catalog.ensure_lake_table(lines.sparkSession, table, mapping)
            replace_slices(staged.filter(f"failed_columns {predicate}"), table, slices)
