"""Profiling jobs for drafting a mapping and measuring data loss in an existing one."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeward.jobs.feeds import (
    CUSTOMERS,
    EVENTS,
    ORDERS,
    POSTINGS,
    READINGS,
    SALES_TABLES,
    Feeds,
)
from lakeward.mapping import ColumnType, define_table
from lakeward.mapping.types import INTEGER_KINDS, SAP_DECIMALS
from lakeward.operators.totals import union_by_name
from lakeward.profiling import fields, losses
from lakeward.profiling.drafting import infer_mapping
from lakeward.profiling.keys import discover_keys
from lakeward.profiling.preview import sample_preview
from lakeward.session import create_report_df, run_all

# The types used by the ledger's source systems, in order of preference.
LEDGER_TYPES = (
    ColumnType("boolean"),
    *map(ColumnType, INTEGER_KINDS),
    ColumnType("date", format="dd.MM.YYYY"),
    ColumnType("timestamp", format="YYYYMMdd HH.mm.ss"),
    ColumnType("decimal", 18, 2, SAP_DECIMALS),
)

KEY_CANDIDATES = (
    "account",
    "amount",
    "currency",
    "document_id",
    "item_no",
    "posted_at",
    "side",
)

_DRAFT_SCHEMA = (
    "table_name string, folder string, partitions string, bare_folders boolean,"
    " source_format string, field_delimiter string, has_header boolean, remove_quotes string,"
    " decimal_format string, column_no int, source_name string, new_name string,"
    " data_type string, length string, is_key boolean, is_required boolean, losses string,"
    " files_left_out bigint"
)


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger values that are silently cast to null, per month and column."""
    feeds = Feeds(spark, data_dir)
    return losses.count_cast_failures(feeds.records(POSTINGS), feeds.mapping(POSTINGS))


def frequent_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that most often fail to cast in each ledger column."""
    feeds = Feeds(spark, data_dir)
    return losses.find_frequent_rejected_values(
        feeds.records(POSTINGS), feeds.mapping(POSTINGS)
    )


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much text is truncated by the declared column widths in the sales flow."""
    feeds = Feeds(spark, data_dir)
    record_dfs = run_all(
        spark, [partial(feeds.records, table) for table in SALES_TABLES]
    )
    return union_by_name(
        map(losses.truncations, record_dfs, map(feeds.mapping, SALES_TABLES))
    )


def json_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys present in the raw events, including unmapped keys."""
    feeds = Feeds(spark, data_dir)
    return fields.profile_json_keys(feeds.lines(EVENTS), feeds.mapping(EVENTS).raw)


def suggest_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a suggested type and the maximum length for each raw ledger field."""
    feeds = Feeds(spark, data_dir)
    field_names = feeds.mapping(POSTINGS).raw.fields
    return fields.suggest_types(feeds.fields(POSTINGS), field_names, LEDGER_TYPES)


def approx_field_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length quantiles per raw ledger field, so outliers do not dictate column widths."""
    feeds = Feeds(spark, data_dir)
    return fields.field_widths(
        feeds.fields(POSTINGS), feeds.mapping(POSTINGS).raw.fields
    )


def sample_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 random raw order lines per month, with their typed values, for review."""
    feeds = Feeds(spark, data_dir)
    return sample_preview(feeds.lines(ORDERS), feeds.mapping(ORDERS), per_slice=100)


def discover_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal column sets of the stored ledger that are at least 95% unique within a month."""
    postings = Feeds(spark, data_dir).snapshot(POSTINGS)
    keys = discover_keys(
        postings, KEY_CANDIDATES, within=["year", "month"], min_percent=95
    )
    return create_report_df(
        spark,
        (
            (",".join(columns), len(columns), distinct_count, duplicate_count)
            for columns, distinct_count, duplicate_count in keys
        ),
        "column_names string, column_count int, distinct_keys bigint, surplus_rows bigint",
    )


def draft_mapping_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer mappings for four feeds from scratch; return one row per column with table settings."""
    feeds = Feeds(spark, data_dir)
    tables = (ORDERS, CUSTOMERS, EVENTS, READINGS)
    reports = run_all(
        spark, [partial(_build_draft_report, feeds.lines(table)) for table in tables]
    )
    return create_report_df(
        spark, [row for rows in reports for row in rows], _DRAFT_SCHEMA
    )


def _build_draft_report(lines: DataFrame) -> list[tuple]:
    if not (draft := infer_mapping(lines)):
        return []
    mapping = define_table(draft.flow, draft.definition)
    excluded_file_count = draft.left_out.count()
    raw = mapping.raw
    table_settings = (
        mapping.name,
        raw.folder,
        ",".join(raw.partitions),
        raw.bare_folders,
        "json" if raw.is_json else "csv",
        None if raw.is_json else raw.delimiter,
        mapping.only_skips_header,
        mapping.remove_quotes,
        mapping.options.decimal_format,
    )
    return [
        (
            *table_settings,
            position,
            c.field,
            c.name,
            c.type.kind,
            c.type.length,
            c.key,
            not c.nullable,
        )
        + (draft.losses.get(c.name), excluded_file_count)
        for position, c in enumerate(mapping.columns, start=1)
    ]
