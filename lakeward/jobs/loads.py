"""Jobs that load a slice, a table or a flow, and return the resulting lake state."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lakeward.jobs.feeds import (
    CUSTOMERS,
    EVENTS,
    MARCH_2024,
    ORDERS,
    POSTINGS,
    READINGS,
    SALES_TABLES,
    Sandbox,
    expecting_refusal,
)
from lakeward.mapping import LoadOptions
from lakeward.mapping.slices import slice_id
from lakeward.operators.totals import (
    count_distinct_ids,
    exact_sum,
    union_by_name,
    total,
)
from lakeward.plans import calls
from lakeward.plans.typed import typed_rows
from lakeward.sinks.lake import write_lake

_CALLS_SCHEMA = "call_id bigint, arg_year int, arg_month int, add_partition boolean, dry_run boolean"

# The ID and amount columns used for each sales table's control totals.
_CONTROL_COLUMNS = {
    ORDERS: ("order_id", "total"),
    POSTINGS: ("document_id", "amount"),
    CUSTOMERS: ("customer_id", "credit_limit"),
}


def _sap_number_formula(field: str, precision_scale: str) -> str:
    """Build SQL that parses an SAP number like ``1.234,56-`` as a decimal and casts to double."""
    signed_expr = rf"regexp_replace({field}, r'(?s)\A\s*+(.*)-\z', '-$1')"
    normalized_expr = f"replace(replace({signed_expr}, '.'), ',', '.')"
    ascii_expr = rf"regexp_extract({normalized_expr}, r'\A\s*+([-+.\deE]++)\s*+\z')"
    return f"double(try_cast({ascii_expr} AS decimal({precision_scale})))"


def _formula_column(
    name: str, formula: str, data_type: str, length: object = None
) -> dict:
    return {
        "new_name": name,
        "source_name": formula,
        "data_type": data_type,
        "length": length,
    }


_SIGNED_AMOUNT = (
    "CASE WHEN col11 = 'D' THEN col4"
    " WHEN endswith(col4, '-') THEN left(col4, length(col4) - 1) ELSE col4 || '-' END"
)
_UNIT_PRICE = f"try_divide({_sap_number_formula('col4', '18,2')}, {_sap_number_formula('col6', '10,3')})"

_POSTING_FORMULAS = [
    _formula_column("source_row", "row_num", "bigint"),
    _formula_column("posting_ref", "col1 || '-' || col2", "varchar", 20),
    _formula_column("signed_amount", _SIGNED_AMOUNT, "decimal", "18,2"),
    _formula_column("currency", "if(col5 <> '', col5, 'EUR')", "char", 3),
    _formula_column("posted_on", "left(col7, 8)", "date", "YYYYMMdd"),
    _formula_column("unit_price", _UNIT_PRICE, "double"),
]

_UNGUARDED_FORMULAS = [
    _formula_column("meter_id", "col1", "bigint"),
    _formula_column("seconds_per_pulse", "900 / int(col5)", "double"),
    _formula_column("pulses", "coalesce(int(col5), 0)", "integer"),
    _formula_column("millipulses", "int(col5) * 1000", "integer"),
    _formula_column("counting", "if(col5 = '', false, int(col5) > 0)", "boolean"),
    _formula_column("shifted_at", "bigint(col2) + 3600", "timestamp", "unixtime"),
    _formula_column("read_at", "bigint(col2) * 1000 + 500", "timestamp", "unixtime_ms"),
]

# The filter condition and table-specific column for each target table of the event feed.
_EVENT_ROUTES = {
    "searches": ("kind = 'search'", _formula_column("terms", "terms", "varchar", 40)),
    "sales": (
        "kind IN ('purchase', 'checkout_started')",
        _formula_column("amount", "amount", "decimal", "10,2"),
    ),
    "visits": ("page IS NOT NULL", _formula_column("page", "page", "varchar", 255)),
}


def load_orders_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the March 2024 order extracts from text files, overwriting only that partition."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(ORDERS, raw_files=[ORDERS], lake_rows=[ORDERS])
        sandbox.ingestion.load("sales", "orders", MARCH_2024)
        return sandbox.read_back(ORDERS)


def load_orders_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all of 2024 using a partial partition spec, dropping months without raw files."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(ORDERS, raw_files=[ORDERS], lake_rows=[ORDERS])
        sandbox.discover_raw_partitions(ORDERS)
        with expecting_refusal():
            sandbox.ingestion.load("sales", "orders", {"month": 3}, add_partition=False)
        sandbox.ingestion.load("sales", "orders", {"year": 2024}, add_partition=False)
        return sandbox.read_back(ORDERS)


def load_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all JSON event files into daily partitions. A malformed line yields a row of nulls."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(EVENTS, raw_files=[EVENTS])
        sandbox.ingestion.load("web", "events", full_refresh=True)
        return sandbox.read_back(EVENTS)


def load_readings_bare_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plain and gzip meter files from folders like ``2024/03/site`` into named partitions."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(READINGS, raw_files=[READINGS])
        sandbox.ingestion.load("plant", "readings", full_refresh=True)
        return sandbox.read_back(READINGS)


def load_customers_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the unpartitioned customer master with its latest snapshot, ignoring the slice."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(CUSTOMERS, raw_files=[CUSTOMERS], lake_rows=[CUSTOMERS])
        sandbox.ingestion.load("sales", "customers", MARCH_2024)
        return sandbox.read_back(CUSTOMERS)


def rebuild_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild orders from all raw files. An empty slice is rejected without ``full_refresh``."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(ORDERS, raw_files=[ORDERS], lake_rows=[ORDERS])
        with expecting_refusal():
            sandbox.ingestion.load("sales", "orders", {}, add_partition=False)
        sandbox.ingestion.load("sales", "orders", full_refresh=True)
        return sandbox.read_back(ORDERS)


def load_postings_with_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load debit and credit postings using SQL formulas over their raw fields and row number."""
    with Sandbox(spark, data_dir) as sandbox:
        base_columns = sandbox.project.definition("sales", "postings")["columns"]
        sandbox.amend(
            POSTINGS,
            use_source_name=True,
            where_condition="col11 IN ('D', 'C')",
            columns=_POSTING_FORMULAS + base_columns[len(_POSTING_FORMULAS) :],
        )
        sandbox.prepare(POSTINGS)
        sandbox.ingestion.load(
            "sales", "postings", lines=sandbox.lines(POSTINGS), full_refresh=True
        )
        return sandbox.read_back(POSTINGS)


def formula_columns_that_throw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load meter readings using strict formulas. A formula error yields null and keeps the row."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.amend(
            READINGS,
            use_source_name=True,
            columns=[_formula_column("meter_id", "meter", "bigint")],
        )
        with expecting_refusal():
            sandbox.prepare(READINGS)
        sandbox.amend(READINGS, columns=_UNGUARDED_FORMULAS)
        sandbox.prepare(READINGS)
        sandbox.ingestion.load(
            "plant", "readings", lines=sandbox.lines(READINGS), full_refresh=True
        )
        return sandbox.read_back(READINGS)


def load_table_shared_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload two months of a site, one by its full name and one by its truncated stored name.

    Rows of another site that shares the same partition value are preserved.
    """
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(READINGS, raw_files=[READINGS])
        mapping = sandbox.mapping(READINGS)
        initial_lines = sandbox.lines(READINGS).filter(
            "arrived_at < TIMESTAMP_NTZ '2024-04-01'"
        )
        write_lake(typed_rows(initial_lines, mapping), mapping.lake)
        for month, site in (
            (3, "talvessa_harbour_works_east"),
            (2, "talvessa_harbour_wor"),
        ):
            sandbox.ingestion.load(
                "plant", "readings", {"year": 2024, "month": month, "site": site}
            )
        return sandbox.read_back(READINGS)


def split_feed_into_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the event files into three lake tables, each with its own filter and columns."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.store_raw_files(EVENTS)
        events_def = sandbox.project.definition("web", "events")
        base_def = {
            **events_def,
            "source_location": sandbox.mapping(EVENTS).raw.location,
        }
        common_cols = events_def["columns"][:4]
        table_defs = [
            {
                **base_def,
                "target_table": name,
                "where_condition": condition,
                "columns": [*common_cols, extra_col],
            }
            for name, (condition, extra_col) in _EVENT_ROUTES.items()
        ]
        sandbox.project = replace(sandbox.project, flows={"web": table_defs})
        sandbox.ingestion.provision("web", repair=False)
        loaded_tables = [
            result.table
            for result in sandbox.ingestion.load_flow("web", full_refresh=True)
        ]
    df = union_by_name(
        sandbox.read_back(name).withColumn("table_name", lit(name))
        for name in loaded_tables
    )
    columns = [*common_cols, *(extra_col for _, extra_col in _EVENT_ROUTES.values())]
    return df.select(
        "table_name", *(c["new_name"] for c in columns), "year", "month", "day"
    )


def load_with_call_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings with per-call options; column and table settings take precedence.

    Only the call's timestamp pattern takes effect: the table has its own filter and formats.
    """
    options = LoadOptions(
        datetime_format="YYYY-MM-dd HH:mm:ss",
        date_format="YYYY-MM-dd",
        decimal_format="plain",
        where_condition="col5 = 'EUR'",
    )
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.amend(POSTINGS, date_format="YYYYMMdd", where_condition="col11 = 'D'")
        sandbox.prepare(POSTINGS)
        lines = sandbox.lines(POSTINGS)
        sandbox.ingestion.load(
            "sales", "postings", lines=lines, options=options, full_refresh=True
        )
        return sandbox.read_back(POSTINGS)


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the March 2024 postings load, and return the ``would_load`` and ``stored`` rows."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(POSTINGS, lake_rows=[POSTINGS])
        lines = sandbox.lines(POSTINGS)
        result = sandbox.ingestion.load(
            "sales", "postings", MARCH_2024, lines=lines, dry_run=True
        )
        outcomes = {"would_load": result.rows, "stored": sandbox.read_back(POSTINGS)}
    return union_by_name(
        df.select(lit(name).alias("outcome"), "*") for name, df in outcomes.items()
    )


def load_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole sales flow for March 2024, and return control totals per table and slice."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(
            *SALES_TABLES, raw_files=[ORDERS, CUSTOMERS], lake_rows=SALES_TABLES
        )
        sandbox.ingestion.load_flow(
            "SALES", MARCH_2024, lines={POSTINGS: sandbox.lines(POSTINGS)}
        )
        return union_by_name(
            _compute_control_totals(sandbox, table) for table in SALES_TABLES
        )


def run_load_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the queued order loads, and report each call's effect on the lake."""
    calls_df = spark.read.schema(_CALLS_SCHEMA).parquet(
        f"{data_dir}/load_calls.parquet"
    )
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.prepare(ORDERS, raw_files=[ORDERS], lake_rows=[ORDERS])
        sandbox.discover_raw_partitions(ORDERS)
        return calls.run_load_calls(calls_df, sandbox.mapping(ORDERS))


def _compute_control_totals(sandbox: Sandbox, table: str) -> DataFrame:
    id_col, amount_col = _CONTROL_COLUMNS[table]
    slice_col = slice_id(sandbox.mapping(table).partitions).alias("slice_id")
    df = sandbox.read_back(table).select(slice_col, id_col, amount_col)
    totals_df = df.groupBy("slice_id").agg(
        count("*").alias("row_count"), exact_sum(amount_col).alias("amount_sum")
    )
    return (
        union_by_name([totals_df, count_distinct_ids(df, "slice_id", id_col)])
        .groupBy(lit(table).alias("table_name"), "slice_id")
        .agg(
            total("row_count").alias("row_count"),
            total("distinct_ids").alias("distinct_ids"),
            exact_sum("amount_sum").alias("amount_sum"),
        )
    )
