"""Expected results of :mod:`lakeward.jobs.row_steps`, in DuckDB SQL."""

from lakeward.jobs import feeds_sql as sql

FILTER_PARTITION = f"SELECT * FROM {sql.EXISTING_ORDERS} WHERE month = '03'"

REMOVE_QUOTES = (
    f"SELECT file_path, byte_offset, {sql.fields(8)} FROM {sql.CLEAN_CUSTOMERS}"
)

EMPTY_ARRAY_TO_NULL = f"""
SELECT file_path, byte_offset, {sql.text_array("tags", "item")} AS tags FROM {sql.EVENT_FIELDS}
"""

FILTER_WHERE = (
    f"SELECT file_path, byte_offset, {sql.fields(6)} FROM {sql.TYPED_READINGS}"
)

_INTERVAL_START = f"CAST({sql.integer('col2')}::HUGEINT - 900 AS VARCHAR)"
FORMULA_COLUMNS = f"""
SELECT file_path, byte_offset, meter_id, 900 / nullif(pulses, 0) AS seconds_per_pulse,
       {sql.unixtime(_INTERVAL_START)} AS started_at, year, month, site
FROM {sql.TYPED_READINGS}
"""

MAP_COLUMNS = f"""
SELECT col1 AS order_id, col2 AS customer_id, col3 AS status, col4 AS total, col5 AS order_date,
       col6 AS priority, year, month
FROM {sql.FILTERED_ORDERS}
"""

PARTITION_COLUMNS = f"""
SELECT file_path, count(*) AS line_count, year, month, left(site, 20) AS site
FROM {sql.READING_LINES} GROUP BY ALL
"""


def _build_raw_value_counts_query(relation: str, raw_field: str, column: str) -> str:
    return f"SELECT {raw_field} AS raw_text, {column}, count(*) AS line_count FROM {relation} GROUP BY ALL"


CAST_INTEGER = _build_raw_value_counts_query(sql.TYPED_POSTINGS, "col10", "tax_code")
CAST_FLOATING = _build_raw_value_counts_query(sql.TYPED_READINGS, "col3", "energy")
CAST_BOOLEAN = _build_raw_value_counts_query(sql.TYPED_POSTINGS, "col9", "cleared")
CAST_DECIMAL = _build_raw_value_counts_query(
    sql.TYPED_CUSTOMERS, "col4", "credit_limit"
)
PARSE_SAP_DECIMAL = _build_raw_value_counts_query(
    sql.TYPED_POSTINGS, "col6", "quantity"
)
PARSE_TIMESTAMP = _build_raw_value_counts_query(
    sql.TYPED_CUSTOMERS, "col7", "changed_at"
)
PARSE_DATE = _build_raw_value_counts_query(sql.TYPED_CUSTOMERS, "col6", "since")
PARSE_UNIXTIME = _build_raw_value_counts_query(sql.TYPED_READINGS, "col2", "read_at")
PARSE_UNIXTIME_MS = _build_raw_value_counts_query(
    f"(SELECT ts AS field, {sql.unixtime_ms('ts')} AS ts FROM {sql.EVENT_FIELDS})",
    "field",
    "ts",
)
