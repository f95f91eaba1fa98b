"""Expected results of :mod:`lakeward.jobs.quality`, in DuckDB SQL."""

from lakeward.jobs import feeds_sql as sql

# Required columns and unique key of each sales table.
_TABLE_CONSTRAINTS = {
    "sales_orders": (["order_id", "customer_id", "total", "order_date"], "order_id"),
    "sales_postings": (
        ["document_id", "item_no", "account", "amount", "posted_at"],
        "document_id,item_no",
    ),
    "sales_customers": (["customer_id", "customer_name"], "customer_id"),
}


def _build_checks_query(table: str, relation: str, by: str = "") -> str:
    """Build a query that returns one row per table check and ``by`` group.

    If given, ``by`` must be a column list with a trailing comma.
    """
    required_cols, key = _TABLE_CONSTRAINTS[table]
    checks = [("not_null", name, f"{name} IS NULL") for name in required_cols]
    if "," in key:
        checks.append(("unique_combination", key, "copy = 2"))
    else:
        checks.append(("unique", key, f"copy = 2 AND {key} IS NOT NULL"))
    check_queries = (
        f"""SELECT '{table}' AS table_name, {by} '{check_name}' AS check_name, '{columns}' AS column_names,
                   count(*) AS rows_checked, count(*) FILTER ({failure_condition}) AS failures
            FROM numbered {by and "GROUP BY ALL"}"""
        for check_name, columns, failure_condition in checks
    )
    return f"""
        SELECT *, failures = 0 AS passed FROM (
            WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY {by} {key}) AS copy
                              FROM {relation})
            {sql.union_all(*check_queries)})"""


def _build_march_checks_query(orders: str, postings: str, customers: str) -> str:
    return sql.union_all(
        _build_checks_query("sales_orders", f"{orders} WHERE {sql.MARCH_2024_FILTER}"),
        _build_checks_query(
            "sales_postings", f"{postings} WHERE {sql.MARCH_2024_FILTER}"
        ),
        _build_checks_query("sales_customers", customers),
    )


RUN_CHECKS = f"""
SELECT * EXCLUDE (rows_checked)
FROM ({_build_march_checks_query(sql.EXISTING_ORDERS, sql.EXISTING_POSTINGS, "lake_customers")})
"""

RUN_FLOW_END_TO_END = f"""
SELECT * EXCLUDE (rows_checked), rows_checked
FROM ({_build_march_checks_query(sql.TYPED_ORDERS, sql.TYPED_POSTINGS, sql.TYPED_CUSTOMERS)})
"""

CHECK_ALL_SLICES = sql.union_all(
    _build_checks_query("sales_orders", sql.EXISTING_ORDERS, by="year, month,"),
    _build_checks_query("sales_postings", sql.EXISTING_POSTINGS, by="year, month,"),
)

CHECK_NOT_NULL = sql.union_all(
    *(
        f"SELECT '{name}' AS column_name, * FROM {sql.EXISTING_ORDERS} WHERE {name} IS NULL"
        for name in _TABLE_CONSTRAINTS["sales_orders"][0]
    )
)

CHECK_NOT_NULL_RAW = f"""
WITH fields (table_name, slice_id, field_name, field) AS (
    SELECT 'sales_orders', {sql.MONTH_ID}, unnest(['col1', 'col2', 'col4', 'col5']),
           unnest([col1, col2, col4, col5])
    FROM {sql.ORDER_FIELDS}
    UNION ALL
    SELECT 'web_events', {sql.DAY_ID}, unnest(['event_id', 'ts']), unnest([event_id, ts])
    FROM {sql.EVENT_FIELDS})
SELECT table_name, slice_id, field_name, count(*) AS line_count,
       count(*) - count(field) AS failures, count(*) = count(field) AS passed
FROM fields GROUP BY ALL
"""


def _build_zone_null_counts_query(
    table: str, raw_relation: str, typed_relation: str, field_by_column: dict[str, str]
) -> str:
    condition = "true" if table == "sales_customers" else sql.MARCH_2024_FILTER
    return sql.union_all(
        *(
            f"""SELECT '{table}', '{column}', '{field}', *
            FROM (SELECT count(*), count(*) - count({field}) FROM {raw_relation} WHERE {condition})
            POSITIONAL JOIN
                (SELECT count(*), count(*) - count({column}) FROM {typed_relation} WHERE {condition})"""
            for column, field in field_by_column.items()
        )
    )


_ORDER_FIELDS = {
    "order_id": "col1",
    "customer_id": "col2",
    "total": "col4",
    "order_date": "col5",
}
_CUSTOMER_FIELDS = {"customer_id": "col1", "customer_name": "col2"}
_EVENT_FIELDS = {"event_id": "event_id", "ts": "ts"}
_METER_FIELDS = {"meter_id": "col1", "read_at": "col2"}
_ZONE_NULL_COUNTS = sql.union_all(
    _build_zone_null_counts_query(
        "sales_orders", sql.ORDER_FIELDS, sql.TYPED_ORDERS, _ORDER_FIELDS
    ),
    _build_zone_null_counts_query(
        "sales_customers", sql.CUSTOMER_FIELDS, sql.TYPED_CUSTOMERS, _CUSTOMER_FIELDS
    ),
    _build_zone_null_counts_query(
        "web_events", sql.EVENT_FIELDS, sql.TYPED_EVENTS, _EVENT_FIELDS
    ),
    _build_zone_null_counts_query(
        "plant_readings", sql.READING_FIELDS, sql.TYPED_READINGS, _METER_FIELDS
    ),
)

CHECK_RAW_AND_LAKE = f"""
SELECT *, raw_failures + lake_failures = 0 AS passed
FROM ({_ZONE_NULL_COUNTS})
  AS counts (table_name, column_name, field_name, raw_lines, raw_failures, lake_rows, lake_failures)
"""

CHECK_UNIQUE = f"""
SELECT year, month, order_id, count(*) AS row_count FROM {sql.EXISTING_ORDERS}
WHERE order_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CHECK_UNIQUE_COMBINATION = f"""
SELECT year, month, document_id, item_no, count(*) AS row_count FROM {sql.EXISTING_POSTINGS}
GROUP BY ALL HAVING count(*) > 1
"""

CHECK_KEYS_ACROSS_SLICES = f"""
SELECT order_id, count(DISTINCT {sql.MONTH_ID}) AS slice_count, count(*) AS row_count,
       min({sql.MONTH_ID}) AS first_slice, max({sql.MONTH_ID}) AS last_slice
FROM {sql.EXISTING_ORDERS} WHERE order_id IS NOT NULL GROUP BY ALL HAVING slice_count > 1
"""

CHECK_CUSTOMER_REFERENCES = f"""
SELECT customer_id, count(*) AS order_rows, {sql.exact_sum("total")} AS total_sum,
       min({sql.MONTH_ID}) AS first_slice
FROM {sql.TYPED_ORDERS} ANTI JOIN {sql.TYPED_CUSTOMERS} USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY ALL
"""

TRACE_NULL_VIOLATIONS = f"""
SELECT file_path, row_num, column_name, raw_text,
       CASE WHEN raw_text IS NULL THEN 'missing' WHEN raw_text = '' THEN 'empty'
            ELSE 'unreadable' END AS reason
FROM (SELECT file_path, row_num,
             unnest(['order_id', 'customer_id', 'total', 'order_date']) AS column_name,
             unnest([col1, col2, col4, col5]) AS raw_text,
             unnest([order_id IS NULL, customer_id IS NULL, total IS NULL, order_date IS NULL])
               AS is_null
      FROM {sql.TYPED_ORDERS})
WHERE is_null
"""
