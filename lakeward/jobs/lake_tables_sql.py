"""Expected results of :mod:`lakeward.jobs.lake_tables`, in DuckDB SQL."""

from lakeward.jobs import feeds_sql as sql

PROVISION_FLOW = f"""
WITH stored (zone_name, table_name, slice_id) AS (
    SELECT 'raw', 'sales_orders', {sql.MONTH_ID} FROM {sql.ORDER_LINES}
    UNION ALL SELECT 'raw', 'sales_customers', 'all' FROM {sql.CUSTOMER_LINES}
    UNION ALL SELECT 'lake', 'sales_orders', {sql.MONTH_ID} FROM {sql.EXISTING_ORDERS}
    UNION ALL SELECT 'lake', 'sales_customers', 'all' FROM lake_customers)
SELECT *, count(*) AS row_count FROM stored GROUP BY ALL
"""

PROVISION_SELECTED_TABLES = """
WITH sizes (table_name, is_chosen, size) AS (
    SELECT 'sales_orders', true, count(*) FROM lake_orders
    UNION ALL SELECT 'sales_postings', false, count(*) FROM lake_postings
    UNION ALL SELECT 'sales_customers', true, count(*) FROM lake_customers)
SELECT stage, table_name, NOT (is_chosen AND stage = 'dropped') AS registered,
       CASE WHEN is_chosen AND stage = 'dropped' THEN NULL
            WHEN table_name = 'sales_orders' AND stage = 'created' THEN 0 ELSE size END AS row_count
FROM (SELECT *, unnest(['before', 'dropped', 'created', 'repaired']) AS stage FROM sizes)
"""

REPROVISION_WITH_NEW_COLUMN = f"""
SELECT {sql.ORDER_DATA_COLUMNS}, left(col7, 10) AS channel, year, month
FROM {sql.TYPED_ORDERS} WHERE {sql.MONTH_ID} = '2024/05'
UNION ALL
SELECT {sql.ORDER_DATA_COLUMNS}, NULL, year, month FROM {sql.EXISTING_ORDERS} WHERE {sql.MONTH_ID} <> '2024/05'
"""

SCAN_LAKE_SLICE = f"SELECT * FROM {sql.EXISTING_POSTINGS} WHERE year = '2024'"

APPEND_LAKE_ROWS = f"""
SELECT * FROM {sql.EXISTING_POSTINGS} UNION ALL SELECT {sql.POSTING_COLUMNS} FROM {sql.TYPED_POSTINGS}
"""

PURGE_PARTITION = f"""
SELECT * FROM {sql.EXISTING_ORDERS} WHERE year <> '2023' AND {sql.MONTH_ID} NOT IN ('2024/03', '2031/01')
"""

# Aggregates that compaction must preserve. File counts cannot be derived from the rows.
LEDGER_SLICE_CONTENTS = f"""
SELECT year, month, count(*) AS row_count, count(DISTINCT ({sql.POSTING_DATA_COLUMNS})) AS distinct_rows,
       {sql.exact_sum("amount")} AS amount_sum
FROM {sql.EXISTING_POSTINGS} GROUP BY ALL
"""

# Data dictionary statistics only. Column documentation comes from the mappings, not from the rows.
SALES_COLUMN_NULLS = sql.union_all(
    *(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                   count(*) - count({column}) AS null_rows
            FROM {relation}"""
        for table, relation, columns in (
            ("sales_orders", sql.EXISTING_ORDERS, sql.ORDER_COLUMNS),
            ("sales_postings", sql.EXISTING_POSTINGS, sql.POSTING_COLUMNS),
            ("sales_customers", "lake_customers", sql.CUSTOMER_COLUMNS),
        )
        for column in columns.split(", ")
    )
)

MIGRATE_COLUMN_TYPES = f"""
SELECT order_id, left(col2, 20) AS customer_id, status, {sql.sap_decimal("col4", "22,3")} AS total,
       order_date, left(col6, 20) AS priority, year, month
FROM {sql.TYPED_ORDERS}
UNION ALL
SELECT * REPLACE (customer_id::VARCHAR AS customer_id)
FROM {sql.EXISTING_ORDERS} ANTI JOIN {sql.ORDER_LINES} USING (year, month)
"""
