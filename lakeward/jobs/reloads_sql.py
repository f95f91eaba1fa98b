"""Expected results of :mod:`lakeward.jobs.reloads`, in DuckDB SQL."""

from lakeward.jobs import feeds_sql as sql

_ROW_COUNTS = f"count(*) FILTER ({sql.MARCH_2024_FILTER}), count(*)"
_ORDERS_AFTER_LOAD = sql.orders_after_load(sql.MARCH_2024_FILTER)

RESTART_LOAD_AFTER_STOP = sql.postings_after_load(sql.MARCH_2024_FILTER)

RESTART_FLOW_AFTER_FAILURE = f"""
WITH runs (run_no, table_name, outcome, slice_rows, lake_rows) AS (
    SELECT 1, 'sales_orders', 'loaded', {_ROW_COUNTS} FROM ({_ORDERS_AFTER_LOAD})
    UNION ALL SELECT 1, 'sales_postings', 'failed', {_ROW_COUNTS} FROM {sql.EXISTING_POSTINGS}
    UNION ALL SELECT 1, 'sales_customers', 'not_run', count(*), count(*) FROM lake_customers
    UNION ALL SELECT 2, 'sales_orders', 'loaded', {_ROW_COUNTS} FROM ({_ORDERS_AFTER_LOAD})
    UNION ALL SELECT 2, 'sales_postings', 'loaded', {_ROW_COUNTS} FROM ({RESTART_LOAD_AFTER_STOP})
    UNION ALL SELECT 2, 'sales_customers', 'loaded', count(*), count(*) FROM {sql.TYPED_CUSTOMERS})
SELECT * FROM runs
"""

RELOAD_LATE_SLICES = f"""
WITH due AS (
    SELECT DISTINCT year, month, true AS reloaded FROM {sql.ORDER_LINES}
    WHERE arrived_at >= TIMESTAMP '2024-04-15'),
stored AS (
    SELECT *, 1 AS one
    FROM ({sql.orders_after_load("(year, month) IN (SELECT year, month FROM due)")}))
SELECT year, month, coalesce(reloaded, false) AS reloaded, count(one) AS row_count,
       {sql.exact_sum("total")} AS total_sum
FROM stored FULL JOIN due USING (year, month) GROUP BY ALL
"""

BACKFILL_SLICE_RANGE = sql.orders_after_load(
    f"{sql.MONTH_ID} BETWEEN '2023/11' AND '2024/04'"
)

LOAD_SLICES_CONCURRENTLY = f"""
SELECT year, month, count(*) AS row_count, count(DISTINCT document_id) AS distinct_documents,
       {sql.exact_sum("amount")} AS amount_sum
FROM ({sql.postings_after_load("year = '2024' AND month IN ('02', '03', '05')")})
GROUP BY ALL
"""

LOAD_NEW_FILES_ONLY = f"""
WITH files AS (
    SELECT file_path, CASE WHEN max(arrived_at) < TIMESTAMP '2024-03-01' THEN 1
                           WHEN max(arrived_at) < TIMESTAMP '2024-04-01' THEN 2 ELSE 3 END AS run_no
    FROM {sql.READING_LINES} GROUP BY ALL),
runs AS (
    SELECT run_no, count(DISTINCT file_path) AS files_loaded, count(byte_offset) AS rows_added
    FROM (VALUES (1), (2), (3), (4)) AS numbers (run_no)
    LEFT JOIN files USING (run_no) LEFT JOIN {sql.TYPED_READINGS} USING (file_path)
    GROUP BY ALL)
SELECT *, (sum(rows_added) OVER (ORDER BY run_no))::BIGINT AS lake_rows FROM runs
"""
