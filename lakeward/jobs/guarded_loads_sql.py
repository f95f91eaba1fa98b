"""Expected results of :mod:`lakeward.jobs.guarded_loads`, in DuckDB SQL."""

from lakeward.jobs import feeds_sql as sql

LOAD_EVENTS_STRICT = f"""
SELECT *, bad_lines = 0 AS loaded, if(bad_lines = 0, line_count, 0) AS lake_rows
FROM (SELECT year, month, day, count(*) AS line_count, count(*) FILTER (is_bad) AS bad_lines
      FROM {sql.EVENT_MEMBERS} GROUP BY ALL)
"""

LOAD_WITH_QUARANTINE = f"""
SELECT file_path, byte_offset, if(failed = '', 'lake', 'quarantine') AS destination,
       nullif(failed, '') AS failed_columns, document_id, item_no, amount, year, month
FROM (SELECT *, concat_ws(',', if(document_id IS NULL, 'document_id', NULL),
                               if(item_no IS NULL, 'item_no', NULL),
                               if(account IS NULL, 'account', NULL),
                               if(amount IS NULL, 'amount', NULL),
                               if(posted_at IS NULL, 'posted_at', NULL)) AS failed
      FROM {sql.TYPED_POSTINGS})
"""

PUBLISH_CHECKED_SLICES = f"""
WITH per_id AS (
    SELECT year, month, count(*) AS copies,
           4 * count(*) - count(order_id) - count(customer_id) - count(total) - count(order_date)
             + (count(order_id) > 1)::INT AS failures
    FROM {sql.TYPED_ORDERS} GROUP BY year, month, order_id),
staged AS (
    SELECT year, month, coalesce(sum(copies), 0)::BIGINT AS staged_rows,
           coalesce(sum(failures), 0)::BIGINT AS failures
    FROM (SELECT DISTINCT year, month FROM {sql.ORDER_LINES}) LEFT JOIN per_id USING (year, month)
    GROUP BY ALL),
old AS (SELECT year, month, count(*) AS old_rows FROM {sql.EXISTING_ORDERS} GROUP BY ALL)
SELECT year, month,
       CASE WHEN failures = 0 THEN 'published' WHEN failures > 0 THEN 'held'
            ELSE 'untouched' END AS outcome,
       coalesce(staged_rows, 0) AS staged_rows, coalesce(failures, 0) AS failures,
       if(staged.failures = 0, staged_rows, coalesce(old_rows, 0)) AS lake_rows
FROM staged FULL JOIN old USING (year, month)
"""

LOAD_LATEST_PER_KEY = f"""
SELECT {sql.POSTING_DATA_COLUMNS}, count(*) OVER same_key AS versions, year, month
FROM {sql.TYPED_POSTINGS}
WINDOW same_key AS (PARTITION BY year, month, document_id, item_no)
QUALIFY row_number() OVER (same_key ORDER BY {sql.LATEST_FIRST}) = 1
"""

UPSERT_ORDERS = f"""
WITH winners AS (
    SELECT {sql.ORDER_COLUMNS} FROM {sql.TYPED_ORDERS} WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {sql.LATEST_FIRST}) = 1)
SELECT * FROM winners UNION ALL SELECT * FROM {sql.EXISTING_ORDERS} ANTI JOIN winners USING (order_id)
"""

REFILE_EVENTS_BY_EVENT_TIME = f"""
SELECT {sql.EVENT_DATA_COLUMNS}, {sql.DAY_ID} AS raw_slice,
       coalesce(printf('%04d', year(ts)), year) AS year,
       coalesce(printf('%02d', month(ts)), month) AS month,
       coalesce(printf('%02d', day(ts)), day) AS day
FROM {sql.TYPED_EVENTS}
"""
