"""Expected results of :mod:`lakeward.jobs.streams`, in DuckDB SQL."""

from lakeward.jobs import feeds_sql as sql

STREAM_LOAD_EVENTS = f"SELECT {sql.EVENT_COLUMNS} FROM {sql.TYPED_EVENTS}"

STREAM_RAW_FILES = f"SELECT {sql.READING_COLUMNS} FROM {sql.TYPED_READINGS}"

STREAM_DROP_REDELIVERIES = f"""
SELECT DISTINCT {sql.EVENT_DATA_COLUMNS} FROM {
    sql.TYPED_EVENTS
} WHERE event_id IS NOT NULL AND ts IS NOT NULL
"""

STREAM_RELOAD_SLICES = sql.orders_after_load(
    f"(year, month) IN (SELECT year, month FROM {sql.ORDER_LINES})"
)

STREAM_UPSERT_CUSTOMERS = f"""
WITH winners AS (
    SELECT {sql.CUSTOMER_COLUMNS} FROM {sql.TYPED_CUSTOMER_LINES} WHERE customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, {sql.LATEST_FIRST}))
SELECT * FROM winners UNION ALL SELECT * FROM lake_customers ANTI JOIN winners USING (customer_id)
"""

STREAM_CHECK_SLICES = f"""
SELECT year, month, count(*) AS row_count,
       count(*) - count(document_id) AS null_document_id, count(*) - count(item_no) AS null_item_no,
       count(*) - count(account) AS null_account, count(*) - count(amount) AS null_amount,
       count(*) - count(posted_at) AS null_posted_at, count(*) FILTER (copy = 2) AS repeated_keys
FROM (SELECT *, row_number() OVER (PARTITION BY year, month, document_id, item_no) AS copy
      FROM {sql.TYPED_POSTINGS})
GROUP BY ALL
"""

STREAM_ARRIVAL_LAG = f"""
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS event_count,
       count(*) FILTER (lag > 86400) AS late_events, max(lag) AS max_lag_seconds
FROM (SELECT ts, date_diff('second', ts, date_trunc('second', arrived_at)) AS lag
      FROM {sql.TYPED_EVENTS} WHERE ts IS NOT NULL)
GROUP BY ALL
"""
