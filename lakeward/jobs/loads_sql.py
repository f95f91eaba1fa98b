"""Expected results of :mod:`lakeward.jobs.loads`, in DuckDB SQL."""

from lakeward.jobs import feeds_sql as sql

LOAD_ORDERS_SLICE = sql.orders_after_load(sql.MARCH_2024_FILTER)

LOAD_ORDERS_YEAR = sql.orders_after_load("year = '2024'")

REBUILD_PARTITIONED_TABLE = sql.orders_after_load("true")

LOAD_EVENTS_JSON = f"SELECT {sql.EVENT_COLUMNS} FROM {sql.TYPED_EVENTS}"

LOAD_READINGS_BARE_FOLDERS = f"SELECT {sql.READING_COLUMNS} FROM {sql.TYPED_READINGS}"

LOAD_CUSTOMERS_FULL_REFRESH = (
    f"SELECT {sql.CUSTOMER_COLUMNS} FROM {sql.TYPED_CUSTOMERS}"
)

LOAD_POSTINGS_WITH_FORMULAS = f"""
SELECT row_num AS source_row,
       left(col1 || '-' || col2, 20) AS posting_ref,
       {sql.sap_decimal("signed_text")} AS signed_amount,
       rpad(coalesce(nullif(col5, ''), 'EUR'), 3, ' ') AS currency,
       {sql.date("left(col7, 8)")} AS posted_on,
       CAST(amount::VARCHAR AS DOUBLE) / nullif(CAST(quantity::VARCHAR AS DOUBLE), 0) AS unit_price,
       posted_at, due_date, cleared, tax_code, side, memo, year, month
FROM (SELECT *, CASE WHEN col11 = 'D' THEN col4 WHEN col4 LIKE '%-' THEN col4[:-2]
                     ELSE col4 || '-' END AS signed_text
      FROM {sql.TYPED_POSTINGS} WHERE col11 IN ('D', 'C'))
"""

FORMULA_COLUMNS_THAT_THROW = f"""
SELECT meter_id, 900 / nullif(counted, 0) AS seconds_per_pulse,
       if(col5 IS NULL, 0, counted) AS pulses, try(counted * 1000) AS millipulses,
       if(col5 = '', false, counted > 0) AS counting,
       {sql.unixtime("try(clock + 3600)::VARCHAR")} AS shifted_at,
       {sql.unixtime_ms("try(clock * 1000 + 500)::VARCHAR")} AS read_at, year, month, site
FROM (SELECT *, pulses AS counted, {sql.integer("col2")} AS clock FROM {sql.TYPED_READINGS})
"""

LOAD_TABLE_SHARED_PARTITION = f"""
SELECT {sql.READING_COLUMNS} FROM {sql.TYPED_READINGS}
WHERE arrived_at < TIMESTAMP '2024-04-01'
   OR year = '2024' AND month IN ('02', '03') AND site = 'talvessa_harbour_wor'
"""

SPLIT_FEED_INTO_TABLES = f"""
SELECT table_name, {sql.integer("event_id")} AS event_id, {sql.unixtime_ms("ts")} AS ts,
       {sql.integer("user_id")} AS user_id, left(kind, 12) AS kind,
       if(table_name = 'web_searches', left(terms, 40), NULL) AS terms,
       if(table_name = 'web_sales', {sql.decimal("amount", "10,2")}, NULL) AS amount,
       if(table_name = 'web_visits', left(page, 255), NULL) AS page, year, month, day
FROM (SELECT *, unnest([if(kind = 'search', 'web_searches', NULL),
                        if(kind IN ('purchase', 'checkout_started'), 'web_sales', NULL),
                        if(page IS NOT NULL, 'web_visits', NULL)]) AS table_name
      FROM {sql.EVENT_FIELDS})
WHERE table_name IS NOT NULL
"""

LOAD_WITH_CALL_OPTIONS = f"""
SELECT {sql.POSTING_COLUMNS}
FROM (SELECT * REPLACE ({sql.iso_timestamp("col7")} AS posted_at) FROM {sql.TYPED_POSTINGS})
WHERE col11 = 'D'
"""

LOAD_DRY_RUN = f"""
SELECT 'would_load' AS outcome, {sql.POSTING_COLUMNS} FROM {sql.TYPED_POSTINGS} WHERE {sql.MARCH_2024_FILTER}
UNION ALL SELECT 'stored', * FROM {sql.EXISTING_POSTINGS}
"""

LOAD_FLOW = f"""
WITH stored (table_name, slice_id, id, amount) AS (
    SELECT 'sales_orders', {sql.MONTH_ID}, order_id, total FROM ({LOAD_ORDERS_SLICE})
    UNION ALL
    SELECT 'sales_postings', {sql.MONTH_ID}, document_id, amount
    FROM ({sql.postings_after_load(sql.MARCH_2024_FILTER)})
    UNION ALL
    SELECT 'sales_customers', 'all', customer_id, credit_limit FROM {sql.TYPED_CUSTOMERS})
SELECT table_name, slice_id, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       {sql.exact_sum("amount")} AS amount_sum
FROM stored GROUP BY ALL
"""

RUN_LOAD_CALLS = f"""
WITH calls AS (
    SELECT call_id, printf('%04d', arg_year) AS year, printf('%02d', arg_month) AS month,
           CASE WHEN arg_year IS NULL THEN 'rejected'
                WHEN arg_month IS NULL AND coalesce(add_partition, true) THEN 'rejected'
                WHEN dry_run THEN 'dry_run' ELSE 'loaded' END AS outcome
    FROM load_calls),
sizes AS (
    SELECT year, month, count(*) FILTER (is_old) AS old, count(*) FILTER (NOT is_old) AS new
    FROM (SELECT year, month, true AS is_old FROM {sql.EXISTING_ORDERS}
          UNION ALL SELECT year, month, false FROM {sql.TYPED_ORDERS})
    GROUP BY ALL),
replacements AS (
    SELECT call_id, new AS written,
           if(call_id = min(call_id) OVER (PARTITION BY sizes.year, sizes.month), old, new)
             AS removed
    FROM calls JOIN sizes
      ON calls.year = sizes.year AND coalesce(calls.month, sizes.month) = sizes.month
    WHERE outcome = 'loaded'),
effects AS (
    SELECT call_id, outcome, coalesce(sum(removed), 0)::BIGINT AS rows_removed,
           coalesce(sum(written), 0)::BIGINT AS rows_written
    FROM calls LEFT JOIN replacements USING (call_id) GROUP BY ALL)
SELECT *, ((SELECT count(*) FROM lake_orders)
           + sum(rows_written - rows_removed) OVER (ORDER BY call_id))::BIGINT AS lake_rows
FROM effects
"""
