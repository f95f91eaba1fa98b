"""Expected results of :mod:`lakeward.jobs.deliveries`, in DuckDB SQL.

The ``EXACT_*`` queries compute the exact values used to validate the approximate jobs.
"""

from lakeward.jobs import feeds_sql as sql


def _build_inventory_query(
    table_name: str, raw_table: str, lines: str, slice_id: str
) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, coalesce(slice_id, 'stray') AS slice_id,
               count(*) AS file_count, sum(lines)::BIGINT AS line_count,
               max(lines) AS largest_file_lines, min(earliest) AS first_arrival,
               max(latest) AS last_arrival
        FROM (SELECT file_path, count(*) AS lines, min(arrived_at) AS earliest,
                     max(arrived_at) AS latest
              FROM {raw_table} GROUP BY ALL)
        LEFT JOIN (SELECT DISTINCT file_path, {slice_id} AS slice_id FROM {lines}) USING (file_path)
        GROUP BY ALL"""


INVENTORY_RAW_ZONE = sql.union_all(
    _build_inventory_query("sales_orders", "raw_orders", sql.ORDER_LINES, sql.MONTH_ID),
    _build_inventory_query(
        "sales_postings", "raw_postings", sql.POSTING_LINES, sql.MONTH_ID
    ),
    _build_inventory_query(
        "sales_customers", "raw_customers", sql.CUSTOMER_LINES, "'all'"
    ),
    _build_inventory_query("web_events", "raw_events", sql.EVENT_LINES, sql.DAY_ID),
    _build_inventory_query(
        "plant_readings",
        "raw_readings",
        sql.READING_LINES,
        f"{sql.MONTH_ID} || '/' || site",
    ),
)

FIND_MERGED_PARTITIONS = f"""
SELECT year, month, site, count(DISTINCT folder) AS raw_folders, count(*) AS line_count,
       min(folder) AS first_folder, max(folder) AS last_folder
FROM (SELECT year, month, left(site, 20) AS site, {sql.MONTH_ID} || '/' || site AS folder
      FROM {sql.READING_LINES})
GROUP BY ALL HAVING raw_folders > 1
"""

_HEADER = "['ID', 'CUSTOMER', 'STATUS', 'TOTAL', 'DATE', 'PRIORITY']"

AUDIT_FILE_SHAPES = f"""
WITH lines AS (
    SELECT *, len(string_split(line, '|')) AS fields, row_num > 1 AS is_body,
           first(line) OVER (PARTITION BY file_path ORDER BY byte_offset) AS first_line
    FROM {sql.ORDER_LINES}),
named AS (
    SELECT *, string_split(translate(first_line, 'abcdefghijklmnopqrstuvwxyz"',
                                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '|')[:6] AS names
    FROM lines)
SELECT file_path,
       CASE WHEN names = {_HEADER} THEN 'usual'
            WHEN list_sort(names) = list_sort({_HEADER}) THEN 'reordered'
            ELSE 'absent' END AS header_state,
       count(*) FILTER (is_body) AS body_lines,
       count(*) FILTER (is_body AND line = '') AS blank_lines,
       count(*) FILTER (is_body AND line <> '' AND fields < 6) AS short_lines,
       count(*) FILTER (is_body AND fields > 6) AS long_lines,
       count(*) FILTER (is_body AND line = first_line) AS first_line_repeats
FROM named GROUP BY ALL
"""

FIND_RESENT_FILES = f"""
WITH files AS (
    SELECT file_path, {sql.MONTH_ID} AS slice_id, list(line ORDER BY byte_offset) AS content,
           count(*) AS line_count, min(arrived_at) AS arrived_at
    FROM {sql.ORDER_LINES} GROUP BY ALL HAVING count(*) > 1)
SELECT file_path, first(file_path) OVER same AS original_path, line_count,
       slice_id = first(slice_id) OVER same AS same_slice
FROM files WINDOW same AS (PARTITION BY content ORDER BY arrived_at, file_path)
QUALIFY file_path <> original_path
"""

FIND_SLICE_GAPS = f"""
WITH days AS (
    SELECT {sql.date("year || month || day")} AS slice_date, count(*) AS lines
    FROM {sql.EVENT_LINES} GROUP BY ALL HAVING slice_date IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(slice_date), max(slice_date), INTERVAL 1 DAY))::DATE
             AS slice_date,
           median(lines) AS usual
    FROM days)
SELECT slice_date, coalesce(lines, 0) AS line_count, line_count / usual AS volume_ratio,
       CASE WHEN line_count = 0 THEN 'missing' WHEN volume_ratio < 0.5 THEN 'thin'
            WHEN volume_ratio > 2 THEN 'heavy' ELSE 'usual' END AS verdict
FROM calendar LEFT JOIN days USING (slice_date)
"""

RECONCILE_RAW_TO_LAKE = f"""
WITH typed AS (SELECT {sql.ORDER_COLUMNS} FROM {sql.TYPED_ORDERS}),
lake AS {sql.EXISTING_ORDERS},
counted AS (
    SELECT year, month, 'raw' AS kind, NULL AS total FROM {sql.ORDER_LINES}
    UNION ALL SELECT year, month, 'typed', total FROM typed
    UNION ALL SELECT year, month, 'lake', total FROM lake
    UNION ALL SELECT year, month, 'missing', NULL FROM (FROM typed EXCEPT ALL FROM lake)
    UNION ALL SELECT year, month, 'extra', NULL FROM (FROM lake EXCEPT ALL FROM typed))
SELECT year, month, count(*) FILTER (kind = 'raw') AS raw_lines,
       count(*) FILTER (kind = 'typed') AS typed_rows, count(*) FILTER (kind = 'lake') AS lake_rows,
       {sql.exact_sum("if(kind = 'typed', total, NULL)")} AS typed_sum,
       {sql.exact_sum("if(kind = 'lake', total, NULL)")} AS lake_sum,
       count(*) FILTER (kind = 'missing') AS missing_rows,
       count(*) FILTER (kind = 'extra') AS extra_rows
FROM counted GROUP BY ALL
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in sql.CUSTOMER_COLUMNS.split(", ")
)

DIFF_FULL_REFRESH = f"""
WITH old AS (FROM lake_customers),
new AS (SELECT {sql.CUSTOMER_COLUMNS} FROM {sql.TYPED_CUSTOMERS}),
differing AS ((FROM old EXCEPT ALL FROM new) UNION ALL (FROM new EXCEPT ALL FROM old)),
per_id AS (
    SELECT customer_id, count(*) FILTER (is_old) AS old_rows,
           count(*) FILTER (NOT is_old) AS new_rows, concat_ws(',', {_CHANGED_COLUMNS}) AS changed
    FROM (SELECT *, true AS is_old FROM old UNION ALL SELECT *, false FROM new)
    GROUP BY customer_id)
SELECT customer_id,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_rows, new_rows, if(old_rows = 1 AND new_rows = 1, changed, NULL) AS changed_columns
FROM per_id SEMI JOIN differing USING (customer_id)
"""

EXACT_DISTINCT_KEYS = f"""
SELECT scope_id, count(order_id) AS keyed_rows, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT customer_id) AS distinct_customers
FROM (SELECT *, unnest([{sql.MONTH_ID}, year, 'all']) AS scope_id FROM {sql.TYPED_ORDERS})
GROUP BY ALL
"""

EXACT_RELOAD_DRIFT = f"""
WITH amounts AS (
    SELECT year, month, total, count(*) FILTER (is_old) AS old, count(*) FILTER (NOT is_old) AS new
    FROM (SELECT year, month, total, true AS is_old FROM {sql.EXISTING_ORDERS}
          UNION ALL SELECT year, month, total, false FROM {sql.TYPED_ORDERS})
    WHERE total IS NOT NULL GROUP BY ALL),
gaps AS (
    SELECT *, sum(old) OVER so_far / sum(old) OVER slice
              - sum(new) OVER so_far / sum(new) OVER slice AS gap
    FROM amounts WINDOW slice AS (PARTITION BY year, month), so_far AS (slice ORDER BY total))
SELECT year, month, sum(old)::BIGINT AS old_values, sum(new)::BIGINT AS new_values,
       max(abs(gap)) AS drift
FROM gaps GROUP BY ALL HAVING old_values > 0 AND new_values > 0
"""

EXACT_FILE_OVERLAP = f"""
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY file_path) AS size
    FROM (SELECT DISTINCT file_path, {sql.MONTH_ID} AS slice_id, line FROM {sql.ORDER_LINES}
          WHERE row_num > 1 AND line <> ''))
SELECT a.file_path AS path_a, b.file_path AS path_b,
       count(*) / (max(a.size + b.size) - count(*)) AS overlap,
       a.slice_id = b.slice_id AS same_slice
FROM sets AS a JOIN sets AS b ON a.line = b.line AND a.file_path < b.file_path
GROUP BY ALL
"""
