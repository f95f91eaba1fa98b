"""Expected results of :mod:`lakeward.jobs.raw_zone`, in DuckDB SQL."""

from lakeward.jobs import feeds_sql as sql

UPLOAD_RAW_FILES = f"""
SELECT file_path, count(*) AS line_count, sum(length(line))::BIGINT AS char_count,
       arg_min(line, byte_offset) AS first_line, arg_max(line, byte_offset) AS last_line
FROM (SELECT * FROM {sql.ORDER_LINES} UNION ALL BY NAME SELECT * FROM {sql.READING_LINES})
GROUP BY ALL
"""

SCAN_DELIMITED = (
    f"SELECT col1, col2, col3, col4, col5, col6, year, month FROM {sql.ORDER_FIELDS}"
)

SCAN_JSON_LINES = f"""
SELECT event_id, ts, user_id, kind, is_bad, year, month, day FROM {sql.EVENT_FIELDS}
"""

SCAN_COMPRESSED = f"""
SELECT year AS partition_0, month AS partition_1, site AS partition_2,
       file_path LIKE '%.gz' AS compressed, count(*) AS line_count,
       sum(length(line))::BIGINT AS char_count, count(*) FILTER (col3 <> '') AS energy_fields
FROM {sql.READING_FIELDS} GROUP BY ALL
"""

ADD_SOURCE_PARTITION = f"""
WITH registered (table_name, slice_id) AS (
    VALUES ('web_events', '2024/03/04'), ('web_events', '2024/03/05'), ('web_events', '2024/03/09'),
           ('plant_readings', '2024/03/velmora'), ('plant_readings', '2024/03/04')),
stored (table_name, slice_id, line) AS (
    SELECT 'web_events', {sql.DAY_ID}, line FROM {sql.EVENT_LINES}
    UNION ALL SELECT 'plant_readings', {sql.MONTH_ID} || '/' || site, line FROM {sql.READING_LINES})
SELECT table_name, slice_id, count(line) AS line_count
FROM registered LEFT JOIN stored USING (table_name, slice_id) GROUP BY ALL
"""

LAND_RAW_DELIMITED = rf"""
SELECT array_to_string([coalesce(field, '\N') FOR field IN [
           order_id::VARCHAR,
           customer_id::VARCHAR,
           regexp_replace(status, '[|\r\n]', ' ', 'g'),
           replace(abs(total)::VARCHAR, '.', ',') || if(total < 0, '-', ''),
           strftime(order_date, '%Y%m%d'),
           regexp_replace(priority, '[|\r\n]', ' ', 'g')]], '|') AS line,
       year, month
FROM {sql.EXISTING_ORDERS}
"""

LAND_RAW_JSON = f"""
SELECT document_id::VARCHAR AS document_id, item_no::VARCHAR AS item_no, amount::VARCHAR AS amount,
       ((epoch_us(posted_at) - microsecond(posted_at) % 1000) // 1000)::VARCHAR AS posted_at,
       memo, year AS partition_0, month AS partition_1
FROM {sql.EXISTING_POSTINGS}
"""
