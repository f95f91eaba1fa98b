"""Expected results of :mod:`lakeward.jobs.conversions`, in DuckDB SQL."""

from lakeward.jobs import feeds_sql as sql

FILE_ROW_NUMBER = """
SELECT file_path, byte_offset,
       row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) AS row_num
FROM raw_orders
"""

CLEAN_AND_FILTER_RAW = f"""
SELECT file_path, row_num, col1, col2, col3, col4, col5, col6 FROM {sql.FILTERED_ORDERS}
WHERE col3 IN ('O', 'P') AND col5 >= '20240101' AND col4 NOT LIKE '%-'
"""

CAST_NUMBER_TYPES = f"""
SELECT file_path, byte_offset, col5 AS raw_text,
       {sql.integer("col5", "TINYINT")} AS as_tinyint,
       {sql.integer("col5", "SMALLINT")} AS as_smallint,
       {sql.integer("col5", "INTEGER")} AS as_integer,
       {sql.integer("col5", "BIGINT")} AS as_bigint,
       {sql.floating("col5", "FLOAT")} AS as_float,
       {sql.floating("col5", "DOUBLE")} AS as_double,
       {sql.boolean("col5")} AS as_boolean
FROM {sql.READING_FIELDS}
"""

PARSE_DECIMAL_STYLES = f"""
SELECT file_path, byte_offset, col4 AS raw_text, {sql.decimal("col4")} AS plain_amount,
       {sql.sap_decimal("col4")} AS sap_amount, {sql.sap_decimal("col4", "5,2")} AS sap_narrow
FROM {sql.POSTING_LINES}
"""

CAST_BOUNDED_STRING = f"""
SELECT file_path, byte_offset, {sql.varchar("col12", 10)} AS as_varchar,
       {sql.char("col12", 10)} AS as_char, {sql.varchar("col12", 255)} AS as_default
FROM {sql.POSTING_LINES}
"""

CAST_STRING_ARRAY = f"""
SELECT file_path, byte_offset,
       {sql.text_array("tags", sql.varchar("replace(item, '#', '')", 5))} AS varchar_tags,
       {sql.text_array("tags", sql.char("replace(item, '#', '')", 5))} AS char_tags
FROM {sql.EVENT_FIELDS}
"""

_ZONED_TIMESTAMP = sql.zoned_timestamp("col7", fraction=r"\.\d{3}")
_MONTH_NAME_DATE = sql.date("col7", r"\d\d-[A-Za-z]{3}-\d{4}", "%d-%b-%Y")

PARSE_DATETIME_PATTERNS = f"""
SELECT file_path, byte_offset, col7 AS raw_text, {sql.default_timestamp("col7")} AS default_ts,
       {sql.iso_timestamp("col7")} AS iso_ts, {_ZONED_TIMESTAMP} AS zoned_ts,
       {sql.date("col7")} AS default_date, {_MONTH_NAME_DATE} AS named_date, default_ts::DATE AS day_of_ts
FROM {sql.POSTING_LINES}
"""

PARSE_EPOCH_TIMES = f"""
SELECT file_path, byte_offset, {sql.unixtime("ts")} AS from_seconds,
       {sql.unixtime_ms("ts")} AS from_millis
FROM {sql.EVENT_FIELDS}
"""
