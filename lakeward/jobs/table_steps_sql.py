"""Expected results of :mod:`lakeward.jobs.table_steps`, in DuckDB SQL."""

from lakeward.jobs import feeds_sql as sql

_POSITIONAL_PARTITION_COLUMNS = (
    "year AS partition_0, month AS partition_1, site AS partition_2"
)

SCAN_HIVE_PARTITIONS = f"""
SELECT year, month, day, count(*) AS line_count FROM {sql.EVENT_LINES} GROUP BY ALL
"""

SCAN_POSITIONAL_PARTITIONS = (
    f"SELECT {sql.fields(6)}, {_POSITIONAL_PARTITION_COLUMNS} FROM {sql.READING_FIELDS}"
)

SCAN_LAKE = f"SELECT * FROM {sql.EXISTING_ORDERS} WHERE {sql.MARCH_2024_FILTER}"

LAND_RAW = f"SELECT {sql.EVENT_COLUMNS} FROM {sql.TYPED_EVENTS}"

WRITE_LAKE = f"""
SELECT * FROM lake_customers UNION ALL SELECT {sql.CUSTOMER_COLUMNS} FROM {sql.TYPED_CUSTOMERS}
"""

OVERWRITE_PARTITION = sql.postings_after_load("year = '2023'")

FULL_REFRESH = f"SELECT DISTINCT * FROM {sql.EXISTING_POSTINGS}"

CREATE_RAW_TABLE = f"SELECT {sql.fields(8)} FROM {sql.CUSTOMER_FIELDS}"

CREATE_LAKE_TABLE = "SELECT * FROM lake_customers"

DROP_TABLES = f"""
SELECT year, month, count(*) AS lake_rows, false AS registered FROM {sql.EXISTING_ORDERS} GROUP BY ALL
"""

REPAIR_PARTITIONS = f"""
SELECT {_POSITIONAL_PARTITION_COLUMNS}, count(*) AS line_count FROM {sql.READING_LINES} GROUP BY ALL
"""

LOAD_TABLE = f"""
SELECT {sql.READING_COLUMNS} FROM {sql.TYPED_READINGS}
WHERE {sql.MARCH_2024_FILTER} AND site = 'talvessa_harbour_wor'
"""
