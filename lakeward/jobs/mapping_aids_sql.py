"""Expected results of :mod:`lakeward.jobs.mapping_aids`, in DuckDB SQL."""

from lakeward.jobs import feeds_sql as sql

_FIELDS = [f"col{position}" for position in range(1, 13)]

_LEDGER_FIELDS = f"""(
    SELECT unnest({_FIELDS}) AS field_name, unnest([{", ".join(_FIELDS)}]) AS field, file_path
    FROM (SELECT 1) LEFT JOIN {sql.POSTING_LINES} ON true)"""

# Maps each non-string ledger column to its raw field.
_FIELD_BY_PARSED_COLUMN = {
    "document_id": "col1",
    "item_no": "col2",
    "amount": "col4",
    "quantity": "col6",
    "posted_at": "col7",
    "due_date": "col8",
    "cleared": "col9",
    "tax_code": "col10",
}

_PARSED_FIELDS = f"""(
    SELECT year, month, unnest({list(_FIELD_BY_PARSED_COLUMN)}) AS column_name,
           unnest([{", ".join(_FIELD_BY_PARSED_COLUMN.values())}]) AS raw_text,
           unnest([{", ".join(f"{name} IS NOT NULL" for name in _FIELD_BY_PARSED_COLUMN)}]) AS is_read
    FROM {sql.TYPED_POSTINGS})"""

CAST_FAILURE_REPORT = f"""
SELECT *, failed_rows / nullif(failed_rows + read_rows, 0) AS failed_share
FROM (SELECT year, month, column_name, count(*) FILTER (raw_text IS NULL) AS null_rows,
             count(*) FILTER (raw_text = '') AS empty_rows, count(*) FILTER (is_read) AS read_rows,
             count(*) FILTER (raw_text <> '' AND NOT is_read) AS failed_rows
      FROM {_PARSED_FIELDS} GROUP BY ALL)
"""

FREQUENT_REJECTED_VALUES = f"""
SELECT *, (sum(estimated_rows) OVER (PARTITION BY column_name))::BIGINT AS rejected_rows
FROM (SELECT column_name, raw_text, count(*) AS estimated_rows FROM {_PARSED_FIELDS}
      WHERE raw_text <> '' AND NOT is_read GROUP BY ALL)
QUALIFY estimated_rows * 50 >= rejected_rows
"""

TRUNCATION_REPORT = sql.union_all(
    *(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {width} AS declared_width,
                   count(n) AS filled_rows, count(*) FILTER (n > {width}) AS cut_rows,
                   coalesce(sum(n - {width}) FILTER (n > {width}), 0)::BIGINT AS lost_chars,
                   max(n)::INT AS max_length
            FROM (SELECT length({field}) AS n FROM {relation})"""
        for table, relation, column, field, width in (
            ("sales_orders", sql.FILTERED_ORDERS, "status", "col3", 1),
            ("sales_orders", sql.FILTERED_ORDERS, "priority", "col6", 8),
            ("sales_postings", sql.POSTING_LINES, "account", "col3", 10),
            ("sales_postings", sql.POSTING_LINES, "currency", "col5", 3),
            ("sales_postings", sql.POSTING_LINES, "side", "col11", 1),
            ("sales_postings", sql.POSTING_LINES, "memo", "col12", 40),
            ("sales_customers", sql.TYPED_CUSTOMERS, "customer_name", "col2", 30),
            ("sales_customers", sql.TYPED_CUSTOMERS, "country", "col3", 3),
            ("sales_customers", sql.TYPED_CUSTOMERS, "note", "col8", 255),
        )
    )
)

JSON_KEY_CENSUS = f"""
WITH members AS (
    SELECT file_path, byte_offset, {sql.DAY_ID} AS slice_id, unnest(spellings) AS spelling,
           unnest(texts) AS field, generate_subscripts(spellings, 1) AS place
    FROM {sql.EVENT_MEMBERS}),
marked AS (
    SELECT *, lower(spelling) AS key_name,
           place = max(place) OVER (PARTITION BY file_path, byte_offset, lower(spelling)) AS is_last
    FROM members)
SELECT key_name, count(*) FILTER (is_last) AS line_count,
       count(*) FILTER (is_last AND field IS NULL) AS null_lines,
       count(DISTINCT spelling) AS spellings,
       key_name IN ('event_id', 'ts', 'user_id', 'kind', 'amount', 'tags') AS is_mapped,
       min(slice_id) AS first_slice, max(slice_id) AS last_slice
FROM marked GROUP BY key_name
"""

_CASTS_BY_TYPE = {
    "boolean": sql.boolean("field"),
    **{
        int_type: sql.integer("field", int_type)
        for int_type in ("tinyint", "smallint", "integer", "bigint")
    },
    "date": sql.date("field", r"\d\d\.\d\d\.\d{4}", "%d.%m.%Y"),
    "timestamp": sql.default_timestamp("field"),
    "decimal": sql.sap_decimal("field"),
}

SUGGEST_COLUMN_TYPES = f"""
WITH counts AS (
    SELECT field_name, count(*) FILTER (field <> '') AS filled_rows, count(file_path) AS all_rows,
           coalesce(max(length(field)), 0)::INT AS max_length,
           [{", ".join(f"count({cast_expr})" for cast_expr in _CASTS_BY_TYPE.values())}] AS readable
    FROM {_LEDGER_FIELDS} GROUP BY field_name),
chosen AS (
    SELECT *, list_position([n > 0 AND n * 5 >= filled_rows * 4 FOR n IN readable], true) AS choice
    FROM counts)
SELECT field_name, coalesce({list(_CASTS_BY_TYPE)}[choice], 'varchar') AS suggested_type, filled_rows,
       all_rows - filled_rows AS blank_rows,
       coalesce(readable[choice], filled_rows) AS readable_rows, max_length
FROM chosen
"""

APPROX_FIELD_WIDTHS = f"""
SELECT field_name, count(n) AS filled_rows, max(n) AS max_length,
       quantile_disc(n, 0.5) AS p50_length, quantile_disc(n, 0.9) AS p90_length,
       quantile_disc(n, 0.99) AS p99_length
FROM (SELECT field_name, length(field)::INT AS n FROM {_LEDGER_FIELDS}) GROUP BY ALL
"""

# All rows the orders preview can sample, with each line's relative rank within its month.
PREVIEW_POPULATION = f"""
SELECT file_path, row_num, line, {sql.ORDER_COLUMNS},
       (row_number() OVER (slice ORDER BY file_path, row_num) - 0.5) / count(*) OVER slice AS place
FROM {sql.TYPED_ORDERS} WINDOW slice AS (PARTITION BY year, month)
"""
