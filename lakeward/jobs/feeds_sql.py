"""Reference implementation of the feed layouts and mappings, in DuckDB SQL over exported tables.

The ``*_sql`` modules build each job's expected result from these relations, and the tests compare
it with the job's output. This module shares no code with the library and is not needed to run it.
"""

from __future__ import annotations

_NAME = "[A-Za-z0-9][A-Za-z0-9_.-]*"
_WHITESPACE = r"[ \t\n\v\f\r]"
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]){0}[0-5]\d{0}[0-5]\d"
_OFFSET = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"


def _extract_trimmed(text: str, regex: str) -> str:
    return f"regexp_extract({text}, '^{_WHITESPACE}*({regex}){_WHITESPACE}*$', 1)"


def integer(text: str, sql_type: str = "BIGINT") -> str:
    return f"TRY_CAST({_extract_trimmed(text, '[+-]?[0-9]+')} AS {sql_type})"


def floating(text: str, sql_type: str = "DOUBLE") -> str:
    return (
        f"TRY_CAST({_extract_trimmed(text, f'{_NUMBER}|NaN|-?Infinity')} AS {sql_type})"
    )


def decimal(text: str, precision_scale: str = "18,2") -> str:
    return f"TRY_CAST({_extract_trimmed(text, _NUMBER)} AS DECIMAL({precision_scale}))"


def sap_decimal(text: str, precision_scale: str = "18,2") -> str:
    signed = (
        rf"regexp_replace({text}, '(?s)^{_WHITESPACE}*(.*?){_WHITESPACE}*-$', '-\1')"
    )
    return decimal(f"replace(replace({signed}, '.', ''), ',', '.')", precision_scale)


def boolean(text: str) -> str:
    return (
        f"CASE WHEN lower({text}) IN ('true', 't', '1') THEN true"
        f" WHEN lower({text}) IN ('false', 'f', '0') THEN false END"
    )


def varchar(text: str, length: int) -> str:
    return f"left({text}, {length})"


def char(text: str, length: int) -> str:
    return f"rpad({text}, {length}, ' ')"


def timestamp(text: str, regex: str, strptime_format: str) -> str:
    parsed = f"try_strptime({text}, '{strptime_format}')"
    return f"CASE WHEN regexp_full_match({text}, '{regex}') AND year({parsed}) > 0 THEN {parsed} END"


def date(text: str, regex: str = r"\d{8}", strptime_format: str = "%Y%m%d") -> str:
    return f"CAST({timestamp(text, regex, strptime_format)} AS DATE)"


def default_timestamp(text: str) -> str:
    return timestamp(text, r"\d{8} " + _TIME_OF_DAY.format(r"\."), "%Y%m%d %H.%M.%S")


def iso_timestamp(text: str) -> str:
    return timestamp(
        text, r"\d{4}-\d\d-\d\d " + _TIME_OF_DAY.format(":"), "%Y-%m-%d %H:%M:%S"
    )


def zoned_timestamp(text: str, fraction: str = "") -> str:
    regex = rf"^(\d{{4}}-\d\d-\d\dT{_TIME_OF_DAY.format(':')}{fraction})({_OFFSET})$"
    local = f"TRY_CAST(regexp_extract({text}, '{regex}', 1) AS TIMESTAMP)"
    offset = f"replace(regexp_extract({text}, '{regex}', 2), 'Z', '+00:00')"
    hours = f"left({offset}, 3)"
    minutes = f"left({offset}, 1) || right({offset}, 2)"
    utc = f"{local} - to_minutes(60 * TRY_CAST({hours} AS INT) + TRY_CAST({minutes} AS INT))"
    return (
        f"CASE WHEN year({local}) > 0 AND year({utc}) BETWEEN 1 AND 9999 THEN {utc} END"
    )


def _from_millis(millis: str) -> str:
    in_years_1_to_9999 = f"{millis} BETWEEN -62135596800000 AND 253402300799999"
    return f"epoch_ms(CASE WHEN {in_years_1_to_9999} THEN {millis} END)"


def unixtime(text: str) -> str:
    return _from_millis(f"CAST({decimal(text, '15,3')} * 1000 AS BIGINT)")


def unixtime_ms(text: str) -> str:
    return _from_millis(f"({integer(text)} // 1000 * 1000)")


def text_array(text: str, item_expr: str) -> str:
    """Build SQL that applies ``item_expr`` to each element of a JSON array, bound as ``item``."""
    array = f"CASE WHEN json_valid({text}) THEN {text} ELSE 'null' END"
    items = f"list_transform(json_extract_string({array}, '$[*]'), lambda item: {item_expr})"
    return f"CASE WHEN json_array_length({array}) > 0 THEN {items} END"


def fields(field_count: int) -> str:
    return ", ".join(f"col{n}" for n in range(1, field_count + 1))


def exact_sum(amount: str) -> str:
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(38,2))"


def _lines(table: str, layout: str, *partitions: str) -> str:
    partition_exprs = (
        f"regexp_extract(file_path, '{layout}', {n}) AS {p},"
        for n, p in enumerate(partitions, 1)
    )
    return f"""(
        SELECT *, {" ".join(partition_exprs)}
               row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) AS row_num
        FROM {table} WHERE regexp_full_match(file_path, '{layout}{_NAME}'))"""


def _split_fields(lines: str, delimiter: str, field_count: int, token: str = "") -> str:
    field_exprs = (
        rf"replace(nullif(string_split(line, {delimiter})[{n}], '\N'), '{token}', '') AS col{n}"
        for n in range(1, field_count + 1)
    )
    return f"(SELECT *, {', '.join(field_exprs)} FROM {lines})"


_MONTH_PARTITION_PATTERN = r"year=(\d{4})/month=(\d\d)/"

ORDER_LINES = _lines(
    "raw_orders", f"sales/orders/{_MONTH_PARTITION_PATTERN}", "year", "month"
)
POSTING_LINES = _lines(
    "raw_postings", f"sales/postings/{_MONTH_PARTITION_PATTERN}", "year", "month"
)
CUSTOMER_LINES = _lines("raw_customers", "sales/customers/")
EVENT_LINES = _lines(
    "raw_events",
    rf"web/events/{_MONTH_PARTITION_PATTERN}day=(\d\d)/",
    "year",
    "month",
    "day",
)
READING_LINES = _lines(
    "raw_readings",
    rf"plant/readings/(\d{{4}})/(\d\d)/({_NAME})/",
    "year",
    "month",
    "site",
)

ORDER_FIELDS = _split_fields(ORDER_LINES, "'|'", 7)
CUSTOMER_FIELDS = _split_fields(CUSTOMER_LINES, "';'", 8)
READING_FIELDS = _split_fields(READING_LINES, "chr(9)", 6)
FILTERED_ORDERS = (
    f"""(SELECT * FROM {_split_fields(ORDER_LINES, "'|'", 7, '"')} WHERE row_num > 1)"""
)
CLEAN_CUSTOMERS = _split_fields(CUSTOMER_LINES, "';'", 8, '"')

EVENT_MEMBERS = f"""(
    SELECT *, json_keys(object) AS spellings, json_extract_string(object, '$.*') AS texts,
           object IS NULL AS is_bad
    FROM (SELECT *, CASE WHEN regexp_matches(line, '^{_WHITESPACE}*[{{]') AND json_valid(line)
                         THEN line END AS object
          FROM {EVENT_LINES}))"""

_EVENT_KEYS = ", ".join(
    f"list_reverse(texts)[list_position(last_first, '{key}')] AS {key}"
    for key in ("event_id", "ts", "user_id", "kind", "amount", "tags", "terms", "page")
)
EVENT_FIELDS = f"""(
    SELECT *, {_EVENT_KEYS}
    FROM (SELECT *, list_reverse([lower(key) FOR key IN spellings]) AS last_first
          FROM {EVENT_MEMBERS}))"""

ORDER_DATA_COLUMNS = "order_id, customer_id, status, total, order_date, priority"
POSTING_DATA_COLUMNS = (
    "document_id, item_no, account, amount, currency, quantity, posted_at, due_date, cleared,"
    " tax_code, side, memo"
)
EVENT_DATA_COLUMNS = "event_id, ts, user_id, kind, amount, tags"

ORDER_COLUMNS = f"{ORDER_DATA_COLUMNS}, year, month"
POSTING_COLUMNS = f"{POSTING_DATA_COLUMNS}, year, month"
CUSTOMER_COLUMNS = (
    "customer_id, customer_name, country, credit_limit, active, since, changed_at, note"
)
EVENT_COLUMNS = f"{EVENT_DATA_COLUMNS}, year, month, day"
READING_COLUMNS = (
    "meter_id, read_at, energy, temperature, pulses, healthy, year, month, site"
)

TYPED_ORDERS = f"""(
    SELECT *, {integer("col1")} AS order_id, {integer("col2")} AS customer_id,
           {char("col3", 1)} AS status, {sap_decimal("col4")} AS total,
           {date("col5")} AS order_date, {varchar("col6", 8)} AS priority
    FROM {FILTERED_ORDERS})"""

_DUE_DATE = date("col8", r"\d\d\.\d\d\.\d{4}", "%d.%m.%Y")
TYPED_POSTINGS = f"""(
    SELECT *, {integer("col1")} AS document_id, {integer("col2", "SMALLINT")} AS item_no,
           {char("col3", 10)} AS account, {sap_decimal("col4")} AS amount,
           {char("col5", 3)} AS currency, {sap_decimal("col6", "10,3")} AS quantity,
           {default_timestamp("col7")} AS posted_at, {_DUE_DATE} AS due_date,
           {boolean("col9")} AS cleared, {integer("col10", "TINYINT")} AS tax_code,
           {char("col11", 1)} AS side, {varchar("col12", 40)} AS memo
    FROM {POSTING_LINES})"""

_SINCE_DATE = date("col6", r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y")
TYPED_CUSTOMER_LINES = f"""(
    SELECT *, {integer("col1")} AS customer_id, {varchar("col2", 30)} AS customer_name,
           {char("col3", 3)} AS country, {decimal("col4", "12,2")} AS credit_limit,
           {boolean("col5")} AS active, {_SINCE_DATE} AS since,
           {zoned_timestamp("col7")} AS changed_at, {varchar("col8", 255)} AS note
    FROM {CLEAN_CUSTOMERS})"""
TYPED_CUSTOMERS = f"(SELECT * FROM {TYPED_CUSTOMER_LINES} WHERE row_num > 1)"

TYPED_EVENTS = f"""(
    SELECT * REPLACE (
        {integer("event_id")} AS event_id, {unixtime_ms("ts")} AS ts,
        {integer("user_id")} AS user_id, {varchar("kind", 12)} AS kind,
        {decimal("amount", "10,2")} AS amount, {text_array("tags", varchar("item", 3))} AS tags)
    FROM {EVENT_FIELDS})"""

TYPED_READINGS = f"""(
    SELECT * REPLACE (left(site, 20) AS site), {integer("col1")} AS meter_id,
           {unixtime("col2")} AS read_at, {floating("col3")} AS energy,
           {floating("col4", "FLOAT")} AS temperature, {integer("col5", "INTEGER")} AS pulses,
           {boolean("col6")} AS healthy
    FROM {READING_FIELDS} WHERE NOT starts_with(col1, '#'))"""

EXISTING_ORDERS = f"(SELECT {ORDER_DATA_COLUMNS}, slice_year AS year, slice_month AS month FROM lake_orders)"
EXISTING_POSTINGS = f"(SELECT {POSTING_DATA_COLUMNS}, slice_year AS year, slice_month AS month FROM lake_postings)"

MONTH_ID = "year || '/' || month"
DAY_ID = "year || '/' || month || '/' || day"
MARCH_2024_FILTER = "year = '2024' AND month = '03'"
LATEST_FIRST = "arrived_at DESC, file_path DESC, byte_offset DESC"


def orders_after_load(partition_filter: str) -> str:
    """Build a query for orders after overwriting partitions that match ``partition_filter``."""
    return f"""
        SELECT {ORDER_COLUMNS} FROM {TYPED_ORDERS} WHERE {partition_filter}
        UNION ALL SELECT * FROM {EXISTING_ORDERS} WHERE NOT ({partition_filter})"""


def postings_after_load(partition_filter: str) -> str:
    """Build a query for postings after overwriting partitions that match ``partition_filter``."""
    return f"""
        SELECT {POSTING_COLUMNS} FROM {TYPED_POSTINGS} WHERE {partition_filter}
        UNION ALL SELECT * FROM {EXISTING_POSTINGS} WHERE NOT ({partition_filter})"""


def union_all(*queries: str) -> str:
    return "\nUNION ALL\n".join(queries)
