"""Convert dates and timestamps to and from formatted strings and epoch values.

Timestamps are ``timestamp_ntz`` values in UTC, within the years 1 to 9999. No expression
here depends on the session's time zone or time parser policy.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_add,
    date_format,
    date_part,
    expr,
    find_in_set,
    lit,
    lower,
    lpad,
    regexp_extract,
    rlike,
    rpad,
    substring,
    timestamp_add,
    unix_micros,
    when,
)

from lakeward.functions.numbers import cast_decimal, cast_integer
from lakeward.mapping.patterns import MONTH_NAMES, TimePattern, Token
from lakeward.mapping.tables import DEFAULT_DATE_FORMAT, DEFAULT_DATETIME_FORMAT

# Two-digit years map to 1950-2049. The window is fixed to keep reloads deterministic.
SHORT_YEAR_PIVOT = "50"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_1_EPOCH_SECONDS = -62_135_596_800
_YEAR_10000_EPOCH_SECONDS = 253_402_300_800
_UNITS_PER_SECOND = {"SECOND": 1, "MILLISECOND": 1_000, "MICROSECOND": 1_000_000}
_UTC_ZONE_FORMATS = {"Z": "+0000", "ZZ": "+00:00", "ZZZ": "UTC"}


def parse_timestamp(text: Column, pattern: str = DEFAULT_DATETIME_FORMAT) -> Column:
    """Parse a valid timestamp that fully matches ``pattern``, converting offsets to UTC."""
    compiled = TimePattern.parse(pattern)
    return when(
        rlike(text, lit(compiled.regex)),
        _build_timestamp(_extract_parts(text, compiled)),
    )


def parse_date(text: Column, pattern: str = DEFAULT_DATE_FORMAT) -> Column:
    """Parse a string as :func:`parse_timestamp` does and return only the date."""
    compiled = TimePattern.parse(pattern)
    parts = _extract_parts(text, compiled)
    parsed = _build_timestamp(parts) if "zone" in parts else _build_iso_date(parts)
    return when(rlike(text, lit(compiled.regex)), parsed.try_cast("date"))


def parse_unixtime(text: Column) -> Column:
    """Parse epoch seconds, rounding to the nearest millisecond."""
    return _epoch_to_timestamp(
        "MILLISECOND", (cast_decimal(text, 15, 3) * 1000).cast("bigint")
    )


def parse_unixtime_ms(text: Column) -> Column:
    """Parse integer epoch milliseconds, truncating toward zero to whole seconds."""
    return _epoch_to_timestamp(
        "SECOND", call_function("div", cast_integer(text), lit(1000))
    )


def to_utc_ntz(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return _epoch_to_timestamp("MICROSECOND", unix_micros(instant))


def utc_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    utc = dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt
    return expr(f"TIMESTAMP_NTZ '{utc.isoformat(' ')}'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` values as a decimal."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the exact epoch seconds of a ``timestamp_ntz`` as a decimal."""
    return seconds_between(expr(_EPOCH), timestamp)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate to the hour, avoiding the session time zone conversion in ``date_trunc``."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return timestamp_add("HOUR", F.hour(timestamp), midnight)


def format_time(value: Column, pattern: str) -> Column:
    """Format a date or timestamp so that it can be parsed with the same pattern."""
    timestamp = value.cast("timestamp_ntz")
    tokens = TimePattern.parse(pattern).tokens
    return concat(*(_format_token(timestamp, token) for token in tokens))


def _epoch_to_timestamp(unit: str, amount: Column) -> Column:
    per_second = _UNITS_PER_SECOND[unit]
    in_range = amount.between(
        _YEAR_1_EPOCH_SECONDS * per_second, _YEAR_10000_EPOCH_SECONDS * per_second - 1
    )
    return when(in_range, timestamp_add(unit, amount, expr(_EPOCH)))


def _extract_parts(text: Column, pattern: TimePattern) -> dict[str, Column]:
    """Extract datetime parts by position until the first variable-width token, then by regex."""
    parts: dict[str, Column] = {}
    position = 1
    for token in pattern.tokens:
        is_fixed = position is not None and token.width is not None
        if token.part and is_fixed:
            parts[token.part] = substring(text, position, token.width)
        elif token.part:
            parts[token.part] = regexp_extract(text, pattern.regex, len(parts) + 1)
        position = position + token.width if is_fixed else None
    return parts


def _concat_parts(*parts: Column | str) -> Column:
    return concat(*(lit(part) if isinstance(part, str) else part for part in parts))


def _build_iso_date(parts: dict[str, Column]) -> Column:
    year = parts.get("year", "1970")
    if "short_year" in parts:
        century = when(parts["short_year"] < SHORT_YEAR_PIVOT, "20").otherwise("19")
        year = concat(century, parts["short_year"])
    if "day_of_year" in parts:
        year_start = _concat_parts(year, "-01-01").try_cast("date")
        date = date_add(year_start, parts["day_of_year"].try_cast("int") - 1)
        return when(F.year(date) == F.year(year_start), date.cast("string"))
    month = parts.get("month", "01")
    if "month_name" in parts:
        short_names = lit(",".join(name[:3] for name in MONTH_NAMES))
        short_name = lower(substring(parts["month_name"], 1, 3))
        month = find_in_set(short_name, short_names).cast("string")
    return _concat_parts(year, "-", month, "-", parts.get("day", "01"))


def _build_iso_time(parts: dict[str, Column]) -> Column:
    hour = parts.get("hour", "00")
    if "clock_hour" in parts:
        pm_offset = when(lower(parts.get("half_day", lit("am"))) == "pm", 12).otherwise(
            0
        )
        hour = (parts["clock_hour"].try_cast("int") % 12 + pm_offset).cast("string")
    fraction = (".", parts["fraction"]) if "fraction" in parts else ()
    return _concat_parts(
        hour, ":", parts.get("minute", "00"), ":", parts.get("second", "00"), *fraction
    )


def _build_timestamp(parts: dict[str, Column]) -> Column:
    local_datetime = _concat_parts(_build_iso_date(parts), " ", _build_iso_time(parts))
    if "zone" not in parts:
        return local_datetime.try_cast("timestamp_ntz")
    return to_utc_ntz(
        _concat_parts(local_datetime, " ", parts["zone"]).try_cast("timestamp_ltz")
    )


def _format_token(timestamp: Column, token: Token) -> Column:
    match token.part:
        case None:
            return lit(token.text)
        case "zone":
            return lit(_UTC_ZONE_FORMATS[token.text])
        case "half_day":
            return when(F.hour(timestamp) < 12, "AM").otherwise("PM")
        case "fraction":
            micros = (date_part(lit("SECOND"), timestamp) % 1 * 1_000_000).cast("int")
            return rpad(lpad(micros.cast("string"), 6, "0"), token.width, "0")
        case "clock_hour":
            number = (F.hour(timestamp) + 11) % 12 + 1
        case "hour" | "minute" | "second":
            number = call_function(token.part, timestamp)
        case _:
            return date_format(timestamp.cast("date"), token.text.replace("Y", "y"))
    return lpad(number.cast("string"), 2, "0") if token.width else number.cast("string")
