"""Infer the declared type of a raw field from the parse rate of each candidate type."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    octet_length,
    regexp_extract,
    translate,
    when,
)

from lakeward.errors import LakewardError
from lakeward.functions.conversion import parse_as_type
from lakeward.functions.numbers import FALSE_VALUES, TRUE_VALUES, cast_floating
from lakeward.functions.times import epoch_seconds, seconds_between
from lakeward.mapping import ColumnType
from lakeward.mapping.patterns import TimePattern
from lakeward.mapping.types import EPOCH_MILLISECONDS, EPOCH_SECONDS, SAP_DECIMALS
from lakeward.operators.totals import aggregate

DATE_PATTERNS = (
    "YYYYMMdd",
    "YYYY-MM-dd",
    "dd.MM.YYYY",
    "d/M/YYYY",
    "M/d/YYYY",
    "dd-MMM-YYYY",
)
TIMESTAMP_PATTERNS = (
    "YYYYMMdd HH.mm.ss",
    "YYYY-MM-dd HH:mm:ss",
    "YYYY-MM-dd'T'HH:mm:ss",
    "YYYY-MM-dd'T'HH:mm:ssZZ",
    "YYYY-MM-dd'T'HH:mm:ss.SSSZZ",
    EPOCH_MILLISECONDS,
    EPOCH_SECONDS,
)

# Date and timestamp types are tried first, because many of their values also parse as numbers.
# Numeric types are ordered from narrowest to widest.
_TIME_TYPES = (
    *(ColumnType("date", format=pattern) for pattern in DATE_PATTERNS),
    *(ColumnType("timestamp", format=pattern) for pattern in TIMESTAMP_PATTERNS),
)
_NUMERIC_TYPES = (
    ColumnType("boolean"),
    ColumnType("bigint"),
    ColumnType("decimal", 18, 2),
    ColumnType("double"),
    ColumnType("decimal", 18, 2, SAP_DECIMALS),
)
_ARRAY_TYPE = ColumnType.declared("array<varchar>")
_CANDIDATE_TYPES = (*_TIME_TYPES, *_NUMERIC_TYPES, _ARRAY_TYPE)
_EPOCH_TYPES = tuple(candidate for candidate in _TIME_TYPES if candidate.is_epoch)

# Minimum fraction of non-empty values that a type must parse.
_MIN_PARSE_RATE = 0.8
# Prefer a narrower numeric type unless a wider one improves the parse rate by more than this.
_NOISE_TOLERANCE = 0.02
# A number counts as an epoch timestamp only if it is within two years of its arrival time.
_PLAUSIBLE_AGE_SECONDS = 2 * 366 * 86_400
_MAX_DECIMAL_SCALE = 6
# A feed with more fields than this is rejected, because its keys are data rather than columns.
_MAX_FIELDS = 10_000

_EPOCH_UNITS_PER_SECOND = {EPOCH_SECONDS: 1, EPOCH_MILLISECONDS: 1000}

# Numbers that parse as the same types regardless of their digits: too long for a boolean, not
# near the bigint and decimal limits, and not matching a date pattern.
_NUMERIC_DATE_REGEX = "|".join(
    TimePattern.parse(pattern).regex
    for pattern in DATE_PATTERNS
    if not pattern.strip("YMd.,-")
)
_PLAIN_NUMBER_REGEX = rf"\A(?=(?:[\d.,-]{{2,16}}+|[1-8]\d{{16,18}}+|9\d{{16,17}}+)\z)(?!{_NUMERIC_DATE_REGEX})"
# Free text and JSON objects, which no candidate type can parse.
_BOOLEAN_REGEX = "|".join((*TRUE_VALUES, *FALSE_VALUES))
_FREE_TEXT_REGEX = rf"\A(?=[\p{{L}}{{])(?!NaN|Infinity|(?i:{_BOOLEAN_REGEX})\z)"


@dataclass(frozen=True)
class FieldProfile:
    """A field's inferred type, non-empty row count, and statistics on each file's first line.

    A text ``type`` is sized without the first lines. The minimum and maximum ``lengths``
    include them.
    """

    field: str
    type: ColumnType
    filled_rows: int
    unreadable_rows: int
    first_rows: int
    unreadable_first_rows: int
    usual_first_text: str | None
    lengths: tuple[int, ...]
    most_decimals: int


def profile_fields(values_df: DataFrame) -> dict[str, FieldProfile]:
    """Profile every field, from rows of ``field``, ``text``, ``is_first`` and ``arrived_at``.

    Values are grouped and counted by a few traits, such as which candidate types can parse them.
    """
    trait_counts = _count_by_traits(values_df)

    def build_parse_counts_sql(count_sql: str) -> str:
        sums = (
            f"sum(getbit(read_by, {bit}) * {count_sql})"
            for bit in range(len(_CANDIDATE_TYPES))
        )
        return f"array({', '.join(sums)})"

    def build_length_range_sql(condition: str) -> str:
        filter_sql = f"FILTER (WHERE length > 0 AND {condition})"
        return (
            f"array_compact(array(min(length) {filter_sql}, max(length) {filter_sql}))"
        )

    first_count_sql = "if(is_first, count, 0)"
    aggregations = {
        "filled": "sum(if(length > 0, count, 0))",
        "first_rows": f"sum({first_count_sql})",
        "usual_first_text": "max_by(first_text, if(first_text <> '', (count, first_text), NULL))",
        "lengths": build_length_range_sql("NOT is_first"),
        "first_lengths": build_length_range_sql("is_first"),
        "scale": "percentile(decimals, 0.99, count) FILTER (WHERE length > 0)",
        "most_decimals": "max(if(read_by > 0, decimals, 0))",
        "scientific": "sum(if(is_scientific, count, 0))",
        "readable": build_parse_counts_sql("count"),
        "readable_first": build_parse_counts_sql(first_count_sql),
    }
    field_stats = (
        aggregate(trait_counts.groupBy("field"), aggregations)
        .limit(_MAX_FIELDS + 1)
        .collect()
    )
    if len(field_stats) > _MAX_FIELDS:
        raise LakewardError(f"the feed has more than {_MAX_FIELDS} different fields")
    return {stats.field: _build_profile(stats) for stats in field_stats}


def _count_by_traits(values_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each field's values, grouped by their traits.

    Parsing is expensive, so values are pre-aggregated by a canonical form that parses as the same
    types, and each distinct form is parsed once. Only epoch timestamps are checked per value.
    """
    text = col("text")
    has_fraction = text.contains(".") | text.contains(",")
    decimal_places = length(regexp_extract(text, "[.,]([0-9]+)-?$", 1))
    has_exponent_mark = text.contains("e") | text.contains("E")
    traits = {
        "first_text": when(col("is_first"), text),
        "length": length(text),
        "decimals": when(has_fraction, decimal_places).otherwise(0),
        "is_scientific": has_exponent_mark & text.rlike("[0-9][eE][+-]?[0-9]"),
        "read_by": sum(
            _candidate_bit(dtype, _near_arrival(dtype) & _can_parse(dtype))
            for dtype in _EPOCH_TYPES
        ),
    }
    group_keys = ["field", "is_first", *traits]
    canonical_counts = (
        values_df.withColumn("number", cast_floating(text))
        .withColumns(traits)
        .groupBy(*group_keys, _canonicalize_value(text).alias("text"))
        .count()
    )
    non_epoch_mask = sum(
        _candidate_bit(dtype, _can_parse(dtype))
        for dtype in _CANDIDATE_TYPES
        if dtype not in _EPOCH_TYPES
    )
    parsed = canonical_counts.withColumn("read_by", col("read_by") + non_epoch_mask)
    return parsed.groupBy(*group_keys).agg(F.sum("count").alias("count"))


def _canonicalize_value(text: Column) -> Column:
    """Map text to a lower-cardinality form that parses as the same non-epoch candidate types."""
    return (
        when(text.rlike(_PLAIN_NUMBER_REGEX), translate(text, "0123456789", "2" * 10))
        .when(text.rlike(_FREE_TEXT_REGEX), "")
        .otherwise(text)
    )


def _candidate_bit(candidate: ColumnType, is_parseable: Column) -> Column:
    return when(is_parseable, 2 ** _CANDIDATE_TYPES.index(candidate)).otherwise(0)


def _near_arrival(epoch_type: ColumnType) -> Column:
    """Return a cheap, loose pre-filter on ``number`` that all plausible epoch timestamps pass."""
    seconds = col("number") / _EPOCH_UNITS_PER_SECOND[epoch_type.format]
    return (
        F.abs(seconds - epoch_seconds(col("arrived_at"))) <= 2 * _PLAUSIBLE_AGE_SECONDS
    )


def _can_parse(candidate: ColumnType) -> Column:
    """Check whether ``text`` parses as the candidate type. Cheap pre-checks run before parsing."""
    text = col("text")
    if candidate.is_array:
        return text.contains("[") & text.rlike(r"(?s)^\s*\[.*\]\s*$")
    value = parse_as_type(text, candidate)
    if candidate.is_epoch:
        return (
            F.abs(seconds_between(value, col("arrived_at"))) <= _PLAUSIBLE_AGE_SECONDS
        )
    is_parseable = value.isNotNull()
    if candidate in _TIME_TYPES:
        for separator in sorted(set(re.findall(r"[-./: ]", candidate.format))):
            is_parseable = text.contains(separator) & is_parseable
        is_parseable = (octet_length(text) >= len("YYYYMMdd")) & is_parseable
    return is_parseable


def _build_profile(stats: Row) -> FieldProfile:
    """Build a field's profile. First lines may be headers, so a type need not parse them."""
    parse_counts = dict(zip(_CANDIDATE_TYPES, stats.readable))
    data_row_count = max(stats.filled - stats.first_rows, 1)
    best_type = _best_candidate(parse_counts, data_row_count)
    if best_type is None:
        declared_type = text_type(stats.lengths)
        first_row_failures = 0
    else:
        declared_type = _fit_numeric_type(best_type, stats)
        first_row_failures = (
            stats.first_rows - stats.readable_first[_CANDIDATE_TYPES.index(best_type)]
        )
    return FieldProfile(
        field=stats.field,
        type=declared_type,
        filled_rows=stats.filled,
        unreadable_rows=stats.filled - parse_counts[best_type] if best_type else 0,
        first_rows=stats.first_rows,
        unreadable_first_rows=first_row_failures,
        usual_first_text=stats.usual_first_text,
        lengths=(*stats.lengths, *stats.first_lengths),
        most_decimals=stats.most_decimals,
    )


def _best_candidate(
    parse_counts: dict[ColumnType, int], row_count: int
) -> ColumnType | None:
    for family, tolerance in (
        ((*_TIME_TYPES, _ARRAY_TYPE), 0),
        (_NUMERIC_TYPES, row_count * _NOISE_TOLERANCE),
    ):
        max_count = max(parse_counts[candidate] for candidate in family)
        if max_count >= row_count * _MIN_PARSE_RATE:
            return next(
                candidate
                for candidate in family
                if parse_counts[candidate] >= max_count - tolerance
            )
    return None


def _fit_numeric_type(column_type: ColumnType, stats: Row) -> ColumnType:
    if column_type.is_array:
        return replace(
            column_type,
            width=max(column_type.width, *stats.lengths, *stats.first_lengths),
        )
    if column_type.kind != "decimal":
        return column_type
    scale = int(stats.scale)
    is_floating_point = (
        scale > _MAX_DECIMAL_SCALE
        or stats.scientific > stats.filled * _NOISE_TOLERANCE / 2
    )
    if is_floating_point and column_type.format != SAP_DECIMALS:
        return ColumnType("double")
    return replace(column_type, scale=min(scale, _MAX_DECIMAL_SCALE))


def text_type(lengths: Sequence[int]) -> ColumnType:
    """Return a text type that fits these lengths without truncation: ``char`` if all are equal."""
    if not lengths:
        return ColumnType.declared("varchar")
    return ColumnType(
        "char" if min(lengths) == max(lengths) else "varchar", max(lengths)
    )
