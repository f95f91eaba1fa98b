"""Slices: partition specs that select the data to load, overwrite or validate.

Callers pass *slice arguments* such as ``{"year": 2024, "month": 3, "day": None}``. These are
normalised to a *slice*, ``{"year": "2024", "month": "03"}``: strings in partition column order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, greatest, length, lit, lpad, substring
from pyspark.sql.types import IntegralType

from lakeward.errors import SliceError

Slice = dict[str, str]
SliceArguments = Mapping[str, str | int | None]

# Zero-padding widths for calendar partitions, and the truncation width for all other partitions.
CALENDAR_WIDTHS = {"year": 4, "month": 2, "day": 2, "hour": 2, "minute": 2}
DEFAULT_PARTITION_WIDTH = 20

WHOLE_TABLE_ID = "all"


def to_stored_value(name: str, raw_value: Column) -> Column:
    """Apply the truncation rules of :func:`as_stored` to a partition column."""
    is_calendar = name in CALENDAR_WIDTHS
    return (
        raw_value if is_calendar else substring(raw_value, 1, DEFAULT_PARTITION_WIDTH)
    )


def any_slice(arguments: SliceArguments | None, partitions: Sequence[str]) -> Slice:
    """Build a slice: zero-pad integers, drop empty values and reject unknown partition columns."""
    values = {
        name: value
        for name, value in (arguments or {}).items()
        if value not in (None, "")
    }
    if unknown := [name for name in values if name not in partitions]:
        raise SliceError(f"{unknown} are not among the partitions {list(partitions)}")
    return {
        name: _format_partition_value(name, values[name])
        for name in partitions
        if name in values
    }


def leading_slice(arguments: SliceArguments | None, partitions: Sequence[str]) -> Slice:
    """Build a slice for a single folder, requiring a prefix of the partition columns."""
    values = any_slice(arguments, partitions)
    if skipped := [name for name in partitions[: len(values)] if name not in values]:
        raise SliceError(f"slice {values} skips the leading partition {skipped[0]!r}")
    return values


def complete_slice(
    arguments: SliceArguments | None, partitions: Sequence[str]
) -> Slice:
    """Build a slice, requiring a value for every partition column."""
    values = any_slice(arguments, partitions)
    if missing := [name for name in partitions if name not in values]:
        raise SliceError(f"slice {values} lacks a value for {missing[0]!r}")
    return values


def as_stored(values: Slice) -> Slice:
    """Truncate partition values to the width stored in the lake.

    Calendar values are never truncated: month 123 matches no data and must not overwrite month 12.
    """
    return {
        name: value if name in CALENDAR_WIDTHS else value[:DEFAULT_PARTITION_WIDTH]
        for name, value in values.items()
    }


def in_slice(values: Slice) -> Column:
    """Build a filter predicate for a slice. Values are treated as literals, never parsed as SQL."""
    predicates = (col(name) == value for name, value in values.items())
    return reduce(lambda left, right: left & right, predicates, lit(True))


def format_partition_column(df: DataFrame, name: str) -> Column:
    """Cast a partition column to string, zero-padding integers like slice arguments."""
    string_col = col(name).cast("string")
    if name in CALENDAR_WIDTHS and isinstance(df.schema[name].dataType, IntegralType):
        return lpad(
            string_col, greatest(length(string_col), lit(CALENDAR_WIDTHS[name])), "0"
        )
    return string_col


def slice_id(partitions: Sequence[str]) -> Column:
    """Concatenate each row's partition values with slashes, e.g. ``2024/03``."""
    return concat_ws("/", *partitions) if partitions else lit(WHOLE_TABLE_ID)


def slice_label(values: Slice) -> str:
    """Return the slice's label in the same format as :func:`slice_id`."""
    return "/".join(values.values()) or WHOLE_TABLE_ID


def calendar_range(first: SliceArguments, last: SliceArguments) -> Iterator[Slice]:
    """Yield a slice per year, month, day, hour or minute from ``first`` to ``last`` inclusive."""
    bounds = [leading_slice(bound, list(CALENDAR_WIDTHS)) for bound in (first, last)]
    names = list(bounds[0])
    if not names or names != list(bounds[1]):
        raise SliceError("both ends of a range must name the same calendar partitions")
    current, end = (_get_slice_start(bound) for bound in bounds)
    if current > end:
        raise SliceError(f"range starts at {bounds[0]}, after its end {bounds[1]}")
    while current <= end:
        yield any_slice({name: getattr(current, name) for name in names}, names)
        current = _advance(current, names[-1])


def _format_partition_value(name: str, value: str | int) -> str:
    return (
        f"{value:0{CALENDAR_WIDTHS.get(name, 1)}d}"
        if isinstance(value, int)
        else str(value)
    )


def _get_slice_start(values: Slice) -> datetime:
    try:
        return datetime(
            **{"month": 1, "day": 1} | {k: int(v) for k, v in values.items()}
        )
    except ValueError as error:
        raise SliceError(f"slice {values} is not in the calendar") from error


def _advance(period_start: datetime, unit: str) -> datetime:
    if unit == "year":
        return period_start.replace(year=period_start.year + 1)
    if unit == "month":
        return (period_start + timedelta(days=31)).replace(day=1)
    return period_start + timedelta(**{f"{unit}s": 1})
