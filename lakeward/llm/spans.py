"""Column expressions over arrays of half-open spans, ``struct<start, end>``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    get,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def sum_span_lengths(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    """

    def merge_sorted(pairs: Column) -> Column:
        def follows_gap(index: Column) -> Column:
            has_gap = get(pairs, index)["start"] > get(pairs, index - 1)["end"]
            return coalesce(has_gap, lit(True))

        first_pairs = F.filter(pairs, lambda _, index: follows_gap(index))
        last_pairs = F.filter(pairs, lambda _, index: follows_gap(index + 1))
        return zip_with(first_pairs["start"], last_pairs["end"], span)

    return let(
        zip_with(sort_array(spans["start"]), sort_array(spans["end"]), span),
        merge_sorted,
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in ``text``. Spans must be sorted, disjoint ranges of code points."""

    def extract_gaps(utf32: Column, sorted_spans: Column) -> Column:
        starts = array_prepend(sorted_spans["end"], 0)
        ends = array_append(sorted_spans["start"], length(text).cast("long"))
        return zip_with(
            starts, ends, lambda start, end: _utf32_substring(utf32, start, end)
        )

    # UTF-32 allows constant-time indexing; UTF-8 would be rescanned from the start for each span.
    gaps = let(
        encode(text, "UTF-32"),
        lambda utf32: let(spans, lambda x: extract_gaps(utf32, x)),
    )
    return array_join(gaps, replacement)


def _utf32_substring(utf32: Column, start: Column, end: Column) -> Column:
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    bom = lit("\ufeff".encode("utf-32-be"))
    return decode(
        concat(bom, substring(utf32, 4 * start + 1, 4 * (end - start))), "UTF-32"
    )
