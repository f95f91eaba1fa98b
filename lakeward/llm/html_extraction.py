"""Extract the main text of web pages by removing each site's template.

Pages are parsed once into text blocks and fingerprinted subtrees. Spark counts the distinct
articles each subtree appears with per host, and recurring subtrees are removed from all their
pages. Matching uses a join on host and fingerprint, so a host may have any number of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    exists,
    explode,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    when,
)

from lakeward.llm import arrays
from lakeward.llm.page_layout import Subtree, read_page
from lakeward.llm.runtime import Columns, map_batches, materialise
from lakeward.llm.spans import SPANS_TYPE, sum_span_lengths, let, merge_spans, span
from lakeward.operators.joins import Lookup, broadcast_if_small

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
_PARSED_SCHEMA = (
    "page_id long, url string, article long, blocks array<string>, "
    "subtrees array<struct<fingerprint: long, start: int, end: int, is_prose: boolean>>"
)


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    *,
    min_prose_pages: int = 8,
    min_prose_share: float = 0.8,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_template_blocks`` for each full ``html`` page.

    A subtree is part of the template if it appears on at least ``min_pages`` pages of its host with
    distinct articles, regardless of host size. Pages with identical prose count once, so duplicates
    of an article keep its tables and figures. A subtree also qualifies if it appears on at least
    ``min_prose_pages`` pages and ``min_prose_share`` of its host's pages. Because articles can
    quote each other, a subtree that looks like article prose must meet both of these thresholds.
    Even then it is kept if the text would otherwise be empty, since such pages are duplicates.
    Blocks whose markup marks them as non-article content (:mod:`lakeward.llm.page_layout`) are also
    dropped, and the remaining blocks are joined with newlines.

    A null or empty ``html`` produces empty text. A page with no host in its ``url`` is filtered by
    markup alone. Every input row counts as a page and produces one output row, even if its id is
    duplicated or null. Other columns are ignored, and empty input produces empty output.
    """
    raw_pages = pages.select(col("page_id").cast("long"), "url", "html")
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    # Page ids may not be unique, so materialise each row with a surrogate key.
    keys = {"host": host, "row": monotonically_increasing_id()}
    parsed = materialise(
        map_batches(raw_pages, _parse_pages, _PARSED_SCHEMA).withColumns(keys)
    )
    pages_with_host = parsed.filter(col("host").isNotNull())

    page_count = col("count")
    host_pages = col("host_pages")
    is_site_wide = (page_count >= min_prose_pages) & (
        page_count >= min_prose_share * host_pages
    )
    templates = (
        _count_subtrees(pages_with_host, min_pages)
        .filter(is_site_wide | (col("articles") >= min_pages))
        .select("host", "fingerprint", is_site_wide.alias("is_everywhere"))
    )
    joined = parsed.join(
        broadcast_if_small(_find_template_spans(pages_with_host, templates)),
        "row",
        "left",
    )

    empty_spans = array().cast(SPANS_TYPE)
    non_prose_spans = coalesce("boxes", empty_spans)
    template_spans = coalesce("template", empty_spans)
    text = let(
        _extract_text_outside_spans(template_spans),
        lambda content: when(content != "", content).otherwise(
            _extract_text_outside_spans(non_prose_spans)
        ),
    )
    return joined.select(
        "page_id",
        "url",
        text.alias("text"),
        sum_span_lengths(template_spans).alias("n_template_blocks"),
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Columns]:
    blocks, subtrees = zip(*map(read_page, arrays.decode_strings(batch["html"])))
    yield {
        "page_id": batch["page_id"],
        "url": batch["url"],
        "article": list(map(_compute_article_hash, blocks, subtrees)),
        "blocks": blocks,
        "subtrees": subtrees,
    }


def _compute_article_hash(blocks: list[str | None], subtrees: list[Subtree]) -> int:
    """Hash a page's prose to identify duplicates, falling back to the whole page if it has none."""
    prose, position = [], 0
    for subtree in subtrees:
        if not subtree.is_prose and subtree.start >= position:
            prose += blocks[position : subtree.start]
            position = subtree.end
    if text := "\n".join(filter(None, prose + blocks[position:])):
        return xxhash.xxh3_64_intdigest(text.encode()) >> 1
    return subtrees[0].fingerprint if subtrees else 0


def _count_subtrees(pages: DataFrame, min_pages: int) -> DataFrame:
    """Return each recurring subtree's page ``count``, distinct ``articles`` and ``host_pages``."""
    fingerprint = explode(array_distinct("subtrees.fingerprint")).alias("fingerprint")
    subtree_counts = (
        pages.select("host", "article", fingerprint)
        .groupBy("host", "fingerprint")
        .agg(count("*").alias("count"), count_distinct("article").alias("articles"))
    )
    host_totals = pages.groupBy("host").agg(count("*").alias("host_pages"))
    host_totals = Lookup(host_totals.filter(col("host_pages") >= min_pages), ["host"])
    return host_totals.join(subtree_counts.filter(col("count") >= min_pages))


def _find_template_spans(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each matching ``row``'s ``template`` block spans and the non-prose ones, ``boxes``."""
    subtrees = pages.select("row", "host", inline("subtrees"))
    is_non_prose = ~col("is_prose")
    block_span = span(col("start"), col("end"))
    return (
        Lookup(templates, ["host", "fingerprint"])
        .join(subtrees)
        .filter(is_non_prose | col("is_everywhere"))
        .groupBy("row")
        .agg(
            collect_list(block_span).alias("template"),
            collect_list(when(is_non_prose, block_span)).alias("boxes"),
        )
        .withColumns({name: merge_spans(col(name)) for name in ("template", "boxes")})
    )


def _extract_text_outside_spans(spans: Column) -> Column:
    def filter_blocks(excluded: Column) -> Column:
        return F.filter(
            "blocks",
            lambda _, i: ~exists(
                excluded, lambda s: (s["start"] <= i) & (i < s["end"])
            ),
        )

    return array_join(let(spans, filter_blocks), "\n")
