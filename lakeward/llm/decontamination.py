"""Find benchmark questions and answers in training text with an Aho-Corasick automaton.

Both inputs are normalised the same way: A to Z are lowercased, and words (runs of ASCII letters,
digits and non-ASCII characters) are joined by single spaces. The automaton indexes every sliding
window of words in every benchmark item and scans each text once. Matches are then mapped back to
word indices and to offsets in the original text.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from lakeward.llm import arrays
from lakeward.llm.runtime import Columns, map_partitions, materialise
from lakeward.llm.spans import SPANS_TYPE, merge_spans
from lakeward.llm.words import find_runs
from lakeward.operators.joins import broadcast_if_small

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

_MATCH_COLUMNS = ("word_spans", "char_spans", "item_ids")
_SCHEMA = (
    f"doc_id long, version long, n_words long, word_spans {SPANS_TYPE}, char_spans {SPANS_TYPE}, "
    "item_ids array<string>"
)


def find_benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    automaton_bytes: int = 2**19,
) -> DataFrame:
    """Find where ``docs`` (``doc_id``, ``text``) overlap with ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``word_spans`` (maximal runs of matched words), ``char_spans``
    (merged matches, in code points of the original text) and ``item_ids`` (sorted, as strings).
    An item shorter than ``window_words`` is a single window. Pass a question and its answers either
    as one text or as rows with the same ``item_id``.

    A null text has no words, and an item without words matches nothing. A null ``item_id`` becomes
    the empty string. There is one output row per document row, including duplicates. Other columns
    are ignored.

    An automaton needs about 500 bytes per byte of item text. If the items exceed
    ``automaton_bytes`` in total, they are hash-partitioned into shards of about that size, and the
    documents are scanned once per shard.
    """
    version = xxhash64("text").alias("version")
    texts = docs.select(col("doc_id").cast("long"), version, "text")
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = items.select(item_id, col("text").cast("binary")).dropna().distinct()
    total_bytes = (
        items.agg(F.sum(F.length("text") + F.length("item_id"))).first()[0] or 0
    )
    n_shards = max(1, -(-total_bytes // automaton_bytes))

    def scan_shard(shard: int) -> tuple[DataFrame, Broadcast]:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            [tuple(row) for row in shard_items.collect()]
        )
        return (
            map_partitions(
                texts, partial(_scan_partition, broadcast_items, window_words), _SCHEMA
            ),
            broadcast_items,
        )

    extra_matches = []
    for shard in range(1, n_shards):
        matches, broadcast_items = scan_shard(shard)
        extra_matches.append(materialise(matches.filter(size("item_ids") > 0)))
        broadcast_items.unpersist()
    matches, _ = scan_shard(0)
    return (_merge_matches(matches, extra_matches) if extra_matches else matches).drop(
        "version"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows whose text contains a word window of any benchmark item, preserving all columns.

    Rows with the same ``doc_id``, including null, are kept or dropped together.
    """
    matches = find_benchmark_overlap(docs, items, window_words).filter(
        size("item_ids") > 0
    )
    contaminated = broadcast_if_small(materialise(matches.select("doc_id")))
    return docs.join(
        contaminated, docs["doc_id"].eqNullSafe(contaminated["doc_id"]), "left_anti"
    )


def _merge_matches(matches: DataFrame, extra_matches: list[DataFrame]) -> DataFrame:
    join_key = struct("doc_id", "version")
    extra_by_doc = (
        reduce(DataFrame.union, extra_matches)
        .groupBy(join_key.alias("document"))
        .agg(
            *(
                flatten(collect_set(name)).alias(f"more_{name}")
                for name in _MATCH_COLUMNS
            )
        )
    )
    words, chars, ids = (
        concat(x, coalesce(f"more_{x}", array())) for x in _MATCH_COLUMNS
    )
    merged = merge_spans(words), merge_spans(chars), sort_array(array_distinct(ids))
    joined = matches.withColumn("document", join_key).join(
        extra_by_doc, "document", "left"
    )
    return joined.withColumns(dict(zip(_MATCH_COLUMNS, merged))).select(matches.columns)


def _join_and_pad_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match. Each byte becomes one character."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_automaton(
    items: list[tuple[str, bytes]], window_words: int
) -> ahocorasick.Automaton:
    ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = bytes(text).translate(_NORMALISATION_TABLE).split()
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            ids_by_window[
                _join_and_pad_words(words[start : start + length]), length
            ].add(item_id)
    automaton = ahocorasick.Automaton()
    for (window, length), item_ids in ids_by_window.items():
        automaton.add_word(window, (length, frozenset(item_ids)))
    automaton.make_automaton()
    return automaton


def _scan_partition(
    items: Broadcast, window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    automaton = _build_automaton(items.value, window_words)
    for batch in batches:
        rows = []
        for text in batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist():
            normalised = text.translate(_NORMALISATION_TABLE)
            words = normalised.split()
            matches = (
                list(automaton.iter(_join_and_pad_words(words)))
                if len(automaton)
                else []
            )
            rows.append(
                (
                    len(words),
                    *(
                        _resolve_match_spans(normalised, matches)
                        if matches
                        else ([], [], [])
                    ),
                )
            )
        result_columns = dict(zip(("n_words", *_MATCH_COLUMNS), zip(*rows)))
        yield {"doc_id": batch["doc_id"], "version": batch["version"], **result_columns}


def _resolve_match_spans(
    normalised: bytes, matches: list[tuple[int, tuple]]
) -> tuple[list, list, list]:
    """Map matches to word spans, code point spans in the original text, and sorted item ids."""
    data = np.frombuffer(normalised, np.uint8)
    starts, ends, _ = find_runs(data != ord(" "), np.array([0, len(data)]))
    separator_offsets = np.cumsum(ends - starts + 1)
    end_words = 1 + np.searchsorted(separator_offsets, [end for end, _ in matches])
    start_words = end_words - [length for _, (length, _) in matches]
    code_points = arrays.sizes_to_offsets(data & 0xC0 != 0x80)
    word_spans = arrays.merge_spans(start_words, end_words)
    char_spans = arrays.merge_spans(
        code_points[starts[start_words]], code_points[ends[end_words - 1]]
    )
    item_ids = frozenset().union(*{ids for _, (_, ids) in matches})
    return list(zip(*word_spans)), list(zip(*char_spans)), sorted(item_ids)
