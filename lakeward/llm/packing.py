"""Pack document pieces into as few training sequences as possible, across the whole corpus.

Spark computes a histogram of piece lengths, :mod:`lakeward.llm.packing_plan` bin-packs it, and
Spark then assigns the n-th piece of each length to the plan's n-th slot for that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakeward.llm.packing_plan import PackingPattern, plan_packing
from lakeward.llm.runtime import materialise
from lakeward.session import create_report_df

_MIN_SALTS = 32
_PIECES_PER_SALT = 512
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, per long, first_sequence long, offset long"


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Existing ``sequence_id``
    and ``offset`` columns are replaced. Other columns pass through, so drop unneeded ones first.
    Every row gets its own slot, even with a duplicate or null id. Pieces of equal length are
    assigned deterministically by a hash of their id. Empty input gives an empty result. Raises
    ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset"))
    histogram = _compute_length_histogram(pieces, capacity)
    # Safe to broadcast: the table size is bounded by the capacity, not by the number of pieces.
    slots = broadcast(
        create_report_df(
            pieces.sparkSession, _iter_slots(plan_packing(histogram)), _SLOTS_SCHEMA
        )
    )
    joined = _rank_within_length(pieces, histogram).join(slots, "length")
    return joined.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per AS sequence_id",
        "offset + (rank - first_rank) % per * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed ``ids`` per ``sequence_id`` and collect ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[length] = count
    return histogram


def _iter_slots(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a slot row for each run of each pattern, with the range of piece ranks that fill it."""
    next_rank, first_sequence = Counter(), 0
    for pattern in plan:
        offset = 0
        for length, count in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += count * pattern.copies
            yield length, first_rank, next_rank[length], count, first_sequence, offset
            offset += length * count
        first_sequence += pattern.copies


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the pieces of each length from 0, salting because one length is always a hot key."""
    n_salts_by_length = lit(np.maximum(_MIN_SALTS, histogram // _PIECES_PER_SALT))
    n_salts = get(n_salts_by_length, col("length").cast("int"))
    salt = pmod(xxhash64("doc_id", "piece"), n_salts).alias("salt")
    salted = pieces.select(struct("*").alias("row"), "length", salt)
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    rank_offsets = salted.groupBy("length", "salt").count()
    rank_offsets = rank_offsets.select(
        "length", "salt", (running_count - col("count")).alias("earlier")
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = col("earlier") + row_number().over(salt_window) - 1
    return salted.join(rank_offsets, ["length", "salt"]).select(
        "row", "length", rank.alias("rank")
    )
