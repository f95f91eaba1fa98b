"""Exact top-k inner product search using a pivot table (Mico, Oncina and Vidal, 1994).

Every vector's distances to the pivots are computed once. By the triangle inequality, the largest
difference between a query's and a candidate's distance to any pivot is a lower bound on the
distance ``d`` between them. Since ``2 q.x = |q|^2 + |x|^2 - d^2``, this gives an upper bound on
their score. Candidates are scored in descending order of that bound until it falls below the k-th
best score.

Both sides are hash-partitioned into blocks by id, so duplicate vectors cause no skew, and each
pair of blocks is searched independently. Only the pivots are sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from lakeward.llm import arrays
from lakeward.llm.runtime import Columns, map_groups, materialise
from lakeward.operators.barrier import add_pushdown_barrier

_PIVOT_SAMPLE_SIZE = 2048
_QUERY_BATCH_SIZE = 32
_CANDIDATE_BATCH_SIZE = 256
_BLOCK_SCHEMA = "block long, ids binary, vectors binary, distances binary"


class VectorBlock(NamedTuple):
    """Vectors sorted by id, and their pivot distances with one row per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``. Null or non-finite values become null."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = 32,
    candidate_block_rows: int = 8192,
    query_block_rows: int = 1024,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties go
    to the smaller ``vec_id``, and a candidate with the query's own id is skipped. Shorter vectors
    are zero-padded. A row is dropped if its id, its vector or a component is null, or if its L2
    norm is 2^31 or more, where scores might overflow. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. If either input is empty, so is the result.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    (n_queries, query_dim), (n_candidates, candidate_dim) = _get_shape(
        queries
    ), _get_shape(candidates)
    pivot_vectors = _choose_pivots(candidates, max(candidate_dim, query_dim), pivots)
    n_query_blocks = max(1, -(-n_queries // query_block_rows))
    n_candidate_blocks = max(1, -(-n_candidates // candidate_block_rows))

    def build_replicated_blocks(
        df: DataFrame, n_blocks: int, n_replicas: int
    ) -> DataFrame:
        bucketed = df.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)))
        packed = map_groups(
            bucketed, ["block"], partial(_pack_block, pivot_vectors), _BLOCK_SCHEMA
        )
        return packed.withColumn(
            "other", explode(sequence(lit(0), lit(n_replicas - 1)))
        )

    query_side = build_replicated_blocks(
        queries, n_query_blocks, n_candidate_blocks
    ).withColumnsRenamed({"block": "query_block", "other": "candidate_block"})
    candidate_side = build_replicated_blocks(
        candidates, n_candidate_blocks, n_query_blocks
    ).withColumnsRenamed({"block": "candidate_block", "other": "query_block"})
    tiles = query_side.withColumn("is_query", lit(True)).unionByName(
        candidate_side.withColumn("is_query", lit(False))
    )
    tile_top_k = map_groups(
        tiles,
        ["query_block", "candidate_block"],
        partial(_search_tile, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    is_valid = col("vec_id").isNotNull() & (squared_norm < 2.0**62)
    return materialise(add_pushdown_barrier(df).filter(is_valid))


def _get_shape(df: DataFrame) -> tuple[int, int]:
    n_rows, dim = df.agg(count("*"), F.max(size("vector"))).first()
    return n_rows, dim or 1


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dim), np.int64)
    has_value = np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def _choose_pivots(candidates: DataFrame, dim: int, max_pivots: int) -> np.ndarray:
    """Select pivots from a sample by farthest-first traversal, starting at the origin."""
    sample = candidates.orderBy(xxhash64("vec_id")).limit(_PIVOT_SAMPLE_SIZE).toArrow()
    points = np.vstack([np.zeros(dim), _to_matrix(sample["vector"], dim)])
    pivots = []
    min_distances = np.full(len(points), np.inf)
    while len(pivots) < max_pivots and min_distances.max() > 0:
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
    return np.stack(pivots)


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each vector (column) to each pivot (row)."""
    return np.array(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots], np.float32
    )


def _pack_block(pivots: np.ndarray, group: pa.Table) -> Iterator[Columns]:
    ids = group["vec_id"].to_numpy()
    vectors = _to_matrix(group["vector"], pivots.shape[1])
    order = np.lexsort([*vectors.T[::-1], ids])
    order = order[arrays.find_run_offsets(ids[order])[:-1]]
    block = VectorBlock(
        ids[order], vectors[order], compute_pivot_distances(vectors[order], pivots)
    )
    blobs = {name: [values.tobytes()] for name, values in block._asdict().items()}
    yield {"block": [group["block"][0].as_py()], **blobs}


def _unpack_block(row: dict) -> VectorBlock:
    ids = np.frombuffer(row["ids"], np.int64)
    vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
    return VectorBlock(
        ids, vectors, np.frombuffer(row["distances"], np.float32).reshape(-1, len(ids))
    )


def _search_tile(k: int, tile: pa.Table) -> Iterator[Columns]:
    sides = {row["is_query"]: _unpack_block(row) for row in tile.to_pylist()}
    if len(sides) < 2:
        return
    queries = sides[True]
    search = BlockSearch(sides[False], k)
    for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        batch = VectorBlock(
            queries.ids[batch_slice],
            queries.vectors[batch_slice],
            queries.distances[:, batch_slice],
        )
        yield search.best(batch)


class BlockSearch:
    """Top-k search over one candidate block. ``scored`` counts the pairs that were not pruned."""

    _NO_SCORE = np.iinfo(np.int64).min

    def __init__(self, candidates: VectorBlock, k: int):
        self._candidates, self._k = candidates, k
        self._squares = np.square(candidates.vectors).sum(axis=1).astype(float)
        self._floats = candidates.vectors.astype(np.float32)
        self.scored = 0

    def best(self, queries: VectorBlock) -> Columns:
        """Return the top ``k`` candidates for each query in a small batch."""
        ids, k = self._candidates.ids, self._k
        squared_norms = np.square(queries.vectors).sum(axis=1).astype(float)
        bounds = self._upper_bounds(queries, squared_norms)
        order = np.argsort(-bounds, axis=1)
        # Single precision is exact as long as no partial sum can reach 2^24.
        fits_float32 = squared_norms.max() * self._squares.max() < 2.0**48
        vectors = self._floats if fits_float32 else self._candidates.vectors
        query_vectors = queries.vectors.astype(vectors.dtype)[:, :, None]

        scores = np.full(order.shape, self._NO_SCORE)
        top_scores = np.full((len(order), k), self._NO_SCORE)
        active = np.arange(len(order))
        for start in range(0, len(ids), _CANDIDATE_BATCH_SIZE):
            # Do not prune on an equal bound: the candidate could tie and have a smaller id.
            active = active[
                bounds[active, order[active, start]] >= top_scores[active, 0]
            ]
            if not len(active):
                break
            batch_slice = slice(start, start + _CANDIDATE_BATCH_SIZE)
            candidate_idx = order[active, batch_slice]
            batch_scores = (
                vectors.take(candidate_idx, axis=0) @ query_vectors[active]
            )[..., 0].astype(np.int64)
            batch_scores[ids[candidate_idx] == queries.ids[active, None]] = (
                self._NO_SCORE
            )
            scores[active, batch_slice] = batch_scores
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], batch_scores]), -k, axis=1
            )[:, -k:]
            self.scored += batch_scores.size

        query_idx, order_idx = np.nonzero(
            scores >= np.maximum(top_scores[:, :1], self._NO_SCORE + 1)
        )
        match_ids = ids[order[query_idx, order_idx]]
        match_scores = scores[query_idx, order_idx]
        ranked = np.lexsort([match_ids, -match_scores, query_idx])
        ranked = ranked[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        query_ids = queries.ids[query_idx[ranked]]
        return {
            "query_id": query_ids,
            "vec_id": match_ids[ranked],
            "score": match_scores[ranked],
        }

    def _upper_bounds(
        self, queries: VectorBlock, squared_norms: np.ndarray
    ) -> np.ndarray:
        pivot_table = self._candidates.distances
        lower_bounds = np.zeros((len(queries.ids), pivot_table.shape[1]), np.float32)
        diff = np.empty_like(lower_bounds)
        for query_distances, candidate_distances in zip(queries.distances, pivot_table):
            np.subtract(query_distances[:, None], candidate_distances, out=diff)
            np.maximum(lower_bounds, np.abs(diff, out=diff), out=lower_bounds)
        # Both tolerances far exceed the rounding errors, so an upper bound is never too low.
        tolerance = 1e-6 * float(max(pivot_table.max(), queries.distances.max()))
        lower_bounds = np.maximum(lower_bounds.astype(float) - tolerance, 0)
        return (
            (squared_norms[:, None] + self._squares) * (1 + 1e-12) - lower_bounds**2
        ) / 2
