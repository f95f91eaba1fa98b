"""Tests for top-k inner product search against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from lakeward.llm.pivot_search import (
    VectorBlock,
    BlockSearch,
    compute_pivot_distances,
    quantise,
    top_k_inner_products,
)
from tests.helpers import assert_rows_equal
from tests.llm.helpers import table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, x)), i)
            for i, x in candidates
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("spread", [2, 300, 2**28])
def test_bounds_prune_most_candidates_in_low_dimensions_with_full_recall(spread):
    vectors = np.random.default_rng(0).integers(-spread, spread, (5000, 3))
    block = VectorBlock(
        np.arange(5000),
        vectors,
        compute_pivot_distances(vectors, vectors[:16].astype(float)),
    )
    search = BlockSearch(block, k=7)
    top_k = search.best(
        VectorBlock(block.ids[:20], vectors[:20], block.distances[:, :20])
    )
    rows = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, i, score)
        for query_id, _, i, score in brute_force(rows[:20], rows, 7)
    ]
    assert list(zip(*top_k.values())) == expected
    assert search.scored < 20 * 5000 / 4


def test_handles_tied_scores_across_many_blocks(spark):
    vectors = np.random.default_rng(1).integers(-9, 9, (300, 12)).tolist()
    rows = [(i, vectors[i] if i % 3 else vectors[0]) for i in range(300)]
    queries_df = table(spark, rows[::10], VECTOR_SCHEMA)
    candidates_df = table(spark, rows, VECTOR_SCHEMA)
    result_df = top_k_inner_products(
        queries_df,
        candidates_df,
        k=5,
        pivots=4,
        candidate_block_rows=70,
        query_block_rows=8,
    )
    assert_rows_equal(result_df, brute_force(rows[::10], rows, 5))


def test_skips_invalid_or_duplicate_rows_and_pads_short_vectors(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, []), (-4, [-1, -1, -1])]
    skipped_rows = [
        (5, None),
        (6, [1, None, 1]),
        (None, [9, 9, 9]),
        (7, [2**40]),
        (2, [5]),
        (2, [6]),
    ]
    vectors_df = table(spark, valid_rows + skipped_rows, VECTOR_SCHEMA)
    assert_rows_equal(
        top_k_inner_products(vectors_df, vectors_df, 20),
        brute_force(valid_rows, valid_rows, 20),
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = table(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert_rows_equal(top_k_inner_products(vectors_df, empty_df, 3), [])
    assert_rows_equal(top_k_inner_products(empty_df, vectors_df, 3), [])


def test_quantise_floors_and_nulls_non_finite_or_overflowing_values(spark):
    values = [0.5, -0.001, math.nan, math.inf, -math.inf, None, 1e30]
    vectors_df = table(spark, [(values,)], "embedding array<float>")
    assert_rows_equal(
        vectors_df.select(quantise(col("embedding"), 64)), [((32, -1, *[None] * 5),)]
    )
