"""Word n-gram sets, MinHash LSH banding and exact pairwise Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeward.llm import arrays
from lakeward.llm.words import find_runs, hash_spans

_MAX_MATRIX_CELLS = 2**22


class Banding(NamedTuple):
    """LSH parameters: two sets are a candidate pair if all ``rows`` MinHashes of any band match."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that reaches ``recall`` at similarity ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signed 64-bit hash per set (row) and band (column)."""
        values = (np.concatenate(sets) >> 32).astype(np.uint32)
        set_starts = arrays.sizes_to_offsets([len(members) for members in sets])[:-1]
        seeds = arrays.mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        odd_factors = (seeds.astype(np.uint32) | 1).reshape(self.bands, self.rows)
        hashes = np.empty((len(sets), self.bands), np.uint64)
        permuted = np.empty_like(values)
        for band, factors in enumerate(odd_factors):
            band_hash = np.full(len(sets), seeds[band])
            for factor in factors:
                minhashes = np.minimum.reduceat(
                    np.multiply(values, factor, out=permuted), set_starts
                )
                band_hash = arrays.mix64(band_hash + minhashes)
            hashes[:, band] = band_hash
        return hashes.view(np.int64)


def compute_ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's distinct lower-cased word n-grams as sorted 64-bit hashes.

    Words are split on ASCII whitespace and control characters. A text with fewer than ``n`` words,
    including an empty text, yields a single n-gram of all its words.
    """
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    starts, ends, word_offsets = find_runs(data > ord(" "), offsets)
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that n-grams do not cross text boundaries.
    padding = n * np.arange(len(word_counts))
    word_hashes = np.zeros(len(starts) + n * len(word_counts), np.uint64)
    word_hashes[np.arange(len(starts)) + np.repeat(padding, word_counts)] = hash_spans(
        data, starts, ends
    )
    ngrams = np.zeros(len(word_hashes) - n + 1, np.uint64)
    for shift in range(n):
        ngrams *= arrays.GOLDEN_RATIO_64
        ngrams += word_hashes[shift : shift + len(ngrams)]
    return [
        arrays.sorted_distinct(ngrams[start : start + max(count - n + 1, 1)])
        for start, count in zip(
            (word_offsets[:-1] + padding).tolist(), word_counts.tolist()
        )
    ]


def compute_jaccard_matrix(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the Jaccard similarity of each left set with each right set.

    Intersection sizes are the product of incidence matrices restricted to the shared n-grams. If
    both sides are the same list object, the diagonal is 0.
    """
    sizes = [np.array([len(members) for members in side]) for side in (left, right)]
    values = [np.concatenate(side) for side in (left, right)]
    ngrams = (
        values[0]
        if left is right
        else np.concatenate(list(map(arrays.sorted_distinct, values)))
    )
    ngrams = np.sort(ngrams)
    shared_ngrams = arrays.sorted_distinct(ngrams[1:][ngrams[1:] == ngrams[:-1]])

    intersections = np.zeros((len(left), len(right)))
    chunk_size = max(1, _MAX_MATRIX_CELLS // (len(left) + len(right)))
    for start in range(0, len(shared_ngrams), chunk_size):
        columns = shared_ngrams[start : start + chunk_size]
        left_matrix = _build_incidence_matrix(values[0], sizes[0], columns)
        intersections += (
            left_matrix
            @ (
                left_matrix
                if left is right
                else _build_incidence_matrix(values[1], sizes[1], columns)
            ).T
        )
    if left is right:
        np.fill_diagonal(intersections, 0)
    return intersections / (sizes[0][:, None] + sizes[1] - intersections)


def _build_incidence_matrix(
    values: np.ndarray, sizes: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    in_range_idx = np.flatnonzero((columns[0] <= values) & (values <= columns[-1]))
    column_idx = np.searchsorted(columns, values[in_range_idx])
    is_match = columns[column_idx] == values[in_range_idx]
    matrix = np.zeros((len(sizes), len(columns)), np.float32)
    matrix[
        np.repeat(np.arange(len(sizes)), sizes)[in_range_idx[is_match]],
        column_idx[is_match],
    ] = 1
    return matrix
