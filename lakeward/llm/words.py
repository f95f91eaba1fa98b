"""Vectorised word splitting and hashing for text batches, avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from lakeward.llm import arrays

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of True runs in ``mask``, and the offsets of each text's runs."""
    padded = np.pad(mask, 1)
    continues_run = padded[1:] & padded[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(padded[1:] & ~continues_run)
    return (
        starts,
        np.flatnonzero(padded[:-1] & ~continues_run),
        np.searchsorted(starts, offsets),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    padded = np.pad(data, (0, 8))
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    counts = (lengths + 7) >> 3
    first_blocks = arrays.sizes_to_offsets(counts)
    pos = 8 * (np.arange(first_blocks[-1]) - np.repeat(first_blocks[:-1], counts))
    remaining = np.repeat(lengths, counts) - pos
    blocks = (
        windows[np.repeat(starts, counts) + pos]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    block_hashes = arrays.mix64(
        blocks + remaining.view(np.uint64) * arrays.GOLDEN_RATIO_64
    )
    return np.add.reduceat(block_hashes, first_blocks[:-1])


class WordCache:
    """Cache of per-word values that avoids recomputing recently seen words.

    The compute function is not stored. It is often a bound method of the cache's owner, and the
    reference cycle would keep both alive in a reused worker process long after the task ends.
    """

    def __init__(self, value_type: pa.DataType, max_bytes: int = 40 * 2**20):
        self._value_type = value_type
        self._max_bytes = max_bytes
        self._known: dict[bytes, object] = {}
        self._bytes = 0

    def values(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        compute: Callable[[list[str]], Iterable[object]],
    ) -> pa.Array:
        """Return a value for each UTF-8 string delimited by ``offsets``, computing cache misses."""
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        cache = self._known
        encoded = arrays.to_blobs(data, offsets).dictionary_encode()
        words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        misses = [word for word in words if word not in cache]
        cache.update(
            zip(misses, compute([word.decode(errors="replace") for word in misses]))
        )
        self._bytes += 110 * len(misses) + 3 * sum(map(len, misses))
        return pa.array(list(map(cache.get, words)), self._value_type).take(
            encoded.indices
        )
