"""Small numpy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20
MAX_SLICE_ROWS = 2**14

# The odd integer nearest to 2^64 divided by the golden ratio, as used in Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_VARIABLE_WIDTH_TYPES = (pa.string(), pa.binary(), pa.large_string(), pa.large_binary())


def iter_batch_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows, so that scratch arrays per byte of text stay small."""
    sizes = np.full(batch.num_rows, SLICE_BYTES // MAX_SLICE_ROWS)
    for column in batch.columns:
        if column.type in _VARIABLE_WIDTH_TYPES:
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    for start, stop in pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES)
    ):
        yield batch.slice(start, stop - start)


def iter_column_slices(column: pa.Array) -> Iterator[pa.Array]:
    """:func:`slices` for a single column."""
    return (
        part.column(0)
        for part in iter_batch_slices(pa.record_batch([column], ["value"]))
    )


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets between them. Null has no bytes."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_strings(column: pa.Array) -> list[str]:
    """Values as text. Null is empty, and bytes that are not UTF-8 become U+FFFD."""
    values = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [value.decode(errors="replace") for value in values]


def to_blobs(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for the items between each pair of offsets."""
    bounds = (np.asarray(offsets) * items.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(items.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_blobs(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """All items of the binary values that :func:`to_blobs` made."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. Spans that touch are merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit integers in which each bit depends on all others."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))
