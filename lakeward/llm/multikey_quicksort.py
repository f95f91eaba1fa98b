"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorised across all unsorted ranges."""

from __future__ import annotations

import numpy as np

from lakeward.llm.arrays import sizes_to_offsets


def multikey_quicksort(
    keys: np.ndarray, group_offsets: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of an integer matrix lexicographically.

    Each range is partitioned three ways around a pivot value in one column. Only the equal
    partition advances to the next column, so a common prefix is read once. ``group_offsets``
    delimits consecutive row ranges to sort independently.

    Returns the row indices in sorted order, and the offsets of runs of equal rows in that order.
    """
    n_rows, n_cols = keys.shape
    flat_keys = np.ascontiguousarray(keys).ravel()
    order = np.arange(n_rows)
    group_offsets = np.array([0, n_rows]) if group_offsets is None else group_offsets
    is_boundary = np.zeros(n_rows + 1, bool)
    is_boundary[group_offsets] = True
    starts = group_offsets[:-1]
    sizes = np.diff(group_offsets)
    depths = np.zeros_like(sizes)
    rng = np.random.default_rng(0)

    while len(unsorted := np.flatnonzero((sizes > 1) & (depths < n_cols))):
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        offsets = sizes_to_offsets(sizes)
        local_starts = offsets[:-1]
        rows = order[np.arange(offsets[-1]) + np.repeat(starts - local_starts, sizes)]
        values = flat_keys[rows * n_cols + np.repeat(depths, sizes)]
        pivots = np.repeat(values[local_starts + rng.integers(2**31) % sizes], sizes)

        partitions = []
        for mask, depth_step in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            members = np.flatnonzero(mask)
            counts = np.add.reduceat(mask, local_starts, dtype=np.int64)
            shifts = starts - sizes_to_offsets(counts)[:-1]
            order[np.arange(len(members)) + np.repeat(shifts, counts)] = rows[members]
            partitions.append((starts, counts, depths + depth_step))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*partitions))
        is_boundary[starts] = True
    return order, np.flatnonzero(is_boundary)
