"""Bin packing on a length histogram, with a cost that depends only on the capacity.

Pieces of equal length are interchangeable, so a plan only records how many sequences use each
combination of lengths.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from operator import attrgetter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """``copies`` identical sequences of ``(length, count)`` runs, each with ``room`` tokens free."""

    runs: tuple[tuple[int, int], ...]
    copies: int
    room: int

    def extended(self, length: int, count: int, copies: int) -> PackingPattern:
        return PackingPattern(
            (*self.runs, (length, count)), copies, self.room - length * count
        )


def plan_packing(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack ``histogram[n]`` pieces of each length ``n``. The last index is the capacity."""
    fixed_patterns, remaining = reduce_by_dominance(histogram)
    return fixed_patterns + best_fit_decreasing(remaining)


def reduce_by_dominance(
    histogram: np.ndarray,
) -> tuple[list[PackingPattern], np.ndarray]:
    """Fix the patterns known to be part of some optimal packing (Martello and Toth, 1990).

    Returns those patterns and the histogram of the remaining pieces. A set stays dominant after
    other pieces are removed, so it is repeated as often as the remaining counts allow.
    """
    remaining = histogram.copy()
    capacity = len(histogram) - 1
    fixed_patterns, previous_count = [], -1
    while len(fixed_patterns) > previous_count:
        previous_count = len(fixed_patterns)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while (
                remaining[length]
                and (completion := _find_dominant_completion(remaining, length))
                is not None
            ):
                runs = Counter([length, *completion])
                copies = min(
                    int(remaining[size]) // count for size, count in runs.items()
                )
                for size, count in runs.items():
                    remaining[size] -= count * copies
                free_space = capacity - length - sum(completion)
                fixed_patterns.append(
                    PackingPattern(tuple(runs.items()), copies, free_space)
                )
    return fixed_patterns, remaining


def _find_dominant_completion(histogram: np.ndarray, length: int) -> list[int] | None:
    """Return up to two lengths that form a dominant bin completion for this piece, or None.

    A completion is dominant if every other completion can be partitioned into subsets that each
    fit in place of one of its pieces.
    """
    free_space = len(histogram) - 1 - length
    sizes = np.arange(free_space + 1)
    candidates = np.repeat(
        sizes, np.minimum(histogram[: free_space + 1] - (sizes == length), 3)
    )
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # Two more pieces fit, but not three. Pair each with the best-fitting piece that is no larger.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if largest >= (candidates + candidates[pair_idx])[pair_idx >= 0].max():
        return [largest]
    if pair_idx[-1] >= 0:
        second = int(candidates[pair_idx[-1]])
        larger = candidates[candidates > second]
        if len(larger) < 2 or larger[:2].sum() > free_space:
            return [largest, second]
    return None


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Put each piece, longest first, into the fullest sequence that has room for it."""
    by_free_space = attrgetter("room")
    patterns = [PackingPattern((), int(histogram.sum()), len(histogram) - 1)]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_fit = patterns.pop(bisect_left(patterns, length, key=by_free_space))
            # A sequence that receives a piece remains the best fit until no further piece fits.
            per_sequence = min(best_fit.room // length, remaining)
            copies = min(remaining // per_sequence, best_fit.copies)
            remaining -= per_sequence * copies
            insort(
                patterns,
                best_fit.extended(length, per_sequence, copies),
                key=by_free_space,
            )
            if copies < best_fit.copies:
                insort(
                    patterns,
                    best_fit._replace(copies=best_fit.copies - copies),
                    key=by_free_space,
                )
    return [pattern for pattern in patterns if pattern.runs]
