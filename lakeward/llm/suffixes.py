"""A compact suffix encoding that reduces shuffle size.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is a substring of about half that
length, selected using only the window's own bytes (a minimiser; Schleimer, Wilkerson and Aiken,
2003). Equal windows therefore have equal anchors at the same offset from their start. That offset
is the window's *lead*.

Adjacent windows usually share an anchor, so one *record* stores them all: the text from the anchor
onwards, the text before it, and the range of their leads. Records sort by anchor first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakeward.llm.arrays import GOLDEN_RATIO_64, find_run_offsets, mix64

_SIGN_BIT = np.uint64(2**63)
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
_CACHED_WINDOWS = 2**15
_WINDOW_BATCH_SIZE = 2**22


class Anchors(NamedTuple):
    """Parallel arrays of the row, byte position, lead range and fingerprint of a batch's anchors."""

    row: np.ndarray
    position: np.ndarray
    min_lead: np.ndarray
    max_lead: np.ndarray
    fingerprint: np.ndarray

    def take(self, indices: np.ndarray) -> Anchors:
        return Anchors(*(column[indices] for column in self))


class SuffixFormat:
    """Finds anchors and encodes and decodes records for windows of ``length`` bytes."""

    def __init__(self, length: int):
        if not 8 <= length <= 4096:
            raise ValueError("the length of a repeat must be from 8 to 4096 bytes")
        self.length = length
        self.anchor_words = max(1, length // 16)
        self.reach = length - 8 * self.anchor_words
        self.key_words = -(-(length + self.reach + 4) // 8)
        self.dtype = np.dtype(
            [
                ("text", "u1", 8 * self.key_words - 4),
                ("min_lead", ">u2"),
                ("max_lead", ">u2"),
                ("doc", ">u8"),
                ("version", "<i4"),
                ("position", "<i4"),
            ]
        )
        byte_index = np.arange(8 * self.key_words - 4)
        lead = np.arange(self.reach + 1)[:, None]
        end = length + self.reach
        self._after_anchor = np.uint8(255) * (byte_index < length - lead)
        self._before_anchor = np.uint8(255) * (
            (end - lead <= byte_index) & (byte_index < end)
        )

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Anchors]:
        """Yield the anchors of all windows that do not cross a text boundary in ``offsets``."""
        num_windows = len(data) - self.length + 1
        for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE):
            words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
            minimisers = [
                self._minimisers(
                    words, start, min(start + _CACHED_WINDOWS, num_windows)
                )
                for start in range(
                    batch_start,
                    min(batch_start + _WINDOW_BATCH_SIZE, num_windows),
                    _CACHED_WINDOWS,
                )
            ]
            position, first_window, last_window = map(np.concatenate, zip(*minimisers))
            row = np.searchsorted(offsets, position, "right") - 1
            first_window = np.maximum(first_window, offsets[row])
            last_window = np.minimum(last_window, offsets[row + 1] - self.length)
            fingerprint = np.zeros(len(position), np.uint64)
            for word_index in range(self.anchor_words):
                fingerprint = mix64(fingerprint + words[position + 8 * word_index])
            candidates = Anchors(
                row,
                position,
                position - last_window,
                position - first_window,
                fingerprint,
            )
            yield candidates.take(np.flatnonzero(first_window <= last_window))

    def _minimisers(
        self, words: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, ...]:
        """Return each anchor's position and its first and last window within ``[start, stop)``."""
        ranks = (
            words[start : stop + self.reach] * GOLDEN_RATIO_64
        ) & _HIGH_32_BITS_MASK
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        width = 1
        while step := min(width, self.reach + 1 - width):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            width += step
        run_offsets = find_run_offsets(ranks)
        positions = (ranks[run_offsets[:-1]] & ~_HIGH_32_BITS_MASK).astype(np.int64)
        return start + positions, start + run_offsets[:-1], start + run_offsets[1:] - 1

    def encode(
        self,
        anchors: Anchors,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        versions: np.ndarray,
    ) -> np.ndarray:
        """Encode one record per anchor, zeroing the bytes outside its windows."""
        padded = np.pad(data, (self.reach, self.length))
        context = sliding_window_view(padded, self.reach + self.length)[
            anchors.position
        ]
        records = np.zeros(len(context), self.dtype)
        text = records["text"]
        text[:, : self.length] = context[:, self.reach :]
        text[:, self.length : self.length + self.reach] = context[:, : self.reach]
        text &= (
            self._after_anchor[anchors.min_lead] | self._before_anchor[anchors.max_lead]
        )
        records["min_lead"], records["max_lead"] = anchors.min_lead, anchors.max_lead
        records["doc"] = doc_ids[anchors.row].view(np.uint64) ^ _SIGN_BIT
        records["version"] = versions[anchors.row]
        records["position"] = anchors.position - offsets[anchors.row]
        return records

    def windows(self, records: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each lead, yield the indices of records with that lead and their windows as records."""
        min_leads = records["min_lead"].astype(int)
        max_leads = records["max_lead"].astype(int)
        for lead in range(self.reach + 1):
            if len(
                indices := np.flatnonzero((min_leads <= lead) & (lead <= max_leads))
            ):
                yield indices, self.narrow(records.take(indices), lead)

    def narrow(self, records: np.ndarray, lead: int | np.ndarray) -> np.ndarray:
        """Narrow each record in place to the single window with the given lead."""
        records["text"] &= self._after_anchor[lead] | self._before_anchor[lead]
        records["min_lead"] = records["max_lead"] = lead
        return records

    def keys(self, records: np.ndarray) -> np.ndarray:
        """Return each record's text and leads as a row of integers that sorts like the raw bytes."""
        return self._words(records)[:, : self.key_words].astype(np.uint64)

    def prefixes(self, records: np.ndarray, num_words: int) -> np.ndarray:
        """Return the first ``num_words`` 8-byte words of each record as a sortable byte string."""
        return (
            np.ascontiguousarray(self._words(records)[:, :num_words])
            .view(f"S{8 * num_words}")
            .ravel()
        )

    def spans(self, records: np.ndarray) -> dict[str, np.ndarray]:
        """Return each record's document ID, version and the byte range its windows cover."""
        return {
            "doc_id": (records["doc"] ^ _SIGN_BIT).view(np.int64),
            "version": records["version"].copy(),
            "start": records["position"] - records["max_lead"],
            "end": records["position"] - records["min_lead"] + self.length,
        }

    def _words(self, records: np.ndarray) -> np.ndarray:
        return records.view(">u8").reshape(len(records), self.dtype.itemsize // 8)
