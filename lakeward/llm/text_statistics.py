"""Document-level text statistics for quality filtering in any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from lakeward.llm import arrays
from lakeward.llm.words import find_runs, hash_spans

_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": b" \t",
    "line_end_share": b"\r\n",
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+<=>@\\^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}

STATISTICS = (
    "bytes",
    "words",
    "lines",
    *_BYTE_CLASSES,
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "words_per_line",
    "stopped_line_share",
    "doubled_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per text. All values are 0 for null or empty text."""
    data, offsets = arrays.flatten_bytes(texts)
    stats = {
        **_compute_byte_statistics(data, offsets),
        **_compute_word_statistics(data, offsets),
        **_compute_line_statistics(data, offsets),
    }
    stats["words_per_line"] = stats["words"] / np.maximum(stats["lines"], 1)
    return np.stack([stats[name] for name in STATISTICS], axis=1).astype(np.float32)


def _compute_byte_statistics(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    counts = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    sizes = np.diff(offsets)
    return {"bytes": sizes} | {
        name: counts[:, list(byte_values)].sum(axis=1) / np.maximum(sizes, 1)
        for name, byte_values in _BYTE_CLASSES.items()
    }


def _compute_word_statistics(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    starts, ends, segment_offsets = find_runs(data > ord(" "), offsets)
    hashes = hash_spans(data, starts, ends)
    lengths = ends - starts
    prev_hashes = np.append(np.uint64(0), hashes)
    prev_hashes[segment_offsets] = 0
    prev_hashes = prev_hashes[:-1]
    repeated_word_ratio, top_word_ratio = _compute_repetition_ratios(
        hashes, segment_offsets
    )
    return {
        "words": np.diff(segment_offsets),
        "mean_word_bytes": _compute_segment_means(lengths, segment_offsets),
        "short_word_share": _compute_segment_means(lengths <= 3, segment_offsets),
        "long_word_share": _compute_segment_means(lengths >= 15, segment_offsets),
        "doubled_word_share": _compute_segment_means(
            hashes == prev_hashes, segment_offsets
        ),
        "top_word_share": top_word_ratio,
        "repeated_word_share": repeated_word_ratio,
        "repeated_pair_share": _compute_repetition_ratios(
            prev_hashes * arrays.GOLDEN_RATIO_64 + hashes, segment_offsets
        )[0],
    }


def _compute_line_statistics(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    starts, ends, segment_offsets = find_runs(data != ord("\n"), offsets)
    return {
        "lines": np.diff(segment_offsets),
        "stopped_line_share": _compute_segment_means(
            data[ends - 1] == ord("."), segment_offsets
        ),
        "repeated_line_share": _compute_repetition_ratios(
            hash_spans(data, starts, ends), segment_offsets
        )[0],
    }


def _compute_segment_means(
    values: np.ndarray, segment_offsets: np.ndarray
) -> np.ndarray:
    return np.diff(arrays.sizes_to_offsets(values)[segment_offsets]) / np.maximum(
        np.diff(segment_offsets), 1
    )


def _compute_repetition_ratios(
    hashes: np.ndarray, segment_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two ratios per text: repeats of any item, and repeats of the most frequent item."""
    sizes = np.diff(segment_offsets)
    keys = np.sort(
        np.repeat(np.arange(len(sizes)), sizes) << 44 | (hashes >> 20).view(np.int64)
    )
    run_offsets = arrays.find_run_offsets(keys)
    repeats = np.diff(run_offsets) - 1
    text_indices = keys[run_offsets[:-1][repeats > 0]] >> 44
    repeats = repeats[repeats > 0]
    max_repeats = np.zeros(len(sizes), np.int64)
    np.maximum.at(max_repeats, text_indices, repeats)
    denominators = np.maximum(sizes, 1)
    return (
        np.bincount(text_indices, repeats, len(sizes)) / denominators,
        max_repeats / denominators,
    )
