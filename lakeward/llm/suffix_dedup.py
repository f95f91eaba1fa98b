"""Exact substring deduplication: sort suffixes to remove passages found in an earlier document.

1. Filter out suffixes whose anchor (see :mod:`lakeward.llm.suffixes`) occurs in only one document,
   as they cannot be duplicates. This compares fingerprints; collisions only add extra candidates.
2. Range-partition the remaining suffixes by their leading bytes, using sampled splitters. A
   frequent prefix gets several splitters, which spreads it over as many buckets.
3. Sort each bucket with multikey quicksort, so that equal suffixes are adjacent. Each bucket also
   receives the last suffix of the previous bucket, to compare across the boundary.
4. Group the duplicate spans by document and remove them from its text.

Suffixes are shuffled as packed blobs, since Spark's per-row overhead would far exceed the cost of
sorting them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)
from zstandard import ZstdCompressor, ZstdDecompressor

from lakeward.llm import arrays
from lakeward.llm.multikey_quicksort import multikey_quicksort
from lakeward.llm.runtime import (
    Columns,
    map_batches,
    map_groups,
    map_partitions,
    materialise,
    staged,
)
from lakeward.llm.suffixes import SuffixFormat

_SPANS_SCHEMA = "doc_id long, version int, start int, end int"
_ENCODED_SCHEMA = f"{_SPANS_SCHEMA}, records binary, sample binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_SAMPLES_PER_SPLITTER = 16
# Caps the size of the splitter broadcast. Beyond this, buckets grow but the result is unchanged.
_MAX_SPLITTERS = 2**20
_RECORD_BATCH_SIZE = 2**17
# The low bits of a fingerprint are replaced by the row's index within its batch.
_ROW_INDEX_MASK = np.uint64(arrays.MAX_SLICE_ROWS - 1)


def remove_repeated_passages(
    docs_df: DataFrame, min_bytes: int = 50, bucket_records: int = 2**16
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Reads ``doc_id`` and ``text``; other columns are ignored. For each row, returns ``doc_id``,
    ``n_bytes``, the merged ``removed`` spans, and the remaining UTF-8 bytes as ``kept``, which may
    contain partial characters. Substrings are matched on the original input and never cross
    document boundaries.

    Null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated against each
    other, and rows with a null ``doc_id`` pass through without being matched. Empty input gives an
    empty result. ``bucket_records`` sets how many records a task sorts at a time, at about
    ``2 * min_bytes`` bytes per record.
    """
    fmt = SuffixFormat(min_bytes)
    texts_df = docs_df.select(
        col("doc_id").cast("long"), F.hash("text").alias("version"), "text"
    )
    keyed_df = texts_df.filter(col("doc_id").isNotNull())

    candidates_df = keyed_df.join(
        _find_shared_anchors(keyed_df, fmt, bucket_records), "doc_id"
    )
    sample_step = max(1, bucket_records // _SAMPLES_PER_SPLITTER)
    encode = partial(_encode_suffixes, fmt, sample_step)
    with staged(map_batches(candidates_df, encode, _ENCODED_SCHEMA)) as encoded_df:
        splitters = docs_df.sparkSession.sparkContext.broadcast(
            _choose_splitters(encoded_df)
        )
        assign_buckets = partial(_partition_suffixes, fmt, splitters)
        bucketed_df = map_partitions(
            encoded_df.select("records").dropna(),
            assign_buckets,
            "bucket int, records binary",
        )
        bucket_spans_df = map_groups(
            bucketed_df,
            ["bucket"],
            partial(_find_duplicate_spans, fmt, splitters),
            _SPANS_SCHEMA,
        )
        spans_df = bucket_spans_df.union(
            encoded_df.select(bucket_spans_df.columns).dropna()
        )
        doc_spans_df = materialise(
            spans_df.repartition("doc_id")
            .groupBy("doc_id", "version")
            .agg(
                collect_list("start").alias("starts"), collect_list("end").alias("ends")
            )
        )
    return map_batches(
        texts_df.join(doc_spans_df, ["doc_id", "version"], "left"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _find_shared_anchors(
    texts_df: DataFrame, fmt: SuffixFormat, bucket_records: int
) -> DataFrame:
    """Return per-document ``tags`` (truncated fingerprints) of anchors other documents share."""
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    expected_anchors = 2 * total_bytes // (fmt.reach + 2)
    num_buckets = 1 + expected_anchors // (4 * bucket_records)
    # Bucket assignment depends on batch contents, so a retried task must see the same row order.
    fingerprints_df = map_batches(
        texts_df.sortWithinPartitions("doc_id", "version"),
        partial(_partition_fingerprints, fmt, num_buckets),
        "bucket long, entries binary",
    )
    shared_df = map_groups(
        fingerprints_df, ["bucket"], _find_shared_fingerprints, "doc_id long, tag int"
    )
    return materialise(
        shared_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("tag").alias("tags"))
    )


def _partition_fingerprints(
    fmt: SuffixFormat, buckets: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Range-partition (fingerprint, document) pairs into buckets by fingerprint.

    Each fingerprint is sent to its bucket once per batch. Pairs whose fingerprint repeats within
    the batch are also sent together to an arbitrary bucket, so very common passages cause no skew.
    """
    doc_ids = batch["doc_id"].to_numpy().view(np.uint64)
    for anchors in fmt.anchors(*arrays.flatten_bytes(batch["text"])):
        pairs = arrays.sorted_distinct(
            anchors.fingerprint & ~_ROW_INDEX_MASK | anchors.row.view("u8")
        )
        entries = np.stack(
            [pairs & ~_ROW_INDEX_MASK, doc_ids[pairs & _ROW_INDEX_MASK]], axis=1
        )
        run_offsets = arrays.find_run_offsets(entries[:, 0])
        first_entries, counts = entries.take(run_offsets[:-1], axis=0), np.diff(
            run_offsets
        )
        bucket_ids = ((first_entries[:, 0] >> 32) * buckets >> 32).view(np.int64)
        offsets = arrays.find_run_offsets(bucket_ids)
        parts = [first_entries[start:stop] for start, stop in zip(offsets, offsets[1:])]
        parts.append(entries[np.repeat(counts > 1, counts)])
        yield {
            "bucket": np.append(
                bucket_ids[offsets[:-1]], int(arrays.mix64(doc_ids[:1])[0] % buckets)
            ),
            # Byte planes compress well because adjacent entries share their high bytes.
            "entries": [part.view(np.uint8).T.tobytes() for part in parts],
        }


def _find_shared_fingerprints(bucket: pa.Table) -> Iterator[Columns]:
    planes = [
        np.frombuffer(blob, "u1").reshape(16, -1)
        for blob in bucket["entries"].to_pylist()
    ]
    fingerprints, doc_ids = np.ascontiguousarray(np.hstack(planes).T).view(np.uint64).T
    order = np.argsort(fingerprints)
    counts = np.diff(arrays.find_run_offsets(fingerprints[order]))
    shared_indices = order[np.repeat(counts > 1, counts)]
    yield {
        "doc_id": doc_ids[shared_indices].view(np.int64),
        "tag": _fingerprints_to_tags(fingerprints[shared_indices]),
    }


def _fingerprints_to_tags(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints >> 33).astype(np.int32)


def _encode_suffixes(
    fmt: SuffixFormat, sample_step: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Encode the shared anchors as records, and sample them for splitter selection.

    Among equal records in a batch, only the earliest document's are emitted as records. The rest
    are emitted directly as duplicate spans.
    """
    data, offsets = arrays.flatten_bytes(batch["text"])
    doc_keys = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
    tags = batch["tags"]
    row_indices = np.repeat(np.arange(len(tags)), tags.value_lengths().to_numpy())
    shared_keys = np.sort(row_indices << 32 | tags.flatten().to_numpy())
    for anchors in fmt.anchors(data, offsets):
        keys = anchors.row << 32 | _fingerprints_to_tags(anchors.fingerprint)
        shared_indices = np.flatnonzero(
            shared_keys.take(np.searchsorted(shared_keys, keys), mode="clip") == keys
        )
        for start in range(0, len(shared_indices), _RECORD_BATCH_SIZE):
            shared_anchors = anchors.take(
                shared_indices[start : start + _RECORD_BATCH_SIZE]
            )
            records = fmt.encode(shared_anchors, data, offsets, *doc_keys)
            is_duplicate = _flag_batch_duplicates(fmt, records)
            yield fmt.spans(records.compress(is_duplicate))
            records = records.compress(~is_duplicate)
            yield {
                "records": arrays.to_blobs(
                    records, [*range(0, len(records), 64), len(records)]
                )
            }
            sample_keys = records["doc"] * arrays.GOLDEN_RATIO_64 + records[
                "position"
            ].astype(np.uint64)
            sample = records.compress(arrays.mix64(sample_keys) % sample_step == 0)
            sample = fmt.narrow(sample, sample["min_lead"].astype(int))
            yield {"sample": arrays.to_blobs(sample, np.arange(len(sample) + 1))}


def _flag_batch_duplicates(fmt: SuffixFormat, records: np.ndarray) -> np.ndarray:
    keys = arrays.to_blobs(
        fmt.prefixes(records, fmt.key_words), np.arange(len(records) + 1)
    )
    key_ids = keys.dictionary_encode().indices.to_numpy()
    doc_ids = records["doc"].astype(np.uint64)
    min_doc_ids = np.full(len(records), np.iinfo(np.uint64).max)
    np.minimum.at(min_doc_ids, key_ids, doc_ids)
    return doc_ids > min_doc_ids[key_ids]


def _choose_splitters(encoded_df: DataFrame) -> bytes:
    """Select evenly spaced records from the sorted sample and return them concatenated."""
    sample_df = encoded_df.select("sample").dropna()
    step = max(_SAMPLES_PER_SPLITTER, -(-sample_df.count() // _MAX_SPLITTERS))
    position = monotonically_increasing_id() + F.hash(spark_partition_id())
    splitters_df = (
        sample_df.orderBy("sample")
        .withColumn("place", position)
        .filter(col("place") % step == 0)
    )
    return b"".join(sorted(splitters_df.toArrow()["sample"].to_pylist()))


def _partition_suffixes(
    fmt: SuffixFormat, splitters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Assign each record to the first bucket with splitter >= record, comparing (text, document).

    The anchor alone determines the bucket unless a splitter has the same anchor. In that case the
    record is expanded into windows, which are assigned individually.
    """
    bounds = np.frombuffer(splitters.value, fmt.dtype)
    bound_anchors = fmt.prefixes(bounds, fmt.anchor_words)
    bound_keys = fmt.prefixes(bounds, fmt.key_words + 1)
    compressor = ZstdCompressor(level=1)

    def pack_by_bucket(records: np.ndarray) -> Columns:
        bucket_ids = np.searchsorted(
            bound_keys, fmt.prefixes(records, fmt.key_words + 1)
        )
        order = np.argsort(bucket_ids, kind="stable")
        offsets = arrays.find_run_offsets(bucket_ids[order])
        parts = np.split(
            records.take(order).view(np.uint8), offsets[1:-1] * records.itemsize
        )
        blobs = [compressor.compress(part) for part in parts if len(part)]
        return {"bucket": bucket_ids[order[offsets[:-1]]], "records": blobs}

    for batch in batches:
        records = arrays.from_blobs(batch["records"], fmt.dtype)
        anchors = fmt.prefixes(records, fmt.anchor_words)
        on_boundary = bound_anchors.searchsorted(anchors) < bound_anchors.searchsorted(
            anchors, "right"
        )
        yield pack_by_bucket(records.compress(~on_boundary))
        for _, windows in fmt.windows(records.compress(on_boundary)):
            yield pack_by_bucket(windows)


def _find_duplicate_spans(
    fmt: SuffixFormat, splitters: Broadcast, bucket: pa.Table
) -> Iterator[Columns]:
    """Yield a bucket's duplicate spans, comparing whole records first, then individual windows."""
    bucket_id = bucket["bucket"][0].as_py()
    record_size = fmt.dtype.itemsize
    previous_suffix = splitters.value[
        max(bucket_id - 1, 0) * record_size : bucket_id * record_size
    ]
    parts = map(ZstdDecompressor().decompress, bucket["records"].to_pylist())
    records = np.frombuffer(b"".join([previous_suffix, *parts]), fmt.dtype)

    first_indices, duplicate_indices = _split_first_and_duplicate_rows(
        fmt.keys(records), records["doc"]
    )
    yield fmt.spans(records.take(duplicate_indices))

    records = records.take(first_indices)
    group_sizes = np.diff(
        arrays.find_run_offsets(*fmt.keys(records)[:, : fmt.anchor_words].T)
    )
    shares_anchor = np.repeat(group_sizes > 1, group_sizes)
    anchor_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)[shares_anchor]
    for indices, windows in fmt.windows(records.compress(shares_anchor)):
        group_offsets = arrays.find_run_offsets(anchor_ids[indices])
        _, duplicate_indices = _split_first_and_duplicate_rows(
            fmt.keys(windows)[:, fmt.anchor_words :], windows["doc"], group_offsets
        )
        yield fmt.spans(windows.take(duplicate_indices))


def _split_first_and_duplicate_rows(
    keys: np.ndarray, doc_ids: np.ndarray, group_offsets: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices for each key's earliest document and for later ones, both in key order."""
    order, run_offsets = multikey_quicksort(keys, group_offsets)
    doc_ids = doc_ids.astype(np.uint64)[order]
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, run_offsets[:-1]), np.diff(run_offsets)
    )
    return order[~is_duplicate], order[is_duplicate]


def _remove_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
    data, offsets = arrays.flatten_bytes(batch["text"])
    span_counts = batch["starts"].value_lengths().fill_null(0).to_numpy()
    rows = np.repeat(np.arange(batch.num_rows), span_counts) << 32
    starts, ends = arrays.merge_spans(
        rows | batch["starts"].flatten().to_numpy(),
        rows | batch["ends"].flatten().to_numpy(),
    )
    rows = starts >> 32
    starts = starts & 0xFFFFFFFF
    ends = ends & 0xFFFFFFFF
    span_offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))

    boundaries = np.stack(
        [offsets[rows] + starts, offsets[rows] + ends], axis=1
    ).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    yield {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": pa.ListArray.from_arrays(
            span_offsets.astype(np.int32), removed_spans
        ),
        "kept": arrays.to_blobs(
            kept_bytes, offsets - arrays.sizes_to_offsets(ends - starts)[span_offsets]
        ),
    }
