"""Detect fully or partially redelivered files, whose rows would otherwise be loaded twice.

Files are compared using fixed-size summaries that support partial aggregation, so a file's
lines never have to be collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    regexp_replace,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from lakeward import storage
from lakeward.mapping import RawTable
from lakeward.operators.joins import Lookup
from lakeward.operators.row_numbers import drop_first_lines, add_file_row_number
from lakeward.sources import layout

# With 24 bands of 4 MinHash values, files with a Jaccard similarity of 0.7 become a candidate
# pair in 99.9% of cases.
_BANDS = 24
_HASHES_PER_BAND = 4

# Theta sketches with 2^9 entries estimate the similarity with a standard error of at most 0.022,
# provided that the union sketch is large enough to hold all entries of both.
_SKETCH_BITS = 9
_UNION_BITS = _SKETCH_BITS + 2

# Target number of files per tile, the subset of a bucket that one task compares the bucket with.
_TILE_FILES = 256


def find_duplicate_files(lines: DataFrame, raw: RawTable) -> DataFrame:
    """Return each exact duplicate file of two or more lines, along with its earliest original.

    An order-independent checksum finds candidates without shuffling any lines. Only candidates
    get row numbers, which are used to compute an order-sensitive 240-bit SHA-256 digest.
    """
    candidates = Lookup(_files_with_equal_checksums(lines, raw), ["file_path"])
    digests = storage.checkpoint(_ordered_digests(candidates.join(lines, "left_semi")))
    earliest = min_by("file_path", struct("arrived_at", "file_path")).alias(
        "original_path"
    )
    originals = Lookup(digests.groupBy("digest").agg(earliest), ["digest"])
    return (
        originals.join(digests)
        .filter("file_path <> original_path")
        .selectExpr("file_path", "original_path", "line_count")
        .withColumn("same_slice", _same_folder("file_path", "original_path"))
    )


def find_near_duplicate_files(
    lines: DataFrame,
    raw: RawTable,
    min_overlap: float = 0.55,
    *,
    all_pairs: bool = False,
) -> DataFrame:
    """Return file pairs that share most of their distinct lines, ignoring first and blank lines.

    The overlap is the Jaccard similarity. Files with the same MinHash signature are treated as
    duplicates, and the first by path represents the group: it is paired with each of its
    duplicates and with similar files. ``all_pairs`` also pairs the duplicates, which is quadratic
    in their number. Locality-sensitive hashing (LSH) generates candidate pairs, and only those
    are scored, using theta sketches.
    """
    data_lines = drop_first_lines(lines).filter("line <> ''")
    line_hashes = data_lines.select("file_path", xxhash64("line").alias("line_hash"))
    signatures = storage.checkpoint(_minhash_signatures(line_hashes)).filter(
        layout.matches_layout(raw)
    )
    files = signatures.select("file_path", xxhash64("bands").alias("content"), "bands")
    content_groups = storage.checkpoint(
        files.groupBy("content").agg(
            F.min("file_path").alias("file_path"),
            F.first("bands").alias("bands"),
            _tile_count(),
        )
    )
    similar_pairs = _estimate_jaccard(
        _candidate_pairs(content_groups), content_groups, line_hashes
    )
    similar_pairs = similar_pairs.filter(col("estimated_overlap") >= min_overlap)
    expand_pairs = (
        _expand_to_all_pairs if all_pairs else _expand_to_representative_pairs
    )
    return expand_pairs(similar_pairs, content_groups, files).select(
        least("file_a", "file_b").alias("path_a"),
        greatest("file_a", "file_b").alias("path_b"),
        "estimated_overlap",
        _same_folder("file_a", "file_b").alias("same_slice"),
    )


def _same_folder(first: str, second: str) -> Column:
    first_folder, second_folder = (
        regexp_replace(p, r"[^/]*\z", "") for p in (first, second)
    )
    return first_folder == second_folder


def _files_with_equal_checksums(lines: DataFrame, raw: RawTable) -> DataFrame:
    checksum = F.sum(xxhash64("line").cast("decimal(20,0)")).alias("checksum")
    file_stats = lines.groupBy("file_path").agg(
        count("*").alias("line_count"), checksum
    )
    files = (
        storage.checkpoint(file_stats)
        .filter(layout.matches_layout(raw))
        .filter("line_count > 1")
    )
    join_keys = ["line_count", "checksum"]
    duplicate_keys = files.groupBy(*join_keys).count().filter("count > 1").drop("count")
    return (
        Lookup(duplicate_keys, join_keys).join(files, "left_semi").select("file_path")
    )


def _ordered_digests(lines: DataFrame) -> DataFrame:
    """Compute each file's digest by XORing its numbered lines' hashes, as four 60-bit words."""
    words_sql = ", ".join(
        f"bit_xor(bigint(conv(substring(_sha, {start}, 15), 16, 10)))"
        for start in (1, 16, 31, 46)
    )
    return (
        add_file_row_number(lines)
        .withColumn("_sha", expr("sha2(concat(row_num, ':', line), 256)"))
        .groupBy("file_path")
        .agg(
            expr(f"concat_ws('.', {words_sql}) AS digest"),
            count("*").alias("line_count"),
            F.min("arrived_at").alias("arrived_at"),
        )
    )


def _minhash_signatures(line_hashes: DataFrame) -> DataFrame:
    """Compute each file's ``bands`` array, with one hash per LSH band of MinHash values."""

    def build_band_sql(band_index: int) -> str:
        seeds = range(
            band_index * _HASHES_PER_BAND, (band_index + 1) * _HASHES_PER_BAND
        )
        return f"xxhash64({', '.join(f'min(xxhash64({seed}, line_hash))' for seed in seeds)})"

    bands_sql = ", ".join(map(build_band_sql, range(_BANDS)))
    return line_hashes.groupBy("file_path").agg(expr(f"array({bands_sql}) AS bands"))


def _candidate_pairs(content_groups: DataFrame) -> DataFrame:
    """Return pairs of content groups, ``a`` and ``b``, that share at least one band hash."""
    entries = content_groups.select("content", explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(_tile_count(), count("*").alias("count"))
    entries = Lookup(buckets.filter("count > 1").drop("count"), ["band"]).join(entries)
    left = _replicate_across_tiles(entries).withColumnRenamed("content", "a")
    right = _assign_tiles(entries, "content").withColumnRenamed("content", "b")
    pairs = left.join(right, ["band", "tile"]).filter("a < b")
    return storage.checkpoint(pairs.select("a", "b").distinct())


def _estimate_jaccard(
    pairs: DataFrame, content_groups: DataFrame, line_hashes: DataFrame
) -> DataFrame:
    candidate_keys = pairs.select(explode(array("a", "b")).alias("content")).distinct()
    files = content_groups.join(candidate_keys, "content", "left_semi").select(
        "file_path", "content"
    )
    sketch = theta_sketch_agg("line_hash", _SKETCH_BITS).alias("sketch")
    sketches = (
        Lookup(files, ["file_path"]).join(line_hashes).groupBy("content").agg(sketch)
    )
    pairs = _join_both_sides(pairs, sketches, "sketch")
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", _UNION_BITS))
    return pairs.select(
        "a",
        "b",
        least(intersection_size / union_size, lit(1.0)).alias("estimated_overlap"),
    )


def _join_both_sides(pairs: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_a`` and ``<column>_b``. A group similar to many others is a hot join key."""
    lookup = Lookup(lookup_df, ["content"])
    for side in "ab":
        joined = lookup.join(pairs.withColumn("content", col(side)))
        pairs = joined.withColumnRenamed(column, f"{column}_{side}").drop("content")
    return pairs


def _expand_to_representative_pairs(
    pairs: DataFrame, content_groups: DataFrame, files: DataFrame
) -> DataFrame:
    """Map group pairs to representative files, and pair each duplicate with its representative."""
    representatives = content_groups.selectExpr("content", "file_path AS file")
    duplicates = (
        Lookup(representatives, ["content"])
        .join(files)
        .filter("file_path <> file")
        .selectExpr("file AS file_a", "file_path AS file_b", "1D AS estimated_overlap")
    )
    return (
        _join_both_sides(pairs, representatives, "file")
        .select(duplicates.columns)
        .union(duplicates)
    )


def _expand_to_all_pairs(
    pairs: DataFrame, content_groups: DataFrame, files: DataFrame
) -> DataFrame:
    """Return every ``file_a``/``file_b`` pair across paired content groups and within a group."""
    pairs = pairs.union(content_groups.selectExpr("content", "content", "1D"))
    tile_counts = Lookup(content_groups.select("content", "tiles"), ["content"])
    tiled_files = _assign_tiles(
        tile_counts.join(files.select("content", "file_path")), "file_path"
    )
    for side in "ab":
        pairs = (
            _replicate_across_tiles(
                tile_counts.join(pairs.withColumn("content", col(side)))
            )
            .join(tiled_files, ["content", "tile"])
            .withColumnRenamed("file_path", f"file_{side}")
            .drop("content", "tile")
        )
    return pairs.filter("a <> b OR file_a < file_b")


def _tile_count() -> Column:
    """Return a group's tile (salt) count, so that no task handles all pairs of a skewed group."""
    return ceil(count("*") / _TILE_FILES).alias("tiles")


def _assign_tiles(df: DataFrame, hash_column: str) -> DataFrame:
    return df.withColumn("tile", pmod(xxhash64(hash_column), "tiles")).drop("tiles")


def _replicate_across_tiles(rows: DataFrame) -> DataFrame:
    return rows.withColumn("tile", expr("explode(sequence(0L, tiles - 1))")).drop(
        "tiles"
    )
