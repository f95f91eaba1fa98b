"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash banding.

1. Documents with identical n-gram sets are deduplicated, keeping the minimum id.
2. The remaining documents are shuffled by band hash. Documents that share a hash form a *bucket*.
3. Each document is assigned to a *cell*: a size-bounded partition of its primary bucket.
4. Two cells that share any bucket form a *tile*, in which the full n-gram sets are compared. Each
   document pair belongs to only one tile, however many bands it shares, so it is counted once.
5. Each tile emits link counts and a spanning forest instead of pairs. The connected components of
   these forests are the near-duplicate clusters.

Buckets larger than a cell first get the exact optimisations in :mod:`lakeward.llm.crowded_buckets`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)

from lakeward.llm.components import find_connected_components
from lakeward.llm.crowded_buckets import (
    DOCUMENT_KEY,
    build_core_links,
    split_dense_cores,
    prune_unmatchable_documents,
)
from lakeward.llm.minhash import Banding, compute_jaccard_matrix, compute_ngram_sets
from lakeward.llm.runtime import Columns, map_batches, map_groups, materialise, staged
from lakeward.operators.joins import Lookup, broadcast_if_small

_NGRAMS_PER_CELL = 500_000
_METADATA_COLUMNS = [*DOCUMENT_KEY, "digest", "copies", "n_ngrams"]
_TILE_COLUMNS = ["cell", "doc_id", "digest", "copies", "ngrams"]
_SIGNATURES_SCHEMA = (
    "doc_id long, version int, digest binary, n_ngrams long, bands array<long>"
)
_NGRAM_SETS_SCHEMA = "doc_id long, version int, ngrams array<long>"
_LINKS_SCHEMA = "digest binary, doc_id long, partners long, parent long"


def jaccard_self_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
    max_hashes: int = 256,
    cell_docs: int = 512,
    exact_counts: bool = True,
) -> DataFrame:
    """Link documents whose word ``n``-gram sets have a similarity of at least ``threshold``.

    For each row, returns ``doc_id``, ``class_id`` (the minimum id in its cluster), ``n_links``
    (the number of other rows linked to it, including duplicates) and ``copy_of`` (the minimum id
    with the same n-gram set). There are no false positives. A pair exactly at the threshold is
    found with probability ``recall``, and more similar pairs with higher probability.

    Disabling ``exact_counts`` gives the same clusters, but ``n_links`` may overcount in groups
    larger than ``cell_docs``, because documents linked to the centre are not compared further.

    A text with fewer than ``n`` words is a single n-gram, so all texts without words, including
    nulls, are duplicates. Repeated rows count as duplicates, and rows that share an id may merge
    their clusters. A row with a null id has no cluster and no links. Other columns are ignored, and
    empty input produces empty output.
    """
    banding = Banding.for_recall(threshold, recall, max_hashes)
    texts = docs.select(
        col("doc_id").cast("long"),
        F.hash("text").alias("version"),
        make_valid_utf8("text").alias("text"),
    )
    raw_signatures = map_batches(
        texts, partial(_compute_signatures, n, banding), _SIGNATURES_SCHEMA
    )
    signatures = materialise(
        raw_signatures.withColumn(
            "digest", when(col("doc_id").isNotNull(), col("digest"))
        )
    )
    duplicate_groups = materialise(
        signatures.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("copy_of"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    canonical_docs = (
        Lookup(duplicate_groups, ["digest"])
        .join(signatures, "left")
        .filter(col("doc_id") == coalesce("copy_of", "doc_id"))
        .fillna({"copies": 1})
    )
    with staged(_get_bucket_members(canonical_docs)) as members:
        candidates = texts.join(
            broadcast_if_small(members.select(DOCUMENT_KEY).distinct()), DOCUMENT_KEY
        )
        with staged(
            map_batches(candidates, partial(_extract_ngrams, n), _NGRAM_SETS_SCHEMA)
        ) as ngram_sets:
            core_radius = (1 - threshold) / (2 if exact_counts else 1)
            links = _find_links(members, ngram_sets, threshold, cell_docs, core_radius)

    summary_lookup = Lookup(
        _summarise_duplicate_sets(duplicate_groups, links), ["digest"]
    )
    return summary_lookup.join(signatures.select("doc_id", "digest"), "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("copy_of", "doc_id").alias("copy_of"),
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the minimum-id row of each :func:`jaccard_self_join` cluster, preserving all columns.

    If several rows have that id, one is kept per distinct text. All rows with a null id are kept.
    """
    duplicate_ids = materialise(
        jaccard_self_join(docs, n, threshold, exact_counts=False)
        .filter("n_links > 0")
        .groupBy("doc_id")
        .agg(expr("bool_or(class_id = doc_id) AS leads"), count("*").alias("n_rows"))
        .filter("NOT leads OR n_rows > 1")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("leads")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(repeated_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def _compute_signatures(
    n: int, banding: Banding, batch: pa.RecordBatch
) -> Iterator[Columns]:
    ngram_sets = compute_ngram_sets(batch["text"], n)
    yield {
        "doc_id": batch["doc_id"],
        "version": batch["version"],
        "digest": [xxhash.xxh3_128_digest(ngrams) for ngrams in ngram_sets],
        "n_ngrams": [len(ngrams) for ngrams in ngram_sets],
        "bands": list(banding.band_hashes(ngram_sets)),
    }


def _get_bucket_members(canonical_docs: DataFrame) -> DataFrame:
    """Return one row per document and non-singleton ``bucket``, with the bucket's ``size``."""
    members = canonical_docs.select(
        *_METADATA_COLUMNS, explode("bands").alias("bucket")
    )
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    return Lookup(bucket_sizes.filter("size > 1"), ["bucket"]).join(members)


def _find_links(
    members: DataFrame,
    ngram_sets: DataFrame,
    threshold: float,
    cell_docs: int,
    core_radius: float,
) -> DataFrame:
    """Return each linked document's link count (``partners``) and ``parent`` per tile or core."""
    has_oversized_buckets = not members.filter(col("size") > cell_docs).isEmpty()
    if has_oversized_buckets:
        members = materialise(
            prune_unmatchable_documents(members, ngram_sets, cell_docs, threshold)
        )
    primary_buckets = materialise(_assign_primary_buckets(members))
    if has_oversized_buckets:
        primary_buckets = materialise(
            split_dense_cores(primary_buckets, ngram_sets, cell_docs, core_radius)
        )
    cells = _split_buckets_into_cells(primary_buckets, cell_docs)
    tiled = ngram_sets.join(
        cells.join(_build_tiles(members, cells), "cell"), DOCUMENT_KEY
    ).select(
        least("cell", "other").alias("left"),
        greatest("cell", "other").alias("right"),
        *_TILE_COLUMNS,
    )
    links = map_groups(
        tiled, ["left", "right"], partial(_compare_tile, threshold), _LINKS_SCHEMA
    )
    return materialise(
        links.union(build_core_links(primary_buckets))
        if has_oversized_buckets
        else links
    )


def _assign_primary_buckets(members: DataFrame) -> DataFrame:
    """Assign each document a primary bucket (``home``): the largest containing it or a neighbour.

    Any assignment covers all candidate pairs. This one co-locates a group of near-duplicates with
    its outliers, each of which would otherwise need its own tile with the rest of the group.
    """
    max_per_doc = members.groupBy(DOCUMENT_KEY).agg(
        F.max(struct("size", "bucket")).alias("home")
    )
    max_per_bucket = (
        members.join(max_per_doc, DOCUMENT_KEY)
        .groupBy("bucket")
        .agg(F.max("home").alias("home"))
    )
    return (
        Lookup(max_per_bucket, ["bucket"])
        .join(members)
        .groupBy(_METADATA_COLUMNS)
        .agg(F.max("home")["bucket"].alias("home"), F.sum("size").alias("centrality"))
        .withColumn("is_core", lit(False))
    )


def _split_buckets_into_cells(primary_buckets: DataFrame, cell_docs: int) -> DataFrame:
    n_cells = ceil(
        greatest(count("*") / cell_docs, F.sum("n_ngrams") / _NGRAMS_PER_CELL)
    )
    cell_counts = Lookup(
        primary_buckets.groupBy("home").agg(n_cells.alias("parts")).filter("parts > 1"),
        ["home"],
    )
    cell = xxhash64("home", pmod(xxhash64("doc_id"), "parts"))
    return cell_counts.join(primary_buckets, "left").withColumn("cell", cell)


def _build_tiles(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the (``cell``, ``other``) pairs that share a bucket, excluding pairs within a core."""
    member_cells = members.select(*DOCUMENT_KEY, "bucket").join(cells, DOCUMENT_KEY)
    bucket_cells = materialise(
        member_cells.select("bucket", "home", "is_core", "cell").distinct()
    )
    other_cells = bucket_cells.selectExpr(
        "bucket", "home AS other_home", "cell AS other"
    )
    return (
        bucket_cells.join(other_cells.drop("other").distinct(), "bucket")
        .filter("NOT is_core OR home != other_home")
        .join(other_cells, ["bucket", "other_home"])
        .select("cell", "other")
        .distinct()
    )


def _extract_ngrams(n: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    ngram_sets = [
        ngrams.view(np.int64) for ngrams in compute_ngram_sets(batch["text"], n)
    ]
    yield {"doc_id": batch["doc_id"], "version": batch["version"], "ngrams": ngram_sets}


def _compare_tile(threshold: float, tile: pa.Table) -> Iterator[Columns]:
    rows_by_cell: dict[int, dict[bytes, dict]] = {}
    for row, ngrams in zip(tile.drop_columns("ngrams").to_pylist(), tile["ngrams"]):
        row["ngrams"] = ngrams.values.to_numpy().view(np.uint64)
        rows_by_cell.setdefault(row["cell"], {})[row["digest"]] = row
    sides = [list(rows.values()) for rows in rows_by_cell.values()]
    ngram_sets = [[row["ngrams"] for row in side] for side in sides]
    is_linked = compute_jaccard_matrix(ngram_sets[0], ngram_sets[-1]) >= threshold
    if not is_linked.any():
        return

    rows = [row for side in sides for row in side]
    adjacency = np.zeros((len(rows), len(rows)), bool)
    adjacency[: len(ngram_sets[0]), -len(ngram_sets[-1]) :] = is_linked
    adjacency |= adjacency.T
    ids = np.array([row["doc_id"] for row in rows])
    link_counts = adjacency @ np.array([row["copies"] for row in rows])
    linked_indices = np.flatnonzero(link_counts)
    yield {
        "digest": [rows[index]["digest"] for index in linked_indices],
        "doc_id": ids[linked_indices],
        "partners": link_counts[linked_indices],
        "parent": _label_components(adjacency, ids)[linked_indices],
    }


def _label_components(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Label each node with the minimum id in its component, using breadth-first search."""
    labels = ids.copy()
    unvisited = adjacency.any(axis=1)
    for root in np.argsort(ids):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = ids[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _summarise_duplicate_sets(
    duplicate_groups: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the cluster, link count and minimum id of each n-gram set with duplicates or links."""
    edges = links.filter("parent < doc_id").withColumnRenamed("doc_id", "node")
    roots = find_connected_components(edges).withColumnRenamed("node", "copy_of")
    return (
        duplicate_groups.selectExpr("digest", "copy_of", "copies - 1 AS partners")
        .union(links.select("digest", "doc_id", "partners"))
        .groupBy("digest", "copy_of")
        .agg(F.sum("partners").alias("n_links"))
        .join(roots, "copy_of", "left")
        .select(
            "digest",
            "copy_of",
            "n_links",
            coalesce("parent", "copy_of").alias("class_id"),
        )
    )
