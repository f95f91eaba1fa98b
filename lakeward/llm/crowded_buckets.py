"""Two exact optimisations that avoid all-pairs comparison in oversized MinHash buckets.

A bucket becomes oversized when many documents either share a passage or are true near-duplicates.
Both optimisations run in time linear in the number of n-grams, and neither changes any link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    struct,
    xxhash64,
)

from lakeward.operators.joins import Lookup

# The version is a hash of the text that distinguishes rows with the same id.
DOCUMENT_KEY = ["doc_id", "version"]

_ROUNDING_MARGIN = 1e-9


def prune_unmatchable_documents(
    members: DataFrame, ngram_sets: DataFrame, max_bucket_size: int, threshold: float
) -> DataFrame:
    """Remove documents that cannot have a match from buckets larger than ``max_bucket_size``.

    A document's similarity to any other is at most the fraction of its n-grams that are not unique.
    """
    is_oversized = col("size") > max_bucket_size
    candidates = ngram_sets.join(
        members.filter(is_oversized).select(DOCUMENT_KEY).distinct(), DOCUMENT_KEY
    )
    doc_columns = [*DOCUMENT_KEY, "n_ngrams"]
    unmatchable_docs = (
        candidates.select(
            *DOCUMENT_KEY, size("ngrams").alias("n_ngrams"), explode("ngrams")
        )
        .groupBy("col")
        .agg(
            count("*").alias("owners"),
            *(F.min(name).alias(name) for name in doc_columns),
        )
        .filter("owners = 1")
        .groupBy(doc_columns)
        .count()
        .filter(1 - col("count") / col("n_ngrams") < threshold - _ROUNDING_MARGIN)
    )
    remaining = members.filter(is_oversized).join(
        unmatchable_docs, DOCUMENT_KEY, "left_anti"
    )
    return remaining.unionByName(members.filter(~is_oversized))


def split_dense_cores(
    primary_buckets: DataFrame,
    ngram_sets: DataFrame,
    max_bucket_size: int,
    radius: float,
) -> DataFrame:
    """Split the *core* of each primary bucket larger than ``max_bucket_size`` into its own bucket.

    The core, flagged ``is_core``, is all documents within Jaccard distance ``radius`` of the
    bucket's most central document. By the triangle inequality, any two documents in a core are
    within twice that radius of each other.
    """
    central_doc = F.max(struct("centrality", *DOCUMENT_KEY))
    centres = (
        primary_buckets.groupBy("home")
        .agg(
            count("*").alias("size"),
            *(central_doc[name].alias(name) for name in DOCUMENT_KEY),
        )
        .filter(col("size") > max_bucket_size)
        .join(ngram_sets, DOCUMENT_KEY)
        .select("home", col("ngrams").alias("centre"))
        .distinct()
    )
    intersection_size = size(array_intersect("ngrams", "centre"))
    similarity = intersection_size / (
        size("ngrams") + size("centre") - intersection_size
    )
    is_core = coalesce(similarity > 1 - radius + _ROUNDING_MARGIN, lit(False))
    return (
        Lookup(centres, ["home"])
        .join(
            primary_buckets.join(
                ngram_sets.select(*DOCUMENT_KEY, "ngrams"), DOCUMENT_KEY
            ),
            "left",
        )
        .withColumn("is_core", is_core)
        .withColumn("home", xxhash64("home", "is_core"))
        .select(primary_buckets.columns)
        .distinct()
    )


def build_core_links(primary_buckets: DataFrame) -> DataFrame:
    """Return each core document's link count (``partners``) and its core's min id (``parent``)."""
    cores = primary_buckets.filter("is_core")
    core_stats = cores.groupBy("home").agg(
        F.sum("copies").alias("size"), F.min("doc_id").alias("least")
    )
    return (
        Lookup(core_stats, ["home"])
        .join(cores)
        .selectExpr("digest", "doc_id", "size - copies AS partners", "least AS parent")
    )
