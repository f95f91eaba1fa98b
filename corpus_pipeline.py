"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
``labels`` and ``benchmark`` tables, and processes the full output of the previous stage. All but
the last preserve their input columns, regardless of name. Empty input always yields empty output.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lakeward import storage
from lakeward.llm.decontamination import drop_contaminated
from lakeward.llm.jaccard_join import drop_near_duplicates
from lakeward.llm.jobs import (
    SEQUENCE_TOKENS,
    read_table,
    token_pieces,
    train_on_corpus_labels,
)
from lakeward.llm.packing import pack_pieces
from lakeward.llm.quality import keep_good_documents
from lakeward.llm.runtime import materialise, staged
from lakeward.llm.secret_scan import redact_secrets


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects, scoring only the text and treating null as empty."""
    return keep_good_documents(docs, train_on_corpus_labels(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for ids whose text overlaps a benchmark item. Texts with no words never match."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``, preserving rows and nulls."""
    redacted = redact_secrets(docs, storage.create_app_scratch_folder(spark, "ledger"))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk each row's token ids and assign each chunk a position in a packed sequence.

    Null text yields only the end token.
    """
    return pack_pieces(token_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each intermediate result is staged as Parquet in the shared folder and deleted once the next
    has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ExitStack() as input_stack:
        for _, stage in intermediate_stages:
            output_stack = ExitStack()
            docs = output_stack.enter_context(staged(stage(spark, docs, sf_dir)))
            input_stack.close()
            input_stack.enter_context(output_stack)
        return materialise(final_stage(spark, docs, sf_dir))
