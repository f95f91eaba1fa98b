"""Predefined jobs that each apply one operator to the full tables of a corpus directory.

Each job returns a compact per-row report, with hashes in place of the texts and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
)

from lakeward import storage
from lakeward.errors import LakewardError
from lakeward.llm import chat_template, quality
from lakeward.llm.boosted_trees import Forest
from lakeward.llm.chat_windows import format_conversations
from lakeward.llm.decontamination import find_benchmark_overlap
from lakeward.llm.html_extraction import extract_main_text
from lakeward.llm.jaccard_join import jaccard_self_join
from lakeward.llm.packing import pack_pieces
from lakeward.llm.pivot_search import quantise, top_k_inner_products
from lakeward.llm.secret_rules import BASE_RULES, REPORT_RULES
from lakeward.llm.secret_scan import scan_secrets
from lakeward.llm.spans import sum_span_lengths
from lakeward.llm.suffix_dedup import remove_repeated_passages
from lakeward.llm.token_counts import count_tokens
from lakeward.llm.tokenisation import tokenise_into_pieces

SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise LakewardError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report the removals per document."""
    return remove_repeated_passages(
        read_table(spark, folder, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def unigram_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document, using a SentencePiece vocabulary as a unigram model."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return count_tokens(read_table(spark, folder, "documents"), model_path)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_on_corpus_labels(docs: DataFrame, folder: str) -> Forest:
    """Train a quality classifier on the corpus labels, excluding the holdout set."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return quality.train_classifier(docs, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.score_quality(docs, train_on_corpus_labels(docs, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= quality.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantised inner product."""
    vector = quantise(col("embedding"), scale=64).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector)
    return top_k_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report per document how many words benchmark 10-grams cover and which items match."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, items, window_words=10).select(
        "doc_id",
        "n_words",
        sum_span_lengths(col("word_spans")).alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("word_spans") > 0).alias("contaminated"),
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise documents into pieces of byte-level BPE ids, each with a checksum of its ids."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = tokenise_into_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, end_id=0)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a 2048-token training sequence."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def secret_findings(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Report secret counts and spans per document. Pass a ``ledger`` to reuse earlier scans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scanned = scan_secrets(
        docs, ledger or storage.create_app_scratch_folder(spark, "ledger"), REPORT_RULES
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(kinds: list[str]) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings([kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def chat_round_trip(turns: DataFrame, budget: int = SEQUENCE_TOKENS) -> DataFrame:
    """Format conversations, then hash the turns and loss targets parsed back from the output.

    Each hash covers a whole conversation, so this audit, unlike the formatting, requires each
    conversation's text to fit in one row.
    """
    text = col("text")
    new_turns = F.filter(
        chat_template.parse_turns(text), lambda _, i: i >= col("n_repeated")
    )
    lines = transform(
        new_turns, lambda x: concat_ws("\n", x["role"], x["text"], lit(""))
    )
    targets = transform(
        "loss_spans", lambda x: substring(text, x["start"] + 1, x["end"] - x["start"])
    )
    windows = format_conversations(turns, budget).select(
        "conv_id",
        "first_token",
        lines.alias("lines"),
        chat_template.unescape(array_join(targets, "")).alias("loss"),
        length(text).alias("chars"),
    )
    conversations = windows.groupBy("conv_id").agg(
        sort_array(collect_list(struct("first_token", "lines", "loss"))).alias(
            "windows"
        ),
        F.sum("chars").alias("formatted_chars"),
    )
    all_lines = flatten("windows.lines")
    loss_text = array_join("windows.loss", "")
    return conversations.select(
        "conv_id",
        size(all_lines).cast("long").alias("n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        size("windows").cast("long").alias("n_windows"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing the site template."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and links (Jaccard 0.8, five-word shingles)."""
    return jaccard_self_join(read_table(spark, folder, "documents"), n=5, threshold=0.8)
