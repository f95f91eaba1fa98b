"""Incremental secret scanning of file history: each distinct text is scanned once per rule version.

Texts are content-addressed by their SHA-256, the *blob ID*. The *ledger* is an append-only Parquet
table recording which rule versions have scanned each blob and what they found. It stores offsets,
never the secrets. A scan appends the missing (blob, rule version) pairs, then joins the findings to
every path with that blob. Ledger rows are self-contained, so scans are safe to interrupt or rerun.

This module uses only built-in Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from lakeward import storage
from lakeward.llm.runtime import append_table
from lakeward.llm.secret_rules import DEFAULT_RULES, Rule
from lakeward.llm.spans import merge_spans, replace_spans
from lakeward.operators.joins import Lookup

_FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_LEDGER_SCHEMA = (
    "blob_id binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, kind: string, start: long, end: long>>"
)


def scan_secrets(
    versions_df: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    path_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ledger at ``ledger_path`` and return all input rows with their ``findings``.

    Each row is one version of a file: its ``text``, and ``path_columns`` such as path and revision.
    Findings have a ``kind`` and ``start`` and ``end`` offsets in code points, and are sorted by
    start, then by rule. Null text is treated as empty. Rows with null or duplicate paths are
    processed normally, and empty input gives an empty result. All columns are preserved, except
    that an existing ``findings`` column is replaced.
    """
    scanned_df = _with_findings(
        versions_df.drop("findings"), ledger_path, rules, path_columns
    )
    return scanned_df.select("row.*", "findings")


def redact_secrets(
    versions_df: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    path_columns: Sequence[str] = ("doc_id",),
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Replace secrets in ``text`` with ``replacement``, preserving all rows and columns.

    Overlapping or adjacent secrets are replaced as one span. Null text stays null.
    """
    text = col("row.text")
    findings = col("findings")
    redacted = replace_spans(text, merge_spans(findings), replacement)
    row = col("row").withField(
        "text", when(size(findings) > 0, redacted).otherwise(text)
    )
    scanned_df = _with_findings(versions_df, ledger_path, rules, path_columns)
    return scanned_df.select(row.alias("row")).select("row.*")


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row of ``blob_id``, ``rule_versions`` and ``findings`` per blob scan."""
    storage.make_folder(spark, ledger_path)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(storage.escape_glob(ledger_path))


def update_ledger(
    versions_df: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule],
    path_columns: Sequence[str],
) -> None:
    """Scan the (blob, rule version) pairs missing from the ledger and append the results.

    One representative path per blob is chosen using IDs only. That path is part of the join key
    for fetching the text, so the copies of a blob are not all shuffled to the same task.
    """
    blobs_df = versions_df.select(
        _blob_id(), xxhash64(*path_columns).alias("path"), "text"
    )
    ledger_df = read_ledger(versions_df.sparkSession, ledger_path).select(
        "blob_id", "rule_versions"
    )
    pending_rules = array_except(
        _rule_versions(rules), flatten(collect_set("rule_versions"))
    )
    pending_df = (
        blobs_df.groupBy("blob_id")
        .agg(F.min("path").alias("path"))
        .join(ledger_df, "blob_id", "left")
        .groupBy("blob_id", "path")
        .agg(pending_rules.alias("rule_versions"))
        .filter(size("rule_versions") > 0)
    )
    # Stage first so Spark knows the size and can avoid shuffling text when few blobs are new.
    with storage.staged(pending_df) as staged_df:
        if not staged_df.isEmpty():
            append_table(
                _scan_blobs(blobs_df.join(staged_df, ["blob_id", "path"]), rules),
                ledger_path,
            )


def _blob_id() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("blob_id")


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules])


def _find_matches(rule: Rule) -> Column:
    """Return the matches of ``rule``, or an empty array if it is not pending for the blob.

    Each match has the finding's length and its end offset relative to the previous match's end.
    """
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    matches = transform(
        parts,
        lambda part, index: struct(
            lit(rule.version).alias("rule_version"),
            lit(rule.kind).alias("kind"),
            index.alias("number"),
            (length(part["gap"]) + length(part["whole"])).alias("advance"),
            length(part["whole" if rule.whole_match else "secret"]).alias("length"),
            (length(part["secret"]) >= rule.min_length).alias("is_secret"),
        ),
    )
    rule_applies = array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return when(rule_applies, matches).otherwise(array())


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan blobs and return their ledger rows. Offsets are running sums of gap and match lengths."""
    matches = inline_outer(concat(*map(_find_matches, rules)))
    match_window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
    start = (col("end") - col("length")).alias("start")
    finding = when(col("is_secret"), struct("rule_version", "kind", start, "end"))
    return (
        blobs_df.select("blob_id", "rule_versions", matches)
        .repartition("blob_id")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window))
        .groupBy("blob_id", "rule_versions")
        .agg(collect_list(finding).alias("findings"))
    )


def _with_findings(
    versions_df: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule],
    path_columns: Sequence[str],
) -> DataFrame:
    """Update the ledger and return each row as a ``row`` struct with ``findings`` for ``rules``."""
    update_ledger(versions_df, ledger_path, rules, path_columns)
    sorted_findings = sort_array(collect_set(struct("start", "rule", "kind", "end")))
    findings = transform(
        sorted_findings, lambda x: struct(x["kind"], x["start"], x["end"])
    )
    blob_findings_df = (
        read_ledger(versions_df.sparkSession, ledger_path)
        .select("blob_id", inline("findings"))
        .withColumn("rule", array_position(_rule_versions(rules), col("rule_version")))
        .filter(col("rule") > 0)
        .groupBy("blob_id")
        .agg(findings.cast(_FINDINGS_TYPE).alias("findings"))
    )
    keyed_df = versions_df.select(struct("*").alias("row"), _blob_id())
    joined_df = Lookup(blob_findings_df, ["blob_id"]).join(keyed_df, "left")
    return joined_df.select("row", coalesce("findings", array()).alias("findings"))
