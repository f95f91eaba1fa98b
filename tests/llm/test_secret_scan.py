"""Tests for secret scanning against a Python regex reference. All credentials are fake."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace

from lakeward.llm.secret_rules import BASE_RULES, DEFAULT_RULES
from lakeward.llm.secret_scan import read_ledger, redact_secrets, scan_secrets
from tests.helpers import assert_rows_equal, get_executed_plan, stored_files
from tests.llm.helpers import documents, table

HEX = "0123456789abcdef"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def brute_force(text: str | None, rules=DEFAULT_RULES) -> tuple:
    findings = [
        (
            match.start(0 if rule.whole_match else rule.group),
            rule_index,
            rule.kind,
            match.end(),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(findings))


def test_findings_have_exact_offsets_for_every_row(spark, tmp_path):
    texts = [
        f'𝔘é API_Key" = "{HEX}" and {FAKE_ACCESS_KEY}, {HEX[1:]} {FAKE_ACCESS_KEY[:17]}',
        "token=secret: hidden_by_the_failed_match password:12345678901 passwd:123456789012",
        f"db://me:madeup@host ghp_{'x' * 36} xoxb-{'1-' * 10}",
        f"eyJh{'x' * 8}.eyJ{'x' * 8}.{'x' * 8}",
        "-----BEGIN PRIVATE KEY-----\nmade up\n-----END PRIVATE KEY-----",
        f"é {HEX}" * 20_000,
        "to\u212aen = not_ascii_so_no_match",
        None,
        "",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        *((i, HEX) for i in range(10, 90)),
    ]
    docs_df = documents(spark, rows)
    scanned_df = scan_secrets(
        docs_df.withColumn("findings", docs_df["path"]), str(tmp_path)
    )
    assert scanned_df.columns == [*docs_df.columns, "findings"]
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(scanned_df))
    actual = [
        (row.doc_id, tuple(map(tuple, row.findings))) for row in scanned_df.collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, brute_force(text)) for doc_id, text in rows
    )
    assert {kind for _, findings in actual for kind, *_ in findings} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert dict(actual)[0] == (("assign", 15, 31), ("hex", 15, 31), ("access", 37, 57))


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    def scan(rows, rules):
        history_df = table(spark, rows, "path string, revision int, text string")
        scanned_df = scan_secrets(
            history_df, str(tmp_path), rules, path_columns=["path", "revision"]
        )
        return scanned_df.selectExpr("path", "revision", "size(findings)")

    def count_scanned_pairs() -> int:
        return (
            read_ledger(spark, str(tmp_path))
            .selectExpr("explode(rule_versions)")
            .count()
        )

    history = [("a", 1, HEX), ("a", 2, "removed again"), ("b", 1, HEX)]
    assert_rows_equal(
        scan(history, BASE_RULES), [("a", 1, 1), ("a", 2, 0), ("b", 1, 1)]
    )
    assert count_scanned_pairs() == 2 * 3

    files_before = stored_files(tmp_path)
    assert_rows_equal(scan([("moved", 3, HEX)], BASE_RULES), [("moved", 3, 1)])
    assert stored_files(tmp_path) == files_before

    stricter_rules = (*BASE_RULES[:2], replace(BASE_RULES[2], min_length=32))
    result_df = scan([*history, ("c", 1, HEX * 2)], stricter_rules)
    assert_rows_equal(result_df, [("a", 1, 0), ("a", 2, 0), ("b", 1, 0), ("c", 1, 1)])
    assert count_scanned_pairs() == 2 * 3 + 2 + 3


def test_redaction_replaces_merged_secret_spans_and_preserves_other_text(
    spark, tmp_path
):
    expected_by_input = {
        f"\ufeff𝔘 token='xx{HEX}yy{HEX}'\ufeff {FAKE_ACCESS_KEY}": "\ufeff𝔘 token='#'\ufeff #",
        f"{HEX}{FAKE_ACCESS_KEY}\ufeff": "#\ufeff",
        f"é {HEX}" * 20_000: "é #" * 20_000,
        "clean": "clean",
        "": "",
        None: None,
    }
    docs_df = documents(spark, enumerate(expected_by_input))
    docs_df = docs_df.withColumn("findings", docs_df["path"])
    redacted_df = redact_secrets(docs_df, str(tmp_path), replacement="#")
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"), enumerate(expected_by_input.values())
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert_rows_equal(scan_secrets(documents(spark, []), str(tmp_path / "new")), [])
