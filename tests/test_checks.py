"""Tests for declared data quality checks against counts computed in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lakeward.operators import checks
from lakeward.session import create_report_df
from tests.helpers import assert_rows_equal, items_mapping, get_executed_plan

MONTHLY_PARTITIONS = ["year", "month"]


def make_mapping(key: str, required: str):
    columns = [
        {
            "new_name": name,
            "data_type": "bigint",
            "key": name in key,
            "nullable": name not in required,
        }
        for name in "ab"
    ]
    return items_mapping(columns=columns)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(10)
    values = [None, None, 0, 0, 0, *range(1, 12)]
    return [
        (*rng.choices(values, k=2), "2021", rng.choice(["01", "02"])) for _ in range(80)
    ]


@pytest.fixture
def table(spark, rows):
    return create_report_df(
        spark, rows, "a bigint, b bigint, year string, month string"
    )


@pytest.mark.parametrize("key", ["a", "ab"])
def test_single_key_ignores_nulls_and_composite_key_groups_them(table, rows, key):
    expected = []
    for month in ("01", "02"):
        month_rows = [row for row in rows if row[3] == month]
        key_counts = Counter(row[: len(key)] for row in month_rows)
        num_duplicate_keys = sum(
            count > 1 for value, count in key_counts.items() if value != (None,)
        )
        check_type = "unique" if key == "a" else "unique_combination"
        expected.append(
            (month, check_type, ",".join(key), num_duplicate_keys, len(month_rows))
        )
        expected.append(
            (
                month,
                "not_null",
                "b",
                sum(row[1] is None for row in month_rows),
                len(month_rows),
            )
        )
    report_df = checks.build_check_report(
        table, make_mapping(key, required="b"), by=MONTHLY_PARTITIONS
    )
    assert_rows_equal(report_df.drop("table_name", "year", "passed"), expected)
    assert (
        get_executed_plan(report_df).split("Initial Plan")[0].count("LocalTableScan")
        == 1
    )


def test_reports_row_once_per_null_required_column(table, rows):
    expected = [
        (name, *row) for row in rows for name, value in zip("ab", row) if value is None
    ]
    assert_rows_equal(checks.check_not_null(table, ["a", "b"]), expected)


def test_mapping_without_constraints_returns_empty_reports(table):
    mapping = make_mapping(key="", required="")
    assert_rows_equal(checks.build_check_report(table, mapping), [])
    assert_rows_equal(checks.check_not_null(table, mapping.required), [])
    assert_rows_equal(checks.build_raw_null_report(table, mapping), [])
