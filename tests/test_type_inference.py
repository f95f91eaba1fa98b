"""Compare type inference on canonicalized values with per-value parsing, using synthetic data."""

from __future__ import annotations

import random
from datetime import datetime

from pyspark.sql.functions import col, lit, when

from lakeward.profiling import type_inference
from lakeward.session import create_report_df
from tests.helpers import assert_rows_equal, collect_rows

EDGE_CASE_VALUES = [
    *(
        None,
        "",
        " ",
        "0",
        "1",
        "2",
        "00",
        "-1",
        "1-",
        "+1",
        ".",
        "-,",
        "1.234,56-",
        "1e3",
        "1E400",
    ),
    *(
        "t",
        "F",
        "TRUE",
        "true ",
        "truer",
        "NaN",
        "NaN ",
        "Infinity\n",
        "-Infinity",
        "é",
        "a1e5",
    ),
    *(
        "[1]",
        " [] ",
        "{}",
        "x.25",
        "20240229",
        "20230229",
        "00000101",
        "2024-02-29",
        "2023-02-29",
    ),
    *(
        "29.02.2024",
        "31.04.2024",
        "13/1/2024",
        "1/13/2024",
        "01-Feb-2024",
        "20240229 23.59.59",
    ),
    *(
        "2024-02-29T10:00:00Z",
        "1622505600",
        " 1622505600.5 ",
        "1.6225056e9",
        "1622505600000",
    ),
    *(
        "1559260799",
        "1559260800",
        "1685750400",
        "1685750401",
        "1685750400999",
        "1685750401000",
    ),
    *(
        "9" * 16 + ".999",
        "9223372036854775807",
        "9223372036854775808",
        "0" * 20 + "1622505600",
    ),
    *(digit * length for digit in "0189" for length in range(15, 21)),
]


def test_canonicalization_preserves_parseable_types(spark):
    rng = random.Random(0)
    random_chars = (
        rng.choices("0011223456789.,-e", k=rng.randint(1, 20)) for _ in range(2000)
    )
    texts = [*EDGE_CASE_VALUES, *map("".join, random_chars)]
    arrival_times = (datetime(2021, 6, 1), datetime(1970, 1, 1), None)
    rows = [
        (f"{i} {ts}", text, False, ts)
        for i, text in enumerate(texts)
        for ts in arrival_times
    ]
    schema = "field string, text string, is_first boolean, arrived_at timestamp_ntz"
    df = create_report_df(spark, rows, schema)
    type_bitmask = sum(
        when(type_inference._can_parse(candidate), 2**bit).otherwise(0)
        for bit, candidate in enumerate(type_inference._CANDIDATE_TYPES)
    )
    expected_df = df.select(
        "field", type_bitmask, col("text").rlike("[0-9][eE][+-]?[0-9]"), lit(2)
    )
    counts_df = type_inference._count_by_traits(df.union(df))
    assert_rows_equal(
        counts_df.select("field", "read_by", "is_scientific", "count"),
        collect_rows(expected_df),
    )


def test_canonicalization_reduces_cardinality_of_ids_amounts_and_names(spark):
    df = spark.range(10_000, 20_000).selectExpr(
        "explode(array(string(id), id || ',50-', '17000000000000' || id, 'name ' || id)) AS text"
    )
    assert (
        df.select(type_inference._canonicalize_value(col("text"))).distinct().count()
        == 4
    )
