"""Tests for parsing strings into typed values. All malformed inputs are synthetic."""

from __future__ import annotations

import random
import re
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col

from lakeward import MappingError
from lakeward.functions.conversion import parse_as_type, to_raw_value
from lakeward.functions.text import clean_array
from lakeward.functions.times import parse_timestamp, truncate_to_hour
from lakeward.mapping import ColumnType
from lakeward.session import create_report_df
from tests.helpers import collect_rows

INF = float("inf")
SAMPLE_TIMESTAMP = datetime(2021, 3, 4, 5, 6, 7)
ZONED_TIMESTAMP_FORMAT = "YYYY-MM-dd'T'HH:mm:ss.SSSZZ"


def make_temporal_type(kind: str, pattern: str) -> ColumnType:
    return ColumnType(kind, format=pattern)


def unreadable(*texts: str) -> dict[str, None]:
    return dict.fromkeys(texts)


CAST_CASES = {
    ColumnType("tinyint"): {"12": 12, " 12\t": 12, "+007": 7, "-128": -128}
    | unreadable(
        "128", "1.5", "1.", "1e2", "0x1F", "1_0", "", " ", "-", "٣", "\x015", "5\xa0"
    ),
    ColumnType("smallint"): {"32767": 32767, "-32769": None},
    ColumnType("integer"): {"-2147483648": -(2**31), "2147483648": None},
    ColumnType("bigint"): {
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "0" * 40 + "1": 1,
    },
    ColumnType("double"): {
        "1e2": 100.0,
        ".5": 0.5,
        "8.": 8.0,
        "NaN": "NaN",
        " -Infinity ": -INF,
    }
    | {"1e999": INF}
    | unreadable("1,5", "1d", "inf", "nan", "0x1p3", ".", "e5"),
    ColumnType("float"): {"16777217": 16777216.0, "1e39": INF, "1f": None},
    ColumnType("boolean"): {
        "TRUE": True,
        "t": True,
        "1": True,
        "False": False,
        "0": False,
    }
    | unreadable("yes", "si", " true", "", "01"),
    ColumnType("decimal", 5, 2): {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " 2e2 ": Decimal(200),
        "0e99": Decimal(0),
        "1e-999999999": Decimal(0),
    }
    | unreadable("999.995", "1234.5", "1e2147483647", "NaN", "1,5", "٣"),
    ColumnType("decimal", 18, 2, "sap"): {
        "1.234,56": Decimal("1234.56"),
        "1.234,56-": Decimal("-1234.56"),
        " 12,5 -": Decimal("-12.5"),
        "-7": Decimal(-7),
        "1.5": Decimal(15),
    }
    | unreadable("1,5- ", "-", "", "-5-", "1,2,3", "99.999.999.999.999.999,00"),
    ColumnType("varchar", 3): {
        "abcdef": "abc",
        " a": " a",
        "": "",
        "🚚🚚🚚🚚": "🚚🚚🚚",
    },
    ColumnType("char", 3): {"abcdef": "abc", "a": "a  ", "": "   ", "🚚": "🚚  "},
    ColumnType("timestamp"): {
        "20210304 05.06.07": SAMPLE_TIMESTAMP,
        "20210314 02.30.00": datetime(2021, 3, 14, 2, 30),
    }
    | unreadable(
        "20210304", "20210304 24.00.00", "20210304 05.06.60", "20210304 05.06.07 "
    ),
    ColumnType("date"): {"20201231": date(2020, 12, 31), "15821010": date(1582, 10, 10)}
    | unreadable(
        "20210230", "00000000", "00000101", "19000229", " 20210304", "20210304\n"
    ),
    make_temporal_type("date", "d/M/YYYY"): {
        "4/3/2021": SAMPLE_TIMESTAMP.date(),
        "04/03/2021": SAMPLE_TIMESTAMP.date(),
    }
    | unreadable("4/13/2021", "0/3/2021", "004/3/2021", "4/3/21"),
    make_temporal_type("date", "dd-MMM-YYYY"): {
        "04-mAR-2021": SAMPLE_TIMESTAMP.date(),
        "04-March-2021": None,
    },
    make_temporal_type("date", "EEEE, MMMM d, yyyy"): {
        "Thursday, March 4, 2021": SAMPLE_TIMESTAMP.date()
    },
    make_temporal_type("date", "dd.MM.yy"): {
        "01.02.85": date(1985, 2, 1),
        "01.02.49": date(2049, 2, 1),
    },
    make_temporal_type("date", "YYYYDDD"): {"2020366": date(2020, 12, 31)}
    | unreadable("2021366", "2021000"),
    make_temporal_type("date", "YYYYMMdd HH.mm.ss"): {
        "20210304 23.59.59": SAMPLE_TIMESTAMP.date(),
        "20210304 24.00.00": None,
    },
    make_temporal_type("date", "YYYYMMddHHZ"): {"2021030423-0200": date(2021, 3, 5)},
    make_temporal_type("timestamp", ZONED_TIMESTAMP_FORMAT): {
        "2021-03-04T05:06:07.000Z": SAMPLE_TIMESTAMP,
        "2021-03-04T10:36:07.250+05:30": SAMPLE_TIMESTAMP + timedelta(milliseconds=250),
        "2021-03-03T11:06:07.000-18:00": SAMPLE_TIMESTAMP,
    }
    | unreadable(
        "2021-03-04T05:06:07.000+18:01",
        "2021-03-04T05:06:07.000+0100",
        "2021-03-04T05:06:07.00Z",
        "0001-01-01T00:00:00.000+01:00",
        "9999-12-31T23:59:59.000-01:00",
    ),
    make_temporal_type("timestamp", "yyyyMMddHHmmssSSS"): {
        "20210304050607000": SAMPLE_TIMESTAMP
    },
    make_temporal_type("timestamp", "M/d/YYYY h:mm a"): {
        "3/4/2021 12:05 AM": datetime(2021, 3, 4, 0, 5),
        "3/4/2021 1:05 pm": datetime(2021, 3, 4, 13, 5),
    },
    make_temporal_type("timestamp", "YYYYMMdd H 'o''clock' ZZZ"): {
        "20210704 9 o'clock Europe/Rome": datetime(2021, 7, 4, 7),
        "20210704 9 o'clock Nowhere/Town": None,
    },
    make_temporal_type("timestamp", "unixtime"): {
        "1614834367": SAMPLE_TIMESTAMP,
        " 1.614834367e9 ": SAMPLE_TIMESTAMP,
        "1614834367.1236": SAMPLE_TIMESTAMP + timedelta(milliseconds=124),
        "-62135596800": datetime.min,
    }
    | unreadable("1e300", "x", "NaN", "253402300800", "-62135596800.001"),
    make_temporal_type("timestamp", "unixtime_ms"): {
        "1614834367999": SAMPLE_TIMESTAMP,
        "-1500": datetime(1969, 12, 31, 23, 59, 59),
    }
    | unreadable("1.5", "1e3", "253402300800000", str(-(2**63))),
}


def cast_strings(spark, column_type: ColumnType, texts) -> dict:
    df = create_report_df(spark, ([text] for text in texts), "text string").repartition(
        1
    )
    return dict(
        collect_rows(df.select("text", parse_as_type(col("text"), column_type)))
    )


@pytest.mark.parametrize(
    "column_type", CAST_CASES, ids=lambda dtype: f"{dtype.kind} {dtype.format or ''}"
)
def test_parses_declared_type_regardless_of_session_config(spark, setting, column_type):
    expected = CAST_CASES[column_type] | {None: None}
    assert cast_strings(spark, column_type, expected) == expected

    setting("spark.sql.ansi.enabled", False)
    setting("spark.sql.session.timeZone", "America/New_York")
    setting("spark.sql.legacy.timeParserPolicy", "EXCEPTION")
    assert cast_strings(spark, column_type, expected) == expected


def plain_decimal(text: str) -> Decimal | None:
    if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII):
        return None
    value = Decimal(text)
    if value.copy_abs() >= Decimal("9999.995"):
        return None
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=50))


def sap_decimal(text: str) -> Decimal | None:
    signed = "-" + text[:-1].strip() if text.endswith("-") else text
    return plain_decimal(signed.replace(".", "").replace(",", "."))


@pytest.mark.parametrize("style, model", [(None, plain_decimal), ("sap", sap_decimal)])
def test_decimal_parsing_matches_python_decimal_on_random_input(spark, style, model):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("00159995.,-+e ", k=rng.randint(1, 8)))
        for _ in range(20_000)
    }
    expected = {text: model(text) for text in texts}
    assert cast_strings(spark, ColumnType("decimal", 6, 2, style), texts) == expected


def test_zoned_timestamp_parsing_matches_strptime_on_random_input(spark):
    def parse_with_strptime(text: str) -> datetime | None:
        try:
            timestamp = datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f%z")
            has_valid_offset = abs(timestamp.utcoffset()) <= timedelta(hours=18)
            return (
                timestamp.astimezone(UTC).replace(tzinfo=None)
                if has_valid_offset
                else None
            )
        except (ValueError, OverflowError):
            return None

    rng = random.Random(2)
    template = "{:04}-{:02}-{:02}T{:02}:{:02}:{:02}.{:03}{sign}{:02}:{:02}"
    limits = (10_000, 14, 33, 25, 61, 61, 1000, 20, 61)
    texts = [
        template.format(*map(rng.randrange, limits), sign=rng.choice("+-"))
        for _ in range(5000)
    ]
    expected = {text: parse_with_strptime(text) for text in texts}
    assert (
        cast_strings(
            spark, make_temporal_type("timestamp", ZONED_TIMESTAMP_FORMAT), texts
        )
        == expected
    )


@pytest.mark.parametrize(
    "column_type", CAST_CASES, ids=lambda dtype: f"{dtype.kind} {dtype.format or ''}"
)
def test_values_round_trip_through_raw_format(spark, setting, column_type):
    setting("spark.sql.session.timeZone", "America/New_York")
    input_df = create_report_df(
        spark, ([text] for text in CAST_CASES[column_type]), "text string"
    )
    parsed_df = input_df.select(parse_as_type(col("text"), column_type).alias("value"))
    serialized_df = parsed_df.select(
        to_raw_value(col("value"), column_type).cast("string").alias("text")
    )
    assert collect_rows(
        serialized_df.select(parse_as_type(col("text"), column_type))
    ) == collect_rows(parsed_df)


@pytest.mark.parametrize(
    "pattern", ["xxxx-ww", "YYYY-MM-dd z", "YYYY'T", "--", "dd.dd", "MMMMM"]
)
def test_rejects_unsupported_pattern_before_reading_rows(spark, pattern):
    with pytest.raises(MappingError):
        parse_timestamp(col("text"), pattern)


def test_array_elements_are_cleaned_then_padded_or_truncated_and_empty_array_is_null(
    spark,
):
    df = create_report_df(
        spark, [[["#alpha", None, "#", "b"]], [[]], [None]], "tags array<string>"
    )
    parsed_tags = parse_as_type(
        clean_array(col("tags"), "#"), ColumnType("array<char>", 3)
    )
    assert collect_rows(df.select(parsed_tags)) == [
        (("alp", None, "   ", "b  "),),
        (None,),
        (None,),
    ]


def test_truncate_to_hour_ignores_session_timezone_dst_gap(spark, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    df = create_report_df(spark, [[datetime(2021, 3, 14, 2, 30)]], "at timestamp_ntz")
    assert collect_rows(df.select(truncate_to_hour(col("at")))) == [
        (datetime(2021, 3, 14, 2),)
    ]
