"""Tests for splitting lines into raw fields. All malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from dataclasses import replace

import pytest

from lakeward import MappingError
from lakeward.functions.json_text import json_array_sql
from lakeward.session import create_report_df
from lakeward.sources.fields import split_fields
from tests.helpers import items_mapping, get_executed_plan, collect_rows

DELIMITED = replace(items_mapping().raw, fields=("col1", "col2", "col3"))
JSON = replace(DELIMITED, is_json=True, fields=("id", "a.b"))


def split(spark, raw_table, lines) -> dict:
    lines_df = create_report_df(
        spark, ([line, line] for line in lines), "line string, source string"
    )
    return {
        source: tuple(fields)
        for *fields, source in collect_rows(split_fields(lines_df, raw_table))
    }


def test_delimited_split_pads_missing_fields_drops_extras_and_keeps_quotes(spark):
    expected = {
        "1|2|3|4|5": ("1", "2", "3"),
        "1": ("1", None, None),
        "": ("", None, None),
        "|\\N|": ("", None, ""),
        '"a|b"| \\N': ('"a', 'b"', " \\N"),
    }
    assert split(spark, DELIMITED, expected) == expected


@pytest.mark.parametrize(
    "delimiter", [".", "\t", "\\", "$", "'", "||", "§", "\x01", "${x}"]
)
def test_delimiter_is_treated_as_literal(spark, delimiter):
    line = delimiter.join("abc")
    assert split(spark, replace(DELIMITED, delimiter=delimiter), [line]) == {
        line: ("a", "b", "c")
    }


def test_json_keys_are_case_insensitive_and_duplicates_use_last_value(spark):
    expected = {
        '{"ID": 1, "A.B": " x\\n\\u00e9"}': ("1", " x\né"),
        '{"id": 1, "Id": 2, "id": 3}': ("3", None),
        '{"id": 1, "ID": null}': (None, None),
        '{"a": {"b": 1, "id": 2}}': (None, None),
        ' {"id": true, "a.b": [1, {"c": null}]} ': ("true", '[1,{"c":null}]'),
        f'{{"id": {"7" * 2000}}}': ("7" * 2000, None),
        '{"id": -0}': ("-0", None),
        "{}": (None, None),
    }
    assert split(spark, JSON, expected) == {
        line: (*row, False) for line, row in expected.items()
    }


def test_json_numbers_exceeding_double_precision_are_preserved(spark):
    expected = {
        '{"id": 1234567890123456.78, "a.b": "\\": 1.5"}': (
            "1234567890123456.78",
            '": 1.5',
        ),
        '{"a.b": {"x": 45.123456789012344}, "id": 1e400}': (
            "1e400",
            '{"x":45.123456789012344}',
        ),
        f'{{"a.b": "{"x:" * 20_000}", "id": -0.00499999999999999999999}}': (
            "-0.00499999999999999999999",
            "x:" * 20_000,
        ),
    }
    assert split(spark, JSON, expected) == {
        line: (*row, False) for line, row in expected.items()
    }


def test_json_number_formatting_is_preserved_regardless_of_other_fields(spark):
    numbers = ("12345678.5", "1.50", "1e3", "0.0001", "-0", "-7")
    json_array = f'[{",".join(numbers)}]'
    expected = {
        '{"id": 1.50}': ("1.50", None),
        '{"id": 1.50, "a.b": -0}': ("1.50", "-0"),
        f'{{"a.b": {json_array}, "id": "2.50"}}': ("2.50", json_array),
    }
    assert split(spark, JSON, expected) == {
        line: (*row, False) for line, row in expected.items()
    }
    text_df = create_report_df(spark, [[json_array]], "text string")
    assert collect_rows(text_df.selectExpr(json_array_sql("text"))) == [(numbers,)]
    malformed_lines = [
        "{1.5: 2}",
        '{"id": 01.5}',
        '{"id": 1.}',
        '{"id": 1.5.5}',
        '{"id": +1.5}',
    ]
    assert split(spark, JSON, malformed_lines) == dict.fromkeys(
        malformed_lines, (None, None, True)
    )


def test_flags_lines_that_are_not_a_single_json_object(spark):
    lines = [
        *(
            "",
            " ",
            "text",
            "null",
            "12",
            '"id"',
            "[]",
            '[{"id": 1}]',
            '{"id": 1',
            '{"id": 1,}',
        ),
        *(
            "{'id': 1}",
            '{"id": NaN}',
            '{"id": 01}',
            '{"id": "\t"}',
            '{"id": 1} x',
            '{"id": 1}}',
        ),
        *('{"id": 1}{"id": 2}', '{"id": 1},{"id": 2}', '{"id": 1}]', '{"id": 1},{}] x'),
    ]
    assert split(spark, JSON, lines) == dict.fromkeys(lines, (None, None, True))


def test_malformed_line_detection_matches_strict_json_parser(spark):
    def is_malformed(line: str) -> bool:
        try:
            return not isinstance(json.loads(line), dict)
        except ValueError:
            return True

    def mutate(line: str) -> str:
        position = rng.randrange(len(line) + 1)
        return (
            line[:position]
            + rng.choice(["{", "}", "[", "]", '"', ",", ":", "1", " ", ""])
            + line[position + rng.randint(0, 1) :]
        )

    rng = random.Random(3)
    valid_line = '{"id":1,"t":[1,{"u":[]}],"s":"x","o":{"p":null}}'
    lines = {mutate(mutate(valid_line)) for _ in range(8000)}
    malformed_flags = {
        line: fields[-1] for line, fields in split(spark, JSON, lines).items()
    }
    assert malformed_flags == {line: is_malformed(line) for line in lines}


def test_array_field_requires_a_single_json_array(spark):
    expected = {' ["a", null, 1, {"b": []}] ': ("a", None, "1", '{"b":[]}'), "[]": ()}
    expected |= dict.fromkeys(
        [None, "", "a", '"a"', "{}", "[1", "[1] x", "[1],[2]", "[1],[]]"]
    )
    text_df = create_report_df(spark, ([text] for text in expected), "text string")
    assert (
        dict(collect_rows(text_df.selectExpr("text", json_array_sql("text"))))
        == expected
    )


def test_filtering_on_fields_does_not_reparse_json(spark):
    lines_df = spark.range(3).selectExpr("string(id) AS line")
    fields_df = split_fields(lines_df, JSON)
    filtered_df = fields_df.filter("id > '1' AND `a.b` IS NULL AND NOT is_bad")
    assert get_executed_plan(filtered_df).count("from_json") == get_executed_plan(
        fields_df
    ).count("from_json")


def test_input_without_line_column_requires_all_fields(spark):
    with pytest.raises(MappingError, match="col3"):
        split_fields(spark.sql("SELECT 'a' AS col1, 'b' AS col2"), DELIMITED)
