"""Tests for mapping definitions, their defaults, and partition specs."""

from __future__ import annotations

import json

import pytest

from lakeward import LoadOptions, MappingError, Project, SliceError, Zones
from lakeward.mapping import ColumnType
from lakeward.mapping.slices import (
    any_slice,
    as_stored,
    calendar_range,
    complete_slice,
    leading_slice,
)
from tests.helpers import ITEM_COLUMNS, items_definition, items_mapping

DAILY_PARTITION_COLUMNS = ("year", "month", "day")


def column(name: str, data_type: str = "bigint", **settings: object) -> dict:
    return {"new_name": name, "data_type": data_type, **settings}


def shop(*tables: dict) -> Project:
    return Project(Zones(), {"shop": list(tables)})


@pytest.mark.parametrize(
    "data_type, length, expected",
    [
        ("VARCHAR", None, ColumnType("varchar", 255)),
        ("array<char>", "3", ColumnType("array<char>", 3)),
        ("decimal", "", ColumnType("decimal", 18, 2)),
        ("decimal", 10.3, ColumnType("decimal", 10, 3)),
        ("decimal", 10, ColumnType("decimal", 10, 0)),
        ("double precision", None, ColumnType("double")),
        ("timestamp", "unixtime", ColumnType("timestamp", format="unixtime")),
    ],
)
def test_declared_types_are_normalised(data_type, length, expected):
    assert ColumnType.declared(data_type, length) == expected


@pytest.mark.parametrize(
    "data_type, length",
    [
        ("int", None),
        ("dec", None),
        ("char", -1),
        ("decimal", "39,2"),
        ("decimal", "2,3"),
        ("date", "unixtime"),
    ],
)
def test_invalid_types_and_lengths_are_rejected(data_type, length):
    with pytest.raises(MappingError):
        ColumnType.declared(data_type, length)


def test_names_and_locations_are_derived_from_flow_and_file_name():
    mapping = items_mapping(
        target_table="Shop_Items", source_filename="Open-Items_{{ day }}*.csv.gz"
    )
    assert (mapping.name, mapping.lake_location) == ("shop_items", "lake/shop/items")
    assert (mapping.raw.name, mapping.raw.location) == (
        "shop_open_items",
        "raw/shop/open_items",
    )


def test_blank_source_name_is_skipped_and_columns_default_to_required():
    columns = [
        column("A", key="Si"),
        {"source_name": ""},
        column("b", nullable="Y", key="no"),
    ]
    mapping = items_mapping(columns=columns)
    assert [(c.name, c.field) for c in mapping.columns] == [
        ("a", "col1"),
        ("b", "col2"),
    ]
    assert (mapping.key, mapping.required) == (["a"], ["a"])


def test_raw_table_includes_all_fields_referenced_by_formulas():
    mapping = items_mapping(
        use_source_name=True, columns=[column("a", source_name="col1 || COL4")]
    )
    assert mapping.raw.fields == ("col1", "col2", "col3", "col4")


def test_option_precedence_is_column_then_table_then_call_then_default():
    columns = [
        column("own", "date", length="d/M/YYYY"),
        column("day", "date"),
        column("at", "timestamp"),
    ]
    mapping = items_mapping(
        columns=columns, date_format="YYYY-MM-dd", where_condition="col1 <> ''"
    )
    call_options = LoadOptions(
        date_format="YYYY", datetime_format="YYYY HH", where_condition="false"
    )

    def get_formats(table):
        return [table.type_of(col).format for col in table.columns]

    assert get_formats(mapping) == ["d/M/YYYY", "YYYY-MM-dd", "YYYYMMdd HH.mm.ss"]
    assert get_formats(mapping.with_call_options(call_options)) == [
        "d/M/YYYY",
        "YYYY-MM-dd",
        "YYYY HH",
    ]
    assert (
        mapping.with_call_options(call_options).options.where_condition == "col1 <> ''"
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"columns": []},
        {"columns": [*ITEM_COLUMNS, column("ID")]},
        {"columns": [column("month")]},
        {"columns": [column("unit price")]},
        {"columns": [column("a", nulable=True)]},
        {"partitions_style": "flat"},
        {"date_format": "ww"},
        {"delimiter": ";"},
        {"target_table": ""},
        {"target_location": "raw/shop"},
    ],
)
def test_invalid_table_definition_is_rejected(settings):
    with pytest.raises(MappingError):
        items_mapping(**settings)


@pytest.mark.parametrize(
    "second",
    [
        {"target_table": "SHOP_ITEMS"},
        {"target_table": "parts", "target_location": "lake/shop/items/parts"},
        {"target_table": "parts", "target_location": "raw/shop/items"},
        {"target_table": "parts", "source_table": "items", "field_delimiter": ";"},
    ],
)
def test_conflicting_table_definitions_are_rejected(second):
    with pytest.raises(MappingError):
        shop(items_definition(), items_definition(**second)).flow("shop")


def test_flow_preserves_table_order_and_skips_excluded_tables():
    exclude_flags = {"zebras": "", "old": "yes", "ants": None}
    tables = (
        items_definition(target_table=name, exclude_table=flag)
        for name, flag in exclude_flags.items()
    )
    flow = shop(*tables).flow("SHOP")
    assert [table.name for table in flow.select(["ants", "shop_zebras"])] == [
        "shop_zebras",
        "shop_ants",
    ]
    with pytest.raises(MappingError):
        flow.table("old")
    with pytest.raises(MappingError):
        shop().flow("web")


def test_flow_filters_partition_spec_per_table_and_rejects_unknown_keys():
    flow = shop(items_definition()).flow("shop")
    assert flow.arguments_for(flow.tables[0], {"year": 2021, "day": 4}) == {
        "year": 2021
    }
    with pytest.raises(SliceError):
        flow.arguments_for(flow.tables[0], {"year": 2021, "mnth": 3})


def test_project_file_configures_zones_defaults_and_partition_padding(tmp_path):
    definition = {
        "zones": {"lake_root": "s3a://bucket/lake/"},
        "defaults": {"partitions": ["year", "week"]},
        "slice_digits": {"week": 2},
        "flows": {"Shop": [{"target_table": "items", "columns": ITEM_COLUMNS}]},
    }
    (tmp_path / "project.json").write_text(json.dumps(definition))
    project = Project.from_file(tmp_path / "project.json")
    table = project.flow("shop").table("items").lake
    assert (table.location, table.partitions) == (
        "s3a://bucket/lake/shop/items",
        ("year", "week"),
    )
    assert project.pad({"year": 2021, "week": 7}) == {"year": 2021, "week": "07"}


def test_partition_specs_are_padded_ordered_and_validated():
    assert list(
        any_slice({"day": 0, "month": "", "year": 21}, DAILY_PARTITION_COLUMNS).items()
    ) == [
        ("year", "0021"),
        ("day", "00"),
    ]
    assert leading_slice({"year": 2021, "month": None}, DAILY_PARTITION_COLUMNS) == {
        "year": "2021"
    }
    for validate, partition_spec in (
        (any_slice, {"week": 1}),
        (leading_slice, {"month": 3}),
        (complete_slice, {"year": 1}),
    ):
        with pytest.raises(SliceError):
            validate(partition_spec, DAILY_PARTITION_COLUMNS)


def test_long_partition_values_are_truncated_except_in_calendar_columns():
    assert as_stored({"month": "123", "site": "x" * 25}) == {
        "month": "123",
        "site": "x" * 20,
    }


def test_calendar_range_handles_date_boundaries_and_rejects_invalid_ranges():
    def get_labels(start, end):
        return [
            "/".join(partition_spec.values())
            for partition_spec in calendar_range(
                dict(zip(DAILY_PARTITION_COLUMNS, start)),
                dict(zip(DAILY_PARTITION_COLUMNS, end)),
            )
        ]

    assert get_labels((2023, 12), (2024, 3)) == [
        "2023/12",
        "2024/01",
        "2024/02",
        "2024/03",
    ]
    assert get_labels((2024, 2, 28), (2024, 3, 1)) == [
        "2024/02/28",
        "2024/02/29",
        "2024/03/01",
    ]
    for start, end in (
        ((2024, 3), (2024, 1)),
        ((2024,), (2024, 1)),
        ((2024, 1), (2024, 13)),
    ):
        with pytest.raises(SliceError):
            get_labels(start, end)
