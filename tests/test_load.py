"""Tests for provisioning, loading, purging and data quality checks. All dirty data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from lakeward import (
    ChecksFailed,
    FlowStopped,
    Ingestion,
    LoadOptions,
    MappingError,
    Project,
    SliceError,
    SlicesFailed,
)
from lakeward.operators import catalog
from lakeward.plans.load import load_concurrently, load_slices
from lakeward.plans.typed import typed_rows
from lakeward.sinks.lake import (
    full_refresh,
    overwrite_partition,
    write_lake,
    write_lake_files,
)
from lakeward.sources.lake import scan_lake_files
from lakeward.sources.raw_files import OVERSIZED_SETTING
from tests.helpers import (
    ITEM_COLUMNS,
    assert_rows_equal,
    items_definition,
    items_mapping,
    items_path,
    line_table,
    get_executed_plan,
    collect_rows,
    stored_files,
    write_files,
)

MARCH = {"year": 2021, "month": 3}
OLD_MARCH = (8, "old", "2021", "03")
OLD_APRIL = (9, "old", "2021", "04")
OLD_2020 = (
    7,
    "old",
    "2020",
    "03",
)
EXISTING_ROWS = [OLD_MARCH, OLD_APRIL, OLD_2020]


def provision_shop(spark, zones, *tables: dict) -> Ingestion:
    ingestion = Ingestion(spark, Project(zones, {"shop": list(tables)}))
    ingestion.provision("shop")
    return ingestion


def create_ingestion_with_existing_rows(spark, zones, **settings) -> Ingestion:
    ingestion = provision_shop(spark, zones, items_definition(**settings))
    table = ingestion.mapping("shop", "items").lake
    write_lake(spark.createDataFrame(EXISTING_ROWS, table.struct), table)
    return ingestion


def assert_catalog_and_storage_match(
    ingestion: Ingestion, expected: list[tuple], table: str = "items"
) -> None:
    """Assert that both the catalog table and its data files contain exactly the expected rows."""
    assert_rows_equal(ingestion.read("shop", table), expected)
    assert_rows_equal(
        scan_lake_files(ingestion.spark, ingestion.mapping("shop", table).lake),
        expected,
    )


def test_load_casts_dirty_data_and_checks_report_violations(spark, zones):
    columns = [
        *ITEM_COLUMNS,
        {"new_name": "total", "data_type": "decimal"},
        {"new_name": "sold_on", "data_type": "date"},
    ]
    settings = {
        "remove_quotes": '"',
        "where_condition": "row_num > 1",
        "decimal_format": "sap",
    }
    lines = [
        "ID|NAME",
        '1|"Orange"|1.234,56-|19950304',
        "2||n/a|00000000",
        "2",
        "\\N|x|0|19950305|more",
    ]
    write_files(
        zones.raw_root, {items_path(3): lines, items_path(3, "b.csv.gz"): ["ID|NAME"]}
    )
    ingestion = provision_shop(
        spark, zones, items_definition(columns=columns, **settings)
    )

    assert ingestion.load("SHOP", "items", MARCH).rows_written == 4

    expected = [
        (1, "Orang", Decimal("-1234.56"), date(1995, 3, 4)),
        (2, "", None, None),
        (2, None, None, None),
        (None, "x", Decimal(0), date(1995, 3, 5)),
    ]
    assert_catalog_and_storage_match(
        ingestion, [(*row, "2021", "03") for row in expected]
    )
    with pytest.raises(ChecksFailed) as exc_info:
        ingestion.check("shop", MARCH)
    expected_failures = [
        ("not_null", "id", 1),
        ("not_null", "total", 2),
        ("not_null", "sold_on", 2),
        ("unique", "id", 1),
    ]
    assert_rows_equal(
        exc_info.value.report.select("check_name", "column_names", "failures"),
        expected_failures,
    )
    assert_rows_equal(
        ingestion.check("shop", {"year": 1999}).select("passed", "rows_checked"),
        [(True, 0)] * 4,
    )


def test_raw_checks_count_source_nulls_but_not_cast_failures(spark, zones):
    files = {"2021/03/a.csv": ["1", "x", "", "\\N|a"], "2021/04/a.csv": ["x"]}
    write_files(f"{zones.raw_root}/shop/items", files)
    ingestion = provision_shop(
        spark, zones, items_definition(partitions_style="non-hive")
    )
    with pytest.raises(ChecksFailed) as exc_info:
        ingestion.check("shop", MARCH, zone="raw")
    assert_rows_equal(
        exc_info.value.report, [("shop_items", "not_null", "col1", 1, False, 4)]
    )
    assert (
        ingestion.check("shop", {"year": 2021, "month": 4}, zone="raw").first().passed
    )


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_load_is_idempotent_and_preserves_other_partitions(
    spark, zones, setting, session_mode
):
    setting("spark.sql.sources.partitionOverwriteMode", session_mode)
    write_files(zones.raw_root, {items_path(3): ["1|a", "1|a"], items_path(4): ["2|b"]})
    ingestion = create_ingestion_with_existing_rows(spark, zones)
    other_files = {
        k: v
        for k, v in stored_files(zones.lake_root).items()
        if "2021/month=03" not in k
    }
    for _ in range(2):
        ingestion.load("shop", "items", MARCH)
    assert_catalog_and_storage_match(
        ingestion, [(1, "a", "2021", "03")] * 2 + [OLD_APRIL, OLD_2020]
    )
    assert other_files.items() <= stored_files(zones.lake_root).items()

    ingestion.purge("shop", "items", {"year": 2021})
    assert_catalog_and_storage_match(ingestion, [OLD_2020])


def test_empty_source_clears_partition_and_late_arriving_file_repopulates_it(
    spark, zones
):
    ingestion = create_ingestion_with_existing_rows(spark, zones)
    ingestion.load("shop", "items", MARCH)
    assert_catalog_and_storage_match(ingestion, [OLD_APRIL, OLD_2020])

    write_files(zones.raw_root, {items_path(3): ["1|a"]})
    ingestion.load("shop", "items", MARCH)
    assert_catalog_and_storage_match(
        ingestion, [(1, "a", "2021", "03"), OLD_APRIL, OLD_2020]
    )


def test_partial_partition_spec_overwrites_registered_and_unregistered_partitions(
    spark, zones
):
    write_files(
        zones.raw_root, {items_path(5): ["1|a"], items_path(5, year=2020): ["2|b"]}
    )
    ingestion = create_ingestion_with_existing_rows(spark, zones)
    table = ingestion.mapping("shop", "items").lake
    write_lake_files(
        spark.createDataFrame([(6, "old", "2021", "09")], table.struct), table
    )
    ingestion.load("shop", "items", {"year": 2021}, add_partition=False)
    assert_catalog_and_storage_match(ingestion, [(1, "a", "2021", "05"), OLD_2020])


def test_load_ignores_unexpected_files_even_in_registered_partitions(spark, zones):
    ignored_paths = ["year=2021/month=3/a.csv", "year=2021/a.csv", "_staging/a.csv"]
    ignored_paths += [
        f"year=2021/month=03/{name}" for name in (".a.csv", "a.txt", "old/a.csv")
    ]
    write_files(
        zones.raw_root, {f"shop/items/{path}": ["9|stray"] for path in ignored_paths}
    )
    write_files(zones.raw_root, {items_path(3): ["1|a"]})
    ingestion = create_ingestion_with_existing_rows(
        spark, zones, name_pattern=r"\w+\.csv", padded_calendar=True
    )
    ingestion.load("shop", "items", full_refresh=True)
    assert_catalog_and_storage_match(ingestion, [(1, "a", "2021", "03")])


def test_load_supports_arbitrary_partition_value_formats(spark, zones):
    days = {"3": "3", "11": "11", "2021-03-05": "2021-03-05", "5 10%3A30": "5 10:30"}
    files = {f"shop/items/day={folder}/a.csv": ["1|a"] for folder in days}
    ingestion = provision_shop(spark, zones, items_definition(partitions="day"))
    write_files(zones.raw_root, files)
    ingestion.load("shop", "items", {"day": "5 10:30"})
    assert_catalog_and_storage_match(ingestion, [(1, "a", "5 10:30")])

    expected = [(1, "a", day) for day in days.values()]
    assert_rows_equal(
        ingestion.load("shop", "items", full_refresh=True, dry_run=True).rows, expected
    )
    for lines_df in (None, line_table(spark, files)):
        ingestion.load("shop", "items", full_refresh=True, lines=lines_df)
        assert_catalog_and_storage_match(ingestion, expected)
    with pytest.raises(SliceError, match="as text"):
        ingestion.load("shop", "items", {"day": 3})


def test_invalid_calls_and_dry_runs_have_no_side_effects(spark, zones):
    ingestion = create_ingestion_with_existing_rows(spark, zones)
    write_files(zones.raw_root, {items_path(3): ["1|a"]})
    files_before = stored_files(zones.lake_root)
    invalid_calls = [
        (SliceError, {"month": 3}, {"add_partition": False}),
        (SliceError, {}, {"add_partition": False}),
        (SliceError, {"year": 2021}, {}),
        (SliceError, {"year": 2021, "mnth": 3}, {"add_partition": False}),
        (SliceError, MARCH, {"full_refresh": True}),
        (MappingError, MARCH, {"options": LoadOptions(where_condition="id > 0")}),
        (MappingError, MARCH, {"options": LoadOptions(where_condition="col1 >")}),
    ]
    for error_type, partition_spec, kwargs in invalid_calls:
        with pytest.raises(error_type):
            ingestion.load("shop", "items", partition_spec, **kwargs)
    for partition_spec in ({}, {"month": 3}):
        with pytest.raises(SliceError):
            ingestion.purge("shop", "items", partition_spec)

    assert_rows_equal(
        ingestion.load("shop", "items", MARCH, dry_run=True).rows,
        [(1, "a", "2021", "03")],
    )

    assert stored_files(zones.lake_root) == files_before
    assert_rows_equal(
        catalog.list_source_partitions(spark, ingestion.mapping("shop", "items").raw),
        [],
    )


def test_json_keys_do_not_collide_with_metadata_columns(spark, zones):
    keys = ["file_path", "Row_Num", "is_bad", "line", "year", "$.year"]
    columns = [
        {"new_name": f"c{n}", "data_type": "integer", "source_name": key}
        for n, key in enumerate(keys)
    ]
    line = json.dumps({key: n for n, key in enumerate(keys)})
    write_files(zones.raw_root, {items_path(3): [line, line]})
    settings = {
        "source_format": "json",
        "where_condition": "row_num = 2 AND `$.row_num` = 1",
    }
    ingestion = provision_shop(
        spark, zones, items_definition(columns=columns, **settings)
    )
    ingestion.load("shop", "items", MARCH)
    assert_catalog_and_storage_match(ingestion, [(*range(len(keys)), "2021", "03")])


def test_failed_job_preserves_existing_rows(spark, zones):
    write_files(zones.raw_root, {items_path(3): ['{"id": 1}', '{"id": 2']})
    ingestion = create_ingestion_with_existing_rows(spark, zones, source_format="json")
    with pytest.raises(PySparkException, match="not one JSON object"):
        ingestion.load("shop", "items", MARCH)
    table = ingestion.mapping("shop", "items").lake
    with pytest.raises(PySparkException, match="outside the slice"):
        overwrite_partition(
            spark.createDataFrame([(1, "a", "2021", "04")], table.struct), table, MARCH
        )
    assert_catalog_and_storage_match(ingestion, EXISTING_ROWS)


def test_load_recovers_from_crash_during_partition_swap(spark, zones):
    write_files(zones.raw_root, {items_path(3): ["1|a"]})
    ingestion = create_ingestion_with_existing_rows(spark, zones)
    table_path = Path(ingestion.mapping("shop", "items").lake_location)
    staging_path = table_path / ".spark-staging-crashed/year=2021/month=03"
    staging_path.parent.mkdir(parents=True)
    (table_path / "year=2021/month=03").rename(staging_path)
    ingestion.load("shop", "items", MARCH)
    assert_catalog_and_storage_match(
        ingestion, [(1, "a", "2021", "03"), OLD_APRIL, OLD_2020]
    )


def test_write_task_retry_does_not_duplicate_rows(spark, zones):
    def fail_on_first_attempt(text: str) -> bool:
        if text == "4000" and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        return True

    spark.udf.register("dies_on_first_attempt", fail_on_first_attempt, "boolean")
    write_files(zones.raw_root, {items_path(3): ["ID", *map(str, range(5000))]})
    ingestion = create_ingestion_with_existing_rows(
        spark, zones, where_condition="row_num > 1 AND dies_on_first_attempt(col1)"
    )

    assert ingestion.load("shop", "items", MARCH).rows_written == 5000
    assert_catalog_and_storage_match(
        ingestion,
        [*((n, None, "2021", "03") for n in range(5000)), OLD_APRIL, OLD_2020],
    )


def test_full_refresh_discovers_partitions_added_after_provisioning(spark, zones):
    ingestion = create_ingestion_with_existing_rows(spark, zones)
    write_files(zones.raw_root, {items_path(5): ["1|a"]})
    expected = [(1, "a", "2021", "05")]
    assert_rows_equal(
        ingestion.load("shop", "items", full_refresh=True, dry_run=True).rows, expected
    )
    ingestion.load("shop", "items", full_refresh=True)
    assert_catalog_and_storage_match(ingestion, expected)


def test_write_resolves_columns_by_name_and_accepts_integer_or_null_partitions(
    spark, zones
):
    ingestion = create_ingestion_with_existing_rows(spark, zones)
    table = ingestion.mapping("shop", "items").lake
    schema = "month int, YEAR int, name string, id int, extra string"
    df = spark.createDataFrame(
        [(3, 2021, "a", 1, ""), (None, 2021, "b", 2, "")], schema
    )
    for _ in range(2):
        full_refresh(df, table)
        assert_catalog_and_storage_match(
            ingestion, [(1, "a", "2021", "03"), (2, "b", "2021", None)]
        )
    full_refresh(df.filter("id = 1"), table)
    assert_catalog_and_storage_match(ingestion, [(1, "a", "2021", "03")])
    with pytest.raises(MappingError, match="name"):
        write_lake(df.drop("name"), table)


def test_unpartitioned_table_is_overwritten_unless_load_fails(spark, zones):
    ingestion = provision_shop(spark, zones, items_definition(partitions=""))
    for line in ("1|a", "2|b"):
        write_files(zones.raw_root, {"shop/items/a.csv": [line]})
        ingestion.load("shop", "items", MARCH)
    with pytest.raises(PySparkException):
        ingestion.load(
            "shop", "items", options=LoadOptions(where_condition="int(col2) > 0")
        )
    assert_catalog_and_storage_match(ingestion, [(2, "b")])


def test_unpartitioned_refresh_preserves_rows_if_final_write_fails(spark, zones):
    ingestion = provision_shop(spark, zones, items_definition(partitions=""))
    table = ingestion.mapping("shop", "items").lake
    full_refresh(spark.sql("SELECT 1 AS id, 'old' AS name"), table)
    # This value stages successfully and only overflows when cast to the target column type.
    overflow_df = spark.range(1, 2).selectExpr("id * 1e30 AS id", "'new' AS name")
    with pytest.raises(PySparkException, match="(?i)overflow"):
        full_refresh(overflow_df, table)
    assert_catalog_and_storage_match(ingestion, [(1, "old")])

    assert full_refresh(overflow_df.filter("false"), table) == 0
    assert_catalog_and_storage_match(ingestion, [])
    assert (
        spark.sql(f"SHOW TABLES IN {zones.lake_schema}")
        .filter("NOT isTemporary")
        .count()
        == 1
    )


def test_sites_sharing_a_lake_partition_do_not_overwrite_each_other(spark, zones):
    prefix = "harbour_works_of_the"
    files = {
        f"shop/items/2021/{prefix}_{suffix}/a.csv": [f"1|{suffix}"]
        for suffix in ("east", "west")
    }
    ingestion = provision_shop(
        spark,
        zones,
        items_definition(partitions="year,site", partitions_style="non-hive"),
    )
    write_files(zones.raw_root, files)
    expected = [(1, "east", "2021", prefix), (1, "west", "2021", prefix)]
    for suffix in ("east", "west"):
        ingestion.load("shop", "items", {"year": 2021, "site": f"{prefix}_{suffix}"})
    assert_catalog_and_storage_match(ingestion, expected)
    ingestion.load(
        "shop",
        "items",
        {"year": 2021, "site": f"{prefix}_east"},
        lines=line_table(spark, files),
    )
    assert_catalog_and_storage_match(ingestion, expected)


@pytest.mark.parametrize("site", ["harbour_works_of_the_east", "harbour_works_of_the"])
@pytest.mark.parametrize("in_one_pass", [False, True])
def test_load_discovers_unregistered_source_partitions(spark, zones, site, in_one_pass):
    prefix = "harbour_works_of_the"
    suffixes = ("east", "west")
    ingestion = provision_shop(spark, zones, items_definition(partitions="site"))
    mapping = ingestion.mapping("shop", "items")
    write_files(
        mapping.raw.location, {f"site={prefix}_{x}/a.csv": [f"1|{x}"] for x in suffixes}
    )
    catalog.add_source_partition(spark, mapping.raw, {"site": f"{prefix}_east"})
    expected = [(1, suffix, prefix) for suffix in suffixes]

    assert_rows_equal(
        ingestion.load("shop", "items", {"site": site}, dry_run=True).rows, expected
    )
    if in_one_pass:
        load_slices(spark, mapping, [{"site": site}])
    else:
        ingestion.load("shop", "items", {"site": site})
    assert_catalog_and_storage_match(ingestion, expected)


def test_partition_values_are_safe_from_sql_injection(spark, zones):
    sites = ["x' OR '1'='1", "${user.name}", "a/b\\c", "{rows} 100%", "plain"]
    ingestion = provision_shop(spark, zones, items_definition(partitions="site"))
    table = ingestion.mapping("shop", "items").lake
    for site in sites:
        overwrite_partition(
            spark.createDataFrame([(1, "a", site)], table.struct), table, {"site": site}
        )
    for site in sites[:-1]:
        assert_rows_equal(
            ingestion.read("shop", "items", {"site": site}), [(1, "a", site)]
        )
        ingestion.purge("shop", "items", {"site": site})
    assert_catalog_and_storage_match(ingestion, [(1, "a", "plain")])


def test_formulas_use_cleaned_fields_and_return_null_on_error(spark, zones):
    formulas = {
        "place": ("bigint", "row_num"),
        "ratio": ("decimal", "int(col1) / int(col2)"),
        "square": ("integer", "int(col1) * int(col1)"),
        "col1": ("varchar", "col2 || col1"),
        "both": ("array<varchar>", "array(col1, col2)"),
        "nothing": ("date", "NULL"),
    }
    columns = [
        {"new_name": n, "data_type": t, "source_name": f}
        for n, (t, f) in formulas.items()
    ]
    settings = {"use_source_name": True, "remove_quotes": "'", "decimal_format": "sap"}
    write_files(zones.raw_root, {"shop/items/a.csv": ["skip|", "'3'|2", "3|0", "x|1"]})
    table = items_definition(
        columns=columns, partitions="", where_condition="col2 <> ''", **settings
    )
    ingestion = provision_shop(spark, zones, table)
    ingestion.load("shop", "items")
    expected = [
        (2, Decimal("1.5"), 9, "23", ("3", "2")),
        (3, None, 9, "03", ("3", "0")),
        (4, None, None, "1x", ("x", "1")),
    ]
    assert_catalog_and_storage_match(ingestion, [(*row, None) for row in expected])


def test_formula_results_are_cast_to_each_declared_type(spark, zones):
    data_types = ("integer", "double", "decimal", "boolean", "varchar", "date")
    declared_types = {data_type: (data_type, None) for data_type in data_types}
    declared_types |= {
        "seconds": ("timestamp", "unixtime"),
        "millis": ("timestamp", "unixtime_ms"),
    }
    noon = datetime(2021, 3, 4, 12)
    midnight = datetime(2021, 3, 4)
    expected_by_formula = {
        "20210304L": {
            **dict.fromkeys(("integer", "double", "decimal"), 20210304),
            "varchar": "20210304",
            "date": date(2021, 3, 4),
            "seconds": datetime(1970, 8, 22, 21, 58, 24),
            "millis": datetime(1970, 1, 1, 5, 36, 50),
        },
        "true": {"boolean": True, "varchar": "true"},
        "DATE '2021-03-04'": {"varchar": "2021-03-04", "date": noon.date()}
        | dict.fromkeys(("seconds", "millis"), midnight),
        f"TIMESTAMP '{noon}'": {"varchar": str(noon), "date": noon.date()}
        | dict.fromkeys(("seconds", "millis"), noon),
        "NULL": {},
    }
    for literal in ("2.9D", "2.9F", "2.9BD"):
        expected_by_formula[literal] = {
            "double": 2.9,
            "decimal": Decimal("2.9"),
            "varchar": "2.9",
        }
        expected_by_formula[literal]["seconds"] = datetime(1970, 1, 1, 0, 0, 2, 900_000)
    lines_df = line_table(spark, {"shop/items/a.csv": [""]})
    for formula, expected in expected_by_formula.items():
        columns = [
            {
                "new_name": name,
                "data_type": data_type,
                "length": length,
                "source_name": formula,
            }
            for name, (data_type, length) in declared_types.items()
        ]
        settings = {"use_source_name": True, "decimal_format": "sap", "partitions": ""}
        typed_df = typed_rows(
            lines_df, items_mapping(zones, columns=columns, **settings)
        )
        assert_rows_equal(typed_df, [tuple(map(expected.get, declared_types))])


@pytest.mark.parametrize("condition", [None, "row_num > 1"])
def test_load_prunes_partitions_and_avoids_shuffle(spark, zones, condition):
    write_files(zones.raw_root, {items_path(3): ["1|a"], items_path(4): ["2|b"]})
    ingestion = provision_shop(
        spark, zones, items_definition(where_condition=condition)
    )
    df = ingestion.load("shop", "items", MARCH, dry_run=True).rows
    assert [Path(file).parent.name for file in df.inputFiles()] == ["month=03"]
    assert "Exchange hashpartitioning" not in get_executed_plan(df)
    assert "Python" not in get_executed_plan(df)


def test_headers_are_skipped_in_one_scan_regardless_of_file_split_config(
    spark, zones, setting
):
    split_conf = {"maxPartitionBytes": 900, "openCostInBytes": 1, "maxPartitionNum": 2}
    for name, value in split_conf.items():
        setting(f"spark.sql.files.{name}", value)
    row_counts = {"a.csv": 0, "b.csv": 1, "c.csv": 2, "d.csv": 1000, "e.csv.gz": 1000}
    files = {
        items_path(3, name): ["0", *map(str, range(count))]
        for name, count in row_counts.items()
    }
    write_files(zones.raw_root, files)
    ingestion = provision_shop(
        spark, zones, items_definition(where_condition="row_num > 1")
    )
    conf_before = spark.conf.getAll

    plan = get_executed_plan(ingestion.load("shop", "items", MARCH).rows)

    assert plan.count("Scan") == 1 and "Exchange" not in plan
    assert_catalog_and_storage_match(
        ingestion,
        [
            (n, None, "2021", "03")
            for count in row_counts.values()
            for n in range(count)
        ],
    )
    assert spark.conf.getAll == conf_before


def test_large_gzip_file_is_cast_and_written_in_parallel(spark, zones, setting):
    setting(OVERSIZED_SETTING, 500)
    row_counts = {"large.csv.gz": 2000, "small.csv.gz": 3, "plain.csv": 2000}
    files = {
        items_path(3, name): ["ID", *map(str, range(count))]
        for name, count in row_counts.items()
    }
    write_files(zones.raw_root, files)
    ingestion = provision_shop(
        spark, zones, items_definition(where_condition="row_num > 1")
    )
    ingestion.load("shop", "items", MARCH)
    assert_catalog_and_storage_match(
        ingestion,
        [
            (n, None, "2021", "03")
            for count in row_counts.values()
            for n in range(count)
        ],
    )
    assert len(stored_files(zones.lake_root)) > 8


def test_flow_stops_at_first_failing_table(spark, zones):
    names = ("first", "second", "third")
    write_files(
        zones.raw_root, {f"shop/{name}/year=2021/a.csv": ["1|a"] for name in names}
    )
    tables = [items_definition(target_table=name, partitions="year") for name in names]
    ingestion = provision_shop(spark, zones, *tables)
    failing_ingestion = Ingestion(
        spark, ingestion.project.amend("shop", "second", where_condition="nope")
    )

    with pytest.raises(FlowStopped) as exc_info:
        failing_ingestion.load_flow("shop", MARCH)

    assert (exc_info.value.loaded, exc_info.value.table, exc_info.value.not_run) == (
        ("shop_first",),
        "shop_second",
        ("shop_third",),
    )
    assert [ingestion.read("shop", name).count() for name in names] == [1, 0, 0]
    assert [result.rows_written for result in ingestion.load_flow("shop", MARCH)] == [
        1,
        1,
        1,
    ]


def test_tables_sharing_raw_files_load_their_filtered_rows_idempotently(spark, zones):
    write_files(zones.raw_root, {items_path(3): ["1|a", "2|b", "3|ab"]})
    tables = [
        items_definition(
            target_table=x, source_table="items", where_condition=f"col2 RLIKE '{x}'"
        )
        for x in "ab"
    ]
    ingestion = provision_shop(spark, zones, *tables)
    for _ in range(2):
        ingestion.load_flow("shop", MARCH)
    assert_rows_equal(ingestion.read("shop", "a").select("id"), [(1,), (3,)])
    assert_rows_equal(ingestion.read("shop", "b").select("id"), [(2,), (3,)])


def test_concurrent_loads_are_isolated_and_report_all_errors(spark, zones):
    write_files(
        zones.raw_root,
        {items_path(month): [f'{{"id": {month}}}'] for month in (1, 2, 5)},
    )
    write_files(zones.raw_root, {items_path(6): ["cut off"]})
    ingestion = create_ingestion_with_existing_rows(spark, zones, source_format="json")
    mapping = ingestion.mapping("shop", "items")

    with pytest.raises(SlicesFailed) as exc_info:
        load_concurrently(
            spark, mapping, [{"year": 2021, "month": month} for month in range(1, 7)]
        )

    assert list(exc_info.value.errors) == ["2021/06"]
    assert_catalog_and_storage_match(
        ingestion,
        [*((month, None, "2021", f"0{month}") for month in (1, 2, 5)), OLD_2020],
    )
    with pytest.raises(SliceError, match="overlap"):
        load_concurrently(spark, mapping, [{"year": 2021}, MARCH], add_partition=False)


def test_multiple_partitions_load_in_one_pass(spark, zones):
    ingestion = create_ingestion_with_existing_rows(
        spark, zones, where_condition="row_num > 1"
    )
    write_files(
        zones.raw_root, {items_path(month): ["ID", f"{month}|a"] for month in (4, 5)}
    )
    load_slices(
        spark, ingestion.mapping("shop", "items"), [MARCH, {"year": 2021, "month": 5}]
    )
    assert_catalog_and_storage_match(
        ingestion, [(5, "a", "2021", "05"), OLD_APRIL, OLD_2020]
    )


def test_provisioning_preserves_files_and_registers_partitions_only_on_repair(
    spark, zones
):
    write_files(
        zones.raw_root,
        {"shop/items/2021/03/a.csv": ["1|a"], "shop/items/tmp/x/a.csv": ["2"]},
    )
    ingestion = create_ingestion_with_existing_rows(
        spark, zones, partitions_style="non-hive"
    )
    mapping = ingestion.mapping("shop", "items")

    ingestion.provision("shop", repair=False)
    assert_rows_equal(ingestion.read("shop", "items"), [])
    assert_rows_equal(spark.table(mapping.raw.identifier), [])

    catalog.repair_partitions(spark, [mapping])
    assert_catalog_and_storage_match(ingestion, EXISTING_ROWS)
    assert_rows_equal(spark.table(mapping.raw.identifier), [("1", "a", "2021", "03")])
    assert spark.table(mapping.raw.identifier).columns == [
        "col1",
        "col2",
        "partition_0",
        "partition_1",
    ]


def test_descriptions_tags_and_formats_are_stored_in_catalog(spark, zones):
    columns = [{**ITEM_COLUMNS[0], "description": "The item's number"}]
    settings = {
        "description": "It's stock",
        "tags": " daily  stock",
        "compression_type": "gzip",
    }
    mapping = provision_shop(
        spark, zones, items_definition(columns=columns, **settings)
    ).mapping("shop", "items")
    for name in (mapping.lake.identifier, mapping.raw.identifier):
        properties = dict(collect_rows(spark.sql(f"SHOW TBLPROPERTIES {name}")))
        assert properties["tags"] == "daily stock"
        assert spark.catalog.getTable(name).description == "It's stock"
        assert spark.catalog.listColumns(name)[0].description == "The item's number"
    assert (properties["delimiter"], properties["compression_type"]) == ("|", "gzip")


def test_provision_dry_run_creates_nothing_and_load_requires_provisioning(spark, zones):
    ingestion = Ingestion(spark, Project(zones, {"shop": [items_definition()]}))
    assert any(
        statement.startswith("CREATE TABLE")
        for statement in ingestion.provision("shop", dry_run=True)
    )
    assert not spark.catalog.databaseExists(zones.lake_schema)
    with pytest.raises(MappingError, match="provision"):
        ingestion.load("shop", "items", MARCH)


def test_changed_mapping_requires_reprovisioning(spark, zones):
    project = create_ingestion_with_existing_rows(spark, zones).project
    for overrides in (
        {"columns": ITEM_COLUMNS[::-1]},
        {"target_location": f"{zones.lake_root}/moved"},
        {"source_location": f"{zones.raw_root}/moved"},
    ):
        with pytest.raises(MappingError, match="provision"):
            Ingestion(spark, project.amend("shop", "items", **overrides)).load(
                "shop", "items", MARCH
            )


def test_provisioning_does_not_drop_managed_table_with_same_name(spark, zones):
    spark.sql(f"CREATE SCHEMA {zones.lake_schema}")
    spark.range(3).write.saveAsTable(f"{zones.lake_schema}.shop_items")
    with pytest.raises(MappingError, match="managed"):
        provision_shop(spark, zones, items_definition())
    assert spark.table(f"{zones.lake_schema}.shop_items").count() == 3
