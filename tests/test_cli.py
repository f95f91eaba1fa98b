"""End-to-end CLI tests, from a project file to a validated partition."""

from __future__ import annotations

from itertools import product

import pytest

from lakeward.cli import main
from tests.helpers import assert_rows_equal, stored_files, write_files

PROJECT = """
[zones]
raw_root = "{zones.raw_root}"
lake_root = "{zones.lake_root}"
raw_schema = "{zones.raw_schema}"
lake_schema = "{zones.lake_schema}"

[[flows.shop]]
target_table = "items"
partitions = "year, month, site"
columns = [{{ new_name = "id", data_type = "bigint", key = "yes" }}]
"""

SLICE = ("--slice", "year=2021,month=3,site=04")


@pytest.fixture
def run(spark, zones, tmp_path):
    project_file = tmp_path / "project.toml"
    project_file.write_text(PROJECT.format(zones=zones))
    return lambda command, *args: main(
        ["--project", str(project_file), command, "--flow", "Shop", *args]
    )


def test_upload_load_check_and_purge_end_to_end(spark, zones, tmp_path, run, capsys):
    write_files(tmp_path, {"items.csv": ["ID", "1", "2"]})
    table_name = f"{zones.lake_schema}.shop_items"
    assert run("provision") == 0
    assert run("upload", "--table", "items", *SLICE, str(tmp_path / "items.csv")) == 0

    assert run("load", *SLICE, "--dry-run") == 0
    assert_rows_equal(spark.table(table_name), [])

    assert run("load", *SLICE) == 0
    assert run("check", *SLICE) == 1
    assert "shop_items not_null(id): 1" in capsys.readouterr().err

    assert run("load", *SLICE, "--where-condition", "row_num > 1") == 0
    assert run("check", *SLICE) == 0
    assert_rows_equal(
        spark.table(table_name), [(1, "2021", "03", "04"), (2, "2021", "03", "04")]
    )

    assert run("document") == 0
    assert "is_partition" in capsys.readouterr().out

    assert run("purge", "--table", "items", "--slice", "year=2021") == 0
    assert_rows_equal(spark.table(table_name), [])


def test_draft_backfill_and_compact_new_feed(spark, zones, tmp_path, run, capsys):
    for month, name in product((11, 12), "ab"):
        lines = ["No,Price", *(f"{month}{ord(name)}{n},0.5" for n in range(20))]
        write_files(
            zones.raw_root, {f"shop/bills/year=2021/month={month}/{name}.csv": lines}
        )
    project_file = tmp_path / "project.toml"
    assert main(["--project", str(project_file), "draft", "shop/bills"]) == 0
    project_file.write_text(project_file.read_text() + capsys.readouterr().out)
    range_args = ("--first", "year=2021,month=11", "--last", "year=2022,month=1")

    assert run("provision") == 0
    assert (
        run(
            "backfill",
            "--table",
            "bills",
            *range_args,
            "--progress-folder",
            f"{tmp_path}/done",
        )
        == 0
    )
    assert run("compact", "--table", "bills") == 0
    assert run("check", "--table", "bills") == 0

    bills_df = spark.table(f"{zones.lake_schema}.shop_bills")
    assert_rows_equal(
        bills_df.selectExpr("count(DISTINCT no)", "sum(price)"), [(80, 40)]
    )
    assert len(stored_files(zones.lake_root)) == 2


@pytest.mark.parametrize(
    "args", [("load",), ("load", "--slice", "2021"), ("provision", "--table", "parts")]
)
def test_invalid_arguments_exit_with_error_message(run, capsys, args):
    assert run(*args) == 1
    assert capsys.readouterr().err.startswith("error: ")
