"""Tests for backfills, incremental loads, merges, quality gates, compaction and migration.

All malformed input lines are synthetic.
"""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, xxhash64

from lakeward.operators.compaction import compact, get_file_stats
from lakeward.operators.joins import BROADCAST_BYTES_KEY, Lookup
from lakeward.plans import gated, incremental, keyed, reload
from lakeward.plans.calls import run_load_calls
from lakeward.plans.migrate import migrate_table
from lakeward.plans.provision import provision_tables
from lakeward.plans.typed import typed_rows
from lakeward.session import create_report_df
from lakeward.sinks.lake import write_lake
from lakeward.sources.lake import scan_lake, scan_lake_files
from tests.helpers import (
    ITEM_COLUMNS,
    assert_rows_equal,
    items_mapping,
    items_path,
    line_table,
    collect_rows,
    stored_files,
    write_files,
)


def populate_lake(spark, zones, rows, **settings):
    mapping = items_mapping(zones, **settings)
    provision_tables(spark, [mapping])
    write_lake(spark.createDataFrame(rows, mapping.lake.struct), mapping.lake)
    return mapping


def old(month: int, id_: int | None = 0) -> tuple:
    return id_, "old", "2021", f"{month:02d}"


def get_month_partition_files(zones, month: int) -> dict:
    return stored_files(f"{zones.lake_root}/shop/items/year=2021/month={month:02d}")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 200])
def test_lookup_above_broadcast_threshold_matches_plain_join(
    spark, setting, how, broadcast_bytes
):
    setting(BROADCAST_BYTES_KEY, broadcast_bytes)
    join_key = expr("CASE WHEN id < 3000 THEN 0 WHEN id < 5000 THEN NULL ELSE id END")
    df = spark.range(6000).select(join_key.alias("key"), "id")
    lookup_df = spark.range(0, 9000, 3).selectExpr("int(id) AS key", "-id AS value")
    assert_rows_equal(
        Lookup(lookup_df, ["key"]).join(df, how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_hot_key_with_oversized_lookup_row_is_not_broadcast(spark, setting):
    setting(BROADCAST_BYTES_KEY, 1000)
    df = spark.range(9000).selectExpr("id % 3 div 2 AS key")
    lookup_df = spark.range(2).selectExpr(
        "id AS key", "array(repeat('x', int(5000 * id))) AS value"
    )
    hot_keys = Lookup(lookup_df, ["key"])._hot_keys(df, xxhash64("key"))
    assert_rows_equal(hot_keys, collect_rows(spark.sql("SELECT xxhash64(0L)")))


def test_resumed_backfill_skips_completed_partitions(spark, zones):
    write_files(
        zones.raw_root, {items_path(month): [f"{month}|new"] for month in (1, 3, 4)}
    )
    mapping = populate_lake(spark, zones, [old(month) for month in (1, 2, 3, 4)])
    backfill_args = (
        spark,
        mapping,
        {"year": 2021, "month": 1},
        {"year": 2021, "month": 3},
    )
    progress_path = f"{zones.lake_root}/_progress"

    def simulate_crash(completed):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        reload.backfill(*backfill_args, progress_path, on_progress=simulate_crash)
    january_files = get_month_partition_files(zones, 1)

    assert [
        partition["month"]
        for partition in reload.backfill(*backfill_args, progress_path)
    ] == ["02", "03"]
    assert reload.backfill(*backfill_args, progress_path) == []
    assert get_month_partition_files(zones, 1) == january_files
    expected = [(1, "new", "2021", "01"), (3, "new", "2021", "03"), old(4)]
    assert_rows_equal(scan_lake(spark, mapping.lake), expected)


def test_late_header_only_file_triggers_partition_reload(spark, zones):
    mapping = populate_lake(
        spark, zones, [old(1), old(2), old(3)], where_condition="row_num > 1"
    )
    late_files = {items_path(1, "late.csv"): ["ID"], items_path(2, "late.csv"): ["ID"]}
    earlier_files = {items_path(1): ["ID", "1|new"], items_path(3): ["ID", "3|new"]}
    last_run = datetime(2021, 7, 1)
    lines = line_table(
        spark, earlier_files | late_files, dict.fromkeys(late_files, last_run)
    )
    assert [
        partition["month"]
        for partition in reload.reload_late_slices(lines, mapping, last_run)
    ] == [
        "01",
        "02",
    ]
    assert_rows_equal(
        scan_lake(spark, mapping.lake), [(1, "new", "2021", "01"), old(3)]
    )


def test_load_calls_are_reported_and_month_123_does_not_match_december(spark, zones):
    write_files(zones.raw_root, {items_path(1): ["1|a", "2|b"]})
    mapping = populate_lake(spark, zones, [old(1), old(12)])
    calls = [
        (4, 2021, None, False, None),
        (1, 2021, 123, None, None),
        (2, 2021, None, None, None),
        (3, 2021, 1, None, True),
    ]
    schema = "call_id bigint, arg_year int, arg_month int, add_partition boolean, dry_run boolean"
    assert_rows_equal(
        run_load_calls(create_report_df(spark, calls, schema), mapping),
        [
            (1, "loaded", 0, 0, 2),
            (2, "rejected", 0, 0, 2),
            (3, "dry_run", 0, 0, 2),
            (4, "loaded", 2, 2, 2),
        ],
    )


def test_load_call_report_counts_rows_left_by_failed_delete(spark, zones, monkeypatch):
    mapping = populate_lake(spark, zones, [old(1)])
    monkeypatch.setattr("lakeward.sinks.lake._empty", lambda *args: None)
    calls = spark.sql(
        "SELECT 1 call_id, 2021 arg_year, 1 arg_month, true add_partition, false dry_run"
    )
    assert_rows_equal(run_load_calls(calls, mapping), [(1, "loaded", 0, 0, 1)])


@pytest.mark.parametrize("arrived", ["false", "byte_offset = 7", "true"])
def test_incremental_load_ingests_files_exactly_once_after_crash(spark, zones, arrived):
    mapping = items_mapping(zones)
    ledger = incremental.FileLedger(spark, f"{zones.lake_root}/_ledger")
    table = incremental.incremental_table(mapping)
    first_batch = {items_path(1): ["1|a"], "shop/items/stray.csv": ["9|x"]}
    failed_batch = {items_path(1, "b.csv"): ["1|a", "1|a"], items_path(2): ["2|b"]}
    assert (
        incremental.load_new_files(line_table(spark, first_batch), mapping, ledger) == 1
    )

    lines = line_table(spark, failed_batch)
    ledger.begin(2, lines.select("file_path").distinct())
    write_lake(
        typed_rows(lines, mapping, keep=["file_path", "byte_offset"]).filter(arrived),
        table,
    )

    all_lines = line_table(spark, first_batch | failed_batch | {items_path(3): ["3|c"]})
    assert [
        incremental.load_new_files(all_lines, mapping, ledger) for _ in range(2)
    ] == [3, 0]
    assert_rows_equal(
        scan_lake(spark, table).select("id", "month"),
        [(1, "01")] * 3 + [(2, "02"), (3, "03")],
    )


def test_incremental_load_skips_processed_raw_files_and_preserves_lake_files(
    spark, zones
):
    mapping = items_mapping(zones, where_condition="row_num > 1")
    ledger = incremental.FileLedger(spark, f"{zones.lake_root}/_ledger")
    write_files(zones.raw_root, {items_path(1, "a.csv.gz"): ["ID", "1|a"]})
    assert incremental.load_new_raw_files(spark, mapping, ledger) == 1
    january_files = get_month_partition_files(zones, 1)

    Path(zones.raw_root, items_path(1, "a.csv.gz")).write_text(
        "no gzip, so opening it would fail"
    )
    write_files(zones.raw_root, {items_path(1, "b [1].csv"): ["ID", "2|b"]})
    assert [
        incremental.load_new_raw_files(spark, mapping, ledger) for _ in range(2)
    ] == [1, 0]

    assert_rows_equal(
        scan_lake(spark, incremental.incremental_table(mapping)).select("id"),
        [(1,), (2,)],
    )
    assert january_files.items() < get_month_partition_files(zones, 1).items()


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_merge_moves_keys_and_rewrites_only_affected_partitions(
    spark, zones, setting, broadcast_bytes
):
    setting(BROADCAST_BYTES_KEY, broadcast_bytes)
    mapping = populate_lake(
        spark,
        zones,
        [old(1, 1), old(1, 1), old(2, 2), old(2, None), old(3, 3), old(3, 3)],
    )
    files = {
        items_path(4, "z.csv"): ["1|early", "2|first", "2", "|none"],
        items_path(5): ["1|late"],
    }
    lines = line_table(spark, files, {items_path(5): datetime(2021, 9, 1)})
    march_files = get_month_partition_files(zones, 3)
    for _ in range(2):
        keyed.merge_by_key(lines, mapping)
        expected = [
            (1, "late", "2021", "05"),
            (2, None, "2021", "04"),
            old(2, None),
            old(3, 3),
            old(3, 3),
        ]
        assert_rows_equal(scan_lake_files(spark, mapping.lake), expected)
    assert get_month_partition_files(zones, 3) == march_files


def test_merge_upserts_into_unpartitioned_table(spark, zones):
    mapping = populate_lake(spark, zones, [(1, "old"), (2, "old")], partitions="")
    keyed.merge_by_key(
        line_table(spark, {"shop/items/a.csv": ["2|new", "3|new"]}), mapping
    )
    assert_rows_equal(
        scan_lake(spark, mapping.lake), [(1, "old"), (2, "new"), (3, "new")]
    )


def test_latest_per_key_matches_sequential_replay(spark, zones):
    rng = random.Random(4)
    paths = [items_path(month, f"{name}.csv") for month in (1, 2) for name in "abc"]
    files = {
        path: [f"{rng.choice('123x')}|{rng.randrange(999)}" for _ in range(9)]
        for path in paths
    }
    arrival_times = {path: datetime(2021, 6, rng.randint(1, 2)) for path in paths}
    latest_by_key, version_counts = {}, Counter()
    for path in sorted(paths, key=lambda path: (arrival_times[path], path)):
        for id_text, name in (line.split("|") for line in files[path]):
            key = (
                None if id_text == "x" else int(id_text),
                path.split("month=")[1][:2],
            )
            latest_by_key[key] = name
            version_counts[key] += 1

    table = keyed.load_latest_per_key(
        line_table(spark, files, arrival_times), items_mapping(zones)
    )
    actual = scan_lake(spark, table).select("id", "month", "name", "versions")
    assert_rows_equal(
        actual,
        [(*key, name, version_counts[key]) for key, name in latest_by_key.items()],
    )


def test_event_time_partitioning_falls_back_to_source_partition(spark, zones):
    mapping = items_mapping(
        zones, columns=[{"new_name": "at", "data_type": "timestamp"}]
    )
    lines = line_table(spark, {items_path(3): ["00991231 23.59.59", "soon"]})
    for _ in range(2):
        actual = scan_lake(spark, keyed.load_by_event_time(lines, mapping, "at"))
        assert_rows_equal(
            actual.drop("at"), [("2021/03", "0099", "12"), ("2021/03", "2021", "03")]
        )


def test_reloading_corrected_file_clears_quarantine(spark, zones):
    mapping = items_mapping(
        zones, columns=[{**column, "nullable": False} for column in ITEM_COLUMNS]
    )
    provision_tables(spark, [mapping])
    lake, quarantine = gated.quarantine_tables(mapping)

    gated.load_with_quarantine(
        line_table(spark, {items_path(3): ["1|", "two"]}), mapping
    )
    assert_rows_equal(scan_lake(spark, lake).select("id", "byte_offset"), [(1, 7)])
    quarantined_df = scan_lake(spark, quarantine).select(
        "failed_columns", "raw_id", "byte_offset"
    )
    assert_rows_equal(quarantined_df, [("id,name", "two", 107)])

    gated.load_with_quarantine(
        line_table(spark, {items_path(3): ["1|", "2|b"]}), mapping
    )
    assert [scan_lake(spark, table).count() for table in (lake, quarantine)] == [2, 0]


def test_publishes_only_valid_partitions_including_empty_ones(spark, zones):
    mapping = populate_lake(
        spark,
        zones,
        [old(month) for month in (1, 2, 3, 4)],
        where_condition="row_num > 1",
    )
    files = {
        items_path(1): ["ID", "1|new"],
        items_path(2): ["ID", "1", "1", "x", "y"],
        items_path(3): ["ID"],
    }
    report = gated.publish_checked_slices(line_table(spark, files), mapping)
    assert_rows_equal(
        report.drop("year"),
        [("01", "published", 1, 0), ("02", "held", 4, 3), ("03", "published", 0, 0)],
    )
    assert_rows_equal(
        scan_lake(spark, mapping.lake), [(1, "new", "2021", "01"), old(2), old(4)]
    )
    assert scan_lake(spark, gated.staging_table(mapping), {"month": 2}).count() == 4


def test_partition_with_invalid_json_is_reported_and_not_overwritten(
    spark, zones, caplog
):
    write_files(
        zones.raw_root, {items_path(1): ["{}"], items_path(2): ['{"id": 2}', "", "[]"]}
    )
    mapping = populate_lake(spark, zones, [old(1), old(2)], source_format="json")
    report = gated.load_valid_json_slices(spark, mapping)
    assert_rows_equal(report.drop("year"), [("01", 1, 0, True), ("02", 3, 2, False)])
    assert_rows_equal(
        scan_lake(spark, mapping.lake), [(None, None, "2021", "01"), old(2)]
    )
    assert "2021/02" in caplog.text


def test_compaction_preserves_rows_splits_large_partition_and_skips_compacted_one(
    spark, zones
):
    table = populate_lake(spark, zones, [old(3)]).lake
    small_df = spark.range(40).selectExpr("0L", "NULL", "'2021'", "'01'")
    large_df = spark.range(30_000).selectExpr("xxhash64(id)", "'x'", "'2021'", "'02'")
    small_df.union(large_df).repartition(8).write.insertInto(table.identifier)
    original_rows = collect_rows(scan_lake(spark, table))
    march_files = get_month_partition_files(zones, 3)

    stats_before = compact(spark, table, target_file_bytes=100_000)

    assert_rows_equal(
        stats_before.select("month", "files"), [("01", 8), ("02", 8), ("03", 1)]
    )
    assert_rows_equal(
        get_file_stats(spark, table).select("month", "files"),
        [("01", 1), ("02", 3), ("03", 1)],
    )
    assert_rows_equal(scan_lake(spark, table), original_rows)
    assert get_month_partition_files(zones, 3) == march_files
    assert not list(Path(table.location).glob(".spark-staging*"))


def test_compaction_handles_repeated_directory_name_in_path(spark, zones):
    table = populate_lake(
        spark, zones, [old(3)], target_location=f"{zones.lake_root}/a/b/a"
    ).lake
    write_lake(scan_lake(spark, table), table)
    assert_rows_equal(compact(spark, table).select("month", "files"), [("03", 2)])
    assert_rows_equal(scan_lake(spark, table), [old(3)] * 2)


def test_migration_reloads_raw_partitions_casts_others_and_is_idempotent(spark, zones):
    populate_lake(spark, zones, [old(1, -5), old(2), old(3)])
    columns = [{**ITEM_COLUMNS[0], "data_type": "varchar"}, ITEM_COLUMNS[1]]
    new_mapping = items_mapping(zones, columns=columns, where_condition="row_num > 1")
    lines = line_table(
        spark, {items_path(2): ["ID", " 007|new"], items_path(3): ["ID"]}
    )
    with pytest.raises(PySparkException, match="stopped"):
        migrate_table(
            lines, new_mapping.with_condition("isnull(raise_error('stopped'))")
        )
    for _ in range(2):
        assert migrate_table(lines, new_mapping) == 2
        assert_rows_equal(
            scan_lake(spark, new_mapping.lake),
            [old(1, "-5"), (" 007", "new", "2021", "02")],
        )
