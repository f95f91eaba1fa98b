"""Tests for streaming jobs, covering restarts between micro-batches and last-batch replay."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from lakeward import LakewardError, MappingError
from lakeward.operators.catalog import create_lake_table
from lakeward.sinks.lake import full_refresh, write_lake
from lakeward.sources.lake import scan_lake, scan_lake_files
from lakeward.streaming import loads, monitors
from lakeward.streaming.runner import run_available_now, read_line_stream
from tests.helpers import (
    ITEM_COLUMNS,
    assert_rows_equal,
    items_mapping,
    items_path,
    line_table,
    stored_files,
)

COLUMNS_WITH_TIMESTAMP = [
    *ITEM_COLUMNS,
    {"new_name": "at", "data_type": "timestamp", "nullable": True},
]


class StreamingJobHarness:
    """Writes lines to a source directory and runs a streaming job on all available input."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.inbox = str(folder / "inbox")
        self.checkpoint = folder / "checkpoint"

    def deliver(self, job, lines) -> None:
        lines.coalesce(1).write.mode("append").parquet(self.inbox)
        self._run(job)

    def repeat_last_batch(self, job) -> None:
        """Replay the last batch, simulating a crash between its write and checkpoint commit."""
        last_batch_id = max(
            int(path.name) for path in (self.checkpoint / "commits").glob("[0-9]*")
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (self.checkpoint / "commits" / name).unlink(missing_ok=True)
        self._run(job)

    def start_over(self, job) -> None:
        """Reprocess all input from a new checkpoint."""
        self.checkpoint = self.checkpoint.with_name("new-checkpoint")
        self._run(job)

    def _run(self, job) -> None:
        run_available_now(
            self.spark,
            job(read_line_stream(self.spark, self.inbox)),
            str(self.checkpoint),
        )


@pytest.fixture
def stream(spark, tmp_path, setting) -> StreamingJobHarness:
    setting("spark.sql.shuffle.partitions", 2)
    return StreamingJobHarness(spark, tmp_path)


def test_append_writes_rows_exactly_once(spark, zones, stream):
    mapping = items_mapping(zones)
    job = partial(loads.append_typed_rows, mapping=mapping)
    stream.deliver(
        job,
        line_table(spark, {items_path(3): ["1|a", "1|a"], "shop/items/stray": ["9"]}),
    )
    stream.deliver(job, line_table(spark, {items_path(4): ["x"]}))
    stream.repeat_last_batch(job)
    expected = [(1, "a", "2021", "03")] * 2 + [(None, None, "2021", "04")]
    assert_rows_equal(scan_lake_files(spark, mapping.lake), expected)
    create_lake_table(spark, mapping.lake)
    with pytest.raises(LakewardError, match="belongs to a stream"):
        write_lake(scan_lake_files(spark, mapping.lake), mapping.lake)


def test_append_rejects_batch_loaded_table_and_preserves_its_rows(spark, zones, stream):
    mapping = items_mapping(zones)
    existing_rows = [(8, "old", "2021", "03")]
    create_lake_table(spark, mapping.lake)
    write_lake(spark.createDataFrame(existing_rows, mapping.lake.struct), mapping.lake)
    job = partial(loads.append_typed_rows, mapping=mapping)
    with pytest.raises(LakewardError, match="has rows"):
        stream.deliver(job, line_table(spark, {items_path(4): ["1|a"]}))
    assert_rows_equal(scan_lake_files(spark, mapping.lake), existing_rows)


def test_append_rejects_mapping_that_requires_row_numbers(spark, zones):
    with pytest.raises(MappingError, match="row_num"):
        loads.append_typed_rows(
            line_table(spark, {}), items_mapping(zones, where_condition="row_num > 1")
        )


def test_append_distinct_deduplicates_across_batches_and_partitions(
    spark, zones, stream
):
    mapping = items_mapping(zones)
    job = partial(loads.append_distinct_rows, mapping=mapping)
    stream.deliver(job, line_table(spark, {items_path(3): ["1|a", "01|a", "2", "x|a"]}))
    stream.deliver(job, line_table(spark, {items_path(4): ["1|a", "1|b", "2"]}))
    stream.repeat_last_batch(job)
    result_df = scan_lake_files(spark, loads.distinct_rows_table(mapping))
    assert_rows_equal(result_df, [(1, "a"), (1, "b"), (2, None)])


def test_late_header_restores_row_previously_skipped_as_header(spark, zones, stream):
    mapping = items_mapping(zones, where_condition="row_num > 1")
    create_lake_table(spark, mapping.lake)
    existing_rows = [(8, "old", "2021", "03"), (9, "old", "2021", "04")]
    write_lake(spark.createDataFrame(existing_rows, mapping.lake.struct), mapping.lake)
    job = partial(loads.reload_touched_slices, mapping=mapping)
    lines = line_table(spark, {items_path(3): ["ID|NAME", "1|a", "2|b"]})

    stream.deliver(job, lines.filter("byte_offset > 7"))
    assert_rows_equal(scan_lake(spark, mapping.lake).select("id"), [(2,), (9,)])
    spark.sql(f"DROP TABLE {loads.arrived_lines_table(lines, mapping).identifier}")
    stream.deliver(job, lines.filter("byte_offset = 7"))
    stream.repeat_last_batch(job)
    assert_rows_equal(scan_lake(spark, mapping.lake).select("id"), [(1,), (2,), (9,)])
    stream.start_over(job)
    assert_rows_equal(scan_lake(spark, mapping.lake).select("id"), [(1,), (2,), (9,)])


@pytest.mark.parametrize(
    ("condition", "typed_per_batch", "ids"),
    [("row_num > 1", [2, 1, 1], [1, 2, 3]), ("row_num > 2", [2, 3, 4], [2, 3])],
)
def test_reload_reparses_archived_lines_only_when_row_numbers_are_required(
    spark, zones, stream, monkeypatch, condition, typed_per_batch, ids
):
    mapping = items_mapping(zones, where_condition=condition)
    create_lake_table(spark, mapping.lake)
    lines = line_table(spark, {items_path(3): ["ID|NAME", "1|a", "2|b", "3|c"]})
    line_counts = []
    original_typed_rows = loads.typed_rows

    def typed_rows_spy(input_df, *args, **kwargs):
        line_counts.append(input_df.count())
        return original_typed_rows(input_df, *args, **kwargs)

    monkeypatch.setattr(loads, "typed_rows", typed_rows_spy)
    job = partial(loads.reload_touched_slices, mapping=mapping)
    for batch in (["2|b", "3|c"], ["1|a"], ["ID|NAME"]):
        stream.deliver(job, lines.filter(lines["line"].isin(batch)))

    assert line_counts == typed_per_batch
    assert_rows_equal(
        scan_lake(spark, mapping.lake).select("id"), [(item_id,) for item_id in ids]
    )


@pytest.mark.parametrize(
    ("partitions", "path"), [("year, month", items_path(3)), ("", "shop/items/a.csv")]
)
def test_reload_compacts_archive_without_losing_or_duplicating_lines(
    spark, zones, stream, partitions, path
):
    mapping = items_mapping(zones, partitions=partitions, where_condition="row_num > 1")
    create_lake_table(spark, mapping.lake)
    texts = ["ID|NAME", *(f"{n}|a" for n in range(5))]
    lines = line_table(spark, {path: texts})
    archive = loads.arrived_lines_table(lines, mapping)
    job = partial(loads.reload_touched_slices, mapping=mapping, max_parts=2)
    partition_counts = []

    for batch_id, text in enumerate(reversed(texts)):
        stream.deliver(job, lines.filter(lines["line"] == text))
        if batch_id in (2, 3):
            stream.repeat_last_batch(job)
        partition_counts.append(
            len({file.parent for file in Path(archive.location).rglob("*.parquet")})
        )

    assert partition_counts == [1, 2, 4, 2, 4, 2]
    spark.catalog.refreshTable(mapping.lake.identifier)
    assert_rows_equal(scan_lake(spark, mapping.lake).select("id"), zip(range(5)))
    assert_rows_equal(scan_lake_files(spark, archive).select("line"), zip(texts))


def test_upsert_keeps_latest_change_and_recovers_from_failed_overwrite(
    spark, zones, stream
):
    mapping = items_mapping(
        zones,
        partitions="",
        columns=COLUMNS_WITH_TIMESTAMP,
        where_condition="row_num > 1",
    )
    master = mapping.lake
    create_lake_table(spark, master)
    initial_rows = [
        (1, "start", datetime(2030, 1, 1)),
        (3, "start", None),
        (None, "start", None),
    ]
    write_lake(spark.createDataFrame(initial_rows, master.struct), master)
    job = partial(loads.merge_newest_rows, mapping=mapping, changed_at="at")

    stream.deliver(
        job,
        line_table(spark, {"shop/items/b.csv": ["1|new|20210202 00.00.00", "2|none"]}),
    )
    late_lines = ["ID", "1|older|20210101 00.00.00", "2|dated|20210101 00.00.00"]
    stream.deliver(job, line_table(spark, {"shop/items/a.csv": late_lines}))
    full_refresh(spark.createDataFrame([], master.struct), master)
    stream.repeat_last_batch(job)

    result_df = scan_lake(spark, master).drop("at")
    assert_rows_equal(
        result_df, [(1, "new"), (2, "dated"), (3, "start"), (None, "start")]
    )


def test_bucketed_upsert_rewrites_only_affected_bucket(spark, zones, stream):
    mapping = items_mapping(zones, partitions="", columns=COLUMNS_WITH_TIMESTAMP)
    create_lake_table(spark, mapping.lake)
    write_lake(
        spark.range(40).selectExpr("id", "'start' AS name", "NULL AS at"), mapping.lake
    )
    job = partial(loads.merge_into_buckets, mapping=mapping, changed_at="at", buckets=4)
    table = loads.bucketed_master_table(mapping)

    stream.deliver(job, line_table(spark, {"shop/items/a.csv": ["0|new"]}))
    files_before = stored_files(table.location)
    stream.deliver(job, line_table(spark, {"shop/items/b.csv": ["1|new"]}))
    stream.repeat_last_batch(job)

    changed_files = files_before.items() ^ stored_files(table.location).items()
    assert len({Path(name).parent for name in files_before}) == 4
    assert len({Path(name).parent for name, _ in changed_files}) == 1
    expected = [(n, "new" if n < 2 else "start") for n in range(40)]
    assert_rows_equal(scan_lake(spark, table).select("id", "name"), expected)


def test_running_checks_count_each_duplicate_key_once_across_batches(
    spark, zones, stream
):
    mapping = items_mapping(zones)
    job = partial(monitors.keep_running_checks, mapping=mapping)
    report = monitors.running_checks_table(mapping)

    stream.deliver(
        job,
        line_table(spark, {items_path(3): ["1", "1", "2", "x"], items_path(4): ["2"]}),
    )
    assert_rows_equal(
        scan_lake(spark, report).drop("year"), [(4, 1, 1, "03"), (1, 0, 0, "04")]
    )
    stream.deliver(job, line_table(spark, {items_path(3, "b.csv"): ["1", "2", "y"]}))
    stream.repeat_last_batch(job)
    assert_rows_equal(
        scan_lake(spark, report).drop("year"), [(7, 2, 2, "03"), (1, 0, 0, "04")]
    )


def test_arrival_lag_handles_late_events_and_negative_lag(spark, zones, stream):
    mapping = items_mapping(zones, columns=COLUMNS_WITH_TIMESTAMP)
    job = partial(monitors.keep_arrival_lag, mapping=mapping, time_column="at")
    arrival_times = {items_path(5): datetime(2021, 6, 1, 0, 0, 0, 500_000)}
    stream.deliver(
        job,
        line_table(
            spark,
            {items_path(5): ["||20210601 00.00.01", "||20210531 00.00.00", "||"]},
            arrival_times,
        ),
    )
    stream.deliver(
        job,
        line_table(
            spark, {items_path(6): ["||20210530 23.59.59", "||20210531 00.30.00"]}
        ),
    )
    expected = [
        (datetime(2021, 6, 1), 1, 0, -1),
        (datetime(2021, 5, 31), 2, 0, 86_400),
        (datetime(2021, 5, 30, 23), 1, 1, 86_401),
    ]
    assert_rows_equal(scan_lake(spark, monitors.arrival_lag_table(mapping)), expected)
