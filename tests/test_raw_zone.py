"""Tests for uploading, landing and scanning raw files and numbering their lines."""

from __future__ import annotations

import gzip
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from lakeward import LakewardError, SliceError, storage
from lakeward.operators import catalog
from lakeward.operators.joins import BROADCAST_BYTES_KEY
from lakeward.operators.row_numbers import (
    BLOCK_BYTES_KEY,
    drop_first_lines,
    add_file_row_number,
    number_scanned_lines,
)
from lakeward.plans.typed import parse_scanned_lines
from lakeward.session import create_report_df
from lakeward.sinks.file_tasks import FileWriter
from lakeward.sinks.raw import land_lines, land_raw
from lakeward.sinks.upload import to_upload_rows, upload_files, upload_lines
from lakeward.sources.layout import zone_path
from lakeward.sources.line_tables import read_folder_as_line_table
from lakeward.sources.raw_files import scan_compressed, scan_lines, scan_raw
from tests.helpers import (
    assert_rows_equal,
    items_mapping,
    items_path,
    line_table,
    get_executed_plan,
    stored_files,
    write_files,
)

MARCH_PARTITION = {"year": 2021, "month": 3}
DELIVERY_SCHEMA = "file_name string, byte_offset bigint, line string"


def enumerate_file_lines(files: dict) -> list[tuple]:
    return [
        (path, n, line)
        for path, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def test_scan_reads_hive_partitions_as_strings_and_ignores_unexpected_paths(
    spark, zones
):
    ignored_paths = ["year=2021/a.csv", "_staging/a.csv", "year=2021/month=3/a.csv"]
    ignored_paths += [
        f"year=2021/month=03/{name}" for name in (".a.csv", "_a.csv", "old/a.csv")
    ]
    write_files(
        zones.raw_root, {f"shop/items/{path}": ["9|stray"] for path in ignored_paths}
    )
    write_files(
        zones.raw_root, {items_path(3, "a b+c.csv"): ["1|x", ""], items_path(4): ["2"]}
    )
    raw = items_mapping(zones, padded_calendar=True).raw

    march_rows = [("1", "x", "2021", "03"), ("", None, "2021", "03")]
    assert_rows_equal(scan_raw(spark, raw), [*march_rows, ("2", None, "2021", "04")])
    assert_rows_equal(scan_raw(spark, raw, {"month": 3}), march_rows)
    assert_rows_equal(scan_raw(spark, raw, {"year": 1999}), [])


def test_non_hive_partitions_are_named_by_position_and_filtered_by_lake_column(
    spark, zones
):
    files = {
        "2021/04/a.csv.gz": ["1"],
        "2021/04/b.csv": ["2"],
        "2021/süd ost/a.csv": ["3"],
    }
    write_files(f"{zones.raw_root}/shop/items", files)
    raw = items_mapping(zones, partitions="year,site", partitions_style="non-hive").raw

    lines = scan_compressed(spark, raw).select("line", "partition_1", "compressed")
    assert_rows_equal(
        lines, [("1", "04", True), ("2", "04", False), ("3", "süd ost", False)]
    )
    assert_rows_equal(
        scan_lines(spark, raw, {"site": "süd ost"}).select("line"), [("3",)]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_scanned_lines_are_numbered_across_splits_and_packed_files(
    spark, zones, setting, broadcast_bytes
):
    setting("spark.sql.files.maxPartitionBytes", 3000)
    setting("spark.sql.files.openCostInBytes", 10)
    setting(BROADCAST_BYTES_KEY, broadcast_bytes)
    files = {
        items_path(3, f"{size}.csv"): ["x" * (n % 7) for n in range(size)]
        for size in (1, 2, 40, 5000)
    }
    files[items_path(4, "40.csv.gz")] = [str(n) for n in range(3000)]
    write_files(zones.raw_root, files)
    raw = items_mapping(zones).raw

    lines = number_scanned_lines(scan_lines(spark, raw))
    assert lines.select("file_path", "split_start").distinct().count() > len(files)
    assert_rows_equal(
        lines.select(zone_path(raw), "row_num", "line"), enumerate_file_lines(files)
    )


def test_line_numbering_fails_if_file_changes_between_passes(spark, zones):
    write_files(zones.raw_root, {items_path(3): ["abc"]})
    lines = number_scanned_lines(scan_lines(spark, items_mapping(zones).raw))
    write_files(zones.raw_root, {items_path(3): ["a", "b"]})
    with pytest.raises(PySparkException, match="changed while"):
        lines.collect()


def test_reads_folder_as_line_table(spark, zones, setting):
    setting("spark.sql.files.maxPartitionBytes", 1000)
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    files = {
        items_path(3, "a b.csv"): list(map(str, range(900))),
        "shop/items/stray.gz": ["x"],
    }
    write_files(zones.raw_root, files | {"shop/other/a.csv": ["y"]})
    for path in files:
        os.utime(Path(zones.raw_root, path), (86_400, 86_400))

    lines = read_folder_as_line_table(spark, zones.raw_root, "shop/items")

    assert_rows_equal(
        add_file_row_number(lines).select("file_path", "row_num", "line"),
        enumerate_file_lines(files),
    )
    assert_rows_equal(lines.select("arrived_at").distinct(), [(datetime(1970, 1, 2),)])
    assert_rows_equal(
        lines.filter("file_path LIKE '%.gz'").select("byte_offset"), [(1,)]
    )


def test_file_row_numbers_are_consecutive_across_blocks(spark, setting):
    setting(BLOCK_BYTES_KEY, 1000)
    files = {"a/x": ["same"] * 300, "b/x": ["", "1"], "c": ["only"]}
    lines = add_file_row_number(line_table(spark, files))
    assert_rows_equal(
        lines.select("file_path", "row_num", "line"), enumerate_file_lines(files)
    )
    assert lines.filter("byte_offset <> 7 + 100 * (row_num - 1)").isEmpty()


def test_drop_first_lines_avoids_shuffle(spark):
    data_lines = drop_first_lines(line_table(spark, {"a": ["h", "1", "h"], "b": ["h"]}))
    assert "Exchange hashpartitioning" not in get_executed_plan(data_lines)
    assert_rows_equal(data_lines.select("file_path", "line"), [("a", "1"), ("a", "h")])


def test_drop_first_lines_shuffles_only_low_offsets_when_too_large_to_broadcast(
    spark, setting, tmp_path
):
    setting(BROADCAST_BYTES_KEY, 0)
    lines = line_table(spark, {"a": ["h", "1", "h"], "b": ["gone", "h", "2"]})
    lines.filter("line <> 'gone'").write.parquet(str(tmp_path / "lines"))
    data_lines = drop_first_lines(spark.read.parquet(str(tmp_path / "lines")))
    assert "<= 107" in get_executed_plan(data_lines) and "> 107" in get_executed_plan(
        data_lines
    )
    assert_rows_equal(
        data_lines.select("file_path", "line"), [("a", "1"), ("a", "h"), ("b", "2")]
    )


@pytest.mark.parametrize("block_bytes", [700, 2**20])
def test_uploaded_lines_round_trip_in_order_for_every_codec(
    spark, zones, setting, block_bytes
):
    setting(BLOCK_BYTES_KEY, block_bytes)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    lines = [
        "first",
        "\ufeffstarts with a byte order mark",
        "",
        "é🚚",
        *map(str, range(60)),
        "",
    ]
    extensions = ("csv", "gz", "bz2", "deflate", "zst", "lz4", "snappy")
    files = {
        items_path(3, f"a.{ext}"): [*lines, "long" * 100_000] for ext in extensions
    }
    files[items_path(4, "b.gz")] = lines[2:]
    raw = items_mapping(zones).raw

    upload_lines(
        to_upload_rows(line_table(spark, files | {"shop/items/stray": ["x"]}), raw), raw
    )

    assert stored_files(zones.raw_root).keys() == files.keys()
    assert [path.name for path in Path(raw.location).iterdir()] == ["year=2021"]
    actual = number_scanned_lines(scan_lines(spark, raw))
    assert_rows_equal(
        actual.select(zone_path(raw), "row_num", "line"), enumerate_file_lines(files)
    )
    decompressed = gzip.decompress(
        Path(zones.raw_root, items_path(4, "b.gz")).read_bytes()
    )
    assert decompressed.decode().splitlines() == lines[2:]


@pytest.fixture
def joining_storage(spark):
    """Use Hadoop's RawLocalFileSystem, which has no checksums and supports file concatenation."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    overrides = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    original_values = {key: hadoop_conf.get(key) for key in overrides}
    for key, value in overrides.items():
        hadoop_conf.set(key, value)
    yield
    for key, value in original_values.items():
        hadoop_conf.unset(key) if value is None else hadoop_conf.set(key, value)


def test_upload_uses_native_concat_when_filesystem_supports_it(
    spark, zones, setting, joining_storage, monkeypatch
):
    setting(BLOCK_BYTES_KEY, 5)
    monkeypatch.setattr("lakeward.sinks.file_tasks._concatenate", None)
    rows = [
        (name, n, str(n)) for name in ("a.csv", "a.gz") for n in reversed(range(60))
    ]

    upload_lines(
        create_report_df(spark, rows, DELIVERY_SCHEMA),
        items_mapping(zones).raw,
        MARCH_PARTITION,
    )

    plain, compressed = (
        Path(zones.raw_root, items_path(3, name)).read_bytes()
        for name in ("a.csv", "a.gz")
    )
    assert (
        plain == gzip.decompress(compressed) == b"".join(b"%d\n" % n for n in range(60))
    )


def test_upload_writes_leading_bom_once(spark, zones):
    raw = items_mapping(zones).raw
    upload_lines(
        create_report_df(spark, [("a.csv", 0, "\ufeff1")], DELIVERY_SCHEMA),
        raw,
        MARCH_PARTITION,
    )
    assert Path(zones.raw_root, items_path(3)).read_bytes() == "\ufeff1\n".encode()


def test_upload_overwrites_only_file_with_same_name(spark, zones):
    write_files(
        zones.raw_root,
        {items_path(3): ["old", "older"], items_path(3, "b.csv"): ["stays"]},
    )
    raw = items_mapping(zones).raw
    upload_df = create_report_df(
        spark, [("a.csv", 0, "new", 3)], f"{DELIVERY_SCHEMA}, month int"
    )
    upload_lines(upload_df, raw, {"year": 2021})
    assert_rows_equal(scan_lines(spark, raw).select("line"), [("new",), ("stays",)])


@pytest.mark.parametrize("name", ["../a.csv", "_a.csv", None])
def test_upload_with_invalid_file_name_writes_nothing(spark, zones, name):
    upload_df = create_report_df(
        spark, [("good.csv", 0, "1"), (name, 0, "2")], DELIVERY_SCHEMA
    )
    with pytest.raises(PySparkException, match="no load would read"):
        upload_lines(upload_df, items_mapping(zones).raw, MARCH_PARTITION)
    assert stored_files(zones.raw_root) == {}


@pytest.mark.parametrize(
    "arguments", [{"year": 2021}, {"year": 2021, "month": "../.."}]
)
def test_upload_rejects_missing_or_invalid_partition_values(spark, zones, arguments):
    with pytest.raises(SliceError):
        upload_lines(
            create_report_df(spark, [], DELIVERY_SCHEMA),
            items_mapping(zones).raw,
            arguments,
        )


@pytest.mark.parametrize("blocks", [[0, 0], [0, 1]])
def test_upload_task_retry_is_idempotent(tmp_path, blocks):
    writer = FileWriter((tmp_path / "table").as_uri(), tmp_path.as_uri())
    for block, line in zip(blocks, ["1\n", "2\n"]):
        (tmp_path / str(block)).mkdir(exist_ok=True)
        with (tmp_path / f"{block}/part-0.txt").open("a") as part_file:
            part_file.write(line)
    folders = [
        dict(path="a.csv", block=block, folder=str(block))
        for block in sorted(set(blocks))
    ]
    batch = pa.RecordBatch.from_pylist(folders)
    list(writer.find_parts([batch]))
    parts = list(writer.find_parts([batch]))
    for _ in range(2):
        list(writer.join_parts(parts))
        assert (tmp_path / "table/a.csv").read_text() == "1\n2\n"


def test_land_lines_splits_large_file_into_part_files(spark, zones, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", 2000)
    raw = items_mapping(zones, partitions_style="non-hive").raw
    lines = list(map(str, range(3000)))
    files = {
        "shop/items/2021/03/a.csv": lines,
        "shop/items/2021/04/a.gz": [""],
        "stray": ["x"],
    }

    land_lines(storage.checkpoint(line_table(spark, files).repartition(4)), raw)

    expected = [(line, "03", False) for line in lines] + [("", "04", True)]
    assert_rows_equal(
        scan_compressed(spark, raw).select("line", "partition_1", "compressed"),
        expected,
    )
    assert len(stored_files(f"{raw.location}/2021/03")) == 4


def test_files_are_copied_byte_for_byte(spark, zones, tmp_path):
    source = tmp_path / "new items.csv.gz"
    source.write_bytes(gzip.compress(b"1|a\r\n2|b"))
    raw = items_mapping(zones, partitions_style="non-hive").raw

    upload_files(spark, raw, MARCH_PARTITION, [source])

    assert (
        Path(raw.location, "2021/03", source.name).read_bytes() == source.read_bytes()
    )
    for files in ([tmp_path / "absent.csv"], [source, source]):
        with pytest.raises(LakewardError):
            upload_files(spark, raw, MARCH_PARTITION, files)


@pytest.mark.parametrize(
    "settings",
    [
        {"decimal_format": "sap", "compression_type": "gzip"},
        {"source_format": "json", "partitions_style": "non-hive"},
    ],
)
def test_land_raw_round_trips_rows_and_preserves_existing_files(spark, zones, settings):
    data_types = [
        "bigint",
        "varchar",
        "decimal",
        "date",
        "timestamp",
        "boolean",
        "double",
        "array<varchar>",
    ]
    columns = [
        {"new_name": f"c{n}", "data_type": dtype} for n, dtype in enumerate(data_types)
    ]
    mapping = items_mapping(zones, columns=columns, **settings)
    values = (
        -1,
        'é "\\',
        Decimal("-0.50"),
        date(1, 1, 1),
        datetime(2021, 3, 4),
        True,
        1e-7,
        ("a", None),
    )
    rows = [(*values, "2021", "03"), (*[None] * len(data_types), "2021", "04")]
    typed_df = spark.createDataFrame(rows, mapping.lake.struct)
    catalog.create_raw_table(spark, mapping)

    land_raw(typed_df, mapping)
    land_raw(
        typed_df.filter("month = '03'").drop("year", "month"), mapping, MARCH_PARTITION
    )

    assert_rows_equal(
        parse_scanned_lines(scan_lines(spark, mapping.raw), mapping), [*rows, rows[0]]
    )
    gzip_flags = {name.endswith(".gz") for name in stored_files(zones.raw_root)}
    assert gzip_flags == {"compression_type" in settings}
