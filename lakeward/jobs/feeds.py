"""Readers for the exported feeds, and an isolated sandbox for job output."""

from __future__ import annotations

import logging
import tomllib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from lakeward import storage
from lakeward.errors import LakewardError
from lakeward.ingestion import Ingestion
from lakeward.mapping import LakeTable, Project, TableMapping, Zones
from lakeward.operators.catalog import repair_raw_partitions
from lakeward.plans.provision import provision_tables
from lakeward.plans.typed import parse_records, typed_rows
from lakeward.session import run_all
from lakeward.sinks.lake import write_lake, write_lake_files
from lakeward.sinks.raw import land_lines
from lakeward.sinks.upload import to_upload_rows, upload_lines
from lakeward.sources.fields import split_fields
from lakeward.sources.lake import scan_lake_files
from lakeward.sources.line_tables import (
    LINE_SCHEMA,
    split_line_schema,
    filter_table_lines,
)
from lakeward.sqltext import literal

log = logging.getLogger(__name__)

ORDERS = "sales_orders"
POSTINGS = "sales_postings"
CUSTOMERS = "sales_customers"
EVENTS = "web_events"
READINGS = "plant_readings"
SALES_TABLES = (ORDERS, POSTINGS, CUSTOMERS)

ORDER_HEADER = ("ID", "CUSTOMER", "STATUS", "TOTAL", "DATE", "PRIORITY")

MARCH_2024 = {"year": 2024, "month": 3}

_POSTINGS_SCHEMA = split_line_schema(field_count=12)


def load_feeds_project() -> Project:
    text = (
        resources.files(__package__).joinpath("feeds.toml").read_text(encoding="utf-8")
    )
    return Project.from_definition(tomllib.loads(text))


class Feeds:
    """Reader for exported feeds, identified by lake table name, such as ``sales_orders``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.project = load_feeds_project()
        self._data_dir = data_dir

    def mapping(self, table: str) -> TableMapping:
        flow, name = table.split("_", 1)
        return self.project.flow(flow).table(name)

    def amend(self, table: str, **settings: object) -> None:
        """Override settings in a table's definition for all subsequent calls."""
        self.project = self.project.amend(*table.split("_", 1), **settings)

    def lines(self, table: str) -> DataFrame:
        """Read all raw lines of a table, including files that do not match its path layout."""
        return self._read(
            "raw", table, _POSTINGS_SCHEMA if table == POSTINGS else LINE_SCHEMA
        )

    def fields(self, table: str) -> DataFrame:
        """Return uncleaned, unfiltered raw fields from files matching the table's path layout."""
        raw_table = self.mapping(table).raw
        return split_fields(filter_table_lines(self.lines(table), raw_table), raw_table)

    def records(self, table: str, *, numbered: bool = False) -> DataFrame:
        """Return the cleaned fields of the lines that pass the table mapping's filters."""
        return parse_records(self.lines(table), self.mapping(table), numbered=numbered)

    def typed(self, table: str) -> DataFrame:
        """Return the typed rows that a load of all partitions would write."""
        return typed_rows(self.lines(table), self.mapping(table))

    def snapshot(self, table: str) -> DataFrame:
        """Read previously loaded lake rows. Partition columns are exported as ``slice_<name>``."""
        lake = self.mapping(table).lake
        exported = replace(
            lake, partitions=tuple(f"slice_{name}" for name in lake.partitions)
        )
        return self._read("lake", table, exported.struct).toDF(*lake.columns)

    def _read(self, zone: str, table: str, schema: StructType | str) -> DataFrame:
        name = table.split("_", 1)[1]
        return self.spark.read.schema(schema).parquet(
            f"{self._data_dir}/{zone}_{name}.parquet"
        )


class Sandbox(Feeds):
    """Empty raw and lake zones on shared scratch storage, with isolated catalog schemas.

    Exiting the ``with`` block drops the schemas. The files are retained until the application
    ends, so DataFrames returned by :meth:`read_back` remain usable.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self.folder = storage.create_app_scratch_folder(spark, "sandbox")
        token = uuid.uuid4().hex[:12]
        zones = Zones(
            f"{self.folder}/raw", f"{self.folder}/lake", f"raw_{token}", f"lake_{token}"
        )
        self.project = replace(self.project, zones=zones)
        self._schemas = (zones.raw_schema, zones.lake_schema)

    def __enter__(self) -> Sandbox:
        for schema in self._schemas:
            self.spark.sql(
                f"CREATE SCHEMA {schema} LOCATION {literal(f'{self.folder}/{schema}')}"
            )
        return self

    def __exit__(self, *exc_info: object) -> None:
        for schema in self._schemas:
            self.spark.sql(f"DROP SCHEMA {schema} CASCADE")

    @property
    def ingestion(self) -> Ingestion:
        return Ingestion(self.spark, self.project)

    def prepare(
        self, *tables: str, raw_files: Sequence[str] = (), lake_rows: Sequence[str] = ()
    ) -> None:
        """Register ``tables`` in the catalog and optionally seed them with data.

        Writes raw files for the tables in ``raw_files`` and restores lake snapshots for those
        ``tables`` also listed in ``lake_rows``. Raw partitions are not registered.
        """

        def register_and_restore(table: str) -> None:
            provision_tables(self.spark, [self.mapping(table)], repair=False)
            if table in lake_rows:
                write_lake(self.snapshot(table), self.mapping(table).lake)

        raw_writes = [partial(self.store_raw_files, table) for table in raw_files]
        run_all(
            self.spark,
            raw_writes + [partial(register_and_restore, table) for table in tables],
        )

    def store_raw_files(self, table: str) -> None:
        """Write a table's lines as text files, skipping files that do not match its path layout.

        If the mapping uses row numbers, the source files are reproduced exactly. Otherwise, the
        lines are written in parallel as part files.
        """
        mapping = self.mapping(table)
        lines_df = self.lines(table)
        if mapping.uses_row_number:
            upload_lines(to_upload_rows(lines_df, mapping.raw), mapping.raw)
        else:
            land_lines(lines_df, mapping.raw)

    def discover_raw_partitions(self, table: str) -> None:
        """Register all of a table's raw partitions found on storage."""
        repair_raw_partitions(self.spark, self.mapping(table).raw)

    def store_lake_files(self, table: str) -> None:
        """Write a table's snapshot to its lake directories without updating the catalog."""
        write_lake_files(self.snapshot(table), self.mapping(table).lake)

    def read_back(self, table: str | LakeTable) -> DataFrame:
        """Read a lake table's current files directly from storage."""
        lake = self.mapping(table).lake if isinstance(table, str) else table
        return scan_lake_files(self.spark, lake)

    def slice_sizes(self, table: str) -> DataFrame:
        """Return the row count of each non-empty lake partition as ``lake_rows``."""
        by_partition = self.read_back(table).groupBy(*self.mapping(table).partitions)
        return by_partition.agg(count("*").alias("lake_rows"))


@contextmanager
def expecting_refusal() -> Iterator[None]:
    """Assert that the block raises :class:`LakewardError`, then log and suppress the error."""
    try:
        yield
    except LakewardError as exc:
        log.info("refused, as it should be: %s", exc)
    else:
        raise RuntimeError("a call that should have been refused went through")
