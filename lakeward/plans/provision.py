"""Provisioning: sync the catalog's table definitions with the mappings, over any existing files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakeward import storage
from lakeward.mapping import TableMapping
from lakeward.operators import catalog
from lakeward.plans.typed import validate_mapping


def provision_tables(
    spark: SparkSession,
    mappings: Sequence[TableMapping],
    *,
    repair: bool = True,
    dry_run: bool = False,
) -> list[str]:
    """Drop and recreate the raw and lake tables, then discover their partitions.

    Data files are not modified, so this can also add a column, which reads as null in old files.
    Returns the DDL statements. A dry run returns them without executing them.
    """
    catalog.reject_managed_tables(spark, mappings)
    drops, creates, repairs = [], [], []
    for mapping in mappings:
        validate_mapping(spark, mapping)
        drops += catalog.build_drop_statements(mapping)
        creates += catalog.build_raw_table_statements(mapping)
        creates += catalog.build_lake_table_statements(mapping.lake, mapping)
        repairs += catalog.build_repair_statements(spark, mapping) if repair else []
    statements = list(dict.fromkeys(drops + creates + repairs))
    if not dry_run:
        for mapping in mappings:
            storage.make_folder(spark, mapping.raw.location)
            storage.make_folder(spark, mapping.lake_location)
        catalog.execute_statements(spark, statements)
    return statements
