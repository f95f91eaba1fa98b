"""A data dictionary that combines catalog metadata with statistics for each lake column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, lit

from lakeward.mapping import LakeTable
from lakeward.sources.lake import catalog_entry, scan_lake
from lakeward.sqltext import identifier, literal


def build_data_dictionary(spark: SparkSession, table: LakeTable) -> DataFrame:
    """Return one row per column of a registered table with its metadata, null count, min and max.

    Descriptions, tags and flags come from the catalog, so they match what any reader of the
    table sees. Statistics for all columns are computed in a single scan.
    """
    df = scan_lake(spark, table)
    entry = catalog_entry(spark, table)
    properties = entry.get("table_properties", {})
    flags = {
        "is_key": properties.get("key_columns", "").split(","),
        "is_required": properties.get("required_columns", "").split(","),
        "is_partition": table.partitions,
    }
    structs = []
    for field in df.schema:
        exprs = {
            "column_name": literal(field.name),
            "data_type": literal(field.dataType.simpleString()),
            "description": literal(field.metadata.get("comment", "")),
            **{flag: str(field.name in names) for flag, names in flags.items()},
            "row_count": "count(*)",
            "null_rows": f"count_if({identifier(field.name)} IS NULL)",
            "least_value": f"string(min({identifier(field.name)}))",
            "greatest_value": f"string(max({identifier(field.name)}))",
        }
        structs.append(
            f"struct({', '.join(f'{sql} AS {name}' for name, sql in exprs.items())})"
        )
    return df.agg(expr(f"array({', '.join(structs)}) AS columns")).select(
        lit(table.name).alias("table_name"),
        lit(entry.get("comment", "")).alias("table_description"),
        lit(properties.get("tags", "")).alias("tags"),
        inline("columns"),
    )
