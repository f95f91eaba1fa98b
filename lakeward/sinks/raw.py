"""Write rows and lines to the raw zone with Spark's text writer, as files a mapping can read."""

from __future__ import annotations

import re
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    struct,
    to_json,
)

from lakeward import storage
from lakeward.errors import MappingError
from lakeward.functions.conversion import to_raw_value
from lakeward.mapping import ColumnType, RawTable, SliceArguments, TableMapping
from lakeward.mapping.slices import any_slice
from lakeward.mapping.tables import json_key
from lakeward.operators import catalog
from lakeward.session import run_all
from lakeward.sources import layout
from lakeward.sources.fields import NULL_MARKER
from lakeward.sources.lake import distinct_slices
from lakeward.sources.line_tables import filter_table_lines
from lakeward.sqltext import quoted_col, properties


def render_lines(df: DataFrame, mapping: TableMapping) -> DataFrame:
    """Serialize lake rows in the mapping's raw format, returning ``line`` and partition columns.

    Delimited text has no quoting, so delimiters and line breaks in values are replaced by spaces.
    """
    if any(column.formula for column in mapping.columns):
        raise MappingError(
            f"table {mapping.name} has formulas, which cannot be written back"
        )
    if missing := [name for name in mapping.lake.columns if name not in df.columns]:
        raise MappingError(f"rows for {mapping.name} lack the columns {missing}")
    line = _json_line(mapping) if mapping.raw.is_json else _delimited_line(mapping)
    return df.select(line.alias("line"), *mapping.partitions)


def land_raw(
    df: DataFrame, mapping: TableMapping, slice_args: SliceArguments | None = None
) -> None:
    """Append rows to the registered raw table as new files, keeping the existing files.

    Partition values come from the slice where specified, and otherwise from the rows. Partitions
    are registered first, which lets Spark also write to bare (non-Hive-style) folders.
    """
    spark, raw = df.sparkSession, mapping.raw
    static_partitions = any_slice(slice_args, raw.partitions)
    df = df.withColumns({name: lit(value) for name, value in static_partitions.items()})
    lines = render_lines(df, mapping)
    if raw.partitions:
        slices = distinct_slices(df, raw.partitions)
        catalog.execute_statements(
            spark, catalog.build_add_partition_statements(raw, slices)
        )
        lines = lines.hint("rebalance", *raw.partitions) if len(slices) > 1 else lines
    options = properties({"compression": raw.compression})
    statement = (
        f"INSERT INTO {raw.lines_identifier} WITH {options} SELECT * FROM {{lines}}"
    )
    spark.sql(statement, lines=lines)


def land_lines(lines: DataFrame, raw: RawTable) -> None:
    """Append the contents of a line table to the raw zone as part files written in parallel.

    Partition folders and compression (gzip or none) are preserved, but file names and line order
    are not, so this suits mappings without ``row_num``. The raw table need not be registered.
    """
    spark = lines.sparkSession
    partition_renames = dict(zip(raw.partition_columns, raw.partitions))
    table_lines = filter_table_lines(lines, raw).withColumnsRenamed(partition_renames)
    is_gzip = col("file_path").endswith(".gz")
    with storage.temporary_folder(
        spark, "_landing", parent=raw.location
    ) as staging_dir:

        def write_parts(compression: str, condition: Column) -> None:
            output_df = table_lines.filter(condition).select("line", *raw.partitions)
            writer = output_df.hint("rebalance", *raw.partitions).write.partitionBy(
                *raw.partitions
            )
            writer.text(f"{staging_dir}/{compression}", compression)

        run_all(
            spark,
            [
                partial(write_parts, "gzip", is_gzip),
                partial(write_parts, "none", ~is_gzip),
            ],
        )
        partition_glob = "".join(f"/{name}=*" for name in raw.partitions)
        for folder in storage.glob_folders(
            spark, f"{storage.escape_glob(staging_dir)}/*{partition_glob}"
        ):
            values = layout.folder_slice(replace(raw, bare_folders=False), folder)
            storage.publish_files(spark, folder, layout.slice_location(raw, values))


def _json_line(mapping: TableMapping) -> Column:
    fields = {
        json_key(column.field): to_raw_value(
            quoted_col(column.name), mapping.type_of(column)
        )
        for column in mapping.columns
    }
    return to_json(struct(*(value.alias(key) for key, value in fields.items())))


def _delimited_line(mapping: TableMapping) -> Column:
    delimiter = mapping.raw.delimiter
    fields = (
        _delimited_field(quoted_col(column.name), mapping.type_of(column), delimiter)
        for column in mapping.columns
    )
    return concat_ws(delimiter, *fields)


def _delimited_field(value: Column, column_type: ColumnType, delimiter: str) -> Column:
    raw_value = to_raw_value(value, column_type)
    text = to_json(raw_value) if column_type.is_array else raw_value.cast("string")
    if column_type.is_text:
        text = regexp_replace(text, rf"{re.escape(delimiter)}|[\r\n]", " ")
    else:
        text = F.replace(text, lit(delimiter), lit(" "))
    return coalesce(text, lit(NULL_MARKER))
