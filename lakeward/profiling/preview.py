"""Preview a reproducible random sample of raw lines alongside their typed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from lakeward.mapping import TableMapping
from lakeward.mapping.tables import ROW_NUMBER
from lakeward.operators.row_numbers import number_selected_lines
from lakeward.operators.transform import cast_records
from lakeward.plans.typed import parse_records
from lakeward.sources.fields import NULL_MARKER

_SAMPLE_BUCKETS = 64


def sample_preview(
    lines: DataFrame, mapping: TableMapping, per_slice: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``per_slice`` lines from each raw slice, after the mapping's filters.

    Selects the lines with the lowest hashes of their source position, so the sample is independent
    of input order and partitioning. Each task shuffles only its local top N into one of a few
    buckets, and only the final sample is numbered and cast.
    """
    display_columns = ["line"] if "line" in lines.columns else mapping.raw.fields
    line = array_join(array(*display_columns), mapping.raw.delimiter, NULL_MARKER)
    records = parse_records(lines.withColumn("_line", line), mapping)
    position_hash = xxhash64(lit(seed), "file_path", "byte_offset")
    records = records.withColumns(
        {"_lot": position_hash, "_heat": spark_partition_id() % _SAMPLE_BUCKETS}
    )
    partitions = mapping.raw.partition_columns
    candidates = _take_lowest_hashes(records, [*partitions, "_heat"], per_slice)
    sample = _take_lowest_hashes(candidates, partitions, per_slice)
    if ROW_NUMBER not in sample.columns:
        sample = number_selected_lines(sample, lines)
    typed = cast_records(sample, mapping, keep=["file_path", ROW_NUMBER, "_line"])
    return typed.withColumnRenamed("_line", "line")


def _take_lowest_hashes(
    records: DataFrame, group_columns: Sequence[str], limit: int
) -> DataFrame:
    window = Window.partitionBy(*group_columns).orderBy(
        "_lot", "file_path", "byte_offset"
    )
    ranked = records.withColumn("_place", row_number().over(window))
    return ranked.filter(f"_place <= {limit}").drop("_place")
