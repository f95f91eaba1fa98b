"""Compute ``row_num``, the 1-based line number within a file.

A window partitioned by file would process a huge file in one task. Instead, lines are numbered
within bounded blocks, then offset by the number of lines in the preceding blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from lakeward import storage
from lakeward.mapping.tables import ROW_NUMBER
from lakeward.operators.joins import broadcast_if_small, materialise_and_check_size

BLOCK_BYTES_KEY = "spark.lakeward.blockBytes"
DEFAULT_BLOCK_BYTES = 8 * 2**20

# The low 33 bits of a monotonically increasing id are the row index within its partition.
_PARTITION_ROW_MASK = 2**33 - 1

_POSITION_COLUMNS = ["file_path", "byte_offset"]
_BLOCK_KEY = ["file_path", "_block"]


def file_block_index(lines: DataFrame) -> Column:
    """Return the index of the ``spark.lakeward.blockBytes``-sized block that a line starts in."""
    block_bytes = int(
        lines.sparkSession.conf.get(BLOCK_BYTES_KEY, str(DEFAULT_BLOCK_BYTES))
    )
    return expr(f"byte_offset div {block_bytes}")


def add_file_row_number(lines: DataFrame) -> DataFrame:
    """Add ``row_num`` to a line table, ordered by ``byte_offset`` within each ``file_path``.

    The lines are shuffled once, by file and block; the join and the window share that shuffle.
    """
    lines = lines.withColumn("_block", file_block_index(lines))
    return _number_block_lines(lines, among=lines)


def number_selected_lines(selected: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``row_num`` to a small subset of a line table, numbered relative to all its lines.

    All blocks are counted, but offsets are shuffled only for blocks containing a selected row.
    """
    selected = storage.checkpoint(selected)
    block = file_block_index(lines).alias("_block")
    positions = lines.select(*_POSITION_COLUMNS, block)
    selected_blocks = broadcast_if_small(selected.select("file_path", block).distinct())
    numbered = _number_block_lines(
        positions.join(selected_blocks, _BLOCK_KEY, "left_semi"), among=positions
    )
    return selected.join(numbered, _POSITION_COLUMNS)


def get_first_line_positions(lines: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``byte_offset`` of each file's first line in a line table."""
    return lines.groupBy("file_path").agg(F.min("byte_offset").alias("byte_offset"))


def drop_first_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's first line from a line table, without numbering or sorting the rows.

    If there are too many files to broadcast their first-line offsets, only lines up to the largest
    of those offsets are shuffled for the join.
    """
    first_positions, is_small = materialise_and_check_size(
        get_first_line_positions(lines)
    )
    if is_small:
        return lines.join(broadcast(first_positions), _POSITION_COLUMNS, "left_anti")
    may_be_first = (
        col("byte_offset") <= first_positions.agg(F.max("byte_offset")).first()[0]
    )
    leading_lines = lines.filter(may_be_first).join(
        first_positions, _POSITION_COLUMNS, "left_anti"
    )
    return leading_lines.unionByName(lines.filter(~may_be_first))


def drop_scanned_first_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's first line from an unfiltered text scan that has one task per split."""
    row_index = monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK)
    return (
        lines.withColumn("_place", row_index)
        .filter("_place > 0 OR split_start > 0")
        .drop("_place")
    )


def number_scanned_lines(lines: DataFrame) -> DataFrame:
    """Add ``row_num`` to the unfiltered lines of a text scan, without shuffling them.

    Text scans have no offsets, but a task reads each split in order. The first pass records each
    split's line count and starting position in its task, and the second derives line numbers from
    them. If the passes disagree, the job fails rather than misnumbering lines. A scan with one
    task per split is safest, since splits otherwise vary with the number of cores.
    """
    split_key = ["file_path", "split_start"]
    lines = lines.withColumn("_read", monotonically_increasing_id())
    splits = lines.groupBy(*split_key).agg(
        F.min("_read").alias("_first"), count("*").alias("_lines")
    )
    splits = broadcast_if_small(
        splits.withColumn("_before", _count_preceding_lines("split_start"))
    )
    row_number = expr(
        "if(_read - _first BETWEEN 0 AND _lines - 1, _before + _read - _first + 1,"
        " raise_error('raw files changed while they were being read: ' || file_path))"
    )
    numbered = lines.join(splits, split_key, "left").withColumn(ROW_NUMBER, row_number)
    return numbered.drop("_read", "_first", "_lines", "_before")


def _number_block_lines(complete_blocks: DataFrame, among: DataFrame) -> DataFrame:
    line_counts = among.groupBy(*_BLOCK_KEY).agg(count("*").alias("_lines"))
    block_offsets = line_counts.select(
        *_BLOCK_KEY, _count_preceding_lines("_block").alias("_before")
    )
    row_in_block = F.row_number().over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("byte_offset")
    )
    return (
        complete_blocks.withColumn("_place", row_in_block)
        .join(block_offsets, _BLOCK_KEY)
        .withColumn(ROW_NUMBER, expr("_before + _place"))
        .drop("_block", "_place", "_before")
    )


def _count_preceding_lines(order_by: str) -> Column:
    return F.sum("_lines").over(
        Window.partitionBy("file_path").orderBy(order_by)
    ) - col("_lines")
