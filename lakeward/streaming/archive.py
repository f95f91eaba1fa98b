"""Archive of a stream's input rows, stored in a bounded number of partitions per slice.

Each batch adds a *part* to every slice it affects. When a slice has too many parts, the batch also
writes a *compacted part* containing all of the slice's rows to date. Only later batches read that
part and delete the ones it supersedes. They start after the compacting batch has committed, so a
crash cannot lose rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lakeward.mapping import LakeTable, Slice
from lakeward.sinks.lake import truncate_slices, overwrite_dynamic_partitions
from lakeward.sources.lake import distinct_slices, filter_slices, scan_lake

# The last partition column of an archive table.
BATCH_PARTITION = "batch"
_COMPACTED_SUFFIX = "_fold"


class _ArchivePart(NamedTuple):
    batch_id: int
    is_fold: bool

    @classmethod
    def parse(cls, label: str) -> _ArchivePart:
        return cls(
            int(label.removesuffix(_COMPACTED_SUFFIX).rpartition("_")[2]),
            label.endswith(_COMPACTED_SUFFIX),
        )

    def label(self, stream_id: str) -> str:
        return f"{stream_id}_{self.batch_id}{_COMPACTED_SUFFIX if self.is_fold else ''}"


def archive_batch(
    batch_df: DataFrame,
    archive: LakeTable,
    stream_id: str,
    batch_id: int,
    max_parts: int,
) -> tuple[list[Slice], DataFrame]:
    """Archive a batch and return the affected slices and all of the stream's rows in them.

    Slices with more than ``max_parts`` parts are compacted. A retried batch overwrites its previous
    output. Rows from other streams are neither read nor deleted.
    """
    spark = batch_df.sparkSession
    slice_columns = archive.partitions[:-1]

    def write_part(part: _ArchivePart, df: DataFrame) -> list[Slice]:
        labelled_df = df.withColumn(BATCH_PARTITION, lit(part.label(stream_id)))
        _, written_partitions = overwrite_dynamic_partitions(labelled_df, archive)
        return [
            {name: spec[name] for name in slice_columns} for spec in written_partitions
        ]

    def read_parts(specs: Sequence[Slice]) -> DataFrame:
        return filter_slices(scan_lake(spark, archive), archive.partitions, specs)

    affected_slices = write_part(_ArchivePart(batch_id, is_fold=False), batch_df)
    archived_df = scan_lake(spark, archive).filter(
        col(BATCH_PARTITION).startswith(stream_id)
    )
    parts_by_slice = defaultdict(dict)
    for spec in distinct_slices(
        filter_slices(archived_df, slice_columns, affected_slices), archive.partitions
    ):
        parts_by_slice[tuple(map(spec.get, slice_columns))][
            _ArchivePart.parse(spec[BATCH_PARTITION])
        ] = spec

    compacted_part = _ArchivePart(batch_id, is_fold=True)
    to_read = []
    to_compact = []
    to_delete = []
    for parts in parts_by_slice.values():
        committed_compactions = (
            part for part in parts if part.is_fold and part < compacted_part
        )
        base_part = max(committed_compactions, default=min(parts))
        active_specs = [
            spec for part, spec in parts.items() if base_part <= part < compacted_part
        ]
        to_read += active_specs
        to_compact += active_specs if len(active_specs) > max_parts else []
        to_delete += [spec for part, spec in parts.items() if part < base_part]
    truncate_slices(spark, archive, to_delete)
    if to_compact:
        write_part(
            compacted_part, read_parts(to_compact).hint("rebalance", *slice_columns)
        )
    return affected_slices, read_parts(to_read)
