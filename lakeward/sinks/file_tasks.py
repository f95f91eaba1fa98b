"""Executor-side upload logic, needed because Spark's own writers cannot set output file names.

Each task attempt writes to a unique name in the upload's hidden staging folder, and a file is
published to its final path in a single move. Retried or speculative tasks are therefore safe, and
readers never see a partial file. The module depends only on Arrow and is shipped with the task.
"""

from __future__ import annotations

import posixpath
import shutil
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs

PART_SCHEMA = "path string, block bigint, part string, size bigint"
DONE_SCHEMA = "path string"

_COPY_BUFFER_BYTES = 8 * 2**20


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}"
    )


class FileWriter:
    """Writes named files under a table's location, via a staging folder on the same file system."""

    def __init__(self, location_uri: str, work_uri: str):
        self.location_uri = location_uri
        self.work_uri = work_uri

    def find_parts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the part file that Spark wrote to the ``folder`` of each ``path`` and ``block``.

        Folder and part paths are relative to the staging folder. Zstandard parts are compressed
        here, because Spark's text writer requires Hadoop's native library for that codec.
        """
        filesystem, staging_dir = open_location(self.work_uri)
        for batch in batches:
            parts, sizes = [], []
            for row in batch.to_pylist():
                file_infos = filesystem.get_file_info(
                    fs.FileSelector(f"{staging_dir}/{row['folder']}")
                )
                (part,) = (
                    file.path
                    for file in file_infos
                    if file.base_name.startswith("part-")
                )
                if row["path"].lower().endswith((".zst", ".zstd")):
                    compressed_path = _concatenate(
                        filesystem, staging_dir, [(filesystem, part)], "zstd"
                    )
                    parts.append(posixpath.basename(compressed_path))
                else:
                    parts.append(f"{row['folder']}/{posixpath.basename(part)}")
                sizes.append(
                    filesystem.get_file_info(f"{staging_dir}/{parts[-1]}").size
                )
            part_columns = {
                "part": pa.array(parts, pa.string()),
                "size": pa.array(sizes, pa.int64()),
            }
            yield pa.record_batch(
                {"path": batch["path"], "block": batch["block"], **part_columns}
            )

    def join_parts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Concatenate each path's part files, which must arrive in order, into the final file."""
        filesystem, staging_dir = open_location(self.work_uri)
        _, location = open_location(self.location_uri)
        published_paths = []
        for path, group in groupby(_rows(batches), key=itemgetter("path")):
            first, *rest = group
            target = f"{location}/{path}"
            if rest:
                sources = [
                    (filesystem, f"{staging_dir}/{part['part']}")
                    for part in (first, *rest)
                ]
                _publish(
                    filesystem, _concatenate(filesystem, staging_dir, sources), target
                )
            else:
                _publish_once(
                    filesystem, f"{staging_dir}/{first['part']}", target, first["size"]
                )
            published_paths.append(path)
        yield pa.record_batch({"path": pa.array(published_paths, pa.string())})

    def copy_files(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copy each ``source`` URI to its ``path``, byte for byte."""
        filesystem, staging_dir = open_location(self.work_uri)
        _, location = open_location(self.location_uri)
        for batch in batches:
            for row in batch.to_pylist():
                staged_path = _concatenate(
                    filesystem, staging_dir, [open_location(row["source"])]
                )
                _publish(filesystem, staged_path, f"{location}/{row['path']}")
            yield batch.select(["path"])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _pieces(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield the concatenated text of consecutive rows in a batch with the same path and block."""
    for batch in filter(len, batches):
        paths = batch["path"]
        blocks = batch["block"]
        texts = batch["text"]
        key_changed = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(blocks[1:], blocks[:-1])
        )
        starts = np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1
        offsets = [0, *starts.tolist(), len(batch)]
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(offsets, texts), pa.scalar("", texts.type)
        )
        for start, chunk in zip(offsets, chunks):
            yield (
                paths[start].as_py(),
                blocks[start].as_py(),
            ), chunk.as_buffer().to_pybytes()


def _concatenate(
    filesystem: fs.FileSystem,
    staging_dir: str,
    sources: Iterable[tuple[fs.FileSystem, str]],
    compression: str | None = None,
) -> str:
    output_path = f"{staging_dir}/{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        output_path, compression=compression
    ) as output_stream:
        for source_filesystem, source in sources:
            with source_filesystem.open_input_stream(
                source, compression=None
            ) as input_stream:
                shutil.copyfileobj(input_stream, output_stream, _COPY_BUFFER_BYTES)
    return output_path


def _publish(filesystem: fs.FileSystem, staged_path: str, target: str) -> None:
    filesystem.create_dir(posixpath.dirname(target))
    filesystem.move(staged_path, target)


def _publish_once(filesystem: fs.FileSystem, part: str, target: str, size: int) -> None:
    """Move a single-part file to its target, unless an earlier task attempt already did."""
    try:
        _publish(filesystem, part, target)
    except OSError:
        part_info, target_info = filesystem.get_file_info([part, target])
        if part_info.type != fs.FileType.NotFound or target_info.size != size:
            raise
