"""Write download files with custom names directly from Spark tasks.

Spark's writers generate their own file names and commit one directory at a time, which is slow for
many small downloads. Here each task writes its files directly to the shared file system, and a
stored table, the *index*, lists them. Files are published only once their index is committed.

A file too large for one task is stored as numbered parts holding consecutive byte ranges;
:func:`stream_file` concatenates them.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhub.model import NotFoundError
from tallyhub.operators.grouping import PartitionedGroups
from tallyhub.paths import SharedPath
from tallyhub.session import get_shuffle_partitions
from tallyhub.sinks.store import Table

_MAX_SEGMENT_LENGTH = 255
_COPY_BUFFER_BYTES = 8 * 1024 * 1024
_PARTS_PER_TASK = 2000


def new_folder_path(index: Table) -> str:
    """Return a unique directory URI for an index's files."""
    return SharedPath(index.spark, f"{index.path}/files-{uuid.uuid4().hex}").uri()


def encode_file_name(name: str) -> str:
    """Encode a logical file name as a physical path relative to its directory.

    Names come from input data, so they are escaped to prevent path traversal. Segments that exceed
    the file system's length limit are truncated and suffixed with a hash.
    """
    segments = []
    for segment in name.split("/"):
        encoded = re.sub(r"\A\.", "%2E", quote(segment, safe="")) or "%"
        if len(encoded) > _MAX_SEGMENT_LENGTH:
            encoded = f"{encoded[:100]}~{hashlib.sha256(encoded.encode()).hexdigest()}"
        segments.append(encoded)
    return "/".join(segments)


def _resolve_path(folder: str, name: str) -> tuple[FileSystem, str]:
    filesystem, path = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", folder))
    return filesystem, f"{path}/{encode_file_name(name)}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it, so task retries never expose partial output."""
    filesystem, path = _resolve_path(folder, name)
    parent = path.rpartition("/")[0]
    filesystem.create_dir(parent)
    # Readers skip hidden files, so temporary files left by a lost executor are ignored.
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(folder, name)
    return filesystem.open_input_stream(path, compression=None)


def partition_by_part(
    lines: DataFrame, key_cols: Sequence[str], sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Hash-partition and sort lines by file key and ``part``, which is null for single-part files."""
    # Sorting by a hash first avoids most string comparisons between different parts.
    sort_prefix = [F.xxhash64(*key_cols, "part"), *key_cols, "part"]
    return lines.repartition(*key_cols, "part").sortWithinPartitions(
        *sort_prefix, *sort_cols
    )


def partition_by_range(
    lines: DataFrame, sort_cols: Sequence[Column | str], num_parts: int | None = None
) -> DataFrame:
    """Range-partition and sort lines, using the partition ID as the ``part`` number.

    ``sort_cols`` must start with the columns that identify a file.
    """
    partitioned = lines.repartitionByRange(
        *([num_parts] if num_parts else []), *sort_cols
    )
    return partitioned.sortWithinPartitions(*sort_cols).withColumn(
        "part", F.spark_partition_id()
    )


def compute_num_parts(materialized_df: DataFrame, rows_per_part: int) -> int:
    """Return a part count for materialized rows that limits part size and preserves parallelism."""
    return max(
        get_shuffle_partitions(materialized_df.sparkSession),
        materialized_df.count() // rows_per_part,
    )


def partition_by_file(
    lines: PartitionedGroups, sort_cols: Sequence[Column | str], rows_per_part: int
) -> DataFrame:
    """Sort lines already partitioned by file. Only split files use :func:`partition_by_range`."""
    return lines.each(
        lambda unsplit_df: unsplit_df.sortWithinPartitions(*sort_cols).withColumn(
            "part", F.lit(0)
        ),
        lambda split_df: partition_by_range(
            split_df, sort_cols, compute_num_parts(split_df, rows_per_part)
        ),
    ).united()


def find_run_boundaries(batch: pa.RecordBatch) -> list[int]:
    """Return the start offset of each (``file_name``, ``part``) run, plus the final end offset."""
    run_ends = [
        pc.run_end_encode(batch[name]).run_ends for name in ("file_name", "part")
    ]
    return sorted({0, *pa.concat_arrays(run_ends).to_pylist()})


def iter_text_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[tuple]]]:
    """Group sorted lines by part, yielding its metadata columns and (line count, bytes) chunks."""

    def iter_chunks() -> Iterator[tuple[dict, tuple]]:
        for batch in batches:
            boundaries = find_run_boundaries(batch)
            lines = pa.ListArray.from_arrays(boundaries, batch["text"])
            texts = pc.binary_join(lines, pa.scalar("\n", batch["text"].type))
            metadata_rows = batch.drop_columns("text").take(boundaries[:-1]).to_pylist()
            for metadata, (start, end), text in zip(
                metadata_rows, pairwise(boundaries), texts
            ):
                yield metadata, (end - start, text.as_buffer().to_pybytes() + b"\n")

    for metadata, group in groupby(iter_chunks(), key=lambda item: item[0]):
        yield metadata, (chunk for _, chunk in group)


def write_text_files(
    sorted_lines: DataFrame, folder: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Write each sorted line's ``text`` to its ``file_name`` when the returned index is evaluated.

    ``passthrough_cols`` must be constant within each file and are copied to the index.
    """
    lines = sorted_lines.select("file_name", "part", *passthrough_cols, "text")
    part_schema = StructType.fromDDL(
        "folder string, part_name string, n_lines bigint, size_bytes bigint"
    )
    schema = StructType(lines.schema.fields[:-1] + part_schema.fields)
    arrow_schema = to_arrow_schema(schema)

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = []
        for metadata, chunks in iter_text_parts(batches):
            suffix = "" if metadata["part"] is None else f".part-{metadata['part']:06d}"
            name = metadata["file_name"] + suffix
            entry = dict(
                metadata, folder=folder, part_name=name, n_lines=0, size_bytes=0
            )
            with create_file(folder, name) as stream:
                for line_count, data in chunks:
                    entry["n_lines"] += line_count
                    entry["size_bytes"] += stream.write(data)
            index.append(entry)
        yield pa.RecordBatch.from_pylist(index, arrow_schema)

    return lines.mapInArrow(write_parts, schema)


def _split_records(content: bytes) -> pa.Array:
    """Split delimited text into records at newlines outside double quotes."""
    data = np.frombuffer(content, np.uint8)
    quote_positions, line_ends = (np.flatnonzero(data == ord(char)) for char in '"\n')
    line_ends = line_ends[np.searchsorted(quote_positions, line_ends) % 2 == 0]
    offsets = np.append(0, line_ends - np.arange(len(line_ends)))
    text_buffer = pa.py_buffer(np.delete(data, line_ends))
    return pa.LargeStringArray.from_buffers(
        len(line_ends), pa.py_buffer(offsets), text_buffer
    )


def read_records(parts: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Read indexed delimited files into one row per record, with ``passthrough_cols`` and ``text``.

    Each task loads one part at a time and fails if its record count or size differs from the index.
    """
    schema = StructType(
        parts.select(*passthrough_cols).schema.fields
        + StructType.fromDDL("text string").fields
    )
    arrow_schema = to_arrow_schema(schema)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, entry in enumerate(batch.to_pylist()):
                with open_file(entry["folder"], entry["part_name"]) as stream:
                    content = stream.read()
                records = _split_records(content)
                if (len(records), len(content)) != (
                    entry["n_lines"],
                    entry["size_bytes"],
                ):
                    raise OSError(f"{entry['part_name']} differs from what was written")
                passthrough_arrays = [
                    pa.repeat(batch[name][row_idx], len(records))
                    for name in passthrough_cols
                ]
                yield pa.RecordBatch.from_arrays(
                    [*passthrough_arrays, records], schema=arrow_schema
                )

    return parts.repartition(compute_num_parts(parts, _PARTS_PER_TASK)).mapInArrow(
        read_parts, schema
    )


def stream_file(index: Table, file_name: str) -> Iterator[bytes]:
    """Stream the bytes of one indexed file."""
    parts = index.lookup(file_name).orderBy("part").select("folder", "part_name")
    if parts.isEmpty():
        raise NotFoundError(f"{index.path} has no file {file_name!r}")
    for folder, part_name in parts.toLocalIterator():
        with open_file(folder, part_name) as stream:
            while data := stream.read(_COPY_BUFFER_BYTES):
                yield data
