"""ZIP bundles whose members are compressed in parallel.

A ZIP is a single file, but compression can be distributed. Each part of a member is deflated by
the task that holds it and flushed to a byte boundary, so the parts can be concatenated. The task
that writes a bundle only streams the compressed bytes and combines their checksums.
"""

from __future__ import annotations

import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhub.sinks.files import create_file, iter_text_parts

# An empty final deflate block, and the bit-reversed CRC-32 polynomial.
_END_OF_STREAM = b"\x03\x00"
_CRC_POLYNOMIAL = 0xEDB88320


def _gf2_multiply(left: int, right: int) -> int:
    """Multiply two GF(2) polynomials modulo the CRC polynomial. The highest bit represents x^0."""
    product = 0
    for bit in range(31, -1, -1):
        if (left >> bit) & 1:
            product ^= right
        right = (right >> 1) ^ (_CRC_POLYNOMIAL if right & 1 else 0)
    return product


def crc32_combine(first_crc: int, second_crc: int, second_size: int) -> int:
    """Return the CRC-32 of concatenated byte strings: first_crc * x^(8 * second_size) + second_crc."""
    power = 1 << (31 - 8)
    while first_crc and second_size:
        if second_size & 1:
            first_crc = _gf2_multiply(first_crc, power)
        power = _gf2_multiply(power, power)
        second_size >>= 1
    return first_crc ^ second_crc


def _deflate_parts(
    partitioned_lines: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Compress each part into two rows: one with its statistics and one with its compressed ``data``."""
    lines = partitioned_lines.select("file_name", "part", *passthrough_cols, "text")
    output_ddl = "n_lines bigint, size_bytes bigint, packed_bytes bigint, crc bigint, data binary"
    schema = StructType(
        lines.schema.fields[:-1] + StructType.fromDDL(output_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def deflate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for metadata, chunks in iter_text_parts(batches):
            compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
            compressed = bytearray()
            n_lines = size = crc = 0
            for count, data in chunks:
                n_lines = n_lines + count
                size = size + len(data)
                crc = zlib.crc32(data, crc)
                compressed += compressor.compress(data)
            compressed += compressor.flush(zlib.Z_SYNC_FLUSH)
            stats = dict(
                n_lines=n_lines, size_bytes=size, packed_bytes=len(compressed), crc=crc
            )
            rows = [{**metadata, **stats}, {**metadata, "data": bytes(compressed)}]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return lines.mapInArrow(deflate_partition, schema)


def _add_member(bundle: zipfile.ZipFile, name: str, rows: Iterator[dict]) -> dict:
    """Stream one member into a bundle. All statistics rows must precede the data rows."""
    sections = groupby(rows, key=lambda row: row["data"] is None)
    part_stats = list(next(sections)[1])
    member = zipfile.ZipInfo(name)
    member.compress_type, member.external_attr = zipfile.ZIP_DEFLATED, 0o644 << 16
    member.file_size = sum(part["size_bytes"] for part in part_stats)
    member.compress_size = sum(part["packed_bytes"] for part in part_stats) + len(
        _END_OF_STREAM
    )
    member.CRC = 0
    for part in part_stats:
        member.CRC = crc32_combine(member.CRC, part["crc"], part["size_bytes"])

    member.header_offset = bundle.fp.tell()
    bundle.fp.write(member.FileHeader())
    for part in next(sections)[1]:
        bundle.fp.write(part["data"])
    bundle.fp.write(_END_OF_STREAM)
    bundle.filelist.append(member)
    bundle.start_dir = bundle.fp.tell()
    n_lines = sum(part["n_lines"] for part in part_stats)
    return {**part_stats[0], "n_lines": n_lines, "size_bytes": member.file_size}


def write_bundles(
    partitioned_lines: DataFrame, folder: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per member. The ZIP files are written lazily, when the result is evaluated.

    ``partitioned_lines`` must also include the ``bundle_name`` and ``member_name`` columns.
    """
    metadata_cols = ["bundle_name", "member_name", *passthrough_cols]
    parts = _deflate_parts(partitioned_lines, metadata_cols).repartition("bundle_name")
    parts = parts.sortWithinPartitions(
        *metadata_cols[:2], F.col("data").isNotNull(), "part"
    )
    summary_schema = StructType.fromDDL(
        "folder string, n_lines bigint, size_bytes bigint"
    )
    schema = StructType(
        [parts.schema[name] for name in metadata_cols] + summary_schema.fields
    )
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for bundle_name, bundle_rows in groupby(rows, key=itemgetter("bundle_name")):
            with create_file(folder, bundle_name) as file, zipfile.ZipFile(
                file, "w"
            ) as bundle:
                members = [
                    {**_add_member(bundle, name, member_rows), "folder": folder}
                    for name, member_rows in groupby(
                        bundle_rows, key=itemgetter("member_name")
                    )
                ]
            yield pa.RecordBatch.from_pylist(members, arrow_schema)

    return parts.mapInArrow(write_partition, schema)
