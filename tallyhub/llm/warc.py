"""Write pages to WARC 1.1 archives and read individual records back by byte range.

Each record is a separate gzip member, so the files work with any WARC reader and support random
access. Payloads are deduplicated: other pages with the same payload are written as revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.llm.frames import (
    AliasedFrame,
    map_records,
    open_shared_file,
    text_or_empty,
)
from tallyhub.paths import SharedPath
from tallyhub.session import materialize
from tallyhub.sinks.files import create_file

# The locations of a record and of the record holding its payload. They differ only for revisits.
CAPTURE_SCHEMA = (
    "page_id long, url string, timestamp string, file string, offset long, length long,"
    " payload_file string, payload_offset long, payload_length long"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string,"
    " payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_COALESCED_READ_BYTES = 256 * 1024


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1_000_000_000,
) -> DataFrame:
    """Write one record per (page_id, url, html) row under ``folder`` and return the capture index.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among duplicate payloads of at
    least ``min_revisit_bytes``, the highest page ID is written as the response and the rest as revisits.

    Null IDs sort lowest. Duplicate rows each get a record, and duplicates of a response row are also
    responses. Null and malformed URLs round-trip unchanged. Other columns are ignored.

    Each task attempt writes uniquely named files, and only files listed in the returned DataFrame
    belong to the archive, so retries after executor loss are safe.
    """
    aliased = AliasedFrame(pages)
    df = aliased.rows.select(
        aliased["page_id"].cast("long"),
        aliased["url"],
        text_or_empty(aliased["html"]).cast("binary"),
    ).toDF("page_id", "url", "payload")
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))

    eligible = df.filter(F.length("payload") >= min_revisit_bytes)
    original = F.max(F.struct("page_id", "url")).alias("original")
    groups = eligible.groupBy("content").agg(original, F.count("*").alias("n"))
    originals = materialize(groups.filter("n > 1").drop("n"))
    write_partition = partial(
        _write_files,
        folder=SharedPath(pages.sparkSession, folder).uri(),
        captured_at=(captured_at or datetime.now(UTC)).astimezone(UTC),
        max_file_bytes=max_file_bytes,
    )
    schema = (
        CAPTURE_SCHEMA.partition(" payload_file")[0]
        + " content binary, is_revisit boolean"
    )
    written = materialize(
        map_records(df.join(originals, "content", "left"), write_partition, schema)
    )

    location = F.struct("file", "offset", "length")
    responses = written.filter("NOT is_revisit").join(originals, "content", "semi")
    responses = materialize(
        responses.groupBy("content").agg(F.min(location).alias("response"))
    )
    payload_location = F.when(F.col("is_revisit"), F.col("response")).otherwise(
        location
    )
    return (
        written.join(responses, "content", "left")
        .withColumns(
            {
                f"payload_{name}": payload_location[name]
                for name in ("file", "offset", "length")
            }
        )
        .drop("content", "is_revisit", "response")
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read each capture's record by byte range, resolving revisits to their full ``payload``.

    All output columns are read from the archive. A payload digest mismatch raises an error.
    """
    # Partition by byte range so that nearby records share a task and large files span many tasks.
    offset_bucket = F.floor(F.col("offset") / _COALESCED_READ_BYTES)
    locations = captures.drop("page_id", "url", "timestamp").repartition(
        "file", offset_bucket
    )
    read_partition = partial(
        _read_ranges, folder=SharedPath(captures.sparkSession, folder).uri()
    )
    return map_records(
        locations.sortWithinPartitions("file", "offset"), read_partition, RECORD_SCHEMA
    )


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _encode_record(
    record_type: str, captured_at: datetime, fields: dict[str, str], block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        **fields,
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, 4, mtime=0
    )


def _encode_page_record(page: dict, is_revisit: bool, captured_at: datetime) -> bytes:
    payload = page["payload"]

    def build_record_id(capture: dict) -> str:
        name = json.dumps(
            [
                capture["page_id"],
                capture["url"],
                page["content"].hex(),
                str(captured_at),
            ]
        )
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Record-ID": build_record_id(page),
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": json.dumps(page["page_id"]),
    }
    if fields["WARC-Target-URI"] != page["url"]:
        fields["Page-URL"] = json.dumps(page["url"])
    header_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_header = header_template % len(payload) + _BLANK_LINE
    if not is_revisit:
        return _encode_record("response", captured_at, fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(page["original"]),
        "WARC-Refers-To-Target-URI": _target_uri(page["original"]["url"]),
        "WARC-Refers-To-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "Refers-To-Page-ID": json.dumps(page["original"]["page_id"]),
    }
    return _encode_record("revisit", captured_at, fields, http_header)


def _write_files(
    pages: Iterator[dict], folder: str, captured_at: datetime, max_file_bytes: int
) -> Iterator[dict]:
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        info_fields = {
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        file_meta = {"timestamp": f"{captured_at:%Y%m%d%H%M%S}", "file": filename}
        with create_file(folder, filename) as stream:
            offset = stream.write(
                _encode_record(
                    "warcinfo", captured_at, info_fields, b"software: tallyhub\r\n"
                )
            )
            for page in chain([first_page], pages):
                original = page["original"] or page
                is_revisit = original["page_id"] != page["page_id"]
                length = stream.write(
                    _encode_page_record(page, is_revisit, captured_at)
                )
                page_meta = {name: page[name] for name in ("page_id", "url", "content")}
                yield file_meta | page_meta | {
                    "offset": offset,
                    "length": length,
                    "is_revisit": is_revisit,
                }
                offset += length
                if offset >= max_file_bytes:
                    break


def _read_ranges(captures: Iterator[dict], folder: str) -> Iterator[dict]:
    open_cached = lru_cache(8)(
        lambda filename: open_shared_file(f"{folder}/{filename}")
    )

    @lru_cache(4)
    def read_record(
        filename: str, offset: int, length: int
    ) -> tuple[dict[str, str], bytes]:
        header, _, body = gzip.decompress(
            open_cached(filename).read_at(length, offset)
        ).partition(_BLANK_LINE)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        return fields, body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]

    for capture in captures:
        location_cols = ("file", "offset", "length")
        fields, _ = read_record(*(capture[name] for name in location_cols))
        _, payload = read_record(
            *(capture[f"payload_{name}"] for name in location_cols)
        )
        digest = payload_digest(payload)
        if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise OSError(
                f"wrong payload for offset {capture['offset']} of {capture['file']}"
            )
        yield {
            "page_id": json.loads(fields["Page-ID"]),
            "url": (
                json.loads(url)
                if (url := fields.get("Page-URL"))
                else fields["WARC-Target-URI"]
            ),
            "record_type": fields["WARC-Type"],
            "refers_to": json.loads(fields.get("Refers-To-Page-ID", "null")),
            "payload_digest": digest,
            "payload": payload,
        }
