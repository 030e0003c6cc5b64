"""A two-level index that maps URLs to web archive captures.

The lower level has one line per capture, sorted by a reversed-host key and compressed in blocks.
The upper level is a sparse index (the directory) with one entry per block. A lookup binary-searches
the directory, then reads only the byte ranges of the blocks that may contain its key.

The sorted lines are range-partitioned into parts that tasks write in parallel. Each part has its
own directory file, so neither level is ever fully loaded, and a hot URL can span several parts.
"""

from __future__ import annotations

import gzip
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.llm.frames import (
    AliasedFrame,
    map_records,
    open_shared_file,
    text_or_empty,
)
from tallyhub.llm.warc import CAPTURE_SCHEMA
from tallyhub.paths import SharedPath
from tallyhub.session import materialize, get_shuffle_partitions
from tallyhub.sinks.files import create_file

# Capping the part count and truncating directory keys bounds the size of the parts list.
MAX_PARTS = 20_000
_DIRECTORY_KEY_CHARS = 200

_LINES_PER_PART = 5_000_000
_PARTS_FILE = "parts.json"


def url_key(url: Column | str) -> Column:
    """Build a SURT-style key that sorts a domain's pages together: ``org,example,blog)/post?id=1``.

    Case, scheme, user info, a leading ``www``, ports 80 and 443, and the fragment are ignored.
    A null URL is treated as an empty string.
    """
    pattern = r"(?s)\A(?:[^/?#]*://)?(?:[^/?#]*@)?(?:www\.)?([^/?#]*?)(:\d+)?(?=[/?#]|\z)/?([^#]*)"
    host, port, path_and_query = (
        F.regexp_extract(F.lower(text_or_empty(url)), pattern, n) for n in (1, 2, 3)
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    key = F.concat(
        reversed_host,
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")/"),
        path_and_query,
    )
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def write_index(captures: DataFrame, folder: str, lines_per_block: int = 256) -> None:
    """Index the captures from ``write_warc`` in a new folder. The index is readable once complete."""
    spark = captures.sparkSession
    capture_json = F.to_json(F.struct(*captures.drop("timestamp").columns))
    lines = captures.select(url_key("url"), F.concat_ws(" ", "timestamp", capture_json))
    lines = materialize(lines.toDF("key", "entry"))
    n_parts = min(
        max(lines.count() // _LINES_PER_PART, get_shuffle_partitions(spark)), MAX_PARTS
    )
    sorted_lines = lines.repartitionByRange(
        n_parts, "key", "entry"
    ).sortWithinPartitions("key", "entry")

    uri = SharedPath(spark, folder).uri()
    write_partition = partial(_write_part, folder=uri, lines_per_block=lines_per_block)
    parts = map_records(
        sorted_lines, write_partition, "first string, last string, name string"
    ).collect()
    SharedPath(spark, f"{folder}/{_PARTS_FILE}").create_text(json.dumps(sorted(parts)))


def look_up_captures(
    urls: DataFrame, folder: str, prefix: bool = False, url_col: str = "url"
) -> DataFrame:
    """Return captures whose key equals any URL's key, or starts with it if ``prefix`` is set.

    Each capture is returned once, even if it matches several URLs. Unmatched URLs produce no rows.
    """
    spark = urls.sparkSession
    uri = SharedPath(spark, folder).uri()
    parts = json.loads(SharedPath(spark, f"{folder}/{_PARTS_FILE}").read_text())
    parts = spark.sparkContext.broadcast(parts)

    def find_blocks(requests: Iterator[dict]) -> Iterator[dict]:
        @lru_cache(2)
        def load_directory(name: str) -> list[list]:
            with open_shared_file(f"{uri}/{name}.directory.json") as source:
                return json.loads(source.read())

        for key in map(itemgetter("key"), requests):
            for _, _, name in _find_overlapping_entries(parts.value, key, prefix):
                for _, _, offset, length in _find_overlapping_entries(
                    load_directory(name), key, prefix
                ):
                    yield {"name": name, "offset": offset, "length": length, "key": key}

    aliased = AliasedFrame(urls)
    keys = materialize(
        aliased.rows.select(url_key(aliased[url_col]).alias("key")).distinct()
    )
    # Range-partition and sort the keys so each task loads directories for only a few adjacent parts.
    keys = keys.repartitionByRange("key").sortWithinPartitions("key")
    blocks = map_records(
        keys, find_blocks, "name string, offset long, length long, key string"
    )
    blocks = blocks.repartition("name", "offset").sortWithinPartitions("name", "offset")
    read_partition = partial(_read_blocks, folder=uri, prefix=prefix)
    return map_records(blocks, read_partition, CAPTURE_SCHEMA)


def _write_part(
    lines: Iterator[dict], folder: str, lines_per_block: int
) -> Iterator[dict]:
    if (first_line := next(lines, None)) is None:
        return
    name = uuid.uuid4().hex
    lines = chain([first_line], lines)
    directory = []
    offset = 0
    with create_file(folder, f"{name}.cdxj.gz") as stream:
        while block := list(islice(lines, lines_per_block)):
            text = "".join(f"{line['key']} {line['entry']}\n" for line in block)
            length = stream.write(gzip.compress(text.encode(), 6, mtime=0))
            key_range = [
                block[index]["key"][:_DIRECTORY_KEY_CHARS] for index in (0, -1)
            ]
            directory.append([*key_range, offset, length])
            offset += length
    with create_file(folder, f"{name}.directory.json") as stream:
        stream.write(json.dumps(directory).encode())
    yield {"first": directory[0][0], "last": directory[-1][1], "name": name}


def _find_overlapping_entries(
    entries: list[list], key: str, prefix: bool
) -> list[list]:
    """Binary-search sorted ``[first_key, last_key, ...]`` entries for those that may contain a key."""
    key = key[:_DIRECTORY_KEY_CHARS]
    prefix_length = len(key) if prefix else None
    start = bisect_left(entries, key, key=itemgetter(1))
    return entries[
        start : bisect_right(entries, key, key=lambda entry: entry[0][:prefix_length])
    ]


def _read_blocks(requests: Iterator[dict], folder: str, prefix: bool) -> Iterator[dict]:
    for (name, offset, length), block_requests in groupby(
        requests, itemgetter("name", "offset", "length")
    ):
        with open_shared_file(f"{folder}/{name}.cdxj.gz") as source:
            text = gzip.decompress(source.read_at(length, offset)).decode()
        lines = [line.split(" ", 2) for line in text.split("\n")[:-1]]
        matched_indices = set()
        for key in map(itemgetter("key"), block_requests):
            key_slice = slice(len(key) if prefix else None)
            start = bisect_left(lines, key, key=itemgetter(0))
            matched_indices.update(
                range(
                    start, bisect_right(lines, key, key=lambda line: line[0][key_slice])
                )
            )
        for _, timestamp, capture_json in map(
            lines.__getitem__, sorted(matched_indices)
        ):
            yield json.loads(capture_json) | {"timestamp": timestamp}
