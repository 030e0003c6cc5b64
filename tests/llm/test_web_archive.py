"""Round-trip tests for WARC files and their index. All pages are synthetic."""

import base64
import gzip
import hashlib
import json

import pytest

from tallyhub.llm.capture_index import look_up_captures, url_key, write_index
from tallyhub.llm.queries import archive_pages
from tallyhub.llm.warc import read_records, write_warc
from tests.llm.samples import add_conflicting_columns
from tests.support import collect_sorted_tuples


def archive(spark, folder, rows, **options):
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    write_index(
        write_warc(pages_df, f"{folder}/the warc", **options), f"{folder}/index", 5
    )
    return pages_df


def fetch_warc_records(spark, folder, urls, prefix=False):
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return read_records(
        look_up_captures(urls_df, f"{folder}/index", prefix), f"{folder}/the warc"
    )


def test_url_key_reverses_host_labels(spark):
    expected_keys = {
        "https://User@WWW.Example.org:443/A?b=1#c": "org,example)/a?b=1",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "example.org/a b": "org,example)/a%20b",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected_keys


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (None, "http://a.example/", "same"),
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/é \r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\x00😀"),
        (4, "http://a.example/" + "x" * 999, "same"),
        (4, "http://a.example/" + "x" * 999, "same"),
        (5, "http://a.example/" + "x" * 998, "long " * 1_000_000),
    ]
    archive(spark, tmp_path, rows)
    records_df = fetch_warc_records(spark, tmp_path, [url for _, url, _ in rows])
    assert collect_sorted_tuples(records_df, "page_id", "url", "payload") == [
        (n, u, (h or "").encode()) for n, u, h in rows
    ]
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert collect_sorted_tuples(revisits_df, "page_id", "refers_to") == [
        (None, 4),
        (1, 2),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    archive(spark, tmp_path, rows, min_revisit_bytes=4)
    actual = collect_sorted_tuples(
        fetch_warc_records(spark, tmp_path, ["u"]), "page_id", "refers_to"
    )
    assert actual == [(1, None), (2, None), (3, 4), (4, None)]


def test_lookups_read_only_matching_index_blocks(spark, tmp_path):
    rows = [(n, f"http://h{n % 20}.example/{n}", f"page {n}") for n in range(200)]
    rows += [(n, "http://popular.example/", "popular") for n in range(200, 300)]
    archive(spark, tmp_path, rows, max_file_bytes=2000)
    assert (
        fetch_warc_records(
            spark, tmp_path, ["HTTPS://www.popular.example", "http://no.example/"]
        ).count()
        == 100
    )
    host_records_df = fetch_warc_records(
        spark, tmp_path, ["h1.example/", "h1.example/1"], prefix=True
    )
    assert collect_sorted_tuples(host_records_df, "page_id") == [
        (n,) for n in range(1, 200, 20)
    ]

    # Corrupt every block whose key range excludes the lookup key, so reading any of them fails.
    for path in (tmp_path / "index").glob("*.directory.json"):
        with path.with_name(path.name.replace("directory.json", "cdxj.gz")).open(
            "r+b"
        ) as index_file:
            for first_key, last_key, offset, length in json.loads(path.read_text()):
                if not first_key <= "example,h7)/47" <= last_key:
                    index_file.seek(offset)
                    index_file.write(b"?" * length)
    assert collect_sorted_tuples(
        fetch_warc_records(spark, tmp_path, ["http://h7.example/47"]), "payload"
    ) == [(b"page 47",)]
    with pytest.raises(Exception, match="BadGzipFile"):
        fetch_warc_records(spark, tmp_path, ["http://h1.example/1"]).collect()


def test_warc_files_parse_as_concatenated_records(spark, tmp_path):
    archive(
        spark, tmp_path, [(n, f"http://a.example/{n}", f"{n % 30}") for n in range(40)]
    )
    headers_by_id = {}
    for path in (tmp_path / "the warc").glob("*.warc.gz"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                fields = dict(
                    line.strip().split(b": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                stream.read(int(fields[b"Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                headers_by_id[fields[b"WARC-Record-ID"]] = fields
    record_types = [fields[b"WARC-Type"] for fields in headers_by_id.values()]
    assert (record_types.count(b"response"), record_types.count(b"revisit")) == (30, 10)
    for revisit in (
        fields
        for fields in headers_by_id.values()
        if fields[b"WARC-Type"] == b"revisit"
    ):
        response = headers_by_id[revisit[b"WARC-Refers-To"]]
        assert response[b"WARC-Payload-Digest"] == revisit[b"WARC-Payload-Digest"]


def test_lookup_in_empty_archive_returns_no_records(spark, tmp_path):
    archive(spark, tmp_path, [])
    assert fetch_warc_records(spark, tmp_path, ["http://a.example/"]).count() == 0


def test_archive_pages_round_trips_all_sample_pages(spark, sample_dir):
    pages = collect_sorted_tuples(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "html"
    )
    expected = [
        (
            page_id,
            len(html.encode()),
            base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
        )
        for page_id, html in pages
    ]
    report_df = archive_pages(spark, sample_dir)
    assert (
        collect_sorted_tuples(report_df, "page_id", "payload_bytes", "payload_digest")
        == expected
    )
