"""Tests that read exported files back with standard readers."""

import csv
import io
import json
import random
import zipfile
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhub.model import NotFoundError
from tallyhub.plans import exports
from tallyhub.sinks import metastore
from tallyhub.sinks.files import stream_file, open_file
from tallyhub.sinks.zips import crc32_combine
from tests.support import columns, collect_sorted_tuples

EDGE_CASE_TEXTS = [
    "plain",
    "",
    " a,b ",
    'say "x"',
    "a|b",
    "two\nlines",
    "cr\r",
    "back\\slash",
    "µ😀",
    "NULL",
]
CUBE_ROWS = [
    {"cnt": 10 + i, "dx_display": text} for i, text in enumerate(EDGE_CASE_TEXTS)
] + [
    {"cnt": 500},
    {"cnt": 11, "deceased": False},
    {"cnt": 12, "data_package": "labs", "age": 7},
    {"cnt": 13, "data_package": "old", "study_version": "0"},
    {"cnt": 14, "study": "../up"},
]
FLAT_FILES = [
    {
        "file_id": 1,
        "stage": "flat",
        "file_columns": columns("remark", "percentage", "other"),
    },
    {"file_id": 2, "stage": "flat", "file_columns": columns("numerator")},
    {"file_id": 3, "stage": "flat"},
]
FLAT_ROWS = [
    {
        "file_id": 1,
        "row_no": 3 * i - 5,
        "remark": text,
        "percentage": i / 4,
        "numerator": 1,
    }
    for i, text in enumerate([*EDGE_CASE_TEXTS, None])
][::-1]


def fetch_export_text(store, index_table, name):
    return b"".join(stream_file(store[index_table], name)).decode()


def parsed(text, delimiter=","):
    return list(csv.reader(io.StringIO(text, newline=""), delimiter=delimiter))


def expected_visits():
    """Return the expected visits rows, sorted by count descending, site (all-sites rollup first), then text."""
    rows = [[str(10 + i), text, ""] for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [["500", "", ""], ["11", "", "False"]]
    rows_with_site = [[*row, site] for row in rows for site in ["", "north"]]
    return sorted(rows_with_site, key=lambda row: (-int(row[0]), row[-1], row))


@pytest.mark.parametrize("rows_per_part", [3, 1000])
def test_csv_files_contain_returned_records(spark, tables, store, rows_per_part):
    data_dir = tables(cube_rows=CUBE_ROWS)
    for _ in range(2):
        export_df = exports.export_aggregates_csv(
            spark, data_dir, store.root, rows_per_part=rows_per_part
        )
    file_text = fetch_export_text(
        store, "temp/aggregate_csv", "flu/001/flu__visits__aggregate.csv"
    )

    header, *body = parsed(file_text)
    assert header == ["cnt", "dx_display", "deceased", "site"]
    assert body == expected_visits()
    visits_df = export_df.filter("study = 'flu' AND data_package = 'visits'")
    returned_text = "".join(
        f"{record}\n" for (record,) in collect_sorted_tuples(visits_df, "csv_record")
    )
    assert Counter(file_text.split("\n")) == Counter(returned_text.split("\n"))
    assert not list(Path(store.root, "temp/aggregate_csv").glob("up*"))
    with pytest.raises(NotFoundError):
        fetch_export_text(store, "temp/aggregate_csv", "unknown.csv")


@pytest.mark.parametrize("rows_per_part", [2, 1000])
def test_flat_exports_are_complete_and_ordered(spark, tables, store, rows_per_part):
    data_dir = tables(upload_files=FLAT_FILES, flat_rows=FLAT_ROWS)
    exports.export_flat_pipe_separated(
        spark, data_dir, store.root, rows_per_part=rows_per_part
    )
    round_trip_df = exports.export_flat_json(
        spark, data_dir, store.root, rows_per_part=rows_per_part
    )
    stem = "flu/flu__visits__north__001"
    expected_rows = [(i / 4, text) for i, text in enumerate([*EDGE_CASE_TEXTS, None])]

    delimited_rows = parsed(
        fetch_export_text(store, "temp/flat_tsv", f"{stem}.1.tsv"), "|"
    )
    assert delimited_rows == [
        ["percentage", "remark"],
        *[[str(pct), text or ""] for pct, text in expected_rows],
    ]
    assert fetch_export_text(store, "temp/flat_tsv", f"{stem}.2.tsv") == "numerator\n"

    document, no_rows_document, no_columns_document = (
        json.loads(fetch_export_text(store, "temp/flat_json", f"{stem}.{file_id}.json"))
        for file_id in (1, 2, 3)
    )
    assert document["data"] == [
        {"percentage": pct, "remark": text} for pct, text in expected_rows
    ]
    assert no_rows_document == {
        "schema": {"fields": [{"name": "numerator", "type": "integer"}]},
        "data": [],
    }
    assert no_columns_document == {"schema": {"fields": []}, "data": []}
    assert collect_sorted_tuples(
        round_trip_df, "item_no", "field_names", "numerator", "percentage", "remark"
    ) == [
        (item_no, ["percentage", "remark"], None, *row)
        for item_no, row in enumerate(expected_rows, start=1)
    ]


def test_crc32_combine_matches_checksum_of_concatenated_parts():
    rng = random.Random(7)
    for sizes in [(0, 5), (5, 0), (1, 1), (1000, 70_001)]:
        first, second = map(rng.randbytes, sizes)
        combined = crc32_combine(zlib.crc32(first), zlib.crc32(second), len(second))
        assert combined == zlib.crc32(first + second)


def test_study_zip_is_readable_and_fully_overwritten(spark, tables, store):
    def export_study_zip(rows):
        exports.bulk_download_studies(
            spark, tables(cube_rows=rows), store.root, rows_per_part=3
        )
        (location,) = set(
            collect_sorted_tuples(
                store["temp/study_zips"].lookup("flu"), "folder", "bundle_name"
            )
        )
        with open_file(*location) as stream:
            return zipfile.ZipFile(io.BytesIO(stream.read()))

    archive = export_study_zip(CUBE_ROWS)
    assert archive.testzip() is None
    assert archive.namelist() == [
        "flu__labs__aggregate.csv",
        "flu__visits__aggregate.csv",
    ]
    assert (
        archive.read("flu__labs__aggregate.csv") == b"cnt,age,site\n12,7,\n12,7,north\n"
    )
    header, *body = parsed(archive.read("flu__visits__aggregate.csv").decode())
    assert (header[0], body) == ("cnt", expected_visits())

    newer_version_row = {"cnt": 10, "data_package": "néw", "study_version": "1000"}
    assert export_study_zip([*CUBE_ROWS, newer_version_row]).namelist() == [
        "flu__néw__aggregate.csv"
    ]


@pytest.mark.parametrize("rows_per_part", [1, 1000])
def test_parquet_export_key_and_row_order_are_independent_of_part_size(
    spark, tables, store, rows_per_part
):
    data_dir = tables(cube_rows=CUBE_ROWS)
    exports.export_aggregates_parquet(
        spark, data_dir, store.root, rows_per_part=rows_per_part
    )
    (root,) = Path(store["aggregate_files"].path).glob("files-*")
    key = "aggregates/flu/flu__visits/flu__visits__001/flu__visits__aggregate.parquet"
    rows = pq.read_table(root / key).to_pylist()
    assert [(str(row["cnt"]), row["site"] or "") for row in rows] == [
        (row[0], row[-1]) for row in expected_visits()
    ]


def test_parquet_export_and_metastore_sync_handle_edge_case_names(spark, tables, store):
    edge_case_rows = [
        {"cnt": 20, "data_package": name} for name in ("long" * 80, "a b%:*")
    ]
    data_dir = tables(cube_rows=[*CUBE_ROWS[:-1], *edge_case_rows])
    listing_df = exports.export_aggregates_parquet(
        spark, data_dir, store.root, rows_per_part=5
    )
    (root,) = Path(store["aggregate_files"].path).glob("files-*")
    for folder, n_rows in collect_sorted_tuples(listing_df, "table_folder", "n_rows"):
        assert len(pq.read_table(root / folder)) == n_rows

    spark.sql("CREATE DATABASE packages")
    spark.catalog.createTable(
        "packages.flu__gone__001", f"{data_dir}/cube_rows.parquet", "parquet"
    )
    for _ in range(2):
        plan = metastore.build_sync_plan(store["aggregate_files"].read(), "packages")
        assert collect_sorted_tuples(
            metastore.apply_sync_plan(plan, "packages"), "table_id"
        ) == [("flu__a b%:*__001",)]

    registered_tables = [
        name
        for (name,) in collect_sorted_tuples(
            metastore.list_registered_tables(spark, "packages", study="flu")
        )
    ]
    assert registered_tables == [
        "flu__labs__001",
        f"flu__{'long' * 80}__001",
        "flu__old__0",
        "flu__visits__001",
    ]
    assert collect_sorted_tuples(spark.table("packages.flu__labs__001")) == [
        (12, 7, None),
        (12, 7, "north"),
    ]
    assert spark.table(f"packages.{registered_tables[1]}").count() == 2
    assert spark.table("packages.flu__visits__001").count() == len(expected_visits())


def test_metastore_sync_updates_only_rewritten_tables(spark, tables, store):
    def sync():
        plan = metastore.build_sync_plan(store["aggregate_files"].read(), "synced")
        actions = dict(collect_sorted_tuples(plan, "table_id", "sync_action"))
        metastore.apply_sync_plan(plan, "synced")
        return actions

    spark.sql("CREATE DATABASE synced")
    rows = [{"cnt": 20}, {"cnt": 30, "data_package": "labs"}]
    exports.export_aggregates_parquet(spark, tables(cube_rows=rows), store.root)
    assert sync() == {"flu__labs__001": "update", "flu__visits__001": "update"}
    assert sync() == {"flu__labs__001": "keep", "flu__visits__001": "keep"}

    exports.export_aggregates_parquet(
        spark, tables(cube_rows=[{"cnt": 40}]), store.root
    )
    assert sync() == {"flu__labs__001": "keep", "flu__visits__001": "update"}
    assert collect_sorted_tuples(spark.table("synced.flu__visits__001"), "cnt") == [
        (40,),
        (40,),
    ]
    assert collect_sorted_tuples(spark.table("synced.flu__labs__001"), "cnt") == [
        (30,),
        (30,),
    ]


def test_published_tables_can_be_downloaded_by_key(spark, tables, store):
    files = [
        {"file_id": 7, "data_package": "labs", "file_columns": columns("age", "cnt")},
        FLAT_FILES[0],
    ]
    rows = [
        {"file_id": 1, "row_no": 9},
        {"file_id": 1, "row_no": -4, "remark": " a|b ", "percentage": 1e-5},
    ]
    data_dir = tables(cube_rows=CUBE_ROWS, upload_files=files, flat_rows=rows)

    def download_text(key, **options):
        exports.download_package(spark, data_dir, store.root, key=key, **options)
        return fetch_export_text(
            store, "temp/downloads", f"{key}.{options.get('download_format', 'json')}"
        )

    flat_key = "flat/flu/north/flu__visits__north__001/flu__visits__north__flat.parquet"
    assert (
        download_text(flat_key, download_format="csv")
        == "percentage,remark\n0.00001, a|b \n,\n"
    )
    assert (
        download_text(flat_key, download_format="tsv")
        == 'percentage|remark\n0.00001|" a|b "\n|\n'
    )
    labs_document = json.loads(
        download_text(
            "aggregates/flu/flu__labs/flu__labs__001/flu__labs__aggregate.parquet"
        )
    )
    assert [field["type"] for field in labs_document["schema"]["fields"]] == [
        "integer",
        "integer",
        "string",
    ]
    assert labs_document["data"] == [
        {"cnt": 12, "age": 7, "site": site} for site in (None, "north")
    ]
    with pytest.raises(NotFoundError):
        download_text("aggregates/flu")
    with pytest.raises(ValueError, match="format"):
        download_text(flat_key, download_format="xml")
