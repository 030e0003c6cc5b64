"""End-to-end tests from upload to dashboard: charts, downloads, listings, logs and withdrawals.

All archives and counts are synthetic test data.
"""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhub.model import NotFoundError
from tallyhub.operators.documents import COLUMN_TYPES
from tallyhub.plans import (
    admin,
    exports,
    intake,
    listings,
    merging,
    rehearsals,
    requests,
    upkeep,
)
from tallyhub.sinks.files import stream_file
from tests.support import (
    at,
    columns,
    make_cube_tables,
    parquet_bytes,
    inject_write_failure,
    collect_sorted_tuples,
    zip_bytes,
)

CUBE_FILENAME = "flu__visits.cube.parquet"
AGGREGATE_KEY = (
    "aggregates/flu/flu__visits/flu__visits__001/flu__visits__aggregate.parquet"
)
TYPED_CUBE_BYTES = parquet_bytes(
    seen=[
        None,
        datetime(2022, 2, 2, 8, 30, 0, 500),
        datetime(2022, 2, 2),
        datetime(2021, 1, 1),
        *[None] * 4,
    ],
    cnt=[90, 10, 20, 40, 12, 12, 13, 14],
    dose=[*[None] * 4, 10.0, 2.5, 1e-7, 2.5],
    smoker=[*[None] * 7, True],
)


def make_upload_archives(*archives):
    """Build upload archive rows from (site, *members) tuples, with upload times one second apart."""
    return [
        {
            "archive_id": archive_id,
            "site": site,
            "uploaded_at": at(archive_id),
            "zip_bytes": zip_bytes(*members),
        }
        for archive_id, (site, *members) in enumerate(archives, start=1)
    ]


def make_male_count_cube(count):
    return parquet_bytes(cnt=[count, count], gender=[None, "man"])


def test_uploaded_charts_use_stored_column_types(spark, tables, store):
    request_rows = [
        {"chart_column": "seen", "filters": ["seen:sameMonth:2022-02-21"]},
        {"chart_column": "seen", "filters": ["seen:strEq:2022-02-02T08:30:00"]},
        {"chart_column": "dose"},
        {"chart_column": "dose", "stratifier": "smoker", "filters": ["dose:gt:1"]},
        {"chart_column": "dose", "filters": ["smoker:isFalse"]},
        {"chart_column": "dose", "filters": ["seen:isTrue"]},
        {"chart_column": "cnt"},
        {"chart_column": "dose", "package_id": "flu__visits__002"},
    ]
    request_rows = [
        {"request_id": i, **request} for i, request in enumerate(request_rows)
    ]
    data_dir = tables(
        upload_archives=make_upload_archives(
            ("north", (CUBE_FILENAME, TYPED_CUBE_BYTES))
        ),
        archive_chart_requests=request_rows,
    )
    dose_bars = [("0.0000001", 13), ("2.5", 12), ("10.0", 12)]
    assert requests.serve_uploaded_charts(spark, data_dir, store.root).orderBy(
        "request_id"
    ).collect() == [
        (0, "ok", 1, 30, [(None, "2022-02-02", 30)], [("2022-02-02", 30)]),
        (1, "ok", 1, 10, [(None, "2022-02-02", 10)], [("2022-02-02", 10)]),
        (2, "ok", 3, 37, [(None, *bar) for bar in dose_bars], dose_bars),
        (3, "ok", 1, 24, [("True", "2.5", 14)], dose_bars[1:]),
        (4, "ok", 0, 0, [], []),
        (5, "bad_filter", None, None, None, None),
        (6, "bad_column", None, None, None, None),
        (7, "unknown_package", None, None, None, None),
    ]
    lines = collect_sorted_tuples(spark.read.text(store["cache/charts"].folders()))
    payloads_by_id = {
        payload.pop("request_id"): payload
        for payload in (json.loads(line) for (line,) in lines)
    }
    assert list(payloads_by_id[4]) == [
        "column",
        "filters",
        "rowCount",
        "totalCount",
        "data",
    ]
    assert (len(payloads_by_id), payloads_by_id[4]["data"]) == (5, [{"rows": []}])
    assert (payloads_by_id[3]["stratifier"], payloads_by_id[3]["counts"]) == (
        "smoker",
        dict(dose_bars[1:]),
    )


def test_chart_supports_100_dimensions_and_30_filter_groups(spark, tables):
    dimensions = [f"d.`{i}" for i in range(100)]
    values = {
        name: ["x" if row_index == i else None for row_index in range(99)]
        for i, name in enumerate(dimensions)
    }
    cube_bytes = parquet_bytes(
        cnt=[10] * 99, **{**values, dimensions[99]: ["last"] * 99}
    )
    filter_groups = [f"{name}:strEq:x" for name in dimensions[60:90]]
    request = {
        "request_id": 1,
        "chart_column": dimensions[99],
        "filters": filter_groups,
    }
    data_dir = tables(
        upload_archives=make_upload_archives(("north", (CUBE_FILENAME, cube_bytes))),
        archive_chart_requests=[request],
    )
    assert requests.serve_uploaded_charts(spark, data_dir).first().chart_rows == [
        (None, "last", 300)
    ]


@pytest.mark.parametrize("rows_per_part", [3, 1000])
def test_downloads_contain_returned_records_in_order(
    spark, tables, store, rows_per_part
):
    flat_bytes = parquet_bytes(
        **{"z,|": ['a "b"\n', "", None], "day": [date(2020, 1, 2), None, None]}
    )
    empty_table_bytes = parquet_bytes(n=pa.array([], "int8"))
    members = [
        (CUBE_FILENAME, TYPED_CUBE_BYTES),
        ("q.flat.parquet", flat_bytes),
        ("e.flat.parquet", empty_table_bytes),
    ]
    data_dir = tables(upload_archives=make_upload_archives(("north", *members)))
    export_rows = collect_sorted_tuples(
        exports.download_uploaded_packages(
            spark, data_dir, store.root, rows_per_part=rows_per_part
        )
    )

    def get_returned_records(table_id, export_format):
        matching_rows = [
            row[2:] for row in export_rows if row[:2] == (table_id, export_format)
        ]
        assert [row_no for row_no, _ in matching_rows] == list(
            range(len(matching_rows))
        )
        return [text for _, text in matching_rows]

    def read_download(name):
        return b"".join(stream_file(store["temp/downloads"], name)).decode()

    visit_records = get_returned_records("flu__visits__001", "csv")
    assert visit_records[:4] == [
        "cnt,seen,dose,smoker,site",
        "90,,,,",
        "90,,,,north",
        "40,2021-01-01T00:00:00,,,",
    ]
    assert (
        visit_records[7:13:2] == ["14,,2.5,True,", "13,,0.0000001,,", "12,,2.5,,"]
        and visit_records[12] == "12,,10.0,,"
    )
    assert read_download(f"{AGGREGATE_KEY}.csv").splitlines() == visit_records
    assert get_returned_records("flu__q__north__001", "tsv") == [
        '"z,|"|day',
        '"a ""b""\n"|2020-01-02',
        "|",
        "|",
    ]
    assert get_returned_records("flu__q__north__001", "json") == [
        '["z,|","day"]',
        r'{"z,|":"a \"b\"\n","day":"2020-01-02"}',
        '{"z,|":"","day":null}',
        '{"z,|":null,"day":null}',
    ]
    document = json.loads(read_download(f"{AGGREGATE_KEY}.json"))
    assert document["data"] == [
        json.loads(text)
        for text in get_returned_records("flu__visits__001", "json")[1:]
    ]
    assert document["data"][6] == {
        "cnt": 14,
        "seen": None,
        "dose": 2.5,
        "smoker": True,
        "site": None,
    }
    no_rows_document = json.loads(
        read_download(
            "flat/flu/north/flu__e__north__001/flu__e__north__flat.parquet.json"
        )
    )
    assert no_rows_document == {
        "schema": {"fields": [{"name": "n", "type": "integer"}]},
        "data": [],
    }


def test_uploaded_package_metadata_is_applied_to_listing_last(
    spark, tables, store, monkeypatch
):
    existing_metadata = {
        "total": 5,
        "columns": {"height": {"type": "float"}, "dose": {"type": "day"}, "no": 1},
    }
    updates = {
        "flu": {
            name: {f"flu__{name}__001": existing_metadata}
            for name in ("visits", "labs")
        }
    }
    table_ids = [f"flu__{name}__001" for name in ("visits", "labs")]
    data_dir = tables(
        upload_archives=make_upload_archives(
            ("north", (CUBE_FILENAME, TYPED_CUBE_BYTES))
        ),
        metadata_messages=[
            {"message_seq": 9, "doc_key": COLUMN_TYPES, "updates": json.dumps(updates)}
        ],
        catalog_tables=[{"table_id": table_id} for table_id in table_ids],
        bucket_objects=[
            {"object_key": f"aggregates/flu/p/{table_id}/a"} for table_id in table_ids
        ],
    )
    with inject_write_failure(monkeypatch, "column_types"):
        listings.intake_to_package_listing(spark, data_dir, store.root)
    assert collect_sorted_tuples(
        listings.look_up_packages(spark, store.root), "total"
    ) == [(5,), (5,)]
    assert not store["intake/packages"].exists()

    assert collect_sorted_tuples(
        listings.intake_to_package_listing(spark, data_dir, store.root)
    ) == [
        (table_ids[1], "dose", "cube", False, 5, "day", None),
        (table_ids[1], "height", "cube", False, 5, "float", None),
        (table_ids[0], "cnt", "cube", True, 90, "integer", None),
        (table_ids[0], "dose", "cube", True, 90, "float", 3),
        (table_ids[0], "height", "cube", True, 90, "float", None),
        (table_ids[0], "seen", "cube", True, 90, "day", 3),
        (table_ids[0], "site", "cube", True, 90, "string", 1),
        (table_ids[0], "smoker", "cube", True, 90, "boolean", 1),
    ]
    assert collect_sorted_tuples(
        listings.look_up_packages(spark, store.root, name="visits"), "s3_path"
    ) == [(AGGREGATE_KEY,)]
    assert collect_sorted_tuples(store["catalog_tables"].read(), "folder") == [
        (None,),
        (AGGREGATE_KEY.rpartition("/")[0],),
    ]
    (root,) = Path(store["intake/table_files"].path).glob("files-*")
    published_table = pq.read_table(root / AGGREGATE_KEY)
    assert list(map(str, published_table.schema.types)) == [
        "int64",
        "timestamp[us]",
        "double",
        "bool",
        "string",
    ]
    assert published_table["cnt"].to_pylist()[:3] == [90, 90, 40]


def test_upload_log_uses_archive_timestamps(spark, tables, store):
    archives = make_upload_archives(
        (
            "north",
            (CUBE_FILENAME, make_male_count_cube(10)),
            ("flu__visits.flat.parquet", make_male_count_cube(1)),
            ("a.parquet", ""),
            ("m.toml", ""),
        ),
        (
            "north",
            (CUBE_FILENAME, make_male_count_cube(20)),
            ("flu__visits.flat.parquet", "broken"),
            ("meta_date.meta.parquet", ""),
        ),
        ("south", (CUBE_FILENAME, parquet_bytes(cnt=[1])), ("notes.txt", "")),
    )
    for _ in range(2):
        upload_log_df = intake.intake_to_upload_log(
            spark, tables(upload_archives=archives), store.root
        )
    assert collect_sorted_tuples(upload_log_df.drop("study", "data_package")) == [
        ("north", "flu__meta_date__001", at(2), None, None, None),
        ("north", "flu__visits__001", at(2), at(2), at(3), None),
        ("north", "flu__visits__north__001", at(2), at(1), None, at(2)),
        ("south", "flu__notes__001", at(3), None, None, at(3)),
        ("south", "flu__visits__001", at(3), None, None, at(3)),
    ]


def test_archive_manifests_are_applied_after_stored_manifests(spark, tables, store):
    def make_manifest(description):
        return f'study_prefix = "flu"\ndescription = "{description}"'

    archives = make_upload_archives(
        ("south", ("m.toml", make_manifest("refused"))),
        ("north", ("b.toml", make_manifest("b")), ("a.toml", make_manifest("a"))),
    )
    archives += [
        {**row, "archive_id": -row["archive_id"], "study_version": "1000"}
        for row in archives
    ]
    archives += [
        {
            "archive_id": 9,
            "study_version": "999",
            "zip_bytes": zip_bytes(("m.toml", b"\xff")),
        }
    ]
    stored_manifests = [
        {
            "manifest_id": manifest_id,
            "study_version": version,
            "uploaded_at": at(99),
            "toml_text": make_manifest("stored"),
        }
        for manifest_id, version in [(1, "001"), (2, "999")]
    ]
    users = [{"user_name": "ann", "site": "north", "display": "North"}]
    data_dir = tables(
        upload_archives=archives, manifest_uploads=stored_manifests, site_users=users
    )
    assert collect_sorted_tuples(
        listings.intake_to_study_listing(spark, data_dir, store.root).drop("study")
    ) == [
        ("001", "north", "North", "b", [], 0, True, False),
        ("1000", "south", "south", "refused", [], 0, True, False),
        ("999", "north", "North", "stored", [], 0, False, True),
    ]
    assert collect_sorted_tuples(store["rejected_manifests"].read(), "reason") == [
        ("not_owner",)
    ] * 3 + [("not_text",)]
    manifest = json.loads(
        b"".join(stream_file(store["manifest_files"], "manifest/flu/001/manifest.json"))
    )
    assert manifest == {
        "study_prefix": "flu",
        "description": "b",
        "study_owner": "north",
    }
    latest_df = listings.look_up_study(
        spark, store.root, study="flu", version="@latest"
    )
    assert latest_df.first().study_version == "999"


@pytest.mark.parametrize("way_in", ["bucket", "archives"])
def test_charts_totals_and_exports_reflect_merges_and_withdrawals(
    spark, tables, store, tmp_path, way_in
):
    cubes = [
        ("last_valid", "north", 30),
        ("last_valid", "south", 20),
        ("latest", "north", 40),
    ]
    cubes.append(("latest", "east", 11))
    if way_in == "bucket":
        for stage, site, count in cubes:
            file_path = (
                tmp_path / f"bucket/{stage}/flu/flu__visits/{site}/001/a.parquet"
            )
            file_path.parent.mkdir(parents=True)
            file_path.write_bytes(make_male_count_cube(count))
        upkeep.import_bucket(spark, str(tmp_path / "bucket"), store.root)
        publish = merging.merge_site_cubes
        data_dir = store.root
    else:
        archives = make_upload_archives(
            *[
                (site, (CUBE_FILENAME, make_male_count_cube(count)))
                for _, site, count in cubes
            ]
        )
        publish = intake.ingest_archives_to_aggregates
        data_dir = tables(upload_archives=archives)

    def get_dashboard_totals():
        bars_df = requests.serve_chart(
            spark, store.root, package_id="flu__visits__001", column="gender"
        )
        totals_dfs = (
            merging.package_totals(spark, store.root),
            store["column_types"].read(),
        )
        return {bars_df.first().cnt, *(df.first().total for df in totals_dfs)}

    publish(spark, data_dir, store.root)
    assert get_dashboard_totals() == {71}
    exports.download_package(spark, store.root, store.root, key=AGGREGATE_KEY)
    for site, total in [("east", 60), ("south", 40), ("south", 40)]:
        admin.withdraw_stored_site(spark, store.root, site=site)
        assert get_dashboard_totals() == {total}
    assert store["temp/downloads"].read().isEmpty()

    publish(spark, data_dir, store.root)
    export_df = exports.download_package(
        spark, store.root, key=AGGREGATE_KEY, download_format="csv"
    )
    assert export_df.filter("row_no = 1").first().text_record == "40,man,"
    assert admin.withdraw_stored_site(spark, store.root, site="north").isEmpty()
    with pytest.raises(ValueError, match="unknown_package"):
        get_dashboard_totals()
    with pytest.raises(NotFoundError):
        listings.look_up_packages(spark, store.root, table_id="flu__visits__001")


def test_withdrawal_does_not_restore_rejected_or_superseded_cubes(spark, tables):
    site = rehearsals.SITE
    labs = {"data_package": "labs"}
    files = [
        ({**labs, "site": site}, {None: 10}),
        ({**labs, "site": "west", "file_columns": columns("cnt")}, {None: 99}),
        ({**labs, "site": "yonder"}, {"man": 11}),
        ({}, {None: 98}),
    ]
    archives = make_upload_archives(
        (site, (CUBE_FILENAME, make_male_count_cube(12))),
        ("west", (CUBE_FILENAME, parquet_bytes(cnt=[97]))),
    )
    remaining_df = rehearsals.withdraw_site_from_store(
        spark, tables(**make_cube_tables(files), upload_archives=archives)
    )
    assert collect_sorted_tuples(remaining_df) == [
        ("flu", "labs", "001", name, "gender=man", 11) for name in (None, "yonder")
    ]
