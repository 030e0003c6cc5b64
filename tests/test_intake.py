"""Test archive ingestion against a sequential reference implementation and check its published outputs."""

import hashlib
import io
import zipfile
from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallyhub.operators.documents import TRANSACTIONS
from tallyhub.plans import intake, metadata, requests
from tallyhub.sinks.store import Store
from tallyhub.sources.tables import load_table
from tests.support import (
    at,
    parquet_bytes,
    records,
    inject_write_failure,
    read_stored_document,
    collect_sorted_tuples,
    write_table,
    zip_bytes,
)

# All test data here is synthetic, including the corrupt files and line-level records.
CUBE_FILENAME = "flu__visits.cube.parquet"
NORTH_CUBE_BYTES = parquet_bytes(
    cnt=[30, 20, 10, 10], ward=[None, "a|b", "", ""], smoker=[None] * 3 + [True]
)
SOUTH_CUBE_BYTES = parquet_bytes(
    smoker=[None, False], ward=[None, None], cnt=pa.array([12, 11], pa.int32())
)
COMPLETE_ZIP = zip_bytes(
    (CUBE_FILENAME, parquet_bytes(cnt=[99])),
    (CUBE_FILENAME, NORTH_CUBE_BYTES),
    ("flu__quality.flat.parquet", parquet_bytes(measure=["x", None], share=[0.5, 2.0])),
    (
        "flu__meta_date.meta.parquet",
        parquet_bytes(min_date=[date(2020, 1, 2)], max_date=[None]),
    ),
    ("flu__lines.archive.parquet", parquet_bytes(person=["P1"])),
    ("flu__meta_lines.archive.parquet", parquet_bytes(person=["P2"])),
    ("discovery__codes.cube.parquet", parquet_bytes(cnt=[5])),
    ("manifest.toml", 'study_prefix = "flu"'),
    ("read mé.txt", "hello"),
)
BAD_CUBES_ZIP = zip_bytes(
    (CUBE_FILENAME, parquet_bytes(cnt=[7], other=["x"])),
    ("flu__text.cube.parquet", "no parquet"),
    ("flu__none.cube.parquet", parquet_bytes(cnt=pa.array([], pa.int64()))),
    ("flu__count.cube.parquet", parquet_bytes(n=[1])),
    ("flu__words.cube.parquet", parquet_bytes(cnt=["12", "many"])),
    (
        "flu__pages.cube.parquet",
        NORTH_CUBE_BYTES[:4] + bytes(40) + NORTH_CUBE_BYTES[44:],
    ),
    ("flu__quality.flat.parquet", parquet_bytes(measure=pa.array([], pa.string()))),
)
BAD_CHECKSUM_ZIP = zip_bytes(("a.cube.x", "good"), ("b.txt", "words")).replace(
    b"words", b"WORDS"
)
ARCHIVE_CONTENTS = [
    ("north", COMPLETE_ZIP),
    ("south", zip_bytes(("flu__visits.annotated_cube.parquet", SOUTH_CUBE_BYTES))),
    ("south", BAD_CUBES_ZIP),
    ("north", COMPLETE_ZIP[:-30]),
    ("east", zip_bytes()),
    ("west", BAD_CHECKSUM_ZIP),
]
ARCHIVES = [
    {"archive_id": -i, "site": site, "uploaded_at": at(i), "zip_bytes": content}
    for i, (site, content) in enumerate(ARCHIVE_CONTENTS, start=1)
]


@pytest.fixture(scope="module")
def mixed_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("archives")
    sample_rows = pq.read_table(f"{sample_dir}/upload_archives.parquet").to_pylist()
    write_table(
        data_dir / "upload_archives.parquet",
        "upload_archives",
        ARCHIVES + sample_rows[::-1],
    )
    return str(data_dir)


def iter_archives(data_dir):
    rows = pq.read_table(f"{data_dir}/upload_archives.parquet").to_pylist()
    for row in sorted(rows, key=lambda row: (row["uploaded_at"], row["archive_id"])):
        content = io.BytesIO(row["zip_bytes"])
        yield row, zipfile.ZipFile(content) if zipfile.is_zipfile(content) else None


def parse_package_name(filename):
    stem = filename.split(".")[0]
    return stem.split("__")[1] if "__" in stem else stem


def read_latest_tables(data_dir, suffixes, validate_cubes):
    latest_tables, baseline_columns = {}, {}
    for row, archive in iter_archives(data_dir):
        for name in (
            sorted(archive.namelist()) if archive and not archive.testzip() else []
        ):
            is_meta = "__meta_" in name or name.startswith(("discovery__", "catalog__"))
            if is_meta or not name.endswith(suffixes):
                continue
            try:
                table = pq.read_table(io.BytesIO(archive.read(name)))
            except (pa.ArrowException, OSError):
                continue
            package = (row["study"], parse_package_name(name), row["study_version"])
            columns = set(table.column_names)
            has_counts = (
                len(table) > 0
                and "cnt" in columns
                and pa.types.is_integer(table["cnt"].type)
            )
            if not validate_cubes or (
                has_counts and baseline_columns.setdefault(package, columns) == columns
            ):
                latest_tables[(*package, row["site"])] = table
    return latest_tables


def compute_expected_cells(data_dir):
    cell_counts = Counter()
    suffixes = (".cube.parquet", ".annotated_cube.parquet")
    for (*package, site), table in read_latest_tables(data_dir, suffixes, True).items():
        for row in table.to_pylist():
            count = row.pop("cnt")
            dimensions = {
                k: str(v).lower() if isinstance(v, bool) else v for k, v in row.items()
            }
            cell = tuple(
                (k, str(v)) for k, v in sorted(dimensions.items()) if v is not None
            )
            cell_counts[(*package, site, cell)] += count
            cell_counts[(*package, None, cell)] += count
    return cell_counts


def test_aggregates_match_sequential_reference_merge(spark, mixed_dir):
    expected = [
        (*key, "|".join(map("=".join, cell)), count)
        for (*key, cell), count in compute_expected_cells(mixed_dir).items()
    ]
    actual_df = intake.ingest_archives_to_aggregates(spark, mixed_dir)
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_unzip_lists_every_member_once(spark, mixed_dir):
    expected = []
    for row, archive in iter_archives(mixed_dir):
        if not archive or archive.testzip() or not archive.namelist():
            status = "empty" if archive and not archive.namelist() else "unreadable"
            expected.append((row["archive_id"], None, status, None, None, None, None))
            continue
        for name in set(archive.namelist()):
            content = archive.read(name)
            package = parse_package_name(name)
            path_parts = [row["study"], package, row["site"], row["study_version"]]
            key = "/".join(["site_upload", *path_parts, name])
            digest = hashlib.sha256(content)
            member_info = (key, len(content), digest.hexdigest())
            expected.append((row["archive_id"], name, "ok", package, *member_info))
    actual_df = intake.unzip_uploads(spark, mixed_dir)
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_expected_files_come_from_latest_readable_archive(spark, mixed_dir, store):
    expected = {}
    for row, archive in iter_archives(mixed_dir):
        if archive:
            kinds = ["cube", "annotated_cube", "flat", "meta"]
            names_by_kind = [
                [name for name in archive.namelist() if f".{kind}." in name]
                for kind in kinds
            ]
            expected[row["site"], row["study"]] = (
                row["archive_id"],
                row["study_version"],
                *names_by_kind,
            )
    for _ in range(2):
        actual = collect_sorted_tuples(
            intake.expected_upload_files(spark, mixed_dir, store.root)
        )
        assert actual == sorted(key + values for key, values in expected.items())
    assert store["expected_files"].read().count() == len(expected)


def test_unzip_stores_latest_content_without_duplicates(spark, tables, store):
    older_archive = {
        "archive_id": 9,
        "uploaded_at": at(0),
        "zip_bytes": zip_bytes((CUBE_FILENAME, "older")),
    }
    intake.unzip_uploads(spark, tables(upload_archives=ARCHIVES), store.root)
    intake.unzip_uploads(
        spark, tables(upload_archives=[*ARCHIVES, older_archive]), store.root
    )

    stored_df = store["uploaded_members"].lookup(
        f"site_upload/flu/visits/north/001/{CUBE_FILENAME}"
    )
    assert collect_sorted_tuples(stored_df, "content") == [(NORTH_CUBE_BYTES,)]
    assert collect_sorted_tuples(store["rejected_archives"].read(), "archive_id") == [
        (-6,),
        (-4,),
    ]
    retained_archives = collect_sorted_tuples(
        store["kept_archives"].read(), "archive_id", "archive_key"
    )
    assert [archive_id for archive_id, _ in retained_archives] == [-5, -3, -2, -1, 9]
    assert (
        retained_archives[-1][1]
        == "archive/flu/north/001/2025-03-01T00:00:00+00:00_9/flu.zip"
    )


@pytest.fixture(scope="module")
def rerun(spark, tmp_path_factory):
    """Rerun ingestion after a partial failure and return the store and resulting charts."""
    data_dir = tmp_path_factory.mktemp("intake")
    write_table(data_dir / "upload_archives.parquet", "upload_archives", ARCHIVES)
    store = Store(spark)
    with pytest.MonkeyPatch.context() as patch, inject_write_failure(
        patch, "intake/aggregates"
    ):
        intake.chart_uploaded_packages(spark, str(data_dir), store.root)
    assert not store["intake/packages"].exists()
    return store, intake.chart_uploaded_packages(spark, str(data_dir), store.root)


@pytest.fixture
def ingested(rerun):
    return rerun[0]


def test_rejections_have_reasons(ingested):
    rejected_df = ingested["intake/rejected_members"].read()
    assert collect_sorted_tuples(
        rejected_df, "archive_id", "data_package", "reason"
    ) == [
        (-6, None, "unreadable_archive"),
        (-5, None, "empty_archive"),
        (-4, None, "unreadable_archive"),
        (-3, "count", "no_count"),
        (-3, "none", "empty"),
        (-3, "pages", "unreadable"),
        (-3, "text", "unreadable"),
        (-3, "visits", "schema"),
        (-3, "words", "unreadable"),
        (-1, "read mé", "unexpected_file"),
    ]


def test_line_level_data_is_never_stored(ingested):
    line_level_df = (
        ingested["intake/members"].read().filter("member_name LIKE '%.archive.parquet'")
    )
    assert (
        collect_sorted_tuples(line_level_df, "rows", "toml_bytes", "file_columns")
        == [(None, None, None)] * 2
    )


def test_periods_manifests_types_and_uploads_are_recorded(ingested):
    periods = collect_sorted_tuples(
        ingested["study_periods"].read(), "site", "earliest_date", "latest_date"
    )
    assert periods == [("north", date(2020, 1, 2), None)]
    assert collect_sorted_tuples(ingested["manifests"].read(), "study_owner") == [
        ("north",)
    ]
    types_df = ingested["column_types"].lookup("flu__visits__001")
    assert collect_sorted_tuples(
        types_df, "column_name", "semantic_type", "n_distinct", "total"
    ) == [
        ("cnt", "integer", None, 42),
        ("site", "string", 2, 42),
        ("smoker", "boolean", 2, 42),
        ("ward", "string", 2, 42),
    ]
    transaction_log = read_stored_document(ingested, TRANSACTIONS)
    north, south = (
        transaction_log[site]["flu"]["visits"]["flu__visits__001"]
        for site in ("north", "south")
    )
    assert (north["last_upload"], north.get("last_error")) == (at(1).isoformat(), None)
    assert south["last_upload"] == south["last_error"] == at(3).isoformat()


def test_every_column_is_charted(rerun):
    assert collect_sorted_tuples(rerun[1], "chart_column", "label", "cnt") == [
        ("site", "north", 30),
        ("site", "south", 12),
        ("smoker", "False", 11),
        ("ward", "", 10),
        ("ward", "a|b", 20),
    ]


def test_requests_can_reference_uploaded_columns(spark, tables, ingested):
    request_rows = [
        {"request_id": 1, "chart_column": "ward", "filters": ["smoker:isTrue"]},
        {"request_id": 2, "chart_column": "smoker", "stratifier": "site"},
    ]
    requests_df = load_table(
        spark, tables(chart_requests=request_rows), "chart_requests"
    )
    bars = collect_sorted_tuples(
        requests.serve_chart_requests(spark, ingested.root, requests=requests_df)
    )
    assert bars == [(1, None, "", 10), (2, "south", "False", 11)]


def test_routing_plans_moves_and_updates_transaction_log(spark, tables, store):
    prefix = "site_upload/flu/visits/north/visits__001"
    expected_targets = {
        f"{prefix}/a.cube.parquet": "latest/flu/flu__visits/north/001/a.cube.parquet",
        f"{prefix}/a.flat.parquet": "latest_flat/flu/north/flu__visits__north__001/a.flat.parquet",
        f"{prefix}/a__meta_b.parquet": "study_metadata/flu/flu__visits/north/001/a__meta_b.parquet",
        f"{prefix}/m.toml": "manifest/flu/north/flu__north__001/m.toml",
        f"{prefix}/a.cube.PARQUET": "error/flu/flu__visits/north/001/a.cube.PARQUET",
        f"{prefix}/a.archive.parquet": None,
        f"{prefix}/a.parquet": None,
        "site_upload/catalog/m/north/001/m.toml": None,
    }
    keys = [
        *expected_targets,
        "site_upload/flu/a.cube.parquet",
        "latest/flu/flu__visits/north/001/b",
    ]
    objects = [{"object_key": key, "modified_at": at(i)} for i, key in enumerate(keys)]
    data_dir = tables(bucket_objects=objects)
    for _ in range(2):
        routed_df = intake.route_uploads(spark, data_dir, store.root)

    assert (
        dict(collect_sorted_tuples(routed_df, "object_key", "target_key"))
        == expected_targets
    )
    action_counts = Counter(
        row["action"] for row in records(store["plans/upload_moves"].read())
    )
    assert action_counts == {"move": 5, "delete": 3}
    assert collect_sorted_tuples(store["unroutable_uploads"].read(), "object_key") == [
        (keys[-2],)
    ]
    assert store["metadata_messages"].read().count() == 2
    transactions_df = metadata.transaction_entries(spark, store.root)
    assert collect_sorted_tuples(
        transactions_df, "entry_id", "last_upload", "last_error"
    ) == [
        ("flu__visits__001", at(4), at(4)),
        ("flu__visits__north__001", at(1), None),
    ]
