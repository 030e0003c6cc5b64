"""Tests for the object listing, catalog and bucket import jobs."""

import json
from datetime import date

import pytest

from tallyhub.cli import main
from tallyhub.jobs import JOBS
from tallyhub.model import NotFoundError
from tallyhub.operators.documents import COLUMN_TYPES
from tallyhub.operators.registry import find_files
from tallyhub.plans import (
    admin,
    listings,
    merging,
    metadata,
    migrations,
    registry,
    requests,
    studies,
    upkeep,
)
from tallyhub.sources.tables import load_table
from tests.support import (
    at,
    connect_duckdb,
    make_cube_tables,
    diff_against_sql,
    parquet_bytes,
    records,
    read_stored_document,
    collect_sorted_tuples,
    zip_bytes,
)
from tests.test_sql_statements import STATEMENTS

EDGE_CASE_KEYS = [
    "",
    "temp",
    "temp/",
    "temp/1/",
    "aggregates/s/s__p/001/a.parquet",
    "aggregates/s/s__p/s__p__001/a.parquet",
    "aggregates/s/s__p/s__p__0001/",
    f"aggregates/s/s__p__x/s__p__{'9' * 25}/a.csv",
    "aggregates/s/s___q/s__q___7/a.CSV",
    "aggregates/s/s__r/s__r__7\n/a.parquet",
    "aggregates/s/plain/s__p__001/a.parquet",
    "archive/s/north/001/2025/a.zip",
    "archive/s/s__p/north/p__001/a.parquet",
    "archive/s/s__p__x/north/001/a.parquet",
    "csv_flat/s/north/s__p.parquet__001/a.parquet",
    "flat/s/north/s__p__001/a.parquet",
    "flat/s/north/s__p__south__001/a.parquet",
    "Latest/s/s__p/north/001/a.parquet",
    "latest////",
    "latest/s/s__p/north/a.parquet",
    "latest/s/s__p/north/000/a.parquet",
    "manifest/s/001/manifest.json",
    "manifest/s/001/other.json",
    "manifest/s/north/s__north__001/m.toml",
    "site_upload/////",
    "site_upload/discovery__s/p/north/001/a.cube.parquet",
    "static/a.csv",
    "upload_staging/s/north/001/a.zip",
]


def make_bucket_listing(*keys):
    return [{"object_key": key, "size_bytes": size} for size, key in enumerate(keys)]


@pytest.mark.parametrize(
    "name",
    [
        "parse_object_keys",
        "list_package_files",
        "latest_numeric_versions",
        "route_uploads",
        "sync_catalog_tables",
        "expire_temp_exports",
        "migrate_versioned_keys",
        "migrate_table_folders",
        "purge_csv_copies",
    ],
)
def test_job_matches_reference_sql_on_edge_case_keys(spark, tables, name):
    data_dir = tables(bucket_objects=make_bucket_listing(*EDGE_CASE_KEYS))
    assert (
        diff_against_sql(
            connect_duckdb(data_dir),
            JOBS[name](spark, data_dir).toArrow(),
            STATEMENTS[name],
        )
        is None
    )


def test_object_keys_round_trip(spark, sample_dir, tables):
    keys_df = (
        registry.build_object_keys(spark, sample_dir).select("object_key").distinct()
    )
    parsed_df = registry.parse_object_keys(
        spark, tables(bucket_objects=records(keys_df))
    )
    fields = ["stage", "study", "data_package", "site", "study_version", "filename"]
    files_df = load_table(spark, sample_dir, "upload_files").select(*fields).distinct()
    assert collect_sorted_tuples(parsed_df, *fields) == collect_sorted_tuples(files_df)


def test_find_files_matches_exact_names(spark, tables):
    keys = [
        f"latest/s/s__p/{site}/001/a.{ext}"
        for site in ("n", "n2")
        for ext in ("parquet", "x")
    ]
    objects_df = load_table(
        spark, tables(bucket_objects=make_bucket_listing(*keys)), "bucket_objects"
    )
    assert collect_sorted_tuples(
        find_files(objects_df, "latest", study="s", site="n"), "object_key"
    ) == [(keys[0],)]
    with pytest.raises(ValueError, match="no key layout"):
        find_files(objects_df, "temp")


def test_migrations_run_in_sequence_and_are_idempotent(spark, tables, store):
    steps = [
        migrations.migrate_versioned_keys,
        migrations.migrate_table_folders,
        migrations.purge_csv_copies,
    ]
    source_dirs = [
        tables(bucket_objects=make_bucket_listing(*EDGE_CASE_KEYS)),
        store.root,
        store.root,
    ]
    change_counts = [
        step(spark, data_dir, store.root).count()
        for step, data_dir in zip(steps, source_dirs)
    ]
    assert change_counts == [2, 3, 2]
    assert [step(spark, store.root).count() for step in steps] == [0, 0, 0]

    final_objects = collect_sorted_tuples(
        store["bucket_objects"].read(), "object_key", "size_bytes"
    )
    assert len(dict(final_objects)) == len(final_objects) == len(EDGE_CASE_KEYS) - 4
    moved_size = EDGE_CASE_KEYS.index("latest/s/s__p/north/a.parquet")
    assert dict(final_objects)["latest/s/s__p/north/000/a.parquet"] == moved_size


def test_delete_aggregates_matches_exact_names(spark, tables, store):
    folders = [
        "s/s__p/s__p__001",
        "s/s__p/s__p__002",
        "s/s__p/001",
        "s2/s2__p/s2__p__001",
    ]
    keys = [f"aggregates/{folder}/a" for folder in folders]
    data_dir = tables(bucket_objects=make_bucket_listing(*keys, "static/a"))

    dry_run_df = admin.delete_aggregates(
        spark, data_dir, store.root, study="s", dry_run=True
    )
    assert (
        sum(count for (count,) in collect_sorted_tuples(dry_run_df, "n_deleted")) == 3
    )
    assert not store["bucket_objects"].exists()

    admin.delete_aggregates(spark, data_dir, store.root, study="s", version="001")
    assert collect_sorted_tuples(
        store["plans/aggregate_deletions"].read(), "object_key"
    ) == [(keys[0],)]
    assert store["bucket_objects"].read().count() == 4


def test_exports_expire_only_after_48_hours(spark, tables):
    objects = [
        {"object_key": f"temp/1/{age}", "modified_at": at(-age)}
        for age in (172800, 172801)
    ]
    expired_df = admin.sweep_temp_exports(
        spark, tables(bucket_objects=objects), sweep_at=at(0)
    )
    assert collect_sorted_tuples(expired_df) == [("temp/1/172801", "172801", 48, 10)]


def test_resend_supports_custom_source_stage_and_target_bucket(spark, tables, store):
    files = [{"file_id": 1}, {"file_id": 2, "stage": "flat"}]
    files.append({"file_id": 3, "stage": "flat", "study": "gout"})
    options = {
        "site": "north",
        "study": "flu",
        "source_stage": "flat",
        "target_bucket": "second",
    }
    admin.resend_site_files(spark, tables(upload_files=files), store.root, **options)
    source_key = "flat/flu/north/flu__visits__north__001/f.parquet"
    target_key = "site_upload/flu/visits/north/001/f.parquet"
    assert collect_sorted_tuples(store["plans/reprocess_copies"].read()) == [
        (2, source_key, target_key, "second")
    ]


def test_catalog_sync_is_idempotent(spark, tables, store):
    keys = [
        f"aggregates/s/s__{name}/s__{name}__1/a.parquet"
        for name in ("new", "moved", "same")
    ]
    objects = [
        *make_bucket_listing(*keys[1:]),
        {"object_key": keys[0], "modified_at": at(10**10)},
    ]
    catalog = [
        {"table_id": "system"},
        {"table_id": "s__gone__1", "folder": "x"},
        {"table_id": "s__moved__1", "folder": None},
        {"table_id": "s__same__1", "folder": "aggregates/s/s__same/s__same__1"},
    ]
    data_dir = tables(bucket_objects=objects, catalog_tables=catalog)
    first_sync_df, second_sync_df = (
        listings.sync_catalog_tables(spark, data_dir, store.root) for _ in range(2)
    )

    actions = [
        action
        for _, action in collect_sorted_tuples(first_sync_df, "table_id", "sync_action")
    ]
    assert actions == ["drop", "update", "create", "keep"]
    assert collect_sorted_tuples(second_sync_df, "sync_action") == [("keep",)] * 3
    assert ("system",) in collect_sorted_tuples(
        store["catalog_tables"].read(), "table_id"
    )


def test_cache_reset_rebuilds_column_metadata_and_package_listing(spark, tables, store):
    stale_metadata = {"total": 1, "columns": {"height": {"type": "float"}}}
    update = json.dumps(
        {"flu": {"visits": {"flu__visits__001": stale_metadata}}, "gone": {}}
    )
    data_dir = tables(
        **make_cube_tables([({}, {None: 30, "man": 10})]),
        metadata_messages=[
            {"message_seq": 1, "doc_key": COLUMN_TYPES, "updates": update}
        ],
        catalog_tables=[{"table_id": "flu__visits__001"}],
        bucket_objects=make_bucket_listing(
            "aggregates/flu/flu__visits/flu__visits__001/a"
        ),
    )
    metadata.apply_metadata_updates(spark, data_dir, store.root)
    listings.cache_package_listing(spark, data_dir, store.root)
    (cached_package,) = store["cache/data_packages"].read().collect()
    assert (cached_package.total, list(cached_package.columns)) == (1, ["height"])
    assert listings.look_up_packages(spark, data_dir, name="visits").count() == 1
    with pytest.raises(NotFoundError):
        listings.look_up_packages(spark, data_dir, table_id="flu__visits")

    listings.reset_package_cache(spark, data_dir, store.root)
    (cached_package,) = store["cache/data_packages"].read().collect()
    assert (cached_package.total, sorted(cached_package.columns)) == (
        30,
        ["cnt", "gender", "site"],
    )
    string_column_metadata = {"type": "string", "distinct_values_count": 1}
    expected_metadata = {
        "column_types_format_version": "3",
        "last_data_update": cached_package.last_data_update,
        "total": 30,
        "s3_path": "aggregates/flu/flu__visits/flu__visits__001/flu__visits__aggregate.parquet",
        "columns": {
            "cnt": {"type": "integer"},
            "gender": string_column_metadata,
            "site": string_column_metadata,
        },
    }
    assert read_stored_document(store, COLUMN_TYPES) == {
        "flu": {"visits": {"flu__visits__001": expected_metadata}}
    }


def test_imported_bucket_is_usable_as_data_dir(spark, tmp_path, store):
    # All file contents are synthetic, including the corrupt file.
    cube_prefix = "last_valid/flu/flu__visits"
    contents = {
        f"{cube_prefix}/north/001/a b.parquet": parquet_bytes(
            cnt=[30, 12], age=[None, 4]
        ),
        f"{cube_prefix}/south/001/a.parquet": parquet_bytes(age=[4], cnt=[11]),
        f"{cube_prefix}/east/001/a.parquet": b"damaged",
        f"{cube_prefix}/north/002/a.parquet": parquet_bytes(cnt=[10], ward=["x"]),
        f"{cube_prefix}/north/003/a.parquet": parquet_bytes(
            cnt=[10, 11], age=["4", "old"]
        ),
        "flat/flu/north/flu__q__north__001/a.parquet": parquet_bytes(percentage=[0.1]),
        "study_metadata/flu/flu__meta_date/north/001/a.parquet": parquet_bytes(
            min_date=[date(2020, 1, 2)], max_date=["2021-03-04T00:00:00"]
        ),
        "upload_staging/flu/north/004/flu.zip": zip_bytes(("a.txt", "x")),
        "manifest/flu/north/flu__north__001/manifest.toml": b'study_prefix = "flu"',
        "manifest/flu/001/manifest.json": b'{"study_owner": "north"}',
        "manifest/gout/001/manifest.json": b'{"study_owner": "south", "description": "only as JSON"}',
        "metadata/transactions.json": b'{"north": {"flu": {"visits": {"e": {}}}}}',
        "admin/metadata.json": b'{"ann": {"path": "north", "display": "North"}}',
    }
    root = tmp_path / "old bucket"
    for key, content in contents.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(content)

    import_report = collect_sorted_tuples(
        upkeep.import_bucket(spark, str(root), store.root), "object_key", "reason"
    )
    assert import_report == [
        (f"{cube_prefix}/north/00{n}/a.parquet", None) for n in (2, 3)
    ]
    ward_chart_df = requests.serve_chart(
        spark, store.root, package_id="flu__visits__002", column="ward"
    )
    assert collect_sorted_tuples(ward_chart_df) == [(None, "x", 10)]
    assert collect_sorted_tuples(
        store["bucket_objects"].read(), "object_key"
    ) == sorted(zip(contents))
    merged_df = merging.merge_site_cubes(spark, store.root).filter("site IS NULL")
    assert collect_sorted_tuples(merged_df, "age", "cnt") == [(None, 30), (4, 23)]
    assert collect_sorted_tuples(store["flat_rows"].read(), "row_no", "percentage") == [
        (1, 0.1)
    ]
    periods_df = studies.update_study_periods(spark, store.root)
    assert collect_sorted_tuples(periods_df, "earliest_date", "latest_date") == [
        (date(2020, 1, 2), date(2021, 3, 4))
    ]
    assert collect_sorted_tuples(
        studies.accept_manifests(spark, store.root), "study_owner"
    ) == [("north",)]
    studies_df = listings.list_stored_studies(spark, store.root, store.root)
    assert collect_sorted_tuples(
        studies_df, "study", "study_owner_display", "description"
    ) == [
        ("flu", "North", None),
        ("gout", "south", "only as JSON"),
    ]
    assert collect_sorted_tuples(
        metadata.transaction_entries(spark, store.root), "entry_id"
    ) == [("e",)]
    assert collect_sorted_tuples(store["upload_archives"].read(), "study_version") == [
        ("004",)
    ]
    assert collect_sorted_tuples(store["site_users"].read()) == [
        ("ann", "north", "North")
    ]


def test_cli_passes_options_to_job(spark, tables, tmp_path, capsys):
    data_dir = tables(bucket_objects=make_bucket_listing("temp/1/a"))
    output_path = str(tmp_path / "result")
    sweep_args = [
        "sweep_temp_exports",
        "--data-dir",
        data_dir,
        "--sweep-at",
        "2025-03-04T00:00:00",
    ]
    assert main([*sweep_args, "--output", output_path]) == 0
    assert collect_sorted_tuples(spark.read.parquet(output_path), "age_hours") == [
        (72,)
    ]

    assert main(["look_up_metadata", "--data-dir", data_dir, "--site", "nowhere"]) == 1
    assert "not found" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["withdraw_site_data", "--data-dir", data_dir])
