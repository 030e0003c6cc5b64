"""Small tests with hand-computed results, covering tie-breaking and null handling."""

import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhub.model import NONE_LABEL, PACKAGE_KEYS
from tallyhub.operators.documents import COLUMN_TYPES, STUDY_PERIODS
from tallyhub.plans import (
    admin,
    charts,
    intake,
    listings,
    merging,
    orders,
    profiles,
    registry,
    rehearsals,
    requests,
    studies,
    uploads,
)
from tallyhub.plans.rehearsals import SITE
from tests.support import at, columns, make_cube_tables, collect_sorted_tuples, unzipped

AGGREGATE_KEY = "aggregates/flu/flu__labs/flu__labs__001/flu__labs__aggregate.parquet"
DATE_FILE = {"stage": "study_metadata", "data_package": "meta_date"}


def make_rows(names, *values, **common_fields):
    return [{**dict(zip(names.split(), row)), **common_fields} for row in values]


def collect_without_package_columns(df):
    return collect_sorted_tuples(df.drop(*PACKAGE_KEYS))


def make_column_type_messages(**packages):
    tables = {
        name: {f"flu__{name}__{v}": metadata for v in ("001", "002")}
        for name, metadata in packages.items()
    }
    return [
        {
            "message_seq": 1,
            "doc_key": COLUMN_TYPES,
            "updates": json.dumps({"flu": tables}),
        }
    ]


def test_site_removal_regenerates_from_lowest_file_id_of_first_remaining_site(
    spark, tables
):
    files = make_rows("file_id site", (4, "Zed"), (3, "Zed"), (1, "abe"))
    files += [{"file_id": 5, "data_package": "labs"}]
    files += [{"file_id": 6, "data_package": "labs", "site": "abe", "stage": "latest"}]
    assert collect_sorted_tuples(
        admin.site_removal_plan(spark, tables(upload_files=files))
    ) == [
        (1, "abe", 1, "Regen", 3, None),
        (3, "Zed", 1, "Regen", 1, None),
        (4, "Zed", 1, "Regen", 1, None),
        (5, "north", 0, "Delete", None, AGGREGATE_KEY),
    ]


def test_stratified_shares_use_rollup_total_and_are_null_without_it(spark, tables):
    cells = [("a", "jan", 30), ("b", "jan", 20), (None, "jan", 40), ("a", "feb", 10)]
    data_dir = tables(cube_rows=make_rows("dx_code visit_month cnt", *cells))
    assert collect_without_package_columns(
        charts.chart_stratified_shares(spark, data_dir)
    ) == [
        ("a", "feb", 10, None, None),
        ("a", "jan", 30, 40, 0.75),
        ("b", "jan", 20, 40, 0.5),
    ]


def test_site_chart_uses_first_user_display_name_without_join_fanout(spark, tables):
    users = [
        ("b", "north", "Second"),
        ("a", "north", "First"),
        ("c", "south", ""),
        ("d", "south", "D"),
    ]
    cells = [
        ("north", "in", 10),
        ("north", "in", 10),
        ("south", "in", 15),
        ("south", None, 99),
    ]
    data_dir = tables(
        site_users=make_rows("user_name site display", *users),
        cube_rows=make_rows("site visit_class cnt", *cells),
    )
    assert collect_without_package_columns(charts.chart_by_site(spark, data_dir)) == [
        ("north", "in", 20, 35, "First"),
        ("south", "in", 15, 35, "south"),
    ]


def test_filter_group_interpretations_produce_different_counts(spark, tables):
    cells = [
        ("2022-01-01", "woman", "outpatient", 1),
        ("2023-01-01", "woman", None, 2),
        ("2023-01-01", None, "emergency", 4),
        (NONE_LABEL, "woman", "emergency", 8),
        (NONE_LABEL, "woman", None, 16),
        ("2024-01-01", "Woman", None, 32),
    ]
    data_dir = tables(cube_rows=make_rows("visit_month gender visit_class cnt", *cells))
    chart_rows = collect_without_package_columns(
        charts.chart_filter_groups(spark, data_dir)
    )
    assert chart_rows == [
        ("2022-01-01", 1, 0),
        ("2023-01-01", 4, 2),
        (NONE_LABEL, 8, 8),
    ]


def test_missing_label_in_wrong_case_counts_as_neither_missing_nor_known(spark, tables):
    cells = [
        (NONE_LABEL, None, 10),
        ("", None, 30),
        (NONE_LABEL.upper(), None, 99),
        ("x", 4, 99),
    ]
    data_dir = tables(cube_rows=make_rows("gender age cnt", *cells, (None, None, 99)))
    assert collect_without_package_columns(
        charts.chart_missing_values(spark, data_dir)
    ) == [("gender", 10, 30, 0.25)]
    counts = collect_without_package_columns(
        profiles.profile_cube_columns(spark, data_dir)
    )
    assert counts == [("age", 1), ("gender", 4), ("site", 1)]


def test_upload_audit_counts_errors_but_not_manifests(spark, tables):
    paths = [
        "001/a.txt",
        "p__001/a.cube.parquet",
        "001/m.toml",
        "001/a.archive.parquet",
    ]
    objects = [
        (f"site_upload/flu/p/north/{path}", at(n)) for n, path in enumerate(paths)
    ]
    data_dir = tables(bucket_objects=make_rows("object_key modified_at", *objects))
    assert collect_without_package_columns(
        intake.upload_audit_entries(spark, data_dir)
    ) == [("north", at(1), at(0), 2)]


def test_package_lookup_requires_exact_id_match(spark, tables):
    table_ids = ["flu__labs__001", "flu__labs__002"]
    requested_ids = ["flu__labs__001"] * 2 + ["flu__labs__00"]
    data_dir = tables(
        catalog_tables=make_rows("table_id", *zip(table_ids)),
        bucket_objects=[
            {"object_key": f"aggregates/flu/flu__labs/{table_id}/a"}
            for table_id in table_ids
        ],
        metadata_messages=make_column_type_messages(labs={"total": 7}),
        chart_requests=make_rows("request_id package_id", *enumerate(requested_ids)),
    )
    assert collect_sorted_tuples(
        listings.lookup_requested_packages(spark, data_dir)
    ) == [
        ("flu__labs__00", 1, False, None, None, None),
        ("flu__labs__001", 2, True, "labs", 7, 2),
    ]


def test_stale_metadata_reports_first_finding_per_column(spark, tables):
    column_metadata = {
        "cnt": {"type": "integer"},
        "gender": {"type": "day"},
        "height": {},
    }
    data_dir = tables(
        **make_cube_tables([({}, {None: 30, "man": 10})]),
        metadata_messages=make_column_type_messages(
            visits={"total": 30, "columns": column_metadata}
        ),
    )
    stale_df = listings.stale_column_metadata(spark, data_dir).filter(
        "table_id = 'flu__visits__001'"
    )
    findings = dict(collect_sorted_tuples(stale_df, "column_name", "finding"))
    assert findings == {
        "gender": "semantic_type",
        "height": "leftover",
        "site": "unrecorded",
    }


def test_merge_uses_schema_of_unchanged_site_and_promotes_highest_file_id(
    spark, tables
):
    new_upload = {"site": "abe", "stage": "latest"}
    files = [
        ({"site": "zed"}, {None: 20, "other": 12}),
        ({"site": "abe"}, {None: 10, "woman": 10}),
        (new_upload, {None: 99}),
        (new_upload, {None: 15, "man": 15}),
        (
            {
                **new_upload,
                "modified_at": at(9),
                "file_columns": columns("cnt", "b", "Gender"),
            },
            {None: 99},
        ),
    ]
    data_dir = tables(**make_cube_tables(files))
    format_path = "flu/flu__visits/{}/001/f.parquet".format
    assert collect_sorted_tuples(merging.quarantine_cube_files(spark, data_dir)) == [
        (5, "schema", 1, ["gender"], ["Gender", "b"], f"error/{format_path('abe')}")
    ]
    assert collect_sorted_tuples(merging.promote_merged_uploads(spark, data_dir)) == [
        (1, "keep", None, f"last_valid/{format_path('zed')}"),
        (2, "remove", 4, None),
        (3, "remove", 4, None),
        (4, "promote", None, f"last_valid/{format_path('abe')}"),
        (5, "error", None, f"error/{format_path('abe')}"),
    ]
    assert collect_without_package_columns(merging.merge_changes(spark, data_dir)) == [
        (1, 1, 1, 1, 30, 35)
    ]


def test_cube_audit_detects_each_violation_type(spark, tables):
    cells = [(1, None, 20), (1, "a", 21), (1, "b", 20), (1, "b", 9), (2, "a", 10)]
    data_dir = tables(cube_rows=make_rows("file_id gender cnt", *cells))
    assert collect_sorted_tuples(merging.audit_cube_files(spark, data_dir)) == [
        (1, 20, 3, 1, 1, 1),
        (2, None, 1, 0, 0, 0),
    ]


def test_orders_without_region_are_dropped_and_nulls_get_missing_label(spark, tmp_path):
    source_tables = {
        "region": {"r_regionkey": [1, 2], "r_name": ["EAST", "WEST"]},
        "nation": {"n_nationkey": [1, 2], "n_regionkey": [1, 2]},
        "customer": {"c_custkey": [1, 2, 3], "c_nationkey": [1, 2, None]},
        "orders": {
            "o_custkey": [1, 2, 2, 3],
            "o_orderstatus": [None, "F", "F", "F"],
            "o_orderpriority": ["1-URGENT", "1-URGENT", "1-urgent", "1-URGENT"],
            "o_orderdate": [datetime(1995, 3, 31, 23)] * 4,
        },
    }
    for name, values in source_tables.items():
        pq.write_table(pa.table(values), tmp_path / f"{name}.parquet")

    cubes_df = orders.build_site_cubes(spark, str(tmp_path))
    assert collect_sorted_tuples(
        cubes_df.filter("order_priority IS NULL AND order_month IS NULL")
    ) == [
        ("EAST", None, None, None, 1),
        ("EAST", NONE_LABEL, None, None, 1),
        ("WEST", None, None, None, 2),
        ("WEST", "F", None, None, 2),
    ]
    bars = collect_sorted_tuples(orders.orders_to_chart(spark, str(tmp_path)))
    assert bars == [("F", "1995-03-01", 1, 2), (NONE_LABEL, "1995-03-01", 1, 2)]


def test_type_inference_prefers_column_name_over_storage_type(spark, tables):
    column_specs = [
        "cnt_week:int64",
        "recnt",
        "flag:boolean",
        "flag:date",
        "median:decimal",
        None,
    ]
    data_dir = tables(
        upload_files=[
            {"file_id": 1, "file_columns": columns(*column_specs)},
            {"file_id": 2},
        ]
    )
    assert collect_sorted_tuples(profiles.infer_column_types(spark, data_dir)) == [
        (1, "cnt_week", "week", "week"),
        (1, "flag", "boolean", "float"),
        (1, "median", "double", "string"),
        (1, "recnt", "string", "integer"),
    ]


def test_flat_profiles_include_duplicate_rows_and_empty_files(spark, tables):
    declared_columns = columns("remark", "percentage", "remark")
    values = [(1, "", 0.0), (2, "NULL", -0.0), (3, None, None), (4, None, None)]
    data_dir = tables(
        upload_files=make_rows(
            "file_id", [1], [2], stage="flat", file_columns=declared_columns
        ),
        flat_rows=make_rows("row_no remark percentage", *values, file_id=1),
    )
    assert collect_sorted_tuples(profiles.profile_flat_columns(spark, data_dir)) == [
        (1, "percentage", 1, 4),
        (1, "remark", 2, 4),
        (2, "percentage", 0, 0),
        (2, "remark", 0, 0),
    ]


def test_latest_version_is_numeric_max_with_ties_broken_by_smallest_string(
    spark, tables
):
    versions = ["999", "1000", "01000", "01000", "draft"]
    data_dir = tables(
        upload_files=make_rows("file_id study_version", *enumerate(versions))
    )
    assert collect_sorted_tuples(
        registry.bulk_file_selection(spark, data_dir), "file_id", "n_site_files"
    ) == [(2, 2), (3, 2)]


def test_site_removal_preserves_sites_with_same_name_prefix(spark, tables):
    west_site = f"{SITE}_west"
    cells = [
        ("a", SITE, 10),
        ("a", west_site, 11),
        ("a", west_site, 11),
        ("b", SITE, 12),
        ("c", west_site, 13),
    ]
    periods = {SITE: {"flu": {"002": {}, "old": 1}}, west_site: {"flu": {"003": {}}}}
    files = [
        (2, SITE, "a.parquet"),
        (1, SITE, "b.parquet"),
        (3, west_site, "c.parquet"),
    ]
    data_dir = tables(
        cube_rows=make_rows("data_package site cnt", *cells),
        metadata_messages=[
            {"message_seq": 1, "doc_key": STUDY_PERIODS, "updates": json.dumps(periods)}
        ],
        upload_files=make_rows("file_id site filename", *files, **DATE_FILE),
    )
    remaining = collect_sorted_tuples(
        rehearsals.remove_site_data(spark, data_dir), "data_package", "site", "cnt"
    )
    assert remaining == [("a", None, 22), ("a", west_site, 22)]
    removed = collect_sorted_tuples(rehearsals.remove_site_metadata(spark, data_dir))
    assert removed == [("flu", "001", False, [1, 2]), ("flu", "002", True, [])]
    reprocessed = collect_sorted_tuples(
        rehearsals.reprocess_site_data(spark, data_dir), "file_id", "target_key"
    )
    assert reprocessed == [(1, f"site_upload/flu/meta_date/{SITE}/001/b.parquet")]


def test_study_version_deletion_preserves_unprefixed_version_folders(spark, tables):
    folders = ["baseline_1/p/p__001", "baseline_1/p/001", "baseline_10/p/p__001"]
    data_dir = tables(
        bucket_objects=[{"object_key": f"aggregates/{name}/a"} for name in folders]
    )
    assert collect_sorted_tuples(
        rehearsals.delete_study_aggregates(spark, data_dir)
    ) == [
        ("baseline_1", "001", 1, 1, 10),
        ("baseline_10", "001", 0, 1, 0),
    ]


def test_filter_parsing_preserves_positions_and_colons_in_values(spark, tables):
    data_dir = tables(
        chart_requests=[
            {"request_id": 1, "filters": [None, "a:strEq:NONE,b:eq:1:2", ""]}
        ]
    )
    assert collect_sorted_tuples(requests.parse_chart_filters(spark, data_dir)) == [
        (1, 2, 1, "a", "strEq", NONE_LABEL, "wildcard"),
        (1, 2, 2, "b", "eq", "1:2", "number"),
        (1, 3, 1, "", None, None, "unknown"),
    ]


@pytest.mark.parametrize(
    ("job", "text", "bars"),
    [
        (requests.chart_filter_wildcards, "dose_mg:strEq:5_0", {"5.0": 2}),
        (
            requests.chart_filter_patterns,
            "dose_mg:strEqCI:5|A",
            {"5": 1, "5.0": 2, "n/a": 4},
        ),
        (
            requests.chart_filter_numbers,
            "dose_mg:ne:6",
            {"5": 1, "5.0": 2, NONE_LABEL: 8},
        ),
        (requests.chart_filter_booleans, "deceased:isNotTrue", {"5": 32}),
        (requests.chart_filter_nulls, "deceased:isNotNull", {"5": 48}),
    ],
)
def test_each_filter_family_processes_only_matching_requests(
    spark, tables, job, text, bars
):
    cells = [("5", None, 1), ("5.0", None, 2), ("n/a", None, 4), (NONE_LABEL, None, 8)]
    filter_lists = [[text], [text, text], ["dose_mg:sameDay:2020-01-01"]]
    data_dir = tables(
        cube_rows=make_rows(
            "dose_mg deceased cnt", *cells, ("5", True, 16), ("5", False, 32)
        ),
        chart_requests=make_rows(
            "request_id filters", *enumerate(filter_lists), chart_column="dose_mg"
        ),
    )
    assert collect_sorted_tuples(job(spark, data_dir)) == [
        (0, *bar) for bar in bars.items()
    ]


def test_participation_includes_site_without_totals_with_zero_share(spark, tables):
    cells = [
        ("a", "north", None, 10),
        ("b", "north", None, 20),
        ("a", "south", "man", 99),
    ]
    date_file = {
        "file_id": 1,
        "date_rows": [{"min_date": date(2020, 1, 2), "max_date": None}],
    }
    data_dir = tables(
        cube_rows=make_rows("data_package site gender cnt", *cells),
        upload_files=[date_file | DATE_FILE],
    )
    assert collect_without_package_columns(
        studies.study_participation(spark, data_dir)
    ) == [
        ("north", 2, 30, 1.0, date(2020, 1, 2), None),
        ("south", 1, 0, 0.0, None, None),
    ]


def test_unregistered_tables_deduplicate_redelivered_uploads(spark, tables):
    notices = [
        unzipped(1, 9, "a", "b"),
        unzipped(1, 9, "a", "b"),
        unzipped(2, 5, "b", "b"),
    ]
    data_dir = tables(
        upload_notices=notices, catalog_tables=[{"table_id": "flu__a__001"}]
    )
    assert collect_sorted_tuples(
        uploads.unregistered_upload_tables(spark, data_dir)
    ) == [("flu__b__001", 2, at(5))]
