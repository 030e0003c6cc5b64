"""Tests for cube merging and flat table publishing: file selection, persisted outputs and idempotency."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhub.plans import admin, merging, metadata, profiles, upkeep
from tallyhub.publishing.aggregates import read_ordered
from tests.support import (
    at,
    columns,
    make_cube_tables,
    inject_write_failure,
    collect_sorted_tuples,
)

FILES = [
    ({"site": "south"}, {None: 20, "man": 20}),
    ({"site": "north"}, {None: 30, "woman": 30}),
    (
        {"site": "north", "stage": "latest", "modified_at": at(-5)},
        {None: 40, "man": 40},
    ),
    ({"site": "east"}, {None: 10}),
    (
        {
            "site": "east",
            "stage": "latest",
            "file_columns": columns("cnt", "age", None),
        },
        {None: 99},
    ),
    ({"site": "west", "stage": "latest"}, {}),
    ({"data_package": "labs", "file_columns": None}, {None: 15}),
    ({"data_package": "scans"}, {None: 17}),
]


@pytest.fixture
def data(tables):
    return tables(**make_cube_tables(FILES))


def collect_all_site_totals(aggregates_df):
    return collect_sorted_tuples(
        aggregates_df.filter("site IS NULL"), "data_package", "gender", "cnt"
    )


def test_merge_falls_back_to_last_valid_and_quarantines_or_promotes_files(
    spark, data, store, monkeypatch
):
    with inject_write_failure(monkeypatch, "aggregates"):
        merging.merge_site_cubes(spark, data, store.root)
    assert not store["upload_files"].exists()

    for _ in range(2):
        merging.merge_site_cubes(spark, data, store.root)
    expected = [("scans", None, 17), ("visits", None, 70), ("visits", "man", 60)]
    assert collect_all_site_totals(store["aggregates"].read()) == expected
    assert (
        collect_all_site_totals(store["aggregates"].lookup("flu", "scans", "001"))
        == expected[:1]
    )

    rejected_df = store["rejected_cube_files"].read()
    assert collect_sorted_tuples(
        rejected_df, "file_id", "reason", "baseline_file_id", "missing_columns"
    ) == [
        (5, "schema", 1, ["gender"]),
        (6, "empty", None, None),
        (7, "unreadable", None, None),
    ]
    assert collect_sorted_tuples(store["failed_packages"].read()) == [
        ("flu", "labs", "001", 1)
    ]
    stages = dict(
        collect_sorted_tuples(store["upload_files"].read(), "file_id", "stage")
    )
    assert stages == dict.fromkeys([1, 3, 4, 8], "last_valid") | dict.fromkeys(
        [5, 6, 7], "error"
    )

    types_df = store["column_types"].lookup("flu__visits__001")
    column_stats = collect_sorted_tuples(types_df, "column_name", "n_distinct", "total")
    assert column_stats == [("cnt", None, 70), ("gender", 1, 70), ("site", 3, 70)]

    log_df = metadata.transaction_entries(spark, store.root).filter(
        "data_package = 'visits'"
    )
    timestamp_cols = ["last_data_update", "last_aggregation", "last_error"]
    assert collect_sorted_tuples(
        log_df.selectExpr("site", *[f"{name} IS NOT NULL" for name in timestamp_cols])
    ) == [
        ("east", False, True, True),
        ("north", True, True, False),
        ("south", False, True, False),
        ("west", False, False, True),
    ]

    upkeep.queue_recorded_metadata(spark, store.root)
    recorded_df = metadata.column_type_entries(spark, store.root).filter(
        "package_name = 'visits'"
    )
    assert (
        collect_sorted_tuples(recorded_df, "column_name", "n_distinct", "total")
        == column_stats
    )


def test_withdrawing_sites_rewrites_only_their_aggregates(spark, data, store):
    merging.merge_site_cubes(spark, data, store.root)
    table = store["aggregates"]

    preview_df = admin.withdraw_site_data(
        spark, data, store.root, site="south", dry_run=True
    )
    assert collect_all_site_totals(preview_df) == [
        ("visits", None, 50),
        ("visits", "man", 40),
    ]
    assert len(table.folders()) == 1

    admin.withdraw_site_data(
        spark, data, store.root, site="south", study="flu", version="001"
    )
    assert collect_all_site_totals(table.read()) == [
        ("scans", None, 17),
        *collect_all_site_totals(preview_df),
    ]

    for _ in range(2):
        admin.withdraw_site_data(spark, data, store.root, site="north")
        assert collect_all_site_totals(table.read()) == [("visits", None, 10)]
    assert collect_sorted_tuples(store["remaining_files"].read(), "file_id") == [
        (4,),
        (5,),
        (6,),
    ]
    assert store["withdrawn_files"].read().count() == 5


def test_ordered_aggregates_are_stored_sorted_and_upserted_per_package(
    spark, tables, data, store
):
    merging.write_ordered_aggregates(spark, data, store.root)
    (output_dir,) = store["ordered_aggregates"].folders()
    (parquet_path,) = Path(output_dir).glob("*.parquet")
    stored_table = pq.ParquetFile(parquet_path).read()
    assert stored_table.column_names[0] == "cnt"
    assert stored_table["cnt"].to_pylist() == [
        15,
        15,
        17,
        17,
        60,
        30,
        30,
        30,
        20,
        20,
        20,
        10,
    ]

    updated_data_dir = tables(cube_rows=[{"data_package": "scans", "cnt": 18}])
    merging.write_ordered_aggregates(spark, updated_data_dir, store.root)
    scans_df = read_ordered(store, "flu__scans__001")
    assert collect_sorted_tuples(scans_df, "row_no", "site", "cnt") == [
        (1, None, 18),
        (2, "north", 18),
    ]
    upkeep.compact_store(spark, store.root)
    visits = collect_sorted_tuples(
        read_ordered(store, "flu__visits__001"), "row_no", "cnt"
    )
    assert visits == list(enumerate([60, 30, 30, 30, 20, 20, 20, 10], start=1))


def test_flat_tables_are_replaced_and_archived(spark, tables, store):
    file_defaults = {
        "stage": "flat",
        "file_columns": columns("remark", "numerator:int64"),
    }
    files = [
        {"file_id": 1, **file_defaults},
        {"file_id": 2, "site": "south", **file_defaults},
    ]
    rows = [
        {"file_id": f, "row_no": n, "remark": "same"} for f in (1, 2, 9) for n in (1, 2)
    ]
    merging.publish_flat_tables(
        spark, tables(upload_files=files, flat_rows=rows), store.root
    )
    south_before = collect_sorted_tuples(
        store["flat_tables"].read().filter("site = 'south'"), "total", "updated_at"
    )

    empty_file = {
        **file_defaults,
        "file_id": 3,
        "stage": "latest_flat",
        "modified_at": at(-9),
    }
    data_dir = tables(upload_files=[*files, empty_file], flat_rows=rows)
    for _ in range(2):
        published_df = merging.publish_flat_tables(spark, data_dir, store.root)

    assert collect_sorted_tuples(published_df, "file_id", "row_no") == [(2, 1), (2, 2)]
    archived = collect_sorted_tuples(
        store["archived_flat_rows"].read(), "file_id", "row_no"
    )
    assert archived == [(1, None), (1, 1), (1, 2)]
    registry = collect_sorted_tuples(store["flat_tables"].read(), "total", "updated_at")
    assert (registry[0][0], registry[1:]) == (0, south_before)
    remark_stats_df = store["column_types"].read().filter("column_name = 'remark'")
    assert collect_sorted_tuples(remark_stats_df, "site", "n_distinct", "total") == [
        ("north", 0, 0),
        ("south", 1, 2),
    ]


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, tables
):
    cardinalities = {("a", "p"): 30_000, ("a", "q"): 50, ("b", "p"): 4000}
    rows = [
        {"study": study, "data_package": package, "cnt": 10, "dx_code": f"{package}{i}"}
        for (study, package), n_distinct in cardinalities.items()
        for i in range(n_distinct)
    ]
    rows += [{"study": "b", "data_package": "p", "cnt": 10, "gender": ""}] * 2
    exact_counts = {
        (*key, "dx_code"): n_distinct for key, n_distinct in cardinalities.items()
    }
    exact_counts |= {("a", None, "dx_code"): 30_050, ("b", None, "dx_code"): 4000}
    exact_counts[None, None, "dx_code"] = 30_050
    exact_counts |= {
        (study, package, "site"): 1 for study, package, _ in list(exact_counts)
    }
    exact_counts |= {
        (*key, "gender"): 1 for key in [("b", "p"), ("b", None), (None, None)]
    }

    profile_rows = profiles.profile_cube_columns_approx(
        spark, tables(cube_rows=rows)
    ).collect()
    estimates = {
        (row.study, row.data_package, row.column_name): row[-1] for row in profile_rows
    }
    assert len(profile_rows) == len(exact_counts)
    assert estimates == pytest.approx(exact_counts, rel=0.03)
