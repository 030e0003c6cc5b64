"""Scalability tests: shuffles are minimal, parallelism scales with input, and unbounded tables are not broadcast."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter

from tallyhub import session
from tallyhub.operators import chart_requests, grouping, registry
from tallyhub.operators.migrations import build_first_version_entries
from tallyhub.plans import (
    admin,
    exports,
    listings,
    merging,
    metadata,
    migrations,
    requests,
)
from tallyhub.publishing.aggregates import publish_merge
from tallyhub.sinks.files import stream_file
from tallyhub.sources import tables as sources
from tests.support import make_cube_tables, document, collect_sorted_tuples

CUBES = make_cube_tables(
    [
        ({}, {None: 30, "man": 10}),
        ({"site": "south"}, {None: 5, "man": 2}),
        ({"data_package": "labs"}, {None: 7}),
    ]
)
STUDY_PERIODS_KEY = "metadata/study_periods.json"
MESSAGES = [
    {
        "message_seq": n,
        "doc_key": STUDY_PERIODS_KEY,
        "updates": f'{{"north": {{"flu": {{"count": {n}}}}}}}',
    }
    for n in range(1, 10)
]
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def find_shuffles(plan):
    return re.findall(r"\bExchange (.*)", plan)


def max_shuffle_partitions(plan):
    return max(
        int(re.search(r"(\d+)\), [A-Z_]+, \[", shuffle)[1])
        for shuffle in find_shuffles(plan)
    )


def make_chart_requests(stratifier, count):
    chart = {
        "package_id": "flu__visits__001",
        "chart_column": "gender",
        "stratifier": stratifier,
    }
    return [{"request_id": request_id, **chart} for request_id in range(count)]


@pytest.fixture
def plans(monkeypatch):
    """Capture the query plan of each write and return a function that looks up plans by path substring."""
    captured_plans = []

    def with_plan_capture(write_method):
        def wrapper(self, path, *args, **options):
            captured_plans.append((path, get_query_plan(self._df)))
            return write_method(self, path, *args, **options)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return lambda substring: [
        plan for path, plan in captured_plans if substring in path
    ]


@pytest.fixture
def large_joins(spark):
    """Disable automatic broadcast joins so that Spark plans joins as it would for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def tiny_tasks(spark, monkeypatch):
    """Lower the per-task size targets so that small tables are partitioned like large ones."""
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 1, raising=False)
    monkeypatch.setattr(sources, "MESSAGE_BYTES_PER_TASK", 10, raising=False)


@pytest.fixture
def wide_cube(tables):
    return tables(**make_cube_tables([({}, {f"label{i}": i for i in range(20)})]))


def test_remaining_aggregates_after_withdrawal_use_one_shuffle(
    spark, tables, store, large_joins
):
    merging.merge_site_cubes(spark, tables(**CUBES), store.root)
    remaining_df = admin.withdraw_stored_site(spark, store.root, site="north")

    assert len(find_shuffles(get_query_plan(remaining_df))) == 1
    assert collect_sorted_tuples(remaining_df, "site", "cnt") == [
        (None, 2),
        (None, 5),
        ("south", 2),
        ("south", 5),
    ]


def test_small_parquet_exports_reuse_merge_partitioning(spark, tables, store, plans):
    exported_df = exports.export_aggregates_parquet(spark, tables(**CUBES), store.root)

    assert len(find_shuffles("".join(plans("/")))) == 1
    assert collect_sorted_tuples(exported_df, "data_package", "n_rows") == [
        ("labs", 2),
        ("visits", 6),
    ]


def test_csv_export_splits_only_large_files(spark, tables, store):
    exports.export_aggregates_csv(spark, tables(**CUBES), store.root, rows_per_part=2)
    index = store["temp/aggregate_csv"]
    csv_path = "flu/001/flu__{}__aggregate.csv".format

    assert (
        index.lookup(csv_path("labs")).count()
        == 1
        < index.lookup(csv_path("visits")).count()
    )
    assert b"".join(stream_file(index, csv_path("labs"))) == b"cnt,site\n7,\n7,north\n"
    assert b"".join(stream_file(index, csv_path("visits"))) == (
        b"cnt,gender,site\n35,,\n30,,north\n12,man,\n10,man,north\n5,,south\n2,man,south\n"
    )


def test_partition_by_group_splits_only_large_groups_and_preserves_rows(spark):
    df = spark.range(600).selectExpr(
        "if(id % 2 = 0, null, id % 7) AS key", "id % 100 AS cell"
    )
    partitioned = grouping.partition_by_group(df, ["key"], ["cell"], rows_per_group=100)
    with_partition_ids = partitioned.each(
        lambda part_df: part_df.selectExpr("*", "spark_partition_id() AS task")
    )

    assert collect_sorted_tuples(partitioned.united()) == collect_sorted_tuples(df)
    assert len(set(collect_sorted_tuples(with_partition_ids.whole, "key", "task"))) == 7
    assert (
        len(set(collect_sorted_tuples(with_partition_ids.split, "cell", "task"))) == 50
    )
    assert len(set(collect_sorted_tuples(with_partition_ids.split, "task"))) > 3


def test_message_parsing_partitions_scale_with_text_size(
    spark, tables, store, plans, tiny_tasks
):
    leaves_df = metadata.apply_metadata_updates(
        spark, tables(metadata_messages=MESSAGES), store.root
    )

    assert max_shuffle_partitions(plans("/document_nodes/")[0]) > 25
    assert collect_sorted_tuples(leaves_df, "pointer", "leaf_value") == [
        ("/north/flu/count", "9")
    ]


@pytest.mark.parametrize("chosen", [None, 9])
def test_shuffle_partitions_scale_with_input_unless_configured(
    spark, tables, store, plans, monkeypatch, chosen
):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 50, raising=False)
    try:
        if chosen:
            spark.conf.set(INITIAL_PARTITIONS_CONF, chosen)
        metadata.export_metadata_documents(
            spark, tables(metadata_messages=MESSAGES), store.root
        )
    finally:
        spark.conf.unset(INITIAL_PARTITIONS_CONF)

    n_partitions = max_shuffle_partitions(plans("/documents/")[0])
    assert n_partitions == chosen if chosen else n_partitions > 16
    assert document(store, STUDY_PERIODS_KEY) == {"north": {"flu": {"count": 9}}}


def test_joining_bars_to_requests_for_hot_chart_adds_one_shuffle(
    spark, tables, large_joins
):
    data_dir = tables(**CUBES, chart_requests=make_chart_requests(None, 200))
    bars_df = requests.serve_chart_requests(spark, data_dir)

    assert len(find_shuffles(get_query_plan(bars_df))) == 2
    assert collect_sorted_tuples(bars_df) == [
        (request_id, None, "man", 12) for request_id in range(200)
    ]


def test_sorting_small_aggregates_reuses_merge_partitioning(
    spark, tables, store, plans, large_joins
):
    written_df = merging.write_ordered_aggregates(spark, tables(**CUBES), store.root)

    assert (
        len(
            find_shuffles(plans("/ordered_aggregates/")[0] + get_query_plan(written_df))
        )
        == 1
    )
    visits_df = written_df.filter("data_package = 'visits'")
    assert collect_sorted_tuples(visits_df, "row_no", "cnt") == list(
        enumerate([35, 30, 12, 10, 5, 2], start=1)
    )


def test_stratified_payloads_are_replicated_without_extra_shuffle(
    spark, tables, plans, large_joins
):
    data_dir = tables(**CUBES, chart_requests=make_chart_requests("site", 200))
    result_df = requests.chart_payloads_stratified(spark, data_dir)

    assert (
        len(
            [
                shuffle
                for shuffle in find_shuffles(plans("/step-")[-1])
                if "_salt" in shuffle
            ]
        )
        == 2
    )
    assert collect_sorted_tuples(
        result_df, "request_id", "row_count", "total_count"
    ) == [(n, 2, 12) for n in range(200)]


def test_filter_latest_version_does_not_shuffle(spark, large_joins):
    df = spark.createDataFrame(
        [("flu", "999"), ("flu", "1000")], "study string, study_version string"
    )
    latest_df = registry.filter_latest_version(df)

    assert not find_shuffles(get_query_plan(latest_df))
    assert collect_sorted_tuples(latest_df) == [("flu", "1000")]


def test_merge_changes_partitions_scale_with_cell_count(spark, wide_cube, tiny_tasks):
    changes_df = merging.merge_changes(spark, wide_cube)

    assert max_shuffle_partitions(get_query_plan(changes_df)) >= 40
    assert collect_sorted_tuples(changes_df, "n_changed", "n_same", "total_after") == [
        (0, 20, 19)
    ]


def test_package_listing_does_not_broadcast(spark, tables, store, plans):
    listings.cache_package_listing(spark, tables(), store.root)
    (plan,) = plans("/cache/data_packages/")

    assert "Join" in plan
    assert "Broadcast" not in plan


def test_stored_cells_join_grid_dimensions_without_sort(spark, large_joins):
    cells_df = spark.createDataFrame(
        [("p", "01", 4), ("p", "11", 3)], ["package_id", "slice", "cnt"]
    )
    requested_df = spark.createDataFrame(
        [("p", "01", 1, 2)], ["package_id", "slice", "height", "width"]
    )
    result_df = chart_requests.cells_from_aggregates(cells_df).cells_of(requested_df)

    assert "Sort" not in get_query_plan(result_df)
    assert collect_sorted_tuples(result_df) == [("p", "01", 4, 1, 2)]


def test_plain_payloads_are_replicated_without_extra_shuffle(
    spark, tables, plans, large_joins
):
    data_dir = tables(**CUBES, chart_requests=make_chart_requests(None, 200))
    result_df = requests.chart_payloads_plain(spark, data_dir)

    assert (
        len(
            [
                shuffle
                for shuffle in find_shuffles(plans("/step-")[-1])
                if "_salt" in shuffle
            ]
        )
        == 2
    )
    assert collect_sorted_tuples(
        result_df, "request_id", "row_count", "total_count"
    ) == [(n, 1, 12) for n in range(200)]


def test_migration_parsing_partitions_scale_with_text_size(
    spark, tables, store, plans, tiny_tasks
):
    migrated_df = migrations.migrate_versioned_metadata(
        spark, tables(metadata_messages=MESSAGES), store.root
    )

    assert max_shuffle_partitions(plans("/document_nodes/")[0]) > 25
    fields = dict(collect_sorted_tuples(migrated_df, "field_name", "field_value"))
    assert fields == {"count": "9", "study_period_format_version": "2"}


def test_cache_reset_partitions_scale_with_cell_count(
    spark, wide_cube, store, plans, tiny_tasks
):
    stats_df = listings.reset_package_cache(spark, wide_cube, store.root)

    assert max_shuffle_partitions(plans("/column_types/")[0]) >= 20
    assert collect_sorted_tuples(
        stats_df.filter("column_name = 'gender'"), "n_distinct", "total"
    ) == [(20, 19)]


def test_stale_column_check_partitions_scale_with_cell_count(
    spark, wide_cube, tiny_tasks
):
    stale_df = listings.stale_column_metadata(spark, wide_cube)

    assert max_shuffle_partitions(get_query_plan(stale_df)) >= 20
    assert (
        collect_sorted_tuples(stale_df, "finding", "total") == [("unrecorded", 19)] * 3
    )


@pytest.mark.parametrize("rows_per_part", [2, 100])
def test_csv_records_match_written_files_without_recomputing_merge(
    spark, tables, store, rows_per_part
):
    # Synthetic labels that mimic line terminators, unclosed quotes and headers.
    labels = {"a\ncnt,b": 5, 'ä"\r\n': 4, "\n": 3, "": 2, " x,y": 1}
    data_dir = tables(**make_cube_tables([({}, labels)]))
    records_df = exports.export_aggregates_csv(
        spark, data_dir, store.root, rows_per_part=rows_per_part
    )
    fields = ['5,"a\ncnt,b"', '4,"ä""\r\n"', '3,"\n"', "2,", '1," x,y"']
    lines = [
        "cnt,gender,site",
        *[f"{field},{site}" for field in fields for site in ("", "north")],
    ]

    assert "sum(cnt" not in get_query_plan(records_df)
    assert sorted(collect_sorted_tuples(records_df)) == sorted(
        ("flu", "visits", "001", s == lines[0], s) for s in lines
    )
    chunks = stream_file(
        store["temp/aggregate_csv"], "flu/001/flu__visits__aggregate.csv"
    )
    assert b"".join(chunks).decode() == "\n".join(lines) + "\n"


def get_shuffle_row_counts(df):
    """Execute the query and return the number of rows written by each shuffle."""

    def collect_counts(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return collect_counts(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return collect_counts(node.plan())
        counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node_type == "ShuffleExchangeExec"
            else []
        )
        children = node.children()
        return counts + [
            n for i in range(children.size()) for n in collect_counts(children.apply(i))
        ]

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("n_words", [1, 1024])
def test_prefilter_keeps_each_matching_row_once_at_any_filter_size(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(grouping, "SIEVE_WORDS", n_words)
    df = spark.range(4000).selectExpr("nullif(id % 2000, 0) AS key", "id")
    matching_df = df.filter("id % 10 = 0")
    filtered_df = grouping.prefilter_by_keys(
        df, matching_df.selectExpr("int(key) AS key"), ["key"]
    )

    assert collect_sorted_tuples(
        filtered_df.filter("id % 10 = 0")
    ) == collect_sorted_tuples(matching_df)
    assert filtered_df.count() <= (4000 if n_words == 1 else 410)


def test_superseded_aggregates_are_excluded_without_sort(
    spark, store, plans, large_joins
):
    column_names = ["study", "data_package", "study_version", "cnt"]
    for package, count in [("labs", 1), ("visits", 2), ("visits", 3)]:
        store["aggregates"].upsert(
            spark.createDataFrame([("flu", package, "001", count)], column_names)
        )
    current_df = store["aggregates"].read()

    assert "Sort" not in "".join(plans("/step-")) + get_query_plan(current_df)
    assert collect_sorted_tuples(current_df, "data_package", "cnt") == [
        ("labs", 1),
        ("visits", 3),
    ]


def test_served_requests_are_validated_once(spark, tables, store, plans, large_joins):
    invalid_request = {**make_chart_requests("gender", 1)[0], "request_id": 2}
    data_dir = tables(
        **CUBES, chart_requests=[*make_chart_requests("site", 2), invalid_request]
    )
    responses_df = requests.serve_chart_payloads(spark, data_dir, store.root)
    query_plans = [*plans("/"), get_query_plan(responses_df)]

    assert sum("min_by(status" in plan for plan in query_plans) == 1
    assert sum(bool(re.search("chart_id.*LeftSemi", plan)) for plan in query_plans) == 1
    responses = collect_sorted_tuples(
        responses_df, "request_id", "status", "total_count"
    )
    assert responses == [(0, "ok", 12), (1, "ok", 12), (2, "bad_stratifier", None)]


@pytest.mark.parametrize(
    "study, package_id", [("flu", "flu__visits__001"), (None, None)]
)
def test_shuffles_only_requested_slices_and_only_once(
    spark, tables, large_joins, study, package_id
):
    counts = {None: 300} | {f"label{i}": 1 for i in range(300)}
    data_dir = tables(
        **make_cube_tables(
            [({"study": study, "site": site}, counts) for site in ("north", "south")]
        )
    )
    grid_schema = "package_id string, slice string, height bigint, width bigint"
    requested_df = spark.createDataFrame([(package_id, "0" * 11, 1, 1)], grid_schema)
    cells_df = chart_requests.cells_from_rows(
        sources.load_table(spark, data_dir, "cube_rows")
    ).cells_of(requested_df)

    assert not [
        shuffle
        for shuffle in find_shuffles(get_query_plan(cells_df))
        if "gender" in shuffle
    ]
    assert max(get_shuffle_row_counts(cells_df)) == 2
    assert collect_sorted_tuples(cells_df, "package_id", "cnt") == [(package_id, 600)]


def test_message_merge_partitions_scale_with_uncompressed_text_size(
    spark, tables, store, plans, monkeypatch
):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 10_000)
    updates = f'{{"north": {{"flu": {{"note": "{"x" * 10_000}"}}}}}}'
    messages = [
        {"message_seq": n, "doc_key": STUDY_PERIODS_KEY, "updates": updates}
        for n in range(100)
    ]
    try:
        migrated_df = migrations.migrate_versioned_metadata(
            spark, tables(metadata_messages=messages), store.root
        )
    finally:
        spark.conf.unset(INITIAL_PARTITIONS_CONF)

    (path_shuffle,) = [
        shuffle
        for shuffle in find_shuffles(plans("/document_nodes/")[0])
        if "path" in shuffle
    ]
    assert max_shuffle_partitions(f"Exchange {path_shuffle}") == 25
    assert collect_sorted_tuples(migrated_df, "field_name") == [
        ("note",),
        ("study_period_format_version",),
    ]


def test_migration_does_not_shuffle_nodes_of_other_versions(spark, large_joins):
    schema = "doc_key string, path array<string>, json_value string, message_seq bigint"
    stored = [
        (STUDY_PERIODS_KEY, ["north", "flu", f"{version:03d}", "count"], "1", 1)
        for version in range(300)
    ]
    migrated_df = spark.createDataFrame(
        [(STUDY_PERIODS_KEY, ["north", "flu", "000", "count"], "2", 2)], schema
    )
    entries_df = build_first_version_entries(
        spark.createDataFrame(stored, schema), migrated_df
    )

    assert max(get_shuffle_row_counts(entries_df)) <= 3
    assert collect_sorted_tuples(entries_df, "json_value") == [("1",), ("{}",)]


def test_sort_partitions_scale_with_declared_column_count(spark, tables, tiny_tasks):
    files = [({"site": f"site{i}"}, {"man": 3} if i == 0 else {}) for i in range(10)]
    stale_df = listings.stale_column_metadata(spark, tables(**make_cube_tables(files)))

    assert max_shuffle_partitions(get_query_plan(stale_df)) >= 30
    column_stats = collect_sorted_tuples(stale_df, "column_name", "n_distinct", "total")
    assert column_stats == [("cnt", None, 3), ("gender", 1, 3), ("site", 1, 3)]
