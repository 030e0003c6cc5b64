"""Tests for parallelism under data skew and for predicate pushdown."""

import random
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tallyhub.jobs import JOBS
from tallyhub.operators.grouping import assign_row_numbers, skew_join, sort_into_runs
from tallyhub.operators.timeline import flag_event_between, join_next_event
from tallyhub.session import materialize
from tests.support import make_cube_tables, collect_sorted_tuples


@contextmanager
def temporary_spark_conf(spark, values):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark, capsys, how):
    df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", "md5(string(id)) AS payload"
    )
    counts_df = df.groupBy("key").count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with temporary_spark_conf(spark, skew_conf):
        joined_df = skew_join(df, counts_df, ["key"], how)
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_inner_skew_join_is_null_safe_and_never_broadcasts_left_side(spark, capsys):
    df = materialize(spark.createDataFrame([(None,), (1,), (-5,)], "id bigint"))
    joined_df = skew_join(df, spark.range(100_000), ["id"])
    assert collect_sorted_tuples(joined_df) == [(1,)]
    assert "BuildLeft" not in get_query_plan(joined_df, capsys)
    assert collect_sorted_tuples(skew_join(df, df, ["id"])) == [(None,), (-5,), (1,)]


def test_row_numbering_splits_large_group_across_tasks(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, id % 7, -1) AS key", "id")
    with temporary_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sorted_runs_df = materialize(sort_into_runs(df, ["key"], [F.desc("id")]))
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id DESC)"
    )

    assert sorted_runs_df.filter("key = -1").select("run").distinct().count() > 3
    assert collect_sorted_tuples(
        assign_row_numbers(sorted_runs_df, ["key"], "n")
    ) == collect_sorted_tuples(expected_df)


def test_join_next_event_matches_brute_force_search(spark):
    rng = random.Random(1)
    events = [
        (rng.choice("ab"), rng.randrange(-300, 300), event_id) for event_id in range(80)
    ]
    probes = [(key, time) for key in "abc" for time in range(-320, 320)]
    joined_rows = join_next_event(
        spark.createDataFrame(probes, "key string, at bigint"),
        spark.createDataFrame(events, "key string, at bigint, id bigint"),
        ["key"],
        horizon=10,
    ).collect()

    assert len(joined_rows) == len(probes)
    for key, time, event in joined_rows:
        candidates = [
            (event_time, event_id)
            for k, event_time, event_id in events
            if k == key and 0 <= event_time - time < 10
        ]
        assert event == min(candidates, default=None)


def test_flag_event_between_matches_brute_force_search(spark):
    event_times = [-(10**16), -17, -1, 0, 16, 31, 10**17]
    bounds = [*range(-20, 35, 3), -1, 0, 15, 16, 32, -(10**16), 10**17 - 1, 10**17]
    intervals_df = spark.createDataFrame(
        [(start, end) for start in bounds for end in bounds], "a bigint, b bigint"
    )
    events_df = spark.createDataFrame([(time,) for time in event_times], "at bigint")
    flagged_rows = flag_event_between(
        intervals_df, events_df, F.col("a"), F.col("b"), "hit"
    ).collect()

    assert len(flagged_rows) == len(bounds) ** 2
    assert all(
        has_event == any(start < time <= end for time in event_times)
        for start, end, has_event in flagged_rows
    )


def test_chart_counts_pushes_down_all_slice_predicates(spark, sample_dir, capsys):
    with temporary_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_query_plan(JOBS["chart_counts"](spark, sample_dir), capsys)
    pushed_filters = plan.partition("PushedFilters")[2]
    for predicate in [
        "EqualTo(stage,last_valid)",
        "IsNotNull(gender)",
        "IsNull(deceased)",
    ]:
        assert predicate in pushed_filters
    assert plan.count("Exchange") == 1


def test_serve_chart_pushes_down_package_and_slice_predicates(spark, tables, capsys):
    data_dir = tables(**make_cube_tables([({}, {None: 30, "man": 10})]))
    request = {
        "package_id": "flu__visits__001",
        "column": "gender",
        "stratifier": "site",
    }
    with temporary_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        bars_df = JOBS["serve_chart"](
            spark, data_dir, **request, filters=["gender:matches:an"]
        )
        pushed_filters = get_query_plan(bars_df, capsys).partition("PushedFilters")[2]
    for predicate in [
        "EqualTo(study,flu)",
        "EqualTo(data_package,visits)",
        "IsNotNull(gender)",
        "IsNull(age)",
    ]:
        assert predicate in pushed_filters
    assert collect_sorted_tuples(bars_df) == [("north", "man", 10)]


@pytest.mark.parametrize(
    "name",
    [
        "chart_all_column_pairs",
        "chart_cache_keys",
        "chart_filter_dates",
        "merge_audit_events",
        "package_totals",
        "profile_cube_columns_approx",
        "upload_latency_quantiles",
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, sample_dir, capsys, name
):
    plan = get_query_plan(JOBS[name](spark, sample_dir), capsys)
    for operator in ["CartesianProduct", "NestedLoop", "SinglePartition", "EvalPython"]:
        assert operator not in plan
