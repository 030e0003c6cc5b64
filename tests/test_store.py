"""Tests for stored tables: upserts, idempotent replays, failed writes and temporary directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhub.model import NotFoundError
from tallyhub.plans.upkeep import compact_store
from tallyhub.session import (
    materialize,
    get_shared_dir,
    materialization_scope,
    run_concurrently,
)
from tallyhub.sinks.layout import TableLayout
from tallyhub.sinks.store import Table
from tests.support import collect_sorted_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "table_id string, n int")


@pytest.mark.parametrize("sharded", [False, True])
def test_upsert_replaces_and_removes_only_the_given_keys(
    spark, tmp_path, rows, sharded
):
    table = Table(spark, str(tmp_path), TableLayout(["table_id"], sharded=sharded))
    table.upsert(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    upserted_df = table.upsert(
        rows(("a", 6), (None, 7)), replacing=rows(("a", 0), ("b", 0))
    )

    assert collect_sorted_tuples(upserted_df) == [(None, 7), ("a", 6)]
    assert collect_sorted_tuples(table.read()) == [(None, 7), ("a", 6), ("c", 4)]
    assert collect_sorted_tuples(table.read(among=rows(("c", 0), ("b", 0)))) == [
        ("c", 4)
    ]
    assert [collect_sorted_tuples(table.lookup(key)) for key in "abc"] == [
        [("a", 6)],
        [],
        [("c", 4)],
    ]


def test_lookup_reads_only_matching_shard(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), TableLayout(["table_id"], sharded=True))
    table.upsert(rows(*[(str(i), i) for i in range(100)]))
    for path in tmp_path.rglob("*.parquet"):
        if "7" not in pq.ParquetFile(path).read()["table_id"].to_pylist():
            path.write_bytes(b"damaged on purpose, so that opening it would fail")
    assert collect_sorted_tuples(table.lookup("7")) == [("7", 7)]


def test_read_with_large_key_filter_returns_all_matches(spark, store):
    df = spark.range(1000).select(F.col("id").cast("string").alias("table_id"), "id")
    store["column_types"].upsert(df)
    assert store["column_types"].read(among=df.filter("id >= 300")).count() == 700


def test_tagged_write_is_idempotent(store, rows):
    store.tagged("batch-0")["column_types"].append(rows(("a", 1)))
    replayed_df = store.tagged("batch-0")["column_types"].append(rows(("a", 2)))
    store.tagged("batch-1")["column_types"].append(rows(("a", 3)))

    assert collect_sorted_tuples(replayed_df) == [("a", 1)]
    assert collect_sorted_tuples(store["column_types"].read()) == [("a", 1), ("a", 3)]


def test_failed_write_preserves_previous_state(store, rows):
    table = store["column_types"]
    table.overwrite(rows(("a", 1)))
    with pytest.raises(PySparkException):
        table.overwrite(
            rows(("b", 2)).withColumn("n", F.raise_error("lost").cast("int"))
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_compaction_preserves_rows_and_retains_obsolete_directories(spark, store, rows):
    table = store["column_types"]
    table.upsert(rows(("a", 1), ("b", 2)))
    table.upsert(rows(("a", 3)))
    obsolete_dirs = collect_sorted_tuples(
        compact_store(spark, store.root), "obsolete_folder"
    )

    assert collect_sorted_tuples(table.read()) == [("a", 3), ("b", 2)]
    assert len(table.folders()) == 1
    assert [Path(directory).is_dir() for (directory,) in obsolete_dirs] == [True, True]


def test_reading_missing_table_raises_not_found(store):
    with pytest.raises(NotFoundError):
        store["aggregates"].read()


def test_materialization_scope_cleans_up_only_its_own_files(spark, rows):
    outer_df = materialize(rows(("a", 1)))
    with materialization_scope(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        inner_file = Path(unquote(urlparse(inner_df.inputFiles()[0]).path))
        assert inner_file.exists()
    assert not inner_file.exists()
    assert collect_sorted_tuples(outer_df) == [("a", 1)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
