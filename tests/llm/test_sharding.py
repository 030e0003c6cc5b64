"""Tests for shard balance, row numbering and virtual slot rebalancing."""

import random
from collections import Counter

import pytest

from tallyhub.llm.queries import shard_assignments
from tallyhub.llm.sharding import (
    assign_shards,
    balance_shards,
    load_slot_map,
    find_moved_rows,
    write_shards,
)
from tests.llm.samples import (
    make_corpus_df,
    documents,
    random_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(10)
    texts = [random_text(rng, rng.randint(1, 60)) for _ in range(2000)]
    return make_corpus_df(spark, texts + texts[:100] + [random_text(rng, 30)] * 1000)


def get_shard_sizes(assigned):
    return [
        size for _, size in collect_sorted_tuples(assigned.groupBy("shard").sum("size"))
    ]


def has_contiguous_positions(shard_positions):
    row_counts = Counter(shard for shard, _ in shard_positions)
    return shard_positions == [
        (shard, n) for shard in sorted(row_counts) for n in range(row_counts[shard])
    ]


def test_balances_shards_and_splits_only_oversized_groups(docs):
    assigned = assign_shards(docs, balance_shards(docs, 8))
    assert len(get_shard_sizes(assigned)) == 8 and max(
        get_shard_sizes(assigned)
    ) < 1.01 * min(get_shard_sizes(assigned))
    assert has_contiguous_positions(
        collect_sorted_tuples(assigned, "shard", "position")
    )
    shards_per_text = Counter(
        text for text, _ in set(collect_sorted_tuples(assigned, "text", "shard"))
    )
    assert sorted(shards_per_text.values())[-2:] == [1, 8]


def test_rebalancing_updates_slot_map_with_minimal_data_movement(spark, docs, tmp_path):
    map_dir = str(tmp_path / "the map")
    initial_map = balance_shards(docs, 8, map_dir)
    assert balance_shards(docs, 8, map_dir) == initial_map and initial_map.version == 1

    scaled_up_map = balance_shards(docs, 9, map_dir)
    sizes = get_shard_sizes(assign_shards(docs, scaled_up_map))
    assert max(sizes) < 1.02 * min(sizes)
    assert collect_sorted_tuples(
        find_moved_rows(docs, initial_map, scaled_up_map).select("shard").distinct()
    ) == [(8,)]

    scaled_down_map = balance_shards(docs, 8, map_dir)
    assert collect_sorted_tuples(
        find_moved_rows(docs, scaled_up_map, scaled_down_map)
        .select("old_shard")
        .distinct()
    ) == [(8,)]
    assert [load_slot_map(spark, map_dir, version) for version in (1, 2, None, 4)] == [
        initial_map,
        scaled_up_map,
        scaled_down_map,
        None,
    ]


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    rows = [(None, None), (1, ""), (2, "é"), (2, "é"), (3, "long " * 400_000)]
    edge_case_docs = add_conflicting_columns(documents(spark, rows))
    assigned = assign_shards(edge_case_docs, balance_shards(edge_case_docs, 3))
    assert collect_sorted_tuples(assigned, "doc_id", "size", "id") == [
        (doc_id, size, "own")
        for (doc_id, _), size in zip(rows, [8, 8, 10, 10, 2_000_008])
    ]
    write_shards(assigned, str(tmp_path / "shards"))
    assert has_contiguous_positions(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "shards")), "shard", "position"
        )
    )


def test_empty_input_returns_slot_map_and_no_rows(spark):
    slot_map = balance_shards(make_corpus_df(spark, []), 4)
    assert set(slot_map.shard_of_slot) == {0, 1, 2, 3}
    assert assign_shards(make_corpus_df(spark, []), slot_map).count() == 0


def test_report_balances_shards_on_sample_data(spark, sample_dir):
    report = shard_assignments(spark, sample_dir)
    assert len(get_shard_sizes(report)) == 24 and max(
        get_shard_sizes(report)
    ) < 1.02 * min(get_shard_sizes(report))
    assert has_contiguous_positions(collect_sorted_tuples(report, "shard", "slot"))
