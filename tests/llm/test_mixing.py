"""Tests for solving the temperature exponent and sampling documents by source weight."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyhub.llm.mixing import mix_sources, solve_temperature
from tallyhub.llm.queries import source_mix
from tests.llm.samples import add_conflicting_columns
from tests.support import has_same_rows, collect_sorted_tuples

SIZES = np.array([100.0, 1000, 9000])
N_SOURCES = np.array([2, 1, 1])


def make_source_docs_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, n_tokens long")


def compute_source_weights(temperature):
    return np.repeat(SIZES**temperature.exponent / temperature.scale, N_SOURCES)


def test_exponent_achieves_target_entropy():
    weights = compute_source_weights(
        solve_temperature(SIZES, N_SOURCES, 1000, target_entropy=1.5)
    )
    assert weights.sum() == pytest.approx(1) and -weights @ np.log2(
        weights
    ) == pytest.approx(1.5)


def test_max_epochs_limits_upsampling():
    weights = compute_source_weights(
        solve_temperature(SIZES, N_SOURCES, 10_000, target_entropy=2, max_epochs=3)
    )
    assert weights[0] * 10_000 == pytest.approx(300)
    with pytest.raises(ValueError, match="epochs"):
        solve_temperature(SIZES, N_SOURCES, 50_000)


def test_each_source_fills_token_budget_across_epochs(spark):
    rng = random.Random(11)
    sources = ["web"] * 2000 + ["books"] * 300 + [None] * 150 + [""] * 200
    rows = [
        (doc_id, source, rng.randint(0, 40)) for doc_id, source in enumerate(sources)
    ]
    docs = make_source_docs_df(spark, rows)
    total_tokens = sum(row[2] for row in rows)
    mixed = mix_sources(docs, block_tokens=200)
    sampled_rows = mixed.collect()
    for source in set(sources):
        source_rows = [row for row in sampled_rows if row.source == source]
        assert (
            0
            <= round(source_rows[0].weight * total_tokens)
            - sum(row.n_tokens for row in source_rows)
            < 40
        )
        sample_counts = Counter(row.doc_id for row in source_rows)
        distinct_counts = {
            sample_counts[doc_id]
            for doc_id, doc_source, _ in rows
            if doc_source == source
        }
        assert (
            max(distinct_counts) - min(distinct_counts) <= 1
            and max(distinct_counts) <= 4
        )
        assert (max(distinct_counts) == 1) == (source == "web")
    assert all(0 <= row.progress <= 1 for row in sampled_rows)

    null_source_rows = sorted(
        (row for row in sampled_rows if row.source is None),
        key=lambda row: row.progress,
    )
    block_orders = [
        [row.block for row in null_source_rows if row.epoch == epoch]
        for epoch in (0, 1)
    ]
    assert (
        sorted(block_orders[0]) == sorted(block_orders[1])
        and block_orders[0] != block_orders[1]
    )
    assert has_same_rows(mixed, mix_sources(docs.repartition(3), block_tokens=200))
    assert not has_same_rows(mixed, mix_sources(docs, block_tokens=200, seed=1))


def test_single_source_keeps_all_edge_case_rows(spark):
    rows = [
        (None, "a", 5),
        (1, "a", None),
        (2, "a", 3),
        (2, "a", 3),
        (3, "a", 10**7),
        (4, "b", 0),
    ]
    mixed = mix_sources(add_conflicting_columns(make_source_docs_df(spark, rows)))
    assert collect_sorted_tuples(
        mixed, "doc_id", "source", "n_tokens", "size", "epoch"
    ) == [(*row, "own", 0) for row in rows[:-1]]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_source_docs_df(spark, [])).count() == 0


def test_report_smooths_source_weights_on_sample_data(spark, sample_dir):
    sources = (
        source_mix(spark, sample_dir)
        .select("source", "weight", "exponent")
        .distinct()
        .collect()
    )
    assert (
        sum(row.weight for row in sources) == pytest.approx(1)
        and 0 < sources[0].exponent < 1
    )
