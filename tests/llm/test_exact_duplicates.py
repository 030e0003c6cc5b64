"""Tests for the Misra-Gries summary and both code paths of exact deduplication."""

import hashlib
import random
from collections import Counter

import pytest

from tallyhub.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from tests.llm.samples import (
    make_corpus_df,
    documents,
    preserves_conflicting_columns,
    get_executed_plan,
    add_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def make_skewed_texts(n):
    rng = random.Random(9)
    return [f"text {int(rng.paretovariate(0.6))}" for _ in range(n)]


def test_misra_gries_respects_size_and_error_bounds(spark):
    texts, counters = make_skewed_texts(40_000), 7
    summary = dict(
        collect_sorted_tuples(
            misra_gries(make_corpus_df(spark, texts).toDF("id", "digest"), counters)
        )
    )
    assert 0 < len(summary) <= counters
    for text, count in Counter(texts).items():
        assert 0 <= count - summary.get(text, 0) <= len(texts) / (counters + 1)


@pytest.mark.parametrize("counters", [1, 9, 4096])
def test_results_are_independent_of_heavy_hitter_selection(spark, counters):
    texts = [
        *make_skewed_texts(900),
        None,
        "",
        "Text 1",
        "text 1 ",
        "long " * 400_000,
        "long " * 400_000,
    ]
    normalized_texts = [text or "" for text in texts]
    group_sizes = Counter(normalized_texts)
    max_ids = {text: doc_id for doc_id, text in enumerate(normalized_texts)}
    result = find_exact_duplicates(
        add_conflicting_columns(make_corpus_df(spark, texts)), counters
    )
    assert collect_sorted_tuples(result) == [
        (
            n,
            max_ids[text],
            group_sizes[text],
            max_ids[text] == n,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for n, text in enumerate(normalized_texts)
    ]
    assert "BroadcastHashJoin" in get_executed_plan(
        result
    ) and "Python" not in get_executed_plan(result)


@pytest.mark.parametrize("counters", [1, 4096])
def test_deduplicates_identical_rows_and_null_ids(spark, counters):
    rows = [
        (None, "a"),
        (None, "a"),
        (None, "b"),
        (1, "b"),
        (2, "b"),
        (2, "b"),
        (3, None),
        (4, ""),
    ]
    deduplicated = drop_exact_duplicates(
        add_conflicting_columns(documents(spark, rows)), counters
    )
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == [
        (None, "a"),
        (2, "b"),
        (4, ""),
    ]
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_corpus_df(spark, [])).count() == 0
    assert drop_exact_duplicates(make_corpus_df(spark, [])).count() == 0
