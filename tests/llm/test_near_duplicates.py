"""Tests for the Chosen Path similarity join, checked against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tallyhub.llm import chosen_path
from tallyhub.llm.components import connected_components
from tallyhub.llm.near_duplicates import (
    _SimilarityJoin,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.samples import (
    make_corpus_df,
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    random_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def find_near_duplicates_brute_force(texts, threshold):
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - 4, 1)) if tokens else []
        shingle_sets.append({tuple(tokens[start : start + 5]) for start in starts})
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted([labels[a], labels[b]])
            if low != high:
                labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), labels[n], labels[n] == n) for n in range(len(texts))
    ]


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = []
    for pair_id in range(120):
        tokens = [f"w{pair_id}x{position}" for position in range(104)]
        texts += [" ".join(tokens), " ".join(tokens[: 89 - pair_id % 2])]
    result = collect_sorted_tuples(
        find_near_duplicates(make_corpus_df(spark, texts), threshold=0.85)
    )
    assert result == find_near_duplicates_brute_force(texts, Fraction(85, 100))
    assert sum(not is_kept for *_, is_kept in result) == 60


@pytest.mark.parametrize("node_limit", [8, 256])
def test_dense_clusters_chains_and_shared_passages_match_brute_force(spark, node_limit):
    rng = random.Random(1)
    original = random_text(rng, 150)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 120)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(
            apply_random_edits(rng, original, rng.choice([0, 1, 1, 2, 3, 4, 5]))
            for _ in range(200)
        ),
        *(f"{passage} {random_text(rng, rng.randint(4, 60))}" for _ in range(120)),
        *chain,
        *(random_text(rng, 50) for _ in range(60)),
    ]
    rng.shuffle(texts)
    result = find_near_duplicates(make_corpus_df(spark, texts), node_limit=node_limit)
    assert collect_sorted_tuples(result) == find_near_duplicates_brute_force(
        texts, Fraction(4, 5)
    )


def test_star_clusters_and_templated_texts_produce_few_tile_rows(spark, monkeypatch):
    def replace_words(text, variant_id, positions):
        return " ".join(
            f"new{variant_id}" if i in positions else word
            for i, word in enumerate(text.split())
        )

    rng = random.Random(16)
    original = random_text(rng, 150)
    template = random_text(rng, 150)
    texts = [
        replace_words(original, n, rng.sample(range(5, 145, 5), 3)) for n in range(300)
    ] + [original]
    texts += [replace_words(template, n, [20, 50, 80, 110]) for n in range(400)]
    texts += [texts[-1] + " more", " ".join(texts[-2].split()[:140])]
    # This truncated template matches only the variants whose edits fall in the removed prefix.
    texts += [" ".join(template.split()[22:])]
    texts += [replace_words(template, -n, [4, 9, 14, 19]) for n in (1, 2)]

    tile_row_counts = []
    make_tiles = _SimilarityJoin._tiles

    def tiles_spy(*args):
        tile_row_counts.append(make_tiles(*args).count())
        return make_tiles(*args)

    monkeypatch.setattr(_SimilarityJoin, "_tiles", tiles_spy)
    result = find_near_duplicates(make_corpus_df(spark, texts), node_limit=16)
    assert collect_sorted_tuples(result) == find_near_duplicates_brute_force(
        texts, Fraction(4, 5)
    )
    assert len(tile_row_counts) == 1 and tile_row_counts[0] < len(texts)


def test_edge_case_texts_match_brute_force(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 400_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "Hi",
        "hi",
        "hi hi",
        "É",
        "é",
        "a\x0bb\tc",
        "A b C",
        "a\xa0b c",
    ]
    texts += [
        "x " * 5,
        "x " * 50,
        "x " * 4,
        "\x00",
        "\x00\x00",
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    assert collect_sorted_tuples(
        find_near_duplicates(make_corpus_df(spark, texts))
    ) == find_near_duplicates_brute_force(texts, Fraction(4, 5))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    deduplicated = drop_near_duplicates(add_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_tuples(deduplicated, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus_df(spark, [])).count() == 0


def test_higher_recall_requires_more_trees():
    n_trees = [
        chosen_path.plan_forest(0.8, recall).n_trees for recall in (0.9, 0.99, 0.9999)
    ]
    assert n_trees == sorted(set(n_trees))


def test_connected_components_handles_long_chains_across_small_tasks(spark):
    edges = [(n, n + 1) for n in range(-300, 300) if n != 100] + [
        (1000, n) for n in range(900, 999)
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task=80
    )
    groups = {}
    for node, label in labels.select("id", "label").collect():
        groups.setdefault(label, []).append(node)
    expected = [[*range(-300, 101)], [*range(101, 301)], [*range(900, 999), 1000]]
    assert sorted(map(sorted, groups.values())) == expected
