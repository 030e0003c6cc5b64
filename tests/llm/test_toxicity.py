"""Tests for the toxicity model's GRU gradients and its accuracy on unseen texts."""

import random

import numpy as np
import pytest

from tallyhub.llm import gru
from tallyhub.llm.queries import toxicity_scores
from tallyhub.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.samples import (
    make_corpus_df,
    documents,
    preserves_conflicting_columns,
    random_text,
    add_conflicting_columns,
    words,
)
from tests.support import collect_sorted_tuples


def random_toxic_text(rng, n_words, n_toxic_words=2):
    """Generate text with synthetic toxic words, each the prefix "zwyx" plus a random suffix."""
    tokens = words(rng, n_words) + [
        f"zwyx{suffix}" for suffix in words(rng, n_toxic_words)
    ]
    rng.shuffle(tokens)
    return " ".join(tokens)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    texts = [
        random_toxic_text(rng, rng.randint(5, 200), 2 * (n % 4 == 0))
        for n in range(600)
    ] + [None, ""]
    labels = [(n, int(n % 4 == 0)) for n in range(602)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = add_conflicting_columns(make_corpus_df(spark, texts))
    return train_toxicity_model(
        docs_df, add_conflicting_columns(make_labels_df(spark, labels))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = rng.random((5, 4)) < 0.8
    d_outputs = rng.normal(size=4)
    gradients, d_inputs = gru.forward(weights, inputs, mask, training=True)[1](
        d_outputs
    )
    for values, expected in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(gru.forward(weights, inputs, mask)[0] @ d_outputs)
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                expected[index], abs=1e-6
            )


def test_detects_unseen_toxic_words_from_character_features(spark, model):
    rng = random.Random(5)
    texts = [random_toxic_text(rng, rng.randint(1, 300), n % 2) for n in range(200)]
    scores = collect_sorted_tuples(
        score_toxicity(make_corpus_df(spark, texts), model), "doc_id", "score"
    )
    assert sum((score >= 0.7) == doc_id % 2 for doc_id, score in scores) >= 196


def test_detects_toxicity_anywhere_in_long_text(spark, model):
    rng = random.Random(6)
    clean = random_text(rng, 100_000)
    toxic = random_toxic_text(rng, 0)
    texts = [
        clean,
        f"{toxic} {clean}",
        f"{clean} {toxic} {clean}",
        f"{clean} {toxic}",
        toxic,
    ]
    assert collect_sorted_tuples(
        drop_toxic(make_corpus_df(spark, texts), model), "doc_id"
    ) == [(0,)]


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    rows = [(None, "..."), (1, None), (2, ""), (3, "ba de"), (3, "ba de")]
    scores = collect_sorted_tuples(
        score_toxicity(documents(spark, rows), model), "doc_id", "score"
    )
    assert [score for _, score in scores[:3]] == [0, 0, 0]
    assert scores[3] == pytest.approx(scores[4])
    filtered_df = drop_toxic(add_conflicting_columns(documents(spark, rows)), model)
    assert collect_sorted_tuples(
        filtered_df, "doc_id", "text"
    ) == rows and preserves_conflicting_columns(filtered_df)
    assert score_toxicity(make_corpus_df(spark, []), model).count() == 0


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = make_corpus_df(spark, ["ba de", "fi go"])
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, make_labels_df(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * 2, abs=1e-6
    )


def test_recall_and_specificity_on_held_out_sample_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    outcomes = collect_sorted_tuples(held_out_df, "toxic", "predicted")
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0))
    assert outcomes.count((0, 0)) >= 20 * outcomes.count((0, 1))
