"""Tests for URL filter rules and character n-gram models. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallyhub.llm.queries import URL_RULES, url_verdicts
from tallyhub.llm.url_filter import (
    MAX_ORDER,
    UrlRule,
    filter_urls,
    score_urls,
    train_url_model,
)
from tests.llm.samples import (
    preserves_conflicting_columns,
    add_conflicting_columns,
    words,
)
from tests.support import collect_sorted_tuples


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def make_labelled_urls(seed, n_urls):
    rng = random.Random(seed)
    templates = ["https://{}.example/{}/{}", "http://{}-prizes.example/{}?win={}"]
    return [
        (templates[i % 2].format(*words(rng, 3)), i % 2 == 1) for i in range(n_urls)
    ]


def train(spark, rows, **options):
    return train_url_model(
        spark.createDataFrame(rows, "url string, blocked boolean"), **options
    )


def reference_log_likelihood(examples, url):
    def iter_transitions(text):
        symbols = ["start"] * MAX_ORDER + [*text.encode(), "end"]
        for pos in range(MAX_ORDER, len(symbols)):
            yield [
                tuple(symbols[pos - n : pos]) for n in range(MAX_ORDER + 1)
            ], symbols[pos]

    successor_counts = defaultdict(Counter)
    for contexts, symbol in (
        transition for example in examples for transition in iter_transitions(example)
    ):
        for context in contexts:
            successor_counts[context][symbol] += 1
    log_probs = []
    for contexts, symbol in iter_transitions(url):
        prob = 1 / 257
        for counts in filter(None, map(successor_counts.get, contexts)):
            prob = (counts[symbol] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(prob))
    return sum(log_probs) / len(log_probs)


def test_scores_match_reference_witten_bell_model(spark):
    rows = make_labelled_urls(12, 40)
    urls = ["", "é", "https://ba.example/x", "http://a-prizes.example/"]
    scored_df = score_urls(pages(spark, urls), train(spark, rows * 2, min_support=1))
    allowed_urls, blocked_urls = (
        [url for url, blocked in rows if blocked == label] for label in (False, True)
    )
    expected = [
        reference_log_likelihood(blocked_urls, u)
        - reference_log_likelihood(allowed_urls, u)
        for u in urls
    ]
    assert [
        ratio for _, ratio in collect_sorted_tuples(scored_df, "page_id", "log_ratio")
    ] == pytest.approx(expected)


@pytest.mark.parametrize("max_grams", [0, 300])
def test_non_broadcast_contexts_contribute_to_scores_and_calibration(spark, max_grams):
    rows = make_labelled_urls(15, 60)
    rows += [(rows[0][0], True), ("", False)]
    urls = [
        None,
        "",
        "é",
        rows[1][0] * 3,
        *[url for url, _ in rows[:5] * 2 + make_labelled_urls(16, 20)],
    ]
    broadcast_model = train(spark, rows)
    split_model = train(spark, rows, max_grams=max_grams)
    assert len(split_model.grams) <= max_grams < len(broadcast_model.grams)
    assert (split_model.slope, split_model.intercept) == pytest.approx(
        (broadcast_model.slope, broadcast_model.intercept)
    )

    expected_df, scored_df = (
        score_urls(add_conflicting_columns(pages(spark, urls)), model)
        for model in (broadcast_model, split_model)
    )
    cols = "page_id", "log_ratio", "block_probability"
    assert collect_sorted_tuples(scored_df, *cols) == [
        pytest.approx(row, abs=1e-10)
        for row in collect_sorted_tuples(expected_df, *cols)
    ]
    assert scored_df.columns == expected_df.columns


@pytest.mark.parametrize("max_grams", [1500, 2_000_000])
def test_probabilities_are_calibrated_on_unseen_urls(spark, max_grams):
    rng = random.Random(13)
    noisy_rows = [
        (url, blocked ^ (rng.random() < 0.1))
        for url, blocked in make_labelled_urls(14, 3000)
    ]
    model = train(spark, noisy_rows[:2000], max_grams=max_grams)
    assert len(model.grams) <= max_grams
    held_out_df = spark.createDataFrame(
        noisy_rows[2000:], "url string, blocked boolean"
    )
    predictions = collect_sorted_tuples(
        score_urls(held_out_df, model), "block_probability", "blocked"
    )
    assert sum((prob > 0.5) == blocked for prob, blocked in predictions) > 830
    for calibration_bin in (predictions[:500], predictions[500:]):
        assert abs(sum(prob - blocked for prob, blocked in calibration_bin)) < 30


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/"),
        "http://example.org/en/19": ("example.org", "/en/19", "example.org/en/1"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://example.org?u=x://y.com/de/": ("example.org", "", None),
        "http://É.com/de/\n": ("É.com", "/de/\n", "com/de/"),
        "http://a.com:80/fr/": ("a.com:80", "/fr/", None),
        "example.org/es/": ("", "", None),
        None: ("", "", None),
    }
    verdicts_df = filter_urls(add_conflicting_columns(pages(spark, cases)), URL_RULES)
    rows = verdicts_df.orderBy("page_id").collect()
    assert [(row.host, row.path, row.rule) for row in rows] == list(cases.values())
    assert [row.verdict for row in rows[:4]] == ["block", "block", "allow", "allow"]
    assert all(
        row.verdict in ("allow", "block") for row in rows
    ) and preserves_conflicting_columns(verdicts_df)


@pytest.mark.parametrize(
    ("rules", "verdict"), [([], "allow"), ([UrlRule("block", "a")], "block")]
)
def test_verdict_is_constant_when_a_class_is_missing(spark, rules, verdict):
    urls = ["x://a/", "x://a/", "x://b/" + "long" * 300_000]
    assert (
        collect_sorted_tuples(filter_urls(pages(spark, urls), rules), "verdict")
        == [(verdict,)] * 3
    )
    assert filter_urls(pages(spark, []), rules).count() == 0


def test_model_agrees_with_rules_on_sample_pages(spark, sample_dir):
    matched_rows = url_verdicts(spark, sample_dir).filter("rule IS NOT NULL").collect()
    n_agreements = sum(
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in matched_rows
    )
    assert n_agreements >= 0.9 * len(matched_rows) > 0
