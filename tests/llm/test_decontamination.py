"""Tests for the FM-index and decontamination, checked against brute-force scans."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhub.llm.decontamination import find_contamination, remove_contamination
from tallyhub.llm.fm_index import FmIndex, suffix_array
from tests.llm.samples import (
    make_corpus_df,
    documents,
    preserves_conflicting_columns,
    random_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_tuples

symbol_strategy = st.integers(1, 3) | st.just(70_000)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def compute_expected_contamination(text, items):
    def tokenize(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    ids_by_ngram = {}
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        for start in range(max(len(item_tokens) - 9, 1) if item_tokens else 0):
            ids_by_ngram.setdefault(tuple(item_tokens[start : start + 10]), set()).add(
                item_id
            )
    tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for width in {len(ngram) for ngram in ids_by_ngram}:
        for start in range(len(tokens) - width + 1):
            if (candidate := tuple(tokens[start : start + width])) in ids_by_ngram:
                hit_positions.update(range(start, start + width))
                matched_ids |= ids_by_ngram[candidate]
    return len(tokens), len(hit_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None, database=None)
@given(
    st.lists(symbol_strategy, max_size=200),
    st.lists(symbol_strategy, min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(text, pattern):
    terminated = [*text, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda n: terminated[n:]
    )
    index = FmIndex(np.array(text, int))
    encoded_pattern = np.array([symbol if symbol in text else -1 for symbol in pattern])
    (low,), (high,) = index.search(
        encoded_pattern, np.array([0]), np.array([len(pattern)])
    )
    expected = [n for n in range(len(text)) if text[n : n + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("shard_bytes", [300, 4_000_000])
def test_find_contamination_matches_brute_force(spark, shard_bytes):
    rng = random.Random(3)
    first = random_text(rng, 30)
    second = random_text(rng, 12)
    items = [
        (2, first),
        (10, first),
        (10, second),
        (7, "Zig, zag!"),
        (None, "zog"),
        (8, None),
        (9, "?"),
    ]
    halves = " ".join(second.split()[:6]), " ".join(second.split()[6:])
    texts = [
        None,
        "",
        "...",
        "zig",
        "ZIG-zag zig_zag zog",
        *halves,
        " ".join(first.split()[:9]),
    ]
    texts += [
        f"{random_text(rng, 150_000)} {second}",
        f"{first} {second}",
        "zog " * 5000,
        first.upper(),
    ]
    texts += [
        f"{random_text(rng, n)} {' '.join(first.split()[n:])} {random_text(rng, 5)}"
        for n in range(25)
    ]
    result = find_contamination(
        make_corpus_df(spark, texts),
        make_benchmark_df(spark, items),
        shard_bytes=shard_bytes,
    )
    expected = [
        (doc_id, *compute_expected_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(result, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_removes_only_merged_contaminated_spans(spark):
    rows = [
        (1, "é Ü: A b, c d. ö a b"),
        (2, "a b!"),
        (3, None),
        (None, "a c"),
        (None, "a c"),
    ]
    benchmark = make_benchmark_df(spark, [(1, "a b"), (2, "b c d")])
    cleaned = remove_contamination(
        add_conflicting_columns(documents(spark, rows)),
        add_conflicting_columns(benchmark),
    )
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == [
        *rows[3:],
        (1, "é Ü: . ö "),
        (3, None),
    ]
    assert preserves_conflicting_columns(cleaned)


def test_removes_matches_created_by_earlier_removals(spark):
    items = [(1, "a b"), (2, "c d")]
    texts = ["x a c d b y", "a c d b", "x a c a b d b y", "x a y b"]
    cleaned = remove_contamination(
        make_corpus_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == [
        (0, "x  y"),
        (2, "x  y"),
        (3, "x a y b"),
    ]


def test_removing_deeply_nested_matches_preserves_clean_words(spark):
    items = [(1, "a b")]
    clean_text = random_text(random.Random(4), 20_000)
    nested_text = f"{clean_text} {'a ' * 5000}{'b ' * 5000}{clean_text}"
    docs = make_corpus_df(spark, ["x a", nested_text, "a " * 40 + "b " * 40, "b y"])
    first_row, (_, remaining_text), last_row = collect_sorted_tuples(
        remove_contamination(docs, make_benchmark_df(spark, items))
    )
    n_words, n_hit, _ = compute_expected_contamination(remaining_text, items)
    assert n_hit == 0 and n_words == 40_000
    assert remaining_text == f"{clean_text}  {clean_text}"
    assert [first_row, last_row] == [(0, "x a"), (3, "b y")]


def test_preserves_single_words_around_nested_matches(spark):
    docs = make_corpus_df(spark, [f"x {'a ' * 4}{'b ' * 4}y"])
    assert collect_sorted_tuples(
        remove_contamination(docs, make_benchmark_df(spark, [(1, "a b")]))
    ) == [(0, "x  y")]


def decontaminate_brute_force(text, ngrams):
    while True:
        word_matches = list(re.finditer(r"\w+", text))
        tokens, hit_positions = [match[0] for match in word_matches], set()
        for ngram in ngrams:
            for start in range(len(tokens)):
                if tokens[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
        if not hit_positions:
            return text
        span_starts, span_ends = (
            sorted(
                (n for n in hit_positions if n + offset not in hit_positions),
                reverse=True,
            )
            for offset in (-1, 1)
        )
        for first, last in zip(span_starts, span_ends):
            text = (
                text[: word_matches[first].start()] + text[word_matches[last].end() :]
            )


@pytest.mark.parametrize("width", [1, 2, 3, 10])
def test_span_boundary_search_matches_full_rescan(spark, width):
    rng = random.Random(5)
    items = [list("ab"), list("bcé"), list("z"), list("defghijklmna")]
    ngrams = [
        item[n : n + width]
        for item in items
        for n in range(max(len(item) - width, 0) + 1)
    ]
    texts = []
    for _ in range(300):
        tokens, position = rng.choices("abcxy", k=rng.randrange(4)), 0
        for ngram in rng.choices(ngrams, k=rng.randrange(1, 25)):
            position = rng.randint(0, len(tokens)) if rng.random() < 0.2 else position
            tokens[position:position] = ngram
            position += rng.randrange(len(ngram))
        texts.append("".join(word + rng.choice([" ", ", ", "-"]) for word in tokens))
    benchmark = make_benchmark_df(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    cleaned = remove_contamination(
        make_corpus_df(spark, texts), benchmark, window_words=width
    )
    expected_texts = [decontaminate_brute_force(text, ngrams) for text in texts]
    assert collect_sorted_tuples(cleaned) == [
        (n, expected)
        for n, expected in enumerate(expected_texts)
        if re.search(r"\w", expected)
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_corpus_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    result = find_contamination(
        make_corpus_df(spark, ["a b"]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_tuples(result, "n_words", "n_hit", "spans") == [(2, 0, [])]
