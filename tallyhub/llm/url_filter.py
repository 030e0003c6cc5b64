"""URL filtering with rules, falling back to the likelihood ratio of two character language models.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs. A URL's
score is the difference of its per-byte log-likelihoods. A logistic regression fitted on out-of-fold
scores converts that score into the probability that the URL should be blocked.

Counts for frequent contexts are broadcast. The remaining counts stay in a DataFrame and are joined.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhub.llm.frames import AliasedFrame, annotate_texts, slices, text_or_empty
from tallyhub.llm.gru import sigmoid
from tallyhub.llm.words import to_bytes_and_offsets, lengths_to_offsets, enumerate_runs
from tallyhub.operators.grouping import skew_join
from tallyhub.session import apply_defaults, materialize

# An n-gram packs a symbol and up to MAX_ORDER preceding ones into an integer, earliest in the high bits.
MAX_ORDER = 6
_SYMBOL_BITS = 9
_START, _END, _FIRST_BYTE = 1, 2, 3
_N_OUTCOMES = 257

_FOLDS = 4
_CLASSES = ("accepted", "rejected")
_URL_SLICE_BYTES = 512 * 1024
_SCORE_LIMIT = 20


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """Sorted frequent n-grams, their accepted and rejected counts, and the calibration coefficients.

    ``rare`` holds the remaining contexts that meet the minimum support, if there are any.
    """

    grams: np.ndarray
    counts: np.ndarray
    slope: float
    intercept: float
    rare: DataFrame | None = None


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``; both are empty without it."""
    host, path = (
        F.regexp_extract(text_or_empty(url), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``.

    The longest matching rule sets the verdict, "allow" or "block", with ties going to "block". If no
    rule matches, a URL is blocked when its probability exceeds ``threshold``. If ``model`` is not
    given, one is trained on all URLs in ``pages`` that match a rule.

    A null URL is treated as empty and matches no rule. Rows are classified independently, including
    duplicates. They are shuffled only if the model is too large to broadcast in full. Existing
    columns with the same names as the added ones are overwritten.
    """
    aliased = AliasedFrame(pages)
    df = aliased.rows.withColumns(
        dict(zip(["host", "path"], parse_host_and_path(aliased[url_col])))
    )
    rule_matches = [F.lit(None).cast("struct<rule string, verdict string>")]
    for rule in sorted(
        rules, key=lambda r: (len(r.host + r.path), r.verdict), reverse=True
    ):
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        fields = F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "verdict"
        )
        rule_matches.append(
            F.when(
                host_matches & F.col("path").startswith(rule.path), F.struct(*fields)
            )
        )
    df = (
        df.withColumn("fit", F.coalesce(*rule_matches)).select("*", "fit.*").drop("fit")
    )

    if model is None:
        is_blocked = F.col("verdict") == "block"
        model = train_url_model(
            df.select(aliased[url_col], is_blocked).toDF("url", "blocked")
        )
    scored = score_urls(df, model, aliased.alias_of(url_col))
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    classified = scored.withColumn("verdict", F.coalesce("verdict", model_verdict))
    output_cols = ["host", "path", "rule", "verdict", "log_ratio", "block_probability"]
    return aliased.restore(classified, *output_cols)


def train_url_model(
    labelled: DataFrame, min_support: int = 2, max_grams: int = 2_000_000
) -> UrlModel:
    """Count n-grams over the distinct (url, blocked) rows and calibrate by cross-validation.

    A context seen fewer than ``min_support`` times backs off to its shorter suffix. The most frequent
    contexts, up to ``max_grams`` n-grams, are collected to the driver; the rest stay in a DataFrame.
    ``max_grams`` therefore trades memory against join cost without affecting results.

    Rows with a null label are dropped. If only one class is present, every URL gets that class's
    verdict; with no training examples, the probability is 0.5.
    """
    apply_defaults(labelled.sparkSession)
    examples = labelled.select(
        text_or_empty("url").alias("url"), F.col("blocked").cast("int")
    )
    fold = F.pmod(F.xxhash64("url"), F.lit(_FOLDS))
    examples = materialize(examples.dropna().distinct().withColumn("fold", fold))

    count_cols = [f"cell_{i}" for i in range(2 * _FOLDS)]
    counts_df = examples.mapInArrow(
        _count_ngrams, ", ".join(f"{c} long" for c in ["gram", *count_cols])
    )
    counts_df = counts_df.groupBy("gram").agg(*[F.sum(c).alias(c) for c in count_cols])
    # A context has at most 257 distinct successors, so the window partitions are small.
    window = Window.partitionBy(F.shiftright("gram", _SYMBOL_BITS))
    counts_df = materialize(
        counts_df.withColumn(
            "support", F.sum(F.expr("+".join(count_cols))).over(window)
        )
    )

    supported = counts_df.filter(F.col("support") >= min_support)
    total_ngrams = 0
    min_frequent_support = min_support
    for support, count in sorted(
        supported.groupBy("support").count().collect(), reverse=True
    ):
        if (total_ngrams := total_ngrams + count) > max_grams:
            min_frequent_support = max(min_frequent_support, support + 1)
    is_frequent = F.col("support") >= min_frequent_support
    rare = (
        materialize(_aggregate_by_context(supported.filter(~is_frequent)))
        if total_ngrams > max_grams
        else None
    )
    table = supported.filter(is_frequent).toArrow().sort_by("gram")
    ngrams = table["gram"].to_numpy()
    counts = np.float32([table[c].to_numpy() for c in count_cols]).reshape(
        _FOLDS, 2, len(ngrams)
    )
    coefs = _calibrate(_compute_out_of_fold_scores(examples, ngrams, counts, rare))
    return UrlModel(ngrams, counts.sum(axis=0), *coefs, rare)


def score_urls(pages: DataFrame, model: UrlModel, url_col: str = "url") -> DataFrame:
    """Add the per-byte ``log_ratio`` (rejected minus accepted) and calibrated ``block_probability``."""
    broadcast_counts = pages.sparkSession.sparkContext.broadcast(
        (model.grams, model.counts)
    )

    def create_scorer():
        markov = _MarkovModelPair(*broadcast_counts.value)
        return lambda urls: [markov.log_ratios(urls)]

    aliased = AliasedFrame(pages)
    url = aliased.alias_of(url_col)
    scored = annotate_texts(
        aliased.rows, url, create_scorer, "log_ratio double", max_bytes=_URL_SLICE_BYTES
    )
    if model.rare is not None:
        # This fold contains no training examples, so nothing is held out.
        join_keys = {"url": text_or_empty(url), "fold": F.lit(_FOLDS)}
        keyed = aliased.rows.withColumns(join_keys)
        rare_scores = _score_rare_contexts(
            keyed,
            lambda: {_FOLDS: _MarkovModelPair(*broadcast_counts.value)},
            model.rare,
        )
        scored = _add_rare_context_scores(scored.withColumns(join_keys), rare_scores)
    probability = 1 / (1 + F.exp(-(model.slope * F.col("log_ratio") + model.intercept)))
    scored = scored.withColumn("block_probability", probability)
    return aliased.restore(scored, "log_ratio", "block_probability")


class _MarkovModelPair:
    """Markov models for accepted and rejected URLs, with interpolated Witten-Bell smoothing."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._grams, self._counts = ngrams, counts
        self._contexts, starts = np.unique(ngrams >> _SYMBOL_BITS, return_index=True)
        self._totals = np.add.reduceat(counts, starts, axis=1, dtype=float)
        self._kinds = np.add.reduceat(counts > 0, starts, axis=1, dtype=float)

    def probabilities(self, max_order_ngrams: np.ndarray) -> np.ndarray:
        """Return each model's conditional probability of the last symbol of each n-gram."""
        probs = np.full((2, len(max_order_ngrams)), 1 / _N_OUTCOMES)
        for ngrams in _ngrams_by_order(max_order_ngrams):
            counts = _look_up(self._grams, self._counts, ngrams)
            total, n_successors = (
                _look_up(self._contexts, values, ngrams >> _SYMBOL_BITS)
                for values in (self._totals, self._kinds)
            )
            n_successors = np.maximum(n_successors, 1)
            probs = (counts + n_successors * probs) / (total + n_successors)
        return probs

    def log_ratios(self, urls: pa.Array) -> np.ndarray:
        ngrams, lengths = _extract_max_order_ngrams(urls)
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        accepted, rejected = np.log(self.probabilities(unique_ngrams))
        return (
            np.add.reduceat(
                (rejected - accepted)[inverse], lengths_to_offsets(lengths)[:-1]
            )
            / lengths
        )

    def open_grams(self, urls: pa.Array, url_ids: np.ndarray) -> dict[str, np.ndarray]:
        """Return each URL's distinct n-grams whose longest context is missing from these models.

        A context is never more frequent than its suffix, so the known orders are the lowest ones.
        Each n-gram is returned with its relative frequency in the URL, the number of known orders,
        and the probabilities interpolated over those orders.
        """
        ngrams, lengths = _extract_max_order_ngrams(urls)
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        contexts = np.array(_ngrams_by_order(unique_ngrams)) >> _SYMBOL_BITS
        low, high = (
            np.searchsorted(self._contexts, contexts, side)
            for side in ("left", "right")
        )
        n_known = (high - low).sum(axis=0)
        pairs = enumerate_runs(lengths)[0] * len(unique_ngrams) + inverse
        pairs, pair_counts = np.unique(
            pairs[n_known[inverse] <= MAX_ORDER], return_counts=True
        )
        url_idx, ngram_idx = np.divmod(pairs, len(unique_ngrams))
        return {
            "url_id": url_ids[url_idx],
            "share": pair_counts / lengths[url_idx],
            "gram": unique_ngrams[ngram_idx],
            "n_known": n_known[ngram_idx],
            **dict(zip(_CLASSES, self.probabilities(unique_ngrams)[:, ngram_idx])),
        }


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    if not len(keys):
        return np.zeros((2, len(query_keys)))
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return values[:, indices] * (keys[indices] == query_keys)


def _extract_max_order_ngrams(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end-of-URL marker, and the n-gram count per URL."""
    data, offsets = to_bytes_and_offsets(urls)
    symbols = np.insert(data.astype(np.int64) + _FIRST_BYTE, offsets[1:], _END)
    lengths = np.diff(offsets) + 1
    _, positions = enumerate_runs(lengths)
    ngrams = symbols.copy()
    for lag in range(1, MAX_ORDER + 1):
        ngrams |= (
            np.where(positions >= lag, np.roll(symbols, lag), _START)
            << _SYMBOL_BITS * lag
        )
    return ngrams, lengths


def _ngrams_by_order(max_order_ngrams: np.ndarray) -> list[np.ndarray]:
    return [
        max_order_ngrams & (1 << _SYMBOL_BITS * (order + 1)) - 1
        for order in range(MAX_ORDER + 1)
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "url", _URL_SLICE_BYTES):
        max_order_ngrams, lengths = _extract_max_order_ngrams(batch["url"])
        cell_idx = np.repeat(
            2 * batch["fold"].to_numpy() + batch["blocked"].to_numpy(), lengths
        )
        for ngrams in _ngrams_by_order(max_order_ngrams):
            unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
            counts = np.bincount(
                cell_idx * len(unique_ngrams) + inverse,
                None,
                2 * _FOLDS * len(unique_ngrams),
            )
            columns = {
                f"cell_{n}": row for n, row in enumerate(counts.reshape(2 * _FOLDS, -1))
            }
            yield pa.record_batch({"gram": unique_ngrams, **columns})


def _aggregate_by_context(counts_df: DataFrame) -> DataFrame:
    """Aggregate to one row per context with per-successor counts, totals and distinct successor counts.

    In each array, index ``2 * fold + class`` holds the value for that class with that fold held out.
    """
    counts = [
        sum(
            F.col(f"cell_{2 * fold + label}")
            for fold in range(_FOLDS)
            if fold != held_out
        )
        for held_out in range(_FOLDS + 1)
        for label in range(2)
    ]
    successor = F.struct(F.col("gram") % (1 << _SYMBOL_BITS), F.array(*counts))
    return counts_df.groupBy(F.shiftright("gram", _SYMBOL_BITS).alias("context")).agg(
        F.map_from_entries(F.collect_list(successor)).alias("seen"),
        F.array(*[F.sum(count) for count in counts]).alias("totals"),
        F.array(*[F.count_if(count > 0) for count in counts]).alias("kinds"),
    )


def _score_rare_contexts(
    df: DataFrame,
    load_models: Callable[[], dict[int, _MarkovModelPair]],
    rare: DataFrame,
) -> DataFrame:
    """Compute the log-ratio contribution of rare contexts for each (url, fold) that contains any.

    Each task calls ``load_models`` once to get the frequent-context models, keyed by held-out fold.
    """
    urls = df.select("url", "fold").distinct()
    urls = materialize(urls.withColumn("url_id", F.monotonically_increasing_id()))

    def extract_unresolved_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        models = load_models()
        for fold, batch in _split_by_fold(batches):
            unresolved = models[fold].open_grams(
                batch["url"], batch["url_id"].to_numpy()
            )
            yield pa.record_batch(
                {**unresolved, "fold": np.full(len(unresolved["gram"]), fold)}
            )

    schema = "url_id long, share double, gram long, n_known long, accepted double, rejected double"
    ngrams = urls.mapInArrow(extract_unresolved_ngrams, f"{schema}, fold long")
    gains = _compute_ngram_gains(ngrams.drop("url_id", "share").distinct(), rare)
    weighted = skew_join(ngrams, gains, ["fold", "gram"])
    # Sum as decimals so that the result does not depend on row order.
    rare_score = F.sum((F.col("share") * F.col("gain")).cast("decimal(18, 14)")).cast(
        "double"
    )
    return skew_join(
        urls, weighted.groupBy("url_id").agg(rare_score.alias("evidence")), ["url_id"]
    )


def _compute_ngram_gains(ngrams: DataFrame, rare: DataFrame) -> DataFrame:
    """Interpolate each unresolved n-gram over its rare contexts; ``gain`` is the change in log ratio."""
    context = F.expr(
        f"shiftright(gram, {_SYMBOL_BITS}) % shiftleft(1L, {_SYMBOL_BITS} * depth)"
    )
    depths = F.explode(F.sequence(F.col("n_known").cast("int"), F.lit(MAX_ORDER)))
    ngram_contexts = ngrams.withColumn("depth", depths).withColumn("context", context)
    # Force a sort-merge join: counts compress so well that the files may look small enough to broadcast.
    matched = ngram_contexts.join(rare.hint("merge"), "context")

    def get_class_stats(label: int) -> Column:
        cell_idx = (2 * F.col("fold") + label).cast("int")
        count = F.try_element_at("seen", F.col("gram") % (1 << _SYMBOL_BITS))[cell_idx]
        return F.struct(
            F.coalesce(count, F.lit(0)).alias("seen"),
            F.col("totals")[cell_idx].alias("total"),
            F.greatest(F.col("kinds")[cell_idx], F.lit(1)).alias("kinds"),
        )

    def interpolate(prob: Column, step: Column) -> Column:
        return (step["seen"] + step["kinds"] * prob) / (step["total"] + step["kinds"])

    step = F.struct(
        "depth",
        *[get_class_stats(label).alias(name) for label, name in enumerate(_CLASSES)],
    )
    by_ngram = matched.withColumn("step", step).groupBy("fold", "gram", *_CLASSES)
    steps = by_ngram.agg(F.sort_array(F.collect_list("step")).alias("steps"))
    accepted, rejected = (
        F.log(F.aggregate(f"steps.{name}", F.col(name), interpolate) / F.col(name))
        for name in _CLASSES
    )
    return steps.select("fold", "gram", (rejected - accepted).alias("gain"))


def _add_rare_context_scores(scored: DataFrame, rare_scores: DataFrame) -> DataFrame:
    joined = skew_join(scored, rare_scores, ["url", "fold"], "left")
    return joined.withColumn(
        "log_ratio", F.col("log_ratio") + F.coalesce("evidence", F.lit(0.0))
    )


def _split_by_fold(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in slices(batches, "url", _URL_SLICE_BYTES):
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds).tolist():
            yield fold, batch.filter(folds == fold)


def _compute_out_of_fold_scores(
    examples: DataFrame, ngrams: np.ndarray, counts: np.ndarray, rare: DataFrame | None
) -> np.ndarray:
    """Score each example with models trained on the other folds; return (score, label, count) bins."""
    broadcast_counts = examples.sparkSession.sparkContext.broadcast((ngrams, counts))

    def load_models() -> dict[int, _MarkovModelPair]:
        keys, fold_counts = broadcast_counts.value
        return {
            n: _MarkovModelPair(keys, np.delete(fold_counts, n, 0).sum(axis=0))
            for n in range(_FOLDS)
        }

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = load_models()
        for fold, batch in _split_by_fold(batches):
            yield batch.append_column(
                "log_ratio", pa.array(models[fold].log_ratios(batch["url"]))
            )

    scored = examples.mapInArrow(
        score_batches, "url string, blocked int, fold long, log_ratio double"
    )
    if rare is not None:
        scored = _add_rare_context_scores(
            scored, _score_rare_contexts(examples, load_models, rare)
        )
    clipped = F.greatest(
        F.least("log_ratio", F.lit(_SCORE_LIMIT)), F.lit(-_SCORE_LIMIT)
    )
    bins = scored.groupBy(F.round(clipped, 3), "blocked").count().collect()
    return np.array(sorted(bins), float).reshape(-1, 3)


def _calibrate(bins: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit to smoothed labels (Platt scaling)."""
    scores, labels, counts = bins.T
    n_blocked = counts @ labels
    n_allowed = counts @ (1 - labels)
    coefs = np.array([0, np.log((n_blocked + 1) / (n_allowed + 1))])
    targets = np.where(
        labels > 0, (n_blocked + 1) / (n_blocked + 2), 1 / (n_allowed + 2)
    )
    features = np.stack([scores, np.ones_like(scores)])

    def loss(candidate: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, candidate @ features) - targets * (candidate @ features)
        )

    for _ in range(50 if n_blocked and n_allowed else 0):
        probs = sigmoid(coefs @ features)
        hessian = (
            features * counts * probs * (1 - probs)
        ) @ features.T + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(hessian, features @ (counts * (probs - targets)))
        coefs = min(
            [coefs, *(coefs - newton_step / 2**n_halvings for n_halvings in range(12))],
            key=loss,
        )
    return float(coefs[0]), float(coefs[1])
