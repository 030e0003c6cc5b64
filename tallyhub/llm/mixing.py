"""Temperature mixing: flatten the sources' token distribution, then sample each to its budget.

A source's weight is its share of the tokens raised to an exponent, normalised. Exponent 1 keeps the
natural mix and 0 weights all sources equally. Each source is hashed into blocks, which are reshuffled
every epoch and sampled in that order until the source's token budget is exhausted.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhub.llm.frames import AliasedFrame, materialize_lookup_table, text_or_empty
from tallyhub.session import materialize

# Beyond this limit, blocks grow in size rather than number, which keeps the schedule small.
MAX_BLOCKS_PER_SOURCE = 2**18


class Temperature(NamedTuple):
    """Sampling parameters: a source with ``n`` tokens has weight ``n ** exponent / scale``."""

    exponent: float
    scale: float


def count_words(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, as a cheap approximation of the token count."""
    return F.regexp_count(text_or_empty(text), F.lit(r"\S+")).cast("long")


def solve_temperature(
    sizes: np.ndarray,
    n_sources: np.ndarray,
    budget: int,
    target_entropy: float | None = None,
    flattening: float = 0.75,
    max_epochs: float = 4.0,
) -> Temperature:
    """Find the exponent by bisection, where ``n_sources[i]`` sources have ``sizes[i]`` tokens each.

    The weights' entropy is as close to ``target_entropy`` bits as an exponent in [0, 1] allows. The
    default target interpolates from the natural entropy to the uniform entropy by the fraction
    ``flattening``. Flattening is capped so that no source is sampled for over ``max_epochs`` epochs.
    """
    if budget > max_epochs * (n_sources @ sizes):
        raise ValueError(
            f"{budget} tokens are more than {max_epochs} epochs of the corpus"
        )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (n_sources @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -n_sources @ (weights(exponent) * np.log2(weights(exponent)))

    if target_entropy is None:
        target_entropy = entropy(1) + flattening * (entropy(0) - entropy(1))
    exponent = max(
        _bisect_exponent(lambda candidate: entropy(candidate) <= target_entropy),
        _bisect_exponent(
            lambda candidate: (budget * weights(candidate) <= max_epochs * sizes).all()
        ),
    )
    return Temperature(exponent, float(n_sources @ sizes**exponent))


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the lowest exponent in [0, 1] satisfying a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    block_tokens: int = 8192,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    tokens_col: str = "n_tokens",
    **solver_kwargs: float,
) -> DataFrame:
    """Sample a mix of ``budget`` tokens, returning one row each time a document is sampled.

    The budget defaults to the corpus size; ``solver_kwargs`` are passed to :func:`solve_temperature`.
    Adds ``epoch``, ``block``, the source's ``weight``, the ``exponent``, and ``progress`` from 0 to
    1. Sorting by ``progress`` interleaves the sources evenly. No source exceeds its share of the
    budget, and any shortfall is smaller than its longest document.

    Null is treated as its own source. Null or negative token counts are treated as 0, and a source
    with no tokens gets no weight and no rows. Rows with the same source and id, even a null id, are
    sampled together as one document. Added columns replace same-named input columns.
    """
    aliased = AliasedFrame(docs)
    hashed = aliased.rows.withColumns(
        {
            "origin": F.xxhash64(aliased[source_col], aliased[source_col].isNull()),
            "draw": F.xxhash64(aliased[id_col], F.lit(seed)),
        }
    )
    tokens = F.greatest(aliased[tokens_col].cast("long"), F.lit(0)).alias("tokens")
    token_counts = materialize(hashed.select("origin", "draw", tokens))
    sources, _ = materialize_lookup_table(
        _allocate_source_budgets(token_counts, budget, block_tokens, solver_kwargs)
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        joined = df.join(sources.select("origin", "n_blocks"), "origin")
        return joined.withColumn("block", F.pmod("draw", "n_blocks"))

    schedule, _ = materialize_lookup_table(
        _sample_blocks(assign_blocks(token_counts), sources, seed)
    )
    sampled = (
        assign_blocks(hashed)
        .join(schedule, ["origin", "block"])
        .filter("is_whole OR draw <= last_draw")
    )
    return aliased.restore(sampled, "epoch", "block", "progress", "weight", "exponent")


def _allocate_source_budgets(
    token_counts: DataFrame, budget: int | None, block_tokens: int, solver_kwargs: dict
) -> DataFrame:
    totals = token_counts.groupBy("origin").agg(
        F.sum("tokens").alias("size"), F.count("*").alias("n")
    )
    totals = materialize(totals.filter("size > 0"))
    # Safe to collect: sources totalling T tokens have fewer than sqrt(2 T) distinct sizes.
    histogram = totals.groupBy("size").count().toArrow().sort_by("size")
    sizes, n_sources = (column.to_numpy() for column in histogram.columns)
    budget = int(n_sources @ sizes) if budget is None else budget
    temperature = solve_temperature(
        sizes.astype(float), n_sources, budget, **solver_kwargs
    )

    weight = F.pow("size", temperature.exponent) / temperature.scale
    n_blocks = F.ceil((F.col("size") + F.col("n")) / block_tokens)
    return totals.select(
        "origin",
        "size",
        weight.alias("weight"),
        F.lit(temperature.exponent).alias("exponent"),
        F.round(weight * budget).cast("long").alias("budget"),
        F.least(n_blocks, F.lit(MAX_BLOCKS_PER_SOURCE)).alias("n_blocks"),
    )


def _with_random_block_order(schedule: DataFrame, seed: int) -> DataFrame:
    """Randomly order the blocks per source and epoch, adding each one's token offset as ``before``.

    Blocks are hashed into buckets for a two-level prefix sum, so no task holds a whole source.
    """
    epoch_keys = ["origin", "epoch"]
    block_hash = F.xxhash64("origin", "epoch", "block", F.lit(seed))
    bucketed = materialize(
        schedule.withColumn("stretch", F.pmod(block_hash, F.ceil(F.sqrt("n_blocks"))))
    )

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum("block_size").over(window) - F.col("block_size")

    bucket_sizes = bucketed.groupBy(*epoch_keys, "stretch").agg(
        F.sum("block_size").alias("block_size")
    )
    bucket_start = exclusive_prefix_sum(
        Window.partitionBy(*epoch_keys).orderBy("stretch")
    ).alias("start")
    offset_in_bucket = exclusive_prefix_sum(
        Window.partitionBy(*epoch_keys, "stretch").orderBy(block_hash, "block")
    )
    joined = bucketed.join(
        bucket_sizes.select(*epoch_keys, "stretch", bucket_start),
        [*epoch_keys, "stretch"],
    )
    return joined.withColumn("before", F.col("start") + offset_in_bucket)


def _sample_blocks(docs: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Schedule the blocks that fit each source's budget, truncating the last at ``last_draw``."""
    blocks = docs.groupBy("origin", "block").agg(F.sum("tokens").alias("block_size"))
    epochs = F.explode(F.sequence(F.lit(0), F.expr("(budget - 1) DIV size")))
    schedule = blocks.join(sources.filter("budget > 0"), "origin").withColumn(
        "epoch", epochs
    )
    remaining_budget = F.expr("budget - epoch * size - before")
    schedule = (
        _with_random_block_order(schedule, seed)
        .withColumn("room", remaining_budget)
        .filter("room >= 0")
    )
    schedule, _ = materialize_lookup_table(
        schedule.withColumn("is_whole", F.expr("block_size <= room"))
    )

    partial_block_docs = docs.join(schedule.filter("NOT is_whole"), ["origin", "block"])
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("origin", "block").orderBy("draw")
    )
    within_budget = partial_block_docs.withColumn("spent", cumulative_tokens).filter(
        "spent <= room"
    )
    cutoffs, _ = materialize_lookup_table(
        within_budget.groupBy("origin").agg(F.max("draw").alias("last_draw"))
    )
    return schedule.join(cutoffs, "origin", "left").select(
        *["origin", "block", "epoch", "weight", "exponent", "is_whole", "last_draw"],
        (1 - F.col("room") / F.col("budget")).alias("progress"),
    )
