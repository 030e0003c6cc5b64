"""Chosen-path trees, which bucket similar sets into small nodes for a set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each node
randomly samples a few positions of the MinHash signature and routes each of its sets to one child
per position, keyed by the set's MinHash value there. Two sets with Jaccard similarity J collide at
each position with probability J. With a branching factor above 1 / threshold, similar sets have a
good chance of sharing a node at any depth, while dissimilar sets are separated.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.llm.frames import materialize_lookup_table
from tallyhub.llm.words import splitmix64_finalize, lengths_to_offsets
from tallyhub.session import materialize

SIGNATURE_LENGTH = 128

# Expected number of a node's children shared by two sets at the similarity threshold.
_EXPECTED_SHARED_CHILDREN = 1.15
_LEVELS_PER_STEP = 2
_MAX_DEPTH = 16
_MAX_TREES = 1000
_PROBED_POSITIONS = 32


class ForestConfig(NamedTuple):
    """Number of trees, branching factor and minimum number of matching signature positions."""

    n_trees: int
    branching: float
    min_agreement: int


def plan_forest(threshold: float, recall: float) -> ForestConfig:
    """Configure the smallest forest that finds a pair at the threshold with probability ``recall``.

    The bound assumes maximum depth. Most pairs are found in much shallower nodes, with higher recall.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    match_counts = np.arange(SIGNATURE_LENGTH + 1)
    binomial_coeffs = np.array(
        [float(math.comb(SIGNATURE_LENGTH, n)) for n in match_counts]
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (SIGNATURE_LENGTH - match_counts)
    )
    min_agreement = int(
        np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 100, side="right")
    )

    # A pair's shared paths form a branching process; compute its extinction probability.
    branching = _EXPECTED_SHARED_CHILDREN / threshold
    integer_part, fraction = divmod(branching, 1)
    extinction_prob = np.zeros(len(match_counts))
    for _ in range(_MAX_DEPTH):
        branch_failure_prob = 1 - match_counts / SIGNATURE_LENGTH * (
            1 - extinction_prob
        )
        extinction_prob = branch_failure_prob**integer_part * (
            1 - fraction + fraction * branch_failure_prob
        )
    extinction_prob[:min_agreement] = 1

    for n_trees in range(1, _MAX_TREES):
        if match_pmf @ extinction_prob**n_trees <= 1 - recall:
            return ForestConfig(n_trees, branching, min_agreement)
    raise ValueError(
        f"a recall of {recall} is out of reach at a threshold of {threshold}"
    )


def compute_minhash_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Compute one MinHash signature row per set of hashes. Empty sets get an all-zero signature."""
    sizes = np.array([len(members) for members in sets])
    tokens = np.concatenate(sets).astype(np.uint32)
    offsets = lengths_to_offsets(sizes[sizes > 0])[:-1]
    seeds = (
        splitmix64_finalize(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64))
        .view(np.uint32)
        .reshape(-1, 2)
    )
    min_hashes = [
        np.minimum.reduceat(tokens * (factor | 1) + shift, offsets)
        for factor, shift in seeds
    ]
    signatures = np.zeros((len(sets), SIGNATURE_LENGTH), np.uint32)
    signatures[sizes > 0] = np.stack(min_hashes, axis=1)
    return signatures


def build_forest(
    sets: DataFrame, config: ForestConfig, max_node_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Route ``sets`` (id, weight, signature) through every tree; return two (node, id) DataFrames.

    The first contains small nodes: those with multiple sets and a total weight of at most
    ``max_node_weight``. The second contains dense nodes: oversized nodes whose sets are so similar
    that splitting would only replicate them, or that have reached the maximum depth. No leaf node
    containing a pair is dropped.
    """
    sets = sets.select("id", "weight", "signature")
    paths = sets.withColumn(
        "node", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(config.n_trees)))
    )
    small_node_dfs, dense_node_dfs = [], []
    for depth in range(_LEVELS_PER_STEP, _MAX_DEPTH + 1, _LEVELS_PER_STEP):
        for _ in range(_LEVELS_PER_STEP):
            paths = _expand_level(paths, config.branching)
        node_sizes = paths.groupBy("node").agg(
            F.count("*").alias("n"), F.sum("weight").alias("load")
        )
        candidate_nodes, _ = materialize_lookup_table(
            node_sizes.filter("n > 1").drop("n")
        )
        members = materialize(paths.select("node", "id").join(candidate_nodes, "node"))
        small_node_dfs.append(
            members.filter(F.col("load") <= max_node_weight).drop("load")
        )

        large_node_members, _ = materialize_lookup_table(
            members.filter(F.col("load") > max_node_weight).drop("load")
        )
        paths = sets.join(large_node_members, "id")
        should_split = (_estimate_cohesion() * config.branching < 1) & F.lit(
            depth < _MAX_DEPTH
        )
        nodes_to_split = (
            paths.groupBy("node").agg(should_split.alias("grows")).filter("grows")
        )
        nodes_to_split, n_to_split = materialize_lookup_table(
            nodes_to_split.select("node")
        )
        dense_node_dfs.append(large_node_members.join(nodes_to_split, "node", "anti"))
        if not n_to_split:
            break
        paths = paths.join(nodes_to_split, "node", "semi")
    return reduce(DataFrame.union, small_node_dfs), materialize(
        reduce(DataFrame.union, dense_node_dfs)
    )


def _estimate_cohesion() -> Column:
    """Estimate the fraction of a node's sets that one sampled position routes to the same child.

    A MinHash value's lowest bit is random, so a position's non-dominant values average out.
    """
    bias_exprs = [
        f"abs(2 * avg(signature[{position}] & 1) - 1)"
        for position in range(_PROBED_POSITIONS)
    ]
    return F.expr(" + ".join(bias_exprs)) / _PROBED_POSITIONS


def _expand_level(paths: DataFrame, branching: float) -> DataFrame:
    """Expand each path by one level. Sampling depends only on the node id, so no shuffle is needed."""
    uniform_draw = F.pmod(F.xxhash64("node"), F.lit(2**20)) / 2**20
    branches = paths.withColumn(
        "choice", F.explode(F.sequence(F.lit(1), F.floor(uniform_draw + branching)))
    )
    position = F.pmod(F.xxhash64("node", "choice"), F.lit(SIGNATURE_LENGTH)).cast("int")
    child_id = F.xxhash64("node", "choice", F.get("signature", position))
    return branches.withColumn("node", child_id).drop("choice")
