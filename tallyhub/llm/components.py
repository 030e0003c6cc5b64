"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.llm.frames import materialize_lookup_table
from tallyhub.llm.words import splitmix64_finalize
from tallyhub.session import materialize

EDGES_PER_TASK = 1_000_000


def label_local_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node index in its component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        src, dst = root[src], root[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return root


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``id`` and component ``label`` of each node in the edge list (``a``, ``b``).

    The graph is contracted until no edges remain. Each task finds the components of its own edge
    partition, and each node then takes the root with the lowest random rank across all tasks.
    Ranks are redrawn each iteration, so the iteration count is logarithmic even for long chains.
    """
    edges = materialize(edges.select("a", "b").filter("a != b"))
    label_history = []
    while n_edges := edges.count():
        partitioned = edges.repartition(math.ceil(n_edges / edges_per_task))
        find_roots = partial(_find_local_roots, seed=len(label_history))
        local_roots = materialize(
            partitioned.mapInArrow(find_roots, "id long, root long, rank long")
        )
        labels, _ = materialize_lookup_table(
            local_roots.groupBy("id").agg(F.min_by("root", "rank").alias("label"))
        )
        label_history.append(labels)
        contracted = local_roots.join(labels.toDF("id", "a"), "id").join(
            labels.toDF("root", "b"), "root"
        )
        endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
        edges = materialize(contracted.filter("a != b").select(*endpoints).distinct())

    labels = label_history.pop() if label_history else edges.toDF("id", "label")
    for prev_labels in reversed(label_history):
        joined = prev_labels.join(labels.toDF("label", "final"), "label", "left")
        labels, _ = materialize_lookup_table(
            joined.select("id", F.coalesce("final", "label").alias("label"))
        )
    return labels


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays, axis=1).ravel()
    # The hash is bijective, so no two nodes share a rank.
    hashes = splitmix64_finalize(
        splitmix64_finalize(endpoints.view(np.uint64)) + np.uint64(seed + 1)
    ).view(np.int64)
    ranks, first_indices, local_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    ids = endpoints[first_indices]
    root = label_local_components(len(ids), *local_ids.reshape(2, -1))
    yield pa.record_batch({"id": ids, "root": ids[root], "rank": ranks[root]})
