"""Near-duplicate detection using a chosen-path set similarity join over word shingles.

1. Deduplicate identical shingle sets, keeping one representative document for each.
2. Bucket similar sets into the same nodes using independent chosen-path trees (see ``chosen_path``).
3. Compare all sets within each small node, first by signature and then exactly. Tasks emit only a
   spanning forest of the verified edges, never all pairs.
4. Merge dense nodes, which further branching cannot shrink, into *dense groups* (the ``crowd``
   column). Partition each group into random blocks that all include its most representative set,
   which connects large numbers of near duplicates at linear cost.
5. Compare the sets outside a group's largest component with the rest, block by block, so no edge is
   missed. In large groups, a count filter first prunes pairs with too many unique shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.llm.chosen_path import (
    SIGNATURE_LENGTH,
    ForestConfig,
    build_forest,
    plan_forest,
    compute_minhash_signatures,
)
from tallyhub.llm.components import connected_components, label_local_components
from tallyhub.llm.frames import (
    AliasedFrame,
    annotate_texts,
    materialize_lookup_table,
    map_records,
    slices,
)
from tallyhub.llm.words import shingle_sets
from tallyhub.session import materialize
from tallyhub.sources.tables import repartition_scan

# A set's weight is 1, plus 1 per this many shingles, so weight limits also bound task memory.
_SHINGLES_PER_WEIGHT = 4096
_LARGE_NODE_PARTITION_ROUNDS = 2
# Up to this many blocks, comparing them all is cheaper than running the count filter first.
_SMALL_BLOCK_COUNT = 16
_MATRIX_COLUMNS = 8192
_LINKS_PER_BATCH = 65536


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    node_limit: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Every match is verified on the full sets, and each true match is found with probability at least
    ``recall``. ``component_id`` is the smallest id in the connected component of matches, and the
    document with that id is marked ``kept``. ``node_limit`` affects performance only.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle forms a
    single shingle. Null or blank texts match nothing. Rows with a null id also match nothing, and
    are kept with a null component. Rows that share an id are treated as one document and get the
    same result. Other columns are ignored, and empty input produces empty output.
    """
    forest = plan_forest(threshold, recall)
    aliased = AliasedFrame(docs)
    texts = aliased.rows.select(aliased[id_col].cast("long"), aliased[text_col]).toDF(
        "id", "text"
    )
    sketch_schema = "size long, digest binary, signature array<int>, sketch binary"
    sketch_fn = partial(_compute_sketches, shingle_words=shingle_words)
    sketched = materialize(
        annotate_texts(
            repartition_scan(texts), "text", lambda: sketch_fn, sketch_schema, False
        )
    )

    set_aggs = [F.first(name).alias(name) for name in ("size", "signature", "sketch")]
    weight = F.least(1 + F.col("size") / _SHINGLES_PER_WEIGHT, F.lit(node_limit / 2))
    eligible = sketched.filter("size > 0 AND id IS NOT NULL")
    sets = eligible.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("n"), *set_aggs
    )
    sets = materialize(sets.withColumn("weight", weight))

    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    edges = _SimilarityJoin(
        texts, sets, forest, threshold_ratio, shingle_words, node_limit
    ).links()
    duplicate_sets, _ = materialize_lookup_table(
        sets.filter("n > 1").selectExpr("digest", "id AS a")
    )
    exact_edges = (
        eligible.selectExpr("digest", "id AS b")
        .join(duplicate_sets, "digest")
        .select("a", "b")
    )
    labels = connected_components(edges.union(exact_edges))
    min_ids, _ = materialize_lookup_table(
        labels.groupBy("label").agg(F.min("id").alias("first"))
    )

    component_id = F.coalesce("first", "id")
    return (
        sketched.select("id", "size")
        .join(labels, "id", "left")
        .withColumn("label", F.coalesce("label", "id"))
        .join(min_ids, "label", "left")
        .select("id", "size", component_id, component_id.eqNullSafe(F.col("id")))
        .toDF(id_col, "n_shingles", "component_id", "kept")
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicates`, with all their columns.

    Rows that share a kept id are deduplicated to one. All rows with a null id are retained.
    """
    results = find_near_duplicates(docs, id_col=id_col, **options).toDF(
        "id", "size", "first", "kept"
    )
    id_counts = results.filter("id IS NOT NULL").groupBy("id", "kept").count()
    duplicate_ids, _ = materialize_lookup_table(
        id_counts.filter("NOT kept OR count > 1")
    )
    aliased = AliasedFrame(docs)
    join_condition = aliased[id_col] == F.col("id")
    retained = aliased.rows.join(duplicate_ids, join_condition, "anti")
    if not duplicate_ids.filter("kept").isEmpty():
        deduplicated = aliased.rows.join(
            duplicate_ids.filter("kept"), join_condition
        ).dropDuplicates(["id"])
        retained = retained.union(deduplicated.select(*aliased.aliases))
    return aliased.restore(retained)


@dataclass
class _SimilarityJoin:
    """Similarity self-join over the distinct shingle sets."""

    texts: DataFrame
    sets: DataFrame
    forest: ForestConfig
    threshold: Fraction
    shingle_words: int
    node_limit: int

    def links(self) -> DataFrame:
        """Return edges (a, b) with the same connected components as the verified matches."""
        small_nodes, dense_nodes = build_forest(self.sets, self.forest, self.node_limit)
        sketches = self.sets.select("id", "sketch")
        if dense_nodes.isEmpty():
            return self._compare(
                small_nodes.join(sketches.withColumn("label", F.col("id")), "id")
            )

        min_ids, _ = materialize_lookup_table(
            dense_nodes.groupBy("node").agg(F.min("id").alias("a"))
        )
        group_labels = connected_components(
            dense_nodes.join(min_ids, "node").withColumnRenamed("id", "b")
        )
        groups = self.sets.join(group_labels.toDF("id", "crowd"), "id")
        groups = materialize(
            groups.select("id", "crowd", "size", "weight", "signature", "sketch")
        )
        group_sketches = groups.select("id", "sketch")

        # Pairs within a dense group are handled with that group, so small nodes skip them.
        labelled = sketches.join(group_labels, "id", "left").withColumn(
            "label", F.coalesce("label", "id")
        )
        nodes = small_nodes.join(labelled, "id").unionByName(
            self._blocks(groups).join(group_sketches, "id")
        )
        labels = connected_components(self._compare(nodes))
        groups = groups.join(labels, "id", "left").withColumn(
            "label", F.coalesce("label", "id")
        )
        group_stats = self._shapes(groups)
        if not (
            large_groups := group_stats.filter(F.col("n_outside") > _SMALL_BLOCK_COUNT)
        ).isEmpty():
            pruned = self._part_loners(groups.join(large_groups, "crowd", "semi"))
            groups = materialize(
                pruned.union(groups.join(large_groups, "crowd", "anti")[pruned.columns])
            )
            group_stats = self._shapes(groups)
        return self._compare(self._tiles(groups, group_stats)).union(
            labels.toDF("a", "b")
        )

    def _n_blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self.node_limit)

    def _blocks(self, groups: DataFrame) -> DataFrame:
        """Randomly partition each dense group into small nodes, in multiple rounds so they overlap.

        Every node also gets the group's anchor: the set with the most modal signature tokens. This is
        the original document, if there is one, which copies may match without matching each other.
        """
        modes_sql = ", ".join(
            f"mode(signature[{position}] & 255)" for position in range(SIGNATURE_LENGTH)
        )
        modal_tokens = materialize(
            groups.groupBy("crowd").agg(F.expr(f"array({modes_sql}) AS usual"))
        )
        n_modal = F.expr(
            "size(filter(signature, (token, at) -> token & 255 = usual[at]))"
        )
        plans = groups.join(modal_tokens, "crowd").groupBy("crowd")
        n_blocks = self._n_blocks(F.sum("weight")).alias("n_blocks")
        plans, _ = materialize_lookup_table(
            plans.agg(F.max_by("id", n_modal).alias("anchor"), n_blocks)
        )

        round_id = F.explode(
            F.sequence(F.lit(1), F.lit(_LARGE_NODE_PARTITION_ROUNDS))
        ).alias("deal")
        block_id = F.pmod(F.xxhash64("deal", "id"), "n_blocks").alias("block")
        all_block_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        members = (
            groups.join(plans, "crowd")
            .select("*", round_id)
            .select("crowd", "deal", "id", block_id)
        )
        members = members.union(
            plans.select("*", round_id).select("crowd", "deal", "anchor", all_block_ids)
        )
        return members.selectExpr(
            "xxhash64(crowd, deal, block) AS node", "id", "id AS label"
        )

    def _shapes(self, groups: DataFrame) -> DataFrame:
        """Return each multi-component group's largest component and block counts inside and outside it."""
        component_weights = groups.groupBy("crowd", "label").agg(
            F.sum("weight").alias("weight")
        )
        group_stats = component_weights.groupBy("crowd").agg(
            F.max_by("label", "weight").alias("largest"),
            self._n_blocks(F.max("weight")).alias("n_inside"),
            self._n_blocks(F.sum("weight") - F.max("weight")).alias("n_outside"),
        )
        return materialize_lookup_table(group_stats.filter("n_outside > 0"))[0]

    def _part_loners(self, groups: DataFrame) -> DataFrame:
        """Split each dense group in two to prune candidate pairs without losing any possible match.

        Shingles unique to a set within its group cannot contribute to an intersection, which gives
        an upper bound (``reach``) on the size of any set it matches. Sets whose bound is below their
        own size are outliers (``is_loner``) and cannot match each other. They share one label and
        move to a separate group, along with copies of the other sets within their size bound.
        """
        count_fn = partial(_count_shingles, shingle_words=self.shingle_words)
        texts = self.texts.join(
            materialize_lookup_table(groups.select("id", "crowd"))[0], "id"
        )
        counts = texts.mapInArrow(
            count_fn, "shingle long, n long, id long, size long"
        ).groupBy("shingle")
        counts = counts.agg(
            F.sum("n").alias("n"), F.min("id").alias("id"), F.min("size").alias("size")
        )
        unique_counts = counts.filter("n = 1").groupBy("id", "size").count()

        ratio = 1 + 1 / self.threshold
        size_bound = F.expr(
            f"(size - nvl(count, 0)) * {ratio.numerator} DIV {ratio.denominator} - size"
        )
        sets = (
            groups.drop("signature")
            .join(unique_counts, ["id", "size"], "left")
            .withColumn("reach", size_bound)
        )
        sets = materialize(sets.withColumn("is_loner", F.expr("reach < size")))
        size_limits = sets.groupBy("crowd").agg(
            F.expr("min(size) FILTER (WHERE NOT is_loner) AS smallest"),
            F.expr("max(reach) FILTER (WHERE is_loner) AS furthest"),
        )
        outlier_groups = sets.join(materialize_lookup_table(size_limits)[0], "crowd")
        outlier_groups = outlier_groups.filter(
            "if(is_loner, reach >= smallest, size <= furthest)"
        )
        set_cols = ["id", "weight", "sketch"]
        outlier_groups = outlier_groups.selectExpr(
            *set_cols, "xxhash64(crowd)", "if(is_loner, xxhash64(crowd), label)"
        )
        return (
            sets.filter("NOT is_loner")
            .select(*set_cols, "crowd", "label")
            .union(outlier_groups)
        )

    def _tiles(self, groups: DataFrame, group_stats: DataFrame) -> DataFrame:
        """Build nodes pairing each block outside a group's largest component with all its blocks."""
        is_inside = F.col("label") == F.col("largest")
        n_outside = F.col("n_outside")
        block = F.when(is_inside, n_outside + F.pmod(F.xxhash64("id"), "n_inside"))
        block = block.otherwise(F.pmod(F.xxhash64("id"), n_outside))
        n_partners = n_outside + F.when(is_inside, 0).otherwise(F.col("n_inside"))
        partner_block = F.explode(F.sequence(F.lit(0), n_partners - 1))
        paired = groups.join(group_stats, "crowd").select(
            "*", partner_block.alias("partner")
        )
        node = F.xxhash64(
            "crowd", F.least(block, "partner"), F.greatest(block, "partner")
        )
        return paired.select(node.alias("node"), "id", "label", "sketch")

    def _compare(self, members: DataFrame) -> DataFrame:
        """Compare sets with different labels within each node, given (node, id, label, sketch) rows.

        Signatures reduce each node to candidate clusters. Most clusters occur in many trees, so they
        are deduplicated before the texts are joined in.
        """
        candidate_fn = partial(
            _find_candidate_clusters, min_agreement=self.forest.min_agreement
        )
        clusters = map_records(
            _repartition_and_sort(members, "node"),
            candidate_fn,
            "cluster binary, id long",
        )
        clusters, _ = materialize_lookup_table(clusters.distinct())
        verify_fn = partial(
            _verify_candidates,
            threshold=self.threshold,
            shingle_words=self.shingle_words,
        )
        texts = _repartition_and_sort(self.texts.join(clusters, "id"), "cluster")
        return texts.mapInArrow(verify_fn, "a long, b long")


def _repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key, "id")


def _compute_sketches(texts: pa.Array, shingle_words: int) -> list:
    sets = shingle_sets(texts, shingle_words)
    signatures = compute_minhash_signatures(sets)
    offsets = np.arange(len(sets) + 1, dtype=np.int32) * SIGNATURE_LENGTH
    return [
        [len(shingles) for shingles in sets],
        [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
        pa.ListArray.from_arrays(offsets, signatures.view(np.int32).ravel()),
        # One byte per token is enough to estimate signature agreement.
        [signature.tobytes() for signature in signatures.astype(np.uint8)],
    ]


def _find_candidate_clusters(
    members: Iterator[dict], min_agreement: int
) -> Iterator[dict]:
    for _, node_rows in groupby(members, itemgetter("node")):
        ids, labels, sketches = zip(
            *map(itemgetter("id", "label", "sketch"), node_rows)
        )
        ids, labels = np.array(ids), np.array(labels)
        tokens = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(ids), -1)
        agreement = (
            (tokens[:, None] == tokens).view(np.uint8).sum(axis=2, dtype=np.uint8)
        )
        left, right = np.nonzero(
            (agreement >= min_agreement) & (labels[:, None] < labels)
        )
        roots = label_local_components(len(ids), left, right)
        for root in set(roots[left].tolist()):
            member_ids = ids[roots == root]
            cluster_id = hashlib.sha256(member_ids).digest()[:16]
            yield from (
                {"cluster": cluster_id, "id": doc_id} for doc_id in member_ids.tolist()
            )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], shingle_words)
            yield from zip(batch["cluster"].to_pylist(), batch["id"].to_pylist(), sets)

    def to_record_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(endpoints, pa.int64()) for endpoints in zip(*edges)], ["a", "b"]
        )

    edges = set()
    for _, cluster in groupby(iter_members(), itemgetter(0)):
        _, ids, sets = zip(*cluster)
        sizes = np.array([len(shingles) for shingles in sets])
        intersection = _intersection_sizes(sets)
        union = sizes[:, None] + sizes - intersection
        is_match = (intersection > 0) & (
            intersection * threshold.denominator >= union * threshold.numerator
        )
        roots = label_local_components(len(ids), *np.nonzero(np.triu(is_match, 1)))
        edges.update(
            (ids[root], doc_id)
            for root, doc_id in zip(roots, ids)
            if ids[root] != doc_id
        )
        if len(edges) >= _LINKS_PER_BATCH:
            yield to_record_batch(edges)
            edges = set()
    if edges:
        yield to_record_batch(edges)


def _count_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """For each batch slice, yield the document frequency and first document per (group, shingle)."""
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        doc_idx = np.repeat(np.arange(len(sets)), sizes)
        group_shingle_keys = (
            np.concatenate(sets).view(np.int64) ^ batch["crowd"].to_numpy()[doc_idx]
        )
        shingles, first_idx, counts = np.unique(
            group_shingle_keys, return_index=True, return_counts=True
        )
        first_docs = {
            "id": batch["id"].take(doc_idx[first_idx]),
            "size": sizes[doc_idx[first_idx]],
        }
        yield pa.record_batch({"shingle": shingles, "n": counts, **first_docs})


def _intersection_sizes(sets: tuple[np.ndarray, ...]) -> np.ndarray:
    """Compute the intersection size of each pair of different sets as an incidence matrix product."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    row_idx = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    is_repeat = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    row_idx = row_idx[is_shared]
    col_idx = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = col_idx[-1] + 1 if len(col_idx) else 0
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(col_idx, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        incidence[row_idx[chunk], col_idx[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection
