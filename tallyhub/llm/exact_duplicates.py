"""Exact deduplication that handles heavy hitters before the shuffle, using only the DataFrame API.

A Misra-Gries summary finds candidate heavy-hitter digests. These are counted exactly, and the
canonical id of each heavy hitter is broadcast, so its duplicates are resolved map-side. All other
digests are shuffled as usual, and none of them can account for over 1 / (counters + 1) of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhub.llm.frames import AliasedFrame, text_or_empty
from tallyhub.session import materialize

# One task summarises a block of this many rows per counter, or merges this many summaries.
_FAN_IN = 64


def misra_gries(digests: DataFrame, counters: int) -> DataFrame:
    """Return at most ``counters`` rows of (digest, count), including every heavy hitter.

    For n rows, each count is underestimated by at most n / (counters + 1), so no digest more
    frequent than that is missed. Blocks of rows are summarised and then merged in a tree, as in
    Agarwal et al., "Mergeable Summaries" (2012), which preserves that error bound.
    """
    block = F.floor(F.monotonically_increasing_id() / (counters * _FAN_IN))
    summaries = digests.select("digest", block.alias("block"), F.lit(1).alias("count"))
    summaries = materialize(_merge_counters(summaries, counters))
    while (n_blocks := summaries.select("block").distinct().count()) > 1:
        parent_block = F.pmod(F.xxhash64("block"), F.lit(-(-n_blocks // _FAN_IN)))
        summaries = materialize(
            _merge_counters(summaries.withColumn("block", parent_block), counters)
        )
    return summaries.drop("block")


def _merge_counters(counts: DataFrame, counters: int) -> DataFrame:
    """Sum each block's counts by digest, then decrement them until at most ``counters`` remain."""
    summed = (
        counts.repartition("block")
        .groupBy("block", "digest")
        .agg(F.sum("count").alias("sum"))
    )
    window = Window.partitionBy("block").orderBy(F.desc("sum"))
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    decrement = F.coalesce(F.nth_value("sum", counters + 1).over(window), F.lit(0))
    decremented = summed.select(
        "digest", "block", (F.col("sum") - decrement).alias("count")
    )
    return decremented.filter("count > 0")


def find_exact_duplicates(
    docs: DataFrame,
    counters: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of each input row.

    Identical texts are duplicates, with null treated as empty. Each group keeps its largest id, and
    null ids sort lowest. Rows with the same id and text all count towards the group size and share
    a ``kept`` value. Other columns are ignored. Each text is read once and never shuffled.
    """
    aliased = AliasedFrame(docs)
    digests = materialize(
        _with_digest(aliased, id_col, text_col).select("id", "digest")
    )
    heavy_hitters = _find_heavy_hitters(digests, counters)
    window = Window.partitionBy("digest")
    group_stats = {
        "keep_id": F.max("id").over(window),
        "group_size": F.count("*").over(window),
    }
    infrequent = digests.join(heavy_hitters, "digest", "anti").withColumns(group_stats)
    return infrequent.unionByName(digests.join(heavy_hitters, "digest")).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        _is_canonical().alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    counters: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate by text, keeping exactly one full row with the largest id in each group."""
    aliased = AliasedFrame(docs)
    hashed = _with_digest(aliased, id_col, text_col)
    heavy_hitters = _find_heavy_hitters(
        materialize(hashed.select("id", "digest")), counters
    )
    candidates = hashed.join(heavy_hitters, "digest", "left").filter(
        F.isnull("group_size") | _is_canonical()
    )
    canonical_row = F.max_by(F.struct(*aliased.aliases), F.struct("id")).alias("winner")
    return aliased.restore(
        candidates.groupBy("digest").agg(canonical_row).select("winner.*")
    )


def _with_digest(aliased: AliasedFrame, id_col: str, text_col: str) -> DataFrame:
    digest = F.unhex(F.sha2(text_or_empty(aliased[text_col]), 256))
    return aliased.rows.withColumns({"id": aliased[id_col], "digest": digest})


def _is_canonical() -> Column:
    return F.col("id").eqNullSafe(F.col("keep_id"))


def _find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact (digest, keep_id, group_size) per heavy hitter, at most ``counters`` rows."""
    candidates = digests.join(
        F.broadcast(misra_gries(digests, counters)), "digest", "semi"
    )
    exact_counts = candidates.groupBy("digest").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    is_frequent = F.col("group_size") > max(digests.count() / (counters + 1), 1)
    return F.broadcast(materialize(exact_counts.filter(is_frequent)))
