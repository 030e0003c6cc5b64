"""Partitioning, join and aggregation helpers that stay parallel when keys are skewed."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhub.session import materialize, get_shuffle_partitions

# Maximum number of key values, or of fallback ranges, worth pushing down to a scan.
MAX_PUSHED_VALUES = 200
MAX_PUSHED_RANGES = 16
_MAX_COLLECTED_VALUES = 20_000

# Number of cube rows a task can aggregate and sort without spilling, and the limit for any one group.
ROWS_PER_TASK = 200_000
ROWS_PER_GROUP = 100_000

REQUESTS_PER_SALT = 64
MAX_BROADCAST_KEYS = 1_000_000

# Bloom filter size in 64-bit words, enough for a few million keys. Must be a power of two.
SIEVE_WORDS = 2**19

Transform = Callable[[DataFrame], DataFrame]


class PartitionedGroups(NamedTuple):
    """Groups that each fit in one partition (``whole``) and the few large ones that span several (``split``)."""

    whole: DataFrame
    split: DataFrame | None

    def each(
        self, step: Transform, split_step: Transform | None = None
    ) -> PartitionedGroups:
        """Apply a per-group transform. Groups in ``whole`` need no further shuffle."""
        return PartitionedGroups(
            step(self.whole),
            None if self.split is None else (split_step or step)(self.split),
        )

    def united(self) -> DataFrame:
        return self.whole if self.split is None else self.whole.unionByName(self.split)


def partition_by_group(
    rows: DataFrame,
    group: Sequence[str],
    split_by: Sequence[str],
    rows_per_group: int = ROWS_PER_GROUP,
    ranged: bool = False,
    group_sizes: DataFrame | None = None,
) -> PartitionedGroups:
    """Count the rows per group, then shuffle once into a number of partitions based on those counts.

    Groups larger than ``rows_per_group`` are split, keeping rows with the same ``split_by`` values
    together. With ``ranged``, unsplit groups are range-partitioned. If each group's ``count`` is
    already known, pass it in ``group_sizes``.
    """

    def get_partition_count(n_rows: int | None) -> int:
        # Use a multiple of the shuffle partition count so a task's unsplit groups map to one store shard.
        shuffle_partitions = get_shuffle_partitions(rows.sparkSession)
        return shuffle_partitions * (
            (n_rows or 0) // (shuffle_partitions * ROWS_PER_TASK) + 1
        )

    is_large = F.col("count") > rows_per_group
    group_sizes = rows.groupBy(*group).count() if group_sizes is None else group_sizes
    n_whole, n_split = group_sizes.agg(
        *[F.sum(F.when(cond, F.col("count"))) for cond in (~is_large, is_large)]
    ).first()
    whole, split = rows, None
    if n_split:
        hot_keys = materialize_join_keys(group_sizes.filter(is_large).select(*group))
        whole = skew_join(rows, hot_keys, group, "anti")
        split = skew_join(rows, hot_keys, group, "semi").repartition(
            get_partition_count(n_split), *group, *split_by
        )
    if ranged and (n_whole or 0) <= ROWS_PER_TASK:
        # Omit the partition count so adaptive execution can coalesce a small table into a few files.
        return PartitionedGroups(whole.repartitionByRange(*group), split)
    repartition = whole.repartitionByRange if ranged else whole.repartition
    return PartitionedGroups(repartition(get_partition_count(n_whole), *group), split)


def materialize_join_keys(keys: DataFrame) -> DataFrame:
    """Materialize join keys and broadcast them, falling back to a shuffle hash join if there are too many."""
    keys = materialize(keys)
    return (
        F.broadcast(keys)
        if keys.count() <= MAX_BROADCAST_KEYS
        else keys.hint("shuffle_hash")
    )


def prefilter_by_keys(
    rows: DataFrame, lookup_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply a null-safe Bloom filter of ``lookup_keys`` to ``rows`` without shuffling them.

    False positives are possible, so an exact join must follow; this reduces what that join shuffles.
    Each key sets three bits in one of ``SIEVE_WORDS`` words, so the broadcast size is bounded
    regardless of the number of keys.
    """
    key_types = {name: rows.schema[name].dataType for name in key}

    def with_bloom_bits(df: DataFrame, values: Sequence[Column | str]) -> DataFrame:
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        bloom_columns = {
            "_word": F.col("_hash").bitwiseAND(SIEVE_WORDS - 1),
            "_bits": F.expr(mask_sql),
        }
        return df.withColumn("_hash", F.xxhash64(*values)).withColumns(bloom_columns)

    bloom_filter = with_bloom_bits(
        lookup_keys, [F.col(name).try_cast(dtype) for name, dtype in key_types.items()]
    )
    bloom_filter = bloom_filter.groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
    filtered = (
        with_bloom_bits(rows, key)
        .join(F.broadcast(bloom_filter), "_word")
        .filter("(_bits & _set) = _bits")
    )
    return filtered.drop("_hash", "_word", "_bits", "_set")


def get_latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row per key according to ``order``, along with any extra per-key aggregates.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    value_columns = [name for name in rows.columns if name not in key]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_chosen")
    grouped = rows.groupBy(*key).agg(latest, *aggregates)
    return grouped.select(*key, "_chosen.*", *grouped.columns[len(key) + 1 :])


def skew_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join large, possibly skewed ``rows`` to a smaller table using null-safe equality.

    Adaptive execution splits a skewed partition only if both inputs come directly from a shuffle,
    which is not true of a table aggregated by the join key. Null-safe equality joins on derived
    expressions, which forces a separate shuffle of that table and enables the split.

    Spark may broadcast ``other`` if it is small enough, but never ``rows``, which can have millions
    of records even when its files are small. To ensure this, inner joins are written as left joins.
    """
    key_aliases = {name: f"_other_{name}" for name in key}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    renamed = other.withColumnsRenamed(key_aliases)
    if how != "inner":
        return rows.join(renamed, condition, how).drop(*key_aliases.values())
    # The predicate must reference both sides, or the optimizer would rewrite this as an inner join.
    is_matched = (
        f"(_matched, `{key[0]}` IS NULL) = (true, `{key_aliases[key[0]]}` IS NULL)"
    )
    joined = rows.join(renamed.withColumn("_matched", F.lit(True)), condition, "left")
    return joined.filter(is_matched).drop("_matched", *key_aliases.values())


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this does not move a group into a single task."""
    return skew_join(rows, rows.groupBy(*key).agg(*aggregates), key, "left")


def fan_out_join(
    requests: DataFrame,
    results: DataFrame,
    key: Sequence[str],
    id_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join requests to results with salting, for joins whose output is far larger than their inputs.

    Adaptive execution sees only input sizes, so requests for a hot key are salted by ``id_column``,
    and results are replicated only for those keys. Each side is shuffled once.
    """
    salt_counts = requests.groupBy(*key).agg(
        F.ceil(F.count("*") / REQUESTS_PER_SALT).alias("_copies")
    )
    hot_keys = materialize_join_keys(salt_counts.filter("_copies > 1"))
    n_salts = F.least(
        F.coalesce("_copies", F.lit(1)),
        F.lit(get_shuffle_partitions(requests.sparkSession) * 4),
    )

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            skew_join(rows, hot_keys, key, "left")
            .withColumn("_salt", salt)
            .drop("_copies")
        )

    replicated = with_salt(results, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    requests = with_salt(requests, F.pmod(F.xxhash64(id_column), n_salts))
    return skew_join(requests, replicated.hint("merge"), [*key, "_salt"], how).drop(
        "_salt"
    )


def flag_matches(
    rows: DataFrame, other: DataFrame, key: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``other``."""
    other_keys = other.select(*key).distinct().withColumn(name, F.lit(True))
    return skew_join(rows, other_keys, key, "left").withColumn(
        name, F.col(name).isNotNull()
    )


def build_pushdown_filter(keys: DataFrame, name: str) -> Column:
    """Build a predicate that lets a scan skip row groups containing no value of ``keys[name]``.

    It speeds up a join on that column but does not replace it. Falls back to ranges when there are
    too many values to list.
    """
    distinct_keys = keys.select(name).distinct()
    values = [
        row[0]
        for row in distinct_keys.orderBy(name)
        .limit(_MAX_COLLECTED_VALUES + 1)
        .collect()
    ]
    if None in values:
        return F.lit(True)
    if len(values) <= MAX_PUSHED_VALUES:
        return F.col(name).isin(values)
    if len(values) <= _MAX_COLLECTED_VALUES:
        ranges = _covering_ranges(values)
    else:
        partitions = distinct_keys.repartitionByRange(MAX_PUSHED_RANGES, name).groupBy(
            F.spark_partition_id()
        )
        ranges = [
            bounds[1:] for bounds in partitions.agg(F.min(name), F.max(name)).collect()
        ]
    return reduce(or_, [F.col(name).between(low, high) for low, high in ranges])


def _covering_ranges(values: list) -> list[tuple]:
    """Split sorted values into ranges at the widest gaps. For strings, a shorter common prefix is a wider gap."""

    def get_gap_size(position: int):
        low, high = values[position - 1 : position + 1]
        return -len(commonprefix([low, high])) if isinstance(low, str) else high - low

    split_points = sorted(
        heapq.nlargest(MAX_PUSHED_RANGES - 1, range(1, len(values)), key=get_gap_size)
    )
    return [
        (values[start], values[end - 1])
        for start, end in pairwise([0, *split_points, len(values)])
    ]


def sort_into_runs(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column], whole: bool = False
) -> DataFrame:
    """Range-partition and sort rows, splitting a large group into consecutive runs, one per partition.

    Adds ``run`` (the partition id) and ``place``, which increments by one within a run. Write the
    result before using it, since recomputing it may change the range boundaries. Set ``whole`` to
    skip the shuffle when each group is already in a single partition.
    """
    partitioned = rows if whole else rows.repartitionByRange(*group, *order)
    return partitioned.sortWithinPartitions(*group, *order).withColumns(
        {"run": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )


def assign_row_numbers(
    sorted_rows: DataFrame, group: Sequence[str], name: str
) -> DataFrame:
    """Number each group's sorted rows from 1, without moving a group into a single task.

    The row number is the position within the run plus the lengths of the group's earlier runs.
    """
    runs = sorted_rows.groupBy(*group, "run").agg(
        F.count("*").alias("length"), F.min("place").alias("start")
    )
    rows_before = F.sum("length").over(
        Window.partitionBy(*group).orderBy("run")
    ) - F.col("length")
    offsets = runs.select(
        *group, "run", (rows_before - F.col("start") + 1).alias("shift")
    )
    return (
        skew_join(sorted_rows, materialize_join_keys(offsets), [*group, "run"], "left")
        .withColumn(name, F.col("place") + F.col("shift"))
        .drop("run", "place", "shift")
    )
