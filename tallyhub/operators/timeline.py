"""As-of and range joins on time that avoid a cross join with the events.

Timestamps are microseconds since the Unix epoch. Data is partitioned by key and time bucket, so a
hot key's history is spread across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhub.functions.times import floor_div
from tallyhub.operators.grouping import skew_join

# An offset of 2^58 microseconds maps every timestamp in years 1 to 9999 to an unsigned 59-bit integer.
_TIME_BITS = 59


def join_next_event(
    probes: DataFrame, events: DataFrame, join_keys: Sequence[str], horizon: int
) -> DataFrame:
    """Join each probe to the first event with the same key in ``[at, at + horizon)``.

    Both inputs need ``join_keys`` and ``at``; events also need an ``id``, which breaks ties. Returns
    the probes with a ``next`` column: a struct of ``at`` and ``id``, or null if no event matches.
    """
    bucket = floor_div(F.col("at"), horizon)
    bucketed_events = events.select(
        *join_keys,
        "at",
        F.struct("at", "id").alias("_event"),
        F.explode(F.array(bucket - 1, bucket)).alias("_bucket"),
    )
    lookahead_window = Window.partitionBy(*join_keys, "_bucket").orderBy(F.desc("at"))
    return (
        probes.withColumn("_bucket", bucket)
        .unionByName(bucketed_events, allowMissingColumns=True)
        .withColumn("next", F.min("_event").over(lookahead_window))
        .filter(F.col("_event").isNull())
        .withColumn(
            "next", F.when(F.col("next.at") - F.col("at") < horizon, F.col("next"))
        )
        .drop("_event", "_bucket")
    )


def flag_event_between(
    intervals: DataFrame, events: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether any ``events.at`` falls in ``(start, end]``.

    Intervals may have any length. The timeline is recursively bisected into dyadic blocks, and
    exactly one block has an interval's endpoints in different halves. The interval contains an event
    if it contains the last event of that block's first half or the first event of its second half,
    so a single equi-join resolves all intervals.
    """
    offset = 1 << (_TIME_BITS - 1)
    level = F.col("_level")

    def get_block_id(timestamp: Column) -> Column:
        return F.call_function("shiftright", timestamp + offset, level + 1)

    event_time = F.col("at")
    in_second_half = F.getbit(event_time + offset, level) == 1
    blocks = (
        events.select(
            event_time,
            F.explode(F.sequence(F.lit(0), F.lit(_TIME_BITS - 1))).alias("_level"),
        )
        .groupBy(level, get_block_id(event_time).alias("_block"))
        .agg(
            F.max(F.when(~in_second_half, event_time)).alias("_before_middle"),
            F.min(F.when(in_second_half, event_time)).alias("_after_middle"),
        )
    )
    highest_differing_bit = (
        F.length(F.bin((start + offset).bitwiseXOR(end + offset))) - 1
    )
    keyed_intervals = intervals.withColumn("_level", highest_differing_bit).withColumn(
        "_block", get_block_id(start)
    )
    has_event = (F.col("_before_middle") > start) | (F.col("_after_middle") <= end)
    return skew_join(keyed_intervals, blocks, ["_level", "_block"], "left").select(
        *intervals.columns,
        F.coalesce((start < end) & has_event, F.lit(False)).alias(output_col),
    )
