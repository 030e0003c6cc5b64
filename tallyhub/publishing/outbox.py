"""Enqueue metadata document updates for the job that applies metadata messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions.times import format_iso_timestamp
from tallyhub.model import SITE_STUDY_VERSION_KEYS
from tallyhub.operators import documents as docs
from tallyhub.operators.catalog import build_table_metadata
from tallyhub.operators.entries import AUDIT_TIME_FIELDS, RECORDED_TABLE_KEY
from tallyhub.session import get_shuffle_partitions
from tallyhub.sinks.store import Store

# The lower 33 bits of monotonically_increasing_id() hold the row number within a partition.
_ROWS_PER_PARTITION = 2**33


def enqueue(messages: DataFrame, store: Store) -> None:
    """Enqueue messages with unique sequence numbers greater than any already in the queue."""
    queue = store["metadata_messages"]
    num_partitions = get_shuffle_partitions(store.spark)
    max_seq = (
        queue.read().agg(F.max("message_seq")).first()[0] if queue.exists() else None
    )
    offset = (
        F.monotonically_increasing_id() % _ROWS_PER_PARTITION * num_partitions
        + F.spark_partition_id()
    )
    message_seq = offset + (docs.FIRST_INTERNAL_SEQ if max_seq is None else max_seq + 1)
    queue.upsert(
        messages.coalesce(num_partitions).select(message_seq.alias("message_seq"), "*")
    )


def enqueue_audit_times(
    df: DataFrame,
    store: Store,
    entry_id: Column,
    timestamps: Mapping[str, Column],
    now: Column,
) -> None:
    """Enqueue one message per site and package row. Null timestamps leave stored values unchanged.

    A message replaces any pending message for the same fields, so reruns do not create duplicates.
    """
    path = ["site", "study", "data_package", entry_id]
    null_timestamp = F.lit(None).cast("timestamp")
    fields = {
        name: format_iso_timestamp(timestamps.get(name, null_timestamp))
        for name in AUDIT_TIME_FIELDS
    }
    messages = docs.build_update_messages(df, docs.TRANSACTIONS, path, fields, now)
    enqueue(messages, store)


def enqueue_column_types(column_profiles: DataFrame, store: Store, now: Column) -> None:
    """Enqueue one message per profiled table, with its columns, total and S3 path."""
    fields = {
        name: F.col(name)
        for name in ("columns", "last_data_update", "total", "s3_path")
    }
    fields["type"] = F.when(F.col("package_name").contains("__"), "flat")
    table_metadata = build_table_metadata(column_profiles, now)
    messages = docs.build_update_messages(
        table_metadata, docs.COLUMN_TYPES, RECORDED_TABLE_KEY, fields, now
    )
    enqueue(messages, store)


def enqueue_periods(periods: DataFrame, store: Store, now: Column) -> None:
    """Enqueue one message per study period."""
    fields = {name: F.col(name) for name in ("earliest_date", "latest_date")}
    fields["last_data_update"] = format_iso_timestamp("last_data_update")
    messages = docs.build_update_messages(
        periods, docs.STUDY_PERIODS, SITE_STUDY_VERSION_KEYS, fields, now
    )
    enqueue(messages, store)
