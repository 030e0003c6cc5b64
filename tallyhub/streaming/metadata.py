"""Streaming jobs that keep study periods, manifests and metadata documents up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhub.functions.times import timestamp_or_now
from tallyhub.model import STUDY_VERSION_KEYS
from tallyhub.operators import documents as docs
from tallyhub.operators import periods
from tallyhub.publishing.documents import apply_messages
from tallyhub.publishing.studies import admit_manifests, publish_periods
from tallyhub.sinks.store import Store
from tallyhub.sources.tables import repartition_scan, repartition_messages
from tallyhub.streaming.runner import run_available_now, for_each_batch, read_stream

__all__ = ["stream_study_periods", "stream_manifests", "stream_metadata_updates"]


def maintain_periods(files: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that updates ``study_periods`` from each site's latest date file."""

    def process_batch(batch: DataFrame, store: Store) -> None:
        publish_periods(
            store["date_files"].accumulate(batch, "file_id"), store, timestamp_or_now()
        )

    return for_each_batch(periods.date_files(files), store, "periods", process_batch)


def stream_study_periods(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process all available date files and return the updated study periods."""
    store = Store(spark, store_dir)
    run_available_now(
        maintain_periods(read_stream(store, data_dir, "upload_files"), store)
    )
    return store["study_periods"].read().drop("last_data_update")


def maintain_manifests(uploads: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that updates ``manifests`` and quarantines invalid or rejected uploads."""
    return for_each_batch(
        uploads,
        store,
        "manifests",
        lambda batch, store: admit_manifests(repartition_scan(batch), store),
    )


def stream_manifests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Enforce study ownership on incoming manifests and return the accepted ones."""
    store = Store(spark, store_dir)
    run_available_now(
        maintain_manifests(read_stream(store, data_dir, "manifest_uploads"), store)
    )
    accepted = store["manifests"].read()
    return accepted.select(
        *STUDY_VERSION_KEYS, "study_owner", "manifest_id", "description"
    )


def maintain_documents(messages: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that updates ``document_nodes`` and quarantines malformed messages."""
    return for_each_batch(
        messages,
        store,
        "documents",
        lambda batch, store: apply_messages(repartition_messages(batch), store),
    )


def stream_metadata_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply queued metadata updates as a stream and return the documents' leaf values by pointer."""
    store = Store(spark, store_dir)
    run_available_now(
        maintain_documents(read_stream(store, data_dir, "metadata_messages"), store)
    )
    return docs.get_leaf_values(store["document_nodes"].read())
