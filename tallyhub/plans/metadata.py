"""Jobs for the three metadata documents: the upload log, study periods and column types."""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.operators import documents as docs
from tallyhub.operators import entries
from tallyhub.publishing.documents import apply_messages, upsert_entries, write_json
from tallyhub.sinks.store import Store
from tallyhub.sources.messages import flatten_messages
from tallyhub.sources.tables import load_table, repartition_messages

__all__ = [
    "apply_metadata_updates",
    "export_metadata_documents",
    "transaction_entries",
    "study_period_entries",
    "column_type_entries",
    "metadata_drilldown",
    "look_up_metadata",
]


def load_messages(spark: SparkSession, data_dir: str, *doc_keys: str) -> DataFrame:
    """Load queued messages for the given documents, or for all documents if none are given."""
    messages = load_table(spark, data_dir, "metadata_messages")
    return repartition_messages(
        docs.filter_by_doc_keys(messages, *doc_keys) if doc_keys else messages
    )


def load_merged_entries(
    spark: SparkSession, data_dir: str, kind: entries.EntrySpec
) -> DataFrame:
    return entries.build_entries(
        flatten_messages(load_messages(spark, data_dir, kind.doc_key)), kind
    )


def apply_metadata_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge queued updates into the stored documents and return leaf values by JSON Pointer.

    The highest sequence number takes precedence, and nulls never overwrite values. Malformed
    messages are quarantined. Documents are stored by path, so only changed paths are rewritten.
    """
    return docs.get_leaf_values(
        apply_messages(load_messages(spark, data_dir), Store(spark, store_dir))
    )


def export_metadata_documents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply queued updates, export each document as a single JSON file, and list the files."""
    store = Store(spark, store_dir)
    parts = write_json(apply_messages(load_messages(spark, data_dir), store), store)
    return parts.groupBy(F.col("file_name").alias("doc_key")).agg(
        F.sum("n_lines").alias("n_lines"), F.sum("size_bytes").alias("size_bytes")
    )


def transaction_entries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert each package's upload, merge, error and deletion times into the upload log table."""
    messages = load_messages(spark, data_dir, docs.TRANSACTIONS)
    table = Store(spark, store_dir)["transaction_entries"]
    return entries.select_typed_entries(
        upsert_entries(messages, table, entries.TRANSACTION)
    )


def study_period_entries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert study periods into a table keyed by site, study and version."""
    messages = load_messages(spark, data_dir, docs.STUDY_PERIODS)
    table = Store(spark, store_dir)["study_period_entries"]
    return entries.select_typed_entries(
        upsert_entries(messages, table, entries.STUDY_PERIOD)
    )


def column_type_entries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert and return the column metadata for every cube and flat table."""
    messages = load_messages(spark, data_dir, docs.COLUMN_TYPES)
    table = Store(spark, store_dir)["column_type_entries"]
    return entries.get_recorded_columns(
        upsert_entries(messages, table, entries.COLUMN_TYPE)
    )


def metadata_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upload log and study period lookup results as JSON for each site and study."""
    messages = load_messages(spark, data_dir, docs.TRANSACTIONS, docs.STUDY_PERIODS)
    return docs.with_site_and_study(
        docs.serialize_subtrees(docs.deep_merge(flatten_messages(messages)), 2)
    )


def look_up_metadata(
    spark: SparkSession,
    data_dir: str,
    *,
    site: str,
    study: str | None = None,
    data_package: str | None = None,
    entry: str | None = None,
    doc_key: str = docs.TRANSACTIONS,
) -> DataFrame:
    """Return a site's metadata as JSON, optionally filtered by study, package and entry.

    Unknown keys are treated as not found. Study periods have no package level, and their entry is
    the study version. Reads the current stored documents if ``data_dir`` has them, and otherwise
    falls back to merging the queued messages.
    """
    package_level = [] if doc_key == docs.STUDY_PERIODS else [data_package]
    levels = [site, study, *package_level, entry]
    path = list(takewhile(lambda key: key is not None, levels))
    if any(key is not None for key in levels[len(path) :]):
        raise ValueError("a key needs all the keys above it")
    nodes_table = Store(spark, data_dir)["document_nodes"]
    if nodes_table.exists():
        return docs.lookup_path(nodes_table.read(), doc_key, path)
    message_nodes = flatten_messages(load_messages(spark, data_dir, doc_key))
    return docs.lookup_path(docs.deep_merge(message_nodes), doc_key, path)
