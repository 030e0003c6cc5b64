"""Persist metadata documents and their typed entries in a store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.operators import documents as docs
from tallyhub.operators import entries
from tallyhub.operators.grouping import build_pushdown_filter
from tallyhub.session import cached, materialize, run_concurrently
from tallyhub.sinks import files
from tallyhub.sinks.store import Store, Table
from tallyhub.sources.messages import flatten_messages, unreadable

_MESSAGE_KEY = ["message_seq", "digest"]


def _filter_pending_messages(messages: DataFrame, store: Store) -> DataFrame:
    """Return the messages that have not yet been applied to this store.

    Reapplying a message is normally idempotent, but it could restore an entry that a removal
    or migration has since deleted.
    """
    hashed_messages = messages.withColumn("digest", F.xxhash64("doc_key", "updates"))
    applied_table = store["applied_messages"]
    if not applied_table.exists():
        return hashed_messages
    applied_messages = applied_table.read().filter(
        build_pushdown_filter(messages, "message_seq")
    )
    return hashed_messages.join(applied_messages, _MESSAGE_KEY, "anti")


def merge_nodes(
    updates: DataFrame, store: Store, takes_precedence: Column | bool = True
) -> DataFrame:
    """Deep-merge nodes into the stored documents, upserting and returning only the affected paths."""
    node_table = store["document_nodes"]
    updates = updates.withColumn("overrules", F.lit(takes_precedence))
    if not node_table.exists():
        return node_table.upsert(docs.deep_merge(updates, F.col("overrules")))
    with cached(updates):
        existing = node_table.read(among=updates).withColumn("overrules", F.lit(False))
        return node_table.upsert(
            docs.deep_merge(updates.unionByName(existing), F.col("overrules"))
        )


def apply_messages(messages: DataFrame, store: Store) -> DataFrame:
    """Merge messages into the stored documents and quarantine malformed messages.

    Internal messages have no position in the external queue, so they are ordered by when they are
    applied: they override existing values, and later updates override them. Returns all stored nodes.
    """
    pending = _filter_pending_messages(messages, store)
    if (
        store["applied_messages"].exists()
        and (pending := materialize(pending)).isEmpty()
    ):
        return store["document_nodes"].read()
    malformed = (
        unreadable(pending).distinct().withColumn("reason", F.lit("not_a_json_object"))
    )
    run_concurrently(
        store.spark,
        lambda: merge_nodes(
            flatten_messages(pending), store, docs.is_internal_message()
        ),
        lambda: store["unreadable_messages"].upsert(malformed),
    )
    store["applied_messages"].append(pending.select(*_MESSAGE_KEY).distinct())
    return store["document_nodes"].read()


def read_nodes(store: Store, *doc_keys: str) -> DataFrame:
    """Read the nodes of the given documents. Missing documents are treated as empty."""
    node_table = store["document_nodes"]
    if not node_table.exists():
        schema = (
            "doc_key string, path array<string>, json_value string, message_seq bigint"
        )
        return store.spark.createDataFrame([], schema)
    return docs.filter_by_doc_keys(node_table.read(), *doc_keys)


def preview_messages(messages: DataFrame, store: Store) -> DataFrame:
    """Return the nodes that :func:`apply_messages` would produce, without writing to the store."""
    node_table = store["document_nodes"]
    updates = flatten_messages(_filter_pending_messages(messages, store))
    return docs.deep_merge(
        updates.unionByName(node_table.read()) if node_table.exists() else updates
    )


def write_json(nodes: DataFrame, store: Store, *doc_keys: str) -> DataFrame:
    """Publish documents as JSON files named by ``doc_key``, replacing any previous versions.

    Documents in ``doc_keys`` with no nodes are published as empty objects. Returns the file index.
    """
    lines = docs.serialize_documents(nodes, doc_keys).withColumnRenamed(
        "doc_key", "file_name"
    )
    index = store["documents"]
    sorted_lines = files.partition_by_range(lines, ["file_name", "place"])
    return index.upsert(
        files.write_text_files(sorted_lines, files.new_folder_path(index))
    )


def edit_documents(
    store: Store, deletes: DataFrame, upserts: DataFrame | None = None
) -> DataFrame:
    """Delete and upsert nodes in a single write. Returns all stored nodes."""
    node_table = store["document_nodes"]
    upserts = node_table.read().limit(0) if upserts is None else upserts
    node_table.upsert(upserts.select(*docs.NODE_COLUMNS), replacing=deletes)
    return node_table.read()


def replace_document(nodes: DataFrame, store: Store, doc_key: str) -> None:
    """Replace all nodes of a single document."""
    node_table = store["document_nodes"]
    existing = (
        docs.filter_by_doc_keys(node_table.read(), doc_key)
        if node_table.exists()
        else None
    )
    node_table.upsert(nodes, replacing=existing)


def upsert_entries(
    messages: DataFrame, table: Table, spec: entries.EntrySpec
) -> DataFrame:
    """Merge messages, field by field, into a table of typed entries. Returns the full table."""
    updates = entries.extract_entry_updates(flatten_messages(messages), spec)
    if not table.exists():
        return table.upsert(entries.merge_entry_updates(updates, spec))
    with cached(updates):
        existing = table.read(among=updates).select(*updates.columns)
        table.upsert(entries.merge_entry_updates(updates.unionByName(existing), spec))
    return table.read()
