"""Sandboxed admin jobs: each runs end to end against a fixed target in a new store.

The underlying jobs have no default target, so omitting an argument cannot accidentally withdraw
data. These wrappers take no store argument, so they cannot modify an existing store.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhub.operators import documents as docs
from tallyhub.operators.admin import in_site_periods, include_empty_parents
from tallyhub.plans import admin, merging, metadata, migrations
from tallyhub.publishing.documents import edit_documents, read_nodes
from tallyhub.publishing.intake import ingest
from tallyhub.sinks.store import Store
from tallyhub.sources.tables import load_table

__all__ = [
    "remove_site_data",
    "withdraw_site_from_store",
    "remove_site_metadata",
    "lookup_stored_metadata",
    "reprocess_site_data",
    "delete_study_aggregates",
    "expire_temp_exports",
]

SITE = "velmora_general"
STUDY = "baseline_1"
VERSION = "001"
CLEANUP_TIME = datetime(2025, 6, 30, tzinfo=UTC)


def remove_site_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw the largest site's cubes from every study and return the regenerated aggregates."""
    return admin.withdraw_site_data(spark, data_dir, site=SITE)


def withdraw_site_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cubes, ingest archives, withdraw the largest site, and return the remaining data."""
    store = Store(spark)
    merging.merge_site_cubes(spark, data_dir, store.root)
    ingest(load_table(spark, data_dir, "upload_archives"), store)
    return admin.withdraw_stored_site(spark, store.root, site=SITE)


def lookup_stored_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up metadata after migration, cleanup and withdrawal of the largest site's study periods.

    Reports whether each site and study in the original documents still exists in the store.
    """
    store = Store(spark)
    doc_keys = [docs.TRANSACTIONS, docs.STUDY_PERIODS]
    metadata.apply_metadata_updates(spark, data_dir, store.root)
    study_nodes = read_nodes(store, *doc_keys).filter(
        (docs.depth() == 2) & docs.is_object()
    )
    migrations.migrate_versioned_metadata(spark, data_dir, store.root)
    migrations.clean_transaction_log(spark, data_dir, store.root)
    period_nodes = read_nodes(store, docs.STUDY_PERIODS)
    edit_documents(store, include_empty_parents(period_nodes, in_site_periods(SITE)))
    return docs.lookup_studies(
        read_nodes(store, *doc_keys), study_nodes.select("doc_key", "path")
    )


def remove_site_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw the largest site's study periods and study metadata files."""
    return admin.withdraw_site_metadata(spark, data_dir, site=SITE)


def reprocess_site_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resubmit the largest site's accepted files and study metadata for ingestion."""
    return admin.resend_site_files(spark, data_dir, site=SITE)


def delete_study_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete one study version's aggregates and report deleted and retained object counts."""
    return admin.delete_aggregates(spark, data_dir, study=STUDY, version=VERSION)


def expire_temp_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete temporary exports that are more than two days old as of ``CLEANUP_TIME``."""
    return admin.sweep_temp_exports(spark, data_dir, sweep_at=CLEANUP_TIME)
