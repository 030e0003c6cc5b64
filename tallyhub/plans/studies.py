"""Jobs that process study manifests and study periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhub.functions.times import timestamp_or_now
from tallyhub.model import SITE_STUDY_VERSION_KEYS, STUDY_VERSION_KEYS
from tallyhub.operators import entries, manifests, periods
from tallyhub.operators.registry import stage_key
from tallyhub.plans.metadata import load_merged_entries
from tallyhub.publishing.studies import admit_manifests, publish_periods
from tallyhub.session import materialize, run_concurrently
from tallyhub.sinks.store import Store
from tallyhub.sources.manifests import parse_manifests
from tallyhub.sources.published import load_accepted_rows
from tallyhub.sources.tables import load_table, repartition_scan

__all__ = [
    "accept_manifests",
    "manifest_tables",
    "study_table_columns",
    "latest_study_dictionary",
    "update_study_periods",
    "study_participation",
]


def _load_manifest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_scan(load_table(spark, data_dir, "manifest_uploads"))


def _load_date_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.date_files(load_table(spark, data_dir, "upload_files"))


def load_accepted_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.accept(parse_manifests(_load_manifest_uploads(spark, data_dir)))


def load_recorded_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.get_recorded_columns(
        load_merged_entries(spark, data_dir, entries.COLUMN_TYPE)
    )


def accept_manifests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Accept one manifest per study version. Only the first site to upload one may update it.

    Writes each accepted manifest in full as JSON, and invalid or rejected uploads with a reason.
    """
    accepted = admit_manifests(
        _load_manifest_uploads(spark, data_dir), Store(spark, store_dir)
    )
    return accepted.select(
        *STUDY_VERSION_KEYS,
        "manifest_id",
        "study_owner",
        "study_prefix",
        "description",
        "n_refused",
    )


def manifest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables declared in each accepted manifest, with their stage and action."""
    return manifests.described_tables(load_accepted_manifests(spark, data_dir))


def study_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study table's columns with their recorded types and data dictionary entries."""
    accepted = materialize(load_accepted_manifests(spark, data_dir))
    return manifests.table_columns(accepted, load_recorded_columns(spark, data_dir))


def latest_study_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data dictionary of each study's latest version."""
    return manifests.latest_dictionary(load_accepted_manifests(spark, data_dir))


def update_study_periods(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Record the date range of each site's data, and list superseded date files to delete."""
    store = Store(spark, store_dir)
    date_files = _load_date_files(spark, data_dir)
    superseded = periods.superseded_files(date_files).select(
        "file_id", stage_key().alias("object_key"), "kept_file_id"
    )
    reported_periods, _ = run_concurrently(
        spark,
        lambda: publish_periods(date_files, store, timestamp_or_now()),
        lambda: store["plans/superseded_date_files"].overwrite(superseded),
    )
    return reported_periods.select(
        *SITE_STUDY_VERSION_KEYS, "file_id", "earliest_date", "latest_date"
    )


def study_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's package count, share of counts and period per study version."""
    reported_periods = periods.study_periods(_load_date_files(spark, data_dir))
    return periods.participation(load_accepted_rows(spark, data_dir), reported_periods)
