"""Jobs that refresh the table catalog and the dashboard's listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.functions.times import timestamp_or_now
from tallyhub.operators import catalog, entries, members, packages, profile
from tallyhub.operators import documents as docs
from tallyhub.operators.grouping import flag_matches, with_group_aggregates
from tallyhub.plans.metadata import load_messages, load_merged_entries
from tallyhub.plans.studies import load_accepted_manifests, load_recorded_columns
from tallyhub.publishing.documents import apply_messages, replace_document, read_nodes
from tallyhub.publishing.intake import ingest, read_uploaded
from tallyhub.publishing.listings import list_studies
from tallyhub.publishing.studies import (
    admit_manifests,
    stored_manifests,
    write_manifest_files,
)
from tallyhub.session import materialize, run_concurrently
from tallyhub.sinks.store import Store
from tallyhub.sources.tables import load_table, repartition_scan

__all__ = [
    "sync_catalog_tables",
    "cache_package_listing",
    "cache_study_listing",
    "intake_to_package_listing",
    "intake_to_study_listing",
    "list_stored_studies",
    "lookup_requested_packages",
    "look_up_packages",
    "look_up_study",
    "stale_column_metadata",
    "reset_package_cache",
]


def _build_package_listing(
    spark: SparkSession, data_dir: str, settled: DataFrame | None = None
) -> DataFrame:
    registered_tables = catalog.filter_tables_with_files(
        load_table(spark, data_dir, "catalog_tables"),
        load_table(spark, data_dir, "bucket_objects"),
    )
    if settled is None:
        settled = load_merged_entries(spark, data_dir, entries.COLUMN_TYPE)
    return catalog.build_package_listing(
        registered_tables, entries.get_recorded_tables(settled)
    )


def _build_study_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    manifests = materialize(load_accepted_manifests(spark, data_dir))
    users = load_table(spark, data_dir, "site_users")
    return catalog.build_study_listing(
        manifests, users, load_recorded_columns(spark, data_dir)
    )


def _build_column_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ["upload_files", "cube_rows", "flat_rows"]
    column_profiles = profile.describe_store(
        *[load_table(spark, data_dir, name) for name in table_names]
    )
    store = Store(spark, data_dir)
    if not store["intake/packages"].exists():
        return column_profiles
    upload_profiles = materialize(packages.profile_tables(*read_uploaded(store)))
    return column_profiles.join(upload_profiles, "table_id", "anti").unionByName(
        upload_profiles
    )


def sync_catalog_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sync the catalog with the stored table folders and return the applied sync actions.

    The first run starts from the input catalog, and later runs from the one in the store.
    """
    stored_catalog = Store(spark, store_dir)["catalog_tables"]
    registered_tables = (
        stored_catalog.read()
        if stored_catalog.exists()
        else load_table(spark, data_dir, "catalog_tables")
    )
    plan = materialize(
        catalog.build_sync_plan(
            load_table(spark, data_dir, "bucket_objects"), registered_tables
        )
    )
    stored_catalog.overwrite(
        catalog.apply_sync_plan(registered_tables, plan, timestamp_or_now())
    )
    return plan.select("table_id", "sync_action", "folder", "n_files")


def cache_package_listing(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard's JSON list of packages that are registered, stored and profiled."""
    cache = Store(spark, store_dir)["cache/data_packages"]
    return catalog.summarise_package_listing(
        cache.overwrite(_build_package_listing(spark, data_dir))
    )


def cache_study_listing(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard's JSON document of studies, versions, tables and columns."""
    return catalog.summarise_study_listing(
        list_studies(_build_study_listing(spark, data_dir), Store(spark, store_dir))
    )


def intake_to_package_listing(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the archives alongside existing packages; return the columns of all listed packages.

    A new store is first seeded with the catalog, column metadata and listing from ``data_dir``.
    """
    store = Store(spark, store_dir)
    listing = store["cache/data_packages"]
    if not store["catalog_tables"].exists():
        nodes = apply_messages(load_messages(spark, data_dir, docs.COLUMN_TYPES), store)
        listing.upsert(
            _build_package_listing(
                spark, data_dir, entries.build_entries(nodes, entries.COLUMN_TYPE)
            )
        )
        store["catalog_tables"].overwrite(load_table(spark, data_dir, "catalog_tables"))
    ingest(load_table(spark, data_dir, "upload_archives"), store, register=True)

    uploaded_tables = packages.with_table_identifiers(store["intake/packages"].read())
    columns = catalog.explode_listing_columns(
        flag_matches(listing.read(), uploaded_tables, ["table_id"], "uploaded")
    )
    return columns.select(
        "table_id",
        "column_name",
        "package_type",
        "uploaded",
        "total",
        "semantic_type",
        "n_distinct",
    )


def list_stored_studies(
    spark: SparkSession, data_dir: str, store_dir: str
) -> DataFrame:
    """Write the store's accepted manifests as JSON files and build the study listing from them."""
    store = Store(spark, store_dir)
    write_manifest_files(store["manifests"].read(), store)
    column_entries = entries.build_entries(
        read_nodes(store, docs.COLUMN_TYPES), entries.COLUMN_TYPE
    )
    listing = catalog.build_study_listing(
        materialize(stored_manifests(store)),
        load_table(spark, data_dir, "site_users"),
        entries.get_recorded_columns(column_entries),
    )
    listing = list_studies(listing, store)
    with_latest_version = with_group_aggregates(
        listing, ["study"], F.max("study_version").alias("latest")
    )
    is_latest = (F.col("study_version") == F.col("latest")).alias("is_latest")
    return catalog.summarise_study_listing(
        with_latest_version, "uploaded", is_latest
    ).drop("n_columns")


def intake_to_study_listing(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add the archives' manifests to those already received, and rebuild the study listing."""
    store = Store(spark, store_dir)
    archives = repartition_scan(load_table(spark, data_dir, "upload_archives"))
    archive_manifests = members.as_manifest_uploads(
        members.classify(archives, with_tables=False)
    )
    existing_manifests = repartition_scan(
        load_table(spark, data_dir, "manifest_uploads")
    )
    admit_manifests(
        archive_manifests.unionByName(existing_manifests, allowMissingColumns=True),
        store,
    )
    return list_stored_studies(spark, data_dir, store.root)


def lookup_requested_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested package in the package listing, by ID and by name."""
    requests = load_table(spark, data_dir, "chart_requests")
    return catalog.get_requested_packages(
        requests, materialize(_build_package_listing(spark, data_dir))
    )


def look_up_packages(
    spark: SparkSession,
    data_dir: str,
    *,
    table_id: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Return the listed packages matching an ID or name, with their columns.

    Reads the cached listing if ``data_dir`` is a store that has one; otherwise builds the listing.
    """
    cache = Store(spark, data_dir)["cache/data_packages"]
    listing = (
        cache.read() if cache.exists() else _build_package_listing(spark, data_dir)
    )
    return catalog.find_packages(listing, table_id, name)


def look_up_study(
    spark: SparkSession,
    data_dir: str,
    *,
    study: str,
    version: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Return a study's versions with their data dictionary and tables.

    Optionally filters to one version (or ``@latest``) or one table. Reads the cached listing if
    ``data_dir`` is a store that has one; otherwise builds the listing.
    """
    cache = Store(spark, data_dir)["cache/studies"]
    listing = cache.read() if cache.exists() else _build_study_listing(spark, data_dir)
    return catalog.find_study(listing, study, version, table)


def stale_column_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recorded column metadata that differs from the data and that a cache reset would fix."""
    column_profiles = _build_column_metadata(spark, data_dir)
    return profile.find_stale_columns(
        column_profiles, load_recorded_columns(spark, data_dir)
    )


def reset_package_cache(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute all column metadata from the data, then rebuild the package listing from it.

    All existing column metadata is discarded.
    """
    store = Store(spark, store_dir)
    now = timestamp_or_now()
    registered_tables = load_table(spark, data_dir, "catalog_tables")
    column_profiles = store["column_types"].overwrite(
        _build_column_metadata(spark, data_dir)
    )
    document = catalog.build_column_types_document(column_profiles, now).distinct()
    listing = catalog.build_package_listing(
        registered_tables, catalog.build_table_metadata(column_profiles, now)
    )
    run_concurrently(
        spark,
        lambda: replace_document(document, store, docs.COLUMN_TYPES),
        lambda: store["cache/data_packages"].overwrite(listing),
    )
    columns = column_profiles.select(
        "table_id", "column_name", "semantic_type", "n_distinct", "total"
    )
    return flag_matches(columns, registered_tables, ["table_id"], "listed")
