"""Jobs that withdraw, delete, reprocess and expire data.

These jobs modify the store's tables directly. For bucket objects they only write a plan, which
someone with delete permissions can review and execute.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.functions.times import timestamp_or_now
from tallyhub.operators import admin, packages
from tallyhub.operators import documents as docs
from tallyhub.operators.cubes import partition_by_package, merge_cubes
from tallyhub.operators.registry import filter_by_values
from tallyhub.plans.metadata import load_messages
from tallyhub.publishing import documents, withdrawal
from tallyhub.session import run_concurrently
from tallyhub.sinks.store import Store
from tallyhub.sources.published import load_accepted_rows
from tallyhub.sources.tables import load_files, load_table

__all__ = [
    "site_removal_plan",
    "withdraw_site_data",
    "withdraw_stored_site",
    "withdraw_site_metadata",
    "delete_aggregates",
    "resend_site_files",
    "sweep_temp_exports",
]


def site_removal_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per accepted file, whether removing its site regenerates or deletes the aggregate."""
    return admin.site_removal_plan(load_files(spark, data_dir, "last_valid"))


def withdraw_site_data(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    site: str,
    study: str | None = None,
    version: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Withdraw a site's cubes, and regenerate or delete the aggregates derived from them.

    Packages not yet merged in the store are built from the accepted rows in ``data_dir``.
    Returns the regenerated ten-dimension aggregates.
    """
    store = Store(spark, store_dir)
    scope = withdrawal.WithdrawalScope(site, study, version)
    if store["intake/aggregates"].exists() and not dry_run:
        withdrawal.withdraw_uploaded(store, scope, dry_run)
    return withdrawal.withdraw_merged(data_dir, store, scope, dry_run)


def withdraw_stored_site(
    spark: SparkSession,
    data_dir: str,
    *,
    site: str,
    study: str | None = None,
    version: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Withdraw a site's cubes from the store at ``data_dir`` and return all aggregates by cell.

    A dry run changes nothing and returns a preview of only the affected aggregates.
    """
    store = Store(spark, data_dir)
    scope = withdrawal.WithdrawalScope(site, study, version)
    merged = withdrawal.withdraw_merged(data_dir, store, scope, dry_run)

    def to_cell_report(aggregates: DataFrame) -> DataFrame:
        return packages.build_cell_report(packages.from_unified_rows(aggregates))

    if dry_run:
        cells = to_cell_report(merged)
    else:
        cells = (
            partition_by_package(load_accepted_rows(spark, data_dir))
            .each(merge_cubes)
            .each(to_cell_report)
            .united()
        )
    if store["intake/aggregates"].exists():
        uploaded = withdrawal.withdraw_uploaded(store, scope, dry_run)
        uploaded = uploaded if dry_run else store["intake/aggregates"].read()
        cells = cells.unionByName(packages.build_cell_report(uploaded))
    return cells


def withdraw_site_metadata(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    site: str,
    study: str | None = None,
    version: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Withdraw a site's study periods and study metadata files; report them by study version."""
    store = Store(spark, store_dir)
    messages = load_messages(spark, data_dir, docs.STUDY_PERIODS)
    files = admin.find_site_meta_files(
        load_table(spark, data_dir, "upload_files"), site, study, version
    )
    should_remove = admin.in_site_periods(site, study, version)

    process_messages = (
        documents.preview_messages if dry_run else documents.apply_messages
    )
    nodes = docs.filter_by_doc_keys(
        process_messages(messages, store), docs.STUDY_PERIODS
    )
    if not dry_run:
        removals = admin.include_empty_parents(nodes, should_remove)
        run_concurrently(
            spark,
            lambda: documents.edit_documents(store, removals),
            lambda: store["plans/site_metadata_deletions"].overwrite(files),
        )
    return admin.build_metadata_removal_report(nodes.filter(should_remove), files)


def delete_aggregates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    study: str,
    version: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Plan the deletion of a study's aggregates, and report what would be deleted and retained.

    Writes the keys to delete and the listing of the remaining objects.
    """
    objects = load_table(spark, data_dir, "bucket_objects")
    should_delete = admin.is_study_aggregate(study, version)
    if not dry_run:
        store = Store(spark, store_dir)
        store["plans/aggregate_deletions"].overwrite(objects.filter(should_delete))
        store["bucket_objects"].overwrite(objects.filter(~should_delete))
    return admin.build_aggregate_deletion_report(objects, should_delete)


def resend_site_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    site: str,
    study: str | None = None,
    version: str | None = None,
    source_stage: str = "last_valid",
    target_bucket: str | None = None,
) -> DataFrame:
    """Plan the copies needed to re-ingest a site's files. The source files stay in place.

    The copies go to ``target_bucket``, which defaults to the source bucket.
    """
    files = load_table(spark, data_dir, "upload_files")
    site_files = filter_by_values(files, site=site, study=study, study_version=version)
    plan = admin.build_reprocess_plan(site_files, source_stage)
    plan_with_bucket = plan.withColumn(
        "target_bucket", F.lit(target_bucket).cast("string")
    )
    written = Store(spark, store_dir)["plans/reprocess_copies"].overwrite(
        plan_with_bucket
    )
    return written.drop("target_bucket")


def sweep_temp_exports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sweep_at: datetime | None = None,
) -> DataFrame:
    """Write the keys of temporary exports over two days old as of ``sweep_at`` (default: now)."""
    expired = admin.expired_exports(
        load_table(spark, data_dir, "bucket_objects"), timestamp_or_now(sweep_at)
    )
    return Store(spark, store_dir)["plans/expired_exports"].overwrite(expired)
