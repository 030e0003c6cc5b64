"""Jobs that merge site cubes and publish flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhub.functions.times import timestamp_or_now
from tallyhub.model import DIMENSIONS, FLAT_STAGES, FLAT_VALUE_COLUMNS, PACKAGE_KEYS
from tallyhub.operators import cubes, merge, packages
from tallyhub.publishing import aggregates
from tallyhub.publishing.flat_tables import publish_flat_files
from tallyhub.session import materialize, run_concurrently
from tallyhub.sinks.store import Store
from tallyhub.sources.published import load_accepted_rows
from tallyhub.sources.tables import load_files, load_table, exclude_withdrawn

__all__ = [
    "merge_site_cubes",
    "quarantine_cube_files",
    "promote_merged_uploads",
    "merge_audit_events",
    "merge_changes",
    "package_totals",
    "audit_cube_files",
    "write_ordered_aggregates",
    "publish_flat_tables",
]


def _load_files_and_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "upload_files"), load_table(
        spark, data_dir, "cube_rows"
    )


def merge_site_cubes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge each package's site cubes into one aggregate with a site dimension.

    If a site's new file is unreadable, empty or has a schema mismatch, fall back to its last valid
    file. Uploads are promoted, and audit timestamps and column types recorded, only after the
    aggregates are written.
    """
    store = Store(spark, store_dir)
    files, rows = _load_files_and_rows(spark, data_dir)
    # Validate before excluding withdrawn files, so files they invalidated or superseded stay excluded.
    validated_files = materialize(
        exclude_withdrawn(merge.judge_files(files, rows), store)
    )
    merged = aggregates.publish_merge(validated_files, rows, store)
    run_concurrently(
        spark,
        lambda: aggregates.promote(files, validated_files, store),
        lambda: aggregates.record_merge(
            validated_files, merged, store, timestamp_or_now()
        ),
    )
    return merged


def quarantine_cube_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid cube files, recording the rejection reason and any column differences."""
    files, rows = _load_files_and_rows(spark, data_dir)
    rejected_files = merge.rejections(merge.judge_files(files, rows))
    quarantine_table = Store(spark, store_dir)["rejected_cube_files"]
    return quarantine_table.upsert(rejected_files, replacing=files).drop(*PACKAGE_KEYS)


def promote_merged_uploads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Decide whether each cube file is promoted, kept, removed or moved to the error stage.

    Writes the file moves and the updated file registry.
    """
    files, rows = _load_files_and_rows(spark, data_dir)
    validated_files = materialize(merge.judge_files(files, rows))
    moves = aggregates.promote(files, validated_files, Store(spark, store_dir))
    return moves.select("file_id", "outcome", "replaced_by", "final_key")


def merge_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit fields a merge sets per site and package, flagging fully failed packages."""
    return merge.audit_events(merge.judge_files(*_load_files_and_rows(spark, data_dir)))


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that pending uploads would add, remove or change in each aggregate."""
    files, rows = _load_files_and_rows(spark, data_dir)
    contributions = materialize(merge.contributions(merge.judge_files(files, rows)))
    updated_rows = merge.contributed_rows(contributions, rows)
    return cubes.compare_aggregates(load_accepted_rows(spark, data_dir), updated_rows)


def package_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aggregate's reported total, the value of its grand-total row, and its size."""
    totals = cubes.package_totals(load_accepted_rows(spark, data_dir))
    intake_table = Store(spark, data_dir)["intake/aggregates"]
    return (
        totals.unionByName(packages.totals(intake_table.read()))
        if intake_table.exists()
        else totals
    )


def audit_cube_files(
    spark: SparkSession, data_dir: str, *, min_count: int = 10
) -> DataFrame:
    """Check cube files for missing grand totals, out-of-range counts and duplicate cells."""
    return cubes.audit_files(load_table(spark, data_dir, "cube_rows"), min_count)


def write_ordered_aggregates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish every aggregate as Parquet in the canonical column and row order, and read it back.

    Use :func:`tallyhub.publishing.aggregates.read_ordered` to read a single aggregate.
    """
    merged = cubes.partition_by_package(
        load_accepted_rows(spark, data_dir), ranged=True
    ).each(cubes.merge_cubes)
    published = aggregates.publish_ordered(merged, Store(spark, store_dir))
    return published.select(*PACKAGE_KEYS, "row_no", "cnt", *DIMENSIONS, "site")


def publish_flat_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each site's latest flat table, replacing the previous one, and return the rows.

    Archives the replaced files, and records each table's column types, row count and update time.
    """
    store = Store(spark, store_dir)
    files = load_files(spark, data_dir, *FLAT_STAGES)
    publish_flat_files(
        files, load_table(spark, data_dir, "flat_rows"), store, timestamp_or_now()
    )
    return (
        store["flat_table_rows"]
        .read()
        .select("file_id", "row_no", "table_id", *FLAT_VALUE_COLUMNS)
    )
