"""Publish merged cubes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions import keys
from tallyhub.model import DIMENSIONS, PACKAGE_KEYS, SITE_FILE_KEYS, SITE_PACKAGE_KEYS
from tallyhub.operators import cubes, merge, profile
from tallyhub.operators.grouping import (
    PartitionedGroups,
    flag_matches,
    prefilter_by_keys,
    assign_row_numbers,
    build_pushdown_filter,
    sort_into_runs,
)
from tallyhub.operators.registry import stage_key
from tallyhub.publishing.outbox import enqueue_audit_times
from tallyhub.session import materialize, run_concurrently
from tallyhub.sinks.store import Store


def _filter_rows_by_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the contributing files' rows, which may be interleaved with those of many other files."""
    return merge.contributed_rows(files, prefilter_by_keys(rows, files, ["file_id"]))


def _read_site_rows(sites: DataFrame, store: Store, study_filter: Column) -> DataFrame:
    """Read the stored aggregate rows for ``sites``, which must be unique by site and package."""
    aggregates = store["aggregates"]
    stored_rows = aggregates.read(
        nearby=study_filter & aggregates.in_shards_of(sites)
    ).dropna(subset="site")
    # Use an inner join because Spark would push a semi join below the prefilter.
    site_keys = sites.select(*SITE_PACKAGE_KEYS)
    return prefilter_by_keys(stored_rows, site_keys, SITE_PACKAGE_KEYS).join(
        site_keys.hint("shuffle_hash"), SITE_PACKAGE_KEYS
    )


def _with_reused_rows(
    contributing_files: DataFrame, rows: DataFrame, store: Store, study_filter: Column
) -> tuple[DataFrame, DataFrame]:
    """Return contributing files and their rows, reusing aggregate rows for already merged files."""
    merged_files = store["merged_files"].read(nearby=study_filter)
    contributing_files = materialize(
        flag_matches(contributing_files, merged_files, SITE_FILE_KEYS, "is_merged")
    )
    new_files = contributing_files.filter("NOT is_merged")
    unchanged_files = contributing_files.filter("is_merged")
    new_rows, reused_rows = run_concurrently(
        store.spark,
        lambda: _filter_rows_by_files(
            new_files, rows.filter(build_pushdown_filter(new_files, "file_id"))
        ),
        lambda: _read_site_rows(unchanged_files, store, study_filter),
    )
    return contributing_files, reused_rows.unionByName(new_rows.drop("file_id"))


def publish_merge(
    validated_files: DataFrame,
    rows: DataFrame,
    store: Store,
    study_filter: Column | None = None,
) -> DataFrame:
    """Replace the aggregates and quarantine records of the packages in ``validated_files``.

    A package with no valid file is reported and keeps its previous aggregate. If ``study_filter``,
    a scan filter for the files' studies, is given, the merge is incremental: only files not yet
    merged into their aggregate are read from ``rows``. Returns the written aggregates.
    """
    contributing_files = merge.contributions(validated_files)
    if study_filter is not None and store["merged_files"].exists():
        contributing_files, site_rows = _with_reused_rows(
            contributing_files, rows, store, study_filter
        )
    else:
        contributing_files = materialize(contributing_files)
        site_rows = _filter_rows_by_files(contributing_files, rows)
    merged_cubes = (
        cubes.partition_by_package(site_rows).each(cubes.merge_cubes).united()
    )
    aggregates, *_ = run_concurrently(
        store.spark,
        lambda: store["aggregates"].gathered().upsert(merged_cubes),
        lambda: store["rejected_cube_files"].upsert(
            merge.rejections(validated_files), replacing=validated_files
        ),
        lambda: store["failed_packages"].upsert(
            merge.failed_packages(validated_files), replacing=validated_files
        ),
    )
    store["merged_files"].upsert(
        contributing_files.select(*SITE_FILE_KEYS, "file_columns")
    )
    return aggregates


def promote(files: DataFrame, validated_files: DataFrame, store: Store) -> DataFrame:
    """Write the planned post-merge file moves and the updated registry. Returns the moves."""
    outcomes = merge.outcomes(validated_files)
    moves = outcomes.select(
        *SITE_FILE_KEYS,
        stage_key().alias("object_key"),
        "outcome",
        "replaced_by",
        "final_key",
    )
    written_moves, _ = run_concurrently(
        store.spark,
        lambda: store["plans/merge_moves"].overwrite(moves),
        lambda: store["upload_files"].overwrite(merge.registry_after(files, outcomes)),
    )
    return written_moves


def record_merge(
    validated_files: DataFrame, aggregates: DataFrame, store: Store, now: Column
) -> None:
    """Record the column types and totals of written aggregates, and enqueue the audit timestamps."""
    audit_times = {
        "last_data_update": F.when(F.col("data_updated"), now),
        "last_aggregation": F.when(F.col("aggregated"), now),
        "last_error": F.when(F.col("errored"), now),
    }
    aggregate_profiles = profile.describe_aggregates(
        merge.contributions(validated_files), aggregates
    )
    run_concurrently(
        store.spark,
        lambda: store["column_types"].upsert(aggregate_profiles),
        lambda: enqueue_audit_times(
            merge.audit_events(validated_files),
            store,
            keys.package_id(),
            audit_times,
            now,
        ),
    )


def publish_ordered(aggregates: PartitionedGroups, store: Store) -> DataFrame:
    """Write aggregates with ``cnt`` first and in canonical order; read them back with ``row_no``.

    If the input is range-partitioned, files hold consecutive packages, so a lookup scans few files.
    """
    sort_order = cubes.canonical_order()
    sorted_aggregates = aggregates.each(
        lambda df: df.select("cnt", *DIMENSIONS, "site", *PACKAGE_KEYS)
    ).each(
        lambda unsplit_groups: sort_into_runs(
            unsplit_groups, PACKAGE_KEYS, sort_order, whole=True
        ),
        lambda split_groups: sort_into_runs(split_groups, PACKAGE_KEYS, sort_order),
    )
    aggregates_with_id = sorted_aggregates.united().withColumn(
        "package_id", keys.package_id()
    )
    return assign_row_numbers(
        store["ordered_aggregates"].upsert(aggregates_with_id), PACKAGE_KEYS, "row_no"
    )


def read_ordered(store: Store, package_id: str) -> DataFrame:
    """Read the published aggregate for ``package_id``, with a ``row_no`` column."""
    return assign_row_numbers(
        store["ordered_aggregates"].lookup(package_id), PACKAGE_KEYS, "row_no"
    )
