"""Withdraw a site's cubes from all of a store's published outputs.

Other sites' current contributions are preserved, so superseded or rejected files are not restored.
Derived outputs are updated before the aggregate itself. An interrupted run can therefore still
find the site's rows on retry, and rerunning a completed withdrawal is a no-op.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.functions import keys
from tallyhub.functions.times import timestamp_or_now
from tallyhub.model import CUBE_STAGES, PACKAGE_KEYS, SITE_FILE_KEYS, SITE_PACKAGE_KEYS
from tallyhub.operators import cubes, members, packages, profile
from tallyhub.operators.downloads import FORMATS
from tallyhub.operators.exports import CSV_FILE_NAME
from tallyhub.operators.grouping import materialize_join_keys, skew_join
from tallyhub.operators.registry import filter_by_values
from tallyhub.publishing import listings
from tallyhub.publishing.aggregates import publish_ordered
from tallyhub.publishing.intake import write_table_files
from tallyhub.session import materialize, run_concurrently
from tallyhub.sinks.store import Store
from tallyhub.sources.published import load_accepted_files, load_accepted_rows
from tallyhub.sources.tables import has_table, load_table, exclude_withdrawn


class WithdrawalScope(NamedTuple):
    """The site whose cubes are withdrawn, optionally restricted by study and version."""

    site: str
    study: str | None = None
    study_version: str | None = None

    def own(self, df: DataFrame) -> DataFrame:
        return filter_by_values(df, **self._asdict())

    def others(self, df: DataFrame) -> DataFrame:
        return self._replace(site=None).own(df).filter(F.col("site") != self.site)


def withdraw_merged(
    data_dir: str, store: Store, scope: WithdrawalScope, dry_run: bool
) -> DataFrame:
    """Recompute the affected ten-dimension aggregates without the site and return them."""
    accepted_rows = load_accepted_rows(store.spark, data_dir, store)
    affected_keys = materialize(
        scope.own(accepted_rows).select(*PACKAGE_KEYS).distinct()
    )
    remaining_rows = skew_join(
        scope.others(accepted_rows),
        materialize_join_keys(affected_keys),
        PACKAGE_KEYS,
        "semi",
    )
    recomputed = (
        cubes.partition_by_package(remaining_rows).each(cubes.merge_cubes).united()
    )
    if dry_run:
        return recomputed

    if not affected_keys.isEmpty():
        recomputed = materialize(recomputed)
        files = load_accepted_files(store.spark, data_dir, store).join(
            affected_keys, PACKAGE_KEYS, "semi"
        )
        column_profiles = profile.describe_aggregates(scope.others(files), recomputed)
        _propagate_withdrawal(affected_keys, recomputed, column_profiles, store)
        if store["ordered_aggregates"].exists():
            store["ordered_aggregates"].delete(
                affected_keys.withColumn("package_id", keys.package_id())
            )
            publish_ordered(cubes.partition_by_package(recomputed, ranged=True), store)
        store["aggregates"].gathered().upsert(recomputed, replacing=affected_keys)
        # Left join so that packages with no known files are still marked as merged.
        store["merged_files"].upsert(affected_keys.join(files, PACKAGE_KEYS, "left"))
    _record_withdrawn_files(data_dir, store, scope)
    return recomputed


def _record_withdrawn_files(
    data_dir: str, store: Store, scope: WithdrawalScope
) -> None:
    """Mark the site's files as withdrawn to exclude them from future merges into this store."""
    sources = [
        store[name].read()
        for name in ("merged_files", "cube_files")
        if store[name].exists()
    ]
    sources += [
        load_table(store.spark, data_dir, name).filter(F.col("stage").isin(CUBE_STAGES))
        for name in ("upload_files", "cube_rows")
        if has_table(store.spark, data_dir, name)
    ]
    if store["plans/merge_moves"].exists():
        sources.append(store["plans/merge_moves"].read())
    if sources:
        files = reduce(DataFrame.union, [df.select(*SITE_FILE_KEYS) for df in sources])
        files = materialize(files.dropna().distinct())
        store["withdrawn_files"].append(exclude_withdrawn(scope.own(files), store))
        store["remaining_files"].overwrite(exclude_withdrawn(files, store))


def withdraw_uploaded(store: Store, scope: WithdrawalScope, dry_run: bool) -> DataFrame:
    """Recompute the affected archive intake aggregates without the site and return them."""
    aggregate_table = store["intake/aggregates"]
    package_table = store["intake/packages"]
    affected_keys = materialize(
        scope.own(aggregate_table.read()).select(*PACKAGE_KEYS).distinct()
    )
    recomputed = cubes.merge_cubes(
        scope.others(aggregate_table.read(among=affected_keys)), ["columns", "values"]
    )
    if dry_run or affected_keys.isEmpty():
        return recomputed

    withdrawn_members = scope.own(store["intake/members"].read()).filter(
        "is_last AND kind = 'cube'"
    )
    recomputed, _ = run_concurrently(
        store.spark,
        lambda: materialize(recomputed),
        lambda: store["intake/withdrawn_members"].append(
            withdrawn_members[[*PACKAGE_KEYS, *members.MEMBER]]
        ),
    )
    totals = packages.totals(recomputed).select(*PACKAGE_KEYS, "total", "n_sites")
    old_tables = packages.filter_cube_tables(package_table.read()).join(
        affected_keys, PACKAGE_KEYS, "semi"
    )
    new_tables = materialize(
        old_tables.drop("total", "n_sites").join(totals, PACKAGE_KEYS)[
            old_tables.columns
        ]
    )
    _propagate_withdrawal(
        affected_keys,
        new_tables,
        packages.profile_tables(new_tables, recomputed),
        store,
    )
    if store["intake/table_files"].exists():
        store["intake/table_files"].delete(packages.with_table_identifiers(old_tables))
        write_table_files(new_tables, recomputed, None, store)
    package_table.upsert(new_tables, replacing=old_tables.select(*SITE_PACKAGE_KEYS))
    aggregate_table.upsert(recomputed, replacing=affected_keys)
    return recomputed


def _propagate_withdrawal(
    affected_keys: DataFrame,
    remaining: DataFrame,
    column_profiles: DataFrame,
    store: Store,
) -> None:
    """Update column metadata and the package listing, and delete the affected packages' exports."""
    tables = profile.with_table_columns(
        affected_keys.withColumn("site", F.lit("")), F.lit(False)
    )
    column_profiles = store["column_types"].upsert(column_profiles)
    listings.unlist_tables(
        materialize(
            tables.join(remaining[PACKAGE_KEYS].distinct(), PACKAGE_KEYS, "anti")
        ),
        store,
    )
    listing = store["cache/data_packages"]
    if listing.exists() or store["document_nodes"].exists():
        listings.record_columns(column_profiles, store, timestamp_or_now())
    if listing.exists():
        listings.list_tables(tables.join(listing.read(), "table_id", "semi"), store)

    download_name = keys.format_template("{data_key}.{ending}").alias("file_name")
    extensions = F.explode(F.lit(FORMATS))
    store["temp/downloads"].delete(
        tables.withColumn("ending", extensions).select(download_name)
    )
    store["temp/aggregate_csv"].delete(
        affected_keys.select(keys.format_template(CSV_FILE_NAME).alias("file_name"))
    )
    store["temp/study_zips"].delete(affected_keys)
    store["aggregate_files"].delete(affected_keys)
