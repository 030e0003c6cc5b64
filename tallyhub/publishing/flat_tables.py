"""Publish each site's current flat tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.model import SITE_PACKAGE_KEYS
from tallyhub.operators import flat, profile
from tallyhub.operators.grouping import build_pushdown_filter, skew_join
from tallyhub.session import materialize, run_concurrently
from tallyhub.sinks.store import Store


def read_archived_files(store: Store) -> DataFrame:
    """Return the superseded flat files with their table keys and ``archive_key``."""
    header_rows = store["archived_flat_rows"].read().filter(F.col("row_no").isNull())
    return header_rows.select("file_id", *SITE_PACKAGE_KEYS, "archive_key")


def _archive_superseded_files(
    files: DataFrame, current_files: DataFrame, rows: DataFrame, store: Store
) -> None:
    """Archive each newly superseded file as a header row (null ``row_no``) followed by its data rows."""
    archive = store["archived_flat_rows"]
    superseded_files = flat.get_superseded_files(files, current_files)
    if archive.exists():
        superseded_files = materialize(
            superseded_files.join(read_archived_files(store), "file_id", "anti")
        )
        rows = rows.filter(build_pushdown_filter(superseded_files, "file_id"))
    superseded_rows = skew_join(rows, superseded_files, ["file_id"])
    archive.append(
        superseded_rows.unionByName(superseded_files, allowMissingColumns=True)
    )


def publish_flat_files(
    files: DataFrame, rows: DataFrame, store: Store, now: Column
) -> None:
    """Publish the current file of each table. ``files`` must include every file of those tables.

    Only tables whose current file has changed are read and rewritten. The registry is written last,
    so a table is considered published only after its rows and column types are committed.
    """
    current_files = flat.select_current_files(files)
    changed_files, changed_rows = current_files, rows
    if (registry := store["flat_tables"]).exists():
        changed_files = materialize(
            current_files.join(registry.read(among=files), "file_id", "anti")
        )
        changed_rows = rows.filter(build_pushdown_filter(changed_files, "file_id"))
    changed_files = materialize(flat.with_row_counts(changed_files, changed_rows))
    new_rows = flat.get_current_rows(changed_files, changed_rows)
    column_profiles = profile.describe_flat_tables(changed_files, new_rows)
    run_concurrently(
        store.spark,
        lambda: store["flat_table_rows"].upsert(new_rows, replacing=changed_files),
        lambda: store["column_types"].upsert(column_profiles, replacing=changed_files),
        lambda: _archive_superseded_files(files, current_files, rows, store),
    )
    store["flat_tables"].upsert(changed_files.withColumn("updated_at", now))
