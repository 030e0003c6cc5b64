"""Storage layouts and upsert keys for every table that jobs write to a store."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from tallyhub.model import PACKAGE_KEYS, SITE_PACKAGE_KEYS, STUDY_VERSION_KEYS


class TableLayout(NamedTuple):
    """Physical storage layout of a table.

    Files are sorted by ``key`` and then ``order``, so key lookups can use Parquet statistics.
    A ``unique`` table has one row per key, which makes its revisions cheaper to reconcile.
    A ``sharded`` table is also hash-partitioned into directories by key. This scales better than
    one directory per package: most packages are tiny, and their number grows with the data.
    A ``presorted`` table is written with its input's existing sort order and partitioning.
    ``gathered`` means rows are already partitioned by key, so sharding needs no extra shuffle.
    """

    key: Sequence[str] = ()
    order: Sequence[str] = ()
    unique: bool = False
    sharded: bool = False
    presorted: bool = False
    format: str = "parquet"
    gathered: bool = False


_STUDY_PERIOD_KEY = [*STUDY_VERSION_KEYS, "site"]

STORED_TABLES = {
    # Upload requests and transactions
    "rejected_requests": TableLayout(),
    "upload_locks": TableLayout(),
    "valid_requests": TableLayout(["study", "site"], order=["requested_at"]),
    "lock_usage": TableLayout(["study", "expires_at", "lock_id"], unique=True),
    "expected_files": TableLayout(["study", "site"], unique=True),
    "upload_transactions": TableLayout(["notice_id"], unique=True),
    "refresh_requests": TableLayout(["notice_id"]),
    "notice_log": TableLayout(["bucket"]),
    "completion_announcements": TableLayout(["bucket"]),
    # Archive extraction and routing
    "uploaded_members": TableLayout(["upload_key"], order=["piece"]),
    "kept_archives": TableLayout(["archive_id"]),
    "rejected_archives": TableLayout(["archive_id"]),
    "unroutable_uploads": TableLayout(),
    # Cubes and flat tables
    "cube_files": TableLayout(PACKAGE_KEYS),
    "rejected_cube_files": TableLayout(PACKAGE_KEYS),
    "failed_packages": TableLayout(PACKAGE_KEYS, unique=True),
    "merged_files": TableLayout(PACKAGE_KEYS),
    "withdrawn_files": TableLayout(PACKAGE_KEYS),
    "remaining_files": TableLayout(PACKAGE_KEYS),
    "site_cubes": TableLayout(["site"]),
    "order_aggregate": TableLayout(),
    "aggregates": TableLayout(PACKAGE_KEYS, sharded=True),
    "ordered_aggregates": TableLayout(["package_id"], order=["place"], presorted=True),
    "aggregate_files": TableLayout(PACKAGE_KEYS),
    "flat_files": TableLayout(SITE_PACKAGE_KEYS),
    "flat_tables": TableLayout(SITE_PACKAGE_KEYS, unique=True),
    "flat_table_rows": TableLayout(SITE_PACKAGE_KEYS, order=["row_no"], sharded=True),
    "archived_flat_rows": TableLayout(["file_id"], order=["row_no"]),
    "column_types": TableLayout(["table_id"]),
    # Studies
    "manifest_log": TableLayout(STUDY_VERSION_KEYS),
    "manifests": TableLayout(STUDY_VERSION_KEYS, unique=True),
    "manifest_files": TableLayout(["file_name"]),
    "rejected_manifests": TableLayout(STUDY_VERSION_KEYS),
    "date_files": TableLayout(_STUDY_PERIOD_KEY),
    "study_periods": TableLayout(_STUDY_PERIOD_KEY, unique=True),
    # Metadata documents
    "applied_messages": TableLayout(["message_seq"]),
    "unreadable_messages": TableLayout(["message_seq"]),
    "document_nodes": TableLayout(["doc_key", "path"], unique=True),
    "documents": TableLayout(["file_name"]),
    "transaction_entries": TableLayout(
        ["study", "site", "data_package", "entry_id"], unique=True
    ),
    "study_period_entries": TableLayout(_STUDY_PERIOD_KEY, unique=True),
    "column_type_entries": TableLayout(["study", "package_name", "table_id"]),
    # Dashboard listings, charts and downloads
    "cache/data_packages": TableLayout(["table_id"], format="json"),
    "cache/studies": TableLayout(STUDY_VERSION_KEYS),
    "cache/charts": TableLayout(format="json"),
    "cache/plain_charts": TableLayout(format="json"),
    "cache/stratified_charts": TableLayout(format="json"),
    "refused_chart_requests": TableLayout(),
    "temp/aggregate_csv": TableLayout(["file_name"]),
    "temp/flat_tsv": TableLayout(["file_name"]),
    "temp/flat_json": TableLayout(["file_name"]),
    "temp/downloads": TableLayout(["file_name"]),
    "temp/study_zips": TableLayout(["study"]),
    # Archive intake, where each package has its own schema
    "intake/members": TableLayout(STUDY_VERSION_KEYS, sharded=True),
    "intake/rejected_members": TableLayout(STUDY_VERSION_KEYS),
    "intake/withdrawn_members": TableLayout(STUDY_VERSION_KEYS),
    "intake/aggregates": TableLayout(PACKAGE_KEYS, sharded=True),
    "intake/flat_rows": TableLayout(SITE_PACKAGE_KEYS, order=["row_no"], sharded=True),
    "intake/packages": TableLayout(SITE_PACKAGE_KEYS, unique=True),
    "intake/table_files": TableLayout(["table_id"]),
    # Object move, copy and delete plans, executed separately
    "plans/upload_moves": TableLayout(),
    "plans/merge_moves": TableLayout(),
    "plans/version_moves": TableLayout(),
    "plans/folder_moves": TableLayout(),
    "plans/reprocess_copies": TableLayout(),
    "plans/superseded_date_files": TableLayout(),
    "plans/aggregate_deletions": TableLayout(),
    "plans/site_metadata_deletions": TableLayout(),
    "plans/expired_exports": TableLayout(),
    "plans/csv_deletions": TableLayout(),
    # Imported and updated input tables for downstream jobs
    "site_users": TableLayout(),
    "upload_archives": TableLayout(),
    "manifest_uploads": TableLayout(),
    "cube_rows": TableLayout(),
    "flat_rows": TableLayout(),
    "bucket_objects": TableLayout(),
    "catalog_tables": TableLayout(),
    "upload_files": TableLayout(),
    "metadata_messages": TableLayout(["doc_key", "topic"], unique=True),
}
