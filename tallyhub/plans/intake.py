"""Jobs that ingest uploads: locking, extraction, routing and end-to-end aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.functions import keys
from tallyhub.functions.times import format_iso_timestamp, timestamp_or_now
from tallyhub.model import SITE_STUDY_KEYS
from tallyhub.operators import documents as docs
from tallyhub.operators import entries, locks, members, packages, routing
from tallyhub.operators.grouping import get_latest_per_key
from tallyhub.publishing.documents import read_nodes
from tallyhub.publishing.intake import LOGGED_TIMES, ingest
from tallyhub.publishing.outbox import enqueue_audit_times
from tallyhub.session import materialize, run_concurrently
from tallyhub.sinks.store import Store
from tallyhub.sources.tables import load_table, repartition_scan

__all__ = [
    "grant_upload_requests",
    "unzip_uploads",
    "expected_upload_files",
    "route_uploads",
    "upload_audit_entries",
    "ingest_archives_to_aggregates",
    "chart_uploaded_packages",
    "intake_to_upload_log",
]


def load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return locks.validate_requests(
        load_table(spark, data_dir, "upload_requests"),
        load_table(spark, data_dir, "site_users"),
    )


def grant_upload_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Grant or reject each upload request, allowing one upload at a time per site and study.

    A valid request acquires a ten-minute lock, continues under the active lock, or is refused.
    Writes the locks, and the rejected requests with their reasons.
    """
    store = Store(spark, store_dir)
    requests = load_validated_requests(spark, data_dir)
    valid_requests = requests.filter(F.col("problem").isNull())
    acquired_locks = store["upload_locks"].overwrite(locks.derive_locks(valid_requests))
    decisions = materialize(locks.resolve_request_statuses(requests, acquired_locks))
    rejected = decisions.filter(F.col("lock_id").isNull())
    store["rejected_requests"].overwrite(
        rejected.select("request_id", "site", F.col("status").alias("reason"))
    )
    return decisions


def _store_latest_members(extracted: DataFrame, store: Store) -> None:
    """Upsert the latest member for each upload key. Deduplication does not read file contents."""
    members_table = store["uploaded_members"]
    metadata_columns = ["upload_key", *members.ARRIVAL]
    candidates = extracted.filter("is_last").select(
        *metadata_columns, F.lit(False).alias("is_stored")
    )
    if members_table.exists():
        candidates = candidates.union(
            members_table.read().select(*metadata_columns, F.lit(True))
        )
    latest = get_latest_per_key(
        candidates, ["upload_key"], [*members.ARRIVAL, "is_stored"]
    )
    updates = extracted.join(latest.filter(~F.col("is_stored")), members.MEMBER, "semi")
    members_table.upsert(
        updates.select(*metadata_columns, "sha256", "piece", "content")
    )


def _store_archives(archives: DataFrame, store: Store) -> None:
    archives_table = store["kept_archives"]
    if archives_table.exists():
        archives = archives.join(archives_table.read(), "archive_id", "anti")
    timestamped_id = keys.format_template(
        "{time}_{archive_id}", time=format_iso_timestamp("uploaded_at")
    )
    archive_key = keys.archived_zip_key(timestamped_id).alias("archive_key")
    archives_table.append(archives.select("archive_id", archive_key, "zip_bytes"))


def unzip_uploads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Extract archives into one file per member, and list the members with size and checksum.

    Stores the contents in numbered chunks, using the latest archive for each upload key.
    Line-level files are measured but not stored. Retains the extracted archives, and quarantines
    those that cannot be fully extracted.
    """
    store = Store(spark, store_dir)
    archives = load_table(spark, data_dir, "upload_archives")
    extracted = materialize(members.unpack_to_keys(repartition_scan(archives)))
    status = F.col("status")
    unreadable = extracted.filter(status == "unreadable").select(
        "archive_id", status.alias("reason")
    )
    run_concurrently(
        spark,
        lambda: _store_latest_members(extracted.dropna(subset="content"), store),
        lambda: _store_archives(archives.join(unreadable, "archive_id", "anti"), store),
        lambda: store["rejected_archives"].upsert(
            archives.join(unreadable, "archive_id")
        ),
    )
    return extracted.filter("is_last").select(
        *members.MEMBER, "status", "data_package", "upload_key", "size_bytes", "sha256"
    )


def expected_upload_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Record the files of each kind contained in the latest archive per site and study."""
    archives = load_table(spark, data_dir, "upload_archives")
    expected = members.expected_files(repartition_scan(archives))
    expected_table = Store(spark, store_dir)["expected_files"]
    if expected_table.exists():
        candidates = expected.unionByName(expected_table.read(among=archives))
        expected = get_latest_per_key(
            candidates, SITE_STUDY_KEYS, ["uploaded_at", "archive_id"]
        )
    return expected_table.upsert(expected).drop("uploaded_at")


def route_uploads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify each pending upload and assign its target key in the stage that processes it.

    Writes the plan of moves and deletions, records keys that match no known layout, and enqueues
    each package's upload and error timestamps for the upload log.
    """
    store = Store(spark, store_dir)
    objects = load_table(spark, data_dir, "bucket_objects")
    routed = routing.route(objects)
    uploads = routing.audit(
        routed.withColumn("is_flat", F.col("kind") == "flat"), "is_flat"
    )
    timestamps = {name: F.col(name) for name in ("last_upload", "last_error")}
    plan, *_ = run_concurrently(
        spark,
        lambda: store["plans/upload_moves"].overwrite(routing.move_plan(routed)),
        lambda: store["unroutable_uploads"].overwrite(routing.unroutable(objects)),
        lambda: enqueue_audit_times(
            uploads,
            store,
            keys.table_id(F.col("is_flat")),
            timestamps,
            timestamp_or_now(),
        ),
    )
    return plan.drop("action")


def upload_audit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last upload and error timestamps per site and package, from pending uploads."""
    return routing.audit(routing.route(load_table(spark, data_dir, "bucket_objects")))


def ingest_archives_to_aggregates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the uploaded archives end to end and return a cell-level report of the merged cubes.

    Also publishes flat tables, study periods, manifests, column types and the upload log. The
    package listing is published last.
    """
    store = Store(spark, store_dir)
    ingest(load_table(spark, data_dir, "upload_archives"), store)
    return packages.build_cell_report(store["intake/aggregates"].read())


def chart_uploaded_packages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the uploaded archives and chart each column of each package, regardless of schema."""
    store = Store(spark, store_dir)
    ingest(load_table(spark, data_dir, "upload_archives"), store)
    return packages.build_column_charts(
        store["intake/packages"].read(), store["intake/aggregates"].read()
    )


def intake_to_upload_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the archives and return the stored upload log's timestamps per site and table."""
    store = Store(spark, store_dir)
    ingest(load_table(spark, data_dir, "upload_archives"), store)
    log_entries = entries.build_entries(
        read_nodes(store, docs.TRANSACTIONS), entries.TRANSACTION
    )
    return entries.select_typed_entries(log_entries).select(
        *entries.TRANSACTION.levels, *LOGGED_TIMES
    )
