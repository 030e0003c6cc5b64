"""Jobs that track uploads until their outputs are written."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.functions.times import timestamp_or_now
from tallyhub.operators import completeness, locks
from tallyhub.plans.intake import load_validated_requests
from tallyhub.session import materialize
from tallyhub.sinks.store import Store
from tallyhub.sources.tables import load_table

__all__ = [
    "upload_completeness",
    "finish_uploads",
    "unregistered_upload_tables",
    "upload_latency_quantiles",
    "upload_transaction_lifecycle",
]


def upload_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each upload's aggregates and flat tables were all written within five minutes."""
    uploads = completeness.compute_upload_progress(
        load_table(spark, data_dir, "upload_notices")
    )
    return uploads.select(
        "notice_id", "n_expected", "n_met", "complete", "completed_at"
    )


def finish_uploads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Decide once per completed upload whether the catalog or only the listings need a refresh.

    Writes the refresh requests and then closes the uploads' transactions. Incomplete uploads stay
    open, and closed transactions are never updated.
    """
    store = Store(spark, store_dir)
    notices = load_table(spark, data_dir, "upload_notices")
    catalog = load_table(spark, data_dir, "catalog_tables")
    uploads = materialize(
        completeness.compute_progress_with_new_tables(notices, catalog)
    )
    actions = materialize(completeness.determine_next_actions(uploads, notices))

    requests_table = store["refresh_requests"]
    transactions_table = store["upload_transactions"]
    requests = actions.filter(F.col("next_action") != "covered")
    if requests_table.exists():
        requests = requests.join(requests_table.read(), "notice_id", "anti")
    if transactions_table.exists():
        closed = transactions_table.read().filter(F.col("state") == "closed")
        requests, uploads = (
            df.join(closed, "notice_id", "anti") for df in (requests, uploads)
        )
    requests_table.append(requests)
    state = F.when(F.col("complete"), "closed").otherwise("open")
    transactions_table.upsert(uploads.withColumn("state", state).drop("complete"))
    return actions


def unregistered_upload_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads' target tables that are not yet registered in the catalog."""
    return completeness.find_unregistered_tables(
        load_table(spark, data_dir, "upload_notices"),
        load_table(spark, data_dir, "catalog_tables"),
    )


def upload_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upload completion latency (median, p90, p99 and maximum) per site and overall."""
    uploads = completeness.compute_upload_progress(
        load_table(spark, data_dir, "upload_notices")
    )
    return completeness.compute_latency_quantiles(uploads)


def upload_transaction_lifecycle(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Track each upload transaction from lock acquisition to release, and flag the stalled ones.

    ``state`` is completed, open (at ``as_of``, by default now), completed_late, outputs_missing
    or never_unpacked. The last three were released by the scheduled cleanup and count as stalled.
    """
    valid_requests = load_validated_requests(spark, data_dir).filter(
        F.col("problem").isNull()
    )
    lock_usage = locks.lock_usage(valid_requests)
    uploads = completeness.compute_upload_progress(
        load_table(spark, data_dir, "upload_notices")
    )
    return completeness.build_transaction_lifecycle(
        lock_usage, uploads, timestamp_or_now(as_of)
    )
