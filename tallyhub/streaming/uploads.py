"""Streaming queries for upload locks, routing, output matching and completion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhub.functions.times import floor_div, micros_between
from tallyhub.model import SITE_STUDY_KEYS
from tallyhub.operators import completeness, locks, routing
from tallyhub.operators.completeness import WINDOW_MICROS, WINDOW_SECONDS
from tallyhub.operators.grouping import build_pushdown_filter, skew_join
from tallyhub.session import materialize
from tallyhub.sinks.store import Store
from tallyhub.sources.tables import load_table
from tallyhub.streaming.runner import (
    run_available_now,
    run_available_now_stateful,
    for_each_batch,
    read_log,
    read_stream,
    create_log_writer,
)

__all__ = [
    "stream_upload_locks",
    "stream_route_uploads",
    "stream_upload_outputs",
    "stream_first_completions",
]


def _update_locks(valid: DataFrame, store: Store) -> None:
    """Recompute the locks that new requests can affect.

    For each site and study, these are the locks that expire after its earliest new request.
    """
    request_log = store["valid_requests"]
    usage_table = store["lock_usage"]
    requests = request_log.append(valid)
    affected_locks = None
    if usage_table.exists():
        affected_keys = materialize(
            requests.groupBy(*SITE_STUDY_KEYS).agg(F.min("requested_at").alias("since"))
        )
        # The study and time bounds only prune the scans; they do not change the result.
        study_filter = build_pushdown_filter(affected_keys, "study")
        min_requested_at = _micros_to_timestamp(
            affected_keys.agg(F.min(F.unix_micros("since"))).first()[0]
        )
        lock_ttl = F.expr(f"INTERVAL {locks.LOCK_TTL_SECONDS} SECONDS")

        recent_locks = usage_table.read().filter(
            study_filter & (F.col("expires_at") > min_requested_at)
        )
        affected_locks = (
            skew_join(recent_locks, affected_keys, SITE_STUDY_KEYS)
            .filter("expires_at > since")
            .drop("since")
        )
        history = request_log.read().filter(
            study_filter & (F.col("requested_at") > min_requested_at - lock_ttl)
        )
        requests = locks.select_requests_to_replay(
            history, affected_locks, affected_keys
        )
    usage_table.upsert(
        locks.lock_usage(materialize(requests.distinct())), replacing=affected_locks
    )


def _micros_to_timestamp(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def maintain_locks(
    requests: DataFrame, users: DataFrame, store: Store
) -> DataStreamWriter:
    """Incrementally update ``lock_usage``. Locks expire by request time, not processing time.

    Valid requests are retained because a late one can change every later lock for its site and study.
    """
    valid_requests = locks.validate_requests(requests, users).filter(
        F.col("problem").isNull()
    )
    return for_each_batch(valid_requests, store, "locks", _update_locks)


def stream_upload_locks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Grant, deny and expire upload locks as requests arrive, and return all granted locks."""
    store = Store(spark, store_dir)
    requests = read_stream(store, data_dir, "upload_requests")
    run_available_now(
        maintain_locks(requests, load_table(spark, data_dir, "site_users"), store)
    )
    return store["lock_usage"].read()


def stream_route_uploads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Log each uploaded file's kind and target as it arrives, and return traffic by site."""
    store = Store(spark, store_dir)
    routed = routing.route(read_stream(store, data_dir, "bucket_objects"))
    run_available_now(create_log_writer(routed, store, "routing"))
    return routing.traffic(read_log(routed, store, "routing"))


def match_outputs(notices: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Join uploads to outputs written in the next five minutes, regardless of arrival order.

    The join key includes a time bucket, which reduces state skew for frequently rewritten objects
    and compares each upload only with outputs close in time. State is retained indefinitely unless
    ``max_lateness`` sets a watermark delay, such as ``"2 days"``.
    """
    if max_lateness is not None:
        notices = notices.withWatermark("sent_at", max_lateness)

    def time_bucket(timestamp_col: str) -> Column:
        return floor_div(F.unix_micros(timestamp_col), WINDOW_MICROS)

    def get_deduplicated_notices(subject: str) -> DataFrame:
        return notices.filter(F.col("subject") == subject).dropDuplicates(
            ["notice_id", "sent_at"]
        )

    uploads = completeness.get_expected_outputs(
        get_deduplicated_notices("unzipped")
    ).select(
        F.col("notice_id").alias("upload_id"),
        F.col("sent_at").alias("began_at"),
        "object_key",
        F.explode(F.array(time_bucket("sent_at"), time_bucket("sent_at") + 1)).alias(
            "bucket"
        ),
    )
    outputs = get_deduplicated_notices("written").select(
        F.col("notice_id").alias("output_id"),
        F.col("sent_at").alias("written_at"),
        "object_key",
        time_bucket("sent_at").alias("bucket"),
    )
    began_at = F.col("began_at")
    written_at = F.col("written_at")
    deadline = began_at + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")
    delay_ms = floor_div(micros_between(began_at, written_at), 1000)
    return (
        uploads.join(outputs, ["object_key", "bucket"])
        .filter((written_at >= began_at) & (written_at < deadline))
        .select("upload_id", "output_id", "object_key", delay_ms.alias("delay_ms"))
    )


def stream_upload_outputs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    max_lateness: str | None = None,
) -> DataFrame:
    """Match written outputs to the uploads that expect them, logging each match exactly once."""
    store = Store(spark, store_dir)
    matches = match_outputs(
        read_stream(store, data_dir, "upload_notices"), max_lateness
    )
    run_available_now_stateful(create_log_writer(matches, store, "outputs"), spark)
    return read_log(matches, store, "outputs")


def _announce_completions(batch: DataFrame, store: Store) -> None:
    """Append an announcement for each upload completed by this micro-batch.

    Earlier notices are reprocessed only for the affected objects and five-minute buckets.
    """
    notice_log = store["notice_log"]
    announcements = store["completion_announcements"]
    bucket = floor_div(F.unix_micros("sent_at"), WINDOW_MICROS)
    new_notices = notice_log.append(batch.withColumn("bucket", bucket))
    buckets = new_notices.select(
        F.explode(F.sequence(bucket - 1, bucket + 1)).alias("bucket")
    )
    candidate_notices = materialize(notice_log.read(among=buckets))

    expected = completeness.get_expected_outputs(candidate_notices)
    output_keys = (
        completeness.filter_written_outputs(new_notices).select("object_key").distinct()
    )
    affected_ids = expected.join(output_keys, "object_key", "semi").select("notice_id")
    affected_ids = affected_ids.union(new_notices.select("notice_id"))
    if announcements.exists():
        affected_ids = affected_ids.join(
            announcements.read(among=buckets), "notice_id", "anti"
        )
    expected = expected.join(affected_ids.distinct(), "notice_id", "semi")
    matching_notices = skew_join(
        candidate_notices,
        expected.select("object_key").distinct(),
        ["object_key"],
        "semi",
    )

    uploads = completeness.progress(
        completeness.match_expected_outputs(expected, matching_notices)
    )
    completed = uploads.dropna(subset="trigger_id").withColumn("bucket", bucket)
    announcements.append(
        completed.select(*completeness.UPLOAD_COLUMNS, "n_expected", "bucket")
    )


def maintain_announcements(notices: DataFrame, store: Store) -> DataStreamWriter:
    """Append an upload to ``completion_announcements`` once its last expected output arrives."""
    return for_each_batch(notices, store, "completions", _announce_completions)


def stream_first_completions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Announce each upload's completion exactly once, regardless of later notices."""
    store = Store(spark, store_dir)
    run_available_now(
        maintain_announcements(read_stream(store, data_dir, "upload_notices"), store)
    )
    return store["completion_announcements"].read().drop("sent_at", "bucket")
