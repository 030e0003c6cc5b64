"""Upload locks: one upload at a time per site and study.

Whether a request acquires a lock depends on every earlier lock for its site and study. Instead of
processing requests sequentially, each candidate is linked to the one that would acquire the next
lock, and the links are resolved by pointer jumping. A chain of n locks takes O(log n) joins, and
no task holds an entire history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions import keys
from tallyhub.functions.times import floor_div
from tallyhub.model import SITE_STUDY_KEYS
from tallyhub.operators.grouping import skew_join
from tallyhub.operators.timeline import join_next_event
from tallyhub.session import materialize

LOCK_TTL_SECONDS = 600
_LOCK_TTL_MICROS = LOCK_TTL_SECONDS * 1_000_000


def validate_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's ``site``, and a ``problem`` code for invalid requests, which cannot acquire or use a lock."""
    validation_error = (
        F.when(F.col("study").isNull() | F.col("filename").isNull(), "malformed")
        .when(F.col("site").isNull(), "unknown_user")
        .when(~keys.is_version_number(F.col("sent_version")), "bad_version")
    )
    requests_with_site = requests.join(
        users.select("user_name", "site"), "user_name", "left"
    )
    return requests_with_site.withColumn("problem", validation_error)


def _link_lock_candidates(valid_requests: DataFrame) -> DataFrame:
    """Link each request that could acquire a lock to the ``successor`` that would acquire the next one.

    A candidate is ``certain`` to acquire its lock if no other precedes it within the lock TTL.
    """
    candidates = (
        valid_requests.filter(F.col("transaction_id").isNull())
        .groupBy(*SITE_STUDY_KEYS, F.unix_micros("requested_at").alias("at"))
        .agg(F.min("request_id").alias("id"))
    )
    request_time = F.col("at")
    opener = F.col("opener")
    next_candidate = F.col("next")
    probes = candidates.select(
        *SITE_STUDY_KEYS,
        F.struct("at", "id").alias("opener"),
        F.explode(
            F.array(
                request_time - _LOCK_TTL_MICROS + 1, request_time + _LOCK_TTL_MICROS
            )
        ).alias("at"),
    )
    return (
        join_next_event(probes, candidates, SITE_STUDY_KEYS, _LOCK_TTL_MICROS)
        .groupBy("opener", *SITE_STUDY_KEYS)
        .agg(
            F.bool_or(next_candidate == opener).alias("certain"),
            F.max(F.when(next_candidate > opener, next_candidate)).alias("successor"),
        )
    )


def derive_locks(valid_requests: DataFrame) -> DataFrame:
    """Return the locks acquired by valid requests, with site, study, ``lock_id``, and start and expiry times."""
    links = materialize(_link_lock_candidates(valid_requests))
    acquired = links.filter("certain").select(*SITE_STUDY_KEYS, "opener")
    unresolved = links.filter(~F.col("certain")).select(
        F.col("opener").alias("successor")
    )
    edges = skew_join(
        links.select("opener", "successor").dropna(), unresolved, ["successor"], "semi"
    )

    while not edges.isEmpty():
        opener_and_successor = F.explode(F.array("opener", "successor")).alias("opener")
        acquired = skew_join(acquired, edges, ["opener"], "left").select(
            *SITE_STUDY_KEYS, opener_and_successor
        )
        acquired = acquired.filter(F.col("opener").isNotNull())
        next_edges = edges.select(
            F.col("opener").alias("successor"), F.col("successor").alias("beyond")
        )
        two_hop_paths = skew_join(edges, next_edges, ["successor"])
        edges = materialize(
            two_hop_paths.select("opener", F.col("beyond").alias("successor"))
        )

    return acquired.select(
        F.col("opener.id").alias("lock_id"),
        *SITE_STUDY_KEYS,
        F.timestamp_micros("opener.at").alias("opened_at"),
        F.timestamp_micros(F.col("opener.at") + _LOCK_TTL_MICROS).alias("expires_at"),
    )


def select_requests_to_replay(
    valid_requests: DataFrame, locks: DataFrame, affected_keys: DataFrame
) -> DataFrame:
    """Select the requests needed to recompute locks expiring after ``since``, given the existing such locks.

    ``affected_keys`` has a ``since`` timestamp for each affected site and study. Replay starts at
    that time, or at the start of the lock that was active then.
    """
    active_locks = skew_join(locks, affected_keys, SITE_STUDY_KEYS).filter(
        "opened_at < since"
    )
    start_times = affected_keys.join(
        active_locks.select(*SITE_STUDY_KEYS, "opened_at"), SITE_STUDY_KEYS, "left"
    )
    start_times = start_times.select(
        *SITE_STUDY_KEYS, F.coalesce("opened_at", "since").alias("since")
    )
    return (
        skew_join(valid_requests, start_times, SITE_STUDY_KEYS)
        .filter("requested_at >= since")
        .drop("since")
    )


def with_active_lock(
    events: DataFrame,
    locks: DataFrame,
    time_column: str,
    tiebreaker: Column | None = None,
) -> DataFrame:
    """Add the ``lock_id`` active for each event's site and study at ``time_column``, or null if none is.

    ``tiebreaker`` is the id that orders an event against a lock acquired at the same time. Each
    TTL-sized time bucket overlaps at most two locks, so the join output is linear in the event count.
    """

    def get_bucket(name: str) -> Column:
        return floor_div(F.unix_micros(name), _LOCK_TTL_MICROS)

    bucketed_locks = locks.select(
        *SITE_STUDY_KEYS,
        F.explode(F.array(get_bucket("opened_at"), get_bucket("expires_at"))).alias(
            "bucket"
        ),
        F.struct("opened_at", "lock_id", "expires_at").alias("lock"),
    )
    locks_by_bucket = bucketed_locks.groupBy(*SITE_STUDY_KEYS, "bucket").agg(
        F.collect_list("lock").alias("locks")
    )

    def is_active(lock: Column) -> Column:
        event_time = F.col(time_column)
        passes_tiebreak = (
            F.lit(True) if tiebreaker is None else tiebreaker >= lock["lock_id"]
        )
        has_started = (event_time > lock["opened_at"]) | (
            (event_time == lock["opened_at"]) & passes_tiebreak
        )
        return has_started & (event_time < lock["expires_at"])

    bucketed_events = events.withColumn("bucket", get_bucket(time_column))
    lock_id = F.get(F.filter("locks", is_active), 0)["lock_id"].alias("lock_id")
    return skew_join(
        bucketed_events, locks_by_bucket, [*SITE_STUDY_KEYS, "bucket"], "left"
    ).select(*events.columns, lock_id)


def resolve_request_statuses(
    validated_requests: DataFrame, locks: DataFrame
) -> DataFrame:
    """Return each request's ``status``, plus the ``lock_id`` and ``staging_key`` of granted requests."""
    lock_id = F.col("lock_id")
    status = F.coalesce(
        "problem",
        F.when(lock_id == F.col("request_id"), "opened")
        .when(lock_id == F.col("transaction_id"), "continued")
        .otherwise("refused"),
    )
    is_granted = status.isin("opened", "continued")
    version = keys.pad_version(F.col("sent_version"))
    staging_key = keys.object_key("upload_staging", study_version=version)
    return with_active_lock(
        validated_requests, locks, "requested_at", F.col("request_id")
    ).select(
        "request_id",
        "site",
        status.alias("status"),
        F.when(is_granted, lock_id).alias("lock_id"),
        F.when(is_granted, staging_key).alias("staging_key"),
    )


def lock_usage(valid_requests: DataFrame) -> DataFrame:
    """Return each acquired lock with counts of the subsequent requests it allowed and refused."""
    requests_with_lock = with_active_lock(
        valid_requests,
        derive_locks(valid_requests),
        "requested_at",
        F.col("request_id"),
    )
    opened_at = F.min("requested_at")
    n_continued = F.count_if(F.col("transaction_id") == F.col("lock_id"))
    return (
        requests_with_lock.dropna(subset="lock_id")
        .groupBy("lock_id", *SITE_STUDY_KEYS)
        .agg(
            opened_at.alias("opened_at"),
            F.timestamp_micros(F.unix_micros(opened_at) + _LOCK_TTL_MICROS).alias(
                "expires_at"
            ),
            n_continued.alias("n_continued"),
            (F.count("*") - 1 - n_continued).alias("n_refused"),
        )
    )
