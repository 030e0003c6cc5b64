"""Upload completeness tracking, from unpacking until all outputs are written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions import keys
from tallyhub.functions.times import floor_div, micros_between
from tallyhub.model import SITE_STUDY_VERSION_KEYS
from tallyhub.operators.grouping import flag_matches, skew_join
from tallyhub.operators.locks import with_active_lock
from tallyhub.operators.timeline import flag_event_between, join_next_event

# An output is attributed to an upload if it is written within [0, WINDOW_SECONDS) seconds after it.
WINDOW_SECONDS = 300
WINDOW_MICROS = WINDOW_SECONDS * 1_000_000

UPLOAD_COLUMNS = ["notice_id", "sent_at", *SITE_STUDY_VERSION_KEYS]

LATENCY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def _target_tables(member: Column) -> Column:
    """Return an archive member's target tables as structs of ``data_package`` and ``is_flat``."""
    package = F.substring_index(keys.piece(member, 2), ".", 1).alias("data_package")

    def build_target(is_flat: bool, pattern: str) -> Column:
        is_match = member.contains("__") & member.rlike(pattern)
        return F.when(is_match, F.struct(package, F.lit(is_flat).alias("is_flat")))

    return F.array(
        build_target(False, r"\.(annotated_)?cube\."), build_target(True, r"\.flat\.")
    )


def get_expected_outputs(notices: DataFrame) -> DataFrame:
    """Return one row per upload and expected output, with its ``table_id`` and ``object_key``.

    An upload with no expected outputs has one row with both null. The transformation is stateless,
    so it works on a stream, and redelivered notices produce duplicate rows.
    """
    uploads = notices.filter(F.col("subject") == "unzipped").dropna(
        subset=SITE_STUDY_VERSION_KEYS
    )
    tables = F.array_distinct(
        F.array_compact(F.flatten(F.transform("members", _target_tables)))
    )
    is_flat = F.col("is_flat")
    return uploads.select(*UPLOAD_COLUMNS, F.inline_outer(tables)).select(
        *UPLOAD_COLUMNS,
        keys.table_id(is_flat).alias("table_id"),
        keys.published_key(is_flat).alias("object_key"),
    )


def filter_written_outputs(notices: DataFrame) -> DataFrame:
    return notices.filter(
        (F.col("subject") == "written") & F.col("object_key").isNotNull()
    )


def match_expected_outputs(expected: DataFrame, notices: DataFrame) -> DataFrame:
    """Join each distinct expected output to its first write notice within the window, as ``next``."""
    event_time = F.unix_micros("sent_at").alias("at")
    outputs = (
        filter_written_outputs(notices)
        .groupBy("object_key", event_time)
        .agg(F.min("notice_id").alias("id"))
    )
    return join_next_event(
        expected.distinct().select("*", event_time),
        outputs,
        ["object_key"],
        WINDOW_MICROS,
    )


def progress(matched_outputs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count expected and written outputs per upload, and add its completion time and completing notice."""
    n_expected = F.col("n_expected")
    is_complete = F.col("complete")
    per_upload = matched_outputs.groupBy(*UPLOAD_COLUMNS).agg(
        F.count("object_key").alias("n_expected"),
        F.count("next").alias("n_met"),
        F.max("next").alias("last"),
        *extra_aggs,
    )
    completed_at = F.coalesce(F.timestamp_micros("last.at"), "sent_at")
    return (
        per_upload.withColumn("complete", n_expected == F.col("n_met"))
        .withColumn("completed_at", F.when(is_complete, completed_at))
        .withColumn("trigger_id", F.when(is_complete, F.col("last.id")))
        .drop("last")
    )


def compute_upload_progress(notices: DataFrame) -> DataFrame:
    """Compute the :func:`progress` of every upload in a table of notices."""
    return progress(match_expected_outputs(get_expected_outputs(notices), notices))


def compute_progress_with_new_tables(
    notices: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute each upload's progress along with ``n_new``, its number of unregistered tables."""
    matched_outputs = match_expected_outputs(get_expected_outputs(notices), notices)
    flagged_outputs = flag_matches(matched_outputs, catalog, ["table_id"], "registered")
    is_new = F.col("table_id").isNotNull() & ~F.col("registered")
    return progress(flagged_outputs, F.count_if(is_new).alias("n_new"))


def determine_next_actions(uploads: DataFrame, notices: DataFrame) -> DataFrame:
    """Determine the next action once per completed upload, based on the notice that completed it.

    Registered tables need only a ``cache`` rebuild. New ones need a catalog ``crawl``, unless they
    are ``covered`` by a crawl that started while the completing notice was in flight.
    """
    outputs = filter_written_outputs(notices).withColumnRenamed(
        "notice_id", "trigger_id"
    )
    deliveries = outputs.select("trigger_id", "received_at").distinct()
    completed_uploads = skew_join(
        uploads.dropna(subset="trigger_id"), deliveries, ["trigger_id"]
    )
    crawls = notices.filter(F.col("subject") == "crawl").select(
        F.unix_micros("sent_at").alias("at")
    )
    flagged_uploads = flag_event_between(
        completed_uploads,
        crawls,
        F.unix_micros("completed_at"),
        F.unix_micros("received_at"),
        "covered",
    )
    crawl_action = F.when(F.col("covered"), "covered").otherwise("crawl")
    action = F.when(F.col("n_new") == 0, "cache").otherwise(crawl_action)
    return flagged_uploads.select(
        "notice_id", "trigger_id", "n_new", action.alias("next_action")
    )


def find_unregistered_tables(notices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the upload target tables that are missing from the catalog."""
    expected_outputs = get_expected_outputs(notices).dropna(subset="table_id")
    per_table = expected_outputs.groupBy("table_id").agg(
        F.count_distinct("notice_id").alias("n_uploads"),
        F.min("sent_at").alias("first_sent_at"),
    )
    return per_table.join(catalog, "table_id", "anti")


def compute_latency_quantiles(uploads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate latency quantiles of completed uploads, per site and overall (null site)."""
    latency_ms = floor_div(micros_between("sent_at", "completed_at"), 1000)
    completed = uploads.dropna(subset="trigger_id").select(
        "site", latency_ms.alias("ms")
    )
    summary = completed.rollup("site").agg(
        F.count("*").alias("n_uploads"),
        F.max("ms").alias("max_ms"),
        F.percentile_approx("ms", list(LATENCY_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = [
        F.get("quantiles", i).alias(name) for i, name in enumerate(LATENCY_QUANTILES)
    ]
    return summary.select("site", "n_uploads", "max_ms", *quantiles)


def build_transaction_lifecycle(
    locks: DataFrame, uploads: DataFrame, as_of: Column
) -> DataFrame:
    """Summarize the uploads unpacked under each lock and the lock's outcome at ``as_of``.

    The first upload to complete before the lock expires releases it; otherwise the scheduled cleanup
    does, and the transaction is ``stalled``. ``state`` records how far the transaction progressed.
    """
    per_lock = (
        with_active_lock(uploads, locks, "sent_at")
        .groupBy("lock_id")
        .agg(
            F.count("*").alias("n_uploads"),
            F.min("sent_at").alias("unpacked_at"),
            F.min("completed_at").alias("completed_at"),
            F.sum(F.col("n_expected") - F.col("n_met")).alias("n_missing_outputs"),
        )
    )
    completed_at = F.col("completed_at")
    expires_at = F.col("expires_at")
    completed_in_time = completed_at < expires_at
    is_unexpired = as_of < expires_at
    state = (
        F.when(completed_in_time, "completed")
        .when(is_unexpired, "open")
        .when(completed_at.isNotNull(), "completed_late")
        .when(F.col("unpacked_at").isNotNull(), "outputs_missing")
        .otherwise("never_unpacked")
    )
    transactions = locks.join(per_lock, "lock_id", "left").fillna(
        0, ["n_uploads", "n_missing_outputs"]
    )
    return transactions.withColumns(
        {
            "released_at": F.when(completed_in_time, completed_at).when(
                ~is_unexpired, expires_at
            ),
            "released_by": F.when(completed_in_time, "completion").when(
                ~is_unexpired, "cleanup"
            ),
            "state": state,
            "stalled": ~state.isin("completed", "open"),
        }
    )
