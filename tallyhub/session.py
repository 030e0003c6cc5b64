"""Spark session configuration, shared scratch storage and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhub.paths import SharedPath

# Defaults applied only to settings that are unset in the session.
RUNTIME_DEFAULTS = {
    # Cubes compress to a few bytes per row, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "262144",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A task's off-heap Arrow buffers are several times the size of its largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024),
    # Keep the last value for duplicate JSON keys. Otherwise the message would be quarantined.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Reduce planning and codegen overhead, which is significant in jobs with many short steps.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Writer options for outputs that do not rely on a _SUCCESS marker to signal completion.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Cubes and messages are on the order of 100 times larger in task memory than on disk.
INPUT_BYTES_PER_PARTITION = 2 * 1024 * 1024
_MAX_TUNED_PARTITIONS = 20_000
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TUNED_PARTITIONS_CONF = "spark.tallyhub.fittedPartitions"

_materialized_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_block", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Under ``spark-submit``, omit ``master`` to use the cluster's."""
    builder = SparkSession.builder.appName("tallyhub")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime defaults without overriding existing session settings."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to the input size, unless the user has set it.

    Adaptive query execution coalesces small partitions but never splits those of an aggregation.
    The count only increases, since plans for earlier inputs may not have executed yet.
    """
    current_partitions = spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
    if (
        current_partitions != spark.conf.get(_TUNED_PARTITIONS_CONF, None)
        and current_partitions is not None
    ):
        return
    default_partitions = get_shuffle_partitions(spark)
    target_partitions = min(
        input_bytes // INPUT_BYTES_PER_PARTITION, _MAX_TUNED_PARTITIONS
    )
    if max(target_partitions, default_partitions) > int(
        current_partitions or default_partitions
    ):
        for key in (_TUNED_PARTITIONS_CONF, _INITIAL_PARTITIONS_CONF):
            spark.conf.set(key, str(max(target_partitions, default_partitions)))


def get_shared_dir(spark: SparkSession) -> str:
    """The cluster's ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhub-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark).rstrip('/')}/tallyhub/{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to Parquet in the shared directory and reading it back.

    The result survives executor loss and has no lineage. Unlike a checkpoint, it supports
    column pruning and gives the optimizer accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    if (created_dirs := _materialized_dirs.get()) is not None:
        created_dirs.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialization_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that :func:`materialize` created within this context."""
    created_dirs: list[str] = []
    token = _materialized_dirs.set(created_dirs)
    try:
        yield
    finally:
        _materialized_dirs.reset(token)
        for path in created_dirs:
            SharedPath(spark, path).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within this context and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
