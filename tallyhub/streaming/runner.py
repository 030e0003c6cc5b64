"""Helpers for reading input tables as streams and writing streams to a store exactly once."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhub.paths import SharedPath
from tallyhub.session import is_local, get_shuffle_partitions, materialization_scope
from tallyhub.sinks.store import Store
from tallyhub.sources.tables import SCHEMAS, load_table, table_path

DEFAULT_NUM_BATCHES = 3
MAX_BATCH_BYTES = 64 * 1024**3

# File sizes vary, so without headroom a backlog would end in a tiny extra micro-batch.
_BATCH_HEADROOM_FACTOR = 1.1
_BYTES_PER_TASK = 8 * 1024 * 1024

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_folder(store: Store, name: str) -> str:
    """Return the directory for a stream's checkpoint and other private files."""
    return f"{store.root}/streams/{name}"


def _split_backlog(store: Store, data_dir: str, table: str, num_batches: int) -> str:
    """Split a single-file table into several files, once per store, and return their directory."""
    spark = store.spark
    size_bytes, mtime = SharedPath(spark, table_path(data_dir, table)).size_and_time()
    version = f"{size_bytes}_{mtime}"
    backlog_root = f"{stream_folder(store, 'backlog')}/{table}"
    ready_dirs = SharedPath(spark, backlog_root).subfolders_with("_ready")
    if ready_dirs and not ready_dirs[0].startswith(f"{version}-"):
        raise ValueError(
            f"{table} changed since this store read it; deliver new rows in a folder"
        )
    if ready_dirs:
        return f"{backlog_root}/{ready_dirs[0]}"

    output_dir = f"{backlog_root}/{version}-{uuid.uuid4().hex}"
    df = load_table(spark, data_dir, table)
    writer = df.coalesce(math.ceil(size_bytes / _BYTES_PER_TASK)).write
    writer.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        output_dir
    )
    SharedPath(spark, f"{output_dir}/_ready").create_text("")
    return output_dir


def read_stream(
    store: Store, data_dir: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream an input table in micro-batches of whole files totalling about ``batch_bytes``.

    The batch size defaults to about a third of the current backlog, capped at ``MAX_BATCH_BYTES``.
    The cap is also used if the backlog is empty. A table stored as a directory is monitored in
    place, so files added later are picked up.
    """
    spark = store.spark
    source_path = table_path(data_dir, table)
    if not SharedPath(spark, source_path).is_folder():
        source_path = _split_backlog(store, data_dir, table, DEFAULT_NUM_BATCHES)
    if batch_bytes is None:
        backlog_bytes = SharedPath(spark, source_path).total_bytes()
        batch_bytes = (
            min(
                math.ceil(backlog_bytes / DEFAULT_NUM_BATCHES * _BATCH_HEADROOM_FACTOR),
                MAX_BATCH_BYTES,
            )
            if backlog_bytes
            else None
        )
    # By default, Spark ignores new files whose modification time is more than a week old.
    options = {
        "maxBytesPerTrigger": batch_bytes or MAX_BATCH_BYTES,
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.options(**options).schema(SCHEMAS[table]).parquet(source_path)
    )


def create_checkpointed_writer(
    stream: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    """Create a writer that resumes from the named stream's checkpoint in the store."""
    checkpoint_dir = f"{stream_folder(store, name)}/checkpoint"
    return stream.writeStream.option("checkpointLocation", checkpoint_dir)


def for_each_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    batch_fn: Callable[[DataFrame, Store], object],
) -> DataStreamWriter:
    """Create a writer that calls ``batch_fn`` with each micro-batch and a store tagged for it.

    If a batch is replayed after a restart, the tables it has already written are skipped.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with materialization_scope(store.spark):
            batch_fn(batch, store.tagged(f"{query_id or name}_{batch_id}"))

    return create_checkpointed_writer(stream, store, name).foreachBatch(run_batch)


def create_log_writer(stream: DataFrame, store: Store, name: str) -> DataStreamWriter:
    """Create a writer that appends each row to a Parquet log exactly once."""
    writer = create_checkpointed_writer(stream, store, name).format("parquet")
    return writer.option("path", f"{stream_folder(store, name)}/log")


def read_log(stream: DataFrame, store: Store, name: str) -> DataFrame:
    """Read the rows committed to a stream's log by :func:`create_log_writer`."""
    return store.spark.read.schema(stream.schema).parquet(
        f"{stream_folder(store, name)}/log"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_available_now_stateful(writer: DataStreamWriter, spark: SparkSession) -> None:
    """Like :func:`run_available_now`, but keep state in RocksDB so it can exceed the heap size.

    A state store provider already set on the session takes precedence. In local mode, state
    partitions are capped at the core count because each writes several files per batch. A query
    copies the session config at startup, so the original values are restored immediately.
    """
    overrides = {
        _STATE_STORE_PROVIDER_CONF: spark.conf.get(
            _STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER
        )
    }
    if is_local(spark):
        num_cores = spark.sparkContext.defaultParallelism
        overrides["spark.sql.shuffle.partitions"] = min(
            get_shuffle_partitions(spark), num_cores
        )
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        query = writer.trigger(availableNow=True).start()
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    query.awaitTermination()
