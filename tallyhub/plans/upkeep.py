"""Jobs that bootstrap a store from an existing bucket and maintain it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhub.functions import keys
from tallyhub.functions.times import timestamp_or_now
from tallyhub.model import (
    CUBE_STAGES,
    FLAT_STAGES,
    SITE_PACKAGE_KEYS,
    STUDY_VERSION_KEYS,
)
from tallyhub.operators import flat, merge
from tallyhub.publishing import outbox
from tallyhub.publishing.documents import apply_messages
from tallyhub.publishing.intake import admit_members, unseen
from tallyhub.publishing.studies import admit_parsed_manifests
from tallyhub.session import materialize
from tallyhub.sinks.layout import STORED_TABLES
from tallyhub.sinks.store import Store
from tallyhub.sources import bucket
from tallyhub.sources.embedded_parquet import CHUNK_SCHEMA, descriptions
from tallyhub.sources.tables import load_table, table_columns

__all__ = ["import_bucket", "queue_recorded_metadata", "compact_store"]


def _select_custom_schema_files(
    files: DataFrame, nonconforming_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return (current files, all files) for tables that do not fit the unified schema."""
    is_flat = F.col("stage").isin(FLAT_STAGES)
    files = files.filter(is_flat | F.col("stage").isin(CUBE_STAGES))
    files = files.withColumn("table_id", keys.table_id(is_flat))
    valid_files = files.filter((F.col("n_rows") > 0) & ~F.col("has_bad_count"))
    cube_files = merge.contributions(merge.judge_files(files, valid_files))
    current_ids = cube_files.select("file_id").union(
        flat.select_current_files(files.filter(is_flat)).select("file_id")
    )
    current_files = files.join(current_ids, "file_id", "semi")
    table_ids = materialize(
        current_files.join(nonconforming_ids, "file_id", "semi")
        .select("table_id")
        .distinct()
    )
    return current_files.join(table_ids, "table_id", "semi"), files.join(
        table_ids, "table_id", "semi"
    )


def _to_archive_members(chunks: DataFrame) -> DataFrame:
    """Map routed files to the archive member schema, treating each as a single-member archive."""
    return chunks.select(
        F.col("file_id").alias("archive_id"),
        *SITE_PACKAGE_KEYS,
        F.col("modified_at").alias("uploaded_at"),
        F.lit("ok").alias("status"),
        F.col("filename").alias("member_name"),
        F.lit(None).cast("binary").alias("toml_bytes"),
        *StructType.fromDDL(CHUNK_SCHEMA).fieldNames(),
        F.when(F.col("stage").isin(FLAT_STAGES), "flat")
        .otherwise("cube")
        .alias("kind"),
    )


def import_bucket(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Import the bucket at ``data_dir`` into input tables so the store can act as a data directory.

    A table whose current files do not fit the ``cube_rows`` or ``flat_rows`` schema keeps its own
    schema and is published immediately, like tables from uploaded archives. Returns the files
    excluded from the input tables, with a ``reason`` for each one that was not published.
    """
    store = Store(spark, store_dir)
    chunks = materialize(bucket.read_data_files(spark, data_dir))
    files = descriptions(chunks)
    cube_rows = materialize(bucket.cube_rows(chunks))
    flat_rows = materialize(bucket.flat_rows(chunks))
    nonconforming_ids = cube_rows.select("file_id", "fits").union(
        flat_rows.select("file_id", "fits")
    )
    nonconforming_ids = (
        nonconforming_ids.filter(~F.col("fits")).select("file_id").distinct()
    )
    current_files, excluded_files = _select_custom_schema_files(
        files, nonconforming_ids
    )
    excluded_files = materialize(
        excluded_files.select("file_id").union(nonconforming_ids).distinct()
    )

    tables = {
        "bucket_objects": bucket.list_objects(spark, data_dir),
        "site_users": bucket.read_site_users(spark, data_dir),
        "upload_archives": bucket.read_archives(spark, data_dir),
        "manifest_uploads": bucket.read_manifest_uploads(spark, data_dir),
        "upload_files": files.join(excluded_files, "file_id", "anti"),
        "cube_rows": cube_rows.join(excluded_files, "file_id", "anti"),
        "flat_rows": flat_rows.join(excluded_files, "file_id", "anti"),
    }
    for name, df in tables.items():
        store[name].overwrite(df.select(*table_columns(name)))
    outbox.enqueue(
        bucket.read_documents(spark, data_dir).withColumn("topic", F.lit("import")),
        store,
    )
    apply_messages(load_table(spark, store.root, "metadata_messages"), store)
    admit_parsed_manifests(bucket.read_accepted_manifests(spark, data_dir), store)

    report = files.join(excluded_files, "file_id", "semi").select(
        "file_id", "object_key"
    )
    if current_files.isEmpty():
        return report.withColumn("reason", F.lit("not_current"))
    members = materialize(
        _to_archive_members(
            chunks.join(current_files.select("file_id"), "file_id", "semi")
        )
    )
    validated_members = admit_members(
        unseen(members, store), members.select("archive_id", *STUDY_VERSION_KEYS), store
    )
    validation_results = validated_members.selectExpr(
        "archive_id AS file_id", "struct(reason) AS verdict"
    )
    reason = F.nvl2("verdict", "verdict.reason", F.lit("not_current")).alias("reason")
    return report.join(validation_results, "file_id", "left").select(
        *report.columns, reason
    )


def queue_recorded_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the column types and study periods of the store at ``data_dir`` as metadata updates.

    Merge and ingestion jobs record these in tables. This job propagates them to the metadata
    documents, from which the listings are built. Returns the store's message queue.
    """
    store = Store(spark, data_dir)
    if store["column_types"].exists():
        outbox.enqueue_column_types(
            store["column_types"].read(), store, timestamp_or_now()
        )
    if store["study_periods"].exists():
        outbox.enqueue_periods(store["study_periods"].read(), store, timestamp_or_now())
    return load_table(spark, data_dir, "metadata_messages")


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each table of the store at ``data_dir`` into a single revision.

    Returns the obsolete folders. The store's owner is responsible for deleting them.
    """
    store = Store(spark, data_dir)
    obsolete = []
    for name in STORED_TABLES:
        store[name].compact()
        obsolete += [(name, folder) for folder in store[name].obsolete_folders()]
    return spark.createDataFrame(obsolete, "table string, obsolete_folder string")
