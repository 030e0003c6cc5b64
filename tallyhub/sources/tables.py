"""Schemas and loaders for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhub.model import DIMENSION_TYPES, FLAT_VALUE_TYPES, SITE_FILE_KEYS
from tallyhub.operators.grouping import skew_join
from tallyhub.paths import SharedPath
from tallyhub.session import apply_defaults, tune_shuffle_partitions
from tallyhub.sinks.layout import STORED_TABLES
from tallyhub.sinks.store import Store


def columns_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


FILE_COLUMNS_TYPE = "array<struct<col_name string, col_type string>>"
DATE_ROWS_TYPE = "array<struct<min_date date, max_date date>>"

# JSON grows to about ten times its text size when flattened into nodes.
MESSAGE_BYTES_PER_TASK = 8 * 1024 * 1024

# Bytes of message text that produce the same shuffle load as one byte of a regular input file.
_TEXT_EXPANSION_FACTOR = 4

_FILE_FOLDER_DDL = (
    "stage string, study string, data_package string, study_version string, site string"
)

SCHEMAS = {
    "site_users": "user_name string, site string, display string",
    "upload_requests": (
        "request_id bigint, requested_at timestamp, user_name string, transaction_id bigint,"
        " study string, filename string, sent_version string"
    ),
    "upload_archives": (
        "archive_id bigint, study string, study_version string, site string, filename string,"
        " uploaded_at timestamp, zip_bytes binary"
    ),
    "upload_files": (
        f"file_id bigint, {_FILE_FOLDER_DDL}, filename string, modified_at timestamp,"
        f" file_columns {FILE_COLUMNS_TYPE}, date_rows {DATE_ROWS_TYPE}"
    ),
    "cube_rows": f"file_id bigint, {_FILE_FOLDER_DDL}, cnt bigint, {columns_ddl(DIMENSION_TYPES)}",
    "flat_rows": f"file_id bigint, row_no int, {columns_ddl(FLAT_VALUE_TYPES)}",
    "manifest_uploads": (
        "manifest_id bigint, study string, study_version string, site string,"
        " uploaded_at timestamp, toml_text string"
    ),
    "metadata_messages": "message_seq bigint, sent_at timestamp, doc_key string, updates string",
    "upload_notices": (
        "notice_id bigint, sent_at timestamp, received_at timestamp, subject string, site string,"
        " study string, study_version string, members array<string>, object_key string"
    ),
    "bucket_objects": "object_key string, modified_at timestamp, size_bytes bigint",
    "catalog_tables": "table_id string, folder string, updated_at timestamp",
    "chart_requests": (
        "request_id bigint, requested_at timestamp, package_id string, chart_column string,"
        " stratifier string, filters array<string>"
    ),
}
SCHEMAS["archive_chart_requests"] = SCHEMAS["chart_requests"]


def table_columns(name: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[name]).fieldNames()


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return (
        SharedPath(spark, table_path(data_dir, name)).exists()
        or Store(spark, data_dir)[name].exists()
    )


def exclude_withdrawn(rows: DataFrame, store: Store) -> DataFrame:
    """Filter out file records or cube rows that belong to files withdrawn from ``store``."""
    withdrawn = store["withdrawn_files"]
    if not withdrawn.exists():
        return rows
    return skew_join(
        rows, withdrawn.read().select(*SITE_FILE_KEYS), SITE_FILE_KEYS, "anti"
    )


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet``, which can be a file or a directory.

    ``data_dir`` can also point to a store, so one job can consume the output of another.
    """
    apply_defaults(spark)
    path = table_path(data_dir, name)
    if name not in SCHEMAS:
        return spark.read.parquet(path)
    if (location := SharedPath(spark, path)).exists():
        tune_shuffle_partitions(spark, location.size())
    elif name in STORED_TABLES:
        return _load_stored_table(Store(spark, data_dir), name).select(
            *table_columns(name)
        )
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _load_stored_table(store: Store, name: str) -> DataFrame:
    rows = store[name].read()
    if name == "upload_files":
        return exclude_withdrawn(rows, store)
    if name == "cube_rows":
        # Merges and withdrawals only update the file registry, so rows inherit their file's status.
        stages = _load_stored_table(store, "upload_files").select("file_id", "stage")
        return rows.drop("stage").join(stages, "file_id")
    return rows


def load_files(spark: SparkSession, data_dir: str, *stages: str) -> DataFrame:
    """Load the routed data files in the given stages."""
    return load_table(spark, data_dir, "upload_files").filter(
        F.col("stage").isin(*stages)
    )


def repartition_scan(df: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Spread a scan with few but expensive rows over all cores and at least ``min_partitions`` tasks."""
    min_partitions = max(
        min_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() <= min_partitions
        else df
    )


def repartition_messages(messages: DataFrame) -> DataFrame:
    """Repartition messages based on total payload size, for which file size is a poor estimate.

    Also tune the shuffle partition count to that size for the downstream node merges.
    """
    (n_bytes,) = messages.agg(F.sum(F.octet_length("updates"))).first()
    tune_shuffle_partitions(
        messages.sparkSession, (n_bytes or 0) // _TEXT_EXPANSION_FACTOR
    )
    return repartition_scan(messages, (n_bytes or 0) // MESSAGE_BYTES_PER_TASK + 1)
