"""Read an existing upload bucket as the input tables.

Files are listed and read with Spark's binary file source. Each file's ID is a hash of its object
key and modification time, so IDs are stable across imports.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.functions import keys
from tallyhub.model import (
    CUBE_STAGES,
    DIMENSION_TYPES,
    FLAT_STAGES,
    FLAT_VALUE_TYPES,
    SITE_PACKAGE_KEYS,
    STUDY_VERSION_KEYS,
)
from tallyhub.operators.documents import FORMAT_VERSIONS
from tallyhub.operators.merge import column_names
from tallyhub.operators.registry import parse_keys
from tallyhub.paths import SharedPath
from tallyhub.sources.embedded_parquet import chunk_rows, read_chunks
from tallyhub.sources.manifests import parse_accepted_manifests

SITE_DIRECTORY = "admin/metadata.json"

_OBJECTS_SCHEMA = (
    "object_key string, modified_at timestamp, size_bytes bigint, content binary"
)


def read_objects(spark: SparkSession, root: str, *prefixes: str) -> DataFrame:
    """Read non-empty objects, optionally limited to key prefixes. ``content`` is read only if used."""
    paths = [f"{root}/{prefix}" for prefix in prefixes] or [root]
    existing_paths = [path for path in paths if SharedPath(spark, path).exists()]
    if not existing_paths:
        return spark.createDataFrame([], _OBJECTS_SCHEMA)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_paths)
    )
    root_pattern = rf"\A{re.escape(SharedPath(spark, root).absolute().rstrip('/'))}/"
    return files.select(
        F.regexp_replace("path", root_pattern, "").alias("object_key"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        "content",
    )


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List the bucket's objects as the ``bucket_objects`` table."""
    return read_objects(spark, root).drop("content")


def _read_parsed_objects(
    spark: SparkSession, root: str, id_col: str, *stages: str
) -> DataFrame:
    parsed = parse_keys(read_objects(spark, root, *stages)).filter("parsed")
    return parsed.withColumn(id_col, F.xxhash64("object_key", "modified_at"))


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """Read the staged ZIP files as the ``upload_archives`` table."""
    archives = _read_parsed_objects(spark, root, "archive_id", "upload_staging")
    return archives.withColumnsRenamed(
        {"modified_at": "uploaded_at", "content": "zip_bytes"}
    )


def read_manifest_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw TOML manifests uploaded by sites as the ``manifest_uploads`` table."""
    uploads = _read_parsed_objects(spark, root, "manifest_id", "manifest").dropna(
        subset="site"
    )
    toml_text = F.coalesce(
        F.try_validate_utf8(F.col("content").cast("string")), F.lit("")
    )
    return uploads.withColumns(
        {"uploaded_at": F.col("modified_at"), "toml_text": toml_text}
    )


def read_accepted_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Read the accepted JSON manifests as decoded uploads from their owners.

    Each manifest is emitted twice: at the Unix epoch, to establish ownership, and at its modification
    time, to supersede that owner's earlier uploads.
    """
    accepted = _read_parsed_objects(spark, root, "manifest_id", "manifest").filter(
        F.col("site").isNull()
    )
    parsed = parse_accepted_manifests(
        accepted[[*STUDY_VERSION_KEYS, "modified_at", "content"]]
    )
    timestamps = F.explode(F.array(F.timestamp_micros(F.lit(0)), "modified_at"))
    uploads = parsed.withColumn("uploaded_at", timestamps).withColumnRenamed(
        "study_owner", "site"
    )
    manifest_id = F.xxhash64(*STUDY_VERSION_KEYS, "modified_at", "uploaded_at")
    null_string = F.lit(None).cast("string")
    return uploads.withColumns(
        {"manifest_id": manifest_id, "member_name": null_string}
    ).drop("modified_at")


def read_data_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the routed Parquet files in chunks, with the columns of the ``upload_files`` table."""
    files = _read_parsed_objects(
        spark, root, "file_id", *CUBE_STAGES, *FLAT_STAGES, "study_metadata"
    )
    return read_chunks(
        files.filter(keys.key_filename("object_key").endswith(".parquet"))
    )


def _cast_and_validate_rows(
    chunks: DataFrame, stages: list[str], column_types: Mapping[str, str]
) -> DataFrame:
    """Cast the rows of readable files to ``column_types``, matching columns by name.

    ``fits`` is false if the row's file has unexpected columns or one of its values fails to cast.
    Either would make a cube's detail rows look like subtotals.
    """
    readable = chunks.filter(
        F.col("stage").isin(stages) & F.col("file_columns").isNotNull()
    )
    with_columns = chunks.join(
        readable.select("file_id", column_names().alias("columns")), "file_id"
    )
    file_keys = ["file_id", "stage", *SITE_PACKAGE_KEYS]

    is_valid = F.size(F.array_except("columns", F.lit(list(column_types)))) == 0
    typed_cols = []
    for name, data_type in column_types.items():
        raw_value = F.get("values", F.array_position("columns", name) - 1)
        typed_cols.append(raw_value.try_cast(data_type).alias(name))
        is_valid &= raw_value.isNull() | raw_value.try_cast(data_type).isNotNull()
    df = chunk_rows(with_columns, [*file_keys, "columns"])
    return df.select(
        *file_keys, F.col("row_no").cast("int"), *typed_cols, is_valid.alias("fits")
    )


def cube_rows(
    chunks: DataFrame, dimension_types: Mapping[str, str] = DIMENSION_TYPES
) -> DataFrame:
    """Return the rows of cube files as the ``cube_rows`` table, with a ``fits`` validity flag."""
    df = _cast_and_validate_rows(
        chunks, CUBE_STAGES, {"cnt": "bigint", **dimension_types}
    )
    return df.withColumn("fits", F.col("fits") & F.col("cnt").isNotNull())


def flat_rows(
    chunks: DataFrame, value_types: Mapping[str, str] = FLAT_VALUE_TYPES
) -> DataFrame:
    """Return the rows of flat files as the ``flat_rows`` table, with a ``fits`` validity flag."""
    return _cast_and_validate_rows(chunks, FLAT_STAGES, value_types)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read each stored metadata document as one message, with no sequence number assigned yet."""
    return read_objects(spark, root, *FORMAT_VERSIONS).select(
        F.col("modified_at").alias("sent_at"),
        F.col("object_key").alias("doc_key"),
        F.col("content").cast("string").alias("updates"),
    )


def read_site_users(spark: SparkSession, root: str) -> DataFrame:
    """Read the site directory as the ``site_users`` table."""
    schema = "map<string, struct<path string, display string>>"
    users = F.explode(F.from_json(F.col("content").cast("string"), schema))
    entries = read_objects(spark, root, SITE_DIRECTORY).select(
        users.alias("user_name", "entry")
    )
    return entries.select(
        "user_name", F.col("entry.path").alias("site"), "entry.display"
    )
