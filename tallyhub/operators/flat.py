"""Flat table operations. Each site's latest file supersedes its earlier ones; sites are never merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions import keys
from tallyhub.model import FLAT_VALUE_COLUMNS, SITE_PACKAGE_KEYS
from tallyhub.operators.grouping import get_latest_per_key, skew_join


def select_current_files(files: DataFrame) -> DataFrame:
    """Select each flat table's current file, preferring new over published, then latest time, then highest id."""
    precedence = [
        (F.col("stage") == "latest_flat").alias("is_new"),
        "modified_at",
        "file_id",
    ]
    file_metadata = files.select(
        *SITE_PACKAGE_KEYS, "file_id", "stage", "modified_at", "file_columns"
    )
    current = get_latest_per_key(file_metadata, SITE_PACKAGE_KEYS, precedence).drop(
        "stage", "modified_at"
    )
    return current.withColumn("table_id", keys.flat_table_id())


def with_row_counts(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each file's row count as ``total``."""
    row_counts = rows.groupBy("file_id").agg(F.count("*").alias("total"))
    return files.join(row_counts, "file_id", "left").fillna(0, ["total"])


def get_current_rows(current_files: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the rows from each table's current file."""
    return skew_join(
        rows,
        current_files.select("file_id", "table_id", *SITE_PACKAGE_KEYS),
        ["file_id"],
    )


def get_superseded_files(files: DataFrame, current_files: DataFrame) -> DataFrame:
    """Return the superseded files with their archive keys.

    Uploads of the same table usually share a file name, so the key includes the file id.
    """
    archive_key = keys.object_key(
        "archive", filename=keys.format_template("{file_id}.{filename}")
    )
    superseded = files.join(current_files, "file_id", "anti")
    return superseded.select(
        "file_id", *SITE_PACKAGE_KEYS, archive_key.alias("archive_key")
    )


def declared_value_columns(value_columns: Sequence[str] = FLAT_VALUE_COLUMNS) -> Column:
    """Return the value columns listed in a file's ``file_columns``, in table order."""
    declared = F.coalesce("file_columns.col_name", F.array())
    return F.array_intersect(F.lit(list(value_columns)), declared)
