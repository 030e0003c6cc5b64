"""Column type inference and profiling jobs for files and packages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhub.model import PACKAGE_KEYS
from tallyhub.operators import profile
from tallyhub.sources.published import load_accepted_rows
from tallyhub.sources.tables import load_files, load_table

__all__ = [
    "infer_column_types",
    "profile_cube_columns",
    "profile_cube_columns_approx",
    "profile_flat_columns",
]


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the current and legacy dashboard types for each file's columns."""
    return profile.infer_file_column_types(
        load_table(spark, data_dir, "upload_files"), "file_id"
    )


def profile_cube_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for each aggregate's columns."""
    rows = load_accepted_rows(spark, data_dir)
    return profile.count_distinct_values(rows, PACKAGE_KEYS, profile.CUBE_COLUMNS)


def profile_cube_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per column at the package, study and store levels."""
    return profile.estimate_distinct_counts(load_accepted_rows(spark, data_dir))


def profile_flat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and per-column distinct counts for each published flat table."""
    rows = load_table(spark, data_dir, "flat_rows")
    return profile.profile_flat_files(load_files(spark, data_dir, "flat"), rows)
