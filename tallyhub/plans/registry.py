"""Jobs that parse and build object keys and query the file registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhub.operators import registry
from tallyhub.sources.tables import load_files, load_table

__all__ = [
    "parse_object_keys",
    "build_object_keys",
    "list_package_files",
    "latest_numeric_versions",
    "bulk_file_selection",
]


def parse_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each object key into its stage, study, package, site, version and filename."""
    return registry.parse_keys(
        load_table(spark, data_dir, "bucket_objects").select("object_key")
    )


def build_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the object key, table ID and published output key for each routed file."""
    return registry.build_keys(load_table(spark, data_dir, "upload_files"))


def list_package_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each package's Parquet files in the latest, last_valid and study_metadata stages."""
    return registry.find_package_files(load_table(spark, data_dir, "bucket_objects"))


def latest_numeric_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each stored aggregate, compared numerically (1000 > 999)."""
    return registry.get_latest_aggregate_versions(
        load_table(spark, data_dir, "bucket_objects")
    )


def bulk_file_selection(
    spark: SparkSession, data_dir: str, *, site: str | None = None
) -> DataFrame:
    """Select the accepted cube files from each study's latest version for download by site."""
    download_files = registry.select_download_files(
        load_files(spark, data_dir, "last_valid")
    )
    return registry.filter_by_values(download_files, site=site)
