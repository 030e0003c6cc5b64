"""Derive registries of studies, packages and versions from the object listing and routed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions import keys
from tallyhub.functions.keys import piece, split_name
from tallyhub.model import CUBE_STAGES, FLAT_STAGES, PACKAGE_KEYS, STUDY_VERSION_KEYS
from tallyhub.operators.grouping import (
    get_latest_per_key,
    materialize_join_keys,
    skew_join,
)

PACKAGE_STAGES = [*CUBE_STAGES, "study_metadata"]


def with_segments(objects: DataFrame) -> DataFrame:
    """Split ``object_key`` into ``segments`` once, for reuse by :func:`part` and :func:`depth`."""
    return objects.withColumn("segments", keys.segments("object_key"))


def part(position: int) -> Column:
    """Return the key segment at a 1-based position (-1 is the last), or null if out of range."""
    return F.try_element_at("segments", F.lit(position))


def depth() -> Column:
    return F.size("segments")


def parse_keys(objects: DataFrame) -> DataFrame:
    """Add ``stage``, ``parsed`` and the fields encoded in the object key.

    All fields are null if the key matches none of its stage's layouts.
    """
    stage = part(1)
    null_string = F.lit(None).cast("string")

    def matches_layout(stages: list[str], num_segments: int) -> Column:
        return stage.isin(stages) & (depth() == num_segments)

    def has_name_parts(position: int, count: int) -> Column:
        return F.size(split_name(part(position))) == count

    def build_fields(package: Column, site: Column, version: Column) -> Column:
        return F.struct(
            part(2).alias("study"),
            package.alias("data_package"),
            site.alias("site"),
            piece(version, -1).alias("study_version"),
            part(-1).alias("filename"),
        )

    is_package_file = matches_layout(
        [*PACKAGE_STAGES, "error", "archive"], 6
    ) & has_name_parts(3, 2)
    is_flat = matches_layout(FLAT_STAGES, 5) & has_name_parts(4, 4)
    is_aggregate = matches_layout(["aggregates"], 5) & has_name_parts(3, 2)
    is_study_upload = (
        matches_layout(["upload_staging"], 5)
        | (matches_layout(["archive"], 6) & has_name_parts(3, 1))
        | (matches_layout(["manifest"], 5) & has_name_parts(4, 3))
    )
    is_accepted_manifest = matches_layout(["manifest"], 4) & (
        part(4) == "manifest.json"
    )
    key_fields = (
        F.when(is_package_file, build_fields(piece(part(3), 2), part(4), part(5)))
        .when(is_flat, build_fields(piece(part(4), 2), part(3), part(4)))
        .when(is_aggregate, build_fields(piece(part(3), 2), null_string, part(4)))
        .when(
            matches_layout(["site_upload"], 6), build_fields(part(3), part(4), part(5))
        )
        .when(is_study_upload, build_fields(null_string, part(3), part(4)))
        .when(is_accepted_manifest, build_fields(null_string, null_string, part(3)))
    )
    parsed_objects = with_segments(objects).withColumns(
        {"stage": stage, "found": key_fields}
    )
    is_parsed = F.col("found").isNotNull().alias("parsed")
    return parsed_objects.select(*objects.columns, "stage", is_parsed, "found.*")


def filter_by_values(rows: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each given column. ``None`` matches any value."""
    for name, value in filters.items():
        if value is not None:
            rows = rows.filter(F.col(name) == value)
    return rows


def find_files(
    objects: DataFrame, stage: str, extension: str = "parquet", **filters: str | None
) -> DataFrame:
    """Return a stage's parsed keys, filtered by study, data_package, site or study_version."""
    if stage not in keys.STAGE_FOLDERS:
        raise ValueError(f"stage {stage!r} has no key layout")
    stage_files = objects.filter(
        keys.is_in_stages(stage) & F.col("object_key").endswith(f".{extension}")
    )
    return filter_by_values(parse_keys(stage_files).filter("parsed"), **filters)


def stage_key() -> Column:
    """Build a routed file's object key for the stage in its ``stage`` column."""
    stages = [*PACKAGE_STAGES, *FLAT_STAGES]
    return F.coalesce(
        *[F.when(F.col("stage") == name, keys.object_key(name)) for name in stages]
    )


def build_keys(files: DataFrame) -> DataFrame:
    """Build each routed file's object key, plus the id and published key of its target table."""
    stage = F.col("stage")
    is_cube = stage.isin(CUBE_STAGES)
    is_flat = stage.isin(FLAT_STAGES)
    subfolder = F.when(is_flat, keys.format_template(keys.FLAT_FOLDER)).otherwise(
        keys.format_template(keys.PACKAGE_FOLDER)
    )
    return files.filter(stage.isin(*PACKAGE_STAGES, *FLAT_STAGES)).select(
        "file_id",
        keys.format_template("{stage}/{below}", below=subfolder).alias("folder"),
        keys.format_template("{stage}/{below}/{filename}", below=subfolder).alias(
            "object_key"
        ),
        keys.format_template("{below}/{filename}", below=subfolder).alias("subkey"),
        F.when(is_cube | is_flat, keys.table_id(is_flat)).alias("table_id"),
        F.when(is_cube | is_flat, keys.published_key(is_flat)).alias("published_key"),
    )


def find_package_files(objects: DataFrame) -> DataFrame:
    """List each package's Parquet files in the new, accepted and study metadata stages."""
    parquet_files = objects.filter(
        keys.is_in_stages(*PACKAGE_STAGES) & F.col("object_key").endswith(".parquet")
    )
    files = with_segments(parquet_files).filter((depth() == 6) & part(3).contains("__"))
    files = files.withColumns(
        {
            "stage": part(1),
            "study": part(2),
            "data_package": piece(part(3), 2),
            "site": part(4),
            "study_version": piece(part(5), -1),
        }
    )
    return files.groupBy("stage", *PACKAGE_KEYS).agg(
        F.sort_array(F.collect_list("object_key")).alias("object_keys"),
        F.size(F.collect_set("site")).cast("bigint").alias("n_sites"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("newest_at"),
    )


def get_latest_aggregate_versions(objects: DataFrame) -> DataFrame:
    """Return the latest numeric version and the version count of each stored aggregate."""
    version = F.col("version")
    versions = (
        with_segments(objects.filter(keys.is_in_stages("aggregates")))
        .filter((depth() == 5) & part(3).contains("__"))
        .select(
            part(2).alias("study"),
            piece(part(3), 2).alias("data_package"),
            piece(part(4), -1).alias("version"),
        )
        .distinct()
    )
    sort_key = F.when(version.rlike(r"\A[0-9]+\z"), keys.version_sort_key(version))
    return versions.groupBy("study", "data_package").agg(
        F.max_by(version, sort_key).alias("latest_version"),
        F.count("*").alias("n_versions"),
    )


def filter_latest_version(rows: DataFrame) -> DataFrame:
    """Keep the rows of each study's latest numeric version."""
    version = F.col("study_version")
    versions = (
        rows.select(*STUDY_VERSION_KEYS)
        .filter(keys.is_version_number(version))
        .distinct()
    )
    latest_versions = get_latest_per_key(
        versions, ["study"], [keys.version_sort_key(version)]
    )
    return skew_join(
        rows, materialize_join_keys(latest_versions), STUDY_VERSION_KEYS, "semi"
    )


def select_download_files(files: DataFrame) -> DataFrame:
    """Return the files of each study's latest version, with the per-site file count for that version."""
    site_version_keys = [*STUDY_VERSION_KEYS, "site"]
    file_counts = files.groupBy(*site_version_keys).agg(
        F.count("*").alias("n_site_files")
    )
    latest_files = skew_join(
        files, filter_latest_version(file_counts), site_version_keys
    )
    return latest_files.select(
        "file_id", *site_version_keys, "filename", "n_site_files"
    )
