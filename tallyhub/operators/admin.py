"""Maintenance planning. These operators identify objects to delete but do not delete them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions import keys
from tallyhub.functions.times import floor_div, micros_between
from tallyhub.model import PACKAGE_KEYS, SITE_PACKAGE_KEYS, STUDY_VERSION_KEYS
from tallyhub.operators import documents as docs
from tallyhub.operators.grouping import get_latest_per_key, with_group_aggregates
from tallyhub.operators.registry import (
    depth,
    filter_by_values,
    part,
    stage_key,
    with_segments,
)

TEMP_RETENTION_HOURS = 48
_HOUR_MICROS = 3_600_000_000

# Packages that hold a site's upload metadata.
SITE_META_PACKAGES = ["meta_date", "meta_version"]


def expired_exports(objects: DataFrame, as_of: Column) -> DataFrame:
    """Return the temporary exports that are past their retention period at ``as_of``."""
    age = micros_between("modified_at", as_of)
    return objects.filter(
        keys.is_in_stages("temp") & (age > TEMP_RETENTION_HOURS * _HOUR_MICROS)
    ).select(
        "object_key",
        F.get(F.split("object_key", "/", 3), 2).alias("exported_key"),
        floor_div(age, _HOUR_MICROS).alias("age_hours"),
        "size_bytes",
    )


def is_study_aggregate(study: str, version: str | None = None) -> Column:
    """Check whether ``object_key`` is in an aggregate folder of the study, optionally for one version."""
    key = F.col("object_key")
    in_study = (F.size(keys.segments(key)) >= 5) & (keys.get_segment(key, 2) == study)
    in_version = (
        F.lit(True)
        if version is None
        else keys.get_segment(key, 4).endswith(f"__{version}")
    )
    return keys.is_in_stages("aggregates") & in_study & in_version


def build_aggregate_deletion_report(
    objects: DataFrame, delete_condition: Column
) -> DataFrame:
    """Report the number of aggregate objects deleted and kept, and the bytes freed, per study version."""
    aggregates = with_segments(objects.filter(keys.is_in_stages("aggregates"))).filter(
        depth() >= 5
    )
    should_delete = F.col("goes")
    return (
        aggregates.withColumn("goes", delete_condition)
        .groupBy(part(2).alias("study"), keys.piece(part(4), -1).alias("study_version"))
        .agg(
            F.count_if(should_delete).alias("n_deleted"),
            F.count_if(~should_delete).alias("n_kept"),
            F.sum(F.when(should_delete, F.col("size_bytes")).otherwise(0)).alias(
                "bytes_freed"
            ),
        )
    )


def site_removal_plan(files: DataFrame) -> DataFrame:
    """For each accepted file, plan the action needed to remove its site.

    The aggregate is regenerated from the first remaining site's file, or deleted if no site remains.
    """
    source = F.struct("site", "file_id")
    ranked = with_group_aggregates(
        files,
        PACKAGE_KEYS,
        F.min(source).alias("first"),
        (F.count_distinct("site") - 1).alias("n_other_sites"),
    )
    in_first_site = F.col("site") == F.col("first.site")
    next_source = F.min(F.when(~in_first_site, source)).alias("next")
    ranked = with_group_aggregates(ranked, PACKAGE_KEYS, next_source)
    regen_source = F.when(in_first_site, F.col("next")).otherwise(F.col("first"))
    is_only_site = F.col("n_other_sites") == 0
    return ranked.select(
        "file_id",
        "site",
        "n_other_sites",
        F.when(is_only_site, "Delete").otherwise("Regen").alias("strategy"),
        regen_source["file_id"].alias("regen_file_id"),
        F.when(is_only_site, keys.published_aggregate_key()).alias("delete_key"),
    )


def build_reprocess_plan(
    files: DataFrame, source_stage: str = "last_valid"
) -> DataFrame:
    """Plan the copies that re-ingest the latest data file and study metadata per site and package."""
    sources = files.filter(F.col("stage").isin("study_metadata", source_stage))
    sources = sources.select(
        "stage", *SITE_PACKAGE_KEYS, "file_id", "filename", "modified_at"
    )
    latest = get_latest_per_key(
        sources, ["stage", *SITE_PACKAGE_KEYS], ["modified_at", "filename", "file_id"]
    )
    target_key = keys.object_key("site_upload").alias("target_key")
    return latest.select("file_id", stage_key().alias("source_key"), target_key)


def find_site_meta_files(
    files: DataFrame, site: str, study: str | None = None, version: str | None = None
) -> DataFrame:
    """Return a site's upload metadata files with their ``object_key``."""
    is_meta = (F.col("stage") == "study_metadata") & F.col("data_package").isin(
        SITE_META_PACKAGES
    )
    site_files = filter_by_values(
        files.filter(is_meta), site=site, study=study, study_version=version
    )
    return site_files.select(
        "file_id", *STUDY_VERSION_KEYS, stage_key().alias("object_key")
    )


def in_site_periods(
    site: str, study: str | None = None, version: str | None = None
) -> Column:
    """Check whether a study-period document node is one of the site's periods or a descendant of one."""
    condition = (docs.depth() > 3) | ((docs.depth() == 3) & docs.is_object())
    for level, key in enumerate([site, study, version], start=1):
        if key is not None:
            condition &= docs.step(level) == key
    return condition


def include_empty_parents(nodes: DataFrame, delete_condition: Column) -> DataFrame:
    """Return the paths of the period nodes to delete, plus any studies and sites this leaves empty."""
    join_keys = ["doc_key", "path"]

    def get_parents(df: DataFrame, level: int) -> DataFrame:
        level_nodes = df.filter(docs.depth() == level)
        return level_nodes.select("doc_key", docs.parent().alias("path")).distinct()

    periods = nodes.filter(delete_condition).select(*join_keys)
    retained = nodes.filter(~delete_condition)
    studies = get_parents(periods, 3).join(get_parents(retained, 3), join_keys, "anti")
    sites = get_parents(studies, 2).join(
        get_parents(retained.join(studies, join_keys, "anti"), 2), join_keys, "anti"
    )
    return periods.unionByName(studies).unionByName(sites)


def build_metadata_removal_report(
    removed_nodes: DataFrame, files: DataFrame
) -> DataFrame:
    """Report, per study version, whether a period is removed and which files are deleted."""
    periods = removed_nodes.filter(docs.depth() == 3).select(
        docs.step(2).alias("study"), docs.step(3).alias("study_version")
    )
    removals = periods.unionByName(
        files.select(*STUDY_VERSION_KEYS, "file_id"), allowMissingColumns=True
    )
    return removals.groupBy(*STUDY_VERSION_KEYS).agg(
        F.bool_or(F.col("file_id").isNull()).alias("period_removed"),
        F.sort_array(F.collect_list("file_id")).alias("file_ids"),
    )
