"""The table catalog, and the package and study listings that the dashboard reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions import keys
from tallyhub.functions.text import to_json_text
from tallyhub.functions.times import format_iso_timestamp
from tallyhub.model import STUDY_VERSION_KEYS, NotFoundError
from tallyhub.operators import documents as docs
from tallyhub.operators import manifests
from tallyhub.operators.entries import RECORDED_TABLE_KEY
from tallyhub.operators.grouping import skew_join
from tallyhub.operators.registry import depth, filter_by_values, part, with_segments
from tallyhub.sources.messages import EMPTY_OBJECT_JSON

LATEST_VERSION = "@latest"

PACKAGE_LISTING_COLUMNS = [
    "table_id",
    "study",
    "package_name",
    "study_version",
    "site",
    "package_type",
]


def _get_table_objects(objects: DataFrame) -> DataFrame:
    return with_segments(objects.filter(keys.is_in_stages("aggregates", "flat")))


def build_sync_plan(objects: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign each stored or registered table a ``sync_action``: create, update, drop or keep."""
    is_table_file = (
        (depth() == 5) & part(4).contains("__") & part(5).endswith(".parquet")
    )
    stored = (
        _get_table_objects(objects)
        .filter(is_table_file)
        .groupBy(part(4).alias("table_id"))
        .agg(
            F.min(keys.key_folder("object_key")).alias("folder"),
            F.count("*").alias("n_files"),
            F.max("modified_at").alias("modified_at"),
        )
    )
    registered = catalog.filter(F.col("table_id").contains("__"))
    registered = registered.withColumnRenamed("folder", "registered_folder")
    folder_changed = ~F.col("folder").eqNullSafe(F.col("registered_folder"))
    action = (
        F.when(F.col("updated_at").isNull(), "create")
        .when(F.col("folder").isNull(), "drop")
        .when(folder_changed | (F.col("modified_at") > F.col("updated_at")), "update")
        .otherwise("keep")
    )
    plan = stored.join(registered, "table_id", "full").withColumn("sync_action", action)
    return plan.fillna(0, ["n_files"]).drop("registered_folder")


def apply_sync_plan(catalog: DataFrame, plan: DataFrame, now: Column) -> DataFrame:
    """Apply a sync plan to the catalog. System tables (no ``__`` in the ID) are left unchanged."""
    action = F.col("sync_action")
    refreshed_at = F.greatest(now, "modified_at")
    updated_at = F.when(action == "keep", F.col("updated_at")).otherwise(refreshed_at)
    tables = plan.filter(action != "drop").withColumn("updated_at", updated_at)[
        catalog.columns
    ]
    return tables.unionByName(catalog.filter(~F.col("table_id").contains("__")))


def filter_tables_with_files(catalog: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the registered tables whose folder is not empty."""
    folders = _get_table_objects(objects).select(part(4).alias("table_id")).distinct()
    return catalog.join(folders.hint("merge"), "table_id", "semi")


def build_package_listing(
    catalog: DataFrame, recorded_metadata: DataFrame
) -> DataFrame:
    """List the registered cubes and flat tables that have recorded column metadata."""
    n_id_parts = F.size(keys.split_name("table_id"))
    is_flat = n_id_parts == 4
    tables = catalog.filter(n_id_parts.isin(3, 4)).select(
        "table_id",
        keys.piece("table_id", 1).alias("study"),
        keys.piece("table_id", 2).alias("data_package"),
        keys.piece("table_id", -1).alias("study_version"),
        F.when(is_flat, keys.piece("table_id", 3)).alias("site"),
        F.when(is_flat, "flat").otherwise("cube").alias("package_type"),
    )
    return join_recorded_metadata(
        tables.withColumn("package_name", keys.package_name(is_flat)), recorded_metadata
    )


def join_recorded_metadata(
    tables: DataFrame, recorded_metadata: DataFrame
) -> DataFrame:
    """Build listing rows by inner joining tables to their recorded column metadata."""
    # Avoid a broadcast join: both sides grow with the store and are far larger than their files.
    joined = tables.select(*PACKAGE_LISTING_COLUMNS).join(
        recorded_metadata.hint("merge"), RECORDED_TABLE_KEY
    )
    return joined.select(
        *PACKAGE_LISTING_COLUMNS, "total", "s3_path", "last_data_update", "columns"
    )


def explode_listing_columns(listing: DataFrame) -> DataFrame:
    """Return one row per table and column with metadata, adding ``semantic_type`` and ``n_distinct``."""
    columns = listing.select("*", F.explode("columns").alias("column_name", "details"))
    metadata_columns = {
        "semantic_type": F.col("details.type"),
        "n_distinct": F.col("details.distinct_values_count"),
    }
    return (
        columns.dropna(subset="details")
        .withColumns(metadata_columns)
        .drop("columns", "details")
    )


def summarise_package_listing(listing: DataFrame) -> DataFrame:
    """Replace the package listing's ``columns`` map with its size, ``n_columns``."""
    return listing.withColumn("n_columns", F.size("columns").cast("bigint")).drop(
        "columns"
    )


def find_packages(
    listing: DataFrame, table_id: str | None = None, name: str | None = None
) -> DataFrame:
    """Filter packages by ID or name. An unknown ID raises ``NotFoundError``; an unknown name does not."""
    matches = filter_by_values(listing, table_id=table_id, package_name=name)
    if table_id is not None and matches.isEmpty():
        raise NotFoundError(f"no package has the id {table_id!r}")
    return matches


def get_requested_packages(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each requested package with its request count and listing metadata."""
    request_counts = requests.groupBy("package_id").agg(
        F.count("*").alias("n_requests")
    )
    packages = listing.select(
        F.col("table_id").alias("package_id"), "package_name", "total"
    )
    name_counts = packages.groupBy("package_name").agg(
        F.count("*").alias("n_same_name")
    )
    package_metadata = skew_join(packages, name_counts, ["package_name"], "left")
    is_found = F.col("package_name").isNotNull().alias("found")
    return request_counts.join(package_metadata, "package_id", "left").select(
        "package_id", "n_requests", is_found, "package_name", "total", "n_same_name"
    )


def build_table_metadata(column_profiles: DataFrame, now: Column) -> DataFrame:
    """Aggregate new column profiles into the recorded table metadata schema."""
    details = F.struct(
        F.col("semantic_type").alias("type"),
        F.col("n_distinct").alias("distinct_values_count"),
    )
    columns = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("column_name", details)))
    )
    tables = column_profiles.groupBy(
        *RECORDED_TABLE_KEY, "total", F.col("data_key").alias("s3_path")
    )
    return tables.agg(
        format_iso_timestamp(now).alias("last_data_update"), columns.alias("columns")
    )


def build_column_types_document(
    column_profiles: DataFrame, updated_at: Column
) -> DataFrame:
    """Convert new column profiles to column-type document nodes. Object nodes may be duplicated."""
    table_fields = {
        **docs.format_field(docs.COLUMN_TYPES),
        "last_data_update": to_json_text(format_iso_timestamp(updated_at)),
        "total": to_json_text(F.col("total"), "bigint"),
        "s3_path": to_json_text(F.col("data_key")),
        "type": to_json_text(F.nullif("package_type", F.lit("cube"))),
        "site": to_json_text(F.col("site")),
        "columns": F.lit(EMPTY_OBJECT_JSON),
    }
    column_fields = {
        "type": to_json_text(F.col("semantic_type")),
        "distinct_values_count": to_json_text(F.col("n_distinct"), "bigint"),
    }
    tables = column_profiles.drop(
        "column_name", "semantic_type", "n_distinct"
    ).distinct()
    column_path = [*RECORDED_TABLE_KEY, F.lit("columns"), "column_name"]
    return docs.nodes_from_rows(
        docs.COLUMN_TYPES, tables, RECORDED_TABLE_KEY, table_fields
    ).union(
        docs.nodes_from_rows(
            docs.COLUMN_TYPES,
            column_profiles,
            column_path,
            column_fields,
            len(column_path),
        )
    )


def with_site_display_name(
    df: DataFrame, users: DataFrame, site_col: str, output_col: str
) -> DataFrame:
    """Add each site's display name, taken from its first user and falling back to its folder name."""
    display_name = F.nullif(F.min_by("display", "user_name"), F.lit("")).alias(
        output_col
    )
    site_names = users.groupBy(F.col("site").alias(site_col)).agg(display_name)
    return skew_join(df, site_names, [site_col], "left").withColumn(
        output_col, F.coalesce(output_col, site_col)
    )


def build_study_listing(
    accepted_manifests: DataFrame, users: DataFrame, recorded_metadata: DataFrame
) -> DataFrame:
    """Return one row per accepted manifest, with a map of its ``tables`` and their column metadata.

    ``accepted_manifests`` is read several times, so it should be materialized.
    """
    table_keys = [*STUDY_VERSION_KEYS, "table_name"]

    def collect_map(key_col: str, *value_cols: Column | str) -> Column:
        return F.map_from_entries(
            F.collect_list(F.struct(key_col, F.struct(*value_cols)))
        )

    column_map = collect_map(
        "column_name",
        F.col("semantic_type").alias("type"),
        F.col("n_distinct").alias("distinct_values_count"),
        "display",
        "description",
        "details",
    )
    columns = manifests.table_columns(accepted_manifests, recorded_metadata).groupBy(
        *table_keys
    )
    columns = columns.agg(column_map.alias("columns"), F.count("*").alias("n_columns"))
    columns_or_empty = F.coalesce("columns", F.create_map()).alias("columns")
    tables = (
        manifests.described_tables(accepted_manifests)
        .join(columns, table_keys, "left")
        .groupBy(*STUDY_VERSION_KEYS)
        .agg(
            collect_map("table_name", "description", columns_or_empty).alias("tables"),
            F.sum("n_columns").alias("n_columns"),
        )
    )
    studies = with_site_display_name(
        accepted_manifests.drop("tables"), users, "study_owner", "study_owner_display"
    )
    listing = studies.join(tables, STUDY_VERSION_KEYS, "left").fillna(0, ["n_columns"])
    return listing.withColumn("tables", F.coalesce("tables", F.create_map())).drop(
        "manifest_json"
    )


def summarise_study_listing(listing: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Replace the study listing's nested columns with table names and counts."""
    return listing.select(
        *STUDY_VERSION_KEYS,
        "study_owner",
        "study_owner_display",
        "description",
        F.sort_array(F.map_keys("tables")).alias("table_names"),
        "n_columns",
        F.size("dictionary").cast("bigint").alias("n_dictionary"),
        *extra_cols,
    )


def build_studies_document(listing: DataFrame) -> DataFrame:
    """Convert the study listing to the nodes of a single document, nested by study and version."""
    extra_fields_json = F.to_json(F.struct("study_owner_display", "tables"))
    json_prefix = F.regexp_replace("summary_json", r"\}\z", ",")
    versions = listing.select(
        F.array(*STUDY_VERSION_KEYS).alias("path"),
        F.concat(json_prefix, F.substr(extra_fields_json, F.lit(2))).alias(
            "json_value"
        ),
    )
    studies = listing.select(
        F.array("study").alias("path"), F.lit(EMPTY_OBJECT_JSON).alias("json_value")
    )
    return versions.unionByName(studies.distinct()).withColumn(
        "doc_key", F.lit(docs.STUDIES)
    )


def find_study(
    listing: DataFrame, study: str, version: str | None = None, table: str | None = None
) -> DataFrame:
    """Look up a study, version or table. ``@latest`` selects the lexicographically greatest version."""
    matches = filter_by_values(listing, study=study)
    if version == LATEST_VERSION:
        matches = matches.orderBy(F.desc("study_version")).limit(1)
    else:
        matches = filter_by_values(matches, study_version=version)
    if table is not None:
        entry = F.try_element_at("tables", F.lit(table)).alias("table")
        matches = (
            matches.select(*STUDY_VERSION_KEYS, entry)
            .dropna()
            .select(*STUDY_VERSION_KEYS, "table.*")
        )
    if matches.isEmpty():
        raise NotFoundError(
            "/".join(key for key in (study, version, table) if key is not None)
        )
    return matches
