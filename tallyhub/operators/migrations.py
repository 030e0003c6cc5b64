"""Migrate object keys and metadata from legacy layouts to the current ones.

All migrations are idempotent: data already in the current layout is left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions import keys
from tallyhub.functions.text import from_json_text
from tallyhub.functions.times import parse_instant
from tallyhub.operators import documents as docs
from tallyhub.operators.grouping import flag_matches, get_latest_per_key
from tallyhub.operators.registry import depth, part, with_segments
from tallyhub.sources.messages import EMPTY_OBJECT_JSON

# Version assigned to data stored before versioning was introduced.
FIRST_VERSION = "000"

# Stages whose legacy keys have no version segment.
VERSIONED_STAGES = [
    "archive",
    "error",
    "last_valid",
    "latest",
    "site_upload",
    "study_metadata",
]

# Stages in which older releases stored CSV copies.
CSV_COPY_STAGES = [
    "admin",
    "aggregates",
    "archive",
    "cache",
    "csv_aggregates",
    "csv_flat",
    "error",
    "flat",
    "last_valid",
    "latest",
    "latest_flat",
    "metadata",
    "site_upload",
    "study_metadata",
]

# Depth of each document's version level. The legacy layout stored fields at this depth.
VERSION_DEPTHS = {docs.TRANSACTIONS: 4, docs.STUDY_PERIODS: 3}

# Maps legacy and misspelt upload log fields to their current names.
RENAMED_FIELDS = {
    "last_uploaded_date": "last_upload",
    "transacton_format_version": "transaction_format_version",
}
RETIRED_FIELDS = [*RENAMED_FIELDS, "version"]

# Depth of the entry fields in the upload log.
_FIELD_DEPTH = 5


def _plan_moves(objects: DataFrame, stages: list[str], new_key: Column) -> DataFrame:
    """Plan a move for each five-segment key that ``new_key`` changes, with an ``overwrites`` flag."""
    moves = (
        with_segments(objects.filter(keys.is_in_stages(*stages)))
        .filter(depth() == 5)
        .select(F.col("object_key").alias("old_key"), new_key.alias("new_key"))
        .filter(F.col("old_key") != F.col("new_key"))
    )
    existing_keys = objects.filter(keys.is_in_stages(*stages)).select(
        F.col("object_key").alias("new_key")
    )
    return flag_matches(moves, existing_keys, ["new_key"], "overwrites")


def plan_version_key_moves(objects: DataFrame) -> DataFrame:
    """Plan the moves that place unversioned files under the first version."""
    versioned_segments = F.array_insert("segments", 5, FIRST_VERSION)
    return _plan_moves(objects, VERSIONED_STAGES, F.array_join(versioned_segments, "/"))


def plan_table_folder_moves(objects: DataFrame) -> DataFrame:
    """Plan the moves that rename table folders to their full id and fix CSV file extensions."""
    stage = part(1)
    parent_folder = part(3)
    folder = part(4)
    is_version_only = (stage == "aggregates") & (F.length(folder) == 3)
    is_missing_site = (stage != "aggregates") & (F.size(keys.split_name(folder)) == 3)
    new_folder = (
        F.when(is_version_only, F.concat_ws("__", parent_folder, folder))
        .when(
            is_missing_site,
            F.concat_ws(
                "__", F.array_insert(keys.split_name(folder), 3, parent_folder)
            ),
        )
        .otherwise(folder)
    )
    key = F.concat_ws("/", stage, part(2), parent_folder, new_folder, part(5))
    has_wrong_extension = (stage == "csv_flat") & part(5).endswith(".parquet")
    new_key = F.when(
        has_wrong_extension, F.replace(key, F.lit(".parquet"), F.lit(".csv"))
    ).otherwise(key)
    return _plan_moves(objects, ["aggregates", "flat", "csv_flat"], new_key)


def apply_moves_to_listing(objects: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the object listing after the moves. A moved object overwrites any object at its new key."""
    key_mapping = moves.select(F.col("old_key").alias("object_key"), "new_key")
    remapped = objects.join(key_mapping, "object_key", "left").withColumns(
        {
            "old_key": F.col("object_key"),
            "object_key": F.coalesce("new_key", "object_key"),
        }
    )
    order_by = [F.col("new_key").isNotNull(), "modified_at", "old_key"]
    return get_latest_per_key(remapped, ["object_key"], order_by).select(
        *objects.columns
    )


def is_csv_copy() -> Column:
    return keys.is_in_stages(*CSV_COPY_STAGES) & F.col("object_key").endswith(".csv")


def _value_for_document(values: dict[str, object]) -> Column:
    cases = [
        F.when(F.col("doc_key") == doc_key, value) for doc_key, value in values.items()
    ]
    return F.coalesce(*cases)


def find_unversioned_fields(nodes: DataFrame) -> DataFrame:
    """Return the non-object nodes at the depth now used for their document's version level."""
    return nodes.filter(
        (docs.depth() == _value_for_document(VERSION_DEPTHS)) & ~docs.is_object()
    )


def migrate_unversioned_fields(unversioned: DataFrame) -> DataFrame:
    """Move unversioned fields under the first version and set the current format version."""
    formats = docs.FORMAT_VERSIONS.items()
    format_field = _value_for_document(
        {doc_key: field for doc_key, (field, _) in formats}
    )
    format_json = _value_for_document(
        {doc_key: version for doc_key, (_, version) in formats}
    )

    def build_versioned_path(field_name: Column) -> Column:
        return F.concat(docs.parent(), F.array(F.lit(FIRST_VERSION), field_name)).alias(
            "path"
        )

    field_name = docs.step(-1)
    data_nodes = unversioned.filter(
        (field_name != "version") & (field_name != format_field)
    )
    format_nodes = unversioned.groupBy(
        "doc_key", build_versioned_path(format_field)
    ).agg(format_json.alias("json_value"), F.max("message_seq").alias("message_seq"))
    return data_nodes.withColumn("path", build_versioned_path(field_name)).unionByName(
        format_nodes
    )


def build_first_version_entries(nodes: DataFrame, migrated: DataFrame) -> DataFrame:
    """Merge the ``migrated`` fields into first-version entries. Existing values take precedence."""
    parents = migrated.withColumns(
        {"path": docs.parent(), "json_value": F.lit(EMPTY_OBJECT_JSON)}
    )
    incoming = migrated.unionByName(parents).withColumn("was_there", F.lit(False))
    # Every incoming path contains the first version, so filter early to avoid shuffling and sorting other nodes.
    existing = nodes.filter(F.array_contains("path", FIRST_VERSION))
    existing = existing.join(incoming, ["doc_key", "path"], "semi").withColumn(
        "was_there", F.lit(True)
    )
    return docs.deep_merge(incoming.unionByName(existing), F.col("was_there"))


def build_versioned_field_report(migrated: DataFrame) -> DataFrame:
    """Return the migrated fields with their path segments as named columns."""
    return migrated.select(
        "doc_key",
        docs.step(1).alias("site"),
        docs.step(2).alias("study"),
        F.when(F.col("doc_key") == docs.TRANSACTIONS, docs.step(3)).alias(
            "data_package"
        ),
        docs.step(-1).alias("field_name"),
        docs.step(-2).alias("study_version"),
        from_json_text(F.col("json_value")).alias("field_value"),
    )


def find_objects_in_scalar_fields(nodes: DataFrame) -> DataFrame:
    """Return the object nodes in fields where cleanup expects a timestamp or a format version."""
    is_merged_field = docs.step(-1).isin(*RENAMED_FIELDS, *RENAMED_FIELDS.values())
    return nodes.filter(
        (docs.depth() == _FIELD_DEPTH) & is_merged_field & docs.is_object()
    )


def restore_later_values(
    nodes: DataFrame, object_nodes: DataFrame, message_nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes to delete and insert where a later value supersedes an object in a scalar field.

    A deep merge never replaces an object with a scalar, but these fields are last-write-wins.
    """
    node_keys = ["doc_key", "path"]
    updates = message_nodes.dropna(subset="json_value").join(
        object_nodes, node_keys, "semi"
    )
    latest_values = get_latest_per_key(updates, node_keys, ["message_seq"]).filter(
        ~docs.is_object()
    )
    field_paths = latest_values.select(F.col("path").alias("field"))
    return (
        nodes.join(
            field_paths, F.slice("path", 1, _FIELD_DEPTH) == F.col("field"), "semi"
        ),
        latest_values,
    )


def clean_upload_log(nodes: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes to delete from the upload log and the nodes to insert.

    Unknown sites, templates and retired entry fields are deleted. A legacy upload timestamp replaces
    an earlier or invalid one; the misspelt format version field, if set, overrides the current one.
    Values are copied verbatim. Unversioned fields belong to no entry and are preserved.
    """
    field = docs.step(_FIELD_DEPTH)
    flagged = flag_matches(
        nodes.withColumn("site", docs.step(1)), users, ["site"], "is_known"
    )
    is_retained = F.col("is_known") & ~docs.step(2).eqNullSafe("template")
    is_legacy = field.isin(*RENAMED_FIELDS)
    is_candidate = (is_legacy & ~docs.is_object()) | field.isin(
        *RENAMED_FIELDS.values()
    )

    new_name = F.coalesce(
        *[F.when(field == old, new) for old, new in RENAMED_FIELDS.items()], field
    )
    upload_time = F.when(
        new_name == "last_upload", parse_instant(from_json_text(F.col("json_value")))
    )
    is_valid = F.when(new_name == "last_upload", upload_time.isNotNull())
    candidates = flagged.filter(
        is_retained & (docs.depth() == _FIELD_DEPTH) & is_candidate
    )
    candidates = candidates.filter(
        ~is_legacy | is_valid.otherwise(F.col("json_value").isNotNull())
    )
    candidates = candidates.withColumns(
        {
            "path": F.array_append(docs.parent(), new_name),
            "instant": upload_time,
            "is_old": is_legacy,
        }
    )
    # Prefer the current field when timestamps are equal, and the legacy field when both are null.
    tiebreaker = F.col("is_old") == F.col("instant").isNull()
    merged = get_latest_per_key(
        candidates, ["doc_key", "path"], [docs.is_object(), "instant", tiebreaker]
    )
    return flagged.filter(~is_retained | field.isin(RETIRED_FIELDS)), merged.filter(
        "is_old"
    )
