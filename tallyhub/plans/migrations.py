"""Jobs that migrate data from older releases.

Key migrations write the updated object listing to the store. To chain them, pass that store as the
next job's ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhub.functions import keys
from tallyhub.operators import documents as docs
from tallyhub.operators import entries, migrations
from tallyhub.plans.metadata import load_messages
from tallyhub.publishing.documents import apply_messages, edit_documents, read_nodes
from tallyhub.session import materialize
from tallyhub.sinks.store import Store
from tallyhub.sources.messages import flatten_messages
from tallyhub.sources.tables import load_table

__all__ = [
    "migrate_versioned_keys",
    "migrate_table_folders",
    "purge_csv_copies",
    "migrate_versioned_metadata",
    "clean_transaction_log",
]


def _publish_moves(
    objects: DataFrame, moves: DataFrame, store: Store, plan_name: str
) -> DataFrame:
    saved_moves = store[plan_name].overwrite(moves)
    store["bucket_objects"].overwrite(
        migrations.apply_moves_to_listing(objects, saved_moves)
    )
    return saved_moves


def migrate_versioned_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Plan the migration of unversioned files to version 000."""
    objects = load_table(spark, data_dir, "bucket_objects")
    moves = migrations.plan_version_key_moves(objects)
    return _publish_moves(
        objects, moves, Store(spark, store_dir), "plans/version_moves"
    )


def migrate_table_folders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Plan moves for tables in legacy folder layouts and CSV files with the wrong extension."""
    objects = load_table(spark, data_dir, "bucket_objects")
    moves = migrations.plan_table_folder_moves(objects)
    return _publish_moves(objects, moves, Store(spark, store_dir), "plans/folder_moves")


def purge_csv_copies(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Plan the deletion of legacy CSV copies, excluding query results and static files."""
    store = Store(spark, store_dir)
    objects = load_table(spark, data_dir, "bucket_objects")
    is_copy = migrations.is_csv_copy()
    stage = keys.get_segment("object_key", 1).alias("stage")
    csv_copies = objects.filter(is_copy).select("object_key", stage, "size_bytes")
    deletion_plan = store["plans/csv_deletions"].overwrite(csv_copies)
    store["bucket_objects"].overwrite(objects.filter(~is_copy))
    return deletion_plan


def migrate_versioned_metadata(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Migrate unversioned metadata entries to version 000 and return their fields."""
    store = Store(spark, store_dir)
    nodes = apply_messages(
        load_messages(spark, data_dir, *migrations.VERSION_DEPTHS), store
    )
    unversioned_fields = materialize(migrations.find_unversioned_fields(nodes))
    migrated_fields = migrations.migrate_unversioned_fields(unversioned_fields)
    edit_documents(
        store,
        unversioned_fields,
        migrations.build_first_version_entries(nodes, migrated_fields),
    )
    return migrations.build_versioned_field_report(migrated_fields)


def clean_transaction_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Drop unknown sites and templates from the upload log and merge legacy fields into new ones."""
    store = Store(spark, store_dir)
    messages = load_messages(spark, data_dir, docs.TRANSACTIONS)
    log_nodes = docs.filter_by_doc_keys(
        apply_messages(messages, store), docs.TRANSACTIONS
    )
    invalid_fields = migrations.find_objects_in_scalar_fields(log_nodes)
    if not invalid_fields.isEmpty():
        edit_documents(
            store,
            *migrations.restore_later_values(
                log_nodes, invalid_fields, flatten_messages(messages)
            ),
        )
        log_nodes = read_nodes(store, docs.TRANSACTIONS)
    deletes, upserts = migrations.clean_upload_log(
        log_nodes, load_table(spark, data_dir, "site_users")
    )
    return entries.summarize_upload_log(edit_documents(store, deletes, upserts))
