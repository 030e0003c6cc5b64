"""Parse metadata document entries into typed tables.

Alongside its typed columns, each entry stores ``claims``: the latest non-null value of each field
and its message sequence number. These merge exactly across runs, so stored entries can be upserted.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhub.functions import keys
from tallyhub.functions.text import from_json_text, json_integer
from tallyhub.functions.times import parse_date_prefix, parse_instant
from tallyhub.operators import documents as docs

AUDIT_TIME_FIELDS = [
    "last_upload",
    "last_data_update",
    "last_aggregation",
    "last_error",
    "deleted",
]
RECORDED_TABLE_KEY = ["study", "package_name", "table_id"]


class EntrySpec(NamedTuple):
    """The location and schema of a document's entries.

    ``levels`` names the path keys in order, and ``depths`` lists the depths at which entries occur.
    """

    doc_key: str
    levels: list[str]
    depths: list[int]
    fields: list[str]
    typed: Callable[[], dict[str, Column]]


def _field_json(field: str) -> Column:
    return F.col("claims")[field]["json_value"]


def _field_text(field: str) -> Column:
    return from_json_text(_field_json(field))


def _format_version(doc_key: str) -> Column:
    field, current_version = docs.FORMAT_VERSIONS[doc_key]
    return F.coalesce(_field_text(field), F.lit(current_version))


def _transaction_columns() -> dict[str, Column]:
    timestamps = {name: parse_instant(_field_text(name)) for name in AUDIT_TIME_FIELDS}
    return {"format_version": _format_version(docs.TRANSACTIONS), **timestamps}


def _period_columns() -> dict[str, Column]:
    return {
        "format_version": _format_version(docs.STUDY_PERIODS),
        "earliest_date": parse_date_prefix(_field_text("earliest_date")),
        "latest_date": parse_date_prefix(_field_text("latest_date")),
        "last_data_update": parse_instant(_field_text("last_data_update")),
    }


def _column_type_columns() -> dict[str, Column]:
    def get_table_value(value: Column) -> Column:
        """Propagate the table row's value across its window partition, which also has one row per column."""
        table_value = F.when(F.col("column_name").isNull(), value)
        return F.max(table_value).over(Window.partitionBy(*RECORDED_TABLE_KEY))

    return {
        "semantic_type": _field_text("type"),
        "n_distinct": json_integer(_field_json("distinct_values_count")),
        "total": get_table_value(json_integer(_field_json("total"))),
        "data_key": get_table_value(keys.uri_to_key(_field_text("s3_path"))),
    }


TRANSACTION = EntrySpec(
    docs.TRANSACTIONS,
    ["site", "study", "data_package", "entry_id"],
    [4],
    ["transaction_format_version", *AUDIT_TIME_FIELDS],
    _transaction_columns,
)
STUDY_PERIOD = EntrySpec(
    docs.STUDY_PERIODS,
    ["site", "study", "study_version"],
    [3],
    ["study_period_format_version", "earliest_date", "latest_date", "last_data_update"],
    _period_columns,
)
# Each table has one entry with a null column_name, plus one entry per column.
COLUMN_TYPE = EntrySpec(
    docs.COLUMN_TYPES,
    [*RECORDED_TABLE_KEY, "section", "column_name"],
    [3, 5],
    ["total", "s3_path", "last_data_update", "type", "distinct_values_count"],
    _column_type_columns,
)


def extract_entry_updates(nodes: DataFrame, spec: EntrySpec) -> DataFrame:
    """Convert nodes to updates, each recording an entry's existence or the value of one field."""
    is_entry = docs.depth().isin(spec.depths)
    field_name = docs.step(-1)
    is_field = (docs.depth() - 1).isin(spec.depths) & field_name.isin(spec.fields)
    entry_nodes = docs.filter_by_doc_keys(nodes, spec.doc_key).filter(
        is_entry | (is_field & F.col("json_value").isNotNull())
    )
    updates = entry_nodes.select(
        F.when(is_entry, F.col("path")).otherwise(docs.parent()).alias("entry"),
        (~is_entry | docs.is_object()).alias("is_object"),
        F.when(~is_entry, field_name).alias("field"),
        F.struct("message_seq", "json_value").alias("claim"),
    )
    field_updates = [
        F.when(F.col("field") == f, F.col("claim")).alias(f) for f in spec.fields
    ]
    key_columns = [
        F.get("entry", i).alias(level) for i, level in enumerate(spec.levels)
    ]
    return updates.select(
        *key_columns, "is_object", F.struct(*field_updates).alias("claims")
    )


def merge_entry_updates(updates: DataFrame, spec: EntrySpec) -> DataFrame:
    """Merge updates into one row per entry and derive typed columns from each field's latest value."""
    latest_values = [
        F.max(F.col("claims")[field]).alias(field) for field in spec.fields
    ]
    merged = updates.groupBy(*spec.levels).agg(
        F.bool_or("is_object").alias("is_object"),
        F.struct(*latest_values).alias("claims"),
    )
    return merged.withColumns(spec.typed())


def build_entries(nodes: DataFrame, spec: EntrySpec) -> DataFrame:
    """Build a document's merged entries from its own nodes or those of its messages."""
    return merge_entry_updates(extract_entry_updates(nodes, spec), spec)


def select_typed_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries that are objects and drop the merge metadata columns."""
    return entries.filter("is_object").drop("is_object", "claims")


def get_recorded_columns(entries: DataFrame) -> DataFrame:
    """Return the column-level rows of merged column-type entries."""
    return (
        select_typed_entries(entries)
        .filter(F.col("section") == "columns")
        .drop("section")
    )


def get_recorded_tables(entries: DataFrame) -> DataFrame:
    """Return one row per table from merged column-type entries, with a map of its ``columns``.

    A column whose entry is not an object maps to null.
    """
    is_table = F.col("column_name").isNull()
    details = F.struct(
        F.col("semantic_type").alias("type"),
        F.col("n_distinct").alias("distinct_values_count"),
    )
    map_entry = F.struct("column_name", F.when(F.col("is_object"), details))
    column_entry = F.when(F.col("section") == "columns", map_entry)
    return (
        entries.groupBy(*RECORDED_TABLE_KEY)
        .agg(
            F.bool_or(is_table & F.col("is_object")).alias("is_object"),
            F.max(F.when(is_table, json_integer(_field_json("total")))).alias("total"),
            F.max(F.when(is_table, _field_text("s3_path"))).alias("s3_path"),
            F.max(F.when(is_table, _field_text("last_data_update"))).alias(
                "last_data_update"
            ),
            F.map_from_entries(F.sort_array(F.collect_list(column_entry))).alias(
                "columns"
            ),
        )
        .filter("is_object")
        .drop("is_object")
    )


def summarize_upload_log(nodes: DataFrame) -> DataFrame:
    """Return each upload log entry's ``last_upload`` and declared format version, if any."""
    return (
        build_entries(nodes, TRANSACTION)
        .filter("is_object")
        .select(
            *TRANSACTION.levels,
            "last_upload",
            _field_text("transaction_format_version").alias("format_version"),
        )
    )
