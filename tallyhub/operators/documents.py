"""Operations on nested JSON documents flattened into node tables (see :mod:`tallyhub.sources.messages`).

In this form a deep merge is a max aggregation per path. The result is unaffected by message order,
batching or duplicates, and no document has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions.text import from_json_text, json_pointer, to_json_text
from tallyhub.model import NotFoundError
from tallyhub.operators.grouping import skew_join
from tallyhub.sources.messages import EMPTY_OBJECT_JSON

TRANSACTIONS = "metadata/transactions.json"
STUDY_PERIODS = "metadata/study_periods.json"
COLUMN_TYPES = "metadata/column_types.json"
STUDIES = "cache/studies.json"

# The format version field and current version for each document's entries.
FORMAT_VERSIONS = {
    TRANSACTIONS: ("transaction_format_version", "2"),
    STUDY_PERIODS: ("study_period_format_version", "2"),
    COLUMN_TYPES: ("column_types_format_version", "3"),
}

NODE_COLUMNS = ["doc_key", "path", "json_value", "message_seq"]

# Sequence numbers for a store's internal messages count up from here, far below any external queue's.
FIRST_INTERNAL_SEQ = -(2**62)


def is_object(json_value: Column | str = "json_value") -> Column:
    return F.equal_null(json_value, F.lit(EMPTY_OBJECT_JSON))


def depth() -> Column:
    return F.size("path")


def step(position: int) -> Column:
    """Return the path key at a 1-based position (negative counts from the end), or null if out of range."""
    return F.try_element_at("path", F.lit(position))


def parent() -> Column:
    return F.slice("path", 1, depth() - 1)


def filter_by_doc_keys(rows: DataFrame, *doc_keys: str) -> DataFrame:
    """Filter messages or nodes to the given documents."""
    return rows.filter(F.col("doc_key").isin(*doc_keys))


def is_internal_message() -> Column:
    return F.col("message_seq") < FIRST_INTERNAL_SEQ // 2


def deep_merge(nodes: DataFrame, is_override: Column | bool = False) -> DataFrame:
    """Merge nodes into one per path, keeping the non-null value with the highest precedence.

    Objects rank first, so a path that ever held an object keeps it. Next come nodes matching
    ``is_override``, then the highest sequence number. An override inherits the sequence number of
    the value it replaces, so later messages can still overwrite it.
    """
    has_value = F.col("json_value").isNotNull()
    ranked_value = F.struct(
        is_object(), F.lit(is_override), "message_seq", "json_value"
    )
    return nodes.groupBy("doc_key", "path").agg(
        F.max(F.when(has_value, ranked_value))["json_value"].alias("json_value"),
        F.max(F.when(has_value, F.col("message_seq"))).alias("message_seq"),
    )


def get_leaf_values(nodes: DataFrame) -> DataFrame:
    """Return the non-object values of merged documents, keyed by JSON Pointer."""
    return nodes.filter(~is_object()).select(
        "doc_key",
        json_pointer("path").alias("pointer"),
        from_json_text(F.col("json_value")).alias("leaf_value"),
        F.col("message_seq").alias("last_seq"),
    )


def _member_text() -> Column:
    """Serialize a node as its JSON key followed by its value, or by an opening brace for an object."""
    value = F.when(is_object(), "{").otherwise(F.coalesce("json_value", F.lit("null")))
    return F.concat(to_json_text(step(-1)), F.lit(":"), value)


def serialize_subtrees(nodes: DataFrame, level: int) -> DataFrame:
    """Serialize each object at depth ``level`` to compact ``json_text`` with sorted keys.

    Sorting by path puts nodes in output order, so the previous node is enough to determine how
    many braces to close and whether a comma is needed.
    """
    item = F.struct(
        F.slice("path", level + 1, depth()).alias("below"),
        (depth() - level).alias("depth"),
        (depth() - level + is_object().cast("int")).alias("open_after"),
        F.when(depth() == level, "{").otherwise(_member_text()).alias("text"),
    )
    items = F.col("items")

    def serialize_node(node: Column, index: Column) -> Column:
        previous = F.get(items, index - 1)
        closing_braces = F.repeat(F.lit("}"), previous["open_after"] - node["depth"])
        return F.concat_ws(
            "",
            closing_braces,
            F.when(node["depth"] <= previous["depth"], ","),
            node["text"],
        )

    trailing_braces = F.repeat(F.lit("}"), F.element_at(items, -1)["open_after"])
    json_text = F.concat(
        F.array_join(F.transform(items, serialize_node), ""), trailing_braces
    )
    return (
        nodes.filter((depth() > level) | ((depth() == level) & is_object()))
        .select("doc_key", F.slice("path", 1, level).alias("path"), item.alias("item"))
        .groupBy("doc_key", "path")
        .agg(
            F.sort_array(F.collect_list("item")).alias("items"),
            F.count_if(F.col("item.depth") == 1).alias("n_children"),
        )
        .select("doc_key", "path", "n_children", json_text.alias("json_text"))
    )


def lookup_path(nodes: DataFrame, doc_key: str, path: Sequence[str]) -> DataFrame:
    """Return the object at ``path`` in a merged document, in :func:`serialize_subtrees` format.

    An entire site can be large, so it is returned as one row per member.
    """
    if not path:
        raise ValueError(
            "name at least one key; whole documents are published as files"
        )
    subtree = filter_by_doc_keys(nodes, doc_key).filter(
        F.slice("path", 1, len(path)) == F.lit(list(path))
    )
    if subtree.filter((depth() == len(path)) & is_object()).isEmpty():
        raise NotFoundError(f"{doc_key} has no entry {'/'.join(path)}")
    level = max(len(path), 2)
    leaves = subtree.filter((depth() == level) & ~is_object()).select(
        "doc_key", "path", F.lit(0), F.coalesce("json_value", F.lit("null"))
    )
    return serialize_subtrees(subtree, level).union(leaves)


def lookup_studies(nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each site and study by (``doc_key``, ``path``), returning a ``found`` flag and its JSON."""
    joined = requests.join(serialize_subtrees(nodes, 2), ["doc_key", "path"], "left")
    found = F.col("json_text").isNotNull().alias("found")
    return with_site_and_study(joined.select("doc_key", "path", found, "json_text"))


def with_site_and_study(rows: DataFrame) -> DataFrame:
    """Split a two-key ``path`` into ``site`` and ``study`` columns."""
    other_columns = rows.drop("doc_key", "path").columns
    return rows.select(
        "doc_key", step(1).alias("site"), step(2).alias("study"), *other_columns
    )


def serialize_documents(nodes: DataFrame, doc_keys: Sequence[str] = ()) -> DataFrame:
    """Serialize documents to ``text`` lines that form each ``doc_key``'s JSON when sorted by ``place``.

    Covers the documents in ``doc_keys``, even empty ones, or by default all documents with nodes.
    """
    # 0xFF never occurs in UTF-8, so it sorts an object's closing brace after all its members.
    end_sentinel = F.unhex(F.lit("FF")).cast("string")
    members = nodes.select("doc_key", "path", "json_value", parent().alias("parent"))
    first_keys = members.groupBy("doc_key", "parent").agg(
        F.min(step(-1)).alias("first_key")
    )
    comma = F.when(step(-1) != F.col("first_key"), ",")

    def build_line(sort_key: Column, text: Column) -> Column:
        return F.struct(sort_key.alias("place"), text.alias("text"))

    opening = build_line(F.col("path"), F.concat_ws("", comma, _member_text()))
    closing = build_line(F.array_append("path", end_sentinel), F.lit("}"))
    node_lines = F.when(is_object(), F.array(opening, closing)).otherwise(
        F.array(opening)
    )
    body = skew_join(members, first_keys, ["doc_key", "parent"], "left")

    root_path = F.array().cast("array<string>")
    outer_braces = F.array(
        build_line(root_path, F.lit("{")), build_line(F.array(end_sentinel), F.lit("}"))
    )
    documents = nodes.select("doc_key").distinct()
    if doc_keys:
        documents = nodes.sparkSession.tvf.explode(F.lit(list(doc_keys))).toDF(
            "doc_key"
        )
    return body.select("doc_key", F.inline(node_lines)).unionByName(
        documents.select("doc_key", F.inline(outer_braces))
    )


def nodes_from_rows(
    doc_key: str,
    rows: DataFrame,
    path: Sequence[Column | str],
    fields: Mapping[str, Column],
    from_level: int = 1,
) -> DataFrame:
    """Convert each row to the nodes of an object at ``path``. ``fields`` are JSON text; nulls are omitted.

    Ancestor objects starting at ``from_level`` are also emitted, so duplicates are possible.
    """

    def build_node(keys: Sequence[Column | str], json_value: Column) -> Column:
        return F.struct(F.array(*keys).alias("path"), json_value.alias("json_value"))

    object_nodes = [
        build_node(path[:level], F.lit(EMPTY_OBJECT_JSON))
        for level in range(from_level, len(path) + 1)
    ]
    field_nodes = [
        build_node([*path, F.lit(name)], value) for name, value in fields.items()
    ]
    nodes = rows.select(
        F.lit(doc_key).alias("doc_key"),
        F.inline(F.array(*object_nodes, *field_nodes)),
        F.lit(None).cast("bigint").alias("message_seq"),
    )
    return nodes.dropna(subset="json_value")


def format_field(doc_key: str) -> dict[str, Column]:
    """Return the format version field of a new entry, for use with :func:`nodes_from_rows`."""
    name, version = FORMAT_VERSIONS[doc_key]
    return {name: F.lit(f'"{version}"')}


def build_update_messages(
    rows: DataFrame,
    doc_key: str,
    path: Sequence[Column | str],
    fields: Mapping[str, Column],
    sent_at: Column,
) -> DataFrame:
    """Build one queue message per row that sets ``fields`` in the entry at ``path``.

    Null fields do not overwrite existing values. The messages have no sequence number yet.
    Messages that set the same fields of the same entry share a ``topic``.
    """
    version_field, format_version = FORMAT_VERSIONS[doc_key]
    values = [value.alias(name) for name, value in fields.items()]
    update = F.struct(F.lit(format_version).alias(version_field), *values)
    for key in reversed(path):
        update = F.create_map(key, update)
    updated_fields = [F.when(value.isNotNull(), name) for name, value in fields.items()]
    return rows.select(
        sent_at.alias("sent_at"),
        F.lit(doc_key).alias("doc_key"),
        F.to_json(update, {"ignoreNullFields": "false"}).alias("updates"),
        F.to_json(F.array(*path, *updated_fields)).alias("topic"),
    )
