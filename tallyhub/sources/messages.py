"""Flatten queued JSON updates into rows.

Documents and their updates share one row schema, the *node*: ``doc_key``, the key ``path``, the
``json_value`` at that path as compact JSON, and the source ``message_seq``. An object is a node
with the value ``{}`` plus a child node for each entry. JSON null maps to SQL null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions.arrays import bind_once
from tallyhub.functions.text import to_json_text
from tallyhub.session import apply_defaults

EMPTY_OBJECT_JSON = "{}"

# The expected document depth. These levels are flattened in generated code; deeper levels fall back
# to a slower per-row loop.
_TYPICAL_NESTING_DEPTH = 6

# Variant parsing would turn 2.0 into 2 and 1e400 into infinity, so all numbers except plain integers
# are encoded as sentinel-wrapped strings. The pattern skips strings and integers to find the next one.
_NUMBER_SENTINEL = "﷐"
_INEXACT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d{1,18}+(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?=\s*+[,\]}])"
)


def _get_object_entries(value: Column | str) -> Column:
    """Return a variant's entries as ``key``/``value`` structs, or null if it is not an object."""
    return F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))


def _parse_update_entries() -> Column:
    """Parse ``updates`` into its top-level entries, or null unless it is a single valid JSON object."""
    encoded = F.regexp_replace(
        "updates",
        _INEXACT_NUMBER_PATTERN,
        f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"',
    )
    # The parser ignores trailing content. The end marker is the second element only if there is none.
    end_marker = F.xxhash64("updates").cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), encoded, F.lit(","), end_marker, F.lit("]"))
    )

    def unwrap(parsed: Column) -> Column:
        root_entries = F.map_entries(
            F.try_variant_get(parsed, "$[0]", "map<string, variant>")
        )
        return F.when(
            F.try_variant_get(parsed, "$[1]", "string") == end_marker, root_entries
        )

    return bind_once(wrapped, unwrap)


def unreadable(messages: DataFrame) -> DataFrame:
    """Return the messages whose payload is not a single valid JSON object."""
    apply_defaults(messages.sparkSession)
    return messages.filter(_parse_update_entries().isNull())


def _expand_objects(nodes: Column, _: Column) -> Column:
    """In a (path, value) array, insert each object's children after it and set its value to null."""

    def expand_node(node: Column) -> Column:
        def build_child(entry: Column) -> Column:
            return F.struct(
                F.array_append(node.path, entry.key).alias("path"), entry.value
            )

        parent = node.withField("value", F.lit(None).cast("variant"))
        expanded = F.array_prepend(
            F.transform(_get_object_entries(node.value), build_child), parent
        )
        return F.coalesce(expanded, F.array(node))

    return F.flatten(F.transform(nodes, expand_node))


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Flatten valid messages of any depth into nodes, preserving numeric literals as sent."""
    apply_defaults(messages.sparkSession)
    message_keys = ["doc_key", "message_seq"]
    # An inner explode would make Spark parse each message two more times for its emptiness check.
    nodes = messages.select(
        *message_keys, F.inline_outer(_parse_update_entries())
    ).filter("key IS NOT NULL")
    nodes = nodes.selectExpr(*message_keys, "array(key) AS path", "value")

    # The prepended null retains each expanded object as a node with a null value.
    entries = F.posexplode_outer(
        F.array_prepend(_get_object_entries("value"), None)
    ).alias("nth", "member")
    for _ in range(_TYPICAL_NESTING_DEPTH - 1):
        nodes = nodes.select("*", entries).selectExpr(
            *message_keys,
            "if(nth > 0, concat(path, array(member.key)), path) AS path",
            "if(nth IS NULL, value, member.value) AS value",
        )

    initial = F.array(F.struct("path", "value")).cast(
        "array<struct<path array<string>, value variant>>"
    )
    open_braces = F.regexp_extract_all(F.to_json("value"), F.lit(r"\{"), 0)
    nested_nodes = F.when(
        _get_object_entries("value").isNotNull(),
        F.aggregate(open_braces, initial, _expand_objects),
    )
    nodes = nodes.select("*", F.explode_outer(nested_nodes).alias("deep")).selectExpr(
        *message_keys,
        "nvl(deep.path, path) AS path",
        "nvl2(deep, deep.value, value) AS value",
    )
    return nodes.select(
        "doc_key", "path", _serialize_node_value().alias("json_value"), "message_seq"
    )


def _serialize_node_value() -> Column:
    # Quoting a string directly is several times faster than serializing its variant.
    quoted = to_json_text(F.col("value").cast("string"))
    json_text = F.when(F.schema_of_variant("value") == "STRING", quoted).otherwise(
        F.to_json("value")
    )
    decoded = F.replace(
        F.replace(json_text, F.lit(f'"{_NUMBER_SENTINEL}')),
        F.lit(f'{_NUMBER_SENTINEL}"'),
    )
    return F.when(F.isnull("value"), EMPTY_OBJECT_JSON).when(
        ~F.is_variant_null("value"), decoded
    )
