"""Format values as text for delimited records and JSON."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhub.functions.arrays import bind_once

# Maps Spark types to the Table Schema standard's types. Unlisted types are treated as strings.
_SCHEMA_TYPES = {
    "int": "integer",
    "bigint": "integer",
    "float": "number",
    "double": "number",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "datetime",
    "timestamp_ntz": "datetime",
    "decimal(38,18)": "number",
}


def format_boolean(flag: Column) -> Column:
    """Format a boolean as ``True`` or ``False`` for charts and downloads."""
    return F.when(flag, "True").when(~flag, "False")


def capitalise_boolean(text: Column) -> Column:
    """Capitalise ``true`` and ``false`` for display, leaving other values unchanged."""
    return F.when(text.isin("true", "false"), F.initcap(text)).otherwise(text)


def format_label(text: Column, data_type: Column) -> Column:
    """Format a string value as a chart label. Timestamps show only the date."""
    date_part = F.regexp_replace(text, r"\A(\d{4}-\d\d-\d\d)T.*", "$1")
    label = F.when(data_type == "boolean", capitalise_boolean(text))
    return label.when(data_type.startswith("timestamp"), date_part).otherwise(text)


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert an unsigned number such as ``1.250e-03`` to plain decimal notation."""
    digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    zero = F.lit("0")
    padded = F.concat(F.repeat(zero, -exponent), digits, F.repeat(zero, exponent))
    decimal_text = F.overlay(padded, F.lit("."), F.greatest(exponent, F.lit(0)) + 2, 0)
    return F.regexp_replace(decimal_text, r"(\.\d+?)0*\z", "$1")


def format_decimal(number: Column) -> Column:
    """Format a double as its shortest round-trip string, with a decimal point and no exponent."""
    default_text = number.cast("string")
    magnitude = F.abs(number)
    # The JVM sometimes prints one more digit than necessary, so try lower precisions first.
    candidates = [
        F.format_string(f"%.{precision}e", magnitude) for precision in (14, 15, 16)
    ]
    shortest = F.coalesce(
        *[F.when(text.cast("double") == magnitude, text) for text in candidates]
    )
    sign = F.when(number < 0, "-").otherwise("")
    expanded = F.concat(sign, bind_once(shortest, _expand_scientific_notation))
    return F.when(
        default_text.contains("E") | (F.length(default_text) > 16), expanded
    ).otherwise(default_text)


def format_delimited_field(value: Column, data_type: str, separator: str) -> Column:
    """Format a field of a delimited record. Nulls become empty; strings are quoted only if needed."""
    if data_type == "boolean":
        text = format_boolean(value)
    elif data_type == "double":
        text = format_decimal(value)
    elif data_type == "string":
        quote = F.lit('"')
        quoted = F.concat(quote, F.replace(value, quote, F.lit('""')), quote)
        text = F.when(value.rlike(rf'[\Q{separator}\E"\r\n]'), quoted).otherwise(value)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def to_json_text(value: Column, data_type: str = "string") -> Column:
    """Encode a string, number or boolean as JSON, keeping SQL nulls and quoting NaN and infinities."""
    text, quote = value.cast("string"), F.lit('"')
    quoted = F.concat(quote, text, quote)
    if data_type == "string":
        escaped = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
        return F.when(text.rlike(r'["\\\x00-\x1f]'), escaped).otherwise(quoted)
    if data_type == "double":
        return F.when(F.isnan(value - value), quoted).otherwise(text)
    return text


def schema_field(name: str, data_type: str) -> str:
    """Build a column's field descriptor for the schema of a JSON download."""
    field = {"name": name, "type": _SCHEMA_TYPES.get(data_type, "string")}
    return json.dumps(field, separators=(",", ":"))


def schema_type(data_type: Column) -> Column:
    """Map a Spark type to the Table Schema type used in JSON downloads."""
    cases = [
        F.when(data_type == spark_type, name)
        for spark_type, name in _SCHEMA_TYPES.items()
    ]
    return F.coalesce(*cases, F.lit("string"))


def from_json_text(json_text: Column) -> Column:
    """Unquote a JSON string. Other JSON values are returned unchanged."""
    return (
        F.when(~json_text.startswith('"'), json_text)
        .when(json_text.contains("\\"), F.get_json_object(json_text, "$"))
        .otherwise(F.replace(json_text, F.lit('"')))
    )


def json_integer(json_text: Column) -> Column:
    """Parse a JSON integer as a bigint. Return null for any other JSON value."""
    return F.when(json_text.rlike(r"\A-?\d+\z"), json_text.try_cast("bigint"))


def json_pointer(path: Column | str) -> Column:
    """Convert an array of keys to a JSON Pointer (RFC 6901)."""

    def encode_segment(key: Column) -> Column:
        escaped = F.replace(
            F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
        )
        return F.concat(F.lit("/"), escaped)

    joined = F.array_join(path, "")
    escaped = F.array_join(F.transform(path, encode_segment), "")
    unescaped = F.concat(F.lit("/"), F.array_join(path, "/"))
    return F.when(joined.contains("~") | joined.contains("/"), escaped).otherwise(
        unescaped
    )
