"""Infer the type that the dashboard uses to display a column.

Dates in cubes are usually stored as strings, because the same column also holds the missing-value
label. The column name therefore takes precedence over the storage type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes that identify date columns, and names that identify statistic columns.
DATE_UNITS = ["year", "month", "week", "day"]
STATISTIC_NAMES = ["median", "average", "std_dev", "percentage"]

COUNT_PREFIX = "cnt"

# Spark type for each storage type prefix pattern. Unmatched types are treated as strings.
_SPARK_TYPES_BY_PATTERN = {
    "u?int": "bigint",
    "float": "double",
    "decimal": "decimal(38,18)",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
}

# Columns of these types sort numerically; all others sort by code point.
NUMERIC_TYPES = ["bigint", "int", "double", "decimal(38,18)"]


def to_spark_type(storage_type: Column) -> Column:
    """Return the Spark type that a column's string values can be cast back to."""
    cases = [
        F.when(storage_type.rlike(rf"\A{pattern}"), dtype)
        for pattern, dtype in _SPARK_TYPES_BY_PATTERN.items()
    ]
    return F.coalesce(*cases, F.lit("string"))


def sort_key(text: Column, data_type: Column) -> Column:
    """Build a sort key that orders string values according to their data type, nulls last."""
    number = F.when(data_type.isin(NUMERIC_TYPES), text)
    return F.struct(
        text.isNull().alias("is_null"),
        number.try_cast("double").alias("rough"),
        F.when(F.length(number) > 15, number.try_cast("decimal(38,18)")).alias("exact"),
        text.alias("text"),
    )


def _infer_date_unit(name: Column, storage_type: Column) -> Column:
    suffix_cases = [F.when(name.endswith(unit), unit) for unit in DATE_UNITS]
    return F.coalesce(
        *suffix_cases, F.when(storage_type.isin("date", "timestamp"), "day")
    )


def _infer_numeric_type(storage_type: Column) -> Column:
    return F.when(storage_type.rlike(r"\Au?int"), "integer").when(
        storage_type.isin("float32", "float64"), "float"
    )


def semantic_type(name: Column, storage_type: Column) -> Column:
    """Classify a column as year, month, week, day, integer, float, boolean, double or string."""
    return F.coalesce(
        _infer_date_unit(name, storage_type),
        F.when(name.startswith(COUNT_PREFIX), "integer"),
        _infer_numeric_type(storage_type),
        F.when(storage_type == "boolean", "boolean"),
        F.when(name.isin(STATISTIC_NAMES), "double"),
        F.lit("string"),
    )


def legacy_type(name: Column, storage_type: Column) -> Column:
    """Infer the type for version 1 of the column metadata, which had no boolean or double."""
    return F.coalesce(
        _infer_date_unit(name, storage_type),
        F.when(name.contains(COUNT_PREFIX), "integer"),
        _infer_numeric_type(storage_type),
        F.when(storage_type == "boolean", "float"),
        F.lit("string"),
    )
