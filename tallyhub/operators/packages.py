"""A generic row format that lets packages with different schemas share one query plan.

Each row stores ``values`` as a string array, aligned with its package's ``columns`` sorted by name.
Aggregate rows also have ``cnt``, and flat table rows have ``row_no``. The *tables* DataFrame holds
each package's metadata: its ``package_type``, its ordered ``file_columns`` and its ``total``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions import keys
from tallyhub.functions.column_types import to_spark_type
from tallyhub.functions.text import format_decimal, format_label
from tallyhub.model import (
    DIMENSION_TYPES,
    FLAT_VALUE_TYPES,
    PACKAGE_KEYS,
    SITE_PACKAGE_KEYS,
)
from tallyhub.operators import profile
from tallyhub.operators.grouping import skew_join
from tallyhub.sources.tables import FILE_COLUMNS_TYPE

# Maps Spark type names to the storage type names in ``file_columns``, where they differ.
_STORAGE_TYPES = {"int": "int32", "bigint": "int64", "double": "float64"}


def from_unified_rows(
    rows: DataFrame, column_types: Mapping[str, str] = DIMENSION_TYPES
) -> DataFrame:
    """Pack the columns listed in ``column_types`` into the ``columns`` and ``values`` arrays."""
    names = sorted(column_types)
    string_values = [
        (
            format_decimal(F.col(name))
            if column_types[name] == "double"
            else F.col(name).cast("string")
        )
        for name in names
    ]
    return rows.withColumns(
        {"columns": F.lit(names), "values": F.array(*string_values)}
    ).drop(*names)


def get_unified_tables(files: DataFrame, package_type: str) -> DataFrame:
    """Return the files' target tables, each with the unified schema columns that its files declare."""
    is_cube = package_type == "cube"
    columns = [
        F.when(
            F.bool_or(F.array_contains("file_columns.col_name", name)),
            F.struct(F.lit(name), F.lit(_STORAGE_TYPES.get(spark_type, spark_type))),
        )
        for name, spark_type in (
            DIMENSION_TYPES if is_cube else FLAT_VALUE_TYPES
        ).items()
    ]
    site = F.lit(None).cast("string") if is_cube else F.col("site")
    return files.groupBy(*PACKAGE_KEYS, site.alias("site")).agg(
        F.lit(package_type).alias("package_type"),
        F.array_compact(F.array(*columns))
        .cast(FILE_COLUMNS_TYPE)
        .alias("file_columns"),
        F.lit(None).cast("array<string>").alias("mixed_columns"),
    )


def filter_cube_tables(tables: DataFrame) -> DataFrame:
    return tables.filter(F.col("package_type") == "cube")


def build_cell_report(aggregates: DataFrame) -> DataFrame:
    """Sum the counts per cell, formatting each cell as ``|``-delimited ``name=value`` pairs."""
    pairs = F.zip_with(
        "columns", "values", lambda name, value: F.concat(name, F.lit("="), value)
    )
    cells = aggregates.groupBy(
        *SITE_PACKAGE_KEYS, F.array_join(pairs, "|").alias("cell")
    )
    return cells.agg(F.sum("cnt").alias("cnt"))


def totals(aggregates: DataFrame) -> DataFrame:
    """Return each aggregate's maximum count, grand total, cell count and site count."""
    all_sites_count = F.when(F.col("site").isNull(), F.col("cnt"))
    return aggregates.groupBy(*PACKAGE_KEYS).agg(
        F.max(all_sites_count).alias("total"),
        F.max(F.when(F.size(F.array_compact("values")) == 0, all_sites_count)).alias(
            "grand_total"
        ),
        F.count_if(F.col("site").isNull()).alias("n_cells"),
        F.count_distinct("site").alias("n_sites"),
    )


def profile_tables(
    tables: DataFrame, aggregates: DataFrame, flat_rows: DataFrame | None = None
) -> DataFrame:
    """Compute the tables' column metadata from their written rows."""
    rows = aggregates.filter(F.col("site").isNotNull()).select(
        keys.package_id().alias("table_id"),
        F.array_append("columns", "site").alias("columns"),
        F.array_append("values", F.col("site")).alias("values"),
    )
    if flat_rows is not None:
        rows = rows.union(flat_rows.select(keys.flat_table_id(), "columns", "values"))
    named_values = F.inline(F.arrays_zip("columns", "values")).alias(
        "column_name", "value"
    )
    distinct_counts = (
        rows.select("table_id", named_values)
        .filter(F.col("value").isNotNull())
        .groupBy("table_id", "column_name")
        .agg(F.count_distinct("value").alias("n_distinct"))
    )
    return profile.describe_tables(with_table_identifiers(tables), distinct_counts)


def with_table_identifiers(tables: DataFrame) -> DataFrame:
    """Add each table's id, package name and published key."""
    return profile.with_table_columns(tables, F.col("package_type") == "flat")


def _dimensions() -> Column:
    return F.filter("file_columns", lambda column: column["col_name"] != "cnt")


def to_chart_packages(tables: DataFrame) -> DataFrame:
    """Convert cube tables to the *packages* schema of :mod:`tallyhub.operators.chart_requests`."""
    dimensions = F.sort_array(_dimensions())
    column_types = F.transform(dimensions["col_type"], to_spark_type)
    return filter_cube_tables(tables).select(
        *PACKAGE_KEYS,
        keys.package_id().alias("package_id"),
        F.array_prepend(dimensions["col_name"], "site").alias("columns"),
        F.array_prepend(column_types, "string").alias("column_types"),
    )


def to_chart_cells(aggregates: DataFrame) -> DataFrame:
    """Convert aggregates to the *cells* schema of :mod:`tallyhub.operators.chart_requests`."""
    values = F.array_prepend("values", F.col("site"))
    non_null_mask = F.transform(
        values, lambda value: F.nvl2(value, F.lit("1"), F.lit("0"))
    )
    return aggregates.select(
        keys.package_id().alias("package_id"),
        F.array_join(non_null_mask, "").alias("slice"),
        values.alias("values"),
        "cnt",
    )


def build_column_charts(tables: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Build an unfiltered chart for every column of every aggregate, including ``site``."""
    single_column_cells = to_chart_cells(aggregates).filter(
        F.col("slice").rlike(r"\A0*10*\z")
    )
    column_index = F.instr("slice", "1") - 1
    label = format_label(
        F.get("values", column_index), F.get("column_types", column_index)
    )
    return (
        skew_join(single_column_cells, to_chart_packages(tables), ["package_id"])
        .groupBy(
            *PACKAGE_KEYS,
            F.get("columns", column_index).alias("chart_column"),
            label.alias("label"),
        )
        .agg(F.sum("cnt").alias("cnt"))
    )
