"""Charts whose column, stratifier and filters are known when the query is built.

A cube already contains every subtotal, so a chart is a slice of it: the rows where the charted
columns are non-null and all unreferenced columns are null. For batch evaluation of a table of
requests, see :mod:`tallyhub.operators.chart_requests`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions import filters as flt
from tallyhub.functions.column_types import COUNT_PREFIX
from tallyhub.functions.text import format_boolean
from tallyhub.model import DIMENSION_TYPES, NONE_LABEL, PACKAGE_KEYS, PATTERN_FAILED
from tallyhub.operators.cubes import in_slice, slice_mask
from tallyhub.operators.grouping import skew_join, with_group_aggregates

# Operators that combine filters (within a group, between groups). The service has always used
# the "served" semantics, while the dashboard's manual describes the "documented" ones.
FILTER_SEMANTICS = {"served": (and_, or_), "documented": (or_, and_)}


def find_count_column(columns: Sequence[str]) -> str:
    """Return a cube's count column: the first whose name starts with ``cnt``."""
    return next(
        (name for name in columns if name.startswith(COUNT_PREFIX)), COUNT_PREFIX
    )


def label_text(name: str, data_type: str) -> Column:
    """Format a dimension value as a chart label."""
    if data_type == "boolean":
        return format_boolean(F.col(name))
    if data_type.startswith("timestamp"):
        return F.col(name).cast("date").cast("string")
    return F.col(name).cast("string")


def _filter_text(name: str, data_type: str) -> Column:
    """Format a dimension value as a string for filter evaluation."""
    text = F.col(name).cast("string")
    if data_type.startswith("timestamp"):
        return F.translate(F.substring_index(text, ".", 1), " ", "T")
    return text


def get_filter_columns(filters: Sequence[str]) -> list[str]:
    return [text.partition(":")[0] for group in filters for text in group.split(",")]


def build_filter_condition(
    filters: Sequence[str],
    column: str,
    dimension_types: Mapping[str, str] = DIMENSION_TYPES,
    reading: str = "served",
    none_label: str = NONE_LABEL,
) -> Column:
    """Build a predicate on cube rows from the filter groups of a chart of ``column``.

    The missing-value label is not a date or number, so such filters on the charted column are
    skipped for its rows. Only ``isNone`` and ``isNotNone`` control whether that bar is shown.
    """
    within_group_op, between_groups_op = FILTER_SEMANTICS[reading]
    is_none_bar = F.col(column).cast("string") == none_label
    is_visible = F.lit(True)
    groups, none_bar_groups = [], []
    for group in filters:
        groups.append([])
        none_bar_groups.append([])
        for text in group.split(","):
            name, filter_type, bound, *_ = [*text.split(":", 2), None, None]
            if name not in dimension_types or filter_type not in flt.FILTER_TYPES:
                raise ValueError(f"filter {text!r} has an unknown column or type")
            compiled_filter = flt.compile_constant_filter(
                filter_type, bound, none_label
            )
            condition = flt.evaluate_filter(
                compiled_filter, _filter_text(name, dimension_types[name])
            )
            if compiled_filter["method"] == "pattern":
                condition = F.coalesce(
                    condition, F.raise_error(f"{PATTERN_FAILED}: {text!r}")
                )
            groups[-1].append(condition)
            if name != column or not flt.is_skipped_for_none_label(filter_type):
                none_bar_groups[-1].append(condition)
            elif filter_type in flt.NONE_FILTER_TYPES:
                is_visible &= is_none_bar == (filter_type == "isNone")

    def combine_groups(condition_groups: list[list[Column]]) -> Column:
        per_group = [
            reduce(within_group_op, group) for group in condition_groups if group
        ]
        return reduce(between_groups_op, per_group) if per_group else F.lit(True)

    if list(map(len, groups)) == list(map(len, none_bar_groups)):
        return combine_groups(groups)
    return is_visible & F.when(is_none_bar, combine_groups(none_bar_groups)).otherwise(
        combine_groups(groups)
    )


def build_chart(
    cube: DataFrame,
    column: str,
    stratifier: str | None = None,
    filters: Sequence[str] = (),
    per: Sequence[str] = (),
    reading: str = "served",
    none_label: str = NONE_LABEL,
) -> DataFrame:
    """Aggregate counts by ``column`` and, if given, ``stratifier``.

    Every column of ``cube`` is a dimension except the count column and the ``per`` columns, which
    group the rows into separate charts. Values keep their types, and the count is returned as
    ``cnt``. Without ``per``, the result is sorted by stratum and label.
    """
    count_col = find_count_column(cube.columns)
    dimension_types = {
        name: data_type
        for name, data_type in cube.dtypes
        if name not in (count_col, *per)
    }
    chart_cols = [column] if stratifier is None else [stratifier, column]
    if column == stratifier or not set(chart_cols) <= set(dimension_types):
        raise ValueError(
            f"cannot chart {chart_cols} of a cube with dimensions {list(dimension_types)}"
        )
    bars = (
        cube.filter(
            in_slice(chart_cols, get_filter_columns(filters), list(dimension_types))
        )
        .filter(
            build_filter_condition(
                filters, column, dimension_types, reading, none_label
            )
        )
        .groupBy(*per, *chart_cols)
        .agg(F.sum(count_col).alias("cnt"))
    )
    return bars if per else bars.orderBy(*chart_cols)


def build_stratified_chart(
    cube: DataFrame,
    column: str,
    stratifier: str,
    filters: Sequence[str] = (),
    per: Sequence[str] = (),
    none_label: str = NONE_LABEL,
) -> DataFrame:
    """Build a stratified chart with a ``label_total`` for each label.

    One person may be in several strata, so the total comes from the unstratified chart rather
    than from summing the strata.
    """
    strata = build_chart(cube, column, stratifier, filters, per, none_label=none_label)
    totals = build_chart(cube, column, None, filters, per, none_label=none_label)
    return skew_join(
        strata, totals.withColumnRenamed("cnt", "label_total"), [*per, column], "left"
    )


def compare_filter_semantics(
    cube_rows: DataFrame, column: str, filters: Sequence[str]
) -> DataFrame:
    """Compute each package's chart under both filter semantics in a single pass."""
    conditions = {
        name: build_filter_condition(filters, column, reading=name)
        for name in FILTER_SEMANTICS
    }

    def sum_matching_counts(reading: str) -> Column:
        return F.sum(F.when(F.col(reading), F.col("cnt")).otherwise(0))

    return (
        cube_rows.filter(in_slice([column], get_filter_columns(filters)))
        .withColumns(conditions)
        .groupBy(*PACKAGE_KEYS, column)
        .agg(
            sum_matching_counts("served").alias("cnt"),
            sum_matching_counts("documented").alias("cnt_documented"),
            F.bool_or(F.col("served") | F.col("documented")).alias("shown"),
        )
        .filter("shown")
        .drop("shown")
    )


def compare_sites(cube_rows: DataFrame, column: str) -> DataFrame:
    """Build each site's chart of ``column``, with each label's total across the package's sites."""
    per_site = build_chart(cube_rows, column, per=[*PACKAGE_KEYS, "site"])
    return with_group_aggregates(
        per_site, [*PACKAGE_KEYS, column], F.sum("cnt").alias("label_total")
    )


def _first_non_null_dimension(
    dimension_types: Sequence[tuple[str, str]],
) -> tuple[Column, Column]:
    """Return the name and label of a row's first non-null dimension, in the given order."""
    names = [F.when(F.col(name).isNotNull(), name) for name, _ in dimension_types]
    return F.coalesce(*names), F.coalesce(
        *[label_text(*dimension) for dimension in dimension_types]
    )


def build_column_pair_charts(
    cube_rows: DataFrame, dimension_types: Mapping[str, str] = DIMENSION_TYPES
) -> DataFrame:
    """Build all unfiltered charts for every package with one scan and one shuffle.

    Rows with two non-null dimensions are aggregated once, then expanded into both of their charts.
    """
    first_name, first_label = _first_non_null_dimension(list(dimension_types.items()))
    last_name, last_label = _first_non_null_dimension(
        list(dimension_types.items())[::-1]
    )
    n_non_null = F.bit_count(slice_mask(list(dimension_types)))
    cells = (
        cube_rows.filter(n_non_null.isin(1, 2))
        .groupBy(
            *PACKAGE_KEYS,
            first_name.alias("name_a"),
            first_label.alias("label_a"),
            F.when(n_non_null == 2, last_name).alias("name_b"),
            F.when(n_non_null == 2, last_label).alias("label_b"),
        )
        .agg(F.sum("cnt").alias("cnt"))
    )
    pair_permutations = F.stack(
        F.lit(2),
        "name_a",
        "name_b",
        "label_a",
        "label_b",
        "name_b",
        "name_a",
        "label_b",
        "label_a",
    ).alias("chart_column", "stratifier", "label", "stratum")
    return cells.select(*PACKAGE_KEYS, pair_permutations, "cnt").filter(
        F.col("chart_column").isNotNull()
    )


def summarize_missing_values(
    cube_rows: DataFrame,
    dimension_types: Mapping[str, str] = DIMENSION_TYPES,
    none_label: str = NONE_LABEL,
) -> DataFrame:
    """Compute the ``isNone`` and ``isNotNone`` chart totals per package and dimension."""
    name, label = _first_non_null_dimension(list(dimension_types.items()))
    not_none_filter = flt.compile_constant_filter("isNotNone", None, none_label)

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("cnt")).otherwise(0))

    return (
        cube_rows.filter(F.bit_count(slice_mask(list(dimension_types))) == 1)
        .select(*PACKAGE_KEYS, name.alias("chart_column"), label.alias("label"), "cnt")
        .groupBy(*PACKAGE_KEYS, "chart_column")
        .agg(
            sum_counts_if(F.col("label") == none_label).alias("none_cnt"),
            sum_counts_if(flt.evaluate_filter(not_none_filter, F.col("label"))).alias(
                "known_cnt"
            ),
        )
        .withColumn(
            "none_share",
            F.try_divide("none_cnt", F.col("none_cnt") + F.col("known_cnt")),
        )
    )
