"""Batch evaluation of a table of chart requests with a single join.

Identical requests are deduplicated into one *chart*. A chart can only use the slices of its package
in which the charted columns are non-null and all unreferenced columns are null, so charts are joined
to cube cells on (package, slice), skipping the rest of the cube. Only existing slices are considered,
so there is no limit on the number of columns or filters.

Packages may have different schemas. Two inputs describe them:

* *packages*: ``package_id`` and the parallel arrays ``columns`` and ``column_types``. Index 0 is the
  site, and a null name marks a column that is missing from the package.
* *cells*: ``package_id``, ``values`` as strings by column index, ``cnt``, and ``slice``: a bit string
  with 0 for each null value and 1 for each non-null value.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions import filters as flt
from tallyhub.functions import keys
from tallyhub.functions.text import format_label
from tallyhub.model import (
    DIMENSION_TYPES,
    DIMENSIONS,
    NONE_LABEL,
    PACKAGE_KEYS,
    PATTERN_FAILED,
)
from tallyhub.operators.cubes import slice_mask
from tallyhub.operators.grouping import (
    fan_out_join,
    flag_matches,
    prefilter_by_keys,
    skew_join,
    with_group_aggregates,
)
from tallyhub.session import materialize

CHART_KEYS = ["package_id", "chart_column", "stratifier", "filters"]
SLICE_KEYS = ["package_id", "slice"]
GRID_COLUMNS = ["height", "width"]

# A slice's charts and cells are joined in blocks of about this size, each with its own salted join key.
CHARTS_PER_BLOCK = 128
CELLS_PER_BLOCK = 2048


class CellSource(NamedTuple):
    """The available slices, each with a row ``count``, and a function to get the cells of given slices.

    The returned cells include the ``GRID_COLUMNS`` of the requested slice.
    """

    slices: DataFrame
    cells_of: Callable[[DataFrame], DataFrame]


class ChartResults(NamedTuple):
    """The ``status`` of each ``chart_id``, and the bars of the charts whose status is ``ok``."""

    statuses: DataFrame
    bars: DataFrame


def with_chart_id(requests: DataFrame) -> DataFrame:
    """Add ``chart_id``, a hash shared by identical requests. Null filters become an empty array."""
    normalized = requests.withColumn("filters", F.coalesce("filters", F.array()))
    return normalized.withColumn(
        "chart_id", F.unhex(F.sha2(F.to_json(F.struct(*CHART_KEYS)), 256))
    )


def deduplicate_charts(requests: DataFrame) -> DataFrame:
    return with_chart_id(requests).select("chart_id", *CHART_KEYS).distinct()


def explode_filters(requests: DataFrame, none_label: str = NONE_LABEL) -> DataFrame:
    """Return one row per request filter, with its position, column, type, bound and family."""
    groups = requests.select(
        "request_id", F.posexplode("filters").alias("group_at", "group")
    )
    raw_filters = groups.select(
        "request_id",
        "group_at",
        F.posexplode(flt.split_filter_group(F.col("group"))).alias("at", "text"),
    )
    return raw_filters.withColumn(
        "parsed", flt.parse_filter(F.col("text"), none_label)
    ).select(
        "request_id",
        (F.col("group_at") + 1).alias("group_no"),
        (F.col("at") + 1).alias("filter_no"),
        F.col("parsed.column").alias("filter_column"),
        F.col("parsed.type").alias("filter_type"),
        F.col("parsed.bound").alias("filter_bound"),
        "parsed.family",
    )


def select_single_filter_requests(requests: DataFrame, family: str) -> DataFrame:
    """Return the unstratified requests whose only filter belongs to the given family."""
    groups = F.array_compact("filters")
    first_group = F.get(groups, 0)
    has_single_filter = (F.size(groups) == 1) & ~first_group.contains(",")
    filter_types = [
        name for name, spec in flt.FILTER_TYPES.items() if spec.family == family
    ]
    in_family = F.get(F.split(first_group, ":"), 1).isin(filter_types)
    return requests.filter(F.col("stratifier").isNull() & has_single_filter & in_family)


def packages_from_files(
    files: DataFrame, dimension_types: Mapping[str, str] = DIMENSION_TYPES
) -> DataFrame:
    """Derive each package's schema from its accepted files: the site plus the dimensions they declare."""
    declared_columns = F.col("file_columns.col_name")
    columns = [
        F.when(F.bool_or(F.array_contains(declared_columns, name)), name)
        for name in dimension_types
    ]
    return files.groupBy(keys.package_id().alias("package_id")).agg(
        F.array(F.lit("site"), *columns).alias("columns"),
        F.lit(["string", *dimension_types.values()]).alias("column_types"),
    )


def join_packages(charts: DataFrame, packages: DataFrame) -> DataFrame:
    """Left join each chart to its package schema, which is null for unknown packages."""
    return skew_join(charts, packages, ["package_id"], "left")


def with_dimensions(
    charts: DataFrame, dimension_types: Mapping[str, str] = DIMENSION_TYPES
) -> DataFrame:
    """Add a fixed schema to every chart, containing all the given dimensions but not the site."""
    return charts.withColumns(
        {
            "columns": F.lit([None, *dimension_types]),
            "column_types": F.lit(["string", *dimension_types.values()]),
        }
    )


def cells_from_rows(
    rows: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> CellSource:
    """Build a cell source from per-site cube rows.

    Rows are joined to the requested slices and summed while still narrow, then cast to strings.
    A row produces a site-level cell only if that slice is also requested. The join and the
    aggregation share one shuffle, and most rows of other slices are filtered out before it.
    """
    rows_with_mask = rows.withColumn("mask", slice_mask(dimensions))
    mask_bits = F.reverse(F.lpad(F.bin("mask"), len(dimensions), "0"))
    slice_col = F.explode(
        F.array(*[F.concat(F.lit(site_bit), mask_bits) for site_bit in "01"])
    ).alias("slice")
    row_counts = rows_with_mask.groupBy(*PACKAGE_KEYS, "mask").count()

    def get_cells(slices: DataFrame) -> DataFrame:
        # IDs are never empty, so "" is a null sentinel. The sum could not reuse a null-safe join's shuffle.
        join_keys = ["package_id", "mask"]
        slices = slices.fillna("", "package_id").withColumn(
            "marks", F.substr("slice", F.lit(2))
        )
        mask = F.conv(F.reverse("marks"), 2, 10).cast("bigint")
        by_mask = slices.groupBy("package_id", "marks")
        # Derive the join key last to force a separate shuffle on this side, so a skewed slice can be split.
        by_mask = by_mask.agg(
            F.collect_set(F.struct("slice", *GRID_COLUMNS)).alias("slices")
        ).withColumn("mask", mask)
        keyed_rows = rows_with_mask.withColumn("package_id", keys.package_id()).fillna(
            "", "package_id"
        )
        keyed_rows = prefilter_by_keys(
            keyed_rows, slices.withColumn("mask", mask), join_keys
        )
        matched = keyed_rows.join(by_mask.drop("marks").hint("shuffle_hash"), join_keys)
        site = F.when(F.col("slice").startswith("1"), F.col("site")).alias("site")
        cells = matched.select("*", F.inline("slices")).groupBy(
            *SLICE_KEYS, "mask", *GRID_COLUMNS, site, *dimensions
        )
        values = F.array(
            *[F.col(name).cast("string") for name in ("site", *dimensions)]
        )
        summed = cells.agg(F.sum("cnt").alias("cnt")).select(
            *SLICE_KEYS, *GRID_COLUMNS, values.alias("values"), "cnt"
        )
        return summed.withColumn("package_id", F.nullif("package_id", F.lit("")))

    return CellSource(
        row_counts.select(keys.package_id().alias("package_id"), slice_col, "count"),
        get_cells,
    )


def cells_from_aggregates(cells: DataFrame) -> CellSource:
    """Build a cell source from pre-aggregated cells."""

    def get_cells(slices: DataFrame) -> DataFrame:
        return skew_join(
            prefilter_by_keys(cells, slices, SLICE_KEYS),
            slices.hint("shuffle_hash"),
            SLICE_KEYS,
        )

    return CellSource(cells.groupBy(*SLICE_KEYS).count(), get_cells)


def _column_position(name: Column) -> Column:
    """Return the zero-based index of a column in the chart's package, or -1 if it is missing."""
    return F.coalesce(F.array_position("columns", name) - 1, F.lit(-1)).cast("int")


def validate_charts(charts: DataFrame, none_label: str = NONE_LABEL) -> DataFrame:
    """Add ``status`` (``ok`` or the first validation error) and the parsed filter ``groups``.

    The input must have the columns of a chart or request and those of its package.
    """

    def parse_group(group: Column) -> Column:
        return F.transform(
            flt.split_filter_group(group),
            lambda text: flt.parse_filter(text, none_label),
        )

    def is_valid_for_package(parsed: Column) -> Column:
        index = _column_position(parsed["column"])
        is_type_compatible = (parsed["family"] != "boolean") | (
            F.get("column_types", index) == "boolean"
        )
        return (index >= 0) & is_type_compatible & flt.is_valid_filter(parsed)

    column = F.col("chart_column")
    stratifier = F.col("stratifier")
    is_invalid_stratifier = (_column_position(stratifier) < 0) | (stratifier == column)
    status = (
        F.when(F.col("columns").isNull(), "unknown_package")
        .when(_column_position(column) < 0, "bad_column")
        .when(stratifier.isNotNull() & is_invalid_stratifier, "bad_stratifier")
        .when(~F.forall(F.flatten("groups"), is_valid_for_package), "bad_filter")
        .otherwise("ok")
    )
    groups = F.transform(F.array_compact(F.coalesce("filters", F.array())), parse_group)
    return charts.withColumn("groups", groups).withColumn("status", status)


def compile_charts(
    validated_charts: DataFrame, none_label: str = NONE_LABEL
) -> DataFrame:
    """Compile validated charts for :func:`evaluate_charts`. ``groups`` is null unless the status is ``ok``."""
    none_exempt_types = [
        name for name in flt.FILTER_TYPES if flt.is_skipped_for_none_label(name)
    ]
    column_index = F.col("column_at")
    stratifier_index = F.col("stratifier_at")
    groups = F.col("groups")

    def compile_predicate(parsed: Column) -> Column:
        skip_for_none_bar = (parsed["column"] == F.col("chart_column")) & parsed[
            "type"
        ].isin(none_exempt_types)
        index = _column_position(parsed["column"])
        return F.struct(
            index.alias("at"),
            F.get("column_types", index)
            .startswith("timestamp")
            .alias("drops_fraction"),
            parsed["type"].alias("type"),
            skip_for_none_bar.alias("spares_none_bar"),
            flt.compile_filter(parsed, none_label).alias("compiled"),
        )

    def has_chart_column_filter(filter_type: str) -> Column:
        return F.exists(
            F.flatten(groups),
            lambda predicate: predicate["spares_none_bar"]
            & (predicate["type"] == filter_type),
        )

    is_ok = F.col("status") == "ok"
    compiled = validated_charts.withColumns(
        {
            "column_at": _column_position(F.col("chart_column")),
            "stratifier_at": F.nullif(_column_position(F.col("stratifier")), F.lit(-1)),
            "groups": F.when(
                is_ok, F.transform(groups, lambda g: F.transform(g, compile_predicate))
            ),
        }
    )
    charted_indices = F.array_compact(F.array(column_index, stratifier_index))

    def required_indices(predicates: Column) -> Column:
        return F.array_union(
            charted_indices, F.filter(predicates, lambda p: p["type"] != "isNull")["at"]
        )

    required = F.when(F.size(groups) == 0, F.array(charted_indices)).otherwise(
        F.transform(groups, required_indices)
    )
    return compiled.select(
        "chart_id",
        "package_id",
        "status",
        column_index,
        stratifier_index,
        F.get("column_types", column_index).alias("label_type"),
        F.get("column_types", stratifier_index).alias("stratum_type"),
        groups,
        has_chart_column_filter("isNone").alias("only_none_bar"),
        has_chart_column_filter("isNotNone").alias("hides_none_bar"),
        F.array_union(charted_indices, F.flatten(groups)["at"]).alias("named"),
        F.array_distinct(required).alias("needs"),
    )


def prepare_charts(
    requests: DataFrame, packages: DataFrame, none_label: str = NONE_LABEL
) -> DataFrame:
    """Deduplicate requests into charts, then validate, compile and materialize them."""
    charts = join_packages(deduplicate_charts(requests), packages)
    return materialize(compile_charts(validate_charts(charts, none_label), none_label))


def _matches_filters(none_label: str) -> Column:
    """Return whether a cell passes all filters in any of its chart's groups, or there are no groups.

    For the missing-value bar, filters flagged ``spares_none_bar`` are skipped, as are any groups left
    empty by that. The result is null if it depends on an expression that could not be evaluated.
    """
    is_none_bar = F.get("values", "column_at") == none_label

    def is_skipped(predicate: Column) -> Column:
        return predicate["spares_none_bar"] & is_none_bar

    def is_satisfied(predicate: Column) -> Column:
        value = F.get("values", predicate["at"])
        normalized_value = F.when(
            predicate["drops_fraction"], F.substring_index(value, ".", 1)
        ).otherwise(value)
        return is_skipped(predicate) | flt.evaluate_filter(
            predicate["compiled"], normalized_value
        )

    def all_skipped(group: Column) -> Column:
        return F.forall(group, is_skipped)

    is_hidden = F.when(is_none_bar, F.col("hides_none_bar")).otherwise(
        F.col("only_none_bar")
    )
    any_group_matches = F.exists(
        "groups", lambda group: ~all_skipped(group) & F.forall(group, is_satisfied)
    )
    return (F.size("groups") == 0) | (
        ~is_hidden & (any_group_matches | F.forall("groups", all_skipped))
    )


def _join_cells(charts: DataFrame, sources: Sequence[CellSource]) -> DataFrame:
    """Join each chart to the cells of its slices.

    A chart can use a slice whose non-null columns are all referenced by the chart and include every
    column required by at least one group. To limit skew, a large or frequently requested slice is
    salted into a grid of blocks. Each cell is hashed to one grid row and each chart to one grid
    column, so every pair is joined exactly once and blocks stay small.
    """

    def hash_salt(bucket_count_col: str, hash_col: str) -> Column:
        return F.pmod(F.xxhash64(hash_col), F.col(bucket_count_col)) + 1

    def explode_salts(bucket_count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(1), bucket_count_col))

    non_null_indices = F.expr(
        "filter(sequence(0, length(slice) - 1), at -> substr(slice, at + 1, 1) = '1')"
    )
    slices = reduce(DataFrame.union, [source.slices for source in sources])
    slices = slices.select(
        *SLICE_KEYS, F.ceil(F.col("count") / CELLS_PER_BLOCK).alias("height")
    )
    candidate_slices = slices.withColumn("filled", non_null_indices).withColumn(
        "column_at", F.explode("filled")
    )
    chart_slices = skew_join(
        charts, candidate_slices, ["package_id", "column_at"]
    ).filter(
        "forall(filled, at -> array_contains(named, at))"
        " AND exists(needs, own -> forall(own, at -> array_contains(filled, at)))"
    )
    width = F.ceil(F.count("*") / CHARTS_PER_BLOCK).alias("width")
    chart_slices = materialize(chart_slices.select("chart_id", *SLICE_KEYS, "height"))
    grids = chart_slices.groupBy(*SLICE_KEYS).agg(
        F.max("height").alias("height"), width
    )
    chart_slices = chart_slices.select("chart_id", *SLICE_KEYS).distinct()

    cells = reduce(
        DataFrame.unionByName, [source.cells_of(grids) for source in sources]
    )
    salted_cells = cells.withColumns(
        {
            "grid_row": hash_salt("height", "values"),
            "grid_column": explode_salts("width"),
        }
    )
    salted_charts = skew_join(chart_slices, grids, SLICE_KEYS).withColumns(
        {
            "grid_row": explode_salts("height"),
            "grid_column": hash_salt("width", "chart_id"),
        }
    )
    join_keys = [*SLICE_KEYS, "grid_row", "grid_column"]
    return skew_join(
        salted_cells,
        charts.join(salted_charts.drop("package_id", *GRID_COLUMNS), "chart_id"),
        join_keys,
    )


def evaluate_charts(
    charts: DataFrame, sources: Sequence[CellSource], none_label: str = NONE_LABEL
) -> ChartResults:
    """Evaluate prepared charts. Each bar has ``chart_id``, ``stratum``, ``label``, their types and ``cnt``.

    A chart whose regular expression fails on any of its cells is rejected without affecting other charts.
    ``charts`` is read several times, so it should be materialized.
    """

    def format_value(name: str, index_col: str) -> Column:
        return format_label(F.get("values", index_col), F.col(f"{name}_type")).alias(
            name
        )

    labels = [
        format_value("stratum", "stratifier_at"),
        format_value("label", "column_at"),
    ]
    bars = materialize(
        _join_cells(charts.filter(F.col("status") == "ok"), sources)
        .withColumn("passes", _matches_filters(none_label))
        .filter("passes IS NOT false")
        .groupBy("chart_id", "stratum_type", "label_type", *labels)
        .agg(F.sum("cnt").alias("cnt"), F.bool_or(F.isnull("passes")).alias("failed"))
    )
    statuses = charts.select("chart_id", "status")
    failed = bars.filter("failed").select("chart_id")
    if not failed.isEmpty():
        status = (
            F.when(F.col("failed"), PATTERN_FAILED)
            .otherwise(F.col("status"))
            .alias("status")
        )
        statuses = flag_matches(statuses, failed, ["chart_id"], "failed").select(
            "chart_id", status
        )
        bars = skew_join(bars, failed.distinct(), ["chart_id"], "anti")
    return ChartResults(statuses, bars.drop("failed"))


def join_bars_to_requests(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each request to the bars of its chart."""
    request_charts = with_chart_id(requests).select("request_id", "chart_id")
    chart_bars = bars.select("chart_id", "stratum", "label", "cnt")
    return fan_out_join(request_charts, chart_bars, ["chart_id"], "request_id").drop(
        "chart_id"
    )


def get_rejected_requests(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the requests whose chart is not ``ok``, with its status as ``reason``."""
    status = F.col("status")
    rejected_charts = statuses.filter(status != "ok").select(
        "chart_id", status.alias("reason")
    )
    return skew_join(with_chart_id(requests), rejected_charts, ["chart_id"]).drop(
        "chart_id"
    )


def compute_cache_keys(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each request's result-cache key and flag keys already used by an earlier request.

    The key includes the table's update time, so a new aggregate invalidates its cached charts.
    """
    tables = catalog.select(F.col("table_id").alias("package_id"), "updated_at")
    key_parts = F.array(
        "package_id",
        "chart_column",
        "stratifier",
        F.array_join("filters", "+", ""),
        F.unix_millis("updated_at").cast("string"),
    )
    keyed = skew_join(requests, tables, ["package_id"]).select(
        "request_id",
        F.sha1(F.array_join(key_parts, "-", "")).alias("cache_key"),
        F.struct("requested_at", "request_id").alias("arrival"),
    )
    with_first_arrival = with_group_aggregates(
        keyed, ["cache_key"], F.min("arrival").alias("first_arrival")
    )
    is_repeat = F.col("arrival") > F.col("first_arrival")
    return with_first_arrival.select(
        "request_id", "cache_key", is_repeat.alias("is_repeat")
    )
