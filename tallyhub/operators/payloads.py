"""Build the dashboard's nested payloads from chart bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions.column_types import sort_key
from tallyhub.operators.chart_requests import deduplicate_charts, with_chart_id
from tallyhub.operators.grouping import fan_out_join, skew_join


def without_stratifier(requests: DataFrame) -> DataFrame:
    """Set ``stratifier`` to null, to request the true per-label totals of stratified charts."""
    return requests.withColumn("stratifier", F.lit(None).cast("string"))


def _collect_sorted(sort_col: str, item: Column) -> Column:
    """Collect structs in ascending order of ``sort_col``, their leading ``label`` or ``stratum`` field."""
    entries = F.collect_list(
        F.struct(
            sort_key(F.col(sort_col), F.col(f"{sort_col}_type")), item.alias("item")
        )
    )
    return F.sort_array(entries)["item"]


def _build_sections(bars: DataFrame) -> DataFrame:
    """Return one row per chart and stratum, with its sorted ``chart_rows``."""
    return bars.groupBy("chart_id", "stratum", "stratum_type").agg(
        _collect_sorted("label", F.struct("label", "cnt")).alias("chart_rows"),
        F.count("*").alias("row_count"),
        F.sum("cnt").alias("total_count"),
    )


def _or_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0)).alias(name)


def _or_empty(name: str) -> Column:
    return F.coalesce(name, F.array()).alias(name)


def build_unstratified_payloads(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Build one payload per unstratified request, even if no rows match its filters."""
    joined = fan_out_join(
        with_chart_id(requests),
        _build_sections(bars),
        ["chart_id"],
        "request_id",
        "left",
    )
    return joined.select(
        "request_id",
        "chart_column",
        "filters",
        _or_zero("row_count"),
        _or_zero("total_count"),
        _or_empty("chart_rows"),
    )


def _get_source_charts(requests: DataFrame) -> DataFrame:
    """Map each distinct chart (``payload_id``) to its two sources: itself and its totals chart."""
    charts = deduplicate_charts(requests).withColumnRenamed("chart_id", "payload_id")
    sources = charts.withColumn("is_totals", F.explode(F.lit([False, True])))
    sources = sources.withColumn(
        "stratifier", F.when(~F.col("is_totals"), F.col("stratifier"))
    )
    return with_chart_id(sources).select("payload_id", "chart_id", "is_totals")


def propagate_totals_failures(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return each requested chart's status, which is ``ok`` only if its totals chart is also ``ok``."""
    sources = skew_join(_get_source_charts(requests), statuses, ["chart_id"], "left")
    worst_status = F.min_by(
        "status", F.struct(F.col("status") == "ok", "is_totals")
    ).alias("status")
    return sources.groupBy(F.col("payload_id").alias("chart_id")).agg(worst_status)


def build_stratified_payloads(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Build one payload per request. ``bars`` must also include each request's unstratified results.

    A request without a stratifier gets a single section with a null stratum, if any rows match.
    """
    # Each chart collapses to one row anyway, so partition by chart to run both aggregations on one shuffle.
    per_chart = _build_sections(bars.repartition("chart_id")).groupBy("chart_id")
    per_chart = per_chart.agg(
        _collect_sorted("stratum", F.struct("stratum", "chart_rows")).alias("sections"),
        F.sum("row_count").alias("row_count"),
        F.sum("total_count").alias("total_count"),
    )

    def get_source_value(name: str, is_totals: bool) -> Column:
        return F.first(
            F.when(F.col("is_totals") == is_totals, F.col(name)), ignorenulls=True
        )

    payloads = (
        skew_join(per_chart, _get_source_charts(requests), ["chart_id"])
        .groupBy(F.col("payload_id").alias("chart_id"))
        .agg(
            get_source_value("row_count", is_totals=False).alias("row_count"),
            get_source_value("sections", is_totals=False).alias("sections"),
            get_source_value("total_count", is_totals=True).alias("total_count"),
            F.get(get_source_value("sections", is_totals=True), 0)["chart_rows"].alias(
                "label_totals"
            ),
        )
    )
    return fan_out_join(
        with_chart_id(requests), payloads, ["chart_id"], "request_id", "left"
    ).select(
        "request_id",
        "chart_column",
        "stratifier",
        "filters",
        _or_zero("row_count"),
        _or_zero("total_count"),
        _or_empty("label_totals"),
        _or_empty("sections"),
    )


def _label_count_pairs(chart_rows: Column) -> Column:
    """Convert bars to ``[label, cnt]`` arrays, using variant because the element types differ."""
    return F.transform(
        chart_rows,
        lambda bar: F.array(bar["label"].cast("variant"), bar["cnt"].cast("variant")),
    )


def with_flattened_rows(payloads: DataFrame) -> DataFrame:
    """Add ``chart_rows``: the bars of all sections in one array, each tagged with its stratum."""

    def get_section_bars(section: Column) -> Column:
        stratum = section["stratum"].alias("stratum")
        return F.transform(
            section["chart_rows"], lambda bar: F.struct(stratum, bar.label, bar.cnt)
        )

    return payloads.withColumn(
        "chart_rows", F.flatten(F.transform("sections", get_section_bars))
    )


def to_dashboard_format(payloads: DataFrame) -> DataFrame:
    """Convert stratified or unstratified payloads to the dashboard's schema for JSON output."""

    def build_series(chart_rows: Column, stratum: Column | None = None) -> Column:
        series_name = F.lit(stratum).cast("string").alias("stratifier")
        return F.struct(series_name, _label_count_pairs(chart_rows).alias("rows"))

    if "sections" in payloads.columns:
        is_stratified = F.col("stratifier").isNotNull()
        series = F.transform(
            "sections",
            lambda section: build_series(section.chart_rows, section.stratum),
        )
        body_cols = [
            F.col("stratifier"),
            F.when(is_stratified, F.map_from_entries("label_totals")).alias("counts"),
            F.when(is_stratified, series)
            .otherwise(F.array(build_series(F.col("label_totals"))))
            .alias("data"),
        ]
    else:
        body_cols = [F.array(build_series(F.col("chart_rows"))).alias("data")]
    return payloads.select(
        "request_id",
        F.col("chart_column").alias("column"),
        "filters",
        F.col("row_count").alias("rowCount"),
        F.col("total_count").alias("totalCount"),
        *body_cols,
    )
