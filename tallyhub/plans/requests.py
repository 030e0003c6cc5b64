"""Jobs that validate and serve the dashboard's chart requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.functions import keys
from tallyhub.functions.column_types import sort_key
from tallyhub.model import DIMENSION_TYPES, DIMENSIONS, NONE_LABEL, PACKAGE_KEYS
from tallyhub.operators import chart_requests as engine
from tallyhub.operators import packages, payloads
from tallyhub.operators.charts import build_chart, get_filter_columns, label_text
from tallyhub.operators.grouping import skew_join
from tallyhub.operators.registry import filter_by_values
from tallyhub.publishing.intake import ingest
from tallyhub.session import materialize
from tallyhub.sinks.store import Store
from tallyhub.sources.published import load_accepted_files, load_accepted_rows
from tallyhub.sources.tables import load_table

__all__ = [
    "parse_chart_filters",
    "validate_chart_requests",
    "serve_chart_requests",
    "serve_chart",
    "chart_filter_wildcards",
    "chart_filter_patterns",
    "chart_filter_dates",
    "chart_filter_numbers",
    "chart_filter_booleans",
    "chart_filter_nulls",
    "chart_payloads_plain",
    "chart_payloads_stratified",
    "serve_chart_payloads",
    "serve_uploaded_charts",
    "chart_cache_keys",
]


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "chart_requests")


def _load_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    known_packages = engine.packages_from_files(load_accepted_files(spark, data_dir))
    if (uploaded_packages := Store(spark, data_dir)["intake/packages"]).exists():
        known_packages = known_packages.unionByName(
            packages.to_chart_packages(uploaded_packages.read()).drop(*PACKAGE_KEYS)
        )
    return known_packages


def _load_unified_cells(spark: SparkSession, data_dir: str) -> engine.CellSource:
    return engine.cells_from_rows(load_accepted_rows(spark, data_dir))


def _load_uploaded_cells(charts: DataFrame, store: Store) -> engine.CellSource:
    requested_packages = packages.to_chart_packages(
        store["intake/packages"].read()
    ).join(charts, "package_id", "semi")
    aggregates = store["intake/aggregates"].read(
        among=materialize(requested_packages[PACKAGE_KEYS])
    )
    return engine.cells_from_aggregates(packages.to_chart_cells(aggregates))


def _execute_requests(
    requests: DataFrame, data_dir: str, none_label: str = NONE_LABEL
) -> engine.ChartResults:
    """Evaluate chart requests against all published data in ``data_dir``."""
    store = Store(requests.sparkSession, data_dir)
    charts = engine.prepare_charts(
        requests, _load_packages(store.spark, data_dir), none_label
    )
    sources = [_load_unified_cells(store.spark, data_dir)]
    if store["intake/packages"].exists():
        sources.append(_load_uploaded_cells(charts, store))
    return engine.evaluate_charts(charts, sources, none_label)


def parse_chart_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the filter strings of all requests into columns, types and bounds."""
    return engine.explode_filters(_load_requests(spark, data_dir))


def validate_chart_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every request against its package's columns and the supported filter types."""
    requests = engine.join_packages(
        _load_requests(spark, data_dir), _load_packages(spark, data_dir)
    )
    return engine.validate_charts(requests).select("request_id", "status")


def serve_chart_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    requests: DataFrame | None = None,
    none_label: str = NONE_LABEL,
) -> DataFrame:
    """Compute each request's counts grouped by one column, with optional stratifier and filters.

    ``requests`` defaults to the full request table. Rejected requests are written to
    ``refused_chart_requests`` with a reason.
    """
    requests = _load_requests(spark, data_dir) if requests is None else requests
    statuses, bars = _execute_requests(requests, data_dir, none_label)
    rejected_requests = engine.get_rejected_requests(requests, statuses)
    Store(spark, store_dir)["refused_chart_requests"].overwrite(rejected_requests)
    return engine.join_bars_to_requests(requests, bars)


def build_single_request(
    spark: SparkSession,
    package_id: str,
    column: str,
    stratifier: str | None = None,
    filters: Sequence[str] = (),
) -> DataFrame:
    """Build a single-row DataFrame for one chart request."""
    return spark.range(0, 1, numPartitions=1).select(
        F.col("id").alias("request_id"),
        F.lit(package_id).alias("package_id"),
        F.lit(column).alias("chart_column"),
        F.lit(stratifier).cast("string").alias("stratifier"),
        F.lit(list(filters)).cast("array<string>").alias("filters"),
    )


def serve_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    package_id: str,
    column: str,
    stratifier: str | None = None,
    filters: Sequence[str] = (),
    none_label: str = NONE_LABEL,
) -> DataFrame:
    """Serve one chart request, reading only its package. Raises ``ValueError`` if it is invalid."""

    def raise_for_status(status: str) -> None:
        if status != "ok":
            raise ValueError(f"cannot chart {column!r} of {package_id!r}: {status}")

    request = build_single_request(spark, package_id, column, stratifier, filters)
    matching_packages = filter_by_values(
        _load_packages(spark, data_dir), package_id=package_id
    )
    prepared_chart = engine.prepare_charts(request, matching_packages, none_label)
    raise_for_status(prepared_chart.first().status)

    files = load_accepted_files(spark, data_dir).filter(keys.package_id() == package_id)
    if (package := files.select(*PACKAGE_KEYS).first()) is None:
        cells = _load_uploaded_cells(prepared_chart, Store(spark, data_dir))
        statuses, bars = engine.evaluate_charts(prepared_chart, [cells], none_label)
        raise_for_status(statuses.first().status)
        sort_keys = [
            sort_key(F.col(name), F.col(f"{name}_type"))
            for name in ("stratum", "label")
        ]
        return bars.orderBy(*sort_keys).select("stratum", "label", "cnt")

    rows = filter_by_values(load_accepted_rows(spark, data_dir), **package.asDict())
    uses_site = "site" in (column, stratifier, *get_filter_columns(filters))
    site_columns = (
        [F.explode(F.array(F.lit(None), "site")).alias("site")] if uses_site else []
    )
    cube = rows.select("cnt", *DIMENSIONS, *site_columns)
    bars = build_chart(cube, column, stratifier, filters, none_label=none_label)
    stratum, label = (
        (
            label_text(name, DIMENSION_TYPES.get(name, "string"))
            if name
            else F.lit(None).cast("string")
        )
        for name in (stratifier, column)
    )
    return bars.select(stratum.alias("stratum"), label.alias("label"), "cnt")


def _execute_filter_family(
    spark: SparkSession, data_dir: str, family: str
) -> DataFrame:
    """Evaluate unstratified requests whose only filter belongs to ``family``, on any dimensions."""
    requests = engine.select_single_filter_requests(
        _load_requests(spark, data_dir), family
    )
    validated_charts = engine.validate_charts(
        engine.with_dimensions(engine.deduplicate_charts(requests))
    )
    charts = materialize(engine.compile_charts(validated_charts))
    _, bars = engine.evaluate_charts(charts, [_load_unified_cells(spark, data_dir)])
    return engine.join_bars_to_requests(requests, bars).drop("stratum")


def chart_filter_wildcards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests that filter strings by equality, substring, prefix or suffix, with wildcards."""
    return _execute_filter_family(spark, data_dir, "wildcard")


def chart_filter_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests that filter strings by regular expression or case-insensitive match."""
    return _execute_filter_family(spark, data_dir, "pattern")


def chart_filter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests that filter dates by day, week, month or year."""
    return _execute_filter_family(spark, data_dir, "date")


def chart_filter_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests that compare a numeric or number-like column with a bound."""
    return _execute_filter_family(spark, data_dir, "number")


def chart_filter_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests that filter on a boolean column."""
    return _execute_filter_family(spark, data_dir, "boolean")


def chart_filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests that select or exclude subtotals, or values missing at the source."""
    return _execute_filter_family(spark, data_dir, "presence")


def _filter_valid_requests(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return requests with status ``ok``, materialized because building payloads reuses them."""
    valid_chart_ids = statuses.filter(F.col("status") == "ok").select("chart_id")
    valid_requests = skew_join(
        engine.with_chart_id(requests), valid_chart_ids, ["chart_id"], "semi"
    )
    return materialize(valid_requests.select("request_id", *engine.CHART_KEYS))


def chart_payloads_plain(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a payload for each valid unstratified request and write it as JSON."""
    requests = _load_requests(spark, data_dir).filter(F.col("stratifier").isNull())
    statuses, bars = _execute_requests(requests, data_dir)
    chart_payloads = materialize(
        payloads.build_unstratified_payloads(
            _filter_valid_requests(requests, statuses), bars
        )
    )
    Store(spark, store_dir)["cache/plain_charts"].overwrite(
        payloads.to_dashboard_format(chart_payloads)
    )
    return chart_payloads


def _build_full_payloads(
    requests: DataFrame, data_dir: str, none_label: str = NONE_LABEL
) -> tuple[DataFrame, DataFrame]:
    """Return chart statuses and a payload with unstratified totals for each ``ok`` request."""
    requests_with_totals = requests.unionByName(payloads.without_stratifier(requests))
    statuses, bars = _execute_requests(requests_with_totals, data_dir, none_label)
    statuses = materialize(payloads.propagate_totals_failures(requests, statuses))
    return statuses, materialize(
        payloads.build_stratified_payloads(
            _filter_valid_requests(requests, statuses), bars
        )
    )


def chart_payloads_stratified(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a payload for each valid stratified request and write it as JSON.

    Per-label totals come from an unstratified copy of the request, evaluated in the same pass.
    """
    requests = _load_requests(spark, data_dir).filter(F.col("stratifier").isNotNull())
    _, chart_payloads = _build_full_payloads(requests, data_dir)
    Store(spark, store_dir)["cache/stratified_charts"].overwrite(
        payloads.to_dashboard_format(chart_payloads)
    )
    return chart_payloads.drop("filters")


def serve_chart_payloads(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    requests: DataFrame | None = None,
    none_label: str = NONE_LABEL,
) -> DataFrame:
    """Return each request's ``status`` and, if ``ok``, its payload, which is also written as JSON.

    ``requests`` defaults to the full request table.
    """
    requests = _load_requests(spark, data_dir) if requests is None else requests
    statuses, chart_payloads = _build_full_payloads(requests, data_dir, none_label)
    Store(spark, store_dir)["cache/charts"].overwrite(
        payloads.to_dashboard_format(chart_payloads)
    )
    requests_with_status = skew_join(
        engine.with_chart_id(requests), statuses, ["chart_id"], "left"
    )
    return requests_with_status.join(
        payloads.with_flattened_rows(chart_payloads), "request_id", "left"
    ).select(
        "request_id", "status", "row_count", "total_count", "chart_rows", "label_totals"
    )


def serve_uploaded_charts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Ingest uploaded archives, then serve chart requests against them regardless of their schema.

    Serve later requests from the store with :func:`serve_chart` or :func:`serve_chart_payloads`.
    """
    store = Store(spark, store_dir)
    ingest(load_table(spark, data_dir, "upload_archives"), store)
    if requests is None:
        requests = load_table(spark, data_dir, "archive_chart_requests")
    return serve_chart_payloads(spark, store.root, store.root, requests=requests)


def chart_cache_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's result cache key and flag requests that would be cache hits."""
    catalog = load_table(spark, data_dir, "catalog_tables")
    return engine.compute_cache_keys(_load_requests(spark, data_dir), catalog)
