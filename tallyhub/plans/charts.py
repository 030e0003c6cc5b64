"""Jobs that compute the same chart for every package."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.model import DIMENSIONS, PACKAGE_KEYS
from tallyhub.operators import charts
from tallyhub.operators.catalog import with_site_display_name
from tallyhub.sources.published import load_accepted_rows
from tallyhub.sources.tables import load_table

__all__ = [
    "chart_counts",
    "chart_stratified_shares",
    "chart_by_site",
    "chart_filter_groups",
    "chart_missing_values",
    "chart_all_column_pairs",
]

VISIT_FILTERS = (
    "gender:strEq:woman,visit_class:strStartsWith:out",
    "visit_class:strEq:emergency,visit_month:sameYearOrAfter:2023-01-01",
)


def _load_cube_rows(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Load the accepted cube rows. Unless ``site`` is selected, charts sum across all sites."""
    return load_accepted_rows(spark, data_dir).select(
        *PACKAGE_KEYS, *more, "cnt", *DIMENSIONS
    )


def chart_counts(
    spark: SparkSession, data_dir: str, *, column: str = "gender"
) -> DataFrame:
    """Return each package's counts grouped by one column, summed across all sites."""
    return charts.build_chart(
        _load_cube_rows(spark, data_dir), column, per=PACKAGE_KEYS
    )


def chart_stratified_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "visit_month",
    stratifier: str = "dx_code",
) -> DataFrame:
    """Return each package's stratified counts and their shares of the unstratified label total."""
    strata = charts.build_stratified_chart(
        _load_cube_rows(spark, data_dir), column, stratifier, per=PACKAGE_KEYS
    )
    return strata.withColumn("share", F.try_divide("cnt", "label_total"))


def chart_by_site(
    spark: SparkSession, data_dir: str, *, column: str = "visit_class"
) -> DataFrame:
    """Compare each package's sites by one column, and add the site display names."""
    site_counts = charts.compare_sites(_load_cube_rows(spark, data_dir, "site"), column)
    users = load_table(spark, data_dir, "site_users")
    return with_site_display_name(site_counts, users, "site", "site_display")


def chart_filter_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "visit_month",
    filters: Sequence[str] = VISIT_FILTERS,
) -> DataFrame:
    """Chart every package using both the actual and the documented filter group semantics.

    The service ANDs the filters within a group and ORs the groups; its documentation says to OR
    the filters within a group and AND the groups.
    """
    return charts.compare_filter_semantics(
        _load_cube_rows(spark, data_dir), column, filters
    )


def chart_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the values missing in the source data, per package and column."""
    return charts.summarize_missing_values(_load_cube_rows(spark, data_dir))


def chart_all_column_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all unfiltered charts for every package: each column alone and with each stratifier."""
    return charts.build_column_pair_charts(_load_cube_rows(spark, data_dir))
