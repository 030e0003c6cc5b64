"""End-to-end pipeline from row-level data to a chart, using orders as records and regions as sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.operators.charts import build_stratified_chart
from tallyhub.operators.cubes import build_cube, merge_cubes
from tallyhub.operators.grouping import skew_join
from tallyhub.sinks.store import Store
from tallyhub.sources.tables import load_table

__all__ = ["build_site_cubes", "orders_to_chart"]

ORDER_DIMENSIONS = ["order_status", "order_priority", "order_month"]


def build_site_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of order counts by status, priority and month for each region."""
    orders, customers, nations, regions = (
        load_table(spark, data_dir, name)
        for name in ("orders", "customer", "nation", "region")
    )
    nation_regions = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
    region_by_nation = nation_regions.select(
        F.col("n_nationkey").alias("c_nationkey"), "r_name"
    ).dropna()
    enriched_customers = skew_join(customers, region_by_nation, ["c_nationkey"])
    region_by_customer = enriched_customers.select(
        F.col("c_custkey").alias("o_custkey"), "r_name"
    )
    site_orders = skew_join(orders, region_by_customer, ["o_custkey"]).select(
        F.col("r_name").alias("site"),
        F.col("o_orderstatus").alias("order_status"),
        F.col("o_orderpriority").alias("order_priority"),
        F.trunc(F.col("o_orderdate").cast("date"), "month").alias("order_month"),
    )
    return build_cube(site_orders, ORDER_DIMENSIONS)


def orders_to_chart(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the per-region cubes, merge them, and chart urgent orders by month and status."""
    store = Store(spark, store_dir)
    site_cubes = store["site_cubes"].overwrite(build_site_cubes(spark, data_dir))
    merged = merge_cubes(site_cubes, ORDER_DIMENSIONS, package=[])
    aggregate = store["order_aggregate"].overwrite(merged)
    urgent_filters = ["order_priority:strEq:1-URGENT"]
    return build_stratified_chart(
        aggregate, "order_month", "order_status", urgent_filters
    )
