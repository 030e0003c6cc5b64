"""Build, merge and slice count cubes with arbitrary dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.model import DIMENSIONS, NONE_LABEL, PACKAGE_KEYS
from tallyhub.operators.grouping import (
    ROWS_PER_GROUP,
    PartitionedGroups,
    partition_by_group,
    skew_join,
)


def build_cube(
    rows: DataFrame,
    dimensions: Sequence[str],
    per: Sequence[str] = ("site",),
    none_label: str = NONE_LABEL,
) -> DataFrame:
    """Count line-level rows for every subset of the dimensions, which are cast to strings.

    Rows are pre-aggregated at the finest grain, so only those counts are expanded across the
    grouping sets.
    """
    labels = [
        F.coalesce(F.col(name).cast("string"), F.lit(none_label)).alias(name)
        for name in dimensions
    ]
    base_counts = rows.groupBy(*per, *labels).agg(F.count("*").alias("cnt"))
    grouping_sets = [list(per)]
    for name in dimensions:
        grouping_sets += [[*subset, name] for subset in grouping_sets]
    return base_counts.groupingSets(grouping_sets, *per, *dimensions).agg(
        F.sum("cnt").alias("cnt")
    )


def partition_by_package(
    rows: DataFrame, rows_per_package: int = ROWS_PER_GROUP, ranged: bool = False
) -> PartitionedGroups:
    """Repartition cube rows by package so merging needs no further shuffle. Large packages are split by cell."""
    return partition_by_group(rows, PACKAGE_KEYS, DIMENSIONS, rows_per_package, ranged)


def merge_cubes(
    rows: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    package: Sequence[str] = PACKAGE_KEYS,
    count_column: str = "cnt",
) -> DataFrame:
    """Sum cube rows into per-site aggregates and a cross-site aggregate with a null ``site``.

    All packages share one shuffle on the full cell key, which spreads a large package across all
    tasks. Rows from :func:`partition_by_package` need no shuffle.
    """
    expanded = rows.withColumn("site", F.explode(F.array(F.lit(None), "site")))
    cells = expanded.groupBy(*package, "site", *dimensions)
    return cells.agg(F.sum(count_column).alias(count_column))


def aggregate_across_sites(
    rows: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    package: Sequence[str] = PACKAGE_KEYS,
) -> DataFrame:
    """Sum cube rows across all sites, without the per-site aggregates."""
    return rows.groupBy(*package, *dimensions).agg(F.sum("cnt").alias("cnt"))


def canonical_order(dimensions: Sequence[str] = DIMENSIONS) -> list[Column]:
    """Return the sort order for published rows, which puts an aggregate's overall total first."""
    tiebreakers = [F.asc_nulls_last(name) for name in dimensions]
    return [F.desc("cnt"), F.desc_nulls_first("site"), *tiebreakers]


def in_slice(
    required: Sequence[str],
    optional: Sequence[str] = (),
    dimensions: Sequence[str] = DIMENSIONS,
) -> Column:
    """Return a predicate that matches the rows of a cube slice.

    ``required`` dimensions must be non-null, ``optional`` ones are unconstrained, and the rest must
    be null (subtotals). This is a conjunction of null checks, all pushed down to the Parquet scan.
    """
    predicates = [F.col(name).isNotNull() for name in required]
    predicates += [
        F.col(name).isNull()
        for name in dimensions
        if name not in (*required, *optional)
    ]
    return reduce(and_, predicates, F.lit(True))


def slice_mask(dimensions: Sequence[str] = DIMENSIONS) -> Column:
    """Encode a row's slice as a bitmask, with bit ``i`` set if dimension ``i`` is non-null."""
    bits = [
        F.col(name).isNotNull().cast("bigint") * (1 << i)
        for i, name in enumerate(dimensions)
    ]
    return reduce(add, bits)


def package_totals(
    rows: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return each package's maximum cross-site count, grand total, cell count and site count."""
    totals = aggregate_across_sites(rows, dimensions).groupBy(*PACKAGE_KEYS)
    totals = totals.agg(
        F.max("cnt").alias("total"),
        F.max(F.when(in_slice([], dimensions=dimensions), F.col("cnt"))).alias(
            "grand_total"
        ),
        F.count("*").alias("n_cells"),
    )
    site_counts = rows.groupBy(*PACKAGE_KEYS).agg(
        F.count_distinct("site").alias("n_sites")
    )
    return totals.join(site_counts, PACKAGE_KEYS)


def audit_files(
    rows: DataFrame, min_count: int, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Check each cube file for data quality issues that a merge would silently propagate.

    Reports a missing grand total, cells above that total, duplicate cells, and counts below
    ``min_count``, which sites should suppress to prevent re-identification.
    """
    is_total = in_slice([], dimensions=dimensions)
    totals = (
        rows.filter(is_total).groupBy("file_id").agg(F.max("cnt").alias("grand_total"))
    )
    cells = rows.groupBy("file_id", *dimensions).agg(
        F.min("cnt").alias("least"),
        F.max("cnt").alias("most"),
        F.count("*").alias("copies"),
    )
    return (
        skew_join(cells, totals, ["file_id"], "left")
        .groupBy("file_id", "grand_total")
        .agg(
            F.count("*").alias("n_cells"),
            F.count_if(F.col("most") > F.col("grand_total")).alias("n_above_total"),
            F.count_if(F.col("copies") > 1).alias("n_repeated"),
            F.count_if(F.col("least") < min_count).alias("n_small"),
        )
    )


def compare_aggregates(
    before: DataFrame, after: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count the cross-site cells that differ between two sets of cube rows, per package."""
    cell_key = [*PACKAGE_KEYS, *dimensions]
    combined = before.select(*cell_key, F.col("cnt").alias("old")).unionByName(
        after.select(*cell_key, F.col("cnt").alias("new")), allowMissingColumns=True
    )
    old, new = F.col("old"), F.col("new")
    sums = [F.sum(old).alias("old"), F.sum(new).alias("new")]
    cells = partition_by_group(combined, PACKAGE_KEYS, dimensions).each(
        lambda rows: rows.groupBy(*cell_key).agg(*sums)
    )
    return (
        cells.united()
        .groupBy(*PACKAGE_KEYS)
        .agg(
            F.count_if(old.isNull()).alias("n_added"),
            F.count_if(new.isNull()).alias("n_removed"),
            F.count_if(old != new).alias("n_changed"),
            F.count_if(old == new).alias("n_same"),
            F.max(old).alias("total_before"),
            F.max(new).alias("total_after"),
        )
    )
