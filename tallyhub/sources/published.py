"""A data directory's published cubes: the source of truth for charts, totals, exports and removals.

A plain data directory publishes its accepted cube rows. In a store, a merged aggregate supersedes
its package's rows, and a package ingested through the archive intake supersedes both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.model import DIMENSIONS, PACKAGE_KEYS, SITE_FILE_KEYS, SITE_PACKAGE_KEYS
from tallyhub.operators.grouping import materialize_join_keys, skew_join
from tallyhub.sinks.store import Store
from tallyhub.sources.tables import SCHEMAS, has_table, load_table, exclude_withdrawn


def _filter_unmerged(df: DataFrame, merged_packages: DataFrame) -> DataFrame:
    """Return the rows of unmerged packages. Their keys are computed first to avoid shuffling rows."""
    unmerged_packages = skew_join(
        df.select(*PACKAGE_KEYS).distinct(), merged_packages, PACKAGE_KEYS, "anti"
    )
    return skew_join(df, materialize_join_keys(unmerged_packages), PACKAGE_KEYS, "semi")


def _load_published_table(
    data_dir: str, table: str, store: Store, stored_table: str, columns: list[str]
) -> DataFrame:
    merged_files = store["merged_files"]
    intake_packages = store["intake/packages"]
    is_large = table == "cube_rows"
    # Any individual cube source may be missing, but a directory with none of them is an error.
    is_required = table == "cube_rows" and not (
        merged_files.exists() or intake_packages.exists()
    )
    sources = []
    if is_required or has_table(store.spark, data_dir, table):
        accepted = load_table(store.spark, data_dir, table).filter(
            F.col("stage") == "last_valid"
        )
        sources = [exclude_withdrawn(accepted, store).select(*columns)]
    if merged_files.exists():
        merged_keys = merged_files.read().select(*PACKAGE_KEYS).distinct()
        sources = [
            (
                _filter_unmerged(source, merged_keys)
                if is_large
                else skew_join(source, merged_keys, PACKAGE_KEYS, "anti")
            )
            for source in sources
        ]
        site_rows = store[stored_table].read().dropna(subset="site")
        sources.append(
            (
                exclude_withdrawn(site_rows, store)
                if "file_id" in columns
                else site_rows
            ).select(*columns)
        )
    if not sources:
        return store.spark.createDataFrame([], SCHEMAS[table]).limit(0).select(*columns)

    df = reduce(DataFrame.union, sources)
    if intake_packages.exists():
        superseded = intake_packages.read().filter("site IS NULL")[PACKAGE_KEYS]
        if (withdrawn := store["intake/withdrawn_members"]).exists():
            superseded = superseded.union(withdrawn.read()[PACKAGE_KEYS]).distinct()
        df = skew_join(
            df,
            materialize_join_keys(superseded) if is_large else superseded,
            PACKAGE_KEYS,
            "anti",
        )
    return df


def load_accepted_rows(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Load the site-level rows that make up the ten-dimension aggregates.

    Merge and withdrawal state is read from ``store``, which defaults to the data directory itself.
    """
    columns = [*SITE_PACKAGE_KEYS, "cnt", *DIMENSIONS]
    return _load_published_table(
        data_dir, "cube_rows", store or Store(spark, data_dir), "aggregates", columns
    )


def load_accepted_files(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Load the source files of the rows from :func:`load_accepted_rows`, with their column metadata."""
    store = store or Store(spark, data_dir)
    columns = [*SITE_FILE_KEYS, "file_columns"]
    return _load_published_table(
        data_dir, "upload_files", store, "merged_files", columns
    )
