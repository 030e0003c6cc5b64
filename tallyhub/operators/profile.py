"""Column profiling: types, distinct counts and totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions import keys
from tallyhub.functions.arrays import deduplicate_by_field
from tallyhub.functions.column_types import COUNT_PREFIX, legacy_type, semantic_type
from tallyhub.model import DIMENSIONS, FLAT_VALUE_COLUMNS, PACKAGE_KEYS
from tallyhub.operators.flat import declared_value_columns, with_row_counts
from tallyhub.operators.grouping import partition_by_group, skew_join
from tallyhub.session import materialize

CUBE_COLUMNS = [*DIMENSIONS, "site"]

# The columns that identify and locate a table in the column metadata.
TABLE_COLUMNS = [
    "table_id",
    "study",
    "package_name",
    "study_version",
    "site",
    "package_type",
    "data_key",
]


def infer_file_column_types(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per file and column name, with its semantic and legacy types."""
    name = F.col("column.col_name")
    storage_type = F.col("column.col_type")
    unique_columns = deduplicate_by_field(F.col("file_columns"), "col_name")
    return files.select(
        *passthrough_cols, F.explode(unique_columns).alias("column")
    ).select(
        *passthrough_cols,
        name.alias("col_name"),
        semantic_type(name, storage_type).alias("semantic_type"),
        legacy_type(name, storage_type).alias("legacy_type"),
    )


def _comparable_text(name: str, data_type: str) -> Column:
    """Cast a column to string, preserving equality. Adding zero normalizes ``-0.0`` to ``0.0``."""
    value = F.col(name) + 0.0 if data_type in ("float", "double") else F.col(name)
    return value.cast("string")


def count_distinct_values(
    rows: DataFrame, key_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_distinct`` per key and ``column_name``, omitting columns that are all null for a key.

    Values are deduplicated map-side, then shuffled on (key, column, value).
    """
    column_types = dict(rows.dtypes)
    string_values = F.array(
        *[_comparable_text(name, column_types[name]) for name in columns]
    )
    return (
        rows.select(*key_cols, F.posexplode(string_values).alias("position", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy(*key_cols, "position")
        .agg(F.count_distinct("value").alias("n_distinct"))
        .select(
            *key_cols,
            F.get(F.lit(list(columns)), "position").alias("column_name"),
            "n_distinct",
        )
    )


def estimate_distinct_counts(
    rows: DataFrame, columns: Sequence[str] = CUBE_COLUMNS, precision: int = 14
) -> DataFrame:
    """Compute ``approx_distinct`` per column for each package, each study and the whole store.

    A single scan builds a HyperLogLog sketch per package and column, and the coarser levels
    merge those sketches. Values are hashed first because sketches ignore empty strings.
    """
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), precision
        ).alias(name)
        for name in columns
    ]
    per_package = rows.groupBy(*PACKAGE_KEYS).agg(*sketches)
    grouping_sets = [[*level, "column_name"] for level in (PACKAGE_KEYS, ["study"], [])]
    return (
        per_package.unpivot(PACKAGE_KEYS, list(columns), "column_name", "sketch")
        .groupingSets(grouping_sets, *PACKAGE_KEYS, "column_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"))
        .filter(F.col("approx_distinct") > 0)
    )


def profile_flat_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the distinct count per flat file and declared value column, with the file's ``total``."""
    declared_columns = files.select(
        "file_id", F.explode(declared_value_columns()).alias("column_name")
    )
    file_rows = skew_join(rows, files.select("file_id"), ["file_id"], "semi")
    distinct_counts = count_distinct_values(file_rows, ["file_id"], FLAT_VALUE_COLUMNS)
    profiled = declared_columns.join(
        distinct_counts, ["file_id", "column_name"], "left"
    )
    return with_row_counts(profiled.fillna(0, ["n_distinct"]), rows)


def with_table_columns(rows: DataFrame, is_flat: Column) -> DataFrame:
    """Add the ``TABLE_COLUMNS`` of each file's target table. ``site`` is null for cubes."""
    return rows.withColumns(
        {
            "table_id": keys.table_id(is_flat),
            "package_name": keys.package_name(is_flat),
            "package_type": F.when(is_flat, "flat").otherwise("cube"),
            "data_key": keys.published_key(is_flat),
            "site": F.when(is_flat, F.col("site")),
        }
    )


def _declared_columns(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each file's typed columns, plus ``site`` for cubes. ``files`` must have ``TABLE_COLUMNS``."""
    site_column = F.struct(
        F.lit("site").alias("col_name"), F.lit("string").alias("col_type")
    )
    file_columns = F.coalesce("file_columns", F.array())
    is_cube = F.col("package_type") == "cube"
    with_site = F.when(is_cube, F.array_prepend(file_columns, site_column)).otherwise(
        file_columns
    )
    typed = infer_file_column_types(
        files.withColumn("file_columns", with_site), *TABLE_COLUMNS, *passthrough_cols
    )
    return typed.withColumnRenamed("col_name", "column_name").drop("legacy_type")


def _with_distinct_counts(columns: DataFrame, distinct_counts: DataFrame) -> DataFrame:
    is_count_column = F.col("column_name").startswith(COUNT_PREFIX)
    joined = columns.join(distinct_counts, ["table_id", "column_name"], "left")
    return joined.withColumn(
        "n_distinct", F.when(~is_count_column, F.coalesce("n_distinct", F.lit(0)))
    )


def describe_tables(tables: DataFrame, distinct_counts: DataFrame) -> DataFrame:
    """Return one row per table and column, with ``semantic_type``, ``n_distinct`` and ``total``.

    ``tables`` must have one row per table, with ``TABLE_COLUMNS``, ``file_columns`` and ``total``.
    """
    return _with_distinct_counts(_declared_columns(tables, "total"), distinct_counts)


def _describe_files(
    files: DataFrame, distinct_counts: DataFrame, totals: DataFrame
) -> DataFrame:
    """Like :func:`describe_tables`, but take each column's type from the first file that declares it.

    Tables without a total are excluded. Deduplication sorts the exploded column rows, which take
    hundreds of times the space of the registry's files, so they are partitioned by row count first.
    """

    def deduplicate(declared_columns: DataFrame) -> DataFrame:
        return (
            declared_columns.groupBy("table_id", "column_name")
            .agg(
                F.min_by(
                    F.struct(*TABLE_COLUMNS[1:], "semantic_type"), "file_id"
                ).alias("first")
            )
            .select("table_id", "column_name", "first.*")
        )

    columns = (
        partition_by_group(
            _declared_columns(files, "file_id"), ["table_id"], ["file_id"]
        )
        .each(deduplicate)
        .united()
    )
    return _with_distinct_counts(
        skew_join(columns, totals, ["table_id"]), distinct_counts
    )


def describe_aggregates(files: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Compute column metadata for merged aggregates. ``files`` lists their source files."""
    distinct_counts = count_distinct_values(
        aggregates.filter(F.col("site").isNotNull()), PACKAGE_KEYS, CUBE_COLUMNS
    )
    all_sites = aggregates.filter(F.col("site").isNull())
    totals = all_sites.groupBy(*PACKAGE_KEYS).agg(F.max("cnt").alias("total"))

    def with_table_id(rows: DataFrame) -> DataFrame:
        return rows.withColumn("table_id", keys.package_id()).drop(*PACKAGE_KEYS)

    return _describe_files(
        with_table_columns(files, F.lit(False)),
        with_table_id(distinct_counts),
        with_table_id(totals),
    )


def describe_flat_tables(tables: DataFrame, table_rows: DataFrame) -> DataFrame:
    """Compute column metadata for flat tables that already have a ``total``, even if it is 0."""
    distinct_counts = count_distinct_values(
        table_rows, ["table_id"], FLAT_VALUE_COLUMNS
    )
    return describe_tables(with_table_columns(tables, F.lit(True)), distinct_counts)


def find_stale_columns(actual: DataFrame, recorded: DataFrame) -> DataFrame:
    """Return the columns whose recorded metadata does not match the data, with the first ``finding``."""
    join_keys = ["table_id", "column_name"]
    metrics = ["semantic_type", "n_distinct", "total"]
    recorded_metrics = recorded.select(
        *join_keys,
        *[F.col(name).alias(f"recorded_{name}") for name in metrics],
        F.lit(True).alias("is_recorded"),
    )
    finding = F.when(F.col("is_recorded").isNull(), "unrecorded")
    finding = finding.when(F.col("total").isNull(), "leftover")
    for name in metrics:
        finding = finding.when(~F.col(name).eqNullSafe(F.col(f"recorded_{name}")), name)
    joined = actual.select(*join_keys, *metrics).join(
        recorded_metrics, join_keys, "full"
    )
    return (
        joined.withColumn("finding", finding)
        .dropna(subset="finding")
        .drop("is_recorded")
    )


def describe_store(
    files: DataFrame, cube_rows: DataFrame, flat_rows: DataFrame
) -> DataFrame:
    """Compute column metadata for all accepted cubes and published flat tables that have rows."""
    stage = F.col("stage")
    tables = with_table_columns(
        files.filter(stage.isin("last_valid", "flat")), stage == "flat"
    )

    def join_table_ids(rows: DataFrame, stage_name: str) -> DataFrame:
        file_to_table = tables.filter(stage == stage_name).select("file_id", "table_id")
        return skew_join(rows, file_to_table.hint("shuffle_hash"), ["file_id"])

    def sum_cell_counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("table_id", *DIMENSIONS).agg(F.sum("cnt").alias("cnt"))

    cubes = join_table_ids(
        cube_rows.select("file_id", "cnt", *CUBE_COLUMNS), "last_valid"
    )
    cubes = materialize(cubes.drop("file_id"))
    cells = (
        partition_by_group(cubes, ["table_id"], DIMENSIONS)
        .each(sum_cell_counts)
        .united()
    )
    flat_counts = count_distinct_values(
        join_table_ids(flat_rows, "flat"), ["table_id"], FLAT_VALUE_COLUMNS
    )
    file_totals = join_table_ids(flat_rows.groupBy("file_id").count(), "flat")
    flat_totals = file_totals.groupBy("table_id").agg(F.sum("count").alias("total"))
    return _describe_files(
        tables,
        count_distinct_values(cubes, ["table_id"], CUBE_COLUMNS).unionByName(
            flat_counts
        ),
        cells.groupBy("table_id")
        .agg(F.max("cnt").alias("total"))
        .unionByName(flat_totals),
    )
