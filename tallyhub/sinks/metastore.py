"""Register external tables in the Spark catalog so that packages can be queried by ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pattern for table names accepted by Spark's session catalog.
_VALID_NAME = r"\A\w+\z"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def list_registered_tables(
    spark: SparkSession, database: str, study: str | None = None
) -> DataFrame:
    """Return the ``table_id`` of each package table in a database, optionally filtered by study."""
    table_id = F.col("tableName")
    name_filter = (
        table_id.contains("__") if study is None else table_id.startswith(f"{study}__")
    )
    tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}").filter(
        ~F.col("isTemporary")
    )
    return tables.filter(name_filter).select(table_id.alias("table_id"))


def _get_table_locations(spark: SparkSession, database: str) -> DataFrame:
    """Return the registered location of each table in a database."""
    tables = spark.sql(
        f"SHOW TABLE EXTENDED IN {_quote_identifier(database)} LIKE '*'"
    ).filter(~F.col("isTemporary"))
    location = F.regexp_extract("information", r"(?m)^Location: (.*)$", 1)
    return tables.select(
        F.col("tableName").alias("table_id"), location.alias("registered_at")
    )


def _normalize_uri(folder: str) -> Column:
    """Normalize URIs so that ``file:/a`` and ``file:///a`` compare equal."""
    return F.regexp_replace(folder, r"\A(\w+):///", "$1:/")


def build_sync_plan(index: DataFrame, database: str) -> DataFrame:
    """Build a plan to make a database's package tables match a Parquet file index exactly.

    Indexed directories are immutable, so tables already registered at the right location are kept.
    """
    spark = index.sparkSession
    root = F.url_decode(F.replace("folder", F.lit("+"), F.lit("%2B")))
    indexed = index.select(
        "table_id", F.concat_ws("/", root, "location").alias("folder")
    ).distinct()
    registered = list_registered_tables(spark, database).join(
        _get_table_locations(spark, database), "table_id", "left"
    )
    is_current = _normalize_uri("folder") == _normalize_uri("registered_at")
    action = (
        F.when(F.col("folder").isNull(), "drop")
        .when(is_current, "keep")
        .otherwise("update")
    )
    tables = indexed.join(registered, "table_id", "full")
    return tables.select("table_id", "folder", action.alias("sync_action"))


def apply_sync_plan(
    plan: DataFrame, database: str, bucket_root: str | None = None
) -> DataFrame:
    """Create, update and drop external tables according to the plan. Returns the skipped changes.

    Plan locations are relative to ``bucket_root`` if it is given, and absolute otherwise.
    The catalog runs one statement at a time, so changes are streamed through the driver. Dropping an
    external table does not delete its files. IDs that are not valid table names are skipped.
    """
    spark = plan.sparkSession
    changes = plan.filter(F.col("sync_action") != "keep").select(
        "table_id", "sync_action", "folder"
    )
    is_valid = F.col("table_id").rlike(_VALID_NAME)
    for table_id, action, folder in changes.filter(is_valid).toLocalIterator():
        qualified_name = f"{_quote_identifier(database)}.{_quote_identifier(table_id)}"
        if spark.catalog.tableExists(qualified_name):
            if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} is not external, so dropping it would delete its data"
                )
            spark.sql(f"DROP TABLE {qualified_name}")
        if action != "drop":
            location = f"{bucket_root}/{folder}" if bucket_root else folder
            spark.catalog.createTable(qualified_name, location, "parquet")
    return changes.filter(~is_valid)
