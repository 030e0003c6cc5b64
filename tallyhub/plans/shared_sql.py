"""SQL fragments shared by the DuckDB queries. Each input table is a view of the same name."""

from tallyhub.model import DIMENSION_TYPES, DIMENSIONS, FLAT_VALUE_COLUMNS

PACKAGE = "study, data_package, study_version"
DIMS = ", ".join(DIMENSIONS)
VALUES = ", ".join(FLAT_VALUE_COLUMNS)

PACKAGE_ID = "concat_ws('__', study, data_package, study_version)"
FLAT_ID = "concat_ws('__', study, data_package, site, study_version)"
PACKAGE_FOLDER = (
    "concat_ws('/', study, study || '__' || data_package, site, study_version)"
)
FLAT_FOLDER = f"concat_ws('/', study, site, {FLAT_ID})"
AGGREGATE_KEY = f"""concat_ws('/', 'aggregates', study, study || '__' || data_package, {PACKAGE_ID},
    study || '__' || data_package || '__aggregate.parquet')"""
FLAT_KEY = f"""concat_ws('/', 'flat', {FLAT_FOLDER},
    concat_ws('__', study, data_package, site, 'flat.parquet'))"""

OBJECTS = "(SELECT *, string_split(object_key, '/') AS s FROM bucket_objects)"
ACCEPTED_ROWS = "(SELECT * FROM cube_rows WHERE stage = 'last_valid')"
N_NON_NULL_DIMS = (
    "(" + " + ".join(f"({name} IS NOT NULL)::INT" for name in DIMENSIONS) + ")"
)


def aggregate_sql(relation: str) -> str:
    return f"""(
    SELECT {PACKAGE}, site, {DIMS}, sum(cnt)::BIGINT AS cnt FROM {relation}
    GROUP BY GROUPING SETS (({PACKAGE}, site, {DIMS}), ({PACKAGE}, {DIMS})))"""


def label(name: str) -> str:
    if DIMENSION_TYPES.get(name) == "boolean":
        return f"CASE WHEN {name} THEN 'True' WHEN NOT {name} THEN 'False' END"
    return f"{name}::VARCHAR"


def declares_column(name_expr: str) -> str:
    """Build a predicate testing whether ``file_columns`` has the column named by a SQL expression."""
    return f"list_contains([c.col_name FOR c IN file_columns], {name_expr})"


def unpivot_sql(relation: str, key: str, columns: list[str]) -> str:
    """Build a subquery that unpivots ``columns`` to key, ``column_name`` and non-null value ``v``."""
    selects = [
        f"SELECT {key}, '{name}' AS column_name, {name}::VARCHAR AS v FROM {relation}"
        for name in columns
    ]
    return f"(SELECT * FROM ({' UNION ALL '.join(selects)}) WHERE v IS NOT NULL)"


def latest_version_sql(relation: str) -> str:
    return f"""(
    SELECT * FROM {relation} WHERE regexp_full_match(study_version, '[0-9]{{1,9}}')
    QUALIFY rank() OVER (
        PARTITION BY study ORDER BY try_cast(study_version AS BIGINT) DESC, study_version) = 1)"""
