"""DuckDB queries for column profiling."""

from tallyhub.model import DIMENSIONS, FLAT_VALUE_COLUMNS
from tallyhub.plans.shared_sql import (
    ACCEPTED_ROWS,
    PACKAGE,
    unpivot_sql,
    declares_column,
)

_DATE_RULES = """
    WHEN col_name LIKE '%year' THEN 'year'
    WHEN col_name LIKE '%month' THEN 'month'
    WHEN col_name LIKE '%week' THEN 'week'
    WHEN col_name LIKE '%day' OR col_type IN ('date', 'timestamp') THEN 'day'"""

INFER_COLUMN_TYPES = f"""
SELECT file_id, col_name,
    CASE {_DATE_RULES}
        WHEN col_name LIKE 'cnt%' OR col_type LIKE 'int%' OR col_type LIKE 'uint%' THEN 'integer'
        WHEN col_type IN ('float32', 'float64') THEN 'float'
        WHEN col_type = 'boolean' THEN 'boolean'
        WHEN col_name IN ('median', 'average', 'std_dev', 'percentage') THEN 'double'
        ELSE 'string' END AS semantic_type,
    CASE {_DATE_RULES}
        WHEN col_name LIKE '%cnt%' OR col_type LIKE 'int%' OR col_type LIKE 'uint%' THEN 'integer'
        WHEN col_type IN ('float32', 'float64', 'boolean') THEN 'float'
        ELSE 'string' END AS legacy_type
FROM (SELECT file_id, generate_subscripts(file_columns, 1) AS place,
          unnest(file_columns, recursive := true) FROM upload_files)
WHERE col_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_id, col_name ORDER BY place) = 1
"""

PROFILE_CUBE_COLUMNS = f"""
SELECT {PACKAGE}, column_name, count(DISTINCT v) AS n_distinct
FROM {unpivot_sql(ACCEPTED_ROWS, PACKAGE, [*DIMENSIONS, "site"])} GROUP BY ALL
"""

PROFILE_FLAT_COLUMNS = f"""
SELECT d.file_id, column_name, count(DISTINCT v) AS n_distinct,
    (SELECT count(*) FROM flat_rows r WHERE r.file_id = d.file_id) AS total
FROM (SELECT *, unnest({FLAT_VALUE_COLUMNS}) AS column_name FROM upload_files WHERE stage = 'flat') d
LEFT JOIN {unpivot_sql("flat_rows", "file_id", FLAT_VALUE_COLUMNS)} USING (file_id, column_name)
WHERE {declares_column("column_name")} GROUP BY d.file_id, column_name
"""
