"""DuckDB queries for the catalog and the package listing."""

from tallyhub.model import DIMENSIONS, FLAT_VALUE_COLUMNS
from tallyhub.plans.metadata_sql import COLUMN_TYPE_ENTRIES, MERGED_NODES
from tallyhub.plans.profiles_sql import INFER_COLUMN_TYPES
from tallyhub.plans.shared_sql import DIMS, FLAT_ID, OBJECTS, PACKAGE_ID, unpivot_sql

SYNC_CATALOG_TABLES = f"""
SELECT table_id, CASE
        WHEN c.updated_at IS NULL THEN 'create'
        WHEN t.n IS NULL THEN 'drop'
        WHEN c.folder IS DISTINCT FROM t.folder OR newest > c.updated_at THEN 'update'
        ELSE 'keep' END AS sync_action,
    t.folder, coalesce(t.n, 0) AS n_files
FROM (
    SELECT s[4] AS table_id, min(array_to_string(s[:4], '/')) AS folder, count(*) AS n,
        max(modified_at) AS newest
    FROM {OBJECTS}
    WHERE s[1] IN ('aggregates', 'flat') AND len(s) = 5 AND object_key LIKE '%.parquet' GROUP BY 1
) t FULL JOIN catalog_tables c USING (table_id)
WHERE contains(table_id, '__')
"""

CACHE_PACKAGE_LISTING = f"""{MERGED_NODES}, registered AS (
    SELECT table_id, string_split(table_id, '__') AS n, len(n) = 4 AS is_flat,
        if(is_flat, n[2] || '__' || n[3], n[2]) AS package_name
    FROM catalog_tables WHERE len(n) IN (3, 4)
        AND table_id IN (SELECT s[4] FROM {OBJECTS} WHERE s[1] IN ('aggregates', 'flat'))
), widths AS (
    SELECT doc_key, p[:3] AS p, count(*) AS width FROM nodes
    WHERE len(nodes.p) = 5 AND nodes.p[4] = 'columns' GROUP BY ALL
)
SELECT table_id, n[1] AS study, package_name, n[-1] AS study_version,
    if(is_flat, n[3], NULL) AS site, if(is_flat, 'flat', 'cube') AS package_type,
    integers['total'] AS total, f['s3_path'] AS s3_path, f['last_data_update'] AS last_data_update,
    coalesce(width, 0) AS n_columns
FROM objects LEFT JOIN widths USING (doc_key, p)
    JOIN registered ON p = [n[1], package_name, table_id]
WHERE doc_key = 'metadata/column_types.json'
"""

LOOKUP_REQUESTED_PACKAGES = f"""
SELECT package_id, n_requests, table_id IS NOT NULL AS found, package_name, total, n_same_name
FROM (SELECT package_id, count(*) AS n_requests FROM chart_requests GROUP BY 1)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY package_name) AS n_same_name
           FROM ({CACHE_PACKAGE_LISTING})) ON package_id = table_id
"""

RESET_PACKAGE_CACHE = f"""
WITH owners AS (
    SELECT file_id, stage = 'flat' AS is_flat, if(is_flat, {FLAT_ID}, {PACKAGE_ID}) AS table_id
    FROM upload_files WHERE stage IN ('last_valid', 'flat')
), cubes AS (SELECT * FROM cube_rows JOIN owners USING (file_id) WHERE NOT is_flat
), flats AS (SELECT * FROM flat_rows JOIN owners USING (file_id) WHERE is_flat
), totals AS (
    SELECT table_id, count(*) AS total FROM flats GROUP BY 1
    UNION ALL
    SELECT table_id, max(n)::BIGINT
    FROM (SELECT table_id, sum(cnt) AS n FROM cubes GROUP BY table_id, {DIMS}) GROUP BY 1
), declared AS (
    SELECT table_id, col_name AS column_name, arg_min(semantic_type, file_id) AS semantic_type
    FROM owners JOIN ({INFER_COLUMN_TYPES}) USING (file_id)
    WHERE is_flat OR col_name <> 'site' GROUP BY ALL
    UNION
    SELECT table_id, 'site', 'string' FROM owners WHERE NOT is_flat
), counted AS (
    SELECT table_id, column_name, count(DISTINCT v) AS n FROM (
        {unpivot_sql("cubes", "table_id", [*DIMENSIONS, "site"])}
        UNION ALL {unpivot_sql("flats", "table_id", FLAT_VALUE_COLUMNS)}) GROUP BY ALL
)
SELECT table_id, column_name, semantic_type,
    if(column_name LIKE 'cnt%', NULL, coalesce(n, 0)) AS n_distinct, total,
    table_id IN (SELECT table_id FROM catalog_tables) AS listed
FROM declared JOIN totals USING (table_id) LEFT JOIN counted USING (table_id, column_name)
"""

STALE_COLUMN_METADATA = f"""
SELECT table_id, column_name, d.semantic_type, d.n_distinct, d.total,
    r.semantic_type AS recorded_semantic_type, r.n_distinct AS recorded_n_distinct,
    r.total AS recorded_total,
    CASE WHEN r.study IS NULL THEN 'unrecorded'
         WHEN d.total IS NULL THEN 'leftover'
         WHEN d.semantic_type IS DISTINCT FROM r.semantic_type THEN 'semantic_type'
         WHEN d.n_distinct IS DISTINCT FROM r.n_distinct THEN 'n_distinct'
         WHEN d.total IS DISTINCT FROM r.total THEN 'total' END AS finding
FROM ({RESET_PACKAGE_CACHE}) d FULL JOIN ({COLUMN_TYPE_ENTRIES}) r USING (table_id, column_name)
WHERE finding IS NOT NULL
"""
