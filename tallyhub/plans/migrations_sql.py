"""DuckDB queries for the migration jobs."""

from tallyhub.plans.metadata_sql import MERGED_NODES, instant
from tallyhub.plans.shared_sql import OBJECTS

_OVERWRITES = "new_key IN (SELECT object_key FROM bucket_objects) AS overwrites"

MIGRATE_VERSIONED_KEYS = f"""
SELECT *, {_OVERWRITES} FROM (
    SELECT object_key AS old_key, array_to_string(s[:4] || ['000', s[5]], '/') AS new_key
    FROM {OBJECTS} WHERE len(s) = 5
        AND s[1] IN ('archive', 'error', 'last_valid', 'latest', 'site_upload', 'study_metadata'))
"""

MIGRATE_TABLE_FOLDERS = f"""
WITH renamed AS (
    SELECT object_key AS old_key, string_split(CASE
        WHEN s[1] = 'aggregates' AND length(s[4]) = 3
            THEN concat_ws('/', s[1], s[2], s[3], s[3] || '__' || s[4], s[5])
        WHEN s[1] = 'csv_flat' AND object_key LIKE '%.parquet'
            THEN replace(object_key, '.parquet', '.csv')
        ELSE object_key END, '/') AS t, string_split(t[4], '__') AS n
    FROM {OBJECTS} WHERE len(s) = 5
), moved AS (
    SELECT old_key, concat_ws('/', t[1], t[2], t[3],
        if(t[1] IN ('flat', 'csv_flat') AND len(n) = 3,
           concat_ws('__', n[1], n[2], t[3], n[3]), t[4]), t[5]) AS new_key
    FROM renamed
)
SELECT *, {_OVERWRITES} FROM moved WHERE old_key <> new_key
"""

PURGE_CSV_COPIES = f"""
SELECT object_key, s[1] AS stage, size_bytes FROM {OBJECTS}
WHERE object_key LIKE '%.csv' AND s[1] IN (
    'admin', 'aggregates', 'archive', 'cache', 'csv_aggregates', 'csv_flat', 'error', 'flat',
    'last_valid', 'latest', 'latest_flat', 'metadata', 'site_upload', 'study_metadata')
"""

MIGRATE_VERSIONED_METADATA = f"""{MERGED_NODES}, unversioned AS (
    SELECT doc_key, p[1] AS site, p[2] AS study, if(len(p) = 4, p[3], NULL) AS data_package,
        p[-1] AS field_name, '000' AS study_version, txt AS field_value,
        if(len(p) = 4, 'transaction', 'study_period') || '_format_version' AS format_field
    FROM nodes WHERE NOT is_object AND (doc_key, len(p)) IN (
        ('metadata/transactions.json', 4), ('metadata/study_periods.json', 3))
)
SELECT * EXCLUDE (format_field) FROM unversioned WHERE field_name NOT IN ('version', format_field)
UNION
SELECT doc_key, site, study, data_package, format_field, '000', '2' FROM unversioned
"""

CLEAN_TRANSACTION_LOG = f"""{MERGED_NODES}
SELECT p[1] AS site, p[2] AS study, p[3] AS data_package, p[4] AS entry_id,
    greatest({instant("last_upload")}, {instant("last_uploaded_date")}) AS last_upload,
    coalesce(f['transacton_format_version'], f['transaction_format_version']) AS format_version
FROM objects WHERE doc_key = 'metadata/transactions.json' AND len(p) = 4
    AND p[2] <> 'template' AND p[1] IN (SELECT site FROM site_users)
"""
