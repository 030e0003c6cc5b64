"""DuckDB queries for the object key and file registry jobs."""

from tallyhub.plans.shared_sql import (
    AGGREGATE_KEY,
    FLAT_FOLDER,
    FLAT_ID,
    FLAT_KEY,
    OBJECTS,
    PACKAGE,
    PACKAGE_FOLDER,
    PACKAGE_ID,
    latest_version_sql,
)

PARSE_OBJECT_KEYS = f"""
SELECT object_key, s[1] AS stage, f IS NOT NULL AS parsed, if(parsed, s[2], NULL) AS study,
    f[1] AS data_package, f[2] AS site, string_split(f[3], '__')[-1] AS study_version,
    if(parsed, s[-1], NULL) AS filename
FROM (
    SELECT *, string_split(s[3], '__') AS p3, string_split(s[4], '__') AS p4, CASE
        WHEN s[1] IN ('latest', 'last_valid', 'error', 'study_metadata', 'archive')
            AND len(s) = 6 AND len(p3) = 2 THEN [p3[2], s[4], s[5]]
        WHEN s[1] = 'archive' AND len(s) = 6 AND len(p3) = 1 THEN [NULL, s[3], s[4]]
        WHEN s[1] IN ('flat', 'latest_flat') AND len(s) = 5 AND len(p4) = 4 THEN [p4[2], s[3], s[4]]
        WHEN s[1] = 'aggregates' AND len(s) = 5 AND len(p3) = 2 THEN [p3[2], NULL, s[4]]
        WHEN s[1] = 'site_upload' AND len(s) = 6 THEN [s[3], s[4], s[5]]
        WHEN s[1] = 'upload_staging' AND len(s) = 5 THEN [NULL, s[3], s[4]]
        WHEN s[1] = 'manifest' AND len(s) = 5 AND len(p4) = 3 THEN [NULL, s[3], s[4]]
        WHEN s[1] = 'manifest' AND len(s) = 4 AND s[4] = 'manifest.json' THEN [NULL, NULL, s[3]]
        END AS f
    FROM {OBJECTS})
"""

BUILD_OBJECT_KEYS = f"""
SELECT file_id, stage || '/' || below AS folder, folder || '/' || filename AS object_key,
    below || '/' || filename AS subkey, table_id, published_key
FROM (
    SELECT *, {PACKAGE_FOLDER} AS below, {PACKAGE_ID} AS table_id, {AGGREGATE_KEY} AS published_key
    FROM upload_files WHERE stage IN ('latest', 'last_valid')
    UNION ALL
    SELECT *, {FLAT_FOLDER}, {FLAT_ID}, {FLAT_KEY}
    FROM upload_files WHERE stage IN ('latest_flat', 'flat')
    UNION ALL
    SELECT *, {PACKAGE_FOLDER}, NULL, NULL FROM upload_files WHERE stage = 'study_metadata')
"""

LIST_PACKAGE_FILES = f"""
SELECT s[1] AS stage, s[2] AS study, string_split(s[3], '__')[2] AS data_package,
    string_split(s[5], '__')[-1] AS study_version,
    list(object_key ORDER BY object_key) AS object_keys, count(DISTINCT s[4]) AS n_sites,
    sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS newest_at
FROM {OBJECTS}
WHERE len(s) = 6 AND object_key LIKE '%.parquet' AND contains(s[3], '__')
    AND s[1] IN ('latest', 'last_valid', 'study_metadata')
GROUP BY ALL
"""

LATEST_NUMERIC_VERSIONS = f"""
SELECT s[2] AS study, string_split(s[3], '__')[2] AS data_package,
    first(v ORDER BY length(ltrim(v, '0')) DESC, ltrim(v, '0') DESC, v)
        FILTER (regexp_full_match(v, '[0-9]+')) AS latest_version,
    count(DISTINCT v) AS n_versions
FROM (SELECT *, string_split(s[4], '__')[-1] AS v FROM {OBJECTS})
WHERE s[1] = 'aggregates' AND len(s) = 5 AND contains(s[3], '__') GROUP BY ALL
"""

BULK_FILE_SELECTION = f"""
SELECT file_id, study, study_version, site, filename,
    count(*) OVER (PARTITION BY study, site) AS n_site_files
FROM {latest_version_sql("(SELECT * FROM upload_files WHERE stage = 'last_valid')")}
"""

STALE_STUDY_META_FILES = f"""
SELECT file_id, filename, first(file_id) OVER (
    PARTITION BY {PACKAGE}, site ORDER BY modified_at DESC, file_id DESC) AS kept_file_id
FROM upload_files WHERE stage = 'study_metadata' QUALIFY file_id <> kept_file_id
"""
