"""DuckDB queries for the intake results."""

from tallyhub.plans.shared_sql import FLAT_FOLDER, OBJECTS, PACKAGE, PACKAGE_FOLDER

LOCKED_REQUESTS = """
WITH RECURSIVE checked AS (
    SELECT *, CASE
        WHEN study IS NULL OR filename IS NULL THEN 'malformed'
        WHEN site IS NULL THEN 'unknown_user'
        WHEN NOT regexp_full_match(sent_version, '[0-9]{1,9}') THEN 'bad_version' END AS problem
    FROM upload_requests LEFT JOIN site_users USING (user_name)
), queued AS (
    SELECT *, row_number() OVER (PARTITION BY site, study ORDER BY requested_at, request_id) AS turn
    FROM checked WHERE problem IS NULL
), walk AS (
    SELECT DISTINCT site, study, 0::BIGINT AS turn, NULL::BIGINT AS holder, NULL::BIGINT AS expiry
    FROM queued
    UNION ALL
    SELECT q.site, q.study, q.turn,
        CASE WHEN epoch_us(q.requested_at) < w.expiry THEN w.holder
             WHEN q.transaction_id IS NULL THEN q.request_id END,
        CASE WHEN epoch_us(q.requested_at) < w.expiry THEN w.expiry
             WHEN q.transaction_id IS NULL THEN epoch_us(q.requested_at) + 600000000 END
    FROM walk w JOIN queued q ON q.site = w.site AND q.study = w.study AND q.turn = w.turn + 1
), locked AS (SELECT * FROM queued JOIN walk USING (site, study, turn))
"""

GRANT_UPLOAD_REQUESTS = f"""{LOCKED_REQUESTS}
SELECT request_id, site, problem AS status, NULL AS lock_id, NULL AS staging_key
FROM checked WHERE problem IS NOT NULL
UNION ALL
SELECT request_id, site,
    CASE holder WHEN request_id THEN 'opened' WHEN transaction_id THEN 'continued'
        ELSE 'refused' END AS status,
    CASE WHEN status <> 'refused' THEN holder END,
    CASE WHEN status <> 'refused' THEN concat_ws('/', 'upload_staging', study, site,
        printf('%03d', try_cast(coalesce(sent_version, '0') AS BIGINT)), filename) END
FROM locked
"""

CLASSIFIED_UPLOADS = f"""(
SELECT *, s[2] AS study, s[3] AS data_package, s[4] AS site,
    string_split(s[5], '__')[-1] AS study_version,
    CASE WHEN object_key LIKE '%.parquet' THEN CASE
            WHEN object_key LIKE '%.meta.parquet'
                OR regexp_matches(object_key, '/discovery__|/catalog__|__meta_') THEN 'study_meta'
            WHEN object_key LIKE '%.flat.parquet' THEN 'flat'
            WHEN object_key LIKE '%.archive.parquet' THEN 'line_level'
            WHEN regexp_matches(object_key, '[.](annotated_)?cube[.]parquet$') THEN 'cube'
            ELSE 'unexpected' END
        WHEN object_key NOT LIKE '%.toml' THEN 'error'
        WHEN s[2] IN ('discovery', 'catalog') THEN 'ignored_manifest'
        ELSE 'manifest' END AS kind
FROM {OBJECTS} WHERE s[1] = 'site_upload' AND len(s) = 6)"""

ROUTE_UPLOADS = f"""
SELECT object_key, kind, CASE kind
    WHEN 'study_meta' THEN 'study_metadata/' || {PACKAGE_FOLDER}
    WHEN 'cube' THEN 'latest/' || {PACKAGE_FOLDER}
    WHEN 'error' THEN 'error/' || {PACKAGE_FOLDER}
    WHEN 'flat' THEN 'latest_flat/' || {FLAT_FOLDER}
    WHEN 'manifest'
        THEN concat_ws('/', 'manifest', study, site, concat_ws('__', study, site, study_version))
    END || '/' || s[6] AS target_key
FROM {CLASSIFIED_UPLOADS}
"""

UPLOAD_AUDIT_ENTRIES = f"""
SELECT site, {PACKAGE}, max(modified_at) AS last_upload,
    max(modified_at) FILTER (kind = 'error') AS last_error, count(*) AS n_files
FROM {CLASSIFIED_UPLOADS} WHERE kind IN ('study_meta', 'flat', 'cube', 'error') GROUP BY ALL
"""
