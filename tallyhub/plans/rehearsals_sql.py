"""DuckDB queries for the sandboxed admin jobs."""

from tallyhub.plans.metadata_sql import MERGED_NODES
from tallyhub.plans.rehearsals import SITE, STUDY, CLEANUP_TIME, VERSION
from tallyhub.plans.shared_sql import (
    ACCEPTED_ROWS,
    OBJECTS,
    PACKAGE,
    PACKAGE_FOLDER,
    aggregate_sql,
)

REMOVE_SITE_DATA = f"""
WITH remaining AS (
    SELECT * FROM {ACCEPTED_ROWS}
    QUALIFY site <> '{SITE}' AND bool_or(site = '{SITE}') OVER (PARTITION BY {PACKAGE}))
SELECT * FROM {aggregate_sql("remaining")}
"""

REMOVE_SITE_METADATA = f"""{MERGED_NODES}
SELECT study, study_version, coalesce(has_period, false) AS period_removed,
    coalesce(ids, []) AS file_ids
FROM (SELECT p[2] AS study, p[3] AS study_version, true AS has_period FROM objects
      WHERE doc_key = 'metadata/study_periods.json' AND len(p) = 3 AND p[1] = '{SITE}')
FULL JOIN (
    SELECT study, study_version, list(file_id ORDER BY file_id) AS ids FROM upload_files
    WHERE site = '{SITE}' AND stage = 'study_metadata'
        AND data_package IN ('meta_date', 'meta_version')
    GROUP BY ALL) USING (study, study_version)
"""

REPROCESS_SITE_DATA = f"""
SELECT file_id, concat_ws('/', stage, {PACKAGE_FOLDER}, filename) AS source_key,
    concat_ws('/', 'site_upload', study, data_package, site, study_version, filename) AS target_key
FROM upload_files WHERE site = '{SITE}' AND stage IN ('study_metadata', 'last_valid')
QUALIFY row_number() OVER (
    PARTITION BY stage, {PACKAGE} ORDER BY modified_at DESC, filename DESC, file_id DESC) = 1
"""

DELETE_STUDY_AGGREGATES = f"""
SELECT s[2] AS study, string_split(s[4], '__')[-1] AS study_version,
    count(*) FILTER (goes) AS n_deleted, count(*) FILTER (NOT goes) AS n_kept,
    sum(if(goes, size_bytes, 0))::BIGINT AS bytes_freed
FROM (SELECT *, s[2] = '{STUDY}' AND ends_with(s[4], '__{VERSION}') AS goes FROM {OBJECTS})
WHERE s[1] = 'aggregates' AND len(s) >= 5 GROUP BY ALL
"""

EXPIRE_TEMP_EXPORTS = f"""
SELECT object_key, if(len(s) > 2, array_to_string(s[3:], '/'), NULL) AS exported_key,
    age_us // 3600000000 AS age_hours, size_bytes
FROM (SELECT *, epoch_us(TIMESTAMPTZ '{CLEANUP_TIME}') - epoch_us(modified_at) AS age_us FROM {OBJECTS})
WHERE object_key LIKE 'temp/%' AND age_us > 48 * 3600000000
"""
