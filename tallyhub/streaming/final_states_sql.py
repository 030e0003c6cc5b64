"""DuckDB queries for each stream's expected final state after all input has been processed."""

from tallyhub.plans import (
    intake_sql,
    merging_sql,
    metadata_sql,
    studies_sql,
    uploads_sql,
)
from tallyhub.plans.shared_sql import PACKAGE

STREAM_MERGE_CUBES = merging_sql.MERGE_SITE_CUBES
STREAM_METADATA_UPDATES = metadata_sql.APPLY_METADATA_UPDATES
STREAM_STUDY_PERIODS = f"SELECT * FROM {studies_sql.REPORTED_PERIODS}"

STREAM_FLAT_TABLES = f"""
SELECT {PACKAGE}, site, t.file_id,
    (SELECT count(*) FROM flat_rows r WHERE r.file_id = t.file_id) AS total, archived_file_ids
FROM (SELECT {PACKAGE}, site, arg_min(file_id, place) AS file_id,
          coalesce(list(file_id ORDER BY file_id) FILTER (place > 1), []) AS archived_file_ids
      FROM {merging_sql.RANKED_FLAT_FILES} GROUP BY ALL) t
"""

STREAM_ROUTE_UPLOADS = f"""
SELECT study, site, kind, count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes,
    max(modified_at) AS last_modified_at
FROM {intake_sql.CLASSIFIED_UPLOADS} GROUP BY ALL
"""

STREAM_UPLOAD_LOCKS = f"""{intake_sql.LOCKED_REQUESTS}
SELECT holder AS lock_id, site, study, min(requested_at) AS opened_at,
    min(requested_at) + INTERVAL 600 SECOND AS expires_at,
    count(*) FILTER (transaction_id = holder) AS n_continued,
    count(*) - 1 - n_continued AS n_refused
FROM locked WHERE holder IS NOT NULL GROUP BY holder, site, study
"""

STREAM_UPLOAD_OUTPUTS = f"""{uploads_sql.UPLOAD_PROGRESS}
SELECT notice_id AS upload_id, output_id, wanted_key AS object_key, delay // 1000 AS delay_ms
FROM matched
"""

STREAM_FIRST_COMPLETIONS = f"""{uploads_sql.UPLOAD_PROGRESS}
SELECT notice_id, site, study, study_version, n_expected
FROM progress WHERE complete AND n_expected > 0
"""
