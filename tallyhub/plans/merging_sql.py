"""DuckDB queries for the merge jobs."""

from tallyhub.model import DIMENSIONS
from tallyhub.plans.shared_sql import (
    ACCEPTED_ROWS,
    DIMS,
    FLAT_ID,
    N_NON_NULL_DIMS,
    PACKAGE,
    PACKAGE_FOLDER,
    VALUES,
    aggregate_sql,
)

_FILE_PRIORITY_ORDER = "stage <> 'latest', modified_at DESC, file_id DESC"

_VALIDATED_FILES = f"""
WITH inspected AS (
    SELECT *, list_sort(list_distinct([c.col_name FOR c IN file_columns])) AS own_names,
        bool_or(stage = 'latest') OVER (PARTITION BY {PACKAGE}, site) AS uploading,
        CASE WHEN file_columns IS NULL THEN 'unreadable'
             WHEN file_id NOT IN (SELECT file_id FROM cube_rows) THEN 'empty' END AS fault
    FROM upload_files WHERE stage IN ('latest', 'last_valid')
), baselines AS (
    SELECT {PACKAGE}, file_id AS baseline_id, own_names AS baseline_names
    FROM inspected WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY {PACKAGE} ORDER BY uploading, site, {_FILE_PRIORITY_ORDER}) = 1
), judged AS (
    SELECT *, coalesce(fault, CASE WHEN own_names <> baseline_names THEN 'schema' END) AS reason
    FROM inspected LEFT JOIN baselines USING ({PACKAGE})
), chosen AS (
    SELECT {PACKAGE}, site, file_id AS chosen_id FROM judged WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY {PACKAGE}, site ORDER BY {_FILE_PRIORITY_ORDER}) = 1
), chosen_rows AS (SELECT chosen.*, {DIMS}, cnt FROM chosen JOIN cube_rows ON file_id = chosen_id)
"""

MERGE_SITE_CUBES = f"{_VALIDATED_FILES} SELECT * FROM {aggregate_sql('chosen_rows')}"

QUARANTINE_CUBE_FILES = f"""{_VALIDATED_FILES}
SELECT file_id, reason, if(reason = 'schema', baseline_id, NULL) AS baseline_file_id,
    if(reason = 'schema', [n FOR n IN baseline_names IF NOT list_contains(own_names, n)], NULL)
        AS missing_columns,
    if(reason = 'schema', [n FOR n IN own_names IF NOT list_contains(baseline_names, n)], NULL)
        AS extra_columns,
    concat_ws('/', 'error', {PACKAGE_FOLDER}, filename) AS error_key
FROM judged WHERE reason IS NOT NULL
"""

PROMOTE_MERGED_UPLOADS = f"""{_VALIDATED_FILES}
SELECT file_id,
    CASE WHEN reason IS NOT NULL THEN 'error' WHEN file_id <> chosen_id THEN 'remove'
         WHEN stage = 'latest' THEN 'promote' ELSE 'keep' END AS outcome,
    if(outcome = 'remove', chosen_id, NULL) AS replaced_by,
    CASE outcome WHEN 'error' THEN 'error/' WHEN 'remove' THEN NULL ELSE 'last_valid/' END
        || {PACKAGE_FOLDER} || '/' || filename AS final_key
FROM judged LEFT JOIN chosen USING ({PACKAGE}, site)
"""

MERGE_AUDIT_EVENTS = f"""{_VALIDATED_FILES}
SELECT *, NOT bool_or(aggregated) OVER (PARTITION BY {PACKAGE}) AS package_failed FROM (
    SELECT {PACKAGE}, site, bool_or(reason IS NULL AND stage = 'latest') AS data_updated,
        bool_or(reason IS NULL) AS aggregated, bool_or(reason IS NOT NULL) AS errored
    FROM judged GROUP BY ALL)
"""

MERGE_CHANGES = f"""{_VALIDATED_FILES}
SELECT {PACKAGE}, count(*) FILTER (was IS NULL) AS n_added,
    count(*) FILTER (becomes IS NULL) AS n_removed, count(*) FILTER (was <> becomes) AS n_changed,
    count(*) FILTER (was = becomes) AS n_same, max(was) AS total_before, max(becomes) AS total_after
FROM (SELECT {PACKAGE}, json_array({DIMS}) AS cell, sum(cnt)::BIGINT AS was
      FROM {ACCEPTED_ROWS} GROUP BY ALL)
FULL JOIN (SELECT {PACKAGE}, json_array({DIMS}) AS cell, sum(cnt)::BIGINT AS becomes
           FROM chosen_rows GROUP BY ALL) USING ({PACKAGE}, cell)
GROUP BY ALL
"""

PACKAGE_TOTALS = f"""
SELECT {PACKAGE}, max(cnt) FILTER (site IS NULL) AS total,
    max(cnt) FILTER (site IS NULL AND {N_NON_NULL_DIMS} = 0) AS grand_total,
    count(*) FILTER (site IS NULL) AS n_cells, count(DISTINCT site) AS n_sites
FROM {aggregate_sql(ACCEPTED_ROWS)} GROUP BY ALL
"""

AUDIT_CUBE_FILES = f"""
SELECT file_id, grand_total, count(DISTINCT cell) AS n_cells,
    count(DISTINCT cell) FILTER (cnt > grand_total) AS n_above_total,
    count(DISTINCT cell) FILTER (copies > 1) AS n_repeated,
    count(DISTINCT cell) FILTER (cnt < 10) AS n_small
FROM (
    SELECT file_id, cnt, json_array({DIMS}) AS cell,
        count(*) OVER (PARTITION BY file_id, {DIMS}) AS copies,
        max(cnt) FILTER ({N_NON_NULL_DIMS} = 0) OVER (PARTITION BY file_id) AS grand_total
    FROM cube_rows)
GROUP BY ALL
"""

WRITE_ORDERED_AGGREGATES = f"""
SELECT {PACKAGE}, row_number() OVER (
        PARTITION BY {PACKAGE} ORDER BY cnt DESC, site DESC NULLS FIRST,
        {", ".join(f"{name} NULLS LAST" for name in DIMENSIONS)}) AS row_no,
    cnt, {DIMS}, site
FROM {aggregate_sql(ACCEPTED_ROWS)}
"""

RANKED_FLAT_FILES = f"""(
SELECT *, row_number() OVER (
    PARTITION BY {PACKAGE}, site ORDER BY stage = 'flat', modified_at DESC, file_id DESC) AS place
FROM upload_files WHERE stage IN ('latest_flat', 'flat'))"""

PUBLISH_FLAT_TABLES = f"""
SELECT file_id, row_no, {FLAT_ID} AS table_id, {VALUES}
FROM {RANKED_FLAT_FILES} JOIN flat_rows USING (file_id) WHERE place = 1
"""
