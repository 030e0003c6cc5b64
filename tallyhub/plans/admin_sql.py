"""DuckDB query for the site removal plan."""

from tallyhub.plans.shared_sql import AGGREGATE_KEY

SITE_REMOVAL_PLAN = f"""
WITH accepted AS (
    SELECT *, {AGGREGATE_KEY} AS aggregate_key FROM upload_files WHERE stage = 'last_valid')
SELECT a.file_id, a.site, count(DISTINCT o.site) AS n_other_sites,
    if(n_other_sites > 0, 'Regen', 'Delete') AS strategy,
    first(o.file_id ORDER BY o.site, o.file_id) AS regen_file_id,
    if(n_other_sites = 0, a.aggregate_key, NULL) AS delete_key
FROM accepted a LEFT JOIN accepted o ON a.study = o.study AND a.data_package = o.data_package
    AND a.study_version = o.study_version AND a.site <> o.site
GROUP BY a.file_id, a.site, a.aggregate_key
"""
