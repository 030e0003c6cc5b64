"""DuckDB queries for study periods and site participation."""

from tallyhub.plans.shared_sql import ACCEPTED_ROWS, N_NON_NULL_DIMS

REPORTED_PERIODS = """(
SELECT site, study, study_version, file_id, date_rows[1].min_date AS earliest_date,
    date_rows[1].max_date AS latest_date,
    count(*) OVER (PARTITION BY site, study, study_version) - 1 AS n_superseded
FROM upload_files WHERE stage = 'study_metadata' AND data_package = 'meta_date'
QUALIFY len(date_rows) > 0 AND row_number() OVER (
    PARTITION BY site, study, study_version ORDER BY modified_at DESC, file_id DESC) = 1)"""

UPDATE_STUDY_PERIODS = f"SELECT * EXCLUDE (n_superseded) FROM {REPORTED_PERIODS}"

STUDY_PARTICIPATION = f"""
SELECT study, study_version, site, n_packages, site_total,
    site_total / nullif(sum(site_total) OVER (PARTITION BY study, study_version), 0) AS share,
    earliest_date, latest_date
FROM (SELECT study, study_version, site, count(DISTINCT data_package) AS n_packages,
          sum(if({N_NON_NULL_DIMS} = 0, cnt, 0))::BIGINT AS site_total
      FROM {ACCEPTED_ROWS} GROUP BY ALL)
LEFT JOIN {REPORTED_PERIODS} USING (site, study, study_version)
"""
