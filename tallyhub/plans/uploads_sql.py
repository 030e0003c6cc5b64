"""DuckDB queries for upload tracking."""

from tallyhub.plans.shared_sql import AGGREGATE_KEY, FLAT_ID, FLAT_KEY, PACKAGE_ID

UPLOAD_PROGRESS = f"""
WITH notices AS (SELECT DISTINCT * FROM upload_notices
), uploads AS (
    SELECT * FROM notices WHERE subject = 'unzipped' AND site || study || study_version IS NOT NULL
), sent AS (
    SELECT *, split_part(string_split(member, '__')[2], '.', 1) AS data_package
    FROM (SELECT *, unnest(members) AS member FROM uploads) WHERE contains(member, '__')
), expected AS (
    SELECT notice_id, sent_at, {PACKAGE_ID} AS table_id, {AGGREGATE_KEY} AS wanted_key
    FROM sent WHERE contains(member, '.cube.') OR contains(member, '.annotated_cube.')
    UNION
    SELECT notice_id, sent_at, {FLAT_ID}, {FLAT_KEY} FROM sent WHERE contains(member, '.flat.')
), matched AS (
    SELECT e.notice_id, wanted_key, w.notice_id AS output_id, w.sent_at AS met_at, w.received_at,
        epoch_us(w.sent_at) - epoch_us(e.sent_at) AS delay
    FROM expected e JOIN notices w ON w.subject = 'written' AND w.object_key = wanted_key
    WHERE delay >= 0 AND delay < 300000000
), firsts AS (
    SELECT * FROM matched
    QUALIFY row_number() OVER (PARTITION BY notice_id, wanted_key ORDER BY met_at, output_id) = 1
), progress AS (
    SELECT notice_id, site, study, study_version,
        count(wanted_key) AS n_expected, count(met_at) AS n_met, n_expected = n_met AS complete,
        CASE WHEN n_expected = n_met THEN coalesce(max(met_at), u.sent_at) END AS completed_at
    FROM uploads u LEFT JOIN expected USING (notice_id)
        LEFT JOIN firsts USING (notice_id, wanted_key)
    GROUP BY notice_id, site, study, study_version, u.sent_at
)"""

UPLOAD_COMPLETENESS = f"""{UPLOAD_PROGRESS}
SELECT notice_id, n_expected, n_met, complete, completed_at FROM progress
"""

FINISH_UPLOADS = f"""{UPLOAD_PROGRESS}, completing AS (
    SELECT f.* FROM firsts f JOIN progress USING (notice_id) WHERE complete
    QUALIFY row_number() OVER (PARTITION BY notice_id ORDER BY met_at DESC, output_id DESC) = 1
), novelty AS (
    SELECT notice_id, count(*) FILTER (updated_at IS NULL) AS n_new
    FROM expected LEFT JOIN catalog_tables USING (table_id) GROUP BY notice_id
)
SELECT notice_id, output_id AS trigger_id, n_new, CASE
    WHEN n_new = 0 THEN 'cache'
    WHEN EXISTS (SELECT 1 FROM notices c
        WHERE c.subject = 'crawl' AND c.sent_at > t.met_at AND c.sent_at <= t.received_at)
        THEN 'covered'
    ELSE 'crawl' END AS next_action
FROM completing t JOIN novelty USING (notice_id)
"""

UNREGISTERED_UPLOAD_TABLES = f"""{UPLOAD_PROGRESS}
SELECT table_id, count(DISTINCT notice_id) AS n_uploads, min(sent_at) AS first_sent_at
FROM expected ANTI JOIN catalog_tables USING (table_id) GROUP BY table_id
"""
