"""DuckDB queries for the charts computed across all packages."""

from itertools import permutations

from tallyhub.model import DIMENSIONS
from tallyhub.plans.shared_sql import (
    ACCEPTED_ROWS,
    N_NON_NULL_DIMS,
    PACKAGE,
    label,
    unpivot_sql,
)


def _slice_sql(*dimensions: str) -> str:
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in dimensions)
    return f"(SELECT * FROM {ACCEPTED_ROWS} WHERE {all_not_null} AND {N_NON_NULL_DIMS} = {len(dimensions)})"


CHART_COUNTS = f"""
SELECT {PACKAGE}, gender, sum(cnt)::BIGINT AS cnt FROM {_slice_sql("gender")} GROUP BY ALL
"""

CHART_STRATIFIED_SHARES = f"""
SELECT {PACKAGE}, dx_code, visit_month, cnt, label_total, cnt / nullif(label_total, 0) AS share
FROM (SELECT {PACKAGE}, dx_code, visit_month, sum(cnt)::BIGINT AS cnt
      FROM {_slice_sql("dx_code", "visit_month")} GROUP BY ALL)
LEFT JOIN (SELECT {PACKAGE}, visit_month, sum(cnt)::BIGINT AS label_total
           FROM {_slice_sql("visit_month")} GROUP BY ALL) USING ({PACKAGE}, visit_month)
"""

CHART_BY_SITE = f"""
SELECT *, (sum(cnt) OVER (PARTITION BY {PACKAGE}, visit_class))::BIGINT AS label_total,
    coalesce((SELECT nullif(display, '') FROM site_users u WHERE u.site = bars.site
              ORDER BY user_name LIMIT 1), site) AS site_display
FROM (SELECT {PACKAGE}, site, visit_class, sum(cnt)::BIGINT AS cnt
      FROM {_slice_sql("visit_class")} GROUP BY ALL) bars
"""

CHART_FILTER_GROUPS = f"""
SELECT {PACKAGE}, visit_month, sum(if(served, cnt, 0))::BIGINT AS cnt,
    sum(if(documented, cnt, 0))::BIGINT AS cnt_documented
FROM (
    SELECT *, gender = 'woman' AS a, visit_class LIKE 'out%' AS b, visit_class = 'emergency' AS c,
        regexp_full_match(visit_month, '\\d{{4}}-\\d\\d-\\d\\d(T\\d\\d:\\d\\d:\\d\\d)?')
            AND year(try_cast(visit_month AS TIMESTAMP)) >= 2023 AS d,
        (a AND b) OR if(visit_month = 'source__none', c, c AND d) AS served,
        (a OR b) AND if(visit_month = 'source__none', c, c OR d) AS documented
    FROM {ACCEPTED_ROWS} WHERE visit_month IS NOT NULL
        AND {N_NON_NULL_DIMS} = 1 + (gender IS NOT NULL)::INT + (visit_class IS NOT NULL)::INT)
WHERE served OR documented GROUP BY ALL
"""

_ONE_DIMENSION_ROWS = f"(SELECT * FROM {ACCEPTED_ROWS} WHERE {N_NON_NULL_DIMS} = 1)"

CHART_MISSING_VALUES = f"""
WITH singles AS {_ONE_DIMENSION_ROWS}
SELECT *, none_cnt / nullif(none_cnt + known_cnt, 0) AS none_share FROM (
    SELECT {PACKAGE}, column_name AS chart_column,
        sum(if(v = 'source__none', cnt, 0))::BIGINT AS none_cnt,
        sum(if(lower(v) <> 'source__none', cnt, 0))::BIGINT AS known_cnt
    FROM {unpivot_sql("singles", f"{PACKAGE}, cnt", DIMENSIONS)} GROUP BY ALL)
"""

_ALL_CHARTS = " UNION ALL ".join(
    [
        f"""SELECT {PACKAGE}, '{name}' AS chart_column, NULL AS stratifier,
            {label(name)} AS label, NULL AS stratum, cnt FROM singles WHERE {name} IS NOT NULL"""
        for name in DIMENSIONS
    ]
    + [
        f"""SELECT {PACKAGE}, '{name}', '{stratifier}', {label(name)}, {label(stratifier)}, cnt
            FROM doubles WHERE {name} IS NOT NULL AND {stratifier} IS NOT NULL"""
        for name, stratifier in permutations(DIMENSIONS, 2)
    ]
)

CHART_ALL_COLUMN_PAIRS = f"""
WITH singles AS MATERIALIZED {_ONE_DIMENSION_ROWS},
doubles AS MATERIALIZED (SELECT * FROM {ACCEPTED_ROWS} WHERE {N_NON_NULL_DIMS} = 2)
SELECT * EXCLUDE (cnt), sum(cnt)::BIGINT AS cnt FROM ({_ALL_CHARTS}) GROUP BY ALL
"""
