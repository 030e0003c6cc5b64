"""DuckDB queries for chart request results.

Each request is evaluated against every candidate row of its package. DuckDB's regular expressions
are a subset of Java's, and their ``$`` does not match before a trailing newline.
"""

from tallyhub.model import DIMENSIONS
from tallyhub.plans.shared_sql import ACCEPTED_ROWS, PACKAGE_ID, aggregate_sql

_COLUMNS = ["site", *DIMENSIONS]
_TEXT_TYPES = "str(Not)?(Eq|Contains|StartsWith|EndsWith)"
_UNITS = "(Day|Week|Month|Year)"


def _parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMP), NULL)"


def _parse_number(expr: str) -> str:
    return rf"if(regexp_full_match({expr}, '-?\d+(\.\d+)?'), try_cast({expr} AS DOUBLE), NULL)"


_FILTERS = f"""
WITH filter_groups AS (
    SELECT request_id, generate_subscripts(filters, 1)::INT AS group_no,
        string_split(unnest(filters), ',') AS texts
    FROM chart_requests
), split AS (
    SELECT request_id, group_no, generate_subscripts(texts, 1)::INT AS filter_no,
        string_split(unnest(texts), ':') AS p
    FROM filter_groups
), typed AS (
    SELECT *, if(len(p) > 2, array_to_string(p[3:], ':'), NULL) AS sent_bound, CASE
        WHEN regexp_full_match(p[2], '{_TEXT_TYPES}') THEN 'wildcard'
        WHEN regexp_full_match(p[2], '{_TEXT_TYPES}CI|(matches|notMatches)(CI)?') THEN 'pattern'
        WHEN regexp_full_match(p[2], 'same{_UNITS}(OrBefore|OrAfter)?|(before|after){_UNITS}')
            THEN 'date'
        WHEN p[2] IN ('eq', 'ne', 'gt', 'gte', 'lt', 'lte') THEN 'number'
        WHEN regexp_full_match(p[2], 'is(Not)?(True|False)') THEN 'boolean'
        WHEN regexp_full_match(p[2], 'is(Not)?(Null|None)') THEN 'presence'
        ELSE 'unknown' END AS family
    FROM split
), parsed AS (
    SELECT request_id, group_no, filter_no, p[1] AS filter_column, p[2] AS filter_type,
        if(family IN ('wildcard', 'pattern') AND lower(sent_bound) = 'none',
           'source__none', sent_bound) AS filter_bound,
        family
    FROM typed
)"""

PARSE_CHART_FILTERS = f"{_FILTERS} SELECT * FROM parsed"

_IS_VALID_FILTER = f"""coalesce(CASE family
    WHEN 'wildcard' THEN filter_bound IS NOT NULL
    WHEN 'pattern' THEN try(regexp_matches('', filter_bound)) IS NOT NULL
    WHEN 'date' THEN {_parse_timestamp("filter_bound")} IS NOT NULL
    WHEN 'number' THEN {_parse_number("filter_bound")} IS NOT NULL
    WHEN 'boolean' THEN filter_column = 'deceased'
    ELSE family = 'presence' END, false)"""

_VALIDATED_REQUESTS = f"""{_FILTERS}, packages AS (
    SELECT {PACKAGE_ID} AS package_id, ['site'] || list_intersect(
        flatten(list(coalesce([c.col_name FOR c IN file_columns], []))), {DIMENSIONS}) AS known
    FROM upload_files WHERE stage = 'last_valid' GROUP BY 1
), reviewed AS (
    SELECT r.*, CASE
        WHEN known IS NULL THEN 'unknown_package'
        WHEN chart_column IS NULL OR NOT list_contains(known, chart_column) THEN 'bad_column'
        WHEN stratifier = chart_column OR NOT list_contains(known, stratifier) THEN 'bad_stratifier'
        WHEN EXISTS (SELECT 1 FROM parsed f WHERE f.request_id = r.request_id
            AND NOT (list_contains(known, filter_column) AND {_IS_VALID_FILTER})) THEN 'bad_filter'
        ELSE 'ok' END AS status
    FROM chart_requests r LEFT JOIN packages USING (package_id)
)"""

VALIDATE_CHART_REQUESTS = (
    f"{_VALIDATED_REQUESTS} SELECT request_id, status FROM reviewed"
)

_FILTER_MATCHES = f"""coalesce(CASE
    WHEN v IS NULL THEN filter_type = 'isNull'
    WHEN family = 'wildcard' THEN negated <> (v LIKE
        if(from_start, '', '%') || filter_bound || if(to_end, '', '%'))
    WHEN family = 'pattern' THEN negated <> regexp_matches(v,
        if(filter_type LIKE '%CI', '(?i)', '') || if(from_start, '^', '')
        || filter_bound || if(to_end, '$', ''))
    WHEN family = 'date' THEN list_contains(
        CASE WHEN filter_type LIKE '%OrBefore' THEN [-1, 0] WHEN filter_type LIKE 'after%' THEN [1]
             WHEN filter_type LIKE '%OrAfter' THEN [0, 1] WHEN filter_type LIKE 'before%' THEN [-1]
             ELSE [0] END,
        sign(epoch(if(unit = 'day', {_parse_timestamp("v")}, date_trunc(unit, {_parse_timestamp("v")})))
             - epoch(date_trunc(unit, {_parse_timestamp("filter_bound")}))))
    WHEN family = 'number' THEN list_contains(
        CASE filter_type WHEN 'eq' THEN [0] WHEN 'ne' THEN [-1, 1] WHEN 'gt' THEN [1]
             WHEN 'gte' THEN [0, 1] WHEN 'lt' THEN [-1] ELSE [-1, 0] END,
        sign({_parse_number("v")} - {_parse_number("filter_bound")}))
    WHEN family = 'boolean' THEN (v = 'true') = (filter_type IN ('isTrue', 'isNotFalse'))
    WHEN filter_type = 'isNone' THEN lower(v) = 'source__none'
    WHEN filter_type = 'isNotNone' THEN lower(v) <> 'source__none'
    ELSE filter_type = 'isNotNull' END, false)"""


def _value(name: str) -> str:
    return f"vals[list_position({_COLUMNS}, {name})]"


def _label(name: str) -> str:
    value = _value(name)
    return f"if({name} = 'deceased', upper({value}[1]) || {value}[2:], {value})"


def _bars_ctes(requests_query: str) -> str:
    """Build the additional CTEs that compute ``bars`` for a query of valid requests."""
    return f""", cells AS (
    SELECT {PACKAGE_ID} AS package_id, cnt,
        [{", ".join(f"{name}::VARCHAR" for name in _COLUMNS)}] AS vals,
        list_filter({_COLUMNS}, lambda n, i: vals[i] IS NOT NULL) AS detailed
    FROM {aggregate_sql(ACCEPTED_ROWS)}
), asked AS (
    SELECT r.*, [chart_column, stratifier] || coalesce(filtered, []) AS named_columns
    FROM ({requests_query}) r LEFT JOIN (
        SELECT request_id, list(filter_column) AS filtered FROM parsed GROUP BY 1
    ) USING (request_id)
), pairs AS MATERIALIZED (
    SELECT row_number() OVER () AS pair_id, request_id, chart_column, stratifier, vals, cnt
    FROM asked JOIN cells USING (package_id)
    WHERE list_has_all(named_columns, detailed) AND list_contains(detailed, chart_column)
        AND (stratifier IS NULL OR list_contains(detailed, stratifier))
), tests AS (
    SELECT pair_id, f.*, {_value("filter_column")} AS v,
        {_value("chart_column")} = 'source__none' AS none_bar,
        filter_column = chart_column AS on_column,
        regexp_matches(filter_type, '^(strNot|not)') AS negated,
        regexp_matches(filter_type, 'Eq|StartsWith') AS from_start,
        regexp_matches(filter_type, 'Eq|EndsWith') AS to_end,
        coalesce(nullif(lower(regexp_extract(filter_type, '{_UNITS}')), ''), 'day') AS unit
    FROM pairs JOIN parsed f USING (request_id)
), group_verdicts AS (
    SELECT pair_id,
        bool_and({_FILTER_MATCHES}) FILTER (NOT (none_bar AND on_column
            AND (family IN ('date', 'number') OR filter_type LIKE '%None'))) AS holds,
        bool_or(on_column AND filter_type = if(none_bar, 'isNotNone', 'isNone')) AS vetoes
    FROM tests GROUP BY pair_id, group_no
), failing AS (
    SELECT pair_id FROM group_verdicts GROUP BY 1 HAVING bool_or(vetoes) OR NOT bool_or(holds)
), bars AS (
    SELECT request_id, chart_column, stratifier, {_label("stratifier")} AS stratum,
        {_label("chart_column")} AS label, sum(cnt)::BIGINT AS cnt
    FROM pairs ANTI JOIN failing USING (pair_id) GROUP BY ALL
)"""


_VALID = "SELECT * FROM reviewed WHERE status = 'ok'"

SERVE_CHART_REQUESTS = f"""{_VALIDATED_REQUESTS} {_bars_ctes(_VALID)}
SELECT request_id, stratum, label, cnt FROM bars
"""


def _single_filter_query(family: str) -> str:
    requests_query = f"""
    SELECT r.* FROM chart_requests r JOIN (
        SELECT * FROM parsed QUALIFY count(*) OVER (PARTITION BY request_id) = 1) USING (request_id)
    WHERE stratifier IS NULL AND family = '{family}' AND {_IS_VALID_FILTER}
        AND list_contains({DIMENSIONS}, chart_column)
        AND list_contains({DIMENSIONS}, filter_column)"""
    return f"{_FILTERS} {_bars_ctes(requests_query)} SELECT request_id, label, cnt FROM bars"


CHART_FILTER_WILDCARDS = _single_filter_query("wildcard")
CHART_FILTER_PATTERNS = _single_filter_query("pattern")
CHART_FILTER_DATES = _single_filter_query("date")
CHART_FILTER_NUMBERS = _single_filter_query("number")
CHART_FILTER_BOOLEANS = _single_filter_query("boolean")
CHART_FILTER_NULLS = _single_filter_query("presence")

_SECTIONS = """, strata AS (
    SELECT request_id, stratifier, stratum, count(*) AS n, sum(cnt)::BIGINT AS total,
        list({'label': label, 'cnt': cnt}
             ORDER BY if(chart_column = 'age', try_cast(label AS BIGINT), 0), label) AS listed
    FROM bars GROUP BY ALL
)"""

_UNSTRATIFIED = f"{_VALID} AND stratifier IS NULL"

CHART_PAYLOADS_PLAIN = f"""{_VALIDATED_REQUESTS} {_bars_ctes(_UNSTRATIFIED)} {_SECTIONS}
SELECT request_id, chart_column, coalesce(filters, []) AS filters, coalesce(n, 0) AS row_count,
    coalesce(total, 0) AS total_count, coalesce(listed, []) AS chart_rows
FROM ({_UNSTRATIFIED}) LEFT JOIN strata USING (request_id)
"""

_STRATIFIED = f"{_VALID} AND stratifier IS NOT NULL"
_STRATIFIED_WITH_TOTALS = f"{_STRATIFIED} UNION ALL SELECT * REPLACE (NULL AS stratifier) FROM ({_STRATIFIED})"

CHART_PAYLOADS_STRATIFIED = f"""{_VALIDATED_REQUESTS} {_bars_ctes(_STRATIFIED_WITH_TOTALS)} {_SECTIONS}
SELECT request_id, chart_column, stratifier, coalesce(n, 0) AS row_count,
    coalesce(total, 0) AS total_count, coalesce(listed, []) AS label_totals,
    coalesce(nested, []) AS sections
FROM ({_STRATIFIED})
LEFT JOIN (SELECT request_id, total, listed FROM strata WHERE stratifier IS NULL) USING (request_id)
LEFT JOIN (
    SELECT request_id, sum(n)::BIGINT AS n,
        list({{'stratum': stratum, 'chart_rows': listed}}
             ORDER BY if(stratifier = 'age', try_cast(stratum AS BIGINT), 0), stratum) AS nested
    FROM strata WHERE stratifier IS NOT NULL GROUP BY 1) USING (request_id)
"""

CHART_CACHE_KEYS = """
SELECT request_id, cache_key,
    row_number() OVER (PARTITION BY cache_key ORDER BY requested_at, request_id) > 1 AS is_repeat
FROM (
    SELECT *, sha1(concat(package_id, '-', chart_column, '-', stratifier, '-',
        array_to_string([coalesce(f, '') FOR f IN filters], '+'), '-',
        epoch_us(updated_at) // 1000)) AS cache_key
    FROM chart_requests JOIN catalog_tables ON package_id = table_id)
"""
