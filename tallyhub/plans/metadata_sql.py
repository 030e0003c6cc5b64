"""DuckDB queries for the merged metadata documents and their entries."""

MERGED_NODES = """
WITH RECURSIVE sent AS (
    SELECT doc_key, message_seq, []::VARCHAR[] AS p, try_cast(updates AS JSON) AS node
    FROM metadata_messages WHERE json_valid(updates)
    UNION ALL
    SELECT doc_key, message_seq, list_append(p, e.key), e.value
    FROM (SELECT * FROM sent WHERE json_type(node) = 'OBJECT'), json_each(node) e
), nodes AS (
    SELECT doc_key, p, coalesce(bool_or(json_type(node) = 'OBJECT'), false) AS is_object,
        arg_max(if(json_type(node) = 'OBJECT', '{}', node ->> '$'), message_seq) AS txt,
        arg_max(json_type(node), message_seq) FILTER (json_type(node) <> 'NULL') AS kind,
        max(message_seq) FILTER (json_type(node) <> 'NULL') AS last_seq
    FROM sent WHERE len(p) > 0 GROUP BY ALL
), objects AS (
    SELECT doc_key, p, f, integers FROM nodes LEFT JOIN (
        SELECT doc_key, p[:-2] AS p, map(list(p[-1]), list(txt)) AS f,
            map(list(p[-1]), list(if(kind LIKE '%BIGINT', try_cast(txt AS BIGINT), NULL)))
                AS integers
        FROM nodes GROUP BY doc_key, p[:-2]) USING (doc_key, p)
    WHERE is_object
)"""


def instant(field: str) -> str:
    return f"try_cast(f['{field}'] AS TIMESTAMPTZ)"


APPLY_METADATA_UPDATES = f"""{MERGED_NODES}
SELECT doc_key,
    '/' || array_to_string([replace(replace(k, '~', '~0'), '/', '~1') FOR k IN p], '/') AS pointer,
    txt AS leaf_value, last_seq
FROM nodes WHERE NOT is_object
"""

_AUDIT_TIME_FIELDS = [
    "last_upload",
    "last_data_update",
    "last_aggregation",
    "last_error",
    "deleted",
]

TRANSACTION_ENTRIES = f"""{MERGED_NODES}
SELECT p[1] AS site, p[2] AS study, p[3] AS data_package, p[4] AS entry_id,
    coalesce(f['transaction_format_version'], '2') AS format_version,
    {", ".join(f"{instant(name)} AS {name}" for name in _AUDIT_TIME_FIELDS)}
FROM objects WHERE doc_key = 'metadata/transactions.json' AND len(p) = 4
"""

STUDY_PERIOD_ENTRIES = f"""{MERGED_NODES}
SELECT p[1] AS site, p[2] AS study, p[3] AS study_version,
    coalesce(f['study_period_format_version'], '2') AS format_version,
    try_cast(f['earliest_date'][:10] AS DATE) AS earliest_date,
    try_cast(f['latest_date'][:10] AS DATE) AS latest_date,
    {instant("last_data_update")} AS last_data_update
FROM objects WHERE doc_key = 'metadata/study_periods.json' AND len(p) = 3
"""

COLUMN_TYPE_ENTRIES = f"""{MERGED_NODES}
SELECT c.p[1] AS study, c.p[2] AS package_name, c.p[3] AS table_id, c.p[5] AS column_name,
    c.f['type'] AS semantic_type, c.integers['distinct_values_count'] AS n_distinct,
    t.integers['total'] AS total, regexp_replace(t.f['s3_path'], '^s3://[^/]*/?', '') AS data_key
FROM objects c JOIN objects t ON t.doc_key = c.doc_key AND t.p = c.p[:3]
WHERE c.doc_key = 'metadata/column_types.json' AND len(c.p) = 5 AND c.p[4] = 'columns'
"""
