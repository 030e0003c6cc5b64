"""DuckDB queries for the contents of the exports."""

from tallyhub.model import DIMENSIONS, FLAT_VALUE_COLUMNS
from tallyhub.plans.shared_sql import (
    ACCEPTED_ROWS,
    PACKAGE,
    PACKAGE_ID,
    aggregate_sql,
    label,
    declares_column,
    latest_version_sql,
)


def _escape_field(expr: str, separator: str) -> str:
    return f"""coalesce(if(regexp_matches({expr}, '[{separator}"\\r\\n]'),
        '"' || replace({expr}, '"', '""') || '"', {expr}), '')"""


_DIMENSION_USAGE_FLAGS = ", ".join(
    f"count({name}) > 0 AS uses_{name}" for name in DIMENSIONS
)
_CSV_NAMES = ", ".join(f"if(uses_{name}, '{name}', NULL)" for name in DIMENSIONS)
_CSV_FIELDS = ", ".join(
    f"if(uses_{n}, {_escape_field(label(n), ',')}, NULL)" for n in DIMENSIONS
)

EXPORT_AGGREGATES_CSV = f"""
WITH shapes AS (SELECT {PACKAGE}, {_DIMENSION_USAGE_FLAGS} FROM {ACCEPTED_ROWS} GROUP BY {PACKAGE})
SELECT {PACKAGE}, true AS is_header, concat_ws(',', 'cnt', {_CSV_NAMES}, 'site') AS csv_record
FROM shapes
UNION ALL
SELECT {PACKAGE}, false, concat_ws(',', cnt, {_CSV_FIELDS}, {_escape_field("site", ",")})
FROM {aggregate_sql(ACCEPTED_ROWS)} JOIN shapes USING ({PACKAGE})
"""

EXPORT_AGGREGATES_PARQUET = f"""
SELECT {PACKAGE},
    concat_ws('/', 'aggregates', study, study || '__' || data_package, {PACKAGE_ID})
        AS table_folder,
    count(*) AS n_rows
FROM {aggregate_sql(ACCEPTED_ROWS)} GROUP BY {PACKAGE}
"""

BULK_DOWNLOAD_STUDIES = f"""
SELECT study, study || '__' || data_package || '__aggregate.csv' AS member_name, study_version,
    count(*) AS n_records,
    2 + {" + ".join(f"(count({name}) > 0)::INT" for name in DIMENSIONS)} AS n_fields
FROM {aggregate_sql(latest_version_sql(ACCEPTED_ROWS))} GROUP BY {PACKAGE}
"""

_FLAT_FILES = f"""(
SELECT file_id, [n FOR n IN {FLAT_VALUE_COLUMNS} IF {declares_column("n")}] AS field_names
FROM upload_files WHERE stage = 'flat')"""


def _if_exported(name: str, expr: str) -> str:
    return f"if(list_contains(field_names, '{name}'), {expr}, NULL)"


_PIPED_FIELDS = ", ".join(
    _if_exported(name, _escape_field(label(name), "|")) for name in FLAT_VALUE_COLUMNS
)

EXPORT_FLAT_PIPE_SEPARATED = f"""
SELECT file_id, NULL::INT AS row_no, array_to_string(field_names, '|') AS text_record
FROM {_FLAT_FILES} WHERE len(field_names) > 0
UNION ALL
SELECT file_id, row_no, concat_ws('|', {_PIPED_FIELDS})
FROM {_FLAT_FILES} JOIN flat_rows USING (file_id) WHERE len(field_names) > 0
"""

EXPORT_FLAT_JSON = f"""
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY row_no) AS item_no, field_names,
    {", ".join(f"{_if_exported(name, name)} AS {name}" for name in FLAT_VALUE_COLUMNS)}
FROM {_FLAT_FILES} JOIN flat_rows USING (file_id)
"""
