"""Helpers that build small input tables and compare results."""

from __future__ import annotations

import io
import itertools
import json
import warnings
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhub.sinks.files import stream_file
from tallyhub.sinks.store import Store, Table
from tallyhub.sources.tables import SCHEMAS

START = datetime(2025, 3, 1, tzinfo=UTC)

_FOLDER_DEFAULTS = {
    "study": "flu",
    "data_package": "visits",
    "study_version": "001",
    "site": "north",
}
_ACCEPTED_FILE_DEFAULTS = {**_FOLDER_DEFAULTS, "stage": "last_valid"}

# Default column values for each table, used unless a test overrides them.
DEFAULTS = {
    "upload_requests": {"study": "flu", "filename": "flu.zip", "user_name": "ann"},
    "upload_archives": {
        **_FOLDER_DEFAULTS,
        "filename": "flu.zip",
        "uploaded_at": START,
    },
    "upload_files": {
        **_ACCEPTED_FILE_DEFAULTS,
        "filename": "f.parquet",
        "modified_at": START,
    },
    "cube_rows": {**_ACCEPTED_FILE_DEFAULTS, "file_id": 1},
    "manifest_uploads": {**_FOLDER_DEFAULTS, "uploaded_at": START},
    "metadata_messages": {"sent_at": START, "doc_key": "metadata/transactions.json"},
    "upload_notices": {"received_at": START},
    "bucket_objects": {"modified_at": START, "size_bytes": 10},
    "catalog_tables": {"updated_at": START},
    "chart_requests": {"requested_at": START, "package_id": "flu__visits__001"},
    "archive_chart_requests": {"requested_at": START, "package_id": "flu__visits__001"},
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def columns(*specs: str | None) -> list[dict]:
    """Build a ``file_columns`` value from ``name`` or ``name:type`` specs."""
    pairs = [(spec, "") if spec is None else spec.partition(":")[::2] for spec in specs]
    return [
        {"col_name": name, "col_type": col_type or "string"} for name, col_type in pairs
    ]


def make_cube_tables(files: Iterable[tuple[dict, dict]]) -> dict[str, list[dict]]:
    """Build ``upload_files`` and ``cube_rows`` from (fields, counts by gender) pairs. File IDs start at 1."""
    tables = {"upload_files": [], "cube_rows": []}
    for file_id, (fields, counts) in enumerate(files, start=1):
        file_row = {
            "file_id": file_id,
            "file_columns": columns("cnt:int64", "gender"),
            **fields,
        }
        tables["upload_files"].append(file_row)
        tables["cube_rows"] += [
            {**file_row, "gender": gender, "cnt": n} for gender, n in counts.items()
        ]
    return tables


def unzipped(notice_id: int, seconds: float, *packages: str) -> dict:
    """Build the notification for the start of an upload containing these packages' cubes."""
    members = [f"flu__{package}.cube.parquet" for package in packages]
    fields = {"subject": "unzipped", "members": members, **_FOLDER_DEFAULTS}
    return {"notice_id": notice_id, "sent_at": at(seconds), **fields}


def written(notice_id: int, seconds: float, package: str) -> dict:
    """Build the notification that a package's aggregate was written."""
    table = f"flu__{package}"
    key = f"aggregates/flu/{table}/{table}__001/{table}__aggregate.parquet"
    return {
        "notice_id": notice_id,
        "sent_at": at(seconds),
        "subject": "written",
        "object_key": key,
    }


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    rows_with_defaults = [{**DEFAULTS.get(table_name, {}), **row} for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows_with_defaults, schema), path)


def parquet_bytes(**values: list | pa.Array) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(values), buffer)
    return buffer.getvalue()


def zip_bytes(*members: tuple[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *cols: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in records(df.select(*(cols or ["*"])))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    return Counter(map(repr, left.collect())) == Counter(
        map(repr, right[left.columns].collect())
    )


def document(store: Store, doc_key: str) -> dict:
    return json.loads(b"".join(stream_file(store["documents"], doc_key)))


def read_stored_document(store: Store, doc_key: str) -> dict:
    """Reconstruct a JSON document from its rows in ``document_nodes``."""
    nodes_by_path = {(): {}}
    for key, path, value in collect_sorted_tuples(
        store["document_nodes"].read(), "doc_key", "path", "json_value"
    ):
        if key == doc_key:
            *parent, name = path
            nodes_by_path[tuple(path)] = nodes_by_path[tuple(parent)][name] = (
                json.loads(value or "null")
            )
    return nodes_by_path[()]


@contextmanager
def inject_write_failure(
    monkeypatch: pytest.MonkeyPatch, table: str, nth: int = 1
) -> Iterator[None]:
    """Fail the nth write to ``table`` and assert that the block raises the injected error."""
    original_write = Table._write
    attempts = itertools.count(1)

    def failing_write(self: Table, df: DataFrame, mode: str) -> DataFrame:
        if self.path.endswith(f"/{table}") and next(attempts) == nth:
            raise OSError("stopped on purpose")
        return original_write(self, df, mode)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Table, "_write", failing_write)
        yield


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def diff_against_sql(
    connection: duckdb.DuckDBPyConnection, actual: pa.Table, sql: str
) -> str | None:
    """Describe how ``actual`` differs from the SQL result, or return None if columns and rows match."""
    connection.register("actual_rows", actual)
    connection.execute(f"CREATE OR REPLACE TEMP TABLE stated_rows AS {sql}")
    expected_columns = connection.table("stated_rows").columns
    if expected_columns != actual.column_names:
        return f"columns {actual.column_names} instead of {expected_columns}"
    missing = (
        connection.sql("FROM stated_rows EXCEPT ALL FROM actual_rows")
        .limit(3)
        .fetchall()
    )
    unexpected = (
        connection.sql("FROM actual_rows EXCEPT ALL FROM stated_rows")
        .limit(3)
        .fetchall()
    )
    return f"missing {missing}, surplus {unexpected}" if missing or unexpected else None
