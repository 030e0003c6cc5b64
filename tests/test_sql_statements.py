"""Compare each job with its reference SQL statement on the sample data and on a fuzzed copy."""

import importlib
import itertools
import pkgutil
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import tallyhub
from tallyhub.jobs import JOBS
from tallyhub.model import DIMENSIONS, FLAT_VALUE_COLUMNS
from tallyhub.sources.tables import SCHEMAS
from tests.support import connect_duckdb, diff_against_sql

STATEMENTS = {
    name.lower(): statement
    for module in pkgutil.walk_packages(tallyhub.__path__, "tallyhub.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.isupper() and name.lower() in JOBS
}

# Nullable columns per table, and the tables that may contain duplicate rows.
NULLABLE_COLUMNS = {
    "site_users": ["display"],
    "upload_requests": ["transaction_id", "study", "filename", "sent_version"],
    "upload_files": ["file_columns", "date_rows"],
    "cube_rows": DIMENSIONS,
    "flat_rows": FLAT_VALUE_COLUMNS,
    "upload_notices": ["site", "study", "study_version", "members", "object_key"],
    "catalog_tables": ["folder"],
    "chart_requests": ["chart_column", "stratifier", "filters"],
    "orders": ["o_custkey", "o_orderstatus", "o_orderdate", "o_orderpriority"],
    "customer": ["c_nationkey"],
}
TABLES_ALLOWING_DUPLICATES = ["cube_rows", "metadata_messages", "upload_notices"]


def fuzz_table(name, table, rng):
    """Return a shuffled copy with extra nulls, altered lists, tied timestamps, and dropped or duplicated rows."""
    rows = [row for row in table.to_pylist() if len(table) < 30 or rng.random() > 0.03]
    for previous, row in itertools.pairwise(rows):
        for column, value in row.items():
            if column in NULLABLE_COLUMNS.get(name, []) and rng.random() < 0.05:
                row[column] = None
            elif isinstance(value, list) and rng.random() < 0.1:
                row[column] = rng.choice([[], [None, *value], value * 2])
            elif isinstance(value, datetime) and rng.random() < 0.2:
                row[column] = previous[column]
    if name in TABLES_ALLOWING_DUPLICATES:
        if name != "cube_rows":
            rows = list({row[table.column_names[0]]: row for row in rows}.values())
        rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory):
    fuzzed_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(8)
    for name in [*SCHEMAS, "orders", "customer", "nation", "region"]:
        table = fuzz_table(name, pq.read_table(f"{sample_dir}/{name}.parquet"), rng)
        pq.write_table(table, fuzzed_dir / f"{name}.parquet")
    return {"sample": sample_dir, "rough": str(fuzzed_dir)}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected jobs, run concurrently because no single job saturates the cores."""
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in module_tests
    ]

    def run_job(job_name, dataset):
        return JOBS[job_name](spark, folders[dataset]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "rough"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(results, folders, name, data):
    actual = results[name, data].result()
    assert actual.num_rows > 0
    with connect_duckdb(folders[data]) as connection:
        assert diff_against_sql(connection, actual, STATEMENTS[name]) is None
