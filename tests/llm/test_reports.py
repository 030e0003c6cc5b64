"""Tests that reports with a SQL equivalent match their reference queries."""

import pytest

from tallyhub.llm import queries, queries_sql
from tests.support import connect_duckdb, diff_against_sql


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["exact", "benchmark", "near"],
)
def test_report_matches_reference_sql(spark, sample_dir, report, statement):
    with connect_duckdb(sample_dir) as connection:
        assert (
            diff_against_sql(connection, report(spark, sample_dir).toArrow(), statement)
            is None
        )
