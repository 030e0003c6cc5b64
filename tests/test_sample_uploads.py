"""Compare dashboard outputs for the sample archives with a Python reference that reads each member separately."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyhub.model import DIMENSIONS
from tallyhub.plans import exports, listings, merging_sql, rehearsals, requests
from tallyhub.sinks.store import Store
from tests.support import connect_duckdb, records
from tests.test_charts import compute_expected_bars
from tests.test_intake import read_latest_tables, compute_expected_cells


@pytest.fixture(scope="module")
def store_dir(spark):
    return Store(spark).root


@pytest.fixture(scope="module")
def site_rows(sample_dir):
    """Return the rows of each uploaded cube, keyed by package ID."""
    rows_by_package = defaultdict(list)
    for (*package_key, site), table in read_latest_tables(
        sample_dir, "cube.parquet", True
    ).items():
        rows_by_package["__".join(package_key)] += [
            {**row, "site": site} for row in table.to_pylist()
        ]
    return rows_by_package


@pytest.fixture(scope="module")
def published(sample_dir, site_rows):
    """Return the expected rows of each published table, keyed by table ID."""
    rows_by_table = {
        f"{study}__{package}__{site}__{version}": table.to_pylist()
        for (study, package, version, site), table in read_latest_tables(
            sample_dir, ".flat.parquet", False
        ).items()
    }
    for table_id, rows in site_rows.items():
        cell_counts = Counter()
        for row in rows + [{**row, "site": None} for row in rows]:
            cell_counts[frozenset((row | {"cnt": 0}).items())] += row["cnt"]
        rows_by_table[table_id] = [
            {**dict(cell), "cnt": count} for cell, count in cell_counts.items()
        ]
    return rows_by_table


def test_charts_match_reference_implementation(spark, sample_dir, store_dir, site_rows):
    responses_df = requests.serve_uploaded_charts(spark, sample_dir, store_dir)
    responses = {response["request_id"]: response for response in records(responses_df)}
    chart_requests = pq.read_table(
        f"{sample_dir}/archive_chart_requests.parquet"
    ).to_pylist()
    assert responses_df.count() == len(responses) == len(chart_requests)

    for request in chart_requests:
        response, rows = responses[request["request_id"]], site_rows.get(
            request["package_id"]
        )
        assert (response["status"] == "unknown_package") == (rows is None)
        if response["status"] == "ok":
            request["filters"] = [
                group for group in request["filters"] or [] if group is not None
            ]
            bars = compute_expected_bars(rows, request)
            totals = compute_expected_bars(rows, request | {"stratifier": None})
            for field, expected in [("chart_rows", bars), ("label_totals", totals)]:
                actual = {
                    (bar.get("stratum"), bar["label"]): bar["cnt"]
                    for bar in response[field]
                }
                assert actual == {
                    key[1:]: count for key, count in expected.items()
                }, request
            assert (response["row_count"], response["total_count"]) == (
                len(bars),
                totals.total(),
            )
    assert (
        sum(bool(response["row_count"]) for response in responses.values())
        > len(chart_requests) / 4
    )


def test_downloads_contain_all_rows_in_published_order(
    spark, sample_dir, store_dir, published, site_rows
):
    downloads_df = exports.download_uploaded_packages(
        spark, sample_dir, store_dir
    ).filter("export_format = 'json'")
    documents = defaultdict(list)
    for row in downloads_df.orderBy("table_id", "row_no").collect():
        documents[row.table_id].append(json.loads(row.text_record))
    assert set(documents) == set(published)

    for table_id, (column_names, *rows) in documents.items():
        expected = list(published[table_id])
        if table_id in site_rows:
            expected.sort(
                key=lambda row: [
                    (row[name] is None, row[name]) for name in column_names[1:-1]
                ]
            )
            expected.sort(
                key=lambda row: (row["cnt"], row["site"] is None, row["site"]),
                reverse=True,
            )
        assert rows == expected


def test_listing_distinct_counts_match_published_tables(
    spark, sample_dir, store_dir, published
):
    listing_rows = (
        listings.intake_to_package_listing(spark, sample_dir, store_dir)
        .filter("uploaded")
        .collect()
    )
    assert {row.table_id for row in listing_rows} == set(published)
    for row in listing_rows:
        distinct_values = {
            record[row.column_name] for record in published[row.table_id]
        } - {None}
        assert row.n_distinct == (
            None if row.column_name.startswith("cnt") else len(distinct_values)
        )


def test_site_withdrawal_leaves_other_sites_unchanged(spark, sample_dir):
    cell_counts = {
        key: count
        for key, count in compute_expected_cells(sample_dir).items()
        if key[3]
    }
    uploaded_packages = {key[:3] for key in cell_counts}
    for row in connect_duckdb(sample_dir).sql(merging_sql.MERGE_SITE_CUBES).fetchall():
        if row[3] and row[:3] not in uploaded_packages:
            dimension_values = [
                str(value).lower() if isinstance(value, bool) else value
                for value in row[4:-1]
            ]
            dimension_pairs = sorted(zip(DIMENSIONS, dimension_values))
            cell = tuple(
                (name, str(value))
                for name, value in dimension_pairs
                if value is not None
            )
            cell_counts[(*row[:4], cell)] = row[-1]

    expected = Counter()
    for (*package_key, site, cell), count in cell_counts.items():
        for rollup_site in [site, None] if site != rehearsals.SITE else []:
            expected[
                (*package_key, rollup_site, "|".join(map("=".join, cell)))
            ] += count
    remaining_rows = rehearsals.withdraw_site_from_store(spark, sample_dir).collect()
    assert (
        len(remaining_rows) == len(expected)
        and {tuple(row[:-1]): row.cnt for row in remaining_rows} == expected
    )
