"""Tests for manifest processing against a sequential reference, and for the study listing."""

import json
import tomllib
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyhub.model import NotFoundError
from tallyhub.operators.documents import COLUMN_TYPES, STUDIES
from tallyhub.plans import listings, metadata, studies, upkeep
from tallyhub.plans.metadata_sql import COLUMN_TYPE_ENTRIES
from tallyhub.streaming.metadata import stream_manifests
from tests.support import (
    at,
    connect_duckdb,
    document,
    records,
    collect_sorted_tuples,
    write_table,
)

MANIFEST = """
study_prefix = "other"
description = " Flu "
released = 2025-01-02
data_dictionary = [
    {name = "age", display = "", type = "year"},
    {name = "age", display = "Second"},
    {display = "?"},
]
[[stages.zeta]]
type = "export"
tables = ["flu__plain", {name = "flu__visits", description = "first"}, {description = "no name"}]
[[stages.alpha]]
tables = [{name = "flu__visits"}, {name = "loose", description = "no package"}]
[[stages.zeta]]
tables = [{name = "flu__visits", description = "later in the text, but in an earlier stage"}]
"""

# The invalid manifests below are synthetic test data.
SUBMITTED_MANIFESTS = [
    ("west", "999", "study_prefix = "),
    ("west", "999", "study_prefix = 2025-01-01"),
    ("north", "999", 'study_prefix = "flu"\ndescription = "replaced"'),
    ("south", "999", 'study_prefix = "flu"'),
    ("north", "999", MANIFEST),
    ("north", "999", '[inner]\nstudy_prefix = "flu"'),
    ("south", "1000", 'study_prefix = ""\ndescription = 5'),
]
UPLOADS = [
    {
        "manifest_id": -i,
        "site": site,
        "study_version": v,
        "toml_text": text,
        "uploaded_at": at(i),
    }
    for i, (site, v, text) in enumerate(SUBMITTED_MANIFESTS, start=1)
]
COLUMNS = {
    "age": {"type": "integer", "distinct_values_count": 4},
    "cnt": {"type": "integer"},
}
COLUMN_TYPES_JSON = json.dumps(
    {"flu": {"visits": {"flu__visits__999": {"columns": COLUMNS}}}}
)
EXTRA_ROWS = {
    "manifest_uploads": UPLOADS,
    "metadata_messages": [
        {"message_seq": -1, "doc_key": COLUMN_TYPES, "updates": COLUMN_TYPES_JSON}
    ],
    "site_users": [
        {"user_name": "a", "site": "north", "display": "Later"},
        {"user_name": "Z", "site": "north", "display": "North Clinic"},
        {"user_name": "b", "site": "south", "display": ""},
    ],
}


@pytest.fixture(scope="module")
def mixed_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("manifests")
    for name, rows in EXTRA_ROWS.items():
        sample_rows = pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        write_table(data_dir / f"{name}.parquet", name, rows + sample_rows[::-1])
    return str(data_dir)


@pytest.fixture(scope="module")
def accepted(mixed_dir):
    """Return each study version's accepted upload with its parsed ``manifest`` and ``n_refused``."""
    rows = pq.read_table(f"{mixed_dir}/manifest_uploads.parquet").to_pylist()
    accepted_uploads = {}
    for row in sorted(rows, key=lambda row: (row["uploaded_at"], row["manifest_id"])):
        try:
            manifest = tomllib.loads(row["toml_text"])
        except tomllib.TOMLDecodeError:
            continue
        if isinstance(manifest.get("study_prefix"), str):
            state = accepted_uploads.setdefault(
                (row["study"], row["study_version"]), {**row, "n_refused": 0}
            )
            if state["site"] == row["site"]:
                text = manifest.get("description")
                state.update(
                    row, manifest=manifest, text=text if isinstance(text, str) else None
                )
            else:
                state["n_refused"] += 1
    return accepted_uploads


def get_manifest_tables(manifest):
    return {
        table["name"]: (stage, action.get("type"), table.get("description"))
        for stage, actions in manifest.get("stages", {}).items()
        for action in actions
        for table in action.get("tables", [])
        if isinstance(table, dict) and "name" in table
    }


@pytest.fixture(scope="module")
def described_columns(mixed_dir, accepted):
    type_entries = connect_duckdb(mixed_dir).sql(COLUMN_TYPE_ENTRIES).fetchall()
    column_rows = []
    for (study, version), upload in accepted.items():
        items = upload["manifest"].get("data_dictionary", [])
        for name in filter(
            lambda name: "__" in name, get_manifest_tables(upload["manifest"])
        ):
            table_key = (study, name.split("__")[1], f"{name}__{version}")
            for column, column_type, count in (
                row[3:6] for row in type_entries if row[:3] == table_key
            ):
                item = next((item for item in items if item.get("name") == column), {})
                text_fields = map(item.get, ["display", "description", "details"])
                column_rows.append(
                    (
                        study,
                        version,
                        name,
                        column,
                        item.get("type", column_type),
                        count,
                        *text_fields,
                    )
                )
    return column_rows


def test_only_first_uploading_site_can_update_manifest(
    spark, mixed_dir, accepted, store
):
    expected = [
        (*key, u["manifest_id"], u["site"])
        + (u["manifest"]["study_prefix"], u["text"], u["n_refused"])
        for key, u in sorted(accepted.items())
    ]
    assert (
        collect_sorted_tuples(studies.accept_manifests(spark, mixed_dir, store.root))
        == expected
    )

    (stored,) = records(store["manifests"].lookup("flu", "999"))
    expected_manifest = {
        **tomllib.loads(MANIFEST),
        "released": "2025-01-02",
        "study_owner": "north",
    }
    assert json.loads(stored["manifest_json"]) == expected_manifest
    rejected = collect_sorted_tuples(
        store["rejected_manifests"].lookup("flu", "999"), "manifest_id", "reason"
    )
    assert rejected == [
        (-6, "no_study_prefix"),
        (-4, "not_owner"),
        (-2, "no_study_prefix"),
        (-1, "invalid_toml"),
    ]


def test_stream_manifests_handles_out_of_order_uploads(spark, mixed_dir, accepted):
    expected = [
        (*key, u["site"], u["manifest_id"], u["text"]) for key, u in accepted.items()
    ]
    assert collect_sorted_tuples(stream_manifests(spark, mixed_dir)) == sorted(expected)


def test_manifest_tables_keeps_last_definition_of_each_table(
    spark, mixed_dir, accepted
):
    expected = [
        (*key, name, *details)
        for key, upload in accepted.items()
        for name, details in get_manifest_tables(upload["manifest"]).items()
    ]
    assert ("flu", "999", "flu__visits", "alpha", None, None) in expected
    assert collect_sorted_tuples(studies.manifest_tables(spark, mixed_dir)) == sorted(
        expected
    )


def test_columns_are_enriched_from_data_dictionary(spark, mixed_dir, described_columns):
    assert (
        "flu",
        "999",
        "flu__visits",
        "age",
        "year",
        4,
        "",
        None,
        None,
    ) in described_columns
    assert collect_sorted_tuples(
        studies.study_table_columns(spark, mixed_dir)
    ) == sorted(described_columns)


def test_latest_dictionary_orders_versions_lexicographically(
    spark, mixed_dir, accepted
):
    expected = []
    for study, version in dict(sorted(accepted)).items():
        items = accepted[study, version]["manifest"].get("data_dictionary", [])
        for position, item in list(enumerate(items, start=1)) or [(None, {})]:
            expected.append(
                (study, position, version, *map(item.get, ["name", "display", "type"]))
            )
    assert ("flu", 3, "999", None, "?", None) in expected
    assert (
        collect_sorted_tuples(studies.latest_study_dictionary(spark, mixed_dir))
        == expected
    )


def test_study_listing_is_built_and_cached(
    spark, mixed_dir, accepted, described_columns, store
):
    users = pq.read_table(f"{mixed_dir}/site_users.parquet").sort_by(
        [("user_name", "descending")]
    )
    display_names = {user["site"]: user["display"] for user in users.to_pylist()}
    n_columns = Counter(row[:2] for row in described_columns)
    expected = [
        (*key, u["site"], display_names.get(u["site"]) or u["site"], u["text"])
        + (sorted(get_manifest_tables(u["manifest"])), n_columns[key])
        + (len(u["manifest"].get("data_dictionary", [])),)
        for key, u in sorted(accepted.items())
    ]
    assert (
        collect_sorted_tuples(
            listings.cache_study_listing(spark, mixed_dir, store.root)
        )
        == expected
    )

    listing = document(store, STUDIES)
    assert {(study, version) for study in listing for version in listing[study]} == set(
        accepted
    )
    flu = listing["flu"]["999"]
    assert "stages" not in flu
    assert (flu["study_owner_display"], flu["released"]) == (
        "North Clinic",
        "2025-01-02",
    )
    age_metadata = {"type": "year", "distinct_values_count": 4, "display": ""}
    assert flu["tables"] == {
        "flu__visits": {"columns": {"age": age_metadata, "cnt": {"type": "integer"}}},
        "loose": {"description": "no package", "columns": {}},
    }


def test_study_lookup_by_version_and_table(spark, tables):
    data_dir = tables(**EXTRA_ROWS)
    result_df = listings.look_up_study(
        spark, data_dir, study="flu", version="@latest", table="loose"
    )
    assert collect_sorted_tuples(result_df, "study_version", "description") == [
        ("999", "no package")
    ]
    with pytest.raises(NotFoundError):
        listings.look_up_study(
            spark, data_dir, study="flu", version="1000", table="loose"
        )


def test_newer_date_file_replaces_or_clears_study_period(spark, tables, store):
    def make_date_file(file_id, site, *years):
        rows = [{"min_date": date(year, 1, 1), "max_date": None} for year in years]
        path_fields = {
            "stage": "study_metadata",
            "data_package": "meta_date",
            "site": site,
        }
        return {"file_id": file_id, "date_rows": rows, **path_fields}

    files = [make_date_file(1, "north", 2001), make_date_file(2, "south", 2002)]
    studies.update_study_periods(spark, tables(upload_files=files), store.root)
    data_dir = tables(
        upload_files=[
            *files,
            make_date_file(3, "north", 2003, 1990),
            make_date_file(4, "south"),
        ]
    )
    for _ in range(2):
        studies.update_study_periods(spark, data_dir, store.root)

    stored_df = store["study_periods"].read().dropna(subset="last_data_update")
    assert collect_sorted_tuples(stored_df, "site", "earliest_date") == [
        ("north", date(2003, 1, 1))
    ]
    superseded = collect_sorted_tuples(
        store["plans/superseded_date_files"].read(), "file_id", "kept_file_id"
    )
    assert superseded == [(1, 3), (2, 4)]

    upkeep.queue_recorded_metadata(spark, store.root)
    entries_df = metadata.study_period_entries(spark, store.root)
    column_names = ["site", "earliest_date", "last_data_update"]
    assert collect_sorted_tuples(entries_df, *column_names) == collect_sorted_tuples(
        stored_df, *column_names
    )
