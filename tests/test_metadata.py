"""Tests for metadata document jobs, using a Python deep merge as the reference implementation."""

import json
import re
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyhub.model import NotFoundError
from tallyhub.operators.documents import COLUMN_TYPES, STUDY_PERIODS, TRANSACTIONS
from tallyhub.plans import admin, intake, metadata, migrations, rehearsals
from tallyhub.sources.messages import flatten_messages
from tallyhub.sources.tables import load_table
from tests.support import (
    at,
    document,
    has_same_rows,
    read_stored_document,
    collect_sorted_tuples,
)


def make_messages(*updates, doc_key=TRANSACTIONS, first=1):
    payloads = [
        update if isinstance(update, str) else json.dumps(update) for update in updates
    ]
    return [
        {"message_seq": seq, "doc_key": doc_key, "updates": payload}
        for seq, payload in enumerate(payloads, start=first)
    ]


# Synthetic payloads, intentionally malformed for testing.
MALFORMED_UPDATES = [
    '{"a": {"b": 1}',
    '{"a": 1} {"a": 2}',
    "[1]",
    "null",
    "",
    '{"a": NaN}',
]
MALFORMED_UPDATES += [
    '{"a": 1}}',
    '{"a": 1}]',
    '{"a": 1}, 2',
    '{"a": 01.5}',
    "{1.5: 2}",
]
EDGE_CASE_MESSAGES = make_messages(
    {
        "s": {
            "t": {
                "kept": "old",
                "replaced": 1,
                "grows": "leaf",
                "never": None,
                "empty": {},
            }
        }
    },
    {
        "s": {
            "t": {
                "kept": None,
                "replaced": 2.5,
                "grows": {"a": {"b": {"c": {"d": [1, "é"]}}}},
            }
        }
    },
    {
        "s": {
            "t": {
                "grows": "too late",
                "a/b~": True,
                "": "",
                "Kept": 'say "\\"\n',
                "z": "{}",
            }
        }
    },
    {
        "s": {"bare": 1, "t\t": {}, "t!": {"😀": "null", "\uff5e": [{"a": None}]}},
        "top": False,
    },
    *MALFORMED_UPDATES,
    first=-10,
)


def deep_merge(target, update):
    for key, value in update.items():
        if isinstance(value, dict):
            if not isinstance(target.get(key), dict):
                target[key] = {}
            deep_merge(target[key], value)
        elif key not in target or (
            value is not None and not isinstance(target[key], dict)
        ):
            target[key] = value


def compute_expected_documents(messages):
    documents = defaultdict(dict)
    for message in sorted(messages, key=lambda message: message["message_seq"]):
        try:
            update = json.loads(message["updates"], parse_constant=int)
        except ValueError:
            continue
        if isinstance(update, dict):
            deep_merge(documents[message["doc_key"]], update)
    return documents


@pytest.fixture
def messages(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/metadata_messages.parquet").to_pylist()
        + EDGE_CASE_MESSAGES[::-1]
    )


def test_exported_documents_match_reference_deep_merge(spark, tables, store, messages):
    data_dir = tables(metadata_messages=messages)
    exports_df = metadata.export_metadata_documents(spark, data_dir, store.root)
    exported = {
        doc_key: document(store, doc_key)
        for (doc_key,) in collect_sorted_tuples(exports_df, "doc_key")
    }
    assert exported == compute_expected_documents(messages)


def test_drilldown_returns_sorted_compact_json(spark, tables, messages):
    json_options = {"sort_keys": True, "ensure_ascii": False, "separators": (",", ":")}
    expected = [
        (doc_key, site, study, len(value), json.dumps(value, **json_options))
        for doc_key, sites in compute_expected_documents(messages).items()
        for site, studies in sites.items()
        if doc_key != COLUMN_TYPES and isinstance(studies, dict)
        for study, value in studies.items()
        if isinstance(value, dict)
    ]
    result_df = metadata.metadata_drilldown(spark, tables(metadata_messages=messages))
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_out_of_order_incremental_runs_match_single_batch(spark, tables, store):
    batch_df = metadata.apply_metadata_updates(
        spark, tables(metadata_messages=EDGE_CASE_MESSAGES)
    )
    for batch in [
        EDGE_CASE_MESSAGES[2:],
        EDGE_CASE_MESSAGES[:3],
        EDGE_CASE_MESSAGES * 2,
    ]:
        data_dir = tables(metadata_messages=batch)
        incremental_df = metadata.apply_metadata_updates(spark, data_dir, store.root)

    assert has_same_rows(batch_df, incremental_df)
    assert collect_sorted_tuples(
        batch_df.where("pointer LIKE '/s/t/%'"), "pointer", "leaf_value", "last_seq"
    ) == [
        ("/s/t/", "", -8),
        ("/s/t/Kept", 'say "\\"\n', -8),
        ("/s/t/a~1b~0", "true", -8),
        ("/s/t/grows/a/b/c/d", '[1,"é"]', -9),
        ("/s/t/kept", "old", -10),
        ("/s/t/never", None, None),
        ("/s/t/replaced", "2.5", -9),
        ("/s/t/z", "{}", -8),
    ]
    quarantined = collect_sorted_tuples(store["unreadable_messages"].read(), "updates")
    assert [payload for (payload,) in quarantined] == sorted(MALFORMED_UPDATES)


def test_lookup_filters_by_path_and_rejects_invalid_keys(spark, tables):
    data_dir = tables(
        metadata_messages=make_messages(
            {"n": {"flu": {"p": {"e1": {"x": 1}, "e2": {}}}}}
        )
    )
    result_df = metadata.look_up_metadata(
        spark, data_dir, site="n", study="flu", data_package="p"
    )
    assert collect_sorted_tuples(result_df, "json_text") == [
        ('{"e1":{"x":1},"e2":{}}',)
    ]
    with pytest.raises(NotFoundError):
        metadata.look_up_metadata(spark, data_dir, site="n", study="Flu")
    with pytest.raises(ValueError, match="keys above"):
        metadata.look_up_metadata(spark, data_dir, site="n", entry="e1")


def test_entries_are_upserted_field_by_field(spark, tables, store):
    def make_update(**fields):
        return {"flu": {"p": {"flu__p__1": fields}}}

    first, second, third = make_messages(
        make_update(
            total=5,
            s3_path="s3://bucket/a",
            columns={"x": {"type": "string"}, "gone": None},
        ),
        make_update(
            total=6, columns={"x": {"type": "day", "distinct_values_count": 3}, "y": {}}
        ),
        make_update(
            total=7, s3_path=None, columns={"x": {"distinct_values_count": 1.5}}
        ),
        doc_key=COLUMN_TYPES,
    )
    for batch in [[third, first], [second]]:
        entries_df = metadata.column_type_entries(
            spark, tables(metadata_messages=batch), store.root
        )
    actual = collect_sorted_tuples(
        entries_df, "column_name", "semantic_type", "n_distinct", "total", "data_key"
    )
    assert actual == [("x", "day", None, 7, "a"), ("y", None, None, 7, "a")]


def test_unparseable_latest_value_becomes_null(spark, tables):
    valid = {"earliest_date": "2020-01-02T03", "latest_date": "2021-01-01"}
    invalid = {
        "latest_date": "soon",
        "last_data_update": 5,
        "study_period_format_version": 3,
    }
    input_messages = make_messages(
        {"n": {"flu": {"1": valid, "2": {}}}},
        {"n": {"flu": {"1": invalid, "old": "x"}}},
    )
    data_dir = tables(
        metadata_messages=[
            {**message, "doc_key": STUDY_PERIODS} for message in input_messages
        ]
    )
    assert collect_sorted_tuples(metadata.study_period_entries(spark, data_dir)) == [
        ("n", "flu", "1", "3", date(2020, 1, 2), None, None),
        ("n", "flu", "2", "2", None, None, None),
    ]


def test_log_cleanup_merges_legacy_fields_and_is_idempotent(spark, tables, store):
    entry = {
        "last_upload": "2025-03-01T03:00:00+00:00",
        "last_uploaded_date": "2025-03-01T00:00:00-05:00",
        "transaction_format_version": "1",
        "transacton_format_version": 2,
        "deleted": None,
        "version": "1.0",
    }
    other_entry = {"last_uploaded_date": "never", "last_upload": "2025-03-01T00:00:00Z"}
    log = {
        "north": {"flu": {"p": {"a": entry, "b": other_entry}}, "template": {}},
        "gone": {"flu": {}},
    }
    data_dir = tables(
        metadata_messages=make_messages(log),
        site_users=[{"user_name": "u", "site": "north"}],
    )
    for _ in range(2):
        cleaned_df = migrations.clean_transaction_log(spark, data_dir, store.root)
        actual = collect_sorted_tuples(
            cleaned_df, "entry_id", "last_upload", "format_version"
        )
        assert actual == [("a", at(5 * 3600), "2"), ("b", at(0), None)]

    cleaned_fields = {
        "last_upload": entry["last_uploaded_date"],
        "transaction_format_version": 2,
    }
    expected = {
        "a": {**cleaned_fields, "deleted": None},
        "b": {"last_upload": other_entry["last_upload"]},
    }
    assert read_stored_document(store, TRANSACTIONS) == {
        "north": {"flu": {"p": expected}}
    }


def test_unversioned_entries_are_migrated_once(spark, tables, store):
    package = {
        "version": "1.0",
        "last_upload": "x",
        "deleted": None,
        "000": {"deleted": "y"},
    }
    input_messages = make_messages(
        {"n": {"flu": {"p": {**package, "001": {"last_upload": "z"}}}}}
    )
    input_messages += make_messages(
        {"n": {"flu": {"version": "1.0"}}}, doc_key=STUDY_PERIODS, first=2
    )
    data_dir = tables(metadata_messages=input_messages)

    assert (
        migrations.migrate_versioned_metadata(spark, data_dir, store.root).count() == 4
    )
    assert (
        migrations.migrate_versioned_metadata(spark, data_dir, store.root).count() == 0
    )
    assert read_stored_document(store, TRANSACTIONS)["n"]["flu"]["p"] == {
        "000": {"last_upload": "x", "deleted": "y", "transaction_format_version": 2},
        "001": {"last_upload": "z"},
    }
    periods = read_stored_document(store, STUDY_PERIODS)
    assert periods == {"n": {"flu": {"000": {"study_period_format_version": 2}}}}


def test_period_withdrawal_prunes_empty_parents_and_persists_after_replay(
    spark, tables, store
):
    north_periods = {
        "flu": {"001": {"a": 1}, "002": {}},
        "gout": {"001": {}},
        "old": {"a": 1, "001": {}},
    }
    periods = {
        "north": north_periods,
        "north_west": {"flu": {"001": {}}},
        "south": {"flu": {"001": {}}},
    }
    file_fields = {"stage": "study_metadata", "data_package": "meta_date"}
    files = [
        {"file_id": 1, **file_fields},
        {"file_id": 2, **file_fields, "site": "north_west"},
    ]
    data_dir = tables(
        metadata_messages=make_messages(periods, doc_key=STUDY_PERIODS),
        upload_files=files,
    )

    options = {"site": "north", "study": "flu", "version": "001", "dry_run": True}
    preview_df = admin.withdraw_site_metadata(spark, data_dir, store.root, **options)
    assert collect_sorted_tuples(preview_df) == [("flu", "001", True, [1])]
    assert not store["document_nodes"].exists()

    for site in ["south", "north"]:
        admin.withdraw_site_metadata(spark, data_dir, store.root, site=site)
    metadata.apply_metadata_updates(spark, data_dir, store.root)
    remaining = {"north": {"old": {"a": 1}}, "north_west": periods["north_west"]}
    assert read_stored_document(store, STUDY_PERIODS) == remaining
    assert collect_sorted_tuples(
        store["plans/site_metadata_deletions"].read(), "object_key"
    ) == [("study_metadata/flu/flu__meta_date/north/001/f.parquet",)]


def test_deeply_nested_messages_are_flattened_without_python_udfs(
    spark, tables, capsys
):
    nested_json = (
        '{"k":' * 40
        + '{"whole":2.0,"huge":1e400,"list":[0.10,"1.5]"],"twice":1,"twice":2}'
        + "}" * 40
    )
    data_dir = tables(metadata_messages=make_messages(nested_json))
    leaves_df = metadata.apply_metadata_updates(spark, data_dir)
    assert collect_sorted_tuples(leaves_df, "pointer", "leaf_value") == [
        ("/k" * 40 + f"/{name}", value)
        for name, value in [
            ("huge", "1e400"),
            ("list", '[0.10,"1.5]"]'),
            ("twice", "2"),
            ("whole", "2.0"),
        ]
    ]
    flatten_messages(load_table(spark, data_dir, "metadata_messages")).explain()
    assert not re.search("Arrow|Pandas|Python", capsys.readouterr().out)


def test_internal_messages_are_sequenced_when_applied(spark, tables, store):
    def apply_external_update(seq, value):
        update = {"north": {"flu": {"p": {"flu__p__001": {"last_upload": value}}}}}
        data_dir = tables(metadata_messages=make_messages(update, first=seq))
        metadata.apply_metadata_updates(spark, data_dir, store.root)

    def read_last_upload():
        return read_stored_document(store, TRANSACTIONS)["north"]["flu"]["p"][
            "flu__p__001"
        ]["last_upload"]

    apply_external_update(7, "earlier")
    keys = [f"site_upload/flu/{package}/north/001/a.cube.parquet" for package in "pqr"]
    for batch_keys in (keys[:2], keys[2:]):
        intake.route_uploads(
            spark,
            tables(bucket_objects=[{"object_key": key} for key in batch_keys]),
            store.root,
        )
    stored_messages = collect_sorted_tuples(
        store["metadata_messages"].read(), "message_seq", "updates"
    )
    assert len(dict(stored_messages)) == 3 and "flu__r__001" in stored_messages[-1][1]

    metadata.apply_metadata_updates(spark, store.root, store.root)
    assert read_last_upload() == at(0).isoformat()
    apply_external_update(8, "later")
    assert read_last_upload() == "later"


def test_log_cleanup_replaces_object_with_later_scalar_and_preserves_unversioned_fields(
    spark, tables, store
):
    def make_log(**entry):
        return {"north": {"flu": {"p": {"e": entry, **unversioned}}}}

    unversioned = {"version": "1.0", "last_uploaded_date": "2020-01-01"}
    input_messages = make_messages(
        make_log(last_upload={"a": 1}, version={"b": 2}),
        make_log(last_upload=at(5).isoformat()),
    )
    data_dir = tables(
        metadata_messages=input_messages,
        site_users=[{"user_name": "u", "site": "north"}],
    )
    assert collect_sorted_tuples(
        migrations.clean_transaction_log(spark, data_dir, store.root), "last_upload"
    ) == [(at(5),)]
    assert read_stored_document(store, TRANSACTIONS) == make_log(
        last_upload=at(5).isoformat()
    )


def test_store_lookup_excludes_withdrawn_metadata(spark, tables, store):
    periods = {
        "north": {"flu": {"001": {}}, "gout": {"001": {}}, "note": 1},
        "south": {"flu": {"001": {}}},
    }
    data_dir = tables(metadata_messages=make_messages(periods, doc_key=STUDY_PERIODS))
    admin.withdraw_site_metadata(spark, data_dir, store.root, site="south")
    result_df = metadata.look_up_metadata(
        spark, store.root, site="north", doc_key=STUDY_PERIODS
    )
    assert [
        text for _, text in collect_sorted_tuples(result_df, "path", "json_text")
    ] == ['{"001":{}}'] * 2 + ["1"]
    with pytest.raises(NotFoundError):
        metadata.look_up_metadata(
            spark, store.root, site="south", doc_key=STUDY_PERIODS
        )


def test_document_changes_are_applied_cumulatively(spark, tables):
    site = rehearsals.SITE
    legacy_fields = {
        "version": "1.0",
        "last_uploaded_date": "2025-01-01",
        "deleted": "new",
    }
    input_messages = make_messages(
        {
            site: {"flu": {"p": {"000": {"deleted": "old"}}}, "template": {}},
            "gone": {"flu": {}},
        }
    )
    input_messages += make_messages({site: {"flu": {"p": legacy_fields}}}, first=2)
    input_messages += make_messages(
        {name: {"flu": {"a": None}} for name in (site, "gone")},
        doc_key=STUDY_PERIODS,
        first=3,
    )
    data_dir = tables(
        metadata_messages=input_messages, site_users=[{"user_name": "u", "site": site}]
    )
    expected_entry = (
        '{"deleted":"old","last_upload":"2025-01-01","transaction_format_version":2}'
    )
    assert collect_sorted_tuples(
        rehearsals.lookup_stored_metadata(spark, data_dir)
    ) == [
        (
            STUDY_PERIODS,
            "gone",
            "flu",
            True,
            '{"000":{"a":null,"study_period_format_version":2}}',
        ),
        (STUDY_PERIODS, site, "flu", False, None),
        (TRANSACTIONS, "gone", "flu", False, None),
        (TRANSACTIONS, site, "flu", True, '{"p":{"000":' + expected_entry + "}}"),
        (TRANSACTIONS, site, "template", False, None),
    ]
