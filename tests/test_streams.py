"""Tests for streaming jobs: late data, duplicate delivery, restarts and mid-batch failures."""

import itertools
import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyhub.operators.locks import select_requests_to_replay
from tallyhub.sources.tables import SCHEMAS, load_table
from tallyhub.streaming import metadata, uploads
from tallyhub.streaming.runner import run_available_now, for_each_batch, read_stream
from tests.support import (
    at,
    columns,
    inject_write_failure,
    collect_sorted_tuples,
    unzipped,
    write_table,
    written,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that adds a Parquet file to each given table's landing directory."""
    file_counter = itertools.count()
    for name in SCHEMAS:
        (tmp_path / "landing" / f"{name}.parquet").mkdir(parents=True)

    def write_files(**rows_by_table):
        for name in rows_by_table:
            table_dir = tmp_path / "landing" / f"{name}.parquet"
            write_table(
                table_dir / f"{next(file_counter)}.parquet", name, rows_by_table[name]
            )
        return str(tmp_path / "landing")

    return write_files


def corrupt_parquet_file(path):
    """Deliberately corrupt a Parquet file's pages, so that reading any of its rows fails."""
    content = path.read_bytes()
    footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(content[:4] + b"?" * (footer_start - 4) + content[footer_start:])


def test_single_file_is_split_into_micro_batches(tables, store):
    data_dir = tables(catalog_tables=[{"table_id": str(i)} for i in range(10)])
    batch_sizes = []
    for _ in range(2):
        stream_df = read_stream(store, data_dir, "catalog_tables")
        run_available_now(
            for_each_batch(
                stream_df,
                store,
                "sizes",
                lambda batch_df, _: batch_sizes.append(batch_df.count()),
            )
        )
    assert sorted(batch_sizes) == [2, 4, 4]
    with pytest.raises(ValueError, match="changed"):
        read_stream(store, tables(), "catalog_tables")


def test_late_request_acquires_lock_after_restart(spark, deliver, store):
    def make_requests(*requests):
        column_names = ["request_id", "requested_at", "transaction_id"]
        return [dict(zip(column_names, request)) for request in requests]

    users = [{"user_name": "ann", "site": "north"}]
    data_dir = deliver(
        site_users=users, upload_requests=make_requests((2, at(500)), (3, at(700)))
    )
    assert collect_sorted_tuples(
        uploads.stream_upload_locks(spark, data_dir, store.root), "lock_id"
    ) == [(2,)]

    deliver(upload_requests=make_requests((1, at(0)), (4, at(800), 3), (3, at(700))))
    locks_df = uploads.stream_upload_locks(spark, data_dir, store.root)
    assert collect_sorted_tuples(locks_df, "lock_id", "n_continued", "n_refused") == [
        (1, 0, 1),
        (3, 1, 0),
    ]


def test_matches_and_announcements_are_emitted_exactly_once(
    spark, deliver, store, monkeypatch
):
    first_batch = [written(11, 299, "a"), unzipped(2, 10**6, "a")]
    upload = unzipped(1, 0, "a", "b")
    last_batch = [written(12, 5, "b"), written(13, 6, "b"), upload, *first_batch]

    data_dir = deliver(upload_notices=first_batch)
    deliver(upload_notices=[upload, upload])
    assert uploads.stream_first_completions(spark, data_dir, store.root).isEmpty()
    assert uploads.stream_upload_outputs(spark, data_dir, store.root).count() == 1

    deliver(upload_notices=last_batch)
    deliver(upload_notices=last_batch)
    with inject_write_failure(monkeypatch, "completion_announcements"):
        uploads.stream_first_completions(spark, data_dir, store.root)
    announcements_df = uploads.stream_first_completions(spark, data_dir, store.root)
    assert collect_sorted_tuples(announcements_df) == [(1, "north", "flu", "001", 2)]
    matches_df = uploads.stream_upload_outputs(spark, data_dir, store.root)
    assert collect_sorted_tuples(matches_df, "output_id", "delay_ms") == [
        (11, 299_000),
        (12, 5000),
        (13, 6000),
    ]


def test_watermark_evicts_join_state(spark, deliver, store):
    for day in range(3):
        start = day * 86_400
        data_dir = deliver(
            upload_notices=[unzipped(day, start, "a"), written(9 + day, start + 1, "a")]
        )
    matches_df = uploads.match_outputs(
        read_stream(store, data_dir, "upload_notices"), "1 hour"
    )
    query = (
        uploads.create_log_writer(matches_df, store, "outputs")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    assert uploads.read_log(matches_df, store, "outputs").count() == 3
    state_row_counts = {
        state.operatorName: state.numRowsTotal
        for state in query.lastProgress.stateOperators
    }
    assert state_row_counts == {"symmetricHashJoin": 3, "dedupe": 1}


def test_files_are_routed_once_across_restarts_regardless_of_age(spark, deliver, store):
    for i, mtime in enumerate([1_700_000_000, 1_600_000_000]):
        key = f"site_upload/flu/p/north/001/{i}.cube.parquet"
        data_dir = deliver(bucket_objects=[{"object_key": key}])
        os.utime(f"{data_dir}/bucket_objects.parquet/{i}.parquet", (mtime, mtime))
        traffic_df = uploads.stream_route_uploads(spark, data_dir, store.root)
    assert collect_sorted_tuples(traffic_df) == [("flu", "north", "cube", 2, 20, at(0))]


def test_late_arriving_earlier_manifest_reassigns_study_owner(spark, deliver, store):
    def make_manifest(manifest_id, site):
        fields = {
            "site": site,
            "uploaded_at": at(manifest_id),
            "toml_text": 'study_prefix = "flu"',
        }
        return {"manifest_id": manifest_id, **fields}

    owners = []
    for batch in [
        [make_manifest(2, "south"), make_manifest(3, "north")],
        [make_manifest(1, "north")],
    ]:
        accepted_df = metadata.stream_manifests(
            spark, deliver(manifest_uploads=batch), store.root
        )
        owners += collect_sorted_tuples(accepted_df, "study_owner", "manifest_id")
    assert owners == [("south", 2), ("north", 3)]
    assert collect_sorted_tuples(store["rejected_manifests"].read(), "manifest_id") == [
        (2,)
    ]


def test_study_periods_use_latest_file_regardless_of_arrival_order(
    spark, deliver, store
):
    def make_date_file(file_id, site, n_rows):
        rows = [{"min_date": date(2020, 1, file_id), "max_date": None}] * n_rows
        file_fields = {
            "stage": "study_metadata",
            "data_package": "meta_date",
            "site": site,
        }
        return {"file_id": file_id, "date_rows": rows, **file_fields}

    for batch in [
        [make_date_file(2, "north", 1), make_date_file(3, "south", 1)],
        [make_date_file(1, "north", 1)],
    ]:
        deliver(upload_files=batch)
    data_dir = deliver(upload_files=[make_date_file(4, "south", 0)])
    periods_df = metadata.stream_study_periods(spark, data_dir, store.root)
    assert collect_sorted_tuples(periods_df, "site", "file_id", "n_superseded") == [
        ("north", 2, 1)
    ]


def test_late_message_does_not_overwrite_newer_non_null_values(
    spark, deliver, store, monkeypatch
):
    # The truncated message is synthetic, intentionally malformed for this test.
    deliver(
        metadata_messages=[{"message_seq": 5, "updates": '{"a": "new", "b": null}'}]
    )
    late_messages = [
        {"message_seq": 1, "updates": '{"a": 1, "b": 2}'},
        {"message_seq": 2, "updates": "{"},
    ]
    data_dir = deliver(metadata_messages=late_messages)
    with inject_write_failure(monkeypatch, "applied_messages", nth=2):
        metadata.stream_metadata_updates(spark, data_dir, store.root)
    leaves_df = metadata.stream_metadata_updates(spark, data_dir, store.root)

    assert collect_sorted_tuples(leaves_df, "pointer", "leaf_value", "last_seq") == [
        ("/a", "new", 5),
        ("/b", "2", 1),
    ]
    assert collect_sorted_tuples(
        store["unreadable_messages"].read(), "message_seq"
    ) == [(2,)]


def test_late_request_replays_only_affected_site_and_study(spark):
    def make_df(rows, timestamp_col):
        return spark.createDataFrame(
            rows, f"site string, study string, {timestamp_col} timestamp"
        )

    valid_df = make_df(
        [(site, "flu", at(n * 1000)) for site in "abc" for n in range(5)],
        "requested_at",
    )
    affected_keys_df = make_df(
        [("a", "flu", at(1100)), ("b", "flu", at(4000))], "since"
    )
    replay_df = select_requests_to_replay(
        valid_df, make_df([("a", "flu", at(1000))], "opened_at"), affected_keys_df
    )
    assert collect_sorted_tuples(replay_df.groupBy("site").count()) == [
        ("a", 4),
        ("b", 1),
    ]


def test_initially_empty_source_reads_new_files_in_one_batch(deliver, store):
    stream_df = read_stream(store, deliver(), "catalog_tables")
    batch_sizes = []
    for i in range(5):
        deliver(catalog_tables=[{"table_id": str(i)}])
    run_available_now(
        for_each_batch(
            stream_df,
            store,
            "sizes",
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
        )
    )
    assert batch_sizes == [5]
