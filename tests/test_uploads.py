"""Tests for upload locks, completeness checks and the upload transaction lifecycle."""

import random
from collections import defaultdict
from datetime import timedelta

from tallyhub.plans import intake, uploads
from tests.support import at, records, collect_sorted_tuples, unzipped, written

USERS = [{"user_name": "ann", "site": "north"}, {"user_name": "bob", "site": "south"}]


def make_request(request_id, seconds, **fields):
    return {"request_id": request_id, "requested_at": at(seconds), **fields}


def test_lock_decisions_match_sequential_reference(spark, tables):
    rng = random.Random(5)
    requests = [
        make_request(
            request_id,
            rng.randrange(0, 15_000, 50),
            user_name=rng.choice(["ann", "ann", "ann", "bob"]),
            transaction_id=None if rng.random() < 0.7 else -1,
        )
        for request_id in range(700)
    ]
    expected, locks = [], {}
    for row in sorted(
        requests, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        lock_id, expiry = locks.get(row["user_name"], (None, at(-1)))
        if row["transaction_id"] and rng.random() < 0.7:
            row["transaction_id"] = lock_id
        if row["requested_at"] >= expiry and row["transaction_id"] is None:
            locks[row["user_name"]] = row["request_id"], row[
                "requested_at"
            ] + timedelta(minutes=10)
            expected.append((row["request_id"], "opened", row["request_id"]))
        elif row["requested_at"] < expiry and row["transaction_id"] == lock_id:
            expected.append((row["request_id"], "continued", lock_id))
        else:
            expected.append((row["request_id"], "refused", None))

    decisions_df = intake.grant_upload_requests(
        spark, tables(upload_requests=requests, site_users=USERS)
    )
    assert collect_sorted_tuples(
        decisions_df, "request_id", "status", "lock_id"
    ) == sorted(expected)


def test_invalid_requests_are_recorded_without_affecting_locks(spark, tables, store):
    requests = [
        make_request(1, 0, filename=None, user_name="eve"),
        make_request(2, 1, user_name="eve", sent_version="x"),
        make_request(3, 2, sent_version="1\n"),
        make_request(4, 3, sent_version="0012"),
        make_request(5, 4, transaction_id=4),
        make_request(6, 5),
    ]
    data_dir = tables(upload_requests=requests, site_users=USERS)
    decisions_df = intake.grant_upload_requests(spark, data_dir, store.root)

    assert collect_sorted_tuples(decisions_df.dropna(), "staging_key") == [
        ("upload_staging/flu/north/000/flu.zip",),
        ("upload_staging/flu/north/012/flu.zip",),
    ]
    assert collect_sorted_tuples(store["upload_locks"].read()) == [
        (4, "north", "flu", at(3), at(603))
    ]
    reasons = dict(
        collect_sorted_tuples(store["rejected_requests"].read(), "request_id", "reason")
    )
    assert reasons == {
        1: "malformed",
        2: "unknown_user",
        3: "bad_version",
        6: "refused",
    }


def test_completeness_counts_outputs_in_half_open_five_minute_window(spark, tables):
    notices = [
        unzipped(1, 0, "a", "a"),
        written(2, 0, "a"),
        unzipped(3, 0, "b"),
        written(4, 299.999999, "b"),
        unzipped(5, 0, "a", "c"),
        written(6, -0.000001, "c"),
        written(7, 300, "c"),
        {**unzipped(8, 9), "members": [None, "manifest.toml", "plain.cube.parquet"]},
        {**unzipped(9, 0), "members": ["flu__a.cube.flat.parquet"]},
        {**unzipped(10, 0, "a"), "site": None},
    ]
    assert collect_sorted_tuples(
        uploads.upload_completeness(spark, tables(upload_notices=notices * 2))
    ) == [
        (1, 1, 1, True, at(0)),
        (3, 1, 1, True, at(299.999999)),
        (5, 2, 1, False, None),
        (8, 0, 0, True, at(9)),
        (9, 2, 1, False, None),
    ]


def test_each_upload_is_finished_once(spark, tables, store):
    notices = [
        *[
            unzipped(notice_id, 0, package)
            for notice_id, package in enumerate("abcd", start=1)
        ],
        written(11, 10, "a"),
        {**written(12, 10, "b"), "received_at": at(20)},
        {**written(13, 20, "c"), "received_at": at(90_000)},
        {"notice_id": 20, "subject": "crawl", "sent_at": at(20)},
    ]
    catalog = [{"table_id": "flu__a__001"}]

    def run_finish_uploads(rows):
        data_dir = tables(upload_notices=rows, catalog_tables=catalog)
        actions = dict(
            collect_sorted_tuples(
                uploads.finish_uploads(spark, data_dir, store.root), *action_columns
            )
        )
        return actions, dict(
            collect_sorted_tuples(
                store["upload_transactions"].read(), "notice_id", "state"
            )
        )

    action_columns = ["notice_id", "next_action"]
    actions, states = run_finish_uploads(notices)
    assert actions == {1: "cache", 2: "covered", 3: "crawl"}
    assert states == {1: "closed", 2: "closed", 3: "closed", 4: "open"}

    _, states = run_finish_uploads([*notices, written(14, 30, "d")])
    assert set(states.values()) == {"closed"}
    refresh_requests = collect_sorted_tuples(
        store["refresh_requests"].read(), *action_columns
    )
    assert refresh_requests == [(1, "cache"), (3, "crawl"), (4, "crawl")]


def test_latency_quantiles_are_within_rank_error_tolerance(spark, tables):
    rng = random.Random(6)
    latencies, notices = defaultdict(list), []
    for i in range(600):
        site = rng.choice(["north"] * 30 + ["south"])
        latency_ms = rng.randrange(300_000)
        latencies[site].append(latency_ms)
        latencies[None].append(latency_ms)
        notices.append({**unzipped(2 * i, 0, f"p{i}"), "site": site})
        notices.append(written(2 * i + 1, (latency_ms + 0.9) / 1000, f"p{i}"))

    result_df = uploads.upload_latency_quantiles(
        spark, tables(upload_notices=notices + notices[:50])
    )
    assert result_df.count() == 3
    for site, count, max_latency, *quantiles in result_df.collect():
        sorted_latencies = sorted(latencies[site])
        assert (count, max_latency) == (len(sorted_latencies), sorted_latencies[-1])
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            assert (
                abs(sorted_latencies.index(value) + 1 - probability * count)
                <= 0.01 * count + 1
            )


def test_transaction_lifecycle_reports_state_and_lock_release(spark, tables):
    data_dir = tables(
        site_users=USERS,
        upload_requests=[
            make_request(request_id, 1000 * request_id) for request_id in range(1, 6)
        ],
        upload_notices=[
            unzipped(1, 1010, "a"),
            written(2, 1050, "a"),
            unzipped(3, 2010, "a", "b"),
            written(4, 2050, "a"),
            unzipped(5, 3590, "a"),
            written(6, 3700, "a"),
            unzipped(7, 4600, "a"),
        ],
    )
    lifecycle_df = uploads.upload_transaction_lifecycle(spark, data_dir, as_of=at(5100))
    assert collect_sorted_tuples(
        lifecycle_df, "lock_id", "state", "released_at", "released_by", "stalled"
    ) == [
        (1, "completed", at(1050), "completion", False),
        (2, "outputs_missing", at(2600), "cleanup", True),
        (3, "completed_late", at(3600), "cleanup", True),
        (4, "never_unpacked", at(4600), "cleanup", True),
        (5, "open", None, None, False),
    ]
    assert records(lifecycle_df.filter("lock_id = 2"))[0]["n_missing_outputs"] == 1
