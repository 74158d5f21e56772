"""Tests for the rows flagged by data quality audits or rejected by the edit log reader."""

from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest

from habitlens.jobs.feeds import split_edit_log
from habitlens.operators import audits
from tests.support import AS_OF, make_checkin, rows, table


def test_each_violating_row_is_reported_once_per_check(spark):
    records_by_table = {
        "app_users": [{"id": 1, "created_at": "2026-06-01"}, {"id": 2}],
        "identities": [{"id": 1}, {"id": 3}],
        "activity": [
            make_checkin(1, "2026-06-01", log_id=10),
            make_checkin(1, "2026-06-01", "excused", log_id=11),
            make_checkin(1, "2026-05-31 23:59", log_id=12),
            make_checkin(2, "2026-06-10", log_id=13),
            make_checkin(9, "2026-06-09", log_id=14),
            make_checkin(None, "2026-06-01", None, log_id=15),
            make_checkin(None, "2026-06-01", None, log_id=16),
        ],
        "subscriptions": [{"status": "free"}, {}],
        "streaks": [
            {"current_streak": 5},
            {"current_streak": -1},
            {"current_streak": 2, "longest_streak": 1},
        ],
        "locations": [{"cell": "a", "response": '{"country": "\\t"}'}, {"cell": "b"}],
    }
    tables = {
        name: table(spark, name, records) for name, records in records_by_table.items()
    }
    violations = rows(audits.find_violations(tables, AS_OF))
    assert violations == [
        ("activity_before_signup", "12"),
        ("activity_future_date", "13"),
        ("activity_null_field", "15"),
        ("activity_null_field", "16"),
        ("activity_repeat", "11"),
        ("activity_unknown_status", "11"),
        ("activity_unknown_user", "14"),
        ("identity_no_user", "3"),
        ("location_no_country", "b"),
        ("streak_impossible", "2"),
        ("streak_impossible", "3"),
        ("subscription_no_status", "2"),
        ("user_no_identity", "2"),
        ("user_no_time", "2"),
    ]
    assert {check for check, _ in violations} == set(audits.CHECKS)


def test_valid_and_rejected_edits_are_stored_separately(spark, store):
    def make_log_row(timestamp, *change_type):
        return {"cells": [timestamp, *[""] * 6, *change_type]}

    valid = [make_log_row("2026-06-01 10:00:00"), make_log_row("2026-06-01", "System")]
    rejected = [
        make_log_row("", "error"),
        make_log_row("6/1/2026", "system"),
        make_log_row("6/1/2026", "edit"),
    ]
    split_edit_log(store, table(spark, "edit_log", valid + rejected))
    assert rows(store.read("edits"), "row_no") == [(1,), (2,)]
    rejection_reasons = rows(store.read("rejected_edits"), "row_no", "verdict")
    assert rejection_reasons == [(3, "no_time"), (4, "noise"), (5, "bad_day")]


@pytest.mark.parametrize("stretch_rows", [7, 1 << 20])
def test_late_arrival_counts_match_running_max_with_sparse_ids(spark, stretch_rows):
    rng = Random(1)
    timestamps = [
        AS_OF + timedelta(hours=n - rng.choice([0, 0, 30, 60, 900])) for n in range(200)
    ]
    ids = [*range(199), 10**13]
    activity = [
        {"log_id": log_id, "created_at": ts} for log_id, ts in zip(ids, timestamps)
    ]
    lags = [
        running_max - ts
        for running_max, ts in zip(accumulate(timestamps, max), timestamps)
    ]
    result = audits.count_late_arrivals(
        table(spark, "activity", activity[::-1]), stretch_rows=stretch_rows
    )
    expected = [
        (days, sum(lag > timedelta(days) for lag in lags)) for days in (1, 2, 7, 14, 30)
    ]
    assert rows(result, "days", "checkins") == expected
