"""Tests for incremental merges: batch ordering, replay and resuming after an interruption."""

from datetime import time, timedelta

import pytest
from pyspark.sql import functions as F

from habitlens.functions.dates import Days
from habitlens.jobs import incremental
from habitlens.jobs.maintenance import read_current
from habitlens.storage.store import BatchId, Store
from tests.support import (
    at,
    make_checkin,
    day,
    make_ios_review,
    make_page,
    reopen_store,
    rows,
    rows_written,
    table,
)


def test_upsert_keeps_latest_checkin_regardless_of_batch_order(spark, store):
    batches = {
        "correction": [
            make_checkin(1, "2026-06-01 09:00", None, log_id=5),
            {"log_id": 6},
        ],
        "original": [
            make_checkin(1, "2026-06-01 08:00", log_id=7),
            make_checkin(1, "2026-06-01 09:00"),
        ],
        "untimed": [make_checkin(1, "2026-06-01", created_at=None, log_id=9)],
    }
    for name in [*batches, "correction"]:
        activity = table(spark, "activity", batches[name])
        incremental.upsert_checkins(reopen_store(store), activity, BatchId(name))

    store = reopen_store(store)
    assert rows(read_current(store, "checkins"), "log_id", "status", "versions") == [
        (5, None, 4)
    ]
    assert rows(store.read("unkeyed_checkins"), "log_id", "reason") == [
        (6, "no_user_id")
    ]


def test_late_arriving_page_does_not_overwrite_newer_review(spark, store):
    def make_review_page(pulled_at, rating):
        return make_page(
            {"data": [make_ios_review("r", rating)]}, store="ios", pulled_at=pulled_at
        )

    batches = {
        "newest": [make_review_page("2026-06-03", None), make_page("", store="ios")],
        "oldest": [make_review_page("2026-06-01", 1)],
        "middle": [make_review_page("2026-06-02", 5)],
    }
    for name in [*batches, "newest"]:
        incremental.upsert_reviews(
            store, table(spark, "review_pages", batches[name]), BatchId(name)
        )

    actual = rows(store.read("reviews"), "rating", "first_pulled_at", "last_pulled_at")
    assert actual == [(None, at("2026-06-01"), at("2026-06-03"))]
    assert rows(store.read("reviews_bad_pages"), "reason") == [("malformed",)]


def test_edited_review_moves_partition_without_rewriting_other_weeks(spark, store):
    def upsert_review(pulled_at, review_id, rating):
        page = make_page(
            {"data": [make_ios_review(review_id, rating)]},
            store="ios",
            pulled_at=pulled_at,
        )
        incremental.upsert_reviews(
            store, table(spark, "review_pages", [page]), BatchId(pulled_at)
        )

    upsert_review("2026-04-01", "resting", 3)
    (unchanged_path,) = store.tables["reviews"].paths
    upsert_review("2026-05-01", "edited", 1)
    upsert_review("2026-06-01", "edited", 5)
    upsert_review("2026-03-01", "edited", 2)

    assert rows(
        store.read("reviews"), "review_id", "rating", "first_pulled_at", "week"
    ) == [
        ("edited", 5, at("2026-03-01"), day("2026-06-01")),
        ("resting", 3, at("2026-04-01"), day("2026-03-30")),
    ]
    assert unchanged_path in store.tables["reviews"].paths


def test_merge_resumes_after_interruption_and_picks_up_new_rows(
    spark, store, monkeypatch
):
    timestamps = [
        "01 08:00",
        "02 08:00",
        "02 09:00",
        "03 08:00",
        "03 09:00",
        "03 10:00",
        "02 07:00",
    ]
    activity = table(
        spark, "activity", [make_checkin(1, f"2026-06-{ts}") for ts in timestamps]
    )
    original_commit = Store.commit

    def interrupt_second_commit(self, *staged, **kwargs):
        if self.version == 1:
            raise KeyboardInterrupt
        original_commit(self, *staged, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "commit", interrupt_second_commit)
        incremental.merge_new_rows(
            store, "user_days", activity.filter(F.col("log_id") < 7)
        )
    store = reopen_store(store)
    assert rows(store.read("user_days"), "checkins") == [(1,), (1,)]
    (first_day_path,) = (
        path for path in store.tables["user_days"].paths if path.endswith("06-01")
    )

    for _ in range(2):
        incremental.merge_new_rows(store, "user_days", activity)
    assert rows(store.read("user_days"), "first_at", "last_at", "checkins") == [
        (at("2026-06-01 08:00"), at("2026-06-01 08:00"), 1),
        (at("2026-06-02 07:00"), at("2026-06-02 09:00"), 3),
        (at("2026-06-03 08:00"), at("2026-06-03 10:00"), 3),
    ]
    assert first_day_path in store.tables["user_days"].paths
    assert store.version == 4


def test_backfill_overwrites_only_requested_dates(spark, store):
    users = table(spark, "app_users", [{"created_at": "2026-01-01"}] * 2)
    activity = table(spark, "activity", [make_checkin(1, "2026-06-02 06:00")])
    early_range = Days.ending(day("2026-06-02"), 2)
    late_range = Days.ending(day("2026-06-04"), 3)
    incremental.backfill_kpis(
        store, users.limit(1), activity.limit(0), early_range, time(6)
    )
    incremental.backfill_kpis(store, users, activity, late_range, time(6))
    assert rows(store.read("kpi_history")) == [
        (day("2026-06-01"), 1, 0, 0, 0, 0.0),
        (day("2026-06-02"), 2, 1, 1, 1, 50.0),
        (day("2026-06-03"), 2, 1, 1, 1, 50.0),
        (day("2026-06-04"), 2, 1, 0, 1, 50.0),
    ]


def test_small_checkin_batch_writes_only_affected_keys(spark, store):
    weeks = [str(day("2026-01-05") + timedelta(weeks=n)) for n in range(4)]
    history = [make_checkin(user, week) for user in range(500) for week in weeks]
    corrections = [make_checkin(1, f"{week} 09:00", "late") for week in weeks] * 2
    for name, batch in {"history": history, "corrections": corrections}.items():
        incremental.upsert_checkins(
            store, table(spark, "activity", batch), BatchId(name)
        )
    assert rows_written(store) == len(weeks)
    counts = read_current(store, "checkins").groupBy("status", "versions").count()
    assert rows(counts) == [("late", 3, 4), ("on_time", 1, 1996)]
