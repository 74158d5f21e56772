"""Tests for each metric's window boundaries, for a run on Friday 2024-05-24 at noon."""

from datetime import timedelta

from pyspark.sql import functions as F

from habitlens.operators import (
    audits,
    engagement,
    geography,
    growth,
    kpis,
    outreach,
    retention,
    streaks,
)
from habitlens.sources.sheet import read_edits
from tests.support import at, make_checkin, day, rows, table

FRIDAY = at("2024-05-24 12:00")


def compute_retention(spark, signups, **options):
    """Compute cohort retention from one (signup date, [(day offset, status), ...]) per user."""
    users = [
        {"id": user_id, "created_at": signup}
        for user_id, (signup, _) in enumerate(signups)
    ]
    activity = [
        make_checkin(user_id, str(day(signup) + timedelta(days=offset)), status)
        for user_id, (signup, checkins) in enumerate(signups)
        for offset, status in checkins
    ]
    tables = table(spark, "app_users", users), table(spark, "activity", activity)
    return rows(retention.cohort_retention(*tables, FRIDAY, **options))


def test_retention_bands_are_inclusive_and_require_completed_checkin(spark):
    retained = ("2024-03-11", [(2, "on_time"), (7, "late"), (31, "on_time")])
    not_retained = (
        "2024-03-17",
        [(n, "on_time") for n in (0, 3, 6, 10, 27, 32)] + [(1, "missed")],
    )
    actual = compute_retention(spark, [retained, not_retained, ("2024-03-12", [])])
    assert actual == [(day("2024-03-11"), 3, 33.3, 33.3, 33.3)]


def test_latest_signup_determines_cohort_maturity(spark):
    mature = ("2024-05-15", [(9, "on_time")])
    week = day("2024-05-13")
    assert compute_retention(spark, [mature]) == [(week, 1, 0.0, 100.0, None)]
    assert compute_retention(spark, [mature, ("2024-05-16", [])]) == [
        (week, 2, 0.0, None, None)
    ]


def test_retention_covers_complete_weeks_only(spark):
    assert compute_retention(spark, [("2024-03-10", []), ("2024-05-20", [])]) == []


def test_retention_supports_custom_bands_and_statuses(spark):
    options = {
        "weeks": 30,
        "bands": {"d0": (0, 0), "d90": (88, 92)},
        "statuses": ["missed"],
    }
    actual = compute_retention(
        spark, [("2024-01-01", [(0, "late"), (92, "missed")])], **options
    )
    assert actual == [(day("2024-01-01"), 1, 0.0, 100.0)]


def test_metrics_support_string_user_ids(spark):
    users = table(spark, "app_users", [{"id": 7, "created_at": "2024-05-13"}])
    activity = table(
        spark,
        "activity",
        [make_checkin(7, "2024-05-14"), make_checkin(7, "2024-05-23")],
    )
    users = users.withColumn("id", F.md5(F.col("id").cast("string")))
    activity = activity.withColumn("user_id", F.md5(F.col("user_id").cast("string")))
    assert rows(retention.cohort_retention(users, activity, FRIDAY), "d1") == [(100.0,)]
    assert rows(engagement.stickiness(activity, FRIDAY)) == [(1, 1, 1.0)]


def test_stickiness_window_ends_yesterday(spark):
    dates = ["2024-04-23", "2024-04-24", "2024-05-23", "2024-05-24"]
    activity = table(
        spark, "activity", [make_checkin(*pair) for pair in enumerate(dates)]
    )
    assert rows(engagement.stickiness(activity, FRIDAY)) == [(1, 2, 0.5)]


def test_daily_activity_window_starts_midday_and_excludes_today(spark):
    timestamps = ["2024-02-24 11:59", "2024-02-24 12:00", "2024-05-24 00:00"]
    activity = table(spark, "activity", [make_checkin(1, ts) for ts in timestamps])
    assert rows(engagement.daily_activity(activity, FRIDAY)) == [
        (day("2024-02-24"), 1, 1)
    ]


def test_category_quality_spans_31_dates_and_counts_every_status(spark):
    in_window = {"04-24": "on_time", "05-24": "late", "05-01": "excused"}
    statuses = in_window | {"04-23": "on_time", "05-25": "missed"}
    activity = table(
        spark,
        "activity",
        [make_checkin(1, f"2024-{d}", s) for d, s in statuses.items()],
    )
    assert rows(engagement.category_quality(activity, FRIDAY)) == [
        (1, "fajr", 3, 33.3, 33.3, 0.0)
    ]


def test_activation_lists_three_providers_and_counts_any_status(spark):
    metas = [
        '{"provider": "google"}',
        '{"provider": "google"}',
        '{"provider": "email"}',
    ]
    identities = table(spark, "identities", [{"meta": meta} for meta in metas])
    activity = table(spark, "activity", [make_checkin(1, "2024-01-01", "missed")] * 2)
    actual = rows(growth.compute_activation_by_provider(identities, activity))
    assert actual == [("anonymous", 0, 0.0), ("apple", 0, 0.0), ("google", 2, 50.0)]


def test_paying_total_counts_rows_excluding_free_and_null_status(spark):
    statuses = ["free", "active", "cancelled", None]
    subscriptions = table(
        spark, "subscriptions", [{"user_id": 1, "status": s} for s in statuses]
    )
    users = table(spark, "app_users", [])
    identities = table(spark, "identities", [])
    user_activity = kpis.summarize_user_activity(table(spark, "activity", []), FRIDAY)
    totals = kpis.kpi_totals(users, identities, user_activity, subscriptions)
    assert rows(totals) == [(0, 0, 0, 0, 0, 2)]


def test_streak_bucket_bounds_are_inclusive(spark):
    streak_lengths = [0, 1, 2, 3, 6, 7, 13, 14, 29, 30, 59, 60, None]
    streaks_df = table(
        spark, "streaks", [{"current_streak": n} for n in streak_lengths]
    )
    actual = rows(streaks.compute_streak_distribution(streaks_df))
    assert [row[2] for row in actual] == [1, 2, 2, 2, 2, 2, 1]
    assert {row[3:] for row in actual} == {(13, 7, 53.8, 3, 23.1, None)}


def test_streak_counts_as_resumed_after_at_most_seven_missed_days(spark):
    def make_streak(user_id, end_date, length):
        return [
            make_checkin(user_id, str(day(end_date) - timedelta(days=offset)))
            for offset in range(length)
        ]

    checkins = make_streak(1, "2024-05-15", 130) + make_streak(1, "2024-05-23", 1)
    checkins += make_streak(2, "2024-05-14", 59) + make_streak(2, "2024-05-23", 1)
    in_grace_period = make_streak(3, "2024-05-16", 7)
    actual = streaks.count_resumed_streaks(
        table(spark, "activity", checkins + in_grace_period), FRIDAY
    )
    assert rows(actual.filter("broken > 0")) == [
        ("30-59", 1, 0, 0.0),
        ("60+", 1, 1, 100.0),
    ]


def test_country_shares_are_computed_before_limit(spark):
    responses = ['{"country": "A"}'] * 2 + [
        '{"country": " A"}',
        '{"country": "  "}',
        "{}",
    ]
    locations = table(spark, "locations", [{"response": text} for text in responses])
    assert rows(geography.top_countries(locations, k=1)) == [(1, "A", None, 2, 66.67)]


def test_lateness_is_measured_only_against_earlier_arrivals(spark):
    write_dates = ["2024-01-01", "2024-05-20", "2024-05-19", "2024-05-10", "2024-05-21"]
    checkins = [
        make_checkin(1, d, log_id=2**61 * (n - 2)) for n, d in enumerate(write_dates)
    ]
    actual = audits.count_late_arrivals(
        table(spark, "activity", checkins), bounds=[0, 1, 10]
    )
    assert rows(actual) == [(0, 2, 40.0), (1, 1, 20.0), (10, 0, 0.0)]


def test_session_spans_midnight_and_gap_of_exactly_thirty_minutes(spark):
    timestamps = [
        "2024-05-02 00:50:01",
        "2024-05-01 23:50:00",
        "2024-05-02T00:20:00.9Z",
    ] * 2
    edits = read_edits(
        table(spark, "edit_log", [{"cells": [ts, "ann"]} for ts in timestamps])
    )
    assert rows(outreach.edit_sessions(edits)) == [
        ("ann", at("2024-05-01 23:50"), at("2024-05-02 00:20"), 4),
        ("ann", at("2024-05-02 00:50:01"), at("2024-05-02 00:50:01"), 2),
    ]
