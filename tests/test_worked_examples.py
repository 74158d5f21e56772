"""Small test cases with expected rows calculated by hand from each report's requirements."""

from habitlens.functions.dates import Days
from habitlens.operators.charts import build_calendar_heatmap
from habitlens.plans import engagement, engineering, growth, retention, reviews
from tests.support import (
    make_checkin,
    day,
    make_df,
    make_ios_review,
    make_page,
    make_vitals_reading,
    rows,
    write_tables,
)


def test_pagination_terminates_on_cycle_missing_page_bad_page_or_page_limit(
    spark, tmp_path
):
    def make_pull_pages(pull_number, *next_links):
        return [
            make_page(
                (
                    "cut off"
                    if link == "bad"
                    else {"data": [{}, {}], "links": {"next": link}}
                ),
                page_id=100 * pull_number + page_number,
                page=page_number,
                url=str(page_number),
                store="ios",
                pulled_at=f"2026-06-0{pull_number}",
            )
            for page_number, link in enumerate(next_links, start=1)
        ]

    pages = (
        make_pull_pages(1, "2", "1")
        + make_pull_pages(2, "3", None)
        + make_pull_pages(3, "2", "bad")
    )
    pages += (
        make_pull_pages(4, *"2345678", None)
        + make_pull_pages(5, *"23456789", None)
        + make_pull_pages(6, "bad")
    )
    result_df = reviews.trace_review_pagination(
        spark, write_tables(tmp_path, review_pages=pages)
    )
    assert rows(result_df) == [
        (101, 8, 16, "limit"),
        (201, 1, 2, "missing"),
        (301, 1, 2, "bad_page"),
        (401, 8, 16, "complete"),
        (501, 8, 16, "limit"),
        (601, 0, 0, "bad_page"),
    ]


def test_growth_accounting_counts_new_retained_resurrected_and_churned_users(
    spark, tmp_path
):
    checkin_times = {
        1: ["2026-05-18", "2026-05-31 23:59", "2026-06-01"],
        2: ["2026-05-24", "2026-06-07"],
        3: ["2020-01-01", "2026-05-25"],
        4: ["2026-06-08"],
        None: ["2026-06-01"],
    }
    activity = [
        make_checkin(user_id, ts, "missed")
        for user_id in checkin_times
        for ts in checkin_times[user_id]
    ]
    actual = rows(
        growth.growth_accounting(spark, write_tables(tmp_path, activity=activity))
    )
    assert actual[-4:] == [
        (day("2026-05-11"), 0, 0, 0, 0, 0),
        (day("2026-05-18"), 2, 2, 0, 0, 0),
        (day("2026-05-25"), 2, 0, 1, 1, 1),
        (day("2026-06-01"), 2, 0, 1, 1, 1),
    ]


def test_retention_triangle_counts_completed_checkins_in_full_weeks(spark, tmp_path):
    signup_times = [
        "2026-05-18",
        "2026-05-20",
        "2026-05-24 23:59",
        "2026-06-01",
        "2026-06-08",
        None,
    ]
    activity = [
        make_checkin(1, "2026-06-07"),
        make_checkin(1, "2026-06-01"),
        make_checkin(3, "2026-05-18"),
    ]
    activity += [
        make_checkin(2, "2026-06-02", "late"),
        make_checkin(1, "2026-05-26", "missed"),
    ]
    activity += [make_checkin(4, "2026-05-30"), make_checkin(4, "2026-06-08")]
    users = [{"created_at": ts} for ts in signup_times]
    data_dir = write_tables(tmp_path, app_users=users, activity=activity)
    assert rows(retention.retention_triangle(spark, data_dir)) == [
        (day("2026-05-18"), 0, 3, 1, 33.3),
        (day("2026-05-18"), 1, 3, 0, 0.0),
        (day("2026-05-18"), 2, 3, 2, 66.7),
        (day("2026-06-01"), 0, 1, 0, 0.0),
    ]


def test_cohort_maturity_uses_latest_signup_across_providers(spark, tmp_path):
    signup_times = ["2026-05-04", "2026-05-04", "2026-05-10", "2026-05-04"]
    google_identity = {"meta": '{"provider": "google"}'}
    data_dir = write_tables(
        tmp_path,
        app_users=[{"created_at": ts} for ts in signup_times],
        identities=[google_identity, google_identity, {"meta": "{}"}],
        activity=[
            make_checkin(1, "2026-05-06"),
            make_checkin(1, "2026-06-01"),
            make_checkin(3, "2026-05-19"),
        ],
    )
    # The latest signup is 30 days old, one day short of closing the day-30 retention window.
    assert rows(retention.retention_by_provider(spark, data_dir)) == [
        (day("2026-05-04"), "anonymous", 1, 0.0, 100.0, None),
        (day("2026-05-04"), "google", 2, 50.0, 0.0, None),
    ]


def test_event_and_write_dates_differ_for_backfilled_and_future_dated_rows(
    spark, tmp_path
):
    activity = [
        make_checkin(1, "2026-06-08"),
        make_checkin(2, "2026-06-08", activity_date="2026-06-07"),
        make_checkin(2, "2026-06-07", activity_date="2026-06-08"),
        make_checkin(3, "2026-06-09", activity_date="2026-06-08"),
        make_checkin(None, "2026-06-09", activity_date="2026-06-08"),
        make_checkin(4, "2026-06-08", created_at=None),
    ]
    actual = rows(
        engagement.reconcile_clocks(spark, write_tables(tmp_path, activity=activity))
    )
    assert actual[0] == (day("2026-03-11"), 0, 0, 0, 0, 0)
    assert actual[88:] == [
        (day("2026-06-07"), 1, 1, 1, 1, 0),
        (day("2026-06-08"), 2, 4, 2, 2, 1),
    ]


def test_grace_days_bridge_gaps_without_counting_toward_streak_length(spark, tmp_path):
    completed_days = {1: [9], 2: [1, 2, 3, 4, 6, 7, 8], 3: [6], 4: [4]}
    activity = [
        make_checkin(user_id, f"2026-06-0{n}")
        for user_id in completed_days
        for n in completed_days[user_id]
    ]
    result_df = engagement.streak_grace_effect(
        spark, write_tables(tmp_path, activity=activity)
    )
    assert rows(result_df) == [(0, 2, 0, 0), (1, 2, 1, 0), (2, 3, 1, 0), (3, 3, 1, 0)]


def test_rating_changes_compare_first_and_latest_review_versions(spark, tmp_path):
    ratings_by_pull = {
        "2026-06-01": {"up": 1, "down": 5, "back": 3, "cleared": 2},
        "2026-06-02": {"back": 1},
        "2026-06-03": {"up": 4, "down": 4, "back": 3, "cleared": 0, "once": 5},
    }
    pages = [
        make_page(
            {"data": [make_ios_review(*entry) for entry in ratings.items()]},
            store="ios",
            pulled_at=pulled_at,
        )
        for pulled_at, ratings in ratings_by_pull.items()
    ]
    result_df = reviews.rating_changes(
        spark, write_tables(tmp_path, review_pages=pages)
    )
    assert rows(result_df) == [("ios", False, 3, 1, 1, 2)]


def test_rolling_rating_is_weighted_by_review_count_over_seven_days(spark, tmp_path):
    ratings = [("01T10:00:00Z", 5), ("02T01:00:00+02:00", 4), ("07T10:00:00Z", 1)]
    ratings += [("08T10:00:00Z", 2), ("08T11:00:00Z", 0)]
    review_records = [
        make_ios_review(ts, stars, createdDate=f"2026-06-{ts}") for ts, stars in ratings
    ]
    data_dir = write_tables(
        tmp_path, review_pages=[make_page({"data": review_records}, store="ios")]
    )
    assert rows(reviews.rating_trend(spark, data_dir)) == [
        ("ios", day("2026-06-01"), 2, 4.5, 2, 4.5),
        ("ios", day("2026-06-07"), 1, 1.0, 3, 3.33),
        ("ios", day("2026-06-08"), 1, 2.0, 2, 1.5),
    ]


def make_vitals_page(pulled_at, metric, values):
    readings = [
        make_vitals_reading(f"2026-06-0{n}", metric, value)
        for n, value in enumerate(values, start=1)
    ]
    return make_page({"rows": readings}, metric=metric, pulled_at=pulled_at)


def test_reading_counts_as_revised_when_latest_value_differs(spark, tmp_path):
    pages = [
        make_vitals_page("2026-06-03", "anrRate", ["0.0040", "0.0010"]),
        make_vitals_page("2026-06-04", "anrRate", ["0.0045", "0.0030", None]),
    ]
    result_df = engineering.vitals_revisions(
        spark, write_tables(tmp_path, vitals_pages=pages)
    )
    assert rows(
        result_df, "age", "readings", "revised", "largest_change", "revised_pct"
    ) == [
        (1, 1, 1, 0.002, 100.0),
        (2, 2, 1, 0.0005, 50.0),
        (3, 1, 0, 0.0, 0.0),
    ]


def test_breach_requires_rounded_rate_above_metric_threshold(spark, tmp_path):
    pages = [
        make_vitals_page("2026-06-05", "anrRate", ["0.00474", "0.00475", None]),
        make_vitals_page("2026-06-04", "crashRate", ["0.9"]),
        make_vitals_page("2026-06-05", "crashRate", ["0.0109"]),
    ]
    result_df = engineering.threshold_breaches(
        spark, write_tables(tmp_path, vitals_pages=pages)
    )
    assert rows(result_df) == [
        ("anrRate", day("2026-06-01"), 0.0047, 0.0047, False),
        ("anrRate", day("2026-06-02"), 0.0048, 0.0047, True),
        ("anrRate", day("2026-06-03"), None, 0.0047, None),
        ("crashRate", day("2026-06-01"), 0.0109, 0.0109, False),
    ]


def test_heatmap_weeks_start_on_sunday_and_normalization_includes_out_of_range_days(
    spark,
):
    daily_df = make_df(
        spark, "day date, n bigint", [("2020-01-01", 8), ("2026-06-06", 2)]
    )
    assert rows(
        build_calendar_heatmap({"edits": daily_df}, Days.ending(day("2026-06-07"), 2))
    ) == [
        ("edits", day("2026-06-06"), day("2026-05-31"), 6, 2, 0.25),
        ("edits", day("2026-06-07"), day("2026-06-07"), 0, 0, 0.0),
    ]
