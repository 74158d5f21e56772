"""Datasets for the dashboard charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitlens.functions.dates import Days, day_of
from habitlens.operators import charts, reviews, vitals
from habitlens.operators.engagement import count_by_write_day
from habitlens.operators.filters import filter_time_window
from habitlens.operators.growth import count_daily_signups, filter_recent_signups
from habitlens.operators.merging import merge_max
from habitlens.plans import engagement, engineering, growth, outreach
from habitlens.plans import sql_parts as sql
from habitlens.settings import get_as_of_time
from habitlens.snapshot.history import outreach_history, get_previous_document
from habitlens.sources.reviews import read_reviews
from habitlens.sources.tables import scan_table, scan_tables
from habitlens.sources.vitals import read_readings

CALENDAR_DAYS = 360
OVERVIEW_DAYS = 90


def stacked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily signups stacked by provider for the growth chart."""
    return charts.build_stacked_series(growth.signups_by_provider(spark, data_dir))


STACKED_SERIES_SQL = f"""
SELECT day, unnest(['anonymous', 'google', 'apple']) AS series, unnest([1, 2, 3]) AS ord,
       unnest([anonymous, google, apple]) AS n,
       unnest([anonymous, anonymous + google, anonymous + google + apple]) AS stacked
FROM ({growth.SIGNUPS_BY_PROVIDER_SQL})
"""


def calendar_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar heatmaps of daily commits and outreach edits.

    Weeks start on Sunday, and each series is normalized by its maximum daily count.
    """
    history = outreach_history(
        get_previous_document(scan_table(spark, data_dir, "snapshots"))
    )
    series = {
        "commits": engineering.commits_daily(spark, data_dir),
        "outreach": merge_max(history, outreach.log_daily_counts(spark, data_dir)),
    }
    return charts.build_calendar_heatmap(
        series, Days.ending(get_as_of_time().date(), CALENDAR_DAYS)
    )


CALENDAR_HEATMAP_SQL = f"""
WITH counts AS (
    SELECT 'commits' AS series, day, n FROM ({engineering.COMMITS_DAILY_SQL})
    UNION ALL SELECT 'outreach', day, n FROM {sql.OUTREACH_HISTORY})
SELECT series, day, day - dayofweek(day)::INT AS week_start, dayofweek(day)::INT AS weekday,
       coalesce(n, 0) AS n, coalesce(n / nullif(busiest, 0), 0) AS intensity
FROM (SELECT unnest(['commits', 'outreach']) AS series, day
      FROM {sql.date_spine("2025-06-15", "2026-06-09")})
LEFT JOIN (SELECT *, max(n) OVER (PARTITION BY series) AS busiest FROM counts) USING (series, day)
"""


def peak_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak and latest data points for daily active users, check-ins and signups."""
    signups = count_daily_signups(
        filter_recent_signups(
            scan_table(spark, data_dir, "app_users"), get_as_of_time()
        )
    )
    return charts.get_peak_and_latest_points(
        engagement.daily_activity(spark, data_dir), signups
    )


PEAK_POINTS_SQL = f"""
SELECT series, first(day ORDER BY n DESC, day) AS peak_day, max(n) AS peak_value,
       max(day) AS latest_day, arg_max(n, day) AS latest_value
FROM (SELECT 'dau' AS series, day, dau AS n FROM {sql.DAILY_ACTIVITY}
      UNION ALL SELECT 'checkins', day, checkins FROM {sql.DAILY_ACTIVITY}
      UNION ALL SELECT 'signups', created_at::DATE, count(*) FROM {sql.RECENT_SIGNUPS} GROUP BY 2)
GROUP BY 1
"""


def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily growth, engineering, app store and reliability metrics onto one date spine."""
    users, activity, review_pages, vitals_pages = scan_tables(
        spark, data_dir, "app_users", "activity", "review_pages", "vitals_pages"
    )
    days = Days.before(get_as_of_time(), OVERVIEW_DAYS)
    recent_activity = filter_time_window(activity, "created_at", days.start, days.end)
    current_reviews = reviews.deduplicate_reviews(read_reviews(review_pages))
    daily_tables = [
        count_daily_signups(
            filter_time_window(users, "created_at", days.start, days.end)
        ),
        count_by_write_day(recent_activity).select("day", "dau"),
        engineering.commits_daily(spark, data_dir).withColumnRenamed("n", "commits"),
        reviews.summarize_ratings(
            current_reviews, by=day_of("written_at").alias("day")
        ),
        vitals.pivot_daily_rates(
            vitals.get_latest_readings(read_readings(vitals_pages))
        ),
    ]
    return charts.join_daily_tables(
        days, daily_tables, counts=["signups", "dau", "commits", "reviews"]
    )


DAILY_OVERVIEW_SQL = f"""
WITH rated AS {sql.RATED_REVIEWS}, rates AS ({engineering.THRESHOLD_BREACHES_SQL})
SELECT day,
       (SELECT count(*) FROM app_users WHERE created_at::DATE = day) AS signups,
       (SELECT count(DISTINCT user_id) FROM activity WHERE created_at::DATE = day) AS dau,
       (SELECT count(*) FROM {sql.DATED_COMMITS} c WHERE c.day = axis.day) AS commits,
       (SELECT count(*) FROM rated WHERE written_at::DATE = day) AS reviews,
       (SELECT {sql.ratio("sum(rating)", "count(*)", 2)} FROM rated WHERE written_at::DATE = day)
           AS rating,
       (SELECT rate FROM rates WHERE rates.day = axis.day AND metric = 'crashRate') AS crash_rate,
       (SELECT rate FROM rates WHERE rates.day = axis.day AND metric = 'anrRate') AS anr_rate
FROM {sql.LAST_90_DAYS} axis
"""
