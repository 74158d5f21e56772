"""Plans that replay a data directory through each streaming query until it has caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitlens.plans import reviews
from habitlens.plans import sql_parts as sql
from habitlens.settings import get_as_of_time
from habitlens.snapshot.history import outreach_history, get_previous_document
from habitlens.sources.tables import scan_table
from habitlens.storage.workspace import create_temp_store
from habitlens.streaming import activity, feeds, signups
from habitlens.streaming.sources import replay_table


def stream_daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update exact DAU and check-in counts without recomputing 90 days."""
    checkins = replay_table(spark, data_dir, "activity", ["user_id", "created_at"])
    store = create_temp_store(spark, "daily-active")
    activity.stream_daily_active(checkins, store).awaitTermination()
    return store.read("daily_active")


STREAM_DAILY_ACTIVE_SQL = """
SELECT created_at::DATE AS day, count(DISTINCT user_id) AS dau, count(*) AS checkins
FROM activity WHERE created_at IS NOT NULL GROUP BY 1
"""


def stream_checkins_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins, in total and by outcome, over a 24-hour window that slides hourly."""
    checkins = replay_table(spark, data_dir, "activity", ["created_at", "status"])
    store = create_temp_store(spark, "checkins-24h")
    activity.stream_checkins_24h(checkins, store).awaitTermination()
    return store.read("checkins_24h")


STREAM_CHECKINS_24H_SQL = """
SELECT date_trunc('hour', created_at) + to_hours(later) AS window_end, count(*) AS checkins,
       count(*) FILTER (status = 'on_time') AS on_time, count(*) FILTER (status = 'late') AS late,
       count(*) FILTER (status = 'missed') AS missed
FROM (SELECT created_at, status, unnest(range(1, 25)) AS later FROM activity)
WHERE created_at IS NOT NULL GROUP BY 1
"""


def stream_user_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's streaks as check-ins arrive, including backfilled days."""
    checkins = replay_table(
        spark, data_dir, "activity", ["user_id", "activity_date", "status"]
    )
    store = create_temp_store(spark, "user-streaks")
    today = get_as_of_time().date()
    activity.stream_user_streaks(checkins, store, today=today).awaitTermination()
    return activity.read_user_streaks(store, today)


STREAM_USER_STREAKS_SQL = f"""
SELECT user_id, max(last_date) AS last_date, arg_max(length, last_date) AS last_streak,
       max(length) AS longest_streak
FROM {sql.STREAK_RUNS} GROUP BY 1
"""


def stream_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily signup counts by provider as new users arrive."""
    users = replay_table(spark, data_dir, "app_users", ["id", "created_at"])
    store = create_temp_store(spark, "signups")
    identities = scan_table(spark, data_dir, "identities")
    signups.stream_signups(users, identities, store).awaitTermination()
    return store.read("signups")


STREAM_SIGNUPS_SQL = f"""
SELECT created_at::DATE AS day, {sql.PROVIDER_COUNTS}
FROM app_users JOIN {sql.PROVIDERS} USING (id) WHERE created_at IS NOT NULL GROUP BY 1
"""


def stream_first_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the signup and check-in streams to find users active within 24 hours of signup."""
    users = replay_table(spark, data_dir, "app_users", ["id", "created_at"])
    checkins = replay_table(
        spark, data_dir, "activity", ["log_id", "user_id", "created_at"]
    )
    store = create_temp_store(spark, "first-checkins")
    signups.stream_first_checkins(users, checkins, store).awaitTermination()
    return store.read("first_checkins").drop("week")


STREAM_FIRST_CHECKINS_SQL = """
SELECT user_id, u.created_at AS signed_up_at, min(a.created_at) AS first_at, count(*) AS checkins
FROM app_users u JOIN activity a ON user_id = id
WHERE a.created_at >= u.created_at AND a.created_at < u.created_at + INTERVAL 24 HOUR GROUP BY 1, 2
"""


def stream_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge live spreadsheet edit counts with the stored outreach history as edits arrive."""
    edit_log = replay_table(spark, data_dir, "edit_log")
    history = outreach_history(
        get_previous_document(scan_table(spark, data_dir, "snapshots"))
    )
    store = create_temp_store(spark, "edit-counts")
    feeds.stream_log_counts(edit_log, history, store).awaitTermination()
    return store.read("edit_counts")


STREAM_LOG_COUNTS_SQL = f"SELECT day, coalesce(n, 0) AS n FROM {sql.OUTREACH_HISTORY}"


def stream_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each app store's rating histogram, counting edited reviews at their latest rating."""
    pages = replay_table(spark, data_dir, "review_pages")
    store = create_temp_store(spark, "rating-histogram")
    feeds.stream_rating_histogram(pages, store).awaitTermination()
    return store.read("rating_histogram")


STREAM_RATING_HISTOGRAM_SQL = reviews.RATING_HISTOGRAM_SQL


def stream_vitals_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per metric and day when an ingested rate exceeds its threshold."""
    pages = replay_table(spark, data_dir, "vitals_pages")
    store = create_temp_store(spark, "vitals-alerts")
    feeds.stream_vitals_alerts(pages, store).awaitTermination()
    return store.read("vitals_alerts")


STREAM_VITALS_ALERTS_SQL = f"""
SELECT metric, day, min(pulled_at) AS first_pulled_at, max(rate) AS worst_rate,
       bool_or(is_current) AS still_breached
FROM {sql.VITALS_READINGS} WHERE rate > threshold GROUP BY 1, 2
"""
