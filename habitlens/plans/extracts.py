"""Drill-down queries for validating and exploring the dashboard's metrics.

Each extract demonstrates one operator on the app's tables.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.domain import (
    ANONYMOUS,
    CATEGORIES,
    COMPLETED_OUTCOMES,
    OUTCOME_LABELS,
    PLAY_ALL_TIME_DEFAULTS,
)
from habitlens.functions.dates import Days
from habitlens.functions.ratios import percent
from habitlens.operators import (
    filters,
    joins,
    kpis,
    merging,
    ordering,
    shaping,
    streaks,
    users,
)
from habitlens.operators.growth import SIGNUP_DAYS, count_daily_signups
from habitlens.plans import engagement, engineering, growth, outreach, reviews
from habitlens.plans import sql_parts as sql
from habitlens.settings import get_as_of_time
from habitlens.snapshot import history
from habitlens.snapshot.layout import member
from habitlens.sources import tables
from habitlens.sources.sheet import read_edits


def _load_previous_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_previous_document(
        tables.scan_table(spark, data_dir, "snapshots")
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full check-in log, failing if it does not match the declared schema."""
    return tables.scan_checked(spark, data_dir, "activity")


SCAN_TABLE_SQL = "SELECT * FROM activity"


def time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check-ins counted in the 24-hour metric."""
    activity = tables.scan_table(spark, data_dir, "activity")
    return filters.filter_time_window(
        activity, "created_at", get_as_of_time() - timedelta(hours=24)
    )


TIME_WINDOW_SQL = "SELECT * FROM activity WHERE created_at >= '2026-06-08 12:00'"


def date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return check-ins in the stickiness window: the 30 days ending yesterday."""
    activity = tables.scan_table(spark, data_dir, "activity")
    return filters.filter_date_window(
        activity, "activity_date", get_as_of_time(), days=30, lag=1
    )


DATE_WINDOW_SQL = (
    "SELECT * FROM activity WHERE activity_date BETWEEN '2026-05-10' AND '2026-06-08'"
)


def status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed check-ins used for retention and streaks."""
    return filters.filter_by_status(
        tables.scan_table(spark, data_dir, "activity"), COMPLETED_OUTCOMES
    )


STATUS_FILTER_SQL = "SELECT * FROM activity WHERE status IN ('on_time', 'late')"


def non_blank_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations with a non-blank country, as used in the country chart."""
    locations = tables.scan_table(spark, data_dir, "locations")
    geocoded = filters.non_blank_field(
        locations, "response", "country", also=["country_code"]
    )
    return geocoded.drop("response")


NON_BLANK_FIELD_SQL = (
    f"SELECT * FROM {sql.GEOCODED_LOCATIONS} WHERE trim(country, ' ') <> ''"
)


def drop_log_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop system-generated entries and rows without a timestamp from the spreadsheet log."""
    return filters.drop_log_noise(
        read_edits(tables.scan_table(spark, data_dir, "edit_log"))
    )


DROP_LOG_NOISE_SQL = f"""
SELECT row_no, ts, editor, change_type FROM {sql.SHEET_LOG} WHERE verdict IN ('kept', 'bad_day')
"""


def relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each check-in's outcome to its display label."""
    outcomes = tables.scan_table(spark, data_dir, "activity").select("log_id", "status")
    return shaping.with_display_label(outcomes, "status", OUTCOME_LABELS)


RELABEL_SQL = f"SELECT log_id, status, {sql.OUTCOME_LABEL} AS label FROM activity"


def with_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each identity's login provider, defaulting to anonymous."""
    return users.with_provider(
        tables.scan_table(spark, data_dir, "identities"), ANONYMOUS
    )


WITH_PROVIDER_SQL = (
    f"SELECT id, coalesce(provider, 'anonymous') AS provider FROM {sql.PROVIDERS}"
)


def attach_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join users to identities to add the login provider for the signup chart."""
    return users.attach_identity(
        *tables.scan_tables(spark, data_dir, "app_users", "identities")
    )


ATTACH_IDENTITY_SQL = f"SELECT * FROM app_users JOIN {sql.PROVIDERS} USING (id)"


def distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of users with at least one check-in."""
    return users.get_activated_user_ids(tables.scan_table(spark, data_dir, "activity"))


DISTINCT_ACTORS_SQL = f"SELECT * FROM {sql.ACTIVE_USERS}"


def flag_activated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users, flagging those with at least one check-in as activated."""
    return users.flag_activated(
        *tables.scan_tables(spark, data_dir, "app_users", "activity")
    )


FLAG_ACTIVATED_SQL = f"SELECT *, id IN {sql.ACTIVE_USERS} AS activated FROM app_users"


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activated and non-activated users, with each group's percentage of the total."""
    counts = (
        flag_activated(spark, data_dir)
        .groupBy("activated")
        .agg(F.count("*").alias("n"))
    )
    return shaping.with_pct_of_total(counts)


SHARE_OF_TOTAL_SQL = f"""
SELECT activated, count(*) AS n, {sql.percent("n", "SELECT count(*) FROM app_users", 2)} AS pct
FROM ({FLAG_ACTIVATED_SQL}) GROUP BY 1
"""


def unpivot_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per streak bucket, in chart order."""
    return streaks.count_streak_buckets(tables.scan_table(spark, data_dir, "streaks"))


UNPIVOT_BUCKETS_SQL = (
    f"SELECT ord, label, users FROM ({engagement.STREAK_DISTRIBUTION_SQL})"
)


def attach_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach current totals to the DAU series and add DAU as a percentage of activated users."""
    app_users, activity = tables.scan_tables(spark, data_dir, "app_users", "activity")
    totals = kpis.compute_usage_totals(
        app_users, kpis.summarize_user_activity(activity, get_as_of_time())
    )
    daily = engagement.daily_activity(spark, data_dir).select("day", "dau")
    with_totals = joins.attach_scalars(daily, totals.select("app_opens", "activated"))
    return with_totals.withColumn("active_pct", percent("dau", "activated"))


ATTACH_SCALARS_SQL = f"""
SELECT *, {sql.percent("dau", "activated")} AS active_pct
FROM (SELECT day, dau, (SELECT count(*) FROM app_users) AS app_opens,
             (SELECT count(*) FROM {sql.ACTIVE_USERS}) AS activated
      FROM {sql.DAILY_ACTIVITY})
"""


def join_trailing_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily check-in counts to each trailing window of the stickiness series."""
    activity = tables.scan_table(spark, data_dir, "activity")
    daily = activity.groupBy("activity_date").agg(F.count("*").alias("checkins"))
    return joins.join_trailing_anchors(
        daily, "activity_date", Days.before(get_as_of_time(), 8, step=7)
    )


JOIN_TRAILING_ANCHORS_SQL = f"""
SELECT activity_date, count(*) AS checkins, day AS anchor
FROM {sql.date_spine("2026-04-20", "2026-06-08", 7)}
JOIN activity ON activity_date > day - 30 AND activity_date <= day GROUP BY ALL
"""


def densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily signups for the last 140 complete days, zero-filling missing days."""
    days = Days.before(get_as_of_time(), SIGNUP_DAYS)
    app_users = tables.scan_table(spark, data_dir, "app_users")
    counts = count_daily_signups(
        filters.filter_time_window(app_users, "created_at", days.start, days.end)
    )
    return joins.densify(counts, joins.create_key_grid(spark, day=days))


DENSIFY_SQL = f"""
SELECT day, count(id) AS signups FROM {sql.date_spine("2026-01-20", "2026-06-08")}
LEFT JOIN app_users ON created_at::DATE = day GROUP BY 1
"""


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the last 90 days by check-in count, descending."""
    daily = engagement.daily_activity(spark, data_dir)
    return ordering.add_row_numbers(daily, "checkins", descending=True, ties=["day"])


ORDER_SERIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY checkins DESC, day))::INT AS ord, * FROM {sql.DAILY_ACTIVITY}
"""


def order_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time check-ins per category, with categories in time-of-day order."""
    activity = tables.scan_table(spark, data_dir, "activity")
    counts = activity.groupBy("category").agg(F.count("*").alias("checkins"))
    return ordering.order_by_list(counts, "category", CATEGORIES)


ORDER_BY_LIST_SQL = """
SELECT (row_number() OVER (
           ORDER BY list_position(['fajr', 'dhuhr', 'asr', 'maghrib', 'isha'], category) NULLS LAST,
                    category NULLS LAST))::INT AS ord,
       category, count(*) AS checkins
FROM activity GROUP BY category
"""


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 repos by commit count."""
    return ordering.top_k(
        engineering.commits_per_repo(spark, data_dir), "n", 15, ties=["repo"]
    )


TOP_K_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, repo))::INT AS ord, *
FROM ({engineering.COMMITS_PER_REPO_SQL}) QUALIFY ord <= 15
"""


def peak_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak DAU and its date, for the marker on the DAU chart."""
    return ordering.get_peak_point(engagement.daily_activity(spark, data_dir), "dau")


PEAK_POINT_SQL = f"""
SELECT first(day ORDER BY dau DESC, day) AS peak_day, max(dau) AS peak_value
FROM {sql.DAILY_ACTIVITY}
"""


def latest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest DAU, falling back to the previous snapshot if the series is empty."""
    fallback = (
        history.extract_previous_kpis(_load_previous_snapshot(spark, data_dir))
        .select("previous_dau")
        .scalar()
    )
    return ordering.get_latest_point(
        engagement.daily_activity(spark, data_dir), "dau", fallback
    )


LATEST_POINT_SQL = f"""
SELECT max(day) AS latest_day, (SELECT dau_latest FROM ({growth.KPI_RATES_SQL})) AS latest_value
FROM {sql.DAILY_ACTIVITY}
"""


def merge_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge outreach calendar counts from the snapshot and the log, keeping the max per day."""
    previous_counts = history.outreach_history(_load_previous_snapshot(spark, data_dir))
    return merging.merge_max(
        previous_counts, outreach.log_daily_counts(spark, data_dir)
    )


MERGE_MAX_SQL = f"SELECT day, n FROM {sql.OUTREACH_HISTORY}"


def carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per repo name, carrying forward missing repos from the previous snapshot."""
    previous_counts = _load_previous_snapshot(spark, data_dir).select(
        F.inline(member("github.perRepo"))
    )
    per_repo = engineering.commits_per_repo(spark, data_dir)
    current_counts = per_repo.groupBy("name").agg(F.sum("n").alias("n"))
    return merging.carry_forward(
        previous_counts.withColumn("state", F.lit("carried")),
        current_counts.withColumn("state", F.lit("fresh")),
        keys=["name"],
    )


CARRY_FORWARD_SQL = f"""
WITH pulled AS (
    SELECT name, sum(n)::BIGINT AS n FROM ({engineering.COMMITS_PER_REPO_SQL}) GROUP BY 1),
     stored AS (
    SELECT (pair ->> 0) AS name, (pair ->> 1)::BIGINT AS n
    FROM (SELECT unnest(json_extract({sql.LATEST_PLAINTEXT_SNAPSHOT}, '$.github.perRepo[*]')) AS pair))
SELECT *, 'fresh' AS state FROM pulled
UNION ALL SELECT *, 'carried' FROM stored ANTI JOIN pulled USING (name)
"""


def carry_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each store's rating from ingested reviews with manually maintained all-time values."""
    all_time_ratings = history.extract_all_time_ratings(
        _load_previous_snapshot(spark, data_dir)
    )
    current_ratings = reviews.rating_summary(spark, data_dir)
    return merging.carry_forward_fields(
        all_time_ratings, current_ratings, ["store"], PLAY_ALL_TIME_DEFAULTS
    )


CARRY_FIELDS_SQL = f"""
SELECT measured.*, rating_all_time, reviews_all_time FROM ({reviews.RATING_SUMMARY_SQL}) measured
JOIN ({reviews.REFRESH_STORE_REVIEWS_SQL}) USING (store)
"""
