"""Active users, check-in quality and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitlens.operators import engagement, streaks
from habitlens.plans import sql_parts as sql
from habitlens.settings import get_as_of_time
from habitlens.sources.tables import scan_table, scan_tables


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users and check-ins for the last 90 days, by write time."""
    return engagement.daily_activity(
        scan_table(spark, data_dir, "activity"), get_as_of_time()
    )


DAILY_ACTIVITY_SQL = f"SELECT * FROM {sql.DAILY_ACTIVITY}"


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU and MAU for each of the last 90 days."""
    return engagement.rolling_active_users(
        scan_table(spark, data_dir, "activity"), get_as_of_time()
    )


ROLLING_ACTIVE_USERS_SQL = f"""
SELECT day, count(DISTINCT user_id) FILTER (activity_date = day) AS dau,
       count(DISTINCT user_id) FILTER (activity_date > day - 7) AS wau,
       count(DISTINCT user_id) AS mau, {sql.ratio("dau", "mau", 3)} AS dau_mau
FROM {sql.LAST_90_DAYS}
LEFT JOIN (SELECT DISTINCT user_id, activity_date FROM activity)
ON activity_date BETWEEN day - 29 AND day GROUP BY 1
"""


def stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of yesterday's DAU to the trailing 30-day MAU."""
    return engagement.stickiness(
        scan_table(spark, data_dir, "activity"), get_as_of_time()
    )


STICKINESS_SQL = f"""
SELECT dau, mau, dau_mau FROM ({ROLLING_ACTIVE_USERS_SQL}) WHERE day = '2026-06-08'
"""


def stickiness_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the DAU/MAU ratio for eight dates at weekly intervals."""
    return engagement.stickiness_series(
        scan_table(spark, data_dir, "activity"), get_as_of_time()
    )


STICKINESS_SERIES_SQL = f"""
SELECT day AS week_end, dau, mau, dau_mau FROM ({ROLLING_ACTIVE_USERS_SQL})
WHERE day IN {sql.date_spine("2026-04-20", "2026-06-08", 7)}
"""


def active_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly active users by their number of active days in the last 30 days."""
    return engagement.build_active_days_histogram(
        scan_table(spark, data_dir, "activity"), get_as_of_time()
    )


ACTIVE_DAYS_HISTOGRAM_SQL = f"""
WITH per_user AS (
    SELECT count(DISTINCT activity_date) AS dates FROM activity
    WHERE activity_date BETWEEN '2026-05-10' AND '2026-06-08' AND user_id IS NOT NULL
    GROUP BY user_id)
SELECT k::INT AS active_days, count(*) FILTER (dates = k) AS users,
       {sql.percent("count(dates)", "SELECT count(*) FROM per_user")} AS at_least_pct
FROM range(1, 31) sizes(k) LEFT JOIN per_user ON dates >= k GROUP BY k
"""


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank check-in outcomes from the last 30 days by count, with labels and percentages."""
    return engagement.outcome_distribution(
        scan_table(spark, data_dir, "activity"), get_as_of_time()
    )


OUTCOME_DISTRIBUTION_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, status NULLS LAST))::INT AS ord, status,
       {sql.OUTCOME_LABEL} AS label, n, {sql.percent("n", "sum(n) OVER ()", 2)} AS pct
FROM (SELECT status, count(*) AS n FROM activity WHERE created_at >= '2026-05-10 12:00' GROUP BY 1)
"""


def category_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time, late and missed percentages per check-in category for the last month."""
    return engagement.category_quality(
        scan_table(spark, data_dir, "activity"), get_as_of_time()
    )


CATEGORY_QUALITY_SQL = f"""
SELECT (row_number() OVER (
           ORDER BY list_position(['fajr', 'dhuhr', 'asr', 'maghrib', 'isha'], category) NULLS LAST,
                    category NULLS LAST))::INT AS ord,
       category, count(*) AS total,
       {sql.percent("count(*) FILTER (status = 'on_time')", "total")} AS on_time_pct,
       {sql.percent("count(*) FILTER (status = 'late')", "total")} AS late_pct,
       {sql.percent("count(*) FILTER (status = 'missed')", "total")} AS missed_pct
FROM activity WHERE activity_date BETWEEN '2026-05-10' AND '2026-06-09' GROUP BY category
"""


def reconcile_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile DAU by write date with DAU by event date."""
    return engagement.reconcile_clocks(
        scan_table(spark, data_dir, "activity"), get_as_of_time()
    )


RECONCILE_CLOCKS_SQL = f"""
WITH written AS (SELECT DISTINCT user_id, created_at::DATE AS d FROM activity),
     dated AS (SELECT DISTINCT user_id, activity_date AS d FROM activity)
SELECT day,
       (SELECT count(user_id) FROM written WHERE d = day) AS by_write,
       (SELECT count(user_id) FROM dated WHERE d = day) AS by_date,
       (SELECT count(*) FROM written JOIN dated USING (user_id, d) WHERE d = day) AS in_both,
       count(*) FILTER (created_at::DATE > day) AS backfilled,
       count(*) FILTER (created_at::DATE < day) AS scheduled
FROM {sql.LAST_90_DAYS} LEFT JOIN activity ON activity_date = day GROUP BY day
"""


def streak_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users in seven current-streak buckets, with the percentages at 7+ and 30+ days."""
    return streaks.compute_streak_distribution(scan_table(spark, data_dir, "streaks"))


STREAK_DISTRIBUTION_SQL = f"""
SELECT ord, label, count(*) FILTER (current_streak BETWEEN low AND high) AS users,
       count(user_id) AS total_users,
       count(*) FILTER (current_streak >= 7) AS streak_ge7,
       {sql.percent("streak_ge7", "total_users")} AS pct_ge7,
       count(*) FILTER (current_streak >= 30) AS streak_ge30,
       {sql.percent("streak_ge30", "total_users")} AS pct_ge30,
       max(longest_streak) AS max_longest_streak
FROM {sql.STREAK_BUCKETS} LEFT JOIN streaks ON true GROUP BY ord, label
"""


def compute_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's current and longest streak from the check-in log."""
    return streaks.compute_streaks(
        scan_table(spark, data_dir, "activity"), get_as_of_time()
    )


COMPUTE_STREAKS_SQL = f"""
SELECT user_id, count(*) AS streak_count, max(length) AS longest_streak,
       coalesce(max(length) FILTER (last_date >= '2026-06-08'), 0) AS current_streak,
       max(last_date) AS last_date
FROM {sql.STREAK_RUNS} GROUP BY 1
"""


def streak_reignition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of broken streaks resumed within a week, by streak length."""
    return streaks.count_resumed_streaks(
        scan_table(spark, data_dir, "activity"), get_as_of_time()
    )


STREAK_REIGNITION_SQL = f"""
WITH runs AS {sql.STREAK_RUNS},
     ended AS (
         SELECT length, EXISTS (FROM runs later WHERE later.user_id = run.user_id
                                AND later.first_date - run.last_date BETWEEN 2 AND 8) AS restarted
         FROM runs run WHERE last_date <= '2026-05-31')
SELECT label, count(length) AS broken, count(*) FILTER (restarted) AS resumed,
       {sql.percent("resumed", "broken")} AS pct
FROM {sql.STREAK_BUCKETS} LEFT JOIN ended ON length BETWEEN low AND high WHERE low > 0 GROUP BY 1
"""


def streak_grace_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who would have a streak today under grace periods of zero to three days."""
    return streaks.simulate_streak_grace_periods(
        scan_table(spark, data_dir, "activity"), get_as_of_time()
    )


STREAK_GRACE_EFFECT_SQL = f"""
WITH gaps AS (
    SELECT user_id, activity_date, unnest([0, 1, 2, 3]) AS grace,
           lead(activity_date, 1, DATE '2026-06-09')
               OVER (PARTITION BY user_id ORDER BY activity_date) - activity_date - 1 AS missed
    FROM {sql.COMPLETED_DATES}),
     unbroken AS (
    FROM gaps
    QUALIFY max(missed) OVER (PARTITION BY user_id, grace ORDER BY activity_date DESC) <= grace)
SELECT grace, count(length) AS on_streak, count(*) FILTER (length >= 7) AS streak_ge7,
       count(*) FILTER (length >= 30) AS streak_ge30
FROM (SELECT unnest([0, 1, 2, 3]) AS grace)
LEFT JOIN (SELECT grace, count(*) AS length FROM unbroken GROUP BY user_id, grace) USING (grace)
GROUP BY 1
"""


def reconcile_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the app's streak counters with the streaks derived from the check-in log."""
    tables = scan_tables(spark, data_dir, "streaks", "activity")
    return streaks.reconcile_streaks(*tables, get_as_of_time())


RECONCILE_STREAKS_SQL = f"""
SELECT CASE sign(gap) WHEN 1 THEN 'counter_ahead' WHEN -1 THEN 'counter_behind' WHEN 0 THEN 'agree'
            ELSE 'no_counter' END AS verdict,
       count(*) AS users, sum(gap)::DOUBLE / count(*) AS mean_gap
FROM (SELECT streaks.current_streak - coalesce(derived.current_streak, 0) AS gap
      FROM streaks FULL JOIN ({COMPUTE_STREAKS_SQL}) derived USING (user_id))
GROUP BY 1
"""
