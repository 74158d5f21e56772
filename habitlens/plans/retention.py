"""User retention metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitlens.domain import ANONYMOUS
from habitlens.operators import retention
from habitlens.operators.users import attach_identity
from habitlens.plans import sql_parts as sql
from habitlens.settings import get_as_of_time
from habitlens.sources.tables import scan_tables


def flag_return_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each user returned in the day-1, day-7 and day-30 retention windows."""
    users, activity = scan_tables(spark, data_dir, "app_users", "activity")
    return retention.flag_return_bands(users, activity, get_as_of_time())


FLAG_RETURN_BANDS_SQL = f"""
SELECT id AS user_id, created_at::DATE AS signup_date,
       date_trunc('week', created_at)::DATE AS cohort_week,
       count(*) FILTER (activity_date - created_at::DATE BETWEEN 1 AND 2) > 0 AS d1,
       count(*) FILTER (activity_date - created_at::DATE BETWEEN 7 AND 9) > 0 AS d7,
       count(*) FILTER (activity_date - created_at::DATE BETWEEN 28 AND 31) > 0 AS d30
FROM app_users LEFT JOIN {sql.COMPLETED_DATES} kept ON kept.user_id = id
WHERE created_at IS NOT NULL GROUP BY id, created_at
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-1, day-7 and day-30 retention for the last ten complete signup weeks.

    Rates are null until the cohort is old enough to measure them.
    """
    users, activity = scan_tables(spark, data_dir, "app_users", "activity")
    return retention.cohort_retention(users, activity, get_as_of_time())


COHORT_RETENTION_SQL = f"""
SELECT cohort_week, count(*) AS size, {sql.percent("count(*) FILTER (d1)", "size")} AS d1,
       if(max(signup_date) <= '2026-05-31', {sql.percent("count(*) FILTER (d7)", "size")}, NULL)
           AS d7,
       if(max(signup_date) <= '2026-05-09', {sql.percent("count(*) FILTER (d30)", "size")}, NULL)
           AS d30
FROM ({FLAG_RETURN_BANDS_SQL}) WHERE cohort_week BETWEEN '2026-03-30' AND '2026-06-01' GROUP BY 1
"""


def retention_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention by login provider to check if the activation gap persists."""
    users, identities, activity = scan_tables(
        spark, data_dir, "app_users", "identities", "activity"
    )
    users_with_provider = attach_identity(users, identities, ANONYMOUS)
    return retention.cohort_retention(
        users_with_provider, activity, get_as_of_time(), by=["provider"]
    )


RETENTION_BY_PROVIDER_SQL = f"""
WITH members AS (
    SELECT flags.*, coalesce(provider, 'anonymous') AS provider,
           max(signup_date) OVER (PARTITION BY cohort_week) AS youngest
    FROM ({FLAG_RETURN_BANDS_SQL}) flags JOIN {sql.PROVIDERS} ON id = user_id
    WHERE cohort_week BETWEEN '2026-03-30' AND '2026-06-01')
SELECT cohort_week, provider, count(*) AS size, {sql.percent("count(*) FILTER (d1)", "size")} AS d1,
       if(youngest <= '2026-05-31', {sql.percent("count(*) FILTER (d7)", "size")}, NULL) AS d7,
       if(youngest <= '2026-05-09', {sql.percent("count(*) FILTER (d30)", "size")}, NULL) AS d30
FROM members GROUP BY cohort_week, provider, youngest
"""


def retention_by_first_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-7 retention by the category and outcome of each user's first check-in."""
    users, activity = scan_tables(spark, data_dir, "app_users", "activity")
    return retention.retention_by_first_checkin(users, activity, get_as_of_time())


RETENTION_BY_FIRST_CHECKIN_SQL = f"""
WITH firsts AS (
    SELECT user_id, category, status FROM activity WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, log_id) = 1)
SELECT category, status, count(*) AS users, count(*) FILTER (d7) AS returned,
       {sql.percent("returned", "users")} AS d7
FROM ({FLAG_RETURN_BANDS_SQL}) JOIN firsts USING (user_id)
WHERE signup_date < '2026-06-01' GROUP BY 1, 2
"""


def retention_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly retention matrix for all signup cohorts."""
    users, activity = scan_tables(spark, data_dir, "app_users", "activity")
    return retention.build_retention_triangle(users, activity, get_as_of_time())


RETENTION_TRIANGLE_SQL = f"""
WITH chances AS (
    SELECT id AS user_id, cohort_week, unnest(
               generate_series(cohort_week, DATE '2026-06-01', INTERVAL 7 DAY))::DATE AS week
    FROM (SELECT id, date_trunc('week', created_at)::DATE AS cohort_week FROM app_users)),
     visits AS (
    SELECT DISTINCT user_id, date_trunc('week', activity_date)::DATE AS week FROM {sql.COMPLETED_DATES})
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, count(*) AS size,
       count(visits.user_id) AS active, {sql.percent("active", "size")} AS pct
FROM chances LEFT JOIN visits USING (user_id, week) GROUP BY 1, 2
"""
