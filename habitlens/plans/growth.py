"""Headline KPIs, signups and activation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitlens.operators import growth, kpis, users
from habitlens.plans import sql_parts as sql
from habitlens.settings import get_as_of_time
from habitlens.snapshot.history import get_previous_document, extract_previous_kpis
from habitlens.sources.tables import scan_table, scan_tables
from habitlens.storage.workspace import create_temp_store


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count app opens, accounts, activated users, 24-hour check-ins, MAU and paying users."""
    app_users, identities, activity, subscriptions = scan_tables(
        spark, data_dir, "app_users", "identities", "activity", "subscriptions"
    )
    user_activity = kpis.summarize_user_activity(activity, get_as_of_time())
    return kpis.kpi_totals(app_users, identities, user_activity, subscriptions)


KPI_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM app_users) AS app_opens,
       (SELECT count(provider) FROM {sql.PROVIDERS}) AS accounts,
       count(DISTINCT user_id) AS activated,
       count(*) FILTER (created_at >= '2026-06-08 12:00') AS checkins24,
       count(DISTINCT user_id) FILTER (created_at >= '2026-05-10 12:00') AS mau30,
       (SELECT count(*) FROM subscriptions WHERE status <> 'free') AS paying
FROM activity
"""


def kpi_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPI rates and the latest DAU, carrying forward the previous snapshot's rating."""
    app_users, activity, snapshots = scan_tables(
        spark, data_dir, "app_users", "activity", "snapshots"
    )
    previous_kpis = extract_previous_kpis(get_previous_document(snapshots))
    return kpis.compute_kpi_rates_from_log(
        app_users, activity, previous_kpis, get_as_of_time()
    )


KPI_RATES_SQL = f"""
SELECT {sql.percent("activated", "app_opens")} AS activation_pct,
       app_opens - activated AS leaked,
       {sql.percent("mau30", "activated")} AS active30_pct,
       {sql.percent("mau30", "app_opens")} AS mau_pct,
       coalesce((SELECT arg_max(dau, day) FROM {sql.DAILY_ACTIVITY}),
                ({sql.LATEST_PLAINTEXT_SNAPSHOT} ->> '$.kpis.dauLatest')::BIGINT) AS dau_latest,
       (SELECT count(*) FROM {sql.DAILY_ACTIVITY}) AS days_tracked,
       ({sql.LATEST_PLAINTEXT_SNAPSHOT} ->> '$.kpis.rating')::DOUBLE AS rating,
       ({sql.LATEST_PLAINTEXT_SNAPSHOT} ->> '$.kpis.reviews')::BIGINT AS reviews
FROM ({KPI_TOTALS_SQL})
"""


def signups_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily signups by login provider for the last 140 days."""
    app_users, identities = scan_tables(spark, data_dir, "app_users", "identities")
    return growth.count_signups_by_provider(
        growth.filter_recent_signups(app_users, get_as_of_time()), identities
    )


SIGNUPS_BY_PROVIDER_SQL = f"""
SELECT created_at::DATE AS day, {sql.PROVIDER_COUNTS}
FROM {sql.RECENT_SIGNUPS} JOIN {sql.PROVIDERS} USING (id) GROUP BY 1
"""


def activation_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of identities with at least one check-in, by login provider."""
    return growth.compute_activation_by_provider(
        *scan_tables(spark, data_dir, "identities", "activity")
    )


ACTIVATION_BY_PROVIDER_SQL = f"""
SELECT listed.provider, count(id) AS n,
       coalesce({sql.percent("count(user_id)", "count(id)")}, 0) AS pct
FROM (VALUES ('anonymous'), ('google'), ('apple')) listed(provider)
LEFT JOIN {sql.PROVIDERS} p ON coalesce(p.provider, 'anonymous') = listed.provider
LEFT JOIN {sql.ACTIVE_USERS} ON user_id = id
GROUP BY 1
"""


def activation_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of users with at least one check-in, by signup month."""
    return growth.compute_activation_by_month(
        *scan_tables(spark, data_dir, "app_users", "activity")
    )


ACTIVATION_BY_MONTH_SQL = f"""
SELECT date_trunc('month', created_at)::DATE AS month, strftime(created_at, '%b') AS label,
       count(*) AS users, {sql.percent("count(user_id)", "count(*)")} AS pct
FROM app_users LEFT JOIN {sql.ACTIVE_USERS} ON user_id = id
WHERE created_at >= '2026-02-01' GROUP BY 1, 2
"""


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel for each signup month: app open, account, check-in, habit and payment."""
    tables = scan_tables(
        spark, data_dir, "app_users", "identities", "activity", "subscriptions"
    )
    return growth.build_onboarding_funnel(*tables, get_as_of_time())


ONBOARDING_FUNNEL_SQL = f"""
WITH steps AS (
    SELECT date_trunc('month', created_at)::DATE AS month,
           id IN (SELECT id FROM {sql.PROVIDERS} WHERE provider IS NOT NULL) AS has_account,
           id IN {sql.ACTIVE_USERS} AS has_checkin,
           (SELECT count(*) FROM {sql.COMPLETED_DATES} WHERE user_id = id) >= 7 AS has_habit,
           EXISTS (FROM subscriptions WHERE user_id = id AND status <> 'free') AS pays
    FROM app_users)
SELECT month, count(*) AS opened,
       count(*) FILTER (has_account) AS signed_up,
       count(*) FILTER (has_account AND has_checkin) AS activated,
       count(*) FILTER (has_account AND has_checkin AND has_habit) AS habitual,
       count(*) FILTER (has_account AND has_checkin AND has_habit AND pays) AS paying
FROM steps GROUP BY 1
"""


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, retained, resurrected and churned users per week."""
    return growth.growth_accounting(
        scan_table(spark, data_dir, "activity"), get_as_of_time()
    )


GROWTH_ACCOUNTING_SQL = f"""
WITH user_weeks AS (
    SELECT week, lag(week) OVER visits AS before, lead(week) OVER visits AS after
    FROM (SELECT DISTINCT user_id, date_trunc('week', created_at)::DATE AS week
          FROM activity WHERE user_id IS NOT NULL AND created_at IS NOT NULL)
    WINDOW visits AS (PARTITION BY user_id ORDER BY week))
SELECT day AS week_start,
       count(*) FILTER (week = day) AS active,
       count(*) FILTER (week = day AND before IS NULL) AS new_users,
       count(*) FILTER (week = day AND before = day - 7) AS retained,
       count(*) FILTER (week = day AND before < day - 7) AS resurrected,
       count(*) FILTER (week = day - 7 AND after IS DISTINCT FROM day) AS churned
FROM {sql.date_spine("2025-12-08", "2026-06-01", 7)}
LEFT JOIN user_weeks ON week BETWEEN day - 7 AND day GROUP BY 1
"""


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per user with provider, activation, engagement, streak and payment status."""
    tables = scan_tables(
        spark,
        data_dir,
        "app_users",
        "identities",
        "activity",
        "streaks",
        "subscriptions",
    )
    return create_temp_store(spark, "user-summary").save(
        "user_summary", users.build_user_summary(*tables)
    )


USER_SUMMARY_SQL = f"""
SELECT u.id AS user_id,
       (SELECT coalesce(provider, 'anonymous') FROM {sql.PROVIDERS} WHERE id = u.id) AS provider,
       count(log_id) > 0 AS activated, count(log_id) AS checkins,
       count(DISTINCT activity_date) AS active_days,
       min(a.created_at) AS first_at, max(a.created_at) AS last_at,
       {sql.percent("count(*) FILTER (status = 'on_time')", "count(log_id)")} AS on_time_pct,
       (SELECT current_streak FROM streaks s WHERE s.user_id = u.id) AS current_streak,
       EXISTS (FROM subscriptions s WHERE s.user_id = u.id AND s.status <> 'free') AS paying
FROM app_users u LEFT JOIN activity a ON a.user_id = u.id GROUP BY u.id
"""
