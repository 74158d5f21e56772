"""Commit activity and reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitlens.jobs import feeds
from habitlens.operators import commits, vitals
from habitlens.plans import sql_parts as sql
from habitlens.settings import get_as_of_time
from habitlens.sources import commits as commit_feed
from habitlens.sources import vitals as vitals_feed
from habitlens.sources.tables import scan_table
from habitlens.storage.workspace import create_temp_store


def _load_commit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = scan_table(spark, data_dir, "commit_pages")
    return commits.count_commits(commit_feed.read_commits(pages))


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals_feed.read_readings(scan_table(spark, data_dir, "vitals_pages"))


def read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw commit pages into one row per commit, quarantining invalid pages."""
    pages = scan_table(spark, data_dir, "commit_pages")
    create_temp_store(spark, "commits").save(
        "bad_pages", commit_feed.COMMIT_FEED.bad_pages(pages)
    )
    return commit_feed.read_commits(pages)


READ_COMMITS_SQL = f"SELECT * FROM {sql.COMMITS}"


def commits_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per day across all repos."""
    return commits.commits_daily(_load_commit_counts(spark, data_dir))


COMMITS_DAILY_SQL = f"SELECT day, count(*) AS n FROM {sql.DATED_COMMITS} GROUP BY 1"


def commits_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per requested repo, including empty repos and those whose requests failed."""
    pages = scan_table(spark, data_dir, "commit_pages")
    return commits.count_commits_per_repo(
        _load_commit_counts(spark, data_dir), repos=pages
    )


COMMITS_PER_REPO_SQL = f"""
SELECT repo, string_split(repo, '/')[2] AS name, count(day) AS n
FROM (SELECT DISTINCT repo FROM commit_pages) LEFT JOIN {sql.DATED_COMMITS} USING (repo) GROUP BY 1
"""


def commit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total commits and days with at least one commit."""
    return commits.summarize_commits(commits_daily(spark, data_dir))


COMMIT_SUMMARY_SQL = f"""
SELECT count(*) AS total, count(DISTINCT day) AS active_days FROM {sql.DATED_COMMITS}
"""


def refresh_commit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the engineering section: commits per day and per repo, total and active days."""
    store = create_temp_store(spark, "commit-activity")
    pages = scan_table(spark, data_dir, "commit_pages")
    store.commit(*feeds.stage_commit_activity(store, pages, get_as_of_time()).tables)
    return store.read("commit_activity").drop("as_of")


REFRESH_COMMIT_ACTIVITY_SQL = f"""
SELECT 'repo' AS kind, repo AS item, name AS label, n FROM ({COMMITS_PER_REPO_SQL})
UNION ALL SELECT 'day', day::VARCHAR, NULL, n FROM ({COMMITS_DAILY_SQL})
UNION ALL SELECT 'total', '', NULL, total FROM ({COMMIT_SUMMARY_SQL})
UNION ALL SELECT 'active_days', '', NULL, active_days FROM ({COMMIT_SUMMARY_SQL})
"""


def read_metric_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw vitals responses from all pulls into daily values, quarantining invalid pages."""
    pages = scan_table(spark, data_dir, "vitals_pages")
    create_temp_store(spark, "timeline").save(
        "bad_pages", vitals_feed.VITALS_FEED.bad_pages(pages)
    )
    return vitals_feed.read_metric_timeline(pages)


READ_METRIC_TIMELINE_SQL = f"""
SELECT page_id, pos, metric, day, try_cast(number AS DOUBLE) AS value FROM {sql.METRIC_TIMELINE}
"""


def vitals_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crash and app-not-responding (ANR) rates for the 28 days ending two days ago."""
    return vitals.build_vitals_series(_load_readings(spark, data_dir), get_as_of_time())


def refresh_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 28-day vitals series, quarantining invalid pages."""
    store = create_temp_store(spark, "vitals")
    pages = scan_table(spark, data_dir, "vitals_pages")
    store.commit(*feeds.stage_vitals(store, pages, get_as_of_time()).tables)
    return store.read("vitals").drop("as_of")


VITALS_SERIES_SQL = f"""
SELECT metric, day, rate FROM {sql.VITALS_READINGS}
WHERE is_current AND day BETWEEN '2026-05-11' AND '2026-06-07'
"""
REFRESH_VITALS_SQL = VITALS_SERIES_SQL


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day with the crash and ANR rates as percentages."""
    return vitals.align_series(vitals_series(spark, data_dir))


ALIGN_SERIES_SQL = f"""
SELECT day, round(100 * max(rate) FILTER (metric = 'crashRate'), 2) AS crash_pct,
       round(100 * max(rate) FILTER (metric = 'anrRate'), 2) AS anr_pct
FROM ({VITALS_SERIES_SQL}) GROUP BY 1
"""


def threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily crash and ANR rates, flagging those above the app store's threshold."""
    return vitals.threshold_breaches(
        vitals.get_latest_readings(_load_readings(spark, data_dir))
    )


THRESHOLD_BREACHES_SQL = f"""
SELECT metric, day, rate, threshold, rate > threshold AS breached
FROM {sql.VITALS_READINGS} WHERE is_current
"""


def vitals_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often later pulls revise a vitals reading, by its age in days at pull time."""
    return vitals.summarize_vitals_revisions(_load_readings(spark, data_dir))


VITALS_REVISIONS_SQL = f"""
SELECT metric, (pulled_at::DATE - day)::INT AS age, count(*) AS readings,
       count(*) FILTER (pulled.rate <> settled.rate) AS revised,
       round(max(abs(pulled.rate - settled.rate)), 4) AS largest_change,
       {sql.percent("revised", "readings")} AS revised_pct
FROM {sql.VITALS_READINGS} pulled JOIN ({THRESHOLD_BREACHES_SQL}) settled USING (metric, day)
WHERE pulled.rate IS NOT NULL AND settled.rate IS NOT NULL GROUP BY 1, 2
"""
