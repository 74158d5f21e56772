"""Approximate metrics computed from sketches, for when exact results are not required."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from habitlens.functions.dates import Days
from habitlens.operators import sketches
from habitlens.settings import get_as_of_time
from habitlens.sources.tables import scan_table, scan_tables
from habitlens.storage.workspace import create_temp_store


def _materialize_sketches(spark: SparkSession, data_dir: str, days: Days) -> DataFrame:
    daily_sketches = sketches.build_daily_user_sketches(
        scan_table(spark, data_dir, "activity"), days
    )
    return create_temp_store(spark, "user-sketches").save(
        "daily_user_sketches", daily_sketches
    )


def approx_rolling_mau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate DAU and 30-day MAU for the last 90 days from materialized daily sketches."""
    days = Days.before(get_as_of_time(), 90)
    daily_sketches = _materialize_sketches(spark, data_dir, days.with_lookback(30))
    return sketches.approx_rolling_mau(daily_sketches, days, window=30)


def approx_weekly_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of the last ten complete weeks."""
    week_starts = Days.complete_weeks(get_as_of_time(), 10)
    days = Days(week_starts.first, week_starts.last + timedelta(days=6))
    return sketches.approx_weekly_overlap(
        _materialize_sketches(spark, data_dir, days), week_starts
    )


def approx_activation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the seconds from signup to first check-in, by login provider."""
    tables = scan_tables(spark, data_dir, "app_users", "identities", "activity")
    return sketches.approx_activation_delay(*tables)


def approx_heavy_loggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters with at least 0.05% of all check-ins, e.g. shared or runaway accounts."""
    return sketches.find_heavy_hitters(scan_table(spark, data_dir, "activity"))


APPROX_HEAVY_LOGGERS_SQL = """
SELECT user_id, count(*) AS checkins, (SELECT count(user_id) FROM activity) AS total
FROM activity WHERE user_id IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.0005 * (SELECT count(user_id) FROM activity)
"""
