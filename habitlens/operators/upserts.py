"""Upsert logic for incrementally maintained tables.

For each table, one function maps raw rows to the table's schema and another merges those rows
by key. The merges are associative and commutative, so the result does not depend on batch
boundaries or order, and hot keys are partially aggregated within each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.domain import COMPLETED_OUTCOMES
from habitlens.functions.dates import day_of, week_of
from habitlens.operators.filters import filter_time_window, drop_null_users
from habitlens.operators.joins import union_by_name
from habitlens.operators.reviews import REVIEW_KEY, feed_rank

CHECKIN_KEY = ["user_id", "activity_date", "category"]


def to_user_days(activity: DataFrame) -> DataFrame:
    """Map each check-in with a non-null user and write time to an unaggregated user-day row."""
    created_at = F.col("created_at")
    return filter_time_window(drop_null_users(activity), "created_at").select(
        "user_id",
        day_of(created_at).alias("day"),
        F.lit(1).alias("checkins"),
        F.when(F.col("status").isin(*COMPLETED_OUTCOMES), 1)
        .otherwise(0)
        .alias("completed"),
        created_at.alias("first_at"),
        created_at.alias("last_at"),
    )


def merge_user_days(*dfs: DataFrame) -> DataFrame:
    """Merge rows by user and day, summing the counts and keeping the first and last timestamps."""
    return (
        union_by_name(*dfs)
        .groupBy("user_id", "day")
        .agg(
            F.sum("checkins").alias("checkins"),
            F.sum("completed").alias("completed"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def user_days(activity: DataFrame) -> DataFrame:
    """Build the user-day table from the check-in log in a single batch."""
    return merge_user_days(to_user_days(activity))


def _missing_key_reason() -> Column:
    return F.coalesce(
        *(F.when(F.col(name).isNull(), f"no_{name}") for name in CHECKIN_KEY)
    )


def unkeyed_checkins(activity: DataFrame) -> DataFrame:
    """Return rows with an incomplete check-in key; ``reason`` names the first null key column."""
    return activity.withColumn("reason", _missing_key_reason()).dropna(subset="reason")


def to_checkins(activity: DataFrame) -> DataFrame:
    """Map each row with a complete key to a single check-in version, adding its date's ``week``."""
    return activity.filter(_missing_key_reason().isNull()).select(
        *CHECKIN_KEY,
        "log_id",
        "created_at",
        "status",
        F.lit(1).alias("versions"),
        _week(),
    )


def _week() -> Column:
    return week_of("activity_date").alias("week")


def merge_checkins(*dfs: DataFrame) -> DataFrame:
    """Deduplicate check-ins by key, keeping the latest version by ``created_at``.

    Null timestamps sort first, and the highest ``log_id`` breaks ties.
    """
    merged = (
        union_by_name(*dfs)
        .groupBy(*CHECKIN_KEY)
        .agg(
            F.max(F.struct("created_at", "log_id", "status")).alias("last"),
            F.sum("versions").alias("versions"),
        )
    )
    latest_cols = ["last.log_id", "last.created_at", "last.status"]
    return merged.select(*CHECKIN_KEY, *latest_cols, "versions", _week())


def to_review_versions(
    raw_reviews: DataFrame, content_cols: Sequence[str]
) -> DataFrame:
    """Map each row with a ``review_id`` to a single review version, keeping ``content_cols``.

    ``week`` is the week of the review's latest pull. Pulls only return the most recent reviews,
    so older weeks eventually stop changing.
    """
    pulled_at = F.col("pulled_at")
    return raw_reviews.filter(F.col("review_id").isNotNull()).select(
        *REVIEW_KEY,
        feed_rank().alias("feed_rank"),
        week_of(pulled_at).alias("week"),
        *content_cols,
        pulled_at.alias("first_pulled_at"),
        pulled_at.alias("last_pulled_at"),
    )


def merge_review_versions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert reviews, keeping the current version of each.

    ``feed_rank`` is retained so that a late-arriving older page cannot overwrite newer data.
    """
    pull_time_cols = ["first_pulled_at", "last_pulled_at"]
    version = F.struct(*updates.drop(*REVIEW_KEY, *pull_time_cols).columns)
    merged = (
        stored.unionByName(updates)
        .groupBy(*REVIEW_KEY)
        .agg(
            F.min_by(version, "feed_rank").alias("current"),
            F.min("first_pulled_at").alias("first_pulled_at"),
            F.max("last_pulled_at").alias("last_pulled_at"),
        )
    )
    return merged.select(*REVIEW_KEY, "current.*", *pull_time_cols)
