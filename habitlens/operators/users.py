"""User-level attributes: login provider, activation, payment and engagement.

The check-in log is always pre-aggregated to a few rows per user before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.domain import ANONYMOUS, FREE_PLAN
from habitlens.functions.columns import or_default
from habitlens.functions.json_text import extract_string_fields
from habitlens.functions.ratios import percent
from habitlens.operators import presence
from habitlens.operators.filters import filter_by_status, drop_null_users


def with_provider(identities: DataFrame, default: str | None = None) -> DataFrame:
    """Replace the ``meta`` JSON with its top-level ``provider``, falling back to ``default``."""
    provider = or_default(
        extract_string_fields("meta", "provider")["provider"], default
    )
    return identities.withColumn("provider", provider).drop("meta")


def attach_identity(
    users: DataFrame, identities: DataFrame, default: str | None = None
) -> DataFrame:
    """Inner join users to identities to add ``provider``, dropping users without an identity.

    The JSON is parsed after the join so that only matched rows are parsed.
    """
    return with_provider(users.join(identities, "id"), default)


def build_user_profiles(users: DataFrame, identities: DataFrame) -> DataFrame:
    """Return ``user_id, signed_up_at, provider`` per user; provider is null without an identity."""
    return users.join(with_provider(identities, ANONYMOUS), "id", "left").select(
        F.col("id").alias("user_id"),
        F.col("created_at").alias("signed_up_at"),
        "provider",
    )


def get_activated_user_ids(activity: DataFrame) -> DataFrame:
    """Return each distinct ``user_id`` with at least one check-in, regardless of status or date."""
    return drop_null_users(activity).select("user_id").distinct()


def flag_activated(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Add ``activated``: whether ``id`` appears in ``activity``, which may be raw or aggregated."""
    joined = users.join(
        get_activated_user_ids(activity), F.col("id") == F.col("user_id"), "left"
    )
    return joined.select(
        *users.columns, F.col("user_id").isNotNull().alias("activated")
    )


def filter_paid_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Keep subscriptions with a non-null status other than the free plan."""
    return filter_by_status(subscriptions, exclude=[FREE_PLAN])


def flag_paying(df: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add ``paying``: whether a row's ``user_id`` has any paid subscription."""
    paying_users = get_activated_user_ids(
        filter_paid_subscriptions(subscriptions)
    ).withColumn("paying", F.lit(True))
    return df.join(paying_users, "user_id", "left").fillna({"paying": False})


def build_user_summary(
    users: DataFrame,
    identities: DataFrame,
    activity: DataFrame,
    streaks: DataFrame,
    subscriptions: DataFrame,
) -> DataFrame:
    """Return one row per user with provider, lifetime engagement, streak and payment status."""
    user_blocks = presence.build_bitmap_blocks(
        activity,
        F.unix_date("activity_date"),
        F.count("*").alias("checkins"),
        F.count_if(F.col("status") == "on_time").alias("on_time"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    engagement = user_blocks.groupBy("user_id").agg(
        F.sum("checkins").alias("checkins"),
        presence.count_set_slots().alias("active_days"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        percent(F.sum("on_time"), F.sum("checkins")).alias("on_time_pct"),
    )
    joined = (
        build_user_profiles(users, identities)
        .join(engagement, "user_id", "left")
        .join(streaks, "user_id", "left")
    )
    return flag_paying(joined, subscriptions).select(
        "user_id",
        "provider",
        F.col("checkins").isNotNull().alias("activated"),
        F.zeroifnull("checkins").alias("checkins"),
        F.zeroifnull("active_days").alias("active_days"),
        "first_at",
        "last_at",
        "on_time_pct",
        "current_streak",
        "paying",
    )
