"""Signup, activation and onboarding drop-off metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.domain import ANONYMOUS, COMPLETED_OUTCOMES, PROVIDERS
from habitlens.functions.dates import Days, day_of, start_of_day, month_of, weeks_since
from habitlens.functions.ratios import percent
from habitlens.operators import presence
from habitlens.operators.filters import filter_time_window, drop_null_users
from habitlens.operators.joins import densify, create_key_grid
from habitlens.operators.users import (
    attach_identity,
    flag_activated,
    flag_paying,
    with_provider,
)

SIGNUP_DAYS = 140
# The first signup month that the activation chart shows.
FIRST_COHORT = datetime(2026, 2, 1)


def filter_recent_signups(
    users: DataFrame, as_of: datetime, days: int = SIGNUP_DAYS
) -> DataFrame:
    """Keep users who signed up between ``days`` days before ``as_of`` and the start of today."""
    return filter_time_window(
        users, "created_at", as_of - timedelta(days=days), start_of_day(as_of.date())
    )


def count_daily_signups(users: DataFrame) -> DataFrame:
    """Count ``signups`` per day. Days with no signups are omitted."""
    return users.groupBy(day_of("created_at").alias("day")).agg(
        F.count("*").alias("signups")
    )


def count_signups_by_provider(
    users: DataFrame, identities: DataFrame, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Count daily signups, with one column per provider. ``users`` may be a streaming DataFrame.

    The ``anonymous`` column counts null providers. An unlisted provider, including the literal
    string ``anonymous``, still produces a row for its day but is not counted in any column.
    """
    provider = F.col("provider")
    provider_aggs = (
        F.count_if(provider.isNull() if name == ANONYMOUS else provider == name).alias(
            name
        )
        for name in providers
    )
    enriched_users = attach_identity(
        filter_time_window(users, "created_at"), identities
    )
    return enriched_users.groupBy(day_of("created_at").alias("day")).agg(*provider_aggs)


def compute_activation_by_provider(
    identities: DataFrame, activity: DataFrame, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Compute each listed provider's identity count and the percentage that ever checked in."""
    flagged = flag_activated(with_provider(identities, ANONYMOUS), activity)
    rates = flagged.groupBy("provider").agg(
        F.count("*").alias("n"),
        percent(F.count_if("activated"), F.count("*")).alias("pct"),
    )
    return densify(rates, create_key_grid(identities.sparkSession, provider=providers))


def compute_activation_by_month(
    users: DataFrame, activity: DataFrame, since: datetime = FIRST_COHORT
) -> DataFrame:
    """Compute each signup month's user count and the percentage that ever checked in."""
    flagged = flag_activated(filter_time_window(users, "created_at", since), activity)
    monthly_rates = flagged.groupBy(month_of("created_at").alias("month")).agg(
        F.count("*").alias("users"),
        percent(F.count_if("activated"), F.count("*")).alias("pct"),
    )
    return monthly_rates.select(
        "month", F.monthname("month").alias("label"), "users", "pct"
    )


def build_onboarding_funnel(
    users: DataFrame,
    identities: DataFrame,
    activity: DataFrame,
    subscriptions: DataFrame,
    as_of: datetime,
    habit_days: int = 7,
) -> DataFrame:
    """Count users per signup month who completed each funnel step and all preceding steps.

    The steps are opening the app, creating an account, checking in, completing check-ins on
    ``habit_days`` distinct dates, and paying.
    """
    is_completed = F.col("status").isin(*COMPLETED_OUTCOMES) & (
        F.col("activity_date") <= as_of.date()
    )
    completed_days = (
        presence.build_bitmap_blocks(
            activity, F.when(is_completed, F.unix_date("activity_date"))
        )
        .groupBy("user_id")
        .agg(presence.count_set_slots().alias("kept_days"))
    )
    joined = (
        users.join(with_provider(identities), "id", "left")
        .withColumnRenamed("id", "user_id")
        .join(completed_days, "user_id", "left")
    )
    signed_up = F.col("provider").isNotNull()
    activated = signed_up & F.col("kept_days").isNotNull()
    habitual = activated & (F.col("kept_days") >= habit_days)
    return (
        flag_paying(joined, subscriptions)
        .groupBy(month_of("created_at").alias("month"))
        .agg(
            F.count("*").alias("opened"),
            F.count_if(signed_up).alias("signed_up"),
            F.count_if(activated).alias("activated"),
            F.count_if(habitual).alias("habitual"),
            F.count_if(habitual & F.col("paying")).alias("paying"),
        )
    )


def growth_accounting(
    activity: DataFrame, as_of: datetime, weeks: int = 26
) -> DataFrame:
    """Count active, new, retained, resurrected and churned users for each complete week."""
    week_starts = Days.complete_weeks(as_of, weeks)
    # Slot 1 is the week before the first reported week; slot 0 covers all earlier history.
    origin = week_starts.first - timedelta(weeks=2)
    bitmap = presence.Bitmap("seen", weeks + 2)
    history = filter_time_window(
        activity, "created_at", end=week_starts.end + timedelta(days=6)
    )
    write_week = F.greatest(weeks_since(origin, day_of("created_at")), F.lit(0))
    user_bitmaps = (
        drop_null_users(history).groupBy("user_id").agg(*bitmap.of(write_week))
    )

    week = weeks_since(origin, "week_start")
    weekly_flags = user_bitmaps.withColumn(
        "week_start", F.explode(week_starts.as_array())
    ).select(
        "week_start",
        bitmap.has(week).alias("now"),
        bitmap.has(week - 1).alias("last_week"),
        bitmap.any_between(F.lit(0), week - 1).alias("earlier"),
    )
    active_this_week = F.col("now")
    active_last_week = F.col("last_week")
    active_before = F.col("earlier")
    counts = weekly_flags.groupBy("week_start").agg(
        F.count_if(active_this_week).alias("active"),
        F.count_if(active_this_week & ~active_before).alias("new_users"),
        F.count_if(active_this_week & active_last_week).alias("retained"),
        F.count_if(active_this_week & active_before & ~active_last_week).alias(
            "resurrected"
        ),
        F.count_if(~active_this_week & active_last_week).alias("churned"),
    )
    return densify(
        counts, create_key_grid(activity.sparkSession, week_start=week_starts)
    )
