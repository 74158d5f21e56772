"""User retention metrics by signup cohort.

A user returns on a date if they completed a check-in for that date. The log is aggregated into
per-user bitmap blocks before joining to signups, so each user matches only a few rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.domain import COMPLETED_OUTCOMES, RETENTION_WINDOWS
from habitlens.functions.dates import (
    Days,
    day_of,
    start_of_day,
    start_of_week,
    month_of,
    week_of,
    weeks_since,
)
from habitlens.functions.ratios import percent
from habitlens.operators import presence
from habitlens.operators.filters import filter_by_status, filter_time_window

Bands = Mapping[str, tuple[int, int]]

COHORT_WEEKS = 10


def _select_signups(users: DataFrame, *extra_cols: str) -> DataFrame:
    return filter_time_window(users, "created_at").select(
        F.col("id").alias("user_id"),
        day_of("created_at").alias("signup_date"),
        *extra_cols,
    )


def _returned_in_band(band: tuple[int, int]) -> Column:
    """Aggregate a user's daily bitmap blocks to check for a return within a retention band."""
    signup_day = F.unix_date("signup_date")
    return presence.any_slot_between(signup_day + band[0], signup_day + band[1])


def flag_return_bands(
    users: DataFrame,
    activity: DataFrame,
    as_of: datetime,
    bands: Bands = RETENTION_WINDOWS,
    statuses: Sequence[str] = COMPLETED_OUTCOMES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per user with a signup date, with a retention flag for each band.

    An open band with no return yet is flagged false. ``keep`` lists columns of ``users`` to
    include in the output.
    """
    return_events = filter_by_status(activity, statuses).filter(
        F.col("activity_date") <= as_of.date()
    )
    return flag_bands_from_blocks(
        users,
        presence.build_bitmap_blocks(return_events, F.unix_date("activity_date")),
        bands,
        keep,
    )


def flag_bands_from_blocks(
    users: DataFrame,
    return_blocks: DataFrame,
    bands: Bands = RETENTION_WINDOWS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``flag_return_bands`` result from bitmap blocks of each user's return dates."""
    flags = (
        _select_signups(users, *keep)
        .join(return_blocks, "user_id", "left")
        .groupBy("user_id", "signup_date", *keep)
        .agg(*(_returned_in_band(band).alias(name) for name, band in bands.items()))
    )
    cohort_week = week_of("signup_date").alias("cohort_week")
    return flags.select("user_id", "signup_date", cohort_week, *keep, *bands)


def cohort_retention(
    users: DataFrame,
    activity: DataFrame,
    as_of: datetime,
    weeks: int = COHORT_WEEKS,
    bands: Bands = RETENTION_WINDOWS,
    statuses: Sequence[str] = COMPLETED_OUTCOMES,
    unmasked_bands: Sequence[str] = ("d1",),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the retention rate per band for the last ``weeks`` complete weekly signup cohorts.

    A rate is null until the band has closed for the cohort's latest signup, to avoid understating
    retention for immature cohorts; ``unmasked_bands`` are exempt. ``by`` segments each cohort by
    columns of ``users``, and all segments of a cohort mature together.
    """
    cohort_weeks = Days.complete_weeks(as_of, weeks)
    earliest_return = cohort_weeks.first + timedelta(
        days=min(low for low, _ in bands.values())
    )
    recent_activity = activity.filter(F.col("activity_date") >= earliest_return)
    flags = flag_return_bands(
        filter_signups_by_week(users, cohort_weeks),
        recent_activity,
        as_of,
        bands,
        statuses,
        keep=by,
    )
    return compute_cohort_rates(flags, as_of, bands, unmasked_bands, by)


def filter_signups_by_week(users: DataFrame, week_starts: Days) -> DataFrame:
    """Return the users who signed up in the given weeks, each identified by its Monday."""
    return filter_time_window(
        users, "created_at", week_starts.start, week_starts.end + timedelta(days=6)
    )


def compute_cohort_rates(
    flags: DataFrame,
    as_of: datetime,
    bands: Bands = RETENTION_WINDOWS,
    unmasked_bands: Sequence[str] = ("d1",),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``cohort_retention`` result from per-user retention flags."""
    rates = flags.groupBy("cohort_week", *by).agg(
        F.count("*").alias("size"),
        F.max("signup_date").alias("latest_signup"),
        *(percent(F.count_if(name), F.count("*")).alias(name) for name in bands),
    )
    latest_signup = F.col("latest_signup")
    if by:
        latest_signup = F.max(latest_signup).over(Window.partitionBy("cohort_week"))
    cohort_age = F.datediff(F.lit(as_of.date()), latest_signup)
    rate_cols = (
        (
            name
            if name in unmasked_bands
            else F.when(cohort_age >= band_end, F.col(name)).alias(name)
        )
        for name, (_, band_end) in bands.items()
    )
    return rates.select("cohort_week", *by, "size", *rate_cols)


def retention_by_first_checkin(
    users: DataFrame, activity: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute day-7 retention by the category and status of each user's first recorded check-in.

    Only users whose day-7 band has closed are counted.
    """
    band = RETENTION_WINDOWS["d7"]
    mature_users = filter_time_window(
        users, "created_at", end=start_of_day(as_of.date() - timedelta(band[1] - 1))
    )
    is_completed = F.col("status").isin(*COMPLETED_OUTCOMES) & (
        F.col("activity_date") <= as_of.date()
    )
    checkin = F.struct("created_at", "log_id", "category", "status")
    first_checkin = F.min(F.when(F.col("created_at").isNotNull(), checkin)).alias(
        "first"
    )
    day_blocks = presence.build_bitmap_blocks(
        activity, F.when(is_completed, F.unix_date("activity_date")), first_checkin
    )
    activated_users = (
        _select_signups(mature_users)
        .join(day_blocks, "user_id")
        .groupBy("user_id", "signup_date")
        .agg(_returned_in_band(band).alias("returned"), F.min("first").alias("first"))
        .filter(F.col("first").isNotNull())
    )
    counts = activated_users.groupBy("first.category", "first.status").agg(
        F.count("*").alias("users"), F.count_if("returned").alias("returned")
    )
    return counts.withColumn("d7", percent("returned", "users"))


def build_retention_triangle(
    users: DataFrame, activity: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the percentage of each weekly cohort active per week, using complete weeks only."""
    current_week = start_of_week(as_of.date())
    cohorts = _select_signups(
        filter_time_window(users, "created_at", end=start_of_day(current_week))
    ).select("user_id", week_of("signup_date").alias("cohort_week"))
    return_events = filter_by_status(activity, COMPLETED_OUTCOMES).filter(
        F.col("activity_date") < current_week
    )
    week_blocks = presence.build_bitmap_blocks(
        return_events, weeks_since(current_week, "activity_date")
    )

    # Week indexes are relative to the current week, so the last complete week is -1.
    signup_week = weeks_since(current_week, "cohort_week")
    active_counts = (
        presence.explode_set_slots(cohorts.join(week_blocks, "user_id"))
        .groupBy("cohort_week", (F.col("slot") - signup_week).alias("week_no"))
        .agg(F.count("*").alias("active"))
    )
    cohort_grid = (
        cohorts.groupBy("cohort_week")
        .agg(F.count("*").alias("size"))
        .withColumn("week_no", F.explode(F.sequence(F.lit(0), -1 - signup_week)))
    )
    triangle = cohort_grid.join(
        active_counts, ["cohort_week", "week_no"], "left"
    ).fillna({"active": 0})
    return triangle.withColumn("pct", percent("active", "size"))


def compute_retention_by_age(
    users: DataFrame, activity: DataFrame, as_of: datetime, max_age: int = 60
) -> DataFrame:
    """Compute exact day-N retention (``share``) by signup ``month`` and account ``age`` in days.

    The denominator is the number of users who had reached that age by the day before ``as_of``.
    Ages with no returning users are omitted.
    """
    as_of_date = F.lit(as_of.date())
    signups = _select_signups(users)
    month = month_of("signup_date").alias("month")
    return_events = filter_by_status(activity, COMPLETED_OUTCOMES).filter(
        F.col("activity_date") < as_of_date
    )
    day_blocks = presence.build_bitmap_blocks(
        return_events, F.unix_date("activity_date")
    )
    retained_counts = (
        presence.explode_set_slots(signups.join(day_blocks, "user_id"))
        .select(month, (F.col("slot") - F.unix_date("signup_date")).alias("age"))
        .filter(F.col("age").between(1, max_age))
        .groupBy("month", "age")
        .agg(F.count("*").alias("returned"))
    )
    eligible_counts = (
        signups.groupBy("signup_date")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(max_age))))
        .filter(F.date_add("signup_date", "age") < as_of_date)
        .groupBy(month, "age")
        .agg(F.sum("count").alias("eligible"))
    )
    retention_rate = F.col("returned") / F.col("eligible")
    return retained_counts.join(eligible_counts, ["month", "age"]).select(
        "month", "age", retention_rate.alias("share")
    )
