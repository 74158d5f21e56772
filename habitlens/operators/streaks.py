"""Streaks: runs of consecutive dates with a completed check-in."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.domain import COMPLETED_OUTCOMES, STREAK_BUCKET_EDGES
from habitlens.functions.ratios import percent
from habitlens.operators import presence
from habitlens.operators.filters import filter_by_status
from habitlens.operators.joins import densify, create_key_grid
from habitlens.operators.shaping import build_bucket_conditions, unpivot_buckets


def count_streak_buckets(
    streaks: DataFrame, *extra_aggs: Column, edges: Sequence[int] = STREAK_BUCKET_EDGES
) -> DataFrame:
    """Count users per ``current_streak`` bucket, computing ``extra_aggs`` in the same pass."""
    conditions = build_bucket_conditions("current_streak", edges)
    wide = streaks.agg(
        *(F.count_if(cond).alias(label) for label, cond in conditions.items()),
        *extra_aggs,
    )
    return unpivot_buckets(wide, list(conditions))


def compute_streak_distribution(
    streaks: DataFrame,
    edges: Sequence[int] = STREAK_BUCKET_EDGES,
    thresholds: Sequence[int] = (7, 30),
) -> DataFrame:
    """Return user counts per streak bucket and at or above each threshold, plus the longest streak.

    Null and negative counters are included in the total but not in any bucket.
    """
    summary_aggs = [F.count("*").alias("total_users")]
    for days in thresholds:
        users_at_or_above = F.count_if(F.col("current_streak") >= days)
        summary_aggs.append(users_at_or_above.alias(f"streak_ge{days}"))
        summary_aggs.append(
            percent(users_at_or_above, F.count("*")).alias(f"pct_ge{days}")
        )
    summary_aggs.append(F.max("longest_streak").alias("max_longest_streak"))
    return count_streak_buckets(streaks, *summary_aggs, edges=edges)


def _get_completed_days(activity: DataFrame, end_date: date) -> DataFrame:
    """Return one ``user_id, slot`` row per date with a completed check-in, partitioned by user.

    ``slot`` is the date in days since the epoch. Only bitmap blocks are shuffled, and each user's
    window partition has one row per date rather than per check-in.
    """
    completed = filter_by_status(activity, COMPLETED_OUTCOMES).filter(
        F.col("activity_date") <= end_date
    )
    day_blocks = presence.build_bitmap_blocks(completed, F.unix_date("activity_date"))
    return presence.explode_set_slots(day_blocks.repartition("user_id"))


def find_streak_runs(activity: DataFrame, end_date: date) -> DataFrame:
    """Return ``user_id, first_date, last_date, length`` for each streak through ``end_date``."""
    # Gaps and islands: date minus row number is constant across consecutive dates.
    run_id = F.col("slot") - F.row_number().over(
        Window.partitionBy("user_id").orderBy("slot")
    )
    return (
        _get_completed_days(activity, end_date)
        .withColumn("run", run_id)
        .groupBy("user_id", "run")
        .agg(
            F.date_from_unix_date(F.min("slot")).alias("first_date"),
            F.date_from_unix_date(F.max("slot")).alias("last_date"),
            F.count("*").alias("length"),
        )
        .drop("run")
    )


def compute_streaks(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Compute per-user streaks from the log. A streak is current if it ends yesterday or today."""
    today = as_of.date()
    is_current = F.max("last_date") >= today - timedelta(days=1)
    return (
        find_streak_runs(activity, today)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("streak_count"),
            F.max("length").alias("longest_streak"),
            F.when(is_current, F.max_by("length", "last_date"))
            .otherwise(0)
            .alias("current_streak"),
            F.max("last_date").alias("last_date"),
        )
    )


def reconcile_streaks(
    streaks: DataFrame, activity: DataFrame, as_of: datetime
) -> DataFrame:
    """Count users by how the app's current-streak counter compares with the log-derived streak.

    ``mean_gap`` is the average of the counter minus the derived streak, in days. Users with no
    completed check-ins have a derived streak of 0.
    """
    counters = streaks.select("user_id", F.col("current_streak").alias("counter"))
    joined = counters.join(compute_streaks(activity, as_of), "user_id", "full")
    gap = F.col("counter").cast("double") - F.zeroifnull("current_streak")
    match_status = (
        F.when(gap.isNull(), "no_counter")
        .when(gap > 0, "counter_ahead")
        .when(gap < 0, "counter_behind")
        .otherwise("agree")
    )
    return joined.groupBy(match_status.alias("verdict")).agg(
        F.count("*").alias("users"), F.avg(gap).alias("mean_gap")
    )


def simulate_streak_grace_periods(
    activity: DataFrame,
    as_of: datetime,
    grace_periods: Sequence[int] = (0, 1, 2, 3),
    thresholds: Sequence[int] = (7, 30),
) -> DataFrame:
    """Count users who would have a streak today if ``grace`` consecutive missed days were allowed.

    Only dates with a completed check-in count towards the streak length.
    """
    day, grace = F.col("slot"), F.col("grace")
    recency_window = Window.partitionBy("user_id").orderBy(day.desc())
    next_completed_day = F.coalesce(
        F.lag(day).over(recency_window), F.unix_date(F.lit(as_of.date()))
    )
    gaps = _get_completed_days(activity, as_of.date()).select(
        "user_id",
        (next_completed_day - day - 1).alias("missed_after"),
        (F.row_number().over(recency_window) - 1).alias("later_dates"),
    )
    # The current streak covers the dates after the latest break, or all dates if there is no break.
    days_since_break = F.min(
        F.when(F.col("missed_after") > grace, F.col("later_dates"))
    )
    streak_lengths = (
        gaps.withColumn("grace", F.explode(F.lit(list(grace_periods))))
        .groupBy("user_id", "grace")
        .agg(F.coalesce(days_since_break, F.count("*")).alias("length"))
    )
    length = F.col("length")
    counts = streak_lengths.groupBy("grace").agg(
        F.count_if(length > 0).alias("on_streak"),
        *(F.count_if(length >= days).alias(f"streak_ge{days}") for days in thresholds),
    )
    return densify(counts, create_key_grid(activity.sparkSession, grace=grace_periods))


def count_resumed_streaks(
    activity: DataFrame,
    as_of: datetime,
    grace_days: int = 7,
    edges: Sequence[int] = STREAK_BUCKET_EDGES[1:],
) -> DataFrame:
    """Count broken streaks, and those resumed within ``grace_days`` missed days, per length bucket.

    Only streaks whose grace period had expired by yesterday are counted.
    """
    yesterday = as_of.date() - timedelta(days=1)
    next_start = F.lead("first_date").over(
        Window.partitionBy("user_id").orderBy("first_date")
    )
    broken_streaks = (
        find_streak_runs(activity, yesterday)
        .withColumn("resumed", F.datediff(next_start, "last_date") <= grace_days + 1)
        .filter(F.col("last_date") <= yesterday - timedelta(days=grace_days + 1))
    )
    conditions = build_bucket_conditions("length", edges)
    wide = broken_streaks.agg(
        *(
            F.struct(
                F.count_if(cond).alias("broken"),
                F.count_if(cond & F.col("resumed")).alias("resumed"),
            ).alias(label)
            for label, cond in conditions.items()
        )
    )
    counts = unpivot_buckets(wide, list(conditions), value="counts").select(
        "label", "counts.*"
    )
    return counts.withColumn("pct", percent("resumed", "broken"))


def compute_streaks_from_dates(dates: Column) -> Column:
    """Reduce an array of distinct dates to a ``last_date, last_streak, longest_streak`` struct."""

    def build_state(
        last_date: Column, last_streak: Column, longest_streak: Column
    ) -> Column:
        return F.struct(
            last_date.cast("date").alias("last_date"),
            last_streak.cast("long").alias("last_streak"),
            longest_streak.cast("long").alias("longest_streak"),
        )

    def update_state(acc: Column, day: Column) -> Column:
        is_consecutive = F.datediff(day, acc["last_date"]) == 1
        length = F.when(is_consecutive, acc["last_streak"] + 1).otherwise(1)
        return build_state(day, length, F.greatest(acc["longest_streak"], length))

    return F.aggregate(
        F.sort_array(dates), build_state(F.lit(None), F.lit(0), F.lit(0)), update_state
    )


def project_streaks(users: DataFrame, today: Column) -> DataFrame:
    """Project each user's streaks as of today and each future date in their completed ``dates``.

    This lets scheduled check-ins take effect without another update. ``known`` is the number of
    dates; it never decreases, so it serves as a version number for the user's rows.
    """
    future_dates = F.filter("dates", lambda day: day > today)
    horizons = users.withColumn(
        "horizon", F.explode(F.array_prepend(future_dates, today))
    )
    streaks = compute_streaks_from_dates(
        F.filter("dates", lambda day: day <= F.col("horizon"))
    )
    projections = horizons.select(
        "user_id", F.size("dates").alias("known"), F.inline(F.array(streaks))
    )
    return projections.dropna(subset="last_date")


def newest_outlooks(projections: DataFrame) -> DataFrame:
    """Return each user's distinct ``project_streaks`` rows with the highest ``known`` version."""
    version_rank = F.rank().over(Window.partitionBy("user_id").orderBy(F.desc("known")))
    return (
        projections.withColumn("recency", version_rank)
        .filter("recency = 1")
        .drop("recency")
        .distinct()
    )


def get_streaks_as_of(projections: DataFrame, today: date) -> DataFrame:
    """Return one streak row per user as of ``today``, which must not precede the last update."""
    effective = projections.filter(F.col("last_date") <= today)
    latest = F.max(
        F.struct("known", "last_date", "last_streak", "longest_streak")
    ).alias("newest")
    return (
        effective.groupBy("user_id")
        .agg(latest)
        .select("user_id", "newest.*")
        .drop("known")
    )
