"""Active user and check-in quality metrics.

A check-in has a write time (``created_at``) and an event date (``activity_date``). Daily activity
and outcomes use the write time; stickiness and category quality use the event date. Event dates
may be in the future, so window bounds come from the calendar, never from the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.domain import CATEGORIES, GRADED_OUTCOMES, OUTCOME_LABELS
from habitlens.functions.dates import Days, day_of, timestamp_literal, start_of_day
from habitlens.functions.ratios import percent, ratio
from habitlens.operators.filters import (
    filter_date_window,
    filter_time_window,
    drop_null_users,
)
from habitlens.operators.joins import densify, create_key_grid
from habitlens.operators.ordering import order_by_list, add_row_numbers
from habitlens.operators.presence import Bitmap
from habitlens.operators.shaping import with_display_label, with_pct_of_total

# Dashboard window lengths in days, and the number of weekly points in the stickiness series.
DAILY_DAYS = 90
MONTH_DAYS = 30
QUALITY_DAYS = 31
STICKINESS_POINTS = 8


def count_by_write_day(activity: DataFrame) -> DataFrame:
    """Count distinct users (``dau``) and rows (``checkins``) per write date."""
    return activity.groupBy(day_of("created_at").alias("day")).agg(
        F.count_distinct("user_id").alias("dau"), F.count("*").alias("checkins")
    )


def daily_activity(
    activity: DataFrame, as_of: datetime, days: int = DAILY_DAYS
) -> DataFrame:
    """Count daily users and check-ins from ``days`` days before ``as_of`` to the start of today.

    The first day is therefore partial. Days with no rows are omitted.
    """
    start = as_of - timedelta(days=days)
    end = start_of_day(as_of.date())
    return count_by_write_day(filter_time_window(activity, "created_at", start, end))


def tracked_day(as_of: datetime) -> Column:
    """Return a row's write date, or null if it is outside the ``daily_activity`` window."""
    start = as_of - timedelta(days=DAILY_DAYS)
    end = start_of_day(as_of.date())
    created_at = F.col("created_at")
    return F.when(
        (created_at >= timestamp_literal(start))
        & (created_at < timestamp_literal(end)),
        day_of(created_at),
    )


def _build_user_date_bitmaps(
    activity: DataFrame, dates: Days
) -> tuple[DataFrame, Bitmap]:
    """Return one row per user active within ``dates``, and the bitmap of their active dates."""
    bitmap = Bitmap("seen", len(dates))
    in_range = drop_null_users(activity).filter(dates.spans("activity_date"))
    return (
        in_range.groupBy("user_id").agg(*bitmap.of(dates.offset("activity_date"))),
        bitmap,
    )


def count_trailing_active_users(
    activity: DataFrame, anchors: Days, windows: Mapping[str, int]
) -> DataFrame:
    """Count exact distinct users in the trailing date windows ending on each anchor ``day``.

    ``windows`` maps output column names to window lengths. Regardless of the number of anchors
    and windows, the log is scanned once and shuffled as one narrow row per user per task.
    """
    dates = anchors.with_lookback(max(windows.values()))
    return count_active_users_from_bitmaps(
        *_build_user_date_bitmaps(activity, dates), dates, anchors, windows
    )


def count_active_users_from_bitmaps(
    user_bitmaps: DataFrame,
    bitmap: Bitmap,
    dates: Days,
    anchors: Days,
    windows: Mapping[str, int],
) -> DataFrame:
    """Compute ``count_trailing_active_users`` from per-user bitmaps covering ``dates``."""
    slot = dates.offset("day")
    window_aggs = (
        F.count_if(bitmap.any_between(slot - (length - 1), slot)).alias(name)
        for name, length in windows.items()
    )
    counts = (
        user_bitmaps.withColumn("day", F.explode(anchors.as_array()))
        .groupBy("day")
        .agg(*window_aggs)
    )
    return densify(counts, create_key_grid(user_bitmaps.sparkSession, day=anchors))


def with_stickiness(counts: DataFrame) -> DataFrame:
    """Add the ratio of ``dau`` to ``mau``."""
    return counts.withColumn("dau_mau", ratio("dau", "mau", 3))


def stickiness(
    activity: DataFrame, as_of: datetime, days: int = MONTH_DAYS
) -> DataFrame:
    """Return one row with yesterday's DAU/MAU, where MAU covers ``days`` days ending yesterday."""
    user_bitmaps, bitmap = _build_user_date_bitmaps(activity, Days.before(as_of, days))
    active_yesterday = bitmap.has(F.lit(days - 1))
    counts = user_bitmaps.agg(
        F.count_if(active_yesterday).alias("dau"), F.count("*").alias("mau")
    )
    return with_stickiness(counts)


def stickiness_series(
    activity: DataFrame,
    as_of: datetime,
    points: int = STICKINESS_POINTS,
    step: int = 7,
    days: int = MONTH_DAYS,
) -> DataFrame:
    """Return exactly ``points`` rows of stickiness, ``step`` days apart and ending yesterday."""
    anchors = Days.before(as_of, points, step)
    counts = count_trailing_active_users(activity, anchors, {"dau": 1, "mau": days})
    return with_stickiness(counts).withColumnRenamed("day", "week_end")


def rolling_active_users(
    activity: DataFrame, as_of: datetime, days: int = 90
) -> DataFrame:
    """Compute DAU, WAU, MAU and stickiness for each of the last ``days`` days."""
    windows = {"dau": 1, "wau": 7, "mau": 30}
    return with_stickiness(
        count_trailing_active_users(activity, Days.before(as_of, days), windows)
    )


def build_active_days_histogram(
    activity: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Count users by number of active days in the last ``days`` days.

    ``at_least_pct`` is the percentage of users who were active on at least that many days.
    """
    user_bitmaps, bitmap = _build_user_date_bitmaps(activity, Days.before(as_of, days))
    counts = user_bitmaps.groupBy(bitmap.count().alias("active_days")).agg(
        F.count("*").alias("users")
    )
    histogram = densify(
        counts, create_key_grid(activity.sparkSession, active_days=range(1, days + 1))
    )
    running_window = Window.orderBy(F.desc("active_days"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    users = F.sum("users")
    return histogram.withColumn(
        "at_least_pct", percent(users.over(running_window), users.over(total_window))
    )


def outcome_distribution(
    activity: DataFrame,
    as_of: datetime,
    days: int = MONTH_DAYS,
    labels: Mapping[str, str] = OUTCOME_LABELS,
) -> DataFrame:
    """Count check-ins written in the last ``days`` days by status, ranked by descending count.

    Null statuses form their own group.
    """
    recent = filter_time_window(activity, "created_at", as_of - timedelta(days=days))
    return rank_outcomes(recent.withColumn("n", F.lit(1)), labels)


def rank_outcomes(
    counts: DataFrame, labels: Mapping[str, str] = OUTCOME_LABELS
) -> DataFrame:
    """Compute ``outcome_distribution`` from pre-aggregated check-in counts in column ``n``."""
    shares = with_pct_of_total(counts.groupBy("status").agg(F.sum("n").alias("n")))
    labelled = with_display_label(shares, "status", labels).select(
        "status", "label", "n", "pct"
    )
    return add_row_numbers(labelled, "n", descending=True, ties=["status"])


def category_quality(
    activity: DataFrame,
    as_of: datetime,
    days: int = QUALITY_DAYS,
    statuses: Sequence[str] = GRADED_OUTCOMES,
    order: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Compute the status breakdown per category over the ``days`` days ending today.

    ``total`` includes every status, so the percentages for ``statuses`` may not sum to 100.
    """
    recent = filter_date_window(activity, "activity_date", as_of, days)
    return compute_status_breakdown(recent.withColumn("n", F.lit(1)), statuses, order)


def compute_status_breakdown(
    counts: DataFrame,
    statuses: Sequence[str] = GRADED_OUTCOMES,
    order: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Compute ``category_quality`` from pre-aggregated check-in counts in column ``n``."""
    total = F.sum("n")

    def status_pct(status: str) -> Column:
        status_count = F.when(F.col("status") == status, F.col("n")).otherwise(0)
        return percent(F.sum(status_count), total).alias(f"{status}_pct")

    breakdown = counts.groupBy("category").agg(
        total.alias("total"), *map(status_pct, statuses)
    )
    return order_by_list(breakdown, "category", order)


def reconcile_clocks(activity: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """Count daily users by write date, event date and both, plus backfilled and scheduled rows."""
    dates = Days.before(as_of, days)
    created_at = F.col("created_at")
    event_date = F.col("activity_date")
    write_date = day_of(created_at)
    write_bitmap = Bitmap("written", days)
    event_bitmap = Bitmap("dated", days)

    written_in_range = (created_at >= timestamp_literal(dates.start)) & (
        created_at < timestamp_literal(dates.end)
    )
    # Grouping sets compute the per-user bitmaps and the per-date counts in a single pass.
    aggregated = (
        activity.filter(written_in_range | dates.spans(event_date))
        .groupingSets([["user_id"], [event_date]], "user_id", event_date)
        .agg(
            *write_bitmap.of(dates.offset(write_date)),
            *event_bitmap.of(dates.offset(event_date)),
            F.count_if(write_date > event_date).alias("backfilled"),
            F.count_if(write_date < event_date).alias("scheduled"),
        )
    )
    is_user_row = F.col("user_id").isNotNull()
    day = F.explode(
        F.when(is_user_row, dates.as_array()).otherwise(F.array(event_date))
    )
    by_write, by_date = (
        is_user_row & bitmap.has(dates.offset("day"))
        for bitmap in (write_bitmap, event_bitmap)
    )
    mismatch_cols = ("backfilled", "scheduled")
    counts = (
        aggregated.withColumn("day", day)
        .groupBy("day")
        .agg(
            F.count_if(by_write).alias("by_write"),
            F.count_if(by_date).alias("by_date"),
            F.count_if(by_write & by_date).alias("in_both"),
            *(
                F.sum(F.when(~is_user_row, F.col(name))).alias(name)
                for name in mismatch_cols
            ),
        )
    )
    return densify(counts, create_key_grid(activity.sparkSession, day=dates))
