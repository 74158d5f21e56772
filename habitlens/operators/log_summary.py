"""Dashboard aggregates computed in two passes over the check-in log.

The first pass produces one row per user, with a bitmap for each type of activity. The second
counts recent rows. Each method returns the same result as the operator of the same name.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.domain import COMPLETED_OUTCOMES
from habitlens.execution import run_concurrently
from habitlens.functions.dates import Days, timestamp_literal, start_of_day
from habitlens.operators import engagement, kpis, retention
from habitlens.operators.engagement import (
    DAILY_DAYS,
    MONTH_DAYS,
    QUALITY_DAYS,
    STICKINESS_POINTS,
)
from habitlens.operators.filters import CREATED_DAY, drop_null_users
from habitlens.operators.presence import Bitmap
from habitlens.storage.workspace import materialize

# The bitmaps end today and cover the longest lookback of any dashboard section.
_DATES = 1 + max(
    DAILY_DAYS, 7 * STICKINESS_POINTS + MONTH_DAYS, 7 * retention.COHORT_WEEKS + 6
)
_WRITTEN, _DATED, _RETURNED = (
    Bitmap(name, _DATES) for name in ("written", "dated", "returned")
)


@dataclass(frozen=True)
class LogSummary:
    """Pre-aggregated check-in log.

    ``actors`` is the output of ``kpis.summarize_user_activity`` plus the activity bitmaps.
    ``tallies`` holds check-in counts in column ``n``.
    """

    actors: DataFrame
    tallies: DataFrame
    as_of: datetime
    dates: Days

    def daily_activity(self) -> DataFrame:
        days = Days.before(self.as_of, DAILY_DAYS)
        users = self._count_active(_WRITTEN, days, dau=1)
        checkins = self.tallies.groupBy("day").agg(F.sum("n").alias("checkins"))
        return users.join(checkins, "day")

    def outcome_distribution(self) -> DataFrame:
        return engagement.rank_outcomes(self.tallies.filter("written_this_month"))

    def category_quality(self) -> DataFrame:
        return engagement.compute_status_breakdown(
            self.tallies.filter("dated_this_month")
        )

    def stickiness_series(self) -> DataFrame:
        anchors = Days.before(self.as_of, STICKINESS_POINTS, step=7)
        counts = self._count_active(_DATED, anchors, dau=1, mau=MONTH_DAYS)
        return engagement.with_stickiness(counts).withColumnRenamed("day", "week_end")

    def cohort_retention(self, users: DataFrame) -> DataFrame:
        week_starts = Days.complete_weeks(self.as_of, retention.COHORT_WEEKS)
        return_blocks = _RETURNED.as_blocks(
            self.actors, F.unix_date(F.lit(self.dates.first))
        )
        flags = retention.flag_bands_from_blocks(
            retention.filter_signups_by_week(users, week_starts), return_blocks
        )
        return retention.compute_cohort_rates(flags, self.as_of)

    def _count_active(self, bitmap: Bitmap, anchors: Days, **windows: int) -> DataFrame:
        return engagement.count_active_users_from_bitmaps(
            drop_null_users(self.actors), bitmap, self.dates, anchors, windows
        )


def compact_log(
    activity: DataFrame, user_days: DataFrame, high_watermark: int, as_of: datetime
) -> DataFrame:
    """Replace old check-ins with rows from ``user_days`` without changing the resulting metrics.

    A check-in whose write time and event date precede every window only affects activation.
    ``user_days`` already captures that for log IDs up to ``high_watermark``, so those rows are
    not read.
    """
    cutoff = Days.ending(as_of.date(), _DATES).first
    log_id = F.col("log_id")
    is_required = (
        (F.col("activity_date") >= cutoff) | (log_id > high_watermark) | log_id.isNull()
    )
    if CREATED_DAY in activity.columns:
        # Separate filters allow partition pruning and row group skipping; an OR prevents both.
        day = F.col(CREATED_DAY)
        recent = activity.filter((day >= cutoff) | day.isNull())
        old = activity.filter(day < cutoff)
        retained = recent.unionByName(old.filter(is_required))
    else:
        created_at = F.col("created_at")
        recent = (
            created_at >= timestamp_literal(start_of_day(cutoff))
        ) | created_at.isNull()
        retained = activity.filter(recent | is_required)
    historical_users = user_days.filter(F.col("day") < cutoff).select("user_id")
    return retained.unionByName(historical_users, allowMissingColumns=True)


def summarize_log(activity: DataFrame, as_of: datetime) -> LogSummary:
    """Run both aggregations concurrently and materialize the results in the shared directory."""
    dates = Days.ending(as_of.date(), _DATES)

    def is_written_within(days: int) -> Column:
        return F.col("created_at") >= timestamp_literal(as_of - timedelta(days=days))

    write_day = engagement.tracked_day(as_of)
    event_slot = dates.offset("activity_date")
    user_summary = kpis.summarize_user_activity(
        activity,
        as_of,
        *_WRITTEN.of(dates.offset(write_day)),
        *_DATED.of(event_slot),
        *_RETURNED.of(F.when(F.col("status").isin(*COMPLETED_OUTCOMES), event_slot)),
    )
    dated_this_month = Days.ending(as_of.date(), QUALITY_DAYS).spans("activity_date")
    grouped_checkins = activity.filter(
        is_written_within(DAILY_DAYS) | dated_this_month
    ).groupBy(
        write_day.alias("day"),
        is_written_within(MONTH_DAYS).alias("written_this_month"),
        dated_this_month.alias("dated_this_month"),
        "status",
        "category",
    )
    results = run_concurrently(
        activity.sparkSession,
        partial(materialize, user_summary, "actors"),
        partial(materialize, grouped_checkins.agg(F.count("*").alias("n")), "tallies"),
    )
    return LogSummary(*results, as_of, dates)
