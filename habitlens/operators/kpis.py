"""Current KPIs and their point-in-time values at earlier refreshes.

These metrics use write time (``created_at``), so MAU here differs from MAU in
``engagement.stickiness``, which uses the event date.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.functions.dates import Days, timestamp_literal, micros_since
from habitlens.functions.ratios import percent
from habitlens.operators.engagement import DAILY_DAYS, tracked_day
from habitlens.operators.filters import filter_time_window, drop_null_users
from habitlens.operators.joins import (
    densify,
    create_key_grid,
    combine_scalars,
    union_by_name,
)
from habitlens.operators.ordering import latest_aggregates
from habitlens.operators.presence import Bitmap
from habitlens.operators.users import filter_paid_subscriptions, with_provider

MONTH_DAYS = 30


def summarize_user_activity(
    activity: DataFrame, as_of: datetime, *extra_aggs: Column
) -> DataFrame:
    """Aggregate the log per ``user_id`` (including null) for usage totals and activation.

    ``extra_aggs`` are computed in the same pass.
    """
    created_at = F.col("created_at")
    return activity.groupBy("user_id").agg(
        F.count_if(created_at >= timestamp_literal(as_of - timedelta(hours=24))).alias(
            "checkins24"
        ),
        F.bool_or(
            created_at >= timestamp_literal(as_of - timedelta(days=MONTH_DAYS))
        ).alias("active30"),
        *extra_aggs,
    )


def compute_usage_totals(users: DataFrame, user_summary: DataFrame) -> DataFrame:
    """Return one row with ``app_opens``, ``activated``, ``checkins24`` and ``mau30``.

    ``user_summary`` is the output of ``summarize_user_activity``.
    """
    return _with_app_opens(users, user_summary.agg(*_usage_aggregates()))


def _usage_aggregates() -> list[Column]:
    return [
        F.count("user_id").alias("activated"),
        F.zeroifnull(F.sum("checkins24")).alias("checkins24"),
        F.count(F.when(F.col("active30"), F.col("user_id"))).alias("mau30"),
    ]


def _with_app_opens(users: DataFrame, *metrics: DataFrame) -> DataFrame:
    return combine_scalars(users.agg(F.count("*").alias("app_opens")), *metrics)


def kpi_totals(
    users: DataFrame,
    identities: DataFrame,
    user_summary: DataFrame,
    subscriptions: DataFrame,
) -> DataFrame:
    """Combine usage totals with counts of identities with a provider and of paid subscriptions.

    ``paying`` counts subscription rows, not distinct users.
    """
    return combine_scalars(
        compute_usage_totals(users, user_summary),
        with_provider(identities).agg(F.count("provider").alias("accounts")),
        filter_paid_subscriptions(subscriptions).agg(F.count("*").alias("paying")),
    ).select("app_opens", "accounts", "activated", "checkins24", "mau30", "paying")


def kpi_rates(
    totals: DataFrame, daily: DataFrame, previous_kpis: DataFrame
) -> DataFrame:
    """Return one row with the KPI rates, the latest DAU and the manually maintained rating."""
    daily_stats = daily.agg(
        *latest_aggregates("dau"), F.count("*").alias("days_tracked")
    )
    return _compute_rates(combine_scalars(totals, daily_stats, previous_kpis))


def compute_kpi_rates_from_log(
    users: DataFrame, activity: DataFrame, previous_kpis: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the KPI rates in one pass over the log, without precomputed totals or series.

    Equivalent to ``kpi_rates``. The latest DAU is the number of users whose last tracked
    day is the latest tracked day overall.
    """
    day = tracked_day(as_of)
    write_bitmap = Bitmap("written", DAILY_DAYS)
    slot = Days.before(as_of, DAILY_DAYS).offset(day)
    user_summary = summarize_user_activity(
        activity, as_of, F.max(day).alias("last_day"), *write_bitmap.of(slot)
    )
    by_last_day = user_summary.groupBy("last_day").agg(
        *_usage_aggregates(), *write_bitmap.merged()
    )
    metrics = by_last_day.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("activated", "mau30")),
        F.max_by("activated", "last_day").alias("latest_value"),
        *write_bitmap.merged(),
    ).withColumn("days_tracked", F.zeroifnull(write_bitmap.count()).cast("long"))
    return _compute_rates(_with_app_opens(users, metrics, previous_kpis))


def _compute_rates(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        percent("activated", "app_opens").alias("activation_pct"),
        (F.col("app_opens") - F.col("activated")).alias("leaked"),
        percent("mau30", "activated").alias("active30_pct"),
        percent("mau30", "app_opens").alias("mau_pct"),
        F.coalesce("latest_value", "previous_dau").alias("dau_latest"),
        "days_tracked",
        "rating",
        "reviews",
    )


def kpi_history(
    users: DataFrame, activity: DataFrame, days: Days, run_at: time
) -> DataFrame:
    """Compute point-in-time totals for a refresh at ``run_at`` on each of ``days``.

    All runs share the same passes over the data: each row is assigned to the first run that
    includes it, and each run's windows are expressed as ranges of run indices.
    """
    if days.step != 1:
        raise ValueError("the history of daily refreshes needs consecutive days")
    # Run 0 precedes every monthly window and covers all earlier history.
    runs = days.with_lookback(MONTH_DAYS + 1)
    run = F.col("run")
    first_run = F.col("first")
    last_run = F.col("last")
    bitmap = Bitmap("seen", len(runs))
    reported_runs = F.sequence(F.lit(MONTH_DAYS), F.lit(len(runs) - 1))

    checkins = _assign_refresh_runs(activity, runs, run_at)
    user_bitmaps = (
        drop_null_users(checkins)
        .groupBy("user_id")
        .agg(*bitmap.of(first_run, last_run))
    )
    activity_flags = user_bitmaps.withColumn("run", F.explode(reported_runs)).select(
        "run",
        bitmap.any_between(F.lit(0), run).cast("int").alias("activated"),
        bitmap.any_between(run - (MONTH_DAYS - 1), run).cast("int").alias("mau30"),
    )
    checkin_counts = (
        checkins.groupBy(first_run, last_run)
        .agg(F.count("*").alias("checkins24"))
        .select(F.explode(F.sequence(first_run, last_run)).alias("run"), "checkins24")
    )
    signups = _assign_refresh_runs(users, runs, run_at).select(
        F.greatest(first_run, F.lit(MONTH_DAYS)).alias("run"), F.lit(1).alias("signups")
    )
    measures = ["activated", "checkins24", "mau30"]
    counts = (
        union_by_name(activity_flags, checkin_counts, signups)
        .groupBy(F.date_add(F.lit(runs.first), run).alias("day"))
        .agg(*(F.sum(name).alias(name) for name in ("signups", *measures)))
    )
    history = densify(counts, create_key_grid(users.sparkSession, day=days)).select(
        "day",
        F.sum("signups").over(Window.orderBy("day")).alias("app_opens"),
        *measures,
    )
    return history.withColumn("activation_pct", percent("activated", "app_opens"))


def _assign_refresh_runs(df: DataFrame, runs: Days, run_at: time) -> DataFrame:
    """Add the indices of the ``first`` and ``last`` run whose 24-hour window contains each row.

    Rows written after the final run are dropped. Window bounds are inclusive, so the two indices
    differ for a row written exactly at a run time.
    """
    last_run_at = datetime.combine(runs.last, run_at)
    visible = filter_time_window(
        df, "created_at", end=last_run_at + timedelta.resolution
    )
    elapsed_micros = micros_since(datetime.combine(runs.first, run_at), "created_at")
    # Clamp older rows to half a day before run 0.
    elapsed_days = F.greatest(
        elapsed_micros / (timedelta(days=1) // timedelta.resolution), F.lit(-0.5)
    )
    return visible.withColumn("days_in", elapsed_days).withColumns(
        {
            "first": F.ceil("days_in").cast("int"),
            "last": F.floor("days_in").cast("int") + 1,
        }
    )
