"""Crash and app-not-responding (ANR) rates.

Later pulls revise earlier ones. The *current* reading for a metric and day is selected by latest
pull, then highest page ID, then lowest position, even if its value is null.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.domain import VITALS, VITALS_THRESHOLDS
from habitlens.functions.columns import lookup, or_default
from habitlens.functions.dates import day_of
from habitlens.functions.ratios import percent
from habitlens.operators.filters import filter_date_window


def _recency_key() -> Column:
    return F.struct("pulled_at", "page_id", (-F.col("pos")).alias("earliness"))


def get_latest_readings(
    readings: DataFrame, metrics: Mapping[str, str] = VITALS
) -> DataFrame:
    """Return the current ``rate`` per ``metric`` and ``day``, restricted to ``metrics``."""
    filtered = readings.filter(F.col("metric").isin(*metrics))
    return filtered.groupBy("metric", "day").agg(
        F.max_by("rate", _recency_key()).alias("rate")
    )


def build_vitals_series(
    readings: DataFrame, as_of: datetime, lag: int = 2, days: int = 28
) -> DataFrame:
    """Return the current readings for a window of ``days`` dates ending ``lag`` days ago.

    The lag gives the rates time to stabilize.
    """
    return get_latest_readings(filter_date_window(readings, "day", as_of, days, lag))


def threshold_breaches(
    series: DataFrame, thresholds: Mapping[str, float] = VITALS_THRESHOLDS
) -> DataFrame:
    """Add each metric's ``threshold`` and flag rates above it; the flag is null for a null rate."""
    with_threshold = series.withColumn("threshold", lookup("metric", thresholds))
    return with_threshold.withColumn("breached", F.col("rate") > F.col("threshold"))


def pivot_daily_rates(
    series: DataFrame, metrics: Mapping[str, str] = VITALS
) -> DataFrame:
    """Pivot to one row per day and one column per metric (e.g. ``crash_rate``), null if missing."""
    rate_cols = (
        F.max(F.when(F.col("metric") == metric, F.col("rate"))).alias(f"{name}_rate")
        for metric, name in metrics.items()
    )
    return series.groupBy("day").agg(*rate_cols)


def align_series(series: DataFrame, metrics: Mapping[str, str] = VITALS) -> DataFrame:
    """Pivot to one row per day with each metric's rate as a percentage."""
    pct_cols = (
        F.round(F.col(f"{name}_rate") * 100, 2).alias(f"{name}_pct")
        for name in metrics.values()
    )
    return pivot_daily_rates(series, metrics).select("day", *pct_cols)


def summarize_vitals_revisions(readings: DataFrame) -> DataFrame:
    """Summarize revision frequency and size by metric and reading ``age`` in days at pull time.

    This shows how many days of lag are needed before a rate is reliable. Identical readings are
    pre-aggregated, so only a few rows per day are compared with the current rate.
    """
    age = F.datediff(day_of("pulled_at"), "day").alias("age")
    versions = (
        readings.filter(F.col("metric").isin(*VITALS))
        .groupBy("metric", "day", age, "rate")
        .agg(F.count("*").alias("n"), F.max(_recency_key()).alias("recency"))
    )
    current_rate = F.max_by("rate", "recency").over(Window.partitionBy("metric", "day"))
    with_change = versions.withColumn(
        "change", F.round(F.abs(current_rate - F.col("rate")), 4)
    )
    counts = (
        with_change.dropna(subset="change")
        .groupBy("metric", "age")
        .agg(
            F.sum("n").alias("readings"),
            F.sum(F.when(F.col("change") > 0, F.col("n")).otherwise(0)).alias(
                "revised"
            ),
            F.max("change").alias("largest_change"),
        )
    )
    return counts.withColumn("revised_pct", percent("revised", "readings"))


def to_alert_evidence(
    readings: DataFrame, thresholds: Mapping[str, float] = VITALS_THRESHOLDS
) -> DataFrame:
    """Map readings to the alert state schema expected by ``merge_evidence``."""
    flagged = threshold_breaches(
        readings.filter(F.col("metric").isin(*thresholds)), thresholds
    )
    is_breached = or_default("breached", False)
    return flagged.select(
        "metric",
        "day",
        F.when(is_breached, F.col("pulled_at")).alias("first_pulled_at"),
        F.when(is_breached, F.col("rate")).alias("worst_rate"),
        is_breached.alias("still_breached"),
        _recency_key().alias("recency"),
    )


def merge_evidence(known: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge alert state into one row per metric and day, independent of arrival order.

    Days without a breach are retained because their reading may supersede a late-arriving breach.
    """
    return (
        known.unionByName(updates)
        .groupBy("metric", "day")
        .agg(
            F.min("first_pulled_at").alias("first_pulled_at"),
            F.max("worst_rate").alias("worst_rate"),
            F.max_by("still_breached", "recency").alias("still_breached"),
            F.max("recency").alias("recency"),
        )
    )


def select_alerts(alert_state: DataFrame) -> DataFrame:
    """Return the metrics and days for which any pull has reported a breach."""
    return alert_state.filter(F.col("first_pulled_at").isNotNull()).drop("recency")
