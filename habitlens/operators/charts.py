"""Dashboard chart data, derived from daily series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitlens.domain import PROVIDERS
from habitlens.functions.columns import position_in
from habitlens.functions.dates import Days
from habitlens.operators.joins import densify, create_key_grid, union_by_name
from habitlens.operators.ordering import latest_aggregates, peak_aggregates


def as_series(daily: DataFrame) -> DataFrame:
    """Unpivot a daily table with one column per series into ``day, series, n`` rows."""
    return daily.unpivot("day", None, "series", "n")


def build_stacked_series(
    daily: DataFrame, series_order: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Unpivot the given columns into stacked chart layers, with a cumulative sum within each day."""
    layers = as_series(daily.select("day", *series_order)).select(
        "day", "series", position_in("series", series_order).alias("ord"), "n"
    )
    return layers.withColumn(
        "stacked", F.sum("n").over(Window.partitionBy("day").orderBy("ord"))
    )


def build_calendar_heatmap(
    series: Mapping[str, DataFrame], date_range: Days
) -> DataFrame:
    """Build calendar heatmap cells from named ``day, n`` series, with weeks starting on Sunday.

    ``intensity`` is relative to each series' maximum, even if that falls outside ``date_range``.
    """
    counts = union_by_name(
        *(daily.withColumn("series", F.lit(name)) for name, daily in series.items())
    )
    max_count = F.max("n").over(Window.partitionBy("series"))
    scaled = counts.withColumn(
        "intensity", F.when(max_count > 0, F.col("n") / max_count)
    )
    cells = densify(
        scaled,
        create_key_grid(counts.sparkSession, series=list(series), day=date_range),
    )
    weekday = F.dayofweek("day") - 1
    week_start = F.date_sub("day", weekday).alias("week_start")
    return cells.select(
        "series", "day", week_start, weekday.alias("weekday"), "n", "intensity"
    )


def get_peak_and_latest_points(*daily_tables: DataFrame) -> DataFrame:
    """Return the peak and latest data points of each series in the daily tables."""
    return (
        union_by_name(*map(as_series, daily_tables))
        .groupBy("series")
        .agg(*peak_aggregates("n"), *latest_aggregates("n"))
    )


def join_daily_tables(
    date_range: Days, daily_tables: Sequence[DataFrame], counts: Sequence[str]
) -> DataFrame:
    """Left-join daily tables to a date spine, filling nulls with 0 only in ``counts`` columns."""
    date_spine = create_key_grid(daily_tables[0].sparkSession, day=date_range)
    joined = reduce(
        lambda acc, daily: acc.join(daily, "day", "left"), daily_tables, date_spine
    )
    return joined.fillna(0, list(counts))
