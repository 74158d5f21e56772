"""Ranking and top-k helpers. Ties are always broken, so results never depend on partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.functions.columns import ColumnOrName, position_in


def _sort_order(
    by: ColumnOrName, descending: bool, ties: Sequence[str]
) -> list[Column]:
    primary_sort = F.desc_nulls_last(by) if descending else F.asc_nulls_last(by)
    return [primary_sort, *map(F.asc_nulls_last, ties)]


def add_row_numbers(
    report: DataFrame,
    by: ColumnOrName,
    descending: bool = False,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number ``ord`` to a final report, sorting nulls last.

    The window runs in a single partition; use ``top_k`` instead for results of unbounded size.
    """
    rank = F.row_number().over(Window.orderBy(*_sort_order(by, descending, ties)))
    return report.select(rank.alias("ord"), "*")


def order_by_list(report: DataFrame, col: str, order: Sequence[Any]) -> DataFrame:
    """Number rows by the position of ``col`` in ``order``. Unlisted values come last, sorted."""
    return add_row_numbers(report, position_in(col, order), ties=[col])


def top_k(df: DataFrame, by: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows by ``by``, with row numbers. Each task emits at most ``k`` rows."""
    top_rows = df.orderBy(*_sort_order(by, True, ties)).limit(k)
    return add_row_numbers(top_rows, by, descending=True, ties=ties)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int = 1
) -> DataFrame:
    """Return the first ``k`` rows of each group, with row number ``ord``.

    Spark also applies the rank limit before the shuffle, so even a very large group shuffles at
    most ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("ord", rank).filter(F.col("ord") <= k)


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_width: int = 4096,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of an integer column per group.

    Each percentile is the value at rank ``ceil(n * percentile / 100)`` among a group's ``n``
    values. A histogram locates the bucket containing each rank, and only that bucket is searched.
    Regardless of group size, a window partition holds at most one row per bucket, or one row per
    distinct value in a single bucket.
    """
    counts = df.dropna(subset=value_col).groupBy(*keys, value_col).count()
    counts = counts.withColumn("band", F.floor(F.col(value_col) / bucket_width))
    group_window = Window.partitionBy(*keys)
    size_sum = F.sum("size")
    rank = F.call_function("div", F.col("total") * F.col("percent") + 99, F.lit(100))
    target_buckets = (
        counts.groupBy(*keys, "band")
        .agg(F.sum("count").alias("size"))
        .withColumn("total", size_sum.over(group_window))
        .withColumn(
            "before", size_sum.over(group_window.orderBy("band")) - F.col("size")
        )
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("rank", rank - F.col("before"))
        .filter(F.col("rank").between(1, F.col("size")))
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "percent").orderBy(value_col)
    )
    candidates = counts.join(target_buckets, [*keys, "band"]).withColumn(
        "reached", running_count >= F.col("rank")
    )
    percentile_aggs = (
        F.min(F.when(F.col("percent") == percentile, F.col(value_col))).alias(name)
        for name, percentile in percentiles.items()
    )
    return candidates.filter("reached").groupBy(*keys).agg(*percentile_aggs)


def peak_aggregates(value_col: str) -> list[Column]:
    """Return aggregates for a daily series' maximum value and the earliest day it occurs."""
    peak_day = F.max_by("day", F.struct(value_col, -F.unix_date("day")))
    return [peak_day.alias("peak_day"), F.max(value_col).alias("peak_value")]


def latest_aggregates(value_col: str) -> list[Column]:
    """Return aggregates for a daily series' latest day and its value."""
    return [
        F.max("day").alias("latest_day"),
        F.max_by(value_col, "day").alias("latest_value"),
    ]


def get_peak_point(series: DataFrame, value_col: str) -> DataFrame:
    """Return one row with the peak day and value of a daily series."""
    return series.agg(*peak_aggregates(value_col))


def get_latest_point(
    series: DataFrame, value_col: str, fallback: Column | None = None
) -> DataFrame:
    """Return one row with the latest day and value, using ``fallback`` if there is no value."""
    point = series.agg(*latest_aggregates(value_col))
    if fallback is None:
        return point
    return point.withColumn("latest_value", F.coalesce("latest_value", fallback))
