"""Display labels, bucketing and percentages for aggregated results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.functions.columns import lookup, position_in
from habitlens.functions.ratios import percent


def with_display_label(df: DataFrame, col: str, labels: Mapping[str, str]) -> DataFrame:
    """Add a display ``label`` for each code. Unmapped codes and nulls pass through unchanged."""
    return df.withColumn("label", F.coalesce(lookup(col, labels), col))


def build_bucket_conditions(col: str, lower_bounds: Sequence[int]) -> dict[str, Column]:
    """Map bucket labels (``0``, ``1-2``, ``60+``) to conditions, given ascending lower bounds."""
    value = F.col(col)
    bounded_buckets = {
        f"{low}" if next_low == low + 1 else f"{low}-{next_low - 1}": value.between(
            low, next_low - 1
        )
        for low, next_low in pairwise(lower_bounds)
    }
    return bounded_buckets | {f"{lower_bounds[-1]}+": value >= lower_bounds[-1]}


def unpivot_buckets(
    wide_df: DataFrame, labels: Sequence[str], value: str = "users"
) -> DataFrame:
    """Unpivot bucket columns into ``ord, label`` rows, keeping other columns as identifiers."""
    id_cols = [name for name in wide_df.columns if name not in labels]
    long_df = wide_df.unpivot(id_cols, list(labels), "label", value)
    return long_df.select(
        position_in("label", labels).alias("ord"), "label", value, *id_cols
    )


def with_pct_of_total(
    counts: DataFrame, col: str = "n", decimals: int = 2
) -> DataFrame:
    """Add ``pct``, each group's percentage of the total.

    The total is a scalar subquery over the same shuffle, which avoids moving all groups to a
    single partition.
    """
    return counts.withColumn(
        "pct", percent(col, counts.agg(F.sum(col)).scalar(), decimals)
    )
