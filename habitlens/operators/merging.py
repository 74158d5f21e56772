"""Strategies for merging new results into existing ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.functions.columns import or_default


def merge_max(history: DataFrame, updates: DataFrame, key: str = "day") -> DataFrame:
    """Merge by key, taking the maximum of each non-key column in ``updates``. Idempotent."""
    max_aggs = (F.max(name).alias(name) for name in updates.columns if name != key)
    return (
        history.unionByName(updates, allowMissingColumns=True)
        .groupBy(key)
        .agg(*max_aggs)
    )


def merge_sum(totals: DataFrame, increments: DataFrame, key: str) -> DataFrame:
    """Merge by key, summing each non-key column. Not idempotent: apply each batch only once."""
    sum_aggs = (F.sum(name).alias(name) for name in increments.columns if name != key)
    return totals.unionByName(increments).groupBy(key).agg(*sum_aggs)


def carry_forward(
    previous: DataFrame, fresh: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``fresh`` into ``previous`` on ``keys``, which are expected to be non-null."""
    return previous.join(fresh.select(*keys), list(keys), "left_anti").unionByName(
        fresh
    )


def carry_forward_fields(
    previous: DataFrame,
    fresh: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, Any],
) -> DataFrame:
    """Left-join the manually maintained columns of ``previous`` onto ``fresh`` by ``keys``.

    Null or zero values in ``previous`` are replaced by their defaults. Unmatched keys get nulls.
    """
    manual_cols = (
        or_default(F.nullifzero(name), default).alias(name)
        for name, default in defaults.items()
    )
    return fresh.join(previous.select(*keys, *manual_cols), list(keys), "left")
