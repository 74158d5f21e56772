"""Join helpers for single-row results, fixed key grids, trailing windows and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.columns import or_default
from habitlens.functions.dates import Days

# Salt buckets are hash-partitioned, so balancing the load takes several buckets per partition.
_SALT_BUCKETS_PER_PARTITION = 8


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns."""
    return spark.range(1, numPartitions=1).select()


def create_key_grid(
    spark: SparkSession, **dimensions: Days | Sequence[Any]
) -> DataFrame:
    """Build a report's full key set: one column per dimension and one row per combination."""
    grid = create_single_row_df(spark)
    for name, values in dimensions.items():
        grid = grid.withColumn(name, F.explode(_as_array(values)))
    return grid


def _as_array(values: Days | Sequence[Any]) -> Column:
    if isinstance(values, Days):
        return values.as_array()
    if isinstance(values, range):
        return F.sequence(F.lit(values[0]), F.lit(values[-1]), F.lit(values.step))
    return F.lit(list(values))


def densify(
    counts: DataFrame, keys: DataFrame, zeros: Sequence[str] | None = None
) -> DataFrame:
    """Left-join ``counts`` onto ``keys`` and zero-fill ``zeros`` (default: all measure columns)."""
    measures = [name for name in counts.columns if name not in keys.columns]
    filled = {
        name: or_default(name, 0) for name in (measures if zeros is None else zeros)
    }
    return keys.join(counts, keys.columns, "left").withColumns(filled)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def attach_scalars(df: DataFrame, *single_row_dfs: DataFrame) -> DataFrame:
    """Add the columns of single-row DataFrames to every row of ``df``.

    Uses scalar subqueries, which Spark runs concurrently and without a join.
    """
    subqueries = {
        f"_scalars_{index}": result.select(F.struct(*result.columns)).scalar()
        for index, result in enumerate(single_row_dfs)
    }
    return df.withColumns(subqueries).select(
        *df.columns, *(f"{name}.*" for name in subqueries)
    )


def combine_scalars(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row."""
    return attach_scalars(
        create_single_row_df(single_row_dfs[0].sparkSession), *single_row_dfs
    )


def join_trailing_anchors(
    df: DataFrame, col: str, anchors: Days, days: int = 30
) -> DataFrame:
    """Pair each row with every ``anchor`` whose trailing ``days``-day window contains its date.

    Anchors are computed from the date, so this range join needs neither a shuffle nor a nested
    loop. Each input row fans out to up to ``days / step`` rows, so aggregate by date first.
    """
    offset = anchors.offset(col)
    first = F.greatest(F.ceil(offset / anchors.step), F.lit(0)).cast("int")
    last = F.least(
        F.floor((offset + days - 1) / anchors.step), F.lit(len(anchors) - 1)
    ).cast("int")
    in_range = df.filter(anchors.with_lookback(days).spans(col) & (first <= last))
    exploded = in_range.withColumn("anchor", F.explode(F.sequence(first, last)))
    anchor = F.date_add(F.lit(anchors.first), F.col("anchor") * anchors.step)
    return exploded.withColumn("anchor", anchor)


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left-join ``lookup`` onto ``facts``, salting hot join keys to mitigate skew.

    Rows of a hot key (including null) are hashed by ``row_id`` into a number of salt buckets
    proportional to the key's row count, and its lookup rows are replicated once per bucket. There
    are always fewer hot keys than total buckets, which bounds the broadcast at any data size.
    """
    partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_buckets = partitions * _SALT_BUCKETS_PER_PARTITION
    key_counts = facts.groupBy(F.col(key).alias("_hot_key")).count()
    bucket_count = F.ceil(
        F.col("count") / key_counts.agg(F.sum("count")).scalar() * total_buckets
    )
    hot_keys = key_counts.select("_hot_key", bucket_count.alias("_lanes")).filter(
        F.col("_lanes") > 1
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        joined = df.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return joined.select(*df.columns, or_default("_lanes", 1).alias("_lanes"))

    row_salt = F.pmod(F.xxhash64(row_id), F.col("_lanes"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    salted_facts = with_bucket_count(facts).select(
        *facts.columns, row_salt.alias("_lane")
    )
    replicated_lookup = with_bucket_count(lookup).select(
        *lookup.columns, all_salts.alias("_lane")
    )
    return salted_facts.join(replicated_lookup, [key, "_lane"], "left").drop("_lane")
