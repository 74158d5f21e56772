"""Low-cost approximate metrics from bounded-size sketches, where a small error is acceptable."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.domain import ANONYMOUS
from habitlens.functions.dates import Days, interval_of_days, seconds_between, week_of
from habitlens.operators.filters import filter_time_window, drop_null_users
from habitlens.operators.joins import densify, create_key_grid, join_trailing_anchors
from habitlens.operators.users import attach_identity

# HyperLogLog with 2^16 registers: at most 64 KiB per sketch, and a standard error of 0.4%.
LG_CONFIG_K = 16
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_user_sketches(
    activity: DataFrame, date_range: Days | None = None
) -> DataFrame:
    """Build an HLL ``sketch`` of active users per ``day``, shuffling sketches instead of ids."""
    day = F.col("activity_date")
    valid_activity = drop_null_users(activity).filter(
        day.isNotNull() if date_range is None else date_range.spans(day)
    )
    sketch = F.hll_sketch_agg("user_id", LG_CONFIG_K).alias("sketch")
    return valid_activity.groupBy(day.alias("day")).agg(sketch)


def merge_sketches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union the stored and incoming sketches into one sketch per day."""
    return (
        stored.unionByName(incoming)
        .groupBy("day")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def _estimate_cardinality(sketch: Column | str) -> Column:
    """Estimate the distinct user count of a sketch, independent of insertion order.

    The estimate of an unmerged sketch depends on its insertion history. A self-union leaves only
    the registers, which depend solely on the set of users.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_rolling_mau(
    sketches: DataFrame, date_range: Days, window: int = 30
) -> DataFrame:
    """Estimate DAU and rolling MAU for each day using only the daily sketches."""
    daily_estimates = sketches.withColumn("users", _estimate_cardinality("sketch"))
    anchor_day_users = F.when(F.col("day") == F.col("anchor"), F.col("users"))
    rolling_users = F.greatest(
        _estimate_cardinality(F.hll_union_agg("sketch")), F.max("users")
    )
    estimates = (
        join_trailing_anchors(daily_estimates, "day", date_range, window)
        .groupBy("anchor")
        .agg(F.max(anchor_day_users).alias("dau"), rolling_users.alias("mau"))
        .withColumnRenamed("anchor", "day")
    )
    return densify(estimates, create_key_grid(sketches.sparkSession, day=date_range))


def approx_weekly_overlap(sketches: DataFrame, week_starts: Days) -> DataFrame:
    """Estimate the union and intersection sizes of active users for each pair of weeks.

    Pairs are generated from the date range. The intersection is derived from the sketches using
    the inclusion-exclusion principle.
    """
    weekly_sketches = sketches.groupBy(week_of("day").alias("week")).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    later_weeks = F.sequence(
        F.date_add("week_a", 7), F.lit(week_starts.last), interval_of_days(7)
    )
    week_pairs = (
        create_key_grid(sketches.sparkSession, week_a=week_starts)
        .filter(F.col("week_a") < week_starts.last)
        .withColumn("week_b", F.explode(later_weeks))
        .join(weekly_sketches.toDF("week_a", "a"), "week_a", "left")
        .join(weekly_sketches.toDF("week_b", "b"), "week_b", "left")
    )
    count_a, count_b = (
        F.zeroifnull(_estimate_cardinality(side)) for side in ("a", "b")
    )
    union_estimate = _estimate_cardinality(F.hll_union("a", "b"))
    clamped_union = F.greatest(
        F.least(union_estimate, count_a + count_b), count_a, count_b
    )
    return week_pairs.select(
        "week_a",
        "week_b",
        clamped_union.alias("either_week"),
        (count_a + count_b - clamped_union).alias("both_weeks"),
    )


def approx_activation_delay(
    users: DataFrame,
    identities: DataFrame,
    activity: DataFrame,
    quantiles: Mapping[str, float] = DELAY_QUANTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of the seconds from signup to first check-in, per provider.

    Each percentile is an observed delay with a relative rank error of at most ``1 / accuracy``.
    The delay is clamped to zero for check-ins recorded before signup.
    """
    first_checkins = (
        filter_time_window(drop_null_users(activity), "created_at")
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.min("created_at").alias("first_at"))
    )
    activated_users = filter_time_window(users, "created_at").join(first_checkins, "id")
    delay = F.greatest(seconds_between("created_at", "first_at"), F.lit(0))
    summary = (
        attach_identity(activated_users, identities, ANONYMOUS)
        .groupBy("provider")
        .agg(
            F.count("*").alias("users"),
            F.percentile_approx(delay, list(quantiles.values()), accuracy).alias(
                "delays"
            ),
        )
    )
    quantile_cols = (
        F.col("delays")[position].alias(name) for position, name in enumerate(quantiles)
    )
    return summary.select("provider", "users", *quantile_cols)


def find_heavy_hitters(activity: DataFrame, share_denominator: int = 2000) -> DataFrame:
    """Find users with at least ``1 / share_denominator`` of all check-ins that have a user id.

    Counts are exact. A frequent-items sketch precise enough for such small shares is about as
    large as a task's partial counts, and all sketches would have to be merged in a single task.
    """
    counts = (
        drop_null_users(activity).groupBy("user_id").agg(F.count("*").alias("checkins"))
    )
    with_total = counts.withColumn("total", counts.agg(F.sum("checkins")).scalar())
    return with_total.filter(F.col("checkins") * share_denominator >= F.col("total"))
