"""Activity forecasts, extrapolated from small aggregates of the activity log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.functions.dates import Days, month_of
from habitlens.operators.engagement import count_by_write_day
from habitlens.operators.filters import filter_time_window, drop_null_users
from habitlens.operators.joins import densify, create_key_grid
from habitlens.operators.presence import Bitmap
from habitlens.operators.retention import compute_retention_by_age

# Maximum number of days since a user's last active date for each state.
RECENCY_STATES = {"active": 0, "lapsing": 6, "idle": 29}
STATES = (*RECENCY_STATES, "dormant")


def forecast_dau(
    activity: DataFrame, horizon: Days, lookback_weeks: int = 4, damping: float = 0.8
) -> DataFrame:
    """Forecast daily active users over ``horizon`` from the preceding weeks, alongside actuals.

    The level is the last week's mean. The trend is the change between the last two weeks, damped
    by a factor of ``damping`` per day. Day-of-week seasonality is applied at half weight, because
    a few weeks of history give only a noisy estimate.
    """
    date_range = Days(horizon.first - timedelta(weeks=lookback_weeks), horizon.last)
    counts = count_by_write_day(
        filter_time_window(activity, "created_at", date_range.start, date_range.end)
    )
    series = densify(
        counts.select("day", "dau"),
        create_key_grid(activity.sparkSession, day=date_range),
    )

    day_offset = horizon.offset("day")
    week = F.floor(day_offset / 7)
    historical_dau = F.when(day_offset < 0, F.col("dau"))
    global_window = Window.partitionBy()
    level = F.avg(F.when(week == -1, historical_dau)).over(global_window)
    slope = (level - F.avg(F.when(week == -2, historical_dau)).over(global_window)) / 7
    seasonal_ratio = F.try_divide(
        historical_dau, F.avg(historical_dau).over(Window.partitionBy(week))
    )
    fitted = series.withColumns(
        {"level": level, "slope": slope, "relative": seasonal_ratio}
    )

    # The last week's mean corresponds to its midpoint, four days before the horizon starts.
    damped_steps = damping * (1 - F.pow(F.lit(damping), day_offset + 4)) / (1 - damping)
    trend = F.greatest(F.col("level") + F.col("slope") * damped_steps, F.lit(0.0))
    seasonal_index = F.coalesce(
        F.avg("relative").over(Window.partitionBy(F.weekday("day"))), F.lit(1.0)
    )
    forecast = (trend * (1 + seasonal_index) / 2).alias("forecast")
    return fitted.select("day", F.col("dau").alias("actual"), forecast).filter(
        horizon.spans("day")
    )


def fit_retention_curve(
    users: DataFrame, activity: DataFrame, as_of: datetime
) -> DataFrame:
    """Fit the power law ``a * age^b`` to daily retention per signup month, and predict day 90.

    Uses log-log least squares over ages with nonzero retention. Requires at least two ``points``.
    """
    log_retention = F.log("share")
    log_age = F.log("age")
    is_constant = F.min("share") == F.max("share")
    slope = F.when(
        F.count("*") > 1,
        F.when(is_constant, 0.0).otherwise(F.regr_slope(log_retention, log_age)),
    )
    coefficients = (
        compute_retention_by_age(users, activity, as_of)
        .groupBy("month")
        .agg(
            F.count("*").cast("int").alias("points"),
            F.exp(F.avg(log_retention) - slope * F.avg(log_age)).alias("a"),
            slope.alias("b"),
        )
    )
    months = filter_time_window(users, "created_at").select(
        month_of("created_at").alias("month")
    )
    curves = densify(coefficients, months.distinct(), zeros=["points"])
    return curves.withColumn("day90", F.col("a") * F.pow(F.lit(90), "b"))


def count_state_transitions(
    activity: DataFrame, as_of: datetime, lookback_days: int = 28
) -> DataFrame:
    """Count day-over-day user state transitions in the ``lookback_days`` days ending yesterday.

    States are indices into ``STATES``; ``origin`` is null on a user's first day. ``now`` counts
    only the last day's transitions, so it sums to yesterday's user count in each ``state``.
    """
    date_range = Days.before(as_of, lookback_days)
    # Bit 0 represents all earlier history, and is far enough back to mean dormant on every date.
    bitmap_range = date_range.with_lookback(max(RECENCY_STATES.values()) + 3)
    bitmap = Bitmap("seen", len(bitmap_range))
    user_bitmaps = (
        drop_null_users(activity)
        .filter(F.col("activity_date") <= bitmap_range.last)
        .groupBy("user_id")
        .agg(*bitmap.of(F.greatest(bitmap_range.offset("activity_date"), F.lit(0))))
    )

    def state_at(day_offset: Column) -> Column:
        lookbacks = [*RECENCY_STATES.values(), len(bitmap_range)]
        active_flags = (
            bitmap.any_between(day_offset - lookback, day_offset)
            for lookback in lookbacks
        )
        return F.coalesce(
            *(
                F.when(was_active, state)
                for state, was_active in enumerate(active_flags)
            )
        )

    day_offset = bitmap_range.offset("day")
    return (
        user_bitmaps.withColumn("day", F.explode(date_range.as_array()))
        .groupBy(
            state_at(day_offset - 1).alias("origin"),
            state_at(day_offset).alias("state"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_if(F.col("day") == date_range.last).alias("now"),
        )
    )


def project_active_users(
    activity: DataFrame, as_of: datetime, steps: int = 90
) -> DataFrame:
    """Project users per state for ``steps`` days at recent transition rates, with no new users."""
    states = range(len(STATES))
    state = F.col("state")

    def sum_by_state(count_col: str, condition: Column) -> Column:
        sums = (
            F.sum(F.when(condition & (state == to_state), F.col(count_col)))
            for to_state in states
        )
        return F.array(*map(F.zeroifnull, sums)).cast("array<double>")

    def compute_transition_rates(counts: Column, from_state: Column) -> Column:
        """Normalize a state's outgoing transition counts; a state with none is absorbing."""
        total = F.aggregate(counts, F.lit(0.0), _add)
        return F.transform(
            counts,
            lambda n, to_state: F.coalesce(
                F.try_divide(n, total), (to_state == from_state).cast("double")
            ),
        )

    transition_counts = F.array(
        *(sum_by_state("moves", F.col("origin") == from_state) for from_state in states)
    )
    markov_chain = count_state_transitions(activity, as_of).agg(
        sum_by_state("now", F.lit(True)).alias("start"),
        F.transform(transition_counts, compute_transition_rates).alias("rates"),
    )

    def append_next_step(trajectory: Column, _: Column) -> Column:
        flows = F.zip_with(
            F.element_at(trajectory, -1),
            "rates",
            lambda user_count, rates: F.transform(
                rates, lambda rate: user_count * rate
            ),
        )
        zeros = F.array_repeat(F.lit(0.0), len(STATES))
        next_counts = F.aggregate(
            flows, zeros, lambda acc, flow: F.zip_with(acc, flow, _add)
        )
        return F.array_append(trajectory, next_counts)

    initial_trajectory = F.array("start").cast("array<array<double>>")
    trajectory = F.aggregate(
        F.array_repeat(F.lit(0), steps), initial_trajectory, append_next_step
    )
    by_step = markov_chain.select(F.posexplode(trajectory).alias("step", "users"))
    by_state = F.explode(F.map_from_arrays(F.lit(list(STATES)), "users")).alias(
        "state", "users"
    )
    return by_step.select("step", by_state)


def _add(a: Column, b: Column) -> Column:
    return a + b
