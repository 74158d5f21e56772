"""Propensity scores for targeting onboarding and nudges: activation, day-7 return and churn.

Each model is trained on users whose outcome was final before the scoring period began. The
ground-truth ``label`` is returned with each ``score``, so that the model can be evaluated.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from habitlens.domain import PROVIDERS, RETENTION_WINDOWS
from habitlens.functions.dates import Days, day_of, timestamp_literal, start_of_day
from habitlens.models.training import score, train_logistic
from habitlens.operators.filters import filter_time_window, drop_null_users
from habitlens.operators.presence import Bitmap
from habitlens.operators.retention import flag_return_bands
from habitlens.operators.upserts import user_days
from habitlens.operators.users import build_user_profiles
from habitlens.storage.workspace import materialize

ACTIVATION_DAYS = 7
EARLY_DAYS = 3
CHURN_DAYS = 14


def _provider_features() -> dict[str, Column]:
    return {
        f"is_{name}": F.col("provider").eqNullSafe(name).cast("int")
        for name in PROVIDERS
    }


def _log_scale(count: Column) -> Column:
    """Bucket a count on a log scale, so that similar users share a training row."""
    return F.round(F.log1p(F.zeroifnull(count)) * 2)


def _train_and_score(
    users: DataFrame,
    features: dict[str, Column],
    in_scoring_set: Column,
    model_dir: str,
) -> DataFrame:
    """Score the users matching ``in_scoring_set`` with a model trained on the remaining rows."""
    feature_cols = (expr.alias(name) for name, expr in features.items())
    examples = materialize(
        users.select("user_id", "label", in_scoring_set.alias("scored"), *feature_cols),
        "examples",
    )
    train_logistic(examples.filter(~F.col("scored")), list(features), model_dir)
    return score(examples.filter(F.col("scored")), model_dir).select(
        "user_id", "label", "score"
    )


def _select_training_and_scoring_users(
    users: DataFrame, signups: Days, settle_days: int
) -> DataFrame:
    """Select users who signed up during ``signups`` or over ``settle_days`` days before it."""
    created_at = F.col("created_at")
    in_training_set = created_at < timestamp_literal(
        signups.start - timedelta(days=settle_days)
    )
    in_scoring_set = (created_at >= timestamp_literal(signups.start)) & (
        created_at < timestamp_literal(signups.end)
    )
    return users.filter(in_training_set | in_scoring_set)


def _join_and_group_user_days(
    profiles: DataFrame, activity: DataFrame, end_time: datetime
) -> GroupedData:
    """Left-join profiles to daily check-in aggregates and group by user for further aggregation.

    Activity is pre-aggregated by write day, so each user joins to at most one row per day.
    """
    daily_activity = user_days(filter_time_window(activity, "created_at", end=end_time))
    return profiles.join(daily_activity, "user_id", "left").groupBy(*profiles.columns)


def predict_activation(
    users: DataFrame,
    identities: DataFrame,
    activity: DataFrame,
    signups: Days,
    model_dir: str,
) -> DataFrame:
    """Predict the probability that each user in the ``signups`` cohort checks in within a week.

    Uses only features known at signup: the provider and the signup time.
    """
    week = timedelta(days=ACTIVATION_DAYS)
    signed_up_at = F.col("signed_up_at")
    profiles = build_user_profiles(
        _select_training_and_scoring_users(users, signups, ACTIVATION_DAYS), identities
    )

    def in_first_week(timestamp_col: str) -> Column:
        return (F.col(timestamp_col) >= signed_up_at) & (
            F.col(timestamp_col) < signed_up_at + F.lit(week)
        )

    # The window is longer than a day, so checking each day's first and last check-in is sufficient.
    activated = F.count_if(in_first_week("first_at") | in_first_week("last_at")) > 0
    labelled = _join_and_group_user_days(profiles, activity, signups.end + week).agg(
        activated.alias("label")
    )
    features = _provider_features() | {
        "at_night": (F.hour(signed_up_at) < 6).cast("int"),
        "on_weekend": (F.weekday(day_of(signed_up_at)) >= 5).cast("int"),
    }
    return _train_and_score(
        labelled, features, signed_up_at >= timestamp_literal(signups.start), model_dir
    )


def predict_d7_return(
    users: DataFrame,
    identities: DataFrame,
    activity: DataFrame,
    signups: Days,
    model_dir: str,
) -> DataFrame:
    """Predict the probability that each user in the ``signups`` cohort returns in the day-7 window.

    Features are based on the provider and the check-ins written in the user's first 72 hours.
    """
    retention_window = RETENTION_WINDOWS["d7"]
    feature_window = timedelta(days=EARLY_DAYS)
    cohort = _select_training_and_scoring_users(
        users, signups, settle_days=retention_window[1]
    )
    label_cutoff = start_of_day(signups.last + timedelta(days=retention_window[1]))
    labels = flag_return_bands(
        cohort, activity, label_cutoff, {"label": retention_window}
    )

    # The 72-hour window covers all activity on the first three dates, but only part of the fourth.
    signed_up_at = F.col("signed_up_at")
    age_days = F.datediff("day", day_of(signed_up_at))
    counts = {
        f"day_{n}": F.sum(F.when(age_days == n, F.col("checkins")))
        for n in range(EARLY_DAYS)
    }
    counts["completed"] = F.sum(F.when(age_days < EARLY_DAYS, F.col("completed")))
    in_feature_window = F.col("first_at") < signed_up_at + F.lit(feature_window)
    early_activity = _join_and_group_user_days(
        build_user_profiles(cohort, identities), activity, signups.end + feature_window
    ).agg(
        F.count_if(in_feature_window & (age_days == EARLY_DAYS)).alias("on_last_day"),
        *(count.alias(name) for name, count in counts.items()),
    )
    features = _provider_features() | {
        "started": F.col("completed").isNotNull().cast("int"),
        "on_last_day": F.col("on_last_day"),
        **{name: _log_scale(F.col(name)) for name in counts},
    }
    labelled = early_activity.join(labels, "user_id")
    return _train_and_score(
        labelled, features, signed_up_at >= timestamp_literal(signups.start), model_dir
    )


def predict_churn(
    users: DataFrame,
    identities: DataFrame,
    activity: DataFrame,
    cutoff: date,
    model_dir: str,
) -> DataFrame:
    """Predict the churn probability of each user active in the two weeks before ``cutoff``.

    Churn means no activity in the next two weeks. The model is trained on a snapshot from two
    weeks earlier, whose labels were known at the cutoff. Both snapshots are derived from one
    bitmap of active days per user.
    """
    period = CHURN_DAYS
    date_range = Days(
        cutoff - timedelta(days=3 * period), cutoff + timedelta(days=period - 1)
    )
    bitmap = Bitmap("seen", len(date_range))
    user_bitmaps = (
        filter_time_window(
            drop_null_users(activity), "created_at", date_range.start, date_range.end
        )
        .groupBy("user_id")
        .agg(*bitmap.of(date_range.offset(day_of("created_at"))))
        .join(build_user_profiles(users, identities), "user_id", "left")
    )

    def count_active_days(first_offset: int, last_offset: int) -> Column:
        """Count active days between two inclusive day offsets from the row's cutoff."""
        return bitmap.count_between(
            F.col("slot") + first_offset, F.col("slot") + last_offset
        )

    labelled = (
        user_bitmaps.withColumn("slot", F.explode(F.lit([2 * period, 3 * period])))
        .filter(count_active_days(-period, -1) > 0)
        .withColumn("label", count_active_days(0, period - 1) == 0)
    )
    tenure = F.col("slot") - date_range.offset(day_of("signed_up_at"))
    features = _provider_features() | {
        "yesterday": count_active_days(-1, -1),
        "last_3_days": count_active_days(-3, -1),
        "silent_3_days": (count_active_days(-3, -1) == 0).cast("int"),
        "last_week": count_active_days(-7, -1),
        "week_before": count_active_days(-period, -8),
        "earlier": _log_scale(count_active_days(-2 * period, -period - 1)),
        "tenure": _log_scale(F.greatest(tenure, F.lit(0))),
    }
    return _train_and_score(labelled, features, F.col("slot") == 3 * period, model_dir)


def get_last_month_days(as_of: datetime, settle_days: int = 0) -> Days:
    """Return last month's dates, excluding those fewer than ``settle_days`` full days ago."""
    last_eligible_date = as_of.date() - timedelta(days=settle_days + 1)
    month_end = as_of.date().replace(day=1) - timedelta(days=1)
    return Days(month_end.replace(day=1), min(month_end, last_eligible_date))
