"""Data quality checks to run before a refresh, so bad input does not silently corrupt metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.domain import IOS, OUTCOME_LABELS
from habitlens.functions.json_text import extract_string_fields
from habitlens.functions.ratios import percent
from habitlens.operators.filters import is_blank, filter_time_window, drop_null_users
from habitlens.operators.joins import (
    densify,
    create_key_grid,
    salted_join,
    union_by_name,
)
from habitlens.sources.commits import COMMIT_FEED
from habitlens.sources.pages import is_successful_response
from habitlens.sources.reviews import IOS_FEED, PLAY_FEED
from habitlens.sources.vitals import VITALS_FEED
from habitlens.storage.workspace import materialize

CHECKS = (
    "user_no_time",
    "user_no_identity",
    "identity_no_user",
    "activity_null_field",
    "activity_unknown_user",
    "activity_before_signup",
    "activity_future_date",
    "activity_unknown_status",
    "activity_repeat",
    "subscription_no_status",
    "streak_impossible",
    "location_no_country",
)


def has_null(df: DataFrame) -> Column:
    """Return a predicate that is true for rows with a null in any column."""
    return reduce(or_, (F.col(name).isNull() for name in df.columns))


def _apply_checks(df: DataFrame, key: str, **checks: Column) -> DataFrame:
    """Return one ``check_name, row_key`` row per violation, i.e. per condition true for a row."""
    failed_checks = F.array(
        *(F.when(is_violated, name) for name, is_violated in checks.items())
    )
    violations = df.select(key, F.explode(failed_checks).alias("check_name")).dropna(
        subset="check_name"
    )
    return violations.select("check_name", F.col(key).cast("string").alias("row_key"))


def _find_account_violations(users: DataFrame, identities: DataFrame) -> DataFrame:
    accounts = users.withColumn("is_user", F.lit(True)).join(
        identities.withColumn("is_identity", F.lit(True)), "id", "full"
    )
    return _apply_checks(
        accounts,
        "id",
        user_no_time=F.col("is_user") & F.col("created_at").isNull(),
        user_no_identity=F.col("is_identity").isNull(),
        identity_no_user=F.col("is_user").isNull(),
    )


def _find_activity_violations(
    users: DataFrame, activity: DataFrame, as_of: datetime
) -> DataFrame:
    field_violations = _apply_checks(
        activity,
        "log_id",
        activity_null_field=has_null(activity),
        activity_future_date=F.col("activity_date") > as_of.date(),
        activity_unknown_status=~F.col("status").isin(*OUTCOME_LABELS),
    )
    signups = users.select(
        F.col("id").alias("user_id"),
        F.struct(F.col("created_at").alias("at")).alias("signup"),
    )
    checkins = drop_null_users(activity).select("log_id", "user_id", "created_at")
    cross_table_violations = _apply_checks(
        salted_join(checkins, signups, "user_id", row_id="log_id"),
        "log_id",
        activity_unknown_user=F.col("signup").isNull(),
        activity_before_signup=F.col("created_at") < F.col("signup.at"),
    )
    # Find duplicates with an anti-join on row id, since a retry storm would skew a window partition.
    dedup_keys = ["user_id", "activity_date", "category"]
    keyed_activity = activity.dropna(subset=dedup_keys)
    first_occurrences = keyed_activity.groupBy(*dedup_keys).agg(
        F.min("log_id").alias("log_id")
    )
    duplicates = keyed_activity.select("log_id").join(
        first_occurrences, "log_id", "left_anti"
    )
    return union_by_name(
        field_violations,
        cross_table_violations,
        _apply_checks(duplicates, "log_id", activity_repeat=F.lit(True)),
    )


def find_violations(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Return the key of every invalid row in the six app tables, once per failed check."""
    streak = F.col("current_streak")
    is_invalid_streak = (streak < 0) | (streak > F.col("longest_streak"))
    country = extract_string_fields("response", "country")["country"]
    is_missing_status = F.col("status").isNull()
    return union_by_name(
        _find_account_violations(tables["app_users"], tables["identities"]),
        _find_activity_violations(tables["app_users"], tables["activity"], as_of),
        _apply_checks(
            tables["subscriptions"],
            "subscription_id",
            subscription_no_status=is_missing_status,
        ),
        _apply_checks(
            tables["streaks"], "user_id", streak_impossible=is_invalid_streak
        ),
        _apply_checks(
            tables["locations"], "cell", location_no_country=is_blank(country)
        ),
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Count violations per check, including checks with none."""
    counts = violations.groupBy("check_name").agg(F.count("*").alias("n"))
    return densify(counts, create_key_grid(violations.sparkSession, check_name=CHECKS))


def count_late_arrivals(
    activity: DataFrame,
    bounds: Sequence[int] = (1, 2, 7, 14, 30),
    stretch_rows: int = 1 << 20,
) -> DataFrame:
    """Count check-ins that lag the event-time high watermark by more than each of ``bounds`` days.

    Ids increase in arrival order. The sorted log is split into chunks of at most ``stretch_rows``
    rows, and each row is compared with its chunk's running maximum and with all earlier chunks.
    """
    sorted_activity = (
        filter_time_window(activity, "created_at")
        .select("log_id", "created_at")
        .orderBy("log_id")
    )
    chunk_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(stretch_rows)
    )
    arrivals = materialize(sorted_activity.withColumn("stretch", chunk_id), "arrivals")

    chunk_max_times = arrivals.groupBy("stretch").agg(
        F.max("created_at").alias("newest")
    )
    preceding_window = Window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = chunk_max_times.select(
        "stretch", F.max("newest").over(preceding_window).alias("mark")
    )
    running_max = F.max("created_at").over(
        Window.partitionBy("stretch").orderBy("log_id")
    )
    lag = F.greatest("mark", running_max) - F.col("created_at")
    lags = arrivals.join(watermarks, "stretch").select(lag.alias("lag"))
    late_counts = F.array(
        *(F.count_if(F.col("lag") > F.lit(timedelta(days=days))) for days in bounds)
    )
    counts = lags.agg(F.count("*").alias("rows"), late_counts.alias("late")).select(
        "rows",
        F.explode(F.map_from_arrays(F.lit(list(bounds)), "late")).alias(
            "days", "checkins"
        ),
    )
    return counts.select(
        "days", "checkins", percent("checkins", "rows", 3).alias("pct")
    )


def audit_feed_pages(
    commit_pages: DataFrame, review_pages: DataFrame, vitals_pages: DataFrame
) -> DataFrame:
    """Count pages and their elements per feed and verdict: failed, malformed, empty or ok."""

    def select_page_stats(
        pages: DataFrame, feed: Column, element_count: Column
    ) -> DataFrame:
        return pages.select(
            feed.alias("feed"), "http_status", element_count.alias("elements")
        )

    is_ios = F.col("store") == IOS
    review_count = F.when(is_ios, IOS_FEED.element_count()).otherwise(
        PLAY_FEED.element_count()
    )
    pages = union_by_name(
        select_page_stats(commit_pages, F.lit("commits"), COMMIT_FEED.element_count()),
        select_page_stats(review_pages, F.col("store"), review_count),
        select_page_stats(vitals_pages, F.col("metric"), VITALS_FEED.element_count()),
    )
    elements = F.col("elements")
    verdict = (
        F.when(~is_successful_response(), "failed")
        .when(elements.isNull(), "malformed")
        .when(elements == 0, "empty")
        .otherwise("ok")
    )
    return pages.groupBy("feed", verdict.alias("verdict")).agg(
        F.count("*").alias("pages"), F.zeroifnull(F.sum(elements)).alias("elements")
    )
