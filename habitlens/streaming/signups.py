"""Streaming queries over user signups."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from habitlens.execution import cached, run_concurrently
from habitlens.functions.dates import interval_of_days, week_of
from habitlens.operators.growth import count_signups_by_provider
from habitlens.operators.joins import salted_join, union_by_name
from habitlens.operators.merging import merge_sum
from habitlens.storage.store import Store, TableVersion
from habitlens.streaming.sink import USER_STATE_CONFIG, start_store_sink


def stream_signups(
    users: DataFrame, identities: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``signups``: user counts by day and provider, looked up in ``identities``.

    The join runs as a batch query per micro-batch, so Spark can adapt it to the actual batch size.
    """

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        counts_df = count_signups_by_provider(batch_df, identities)
        return [store.stage_merge("signups", counts_df, partial(merge_sum, key="day"))]

    return start_store_sink(
        users.select("id", "created_at"), store, "signups", stage_batch, every
    )


def stream_first_checkins(
    users: DataFrame,
    activity: DataFrame,
    store: Store,
    every: str | None = None,
    within: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Maintain ``first_checkins``: users who checked in during the ``within`` window after signup.

    Either stream may lag the other indefinitely, so a stream-stream join would keep every check-in
    in state forever, with all of a user's rows in one task. Instead, state holds one signup time
    per user, and only check-ins that arrive before the signup record are buffered in
    ``waiting_checkins``. These never expire, and each batch reads only the weeks covered by its
    signup windows. Each user must arrive exactly once. Output is partitioned by signup ``week``.
    """
    created_at = F.col("created_at")
    signed_up_at = F.col("signup.at")
    signup = F.struct(created_at.alias("at")).alias("signup")
    signups_df = users.select(F.col("id").alias("user_id"), signup)
    checkins_df = activity.select("log_id", "user_id", "created_at").dropna()
    user_events_df = union_by_name(signups_df, activity.select("user_id").dropna())
    streams = {
        "signups": signups_df,
        "checkins": checkins_df,
        # Update mode emits state only for the users present in the batch.
        "users": user_events_df.groupBy("user_id").agg(F.min("signup").alias("signup")),
    }

    def merge_checkins(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(new_df)
            .groupBy("user_id", "signed_up_at", "week")
            .agg(
                F.min("first_at").alias("first_at"), F.sum("checkins").alias("checkins")
            )
        )

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        with cached(batch_df, eager=True):
            split_dfs = (
                batch_df.filter(F.col("part") == name).select(*streams[name].columns)
                for name in streams
            )
            return stage_checkins(*split_dfs)

    def join_buffered_checkins(
        new_signups_df: DataFrame, user_state_df: DataFrame
    ) -> DataFrame:
        bounds = week_of(signed_up_at), week_of(signed_up_at + F.lit(within))
        weeks_df = new_signups_df.select(
            F.explode(F.sequence(*bounds, interval_of_days(7))).alias("week")
        )
        buffered_df = store.read(store.part_of("waiting_checkins", weeks_df)).drop(
            "log_id", "week"
        )
        return buffered_df.join(
            user_state_df.join(new_signups_df, "user_id", "left_semi"), "user_id"
        )

    def stage_checkins(
        new_signups_df: DataFrame, new_checkins_df: DataFrame, user_state_df: DataFrame
    ) -> list[TableVersion]:
        is_unmatched = F.col("signup").isNull()
        in_window = (created_at >= signed_up_at) & (
            created_at < signed_up_at + F.lit(within)
        )
        joined_df = salted_join(
            new_checkins_df, user_state_df, "user_id", row_id="log_id"
        )
        if "waiting_checkins" in store.tables:
            # Buffered check-ins bypass ``salted_join``, which would read them from the store twice.
            joined_df = union_by_name(
                joined_df, join_buffered_checkins(new_signups_df, user_state_df)
            )
        with cached(
            joined_df.filter(is_unmatched | in_window), eager=True
        ) as candidates_df:
            matched_df = candidates_df.filter(~is_unmatched).select(
                "user_id",
                signed_up_at.alias("signed_up_at"),
                week_of(signed_up_at).alias("week"),
                created_at.alias("first_at"),
                F.lit(1).alias("checkins"),
            )
            unmatched_df = (
                candidates_df.filter(is_unmatched)
                .drop("signup")
                .withColumn("week", week_of(created_at))
            )
            return run_concurrently(
                store.spark,
                partial(
                    store.stage_merge,
                    "first_checkins",
                    matched_df,
                    merge_checkins,
                    "week",
                ),
                partial(store.stage_append, "waiting_checkins", unmatched_df, "week"),
            )

    combined_df = union_by_name(
        *(df.withColumn("part", F.lit(name)) for name, df in streams.items())
    )
    return start_store_sink(
        combined_df, store, "first_checkins", stage_batch, every, USER_STATE_CONFIG
    )
