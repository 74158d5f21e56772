"""Streaming queries over check-ins."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from habitlens.domain import COMPLETED_OUTCOMES, GRADED_OUTCOMES
from habitlens.functions.dates import timestamp_from_epoch, day_of, period_number
from habitlens.operators.filters import (
    filter_by_status,
    filter_time_window,
    drop_null_users,
)
from habitlens.operators.joins import union_by_name
from habitlens.operators.merging import merge_sum
from habitlens.operators.streaks import project_streaks, get_streaks_as_of
from habitlens.storage.store import Store, TableVersion
from habitlens.streaming.sink import USER_STATE_CONFIG, start_store_sink


def stream_daily_active(
    activity: DataFrame,
    store: Store,
    every: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_active``: exact distinct user and check-in counts per ``created_at`` day.

    State is keyed by user and day, and each batch accesses only its own keys. By default state
    never expires, so users are counted however late their rows arrive. Set ``lateness`` (e.g.
    ``30 days``) to bound it with a watermark: older rows then add check-ins but not users.
    """
    day_start = F.timestamp_seconds(F.unix_date("day").cast("long") * 86400)
    checkins_df = filter_time_window(activity, "created_at").select(
        day_of("created_at").alias("day"), "user_id"
    )
    user_days_df = drop_null_users(checkins_df).withColumn("day_start", day_start)
    if lateness is not None:
        user_days_df = user_days_df.withWatermark("day_start", lateness)
    deltas_df = union_by_name(
        user_days_df.dropDuplicates(["day_start", "user_id"]).select(
            "day", F.lit(1).alias("dau")
        ),
        checkins_df.select("day", F.lit(1).alias("checkins")),
    )

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        return [
            store.stage_merge("daily_active", batch_df, partial(merge_sum, key="day"))
        ]

    return start_store_sink(
        deltas_df.fillna(0),
        store,
        "daily_active",
        stage_batch,
        every,
        USER_STATE_CONFIG,
    )


def stream_checkins_24h(
    activity: DataFrame, store: Store, every: str | None = None, hours: int = 24
) -> StreamingQuery:
    """Maintain ``checkins_24h``: check-in and outcome counts in trailing windows that slide hourly.

    Each batch is pre-aggregated by hour before being exploded into windows of length ``hours``.
    The stored table is the only state.
    """

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        hourly_df = (
            filter_time_window(batch_df, "created_at")
            .groupBy(period_number("created_at", minutes=60).alias("hour"))
            .agg(
                F.count("*").alias("checkins"),
                *(
                    F.count_if(F.col("status") == status).alias(status)
                    for status in GRADED_OUTCOMES
                ),
            )
        )
        hour = F.col("hour")
        windows_df = hourly_df.withColumn(
            "hour", F.explode(F.sequence(hour + 1, hour + hours))
        ).select(
            timestamp_from_epoch("HOUR", hour).alias("window_end"),
            "checkins",
            *GRADED_OUTCOMES,
        )
        return [
            store.stage_merge(
                "checkins_24h", windows_df, partial(merge_sum, key="window_end")
            )
        ]

    outcomes_df = activity.select("created_at", "status")
    return start_store_sink(outcomes_df, store, "checkins_24h", stage_batch, every)


def stream_user_streaks(
    activity: DataFrame,
    store: Store,
    every: str | None = None,
    today: date | None = None,
) -> StreamingQuery:
    """Maintain ``user_streaks``, the table queried by ``read_user_streaks``.

    Each user's state is their set of completed dates, so it grows with days rather than rows.
    Streaks are recomputed from that set, so a backfilled day merges adjacent streaks. Dates after
    ``today`` (default: the batch's processing date) are stored with their projected streaks. Each
    batch appends rows for its own users only; ``maintenance.compact`` removes superseded rows.
    """
    completed_dates_df = (
        filter_by_status(drop_null_users(activity), COMPLETED_OUTCOMES)
        .groupBy("user_id")
        .agg(F.collect_set("activity_date").alias("dates"))
    )
    as_of_date = F.current_date() if today is None else F.lit(today)

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        return [
            store.stage_append("user_streaks", project_streaks(batch_df, as_of_date))
        ]

    return start_store_sink(
        completed_dates_df, store, "user_streaks", stage_batch, every, USER_STATE_CONFIG
    )


def read_user_streaks(store: Store, today: date) -> DataFrame:
    """Return each user's last completed date, latest streak and longest streak as of ``today``.

    ``today`` must be on or after the stream's as-of date.
    """
    return get_streaks_as_of(store.read("user_streaks"), today)
