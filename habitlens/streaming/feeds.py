"""Streaming queries over spreadsheet edits and ingested API pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from habitlens.execution import cached, run_concurrently
from habitlens.functions.dates import week_of
from habitlens.operators import vitals
from habitlens.operators.joins import union_by_name
from habitlens.operators.merging import carry_forward, merge_max
from habitlens.operators.outreach import count_daily_edits
from habitlens.operators.reviews import REVIEW_KEY, feed_rank, rating_histogram
from habitlens.sources.reviews import REVIEW_PAGES, read_reviews
from habitlens.sources.sheet import read_edits
from habitlens.sources.vitals import VITALS_FEED, read_readings
from habitlens.storage.store import Store, TableVersion
from habitlens.streaming.sink import (
    DAILY_STATE_CONFIG,
    USER_STATE_CONFIG,
    start_store_sink,
)


def stream_log_counts(
    edit_log: DataFrame, history: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``edit_counts``: the greater of the ``history`` and streamed counts for each day.

    Streamed counts are cumulative, because the maximum of per-batch counts would undercount.
    """

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        return [store.stage_merge("edit_counts", batch_df, merge_max)]

    store.commit(*stage_batch(history.fillna({"n": 0})))
    daily_df = count_daily_edits(read_edits(edit_log))
    return start_store_sink(
        daily_df, store, "edit_counts", stage_batch, every, DAILY_STATE_CONFIG
    )


def stream_rating_histogram(
    pages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``rating_histogram``: current review counts by app store and star rating.

    State tracks each review's current rating, feed rank and pull weeks, so a late-arriving old page
    cannot overwrite a newer rating. ``ratings`` is partitioned by the latest pull week. Each batch
    reads only the partitions for its reviews, subtracts their previous ratings from the histogram
    and adds the current ones. Invalid pages are quarantined in ``ratings_bad_pages``.
    """
    bad_pages_df = REVIEW_PAGES.bad_pages(pages)
    reviews_df = (
        read_reviews(pages)
        .dropna(subset="review_id")
        .groupBy(*REVIEW_KEY)
        .agg(
            F.min_by("rating", feed_rank()).alias("rating"),
            F.collect_set(week_of("pulled_at")).alias("weeks"),
        )
    )

    def stage_ratings(updates_df: DataFrame) -> list[TableVersion]:
        current_df = updates_df.select(
            *REVIEW_KEY, "rating", F.array_max("weeks").alias("week")
        )
        counts_df = rating_histogram(current_df)
        affected = None
        if "ratings" in store.tables:
            affected = store.part_of(
                "ratings", updates_df.select(F.explode("weeks").alias("week"))
            )
            previous_df = rating_histogram(
                store.read(affected).join(current_df, REVIEW_KEY, "left_semi")
            )
            retractions_df = previous_df.withColumn("n", -F.col("n"))
            counts_df = union_by_name(
                store.read("rating_histogram"), counts_df, retractions_df
            )
        histogram_df = counts_df.groupBy("store", "stars").agg(F.sum("n").alias("n"))
        upsert = partial(carry_forward, keys=REVIEW_KEY)
        return run_concurrently(
            store.spark,
            partial(store.stage_merge, "ratings", current_df, upsert, "week", affected),
            partial(store.stage, "rating_histogram", histogram_df),
        )

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        is_bad_page = F.col("reason").isNotNull()
        with cached(batch_df, eager=True):
            quarantine_df = batch_df.filter(is_bad_page).select(*bad_pages_df.columns)
            staged_quarantine = store.stage_append("ratings_bad_pages", quarantine_df)
            return [staged_quarantine, *stage_ratings(batch_df.filter(~is_bad_page))]

    changes_df = union_by_name(bad_pages_df, reviews_df)
    return start_store_sink(
        changes_df, store, "rating_histogram", stage_batch, every, USER_STATE_CONFIG
    )


def stream_vitals_alerts(
    pages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``vitals_alerts``: one row per metric and day where any pull exceeded the threshold.

    Invalid pages are quarantined in ``vitals_alerts_bad_pages``.
    """

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        new_evidence_df = vitals.to_alert_evidence(read_readings(batch_df))
        evidence, bad_pages = run_concurrently(
            store.spark,
            partial(
                store.stage_merge,
                "vitals_evidence",
                new_evidence_df,
                vitals.merge_evidence,
            ),
            partial(
                store.stage_append,
                "vitals_alerts_bad_pages",
                VITALS_FEED.bad_pages(batch_df),
            ),
        )
        alerts = store.stage(
            "vitals_alerts", vitals.select_alerts(store.read(evidence))
        )
        return [evidence, bad_pages, alerts]

    return start_store_sink(pages, store, "vitals_alerts", stage_batch, every)
