"""Refresh steps for the feeds: commits, app store reviews, outreach edits and reliability rates.

Each step stages its tables and returns a ``StagingResult`` for the caller to commit. Invalid pages
are quarantined in a ``bad_*_pages`` table with the rejection reason. A feed with no usable data
leaves its stored result unchanged. If no result exists yet, it stages an empty placeholder for
readers, which is not marked as fresh.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.domain import PLAY_ALL_TIME_DEFAULTS, STORES, VITALS
from habitlens.execution import cached, run_concurrently
from habitlens.functions.dates import timestamp_literal
from habitlens.jobs.outcome import StagingResult, stage_result
from habitlens.operators import commits, outreach, reviews, vitals
from habitlens.operators.joins import union_by_name
from habitlens.operators.merging import carry_forward_fields, carry_forward, merge_max
from habitlens.snapshot import history
from habitlens.sources.commits import COMMIT_FEED, read_commits
from habitlens.sources.pages import FeedSchema
from habitlens.sources.reviews import STORE_FEEDS, read_reviews
from habitlens.sources.sheet import read_edits, read_sheet_log
from habitlens.sources.vitals import VITALS_FEED, read_readings
from habitlens.storage.store import Store


def _with_parsed_pages(
    store: Store,
    feed_name: str,
    feed: FeedSchema,
    pages: DataFrame,
    stage_fn: Callable[[DataFrame, bool], StagingResult],
) -> StagingResult:
    """Parse pages once, then quarantine the invalid ones while ``stage_fn`` runs concurrently."""
    with cached(feed.parse(pages)) as parsed_df:
        has_valid_pages = feed.good_pages(parsed_df).count() > 0
        quarantine = partial(
            store.stage, f"bad_{feed_name}_pages", feed.bad_pages(parsed_df)
        )
        result, quarantined = run_concurrently(
            store.spark, partial(stage_fn, parsed_df, has_valid_pages), quarantine
        )
    return result + StagingResult([quarantined])


def _fresh_if(has_valid_pages: bool, section: str) -> StagingResult:
    return (
        StagingResult(fresh=[section])
        if has_valid_pages
        else StagingResult.without([section], "skipped: no good page")
    )


def stage_commit_activity(
    store: Store, pages: DataFrame, as_of: datetime, repos: Sequence[str] | None = None
) -> StagingResult:
    """Stage ``commit_activity``: commits per day and per repo, total commits and active days.

    If ``repos`` is given, list exactly those repos, in order. Otherwise list all that have a page.
    """

    def stage_section(parsed_df: DataFrame, has_valid_pages: bool) -> StagingResult:
        result = _fresh_if(has_valid_pages, "github")
        if not has_valid_pages and "commit_activity" in store.tables:
            return result
        repos_df = (
            parsed_df if repos is None else commits.create_repos_df(store.spark, repos)
        )
        with cached(commits.count_commits(read_commits(parsed_df))) as counts_df:
            activity_df = commits.commit_activity(counts_df, repos_df)
            return result + StagingResult(
                [stage_result(store, "commit_activity", activity_df, as_of)]
            )

    return _with_parsed_pages(store, "commit", COMMIT_FEED, pages, stage_section)


def stage_store_reviews(
    store: Store, app_store: str, pages: DataFrame, previous: DataFrame, as_of: datetime
) -> StagingResult:
    """Stage ``store_ios`` or ``store_play``: mean rating, histogram, excerpts, all-time metrics."""
    table_name = f"store_{app_store}"

    def stage_section(parsed_df: DataFrame, has_valid_pages: bool) -> StagingResult:
        result = _fresh_if(has_valid_pages, f"stores.{app_store}")
        if not has_valid_pages and table_name in store.tables:
            return result
        with cached(
            reviews.select_display_reviews(read_reviews(parsed_df), as_of)
        ) as reviews_df:
            summary_df = carry_forward_fields(
                history.extract_all_time_ratings(previous),
                reviews.build_store_summary(reviews_df).withColumn(
                    "store", F.lit(app_store)
                ),
                ["store"],
                PLAY_ALL_TIME_DEFAULTS,
            )
            staged = stage_result(
                store,
                table_name,
                summary_df if has_valid_pages else summary_df.limit(0),
                as_of,
            )
            return result + StagingResult([staged])

    app_store_pages = pages.filter(F.col("store") == app_store)
    return _with_parsed_pages(
        store, app_store, STORE_FEEDS[app_store], app_store_pages, stage_section
    )


def read_store_reviews(store: Store) -> DataFrame:
    """Read the stored summaries of both app stores, with the ids of their most recent reviews."""
    return union_by_name(
        *(store.read(f"store_{app_store}") for app_store in STORES)
    ).select(
        "store",
        "reviews",
        "rating",
        "dist",
        F.col("recent.review_id").alias("recent_ids"),
        *PLAY_ALL_TIME_DEFAULTS,
    )


def stage_outreach_history(
    store: Store, edit_log: DataFrame, previous: DataFrame, as_of: datetime
) -> StagingResult:
    """Stage ``outreach_history``: the greater of the snapshot and edit log counts for each day.

    The stored ``n`` is a lower bound, so counts never decrease when the sheet's log is truncated.
    """
    return _stage_history(
        store, outreach.count_daily_edits(read_edits(edit_log)), previous, as_of
    )


def stage_live_counts(
    store: Store, path: str, previous: DataFrame, as_of: datetime
) -> StagingResult:
    """Like ``stage_outreach_history``, but read the counts from a ``{"byDay": {day: n}}`` file."""
    return _stage_history(
        store, history.read_live_counts(store.spark, path), previous, as_of
    )


def _stage_history(
    store: Store, live_counts: DataFrame, previous: DataFrame, as_of: datetime
) -> StagingResult:
    merged_df = outreach.compare_with_history(
        history.outreach_history(previous), live_counts
    )
    if "outreach_history" in store.tables:
        merged_df = merge_max(
            store.read("outreach_history").select("day", "n"), merged_df
        )
    staged = stage_result(store, "outreach_history", merged_df, as_of)
    return StagingResult([staged], ["reachoutHistory.byDay"])


def stage_vitals(store: Store, pages: DataFrame, as_of: datetime) -> StagingResult:
    """Stage ``vitals``, the 28-day series. A metric without readings keeps its stored series."""
    section_by_metric = {metric: f"vitals.{name}" for metric, name in VITALS.items()}

    def stage_section(parsed_df: DataFrame, _: bool) -> StagingResult:
        series_df = vitals.build_vitals_series(read_readings(parsed_df), as_of)
        with cached(
            series_df.withColumn("as_of", timestamp_literal(as_of))
        ) as cached_df:
            # Coalescing before caching would make one task hold a sort buffer for every partition.
            coalesced_df = cached_df.coalesce(1)
            (present_metrics,) = coalesced_df.agg(F.collect_set("metric")).first()
            staged = store.stage_merge(
                "vitals", coalesced_df, partial(carry_forward, keys=["metric"])
            )
        missing_sections = (
            section
            for metric, section in section_by_metric.items()
            if metric not in present_metrics
        )
        result = StagingResult(
            [staged], [section_by_metric[metric] for metric in sorted(present_metrics)]
        )
        return result + StagingResult.without(
            missing_sections, "skipped: no reading in the window"
        )

    return _with_parsed_pages(store, "vitals", VITALS_FEED, pages, stage_section)


def split_edit_log(store: Store, edit_log: DataFrame) -> DataFrame:
    """Write valid edits to ``edits`` and the rest to ``rejected_edits``; return their union."""
    log_df = read_sheet_log(edit_log)
    is_valid = F.col("verdict") == "kept"
    store.commit(
        *store.stage_all(
            edits=log_df.filter(is_valid), rejected_edits=log_df.filter(~is_valid)
        )
    )
    return store.read("edits").unionByName(store.read("rejected_edits"))
