"""Jobs that update tables incrementally instead of rebuilding them.

A batch's rows and its progress marker are committed atomically, so replaying a batch is a no-op
and an interrupted job resumes without losing or double counting rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import time
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.execution import cached, run_concurrently
from habitlens.functions.dates import Days, day_of
from habitlens.jobs.maintenance import read_current
from habitlens.operators import sketches, upserts
from habitlens.operators.filters import CREATED_DAY
from habitlens.operators.joins import union_by_name
from habitlens.operators.kpis import kpi_history
from habitlens.operators.merging import carry_forward
from habitlens.operators.reviews import REVIEW_KEY
from habitlens.sources.reviews import REVIEW_PAGES, read_reviews
from habitlens.storage.store import BatchId, Store, TableVersion


def merge_user_days(store: Store, activity: DataFrame, batch: BatchId) -> None:
    """Merge check-ins into ``user_days``, rewriting only the partitions of their creation dates."""
    if store.contains(batch):
        return
    user_days_df = upserts.to_user_days(activity)
    store.commit(
        store.stage_merge("user_days", user_days_df, upserts.merge_user_days, "day"),
        batch=batch,
    )


def merge_user_sketches(store: Store, activity: DataFrame, batch: BatchId) -> None:
    """Merge check-ins into ``user_sketches``, used to estimate distinct users over any days."""
    if store.contains(batch):
        return
    daily_sketches = sketches.build_daily_user_sketches(activity)
    store.commit(
        store.stage_merge("user_sketches", daily_sketches, sketches.merge_sketches),
        batch=batch,
    )


def append_activity(store: Store, activity: DataFrame, batch: BatchId) -> None:
    """Append raw check-ins to the ``activity`` table, preserving its existing partitioning."""
    if store.contains(batch):
        return
    if "activity" in store.tables and CREATED_DAY in store.read("activity").columns:
        dated_df = activity.withColumn(CREATED_DAY, day_of("created_at"))
        store.commit(store.stage_append("activity", dated_df, CREATED_DAY), batch=batch)
    else:
        store.commit(
            store.stage_append("activity", activity.drop(CREATED_DAY)), batch=batch
        )


def upsert_checkins(store: Store, activity: DataFrame, batch: BatchId) -> None:
    """Upsert check-ins into ``checkins``; rows with a null key column go to ``unkeyed_checkins``.

    Backfilled dates span many week partitions, so a batch does not rewrite them. It appends one row
    per key, and those rows are merged with the existing ones on read or during compaction.
    """
    if store.contains(batch):
        return
    checkins_df = upserts.merge_checkins(upserts.to_checkins(activity))
    staged = run_concurrently(
        store.spark,
        partial(store.stage_append, "checkins", checkins_df, "week"),
        partial(
            store.stage_append, "unkeyed_checkins", upserts.unkeyed_checkins(activity)
        ),
    )
    store.commit(*staged, batch=batch)


def upsert_reviews(store: Store, pages: DataFrame, batch: BatchId) -> None:
    """Upsert landed pages into the all-time ``reviews`` table; edits replace older versions.

    Invalid pages are quarantined in ``reviews_bad_pages``.
    """
    if store.contains(batch):
        return

    def stage_reviews(versions_df: DataFrame) -> TableVersion:
        affected_partitions = None
        if "reviews" in store.tables:
            matched_df = store.read("reviews").join(
                versions_df, REVIEW_KEY, "left_semi"
            )
            affected_partitions = store.part_of(
                "reviews", union_by_name(versions_df, matched_df).select("week")
            )
        merge_fn = upserts.merge_review_versions
        return store.stage_merge(
            "reviews", versions_df, merge_fn, "week", affected_partitions
        )

    content_columns = ["rating", "body", "written_at"]
    with cached(
        upserts.to_review_versions(read_reviews(pages), content_columns)
    ) as versions_df:
        staged = run_concurrently(
            store.spark,
            partial(stage_reviews, versions_df),
            partial(
                store.stage_append, "reviews_bad_pages", REVIEW_PAGES.bad_pages(pages)
            ),
        )
    store.commit(*staged, batch=batch)


class IncrementalSpec(NamedTuple):
    """An incremental table's append-only source, its increasing id column and a merge function."""

    input: str
    id_column: str
    merge: Callable[[Store, DataFrame, BatchId], None]


INCREMENTAL_TABLES = {
    "activity": IncrementalSpec("activity", "log_id", append_activity),
    "user_days": IncrementalSpec("activity", "log_id", merge_user_days),
    "user_sketches": IncrementalSpec("activity", "log_id", merge_user_sketches),
    "checkins": IncrementalSpec("activity", "log_id", upsert_checkins),
    "reviews": IncrementalSpec("review_pages", "page_id", upsert_reviews),
}


def merge_new_rows(
    store: Store, table: str, source_df: DataFrame, num_batches: int = 3
) -> DataFrame:
    """Merge unprocessed source rows into an incremental table and return the table.

    The largest merged id is recorded as the high-water mark. The backlog is split into
    ``num_batches`` id ranges committed one by one, so an interruption repeats at most one batch.
    """
    spec = INCREMENTAL_TABLES[table]
    row_id = F.col(spec.id_column)
    if table in store.progress:
        source_df = source_df.filter(row_id > store.progress[table])
    min_id, max_id = source_df.agg(F.min(row_id), F.max(row_id)).first()
    if min_id is not None:
        boundaries = {
            min_id + (max_id + 1 - min_id) * i // num_batches
            for i in range(num_batches + 1)
        }
        for start_id, stop_id in pairwise(sorted(boundaries)):
            batch_df = source_df.filter(row_id.between(start_id, stop_id - 1))
            spec.merge(store, batch_df, BatchId(table, stop_id - 1))
    elif table not in store.tables:
        spec.merge(store, source_df, BatchId(f"{table} created"))
    return read_current(store, table)


def backfill_kpis(
    store: Store, users: DataFrame, activity: DataFrame, date_range: Days, run_at: time
) -> None:
    """Recompute ``kpi_history`` for a date range, leaving rows for other dates unchanged."""
    with cached(kpi_history(users, activity, date_range, run_at)) as history_df:
        upsert = partial(carry_forward, keys=["day"])
        store.commit(store.stage_merge("kpi_history", history_df, upsert))
