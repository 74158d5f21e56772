"""Scheduled job that refreshes every available section and publishes the snapshot."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from habitlens.domain import STORES, VITALS
from habitlens.execution import cached, session_settings, run_concurrently
from habitlens.functions.crypto import DataKey
from habitlens.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF
from habitlens.jobs import feeds, product, publish
from habitlens.jobs.outcome import StagingResult, try_stage
from habitlens.sources.tables import Source, has_extract, scan_checked, scan_table
from habitlens.storage.store import Store

# Maps each source to the snapshot parts it populates.
SOURCE_PARTS: dict[str, Sequence[str]] = {
    "database": product.CORE_SECTIONS + product.OTHER_SECTIONS,
    "commits": ["github"],
    **{app_store: [f"stores.{app_store}"] for app_store in STORES},
    "sheet": ["reachoutHistory.byDay"],
    "vitals": [f"vitals.{name}" for name in VITALS.values()],
}


def refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    key: DataKey | None = None,
    sources: Mapping[str, Source | None] | None = None,
    repos: Sequence[str] | None = None,
    sealed_file: str | None = None,
    plain_file: str | None = None,
    kept: Store | None = None,
) -> Store:
    """Merge fresh sections into the previous snapshot and publish it, encrypted if a key is given.

    Each source is read from ``input_dir`` unless ``sources`` overrides its location, with ``None``
    meaning not configured. The sheet's location may also be a ``.json`` file of daily counts.
    Sources run concurrently. One that is unconfigured, empty, failing or missing a column leaves
    its sections unchanged and does not block the others; the returned store's ``notes["reasons"]``
    records why. ``repos`` sets which repos are listed, and their order.

    To migrate an existing dashboard, pass the snapshot it serves as ``sealed_file`` (encrypted) or
    ``plain_file``. ``notes["started_from"]`` records which snapshot was used.

    ``kept`` is a store into which ``user_days`` is merged from the same activity log. All-time
    activation then comes from that table, however far it lags, and old check-ins are not
    rescanned. It retains users whose rows were removed from the log until they are purged from
    it too.
    """
    locations = dict.fromkeys(SOURCE_PARTS, input_dir) | dict(sources or {})
    if unknown_sources := locations.keys() - SOURCE_PARTS.keys():
        raise ValueError(
            f"unknown sources {sorted(unknown_sources)}; choose from {list(SOURCE_PARTS)}"
        )

    store = Store(spark, output_dir)
    has_archive = has_extract(spark, input_dir, "snapshots")
    archive_df = scan_table(spark, input_dir, "snapshots") if has_archive else None
    with (
        session_settings(spark, ALLOW_DUPLICATE_KEYS_CONF),
        cached(
            publish.load_previous_snapshot(
                store, archive_df, key, sealed_file, plain_file
            )
        ) as previous,
    ):
        steps = _build_source_steps(store, previous, as_of, repos, kept)

        def stage_source(name: str, location: Source | None) -> StagingResult:
            if location is None:
                return StagingResult.without(
                    SOURCE_PARTS[name], f"skipped: {name} is not configured"
                )
            return try_stage(SOURCE_PARTS[name], partial(steps[name], location))

        staging_results = run_concurrently(
            spark, *(partial(stage_source, *item) for item in locations.items())
        )
        publish.write_snapshot(
            store, sum(staging_results, StagingResult()), previous, as_of, key
        )
    return store


def _build_source_steps(
    store: Store,
    previous: DataFrame,
    as_of: datetime,
    repos: Sequence[str] | None,
    kept: Store | None,
) -> dict[str, Callable[[Source], StagingResult]]:
    """Map each source to a function that reads it from a given location and stages its results."""
    scan = partial(scan_checked, store.spark, extra_columns=True)

    def stage_database(location: Source) -> StagingResult:
        return product.stage_product_metrics(store, location, previous, as_of, kept)

    def stage_commits(location: Source) -> StagingResult:
        return feeds.stage_commit_activity(
            store, scan(location, "commit_pages"), as_of, repos
        )

    def stage_reviews(app_store: str, location: Source) -> StagingResult:
        pages_df = scan(location, "review_pages")
        return feeds.stage_store_reviews(store, app_store, pages_df, previous, as_of)

    def stage_sheet(location: Source) -> StagingResult:
        if isinstance(location, str) and location.endswith(".json"):
            return feeds.stage_live_counts(store, location, previous, as_of)
        return feeds.stage_outreach_history(
            store, scan(location, "edit_log"), previous, as_of
        )

    def stage_vitals(location: Source) -> StagingResult:
        return feeds.stage_vitals(store, scan(location, "vitals_pages"), as_of)

    review_steps = {
        app_store: partial(stage_reviews, app_store) for app_store in STORES
    }
    return {
        "database": stage_database,
        "commits": stage_commits,
        "sheet": stage_sheet,
        "vitals": stage_vitals,
        **review_steps,
    }
