"""Database step of a refresh: compute the eleven product sections from the six app tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from habitlens.execution import run_concurrently
from habitlens.functions.dates import Days
from habitlens.jobs.outcome import StagingResult, try_stage, stage_result
from habitlens.operators import geography, growth, kpis, streaks
from habitlens.operators.joins import union_by_name
from habitlens.operators.log_summary import LogSummary, compact_log, summarize_log
from habitlens.snapshot.history import extract_previous_kpis
from habitlens.sources.tables import Source, scan_checked
from habitlens.storage.store import Store, TableVersion
from habitlens.storage.workspace import materialize

# Core sections must reflect the same point in time. The other sections are independent.
CORE_SECTIONS = ("kpis", "signups", "dau", "outcomes", "activationByType", "cohort")
OTHER_SECTIONS = ("retention", "geo", "streaks", "stickiness", "engagement")

# Maps each result table to its snapshot section and key column.
RESULT_TABLES = {
    "kpi_totals": ("kpis", None),
    "kpi_rates": ("kpis", None),
    "signups_by_provider": ("signups", "day"),
    "daily_activity": ("dau", "day"),
    "outcome_distribution": ("outcomes", "ord"),
    "activation_by_provider": ("activationByType", "provider"),
    "activation_by_month": ("cohort", "month"),
    "cohort_retention": ("retention", "cohort_week"),
    "top_countries": ("geo", "ord"),
    "streak_distribution": ("streaks", "ord"),
    "stickiness": ("stickiness", None),
    "stickiness_series": ("stickiness", "week_end"),
    "category_quality": ("engagement", "ord"),
}


class _ProductRun:
    """Steps of one product metrics run, sharing a source, a store and an ``as_of`` timestamp."""

    def __init__(
        self, store: Store, source: Source, as_of: datetime, kept: Store | None
    ) -> None:
        self.store = store
        self.source = source
        self.as_of = as_of
        self.kept = kept

    def table(self, name: str) -> DataFrame:
        return scan_checked(self.store.spark, self.source, name, extra_columns=True)

    def activity(self) -> DataFrame:
        activity_df = self.table("activity")
        if self.kept is None or "user_days" not in self.kept.progress:
            return activity_df
        user_days_df = self.kept.read("user_days")
        merged_through = self.kept.progress["user_days"]
        return compact_log(activity_df, user_days_df, merged_through, self.as_of)

    def stage(self, name: str, rows: DataFrame) -> TableVersion:
        return stage_result(self.store, name, rows, self.as_of)

    def stage_all(self, **results: DataFrame) -> list[TableVersion]:
        writes = (partial(self.stage, name, df) for name, df in results.items())
        return run_concurrently(self.store.spark, *writes)

    def alone(
        self, section: str, build_results: Callable[[], dict[str, DataFrame]]
    ) -> StagingResult:
        return try_stage(
            [section],
            lambda: StagingResult(self.stage_all(**build_results()), [section]),
        )

    def from_the_log(self, previous: DataFrame) -> StagingResult:
        """Stage the core and other check-in sections from one shared activity log summary."""
        users, log_summary = run_concurrently(
            self.store.spark,
            partial(self.table, "app_users"),
            lambda: summarize_log(self.activity(), self.as_of),
        )
        section_builders = {
            "retention": lambda: {
                "cohort_retention": log_summary.cohort_retention(users)
            },
            "stickiness": partial(self.stickiness, log_summary),
            "engagement": lambda: {"category_quality": log_summary.category_quality()},
        }
        return self.beside(
            partial(self.core, users, log_summary, previous), section_builders
        )

    def beside(
        self,
        main_step: Callable[[], StagingResult],
        section_builders: dict[str, Callable[[], dict[str, DataFrame]]],
    ) -> StagingResult:
        steps = (partial(self.alone, *item) for item in section_builders.items())
        return sum(
            run_concurrently(self.store.spark, main_step, *steps), StagingResult()
        )

    def core(
        self, users: DataFrame, log_summary: LogSummary, previous: DataFrame
    ) -> StagingResult:
        identities_df = self.table("identities")
        signups_df = growth.filter_recent_signups(users, self.as_of)
        staged = self.stage_all(
            kpi_totals=kpis.kpi_totals(
                users, identities_df, log_summary.actors, self.table("subscriptions")
            ),
            daily_activity=log_summary.daily_activity(),
            activation_by_provider=growth.compute_activation_by_provider(
                identities_df, log_summary.actors
            ),
            activation_by_month=growth.compute_activation_by_month(
                users, log_summary.actors
            ),
            signups_by_provider=growth.count_signups_by_provider(
                signups_df, identities_df
            ),
            outcome_distribution=log_summary.outcome_distribution(),
        )
        totals_df, daily_df = map(self.store.read, staged[:2])
        staged_rates = self.stage(
            "kpi_rates",
            kpis.kpi_rates(totals_df, daily_df, extract_previous_kpis(previous)),
        )
        return StagingResult([*staged, staged_rates], CORE_SECTIONS)

    def stickiness(self, log_summary: LogSummary) -> dict[str, DataFrame]:
        """Return the stickiness series and its latest point, which is the headline metric."""
        series_df = materialize(log_summary.stickiness_series(), "stickiness")
        latest_df = series_df.filter(Days.before(self.as_of, 1).spans("week_end"))
        return {
            "stickiness_series": series_df,
            "stickiness": latest_df.drop("week_end"),
        }


def stage_product_metrics(
    store: Store,
    source: Source,
    previous: DataFrame,
    as_of: datetime,
    kept: Store | None = None,
) -> StagingResult:
    """Stage one table per product result.

    All sections run concurrently. If a core section fails, the job raises and none of the eleven
    is refreshed. A failure in any other section is isolated and reported in the result, leaving
    its stored rows unchanged. A table missing a declared column fails the sections that read it.

    If ``kept`` holds ``user_days`` for the same activity log, old check-ins are not rescanned.
    """
    run = _ProductRun(store, source, as_of, kept)
    section_builders = {
        "geo": lambda: {
            "top_countries": geography.top_countries(run.table("locations"))
        },
        "streaks": lambda: {
            "streak_distribution": streaks.compute_streak_distribution(
                run.table("streaks")
            )
        },
    }
    return run.beside(partial(run.from_the_log, previous), section_builders)


def product_metrics(store: Store) -> DataFrame:
    """Return the stored results in long format: ``section, result, item, measure, value``."""

    def unpivot_result(
        table_name: str, section: str, key_column: str | None
    ) -> DataFrame:
        df = store.read(table_name)
        measures = [
            F.col(field.name).cast("double")
            for field in df.schema
            if field.name != key_column and isinstance(field.dataType, NumericType)
        ]
        item = F.col(key_column).cast("string") if key_column else F.lit("")
        id_columns = {
            "section": F.lit(section),
            "result": F.lit(table_name),
            "item": item,
        }
        return df.withColumns(id_columns).unpivot(
            list(id_columns), measures, "measure", "value"
        )

    stored_tables = (name for name in RESULT_TABLES if name in store.tables)
    return union_by_name(
        *(unpivot_result(name, *RESULT_TABLES[name]) for name in stored_tables)
    )
