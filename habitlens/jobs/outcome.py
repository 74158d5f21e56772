"""Staging results and failure isolation for the steps of a refresh."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from habitlens.functions.dates import timestamp_literal
from habitlens.storage.store import Store, TableVersion

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingResult:
    """Staged tables, the snapshot parts they refresh, and why other parts were not refreshed."""

    tables: Sequence[TableVersion] = ()
    fresh: Sequence[str] = ()
    reasons: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def without(cls, parts: Iterable[str], reason: str) -> StagingResult:
        """Return a result marking ``parts`` as not refreshed; they keep their previous content."""
        reasons = dict.fromkeys(parts, reason)
        if reasons:
            log.warning("keeping previous %s (%s)", ", ".join(reasons), reason)
        return cls(reasons=reasons)

    def __add__(self, other: StagingResult) -> StagingResult:
        return StagingResult(
            [*self.tables, *other.tables],
            [*self.fresh, *other.fresh],
            {**self.reasons, **other.reasons},
        )


def try_stage(
    parts: Iterable[str], stage_fn: Callable[[], StagingResult]
) -> StagingResult:
    """Run ``stage_fn``, recording any failure against ``parts`` instead of raising.

    Spark evaluates lazily, so ``stage_fn`` must perform its own writes. Tables staged before a
    failure are never committed.
    """
    try:
        return stage_fn()
    except Exception as error:
        log.debug("refresh step failed", exc_info=True)
        summary = str(getattr(error, "java_exception", error)).partition("\n")[0]
        return StagingResult.without(
            parts, f"failed: {type(error).__name__}: {summary}"
        )


def stage_result(
    store: Store, table_name: str, df: DataFrame, as_of: datetime
) -> TableVersion:
    """Stage a result table with the run timestamp in an ``as_of`` column."""
    return store.stage(table_name, df.withColumn("as_of", timestamp_literal(as_of)))
