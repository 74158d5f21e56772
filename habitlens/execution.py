"""Helpers for jobs that run several Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so straggler tasks do not leave executors idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Lost blocks are recomputed from lineage.

    Set ``eager`` if the first actions run concurrently; otherwise each may compute ``df`` itself.
    """
    _ensure_active_session(df.sparkSession)
    df.persist()
    try:
        if eager:
            df.count()
        yield df
    finally:
        df.unpersist()


def _ensure_active_session(spark: SparkSession) -> None:
    """Set ``spark`` as the active session if the current thread has none, as in a new thread.

    Spark looks up cached data by plan. Without an active session the plan is cached under the
    default config, so queries using the session's config can miss the cache and recompute the data.
    """
    jvm_session_class = getattr(spark._jvm, "org.apache.spark.sql.SparkSession")
    if jvm_session_class.getActiveSession().isEmpty():
        jvm_session_class.setActiveSession(spark._jsparkSession)


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
