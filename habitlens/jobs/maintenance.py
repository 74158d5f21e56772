"""Table maintenance jobs. These run on their own schedule, never inside a batch."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.execution import run_concurrently
from habitlens.operators.joins import salted_join, union_by_name
from habitlens.operators.streaks import newest_outlooks
from habitlens.operators.upserts import merge_checkins
from habitlens.sources.schemas import USER_COLUMNS
from habitlens.storage.store import Store, TableVersion
from habitlens.storage.workspace import materialize

log = logging.getLogger(__name__)

# Merge function for each table whose batches append newer versions of a key.
MERGE_ON_READ_FUNCTIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "checkins": merge_checkins,
    "user_streaks": newest_outlooks,
}
PURGED_TABLES = [name for name in USER_COLUMNS if name != "app_users"]
# User ID column of each table that is merged from the activity log and references users.
_MERGED_USER_COLUMNS = dict.fromkeys(
    ["user_days", "checkins", "unkeyed_checkins"], "user_id"
)


def read_current(store: Store, table_name: str) -> DataFrame:
    """Read a table's current state, merging any row versions appended by batches."""
    df = store.read(table_name)
    return (
        MERGE_ON_READ_FUNCTIONS[table_name](df)
        if table_name in MERGE_ON_READ_FUNCTIONS
        else df
    )


def compact(store: Store, table_name: str) -> tuple[int, int]:
    """Compact a table's small files and return the file counts before and after.

    The current rows are unchanged. The rewrite is committed atomically, and only if it does not
    increase the file count.
    """
    partition_by = store.tables[table_name].partition_by
    df = read_current(store, table_name)
    staged = store.stage(
        table_name, df if partition_by else df.hint("rebalance"), partition_by
    )
    files_before, files_after = (
        len(store.read(table).inputFiles()) for table in (table_name, staged)
    )
    if files_after > files_before:
        return files_before, files_before
    store.commit(staged)
    return files_before, files_after


def purge_deleted_users(store: Store, users_df: DataFrame) -> DataFrame:
    """Delete rows whose user is not in ``users_df`` from the stored app tables.

    Tables merged from the activity log are purged too. Rows with a null user ID are retained. All
    tables are committed atomically with ``purge_report``, which counts removed and retained rows.
    Superseded versions written by this run are then deleted. Those from earlier runs are only
    logged, and must be expired like any other superseded folder.
    """
    user_columns = USER_COLUMNS | _MERGED_USER_COLUMNS
    table_names = [
        name for name in (*PURGED_TABLES, *_MERGED_USER_COLUMNS) if name in store.tables
    ]
    if not table_names:
        raise ValueError("the store has no table that names users")
    existing_users_df = users_df.select(
        F.col("id").alias("user"), F.lit(True).alias("lives")
    )

    def purge_table(name: str) -> tuple[TableVersion, DataFrame]:
        df = store.read(name)
        keyed_df = df.withColumn("user", F.col(user_columns[name]))
        user_counts_df = (
            keyed_df.groupBy("user").count().join(existing_users_df, "user", "left")
        )
        is_deleted = F.col("user").isNotNull() & F.col("lives").isNull()
        user_status_df = materialize(
            user_counts_df.select("user", "count", is_deleted.alias("gone")), "purge"
        )
        flagged_df = salted_join(
            keyed_df, user_status_df.filter("gone"), "user", row_id=df.columns[0]
        )
        retained_df = flagged_df.filter(F.col("gone").isNull()).select(*df.columns)
        return store.stage(
            name, retained_df, store.tables[name].partition_by
        ), _summarize_purge(name, user_status_df)

    staged, report_dfs = zip(
        *run_concurrently(
            store.spark, *(partial(purge_table, name) for name in table_names)
        )
    )
    store.commit(*staged, store.stage("purge_report", union_by_name(*report_dfs)))
    store.erase_own_superseded()
    purged_prefixes = tuple(store.folder.path(f"{name}/") for name in table_names)
    if stale_folders := [
        folder for folder in store.superseded() if folder.startswith(purged_prefixes)
    ]:
        log.warning(
            "expire these folders to complete the purge: %s", " ".join(stale_folders)
        )
    return store.read("purge_report")


def _summarize_purge(table_name: str, user_status_df: DataFrame) -> DataFrame:
    agg_exprs = []
    for label, condition in {"removed": F.col("gone"), "kept": ~F.col("gone")}.items():
        agg_exprs.append(
            F.zeroifnull(F.sum(F.when(condition, F.col("count")))).alias(label)
        )
        agg_exprs.append(
            F.count(F.when(condition, F.col("user"))).alias(f"{label}_users")
        )
    return user_status_df.agg(F.lit(table_name).alias("table_name"), *agg_exprs)
