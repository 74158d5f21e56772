"""Load the six app tables into a store that the refresh job can read from."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.execution import run_concurrently
from habitlens.functions.dates import day_of
from habitlens.operators.audits import has_null
from habitlens.operators.filters import CREATED_DAY
from habitlens.operators.joins import union_by_name
from habitlens.sources.schemas import APP_TABLES
from habitlens.sources.tables import Source, scan_checked
from habitlens.storage.store import Store, TableVersion


def load_source_tables(store: Store, source: Source) -> None:
    """Overwrite the stored app tables with a full load from an extract directory or a database.

    Nothing is written unless all six tables pass schema validation, and all six are committed
    atomically. Tables with a ``created_at`` column are partitioned by its date.
    """

    def stage_table(table_name: str, df: DataFrame) -> TableVersion:
        if "created_at" not in df.columns:
            return store.stage(table_name, df)
        return store.stage(
            table_name, df.withColumn(CREATED_DAY, day_of("created_at")), CREATED_DAY
        )

    spark = store.spark
    validated_dfs = run_concurrently(
        spark, *(partial(scan_checked, spark, source, name) for name in APP_TABLES)
    )
    writes = (
        partial(stage_table, *item)
        for item in zip(APP_TABLES, validated_dfs, strict=True)
    )
    store.commit(*run_concurrently(spark, *writes))


def count_loaded_rows(store: Store) -> DataFrame:
    """Count total rows and rows with nulls per table and day, for source reconciliation."""

    def flag_incomplete_rows(table_name: str) -> DataFrame:
        df = store.read(table_name)
        day = (
            F.col(CREATED_DAY)
            if CREATED_DAY in df.columns
            else F.lit(None).cast("date")
        )
        return df.select(
            F.lit(table_name).alias("table_name"),
            day.alias("day"),
            has_null(df).alias("incomplete"),
        )

    return (
        union_by_name(
            *run_concurrently(
                store.spark,
                *(partial(flag_incomplete_rows, name) for name in APP_TABLES),
            )
        )
        .groupBy("table_name", "day")
        .agg(F.count("*").alias("n"), F.count_if("incomplete").alias("incomplete"))
    )
