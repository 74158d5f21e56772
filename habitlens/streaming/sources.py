"""Streaming sources that read input tables from Parquet files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from habitlens.sources.schemas import COLUMNS, get_column_types, to_ddl
from habitlens.sources.tables import Source, scan_table
from habitlens.storage.workspace import new_temp_path


def stream_files(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int,
    text_ids: bool = False,
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    column_types = get_column_types(table, text_ids)
    reader = spark.readStream.schema(to_ddl(column_types)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_table(
    spark: SparkSession,
    source: Source,
    table: str,
    columns: Sequence[str] | None = None,
    min_batches: int = 3,
) -> DataFrame:
    """Replay a table's history in at least ``min_batches`` micro-batches to backfill a new store.

    File streams consume whole files, so the selected columns are first rewritten, with their rows
    unchanged, as smaller files in shared storage. To stream a directory in place, use
    ``stream_files``.
    """
    df = scan_table(spark, source, table).select(*columns or COLUMNS[table])
    staging_dir = new_temp_path(spark, f"replay-{table}")
    df.write.option(
        "maxRecordsPerFile", _compute_chunk_size(df.count(), min_batches)
    ).parquet(staging_dir)
    num_files = len(spark.read.schema(df.schema).parquet(staging_dir).inputFiles())
    reader = spark.readStream.schema(df.schema)
    return reader.option(
        "maxFilesPerTrigger", _compute_chunk_size(num_files, min_batches)
    ).parquet(staging_dir)


def _compute_chunk_size(total: int, min_chunks: int) -> int:
    """Return a size that splits ``total`` items evenly into at least ``min_chunks``, if possible."""
    chunk_size = math.ceil(total / min_chunks)
    return (
        chunk_size
        if chunk_size * (min_chunks - 1) < total
        else max(total // min_chunks, 1)
    )
