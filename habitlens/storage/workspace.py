"""Working folders that are shared by all executors and survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from habitlens.storage.files import Folder
from habitlens.storage.store import Store

CHECKPOINT_DIR = "spark.checkpoint.dir"


@functools.cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that lasts until the process exits."""
    return tempfile.TemporaryDirectory(prefix="habitlens-", ignore_cleanup_errors=True)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return _local_root().name
    raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique folder path under the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the name of a new folder under the shared root and delete the folder on exit.

    Data materialized with a label of the form ``<name>/<step>`` is deleted with it.
    """
    root = Folder(spark, shared_root(spark))
    name = f"scratch-{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        root.remove(name)


def create_temp_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store under the shared root, for runs with no output folder."""
    return Store(spark, new_temp_path(spark, label))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing Parquet under the shared root."""
    path = new_temp_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
