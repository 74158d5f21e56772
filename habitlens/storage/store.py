"""Versioned Parquet tables with atomic multi-table commits.

Jobs first *stage* tables by writing them to new folders, then *commit* by adding a numbered
manifest that records each table's folders and the batches processed so far::

    <root>/_manifests/0000000007.json
    <root>/<table>/write=<id>/[<partition>=<value>/]part-*.parquet

Readers use the latest manifest, so a job that fails before committing does not affect them. Data is
never overwritten; ``superseded`` lists obsolete folders. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from habitlens.execution import run_concurrently
from habitlens.storage.files import Folder

_MANIFESTS = "_manifests"
_VERSION_DIR_PREFIX = "write=v"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class BatchId(NamedTuple):
    """Identifies an input batch by its position in an ordered source, or by name alone."""

    source: str
    position: int = 0


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema and data paths, relative to the store root."""

    name: str
    schema: dict[str, Any]
    paths: list[str]
    format: str = "parquet"

    @property
    def partition_by(self) -> str | None:
        """The table's partition column, if any, inferred from its paths."""
        partition_dirs = self.paths[0].split("/")[2:] if self.paths else []
        return partition_dirs[0].partition("=")[0] if partition_dirs else None


class Store:
    """The tables under a root folder, as of its latest manifest."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        manifests = self.folder.names_in(_MANIFESTS)
        latest_json = (
            self.folder.read_text(f"{_MANIFESTS}/{manifests[-1]}")
            if manifests
            else "{}"
        )
        manifest = json.loads(latest_json)
        self.version: int = manifest.get("version", 0)
        self.tables = {
            table["name"]: TableVersion(**table) for table in manifest.get("tables", [])
        }
        self.progress: dict[str, int] = manifest.get("progress", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._own_writes: set[str] = set()

    def read(self, table: str | TableVersion) -> DataFrame:
        """Read a committed table by name, or a staged table version."""
        if isinstance(table, str):
            table = self.tables[table]
        schema = StructType.fromJson(table.schema)
        if not table.paths:
            columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*columns).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.path(table.name)
        )
        paths = [self.folder.path(path) for path in table.paths]
        return reader.load(paths, table.format).select(*schema.names)

    def stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        compression: str | None = None,
    ) -> TableVersion:
        """Stage ``df`` as a full replacement of a table, using the session's codec by default."""
        target = self._new_folder(name)
        if partition_by is None:
            df.write.parquet(self.folder.path(target), compression=compression)
            return TableVersion(name, df.schema.jsonValue(), [target])
        # Rebalancing writes one file per small partition and splits oversized ones across tasks.
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        writer.parquet(self.folder.path(target), compression=compression)
        paths = [f"{target}/{partition}" for partition in self.folder.names_in(target)]
        return TableVersion(name, df.schema.jsonValue(), paths)

    def stage_all(self, **tables: DataFrame) -> list[TableVersion]:
        """Stage multiple independent tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.stage, *item) for item in tables.items())
        )

    def stage_append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> TableVersion:
        """Stage ``df`` as an append to a table, without reading or rewriting existing rows."""
        existing_paths = self.tables[name].paths if name in self.tables else []
        appended = self.stage(name, df, partition_by)
        return replace(appended, paths=existing_paths + appended.paths)

    def part_of(self, name: str, dates_df: DataFrame) -> TableVersion:
        """Prune a table to the partitions in ``dates_df``, whose only column is the partition key."""
        partitions = _partition_names(dates_df)
        table = self.tables[name]
        return replace(
            table, paths=[p for p in table.paths if p.rpartition("/")[2] in partitions]
        )

    def stage_merge(
        self,
        name: str,
        df: DataFrame,
        merge_fn: MergeFunction,
        partition_by: str | None = None,
        affected: TableVersion | None = None,
    ) -> TableVersion:
        """Stage ``merge_fn(existing rows, df)`` as the next version of a table.

        If ``partition_by`` (a date column) is set, only the partitions present in ``df`` are read
        and rewritten. If the merge can move rows between partitions, pass a ``part_of`` result
        covering both the old and new partitions as ``affected``.
        """
        existing = self.tables.get(name)
        if existing is None:
            return self.stage(name, merge_fn(df.limit(0), df), partition_by)
        if partition_by is None:
            return self.stage(name, merge_fn(self.read(existing), df))
        affected = affected or self.part_of(name, df.select(partition_by))
        unchanged_paths = [
            path for path in existing.paths if path not in affected.paths
        ]
        rewritten = self.stage(name, merge_fn(self.read(affected), df), partition_by)
        return replace(rewritten, paths=unchanged_paths + rewritten.paths)

    def stage_file(self, name: str, text_df: DataFrame, file_name: str) -> TableVersion:
        """Stage a single row of text as a named file, for non-Spark consumers."""
        target = self._new_folder(name)
        value_df = text_df.toDF("value")
        value_df.coalesce(1).write.text(self.folder.path(target))
        (part_file,) = self.folder.names_in(target)
        self.folder.rename(f"{target}/{part_file}", f"{target}/{file_name}")
        return TableVersion(
            name, value_df.schema.jsonValue(), [f"{target}/{file_name}"], "text"
        )

    def contains(self, batch: BatchId) -> bool:
        """Return whether this batch, or a later one from the same source, has been committed."""
        return (
            batch.source in self.progress
            and batch.position <= self.progress[batch.source]
        )

    def commit(
        self,
        *staged: TableVersion,
        batch: BatchId | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit staged tables, recording the batch ID and notes if given.

        Raises ``FileExistsError`` if another writer has committed since this store was opened.
        Renames are not atomic on object stores, so simultaneous commits may go undetected there.
        """
        version = self.version + 1
        tables = self.tables | {table.name: table for table in staged}
        progress = self.progress | (dict([batch]) if batch else {})
        all_notes = self.notes | dict(notes or {})
        manifest = {
            "version": version,
            "progress": progress,
            "notes": all_notes,
            "tables": [asdict(table) for table in tables.values()],
        }
        self.folder.create_text(
            f"{_MANIFESTS}/{version:010d}.json", json.dumps(manifest)
        )
        self.version, self.tables, self.progress, self.notes = (
            version,
            tables,
            progress,
            all_notes,
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table in its own commit and return the committed data."""
        self.commit(self.stage(name, df))
        return self.read(name)

    def superseded(self) -> list[str]:
        """List the data folders that the latest manifest does not reference.

        They can be expired once no job is writing and readers of older versions have finished.
        """
        live_paths = {path for table in self.tables.values() for path in table.paths}
        live_parents = {path.rpartition("/")[0] for path in live_paths}
        write_dirs = [
            f"{name}/{write_dir}"
            for name in self.folder.names_in("")
            for write_dir in self.folder.names_in(name)
            if write_dir.startswith(_VERSION_DIR_PREFIX)
        ]
        candidates = [
            write_dir for write_dir in write_dirs if write_dir not in live_parents
        ]
        for write_dir in live_parents.intersection(write_dirs):
            candidates += [
                f"{write_dir}/{entry}" for entry in self.folder.names_in(write_dir)
            ]
        return sorted(
            self.folder.path(folder)
            for folder in candidates
            if folder not in live_paths
        )

    def erase_own_superseded(self) -> None:
        """Delete the folders written by this instance that no table references any more.

        Folders from other runs are never deleted. Do not call while staged tables await a commit.
        """
        paths = (path for table in self.tables.values() for path in table.paths)
        live_dirs = {"/".join(path.split("/")[:2]) for path in paths}
        for write_dir in self._own_writes - live_dirs:
            self.folder.remove(write_dir)
        self._own_writes &= live_dirs

    def _new_folder(self, name: str) -> str:
        write_dir = (
            f"{name}/{_VERSION_DIR_PREFIX}{self.version + 1}-{uuid.uuid4().hex[:12]}"
        )
        self._own_writes.add(write_dir)
        return write_dir


def _partition_names(dates_df: DataFrame) -> set[str]:
    """Return the partition folder names for a single-column DataFrame of dates.

    Dates have low cardinality, so the distinct values are safe to collect to the driver.
    """
    (column,) = dates_df.columns
    return {
        f"{column}={date or _NULL_PARTITION}"
        for (date,) in dates_df.distinct().collect()
    }
