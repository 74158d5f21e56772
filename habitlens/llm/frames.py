"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from itertools import accumulate
from typing import Any, TypeVar

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.execution import session_settings
from habitlens.functions.columns import ColumnOrName
from habitlens.storage.workspace import materialize

T = TypeVar("T")

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # By default, AQE does not split a skewed join key if an aggregation on that key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# monotonically_increasing_id() stores the row number in these low bits, below the partition id.
_ROW_BITS = 33


def checkpoint_to_storage(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage, read them back, and clean up the upstream shuffle files.

    The result survives executor loss, and a multi-step job retains only one step's shuffle files.
    Skew join optimization is forced for upstream joins, even if it adds a shuffle.
    """
    with session_settings(rows.sparkSession, _CHECKPOINT_CONF):
        return materialize(rows, label)


def add_global_index(rows: DataFrame, *order_by: ColumnOrName) -> tuple[DataFrame, int]:
    """Return the rows with a zero-based global sort ``position``, and the total row count.

    The sort uses range partitioning. Only one count per partition is collected to the driver.
    """
    monotonic_id = F.col("position")
    sorted_df = rows.orderBy(*order_by).withColumn(
        "position", F.monotonically_increasing_id()
    )
    sorted_df = checkpoint_to_storage(sorted_df, "ordered")
    partition_id = F.shiftright(monotonic_id, _ROW_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_sizes = (
        counts.get(index, 0) for index in range(max(counts, default=0) + 1)
    )
    offsets = list(accumulate(partition_sizes, initial=0))
    position = array_literal(offsets, "array<long>")[
        partition_id
    ] + monotonic_id.bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn("position", position), offsets[-1]


def num_partitions_for(total: int, partition_size: int) -> int:
    """Return ``total / partition_size`` rounded up, with a minimum of one partition."""
    return max(1, -(-total // partition_size))


def nest_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` without name collisions."""
    aliased_cols = (value.alias(name) for name, value in temp_cols.items())
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unnest_columns(nested_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing same-named columns."""
    passthrough_cols = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return nested_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        *(value.alias(name) for name, value in result_cols.items()),
    )


def text_join_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Build a non-null composite key for joining results back to their source text.

    The key works with duplicate or null ids. It includes the id so that duplicate texts are
    spread across tasks, avoiding skew.
    """
    return {"owner": F.xxhash64(id_col), "version": F.xxhash64(text_col)}


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal of ``data_type``, avoiding the per-element JVM calls of ``lit``."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite numbers. Never returns null."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to an Arrow filesystem and path in a task, mapping Hadoop ``s3a`` to ``s3``."""
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], T], data: Any
) -> Callable[[], T]:
    """Broadcast ``data`` and return a function that tasks call to get a cached ``factory(data)``.

    ``data`` must be bounded in size. Python workers reuse broadcast values across tasks, so
    ``factory`` runs only once per worker.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_create
