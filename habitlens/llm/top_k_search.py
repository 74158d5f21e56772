"""Exact largest inner products, by norm-bucketed retrieval (Teflioudi, Gemulla and Mykytiuk 2015).

Vectors are sorted by length and cut into *shards*, which a task cuts further into *buckets*. If a
query's k-th best score so far is ``t``, a vector of a bucket can only reach it with a cosine of at
least ``t / (|query| * longest length in the bucket)``. That local threshold decides, per query and
bucket, whether to skip the bucket, to prune by coordinates or to prune by length. Whatever is not
pruned has its product verified.

Queries meet the vectors in blocks. Each block first searches the longest shard for starting
thresholds, and is then sent only to the shards whose vectors are long enough to matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from habitlens.llm.arrays import to_padded_matrix
from habitlens.llm.frames import (
    is_finite_vector,
    add_global_index,
    num_partitions_for,
    checkpoint_to_storage,
)

# From this local cosine on, a few coordinates rule out most of a bucket.
_COORDINATE_COSINE = 0.97
_FOCUS_COORDINATES = 6
# Bounds are loosened by this share, so that rounding can never prune a true result.
_TOLERANCE = 1e-9
_MAX_INTEGER_NORM = 2.0**31


def top_k_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    shard_rows: int = 8192,
    bucket_rows: int = 1024,
    block_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Each query's ``k`` best: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Scores are exact longs if both sides hold integers, and doubles otherwise. Ties go to the
    smaller id, and a query never finds a row with its own id. The three sizes bound a task's
    memory and do not change the result.

    Rows take no part if their id or vector is null, if a component is null or not finite, or if
    an integer vector is too long (2**31) for its scores to fit a long. A shorter vector is read as
    padded with zeros. Repeated rows are each answered and each found. Other columns are ignored.
    """
    sides = (queries, vectors)
    types = (side.schema[vector_col].dataType.elementType for side in sides)
    kind = (
        "long"
        if all(isinstance(element, IntegralType) for element in types)
        else "double"
    )
    queries, vectors = (_with_norms(side, id_col, vector_col, kind) for side in sides)

    vectors, total = add_global_index(vectors, F.desc("length"), "id")
    vectors = vectors.withColumn("shard", F.floor(F.col("position") / shard_rows))
    queries, asked = add_global_index(queries, "id")
    queries = queries.withColumn("block", F.floor(F.col("position") / block_rows))

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("position"), k, bucket_rows)

    def search(blocks: DataFrame, shards: DataFrame) -> DataFrame:
        tiles = blocks.groupBy("block", "shard").cogroup(
            shards.groupBy("block", "shard")
        )
        found = f"position long, query_id long, vec_id long, score {kind}"
        return tiles.applyInArrow(search_tile, found)

    def best_of(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("position").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(
            F.col("rank") <= k
        )

    longest = vectors.filter(F.col("position") < shard_rows)
    seeds = search(
        queries.withColumns(
            {"shard": F.lit(0).cast("long"), "threshold": F.lit(-np.inf)}
        ),
        longest.withColumn(
            "block", _explode_range(num_partitions_for(asked, block_rows))
        ),
    )
    seeds = checkpoint_to_storage(best_of(seeds), "seeds")

    threshold = F.col("score").cast("double").alias("threshold")
    kth = seeds.filter(F.col("rank") == k).select("position", threshold)
    queries = queries.join(kth, "position", "left").fillna(-np.inf, ["threshold"])
    queries = checkpoint_to_storage(queries, "queries")
    tiles = checkpoint_to_storage(
        _tiles_to_search(queries, vectors, num_partitions_for(total, shard_rows)),
        "tiles",
    )
    others = search(queries.join(tiles, "block"), vectors.join(tiles, "shard"))
    best = best_of(others.unionByName(seeds.drop("rank")))
    return best.select("query_id", "rank", "vec_id", "score")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def _tiles_to_search(queries: DataFrame, vectors: DataFrame, shards: int) -> DataFrame:
    """Each block with the further shards whose longest vector could reach one of its thresholds."""
    needed = F.when(
        F.col("threshold") > 0, F.col("threshold") / F.col("length")
    ).otherwise(0)
    reach = (
        vectors.filter(F.col("shard") > 0)
        .groupBy("shard")
        .agg(F.max("length").alias("reach"))
    )
    return (
        queries.groupBy("block")
        .agg(F.min(needed).alias("needed"))
        .withColumn("shard", _explode_range(shards))
        .join(reach, "shard")
        .filter(F.col("reach") >= F.col("needed") * (1 - _TOLERANCE))
        .select("block", "shard")
    )


def _with_norms(rows: DataFrame, id_col: str, vector_col: str, kind: str) -> DataFrame:
    usable = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast(f"array<{kind}>").alias("vector"),
    ).filter(F.col("id").isNotNull() & is_finite_vector(F.col("vector")))
    squares = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    limit = _MAX_INTEGER_NORM if kind == "long" else np.inf
    return usable.withColumn("length", F.sqrt(squares)).filter(F.col("length") < limit)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, bucket_rows: int
) -> pa.Table:
    """The best ``k`` of a shard for each query of a block, among those that reach its threshold."""
    vectors = to_padded_matrix(shard["vector"], width=1)
    queries = to_padded_matrix(block["vector"], vectors.shape[1])[:, : vectors.shape[1]]
    ids = shard["id"].to_numpy()
    query_ids = block["id"].to_numpy()
    lengths = shard["length"].to_numpy()
    query_lengths = block["length"].to_numpy()
    thresholds = block["threshold"].to_numpy().copy()
    asker, row, score = np.empty(0, int), np.empty(0, int), np.empty(0, vectors.dtype)

    for first in range(0, len(vectors), bucket_rows):
        bucket = slice(first, first + bucket_rows)
        ceilings = query_lengths * lengths[first]
        floors = thresholds - _TOLERANCE * ceilings
        alive = np.flatnonzero(floors <= ceilings)
        if not len(alive):
            break
        products = _unpruned_products(
            queries[alive],
            query_lengths[alive],
            floors[alive],
            vectors[bucket],
            lengths[bucket],
        )
        products[query_ids[alive, None] == ids[bucket]] = -np.inf
        place = max(products.shape[1] - k, 0)
        local = (
            np.partition(products, place, axis=1)[:, place]
            - _TOLERANCE * ceilings[alive]
        )
        kept = (products >= np.maximum(floors[alive], local)[:, None]) & (
            products > -np.inf
        )
        new_asker, new_row = np.nonzero(kept)
        new_asker = alive[new_asker]
        new_row = first + new_row
        verified = _exact_products(queries, vectors, new_asker, new_row)

        asker, row, score = map(
            np.append, (asker, row, score), (new_asker, new_row, verified)
        )
        order = np.lexsort((ids[row], -score, asker))
        rank = np.arange(len(order)) - np.searchsorted(asker[order], asker[order])
        thresholds[asker[order[rank == k - 1]]] = score[order[rank == k - 1]]
        asker, row, score = (values[order[rank < k]] for values in (asker, row, score))

    found = [block["position"].take(asker), query_ids[asker], ids[row], score]
    return pa.table(found, names=["position", "query_id", "vec_id", "score"])


def _unpruned_products(
    queries: np.ndarray,
    query_lengths: np.ndarray,
    floors: np.ndarray,
    bucket: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Products with a bucket in floating point; minus infinity where pruning spares the work."""
    queries = queries.astype(np.float64)
    bucket = bucket.astype(np.float64)
    products = np.full((len(queries), len(bucket)), -np.inf)
    needed = np.divide(
        floors, query_lengths, out=np.zeros(len(floors)), where=floors > 0
    )
    cosines = needed / (lengths[0] or 1)

    # Length pruning: the bucket is sorted, so only its start can be long enough.
    wide = np.flatnonzero(cosines < _COORDINATE_COSINE)
    if len(wide):
        long_enough = np.count_nonzero(lengths >= needed[wide].min())
        products[wide, :long_enough] = queries[wide] @ bucket[:long_enough].T

    # Coordinate pruning: a vector within some angle of the query makes, with every axis, an angle
    # that differs from the query's by no more than that.
    narrow = np.flatnonzero(cosines >= _COORDINATE_COSINE)
    if len(narrow):
        directions = np.ascontiguousarray(bucket.T / np.where(lengths > 0, lengths, 1))
    for query in narrow:
        focus = np.argsort(np.abs(queries[query]))[-_FOCUS_COORDINATES:]
        angles = np.arccos(
            (queries[query, focus, None] / query_lengths[query]).clip(-1, 1)
        )
        spread = np.arccos(min(cosines[query], 1)) + _TOLERANCE**0.5
        low, high = (
            np.cos((angles + turn).clip(0, np.pi)) for turn in (spread, -spread)
        )
        inside = (directions[focus] >= low - _TOLERANCE) & (
            directions[focus] <= high + _TOLERANCE
        )
        feasible = inside.all(axis=0) & (lengths >= needed[query])
        products[query, feasible] = bucket[feasible] @ queries[query]
    return products


def _exact_products(
    queries: np.ndarray, vectors: np.ndarray, askers: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Products of the given pairs in the vectors' own type, summed in the order of the axes."""
    scores = np.zeros(len(rows), vectors.dtype)
    for axis in range(vectors.shape[1]):
        scores += queries[askers, axis] * vectors[rows, axis]
    return scores
