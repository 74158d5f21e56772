"""Near-duplicate vector detection with sorted random-projection LSH (Charikar 2002).

Each pass hashes every vector to a signature of random-projection sign bits, sorts the vectors of
each label by signature, and compares each vector with a sliding window of its successors. Similar
vectors tend to share a signature prefix, so they are likely to sort close together in some pass.

A fixed window would miss edges in a large cluster of near-duplicates. When a prefix bucket is
larger than the window, the window is therefore extended to the end of the bucket. The sorted rows
are split into tiles, and a task holds at most two tiles regardless of bucket size.

Candidate pairs are never shuffled. Each vector carries its position in every pass, so a pair is
counted only in the first pass that compares it. Tasks emit neighbor counts and a spanning forest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.llm.arrays import to_padded_matrix
from habitlens.llm.components import label_components, spanning_stars
from habitlens.llm.frames import (
    is_finite_vector,
    add_global_index,
    checkpoint_to_storage,
)

_SIGNATURE_BITS = 62
_STRIP_ROWS = 128


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.98,
    window: int = 32,
    miss_rate: float = 0.001,
    tile_rows: int = 2048,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per input row with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label are linked if their cosine similarity, computed in double
    precision, is at least ``threshold``. ``component_id`` is the smallest id in the component,
    and ``kept`` marks the row with that id. The number of passes is derived from the size of the
    largest label, so a pair at the threshold is missed with probability below ``miss_rate`` at
    any scale. More similar pairs are missed far less often, and exact duplicates are always found.

    A row has no links if its label or vector is null, or if the vector is zero or has a null or
    non-finite element. Shorter vectors are zero-padded. Duplicate rows link to each other.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    If ``label_col`` is None, all rows are treated as having the same label.
    """
    vector = F.col(vector_col)
    label = F.col(label_col) if label_col else F.lit(0)
    is_valid = (
        label.isNotNull()
        & is_finite_vector(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    rows = vectors.select(
        F.col(id_col).alias("vec_id"),
        label.alias("label"),
        vector.alias("vector"),
        is_valid.alias("usable"),
    )
    valid_rows = rows.filter("usable")
    nodes = valid_rows.groupBy("label", "vector").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = checkpoint_to_storage(
        nodes.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )

    (max_label_size,) = nodes.groupBy("label").count().agg(F.max("count")).first()
    prefix_bits, num_passes = plan_passes(
        max_label_size or 1, threshold, window, miss_rate
    )
    windows = _comparison_windows(
        nodes, _lsh_signatures(F.col("vector"), num_passes, seed), prefix_bits, window
    )
    matches = checkpoint_to_storage(
        _compare_tiles(nodes.join(windows, "node"), threshold, tile_rows), "compared"
    )

    neighbor_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    edges = matches.filter(F.col("node") != F.col("root")).select("node", "root")
    components = label_components(nodes.select("node", "first_id"), edges)
    enriched_nodes = nodes.join(components, "node").join(
        neighbor_counts, "node", "left"
    )
    valid_results = valid_rows.join(enriched_nodes, ["label", "vector"]).select(
        "vec_id",
        (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )
    singletons = rows.filter(~F.col("usable")).select("vec_id", F.lit(0), "vec_id")
    return valid_results.union(singletons).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def plan_passes(
    num_rows: int, threshold: float, window: int, miss_rate: float
) -> tuple[int, int]:
    """Return the signature prefix length and the number of passes needed for ``miss_rate``.

    The prefix length is chosen so that a bucket holds about ``window`` unrelated rows. A pair is
    guaranteed to be compared in any pass where it shares a prefix.
    """
    prefix_bits = max(1, math.ceil(math.log2(num_rows / window)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits
    return prefix_bits, (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


def _lsh_signatures(vector: Column, num_passes: int, seed: int) -> Column:
    """Compute one signature per pass by packing the random-projection sign bits into a long."""

    @F.arrow_udf("array<long>")
    def project(vectors: pa.Array) -> pa.Array:
        matrix = to_padded_matrix(vectors).astype(np.float64)
        bit_weights = 1 << np.arange(_SIGNATURE_BITS)
        signatures = np.empty((len(matrix), num_passes), np.int64)
        for pass_idx in range(num_passes):
            planes = np.random.default_rng([seed, pass_idx]).standard_normal(
                (matrix.shape[1], _SIGNATURE_BITS)
            )
            signatures[:, pass_idx] = (matrix @ planes > 0) @ bit_weights
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * num_passes, signatures.ravel()
        )

    return project(vector)


def _comparison_windows(
    nodes: DataFrame, signatures: Column, prefix_bits: int, window: int
) -> DataFrame:
    """Return each node's sort position and inclusive comparison window bounds for every pass."""
    hashed = checkpoint_to_storage(
        nodes.select("node", "label", signatures.alias("signs")), "signatures"
    )
    exploded = hashed.select(
        "node", "label", F.posexplode("signs").alias("pass", "signs")
    )
    indexed, num_rows = add_global_index(exploded, "pass", "label", "signs", "node")
    indexed = indexed.withColumn(
        "signs", F.shiftright("signs", _SIGNATURE_BITS - prefix_bits)
    )
    bucket_keys = ["pass", "label", "signs"]
    position = F.col("position")
    buckets = indexed.groupBy(*bucket_keys).agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    large_buckets = checkpoint_to_storage(
        buckets.filter(F.col("last") - F.col("first") > window), "runs"
    )
    window_bounds = F.struct(
        position,
        F.greatest(F.least("first", position - window), F.lit(0)).alias("first"),
        F.least(F.greatest("last", position + window), F.lit(num_rows - 1)).alias(
            "last"
        ),
    )
    by_node = indexed.join(large_buckets, bucket_keys, "left").groupBy("node")
    return by_node.agg(F.sort_array(F.collect_list(window_bounds)).alias("places"))


def _compare_tiles(nodes: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Replicate each node to the tile pairs its windows overlap, and compare within each pair."""

    def tile_index(field: str) -> Column:
        return F.floor(F.col("place")[field] / tile_rows)

    def compare_tiles(key: tuple, tiles: pa.Table) -> pa.Table:
        pass_idx, low_tile, high_tile = (part.as_py() for part in key)
        return _tile_edges(
            tiles,
            pass_idx,
            (low_tile + 1) * tile_rows,
            high_tile * tile_rows,
            threshold,
        )

    node_tile = tile_index("position")
    other_tile = F.col("other")
    return (
        nodes.select("*", F.posexplode("places").alias("pass", "place"))
        .withColumn(
            "other", F.explode(F.sequence(tile_index("first"), tile_index("last")))
        )
        .select(
            "pass",
            F.least(node_tile, other_tile).alias("low"),
            F.greatest(node_tile, other_tile).alias("high"),
            "node",
            "label",
            "copies",
            "vector",
            "places.position",
            "places.last",
        )
        .groupBy("pass", "low", "high")
        .applyInArrow(compare_tiles, "node long, partners long, root long")
    )


def _tile_edges(
    tiles: pa.Table, pass_idx: int, low_end: int, high_start: int, threshold: float
) -> pa.Table:
    """Find edges from the low tile to the high tile, skipping pairs compared in earlier passes.

    Returns the neighbor count and spanning forest root of each node that has a new edge.
    """
    tiles = tiles.take(np.argsort(to_padded_matrix(tiles["position"])[:, pass_idx]))
    positions = to_padded_matrix(tiles["position"]).T.copy()
    window_ends = to_padded_matrix(tiles["last"]).T.copy()
    position = positions[pass_idx]
    window_end = window_ends[pass_idx]
    labels = tiles["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    nodes = tiles["node"].to_numpy()
    copies = tiles["copies"].to_numpy()
    vectors = to_padded_matrix(tiles["vector"]).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)

    indices = np.arange(len(nodes))
    neighbor_counts = np.zeros(len(indices), np.int64)
    forest = (indices[:0], indices[:0])
    num_queries, candidate_start = np.searchsorted(position, [low_end, high_start])
    for start in range(0, num_queries, _STRIP_ROWS):
        queries = slice(start, min(start + _STRIP_ROWS, num_queries))
        candidates = slice(
            max(start + 1, candidate_start),
            position.searchsorted(window_end[queries].max(), "right"),
        )
        cosines = (
            vectors[queries]
            @ vectors[candidates].T
            / np.outer(norms[queries], norms[candidates])
        )
        left, right = np.nonzero(cosines >= threshold) + np.array(
            [[queries.start], [candidates.start]]
        )
        mask = (
            (left < right)
            & (position[right] <= window_end[left])
            & (labels[left] == labels[right])
        )
        left, right = left[mask], right[mask]
        for prev_position, prev_end in zip(
            positions[:pass_idx], window_ends[:pass_idx]
        ):
            mask = np.maximum(prev_position[left], prev_position[right]) > np.minimum(
                prev_end[left], prev_end[right]
            )
            left, right = left[mask], right[mask]
        if len(left):
            np.add.at(neighbor_counts, left, copies[right])
            np.add.at(neighbor_counts, right, copies[left])
            forest = spanning_stars(
                np.append(forest[0], left), np.append(forest[1], right)
            )

    roots = nodes.copy()
    roots[forest[0]] = nodes[forest[1]]
    return pa.table({"node": nodes, "partners": neighbor_counts, "root": roots}).filter(
        neighbor_counts > 0
    )
