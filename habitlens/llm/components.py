"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.llm.frames import num_partitions_for, checkpoint_to_storage

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star forest linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (roots_differ := parent[left] != parent[right]).any():
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given ``(node, root)`` edges, map each non-minimum node to its component's minimum node.

    Each iteration contracts the edges within a task into stars, then applies the small-star and
    large-star operations of Kiveris et al. (2014), which converge in a polylogarithmic number of
    iterations. Both use a partial aggregate and a join, so no task collects a node's neighbours.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch(batches, links_per_task):
            stars = spanning_stars(chunk["node"].to_numpy(), chunk["root"].to_numpy())
            yield pa.record_batch(list(stars), names=["node", "root"])

    while True:
        edges_df = checkpoint_to_storage(edges_df, "links")
        num_partitions = num_partitions_for(edges_df.count(), links_per_task)
        stars_df = checkpoint_to_storage(
            edges_df.coalesce(num_partitions).mapInArrow(
                contract_partition, EDGE_SCHEMA
            ),
            "stars",
        )
        if _are_disjoint(stars_df):
            return stars_df
        edges_df = _large_star(_small_star(stars_df))


def label_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id`` (minimum ``first_id`` per root) to ``(node, first_id)``."""
    node_roots_df = nodes_df.join(connected_components(edges_df), "node", "left")
    node_roots_df = checkpoint_to_storage(
        node_roots_df.withColumn("root", F.coalesce("root", "node")), "rooted"
    )
    labels_df = node_roots_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return node_roots_df.join(checkpoint_to_storage(labels_df, "labels"), "root")


def _rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _are_disjoint(stars_df: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints_df = stars_df.select(
        F.posexplode(F.array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees_df.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()


def _min_roots(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and all of its other roots to its minimum root."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(_min_roots(edges_df), "node")
    return joined_df.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots_df = checkpoint_to_storage(
        _min_roots(edges_df).withColumnRenamed("node", "root"), "onward"
    )
    joined_df = edges_df.join(min_roots_df, "root", "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))
