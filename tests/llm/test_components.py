"""Tests for connected components and global row indexing."""

from itertools import pairwise
from random import Random

from pyspark.sql import functions as F

from habitlens.llm.components import EDGE_SCHEMA, connected_components
from habitlens.llm.frames import add_global_index, checkpoint_to_storage
from tests.llm.corpus import reference_connected_components


def test_merges_components_spanning_multiple_tasks(spark):
    rng = Random(1)
    chain = rng.sample(range(60), 60)
    star_edges = [(160, node) for node in range(100, 160)]
    edges = [*pairwise(chain), *star_edges, (70, 71), (71, 70), (80, 80)]
    rng.shuffle(edges)
    components_df = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=50
    )
    roots = enumerate(reference_connected_components(range(161), edges))
    assert sorted(components_df.collect()) == [
        (node, root) for node, root in roots if node != root
    ]


def test_global_index_orders_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    indexed_df, row_count = add_global_index(session.range(500), F.desc("id"))
    assert row_count == 500
    assert len(indexed_df.inputFiles()) > 1
    assert sorted(indexed_df.collect()) == [
        (value, 499 - value) for value in range(500)
    ]


def test_checkpoint_writes_to_checkpoint_dir_and_restores_config(spark):
    original_conf = spark.conf.getAll
    (file,) = checkpoint_to_storage(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file
    assert spark.conf.getAll == original_conf
