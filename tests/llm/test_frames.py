"""Tests for the corpus operators' shared DataFrame helpers on skewed data."""

from pyspark.sql import functions as F

from habitlens.execution import session_settings
from habitlens.llm.frames import add_global_index, checkpoint_to_storage

NUM_ROWS = 48_000
# Make Spark plan this small dataset as it would a large table.
LARGE_DATA_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def skewed_df(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(NUM_ROWS, numPartitions=8).select(
        key.alias("k"), F.xxhash64("id").alias("v")
    )


def test_skewed_join_is_split_even_when_followed_by_aggregation(spark):
    joined_df = skewed_df(spark).join(spark.range(NUM_ROWS).toDF("k"), "k", "left_semi")
    per_task = joined_df.withColumn("task", F.spark_partition_id()).groupBy("k", "task")
    with session_settings(spark, LARGE_DATA_CONFIG):
        counts_df = checkpoint_to_storage(
            per_task.agg(F.count("*").alias("n"), F.min("v").alias("v")), "loads"
        )
    total_rows, max_rows = counts_df.agg(F.sum("n"), F.max("n")).first()
    assert total_rows == NUM_ROWS
    assert max_rows <= NUM_ROWS / 3 / 4


def test_global_index_is_contiguous_across_partitions(spark):
    with session_settings(spark, LARGE_DATA_CONFIG):
        indexed_df, row_count = add_global_index(skewed_df(spark), "k", "v")
    assert len(indexed_df.inputFiles()) > 1
    assert row_count == NUM_ROWS
    assert [row.position for row in sorted(indexed_df.collect())] == list(
        range(NUM_ROWS)
    )
