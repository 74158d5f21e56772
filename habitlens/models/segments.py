"""Habit-based segmentation of monthly active users."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.domain import CATEGORIES
from habitlens.functions.columns import position_in
from habitlens.functions.dates import Days
from habitlens.models.training import cluster
from habitlens.operators.filters import drop_null_users
from habitlens.operators.presence import Bitmap
from habitlens.storage.store import Store
from habitlens.storage.workspace import materialize

FEATURE_COLS = ["regularity", "punctuality", "depth"]


def compute_habit_features(
    activity: DataFrame, as_of: datetime, lookback_days: int = 30
) -> DataFrame:
    """Compute three features in [0, 1] per user active in the ``lookback_days`` ending yesterday.

    ``regularity`` is the fraction of days with a check-in, ``punctuality`` the fraction of
    check-ins that are on time, and ``depth`` the fraction of categories logged per active day.
    """
    date_range = Days.before(as_of, lookback_days)
    bitmap = Bitmap("seen", lookback_days)
    counts = (
        drop_null_users(activity)
        .filter(date_range.spans("activity_date"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("checkins"),
            F.count_if(F.col("status") == "on_time").alias("on_time"),
            *bitmap.of(date_range.offset("activity_date")),
        )
    )
    checkins = F.col("checkins")
    return counts.select(
        "user_id",
        (bitmap.count() / lookback_days).alias("regularity"),
        (F.col("on_time") / checkins).alias("punctuality"),
        F.least(checkins / (bitmap.count() * len(CATEGORIES)), F.lit(1.0)).alias(
            "depth"
        ),
    )


def assign_segments(features: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each user a ``segment`` by k-means on unscaled features; 0 has the lowest regularity.

    Users with identical features are clustered as one weighted point, giving the same centroids.
    """
    assembler = VectorAssembler(inputCols=FEATURE_COLS, outputCol="features")
    weighted_points = features.groupBy(*FEATURE_COLS).agg(F.count("*").alias("weight"))
    model = cluster(assembler.transform(weighted_points), num_segments)
    if model is None:
        return features.withColumn("segment", F.lit(0))
    centroids = model.clusterCenters()
    ids_by_regularity = sorted(
        range(len(centroids)), key=lambda cluster_id: tuple(centroids[cluster_id])
    )
    segment = (position_in("prediction", ids_by_regularity) - 1).alias("segment")
    return model.transform(assembler.transform(features)).select(
        *features.columns, segment
    )


def segment_centres(user_segments: DataFrame) -> DataFrame:
    """Compute the feature means and user count of each segment."""
    means = (F.avg(feature).alias(feature) for feature in FEATURE_COLS)
    return user_segments.groupBy("segment").agg(*means, F.count("*").alias("users"))


def build_segments(store: Store, activity: DataFrame, as_of: datetime) -> DataFrame:
    """Write the ``user_segments`` and ``segment_centres`` tables, and return ``user_segments``."""
    features = materialize(compute_habit_features(activity, as_of), "traits")
    staged_segments = store.stage("user_segments", assign_segments(features))
    store.commit(
        staged_segments,
        store.stage("segment_centres", segment_centres(store.read(staged_segments))),
    )
    return store.read(staged_segments)
