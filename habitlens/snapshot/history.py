"""Read previously published snapshots and extract the state that a refresh carries forward."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.domain import PLAY
from habitlens.functions import json_text
from habitlens.functions.crypto import DataKey, try_decrypt_text
from habitlens.snapshot.layout import (
    SECTIONS,
    member,
    build_string_schema,
    cast_to_shape,
)


def decrypt_snapshots(snapshots: DataFrame, key: DataKey | None = None) -> DataFrame:
    """Return each snapshot with its plaintext JSON ``document``, or the ``reason`` it is unreadable.

    Encrypted documents are authenticated before any of their content is used.
    """
    is_encrypted = F.col("sealed")
    plaintext = F.col("text")
    decrypted = F.lit(None)
    if key is not None:
        snapshots = snapshots.withColumn(
            "envelope", json_text.extract_string_fields("payload", "iv", "ct")
        )
        decrypted = try_decrypt_text(
            "envelope.iv", "envelope.ct", key.as_column(snapshots.sparkSession)
        )
    decryption_error = F.when(
        is_encrypted & plaintext.isNull(), "not_authentic" if key else "no_key"
    )
    return (
        snapshots.withColumn(
            "text", F.when(is_encrypted, decrypted).otherwise(F.col("payload"))
        )
        .withColumn(
            "reason",
            decryption_error.when(~json_text.is_object("text"), "not_a_json_object"),
        )
        .withColumn("document", F.when(F.col("reason").isNull(), plaintext))
        .select("snapshot_id", "sealed", "document", "reason")
    )


def get_previous_document(
    snapshots: DataFrame, key: DataKey | None = None
) -> DataFrame:
    """Return exactly one row with the base ``document`` for a refresh.

    Uses the latest encrypted snapshot if it is readable with ``key``, else the latest readable
    plaintext snapshot, else an empty object. Never falls back to older encrypted snapshots.
    """
    return get_previous_snapshot(snapshots, key).select("document")


def get_previous_snapshot(
    snapshots: DataFrame, key: DataKey | None = None
) -> DataFrame:
    """Return the ``get_previous_document`` row along with its ``snapshot_id`` and ``sealed`` flag.

    Both are null if there is no usable snapshot.
    """
    is_encrypted = F.col("sealed")
    document = F.col("document")
    snapshot_id = F.col("snapshot_id")
    readable_snapshot = F.when(
        document.isNotNull(), F.struct(snapshot_id, is_encrypted, document)
    )
    latest_encrypted = F.max_by(readable_snapshot, F.when(is_encrypted, snapshot_id))
    latest_plaintext = F.max_by(
        readable_snapshot, F.when(~is_encrypted & document.isNotNull(), snapshot_id)
    )
    selected_df = decrypt_snapshots(snapshots, key).agg(
        F.coalesce(latest_encrypted, latest_plaintext).alias("it")
    )
    return selected_df.select("it.*").fillna({"document": "{}"})


def extract_previous_kpis(previous: DataFrame) -> DataFrame:
    """Extract the previous values of KPIs that a refresh cannot always recompute."""
    return previous.select(
        member("kpis.dauLatest").alias("previous_dau"),
        member("kpis.rating").alias("rating"),
        member("kpis.reviews").alias("reviews"),
    )


def extract_all_time_ratings(previous: DataFrame) -> DataFrame:
    """Extract the manually entered all-time rating and review count (Android only)."""
    return previous.select(
        F.lit(PLAY).alias("store"),
        member("stores.play.ratingAllTime").alias("rating_all_time"),
        member("stores.play.reviewsAllTime").alias("reviews_all_time"),
    )


def outreach_history(previous: DataFrame) -> DataFrame:
    """Extract the stored daily spreadsheet edit counts as ``day, n`` rows."""
    return _extract_daily_counts(previous, member("reachoutHistory.byDay"))


def read_live_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``day, n`` rows from a JSON file of the form ``{"byDay": {day: n}}``.

    Raises ``ValueError`` for any other content.
    """
    shape = SECTIONS["reachoutHistory"]
    counts = cast_to_shape(json_text.parse("value", build_string_schema(shape)), shape)[
        "byDay"
    ].alias("counts")
    valid_df = spark.read.text(path, wholetext=True).select(counts).dropna()
    if valid_df.isEmpty():
        raise ValueError(f"{path} holds no readable counts by day")
    return _extract_daily_counts(valid_df, F.col("counts"))


def _extract_daily_counts(documents: DataFrame, counts: Column) -> DataFrame:
    entries = documents.select(F.posexplode(counts).alias("pos", "entry"))
    last_count = F.max_by("entry.n", "pos").try_cast("long").alias("n")
    return entries.groupBy("entry.day").agg(last_count).dropna(subset="day")
