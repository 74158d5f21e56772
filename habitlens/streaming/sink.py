"""Exactly-once streaming sink that writes to a store."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from habitlens.execution import session_settings
from habitlens.storage.store import BatchId, Store, TableVersion

# For streams whose only shuffle is a daily count: state stays tiny regardless of input volume, and
# each partition adds a state store commit.
DAILY_STATE_CONFIG = {"spark.sql.shuffle.partitions": "2"}
# Per-user or per-review state outgrows the heap, so keep it on disk in RocksDB.
USER_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def start_store_sink(
    stream_df: DataFrame,
    store: Store,
    name: str,
    stage_batch: Callable[[DataFrame], Sequence[TableVersion]],
    every: str | None = None,
    state_config: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start an update-mode query that commits the result of ``stage_batch`` for each micro-batch.

    The query stops once it has caught up, unless ``every`` sets a trigger interval such as
    ``5 minutes``. The checkpoint is kept in the store, and each commit records the batch ID, so a
    batch replayed after a restart is not applied twice.
    """
    checkpoint = f"_checkpoints/{name}"
    if name in store.progress and not store.folder.exists(checkpoint):
        # Batch IDs would restart from zero, and new rows would be skipped as already committed.
        raise FileNotFoundError(
            f"{store.folder.path(checkpoint)} is gone; start a new store"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = BatchId(name, batch_id)
        if not store.contains(batch):
            store.commit(*stage_batch(batch_df), batch=batch)
        elif state_config:
            # Spark only updates its state store when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").trigger(**trigger)
    # A query copies the session configuration when it starts.
    with _query_start_lock, session_settings(
        stream_df.sparkSession, state_config or {}
    ):
        return writer.foreachBatch(process_batch).start(
            checkpointLocation=store.folder.path(checkpoint)
        )
