"""Pack tokenized documents into training sequences with little padding and no unneeded splits."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.llm.bins import best_fit_decreasing, refine_by_swaps
from habitlens.llm.frames import (
    nest_columns,
    add_global_index,
    num_partitions_for,
    checkpoint_to_storage,
    unnest_columns,
)
from habitlens.llm.tokenizing import ID_TYPE, load_encoder, token_ids


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``piece``, ``start``, ``length`` and binary ``ids``.

    Only documents longer than ``capacity`` tokens are split. The first chunk may be shorter and
    the rest are full. A null or empty text yields one chunk containing only ``end_id``. Duplicate
    rows are chunked separately, document ids may be null, and other columns are ignored.
    """
    ids = token_ids(
        F.col(text_col), load_encoder(docs.sparkSession, tokenizer_path, end_id)
    )
    tokenized_df = docs.select(F.col(id_col).alias("doc_id"), ids.alias("ids"))
    id_bytes = ID_TYPE.itemsize
    last_index = (F.length("ids") / id_bytes).cast("long") - 1
    chunk_indices = F.sequence(F.lit(0), (last_index / capacity).cast("int"))
    end = last_index % capacity + 1 + F.col("piece") * capacity
    start = F.greatest(end - capacity, F.lit(0))
    return tokenized_df.withColumn("piece", F.explode(chunk_indices)).select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        F.substring("ids", start * id_bytes + 1, (end - start) * id_bytes).alias("ids"),
    )


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int = 2048,
    shard_pieces: int = 16_384,
    keys: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Chunks are sorted by ``length`` and distributed round-robin into shards of at most
    ``shard_pieces`` rows, so each shard matches the corpus length distribution regardless of
    sources or duplicates. Each shard is packed with best-fit decreasing and refined by swaps (see
    ``bins``). The packing tasks receive only the lengths, not the token data.

    Ties on length are broken by ``keys``, which makes the result independent of partitioning.
    Duplicate rows are placed separately. A length that is null or outside 1 to ``capacity`` raises
    an error. Existing output columns are overwritten, and empty input returns empty output.
    """

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard.sort_by("position"), capacity)

    nested_df = checkpoint_to_storage(
        nest_columns(chunks_df, serial=F.monotonically_increasing_id()), "pieces"
    )
    tie_breaker = F.struct(*(F.col("row")[key].alias(key) for key in keys))
    lengths_df = nested_df.select("serial", "row.length", tie_breaker.alias("key"))
    indexed_df, num_chunks = add_global_index(
        lengths_df, F.desc("length"), "key", "serial"
    )
    assignments_df = (
        indexed_df.drop("key")
        .withColumn(
            "shard", F.col("position") % num_partitions_for(num_chunks, shard_pieces)
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "serial long, sequence_id long, offset long")
    )
    packed_df = nested_df.join(assignments_df, "serial")
    return unnest_columns(
        packed_df, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``offsets`` and ``doc_ids``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        chunks["offset"].alias("offsets"),
        chunks["doc_id"].alias("doc_ids"),
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack one shard. Each sequence id is the globally unique position of its first chunk."""
    lengths = shard["length"].to_pylist()
    positions = shard["position"].to_pylist()
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece needs a length of 1 to {capacity}")
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for sizes in refine_by_swaps(best_fit_decreasing(lengths, capacity), capacity):
        rows = [rows_by_length[size].pop() for size in sizes]
        offset = 0
        for row in rows:
            sequence_ids[row], offsets[row] = positions[rows[0]], offset
            offset += lengths[row]
    return pa.table(
        {"serial": shard["serial"], "sequence_id": sequence_ids, "offset": offsets}
    )
