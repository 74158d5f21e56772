"""A sharded lookup table from words to token ids, written and read by tasks on shared storage.

The table grows with the corpus, so it is never collected or broadcast. On locally mounted storage
the shard files are memory-mapped, so all Python workers on a machine share one copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.llm.frames import resolve_filesystem, cache_per_worker
from habitlens.storage.files import Folder
from habitlens.storage.workspace import new_temp_path

_SPARK_HASH_SEED = 42
_ENTRY_TYPE = pa.struct({"word": pa.binary(), "ids": pa.list_(pa.int32())})


class Lexicon:
    """Token id lookup over non-empty shards of ``hash`` and ``entry``, each sorted by hash."""

    def __init__(self, shards: Mapping[int, pa.RecordBatch], shard_count: int) -> None:
        self._shards = shards
        self._shard_count = shard_count

    def missing(self, words: pa.Array, text_offsets: np.ndarray) -> pa.Array:
        """Return the out-of-vocabulary words for each text."""
        encoded = words.dictionary_encode()
        is_known = pc.is_in(
            encoded.dictionary, self._nearest(encoded.dictionary).field("word")
        )
        missing_indices = np.flatnonzero(pc.invert(is_known).take(encoded.indices))
        return pa.ListArray.from_arrays(
            np.searchsorted(missing_indices, text_offsets), words.take(missing_indices)
        )

    def assemble(
        self, words: pa.Array, text_offsets: np.ndarray, fallback_entries: pa.Array
    ) -> pa.Array:
        """Return the token ids for each text.

        ``fallback_entries`` must provide ``word`` and ``ids`` for every out-of-vocabulary word.
        """
        encoded = words.dictionary_encode()
        entries = pa.concat_arrays(
            [self._nearest(encoded.dictionary), fallback_entries.cast(_ENTRY_TYPE)]
        )
        entry_indices = pc.index_in(encoded.dictionary, entries.field("word"))
        ids = entries.field("ids").take(entry_indices.take(encoded.indices))
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _nearest(self, words: pa.Array) -> pa.Array:
        """Binary search for entries by word hash. A missing word may yield a neighboring entry."""
        word_values = words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, word_values, repeat(_SPARK_HASH_SEED)), "u8"
        )
        hashes = np.sort(hashes.view(np.int64))
        shard_ids = hashes % self._shard_count
        candidates = [pa.array([], _ENTRY_TYPE)]
        for shard_id, shard in self._shards.items():
            indices = (
                shard["hash"].to_numpy().searchsorted(hashes[shard_ids == shard_id])
            )
            candidates.append(shard["entry"].take(indices.clip(max=len(shard) - 1)))
        return pa.concat_arrays(candidates)


def distribute_lexicon(words: DataFrame, shard_count: int) -> Callable[[], Lexicon]:
    """Write distinct (``word``, ``ids``) rows to shards and return a loader for use in tasks."""
    spark = words.sparkSession
    uri = Folder(spark, new_temp_path(spark, "lexicon")).uri()

    def write_shard(table: pa.Table) -> pa.Table:
        return pa.table(
            {"shard": table["shard"][:1], "file": [_write_shard(uri, table)]}
        )

    def open_shards(files: Mapping[int, str]) -> Lexicon:
        batches = {
            shard_id: _read_shard(uri, filename) for shard_id, filename in files.items()
        }
        return Lexicon(batches, shard_count)

    hashed = words.select(F.xxhash64("word").alias("hash"), "word", "ids")
    shards = hashed.withColumn("shard", F.pmod("hash", F.lit(shard_count))).groupBy(
        "shard"
    )
    manifest = shards.applyInArrow(write_shard, "shard long, file string")
    return cache_per_worker(spark, open_shards, dict(manifest.collect()))


def _write_shard(uri: str, table: pa.Table) -> str:
    """Write a shard under a unique filename so task retries never overwrite a file in use."""
    table = table.sort_by("hash")
    entries = table.select(["word", "ids"]).to_struct_array().cast(_ENTRY_TYPE)
    shard = pa.table({"hash": table["hash"], "entry": entries}).combine_chunks()
    (filesystem, root), filename = resolve_filesystem(uri), f"{uuid.uuid4().hex}.arrow"
    filesystem.create_dir(root)
    with (
        filesystem.open_output_stream(f"{root}/{filename}") as stream,
        pa.ipc.new_file(stream, shard.schema) as writer,
    ):
        writer.write_table(shard)
    return filename


def _read_shard(uri: str, filename: str) -> pa.RecordBatch:
    filesystem, root = resolve_filesystem(uri)
    is_local = isinstance(filesystem, LocalFileSystem)
    with (pa.memory_map if is_local else filesystem.open_input_file)(
        f"{root}/{filename}"
    ) as file:
        return pa.ipc.open_file(file).get_batch(0)
