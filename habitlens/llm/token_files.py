"""Read and write a tokenized corpus on executors as seekable compressed files (``seekable``).

::

    <folder>/tokens-<partition>-<file>-<attempt>.zst
    <folder>/manifest/    Parquet: each file's name, document id range and starting token offset

Each task attempt uses unique file names, and Spark commits the manifest rows of only one attempt
per task. A lost executor can leave an orphaned file, but the manifest never references it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitlens.llm import seekable
from habitlens.llm.frames import resolve_filesystem, checkpoint_to_storage
from habitlens.llm.tokenizing import ID_TYPE, load_encoder
from habitlens.storage.files import Folder

MANIFEST = "manifest"

_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(["first_doc_id", "last_doc_id", "documents", "tokens"], pa.int64())
)
_MANIFEST_DDL = (
    "file string, first_doc_id long, last_doc_id long, documents long, tokens long"
)
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    id_bytes: int = 2,
    file_bytes: int = 256 << 20,
    level: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id``, and write in ascending document id order.

    ``folder`` must be on a file system that all executors can access through Arrow, and must not
    already contain a corpus. Files roll over once they reach ``file_bytes``. Use ``id_bytes=4``
    for vocabularies of over 65,536 tokens; a token id that does not fit raises an error.

    A null or empty text is written as just ``end_id``. Each text is one frame, regardless of
    length. Null document ids sort last. Rows with the same id are all written, ordered by the
    CRC-32 of their text. Other columns are ignored, and empty input produces an empty manifest.
    """
    target = Folder(docs.sparkSession, folder)
    if target.exists(f"{MANIFEST}/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds a corpus")
    uri = target.uri()
    encode = load_encoder(docs.sparkSession, tokenizer, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            (doc_id, np.frombuffer(ids.as_buffer(), ID_TYPE))
            for batch in batches
            for doc_id, ids in zip(
                batch[0].to_pylist(), chain.from_iterable(encode(batch[1]))
            )
        )
        manifest_entries = list(
            _write_files(documents, uri, id_bytes, file_bytes, level)
        )
        yield pa.RecordBatch.from_pylist(manifest_entries, _MANIFEST_SCHEMA)

    doc_id = F.col(id_col).cast("long")
    text = F.col(text_col).cast("binary")
    texts = docs.select(
        doc_id.alias("doc_id"), text.alias("text"), F.crc32(text).alias("tie")
    )
    manifest = texts.orderBy(F.asc_nulls_last("doc_id"), "tie").mapInArrow(
        write_partition, _MANIFEST_DDL
    )
    # The manifest has one row per file, and file names sort in document order.
    start_offset = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    checkpoint_to_storage(manifest, "token-files").withColumn(
        "start", start_offset
    ).write.parquet(target.path(MANIFEST))


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: list[int] | None = None
) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start`` (global token offset) and binary 32-bit ``ids``.

    If ``doc_ids`` is given, files are pruned by id range and only the requested documents are
    decompressed; unknown ids are ignored. A frame checksum mismatch fails the read.
    """
    source = Folder(spark, folder)
    uri = source.uri()
    requested_ids = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _may_contain(entry, requested_ids):
                yield from _read_file(uri, entry, requested_ids)

    manifest = spark.read.parquet(source.path(MANIFEST))
    partitioned_by_file = manifest.repartitionByRange(max(1, manifest.count()), "file")
    return partitioned_by_file.mapInArrow(
        read_files, "doc_id long, start long, ids binary"
    )


def _write_files(
    documents: Iterator[tuple[int | None, np.ndarray]],
    uri: str,
    id_bytes: int,
    file_bytes: int,
    level: int,
) -> Iterator[dict]:
    """Write one task's documents, yielding a manifest entry for each completed file."""
    filesystem, root = resolve_filesystem(uri)
    filesystem.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    for file_index, first_doc in enumerate(documents):
        file_name = f"tokens-{partition_id:08d}-{file_index:05d}-{attempt_id}.zst"
        entry = {
            "file": file_name,
            "first_doc_id": first_doc[0],
            "documents": 0,
            "tokens": 0,
        }
        with filesystem.open_output_stream(
            f"{root}/{file_name}", None, buffer_size=1 << 20
        ) as stream:
            writer = seekable.Writer(stream, id_bytes, level)
            for doc_id, ids in chain([first_doc], documents):
                writer.add(doc_id, ids)
                entry["documents"] += 1
                entry["tokens"] += len(ids)
                if doc_id is not None:
                    entry["last_doc_id"] = doc_id
                if writer.size >= file_bytes:
                    break
            writer.finish()
        yield entry


def _may_contain(entry: dict, requested_ids: np.ndarray) -> bool:
    first_id = entry["first_doc_id"]
    last_id = entry["last_doc_id"]
    return first_id is not None and requested_ids.searchsorted(
        first_id
    ) < requested_ids.searchsorted(last_id, "right")


def _read_file(
    uri: str, entry: dict, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(uri)
    with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
        reader = seekable.Reader(file)
        frames = np.arange(len(reader.doc_ids))
        if requested_ids is not None:
            frames = np.flatnonzero(pc.is_in(reader.doc_ids, pa.array(requested_ids)))
        batch_boundaries = (
            np.flatnonzero(np.diff(reader.starts[frames] // _IDS_PER_BATCH)) + 1
        )
        for batch_frames in np.split(frames, batch_boundaries):
            ids = [
                reader.ids(frame).astype(ID_TYPE).tobytes() for frame in batch_frames
            ]
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids.take(batch_frames),
                    "start": entry["start"] + reader.starts[batch_frames],
                    "ids": pa.array(ids, pa.binary()),
                }
            )
