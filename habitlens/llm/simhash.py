"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH).

Following Pagh (2016), each bit position is assigned a non-zero vector over GF(2) with
``radius + 1`` dimensions, and each non-zero vector ``v`` defines a mask of the positions whose dot
product with ``v`` is odd. For any ``radius`` positions, some ``v`` is orthogonal to all of them, so
two fingerprints within that Hamming distance match under at least one mask. There are no false
negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.llm.components import EDGE_SCHEMA, label_components, spanning_stars
from habitlens.llm.frames import (
    nest_columns,
    array_literal,
    checkpoint_to_storage,
    text_join_key,
    unnest_columns,
)

BITS = 64
HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest id in the connected component. The output also includes ``root``, ``owner`` and
    ``version``, which ``deduplicate_by_group`` needs.

    Fingerprints are deduplicated before the search. A bucket with more than ``bucket_size``
    distinct fingerprints is split further on the bits outside its mask, so ``bucket_size`` does
    not affect the result.

    A text that is null or has no words gets fingerprint 0 and is matched like any other. Long
    texts are not truncated. Repeated rows count as duplicates. ``component_id`` is null only if
    every id in the group is null. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = docs.select(
        F.col(id_col).alias("doc_id"),
        *(value.alias(name) for name, value in text_join_key(id_col, text_col).items()),
        fingerprint(F.col(text_col), shingle_words).alias("node"),
    )
    fingerprints = checkpoint_to_storage(fingerprints, "fingerprints")
    nodes = checkpoint_to_storage(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id")), "distinct"
    )
    components = label_components(
        nodes, find_near_duplicate_edges(nodes, radius, bucket_size)
    )
    return fingerprints.join(components, "node").select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        "component_id",
        "root",
        "owner",
        "version",
    )


def deduplicate_by_group(
    docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the row of ``docs`` with the smallest id in each group from ``simhash_groups``.

    Exactly one row is kept per group, even if rows or ids are duplicated.
    """
    min_id_rows = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    representatives = min_id_rows.groupBy("root", "owner").agg(
        F.min("version").alias("version")
    )
    join_key = text_join_key(id_col, text_col)
    return unnest_columns(
        nest_columns(docs, **join_key)
        .join(representatives, list(join_key), "left_semi")
        .dropDuplicates(list(join_key))
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, duplicates included, as a signed long.

    Only A-Z are lowercased, and words are split on ASCII whitespace only. A text with fewer than
    ``shingle_words`` words forms a single shingle. A bit is set if it is set in more than half of
    the shingles' XXH64 hashes.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return simhash(text.cast("binary"))


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return supersets of ``base_mask`` such that, for any ``radius`` other bits, one omits all."""
    free_bits = [bit for bit in range(BITS) if not base_mask >> bit & 1]
    vectors = range(1, 2 ** (radius + 1))
    masks = set()
    for vector in vectors:
        odd_parity_bits = (
            bit
            for bit, bit_vector in zip(free_bits, cycle(vectors))
            if (bit_vector & vector).bit_count() % 2
        )
        masks.add(base_mask | _to_signed(sum(1 << bit for bit in odd_parity_bits)))
    return sorted(masks)


def find_near_duplicate_edges(
    nodes: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges connecting all distinct fingerprints (``node``) within ``radius`` bits."""
    pending, masks, levels = (
        nodes.select("node", F.lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        child_masks = {mask: covering_masks(radius, mask) for mask in masks}
        mask_cases = (
            F.when(F.col("mask") == mask, array_literal(children, "array<long>"))
            for mask, children in child_masks.items()
        )
        entries = pending.select(
            "node", F.explode(F.coalesce(*mask_cases)).alias("mask")
        )
        entries = entries.withColumn("key", F.col("node").bitwiseAND(F.col("mask")))
        bucket_counts = (
            entries.groupBy("mask", "key").count().filter(F.col("count") > 1)
        )
        candidates = checkpoint_to_storage(
            entries.join(
                checkpoint_to_storage(bucket_counts, "sizes"), ["mask", "key"]
            ),
            "buckets",
        )
        needs_split = (F.col("count") > bucket_size) & (
            BITS - F.bit_count("mask") >= 2 ** (radius + 1)
        )
        levels.append(candidates.filter(~needs_split))
        pending = candidates.filter(needs_split)
        masks = [mask for (mask,) in pending.select("mask").distinct().collect()]

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_bucket_edges(batch[0], radius)), names=["node", "root"]
            )

    buckets = reduce(DataFrame.unionByName, levels).groupBy("mask", "key")
    members = buckets.agg(F.collect_set("node").alias("nodes")).select("nodes")
    return members.mapInArrow(verify_candidates, EDGE_SCHEMA)


def _to_signed(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _bucket_edges(buckets: pa.ListArray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs within each bucket and return a spanning forest of the matches."""
    nodes = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    edges = np.empty((2, 0), np.int64)
    indices, offset = np.arange(len(nodes)), 1
    while len(indices := indices[indices + offset < bucket_ends[indices]]):
        pairs = np.stack([nodes[indices], nodes[indices + offset]])
        within_radius = (
            np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= radius
        )
        edges = np.hstack([edges, pairs[:, within_radius]])
        if edges.shape[1] > 2 * len(nodes):
            edges = np.stack(spanning_stars(*edges))
        offset += 1
    return spanning_stars(*edges)
