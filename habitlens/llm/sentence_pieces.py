"""SentencePiece encoding and decoding, with the token lattice built from DataFrame operations.

Texts are split into *words* between any two characters that are not adjacent in any piece. No piece
can cross such a boundary, so each distinct word in the corpus is segmented once: its substrings up
to the maximum piece length are exploded and joined to the piece table, the edges are grouped by
word, and ``aggregate`` runs Viterbi over them. The token ids are then reassembled in text order.

This aggregation is quadratic in word length, so the rare words longer than
``MAX_LATTICE_CHARACTERS`` (runs like ``aaaa...``) are segmented whole by a linear-time search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.execution import session_settings
from habitlens.llm.frames import (
    nest_columns,
    array_literal,
    num_partitions_for,
    cache_per_worker,
    checkpoint_to_storage,
    text_join_key,
    unnest_columns,
)
from habitlens.llm.lexicon import distribute_lexicon
from habitlens.llm.piece_model import MAX_POSITIONS, PieceModel
from habitlens.llm.piece_words import LongWordSegmenter, Detokenizer, PreTokenizer

T = TypeVar("T")

MAX_LEXICON_BYTES = 192 << 20
MAX_LATTICE_CHARACTERS = 512

# Bounds the edges per task so they can be aggregated in memory without a sort-based fallback.
_CHARACTERS_PER_TASK = 100_000
_IN_MEMORY_AGG_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
        _CHARACTERS_PER_TASK
    )
}
_LEXICON_ENTRY_BYTES = 16
_LEXICON_SHARD_BYTES = 4 << 20
_ENTRIES_TYPE = "array<struct<word: binary, ids: array<int>>>"
# A step code packs a token id and its position. Step codes sort by position, after all merge codes.
_STEP_CODE_BASE = 1 << 62
_ID_BITS = 32
_CHARACTER_BYTES = 4


def encode(
    docs: DataFrame,
    model: PieceModel,
    max_lexicon_bytes: int = MAX_LEXICON_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each text's token ``ids`` and a ``round_trip`` flag for whether they decode back to it.

    The most frequent words, up to ``max_lexicon_bytes``, are looked up in a lexicon on shared
    storage. All other words are resolved through a join, so the limit does not affect the result.
    Out-of-vocabulary characters use byte fallback if available, or one unknown id each. Words of
    any length are segmented whole; see ``segment_words`` for tie-breaking.

    A null text yields null ``ids`` and an empty text an empty array. All rows are preserved,
    including duplicates, and document ids may be null. Existing output columns are overwritten.
    """
    spark = docs.sparkSession
    join_key = text_join_key(id_col, text_col)
    nested_df = nest_columns(docs, **join_key)
    text = F.make_valid_utf8(F.col("row")[text_col])
    get_pretokenizer, get_detokenizer = (
        _broadcast_model(spark, factory, model)
        for factory in (PreTokenizer, Detokenizer)
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_counts = [
                pc.value_counts(words)
                for _, words, _ in get_pretokenizer().split(batch[0])
            ]
            counts = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
            totals = counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield from totals.rename_columns(["word", "uses"]).to_batches()

    counts_df = nested_df.select(text.alias("text")).mapInArrow(
        count_words, "word binary, uses long"
    )
    by_word = counts_df.groupBy(F.col("word").cast("string").alias("word"))
    words_df = checkpoint_to_storage(by_word.agg(F.sum("uses").alias("uses")), "words")
    words_df = segment_words(words_df, model).withColumn(
        "word", F.col("word").cast("binary")
    )

    min_frequency, lexicon_bytes = _lexicon_cutoff_and_size(words_df, max_lexicon_bytes)
    is_frequent = F.col("uses") >= min_frequency
    get_lexicon = distribute_lexicon(
        words_df.filter(is_frequent),
        num_partitions_for(lexicon_bytes, _LEXICON_SHARD_BYTES),
    )

    @F.arrow_udf("array<binary>")
    def find_rare_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                get_lexicon().missing(*word_batch)
                for _, *word_batch in get_pretokenizer().split(texts)
            ]
        )

    @F.arrow_udf("ids array<int>, round_trip boolean")
    def assemble_ids(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, rare_entries in batches:
            for row_slice, *word_batch in get_pretokenizer().split(texts):
                ids = get_lexicon().assemble(
                    *word_batch, rare_entries[row_slice].flatten()
                )
                round_trip = pc.equal(
                    get_detokenizer().spell(ids), texts[row_slice]
                ).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, round_trip], ["ids", "round_trip"]
                )

    rare_words_df = words_df.filter(~is_frequent)
    entry = F.struct("word", "ids")
    if rare_words_df.isEmpty():
        nested_df = nested_df.withColumn("rare", F.lit(None).cast(_ENTRIES_TYPE))
    else:
        lexicon_misses_df = nested_df.select(
            *join_key, F.explode(F.array_distinct(find_rare_words(text))).alias("word")
        )
        rare_entries_df = (
            lexicon_misses_df.join(rare_words_df, "word")
            .groupBy(*join_key)
            .agg(F.collect_set(entry).alias("rare"))
        )
        nested_df = nested_df.join(
            checkpoint_to_storage(rare_entries_df, "rare-words"), list(join_key), "left"
        )
    encoded = assemble_ids(text, "rare")
    has_text = F.col("row")[text_col].isNotNull()
    return unnest_columns(
        nested_df,
        ids=F.when(has_text, encoded["ids"]),
        round_trip=encoded["round_trip"],
    )


def decode(spark: SparkSession, ids: Column, model: PieceModel) -> Column:
    """Decode a column of token id arrays to text, returning null for a null array.

    Control ids decode to an empty string, and null or unknown ids to the model's unknown marker.
    Invalid UTF-8 bytes become U+FFFD. As in SentencePiece, U+2581 in the input decodes to a space.
    """
    get_detokenizer = _broadcast_model(spark, Detokenizer, model)

    @F.arrow_udf("string")
    def detokenize(id_lists: pa.Array) -> pa.Array:
        return get_detokenizer().spell(id_lists)

    return detokenize(ids)


def segment_words(
    words_df: DataFrame,
    model: PieceModel,
    max_lattice_characters: int = MAX_LATTICE_CHARACTERS,
) -> DataFrame:
    """Add the best path's token ``ids``. Rows must be distinct and have a non-empty ``word``.

    Paths can tie only in a unigram model. Ties are broken by the smaller ids, or by the longer
    last piece for words longer than ``max_lattice_characters``.
    """
    fits_lattice = F.length("word") <= max_lattice_characters
    segmented_df = _decode_lattices(words_df.filter(fits_lattice), model)
    long_words_df = words_df.filter(~fits_lattice)
    if long_words_df.isEmpty():
        return segmented_df
    get_segmenter = _broadcast_model(words_df.sparkSession, LongWordSegmenter, model)

    @F.arrow_udf("array<int>")
    def segment(words: pa.Array) -> pa.Array:
        paths = (
            np.array(get_segmenter().segment(word.as_py()), np.int32) for word in words
        )
        return pa.array(paths, pa.list_(pa.int32()))

    return segmented_df.union(
        checkpoint_to_storage(
            long_words_df.withColumn("ids", segment("word")), "long-words"
        )
    )


def _decode_lattices(words_df: DataFrame, model: PieceModel) -> DataFrame:
    spark = words_df.sparkSession
    length = F.length("word")
    max_piece_length = pc.max(pc.utf8_length(model.pieces["piece"])).as_py()
    (total_chars,) = words_df.agg(F.zeroifnull(F.sum(length))).first()
    start, end = F.col("start"), F.col("end")
    substrings_df = (
        words_df.repartition(
            num_partitions_for(total_chars, _CHARACTERS_PER_TASK), "word"
        )
        .withColumn("start", F.explode(F.sequence(F.lit(0), length - 1)))
        .withColumn(
            "end",
            F.explode(F.sequence(start + 1, F.least(start + max_piece_length, length))),
        )
        .withColumn("piece", F.substring("word", start + 1, end - start))
    )
    # Safe to broadcast: the piece table is bounded by the vocabulary size, not the corpus size.
    joined_df = substrings_df.join(
        F.broadcast(spark.createDataFrame(model.pieces)), "piece", "left"
    )
    cost = F.coalesce("cost", F.lit(model.unknown_cost()))
    codes = F.when(F.col("id").isNull(), _fallback_steps(model)).otherwise(
        _piece_codes(max_piece_length)
    )
    edge = F.struct(start, end, cost.alias("cost"), codes.alias("codes"))
    edges_df = joined_df.filter(F.col("id").isNotNull() | (end == start + 1))
    lattices = edges_df.select(*words_df.columns, edge.alias("edge")).groupBy(
        *words_df.columns
    )
    lattices = lattices.agg(F.collect_list("edge").alias("edges"))
    best_path = (_bpe_path if model.priorities else _unigram_path)(
        F.col("edges"), length
    )
    segmented_df = lattices.select(
        *words_df.columns, _path_to_ids(best_path).alias("ids")
    )
    with session_settings(spark, _IN_MEMORY_AGG_CONF):
        return checkpoint_to_storage(segmented_df, "segmented")


def _broadcast_model(
    spark: SparkSession, factory: Callable[[PieceModel], T], model: PieceModel
) -> Callable[[], T]:
    """Broadcast the model and return a getter for ``factory(model)``, cached per worker.

    The model is sent as a plain tuple because its class may not be importable on executors.
    """
    return cache_per_worker(
        spark, lambda fields: factory(PieceModel(*fields)), tuple(model)
    )


def _viterbi(
    edges: Column,
    length: Column,
    initial_path: Column,
    extend: Callable[[Column, Column], Column],
) -> Column:
    """Return a word's best path by computing the minimum path ending at each position."""

    def advance(best_paths: Column, position: Column) -> Column:
        incoming_edges = F.filter(edges, lambda edge: edge["end"] == position)
        candidates = F.transform(
            incoming_edges, lambda edge: extend(best_paths[edge["start"]], edge)
        )
        return F.concat(best_paths, F.array(F.array_min(candidates)))

    return F.aggregate(F.sequence(F.lit(1), length), F.array(initial_path), advance)[
        length
    ]


def _bpe_path(edges: Column, length: Column) -> Column:
    """Return the best BPE path as sorted codes, which also serve as its comparison key."""

    def extend(path: Column, edge: Column) -> Column:
        return F.sort_array(F.concat(path, edge["codes"]))

    return _viterbi(edges, length, array_literal([], "array<long>"), extend)


def _unigram_path(edges: Column, length: Column) -> Column:
    """Return the codes of the lowest-cost unigram path."""

    def make_path(cost: Column, codes: Column) -> Column:
        return F.struct(cost.alias("cost"), codes.alias("codes"))

    def extend(path: Column, edge: Column) -> Column:
        return make_path(
            path["cost"] + edge["cost"], F.concat(path["codes"], edge["codes"])
        )

    return _viterbi(
        edges, length, make_path(F.lit(0.0), array_literal([], "array<long>")), extend
    )["codes"]


def _encode_step(piece_id: Column, byte_index: int = 0) -> Column:
    position = F.col("start").cast("long") * _CHARACTER_BYTES + byte_index
    return F.shiftleft(position, _ID_BITS) + piece_id + _STEP_CODE_BASE


def _path_to_ids(path: Column) -> Column:
    steps = F.filter(path, lambda code: code >= _STEP_CODE_BASE)
    return F.transform(
        steps, lambda step: step.bitwiseAND((1 << _ID_BITS) - 1).cast("int")
    )


def _piece_codes(max_piece_length: int) -> Column:
    """Return a piece's merge codes, shifted to its position in the word, plus its step code.

    The array is unrolled because ``transform`` would fall back from codegen for every edge.
    """
    shifted = (
        F.get("merges", i) + F.col("start") * (MAX_POSITIONS + 1)
        for i in range(max_piece_length)
    )
    return F.concat(
        F.slice(F.array(*shifted), 1, F.size("merges")),
        F.array(_encode_step(F.col("id"))),
    )


def _fallback_steps(model: PieceModel) -> Column:
    """Return step codes for an out-of-vocabulary character: byte fallback or the unknown id."""
    if not model.byte_ids:
        return F.array(_encode_step(F.lit(model.unknown_id)))
    byte_ids = array_literal(model.byte_ids, "array<int>")

    def encode_byte(byte_index: int) -> Column:
        byte_value = F.conv(
            F.substring(F.hex("piece"), 2 * byte_index + 1, 2), 16, 10
        ).cast("int")
        return _encode_step(F.get(byte_ids, byte_value), byte_index)

    return F.slice(
        F.array(*map(encode_byte, range(_CHARACTER_BYTES))), 1, F.octet_length("piece")
    )


def _lexicon_cutoff_and_size(
    words_df: DataFrame, max_lexicon_bytes: int
) -> tuple[int, int]:
    """Return the lexicon's minimum word frequency and its resulting size in bytes.

    The cutoff is the smallest power of two that keeps the lexicon within ``max_lexicon_bytes``.
    """
    entry_bytes = F.length("word") + 4 * F.size("ids") + _LEXICON_ENTRY_BYTES
    buckets = (
        words_df.groupBy(F.length(F.bin("uses"))).agg(F.sum(entry_bytes)).collect()
    )
    total_bytes = 0
    for bit_length, bucket_bytes in sorted(buckets, reverse=True):
        if total_bytes + bucket_bytes > max_lexicon_bytes:
            return 1 << bit_length, total_bytes
        total_bytes += bucket_bytes
    return 1, total_bytes
