"""Exact substring deduplication: remove every long byte string that is repeated in a corpus.

The suffix array of the full corpus would not fit on one machine, so it is partitioned by content:

1. A *window* is a substring of the minimum length, and its *anchor* (minimizer) is the smallest
   hash of its n-grams. Identical windows have the same anchor. Texts are split into overlapping
   *segments*, each a run of windows sharing an anchor, and only the segment hashes are shuffled.
2. An anchor that occurs once cannot belong to a repeat, and a duplicated segment is repeated in
   full. If these rules leave any segment of an anchor unresolved, the anchor's distinct segments
   are fetched and grouped by anchor into blocks.
3. A suffix array and a Burrows-Wheeler transform are built for each block. Bounded interval
   expansion (``bwt``) then identifies the suffixes that share a full window.
4. If an anchor has too many distinct segments for one block, for example at the boundary of a very
   common passage, they are processed recursively with longer n-grams. Once the n-gram spans the
   whole window, an anchor identifies a single string. Nothing is capped or sampled.

A passage of many short words can fall below the byte threshold, so the same algorithm also runs
with words as units. Both searches fetch their segments in one join, since it shuffles all texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.llm import bwt
from habitlens.llm.arrays import chunk_slices, concat_ranges
from habitlens.llm.frames import (
    nest_columns,
    checkpoint_to_storage,
    text_join_key,
    unnest_columns,
)
from habitlens.llm.units import Bytes, Unit, Words, word_boundaries
from habitlens.operators.joins import union_by_name
from habitlens.storage.workspace import scratch_folder

MAX_ANCHOR_BYTES = 3 * bwt.MAX_SYMBOLS // 4

_TEXT = ["owner", "version"]
_PIECE = ["anchor", "digest"]
# Positions are in search units (bytes or words); ``offset`` and ``size`` are always in bytes.
_SEGMENT_SCHEMA = (
    "owner long, version long, copies long, start long, length long, offset long, size long, "
    "anchor long, digest long"
)
_SPAN_SCHEMA = "owner long, version long, start long, end long"
_RUNS_TYPE = "array<struct<start: long, end: long>>"
_RESULT_SCHEMA = f"removed {_RUNS_TYPE}, kept binary, passages {_RUNS_TYPE}"

_BLOCK_BYTES = bwt.MAX_SYMBOLS // 8
_HASH_BATCH_SIZE = 1 << 15
_CHUNKS_PER_BATCH = 64
_TEXT_BYTES_PER_BATCH = 1 << 20
_NARROWING = 18
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class _Segment(NamedTuple):
    anchor: int
    digest: int
    copies: int
    data: bytes


class _SearchSpec(NamedTuple):
    """Search parameters: the unit, the window length and the number of n-grams per window."""

    unit: Unit
    window: int
    grams: int


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    anchor_bytes: int = MAX_ANCHOR_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Add ``removed`` (maximal repeated byte ranges ``[start, end)``) and ``kept`` (other bytes).

    A byte of the UTF-8 text is removed if it lies in a substring of length ``min_bytes`` that also
    occurs at another position in any text, overlapping or not. All occurrences are removed, so no
    tie-breaking is needed. Matches never cross text boundaries. ``anchor_bytes`` limits how much
    text one anchor contributes to a block and does not affect the result.

    Setting ``min_words`` adds ``passages``: the maximal byte ranges covered by repeated sequences
    of that many words, ignoring differences in ASCII whitespace. Passages are only reported and do
    not affect ``removed`` or ``kept``.

    Null texts are treated as empty, and long texts are not truncated. Repeated rows count as
    duplicates. Ids may be null or non-unique. All rows are preserved; existing columns with the
    same names as the output columns are overwritten.
    """
    docs_with_spans = _with_spans(
        docs, min_bytes, min_words, anchor_bytes, id_col, text_col
    )
    result = _apply_udf_once(
        docs_with_spans, text_col, _remove_byte_spans, _RESULT_SCHEMA
    )
    output_cols = ["removed", "kept", "passages"] if min_words else ["removed", "kept"]
    return unnest_columns(
        result, **{name: F.col("result")[name] for name in output_cols}
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Remove the ranges found by ``find_repeats`` from each text, preserving rows and columns.

    If ``min_words`` is set, ``passages`` are removed too. Both kinds of range are computed on the
    original text. Partially removed multi-byte characters are dropped. Null texts stay null.
    """
    docs_with_spans = _with_spans(
        docs, min_bytes, min_words, MAX_ANCHOR_BYTES, id_col, text_col
    )
    result = _apply_udf_once(docs_with_spans, text_col, _remove_text_spans, "string")
    return unnest_columns(
        result.withColumn("row", F.col("row").withField(text_col, F.col("result")))
    )


def _with_spans(
    docs: DataFrame,
    min_bytes: int,
    min_words: int | None,
    anchor_bytes: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Nest each row in a struct and add its repeated byte and word spans, which may overlap."""
    max_window = _BLOCK_BYTES // 2
    if not 0 < min_bytes <= max_window or anchor_bytes > MAX_ANCHOR_BYTES:
        raise ValueError(
            f"min_bytes must be 1 to {max_window}, anchor_bytes at most {MAX_ANCHOR_BYTES}"
        )
    if min_words is not None and not 0 < min_words <= max_window:
        raise ValueError(f"min_words must be 1 to {max_window}")
    nested_docs = nest_columns(docs, **text_join_key(id_col, text_col))
    data = F.col("row")[text_col].cast("binary").alias("data")
    texts = nested_docs.select(*_TEXT, F.lit(1).cast("long").alias("copies"), data)
    searches = {
        name: _SearchSpec(unit, window, grams=max(1, 3 * window // 4))
        for name, unit, window in (
            ("spans", Bytes, min_bytes),
            ("word_spans", Words, min_words),
        )
        if window is not None
    }
    docs_with_spans = nested_docs
    with scratch_folder(docs.sparkSession) as scratch_dir:
        spans_by_search = _repeated_spans(
            texts, list(searches.values()), anchor_bytes, scratch_dir
        )
        for name, spans in zip(searches, spans_by_search):
            spans_by_text = spans.groupBy(*_TEXT).agg(
                F.collect_set(F.array("start", "end")).alias(name)
            )
            docs_with_spans = docs_with_spans.join(
                checkpoint_to_storage(spans_by_text, name), _TEXT, "left"
            )
    if min_words is None:
        return docs_with_spans.withColumn(
            "word_spans", F.lit(None).cast("array<array<long>>")
        )
    return docs_with_spans


def _apply_udf_once(
    docs_with_spans: DataFrame, text_col: str, func: Callable, kind: str
) -> DataFrame:
    """Add ``result`` using a UDF, marked nondeterministic so that filters do not re-evaluate it."""
    udf = F.arrow_udf(func, kind).asNondeterministic()
    data = F.col("row")[text_col].cast("binary")
    return docs_with_spans.withColumn("result", udf(data, "spans", "word_spans"))


def _repeated_spans(
    texts: DataFrame, searches: list[_SearchSpec], anchor_bytes: int, scratch_dir: str
) -> list[DataFrame]:
    """For each search, return the spans of repeated windows in texts with ``copies == 1``."""
    candidates = [
        _candidate_segments(texts, search, scratch_dir) for search in searches
    ]
    distinct_segments = [
        _deduplicate_segments(segments, scratch_dir) for segments in candidates
    ]
    requests = (
        _segments_to_fetch(segments, scratch_dir).withColumn(
            "search", F.lit(search_index)
        )
        for search_index, segments in enumerate(distinct_segments)
    )
    fetched = _fetch(union_by_name(*requests), texts, scratch_dir)

    spans = []
    for search_index, search in enumerate(searches):
        search_input = fetched.filter(F.col("search") == search_index).drop("search")
        partial_matches = _search_segments(
            search_input, search, anchor_bytes, scratch_dir
        ).toDF(*_PIECE, "from", "to")
        full_matches = distinct_segments[search_index].filter(F.col("copies") > 1)
        full_matches = full_matches.select(
            *_PIECE, F.lit(0).alias("from"), F.col("length").alias("to")
        )
        matches = checkpoint_to_storage(
            union_by_name(partial_matches, full_matches), f"{scratch_dir}/found"
        )
        occurrences = (
            candidates[search_index].filter(F.col("copies") == 1).join(matches, _PIECE)
        )
        start, end = (F.col("start") + F.col(bound_col) for bound_col in ("from", "to"))
        spans.append(occurrences.select(*_TEXT, start.alias("start"), end.alias("end")))
    return spans


def _candidate_segments(
    texts: DataFrame, search: _SearchSpec, scratch_dir: str
) -> DataFrame:
    """Return the segments whose anchor occurs more than once. Later steps need only these."""

    def segment_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["data"], _TEXT_BYTES_PER_BATCH):
                yield from _split_into_segments(batch[chunk], *search)

    with scratch_folder(texts.sparkSession) as temp_dir:
        segments = checkpoint_to_storage(
            texts.mapInArrow(segment_texts, _SEGMENT_SCHEMA), f"{temp_dir}/pieces"
        )
        anchor_counts = segments.groupBy("anchor").agg(F.sum("copies").alias("uses"))
        repeated_anchors = checkpoint_to_storage(
            anchor_counts.filter(F.col("uses") > 1).select("anchor"),
            f"{temp_dir}/anchors",
        )
        return checkpoint_to_storage(
            segments.join(repeated_anchors, "anchor", "left_semi"),
            f"{scratch_dir}/shared",
        )


def _deduplicate_segments(segments: DataFrame, scratch_dir: str) -> DataFrame:
    """Deduplicate segments, keeping their total ``copies`` and one source location (``place``)."""
    location = F.struct(*_TEXT, "offset", "size")
    distinct_segments = segments.groupBy(*_PIECE, "length").agg(
        F.sum("copies").alias("copies"), F.min(location).alias("place")
    )
    return checkpoint_to_storage(distinct_segments, f"{scratch_dir}/distinct")


def _segments_to_fetch(distinct_segments: DataFrame, scratch_dir: str) -> DataFrame:
    """Select for byte comparison all segments of any anchor that has a non-duplicated segment."""
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.sum(F.col("place.size") + 1).alias("anchor_size"),
        F.min("copies").alias("fewest"),
    )
    unresolved_anchors = checkpoint_to_storage(
        anchor_stats.filter(F.col("fewest") == 1).drop("fewest"), f"{scratch_dir}/sizes"
    )
    return distinct_segments.join(unresolved_anchors, "anchor").select(
        "place.*", *_PIECE, "copies", "anchor_size"
    )


def _fetch(requests: DataFrame, texts: DataFrame, scratch_dir: str) -> DataFrame:
    """Extract the requested segments as standalone texts, keyed by anchor and digest."""
    request = F.struct(*requests.drop(*_TEXT).columns)
    requests_by_text = requests.groupBy(*_TEXT).agg(
        F.collect_list(request).alias("requests")
    )
    requests_by_text = checkpoint_to_storage(requests_by_text, f"{scratch_dir}/wanted")
    # The join already co-locates duplicate rows, so deduplicating here needs no extra shuffle.
    sources = requests_by_text.join(texts.drop("copies"), _TEXT).dropDuplicates(_TEXT)
    # Referencing the text here makes Spark read it once rather than once per segment.
    exploded = sources.select(
        "data", F.inline(F.when(F.length("data") > 0, F.col("requests")))
    )
    segments = exploded.select(
        F.col("anchor").alias("owner"),
        F.col("digest").alias("version"),
        "copies",
        F.substring("data", F.col("offset") + 1, F.col("size")).alias("data"),
        "anchor_size",
        "search",
    )
    return checkpoint_to_storage(segments, f"{scratch_dir}/fetched")


def _search_segments(
    segments: DataFrame, search: _SearchSpec, anchor_bytes: int, scratch_dir: str
) -> DataFrame:
    """Return the spans of repeated windows in the fetched segments that have no duplicates."""

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _Segment(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        for block in _group_into_blocks(rows):
            yield _block_repeats(block, search.unit, search.window)

    fits_in_block = (F.col("anchor_size") <= anchor_bytes) | F.lit(search.grams == 1)
    regular, oversized = (
        segments.filter(condition).drop("anchor_size")
        for condition in (fits_in_block, ~fits_in_block)
    )
    partitioned = regular.repartition("owner").sortWithinPartitions("owner")
    spans = partitioned.mapInArrow(search_blocks, _SPAN_SCHEMA)
    if oversized.isEmpty():
        return spans
    refined_search = search._replace(grams=max(1, search.grams // _NARROWING))
    return union_by_name(
        spans, *_repeated_spans(oversized, [refined_search], anchor_bytes, scratch_dir)
    )


def _anchors(
    data: np.ndarray, window: int, grams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum n-gram hash and whether its first n-gram has that hash."""
    values = data.astype(np.uint64) + 1
    length = 1
    gram_length = window - grams + 1
    while length < gram_length:
        step = min(length, gram_length - length)
        mixed = values[:-step] * np.uint64(_ODD_MULTIPLIER)
        values = (mixed ^ mixed >> 29) + values[step:] * np.uint64(2 * length + 1)
        length += step
    hashes = (values * np.uint64(_ODD_MULTIPLIER)).view(np.int64)
    min_hashes, covered = hashes, 1
    while covered < grams:
        step = min(covered, grams - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes, min_hashes == hashes[: len(min_hashes)]


def _run_boundaries(
    anchors: np.ndarray, anchor_is_first: np.ndarray, text_boundaries: np.ndarray
) -> np.ndarray:
    """Find where runs of windows start: at anchor changes, text boundaries and in periodic text.

    If the anchor's n-gram slides out of the window and an identical one replaces it, the run may
    contain a repeat of itself. It is split once at that point so that its anchor is counted twice.
    """
    anchor_changes = 1 + np.flatnonzero(anchors[1:] != anchors[:-1])
    boundaries = np.union1d(anchor_changes, text_boundaries.clip(0, len(anchors)))
    anchor_exits = 1 + np.flatnonzero(anchor_is_first)
    _, first_of_run = np.unique(
        boundaries.searchsorted(anchor_exits), return_index=True
    )
    return np.union1d(boundaries, anchor_exits[first_of_run])


def _split_into_segments(
    batch: pa.RecordBatch, unit: Unit, window: int, grams: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments at every anchor change, and at least every ``grams`` windows."""
    units = unit(batch["data"])
    data, bounds = units.values, units.bounds
    view, step = memoryview(data), _HASH_BATCH_SIZE
    text_boundaries = np.concatenate([bounds, bounds - window + 1])
    for chunk_offsets in batched(
        range(0, len(data) - window + 1, step), _CHUNKS_PER_BATCH
    ):
        chunk_anchors = [
            _anchors(data[offset : offset + step + window - 1], window, grams)
            for offset in chunk_offsets
        ]
        (anchors, anchor_is_first), base_offset = (
            map(np.concatenate, zip(*chunk_anchors)),
            chunk_offsets[0],
        )
        run_bounds = base_offset + _run_boundaries(
            anchors, anchor_is_first, text_boundaries - base_offset
        )
        segment_counts = -(-np.diff(run_bounds) // grams)
        starts = run_bounds[:-1].repeat(segment_counts) + grams * concat_ranges(
            0, segment_counts
        )
        ends = np.append(starts[1:], run_bounds[-1]) + window - 1
        rows = np.searchsorted(bounds, starts, side="right") - 1
        within_text = ends <= bounds[rows + 1]
        starts, ends, rows = starts[within_text], ends[within_text], rows[within_text]
        extents = zip(starts.tolist(), ends.tolist())
        digests = (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in extents)
        byte_starts, byte_ends = units.extents(rows, starts, ends)
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in (*_TEXT, "copies")}
            | {
                "start": starts - bounds[rows],
                "length": ends - starts,
                "offset": byte_starts,
                "size": byte_ends - byte_starts,
                "anchor": anchors[starts - base_offset],
                "digest": np.fromiter(digests, np.uint64).view(np.int64),
            }
        )


def _group_into_blocks(segments: Iterable[_Segment]) -> Iterator[list[_Segment]]:
    """Batch segments into blocks by size, never splitting an anchor across blocks."""
    block, size = [], 0
    for _, group in groupby(segments, attrgetter("anchor")):
        anchor_segments = list(group)
        block += anchor_segments
        size += sum(len(segment.data) + 1 for segment in anchor_segments)
        if size >= _BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _block_repeats(block: list[_Segment], unit: Unit, window: int) -> pa.RecordBatch:
    """Return the spans of repeated windows in each non-duplicated segment of a block."""
    anchors, digests, copies, texts = zip(*block)
    units = unit(pa.array(texts, pa.large_binary()))
    sizes = np.diff(units.bounds) + 1
    ends = np.cumsum(sizes)
    symbols = units.symbols()
    separator = symbols.max() + 1
    symbols = np.insert(symbols, units.bounds[1:], separator)

    suffixes = bwt.suffix_array(symbols, window)
    matches_previous = bwt.bounded_lcp_array(symbols[suffixes - 1], window) == window
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[suffixes[matches_previous | np.roll(matches_previous, -1)]] = True
    is_repeated &= np.repeat(np.array(copies) == 1, sizes)
    is_repeated &= np.arange(len(symbols)) + window < ends.repeat(sizes)

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    segment_indices = np.searchsorted(ends, run_starts, side="right")
    segment_starts = (ends - sizes)[segment_indices]
    return pa.record_batch(
        {
            "owner": np.array(anchors)[segment_indices],
            "version": np.array(digests)[segment_indices],
            "start": run_starts - segment_starts,
            "end": run_ends - 1 + window - segment_starts,
        }
    )


def _split_on_spans(
    data: bytes, spans: list[list[int]] | None
) -> tuple[list[dict], list[bytes]]:
    """Merge overlapping or adjacent spans and return them with the byte fragments outside them."""
    merged_spans, fragments, cursor = [], [], 0
    for start, end in sorted(spans or ()):
        if not merged_spans or start > cursor:
            fragments.append(data[cursor:start])
            merged_spans.append({"start": start})
        merged_spans[-1]["end"] = cursor = max(cursor, end)
    return merged_spans, [*fragments, data[cursor:]]


def _to_byte_spans(data: bytes, word_spans: list[list[int]] | None) -> list[list[int]]:
    """Convert word spans to byte spans, from the start of the first word to the end of the last."""
    if not word_spans:
        return []
    byte_starts, byte_ends = word_boundaries(
        np.frombuffer(data, np.uint8), np.array([0, len(data)])
    )
    span_starts, span_ends = np.array(word_spans).T
    return np.column_stack(
        [byte_starts[span_starts], byte_ends[span_ends - 1]]
    ).tolist()


def _remove_byte_spans(
    texts: pa.Array, spans: pa.Array, word_spans: pa.Array
) -> pa.Array:
    removed, kept, passages = [], [], []
    for text, row_spans, row_word_spans in zip(texts, spans, word_spans):
        data = text.as_py() or b""
        merged_spans, fragments = _split_on_spans(data, row_spans.as_py())
        removed.append(merged_spans)
        kept.append(b"".join(fragments))
        passages.append(
            _split_on_spans(data, _to_byte_spans(data, row_word_spans.as_py()))[0]
        )
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    fields = [
        pa.array(removed, spans_type),
        pa.array(kept, pa.binary()),
        pa.array(passages, spans_type),
    ]
    return pa.StructArray.from_arrays(fields, ["removed", "kept", "passages"])


def _remove_text_spans(
    texts: pa.Array, spans: pa.Array, word_spans: pa.Array
) -> pa.Array:
    """Remove the byte and word spans from each text.

    Fragments are decoded separately so that partial UTF-8 sequences cannot form a new character.
    """
    cleaned = texts.to_pylist()
    for row in np.flatnonzero(np.logical_or(spans.is_valid(), word_spans.is_valid())):
        passages = _to_byte_spans(cleaned[row], word_spans[row].as_py())
        _, fragments = _split_on_spans(
            cleaned[row], (spans[row].as_py() or []) + passages
        )
        cleaned[row] = "".join(
            fragment.decode(errors="ignore") for fragment in fragments
        ).encode()
    return pa.array(cleaned, pa.binary()).view(pa.string())
