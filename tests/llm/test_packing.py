"""Tests for tokenization, chunking and sequence packing against the reference tokenizer."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from habitlens.llm.bins import best_fit_decreasing, refine_by_swaps
from habitlens.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from habitlens.llm.tokenizing import ID_TYPE, WordEncoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    to_row_multiset,
    make_df,
    generate_text,
)


def ids_in(binary):
    return np.frombuffer(binary, ID_TYPE).tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = WordEncoder(tokenizer.to_str())
    assert encoder.wordwise
    rng = Random(9)
    alphabet = [*"ast'.,1É é\n\n  \t\u00a0\u0301\u2028Σ漢", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=12)) for _ in range(3000)
    ]
    actual = map(ids_in, encoder.encode(pa.array(texts)).to_pylist())
    assert list(actual) == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    (encoded,) = (
        WordEncoder(tokenizer.to_str()).encode(pa.array(["one, two."])).to_pylist()
    )
    assert ids_in(encoded) == tokenizer.encode("one, two.").ids


@pytest.mark.parametrize(
    "bins, capacity, fewest",
    [
        ([[6], [3]], 10, 1),
        (best_fit_decreasing([4, 4, 3, 3, 3, 3], 10), 10, 2),
        ([[12, 7], [11, 4, 4], [2]], 20, 2),
    ],
)
def test_moves_and_swaps_reduce_bin_count(bins, capacity, fewest):
    assert len(refine_by_swaps(bins, capacity)) == fewest < len(bins)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_refinement_preserves_items_and_never_lowers_sum_of_squared_loads(sizes):
    initial_bins = best_fit_decreasing(sizes, 30)
    bins = refine_by_swaps(initial_bins, 30)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(0 < sum(items) <= 30 for items in bins)
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )


def test_packs_each_token_exactly_once_without_gaps(spark):
    rng = Random(10)
    path = tokenizer_path("byte_bpe_50k.json")
    capacity = 64
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(rng, 3000),
    ]
    texts += [generate_text(rng, rng.randint(1, 14)) for _ in range(300)]
    rows = [*enumerate(texts), (20, texts[20]), (None, "no id")]
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            expected[
                doc_id, chunk_index, start, end - start, tuple(ids[start:end])
            ] += 1

    chunks_df = tokenize_and_chunk(
        make_df(spark, DOCUMENTS_SCHEMA, rows, clashing="ids piece"), path, capacity
    )
    clashing_df = chunks_df.selectExpr(
        "*", "'x' AS serial", "'x' AS position", "'x' AS `offset`"
    )
    packed_df = pack_chunks(clashing_df, capacity, shard_pieces=200)
    packed_rows = packed_df.collect()
    assert (
        Counter((*row[:4], tuple(ids_in(row.ids))) for row in packed_rows) == expected
    )

    sequences = {
        row.sequence_id: ids_in(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        assert sequences[row.sequence_id][row.offset :][: row.length] == ids_in(row.ids)
    num_tokens = sum(row.length for row in packed_rows)
    assert max(map(len, sequences.values())) <= capacity
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == len(
        packed_rows
    )
    assert len(sequences) <= 1.02 * num_tokens / capacity + 3


def test_packing_ignores_partitioning_and_rejects_oversized_chunks(spark):
    chunks_df = spark.range(40).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 7 + 1 AS length"
    )
    assert to_row_multiset(pack_chunks(chunks_df.coalesce(1), 10)) == to_row_multiset(
        pack_chunks(chunks_df.repartition(3), 10)
    )
    with pytest.raises(Exception, match="length of 1 to 6"):
        pack_chunks(chunks_df, 6).collect()
