"""Tests for Spark lattice segmentation against SentencePiece and brute-force search."""

import pickle
from collections import Counter
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from habitlens.llm import sentence_pieces
from habitlens.llm.lexicon import distribute_lexicon
from habitlens.llm.piece_model import PieceModel, load_piece_model, unigram_table
from habitlens.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_df,
    generate_text,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.mark.parametrize("lexicon_bytes", [sentence_pieces.MAX_LEXICON_BYTES, 5000])
def test_ids_match_sentencepiece_regardless_of_lexicon_size(spark, path, lexicon_bytes):
    rng = Random(14)
    model = load_piece_model(path)
    reference = SentencePieceProcessor(path)
    pieces = model.pieces["piece"].to_pylist()
    texts = [
        *EDGE_CASE_TEXTS,
        "a ▁mark",
        generate_text(rng, 20_000),
        "".join(rng.choices(pieces, k=2000)),
    ]
    texts += [generate_text(rng, 50, language) for language in SYLLABLES]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, "same id"),
        (None, "no id"),
        (99, None),
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows, clashing="ids word rare row")
    encoded_df = sentence_pieces.encode(docs_df, model, lexicon_bytes)
    decoded_col = sentence_pieces.decode(spark, F.col("ids"), model)
    actual = encoded_df.select(
        "doc_id", "text", "ids", decoded_col, "round_trip", "rare"
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for _, text, ids, decoded_text, round_trip, extra in actual:
        assert ids == (None if text is None else reference.encode(text))
        assert (decoded_text, extra) == (text and text.replace("▁", " "), "extra")
        assert round_trip == (decoded_text == text)


def test_broadcast_size_does_not_grow_with_vocabulary(spark, path, monkeypatch):
    broadcast = spark.sparkContext.broadcast
    sizes = []

    def broadcast_spy(value):
        sizes[-1] += len(pickle.dumps(value))
        return broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    for text in ("one", generate_text(Random(18), 10_000)):
        sizes.append(0)
        docs_df = make_df(spark, DOCUMENTS_SCHEMA, [(1, text)])
        encoded_df = sentence_pieces.encode(docs_df, load_piece_model(path))
        assert encoded_df.first().ids == SentencePieceProcessor(path).encode(text)
    assert sizes[1] - sizes[0] < 1000


@pytest.mark.parametrize("shard_count", [1, 7, 200])
def test_lexicon_lookup_is_independent_of_shard_count(spark, shard_count):
    ids_by_word = {f"word{i}".encode(): [i, i + 1] for i in range(60)}
    words_df = spark.createDataFrame(
        list(ids_by_word.items()), "word binary, ids array<int>"
    )
    lexicon = distribute_lexicon(words_df, shard_count)()
    words = pa.array([*ids_by_word, b"rare", b"word7"])
    doc_offsets = [0, 60, 62]
    assert lexicon.missing(words, doc_offsets).to_pylist() == [[], [b"rare"]]
    actual = lexicon.assemble(
        words, doc_offsets, pa.array([{"word": b"rare", "ids": [99]}])
    )
    assert actual.to_pylist() == [sum(ids_by_word.values(), []), [99, 7, 8]]


def test_decodes_very_long_word_and_invalid_ids(spark, path):
    model = load_piece_model(path)
    text = "é" + "ab" * 20_000
    encoded_df = sentence_pieces.encode(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, text)]), model
    )
    invalid_ids = F.array(*map(F.lit, [1, -1, None, 10**6, model.byte_ids[0xFF]]))
    decoded_cols = (
        sentence_pieces.decode(spark, ids, model) for ids in (F.col("ids"), invalid_ids)
    )
    assert encoded_df.select(*decoded_cols).first() == (text, "⁇  ⁇  ⁇ \ufffd")


def test_words_exceeding_lattice_limit_match_sentencepiece(spark, path):
    rng = Random(16)
    reference = SentencePieceProcessor(path)
    # Synthetic strings in which every adjacent character pair occurs in some vocabulary piece.
    texts = [
        "b" + "a" * 1500,
        "the" * 700,
        "x" + " " * 1111 + "y",
        "-" * 513,
        "-" * 511,
    ]
    texts += [
        "".join(rng.choices(letters, k=3000)) for letters in ("aeinrst", "ab", "=- ")
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))
    actual = (
        sentence_pieces.encode(docs_df, load_piece_model(path))
        .select("text", "ids")
        .collect()
    )
    assert dict(actual) == {text: reference.encode(text) for text in texts}


def test_linear_search_matches_lattice(spark, path):
    rng, model = Random(17), load_piece_model(path)
    pieces = [*model.pieces["piece"].to_pylist(), *["🫠", "\x00"] * 1000]
    words = {"".join(rng.choices(pieces, k=4)) for _ in range(300)}
    words_df = spark.createDataFrame([(word,) for word in words], "word string")
    lattice_df, linear_df = (
        sentence_pieces.segment_words(words_df, model, max_chars)
        for max_chars in (512, 0)
    )
    assert dict(linear_df.collect()) == dict(lattice_df.collect())


@pytest.mark.parametrize(
    "lattice_characters", [sentence_pieces.MAX_LATTICE_CHARACTERS, 2]
)
def test_unigram_model_selects_most_likely_segmentation(spark, lattice_characters):
    rng = Random(15)
    pieces = ["a", "b", "ab", "ba", "aa", "aba", "bab", "abab"]
    ids = {piece: piece_id for piece_id, piece in enumerate(pieces, start=1)}
    scores = {piece: -rng.randint(8, 40) / 8 for piece in pieces}
    model = PieceModel(unigram_table(ids, scores), [], byte_ids=[], unknown_id=0)

    def list_segmentations(word):
        prefixes = [piece for piece in pieces if word.startswith(piece)]
        return (
            [
                [p, *rest]
                for p in prefixes
                for rest in list_segmentations(word[len(p) :])
            ]
            if word
            else [[]]
        )

    words = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("ab", repeat=size)
    ]
    words_df = spark.createDataFrame(
        [(word,) for word in [*words, "a?b"]], "word string"
    )
    actual = dict(
        sentence_pieces.segment_words(words_df, model, lattice_characters).collect()
    )
    assert actual.pop("a?b") == [1, 0, 2]
    for word in words:
        segmentation = [pieces[piece_id - 1] for piece_id in actual[word]]
        assert "".join(segmentation) == word
        assert sum(map(scores.get, segmentation)) == max(
            sum(map(scores.get, s)) for s in list_segmentations(word)
        )
