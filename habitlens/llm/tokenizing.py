"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library.

Each text's ids are packed into one binary value of little-endian unsigned 32-bit integers, so
Spark can copy, slice and checksum them without per-element processing.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from habitlens.llm.arrays import binary_array, byte_view, chunk_slices
from habitlens.llm.frames import cache_per_worker

Encoder = Callable[[pa.Array], Iterator[pa.Array]]

ID_TYPE = np.dtype("<u4")

_TEXT_BYTES_PER_BATCH = 4 << 20
_WORD_CACHE_SIZE = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32
# For these words, normalization and pre-tokenization only change how the leading space is encoded.
_PLAIN_WORD = re.compile(rb" ?[a-z]+")

# Tokenizer steps that give the same result whether applied to the full text or word by word.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_encoder(spark: SparkSession, path: str, end_id: int) -> Encoder:
    """Return an executor-side function that encodes binary texts as token ids in chunks.

    Each text is encoded in full without adding special tokens, then ``end_id`` is appended. Nulls
    are treated as empty. The tokenizer file is read on the driver and sent to the executors; its
    truncation and padding settings are ignored.
    """
    get_encoder = cache_per_worker(
        spark, WordEncoder, Path(path).read_text(encoding="utf-8")
    )
    end_id_bytes = np.array(end_id, ID_TYPE).tobytes()

    def encode(texts: pa.Array) -> Iterator[pa.Array]:
        for chunk in chunk_slices(texts, _TEXT_BYTES_PER_BATCH):
            yield pc.binary_join_element_wise(
                get_encoder().encode(texts[chunk]), end_id_bytes, b""
            )

    return encode


def token_ids(text: Column, encode: Encoder) -> Column:
    """Encode a text column as packed token ids."""

    @F.arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from encode(texts)

    return tokenize(text.cast("binary"))


class WordEncoder:
    """Tokenizer wrapper that produces the same ids several times faster by caching them per word.

    Texts are split only at boundaries that no token can span. If this cannot be guaranteed for a
    tokenizer, the encoder falls back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.wordwise = _supports_word_encoding(json.loads(tokenizer_json))
        self.known: dict[bytes, bytes] = {}
        if self.wordwise:
            ((pre_token, _),) = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")
            self._model = self.tokenizer.model
            self._space = pre_token.removesuffix("a")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, text_offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.wordwise:
            is_boundary[1:-1] = _word_boundary_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        id_buffer, id_offsets = byte_view(
            pa.array(ids, pa.binary()).take(words.indices)
        )
        return binary_array(
            id_buffer, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        if len(self.known) > _WORD_CACHE_SIZE:
            self.known.clear()
        return [
            self._learn(word) if cached_ids is None else cached_ids
            for word, cached_ids in zip(words, map(self.known.get, words))
        ]

    def _learn(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self.wordwise and _PLAIN_WORD.fullmatch(word):
            ids = [
                token.id
                for token in self._model.tokenize(text.replace(" ", self._space))
            ]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = array("I", ids).tobytes()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self.known[word] = packed_ids
        return packed_ids


def _supports_word_encoding(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config[component]
            else []
        )

    def is_byte_level_without_prefix(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_within_word(token: dict) -> bool:
        strips_whitespace = token["lstrip"] or token["rstrip"]
        return (
            not strips_whitespace
            and re.fullmatch(r"<[\w|/]+>", token["content"]) is not None
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return bool(
        pre_tokenizers
        and (pre_tokenizers[0] == _WORDWISE_SPLIT or pre_tokenizers[0].get("use_regex"))
        and all(
            step == _WORDWISE_SPLIT or is_byte_level_without_prefix(step)
            for step in pre_tokenizers
        )
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and not config["model"].get("dropout")
        and all(map(is_within_word, config["added_tokens"]))
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return whether there is a word boundary between each pair of adjacent bytes.

    Boundaries occur before whitespace that follows a visible character, between a letter and a
    period or comma, and after a single newline.
    """

    def char_mask(characters: str) -> np.ndarray:
        lookup_table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(data.tobytes().translate(lookup_table), bool)

    # Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    is_visible_ascii = char_mask(
        string.ascii_letters + string.digits + string.punctuation
    )
    ends_visible_char = is_visible_ascii | np.roll(is_two_byte_lead, 1)
    is_boundary = ends_visible_char[:-1] & char_mask(" \n")[1:]
    is_single_newline = (
        is_boundary[:-1]
        & (data[1:-1] == ord("\n"))
        & (is_visible_ascii | is_two_byte_lead)[2:]
    )
    is_boundary[1:] |= is_single_newline
    return is_boundary | char_mask(string.ascii_letters)[:-1] & char_mask(".,")[1:]
