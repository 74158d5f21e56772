"""Task-local SentencePiece steps: pre-tokenization, long-word segmentation and detokenization."""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from habitlens.llm.arrays import binary_array, byte_view, chunk_slices
from habitlens.llm.piece_model import SPACE_MARK, PieceModel, merge_greedily

_TEXT_BYTES_PER_BATCH = 2 << 20
_IDS_PER_BATCH = 1 << 19
_PAIR_CACHE_SIZE = 1 << 16


class PreTokenizer:
    """Normalizes texts and splits them between characters that are not adjacent in any piece."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        bigrams = {
            pair
            for piece in model.pieces["piece"].to_pylist()
            for pair in pairwise(piece)
        }
        code_points = np.array(
            [[ord(left), ord(right)] for left, right in bigrams], int
        ).reshape(-1, 2)
        alphabet = np.unique(code_points)
        self._letter = np.zeros(0x110000, np.int32)
        self._letter[alphabet] = np.arange(1, len(alphabet) + 1)
        self._apart = np.ones((len(alphabet) + 1,) * 2, bool)
        self._apart[*self._letter[code_points].T] = False

    def split(self, texts: pa.Array) -> Iterator[tuple[slice, pa.Array, np.ndarray]]:
        """Yield the row slice, words and per-text word offsets for each batch of texts."""
        for row_slice in chunk_slices(texts, _TEXT_BYTES_PER_BATCH):
            data, text_offsets = byte_view(
                self._normalize(texts[row_slice].fill_null(""))
            )
            code_points = np.frombuffer(
                str(data, "utf-8").encode("utf-32-le"), np.int32
            )
            char_indices = self._letter.take(code_points)
            is_boundary = np.append(data & 0xC0 != 0x80, False)
            can_split = self._apart.take(
                char_indices[:-1] * len(self._apart) + char_indices[1:]
            )
            is_boundary[1:][is_boundary[1:].copy()] = can_split
            is_boundary[text_offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            yield row_slice, binary_array(data, boundaries), np.searchsorted(
                boundaries, text_offsets
            )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self._model.normalizer:
            texts = pa.array(
                map(self._model.normalizer.normalize, texts.to_pylist()), pa.string()
            )
        elif self._model.leading_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, SPACE_MARK, " ")


class LongWordSegmenter:
    """Runs Viterbi with backpointers on words whose lattice is too large to fit in one row.

    Time and memory are linear in word length. A path matches greedy BPE if and only if every pair
    of adjacent pieces keeps its boundary when merged in isolation, so no merge lists are needed.
    """

    def __init__(self, model: PieceModel) -> None:
        vocab = model.pieces.select(["piece", "id", "cost"]).to_pydict()
        self._ids = dict(zip(vocab["piece"], vocab["id"]))
        self._costs = dict(zip(vocab["piece"], vocab["cost"]))
        self._model = model
        self._unknown_cost = model.unknown_cost()
        self._longest = max(map(len, self._ids))
        self._may_follow = functools.lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def segment(self, word: str) -> list[int]:
        """Return the token ids of the best path, preferring the longer last piece on ties."""
        costs = array("d", [0.0])
        backpointers = array("i", [0])

        def iter_candidates(end: int) -> Iterator[tuple[float, int]]:
            for start in range(max(0, end - self._longest), end):
                piece = word[start:end]
                is_edge = piece in self._ids or len(piece) == 1
                if is_edge and self._may_follow(
                    word[backpointers[start] : start], piece
                ):
                    yield costs[start] + self._costs.get(
                        piece, self._unknown_cost
                    ), start

        for end in range(1, len(word) + 1):
            cost, start = min(iter_candidates(end))
            costs.append(cost)
            backpointers.append(start)
        reversed_ids, end = [], len(word)
        while end:
            reversed_ids += reversed(self._ids_of(word[backpointers[end] : end]))
            end = backpointers[end]
        return reversed_ids[::-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        priorities = self._model.priorities
        return (
            not priorities or len(left) in merge_greedily(left + right, priorities)[1]
        )

    def _ids_of(self, piece: str) -> list[int]:
        if piece in self._ids or not self._model.byte_ids:
            return [self._ids.get(piece, self._model.unknown_id)]
        return [self._model.byte_ids[byte] for byte in piece.encode()]


class Detokenizer:
    """Decodes lists of token ids into text."""

    def __init__(self, model: PieceModel) -> None:
        self._spellings = pa.array(model.spellings, pa.binary())
        self._unknown_id = model.unknown_id
        self._prefix = b" " * model.leading_space

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string, preserving null lists as null."""
        texts = []
        for row_slice in chunk_slices(id_lists, _IDS_PER_BATCH):
            ids = id_lists[row_slice].flatten().fill_null(self._unknown_id).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id
            )
            list_offsets = np.cumsum(
                [0, *id_lists[row_slice].value_lengths().fill_null(0).to_pylist()]
            )
            data, byte_offsets = byte_view(self._spellings.take(ids))
            for text_bytes in binary_array(
                data, byte_offsets[list_offsets]
            ).to_pylist():
                texts.append(
                    text_bytes.removeprefix(self._prefix)
                    .decode(errors="replace")
                    .encode()
                )
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )
