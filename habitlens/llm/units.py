"""Tokenization of texts into the units used to measure duplicate spans: bytes or words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from habitlens.llm.arrays import binary_array, byte_view


class Bytes:
    """Concatenated texts, with one entry per byte in ``values`` and text offsets in ``bounds``."""

    def __init__(self, texts: pa.Array) -> None:
        self.values, self.bounds = byte_view(texts)

    def symbols(self) -> np.ndarray:
        """Return the units as small integer codes, in a dtype that fits one extra symbol."""
        return self.values.astype(np.uint16)

    def extents(
        self, row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Convert unit spans to start and end byte offsets relative to each row's text."""
        return np.stack([starts, ends]) - self.bounds[row_idx]


class Words:
    """Word-level counterpart of ``Bytes``. Each word's value is its hash."""

    def __init__(self, texts: pa.Array) -> None:
        data, self._offsets = byte_view(texts)
        self._starts, self._ends = word_boundaries(data, self._offsets)
        word_offsets = np.append(0, np.cumsum(self._ends - self._starts))
        encoded = binary_array(
            data[_is_word_byte(data)], word_offsets
        ).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        self._numbers = encoded.indices.to_numpy()
        self.values = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self._numbers
        ]
        self.bounds = self._starts.searchsorted(self._offsets)

    def symbols(self) -> np.ndarray:
        return self._numbers

    def extents(
        self, row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return (
            np.stack([self._starts[starts], self._ends[ends - 1]])
            - self._offsets[row_idx]
        )


Unit = type[Bytes] | type[Words]


def word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets, splitting on ASCII whitespace and text boundaries."""
    in_word = _is_word_byte(data)
    prev_in_word = np.append(False, in_word)
    next_in_word = np.append(in_word, False)
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
