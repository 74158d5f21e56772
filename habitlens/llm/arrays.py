"""Convert texts and vectors between Arrow and NumPy inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def chunk_slices(values: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Return slices of about ``chunk_size`` bytes or elements each, to bound memory usage.

    A text or list is never split across slices.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_size
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(values)]))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every ``(start, length)`` pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Stack numeric lists as the rows of a zero-padded matrix with at least ``width`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
