"""Read and write token id files in the Zstandard seekable format.

::

    one frame per document: its token ids, little-endian, 2 or 4 bytes each
    a skippable frame: the token id width, then each document's id and null flag
    the seek table: each frame's compressed size, decompressed size and checksum,
        followed by a footer with the frame count

Any Zstandard decoder can decompress the whole file into a raw stream of token ids. For random
access, a reader starts from the footer to locate a document and decompresses only its frame.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Constants of the Zstandard seekable format.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

_INDEX_MAGIC = 0x184D2A50
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("missing", "?")])


class CorruptFileError(ValueError):
    """Raised when a token file is truncated, corrupted or in an unexpected format."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


class Writer:
    """Appends documents to a stream. Call ``finish`` to complete the file."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, level: int) -> None:
        self._stream = stream
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self._documents = bytearray()
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Write one document as a separate frame."""
        if int(ids.max(initial=0)) >> 8 * self._id_type.itemsize:
            raise ValueError(
                f"id {ids.max()} does not fit into {self._id_type.itemsize} bytes"
            )
        uncompressed = ids.astype(self._id_type).tobytes()
        self._add_frame(self._compressor.compress(uncompressed), uncompressed)
        self._documents += struct.pack("<q?", doc_id or 0, doc_id is None)
        self.size += _DOCUMENT_DTYPE.itemsize

    def finish(self) -> None:
        """Write the document index and the seek table."""
        doc_index = bytes([self._id_type.itemsize]) + self._documents
        self._add_frame(_skippable_frame(_INDEX_MAGIC, doc_index), b"")
        num_frames = len(self._entries) // _SEEK_ENTRY_DTYPE.itemsize
        footer = struct.pack(_FOOTER_FORMAT, num_frames, _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer))

    def _add_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            "<III", len(frame), len(uncompressed), _checksum(uncompressed)
        )
        self.size += len(frame) + _SEEK_ENTRY_DTYPE.itemsize


class Reader:
    """Provides random access to a token file.

    ``doc_ids`` and ``starts`` (offsets in tokens) have one entry per document frame.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._entries = _read_seek_table(file)
        frame_sizes = self._entries["stored"].astype(np.int64)
        self._offsets = np.cumsum(frame_sizes) - frame_sizes
        doc_index = self._frame(-1)[struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :]
        if len(doc_index) != 1 + (len(frame_sizes) - 1) * _DOCUMENT_DTYPE.itemsize:
            raise CorruptFileError("the document index does not match the seek table")
        self._id_type = np.dtype(f"<u{doc_index[0]}")
        documents = np.frombuffer(doc_index[1:], _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["missing"].copy()
        )
        token_counts = (
            self._entries["plain"][:-1].astype(np.int64) // self._id_type.itemsize
        )
        self.starts = np.cumsum(token_counts) - token_counts

    def ids(self, frame_index: int) -> np.ndarray:
        """Decompress one document, verify its checksum and return its token ids."""
        try:
            uncompressed = zstandard.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if _checksum(uncompressed) != self._entries["checksum"][frame_index]:
            raise CorruptFileError(f"frame {frame_index} does not match its checksum")
        return np.frombuffer(uncompressed, self._id_type)

    def _frame(self, frame_index: int) -> bytes:
        return self._file.read_at(
            int(self._entries["stored"][frame_index]), int(self._offsets[frame_index])
        )


def _read_seek_table(file: pa.NativeFile) -> np.ndarray:
    footer_size = struct.calcsize(_FOOTER_FORMAT)
    table_end = file.size() - footer_size
    if table_end < 0:
        raise CorruptFileError("the file is too short for a seek table")
    num_frames, flags, magic = struct.unpack(
        _FOOTER_FORMAT, file.read_at(footer_size, table_end)
    )
    table_start = table_end - num_frames * _SEEK_ENTRY_DTYPE.itemsize
    if (magic, flags) != (
        _FOOTER_MAGIC,
        _CHECKSUM_FLAG,
    ) or not 0 < table_start < table_end:
        raise CorruptFileError("the file does not end in a seek table")
    entries = np.frombuffer(
        file.read_at(table_end - table_start, table_start), _SEEK_ENTRY_DTYPE
    )
    if (
        entries["stored"].sum() + struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
        != table_start
    ):
        raise CorruptFileError("the seek table does not add up to the size of the file")
    return entries
