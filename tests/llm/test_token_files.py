"""Tests for token file round trips, format compatibility and corruption detection."""

import io
import struct
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from tokenizers import Tokenizer

from habitlens.llm import seekable
from habitlens.llm.token_files import read_token_files, write_token_files
from habitlens.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    to_row_multiset,
    make_df,
    generate_text,
)


def serialize_documents(documents, id_bytes=2):
    stream = pa.BufferOutputStream()
    writer = seekable.Writer(stream, id_bytes, level=1)
    for doc_id, token_ids in documents:
        writer.add(doc_id, np.array(token_ids))
    writer.finish()
    return bytearray(stream.getvalue())


def test_file_is_compatible_with_standard_zstd_decoder_and_seekable_format():
    content = serialize_documents([(7, [1, 2, 3]), (None, [65_535])])
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(content), read_across_frames=True
    )
    assert zstd_reader.read() == struct.pack("<4H", 1, 2, 3, 65_535)
    assert struct.unpack("<IBI", content[-9:]) == (3, 0x80, 0x8F92EAB1)
    magic, seek_table_size, compressed_size, decompressed_size, checksum = (
        struct.unpack_from("<5I", content, -9 - 36 - 8)
    )
    first_frame = zstandard.decompress(bytes(content[:compressed_size]))
    assert (magic, seek_table_size, decompressed_size) == (0x184D2A5E, 45, 6)
    assert checksum == xxhash.xxh64(first_frame).intdigest() % 2**32


def test_corruption_is_detected_and_isolated_to_its_frame():
    content = serialize_documents([(1, [0x1234] + [5]), (2, [70_000])], id_bytes=4)
    # Flip one bit to simulate corruption.
    content[content.index(b"\x34\x12")] ^= 1
    reader = seekable.Reader(pa.BufferReader(bytes(content)))
    assert reader.ids(1).tolist() == [70_000]
    with pytest.raises(seekable.CorruptFileError, match="checksum"):
        reader.ids(0)
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(seekable.CorruptFileError):
            seekable.Reader(pa.BufferReader(bytes(truncated)))
    with pytest.raises(ValueError, match="2 bytes"):
        serialize_documents([(1, [70_000])])


def test_round_trip_orders_by_doc_id_and_supports_id_filter(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    rng = Random(11)
    tokenizer_file = tokenizer_path("word_bpe_49k.json")
    output_dir = tmp_path / "a corpus"
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        generate_text(rng, 20_000),
        *(generate_text(rng, 40) for _ in range(20)),
    ]
    rows = [
        (-5, "first"),
        *enumerate(texts),
        (99, "b"),
        (99, "a"),
        (99, "a"),
        (None, "last"),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    offset = 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, offset, struct.pack(f"<{len(token_ids)}I", *token_ids))
        )
        offset += len(token_ids)

    docs = make_df(
        session,
        DOCUMENTS_SCHEMA,
        rng.sample(rows, len(rows)),
        clashing="ids start file",
    )
    write_token_files(docs, str(output_dir), tokenizer_file, end_id=1, file_bytes=2000)
    # Simulate a partial file left by a task attempt on a lost executor.
    (output_dir / "tokens-00000000-00000-lost.zst").write_bytes(b"half")
    assert len(list(output_dir.glob("*.zst"))) > 4
    assert to_row_multiset(read_token_files(session, str(output_dir))) == Counter(
        expected
    )
    filtered = read_token_files(session, str(output_dir), doc_ids=[99, 3, 1000])
    assert to_row_multiset(filtered) == Counter(
        row for row in expected if row[0] in (3, 99)
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), tokenizer_file, end_id=1)
