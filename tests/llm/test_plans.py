"""Tests that compare the plans' counts and digests with pure-Python reference values."""

import hashlib
import struct
import zlib
from itertools import accumulate

from tokenizers import Tokenizer

from habitlens.llm import plans
from habitlens.llm.__main__ import main
from habitlens.llm.tokenizing import tokenizer_path
from tests.llm.corpus import DOCUMENTS_SCHEMA, write
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_suffix_dedup import (
    reference_duplicate_passages,
    reference_duplicate_spans,
)
from tests.support import read_records, rows


def test_suffix_dedup_matches_reference_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = {row["doc_id"]: row["text"] for row in read_records(data_dir, "documents")}
    passages = dict(reference_duplicate_passages(texts.items(), 50))
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
            passage_bytes,
        )
        for doc_id, spans, retained in reference_duplicate_spans(
            sorted(texts.items()), 400
        )
        for num_bytes in [len(texts[doc_id].encode())]
        for passage_bytes in [sum(end - start for start, end in passages[doc_id])]
    ]
    assert any(num_removed for _, _, num_removed, *_ in expected)
    assert rows(plans.suffix_dedup(spark, data_dir)) == expected


def test_duplicate_passage_under_400_bytes_is_reported_but_not_removed(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(51))
    documents = [(1, f"one {passage}"), (2, f"{passage} two"), (3, "three"), (4, None)]
    result_df = plans.suffix_dedup(
        spark, write(tmp_path, "documents", DOCUMENTS_SCHEMA, documents)
    )
    expected = [(1, 0, len(passage)), (2, 0, len(passage)), (3, 0, 0), (4, 0, 0)]
    assert rows(result_df, "doc_id", "n_removed", "n_passage_bytes") == expected


def test_cli_writes_fingerprints_as_16_hex_digits(spark, tmp_path):
    documents = [(1, None), (2, " "), (3, "one two three"), (4, "four")]
    main(
        [
            "simhash_dedup",
            write(tmp_path, "documents", DOCUMENTS_SCHEMA, documents),
            f"{tmp_path}/out",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (doc_id, f"{reference_simhash(text):016x}", component_id)
        for (doc_id, text), component_id in zip(documents, [1, 1, 3, 4])
    ]


def test_token_counts_and_checksums(spark, tmp_path):
    documents = [(1, "Hello, world."), (2, None), (3, "größer")]
    data_dir = write(tmp_path, "documents", DOCUMENTS_SCHEMA, documents[::-1])

    def compute_digests(tokenizer_name, eos_id):
        tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
        for doc_id, text in documents:
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
            yield doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))

    packed_rows = rows(
        plans.best_fit_packing(spark, data_dir), "doc_id", "length", "ids_crc32"
    )
    assert packed_rows == list(compute_digests("byte_bpe_50k.json", 0))
    expected_digests = list(compute_digests("word_bpe_49k.json", 1))
    offsets = accumulate((length for _, length, _ in expected_digests), initial=0)
    actual = rows(
        plans.token_files(spark, data_dir), "doc_id", "n_tokens", "ids_crc32", "start"
    )
    assert actual == [
        (*digest, offset) for digest, offset in zip(expected_digests, offsets)
    ]
