"""Tests for each corpus pipeline stage, and for every plan on empty input."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from habitlens.llm import plans
from habitlens.llm.frames import checkpoint_to_storage
from habitlens.llm.tokenizing import ID_TYPE, tokenizer_path
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EMBEDDINGS_SCHEMA,
    PAGES_SCHEMA,
    SYLLABLES,
    make_df,
    generate_text,
    write,
)

CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint"
PLACEMENT_SCHEMA = "ids_crc32 bigint, sequence_id bigint, offset bigint"
SCHEMAS = {
    plans.top_k_search: "query_id bigint, rank int, vec_id bigint, score bigint",
    plans.embedding_dedup: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    plans.suffix_dedup: (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    ),
    plans.language_id: "doc_id bigint, held_out boolean, lang_pred string, score double",
    plans.sentence_pieces: "doc_id bigint, ids array<int>, n_tokens int, round_trip boolean",
    plans.best_fit_packing: f"{CHUNK_SCHEMA}, {PLACEMENT_SCHEMA}",
    plans.url_filter: "page_id bigint, host string, path string, rule string, verdict string",
    plans.token_files: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    plans.license_scan: "doc_id bigint, licenses array<string>, findings array<struct<",
    plans.simhash_dedup: "doc_id bigint, fingerprint string, component_id bigint",
    corpus_pipeline.run: f"{CHUNK_SCHEMA}, ids binary, {PLACEMENT_SCHEMA}",
}


@pytest.mark.parametrize("plan", SCHEMAS, ids=lambda plan: plan.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, plan):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "embeddings": EMBEDDINGS_SCHEMA,
        "pages": PAGES_SCHEMA,
    }.items():
        write(tmp_path, name, schema, [])
    result_df = plan(spark, str(tmp_path))
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(SCHEMAS[plan])
    assert result_df.collect() == []


def test_each_stage_processes_previous_stage_output(spark):
    rng = Random(17)
    clean = [
        (n, generate_text(rng, 80, language), language)
        for n, language in enumerate([*SYLLABLES] * 5)
    ]
    clean += [
        (20, generate_text(rng, 5000), None),
        (None, generate_text(rng, 50), "south"),
    ]
    passage = generate_text(rng, 90)
    prefix = generate_text(rng, 80)
    suffix = generate_text(rng, 80)
    invalid = [(30, None, "south"), (31, "", "south"), (32, "1 2 3", None)]
    duplicates = [
        clean[0],
        (40, clean[1][1], "south"),
        (41, clean[15][1] + " sol", "south"),
    ]
    overlapping = [
        (50, f"{prefix}<{passage}"),
        (51, f"{passage}>{suffix}"),
        (52, passage),
    ]
    rows = clean + invalid + duplicates + overlapping
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows, clashing="score kept row ids")

    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            checkpoint_to_storage(
                stage(spark, results[-1] if results else docs_df, ""), name
            )
        )
    assert [df.dtypes for df in results[:-1]] == [docs_df.dtypes] * 3
    filtered, deduplicated, trimmed, chunks = (df.collect() for df in results)

    def count_id_text_pairs(records):
        return Counter(row[:2] for row in records)

    expected = [*clean, (50, f"{prefix}<"), (51, f">{suffix}")]
    assert count_id_text_pairs(filtered) == count_id_text_pairs(
        clean + duplicates + overlapping
    )
    assert count_id_text_pairs(deduplicated) == count_id_text_pairs(clean + overlapping)
    assert count_id_text_pairs(trimmed) == count_id_text_pairs(expected)
    assert all(row.n_chars == len(row.text) and row.score == "extra" for row in trimmed)
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text, *_ in expected:
        doc_chunks = sorted(
            (row.piece, row.ids) for row in chunks if row.doc_id == doc_id
        )
        *ids, eos_id = np.frombuffer(
            b"".join(ids for _, ids in doc_chunks), ID_TYPE
        ).tolist()
        assert (tokenizer.decode(ids), eos_id) == (text, 0)


def test_removes_duplicate_passage_of_many_short_words(spark):
    passage = " ".join(f"é{i}" for i in range(51))
    phrase = " ".join(f"w{i}" for i in range(49))
    long_word = Random(18).randbytes(200).hex()
    assert len(passage.encode()) < plans.MIN_REPEAT_BYTES
    word_overlaps = [
        (1, f"one {passage} two"),
        (2, passage.replace(" ", "\n") + " three"),
        (3, passage),
    ]
    byte_overlaps = [(4, f"<{long_word}> {passage} four"), (5, f"[{long_word}]")]
    clean = [(6, f"five {phrase}"), (7, f"{phrase} six")]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, word_overlaps + byte_overlaps + clean)
    trimmed_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "").select(
        "doc_id", "text", "n_chars"
    )
    expected = [(1, "one  two"), (2, " three"), (4, "<>  four"), (5, "[]"), *clean]
    assert sorted(trimmed_df.collect()) == [
        (doc_id, text, len(text)) for doc_id, text in expected
    ]
