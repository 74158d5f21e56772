"""Tests for substring deduplication against brute-force sliding-window counts."""

import re
from collections import Counter
from itertools import groupby
from os.path import commonprefix
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from habitlens.llm import bwt, suffix_dedup
from habitlens.llm.frames import checkpoint_to_storage
from habitlens.llm.suffix_dedup import find_repeats, remove_repeats
from habitlens.storage.workspace import shared_root
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    to_row_multiset,
    make_df,
    generate_text,
)


def reference_duplicate_spans(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), retained_bytes


def reference_duplicate_passages(rows, window):
    def iter_ngrams(text):
        matches = list(re.finditer(rb"\S+", (text or "").encode()))
        words = [match[0] for match in matches]
        for i, (first, last) in enumerate(zip(matches, matches[window - 1 :])):
            yield tuple(words[i : i + window]), first.start(), last.end()

    counts = Counter(ngram for _, text in rows for ngram, _, _ in iter_ngrams(text))
    for doc_id, text in rows:
        duplicate_mask = np.zeros(len((text or "").encode()) + 1, bool)
        for ngram, start, end in iter_ngrams(text):
            duplicate_mask[start:end] |= counts[ngram] > 1
        runs = np.flatnonzero(np.diff(duplicate_mask, prepend=False)).reshape(-1, 2)
        yield doc_id, tuple(map(tuple, runs.tolist()))


def assert_finds_duplicate_spans(spark, rows, window, **options):
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows, clashing="kept spans data owner row")
    results = find_repeats(docs, window, **options).collect()
    assert {(row.spans, row.data, row.owner, row.row) for row in results} == {
        ("extra",) * 4
    }
    actual = Counter(
        (r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in results
    )
    assert actual == Counter(reference_duplicate_spans(rows, window))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255, 256]), min_size=1, max_size=50),
    st.integers(1, 20),
)
def test_bounded_lcp_array_matches_brute_force(values, limit):
    symbols = np.array(values, np.uint16)
    suffixes = bwt.suffix_array(symbols, limit)
    prefixes = [(values * (limit + 1))[start : start + limit] for start in suffixes]
    assert prefixes == sorted(prefixes)
    expected = [0] + [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert bwt.bounded_lcp_array(symbols[suffixes - 1], limit).tolist() == expected


def test_removes_only_duplicates_of_at_least_400_bytes(spark):
    rng = Random(4)
    at_threshold, below_threshold, split_text = (
        rng.randbytes(200).hex() for _ in range(3)
    )
    passage = generate_text(rng, 150)
    duplicate_text = generate_text(rng, 100)
    texts = [
        None,
        "",
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold[1:]}>",
        f"[{below_threshold[1:]}]",
    ]
    texts += [
        split_text,
        split_text[:200],
        split_text[200:],
        "a" * 400,
        "b" * 401,
        "ab" * 40_000,
    ]
    texts += [
        f"{generate_text(rng, 6000)} {passage} {generate_text(rng, 9)} {passage}",
        at_threshold + passage,
    ]
    rows = [
        *enumerate(texts),
        (50, duplicate_text),
        (50, duplicate_text),
        (50, generate_text(rng, 99)),
        (None, passage),
    ]
    assert_finds_duplicate_spans(spark, rows, 400)


@pytest.mark.parametrize("window", [1, 12])
def test_finds_duplicates_in_periodic_and_random_text(spark, window):
    rng = Random(window)
    texts = [
        (rng.randbytes(rng.randint(1, 4)).hex() * 9)[: rng.randint(9, 22)]
        for _ in range(300)
    ]
    texts += ["".join(rng.choices("ab\0", k=rng.randrange(60))) for _ in range(300)]
    assert_finds_duplicate_spans(spark, list(enumerate(texts)), window)


def test_splitting_skewed_anchors_preserves_matches(spark):
    rng = Random(5)
    passage = generate_text(rng, 20)
    texts = [
        f"{generate_text(rng, 3)} {passage[rng.randrange(40) :]} {generate_text(rng, 3)}"
        for _ in range(60)
    ]
    assert_finds_duplicate_spans(
        spark, list(enumerate(texts + EDGE_CASE_TEXTS)), 60, anchor_bytes=300
    )


@pytest.mark.parametrize(("window", "anchor_bytes"), [(50, 100_000), (6, 100)])
def test_reports_duplicate_passages_regardless_of_whitespace(
    spark, window, anchor_bytes
):
    rng = Random(window)

    def join_with_random_whitespace(words):
        return "".join(word + rng.choice([" ", "\n", "\t ", "\r\n"]) for word in words)

    at_threshold, below_threshold, split_passage, long_passage = (
        generate_text(rng, window + delta).split() for delta in (0, -1, 0, 30)
    )
    texts = list(
        map(
            join_with_random_whitespace,
            [
                at_threshold,
                at_threshold,
                below_threshold,
                below_threshold,
                split_passage[:3],
                split_passage[3:],
                split_passage,
            ],
        )
    )
    texts += [
        f"{generate_text(rng, 3)} {join_with_random_whitespace(long_passage[rng.randrange(30) :])}{n}"
        for n in range(40)
    ]
    texts += [
        None,
        "x " * window,
        "y " * (window + 1),
        join_with_random_whitespace(rng.choices("abcd", k=300)),
    ]
    texts += [
        f"{generate_text(rng, 40_000)} {' '.join(at_threshold)}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, " ".join(long_passage)),
        *[(3, generate_text(rng, window))] * 2,
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows, clashing="passages word_spans")
    results = find_repeats(docs, 5000, anchor_bytes, min_words=window).collect()
    actual = Counter((row.doc_id, tuple(map(tuple, row.passages))) for row in results)
    assert actual == Counter(reference_duplicate_passages(rows, window))
    assert all(
        not row.removed and row.kept == (row.text or "").encode() for row in results
    )


@pytest.fixture
def fetches(monkeypatch):
    """Record the text segments fetched by each join with the documents."""
    fetched_segments = []
    original_fetch = suffix_dedup._fetch

    def record_fetch(*args):
        segments = original_fetch(*args)
        fetched_segments.append(segments.drop("copies", "anchor_size").collect())
        return segments

    monkeypatch.setattr(suffix_dedup, "_fetch", record_fetch)
    return fetched_segments


def assert_finds_spans_and_passages(spark, rows, min_bytes, min_words):
    results = find_repeats(
        make_df(spark, DOCUMENTS_SCHEMA, rows), min_bytes, min_words=min_words
    ).collect()
    removed = Counter(
        (r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in results
    )
    assert removed == Counter(reference_duplicate_spans(rows, min_bytes))
    passages = Counter((r.doc_id, tuple(map(tuple, r.passages))) for r in results)
    assert passages == Counter(reference_duplicate_passages(rows, min_words))


def test_single_join_fetches_each_segment_once_despite_duplicate_rows(spark, fetches):
    rng = Random(7)
    passage = generate_text(rng, 40)
    texts = [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(4)
    ]
    rows = [
        *[(None, texts[0])] * 5,
        *[(1, texts[1])] * 2,
        (1, texts[2]),
        (None, texts[3]),
    ]
    assert_finds_spans_and_passages(
        spark, [*rows, (None, None), (2, None), (2, None), (3, "")], 60, 12
    )
    (segments,) = fetches
    assert {segment.search for segment in segments} == {0, 1}
    assert len(
        {(segment.search, segment.owner, segment.version) for segment in segments}
    ) == len(segments)


def test_removes_exact_duplicates_without_fetching_text(spark, fetches):
    text = generate_text(Random(8), 200)
    assert_finds_spans_and_passages(
        spark, [(1, text), (2, text), (None, text)], 400, 50
    )
    assert not any(fetches)


def test_suffix_array_is_sorted_for_large_alphabet():
    values = Random(6).choices([0, 511, 512, 70_000, bwt.MAX_SYMBOLS - 1], k=500)
    suffixes = bwt.suffix_array(np.array(values, np.int32), 9)
    prefixes = [(values * 2)[start : start + 9] for start in suffixes]
    assert prefixes == sorted(prefixes)


def test_find_repeats_deletes_only_its_own_intermediate_checkpoints(spark):
    root = Path(shared_root(spark))
    docs = checkpoint_to_storage(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "a" * 500)]), "pieces"
    )
    paths_before = set(root.iterdir())
    result = find_repeats(docs)
    assert [
        path.name.partition("-")[0] for path in set(root.iterdir()) ^ paths_before
    ] == ["spans"]
    assert result.first().kept == b""


def test_remove_repeats_drops_partial_utf8_characters(spark):
    # The duplicate span includes the previous character's last byte and the next one's first byte.
    rows = [(1, "xé0123456789éy"), (2, "uĩ0123456789èv"), (3, None), (4, "short")]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows, clashing="removed kept")
    cleaned = remove_repeats(docs, min_bytes=10)
    assert cleaned.dtypes == docs.dtypes
    expected = [(1, "xy"), (2, "uv"), (3, None), (4, "short")]
    assert to_row_multiset(cleaned, "doc_id", "text", "kept") == Counter(
        (*row, "extra") for row in expected
    )


def test_rejects_min_bytes_exceeding_block_size(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        find_repeats(make_df(spark, DOCUMENTS_SCHEMA, []), min_bytes=10**7)
