"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from habitlens.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    to_row_multiset,
    make_df,
    generate_text,
    reference_connected_components,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    )
    bit_counts = (
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def find_pairs_within_hamming_distance(fingerprints, radius=2):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_bit_difference_within_radius(radius):
    masks = simhash.covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    rng = Random(2)
    long_text = generate_text(rng, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "A b",
        "a\vB",
        "É",
        "é",
        "very long " * 40_000 + "end",
    ]
    texts += [f"{long_text} {generate_text(rng, extra)}" for extra in range(8)] + [
        generate_text(rng, 50)
    ] * 3
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (4, "same id"),
        (None, long_text),
        (None, "x"),
    ]
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, rows, clashing="node root row owner fingerprint"
    )

    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    edges = find_pairs_within_hamming_distance(fingerprints)
    assert any(fingerprints[left] != fingerprints[right] for left, right in edges)
    groups = simhash.simhash_groups(docs)
    actual = Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in groups.collect()
    )
    assert actual == Counter(
        zip(ids, fingerprints, reference_connected_components(ids, edges))
    )

    deduplicated = simhash.deduplicate_by_group(docs, groups)
    representative_ids = dict(
        zip(
            reference_connected_components(range(len(ids)), edges),
            reference_connected_components(ids, edges),
        )
    )
    assert deduplicated.columns == docs.columns
    assert to_row_multiset(deduplicated, "doc_id", "row") == Counter(
        (doc_id, "extra") for doc_id in representative_ids.values()
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = Random(3)
    base_fingerprint = -rng.getrandbits(63)
    bit_flips = (rng.sample(range(0, 63, 3), rng.randint(1, 6)) for _ in range(300))
    fingerprints = sorted(
        {base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )
    nodes = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    edges = simhash.find_near_duplicate_edges(nodes, radius=2, bucket_size=8).collect()
    actual = reference_connected_components(
        fingerprints, [map(fingerprints.index, edge) for edge in edges]
    )
    assert actual == reference_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints)
    )
    assert 1 < len(set(actual)) < len(fingerprints)
