"""Tests for top-k search and embedding deduplication against a brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest

from habitlens.llm import plans
from habitlens.llm.embedding_dedup import embedding_groups, plan_passes
from habitlens.llm.top_k_search import top_k_products
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    to_row_multiset,
    make_df,
    reference_connected_components,
    write,
)
from tests.support import assert_matches_sql

NAN, INF = float("nan"), float("inf")


def reference_top_k(queries, rows, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("kind, scale", [("long", 1), ("double", 0.25)])
def test_norm_and_coordinate_pruning_preserves_top_k(spark, kind, scale):
    rng = np.random.default_rng(12)
    random_vectors = rng.normal(size=(200, 6)) * rng.lognormal(2, 1, (200, 1))
    clusters = np.repeat(900 * np.eye(6)[:3], 40, axis=0) + rng.integers(
        -3, 4, (120, 6)
    )
    vectors = (
        np.vstack([random_vectors, clusters]).round().astype(int) * scale
    ).tolist()
    vectors += [vectors[250]] * 9 + [[0 * scale] * 6, [-9 * scale], []]
    rows = [*enumerate(vectors), (7, vectors[7])]
    queries = rows[::7] + rows[-4:]

    def make_vectors_df(values):
        df = spark.createDataFrame(values, f"vec_id long, embedding array<{kind}>")
        return df.selectExpr("*", "1 AS length", "2 AS position", "3 AS id").coalesce(2)

    invalid_rows = [(None, vectors[250]), (500, None), (501, [None] * 6)]
    sizes = {"shard_rows": 64, "bucket_rows": 16, "block_rows": 20}
    result = top_k_products(
        make_vectors_df(queries + invalid_rows),
        make_vectors_df(rows + invalid_rows),
        k=5,
        **sizes,
    )
    assert to_row_multiset(result) == Counter(reference_top_k(queries, rows, 5))


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [2**62, 0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    result = top_k_products(vectors.filter("vec_id = 0"), vectors, k=1)
    assert result.collect() == [(0, 1, 2, 2**60 + 2)]


def test_top_k_search_matches_reference_sql(spark, sample_dir, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (1, [NAN, 1]),
        (2, [INF, 1]),
        (3, [None, 1]),
        (4, [0, 0]),
    ]
    rows += [(50, None), (100, [0, 0]), (101, [-1, 0.3])]
    for data_dir in (
        sample_dir,
        write(tmp_path, "embeddings", EMBEDDINGS_SCHEMA, rows),
    ):
        assert_matches_sql(
            plans.top_k_search(spark, data_dir), data_dir, plans.TOP_K_SEARCH_SQL
        )


def test_groups_exceeding_window_and_tile_size_keep_all_edges(spark):
    rng = np.random.default_rng(13)
    dense_cluster = rng.normal(size=16) + 0.14 * rng.normal(size=(150, 16))
    angles = 0.15 * np.arange(12)
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 14)]
    )
    vectors = np.vstack(
        [
            dense_cluster,
            dense_cluster[:5],
            chain,
            3 * chain[:1],
            rng.normal(size=(100, 16)),
        ]
    )
    vectors = vectors.astype(np.float32).astype(np.float64)
    labels = (np.arange(len(vectors)) % 25 == 24).astype(int)
    ids = [*rng.permutation(len(vectors) - 1).tolist(), None]
    ids[150] = ids[0]

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = reference_connected_components(ids, np.argwhere(adjacency))
    expected = [
        (i, n, c, i == c) for i, n, c in zip(ids, adjacency.sum(axis=1) - 1, components)
    ]
    singletons = [
        (None, 0),
        ([0.0] * 16, 0),
        ([NAN] * 16, 0),
        ([INF, 1], 0),
        ([None, 1], 0),
    ]
    singletons = [
        (900 + n, *row)
        for n, row in enumerate([*singletons, (dense_cluster[0].tolist(), None)] * 2)
    ]
    expected += [(row[0], 0, row[0], True) for row in singletons]

    rows = [*zip(ids, vectors.tolist(), labels.tolist()), *singletons]
    embeddings = make_df(
        spark, EMBEDDINGS_SCHEMA, rows, clashing="vector node kept copies"
    )
    result = embedding_groups(embeddings, window=4, miss_rate=1e-7, tile_rows=64)
    assert to_row_multiset(result) == Counter(expected)


def test_larger_tables_get_more_passes_for_the_same_recall():
    assert plan_passes(5_000, 0.98, 32, 0.001) == (8, 8)
    assert plan_passes(10**9, 0.98, 32, 0.001) == (25, 33)
    assert plan_passes(1, 1.0, 32, 0.001) == (1, 1)
