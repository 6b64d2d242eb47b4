"""Tests for approximate nearest-neighbour search, using brute-force k-NN as the reference."""

import math
from collections import defaultdict

import numpy as np

from tastemill.llm.forest import Forest
from tastemill.llm.nearest import SearchSettings, nearest_neighbors
from tastemill.llm.queries import embedding_neighbors
from tests.llm.corpus import create_documents_df, sort_null_safe

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    best_scores = defaultdict(dict)
    for query_id, query in queries:
        for vec_id, vector in rows:
            if vec_id != query_id:
                score = float(
                    np.cumsum([a * b for a, b in zip(query, vector, strict=False)])[-1]
                )
                best_scores[query_id][vec_id] = max(
                    score, best_scores[query_id].get(vec_id, score)
                )
    ranked = {
        query_id: sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))
        for query_id, scores in best_scores.items()
    }
    return [
        (query_id, rank, *hit)
        for query_id, hits in ranked.items()
        for rank, hit in enumerate(hits[:k], 1)
    ]


def recall(actual: list, expected: list[tuple]) -> float:
    """Return the fraction of expected neighbours retrieved. A hit counts only if its score matches exactly."""
    assert len(actual) == len(expected)
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_recall_holds_for_unsampled_queries_and_varying_vector_norms(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 8))[rng.integers(30, size=1500)]
    vectors = (centres + rng.normal(size=(1500, 8))) * rng.lognormal(0, 0.5, (1500, 1))
    rows = list(enumerate(vectors.tolist()))
    vectors_df = create_documents_df(spark, rows, SCHEMA)
    settings = SearchSettings(sample_values=4000, measured_queries=50)
    actual = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, settings
    ).collect()
    assert recall(actual, brute_force_knn(rows, rows[::10], 10)) >= 0.9


def test_ties_in_oversized_leaf_are_broken_by_smallest_id(spark):
    rng = np.random.default_rng(1)
    repeated_vector = (3 * rng.normal(size=7)).tolist()
    rows = [
        (vec_id, repeated_vector if vec_id % 2 else rng.normal(size=7).tolist())
        for vec_id in range(300)
    ]
    vectors_df = create_documents_df(spark, rows, SCHEMA)
    neighbors_df = nearest_neighbors(
        vectors_df,
        vectors_df.filter("vec_id % 5 = 0"),
        5,
        SearchSettings(recall=1.0, block_rows=16),
    )
    assert sort_null_safe(neighbors_df.collect()) == sort_null_safe(
        brute_force_knn(rows, rows[::5], 5)
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-1.0]),
        (2, [0.5, 0.5, 9.0]),
        (3, [1.0, 0.0]),
        (3, [0.0, 1.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        *enumerate(
            [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]], 10
        ),
    ]
    vectors_df = create_documents_df(spark, valid_rows + invalid_rows, SCHEMA)
    assert sort_null_safe(
        nearest_neighbors(vectors_df, vectors_df).collect()
    ) == sort_null_safe(brute_force_knn(valid_rows, valid_rows, 20))


def test_empty_and_single_row_inputs_return_no_neighbors(spark):
    for rows in ([], [(0, [1.0])]):
        vectors_df = create_documents_df(spark, rows, SCHEMA)
        neighbors_df = nearest_neighbors(vectors_df, vectors_df)
        assert neighbors_df.collect() == [] and [
            dtype for _, dtype in neighbors_df.dtypes
        ] == ["bigint", "int", "bigint", "double"]


def test_forest_search_starts_at_query_leaves_and_visits_all_leaves():
    vectors = np.random.default_rng(2).normal(size=(400, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest.fit(vectors[1:], radius=1.0, n_trees=3, depth=4)
    visited = list(forest.search(vectors[0]))
    assert sorted(visited[:3]) == forest.leaves_of(vectors)[0].tolist() and sorted(
        visited
    ) == list(range(48))


def test_recall_on_sample_table(spark, sample_tables):
    rows = (
        spark.read.parquet(f"{sample_tables}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_knn(rows, [row for row in rows if row.vec_id % 20 == 0], 20)
    assert recall(embedding_neighbors(spark, sample_tables).collect(), expected) >= 0.9
