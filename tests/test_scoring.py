"""Tests for scoring, ranking and evaluation metrics, using a model small enough to verify by hand."""

import math
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark import cloudpickle
from pyspark.ml.evaluation import RankingEvaluator

from tastemill import plans
from tastemill.functions.arrays import from_matrix
from tastemill.functions.scores import round_score_array, ceil_fraction
from tastemill.model import FactorModel
from tastemill.operators import (
    list_metrics,
    lists,
    matching,
    metrics,
    published,
    reranking,
    scoring,
)
from tastemill.operators.matching import (
    top_k_cells,
    make_top_k_kernel,
    route_queries_to_cells,
)
from tests.compare import assert_rows, physical_plan
from tests.settings import TIGHT_LIMITS, session_settings

VECTOR_SCHEMA = "id bigint, features array<float>"
RATING_SCHEMA = "user_id bigint, item_id bigint, rating double"


@pytest.fixture(scope="module")
def model(spark):
    users = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])]
    items = [
        (10, [4.0, 0.0]),
        (11, [3.0, 4.0]),
        (12, [0.0, 5.0]),
        (13, [2.0, 0.0]),
        (14, [0.0, 0.0]),
    ]
    return FactorModel(
        spark.createDataFrame(users, VECTOR_SCHEMA),
        spark.createDataFrame(items, VECTOR_SCHEMA),
        rank=2,
    )


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(
        [(1, 10, 4.0), (2, 11, 3.0), (2, 12, 5.0), (3, 11, 5.0)], RATING_SCHEMA
    )


@pytest.fixture(scope="module")
def held_out(spark):
    return spark.createDataFrame(
        [(1, 11, 4.0), (1, 13, 2.0), (2, 14, 4.0), (3, 10, 5.0), (9, 10, 3.0)],
        RATING_SCHEMA,
    )


def collect_ranked_lists(ranked_df):
    ranked_lists = {}
    for query_id, _, match_id, _ in sorted(ranked_df.collect()):
        ranked_lists.setdefault(query_id, []).append(match_id)
    return ranked_lists


def test_top_k_items_per_user_and_users_per_item(model):
    assert collect_ranked_lists(scoring.recommend_for_users(model, 2)) == {
        1: [10, 11],
        2: [12, 11],
        3: [11, 12],
    }
    expected_users = {10: [1, 3], 11: [3, 2], 12: [2, 3], 13: [1, 3], 14: [1, 2]}
    assert collect_ranked_lists(scoring.recommend_for_items(model, 2)) == expected_users


def test_subset_returns_fewer_than_k_when_candidates_are_exhausted(
    model, train, held_out
):
    recs_df = scoring.recommend_for_users(
        model, 5, users=held_out.filter("user_id > 2"), items=train
    )
    assert collect_ranked_lists(recs_df) == {3: [11, 12, 10]}


def test_excluding_seen_items_returns_k_results_and_breaks_ties_by_id(model, train):
    recs_df = scoring.recommend_for_users(model, 2, seen=train)
    assert collect_ranked_lists(recs_df) == {1: [11, 13], 2: [10, 13], 3: [12, 10]}
    assert ("user:1", "11:3.000000,13:2.000000") in published.to_kv_payload(
        recs_df
    ).collect()


def test_cosine_similarity_ignores_magnitude_and_skips_zero_vectors(model):
    expected_neighbors = {10: [13, 11], 11: [12, 10], 12: [11, 10], 13: [10, 11]}
    assert (
        collect_ranked_lists(scoring.similar_items(model.items, 2, 2))
        == expected_neighbors
    )
    expected_pairs = [(10, 13, 1.0), (13, 10, 1.0), (11, 12, 0.8), (12, 11, 0.8)]
    assert_rows(scoring.item_similarity(model.items, 2, min_score=0.8), expected_pairs)


def test_high_dimensional_vectors_give_same_cosine_similarity(model):
    high_dim_df = model.items.selectExpr(
        "id", "flatten(array_repeat(features, 50)) AS features"
    )
    assert_rows(
        scoring.similar_items(high_dim_df, 100, 2),
        scoring.similar_items(model.items, 2, 2).collect(),
    )


def test_cold_start_user_is_counted_as_unscored_and_gets_popular_items(
    model, train, held_out
):
    assert_rows(
        metrics.rating_error(scoring.predict_ratings(held_out, model)),
        [(4, 1, math.sqrt(4.5), 1.5)],
    )
    fallback_df = lists.popular_fallback(
        held_out.select("user_id").distinct(), train, train, 2
    )
    assert_rows(fallback_df, [(9, 1, 11, 2.0), (9, 2, 10, 1.0)])


def test_ranking_metrics_match_mllib(spark, model, train, held_out):
    recs_df = scoring.recommend_for_users(model, 2, seen=train)
    metrics_df = list_metrics.ranking_metrics(
        recs_df, held_out.filter("rating >= 4"), 2
    )
    eval_rows = [([11.0, 13.0], [11.0]), ([10.0, 13.0], [14.0]), ([12.0, 10.0], [10.0])]
    eval_df = spark.createDataFrame(eval_rows, ["prediction", "label"])
    metric_names = ["precisionAtK", "recallAtK", "meanAveragePrecisionAtK", "ndcgAtK"]
    assert_rows(
        metrics_df,
        [
            (
                3,
                *(
                    RankingEvaluator(metricName=name, k=2).evaluate(eval_df)
                    for name in metric_names
                ),
            )
        ],
    )


def test_ranking_metrics_with_explicit_users_avoid_aggregating_misses(
    spark, train, held_out
):
    ranked_rows = [
        (1, 1, 11),
        (1, 2, 13),
        (2, 1, 10),
        (2, 2, 13),
        (3, 1, 12),
        (3, 2, 10),
    ]
    recs_df = spark.createDataFrame(ranked_rows, ["user_id", "rank", "item_id"])
    relevant_df = held_out.filter("rating >= 4")
    metrics_df = list_metrics.ranking_metrics(recs_df, relevant_df, 2, users=train)
    assert physical_plan(metrics_df).count("Join type: LeftOuter") == 1
    assert_rows(
        metrics_df, list_metrics.ranking_metrics(recs_df, relevant_df, 2).collect()
    )


def test_query_routing_prunes_blocks_below_score_threshold(spark):
    queries_df = spark.createDataFrame(
        [(1, [2.0], 6.0), (2, [2.0], 9.0), (3, [2.0], None)],
        f"{VECTOR_SCHEMA}, floor double",
    )
    targets_df = spark.createDataFrame(
        [(1, 4.0), (2, 3.0), (2, 1.0), (3, 1.0)], "cell int, length double"
    )
    assert_rows(
        route_queries_to_cells(queries_df, targets_df, 1).select("id", "cell"),
        [(1, 1), (1, 2), (3, 1), (3, 2), (3, 3)],
    )


def test_prunes_most_blocks_when_targets_share_large_component(spark, monkeypatch):
    rng, probe_counts = np.random.default_rng(0), []
    vector_sets = (
        (rng.normal(size=(n, 3)) * [0.01, 0.3, 0.3] + [3, 0, 0]).tolist()
        for n in (50, 2000)
    )
    queries_df, targets_df = (
        spark.createDataFrame(list(enumerate(vectors)), VECTOR_SCHEMA)
        for vectors in vector_sets
    )
    expected = matching.top_matches(queries_df, targets_df, 3, 3).collect()
    original_compare = matching.compare_within_cells

    def spy_compare(probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_compare(probes_df, *args)

    monkeypatch.setattr(matching, "compare_within_cells", spy_compare)
    with session_settings(spark, {"spark.tastemill.block_vectors": 100}):
        assert_rows(matching.top_matches(queries_df, targets_df, 3, 3), expected)
    assert sum(probe_counts) <= 2 * 50


@pytest.mark.parametrize("kind", ["ordinary", "negative", "tied", "lopsided"])
def test_prefiltering_large_block_matches_exhaustive_scoring(monkeypatch, kind):
    rng = np.random.default_rng(0)
    full_scan_counts = []
    original_score_chunks = matching._score_chunks
    query_matrix = rng.normal(size=(257, 4))
    target_matrix = rng.normal(size=(3001, 4))
    if kind == "negative":
        query_matrix = np.abs(query_matrix)
        target_matrix = -np.abs(target_matrix)
    elif kind == "tied":
        target_matrix = (
            target_matrix.round() + rng.normal(size=target_matrix.shape) * 1e-7
        )
    elif kind == "lopsided":
        target_matrix[7] = [2.0**100, 0, 0, 0]
    query_matrix[0] = 0
    scores = query_matrix @ target_matrix.T
    min_scores = np.where(
        np.arange(len(query_matrix)) % 3 == 2, 5.0, matching.MIN_SCORE
    )
    excluded = [
        np.argsort(-row)[: 2999 if idx == 1 else idx % 4]
        for idx, row in enumerate(scores)
    ]
    for row, columns in zip(scores, excluded):
        row[columns] = -math.inf

    def spy_score_chunks(queries, targets):
        full_scan_counts.append(len(queries))
        return original_score_chunks(queries, targets)

    monkeypatch.setattr(matching, "_score_chunks", spy_score_chunks)
    queries = pa.table(
        {
            "id": range(len(query_matrix)),
            "features": from_matrix(query_matrix),
            "excluded": excluded,
            "floor": min_scores,
        }
    )
    matches = make_top_k_kernel(4, 3).run(
        queries,
        pa.table(
            {"id": range(len(target_matrix)), "features": from_matrix(target_matrix)}
        ),
    )
    columns = matches.select(["id", "match_id", "score", "rank"]).to_pydict().values()
    assert sorted(zip(*columns)) == sorted(zip(*top_k_cells(scores, 3, min_scores)))
    assert kind != "ordinary" or sum(full_scan_counts) <= 2


@pytest.mark.parametrize("job", [plans.approx_recommend, plans.approx_similar_users])
def test_approximate_search_is_independent_of_size_limits(spark, awkward_tables, job):
    expected = job(spark, awkward_tables, k=3, recall=0.7).collect()
    with session_settings(spark, TIGHT_LIMITS):
        assert_rows(job(spark, awkward_tables, k=3, recall=0.7), expected)


def test_diversify_ranks_extreme_scores_correctly(spark, model):
    candidates_df = spark.createDataFrame(
        [(1, 10, 1e305), (1, 11, 1e306), (1, 12, -1e305)], RATING_SCHEMA
    )
    reranked_df = reranking.diversify(
        candidates_df.withColumnRenamed("rating", "score"), model.items, 2
    )
    assert_rows(reranked_df, [(1, 1, 11, 1e306), (1, 2, 10, 1e305), (1, 3, 12, -1e305)])


def test_top_k_applies_partial_limit_before_shuffle(train):
    assert "row_number(), 3, Partial" in physical_plan(
        lists.top_k_per_user(train.withColumnRenamed("rating", "score"), 3)
    )


def test_kernel_unpickles_without_package_installed(tmp_path):
    load_script = "import pickle, sys; sys.modules['tastemill'] = None; pickle.load(sys.stdin.buffer)"
    pickled_kernel = cloudpickle.dumps(make_top_k_kernel(width=2, k=1))
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=pickled_kernel,
        cwd=tmp_path,
        check=True,
        timeout=60,
    )


def test_ceil_fraction_is_unaffected_by_floating_point_error():
    assert (
        ceil_fraction(100, 0.07),
        ceil_fraction(101, 0.07),
        ceil_fraction(0, 0.07),
    ) == (7, 8, 0)


@settings(deadline=None, database=None)
@given(
    scores=arrays(
        np.float64,
        array_shapes(min_dims=2, max_dims=2, max_side=70),
        elements=st.sampled_from([-math.inf, 0.0, 1.0, 1.0000004, 0.9999996, 1e30])
        | st.floats(-2, 2),
    ),
    k=st.integers(1, 4),
)
def test_top_k_cells_matches_full_sort(scores, k):
    expected = []
    for row, values in enumerate(round_score_array(scores)):
        top_k = sorted(
            (-value, column) for column, value in enumerate(values) if value > -math.inf
        )[:k]
        expected += [
            (row, column, -neg_score, rank)
            for rank, (neg_score, column) in enumerate(top_k, 1)
        ]
    assert list(zip(*top_k_cells(scores, k))) == expected
