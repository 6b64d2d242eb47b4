"""Tests for factor model training on a synthetic rank-2 matrix."""

from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from tastemill.operators import embeddings, hybrid, scoring
from tastemill.operators.factorization import (
    AlsSettings,
    fit_als,
    fit_als_models,
    warm_start_als,
)
from tastemill.operators.metrics import rating_error
from tastemill.operators.ratings import split_ratings, get_train_and_test
from tastemill.operators.sweeps import prepare_sweeps
from tastemill.sources.scratch import materialize
from tastemill.sources.tables import SCHEMAS
from tests import brute_force
from tests.compare import get_file_mtimes, physical_plan
from tests.settings import TIGHT_LIMITS, session_settings

LARGE_ID = 2**40


@pytest.fixture(scope="module")
def planted(spark):
    """Return a train/test split of half the entries of a 60 x 80 matrix. User IDs exceed the 32-bit range."""
    ratings = [
        (LARGE_ID + user, item, 1 + (user % 5) * (item % 7) / 6)
        for user, item in product(range(60), range(80))
    ]
    observed_df, _ = get_train_and_test(
        split_ratings(spark.createDataFrame(ratings, SCHEMAS["ratings"]), 50, seed=7)
    )
    return get_train_and_test(materialize(split_ratings(observed_df)))


def vectors(factors_df):
    rows = factors_df.select("id", "features").collect()
    return brute_force.as_vectors(*zip(*rows))


def assert_same_vectors(actual_df, expected_df):
    actual = vectors(actual_df)
    expected = vectors(expected_df)
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), atol=1e-6
    )


def test_als_recovers_low_rank_matrix(planted):
    train_df, test_df = planted
    error = rating_error(
        scoring.predict_ratings(
            test_df, fit_als(train_df, AlsSettings(rank=3, reg=0.01))
        )
    ).first()
    assert error.n_unscored == 0 and error.rmse < 0.1


def test_als_loss_is_comparable_to_mllib(planted):
    train_df = planted[0].withColumn("user_id", F.col("user_id") - LARGE_ID)
    model = fit_als(train_df, AlsSettings(rank=3))
    mllib_model = (
        ALS(rank=3, regParam=0.1, seed=1, userCol="user_id", itemCol="item_id")
        .setNumBlocks(2)
        .fit(train_df)
    )
    ratings = train_df.toPandas()
    loss = brute_force.als_loss(ratings, vectors(model.users), vectors(model.items))
    assert loss <= 1.01 * brute_force.als_loss(
        ratings, vectors(mllib_model.userFactors), vectors(mllib_model.itemFactors)
    )


def test_model_is_independent_of_partitioning_strategy_and_batching(spark, planted):
    train_df = planted[0].withColumn(
        "even", F.when(F.col("item_id") % 2 == 0, F.col("rating"))
    )
    configs = [
        ("rating", AlsSettings(3, iterations=2)),
        ("even", AlsSettings(2, iterations=2, confidence=3.0)),
    ]
    with session_settings(spark, TIGHT_LIMITS):
        batched_models = fit_als_models(train_df.repartition(5), configs)
    for model_idx, (column, settings) in enumerate(configs):
        single_model = fit_als(
            train_df.withColumn("rating", F.col(column)).dropna(subset="rating"),
            settings,
        )
        for side, expected_df in single_model.sides().items():
            actual_df = batched_models.sides()[side].where(F.col("model") == model_idx)
            assert_same_vectors(
                actual_df.withColumn("features", F.slice("features", 1, settings.rank)),
                expected_df,
            )


def test_large_catalog_gives_same_models_without_joining_ratings_to_factors(
    spark, planted
):
    train_df = planted[0].withColumn(
        "even", F.when(F.col("item_id") % 2 == 0, F.col("rating"))
    )
    configs = [
        ("rating", AlsSettings(3, iterations=2)),
        ("even", AlsSettings(2, iterations=2, confidence=3.0)),
    ]
    updates = [AlsSettings(2).update()]
    with session_settings(
        spark,
        {"spark.tastemill.broadcast_rows": 5, "spark.tastemill.task_values": 1000},
    ):
        block_models = fit_als_models(train_df, configs)
        sweeper = prepare_sweeps(train_df, updates)
        updated_df = sweeper.sweep(
            sweeper.rated_items.withColumn("features", F.lit([1.0, 0.5])), updates
        )
        assert "Join" not in physical_plan(updated_df)
    for (side, expected_df), model_idx in product(
        fit_als_models(train_df, configs).sides().items(), range(len(configs))
    ):
        assert_same_vectors(
            *(
                df.where(F.col("model") == model_idx)
                for df in (block_models.sides()[side], expected_df)
            )
        )


def test_implicit_user_factors_are_optimal_over_rated_and_unrated_items(planted):
    interactions_df = planted[0].withColumn("rating", F.lit(1.0))
    model = fit_als(interactions_df, AlsSettings(3, iterations=1, confidence=3.0))
    rated, item_ids = brute_force.dense_matrix(interactions_df.toPandas(), 1.0)
    users = vectors(model.users)
    items = vectors(model.items)
    x = np.array([users[key] for key in sorted(users)])
    y = np.array([items[key] for key in item_ids])
    gradient = ((1 + 3 * rated) * (x @ y.T - rated)) @ y + 0.1 * rated.sum(
        axis=1, keepdims=True
    ) * x
    assert np.abs(gradient).max() < 1e-4


def test_warm_start_resumes_from_last_completed_iteration(planted, folder):
    train_df = planted[0]
    initial_df = train_df.selectExpr(
        "item_id AS id", "array(1d, item_id % 3) AS features"
    ).distinct()
    warm_start_als(
        train_df, initial_df, AlsSettings(2, iterations=1), folder / "stopped"
    )
    mtimes_before = get_file_mtimes((folder / "stopped").path)
    resumed = warm_start_als(
        train_df, initial_df, AlsSettings(2, iterations=2), folder / "stopped"
    )
    assert mtimes_before.items() < get_file_mtimes((folder / "stopped").path).items()
    assert_same_vectors(
        resumed.items,
        warm_start_als(
            train_df, initial_df, AlsSettings(2, iterations=2), folder / "whole"
        ).items,
    )


def test_zero_regularization_is_rejected():
    with pytest.raises(ValueError, match="positive penalty"):
        AlsSettings(reg=0.0).update()


def test_hybrid_model_uses_genres_for_cold_start_items(spark):
    ratings = [
        (user, item, 5.0 if item % 2 else 2.0)
        for user, item in product(range(30), range(10))
    ]
    catalog = [
        (item, None, [" Loved" if item % 2 else "dull"], True) for item in range(12)
    ]
    tables = spark.createDataFrame(ratings, SCHEMAS["ratings"]), spark.createDataFrame(
        catalog, SCHEMAS["item_catalog"]
    )
    pairs_df = spark.createDataFrame(
        [(99, 10), (99, 11), (99, 99)], "user_id bigint, item_id bigint"
    )
    predictions_df = hybrid.predict_hybrid(
        pairs_df, hybrid.fit_hybrid(*tables, iterations=2)
    )
    disliked_score, liked_score, unknown_score = (
        row.prediction for row in sorted(predictions_df.collect())
    )
    assert disliked_score < 2.5 and liked_score > 4.5 and unknown_score == 3.5


def test_items_rated_in_same_sessions_are_nearest_neighbors(spark):
    """Every user rates items from both groups, so only event order distinguishes the groups."""
    rng, events = np.random.default_rng(1), []
    for user, group in product(range(40), range(2)):
        for minute, item in enumerate(rng.permutation(8)[:6].tolist()):
            event_time = datetime(2025, 3, 1 + group) + timedelta(minutes=minute)
            events.append(
                (
                    len(events),
                    user,
                    10 * group + item,
                    "rate",
                    3.0,
                    event_time,
                    event_time,
                )
            )
    embeddings_df = embeddings.fit_session_embeddings(
        spark.createDataFrame(events, SCHEMAS["rating_events"]), rank=2
    )
    neighbors = scoring.similar_items(embeddings_df, 2, k=7).collect()
    assert len(neighbors) == 16 * 7 and all(
        row.item_id // 10 == row.neighbor_id // 10 for row in neighbors
    )
