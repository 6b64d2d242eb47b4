"""Compare sparse random-walk scores with the exact solution of the walk's linear system."""

import numpy as np
import pytest

from tastemill.operators.walks import random_walk_neighbors


def build_like_matrix() -> np.ndarray:
    """Build a user-item matrix: sparse random likes with a hot item and a crawler, a long chain, an isolated item."""
    like_matrix = np.zeros((241, 141), bool)
    like_matrix[:200, :100] = np.random.default_rng(0).random((200, 100)) < 0.03
    like_matrix[:70, 0] = like_matrix[0, :100] = like_matrix[240, 140] = True
    for offset in range(39):
        like_matrix[200 + offset, 100 + offset : 102 + offset] = True
    return like_matrix[like_matrix.any(axis=1)]


@pytest.mark.parametrize(("stop", "tolerance"), [(0.3, 0.03), (0.8, 0.001)])
def test_probabilities_are_within_tolerance_with_most_pairs_pruned(
    spark, stop, tolerance
):
    like_matrix = build_like_matrix()
    transition = (like_matrix / like_matrix.sum(axis=0)).T @ (
        like_matrix / like_matrix.sum(axis=1, keepdims=True)
    )
    expected = stop * np.linalg.inv(np.eye(len(transition)) - (1 - stop) * transition)
    np.fill_diagonal(expected, 0)
    likes = spark.createDataFrame(
        np.argwhere(like_matrix).tolist(), "user_id long, item_id long"
    )

    actual = random_walk_neighbors(likes, len(transition), stop, tolerance).toPandas()
    assert 0 < len(actual) < np.count_nonzero(expected) / 2
    np.testing.assert_allclose(
        actual.score, expected[actual.item_id, actual.neighbor_id], atol=tolerance
    )
    expected[actual.item_id, actual.neighbor_id] = 0
    assert expected.max() < 2 * tolerance


@pytest.mark.parametrize(("stop", "tolerance"), [(0, 0.001), (1, 0.001), (0.5, 0)])
def test_rejects_invalid_stop_probability_or_tolerance(spark, stop, tolerance):
    with pytest.raises(ValueError):
        random_walk_neighbors(
            spark.createDataFrame([], "user_id long, item_id long"),
            stop=stop,
            tolerance=tolerance,
        )
