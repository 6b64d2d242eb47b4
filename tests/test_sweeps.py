"""Tests for the least-squares updates in an ALS sweep and for computation shared by models fitted together."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tastemill.operators import sweeps
from tastemill.operators.factorization import AlsSettings
from tastemill.operators.updates import (
    BiasedLeastSquares,
    GroupedRatings,
    LeastSquares,
    solve_from_sums,
)


@pytest.mark.parametrize(
    "rule",
    [LeastSquares(4, 0.1), LeastSquares(1, 1e-12), BiasedLeastSquares(3, 0.1, 2.0)],
)
def test_grouped_ratings_solution_matches_normal_equations(rule):
    rng = np.random.default_rng(0)
    group_ids = np.repeat(np.arange(1200), [20_000, *rng.integers(0, 30, 1199)])
    vectors = rng.normal(size=(50, rule.rank))
    vector_indices = rng.integers(0, 50, len(group_ids))
    ratings = rng.choice([1.0, 2.5, 5.0, np.nan], len(group_ids))
    grouped = GroupedRatings(group_ids, vector_indices, ratings)
    assert sorted(grouped.owners) == sorted(set(group_ids[~np.isnan(ratings)]))
    for group_id, actual in zip(
        grouped.owners,
        solve_from_sums(rule, grouped.sums(rule, rule.inputs(vectors)), None),
    ):
        mask = (group_ids == group_id) & ~np.isnan(ratings)
        x = vectors[vector_indices[mask]]
        y = ratings[mask]
        if isinstance(rule, BiasedLeastSquares):
            y, x[:, 0] = y - x[:, 0], 1.0
        penalty = (rule.reg * len(y) + rule.damping) * np.eye(rule.rank)
        np.testing.assert_allclose(
            actual, np.linalg.solve(x.T @ x + penalty, x.T @ y), atol=1e-10
        )


def test_grouped_ratings_are_reused_across_hyperparameter_settings(monkeypatch):
    groupings = []

    def grouped_ratings_spy(*args):
        groupings.append(GroupedRatings(*args))
        return groupings[-1]

    monkeypatch.setattr(sweeps, "GroupedRatings", grouped_ratings_spy)
    updates = [AlsSettings(2, reg).update() for reg in (0.03, 0.1, 0.3)]
    batch = pa.RecordBatch.from_pylist(
        [{"user_id": 1, "entries": {"item_id": [0, 1], "rating": [4.0, 2.0]}}]
    )
    broadcasts = SimpleNamespace(value=np.arange(2)), SimpleNamespace(
        value=dict.fromkeys(range(3), np.eye(2))
    )
    assert len(list(sweeps._compute_item_sums(*broadcasts, updates, 1, [batch]))) == 3
    assert len(groupings) == 2
