"""Single-machine reference implementations of computations that cannot be expressed in SQL."""

import math
from collections import Counter

import numpy as np
import pandas as pd

Vectors = dict[int, np.ndarray]


def as_vectors(ids, features) -> Vectors:
    return {
        int(key): np.asarray(vector, dtype=float) for key, vector in zip(ids, features)
    }


def solve_ridge_side(
    ratings: pd.DataFrame, side: str, fixed_factors: Vectors, reg: float = 0.1
) -> Vectors:
    """Solve a ridge regression for each ID on one side, holding the other side's factors fixed."""
    fixed_id_col = "item_id" if side == "user" else "user_id"
    factors = {}
    for key, rows in ratings[ratings[fixed_id_col].isin(list(fixed_factors))].groupby(
        f"{side}_id"
    ):
        x = np.array([fixed_factors[fixed_id] for fixed_id in rows[fixed_id_col]])
        factors[key] = np.linalg.solve(
            x.T @ x + reg * len(x) * np.eye(x.shape[1]), x.T @ rows.rating.to_numpy()
        )
    return factors


def predict_pairs(pairs: pd.DataFrame, users: Vectors, items: Vectors) -> np.ndarray:
    return np.array(
        [users[user] @ items[item] for user, item in zip(pairs.user_id, pairs.item_id)]
    )


def recommend_unseen(
    users: Vectors, items: Vectors, ratings: pd.DataFrame, k: int = 10
) -> list[tuple]:
    seen = set(zip(ratings.user_id, ratings.item_id))
    rows = []
    for user, vector in users.items():
        scores = np.round(np.array(list(items.values())) @ vector, 6).tolist()
        top_k = sorted(
            (-score, item)
            for item, score in zip(items, scores)
            if (user, item) not in seen
        )[:k]
        rows += [
            (user, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(top_k, 1)
        ]
    return rows


def als_loss(
    ratings: pd.DataFrame, users: Vectors, items: Vectors, reg: float = 0.1
) -> float:
    vectors = [*map(users.get, ratings.user_id), *map(items.get, ratings.item_id)]
    l2_penalty = sum(vector @ vector for vector in vectors)
    return (
        (predict_pairs(ratings, users, items) - ratings.rating) ** 2
    ).sum() + reg * l2_penalty


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def fit_baseline_biases(ratings: pd.DataFrame) -> tuple[pd.Series, pd.Series]:
    centred = ratings.rating - ratings.rating.mean()
    row_user_bias = 0.0
    for _ in range(10):
        item_bias = (centred - row_user_bias).groupby(ratings.item_id).sum() / (
            ratings.groupby("item_id").size() + 10
        )
        row_item_bias = ratings.item_id.map(item_bias)
        user_bias = (centred - row_item_bias).groupby(ratings.user_id).sum() / (
            ratings.groupby("user_id").size() + 15
        )
        row_user_bias = ratings.user_id.map(user_bias)
    return user_bias, item_bias


def k_core(ratings: pd.DataFrame, min_degree: int = 5) -> pd.DataFrame:
    while True:
        degrees = [
            ratings.groupby(id_col).rating.transform("size")
            for id_col in ("user_id", "item_id")
        ]
        filtered = ratings[(degrees[0] >= min_degree) & (degrees[1] >= min_degree)]
        if len(filtered) == len(ratings):
            return filtered
        ratings = filtered


def connected_components(edges: pd.DataFrame) -> list[tuple]:
    """Return ``side, id, component, n_users, n_items`` rows, computed with union-find.

    Items sort before users, so every root is an item.
    """
    parent = {}

    def find_root(node: tuple) -> tuple:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for user, item in zip(edges.user_id, edges.item_id):
        min_root, max_root = sorted(
            [find_root(("user", user)), find_root(("item", item))]
        )
        parent[max_root] = min_root
    sizes = Counter((find_root(node), node[0]) for node in parent)
    return [
        (
            *node,
            find_root(node)[1],
            sizes[find_root(node), "user"],
            sizes[find_root(node), "item"],
        )
        for node in parent
    ]


def greedy_capped_lists(
    candidates: pd.DataFrame, capacity: int, k: int = 10
) -> list[tuple]:
    user_counts = Counter()
    item_counts = Counter()
    accepted = []
    for neg_score, user, item in sorted(
        zip(-candidates.score, candidates.user_id, candidates.item_id)
    ):
        if user_counts[user] < k and item_counts[item] < capacity:
            user_counts[user] += 1
            item_counts[item] += 1
            accepted.append((user, user_counts[user], item, -neg_score))
    return accepted


def mmr_lists(
    candidates: pd.DataFrame, unit_vectors: Vectors, k: int = 10
) -> list[tuple]:
    results = []
    for user, rows in (
        candidates[candidates.item_id.isin(list(unit_vectors))]
        .sort_values("item_id")
        .groupby("user_id")
    ):
        items, scores = rows.item_id.to_numpy(), rows.score.to_numpy()
        vectors = np.array([unit_vectors[item] for item in items])
        selected = []
        for rank in range(1, min(k, len(items)) + 1):
            gains = np.round(
                scores
                - (2 * (vectors @ vectors[selected].T).max(axis=1) if selected else 0),
                6,
            )
            gains[selected] = -np.inf
            selected.append(gains.argmax())
            results.append((user, rank, items[selected[-1]], gains.max()))
    return results


def dense_matrix(df: pd.DataFrame, values) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense user-item matrix and the item ID of each column."""
    (users, row_idx), (items, col_idx) = (
        np.unique(df[name], return_inverse=True) for name in ("user_id", "item_id")
    )
    matrix = np.zeros((len(users), len(items)))
    matrix[row_idx, col_idx] = values
    return matrix, items


def walk_end_probabilities(
    likes: pd.DataFrame, stop_prob: float = 0.5
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability that a random walk from each item ends at each item, along with the item IDs."""
    adjacency, items = dense_matrix(likes, 1.0)
    transition = (adjacency / adjacency.sum(axis=0)).T @ (
        adjacency / adjacency.sum(axis=1, keepdims=True)
    )
    return (
        stop_prob * np.linalg.inv(np.eye(len(items)) - (1 - stop_prob) * transition),
        items,
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
