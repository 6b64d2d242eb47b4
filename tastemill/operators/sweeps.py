"""Distributed alternating updates: each sweep solves user vectors from item vectors, then the reverse.

All iterative models in this package are built on these sweeps. MLlib's ALS is unsuitable: it supports only
32-bit ids, cannot warm-start from existing vectors, and holds all ratings of a popular item in one task.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import (
    lookup_positions,
    list_parent_indices,
    flatten_lists,
    to_matrix,
    to_values,
)
from tastemill.functions.records import USER_ITEM_KEY
from tastemill.limits import get_limits, get_parallelism
from tastemill.operators.block_sweeps import BlockSweeper
from tastemill.operators.skew import heavy_keys
from tastemill.operators.solving import (
    VECTOR_SCHEMA,
    Batches,
    make_model_batch,
    solve_side_for_models,
    make_vector_batch,
)
from tastemill.operators.updates import (
    GroupedRatings,
    UpdateRule,
    ModelUpdate,
    solve_from_sums,
)
from tastemill.sources.scratch import broadcast, materialize

# Partial item sums are shuffled in partitions of this many items, so the partition count is independent of cluster size.
ITEMS_PER_PARTITION = 1024


class Sweeper(Protocol):
    """Ratings partitioned for repeated passes. Each call evaluates ``items`` once, so lineage never grows.

    Vector tables have a ``model`` column, which is an index into ``updates``. ``rated_items`` lists, as
    ``model, id``, the items for which each model needs an initial vector.
    """

    rated_items: DataFrame

    def users(self, items: DataFrame, updates: Sequence[ModelUpdate]) -> DataFrame:
        """Solve for the user vectors given the item vectors."""

    def sweep(self, items: DataFrame, updates: Sequence[ModelUpdate]) -> DataFrame:
        """Solve for the user vectors, then return the item vectors solved from them."""


def prepare_sweeps(ratings: DataFrame, updates: Sequence[ModelUpdate]) -> Sweeper:
    """Choose a broadcast, block or join strategy for ``updates`` based on catalog size and key skew.

    ``ratings`` has one row per user-item pair and is read several times, so it should be materialized.
    """
    value_cols = (
        F.col(column).cast("double")
        for column in sorted({update.column for update in updates})
    )
    ratings = ratings.select(
        *(F.col(column).cast("bigint") for column in USER_ITEM_KEY), *value_cols
    )
    counts = F.array(*(F.count(update.column) for update in updates)).alias("counts")
    items = materialize(ratings.groupBy(F.col("item_id").alias("id")).agg(counts))
    rated_items = (
        items.select("id", F.posexplode("counts").alias("model", "n"))
        .filter("n > 0")
        .select("model", "id")
    )
    n_items = items.count()
    limits = get_limits(ratings.sparkSession)
    n_sums = n_items * sum(update.item_rule.n_terms + 1 for update in updates)
    can_broadcast = n_items <= limits.broadcast_rows and n_sums <= limits.task_values
    # A user has at most one rating per item, so the skew check is only needed for a large catalog.
    if can_broadcast and (
        n_items <= limits.group_rows or heavy_keys(ratings, ["user_id"]) is None
    ):
        return _BroadcastSweeper(
            ratings, rated_items, np.sort(to_values(items.select("id").toArrow()["id"]))
        )
    # A block receives up to one vector per rating and model, and works on a copy of them.
    ratings_per_block = max(
        1, limits.task_values // (2 * sum(update.item_rule.rank for update in updates))
    )
    if all(
        heavy_keys(ratings, [key], ratings_per_block) is None for key in USER_ITEM_KEY
    ):
        return BlockSweeper(ratings, rated_items, ratings_per_block)
    return _JoinSweeper(ratings, rated_items)


class _JoinSweeper:
    """Sweeper for keys too skewed to fit in a block. Each half-sweep joins ratings to the other side's vectors."""

    def __init__(self, ratings: DataFrame, rated_items: DataFrame):
        self.rated_items = rated_items
        self._ratings = materialize(ratings)

    def users(self, items: DataFrame, updates: Sequence[ModelUpdate]) -> DataFrame:
        return self._solve(
            "user", items, [update.user_rule for update in updates], updates
        )

    def sweep(self, items: DataFrame, updates: Sequence[ModelUpdate]) -> DataFrame:
        return self._solve(
            "item",
            self.users(items, updates),
            [update.item_rule for update in updates],
            updates,
        )

    def _solve(
        self,
        side: str,
        others: DataFrame,
        rules: Sequence[UpdateRule],
        updates: Sequence[ModelUpdate],
    ) -> DataFrame:
        return solve_side_for_models(
            self._ratings,
            side,
            materialize(others),
            rules,
            [update.column for update in updates],
        )


class _BroadcastSweeper:
    """Sweeper for a catalog small enough to broadcast. Sweeps shuffle neither ratings nor user vectors.

    Each user's ratings are packed once into a single row, bounded by the catalog size. In a sweep, each task
    solves for its users, accumulates their terms into partial item sums, and shuffles only those sums.
    """

    def __init__(
        self, ratings: DataFrame, rated_items: DataFrame, item_ids: np.ndarray
    ):
        self.rated_items = rated_items
        self._spark = ratings.sparkSession
        self._tasks = get_parallelism(self._spark)
        self._ids = broadcast(self._spark, item_ids)
        entries = F.collect_list(F.struct(*ratings.drop("user_id").columns)).alias(
            "entries"
        )
        packed = (
            ratings.repartition(self._tasks, "user_id").groupBy("user_id").agg(entries)
        )
        # A struct of arrays transfers to Python faster than an array of structs.
        fields = (
            F.col("entries")[name].alias(name)
            for name in ratings.drop("user_id").columns
        )
        self._packed = materialize(
            packed.withColumn("entries", F.struct(*fields))
        ).coalesce(self._tasks)

    def users(self, items: DataFrame, updates: Sequence[ModelUpdate]) -> DataFrame:
        solve_users = partial(
            _solve_user_vectors, self._ids, self._share(items), updates
        )
        return self._packed.mapInArrow(solve_users, VECTOR_SCHEMA)

    def sweep(self, items: DataFrame, updates: Sequence[ModelUpdate]) -> DataFrame:
        item_ids = self._ids
        n_partitions = len(self._ids.value) // ITEMS_PER_PARTITION + 1
        compute_sums = partial(
            _compute_item_sums, item_ids, self._share(items), updates, n_partitions
        )
        # Every task emits sums for the whole catalog and all models, so more tasks than cores only increases shuffle size.
        coalesced = self._packed.coalesce(self._spark.sparkContext.defaultParallelism)
        partial_sums = coalesced.mapInArrow(
            compute_sums,
            "model int, piece int, places binary, sums binary, gram binary",
        )

        def solve_items(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            model, partition = (scalar.as_py() for scalar in key)
            yield _solve_item_vectors(
                model,
                item_ids.value[partition::n_partitions],
                updates[model].item_rule,
                batches,
            )

        return partial_sums.groupBy("model", "piece").applyInArrow(
            solve_items, VECTOR_SCHEMA
        )

    def _share(self, items: DataFrame) -> Broadcast:
        """Broadcast a matrix for each model in ``items``, with one row per rated item and zeros for missing vectors."""
        table = items.select("model", "id", "features").toArrow()
        matrices = {}
        models = to_values(table["model"])
        for model in np.unique(models).tolist():
            model_rows = table.filter(models == model)
            positions, is_rated = lookup_positions(
                self._ids.value, to_values(model_rows["id"])
            )
            vectors = to_matrix(model_rows["features"])
            matrices[model] = np.zeros((len(self._ids.value), vectors.shape[1]))
            matrices[model][positions[is_rated]] = vectors[is_rated]
        return broadcast(self._spark, matrices)


class _UserSolver:
    """Solves for user vectors from one model's item vectors, which are preprocessed once per task."""

    def __init__(self, rule: UpdateRule, item_matrix: np.ndarray):
        self._rule = rule
        self._inputs = rule.inputs(item_matrix)
        self._gram = item_matrix.T @ item_matrix if rule.uses_gram else None

    def solve(self, by_user: GroupedRatings) -> tuple[np.ndarray, np.ndarray]:
        """Return the term sums and solved vectors for the users in ``by_user.owners``."""
        sums = by_user.sums(self._rule, self._inputs)
        return sums, solve_from_sums(self._rule, sums, self._gram)


def _build_user_solvers(
    matrices: dict[int, np.ndarray], updates: Sequence[ModelUpdate]
) -> dict[str, dict[int, _UserSolver]]:
    """Build solvers keyed by rating column and model, so each column is grouped only once for all its models."""
    solvers = {}
    for model, matrix in matrices.items():
        solvers.setdefault(updates[model].column, {})[model] = _UserSolver(
            updates[model].user_rule, matrix
        )
    return solvers


def _rating_indices(
    batch: pa.RecordBatch, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each rating, its user's row index in ``batch`` and its item's index in ``item_ids``."""
    rated_item_ids = batch["entries"].field("item_id")
    return (
        list_parent_indices(rated_item_ids),
        lookup_positions(item_ids, flatten_lists(rated_item_ids))[0],
    )


def _solve_user_vectors(
    item_ids: Broadcast,
    matrices: Broadcast,
    updates: Sequence[ModelUpdate],
    batches: Batches,
) -> Batches:
    solvers = _build_user_solvers(matrices.value, updates)
    for batch in batches:
        user_idx, item_idx = _rating_indices(batch, item_ids.value)
        for column, model_solvers in solvers.items():
            by_user = GroupedRatings(
                user_idx, item_idx, flatten_lists(batch["entries"].field(column))
            )
            user_ids = to_values(batch["user_id"])[by_user.owners]
            yield from (
                make_vector_batch(model, user_ids, *solver.solve(by_user))
                for model, solver in model_solvers.items()
            )


def _compute_item_sums(
    item_ids: Broadcast,
    matrices: Broadcast,
    updates: Sequence[ModelUpdate],
    pieces: int,
    batches: Batches,
) -> Batches:
    """Compute one task's partial item sums, split round-robin into ``pieces`` partitions for parallel aggregation."""
    sums = {
        model: np.zeros((len(item_ids.value), updates[model].item_rule.n_terms + 1))
        for model in matrices.value
    }
    grams = dict.fromkeys(sums, 0)
    solvers = _build_user_solvers(matrices.value, updates)
    for batch in batches:
        user_idx, item_idx = _rating_indices(batch, item_ids.value)
        # Downcast because NumPy sorts narrow integer types in linear time.
        order = np.argsort(
            item_idx.astype(np.min_scalar_type(len(item_ids.value))), kind="stable"
        )
        sorted_items = item_idx[order]
        sorted_users = user_idx[order]
        user_positions = np.zeros(len(batch), dtype=np.int64)
        for column, model_solvers in solvers.items():
            values = flatten_lists(batch["entries"].field(column))
            by_user = GroupedRatings(user_idx, item_idx, values)
            user_positions[by_user.owners] = np.arange(len(by_user.owners))
            by_item = GroupedRatings(
                sorted_items, user_positions[sorted_users], values[order]
            )
            for model, solver in model_solvers.items():
                rule, (_, user_vectors) = updates[model].item_rule, solver.solve(
                    by_user
                )
                sums[model][by_item.owners] += by_item.sums(
                    rule, rule.inputs(user_vectors)
                )
                grams[model] += (
                    user_vectors.T @ user_vectors if rule.uses_gram else np.empty(0)
                )
    for model, model_sums in sums.items():
        if model_sums.any():
            partitions = [
                model_sums[partition::pieces]
                for partition in range(min(pieces, len(model_sums)))
            ]
            columns = {
                "piece": np.arange(len(partitions), dtype=np.int32),
                "places": [np.flatnonzero(rows[:, 0]).tobytes() for rows in partitions],
                "sums": [rows[rows[:, 0] > 0].tobytes() for rows in partitions],
                "gram": [grams[model].tobytes()] * len(partitions),
            }
            yield make_model_batch(model, columns)


def _solve_item_vectors(
    model: int, item_ids: np.ndarray, rule: UpdateRule, batches: Batches
) -> pa.RecordBatch:
    """Merge the partial sums from all tasks for one partition of items and solve for their vectors."""
    sums = np.zeros((len(item_ids), rule.n_terms + 1))
    gram = 0
    for batch in batches:
        for row in batch.to_pylist():
            sums[np.frombuffer(row["places"], np.int64)] += np.frombuffer(
                row["sums"]
            ).reshape(-1, sums.shape[1])
            gram = gram + np.frombuffer(row["gram"])
    rank = math.isqrt(len(gram))
    return make_vector_batch(
        model, item_ids, sums, solve_from_sums(rule, sums, gram.reshape(rank, rank))
    )
