"""Join-based solver that computes one side's factors with the other side fixed, for sides of any size.

Vector tables here have the columns ``model, id, n_ratings, features``. ``model`` is an index into a list of
update rules, so that several models can share each pass over the ratings.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import from_matrix, to_matrix, to_values
from tastemill.limits import get_parallelism
from tastemill.operators.frames import OTHER_SIDE
from tastemill.operators.scoring import with_vectors
from tastemill.operators.skew import heavy_keys
from tastemill.operators.updates import GroupedRatings, UpdateRule, solve_from_sums

VECTOR_SCHEMA = "model int, id bigint, n_ratings bigint, features array<double>"

Batches = Iterable[pa.RecordBatch]


def solve_side(
    ratings: DataFrame,
    side: str,
    fixed_factors: DataFrame,
    rule: UpdateRule,
    rating_col: str = "rating",
) -> DataFrame:
    """Solve ``id, n_ratings, features`` for one side, using the ratings whose other side is in ``fixed_factors``."""
    return solve_side_for_models(
        ratings, side, fixed_factors.withColumn("model", F.lit(0)), [rule], [rating_col]
    ).drop("model")


def solve_side_for_models(
    ratings: DataFrame,
    side: str,
    fixed_factors: DataFrame,
    rules: Sequence[UpdateRule],
    rating_cols: Sequence[str],
) -> DataFrame:
    """Solve one side for several models, each with its own update rule and rating column.

    Tasks stream the ratings in id order. Skewed ids are salted and pre-aggregated across several tasks.
    """
    other_id = f"{OTHER_SIDE[side]}_id"
    per_model = F.posexplode(F.array(*rating_cols)).alias("model", "value")
    model_ratings = ratings.select(
        F.col(f"{side}_id").alias("id"), other_id, per_model
    ).dropna()
    rows = with_vectors(
        model_ratings, fixed_factors, other_id, "features", by=["model"]
    )
    aggregate = partial(_compute_partial_sums, rules)
    solve = partial(
        _solve_from_partial_sums, rules, compute_gram_matrices(fixed_factors, rules)
    )

    n_partitions = get_parallelism(ratings.sparkSession)
    keys = ["model", "id"]
    skew = heavy_keys(model_ratings, keys)
    if skew is None:
        partitioned = rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
        return partitioned.mapInArrow(
            lambda batches: solve(aggregate(batches)), VECTOR_SCHEMA
        )
    salted = rows.repartition(
        n_partitions, *keys, skew.one_piece(other_id)
    ).sortWithinPartitions(*keys)
    partial_sums = salted.mapInArrow(
        aggregate, "model int, id bigint, sums array<double>"
    )
    return (
        partial_sums.repartition(n_partitions, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(solve, VECTOR_SCHEMA)
    )


def compute_r_factor(vectors: DataFrame) -> np.ndarray:
    """Compute R in the QR decomposition of the matrix whose rows are ``features``, merging one small R per task."""

    def reduce_qr(batches: Batches) -> Iterator[pa.RecordBatch]:
        r_factors = []
        for batch in filter(len, batches):
            r_factors = [
                np.linalg.qr(
                    np.vstack([*r_factors, to_matrix(batch["features"])]), mode="r"
                )
            ]
        yield from (
            pa.record_batch({"features": from_matrix(r_factor)})
            for r_factor in r_factors
        )

    rows = vectors.select("features").coalesce(
        vectors.sparkSession.sparkContext.defaultParallelism
    )
    merged = list(
        reduce_qr(
            rows.mapInArrow(reduce_qr, "features array<double>").toArrow().to_batches()
        )
    )
    return to_matrix(merged[0]["features"]) if merged else np.zeros((0, 0))


def compute_gram_matrices(
    vectors: DataFrame, rules: Sequence[UpdateRule]
) -> list[np.ndarray | None]:
    """Return the Gram matrix of each model's vectors, or None if its rule does not use one."""
    return [
        _gram(vectors.filter(F.col("model") == idx)) if rule.uses_gram else None
        for idx, rule in enumerate(rules)
    ]


def make_model_batch(model: int, columns: dict) -> pa.RecordBatch:
    """Build a record batch from ``columns`` with a constant ``model`` column prepended."""
    batch = pa.record_batch(columns)
    return batch.add_column(
        0, "model", pa.array(np.full(len(batch), model, dtype=np.int32))
    )


def make_vector_batch(
    model: int, ids: np.ndarray, sums: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    """Build a ``VECTOR_SCHEMA`` batch for the ids that have at least one rating."""
    has_ratings = sums[:, 0] > 0
    counts = sums[has_ratings, 0].astype(np.int64)
    return make_model_batch(
        model,
        {
            "id": ids[has_ratings],
            "n_ratings": counts,
            "features": from_matrix(vectors[has_ratings]),
        },
    )


def _gram(vectors: DataFrame) -> np.ndarray:
    r_factor = compute_r_factor(vectors)
    return r_factor.T @ r_factor


def _split_batches_by_model(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        models = to_values(batch["model"])
        yield from (
            (model, batch.filter(models == model)) for model in np.unique(models)
        )


def _compute_partial_sums(
    rules: Sequence[UpdateRule], batches: Batches
) -> Iterator[pa.RecordBatch]:
    for model, batch in _split_batches_by_model(batches):
        ids, group_idx = np.unique(to_values(batch["id"]), return_inverse=True)
        rule = rules[model]
        grouped = GroupedRatings(
            group_idx, np.arange(len(batch)), to_values(batch["value"])
        )
        sums = np.zeros((len(ids), rule.n_terms + 1))
        sums[grouped.owners] = grouped.sums(
            rule, rule.inputs(to_matrix(batch["features"]))
        )
        yield make_model_batch(model, {"id": ids, "sums": from_matrix(sums)})


def _solve_from_partial_sums(
    rules: Sequence[UpdateRule], grams: Sequence, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for model, group in groupby(_split_batches_by_model(batches), itemgetter(0)):
        for ids, sums in _merge_partial_sums(batch for _, batch in group):
            yield make_vector_batch(
                model, ids, sums, solve_from_sums(rules[model], sums, grams[model])
            )


def _merge_partial_sums(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge partial sums sorted by id. Each batch's last id is carried over, as it may continue in the next batch."""
    carry_ids, carry_sums = [], []
    for batch in batches:
        ids, offsets = np.unique(
            np.concatenate([*carry_ids, to_values(batch["id"])]), return_index=True
        )
        sums = np.add.reduceat(
            np.vstack([*carry_sums, to_matrix(batch["sums"])]), offsets
        )
        yield ids[:-1], sums[:-1]
        carry_ids, carry_sums = [ids[-1:]], [sums[-1:]]
    yield from zip(carry_ids, carry_sums)
