"""Truncated SVD of a sparse matrix using randomised subspace iteration.

See Halko, Martinsson and Tropp, "Finding structure with randomness", 2011.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import from_matrix, to_matrix
from tastemill.functions.vectors import hashed_vector
from tastemill.operators.ratings import centre_by_user
from tastemill.operators.solving import compute_r_factor
from tastemill.operators.sweeps import prepare_sweeps
from tastemill.operators.updates import ModelUpdate, WeightedSum
from tastemill.sources.scratch import materialize

# Iterating on three times the requested number of components speeds up convergence of the smallest requested ones.
OVERSAMPLING = 3
# Singular values below this fraction of the largest are treated as rounding error.
SINGULAR_VALUE_CUTOFF = 1e-13


def truncated_svd(
    entries: DataFrame, n_components: int, tolerance: float = 0.002, seed: int = 42
) -> tuple[np.ndarray, DataFrame]:
    """Return the top ``n_components`` singular values and item vectors of a ``user_id, item_id, value`` matrix.

    The vectors, ``id, features``, are the right singular vectors scaled by the square roots of the singular values.
    Iteration stops once no singular value increases by more than the relative ``tolerance``.
    """
    subspace_dim = OVERSAMPLING * n_components

    def build_updates(basis: np.ndarray) -> list[ModelUpdate]:
        return [
            ModelUpdate("value", WeightedSum(basis), WeightedSum(np.eye(subspace_dim)))
        ]

    sweeper = prepare_sweeps(entries, build_updates(np.eye(subspace_dim)))
    items = sweeper.rated_items.withColumn(
        "features", hashed_vector("id", subspace_dim, seed)
    )
    _, basis = _orthonormal_basis(items, subspace_dim)
    singular_values = np.zeros(n_components)
    while True:
        items = materialize(sweeper.sweep(items, build_updates(basis)))
        eigenvalues, basis = _orthonormal_basis(items, subspace_dim)
        previous_values = singular_values
        singular_values = np.sqrt(eigenvalues[:n_components])
        if np.all(singular_values - previous_values <= tolerance * singular_values):
            break
    projection = basis[:, :n_components] * np.sqrt(singular_values)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = to_matrix(batch["features"]) @ projection
            yield pa.record_batch(
                {"id": batch["id"], "features": from_matrix(projected)}
            )

    return singular_values, items.select("id", "features").mapInArrow(
        project, "id bigint, features array<double>"
    )


def rating_spectrum(ratings: DataFrame, n_components: int = 20) -> DataFrame:
    """Return ``component, singular_value, share`` for the user-centred rating matrix, treating missing ratings as 0."""
    centred = materialize(centre_by_user(materialize(ratings)))
    n_users, n_items, sum_of_squares = centred.agg(
        F.count_distinct("user_id"),
        F.count_distinct("item_id"),
        F.sum(F.pow("value", 2)),
    ).first()
    values = truncated_svd(centred, n_components)[0][: min(n_users, n_items)]
    spectrum = pa.table(
        {
            "component": np.arange(1, len(values) + 1, dtype=np.int32),
            "singular_value": values,
        }
    )
    explained_ratio = F.try_divide(
        F.pow("singular_value", 2), F.lit(sum_of_squares or 0.0)
    )
    return ratings.sparkSession.createDataFrame(spectrum).withColumn(
        "share", explained_ratio
    )


def _orthonormal_basis(vectors: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values of the matrix of vectors and the transform that orthonormalises its columns."""
    r_factor = compute_r_factor(vectors)
    padded = np.zeros((dim, dim))
    padded[: r_factor.shape[0], : r_factor.shape[1]] = r_factor
    _, singular_values, vt = np.linalg.svd(padded)
    above_cutoff = singular_values > SINGULAR_VALUE_CUTOFF * singular_values[0]
    return singular_values * above_cutoff, vt.T * above_cutoff / np.where(
        above_cutoff, singular_values, 1
    )
