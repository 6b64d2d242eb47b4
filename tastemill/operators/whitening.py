"""A tight upper bound on dot products with vectors that cluster around a common centre.

Item vectors in rating models share a large common component, so a bound from plain L2 norms prunes little.
Whitening centres each target and divides by the spread along each axis, while queries are scaled inversely:
``query . target <= query . centre + reach(query) * distance(target)``. The bound holds for any centre and
spread, so the sample used to estimate them affects only pruning efficiency.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import to_matrix

# Spreads are clamped to at least this fraction of the largest, which keeps rounding errors below BOUND_MARGIN.
MIN_SPREAD = 1e-3
BOUND_MARGIN = 1e-9


@dataclass(frozen=True)
class Whitening:
    """A centre, orthonormal axes as matrix columns, and the spread along each. Methods read the ``features`` column."""

    centre: np.ndarray
    axes: np.ndarray
    spreads: np.ndarray

    def distance(self) -> Column:
        """Return a target's distance from the centre in the whitened space."""
        return _apply_to_features(
            lambda rows: np.linalg.norm(
                (rows - self.centre) @ self.axes / self.spreads, axis=1
            )
        )

    def reach(self) -> Column:
        """Return the maximum increase in a query's score per unit of ``distance``."""
        return _apply_to_features(
            lambda rows: np.linalg.norm(rows @ self.axes * self.spreads, axis=1)
            * (1 + BOUND_MARGIN)
        )

    def base(self) -> Column:
        """Return a query's dot product with the centre, plus a margin for rounding error."""
        return _apply_to_features(
            lambda rows: rows @ self.centre
            + BOUND_MARGIN * (np.abs(rows) @ np.abs(self.centre))
        )


def fit_whitening(vectors: DataFrame, dim: int, sample_fraction: float) -> Whitening:
    """Fit the transform on a sample collected to the driver. Fall back to the identity if the sample is degenerate."""
    sample = vectors.select("features").sample(sample_fraction, seed=0).toArrow()
    if len(sample) > dim:
        rows = to_matrix(sample["features"])
        covariance = np.atleast_2d(np.cov(rows, rowvar=False))
        if np.isfinite(covariance).all() and covariance.any():
            variances, axes = np.linalg.eigh(covariance)
            return Whitening(
                rows.mean(axis=0),
                axes,
                np.sqrt(np.maximum(variances / variances[-1], MIN_SPREAD**2)),
            )
    return identity_whitening(dim)


def identity_whitening(dim: int) -> Whitening:
    """Return the identity transform, whose bound is the product of the two norms (Cauchy-Schwarz)."""
    return Whitening(np.zeros(dim), np.eye(dim), np.ones(dim))


def _apply_to_features(func: Callable[[np.ndarray], np.ndarray]) -> Column:
    def apply_to_batch(features: pa.Array) -> pa.Array:
        return pa.array(func(to_matrix(features)))

    return F.arrow_udf(apply_to_batch, "double")("features")
