"""Update rules that compute a user or item vector from its ratings and the other side's vectors.

Every rule is a sum of per-rating terms followed by a cheap ``finish`` step. The sums support partial
aggregation, so the ratings of a popular item never have to be shuffled to a single task.
"""

from dataclasses import dataclass
from typing import Protocol

import numpy as np

# Chunk sizes for summing ratings and solving linear systems, small enough to fit in the CPU cache.
RATINGS_PER_CHUNK = 8192
SYSTEMS_PER_CHUNK = 1000
# Groups are bucketed by rating count and padded to at most the next power of this factor.
PADDING_FACTOR = 1.25
# A penalty below this fraction of a system's trace may be lost to rounding, so the solver needs pivoting.
MIN_STABLE_PENALTY = 1e-9


class UpdateRule(Protocol):
    """A vector update with ``n_terms`` terms per rating. ``uses_gram`` is true if ``finish`` requires ``gram``."""

    rank: int
    n_terms: int
    uses_gram: bool

    def inputs(self, others: np.ndarray) -> np.ndarray:
        """Convert the other side's vectors to inputs for ``add_up``, appending a row of zeros for padding."""

    def add_up(self, inputs: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum each term per group. Both arrays are indexed by group and rating; ``inputs`` may be modified in place."""

    def finish(
        self, counts: np.ndarray, sums: np.ndarray, gram: np.ndarray | None
    ) -> np.ndarray:
        """Return one vector per row of ``sums``. ``gram`` is the Gram matrix of all the other side's vectors."""


@dataclass(frozen=True)
class LeastSquares:
    """Minimises squared error plus ``(reg * n_ratings + damping)`` times the vector's squared L2 norm."""

    rank: int
    reg: float = 0.0
    damping: float = 0.0
    uses_gram = False

    def __post_init__(self):
        if (
            self.rank < 1
            or min(self.reg, self.damping) < 0
            or self.reg + self.damping == 0
        ):
            raise ValueError(
                "least squares needs a rank of at least 1 and a positive penalty"
            )

    @property
    def n_terms(self) -> int:
        return self.rank * (self.rank + 3) // 2

    def inputs(self, others: np.ndarray) -> np.ndarray:
        return np.pad(others, (0, 1))

    def add_up(self, inputs: np.ndarray, values: np.ndarray) -> np.ndarray:
        inputs[:, :, -1] += values
        products = inputs[:, :, :-1].mT @ inputs
        width = self.rank + 1
        rhs_idx = [row * width + self.rank for row in range(self.rank)]
        moment_idx = [
            row * width + column
            for row in range(self.rank)
            for column in range(row, self.rank)
        ]
        return products.reshape(len(inputs), -1).take(rhs_idx + moment_idx, axis=1)

    def finish(
        self, counts: np.ndarray, sums: np.ndarray, gram: np.ndarray | None
    ) -> np.ndarray:
        penalties = self.reg * np.maximum(counts, 1) + self.damping
        vectors = np.empty((len(sums), self.rank))
        rows, columns = np.triu_indices(self.rank)
        term_idx = np.empty((self.rank, self.rank + 1), dtype=np.int64)
        term_idx[rows, columns] = term_idx[columns, rows] = np.arange(
            self.rank, self.n_terms
        )
        term_idx[:, -1] = diagonal = np.arange(self.rank)
        for start in range(0, len(sums), SYSTEMS_PER_CHUNK):
            chunk = slice(start, start + SYSTEMS_PER_CHUNK)
            systems = sums[chunk].T.take(term_idx, axis=0)
            systems[diagonal, diagonal] += penalties[chunk]
            if np.all(penalties[chunk] > MIN_STABLE_PENALTY * np.trace(systems)):
                vectors[chunk] = _cholesky_solve(systems).T
            else:
                vectors[chunk] = np.linalg.solve(
                    systems[:, :-1].T, systems[:, -1].T[:, :, None]
                )[:, :, 0]
        return vectors


@dataclass(frozen=True)
class BiasedLeastSquares(LeastSquares):
    """Least squares where each vector's first element is a bias added to the dot product of the remaining elements."""

    def inputs(self, others: np.ndarray) -> np.ndarray:
        inputs = super().inputs(others)
        inputs[:-1, 0], inputs[:-1, -1] = 1.0, -others[:, 0]
        return inputs


@dataclass(frozen=True)
class ImplicitLeastSquares(LeastSquares):
    """Fits rated pairs with weight ``1 + confidence`` and unrated pairs with target 0 and weight 1.

    The Gram matrix accounts for all unrated pairs without enumerating them (Hu, Koren and Volinsky, 2008).
    """

    confidence: float = 1.0
    uses_gram = True

    def finish(
        self, counts: np.ndarray, sums: np.ndarray, gram: np.ndarray | None
    ) -> np.ndarray:
        rhs = (1 + self.confidence) * sums[:, : self.rank]
        moments = (
            self.confidence * sums[:, self.rank :] + gram[np.triu_indices(self.rank)]
        )
        return super().finish(counts, np.hstack([rhs, moments]), None)


@dataclass(frozen=True)
class WeightedSum:
    """Computes a matrix product: the rating-weighted sum of the other side's vectors, multiplied by ``basis``."""

    basis: np.ndarray
    uses_gram = False

    @property
    def rank(self) -> int:
        return len(self.basis)

    @property
    def n_terms(self) -> int:
        return len(self.basis)

    def inputs(self, others: np.ndarray) -> np.ndarray:
        return np.pad(others, ((0, 1), (0, 0)))

    def add_up(self, inputs: np.ndarray, values: np.ndarray) -> np.ndarray:
        return (values[:, None] @ inputs)[:, 0]

    def finish(
        self, counts: np.ndarray, sums: np.ndarray, gram: np.ndarray | None
    ) -> np.ndarray:
        return sums @ self.basis


@dataclass(frozen=True)
class ModelUpdate:
    """One model's sweep configuration: its rating column (null where it has no rating) and an update rule per side."""

    column: str
    user_rule: UpdateRule
    item_rule: UpdateRule


class GroupedRatings:
    """Ratings grouped by user or item and bucketed by group size, so each bucket is summed by one batched matmul.

    ``group_keys`` must be sorted ascending, ``others`` indexes the other side's vectors, and NaN values are dropped.

    Attributes:
        owners: The distinct group keys that have at least one rating.
        counts: The number of ratings in each group.
    """

    def __init__(self, group_keys: np.ndarray, others: np.ndarray, values: np.ndarray):
        valid_idx = np.flatnonzero(~np.isnan(values))
        group_keys = group_keys[valid_idx]
        others = np.append(others[valid_idx], -1)
        values = np.append(values[valid_idx], 0.0)
        starts = np.flatnonzero(np.diff(group_keys, prepend=-1))
        counts = np.diff(starts, append=len(group_keys))
        order = np.argsort(counts, kind="stable")
        starts, self.counts = starts[order], counts[order]
        self.owners, self._stacks = group_keys[starts], []
        buckets = np.ceil(np.log(self.counts) / np.log(PADDING_FACTOR))
        first = 0
        while first < len(order):
            end = min(
                np.searchsorted(buckets, buckets[first], "right"),
                first + RATINGS_PER_CHUNK // self.counts[first] + 1,
            )
            rows = slice(first, end)
            offsets = np.arange(self.counts[end - 1])
            rating_idx = np.where(
                offsets < self.counts[rows, None], starts[rows, None] + offsets, -1
            )
            self._stacks.append((rows, others[rating_idx], values[rating_idx]))
            first = end

    def sums(self, rule: UpdateRule, inputs: np.ndarray) -> np.ndarray:
        """Return one row per key in ``owners``: its rating count followed by the sum of each term."""
        sums = np.empty((len(self.owners), rule.n_terms + 1))
        sums[:, 0] = self.counts
        for rows, others, values in self._stacks:
            sums[rows, 1:] = rule.add_up(inputs.take(others, axis=0), values)
        return sums


def solve_from_sums(
    rule: UpdateRule, sums: np.ndarray, gram: np.ndarray | None
) -> np.ndarray:
    """Solve for one vector per fully aggregated row of ``GroupedRatings.sums``."""
    return rule.finish(sums[:, 0], sums[:, 1:], gram)


def _cholesky_solve(systems: np.ndarray) -> np.ndarray:
    """Solve systems batched along the last axis by in-place Cholesky. The last column is the right-hand side."""
    for row in range(len(systems)):
        systems[row, row:] -= np.einsum(
            "kn,kcn->cn", systems[:row, row], systems[:row, row:]
        )
        systems[row, row:] *= 1 / np.sqrt(systems[row, row])
    solution = systems[:, -1]
    for row in reversed(range(len(systems))):
        solution[row] /= systems[row, row]
        solution[:row] -= systems[:row, row] * solution[row]
    return solution
