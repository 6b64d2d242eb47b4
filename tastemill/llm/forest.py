"""A random-projection forest for maximum inner product search, traversed with a single priority queue.

Indexed vectors are augmented with an extra coordinate that places them on a sphere (Bachrach et al., 2014). Queries
have 0 in that coordinate, so maximizing the inner product is equivalent to minimizing the angle.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CENTERPOINT_ITERATIONS = 3
CENTERPOINT_SAMPLE_SIZE = 256


@dataclass(frozen=True)
class Forest:
    """A forest of complete binary trees.

    Node 1 is the root, and node n has the children 2n (below its hyperplane) and 2n + 1 (above it).

    Attributes:
        planes: Hyperplanes indexed by tree and node, each a unit normal in the augmented space followed by an offset.
        radius: The largest norm among the indexed vectors.
    """

    planes: np.ndarray
    radius: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, n_trees: int, depth: int
    ) -> "Forest":
        """Fit the trees, splitting each node's points at the median along a randomly initialized 2-means direction."""
        rng = np.random.default_rng(0)
        points = _project_to_sphere(sample, radius)[:, :-1]
        planes = np.zeros((n_trees, 1 << depth, points.shape[1] + 1))
        for tree in planes:
            subsets = {1: points}
            for node in range(1, len(tree)):
                subset = subsets.pop(node)
                normal = _split_direction(subset, rng)
                projections = subset @ normal
                median = np.median(projections) if len(subset) else 0.0
                tree[node] = *normal, -median
                subsets[2 * node], subsets[2 * node + 1] = (
                    subset[projections <= median],
                    subset[projections > median],
                )
        return cls(planes, radius)

    @property
    def leaves_per_tree(self) -> int:
        return self.planes.shape[1]

    @property
    def n_leaves(self) -> int:
        return len(self.planes) * self.leaves_per_tree

    @property
    def width(self) -> int:
        """The dimensionality of the input vectors."""
        return self.planes.shape[2] - 2

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree. Leaf ids are unique across the forest."""
        points = _project_to_sphere(vectors, self.radius)
        leaves = []
        for tree_index, tree in enumerate(self.planes):
            nodes = np.ones(len(points), np.int32)
            for _ in range(self.leaves_per_tree.bit_length() - 1):
                nodes = 2 * nodes + ((tree[nodes] * points).sum(axis=1) > 0)
            leaves.append(nodes + (tree_index - 1) * self.leaves_per_tree)
        return np.stack(leaves, axis=1)

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf ids of all trees in best-first order, ranking each branch by the worst margin on its path."""
        point = np.append(query / np.linalg.norm(query), [0.0, 1.0])
        queue = [(-np.inf, tree_index, 1) for tree_index in range(len(self.planes))]
        while queue:
            cost, tree_index, node = heapq.heappop(queue)
            if node >= self.leaves_per_tree:
                yield node + (tree_index - 1) * self.leaves_per_tree
            else:
                margin = float(self.planes[tree_index, node].dot(point))
                heapq.heappush(queue, (max(cost, margin), tree_index, 2 * node))
                heapq.heappush(queue, (max(cost, -margin), tree_index, 2 * node + 1))


def _project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map vectors onto the unit sphere and append a constant 1 as the bias term for the hyperplane offset."""
    scaled = vectors / radius
    extra_coordinate = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
    return np.column_stack([scaled, extra_coordinate, np.ones(len(vectors))])


def _split_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    normal = rng.normal(size=points.shape[1])
    sample = points[rng.permutation(len(points))[:CENTERPOINT_SAMPLE_SIZE]]
    for _ in range(CENTERPOINT_ITERATIONS if len(sample) > 1 else 0):
        projections = sample @ normal
        above = projections > projections.mean()
        if (
            above.any()
            and not above.all()
            and (diff := sample[above].mean(axis=0) - sample[~above].mean(axis=0)).any()
        ):
            normal = diff
    return normal / np.linalg.norm(normal)
