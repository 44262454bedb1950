"""Hierarchical spherical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator

import numpy as np

LLOYD_ITERATIONS = 10


class KMeansTree:
    """K-means tree in which `centres[n]` holds a unit centroid for each entry of `children[n]`.

    A negative entry encodes a leaf as `~leaf_id`. Leaves are numbered depth first, so leaves with
    close ids are close in vector space.
    """

    def __init__(
        self, sample: np.ndarray, leaf_points: float, branching: int, seed: int = 0
    ):
        """Split a sample of unit vectors until no leaf has more than `leaf_points` of them."""
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves, self.dimensions = 0, sample.shape[1]
        rng, roots = np.random.default_rng(seed), []
        stack = [(np.unique(sample, axis=0), roots)]
        while stack:
            points, siblings = stack.pop()
            k = min(branching, int(np.ceil(len(points) / leaf_points)))
            centroids, labels = (
                _spherical_kmeans(points, k, rng) if k > 1 else ((), None)
            )
            if len(centroids) < 2:
                siblings.append(~self.leaves)
                self.leaves += 1
                continue
            siblings.append(len(self.centres))
            self.centres.append(centroids)
            self.children.append([])
            for cluster in reversed(range(len(centroids))):
                stack.append((points[labels == cluster], self.children[-1]))
        self.root = roots[0]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node < 0:
                leaf_ids[rows] = ~node
            elif len(rows):
                labels = (vectors[rows] @ self.centres[node].T).argmax(axis=1)
                for cluster, child in enumerate(self.children[node]):
                    stack.append((child, rows[labels == cluster]))
        return leaf_ids

    def best_bins(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        Each descent adds unexplored branches to a priority queue; the next starts from the nearest.
        """
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            while node >= 0:
                distances = (-(self.centres[node] @ vector)).tolist()
                (_, node), *unexplored = sorted(zip(distances, self.children[node]))
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield ~node


def _spherical_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit centroids of up to `k` non-empty clusters and each point's cluster label."""
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(LLOYD_ITERATIONS):
        labels = (points @ centroids.T).argmax(axis=1)
        sums = (labels == np.arange(k)[:, None]) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    non_empty, labels = np.unique(
        (points @ centroids.T).argmax(axis=1), return_inverse=True
    )
    return centroids[non_empty], labels
