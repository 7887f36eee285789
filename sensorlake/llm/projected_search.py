"""Nearest-neighbour search within one shard, using a kd-tree over a few Gaussian projections.

Gaussian projections are 2-stable: with m projections, the ratio of projected to true squared
distance follows a chi-square distribution with m degrees of freedom. A query therefore visits
leaves in order of projected distance, scores their vectors exactly, and stops early once any vector
closer than its k-th best would have been found with the target probability (Sun et al., VLDB 2014).
"""

import math
from bisect import bisect_left

import numpy as np


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile for even degrees of freedom, rounded up to three decimals."""
    if dof < 2 or dof % 2:
        raise ValueError("The number of projections must be even and positive")

    def cdf(thousandths: int) -> float:
        half_x = thousandths / 2000
        terms = (
            n * math.log(half_x) - half_x - math.lgamma(n + 1) for n in range(dof // 2)
        )
        return 1 - sum(map(math.exp, terms))

    return bisect_left(range(100_000 * dof), probability, lo=1, key=cdf) / 1000


def kd_leaves(points: np.ndarray, leaf_size: int) -> list[np.ndarray]:
    """Return the point indices of each leaf, splitting at the median of the widest dimension."""
    leaves, stack = [], [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        if len(indices) <= leaf_size:
            leaves.append(indices)
            continue
        split_values = points[indices, np.ptp(points[indices], axis=0).argmax()]
        stack += np.array_split(indices[np.argsort(split_values, kind="stable")], 2)
    return leaves


class ProjectedIndex:
    """Index for maximum inner product search over a shard's vectors.

    Vectors are augmented with an extra dimension that equalises their norms, so a larger inner
    product means a smaller distance. `projection` must include a row for that dimension.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projection: np.ndarray,
        leaf_size: int,
    ):
        self._ids = ids
        self._vectors = vectors
        self._projection = projection
        squared_norms = np.square(vectors).sum(axis=1)
        self._longest = math.sqrt(squared_norms.max())
        augmentation = np.outer(
            np.sqrt(squared_norms.max() - squared_norms), projection[-1]
        )
        self._points = (vectors @ projection[:-1] + augmentation) / self._longest
        self._leaves = kd_leaves(self._points, leaf_size)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        quantile: float,
        cutoffs: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top-k ids and scores, and the number of vectors it verified.

        Unfilled slots have a score of -inf. `quantile` is the chi-square quantile used for early
        stopping. `cutoffs` holds the id and score of each query's k-th best result from other
        shards. If given, only better vectors are considered, so the search stops sooner.
        """
        query_norms = np.linalg.norm(queries, axis=1)
        points = queries @ self._projection[:-1] / query_norms[:, None]
        max_scores = query_norms * self._longest
        dists = np.array([self._gaps(points, leaf) for leaf in self._leaves])
        # Each query visits its nearest leaf first, then doubles the number of leaves each round.
        rounds = np.log2(
            dists.argsort(axis=0, kind="stable").argsort(axis=0) + 1
        ).astype(np.int8)
        top_k = _Best(*(cutoffs or (query_ids, np.full(len(queries), -np.inf))), k)
        n_verified = np.zeros(len(queries), np.int64)
        for round_index in range(rounds.max() + 1):
            for leaf, leaf_dists, leaf_rounds in zip(self._leaves, dists, rounds):
                radius = quantile * (2 - 2 * top_k.scores[:, -1] / max_scores) + 1e-9
                active_rows = np.flatnonzero(
                    (leaf_rounds == round_index) & (leaf_dists <= radius)
                )
                if len(active_rows):
                    n_verified[active_rows] += len(leaf)
                    self._verify(
                        top_k, active_rows, query_ids, queries, max_scores, leaf
                    )
        return top_k.ids, top_k.new_scores(), n_verified

    def _gaps(self, points: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to the leaf's bounding box."""
        clipped = np.clip(
            points, self._points[leaf].min(axis=0), self._points[leaf].max(axis=0)
        )
        return np.square(points - clipped).sum(axis=1)

    def _verify(
        self,
        top_k: "_Best",
        active_rows: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        max_scores: np.ndarray,
        leaf: np.ndarray,
    ) -> None:
        ids = self._ids[leaf]
        vectors = self._vectors[leaf]
        thresholds = top_k.scores[active_rows, -1] - 1e-9 * max_scores[active_rows]
        is_candidate = queries[active_rows] @ vectors.T >= thresholds[:, None]
        is_candidate &= query_ids[active_rows, None] != ids
        has_candidates = is_candidate.any(axis=1)
        active_rows = active_rows[has_candidates]
        is_candidate = is_candidate[has_candidates]
        # Matmul rounding varies by position. Sum in a fixed order so equal vectors score equally.
        rows, columns = np.nonzero(is_candidate)
        exact_scores = np.zeros(len(rows))
        for query_component, vector_component in zip(queries[active_rows].T, vectors.T):
            exact_scores += query_component[rows] * vector_component[columns]
        scores = np.full(is_candidate.shape, -np.inf)
        scores[rows, columns] = exact_scores
        top_k.offer(active_rows, np.broadcast_to(ids, scores.shape), scores)


class _Best:
    """Running top-k results per query, ordered by descending score and then ascending id.

    Every slot is initialised with the query's cutoff id and score.
    """

    def __init__(self, ids: np.ndarray, scores: np.ndarray, k: int):
        self._ids_to_beat = ids[:, None]
        self._scores_to_beat = scores[:, None]
        self.ids = np.tile(self._ids_to_beat, k)
        self.scores = np.tile(self._scores_to_beat, k)

    def new_scores(self) -> np.ndarray:
        is_unfilled = (self.ids == self._ids_to_beat) & (
            self.scores == self._scores_to_beat
        )
        return np.where(is_unfilled, -np.inf, self.scores)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.hstack([self.ids[rows], ids])
        scores = np.hstack([self.scores[rows], scores])
        order = np.lexsort([ids, -scores])[:, : self.ids.shape[1]]
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
