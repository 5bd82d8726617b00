"""Bulk loading and best-first search for a single M-tree of bounded size, in NumPy.

Based on Ciaccia, Patella and Zezula, "M-tree", VLDB 1997. A page contains entries. Each entry
stores an object and its distance to the page's routing object; non-leaf entries also store a child
page and the covering radius of that subtree.

The inner product is not a metric, so vectors are lifted onto the unit sphere: a stored ``x``
becomes ``(x, sqrt(max_norm^2 - |x|^2)) / max_norm``, where ``max_norm`` bounds all vector norms,
and a query becomes ``(q, 0) / |q|``. A higher score then means a smaller Euclidean distance.
Distances are used only for pruning, with a rounding tolerance; ranking uses exact integer scores.
"""

from __future__ import annotations

import heapq
from math import ceil
from typing import NamedTuple

import numpy as np

LEAF = -1
NO_SCORE = -np.iinfo(np.int64).max
TOLERANCE = 1e-6

_NO_ID = np.iinfo(np.int64).max
_EXACT_DOUBLE_LIMIT = 2.0**52


class TreeEntries(NamedTuple):
    """The entries of a tree, sorted by page. Page 0 is the root."""

    page: np.ndarray
    id: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray
    vector: np.ndarray


def lift_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between points on the unit sphere."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def score_to_cosine_factor(queries: np.ndarray, max_norm: float) -> np.ndarray:
    return 1 / (np.maximum(np.linalg.norm(queries, axis=1), 1) * max_norm)


def _partition_points(
    points: np.ndarray, capacity: int
) -> list[tuple[int, np.ndarray]]:
    """Partition points into at most ``capacity`` clusters, each with its routing object."""
    num_pivots = min(capacity, ceil(2 * len(points) / capacity))
    pivots = np.random.default_rng(len(points)).choice(
        len(points), num_pivots, replace=False
    )
    cosines = points @ points[pivots].T
    nearest = cosines.argmax(axis=1)
    if np.bincount(nearest).max() > 0.9 * len(points):
        # Mostly duplicates of one point, which no choice of pivots would separate.
        chunks = np.array_split(np.argsort(cosines[:, 0], kind="stable"), num_pivots)
        return [(chunk[0], chunk) for chunk in chunks]
    return [(pivots[n], np.flatnonzero(nearest == n)) for n in np.unique(nearest)]


def bulk_load(
    ids: np.ndarray, vectors: np.ndarray, max_norm: float, capacity: int
) -> TreeEntries:
    points = lift_to_unit_sphere(vectors, max_norm)
    pages = [(None, np.arange(len(ids)))]
    page_entries = []
    for page, (parent, objects) in enumerate(pages):
        children = np.full(len(objects), LEAF)
        radii = np.zeros(len(objects))
        if len(objects) > capacity:
            partitions = _partition_points(points[objects], capacity)
            groups = [(objects[router], objects[group]) for router, group in partitions]
            objects = np.array([router for router, _ in groups])
            radii = chord_distance(
                np.array(
                    [(points[group] @ points[router]).min() for router, group in groups]
                )
            )
            children = len(pages) + np.arange(len(groups))
            pages.extend(groups)
        parent_distances = (
            0 * radii
            if parent is None
            else chord_distance(points[objects] @ points[parent])
        )
        page_ids = np.full(len(objects), page)
        page_entries.append(
            (
                page_ids,
                ids[objects],
                children,
                radii,
                parent_distances,
                vectors[objects],
            )
        )
    return TreeEntries(*map(np.concatenate, zip(*page_entries)))


class BatchSearch:
    """Top-k search for a batch of queries that traverse a tree together, reading each page once.

    ``min_scores`` are the score thresholds from previously searched trees. ``ids`` and ``scores``
    hold each query's top hits, padded with ``NO_SCORE``; ``computed`` counts the inner products.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids,
        min_scores: np.ndarray,
        k: int,
        max_norm: float,
    ):
        self._per_score = score_to_cosine_factor(queries, max_norm)
        self._doubles_suffice = self._per_score.min() * _EXACT_DOUBLE_LIMIT > 1
        self._queries, self._own_ids = queries, query_ids
        self._floors = min_scores.copy()
        self._ranges = chord_distance(min_scores * self._per_score) + TOLERANCE
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.full((len(queries), k), _NO_ID)
        self.computed = 0

    def _offer(
        self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray, approx_scores
    ) -> None:
        """Merge a leaf's hits into the top k. ``approx_scores`` holds their scores as doubles."""
        eligible = True if self._own_ids is None else ids != self._own_ids[active, None]
        if self._doubles_suffice:
            scores = approx_scores.astype(np.int64)
        elif (eligible & (np.abs(approx_scores) >= -NO_SCORE)).any():
            raise OverflowError("an inner product does not fit in 64 bits")
        else:
            scores = self._queries[active] @ vectors.T
        eligible &= scores >= self._floors[active, None]
        eligible &= (scores > self.scores[active, -1:]) | (ids < self.ids[active, -1:])
        has_hits = eligible.any(axis=1)
        active = active[has_hits]
        scores = np.where(eligible[has_hits], scores[has_hits], NO_SCORE)
        ids = np.hstack([self.ids[active], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[active], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[active] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[active] = np.take_along_axis(scores, top_k, axis=1)
        self._floors[active] = np.maximum(self._floors[active], self.scores[active, -1])
        self._ranges[active] = (
            chord_distance(self._floors[active] * self._per_score[active]) + TOLERANCE
        )

    def run(self, tree: TreeEntries) -> None:
        """Visit pages by ascending lower bound, pruning those that cannot improve the results."""
        page_offsets = np.searchsorted(tree.page, np.arange(tree.page[-1] + 2))
        queries = self._queries.astype(float)
        vectors = tree.vector.astype(float)
        zeros = np.zeros(len(queries))
        heap = [(0.0, 0, np.arange(len(zeros)), zeros, zeros)]
        while heap:
            _, page, active, router_distance, lower_bound = heapq.heappop(heap)
            in_range = lower_bound <= self._ranges[active]
            active = active[in_range]
            entries = np.arange(page_offsets[page], page_offsets[page + 1])
            # Prune with the triangle inequality on stored distances before computing new ones.
            distance_bounds = np.abs(
                router_distance[in_range, None] - tree.parent_distance[entries]
            )
            is_candidate = (
                distance_bounds - tree.radius[entries] <= self._ranges[active, None]
            )
            active = active[is_candidate.any(axis=1)]
            entries = entries[is_candidate.any(axis=0)]
            if not len(entries):
                continue
            scores = queries[active] @ vectors[entries].T
            self.computed += scores.size
            if tree.child[entries[0]] == LEAF:
                self._offer(active, tree.id[entries], tree.vector[entries], scores)
                continue
            distances = chord_distance(scores * self._per_score[active, None]).T
            for entry, distance in zip(entries, distances):
                lower_bound = distance - tree.radius[entry]
                overlaps = lower_bound <= self._ranges[active]
                if overlaps.any():
                    child_state = (
                        tree.child[entry],
                        active[overlaps],
                        distance[overlaps],
                        lower_bound[overlaps],
                    )
                    heapq.heappush(heap, (lower_bound[overlaps].min(), *child_state))
