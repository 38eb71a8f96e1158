"""Cover trees over one block of vectors, and dual-tree maximum inner product search.

For a query node with centre q and radius a, and a data node with centre r and radius b, no score
exceeds ``<q, r> + a|r| + b|q| + ab`` (Curtin and Ram, 2014). A node pair is pruned when this upper
bound is below the lowest k-th best score among the node's queries.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

from dimhistory.llm.workers import concat_ranges, batch_by_size

_BASE = 1.2
_LEAF_SIZE = 48
# Batch sizes, in vectors, for computing the bounds of sibling nodes and for scoring leaves.
_QUERIES_PER_BATCH = 256
_POINTS_PER_BATCH = 1024
# Bounds are widened by this fraction of the norms so that rounding errors never prune a tie.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CoverTree:
    """Stores vectors in tree order, with each node's centre, radius, vector range and children.

    The first child shares its parent's centre. If s is the largest power of the base below the
    parent's radius, every child's radius is at most s, and their centres are more than s apart.
    """

    ids: np.ndarray
    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    child_offsets: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        coordinates = points.astype(np.float64)
        order = np.arange(len(ids))
        distance = np.linalg.norm(coordinates - coordinates[0], axis=1)
        nodes = [(0, 0, len(ids))]
        radii = []
        child_offsets = [1]
        for centre, start, stop in nodes:
            rows = order[start:stop].copy()
            radii.append(distance[rows].max())
            if len(rows) > _LEAF_SIZE and radii[-1] > 0:
                new_centres, assignments, distance[rows] = _select_centres(
                    coordinates[rows], distance[rows]
                )
                order[start:stop] = rows[np.argsort(assignments, kind="stable")]
                stops = start + np.cumsum(np.bincount(assignments))
                nodes.extend(
                    zip(
                        [centre, *rows[new_centres]],
                        [start, *stops[:-1]],
                        stops,
                        strict=True,
                    )
                )
            child_offsets.append(len(nodes))
        centres, starts, stops = np.array(nodes).T
        layout = (
            np.argsort(order)[centres],
            np.array(radii),
            starts,
            stops,
            np.array(child_offsets),
        )
        return cls(ids[order], points[order], *layout)

    @classmethod
    def from_bytes(cls, content: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    @cached_property
    def coordinates(self) -> np.ndarray:
        return self.points.astype(np.float64)

    @cached_property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.coordinates, axis=1)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.child_offsets[nodes], self.child_offsets[nodes + 1])

    def is_inner(self, nodes: np.ndarray) -> np.ndarray:
        return self.child_offsets[nodes] < self.child_offsets[nodes + 1]

    def leaves(self, nodes: np.ndarray) -> np.ndarray:
        while (is_inner := self.is_inner(nodes)).any():
            nodes = np.concatenate([nodes[~is_inner], self.children(nodes[is_inner])])
        return nodes

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.start[nodes], self.stop[nodes])

    def sizes(self, nodes: np.ndarray) -> np.ndarray:
        return self.stop[nodes] - self.start[nodes]


def _select_centres(
    points: np.ndarray, distance: np.ndarray
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Select centres by farthest-first traversal until all points are covered at the next scale.

    Returns the new centres, and each point's nearest centre (0 for the existing one) and distance.
    """
    scale = _BASE ** (math.ceil(math.log(distance.max(), _BASE)) - 1)
    new_centres: list[int] = []
    assignments = np.zeros(len(points), np.int64)
    while not new_centres or distance.max() > scale:
        new_centres.append(int(distance.argmax()))
        deltas = points - points[new_centres[-1]]
        new_distance = np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
        assignments[new_distance < distance] = len(new_centres)
        distance = np.minimum(distance, new_distance)
    return new_centres, assignments, distance


class DualTreeSearch:
    """Tracks the running top ``k`` matches for a tree of queries. Ties go to the smaller id.

    ``pairs_scored`` counts the inner products computed after pruning.
    """

    def __init__(self, queries: CoverTree, k: int, skip_own_id: bool):
        self._queries = queries
        self._k = k
        self._skip_own_id = skip_own_id
        self._integral = np.issubdtype(queries.points.dtype, np.integer)
        self._unset = -np.iinfo(np.int64).max if self._integral else -np.inf
        self._scores = np.full((len(queries.ids), k), self._unset)
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self.pairs_scored = 0

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, vector id and score of every match."""
        is_match = self._scores != self._unset
        return (
            self._queries.ids[np.nonzero(is_match)[0]],
            self._ids[is_match],
            self._scores[is_match],
        )

    def visit(self, data: CoverTree) -> None:
        """Traverse the query and data trees together, pruning with scores from earlier trees."""
        queries = self._queries
        root = np.zeros(1, np.int64)
        stack = [(root, root)]
        while stack:
            siblings, data_nodes = stack.pop()
            is_large = queries.is_inner(siblings) & (
                queries.sizes(siblings) > _QUERIES_PER_BATCH
            )
            for query_node in siblings[is_large, None]:
                candidates = self._refine(
                    query_node, data, data_nodes, queries.radius[query_node[0]]
                )
                if len(candidates):
                    stack.append((queries.children(query_node), candidates))
            small_nodes = siblings[~is_large]
            for batch in batch_by_size(queries.sizes(small_nodes), _QUERIES_PER_BATCH):
                query_nodes = queries.leaves(small_nodes[batch])
                self._score_leaves(
                    query_nodes, data, self._refine(query_nodes, data, data_nodes, 0.0)
                )

    def _bounds(
        self, query_nodes: np.ndarray, data: CoverTree, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return score bounds per node pair: lower for the data centre, upper for all its points."""
        queries = self._queries
        query_centres = queries.centre[query_nodes]
        data_centres = data.centre[data_nodes]
        query_radius = queries.radius[query_nodes, None]
        data_norm = data.norms[data_centres]
        max_query_norm = queries.norms[query_centres, None] + query_radius
        centre_scores = (
            queries.coordinates[query_centres] @ data.coordinates[data_centres].T
        )
        margin = query_radius * data_norm + _TOLERANCE * max_query_norm * (
            data_norm + data.radius[data_nodes]
        )
        return (
            centre_scores - margin,
            centre_scores + margin + max_query_norm * data.radius[data_nodes],
        )

    def _worst_kth(self, query_nodes: np.ndarray) -> np.ndarray:
        sizes = self._queries.sizes(query_nodes)
        kth_scores = self._scores[self._queries.rows(query_nodes), -1]
        return np.minimum.reduceat(kth_scores, np.cumsum(sizes) - sizes)[:, None]

    def _assured(self, scores: np.ndarray) -> np.ndarray | float:
        """Return a lower bound on each row's k-th best score, allowing for one self-match."""
        if scores.shape[1] <= self._k:
            return self._unset
        return np.partition(scores, -self._k - 1, axis=1)[:, -self._k - 1, None]

    def _refine(
        self,
        query_nodes: np.ndarray,
        data: CoverTree,
        data_nodes: np.ndarray,
        max_radius: float,
    ) -> np.ndarray:
        """Prune and expand data nodes until each is a leaf or has radius at most ``max_radius``."""
        threshold = self._worst_kth(query_nodes)
        while True:
            lower, upper = self._bounds(query_nodes, data, data_nodes)
            threshold = np.maximum(threshold, self._assured(lower))
            data_nodes = data_nodes[(upper >= threshold).any(axis=0)]
            should_expand = data.is_inner(data_nodes) & (
                data.radius[data_nodes] > max_radius
            )
            if not should_expand.any():
                return data_nodes
            data_nodes = np.concatenate(
                [data_nodes[~should_expand], data.children(data_nodes[should_expand])]
            )

    def _score_leaves(
        self, query_nodes: np.ndarray, data: CoverTree, leaves: np.ndarray
    ) -> None:
        """Score the most promising leaves first, so that their scores prune the others."""
        lower, upper = self._bounds(query_nodes, data, leaves)
        threshold = self._assured(lower)
        query_counts = self._queries.sizes(query_nodes)
        gap_to_best = lower.max(axis=1, keepdims=True, initial=-np.inf) - lower
        pending = np.argsort(gap_to_best.min(axis=0))
        batch_size = _LEAF_SIZE
        while len(pending):
            is_candidate = upper[:, pending] >= np.maximum(
                threshold, self._worst_kth(query_nodes)
            )
            is_active = is_candidate.any(axis=0)
            pending = pending[is_active]
            is_candidate = is_candidate[:, is_active]
            sizes = data.sizes(leaves[pending])
            if (
                2 * query_counts @ is_candidate @ sizes
                < query_counts.sum() * sizes.sum()
            ):
                # The query nodes share few candidate leaves, so scoring them together wastes work.
                for query_node, leaf_mask in zip(
                    query_nodes[:, None], is_candidate, strict=True
                ):
                    self._score_leaves(query_node, data, leaves[pending[leaf_mask]])
                return
            batch_size = min(2 * batch_size, _POINTS_PER_BATCH)
            num_leaves = np.searchsorted(np.cumsum(sizes), batch_size) + 1
            query_rows = self._queries.rows(
                query_nodes[is_candidate[:, :num_leaves].any(axis=1)]
            )
            data_rows = data.rows(leaves[pending[:num_leaves]])
            pending = pending[num_leaves:]
            # A leaf of identical queries can be arbitrarily large.
            for start in range(0, len(query_rows), 2 * _QUERIES_PER_BATCH):
                batch = query_rows[start : start + 2 * _QUERIES_PER_BATCH]
                self._offer(
                    batch, data.ids[data_rows], self._products(batch, data, data_rows)
                )

    def _products(
        self, query_rows: np.ndarray, data: CoverTree, data_rows: np.ndarray
    ) -> np.ndarray:
        queries = self._queries
        self.pairs_scored += len(query_rows) * len(data_rows)
        score_bound = queries.norms[query_rows].max() * data.norms[data_rows].max()
        if not self._integral or score_bound < 2**52:
            scores = queries.coordinates[query_rows] @ data.coordinates[data_rows].T
            return scores.astype(self._scores.dtype)
        if score_bound >= 2**63 * (1 - _TOLERANCE):
            raise OverflowError("the vectors are too long for 64-bit integer scores")
        return (
            queries.points[query_rows].astype(np.int64)
            @ data.points[data_rows].astype(np.int64).T
        )

    def _offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self._k
        kth_scores = self._scores[query_rows, -1]
        kth_ids = self._ids[query_rows, -1]
        threshold = (
            self._assured(scores)
            if (kth_scores == self._unset).any()
            else kth_scores[:, None]
        )
        row, col = np.nonzero(scores >= threshold)
        score, candidate_ids = scores[row, col], ids[col]
        is_better = (score > kth_scores[row]) | (
            (score == kth_scores[row]) & (candidate_ids < kth_ids[row])
        )
        if self._skip_own_id:
            is_better &= candidate_ids != self._queries.ids[query_rows][row]

        changed = np.unique(row[is_better])
        rows_to_update = query_rows[changed]
        row = np.concatenate([np.repeat(changed, k), row[is_better]])
        score = np.concatenate([self._scores[rows_to_update].ravel(), score[is_better]])
        candidate_ids = np.concatenate(
            [self._ids[rows_to_update].ravel(), candidate_ids[is_better]]
        )
        order = np.lexsort((candidate_ids, -score, row))
        top_k = order[np.searchsorted(row[order], changed)[:, None] + np.arange(k)]
        self._scores[rows_to_update], self._ids[rows_to_update] = (
            score[top_k],
            candidate_ids[top_k],
        )
