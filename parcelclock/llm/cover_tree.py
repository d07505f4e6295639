"""Cover trees over a bounded cell of vectors, with dual-tree traversal (Beygelzimer et al., 2006).

The metric is chord distance, the Euclidean distance between unit vectors. It ranks pairs the same
way as cosine distance but also satisfies the triangle inequality, which all pruning relies on.
"""

from collections.abc import Iterator

import numpy as np

from parcelclock.llm.batches import (
    positions_in_runs,
    run_ids,
    starts_of,
    count_sorted_values,
)

# Tolerance added to distance bounds, so borderline pairs are decided by cosine and not by rounding.
MARGIN = 1e-6
_LEAF_SIZE = 16
_MIN_RADIUS = 1e-5
_BLOCK_ROWS = 128


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree:
    """A tree of nested balls whose radii at least halve at each level, down to single vectors.

    ``order`` permutes the vectors so that each node covers ``size`` consecutive vectors beginning
    at ``start``. The first of these is the node's centre, shared with its first child, and all lie
    within ``radius`` of it. Sibling centres are more than half their parent's radius apart, except
    under the smallest nodes, which have one child per vector.
    """

    def __init__(self, vectors: np.ndarray):
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        unit_vectors = vectors / norms[:, None]
        self.order = np.arange(len(vectors))
        nodes = [
            (0, len(vectors), chord_distance(unit_vectors @ unit_vectors[0]).max())
        ]
        child_spans = []
        while len(child_spans) < len(nodes):
            start, size, radius = nodes[len(child_spans)]
            children = (
                self._divide(unit_vectors, start, size, radius) if size > 1 else []
            )
            child_spans.append(
                (len(nodes), len(children)) if children else (len(child_spans), 1)
            )
            nodes += children
        self.start, self.size, self.radius = map(np.array, zip(*nodes, strict=True))
        self._first_child, self._child_count = np.array(child_spans).T
        self.vectors, self.norms = vectors[self.order], norms[self.order]

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of ``nodes`` and the index in ``nodes`` of each child's parent.

        A single-vector node is its own child.
        """
        counts = self._child_count[nodes]
        parent_idx = run_ids(counts)
        return (
            self._first_child[nodes][parent_idx] + positions_in_runs(counts),
            parent_idx,
        )

    def members(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each member vector's input index and the index of its node in ``nodes``."""
        sizes = self.size[nodes]
        node_idx = run_ids(sizes)
        return (
            self.order[self.start[nodes][node_idx] + positions_in_runs(sizes)],
            node_idx,
        )

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the input index of each node's centre vector."""
        return self.order[self.start[nodes]]

    def _divide(
        self, unit_vectors: np.ndarray, start: int, size: int, radius: float
    ) -> list[tuple]:
        if size <= _LEAF_SIZE or radius < _MIN_RADIUS:
            return [(position, 1, 0.0) for position in range(start, start + size)]
        members = self.order[start : start + size]
        centres, distances = _build_cover(unit_vectors[members], radius / 2)
        sort_order = np.lexsort((centres != np.arange(size), centres))
        members[:] = members[sort_order]
        _, sizes = count_sorted_values(centres[sort_order])
        radii = np.maximum.reduceat(distances[sort_order], starts_of(sizes))
        return list(zip(start + starts_of(sizes), sizes, radii, strict=True))


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float, *, whole_nodes: bool = True
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield node pairs whose vector pairs all meet ``threshold``, with their centres' cosines.

    Both trees are traversed together. A node pair is pruned if the lower bound on its distances
    exceeds the distance for ``threshold``, and is yielded without further descent if the upper
    bound is within it. Every linked pair of vectors is covered exactly once. If ``whole_nodes`` is
    false, only pairs of single-vector nodes are yielded.
    """
    max_distance = chord_distance(threshold)
    root = np.zeros(1, int)
    stack = [(root, root, np.ones((1, 1), bool))]
    while stack:
        left_nodes, right_nodes, parent_candidates = stack.pop()
        left_nodes, left_parents = left.children(left_nodes)
        right_nodes, right_parents = right.children(right_nodes)
        for block_start in range(0, len(left_nodes), _BLOCK_ROWS):
            block = slice(block_start, block_start + _BLOCK_ROWS)
            is_candidate = parent_candidates[left_parents[block]]
            right_mask = is_candidate.any(axis=0)[right_parents]
            is_candidate = is_candidate[:, right_parents[right_mask]]
            a, b = left_nodes[block], right_nodes[right_mask]
            cosines = _cosines(left, a, right, b)
            distances = chord_distance(cosines)
            radii = left.radius[a, None] + (right.radius[b] + MARGIN)
            is_leaf_pair = (left.size[a, None] == 1) & (right.size[b] == 1)
            is_linked = is_leaf_pair & (cosines >= threshold)
            if whole_nodes:
                is_linked |= distances + radii <= max_distance
            rows, columns = np.nonzero(is_candidate & is_linked)
            yield a[rows], b[columns], cosines[rows, columns]
            is_candidate &= (
                ~is_leaf_pair & ~is_linked & (distances - radii <= max_distance)
            )
            if (has_candidates := is_candidate.any(axis=1)).any():
                stack.append((a[has_candidates], b, is_candidate[has_candidates]))


def _cosines(
    left: CoverTree, a: np.ndarray, right: CoverTree, b: np.ndarray
) -> np.ndarray:
    i, j = left.start[a], right.start[b]
    return left.vectors[i] @ right.vectors[j].T / (left.norms[i, None] * right.norms[j])


def _build_cover(
    unit_vectors: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily cover all points with centres more than ``radius`` apart.

    Return each point's centre index and its distance to that centre.
    """
    assignments = np.zeros(len(unit_vectors), int)
    distances = np.zeros(len(unit_vectors))
    uncovered = np.arange(len(unit_vectors))
    while len(uncovered):
        candidates = uncovered[:_BLOCK_ROWS]
        is_near = (
            chord_distance(unit_vectors[candidates] @ unit_vectors[candidates].T)
            <= radius
        )
        centres = candidates[~np.tril(is_near, -1).any(axis=1)]
        cosines = unit_vectors[uncovered] @ unit_vectors[centres].T
        assignments[uncovered] = centres[cosines.argmax(axis=1)]
        distances[uncovered] = chord_distance(cosines.max(axis=1))
        uncovered = uncovered[distances[uncovered] > radius]
    return assignments, distances
