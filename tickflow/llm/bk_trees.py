"""Batched construction and search of BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints.

A forest is stored as a flat array of fingerprints plus tree offsets. The first node of each tree is its root. Every
other node is linked to its parent by an edge labelled with their Hamming distance, and edge labels are unique
per parent.
"""

from collections.abc import Iterator

import numpy as np

from tickflow.llm.arrays import offsets_to_parent_indices, concat_ranges

_DISTANCES = 65


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(
    nodes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's parent index, relative to its root, and its distance to that parent. Roots have parent -1.

    All nodes are inserted together, one level at a time. The first node for each (parent, distance) pair becomes the
    child and the rest descend into its subtree, which produces the same trees as sequential insertion.
    """
    roots = offsets[offsets_to_parent_indices(offsets)]
    parents = np.full(len(nodes), -1)
    distances = np.zeros(len(nodes), np.int64)
    pending = np.flatnonzero(np.arange(len(nodes)) != roots)
    candidate_parents = roots[pending]
    while len(pending):
        distance = hamming(nodes[pending], nodes[candidate_parents])
        _, first_idx, edge_idx = np.unique(
            candidate_parents * _DISTANCES + distance,
            return_index=True,
            return_inverse=True,
        )
        children = pending[first_idx]
        parents[children], distances[children] = (
            candidate_parents[first_idx] - roots[children],
            distance[first_idx],
        )
        still_pending = children[edge_idx] != pending
        pending = pending[still_pending]
        candidate_parents = children[edge_idx][still_pending]
    return parents, distances


class BKForest:
    """A searchable index over the BK-trees produced by ``build_trees``."""

    def __init__(
        self,
        nodes: np.ndarray,
        offsets: np.ndarray,
        parents: np.ndarray,
        distances: np.ndarray,
    ):
        children = np.flatnonzero(parents >= 0)
        edges = (offsets[offsets_to_parent_indices(offsets)] + parents)[
            children
        ] * _DISTANCES + distances[children]
        order = np.argsort(edges)
        self._nodes = nodes
        self._roots = offsets[:-1]
        self._edges = edges[order]
        self._children = children[order]

    def search(
        self, queries: np.ndarray, tree_indices: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's tree level by level, yielding (query, match) pairs within Hamming distance ``radius``.

        By the triangle inequality, a subtree can only contain a match if its edge label is within ``radius`` of the
        query's distance to the parent, so all other subtrees are pruned.
        """
        frontier = self._roots[tree_indices]
        while len(frontier):
            distance = hamming(queries, self._nodes[frontier])
            yield queries[distance <= radius], self._nodes[frontier[distance <= radius]]
            starts = np.searchsorted(
                self._edges, frontier * _DISTANCES + np.maximum(distance - radius, 0)
            )
            stops = np.searchsorted(
                self._edges,
                frontier * _DISTANCES + np.minimum(distance + radius + 1, _DISTANCES),
            )
            queries = np.repeat(queries, stops - starts)
            frontier = self._children[concat_ranges(starts, stops - starts)]
