"""A multiway hyperplane tree over integer vectors, with distance ranges for exact pruning.

Each node has a few split points; a vector belongs to the nearest. For every split point and every
sibling subtree the tree keeps the range of distances between them. A search for vectors in a ring
around a query then drops each subtree whose range the ring, seen from a split point, can't meet.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

FAN_OUT = 12
LEAF_SAMPLE = 24  # a subtree with fewer sampled vectors is a leaf


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:  # floating point is exact up to here, and much faster
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * products(a, b)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    points: np.ndarray
    children: list[int]  # number of the subtree of each split point
    inner: dict[int, Node] = field(default_factory=dict)  # subtrees that are split again


def _spread(sample: np.ndarray, count: int) -> np.ndarray:
    """Sampled vectors far from each other."""
    chosen = [int(np.argmax((sample * sample).sum(1)))]
    nearest = distances(sample, sample[chosen])[:, 0]
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


class VectorTree:
    """``low`` and ``high`` hold, by subtree and split point of its node, the range of distances."""

    def __init__(self, sample: np.ndarray):
        self.subtrees = 0
        self.root = self._split(sample)
        self.low = np.full((self.subtrees, FAN_OUT), np.inf)
        self.high = np.full((self.subtrees, FAN_OUT), -np.inf)
        self.shortest, self.longest = np.full(self.subtrees, np.inf), np.full(self.subtrees, -np.inf)  # squared norms

    def _split(self, sample: np.ndarray) -> Node:
        points = _spread(sample, FAN_OUT)
        node = Node(points, list(range(self.subtrees, self.subtrees + len(points))))
        self.subtrees += len(points)
        owner = distances(sample, points).argmin(1)
        for i, child in enumerate(node.children):
            own = sample[owner == i]
            if len(points) > 1 and len(own) > LEAF_SAMPLE and (own != own[0]).any():
                node.inner[child] = self._split(own)
        return node

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray, float, float]]]:
        """The leaf of each vector, and the ranges that these vectors need in every subtree they belong to."""
        leaves, ranges = np.zeros(len(vectors), np.int64), {}
        work = [(self.root, np.arange(len(vectors)))]
        while work:
            node, rows = work.pop()
            far = distances(vectors[rows], node.points)
            owner = far.argmin(1)
            for i in np.unique(owner).tolist():
                child, own = node.children[i], rows[owner == i]
                norms = (vectors[own] ** 2).sum(1)
                ranges[child] = far[owner == i].min(0), far[owner == i].max(0), norms.min(), norms.max()
                if child in node.inner:
                    work.append((node.inner[child], own))
                else:
                    leaves[own] = child
        return leaves, ranges

    def reachable(self, queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Subtrees, by query, that may hold vectors whose inner product with it lies in [least, most]."""
        found = np.zeros((len(queries), self.subtrees), bool)
        norms = (queries * queries).sum(1)[:, None].astype(float)
        work = [(self.root, np.arange(len(queries)))]
        while work:
            node, rows = work.pop()
            to_point = distances(queries[rows], node.points)[:, None, :]
            below, above = self.low[node.children][:, : len(node.points)], self.high[node.children][:, : len(node.points)]
            # The ring around the query, by the lengths of a subtree's vectors; half a unit covers rounding.
            inner = np.sqrt(np.maximum(norms[rows] + self.shortest[node.children] - 2 * most[rows, None], 0))[:, :, None] - 0.5
            outer = np.sqrt(np.maximum(norms[rows] + self.longest[node.children] - 2 * least[rows, None], 0))[:, :, None] + 0.5
            meets = (to_point + outer >= below) & (np.maximum(to_point - outer, inner - to_point) <= above)
            alive = meets.all(2) & (outer >= inner)[:, :, 0] & np.isfinite(self.shortest[node.children])
            for i, child in enumerate(node.children):
                own = rows[alive[:, i]]
                found[own, child] = True
                if child in node.inner and len(own):
                    work.append((node.inner[child], own))
        return found
