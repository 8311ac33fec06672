"""A multiway tree over vectors that rules out subtrees by distance ranges.

Each inner node holds a few split points; a vector goes to the child of its
nearest one. For every pair of children the tree keeps the smallest and the
largest distance from the one's split point to the other's vectors. A query
asks for vectors whose inner product with it lies in a window; together with
the lengths of a child's vectors that is a ring around the query, and a child
whose range misses the ring at any split point needs no look.

The split points come from a sample, the ranges from all vectors, so the tree
never rules out a match. It has at most as many nodes as the sample allows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Split points of a node.
FAN = 8
#: Relative slack for rounding in distances.
_SLACK = 1e-9


@dataclass
class Node:
    """Split points, and for each the number of its child: a node, or a leaf as ``-1 - leaf``."""

    points: np.ndarray
    children: list[int]
    #: Smallest and largest distance from each split point, and from zero (last row), to each child's vectors.
    nearest: np.ndarray
    farthest: np.ndarray


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every vector from every point."""
    squares = (vectors**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(squares, 0))


def _apart(vectors: np.ndarray) -> np.ndarray:
    """Up to ``FAN`` different vectors, each the farthest from those before it."""
    chosen = [0]
    gap = distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < FAN and gap.max() > 1e-6:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


class BallTree:
    """Built from a sample whose leaves hold at most ``leaf_size`` of its vectors, unless they are all equal."""

    def __init__(self, sample: np.ndarray, leaf_size: int):
        self.nodes: list[Node] = []
        self.leaves = 0
        self._grow(sample, leaf_size)

    def _grow(self, sample: np.ndarray, leaf_size: int) -> int:
        points = _apart(sample) if len(sample) > leaf_size else sample[:1]
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        shape = (len(points) + 1, len(points))
        node, number = Node(points, [], np.full(shape, np.inf), np.full(shape, -np.inf)), len(self.nodes)
        self.nodes.append(node)
        home = distances(sample, points).argmin(axis=1)
        node.children.extend(self._grow(sample[home == i], leaf_size) for i in range(len(points)))
        return number

    def place(self, vectors: np.ndarray, widen: bool = False) -> np.ndarray:
        """The leaf of each vector; ``widen`` extends the ranges to hold them."""
        leaves = np.zeros(len(vectors), dtype=np.int64)
        waiting = [(0, np.arange(len(vectors)))] if self.nodes else []
        while waiting:
            number, rows = waiting.pop()
            if not len(rows):
                continue
            if number < 0:
                leaves[rows] = -1 - number
                continue
            node = self.nodes[number]
            away = distances(vectors[rows], node.points)
            home = away.argmin(axis=1)
            if widen:
                away = np.column_stack([away, np.sqrt((vectors[rows] ** 2).sum(axis=1))])
                for child in np.unique(home):
                    own = away[home == child]
                    node.nearest[:, child] = np.minimum(node.nearest[:, child], own.min(axis=0))
                    node.farthest[:, child] = np.maximum(node.farthest[:, child], own.max(axis=0))
            waiting.extend((child, rows[home == i]) for i, child in enumerate(node.children))
        return leaves

    def ranges(self) -> list[tuple[int, int, int, float, float]]:
        """Every range that holds a vector: node, split point, child, nearest and farthest."""
        return [
            (number, int(i), int(j), float(node.nearest[i, j]), float(node.farthest[i, j]))
            for number, node in enumerate(self.nodes) for i, j in np.argwhere(node.farthest >= 0)]

    def set_ranges(self, ranges: list[tuple[int, int, int, float, float]]) -> None:
        """Take over ranges; a child without any holds no vector."""
        for number, i, j, nearest, farthest in ranges:
            self.nodes[number].nearest[i, j], self.nodes[number].farthest[i, j] = nearest, farthest

    def search(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's number and a leaf that may hold an inner product from ``low`` to ``high`` with it."""
        if not self.nodes:
            return np.arange(len(queries)), np.zeros(len(queries), dtype=np.int64)
        found, waiting = [], [(0, np.arange(len(queries)))]
        while waiting:
            number, rows = waiting.pop()
            if not len(rows):
                continue
            if number < 0:
                found.append((rows, np.full(len(rows), -1 - number)))
                continue
            node = self.nodes[number]
            square = (queries[rows] ** 2).sum(axis=1)
            away = np.column_stack([distances(queries[rows], node.points), np.sqrt(square)])
            slack = _SLACK * (1 + square)
            for j, child in enumerate(node.children):
                if node.farthest[-1, j] < 0:
                    continue
                inner = np.sqrt(np.maximum(square + node.nearest[-1, j] ** 2 - 2 * high[rows] - slack, 0))
                outer = np.sqrt(np.maximum(square + node.farthest[-1, j] ** 2 - 2 * low[rows] + slack, 0))
                closest = np.maximum(away - node.farthest[:, j], node.nearest[:, j] - away).max(axis=1)
                farthest = (away + node.farthest[:, j]).min(axis=1)
                edge = np.sqrt(slack)
                waiting.append((child, rows[(closest <= outer + edge) & (farthest >= inner - edge)]))
        nothing = np.zeros(0, dtype=np.int64)
        return np.concatenate([nothing, *(rows for rows, _ in found)]), np.concatenate([nothing, *(leaves for _, leaves in found)])
