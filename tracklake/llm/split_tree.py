"""A tree over vectors whose nodes split space among several points.

Every inner node has a few split points, and a vector belongs to the child of
the nearest one. For each child the tree keeps the range of distances from
every split point of the node to the vectors in that child. A search for
scores within a window knows how far from the query such vectors lie, an
annulus around it. By the triangle inequality that gives a range of distances
from each split point; a child whose own range lies outside is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.whole_vectors import matrix

ROOT = 0
#: Allowance for rounding in distances.
SLACK = 1e-3


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Some of the points, each far from those chosen before it; fewer if others only repeat them."""
    chosen = [0]
    nearest = distances(points, points[:1])[:, 0]
    while len(chosen) < count and nearest.max() > SLACK:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


@dataclass
class SplitTree:
    """Split points of the inner nodes, and what lives in each child.

    Child j of node n has the number n * fanout + j + 1. `ranges` has, for
    every child with vectors, the least and greatest distance from each split
    point of its parent; `squares` the range of its vectors' squared lengths.
    """

    fanout: int
    splits: dict[int, np.ndarray]
    ranges: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    squares: dict[int, tuple[float, float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, sample: np.ndarray, fanout: int, leaf_rows: int) -> SplitTree:
        tree = cls(fanout, {})
        todo = [(ROOT, sample)]
        while todo:
            node, points = todo.pop()
            if len(points) <= leaf_rows:
                continue
            splits = _far_apart(points, fanout)
            if len(splits) < 2:
                continue
            tree.splits[node] = splits
            near = distances(points, splits).argmin(axis=1)
            todo += [(node * fanout + j + 1, points[near == j]) for j in range(len(splits))]
        return tree

    def descend(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
        """Every node that points reach: its number, which points do, and their distances from its parent's split points."""
        todo = [(ROOT, np.arange(len(points)), None)]
        while todo:
            node, rows, far = todo.pop()
            yield node, rows, far
            if node in self.splits and len(rows):
                far = distances(points[rows], self.splits[node])
                near = far.argmin(axis=1)
                todo += [(node * self.fanout + j + 1, rows[near == j], far[near == j]) for j in np.unique(near).tolist()]

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point belongs to."""
        out = np.zeros(len(points), np.int64)
        for node, rows, _ in self.descend(points):
            out[rows] = node
        return out

    def within(self, points: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that can hold vectors whose inner product with a point lies from low to high, and for which points."""
        lengths = (points * points).sum(axis=1)
        todo = [(ROOT, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if len(rows) == 0:
                continue
            if node not in self.splits:
                yield node, rows
                continue
            far = distances(points[rows], self.splits[node])
            for child in range(node * self.fanout + 1, node * self.fanout + 1 + len(self.splits[node])):
                if child not in self.ranges:
                    continue
                (nearest, farthest), (shortest, longest) = self.ranges[child], self.squares[child]
                inner = np.sqrt(np.maximum(0, shortest + lengths[rows] - 2 * high[rows]))
                outer = np.sqrt(np.maximum(0, longest + lengths[rows] - 2 * low[rows]))
                least = np.maximum(far - farthest, nearest - far).max(axis=1)
                most = (far + farthest).min(axis=1)
                todo.append((child, rows[(least <= outer + SLACK) & (most >= inner - SLACK)]))


def _ranges_in(tree: SplitTree, components: int):
    """Ranges of the vectors in a partition: (node, split, low, high), with split -1 for squared lengths."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], tuple[float, float]] = {}
        for batch in batches:
            points = matrix(batch.column("point"), components)
            lengths = (points * points).sum(axis=1)
            for node, rows, far in tree.descend(points):
                if len(rows) == 0 or far is None:
                    continue
                values = {-1: lengths[rows]} | dict(enumerate(far.T))
                for split, x in values.items():
                    low, high = found.get((node, split), (np.inf, -np.inf))
                    found[node, split] = min(low, x.min()), max(high, x.max())
        keys, ends = list(found), list(found.values())
        yield pa.RecordBatch.from_pydict({
            "node": pa.array([k[0] for k in keys], pa.int64()), "split": pa.array([k[1] for k in keys], pa.int32()),
            "low": pa.array([e[0] for e in ends], pa.float64()), "high": pa.array([e[1] for e in ends], pa.float64())})

    return run


def index_vectors(rows: DataFrame, components: int, sample_rows: int, fanout: int, leaf_rows: int) -> SplitTree:
    """Fit a tree to a sample of vectors (columns vec_id, point), and measure all vectors in it.

    The sample, chosen by hash, only decides where the tree splits. It is
    bounded by sample_rows, and so are the tree and its ranges.
    """
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("point").limit(sample_rows).collect()
    tree = SplitTree.fit(np.array([r.point for r in sample], np.float64).reshape(-1, components), fanout, leaf_rows)
    found = rows.select("point").mapInArrow(_ranges_in(tree, components), "node long, split int, low double, high double")
    ends = {(r.node, r.split): (r.low, r.high) for r in found.groupBy("node", "split").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).collect()}
    for node in {node for node, _ in ends}:
        count = len(tree.splits[(node - 1) // fanout])
        tree.ranges[node] = tuple(np.array([ends[node, i][end] for i in range(count)]) for end in (0, 1))
        tree.squares[node] = ends[node, -1]
    return tree
