"""Clustering and hard-negative search against brute force, on made-up vectors with odd ones among them."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracklake.llm import centroids, hard_negatives, split_tree

SCHEMA = "vec_id long, embedding array<double>, label int, point string, leaf int"
ODD = [None, [], [0.5] * 63, [0.5] * 63 + [None], [0.5] * 63 + [float("nan")], [0.5] * 63 + [float("inf")], [1e9] * 64]


def _around_centres(seed, n, spread):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 64))
    rows = centres[rng.integers(12, size=n)] + rng.normal(size=(n, 64)) * spread
    return rows / np.linalg.norm(rows, axis=1)[:, None]


@pytest.fixture(scope="module")
def vectors():
    """Loose and tight groups, many copies of one vector, a zero vector, and ids below zero."""
    x = np.concatenate([_around_centres(1, 400, 0.1), _around_centres(2, 200, 1.0), np.tile(_around_centres(3, 1, 0.1), (150, 1)), np.zeros((1, 64))])
    return [(i - 30, v, i % 4) for i, v in enumerate(x.tolist())]


def _frame(spark, vectors):
    odd = [(5000 + i, v, 1) for i, v in enumerate(ODD)]
    return spark.createDataFrame([(*row, "clash", -1) for row in vectors + odd], SCHEMA)


def _whole(vectors):
    return np.floor(np.array([v for _, v, _ in vectors]) * 256).astype(np.int64)


def _clusters(vectors, k, rounds):
    x, ids = _whole(vectors), [i for i, _, _ in vectors]
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    c = x[order[:k]].copy()
    for step in range(rounds + 1):
        squares = ((x[:, None, :] - c[None]) ** 2).sum(axis=2)
        near = squares.argmin(axis=1)
        if step < rounds:
            for j in np.unique(near):
                c[j] = x[near == j].sum(axis=0) // (near == j).sum()
    far = squares.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, q)).encode()).hexdigest() for q in c.tolist()]
    return sorted((ids[i], int(near[i]), int(far[i]), int(far[near == near[i]].sum()), int(far.sum()), digests[near[i]]) for i in range(len(x)))


def test_clusters_equal_brute_force(spark, vectors):
    got = centroids.cluster_vectors(_frame(spark, vectors), clusters=20, rounds=4).collect()
    assert sorted(tuple(r)[:6] for r in got) == _clusters(vectors, 20, 4)


def test_few_and_repeated_vectors_are_clustered(spark, vectors):
    few = vectors[:2] + vectors[:1]
    got = centroids.cluster_vectors(_frame(spark, few), clusters=5).collect()
    assert sorted(tuple(r)[:6] for r in got) == _clusters(few, 5, 5)
    assert centroids.cluster_vectors(_frame(spark, [])).count() == 0


def test_separate_clusters_need_few_full_scans(spark):
    vectors = [(i, v, 0) for i, v in enumerate(_around_centres(4, 1000, 0.02).tolist())]
    got = centroids.cluster_vectors(_frame(spark, vectors), clusters=12).collect()
    assert sum(r.full_scans for r in got) < 4 * len(got)


def test_bound_on_moved_centroids_holds_and_is_less_than_the_full_move():
    rng = np.random.default_rng(7)
    old = rng.normal(size=(6, 3)) * 5
    new = old + rng.normal(size=old.shape)
    radius = rng.uniform(0.1, 2, size=6)
    bound = centroids.nearer_at_most(old, new, radius)
    directions = rng.normal(size=(20000, 3))
    inside = directions / np.linalg.norm(directions, axis=1)[:, None] * rng.uniform(size=(20000, 1)) ** (1 / 3)
    for i in range(6):
        x = old[i] + inside * radius[i]
        others = np.delete(np.arange(6), i)
        nearer = np.linalg.norm(x[:, None] - old[others], axis=2) - np.linalg.norm(x[:, None] - new[others], axis=2)
        assert nearer.max() <= bound[i] + 1e-9
    moves = np.linalg.norm(new - old, axis=1)
    assert sum(bound[i] < np.delete(moves, i).max() - 1e-6 for i in range(6)) >= 3


def _negatives(vectors, is_anchor):
    x, ids, labels = _whole(vectors), np.array([i for i, _, _ in vectors]), np.array([label for _, _, label in vectors])
    out = []
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        others = [n for n in order if labels[n] != labels[a]]
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fitting = [n for n in others if 80 * score[p] <= 100 * score[n] <= 100 * score[p]]
            out += [(ids[a], ids[p], r + 1, ids[n], score[p], score[n]) for r, n in enumerate(fitting[:5])]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(4096, 8, 64, 2048, 4096), (100, 3, 10, 16, 7)])
def test_hard_negatives_equal_brute_force(spark, vectors, monkeypatch, sizes):
    for name, value in zip(("SAMPLE_ROWS", "FANOUT", "LEAF_ROWS", "BLOCK_ROWS", "BLOCK_ANCHORS"), sizes):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = _frame(spark, vectors)
    rows = rows.union(rows.where("vec_id = 0")).union(rows.where("vec_id in (1, 2)").withColumn("vec_id", F.lit(None))).union(
        rows.where("vec_id = 3").withColumn("vec_id", F.lit(4000)).withColumn("label", F.lit(None)))
    got = hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, got)) == _negatives(vectors, lambda i: i % 20 == 0)


def test_hard_negatives_of_nothing(spark, vectors):
    rows = _frame(spark, vectors[:50])
    assert hard_negatives.mine_hard_negatives(rows.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(rows, F.lit(False)).count() == 0


def test_leaves_out_of_reach_are_skipped(spark):
    points = np.floor(_around_centres(6, 3000, 0.02) * 256)
    rows = spark.createDataFrame([(i, [int(x) for x in p]) for i, p in enumerate(points)], "vec_id long, point array<int>")
    tree = split_tree.index_vectors(rows, 64, 1000, 4, 100)
    anchors, least = points[:100], np.full(100, 0.9 * 65536)
    leaves = tree.leaves(points)
    visits = {(row, leaf) for leaf, found in tree.within(anchors, least, np.full(100, 1e9)) for row in found.tolist()}
    needed = {(row, leaf) for row, leaf in zip(*np.nonzero(anchors @ points.T >= least[:, None]))}
    assert {(row, leaves[i]) for row, i in needed} <= visits
    assert len(visits) < 0.5 * len(anchors) * len(np.unique(leaves))
