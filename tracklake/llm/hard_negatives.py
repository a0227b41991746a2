"""Hard negatives for training embeddings: rows of other labels that score almost like a true match.

An anchor's positives are the rows of its label with the highest scores. For
each of them, the negatives are the best rows of other labels with a score
between a share of the positive's and all of it.

All vectors are placed in the leaves of a split tree. A search runs twice:
first in the anchor's own leaf, which already raises the least score worth
finding, then in all other leaves that can hold such scores. Leaves are
searched exactly, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracklake.llm.components import stored
from tracklake.llm.split_tree import SplitTree, index_vectors
from tracklake.llm.whole_vectors import matrix, rounded, usable_vectors

COMPONENTS = 64
#: Vectors that decide where the tree splits, children of a node, and sampled vectors at which a node stays a leaf.
SAMPLE_ROWS, FANOUT, LEAF_ROWS = 4096, 8, 64
#: Vectors and anchors expected in a block.
BLOCK_ROWS, BLOCK_ANCHORS = 2048, 4096

#: More than any score.
BEYOND = 1 << 62

FOUND = "anchor_id long, slot int, score long, vec_id long"
SEARCH = "vec_id, label, point, leaf, windows"


def _placed(tree: SplitTree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaves(matrix(batch.column("point"), COMPONENTS))))

    return run


def _ends(windows: list[list[dict]]) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that any window of each anchor allows."""
    low = np.array([min((w["low"] for w in x), default=np.inf) for x in windows], float)
    return low, np.array([max((w["high"] for w in x), default=-np.inf) for x in windows], float)


def _sent(tree: SplitTree, blocks: dict[int, int], home: bool):
    """Anchors once for every block of vectors they have to meet, in their own leaf or in the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = batch.column("leaf").to_numpy()
            if home:
                visits = [(leaf, np.flatnonzero(leaves == leaf)) for leaf in np.unique(leaves).tolist()]
            else:
                visits = tree.within(matrix(batch.column("point"), COMPONENTS), *_ends(batch.column("windows").to_pylist()))
                visits = [(leaf, rows[leaves[rows] != leaf]) for leaf, rows in visits]
            for leaf, rows in visits:
                for block in range(blocks.get(leaf, 0) if len(rows) else 0):
                    out = batch.take(pa.array(rows))
                    out = out.set_column(out.schema.get_field_index("leaf"), "leaf", pa.array(np.full(len(rows), leaf)))
                    yield out.append_column("block", pa.array(np.full(len(rows), block, np.int32)))

    return run


def _best(same_label: bool, count: int):
    """The best vectors of a block for each window of each anchor."""
    def run(key: tuple[pa.Scalar, ...], anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], [], []]
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id").combine_chunks()
            ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            points = matrix(rows.column("point").combine_chunks(), COMPONENTS)
            for part in anchors.combine_chunks().to_batches(max_chunksize=256):
                scores = matrix(part.column("point"), COMPONENTS) @ points.T
                asked = zip(part.column("vec_id").to_pylist(), part.column("label").to_pylist(), part.column("windows").to_pylist())
                for (anchor, label, windows), score in zip(asked, scores):
                    allowed = ((labels == label) == same_label) & (ids != anchor)
                    for window in windows:
                        at = np.flatnonzero(allowed & (score >= window["low"]) & (score <= window["high"]))
                        at = at[np.argsort(-score[at], kind="stable")[:count]]
                        for column, x in zip(out, (np.full(len(at), anchor), np.full(len(at), window["slot"]), score[at], ids[at])):
                            column.append(x)
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        arrays = [pa.array(np.concatenate(x).astype(t.to_pandas_dtype()) if x else [], t) for x, t in zip(out, types)]
        return pa.table(arrays, ["anchor_id", "slot", "score", "vec_id"])

    return run


def _first(found: DataFrame, count: int) -> DataFrame:
    """The first `count` rows of each window, with their rank from 1."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


class _Search:
    """Exact search for the best scores within windows, over all placed vectors."""

    def __init__(self, rows: DataFrame, tree: SplitTree, anchors: int):
        self.rows, self.tree = rows, tree
        self.blocks = {r.leaf: math.ceil(r["count"] / BLOCK_ROWS) for r in rows.groupBy("leaf").count().collect()}
        self.parts = max(1, math.ceil(anchors / BLOCK_ANCHORS))

    def _pass(self, anchors: DataFrame, home: bool, same_label: bool, count: int) -> DataFrame:
        types = dict(anchors.dtypes)
        schema = ", ".join(f"{c} {types[c]}" for c in SEARCH.split(", ")) + ", block int"
        sent = anchors.select(*SEARCH.split(", ")).mapInArrow(_sent(self.tree, self.blocks, home), schema)
        sent = sent.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(self.parts)))
        sizes = F.create_map(*[F.lit(x) for leaf in self.blocks.items() for x in leaf]).cast("map<long, long>")
        rows = self.rows.select("vec_id", "label", "point", "leaf", F.pmod(
            F.xxhash64("vec_id"), sizes[F.col("leaf")]).cast("int").alias("block"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(self.parts - 1).cast("long"))).alias("part"))
        key = ["leaf", "block", "part"]
        return sent.groupBy(*key).cogroup(rows.groupBy(*key)).applyInArrow(_best(same_label, count), FOUND)

    def __call__(self, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
        """anchor_id, slot, score, vec_id and rank of the best `count` rows in each window.

        anchors has vec_id, label, point, leaf and windows, an array of
        (slot, low, high).
        """
        near = stored(_first(self._pass(anchors, True, same_label, count), count), "own-leaf")
        full = near.where(F.col("rank") == count).groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("least"))
        raised = anchors.join(full, "vec_id", "left").withColumn("windows", F.transform("windows", lambda w: F.struct(
            w["slot"].alias("slot"), F.coalesce(F.col("least")[w["slot"]], w["low"]).alias("low"), w["high"].alias("high"))))
        far = self._pass(raised, False, same_label, count)
        return stored(_first(near.drop("rank").unionByName(far), count), "best")


def mine_hard_negatives(embeddings: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    embeddings has vec_id, embedding and label; `anchor` is a condition on
    vec_id. Scores are inner products of the vectors' components as whole
    numbers, floor(256 * x). Higher scores come first, then smaller ids.
    Negatives score from least_percent of the positive's score up to all of it.

    Returns anchor_id, positive_id, rank (of the negative, from 1),
    negative_id, positive_score and negative_score. Pairs without negatives
    have no rows, nor do those with a negative score.

    Rows take no part if vec_id, label or the vector is null, if it does not
    have 64 components, or if one is null, not finite or beyond +-16,384.
    Rows that repeat a vec_id are one, with the greatest label and vector.
    Other columns are ignored.
    """
    rows = usable_vectors(embeddings.where("vec_id is not null and label is not null"), COMPONENTS)
    # Labels are only compared for equality, so their hashes stand for them.
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(F.struct("label", "embedding")).alias("v")).select(
        "vec_id", F.xxhash64("v.label").alias("label"), rounded(F.col("v.embedding")).alias("point"))
    rows = stored(rows, "vectors")
    tree = index_vectors(rows, COMPONENTS, SAMPLE_ROWS, FANOUT, LEAF_ROWS)
    rows = stored(rows.mapInArrow(_placed(tree), "vec_id long, label long, point array<int>, leaf long"), "placed")
    anchors = rows.where(anchor)
    search = _Search(rows, tree, anchors.count())
    any_score = F.array(F.struct(F.lit(0).alias("slot"), F.lit(-BEYOND).alias("low"), F.lit(BEYOND).alias("high")))
    found = search(anchors.withColumn("windows", any_score), True, positives).select(
        "anchor_id", F.col("rank").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    score = F.col("positive_score")
    low = -F.floor(-score * least_percent / 100)
    windows = found.where(score >= 0).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("slot", low.alias("low"), score.alias("high"))).alias("windows"))
    best = search(anchors.join(windows, "vec_id"), False, negatives)
    return best.join(found, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
