"""Near-duplicate vectors by an exact range join in metric space.

Vectors of length 1 with a cosine of at least c lie at most sqrt(2 - 2c) apart.
A few vectors of the table serve as pivots, and each vector lives in the cell
of its nearest pivot. By the triangle inequality, a vector within that
distance of a cell's border can be near a vector of that cell, and is copied
there as a visitor. Cells are then joined independently: every vector meets
all its neighbours in the cell where it lives.

Cells are cut into blocks of bounded size, so that a cell with a third of all
vectors is the work of many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.components import connected_components, stored

#: Number of pivots, and the most vectors expected on each side of a block.
PIVOTS = 8
BLOCK_ROWS = 2048


def _unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a column of equally long lists as unit vectors, and which of them have a direction."""
    rows = np.asarray(column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)).reshape(len(column), -1)
    with np.errstate(all="ignore"):
        largest = np.abs(rows).max(axis=1, keepdims=True, initial=0)
        rows = rows / largest
        rows = rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return rows, np.isfinite(rows).all(axis=1) & (rows.shape[1] > 0)


def _cells(pivots: list[list[float]], reach: float):
    """(label, dim, cell, lives, vec_id, embedding) for the cell of each vector and the cells it visits."""
    centres = {len(p): np.array([q for q in pivots if len(q) == len(p)]) for p in pivots}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.diff(batch.column("embedding").offsets.to_numpy())
            for dim in np.unique(dims).tolist():
                rows = batch.take(pa.array(np.flatnonzero(dims == dim)))
                units, usable = _unit_vectors(rows.column("embedding"))
                rows, units = rows.filter(pa.array(usable)), units[usable]
                if len(rows) == 0:
                    continue
                near = centres.get(dim, np.zeros((1, dim)))
                far = np.sqrt(np.maximum(0, 1 + (near * near).sum(axis=1) - 2 * units @ near.T))
                home = far.argmin(axis=1)
                i, cell = np.nonzero(far - far[np.arange(len(far)), home][:, None] <= 2 * reach)
                out = rows.take(pa.array(i))
                yield pa.RecordBatch.from_arrays(
                    [out.column("label"), pa.array(np.full(len(i), dim, np.int32)), pa.array(cell.astype(np.int32)),
                     pa.array(home[i] == cell), out.column("vec_id"), out.column("embedding")],
                    ["label", "dim", "cell", "lives", "vec_id", "embedding"])

    return run


def _least_reachable(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least id that each row and column of a link matrix reaches through its links."""
    none = np.iinfo(np.int64).max
    rows, columns = left.copy(), right.copy()
    while True:
        new = np.minimum(rows, np.where(near, columns[None, :], none).min(axis=1, initial=none))
        columns = np.minimum(columns, np.where(near, new[:, None], none).min(axis=0, initial=none))
        if (new == rows).all():
            return rows, columns
        rows = new


def _joined(cosine: float):
    """Links of the vectors that live in a block: (vec_id, links, peer), peer being any vector of its component."""

    def run(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        left = block.filter(block.column("left"))
        right = block.filter(pc.invert(block.column("left")))
        a, b = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        if len(a) == 0 or len(b) == 0:
            return pa.table({"vec_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "peer": pa.array([], pa.int64())})
        x, _ = _unit_vectors(left.column("embedding").combine_chunks())
        y, _ = _unit_vectors(right.column("embedding").combine_chunks())
        near = (x @ y.T >= cosine) & (a[:, None] != b[None, :])
        links = near.sum(axis=1)
        i, j = np.flatnonzero(links), np.flatnonzero(near.any(axis=0))
        rows, columns = _least_reachable(near[np.ix_(i, j)], a[i], b[j])
        return pa.table({
            "vec_id": pa.array(np.concatenate([a[i], b[j]])),
            "links": pa.array(np.concatenate([links[i], np.zeros(len(j), np.int64)])),
            "peer": pa.array(np.concatenate([rows, columns]))})

    return run


def near_vectors(embeddings: DataFrame, cosine: float = 0.93, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Number of near-duplicates and group of every vector (columns vec_id, embedding, label).

    Vectors are compared in double precision, within equal labels only.
    Returns vec_id, n_links (other vectors with at least this cosine),
    component_id (least vec_id reachable through links) and kept (whether it
    is that vector itself).

    A vector links with nothing if it or its label is null, if it is empty
    or zero, or if a component is null or not finite. Vectors of different
    lengths don't link. Rows that repeat a vec_id are one vector, the one
    with the greatest label and embedding; rows without a vec_id are one
    unlinked row. Other columns are ignored.
    """
    vectors = embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.label", "v.embedding")
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
                           & ~broken & F.exists("embedding", lambda x: x != 0))
    first = usable.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(pivots).collect()
    centres = [(np.array(p[0], float) / np.linalg.norm(np.array(p[0], float))).tolist() for p in first]
    reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    types = dict(usable.dtypes)
    placed = usable.select("label", "vec_id", "embedding").mapInArrow(
        _cells(centres, reach),
        f"label {types['label']}, dim int, cell int, lives boolean, vec_id long, embedding {types['embedding']}")
    placed = stored(placed, "cells")
    cell = ["label", "dim", "cell"]
    sizes = placed.groupBy(*cell).agg(
        F.ceil(F.count_if("lives") / block_rows).cast("int").alias("rows"), F.ceil(F.count("*") / block_rows).cast("int").alias("columns"))
    spread = F.xxhash64("vec_id")
    sized = placed.join(sizes.where("rows > 0"), cell)
    rows = sized.where("lives").withColumn("left", F.lit(True)).withColumn("r", F.pmod(spread, "rows").cast("int")).withColumn(
        "c", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)))
    columns = sized.withColumn("left", F.lit(False)).withColumn("c", F.pmod(spread, "columns").cast("int")).withColumn(
        "r", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
    keep = [*cell, "r", "c", "left", "vec_id", "embedding"]
    links = rows.select(*keep).unionByName(columns.select(*keep)).groupBy(*cell, "r", "c").applyInArrow(
        _joined(cosine), "vec_id long, links long, peer long")
    links = stored(links, "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(links.select(F.col("vec_id").alias("u"), F.col("peer").alias("v")))
    out = vectors.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    group = F.coalesce("root", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), group.alias("component_id"),
                      F.coalesce(group == F.col("vec_id"), F.lit(True)).alias("kept"))


def vector_groups(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with the same label."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
