"""Dependency graphs over the lineage, and the graph algorithms on them.

Graphs stay distributed: each algorithm is a loop of joins on the driver
where every round is a Spark job, and each round's result is checkpointed
to the shared checkpoint folder so the plan does not grow with the number
of rounds and a lost executor only recomputes one round. The number of
rounds is bounded by the depth or diameter of the graph, never by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.sources.tables import scratch_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize df in the checkpoint folder and cut its lineage."""
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_dependencies(lineage: DataFrame) -> DataFrame:
    """Table A feeds table B when one job reads A and writes B (no self-edges)."""
    reads = lineage.where(F.col("access") == "READ").select("job_id", F.col("table_name").alias("upstream_table"))
    writes = lineage.where(F.col("access") == "WRITE").select("job_id", F.col("table_name").alias("downstream_table"))
    return (
        reads.join(writes, "job_id")
        .where(F.col("upstream_table") != F.col("downstream_table"))
        .select("upstream_table", "downstream_table")
        .distinct()
    )


def job_dependencies(lineage: DataFrame) -> DataFrame:
    """Job A feeds job B when A writes a table that B reads (no self-edges).

    The edge count is writers x readers per table; the distinct is combined
    map-side so each partition ships each edge at most once.
    """
    writers = lineage.where(F.col("access") == "WRITE").select("table_name", F.col("job_id").alias("upstream_job"))
    readers = lineage.where(F.col("access") == "READ").select("table_name", F.col("job_id").alias("downstream_job"))
    return (
        writers.join(readers, "table_name")
        .where(F.col("upstream_job") != F.col("downstream_job"))
        .select("upstream_job", "downstream_job")
        .distinct()
    )


def longest_path_waves(nodes: DataFrame, edges: DataFrame, node: str, src: str, dst: str) -> DataFrame:
    """Wave of each node: edges on the longest upstream chain ending at it.

    Layered topological peeling (Kahn's algorithm by levels): wave 0 is
    every node with no incoming edge; each round removes the edges leaving
    the current layer, and the next layer is the heads of removed edges
    that have no incoming edge left. Only the open edges and the current
    layer are kept between rounds. Nodes on a cycle, or downstream of one,
    never lose all incoming edges and get NULL; the loop ends when a layer
    is empty, so cyclic graphs terminate after at most (depth + 1) rounds.
    """
    all_nodes = nodes.select(F.col(node)).distinct()
    open_edges = checkpointed(edges.select(F.col(src), F.col(dst)).where(F.col(src) != F.col(dst)).distinct())
    layer = checkpointed(all_nodes.join(open_edges.select(F.col(dst).alias(node)), node, "left_anti"))
    layers = []
    k = 0
    while not layer.isEmpty():
        layers.append(layer.withColumn("wave", F.lit(k).cast("int")))
        leaving = layer.withColumnRenamed(node, src)
        removed_heads = open_edges.join(leaving, src, "left_semi").select(F.col(dst).alias(node)).distinct()
        open_edges = checkpointed(open_edges.join(leaving, src, "left_anti"))
        layer = checkpointed(removed_heads.join(open_edges.select(F.col(dst).alias(node)), node, "left_anti"))
        k += 1
    if not layers:
        return all_nodes.withColumn("wave", F.lit(None).cast("int"))
    waves = layers[0]
    for more in layers[1:]:
        waves = waves.unionByName(more)
    return all_nodes.join(waves, node, "left")


def _trim_acyclic(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop nodes with no in-edge or no out-edge until none is left to drop.

    Such nodes lie on no cycle. What stays has every node with both an
    in-edge and an out-edge inside the remaining graph.
    """
    while True:
        has_in = edges.select(F.col("dst").alias("node")).distinct()
        has_out = edges.select(F.col("src").alias("node")).distinct()
        keep = checkpointed(nodes.join(has_in, "node", "left_semi").join(has_out, "node", "left_semi"))
        dropped = nodes.join(keep, "node", "left_anti")
        if dropped.isEmpty():
            return keep, edges
        nodes = keep
        edges = checkpointed(
            edges.join(keep.withColumnRenamed("node", "src"), "src", "left_semi")
            .join(keep.withColumnRenamed("node", "dst"), "dst", "left_semi")
        )


def _propagate_min(labels: DataFrame, edges: DataFrame, from_col: str, to_col: str) -> DataFrame:
    """Push each node's label along edges (from -> to) until every node holds
    the least label of the nodes that reach it."""
    while True:
        pushed = edges.join(labels.withColumnRenamed("node", from_col), from_col).select(
            F.col(to_col).alias("node"), "label"
        )
        new = checkpointed(labels.unionByName(pushed).groupBy("node").agg(F.min("label").alias("label")))
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        if changed.isEmpty():
            return new
        labels = new


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Components of mutually reachable nodes, with at least two members.

    Coloring algorithm: after trimming nodes that lie on no cycle, every
    node takes the least id that reaches it (its color); the nodes of a
    color that reach the color's own node, along edges inside the color,
    form one component. Found components are removed and the rest is
    colored again. Returns (node, component) with component = least id.
    """
    nodes = checkpointed(nodes.select(F.col("node")).distinct())
    edges = checkpointed(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    found = None
    while True:
        nodes, edges = _trim_acyclic(nodes, edges)
        if nodes.isEmpty():
            break
        colors = _propagate_min(nodes.select("node", F.col("node").alias("label")), edges, "src", "dst")
        colored = checkpointed(
            edges.join(colors.select(F.col("node").alias("src"), F.col("label").alias("c1")), "src")
            .join(colors.select(F.col("node").alias("dst"), F.col("label").alias("c2")), "dst")
            .where(F.col("c1") == F.col("c2"))
            .select("src", "dst", F.col("c1").alias("color"))
        )
        members = checkpointed(colors.where(F.col("node") == F.col("label")).select("node", F.col("label").alias("component")))
        while True:
            step = colored.join(members.select(F.col("node").alias("dst"), "component"), "dst").where(
                F.col("color") == F.col("component")
            ).select(F.col("src").alias("node"), "component")
            fresh = checkpointed(step.join(members, "node", "left_anti").distinct())
            if fresh.isEmpty():
                break
            members = checkpointed(members.unionByName(fresh))
        found = members if found is None else checkpointed(found.unionByName(members))
        nodes = checkpointed(nodes.join(members, "node", "left_anti"))
        edges = checkpointed(
            edges.join(members.select(F.col("node").alias("src")), "src", "left_anti")
            .join(members.select(F.col("node").alias("dst")), "dst", "left_anti")
        )
    if found is None:
        return nodes.select("node", F.col("node").alias("component"), F.lit(0).cast("bigint").alias("size")).limit(0)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").where(F.col("size") >= 2).select("node", "component", "size")


def connected_components(node_edges: DataFrame, node_col: str, other_col: str) -> DataFrame:
    """Components of an undirected bipartite graph given as (node, other) rows.

    Labels are the least `node_col` value of the component: every `other`
    takes the least label of its nodes, every node the least label of its
    others, until nothing changes. Returns (node, label) for node_col.
    """
    pairs = checkpointed(node_edges.select(F.col(node_col).alias("a"), F.col(other_col).alias("b")).distinct())
    labels = checkpointed(pairs.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")))
    while True:
        other_labels = pairs.join(labels.withColumnRenamed("node", "a"), "a").groupBy("b").agg(
            F.min("label").alias("label")
        )
        node_labels = pairs.join(other_labels, "b").groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("label")
        )
        new = checkpointed(node_labels)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        if changed.isEmpty():
            return new
        labels = new


def transitive_closure(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """All (src, dst) pairs joined by a path of one or more edges, with the
    fewest hops. Breadth-first from every node at once: round k extends the
    pairs first found in round k - 1 by one edge and keeps the new ones.
    """
    e = checkpointed(edges.select(F.col(src).alias("s"), F.col(dst).alias("d")).distinct())
    frontier = checkpointed(e.withColumn("hops", F.lit(1)))
    closure = frontier
    while True:
        step = frontier.join(e.withColumnRenamed("s", "mid").withColumnRenamed("d", "d2"),
                             frontier["d"] == F.col("mid"))
        step = step.select("s", F.col("d2").alias("d"), (F.col("hops") + 1).alias("hops"))
        fresh = checkpointed(step.join(closure, ["s", "d"], "left_anti").groupBy("s", "d").agg(F.min("hops").alias("hops")))
        if fresh.isEmpty():
            break
        closure = checkpointed(closure.unionByName(fresh))
        frontier = fresh
    return closure.select(F.col("s").alias(src), F.col("d").alias(dst), F.col("hops").cast("int").alias("min_hops"))
