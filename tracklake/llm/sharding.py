"""Placing rows into shards by a weighted hash tree of regions, racks and shards.

At each level a row draws a number for every child, scaled by the child's
weight, and descends into the child with the least. A draw depends on the
row's key and the child's name alone. A changed weight therefore only moves
rows into or out of the subtree that has it, and a new shard in a rack only
takes rows from its neighbours into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Regions and racks of the standard tree, all of equal weight.
REGIONS, RACKS_PER_REGION = 2, 4
#: Parts in which the rows of a shard are numbered side by side.
NUMBERING_PARTS = 256


def standard_tree(shards: int) -> dict[str, tuple[float, dict]]:
    """Regions, their racks and their shards with weights: {name: (weight, children)}.

    Shards are dealt to the racks in turn. Regions and racks keep their
    weights when a shard is added, so that only its own rack changes.
    """
    tree: dict[str, tuple[float, dict]] = {}
    for shard in range(shards):
        rack = shard % (REGIONS * RACKS_PER_REGION)
        region = tree.setdefault(f"region {rack % REGIONS}", (1.0, {}))
        region[1].setdefault(f"rack {rack}", (1.0, {}))[1][f"shard {shard}"] = (1.0, {})
    return tree


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw whose rate is the weight, from 52 bits of the hash of key and name."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 12)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 52))) / F.lit(weight)


def place(key: Column, tree: dict[str, tuple[float, dict]]) -> Column:
    """Name of the leaf that a key descends to. Children of weight 0 get no rows; a null key is a key like others."""
    children = {name: x for name, x in tree.items() if x[0] > 0}
    draws = [F.struct(_draw(key, name, weight).alias("draw"), F.lit(name).alias("name")) for name, (weight, _) in children.items()]
    chosen = F.array_min(F.array(*draws))["name"]
    if not any(below for _, below in children.values()):
        return chosen
    out = None
    for name, (_, below) in children.items():
        inner = place(key, below) if below else F.lit(name)
        out = F.when(chosen == name, inner) if out is None else out.when(chosen == name, inner)
    return out


def shard_number(key: Column, shards: int) -> Column:
    return F.substring_index(place(key, standard_tree(shards)), " ", -1).cast("int")


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    A group is split by hash into NUMBERING_PARTS parts that are numbered on
    their own; each part then starts where the one before it ends.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS)).cast("int")
    rows = rows.withColumn("_part", part)
    ends = Window.partitionBy(group).orderBy("_part")
    offsets = rows.groupBy(group, "_part").agg(F.count("*").alias("_n")).withColumn(
        "_from", F.sum("_n").over(ends) - F.col("_n")).drop("_n")
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return rows.withColumn("_at", within).join(offsets, [group, "_part"]).withColumn(
        name, F.col("_at") + F.col("_from")).drop("_part", "_at", "_from")


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Shard and position of every document, and its shard if there were one more.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law,
    shard, slot and grown_shard. The id and the number of shards alone decide
    the shard; rows with equal ids, or none, share one. A null text counts as
    empty. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_number(F.col("doc_id"), shards).alias("shard"),
        shard_number(F.col("doc_id"), shards + 1).alias("grown_shard"))
    placed = numbered(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def document_shards(spark, data_dir: str) -> DataFrame:
    """All documents dealt to 40 shards."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
