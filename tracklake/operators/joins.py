"""Join helpers: broadcasts of checked size, and a search for names in texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 32 << 20

# Characters of the pieces by which names are looked up in texts.
PIECE = 4


def is_small(df: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """True when df has at most max_rows rows with at most max_bytes of text in all.

    The limit stops the scan once max_rows + 1 rows are seen, so the check
    costs little even when the answer is no.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    seen = df.limit(max_rows + 1).agg(F.count("*").alias("n"), size.alias("size")).first()
    return seen.n <= max_rows and (seen.size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark df for broadcast when its checked size allows that.

    Beyond the bound the frame is returned unmarked, and Spark plans a
    shuffle join (adaptive execution may still broadcast it at run time once
    the shuffle has measured it). Use it for dimension tables only: the check
    runs the plan of df.
    """
    return F.broadcast(df) if is_small(df, BROADCAST_MAX_ROWS, BROADCAST_MAX_BYTES) else df


def _pieces(text: Column, size: Column | int) -> Column:
    """Distinct substrings of `size` characters; one empty one for size 0."""
    size = F.lit(size) if isinstance(size, int) else size
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.when(size == 0, F.array(F.lit(""))).when(F.length(text) < size, F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.transform(starts, lambda i: F.substr(text, i, size))))


def contains_join(left: DataFrame, text_col: str, names: DataFrame, name_col: str, piece: int = PIECE) -> DataFrame:
    """Pairs (left row, name) where left[text_col] contains the name literally, each once.

    Each name is filed under one of its pieces of `piece` characters (all of
    it if it is shorter): the one that the fewest names share. The pieces of
    a text then find the few names that can occur in it, which are checked in
    full. Texts are never tested against the whole list.
    """
    names = names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    size = F.least(F.length(name_col), F.lit(piece))
    pieces = names.select(name_col, size.alias("_size"), F.explode(_pieces(F.col(name_col), size)).alias("_piece"))
    shared = pieces.groupBy("_piece").agg(F.count("*").alias("_names"))
    filed = pieces.join(shared, "_piece").groupBy(name_col).agg(
        F.min(F.struct("_names", "_piece")).alias("_rarest")).select(name_col, F.col("_rarest._piece").alias("_piece"))
    # At most piece + 1 different sizes.
    sizes = [r._size for r in names.select(size.alias("_size")).distinct().collect()]
    if not sizes:
        return left.join(names, F.lit(False))
    text = F.col(text_col)
    found = left.where(text.isNotNull()).withColumn("_piece", F.explode(F.concat(*[_pieces(text, s) for s in sorted(sizes)])))
    return found.join(broadcast_if_small(filed), "_piece").where(text.contains(F.col(name_col))).drop("_piece")
