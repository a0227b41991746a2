"""Connected components of large graphs, and tables stored between steps."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.sources.tables import new_scratch_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write df to the cluster's shared checkpoint folder and read it back.

    This cuts the plan and outlives any executor; Parquet keeps it small.
    """
    path = new_scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _place_in_files() -> Column:
    """A number of 0 or more for each row of Parquet files. Only the last 15 bits differ between neighbours."""
    row = F.col("_metadata.row_index")
    part = F.xxhash64("_metadata.file_path", F.shiftright(row, 15)).bitwiseAND((1 << 48) - 1)
    return F.shiftleft(part, 15).bitwiseOR(row.bitwiseAND((1 << 15) - 1))


def _has_whole_files(df: DataFrame) -> bool:
    """Whether df has every row of some Parquet files once, and so the same rows in every scan."""
    files = [unquote(file) for file in df.inputFiles()]
    if not files:
        return False
    try:
        places = df.select(_place_in_files().alias("place"))
        all_rows = df.sparkSession.read.option("recursiveFileLookup", "true").parquet(*files)
    except AnalysisException:
        return False
    found = places.groupBy(F.shiftright("place", 15)).agg(
        F.count("*").alias("n"), F.bitmap_count(F.bitmap_construct_agg(F.col("place").bitwiseAND((1 << 15) - 1))).alias("places"))
    n, n_places = found.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("places"), F.lit(0))).first()
    return n == n_places == all_rows.count()


def numbered(df: DataFrame) -> DataFrame:
    """Each row of df (row) with a number of its own (row_key, 0 or more) that is the same in every scan.

    Rows of Parquet files are numbered where they are. Anything else is
    stored first, as another scan could have other rows.
    """
    rows = df.select(F.struct("*").alias("row"))
    if not _has_whole_files(df):
        rows = stored(rows, "numbered")
    return rows.select(_place_in_files().alias("row_key"), "row")


def marks_of(numbers: DataFrame) -> DataFrame:
    """Stored bitmaps of the numbers (longs, 0 or more) in the only column."""
    value = F.col(numbers.columns[0])
    return stored(numbers.groupBy(F.shiftright(value, 15).alias("marks_part")).agg(
        F.bitmap_construct_agg(value.bitwiseAND((1 << 15) - 1)).alias("marks")), "marks")


def rows_marked(df: DataFrame, number: Column, marks: DataFrame, marked: bool = True) -> DataFrame:
    """Rows of df whose number is marked, or those whose number is not.

    Spark sends the bitmaps to all tasks unless they are large, so that wide
    rows need no shuffle.
    """
    place = number.bitwiseAND((1 << 15) - 1).cast("int")
    byte = F.conv(F.hex(F.substring("marks", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("long")
    is_marked = F.coalesce(F.getbit(byte, place.bitwiseAND(7)) == 1, F.lit(False))
    return df.join(marks, F.shiftright(number, 15) == F.col("marks_part"), "inner" if marked else "left").where(
        is_marked == marked).select(*[F.col(f"`{c}`") for c in df.columns])


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node u has one edge, to a node that has none of its own."""
    several = edges.groupBy("u").agg(F.count("*").alias("n")).where("n > 1")
    return several.isEmpty() and edges.join(edges.select(F.col("v").alias("u")).distinct(), "u", "left_semi").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Least node that each node reaches, for the nodes that have edges.

    edges has columns u and v (not null). Returns node and root. Each round
    ties the neighbours of every node to the least of them, first the larger
    ones and then the smaller ones, which keeps the components and at least
    halves long chains; rounds end when every node points at a least one.
    Neighbours are only ever aggregated to a minimum and joined, so that a
    node with very many edges is never gathered in one place.
    """
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = stored(edges, "edges")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u <> v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        ).select("e.u", "e.v")
        edges = stored(smaller.where("u <> v").distinct(), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
