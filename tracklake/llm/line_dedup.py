"""Removing passages that repeat across documents, by pairs of neighbouring lines.

Every run of repeated lines consists of repeated pairs of neighbours. Each
pair leads to the first document that has it, and so does each long line.
Pairs side by side that lead to the same place are joined to one passage,
which is removed once its text has been found equal byte by byte.

Everything is done with built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.components import marks_of, rows_marked, stored

#: A line of so many words is a passage of its own.
LONG_LINE_WORDS = 50


def _words(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _key(text: Column, id_column: str) -> list[Column]:
    """What identifies a row: its id and its text. Rows that repeat both are one document."""
    return [F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"), F.xxhash64(text).alias("text_hash")]


def line_keys(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per pair of neighbouring lines and per long line: its document, hash, and first and last line."""
    text = F.col(text_column)
    lines = documents.where(text.isNotNull()).select(*_key(text, id_column), F.split(text, "\n", -1).alias("lines"))
    is_long = lambda x: (F.octet_length(x) >= 2 * LONG_LINE_WORDS - 1) & (_words(x) >= LONG_LINE_WORDS)
    hashed = lines.select("id", "text_hash", F.transform(
        "lines", lambda x: F.struct(F.xxhash64(x).alias("h"), is_long(x).alias("long"))).alias("lines"))
    row = lambda key, start, end: F.struct(key.alias("key"), start.alias("start"), end.alias("end"))
    pairs = F.transform(F.slice("lines", 2, F.size("lines")), lambda x, i: row(F.xxhash64(F.get("lines", i)["h"], x["h"]), i, i + 1))
    numbered = F.transform("lines", lambda x, i: F.struct(row(x["h"], i, i).alias("row"), x["long"].alias("long")))
    long = F.transform(F.filter(numbered, lambda x: x["long"]), lambda x: x["row"])
    return hashed.select("id", "text_hash", F.inline(F.concat(pairs, long)))


def _runs(numbers: str) -> Column:
    """Runs (start, n) of consecutive numbers in a sorted array column without repeats."""
    starts = F.filter(numbers, lambda x, i: (i == 0) | (F.get(numbers, i - 1) != x - 1))
    ends = F.filter(numbers, lambda x, i: (i == F.size(numbers) - 1) | (F.get(numbers, i + 1) != x + 1))
    return F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), (b - a + 1).alias("n")))


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages that may repeat an earlier document: start and n lines at (id, text_hash), source_start at (source_id, source_hash).

    Passages have at least two lines, or one long line. The occurrence with
    the least id stays. Equality rests on hashes so far.
    """
    keys = line_keys(documents, id_column, text_column)
    place = F.struct(F.length("id").alias("digits"), "id", "text_hash", "start")
    first = keys.groupBy("key").agg(F.min(place).alias("at"), F.count("*").alias("times")).where("times > 1").select("key", "at")
    later = keys.join(first, "key").where((F.col("id") != F.col("at.id")) | (F.col("text_hash") != F.col("at.text_hash")))
    shifted = later.groupBy(
        "id", "text_hash", F.col("at.id").alias("source_id"), F.col("at.text_hash").alias("source_hash"),
        (F.col("at.start") - F.col("start")).alias("shift")).agg(F.collect_set("start").alias("starts"), F.collect_set("end").alias("ends"))
    numbers = shifted.withColumn("numbers", F.array_sort(F.array_union("starts", "ends")))
    return numbers.select("id", "text_hash", "source_id", "source_hash", "shift", F.inline(_runs("numbers"))).select(
        "id", "text_hash", "start", "n", "source_id", "source_hash", (F.col("start") + F.col("shift")).alias("source_start"))


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take passages out of documents that repeat those of another document.

    A passage is at least two consecutive lines, or one line of
    LONG_LINE_WORDS words or more. Its occurrence in the document with the
    least id (shorter ids first) stays. Lines end at newlines. Passages that
    touch or overlap count as one; one without any text stays.

    Returns all columns with the text shortened, and adds lines_removed
    (replacing such a column). Null texts stay null. Rows that repeat both id
    and text count as one document and stay alike. A text of which every line
    was repeated becomes empty.
    """
    documents = documents.drop("lines_removed")
    passages = stored(repeated_passages(documents, id_column, text_column), "passages")
    text = F.col(text_column)
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text_column])
    keyed = documents.select(others.alias("row"), *_key(text, id_column), text.alias("own_text"))
    passage = lambda lines, start, n: F.array_join(F.slice(lines, start + 1, n), "\n")

    wanted = passages.groupBy(F.col("source_id").alias("id"), F.col("source_hash").alias("text_hash")).agg(
        F.collect_set(F.struct("source_start", "n")).alias("wanted"))
    # Most texts have no passage to give or to lose. A hash tells them, so that they need no shuffle.
    slot = F.xxhash64("id", "text_hash").bitwiseAND((1 << 24) - 1)
    likely = rows_marked(keyed.select("id", "text_hash", "own_text"), slot, marks_of(wanted.select(slot.alias("slot"))))
    sources = likely.join(wanted, ["id", "text_hash"]).dropDuplicates(["id", "text_hash"])
    sources = sources.withColumn("lines", F.split("own_text", "\n", -1)).select(
        F.col("id").alias("source_id"), F.col("text_hash").alias("source_hash"), "lines", F.explode("wanted").alias("w")).select(
        "source_id", "source_hash", "w.source_start", "w.n", passage("lines", F.col("w.source_start"), F.col("w.n")).alias("passage"))
    found = passages.join(sources, ["source_id", "source_hash", "source_start", "n"]).groupBy("id", "text_hash").agg(
        F.collect_list(F.struct("start", "n", "passage")).alias("found"))

    lines = F.split("own_text", "\n", -1)
    equal = F.filter("found", lambda p: passage(F.col("lines"), p["start"], p["n"]) == p["passage"])
    numbers = F.flatten(F.transform(equal, lambda p: F.sequence(p["start"], p["start"] + p["n"] - 1)))
    with_text = F.filter(_runs("gone"), lambda r: F.exists(
        F.slice("lines", r["start"] + 1, r["n"]), lambda line: F.length(F.trim(line)) > 0))
    repeating = marks_of(passages.select(slot.alias("slot")))
    cleaned = rows_marked(keyed, slot, repeating).join(found, ["id", "text_hash"], "left").withColumn("lines", F.when(F.col("found").isNotNull(), lines)).withColumn(
        "gone", F.array_sort(F.array_distinct(numbers))).withColumn("runs", with_text).withColumn("gone", F.when(
            F.size("runs") > 0, F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["start"] + r["n"] - 1)))))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    # As rows of a generator, the results are worked out once, also where a caller filters by them.
    result = F.struct(F.when(F.col("gone").isNotNull(), kept).otherwise(F.col("own_text")).alias("text_left"),
                      F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))
    cleaned = cleaned.select("row", F.inline_outer(F.array(result)))
    untouched = rows_marked(keyed, slot, repeating, marked=False).select("row", F.col("own_text").alias("text_left"), F.lit(0).alias("lines_removed"))
    return cleaned.unionByName(untouched).select(
        *[F.col("text_left" if c == text_column else f"row.`{c}`").alias(c) for c in documents.columns], "lines_removed")


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(documents).select("doc_id", "lines_removed", "text")
