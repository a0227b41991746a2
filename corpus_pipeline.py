"""Cleaning a corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, and the folder
with the tables beside them (labels, benchmark). All stages but the last
return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import contamination, jaccard_join, line_dedup, sentencepieces, toxicity
from tracklake.llm.components import marks_of, numbered, rows_marked, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a model fitted to the labelled ones finds toxic."""
    model = toxicity.train_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < toxicity.TOXIC).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has, and documents of which nothing is left.

    n_chars, the length of the text, is brought up to date.
    """
    cleaned = line_dedup.remove_repeated_passages(docs)
    cleaned = cleaned.where((F.col("lines_removed") == 0) | (F.length(F.trim("text")) > 0))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(dict(docs.dtypes)["n_chars"])
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("lines_removed") > 0, length).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the least id, or any if none has an id.

    Rows count one by one, also where they share an id. Texts without words
    are copies of nothing and stay.
    """
    rows = numbered(docs)
    groups = jaccard_join.similar_documents(rows.select("row_key", "row.text"), id_column="row_key")
    ids = rows.select("row_key", "row.doc_id", F.monotonically_increasing_id().alias("place"))
    members = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(ids, "row_key")
    least = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "place", "row_key")).alias("kept"))
    return rows_marked(rows, F.col("row_key"), marks_of(least.select("kept.row_key"))).select("row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark text."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    found = contamination.find_benchmark_text(docs.select(others, "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(~contamination.is_contaminated()).select(
        *[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, without its text."""
    pieces = sentencepieces.load_pieces(sentencepieces.default_model())
    encoded = sentencepieces.encode_texts(docs.select("doc_id", "text"), pieces)
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the stored result of the one before it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
