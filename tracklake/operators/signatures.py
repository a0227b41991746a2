"""Job access signatures: which job most likely made an access whose
cluster belongs to no known job run.

A job's signature is how often it touched each storage location, learned
from events attributed to it through its clusters. An event of an unknown
cluster votes for the job that touched the event's location most often
(the maximum-likelihood job for one location under per-location job
counts; ties go to the smaller job id). Each unknown cluster is then
assigned the job with most votes among its events. Both steps are grouped
aggregations and windows over (location, job) and (cluster, job) pairs
that actually occur, so no cluster is paired with jobs it never shares a
location with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.operators import lineage

SIGNATURE_KEYS = list(lineage.LOCATION_KEYS)


def location_job_counts(known_events: DataFrame) -> DataFrame:
    """Events per (location, job) among attributed events (needs job_id)."""
    keyed = lineage.with_match_path(known_events)
    return keyed.groupBy(*SIGNATURE_KEYS, "job_id").agg(F.count(F.lit(1)).alias("n"))


def top_job_per_location(counts: DataFrame) -> DataFrame:
    """The job with most events at each location, with its share of them."""
    w = Window.partitionBy(*SIGNATURE_KEYS)
    ranked = counts.select(
        "*",
        F.row_number().over(w.orderBy(F.col("n").desc(), F.col("job_id").asc())).alias("_r"),
        F.sum("n").over(w).alias("_total"),
    )
    return ranked.where(F.col("_r") == 1).select(
        *SIGNATURE_KEYS, "job_id", (F.col("n") / F.col("_total")).alias("location_share")
    )


def assign_clusters(unknown_events: DataFrame, top_jobs: DataFrame) -> DataFrame:
    """Most likely job per unknown cluster, by majority vote of its events."""
    keyed = lineage.with_match_path(unknown_events)
    per_loc = keyed.groupBy("clusterId", *SIGNATURE_KEYS).agg(F.count(F.lit(1)).alias("n"))
    votes = per_loc.join(top_jobs, SIGNATURE_KEYS, "left")
    per_job = votes.groupBy("clusterId", "job_id").agg(F.sum("n").alias("votes"))
    w = Window.partitionBy("clusterId")
    ranked = per_job.select(
        "*",
        F.sum("votes").over(w).alias("n_events"),
        F.row_number().over(
            w.orderBy(F.col("job_id").isNull().asc(), F.col("votes").desc(), F.col("job_id").asc())
        ).alias("_r"),
    )
    return ranked.where(F.col("_r") == 1).select(
        "clusterId",
        "job_id",
        "n_events",
        F.when(F.col("job_id").isNotNull(), F.col("votes")).otherwise(F.lit(0)).cast("bigint").alias("n_votes"),
        F.when(F.col("job_id").isNotNull(), F.col("votes") / F.col("n_events")).otherwise(F.lit(0.0)).alias(
            "confidence"
        ),
    )
