"""Streaming jobs over the log tables of a data directory, each with its own
sink and progress folder under the shared checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import access
from tracklake.plans.inputs import LogInputs
from tracklake.sources import tables
from tracklake.streaming import jobs


def _streams(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        jobs.stream_table(spark, data_dir, tables.READ_LOGS),
        jobs.stream_table(spark, data_dir, tables.WRITE_LOGS),
    )


def streaming_table_access_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table access events maintained from the log tables read as streams."""
    LogInputs(spark, data_dir)
    reads, writes = _streams(spark, data_dir)
    work = tables.new_scratch_dir(spark, "streaming_table_access_events")
    return jobs.streaming_table_access_events(spark, reads, writes, f"{work}/events", f"{work}/progress")


def streaming_job_table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-to-table lineage kept current by key as log rows stream in."""
    inputs = LogInputs(spark, data_dir)
    reads, writes = _streams(spark, data_dir)
    work = tables.new_scratch_dir(spark, "streaming_job_table_lineage")
    return jobs.streaming_job_table_lineage(
        spark, reads, writes, inputs.job_clusters(), inputs.catalog_keys(), f"{work}/lineage", f"{work}/progress"
    )


def streaming_hourly_table_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event counts per catalog table and direction from streaming logs."""
    inputs = LogInputs(spark, data_dir)
    reads, writes = _streams(spark, data_dir)
    work = tables.new_scratch_dir(spark, "streaming_hourly_table_access")
    return jobs.streaming_hourly_table_access(
        spark, reads, writes, inputs.catalog_keys(), f"{work}/hourly", f"{work}/progress"
    )


def streaming_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each delivered log record, from the log tables read as streams."""
    LogInputs(spark, data_dir)
    reads, writes = _streams(spark, data_dir)
    work = tables.new_scratch_dir(spark, "streaming_record_dedup")
    return jobs.streaming_record_dedup(spark, reads, writes, f"{work}/records", f"{work}/progress")


def log_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch view of repeated deliveries: one row per distinct record with its copy counts.

    A record is the feed plus the 22 log columns; all-NULL rows are left
    out. n_copies counts its rows, n_files the distinct files that held it.
    """
    logs = LogInputs(spark, data_dir).logs_with_feed().where(~access.all_null_log_row())
    # Grouped by a short key and the columns shown, so that the other columns are not shuffled.
    keyed = logs.withColumn("clientRequestId", F.col("properties.clientRequestId")).select(
        F.unhex(jobs.record_key()).alias("_key"), *jobs.DEDUP_OUTPUT, "source_file")
    return keyed.groupBy("_key", *jobs.DEDUP_OUTPUT).agg(
        F.count(F.lit(1)).alias("n_copies"), F.countDistinct("source_file").alias("n_files")
    ).drop("_key")
