"""Daily history of cluster accesses: small enough to keep when the logs expire.

One row per cluster, table location, direction and day holds the number of
events and the first and last of them. Every report that needs no finer time
can be made from it. The stored history is a catalog table to which each pass
adds a partition with the accesses of newly ingested log rows; readers sum the
partitions up.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import access, lineage

LOCATION = ("storage_account", "storage_container", "table_path")
HISTORY_KEYS = ("clusterId", *LOCATION, "access", "day")
HISTORY_COLUMNS = (*HISTORY_KEYS, "n_events", "first_access", "last_access")
# Partitions of the stored history: the feed, and the ingest time (epoch
# microseconds, exclusive) up to which that feed's log rows are in it.
FEED, ADDED_UNTIL = "feed", "added_until"


def daily_history(events: DataFrame) -> DataFrame:
    """Events counted per cluster, location, direction and UTC day; events without a time have day NULL."""
    keyed = events.withColumn("access", lineage.access_direction()).withColumn("day", F.to_date("time"))
    return keyed.groupBy(*HISTORY_KEYS).agg(
        F.count(F.lit(1)).alias("n_events"), F.min("time").alias("first_access"), F.max("time").alias("last_access"))


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The stored history, one row per key."""
    return spark.table(table).groupBy(*HISTORY_KEYS).agg(
        F.sum("n_events").alias("n_events"), F.min("first_access").alias("first_access"), F.max("last_access").alias("last_access"))


def added_until(spark: SparkSession, table: str, feed: str) -> int | None:
    """Ingest time up to which the history has a feed's rows; None if it has none."""
    if not spark.catalog.tableExists(table):
        return None
    parts = [dict(x.split("=") for x in r.partition.split("/")) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return max((int(p[ADDED_UNTIL]) for p in parts if p[FEED] == feed), default=None)


def _micros(when: datetime) -> int:
    return round(when.timestamp() * 1_000_000)


def add_to_history(table: str, feed: str, logs: DataFrame, until: datetime | None = None) -> None:
    """Add a feed's log rows ingested before `until` (all if None) that the history does not have yet.

    A pass covers the rows since the last one and writes one partition,
    which appears in the catalog only once it is complete. So each row
    counts once: a repeated pass finds nothing new, and one that was cut off
    is done again and replaces what it left. Rows of one feed must be
    ingested in the order of their processing_time.
    """
    spark = logs.sparkSession
    ingested = F.unix_micros("processing_time")
    end = _micros(until) if until else (logs.agg(F.max(ingested)).first()[0] or 0) + 1
    start = added_until(spark, table, feed)
    if start is not None and start >= end:
        return
    new = logs.where(F.col("processing_time") < F.timestamp_micros(F.lit(end)))
    if start is not None:
        new = new.where(F.col("processing_time") >= F.timestamp_micros(F.lit(start)))
    added = daily_history(access.log_access_events(new)).select(*HISTORY_COLUMNS)
    if not spark.catalog.tableExists(table):
        empty = added.limit(0).withColumn(FEED, F.lit(feed)).withColumn(ADDED_UNTIL, F.lit(end).cast("long"))
        empty.write.format("parquet").partitionBy(FEED, ADDED_UNTIL).saveAsTable(table)
    part = f"PARTITION ({FEED} = '{feed}', {ADDED_UNTIL} = {end})"
    spark.sql(f"INSERT OVERWRITE TABLE {table} {part} SELECT * FROM {{added}}", added=added)
    # Also where the rows hold no events, so that they are not looked at again.
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {part}")


def not_in_history(table: str, feed: str, logs: DataFrame, expiry: datetime) -> DataFrame:
    """Log rows to keep: those ingested from `expiry` on, or not in the history yet."""
    end = min(_micros(expiry), added_until(logs.sparkSession, table, feed) or 0)
    return logs.where(F.col("processing_time") >= F.timestamp_micros(F.lit(end)))
