"""Incremental ingest of landed JSON access-log files into log tables.

Each feed (read, write) has its own root folder, sink table and progress
folder. A run lists the files that landed since the last run, decodes
them with the fixed all-string schema, adds provenance, appends to the
table and records progress, then stops (availableNow). A file is taken
once: later appends to a file already taken are not seen, so producers
must only publish closed files. Ingest is a narrow scan-project-write: no
shuffle, so it scales with the number of executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracklake.functions import identifiers as ids
from tracklake.operators.logfiles import MonitoredAccount, decoded_lines
from tracklake.sources import tables
from tracklake.sources.schemas import HOUR_FIELDS, LOG_COLUMNS, log_schema

# Date-time formats that give the hour-directory fields from the event time.
HOUR_FIELD_FORMATS = {"y": "yyyy", "m": "MM", "d": "dd", "h": "HH", "min": "mm"}


def log_stream_source(
    spark: SparkSession, root: str, schema=None, max_files_per_trigger: int | None = None,
    max_file_age: str | None = None,
) -> DataFrame:
    """Stream of decoded records from every JSON file below `root`.

    Recursive lookup is used because the hour directories repeat `m=`
    (month and minute), which partition discovery rejects. A line that is
    not valid JSON decodes to a row of NULLs; empty lines give no row.

    For years of hourly files, `root` may be a glob over recent directories
    (for example `.../y=2026/m=0[3-4]/*`) so each trigger lists only those,
    `max_file_age` (e.g. "3d") bounds the seen-files log, and
    `max_files_per_trigger` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema or log_schema()).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_file_age:
        reader = reader.option("maxFileAge", max_file_age)
    return reader.json(root)


def with_hour_fields(logs: DataFrame) -> DataFrame:
    """Fill y, m, d, h, min from the event time where the record lacks them (UTC)."""
    t = ids.event_time("time")
    out = logs
    for name in HOUR_FIELDS:
        out = out.withColumn(name, F.coalesce(F.col(name), F.date_format(t, HOUR_FIELD_FORMATS[name])))
    return out


def add_provenance(logs: DataFrame) -> DataFrame:
    """Add each row's input file and its ingest time."""
    return logs.select("*", F.col("_metadata.file_path").alias("source_file"),
                       F.current_timestamp().alias("processing_time"))


def log_table_sink(
    stream: DataFrame, table_path: str, checkpoint_path: str, fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append a stream to a table path, processing what is available, then stop."""
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(table_path)


@dataclass
class FeedPaths:
    """Where one feed's files land, where its table lives, where progress is kept."""

    landing_root: str
    table_path: str
    checkpoint_path: str


INGEST_DATE = "ingest_date"
EVENT_TIME = "event_time"


def ingest_feed(spark: SparkSession, feed: FeedPaths, fmt: str = "parquet",
                partition_by_ingest_date: bool = False, add_event_time: bool = False) -> StreamingQuery:
    """Start one feed's ingest run.

    partition_by_ingest_date adds an `ingest_date` column (UTC date of
    processing_time) and partitions the table by it, so readers of recent
    ingests (incremental lineage) prune to the new folders. add_event_time
    stores the parsed event time as a timestamp column, so time cutoffs
    become filters the Parquet reader can apply with row-group statistics.
    """
    records = with_hour_fields(log_stream_source(spark, feed.landing_root))
    rows = add_provenance(records).select(*LOG_COLUMNS, "source_file", "processing_time")
    if add_event_time:
        rows = rows.withColumn(EVENT_TIME, ids.event_time("time"))
    partition_by = None
    if partition_by_ingest_date:
        rows = rows.withColumn(INGEST_DATE, F.to_date("processing_time"))
        partition_by = [INGEST_DATE]
    return log_table_sink(rows, feed.table_path, feed.checkpoint_path, fmt, partition_by)


def log_rows(lines: DataFrame) -> DataFrame:
    """Log table rows of landed lines, with every column that ingest_feed can store."""
    rows = with_hour_fields(decoded_lines(lines.select("source_file", "line")))
    rows = rows.select(*LOG_COLUMNS, "source_file", F.current_timestamp().alias("processing_time"))
    return rows.withColumn(EVENT_TIME, ids.event_time("time")).withColumn(INGEST_DATE, F.to_date("processing_time"))


def append_new_files(lines: DataFrame, table: str) -> None:
    """Append the records of files that a log table does not hold yet.

    A file counts as held once any row names it, so a repeated call adds
    nothing. Only the source_file column of the table is read for that.
    """
    held = lines.sparkSession.table(table)
    new = lines.join(held.select("source_file").distinct(), "source_file", "left_anti")
    log_rows(new).select(*held.columns).write.insertInto(table)


def account_feed(account: MonitoredAccount, feed: str, tables_root: str, progress_root: str) -> FeedPaths:
    """Paths to ingest one feed of a monitored account with ingest_feed or dual_feed_ingest."""
    name = f"{account.monitored_account.lower()}/{feed}"
    return FeedPaths(account.feed_root(feed), f"{tables_root}/{name}", f"{progress_root}/{name}")


def dual_feed_ingest(
    spark: SparkSession, read_feed: FeedPaths, write_feed: FeedPaths, fmt: str = "parquet",
    partition_by_ingest_date: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Run both feeds' ingest, wait for both to finish, then return their tables.

    The two queries run concurrently; both are awaited before anything reads
    the tables, so a reader never sees a half-finished run.
    """
    queries = [
        ingest_feed(spark, read_feed, fmt, partition_by_ingest_date),
        ingest_feed(spark, write_feed, fmt, partition_by_ingest_date),
    ]
    for q in queries:
        q.awaitTermination()
    return (
        spark.read.format(fmt).load(read_feed.table_path),
        spark.read.format(fmt).load(write_feed.table_path),
    )


def register_log_tables(
    spark: SparkSession, read_table_path: str, write_table_path: str, database: str = tables.RESULT_DATABASE,
    fmt: str = "parquet",
) -> tuple[str, str]:
    """Register both log tables in the catalog and refresh their file listings."""
    return (
        tables.register_table(spark, "read_logs", read_table_path, fmt, database),
        tables.register_table(spark, "write_logs", write_table_path, fmt, database),
    )
