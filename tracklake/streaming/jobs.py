"""Streaming versions of the lineage jobs, over the log tables read as streams.

The log tables are append-only, so each is read with Spark's file stream
source. Every job keeps its progress in its own checkpoint folder under the
shared checkpoint root, so a restart resumes where the last run stopped and
no input row is counted twice. Runs, catalog and table filters are static
reference tables joined to the stream (stream-static joins).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tracklake.functions import identifiers as ids
from tracklake.operators import access, lineage
from tracklake.operators.joins import broadcast_if_small
from tracklake.sources import tables
from tracklake.sources.schemas import LOG_COLUMNS


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table read as an append-only stream (schema taken from the table)."""
    path = tables.table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, file_name = path.rsplit("/", 1)
    files = spark.read.parquet(path).inputFiles()
    if len(files) != 1 or files[0].rsplit("/", 1)[-1] != file_name:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def run_to_completion(query) -> None:
    """Wait for an availableNow query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_table_access_events(spark: SparkSession, read_stream: DataFrame, write_stream: DataFrame,
                                  sink_path: str, checkpoint_path: str) -> DataFrame:
    """Append table access events of both streams to a Parquet sink; return the sink."""
    events = access.table_access_events(read_stream, write_stream)
    query = (
        events.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start(sink_path)
    )
    run_to_completion(query)
    return spark.read.parquet(sink_path)


class KeyedTable:
    """A result table kept current by key from a stream of updated rows.

    Each micro-batch appends only the rows it changed, tagged with its
    batch id, to an append-only change log, and then records the batch id
    in a small batch log. The current table is, per key, the row of the
    latest recorded batch. Writes cost the size of the change, not of the
    table; a batch replayed after a restart is skipped once recorded, and
    if it was written but not yet recorded its rows repeat identical
    values, which the latest-row rule absorbs.

    Every `snapshot_every` batches the current table is written as a
    snapshot and recorded; reads then take the latest snapshot plus the
    changes of later batches only (each batch writes its own files, so the
    batch-id filter skips older files by their statistics). No file is
    ever rewritten or removed.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], columns: list[str],
                 snapshot_every: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.columns = columns
        self.snapshot_every = snapshot_every
        self.changes_path = f"{self.root}/changes"
        self.batches_path = f"{self.root}/batches"
        self.snapshots_path = f"{self.root}/snapshots"

    def _log(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        done = self._log(self.batches_path)
        if done is not None and not done.where(F.col("batch_id") == batch_id).isEmpty():
            return
        rows = updates.select(*self.columns).withColumn("_batch", F.lit(batch_id).cast("bigint"))
        rows.write.mode("append").parquet(self.changes_path)
        entry = self.spark.createDataFrame([(batch_id,)], "batch_id bigint")
        entry.write.mode("append").parquet(self.batches_path)
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            self.snapshot(batch_id)

    def snapshot(self, batch_id: int) -> None:
        """Write the current table as of `batch_id` and record it."""
        folder = f"{self.snapshots_path}/upto-{batch_id:012d}"
        if self._log(folder) is None:
            self._current(upto=batch_id).write.mode("errorifexists").parquet(folder)
        self.spark.createDataFrame([(batch_id, folder)], "batch_id bigint, folder string").write.mode(
            "append"
        ).parquet(f"{self.snapshots_path}/log")

    def _current(self, upto: int | None = None) -> DataFrame:
        done = self._log(self.batches_path)
        if done is None:
            raise RuntimeError(f"no batch recorded under {self.root}")
        if upto is not None:
            done = done.where(F.col("batch_id") <= upto)
        snapshots = self._log(f"{self.snapshots_path}/log")
        base, after = None, None
        if snapshots is not None:
            usable = snapshots if upto is None else snapshots.where(F.col("batch_id") <= upto)
            latest = usable.orderBy(F.col("batch_id").desc()).first()
            if latest is not None:
                base = self.spark.read.parquet(latest["folder"]).withColumn(
                    "_batch", F.lit(latest["batch_id"]).cast("bigint")
                )
                after = latest["batch_id"]
        changes = self.spark.read.parquet(self.changes_path)
        if after is not None:
            changes = changes.where(F.col("_batch") > after)
        changes = changes.join(
            broadcast_if_small(done.select(F.col("batch_id").alias("_batch")).distinct()), "_batch", "left_semi"
        )
        if base is not None:
            changes = base.select(*self.columns, "_batch").unionByName(changes.select(*self.columns, "_batch"))
        values = [c for c in self.columns if c not in self.keys]
        latest_rows = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_batch").alias("_row"))
        return latest_rows.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*self.columns)

    def read(self) -> DataFrame:
        return self._current()


def streaming_job_table_lineage(spark: SparkSession, read_stream: DataFrame, write_stream: DataFrame,
                                job_clusters: DataFrame, catalog_keys: DataFrame,
                                table_root: str, checkpoint_path: str) -> DataFrame:
    """Lineage kept current from streaming logs; the state holds one row per lineage key.

    Events join the static catalog keys (broadcast after a size check) and
    job clusters, then a streaming aggregation keeps count, first and last
    access per (job, table, direction). In update mode each micro-batch
    emits the full new values of the keys it touched, which replace the
    stored rows by key, so replaying a batch is harmless.
    """
    events = lineage.with_match_path(access.table_access_events(read_stream, write_stream))
    events = events.withColumn("access", lineage.access_direction())
    matched = events.join(broadcast_if_small(catalog_keys), list(lineage.LOCATION_KEYS))
    with_jobs = lineage.attribute_to_jobs(matched, job_clusters)
    agg = with_jobs.groupBy("job_id", "table_name", "access").agg(
        F.count(F.lit(1)).alias("n_events"), F.min("time").alias("first_access"), F.max("time").alias("last_access")
    )
    table = KeyedTable(spark, table_root, ["job_id", "table_name", "access"], list(lineage.LINEAGE_COLUMNS))
    query = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, batch_id: table.upsert(df, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return table.read()


def streaming_hourly_table_access(spark: SparkSession, read_stream: DataFrame, write_stream: DataFrame,
                                  catalog_keys: DataFrame, table_root: str, checkpoint_path: str) -> DataFrame:
    """Hourly event counts per catalog table and direction, late records in their own hour.

    Hours never close, so that a backfill, or one feed running ahead of the
    other, loses no event. The state is one row per table, hour and direction.
    """
    events = access.table_access_events(read_stream, write_stream).where(F.col("time").isNotNull())
    events = lineage.with_match_path(events).withColumn("access", lineage.access_direction())
    matched = events.join(broadcast_if_small(catalog_keys), list(lineage.LOCATION_KEYS))
    counts = (
        matched.groupBy("table_name", F.window("time", "1 hour").alias("w"), "access")
        .agg(F.count(F.lit(1)).alias("n_events"))
        .select("table_name", F.col("w.start").alias("hour"), "access", "n_events")
    )
    table = KeyedTable(spark, table_root, ["table_name", "hour", "access"],
                       ["table_name", "hour", "access", "n_events"])
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, batch_id: table.upsert(df, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return table.read()


DEDUP_OUTPUT = ("feed", "correlationId", "time", "operationName", "uri", "clientRequestId", "statusCode")


def record_key() -> Column:
    """Compact identity of a log record: SHA-256 of the feed and all 22 log
    columns as JSON (field names included, so NULLs in different fields
    differ)."""
    return F.sha2(F.to_json(F.struct("feed", *LOG_COLUMNS)), 256)


def streaming_record_dedup(spark: SparkSession, read_stream: DataFrame, write_stream: DataFrame,
                           sink_path: str, checkpoint_path: str, horizon: str | None = None) -> DataFrame:
    """One copy of each log record (feed plus the 22 log columns) in an append-only sink.

    By default the result is exact however late a copy arrives: the state
    keeps the 64-character key of every record seen, spread over the state
    store's partitions and restored on restart. With `horizon` (e.g.
    "48 hours") a key is forgotten once the watermark passes its event time
    by that much, which bounds the state but lets a copy delivered later
    than the horizon through. Rows with no parsable time fall back to their
    ingest time for the watermark.
    """
    logs = access.union_logs(read_stream, write_stream, with_feed=True).where(~access.all_null_log_row())
    keyed = logs.select(
        "feed", *LOG_COLUMNS, record_key().alias("_key"),
        F.coalesce(ids.event_time("time"), F.col("processing_time")).alias("_event_time"),
    )
    if horizon is None:
        unique = keyed.dropDuplicates(["_key"])
    else:
        unique = keyed.withWatermark("_event_time", horizon).dropDuplicatesWithinWatermark(["_key"])
    out = unique.select(
        "feed", "correlationId", "time", "operationName", "uri",
        F.col("properties.clientRequestId").alias("clientRequestId"), "statusCode",
    )
    query = (
        out.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start(sink_path)
    )
    run_to_completion(query)
    return spark.read.parquet(sink_path)
