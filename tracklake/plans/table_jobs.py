"""Per-table and per-job activity reports built on matched access events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.functions import identifiers as ids
from tracklake.functions import paths
from tracklake.operators import access, graph, lineage
from tracklake.plans.inputs import LogInputs


def _matched_history(inputs: LogInputs) -> DataFrame:
    """Daily history (cluster, location, direction, day) with its catalog table."""
    return lineage.match_catalog(lineage.with_match_path(inputs.history()), inputs.catalog_keys())


def access_stats(inputs: LogInputs) -> DataFrame:
    """Per catalog table: read and append events, reader and writer jobs, first and last access."""
    rows = lineage.attribute_once(_matched_history(inputs), inputs.job_clusters())

    def events(direction: str) -> Column:
        return F.sum(F.when((F.col("access") == direction) & F.col("counted"), F.col("n_events")).otherwise(0))

    def jobs(direction: str) -> Column:
        return F.countDistinct(F.when(F.col("access") == direction, F.col("job_id")))

    return rows.groupBy("table_name").agg(
        events("READ").alias("n_read_events"), events("WRITE").alias("n_write_events"),
        jobs("READ").alias("n_reader_jobs"), jobs("WRITE").alias("n_writer_jobs"),
        F.min("first_access").alias("first_access"), F.max("last_access").alias("last_access"))


def table_access_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog table: read and append events, reader and writer jobs, first and last access."""
    return access_stats(LogInputs(spark, data_dir))


def daily_activity(inputs: LogInputs) -> DataFrame:
    """Per table, UTC day and direction: events and distinct jobs involved."""
    rows = lineage.attribute_once(_matched_history(inputs).where(F.col("day").isNotNull()), inputs.job_clusters())
    return rows.groupBy("table_name", "day", "access").agg(
        F.sum(F.when(F.col("counted"), F.col("n_events")).otherwise(0)).alias("n_events"), F.countDistinct("job_id").alias("n_jobs"))


def daily_table_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, UTC day and direction: events and distinct jobs involved."""
    return daily_activity(LogInputs(spark, data_dir))


def table_cutover_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog table, the longest stretch of the week in which no cluster touched it.

    Hours of the week count from Monday 00:00 UTC, and the week is a circle.
    quiet_start is NULL for tables that are in use in every hour.
    """
    inputs = LogInputs(spark, data_dir)
    hour = (F.weekday("time") * 24 + F.hour("time")).alias("hour")
    events = inputs.events().where(F.col("time").isNotNull())
    per_hour = events.groupBy("storage_account", "storage_container", "table_path", hour).agg(F.count("*").alias("n_events"))
    matched = lineage.match_catalog(lineage.with_match_path(per_hour), inputs.catalog_keys())
    # At most 168 hours per table.
    busy = matched.groupBy("table_name").agg(
        F.sort_array(F.collect_set("hour")).alias("busy"), F.sum("n_events").alias("n_events"))
    return busy.select("table_name", longest_quiet_run(F.col("busy")).alias("quiet"), "n_events").select(
        "table_name", "quiet.quiet_start", "quiet.quiet_hours", "n_events")


def longest_quiet_run(busy: Column, hours: int = 168) -> Column:
    """Start and length of the longest run of hours between ascending busy ones, around the end of the week."""
    def gap(hour: Column, i: Column) -> Column:
        following = F.coalesce(F.get(busy, i + 1), F.get(busy, F.lit(0)) + hours)
        length = (following - hour - 1).cast("int")
        start = F.when(length > 0, ((hour + 1) % hours).cast("int"))
        # The greatest struct is the longest run, and of equally long ones the earliest.
        return F.struct(length.alias("quiet_hours"), (-start).alias("order"), start.alias("quiet_start"))

    return F.array_max(F.transform(busy, gap))


def partition_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog table and partition directory: reads, appends and the last of each."""
    inputs = LogInputs(spark, data_dir)
    events = inputs.events().withColumn("access", lineage.access_direction()).withColumn(
        "partition_path", paths.uri_partition_path("uri")).where("partition_path <> ''")
    matched = lineage.match_catalog(lineage.with_match_path(events), inputs.catalog_keys())
    read, write = F.col("access") == "READ", F.col("access") == "WRITE"
    return matched.groupBy("table_name", "partition_path").agg(
        F.count_if(read).alias("n_reads"), F.count_if(write).alias("n_writes"),
        F.max(F.when(read, F.col("time"))).alias("last_read"), F.max(F.when(write, F.col("time"))).alias("last_write"))


def top_read_tables(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k catalog tables with most cluster reads, and how many clusters read them."""
    inputs = LogInputs(spark, data_dir)
    reads = inputs.events().where(F.col("operationName").isin(list(access.READ_OPERATIONS)))
    matched = lineage.match_catalog(lineage.event_groups(reads), inputs.catalog_keys())
    per_table = matched.groupBy("table_name").agg(
        F.sum("n_events").alias("n_read_events"),
        F.countDistinct("clusterId").alias("n_reader_clusters"),
    )
    top = per_table.orderBy(F.col("n_read_events").desc(), F.col("table_name").asc()).limit(k)
    order = Window.orderBy(F.col("n_read_events").desc(), F.col("table_name").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "table_name", "n_read_events",
                      "n_reader_clusters")


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: last append, last read, and reads after the last append."""
    inputs = LogInputs(spark, data_dir)
    events = inputs.events().where(F.col("time").isNotNull())
    matched = graph.checkpointed(lineage.match_catalog(lineage.event_groups(events, ["time"]), inputs.catalog_keys()))
    last = matched.groupBy("table_name").agg(
        F.max(F.when(F.col("access") == "WRITE", F.col("time"))).alias("last_write"),
        F.max(F.when(F.col("access") == "READ", F.col("time"))).alias("last_read"),
    )
    reads = matched.where(F.col("access") == "READ").select("table_name", "time", "n_events")
    after = reads.join(last.select("table_name", "last_write"), "table_name").where(
        F.col("last_write").isNull() | (F.col("time") > F.col("last_write"))
    ).groupBy("table_name").agg(F.sum("n_events").alias("reads_after_last_write"))
    return last.join(after, "table_name", "left").select(
        "table_name", "last_write", "last_read",
        F.coalesce("reads_after_last_write", F.lit(0)).cast("bigint").alias("reads_after_last_write"),
    )


def bytes_by_table_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes read from and written to each catalog table per UTC day, successful requests only."""
    inputs = LogInputs(spark, data_dir)
    logs = inputs.logs_with_feed()
    status = ids.integer_or_null(F.col("statusCode"))
    read_bytes = F.coalesce(ids.integer_or_null(F.col("properties.responseBodySize")), F.lit(0))
    write_bytes = F.coalesce(ids.integer_or_null(F.col("properties.requestBodySize")), F.lit(0))
    rows = logs.where((status < 300) & paths.uri_has_table_marker("uri")).select(
        paths.uri_account("uri").alias("storage_account"),
        paths.uri_container("uri").alias("storage_container"),
        paths.uri_table_path("uri").alias("table_path"),
        F.to_date(ids.event_time("time")).alias("day"),
        F.when(F.col("feed") == "read", read_bytes).otherwise(0).alias("r"),
        F.when(F.col("feed") == "write", write_bytes).otherwise(0).alias("w"),
    ).where(F.col("day").isNotNull())
    per_location = rows.groupBy("storage_account", "storage_container", "table_path", "day").agg(
        F.sum("r").alias("r"), F.sum("w").alias("w")
    )
    matched = lineage.match_catalog(lineage.with_match_path(per_location), inputs.catalog_keys())
    return matched.groupBy("table_name", "day").agg(
        F.sum("r").cast("bigint").alias("bytes_read"), F.sum("w").cast("bigint").alias("bytes_written")
    )


def job_storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: storage accounts, containers and table locations it touches."""
    inputs = LogInputs(spark, data_dir)
    locations = inputs.events().groupBy("clusterId", "storage_account", "storage_container", "table_path").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_job = lineage.attribute_to_jobs(locations, inputs.job_clusters())
    return per_job.groupBy("job_id").agg(
        F.countDistinct("storage_account").alias("n_accounts"),
        F.array_sort(F.collect_set("storage_account")).alias("accounts"),
        F.countDistinct("storage_account", "storage_container").alias("n_containers"),
        F.countDistinct("storage_account", "storage_container", "table_path").alias("n_locations"),
        F.sum("n").alias("n_events"),
    ).select("job_id", "n_accounts", "accounts", "n_containers", "n_locations", "n_events")


def lineage_weekly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage edges added or removed from one week (Monday UTC) to the next."""
    inputs = LogInputs(spark, data_dir)
    week = F.to_date(F.date_trunc("week", "day")).alias("week_start")
    days = graph.checkpointed(inputs.history().where(F.col("day").isNotNull()))
    matched = lineage.match_catalog(lineage.with_match_path(days), inputs.catalog_keys())
    edges = lineage.attribute_to_jobs(matched, inputs.job_clusters()).select(week, "job_id", "table_name", "access").distinct()
    keys = ["week_start", "job_id", "table_name", "access"]
    last_week = days.agg(F.max(week)).first()[0]
    previous = edges.withColumn("week_start", F.date_add("week_start", 7))
    added = edges.join(previous, keys, "left_anti").withColumn("change", F.lit("added"))
    removed = (
        previous.join(edges, keys, "left_anti")
        .where(F.col("week_start") <= F.lit(last_week))
        .withColumn("change", F.lit("removed"))
    )
    return added.unionByName(removed).select(*keys, "change")


def approx_distinct_clusters_per_location(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clusters per accessed table location (HyperLogLog++ sketches)."""
    events = LogInputs(spark, data_dir).events()
    return events.groupBy("storage_account", "storage_container", "table_path").agg(
        F.approx_count_distinct("clusterId", rsd).cast("double").alias("n_clusters_est")
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 of server latency per feed and operation (bounded rank error)."""
    logs = LogInputs(spark, data_dir).logs_with_feed()
    values = logs.select(
        "feed", "operationName", ids.integer_or_null(F.col("properties.serverLatencyMs")).alias("v")
    ).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.95, 0.99], accuracy)
    return values.groupBy("feed", "operationName").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "feed", "operationName", "n",
        F.col("q")[0].alias("q50"), F.col("q")[1].alias("q95"), F.col("q")[2].alias("q99"),
    )


def approx_heavy_uris(spark: SparkSession, data_dir: str, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Most requested URIs per feed, from mergeable frequent-item sketches.

    Every URI above `support` of its feed's requests is returned, none below
    `error`, with counts at most `error` of the feed's requests too low.
    """
    from tracklake.operators.sketches import heavy_hitters

    logs = LogInputs(spark, data_dir).logs_with_feed()
    return heavy_hitters(logs, "feed", "uri", support, error)
