"""Log-health jobs: landed lines and files, delivery gaps, lateness, ingest
lag, field validation and request statistics over all storage traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.functions import identifiers as ids
from tracklake.functions import paths
from tracklake.operators import access, logfiles
from tracklake.plans.inputs import LogInputs
from tracklake.sources import tables
from tracklake.streaming.ingest import with_hour_fields


def log_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that are empty or not one JSON object, written as table `log_line_quarantine`."""
    lines = LogInputs(spark, data_dir).log_lines()
    bad = lines.select("source_file", "line_no", "line", logfiles.line_problem("line").alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return tables.write_result_table(spark, bad, "log_line_quarantine")


def log_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed file: feed, line counts, time range, already ingested or not."""
    inputs = LogInputs(spark, data_dir)
    lines = inputs.log_lines().select(
        "source_file", logfiles.line_problem("line").alias("problem"), "line"
    )
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("problem") == "empty", 1)).alias("n_empty"),
        F.count(F.when(F.col("problem") == "malformed", 1)).alias("n_malformed"),
        F.min(F.when(F.col("problem").isNull(), logfiles.record_time("line"))).alias("min_time"),
        F.max(F.when(F.col("problem").isNull(), logfiles.record_time("line"))).alias("max_time"),
    )
    ingested = (
        inputs.read_logs().select("source_file").distinct().withColumn("_feed", F.lit("read"))
        .unionByName(inputs.write_logs().select("source_file").distinct().withColumn("_feed", F.lit("write")))
        .withColumn("already_ingested", F.lit(True))
    )
    manifest = per_file.withColumn("feed", logfiles.feed_of_path("source_file"))
    joined = manifest.join(
        ingested,
        (manifest["source_file"] == ingested["source_file"]) & (manifest["feed"] == ingested["_feed"]),
        "left",
    ).drop(ingested["source_file"])
    return joined.select(
        "source_file", "feed", "n_lines", "n_empty", "n_malformed",
        (F.col("n_lines") - F.col("n_empty") - F.col("n_malformed")).alias("n_records"),
        "min_time", "max_time",
        F.coalesce("already_ingested", F.lit(False)).alias("already_ingested"),
    )


def monitored_account_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed files per feed and monitored account, and report what each feed delivered.

    The rows go to table `monitored_account_logs`, partitioned by account and
    feed. Files of feeds whose lines are all blank are counted as well.
    """
    lines = logfiles.with_feed_names(LogInputs(spark, data_dir).log_lines())
    names = ["feed", *logfiles.ACCOUNT_FIELDS, "feed_root"]
    files = lines.groupBy(*names, "source_file").agg(F.lit(0).alias("n")).groupBy(*names).agg(F.count("*").alias("n_files"))
    rows = with_hour_fields(logfiles.decoded_lines(lines.drop("line_no"))).withColumn("processing_time", F.current_timestamp())
    stored = tables.write_result_table(spark, rows, "monitored_account_logs", ["monitored_account", "feed"])
    ingested = stored.groupBy("feed_root").agg(F.count("*").alias("n_rows"))
    return files.join(ingested, "feed_root", "left").select(*names, "n_files", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def late_arriving_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered in a file of a later hour than the hour they happened in."""
    logs = LogInputs(spark, data_dir).logs_with_feed()
    rows = logs.select(
        "feed", "correlationId", "uri",
        ids.event_time("time").alias("event_time"),
        "source_file",
        logfiles.file_hour("source_file").alias("file_hour"),
    ).where(F.col("event_time").isNotNull() & F.col("file_hour").isNotNull())
    late = (F.unix_seconds("file_hour") - F.unix_seconds(F.date_trunc("hour", "event_time"))) / 3600
    return rows.withColumn("lateness_hours", F.floor(late).cast("int")).where(F.col("lateness_hours") >= 1)


def log_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with no log file for a (feed, account), between its first and last hour."""
    inputs = LogInputs(spark, data_dir)
    files = (
        inputs.read_logs().select("source_file")
        .unionByName(inputs.write_logs().select("source_file"))
        .unionByName(inputs.log_lines().select("source_file"))
        .distinct()
    )
    hours = files.select(
        logfiles.feed_of_path("source_file").alias("feed"),
        logfiles.monitored_account("source_file").alias("account"),
        logfiles.file_hour("source_file").alias("hour"),
    ).where(F.col("feed").isNotNull() & F.col("account").isNotNull() & F.col("hour").isNotNull()).distinct()
    spans = hours.groupBy("feed", "account").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    expected = spans.select(
        "feed", "account",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"),
    )
    missing = expected.join(hours, ["feed", "account", "hour"], "left_anti")
    return missing.select("feed", "account", F.col("hour").alias("missing_hour"))


def ingest_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from request to ingest, per feed and UTC event day.

    Lags are summed as exact microseconds and divided once, so the mean
    does not depend on the order of partial sums.
    """
    logs = LogInputs(spark, data_dir).logs_with_feed()
    rows = logs.select("feed", ids.event_time("time").alias("t"), "processing_time").where(F.col("t").isNotNull())
    lag_us = F.unix_micros("processing_time") - F.unix_micros("t")
    micros = F.lit(1_000_000.0)
    return rows.groupBy("feed", F.to_date("t").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.min(lag_us) / micros).alias("min_lag_seconds"),
        (F.sum(lag_us) / F.count(lag_us) / micros).alias("avg_lag_seconds"),
        (F.max(lag_us) / micros).alias("max_lag_seconds"),
    )


FIELD_CHECKS = ("undecoded", "bad_time", "bad_status", "no_uri", "wrong_category", "no_cluster_id")


def log_field_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each named field check, per feed, in one pass over the logs.

    A feed without rows has zero counts.
    """
    logs = LogInputs(spark, data_dir).logs_with_feed()
    status = ids.integer_or_null(F.col("statusCode"))
    expected_category = F.when(F.col("feed") == "read", "StorageRead").otherwise("StorageWrite")
    agent = ids.is_cluster_agent(F.col("properties.userAgentHeader"))
    checks = {
        "undecoded": access.all_null_log_row(),
        "bad_time": ids.event_time("time").isNull(),
        "bad_status": ~F.coalesce(status.between(100, 599), F.lit(False)),
        "no_uri": F.coalesce(F.col("uri") == "", F.lit(True)),
        "wrong_category": ~F.coalesce(F.col("category") == expected_category, F.lit(False)),
        "no_cluster_id": agent & ~ids.has_cluster_id(F.col("properties.clientRequestId")),
    }
    counts = logs.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()],
    )
    feeds = spark.createDataFrame([("read",), ("write",)], "feed string")
    counts = feeds.join(counts, "feed", "left").fillna(0)
    stacked = ", ".join(f"'{name}', `{name}`" for name in FIELD_CHECKS)
    return counts.select(
        "feed", F.expr(f"stack({len(FIELD_CHECKS)}, {stacked}) AS (check, n_failed)"), "n_rows"
    ).select("feed", "check", "n_rows", F.col("n_failed").cast("bigint").alias("n_failed"))


def hourly_operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and errors per feed, UTC hour and operation."""
    logs = LogInputs(spark, data_dir).logs_with_feed()
    rows = logs.select(
        "feed", F.date_trunc("hour", ids.event_time("time")).alias("hour"), "operationName",
        ids.integer_or_null(F.col("statusCode")).alias("status"),
    ).where(F.col("hour").isNotNull())
    return rows.groupBy("feed", "hour", "operationName").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("status") >= 400, 1)).alias("n_errors"),
    )


def request_errors_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed requests per table location, operation and status code."""
    logs = LogInputs(spark, data_dir).logs_with_feed()
    status = ids.integer_or_null(F.col("statusCode"))
    rows = logs.where(status >= 400).select(
        paths.uri_account("uri").alias("storage_account"),
        paths.uri_container("uri").alias("storage_container"),
        paths.uri_table_path("uri").alias("table_path"),
        "operationName",
        status.try_cast("int").alias("statusCode"),
        F.nullif(ids.cluster_id_by_pattern(F.col("properties.clientRequestId")), F.lit("")).alias("cluster"),
    )
    return rows.groupBy("storage_account", "storage_container", "table_path", "operationName", "statusCode").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.countDistinct("cluster").alias("n_clusters"),
    )


def operation_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank p50, p95, p99 and max of server latency per feed and operation.

    Values are first counted per distinct latency, so the ordered window
    that accumulates ranks holds one row per distinct value of a group, not
    one per request: a hot operation does not land in one task.
    """
    logs = LogInputs(spark, data_dir).logs_with_feed()
    values = logs.select(
        "feed", "operationName", ids.integer_or_null(F.col("properties.serverLatencyMs")).alias("v")
    ).where(F.col("v").isNotNull())
    counted = values.groupBy("feed", "operationName", "v").agg(F.count(F.lit(1)).alias("c"))
    group = Window.partitionBy("feed", "operationName")
    ranked = counted.select(
        "*",
        F.sum("c").over(group.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("c").over(group).alias("n"),
    )

    def nearest_rank(pct: int):
        return F.min(F.when(F.col("cum") * 100 >= F.col("n") * pct, F.col("v")))

    return ranked.groupBy("feed", "operationName").agg(
        F.max("n").alias("n"),
        nearest_rank(50).alias("p50"),
        nearest_rank(95).alias("p95"),
        nearest_rank(99).alias("p99"),
        F.max("v").alias("max_latency"),
    )


def non_cluster_client_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic from copy tools, SDKs and explorers, by client and location."""
    logs = LogInputs(spark, data_dir).logs_with_feed()
    ua = F.col("properties.userAgentHeader")
    rows = logs.where(~ids.is_cluster_agent(ua) & ~access.all_null_log_row()).select(
        "feed",
        ids.client_name(ua).alias("client"),
        paths.uri_account("uri").alias("storage_account"),
        paths.uri_container("uri").alias("storage_container"),
        "uri",
        ids.event_time("time").alias("t"),
    )
    return rows.groupBy("feed", "client", "storage_account", "storage_container").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.countDistinct("uri").alias("n_uris"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )


PRINCIPALS_SCHEMA = "struct<authorization: array<struct<principals: array<struct<id: string>>>>>"


def principal_table_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads and writes per security principal and table location, from the logged identity."""
    logs = LogInputs(spark, data_dir).logs_with_feed()
    identity = F.from_json(F.col("identity"), PRINCIPALS_SCHEMA)
    ids_array = F.array_distinct(
        F.filter(F.flatten(F.transform(identity["authorization"], lambda a: F.coalesce(a["principals"]["id"], F.array().cast("array<string>")))), lambda x: x.isNotNull())
    )
    rows = logs.where(paths.uri_has_table_marker("uri")).select(
        "feed",
        paths.uri_account("uri").alias("storage_account"),
        paths.uri_container("uri").alias("storage_container"),
        paths.uri_table_path("uri").alias("table_path"),
        ids_array.alias("principals"),
    )
    exploded = rows.select("*", F.explode("principals").alias("principal_id"))
    return exploded.groupBy("principal_id", "storage_account", "storage_container", "table_path").agg(
        F.count(F.when(F.col("feed") == "read", 1)).alias("n_reads"),
        F.count(F.when(F.col("feed") == "write", 1)).alias("n_writes"),
    )


SESSION_GAP_MINUTES = 30


def cluster_activity_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Activity sessions per cluster: runs of requests with no gap over `gap_minutes`.

    Requests are first reduced to fixed buckets `gap_minutes` wide, keeping
    first time, last time and count. Inside a bucket no gap can exceed the
    limit, so sessions only split between buckets, where the gap is the
    next bucket's first time minus the previous bucket's last time. The
    ordered window then holds one row per busy bucket of a cluster, so a
    hot long-lived cluster never puts all its requests in one task.
    """
    logs = LogInputs(spark, data_dir).logs_with_feed()
    rows = logs.select(
        ids.cluster_id_by_pattern(F.col("properties.clientRequestId")).alias("cluster_id"),
        ids.event_time("time").alias("t"),
    ).where((F.col("cluster_id") != "") & F.col("t").isNotNull())
    width = gap_minutes * 60
    buckets = rows.groupBy("cluster_id", F.floor(F.unix_seconds("t") / width).alias("bucket")).agg(
        F.min("t").alias("lo"), F.max("t").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("cluster_id").orderBy("bucket")
    gap = F.unix_micros(F.col("lo")) - F.unix_micros(F.lag("hi").over(w))
    starts = buckets.withColumn(
        "new_session", F.when(gap.isNull() | (gap > gap_minutes * 60 * 1_000_000), 1).otherwise(0)
    )
    sessions = starts.withColumn(
        "session", F.sum("new_session").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return sessions.groupBy("cluster_id", "session").agg(
        F.min("lo").alias("session_start"), F.max("hi").alias("session_end"), F.sum("n").alias("n_requests")
    ).select("cluster_id", "session_start", "session_end", "n_requests")
