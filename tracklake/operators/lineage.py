"""Job-to-table lineage: the join chain run -> cluster -> access -> catalog table.

Logs dwarf every other input, so events are first reduced to one row per
(cluster, location, direction) with a partial (map-side) aggregation. That
removes the skew of hot clusters and hot tables before any shuffle, and the
joins that follow work on a small fraction of the log volume:

* the catalog keys are broadcast after a bounded size check;
* the job clusters are joined on the cluster id, a plain equi-join that
  Spark may broadcast or sort-merge depending on measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions import identifiers as ids
from tracklake.functions import paths
from tracklake.operators.access import READ_OPERATIONS, WRITE_OPERATIONS
from tracklake.operators.joins import broadcast_if_small
from tracklake.sources.schemas import LOG_COLUMNS

LOCATION_KEYS = ("storage_account", "storage_container", "match_path")
LINEAGE_COLUMNS = ("job_id", "table_name", "access", "n_events", "first_access", "last_access")


def access_direction(
    read_ops: Sequence[str] = READ_OPERATIONS, write_ops: Sequence[str] = WRITE_OPERATIONS
) -> Column:
    """READ for read operations, WRITE for write operations, else NULL."""
    op = F.col("operationName")
    return F.when(op.isin(list(read_ops)), "READ").when(op.isin(list(write_ops)), "WRITE")


def with_match_path(events: DataFrame) -> DataFrame:
    """Add the event side of the location key (decoded, no trailing '/')."""
    return events.withColumn("match_path", paths.event_match_path("table_path"))


def match_catalog(events: DataFrame, catalog_keys: DataFrame, how: str = "inner") -> DataFrame:
    """Join events to catalog tables on (account, container, path).

    `events` needs storage_account, storage_container and match_path.
    how='left_anti' lists the events that no catalog table covers.

    The keys are compared null-safe. Catalog keys are never NULL, so the
    result is that of a plain equi-join, but the optimizer then infers no
    "key is not NULL" filters on the event side, which would re-evaluate
    the URI parsers inside the scan filter.
    """
    keys = broadcast_if_small(catalog_keys).select(
        "table_name", *[F.col(k).alias(f"_cat_{k}") for k in LOCATION_KEYS]
    )
    cond = [events[k].eqNullSafe(keys[f"_cat_{k}"]) for k in LOCATION_KEYS]
    joined = events.join(keys, cond, how)
    if how == "left_anti":
        return joined
    return joined.drop(*[f"_cat_{k}" for k in LOCATION_KEYS])


def attribute_to_jobs(events: DataFrame, clusters: DataFrame, how: str = "inner") -> DataFrame:
    """Join events to the jobs whose successful runs used their cluster.

    `clusters` holds distinct (job_id, cluster_id) pairs, so an event gets
    one row per job, whatever the number of runs on that cluster. The pairs
    are broadcast when a bounded count shows them small, so events are not
    shuffled by cluster (a hot shared cluster would land in one partition);
    otherwise the join is a shuffle join whose skewed partitions adaptive
    execution splits.
    """
    pairs = broadcast_if_small(clusters)
    return events.join(pairs, events["clusterId"] == pairs["cluster_id"], how).drop("cluster_id")


def attribute_once(events: DataFrame, clusters: DataFrame) -> DataFrame:
    """All events, once for each job of their cluster, or once with job_id NULL.

    counted is true on exactly one of an event's rows, so that events and
    jobs can be counted in one pass.
    """
    first = F.min("job_id").over(Window.partitionBy("cluster_id"))
    pairs = clusters.withColumn("_first", F.col("job_id").eqNullSafe(first)).withColumnRenamed("cluster_id", "clusterId")
    return events.join(broadcast_if_small(pairs), "clusterId", "left").withColumn(
        "counted", F.coalesce("_first", F.lit(True))).drop("_first")


def event_groups(events: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Reduce events to one row per (cluster, logged location, direction, extra keys).

    Counts, first and last times are all decomposable, so Spark combines
    them map-side and shuffles one row per key and partition. The match
    path (decoded, no trailing '/') is computed per group, not per event;
    two logged spellings of one path stay two groups, which the joins and
    sums that follow treat as one location.
    """
    keyed = events.withColumn("access", access_direction())
    grouped = keyed.groupBy(
        "clusterId", "storage_account", "storage_container", "table_path", "access", *extra_keys
    ).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("time").alias("first_access"),
        F.max("time").alias("last_access"),
    )
    return with_match_path(grouped).drop("table_path")


def rollup_lineage(matched: DataFrame, keys: Sequence[str] = ("job_id", "table_name", "access")) -> DataFrame:
    """Sum event groups to the lineage grain."""
    return matched.groupBy(*keys).agg(
        F.sum("n_events").alias("n_events"),
        F.min("first_access").alias("first_access"),
        F.max("last_access").alias("last_access"),
    )


def job_table_lineage(events: DataFrame, clusters: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """One row per (job, table, direction) with event count and first/last access.

    Each event counts once per (job, table): the catalog keys and job
    clusters are distinct, and the grouped rows partition the events.
    """
    return lineage_of_groups(event_groups(events), clusters, catalog_keys)


def lineage_of_groups(groups: DataFrame, clusters: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """The lineage of events that are already counted per cluster, location and direction.

    groups has match_path, as from event_groups, or with_match_path on a
    stored daily history.
    """
    matched = match_catalog(groups, catalog_keys)
    return rollup_lineage(attribute_to_jobs(matched, clusters)).select(*LINEAGE_COLUMNS)


def lineage_coverage(logs: DataFrame, clusters: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """How far the log rows get on their way into the lineage, per feed and storage account.

    logs are both log tables with their feed. Each row counts for the first
    step that it does not pass, or for 'in_lineage'. Rows are counted per
    cluster and location first, so that the joins see few of them.
    """
    request = F.col("properties.clientRequestId")
    none = F.lit(True)
    for column in LOG_COLUMNS:
        none = none & F.col(column).isNull()

    def fails(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    dropped = (
        F.when(none, "undecodable")
        .when(fails(ids.is_cluster_agent(F.col("properties.userAgentHeader"))), "other_client")
        .when(fails(access_direction().isNotNull()), "other_operation")
        .when(fails(ids.has_cluster_id(request)), "no_cluster_id")
        .when(~paths.uri_has_table_marker("uri"), "no_table_path"))
    rows = logs.select("feed", "uri", paths.uri_account("uri").alias("storage_account"), request.alias("_request"), dropped.alias("dropped"))
    event = F.col("dropped").isNull()
    groups = rows.groupBy(
        "feed", "storage_account", "dropped", F.when(event, ids.cluster_id_by_prefix("_request")).alias("clusterId"),
        F.when(event, paths.uri_container("uri")).alias("storage_container"),
        F.when(event, paths.uri_table_path("uri")).alias("table_path")).agg(F.count("*").alias("n_rows"))
    with_jobs = groups.join(clusters.select(F.col("cluster_id").alias("clusterId")).distinct().withColumn("_job", F.lit(True)), "clusterId", "left")
    locations = catalog_keys.select(*LOCATION_KEYS).distinct().withColumn("_table", F.lit(True))
    outcome = F.coalesce("dropped", F.when(F.col("_job").isNull(), "no_job"), F.when(F.col("_table").isNull(), "no_table"), F.lit("in_lineage"))
    located = with_match_path(with_jobs).join(locations, list(LOCATION_KEYS), "left")
    return located.groupBy("feed", "storage_account", outcome.alias("outcome")).agg(F.sum("n_rows").alias("n_rows"))


def merge_lineage(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two lineage tables by key: counts add, first/last widen."""
    return (
        stored.select(*LINEAGE_COLUMNS)
        .unionByName(new.select(*LINEAGE_COLUMNS))
        .groupBy("job_id", "table_name", "access")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.min("first_access").alias("first_access"),
            F.max("last_access").alias("last_access"),
        )
        .select(*LINEAGE_COLUMNS)
    )


def uncataloged_table_paths(events: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Locations of events that no catalog table covers, as logged (not decoded).

    Coverage depends on the logged location only, so events are summarized
    per location first and only the summaries are matched.
    """
    per_location = events.groupBy("storage_account", "storage_container", "table_path").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("clusterId").alias("n_clusters"),
        F.min("time").alias("first_access"),
        F.max("time").alias("last_access"),
    )
    uncovered = match_catalog(with_match_path(per_location), catalog_keys, "left_anti")
    return uncovered.drop("match_path")


def run_intervals(windows: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """When each run key was active on each cluster: overlapping run windows joined into one.

    The intervals of a key and cluster are disjoint, so that a time lies in
    one of them at most.
    """
    order = Window.partitionBy(*run_keys, "cluster_id").orderBy("run_start", "run_end")
    before = F.max("run_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before.isNull() | (F.col("run_start") > before), 1).otherwise(0)
    numbered = windows.where(F.col("run_end") >= F.col("run_start")).withColumn("_begins", begins).withColumn(
        "_interval", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*run_keys, "cluster_id", "_interval").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end")).drop("_interval")


def run_window_events(events: DataFrame, catalog_keys: DataFrame, windows: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Events on catalog tables, each once per run key that was active on its cluster at its time.

    Events are matched to the catalog first, which needs no shuffle. The
    range join on (cluster, start <= time <= end) is then an equi-join on
    cluster and hour plus the exact test: each interval is repeated for the
    hours it overlaps, so that a hot shared cluster only meets the runs
    active in the same hour.
    """
    located = with_match_path(events.where(F.col("time").isNotNull()).withColumn("access", access_direction()))
    matched = match_catalog(located, catalog_keys).select(
        "clusterId", "table_name", "access", "time", F.date_trunc("hour", "time").alias("_hour"))
    hours = F.sequence(F.date_trunc("hour", "run_start"), F.date_trunc("hour", "run_end"), F.expr("INTERVAL 1 HOUR"))
    active = run_intervals(windows, run_keys).withColumn("_hour", F.explode(hours)).withColumnRenamed("cluster_id", "clusterId")
    joined = matched.join(active, ["clusterId", "_hour"]).where(F.col("time").between(F.col("run_start"), F.col("run_end")))
    return joined.select(*run_keys, "table_name", "access", "time", F.lit(1).cast("long").alias("n_events"),
                         F.col("time").alias("first_access"), F.col("time").alias("last_access"))


LINEAGE_KEYS = ("job_id", "table_name", "access")
DEFAULT_KEY_BUCKETS = 16


def key_bucket(n_buckets: int = DEFAULT_KEY_BUCKETS) -> Column:
    """Stable bucket of a lineage key, used as the stored table's partition."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in LINEAGE_KEYS]), F.lit(n_buckets)).cast("int")


def write_keyed_lineage(lineage: DataFrame, path: str, n_buckets: int = DEFAULT_KEY_BUCKETS) -> None:
    """Store lineage partitioned by key bucket, so later merges rewrite only touched buckets."""
    lineage.select(*LINEAGE_COLUMNS).withColumn("bucket", key_bucket(n_buckets)).write.mode(
        "errorifexists"
    ).partitionBy("bucket").parquet(path)


def upsert_lineage(spark, path: str, new: DataFrame, n_buckets: int = DEFAULT_KEY_BUCKETS) -> None:
    """Merge new lineage rows into the stored table at `path` by key, in place.

    Only buckets that hold a new key are read (partition pruning), merged
    (counts add, first/last widen) and overwritten (dynamic partition
    overwrite); every other bucket's files stay as they are. The merged
    buckets are checkpointed first, so the overwrite never reads the files
    it replaces.
    """
    from tracklake.operators.graph import checkpointed

    keyed_new = checkpointed(new.select(*LINEAGE_COLUMNS).withColumn("bucket", key_bucket(n_buckets)))
    touched = [r["bucket"] for r in keyed_new.select("bucket").distinct().collect()]
    if not touched:
        return
    stored = spark.read.parquet(path).where(F.col("bucket").isin(touched))
    merged = merge_lineage(stored, keyed_new).withColumn("bucket", key_bucket(n_buckets))
    merged = checkpointed(merged)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )
