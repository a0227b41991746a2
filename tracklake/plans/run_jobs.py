"""Jobs over the job-run listing, and run reports that look at the events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import runs
from tracklake.plans.inputs import LogInputs
from tracklake.sources import tables


def successful_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Details of every successful run."""
    return runs.successful_runs(LogInputs(spark, data_dir).runs())


def job_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job_id, cluster_id) of successful runs, one row per run (duplicates kept)."""
    return runs.job_clusters(LogInputs(spark, data_dir).runs(), distinct=False)


def runs_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run, finished listing preferred; written as table `runs_latest_state`."""
    latest = runs.runs_latest_state(LogInputs(spark, data_dir).runs())
    return tables.write_result_table(spark, latest, "runs_latest_state")


def job_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: runs, successes, failures, clusters, mean duration, first and last start."""
    return runs.job_run_summary(runs.runs_latest_state(LogInputs(spark, data_dir).runs()))


def orphan_successful_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful runs whose cluster left no table access event."""
    inputs = LogInputs(spark, data_dir)
    latest = runs.runs_latest_state(inputs.runs()).where(F.col("result_state") == runs.SUCCESS)
    seen = inputs.events().select(F.col("clusterId").alias("cluster_id")).where(F.col("cluster_id").isNotNull()).distinct()
    return latest.join(seen, "cluster_id", "left_anti").select("run_id", "job_id", "cluster_id", "start_time")


def shared_cluster_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters used by successful runs of two or more jobs, with their event count."""
    inputs = LogInputs(spark, data_dir)
    ok = runs.filter_successful_runs(inputs.runs()).select(
        "job_id", "run_id", F.col("cluster_instance.cluster_id").alias("cluster_id")
    ).where(F.col("cluster_id").isNotNull())
    shared = ok.groupBy("cluster_id").agg(
        F.countDistinct("job_id").alias("n_jobs"),
        F.array_sort(F.collect_set("job_id")).alias("job_ids"),
        F.countDistinct("run_id").alias("n_runs"),
    ).where(F.col("n_jobs") >= 2)
    counts = inputs.events().groupBy(F.col("clusterId").alias("cluster_id")).agg(F.count(F.lit(1)).alias("n_events"))
    return shared.join(counts, "cluster_id", "left").select(
        "cluster_id", "n_jobs", "job_ids", "n_runs", F.coalesce("n_events", F.lit(0)).alias("n_events")
    )


def unattributed_cluster_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters with table access events but no successful run: lost to lineage."""
    inputs = LogInputs(spark, data_dir)
    all_runs = inputs.runs().select(
        F.col("cluster_instance.cluster_id").alias("cluster_id"),
        (F.col("state.result_state") == runs.SUCCESS).alias("ok"),
    ).where(F.col("cluster_id").isNotNull())
    per_cluster = all_runs.groupBy("cluster_id").agg(
        F.max(F.coalesce("ok", F.lit(False))).alias("any_success"),
        F.max(~F.coalesce("ok", F.lit(False))).alias("any_other"),
    )
    events = inputs.events()
    stats = events.where(F.col("clusterId").isNotNull()).groupBy("clusterId").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("storage_account", "storage_container", "table_path").alias("n_locations"),
        F.min("time").alias("first_access"),
        F.max("time").alias("last_access"),
    )
    joined = stats.join(per_cluster, stats["clusterId"] == per_cluster["cluster_id"], "left")
    return joined.where(~F.coalesce(F.col("any_success"), F.lit(False))).select(
        "clusterId", "n_events", "n_locations", "first_access", "last_access",
        F.coalesce(F.col("any_other"), F.lit(False)).alias("in_other_runs"),
    )
