"""Job-run listing: successful runs, job clusters and deduplicated run state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"
FAILED_STATES = ("FAILED", "TIMEDOUT", "CANCELED")
TERMINAL_LIFE_CYCLE_STATES = ("TERMINATED", "INTERNAL_ERROR", "SKIPPED")


def filter_successful_runs(runs: DataFrame) -> DataFrame:
    """Runs whose state.result_state is exactly SUCCESS; NULL state is dropped."""
    return runs.where(F.col("state.result_state") == F.lit(SUCCESS))


def successful_runs(runs: DataFrame) -> DataFrame:
    """Details of successful runs, nested fields flattened."""
    return filter_successful_runs(runs).select(
        "job_id",
        F.col("cluster_instance.cluster_id").alias("cluster_id"),
        "start_time",
        "run_name",
        "run_id",
        F.col("state.result_state").alias("result_state"),
        "creator_user_name",
        "task",
        "trigger",
        "format",
        "workspace",
    )


def job_clusters(runs: DataFrame, distinct: bool = True) -> DataFrame:
    """(job_id, cluster_id) of successful runs.

    distinct=False gives one row per run, with a NULL cluster_id for runs
    without a cluster. distinct=True keeps each pair with a cluster once, so that two runs of one job on one
    cluster do not double an access when events are attributed to jobs.
    """
    out = filter_successful_runs(runs).select(
        "job_id", F.col("cluster_instance.cluster_id").alias("cluster_id")
    )
    return out.where(F.col("cluster_id").isNotNull()).distinct() if distinct else out


def notebook_clusters(runs: DataFrame) -> DataFrame:
    """Clusters of each notebook's successful runs: workspace, notebook_path, cluster_id and the runs' job_ids.

    The notebook is read from the run's task, JSON text. Runs without a
    notebook path there, or with an invalid task, are left out.
    """
    path = F.try_variant_get(F.try_parse_json("task"), "$.notebook_task.notebook_path", "variant")
    named = filter_successful_runs(runs).where(F.schema_of_variant(path) == "STRING").select(
        "workspace", F.variant_get(path, "$", "string").alias("notebook_path"),
        F.col("cluster_instance.cluster_id").alias("cluster_id"), "job_id")
    return named.where((F.col("notebook_path") != "") & F.col("cluster_id").isNotNull()).groupBy(
        "workspace", "notebook_path", "cluster_id").agg(F.collect_set("job_id").alias("job_ids"))


def runs_with_window(runs: DataFrame, states: tuple[str, ...] = (SUCCESS,)) -> DataFrame:
    """Distinct runs in the given result states with a cluster and both times.

    Times become timestamps (epoch milliseconds, UTC) for range matching.
    """
    return (
        runs.where(F.col("state.result_state").isin(list(states)))
        .select(
            "run_id",
            "job_id",
            F.col("cluster_instance.cluster_id").alias("cluster_id"),
            F.col("state.result_state").alias("result_state"),
            F.timestamp_millis(F.col("start_time")).alias("run_start"),
            F.timestamp_millis(F.col("end_time")).alias("run_end"),
        )
        .where(
            F.col("cluster_id").isNotNull()
            & F.col("run_start").isNotNull()
            & F.col("run_end").isNotNull()
        )
        .distinct()
    )


def runs_latest_state(runs: DataFrame) -> DataFrame:
    """One row per run_id, preferring the finished listing over stale copies.

    Terminal life-cycle states win, then the latest end_time; remaining ties
    go to the latest start, then the least job and cluster id, so reruns
    pick the same row. A window over run_id is enough: one run has a
    handful of listings, never a hot key.
    """
    terminal = F.col("state.life_cycle_state").isin(list(TERMINAL_LIFE_CYCLE_STATES))
    w = Window.partitionBy("run_id")
    ranked = runs.select(
        "*",
        F.row_number().over(
            w.orderBy(
                F.when(terminal, 1).otherwise(0).desc(),
                F.col("end_time").desc_nulls_last(),
                F.col("start_time").desc_nulls_last(),
                F.col("job_id").asc_nulls_last(),
                F.col("cluster_instance.cluster_id").asc_nulls_last(),
            )
        ).alias("_rank"),
        F.count(F.lit(1)).over(w).alias("n_listings"),
    )
    return ranked.where(F.col("_rank") == 1).select(
        "run_id",
        "job_id",
        F.col("cluster_instance.cluster_id").alias("cluster_id"),
        F.col("state.life_cycle_state").alias("life_cycle_state"),
        F.col("state.result_state").alias("result_state"),
        "start_time",
        "end_time",
        "run_name",
        "n_listings",
    )


def job_run_summary(latest_runs: DataFrame) -> DataFrame:
    """Per job: run counts by outcome, clusters, mean duration and start range.

    The mean is an exact integer sum of milliseconds divided once, so it
    does not depend on the order in which partial sums are combined.
    """
    has_both = F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    return latest_runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(F.col("result_state") == SUCCESS, 1)).alias("n_success"),
        F.count(F.when(F.col("result_state").isin(list(FAILED_STATES)), 1)).alias("n_failed"),
        F.countDistinct("cluster_id").alias("n_clusters"),
        (
            F.sum(F.when(has_both, F.col("end_time") - F.col("start_time")))
            / F.count(F.when(has_both, 1))
            / F.lit(1000.0)
        ).alias("avg_duration_seconds"),
        F.timestamp_millis(F.min("start_time")).alias("first_start"),
        F.timestamp_millis(F.max("start_time")).alias("last_start"),
    )
