"""Jobs that answer "which tables does each job read and write?" and the
reports built on that lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import access, catalog, lineage, runs
from tracklake.plans.inputs import LogInputs
from tracklake.sources import tables


def table_access_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ReadFile/AppendFile events of both feeds that resolve to a table path."""
    return LogInputs(spark, data_dir).events()


def job_table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-to-table lineage, written as the result table `job_table_lineage`."""
    result = LogInputs(spark, data_dir).lineage()
    return tables.write_result_table(spark, result, "job_table_lineage")


def job_table_lineage_any_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-to-table lineage that also reads catalog Locations in other storage
    URL forms (wasbs or abfs, blob endpoint), so such tables get their edges."""
    inputs = LogInputs(spark, data_dir)
    keys = catalog.catalog_match_keys(inputs.inventory(), any_form=True)
    return lineage.job_table_lineage(inputs.events(), inputs.job_clusters(), keys)


def job_attributed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table access event once per job whose successful runs used its cluster."""
    inputs = LogInputs(spark, data_dir)
    events = inputs.events()
    attributed = lineage.attribute_to_jobs(events, inputs.job_clusters())
    return attributed.select("job_id", *access.EVENT_COLUMNS)


def uncataloged_table_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accessed table locations that no catalog table covers."""
    inputs = LogInputs(spark, data_dir)
    return lineage.uncataloged_table_paths(inputs.events(), inputs.catalog_keys())


def run_window_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage crediting an access only to jobs with a run active on the cluster then."""
    inputs = LogInputs(spark, data_dir)
    windows = runs.runs_with_window(inputs.runs())
    matched = lineage.run_window_events(inputs.events(), inputs.catalog_keys(), windows, ["job_id"])
    return lineage.rollup_lineage(matched).select(*lineage.LINEAGE_COLUMNS)


def notebook_table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which notebooks read or write which catalog tables, and in which jobs.

    An event counts once for a notebook, however many of its runs used the cluster.
    """
    inputs = LogInputs(spark, data_dir)
    matched = lineage.match_catalog(lineage.event_groups(inputs.events()), inputs.catalog_keys())
    used = lineage.attribute_to_jobs(matched, runs.notebook_clusters(inputs.runs()))
    return used.groupBy("workspace", "notebook_path", "table_name", "access").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("job_ids")))).alias("job_ids"),
        F.sum("n_events").alias("n_events"), F.max("last_access").alias("last_access"))


def lineage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many log rows reach the lineage, and at which step the others drop out."""
    inputs = LogInputs(spark, data_dir)
    return lineage.lineage_coverage(inputs.logs_with_feed(), inputs.job_clusters(), inputs.catalog_keys())


def _run_attributes(windows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per run: the least value of each column among its listings."""
    return windows.groupBy("run_id").agg(*[F.min(c).alias(c) for c in columns])


def run_table_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful run, the catalog tables it read and wrote while active.

    Each event counts once per run, however often the run is listed; a run
    listed under several job ids reports the least one.
    """
    inputs = LogInputs(spark, data_dir)
    windows = runs.runs_with_window(inputs.runs())
    matched = lineage.run_window_events(inputs.events(), inputs.catalog_keys(), windows, ["run_id"])
    per_run = lineage.rollup_lineage(matched, ["run_id", "table_name", "access"])
    return per_run.join(_run_attributes(windows, ["job_id"]), "run_id").select(
        "run_id", "job_id", "table_name", "access", "n_events", "first_access", "last_access"
    )


def failed_run_table_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tables appended to by runs that failed, timed out or were canceled."""
    inputs = LogInputs(spark, data_dir)
    windows = runs.runs_with_window(inputs.runs(), runs.FAILED_STATES)
    appends = inputs.events().where(F.col("operationName").isin(list(access.WRITE_OPERATIONS)))
    matched = lineage.run_window_events(appends, inputs.catalog_keys(), windows, ["run_id"])
    per_run = matched.groupBy("run_id", "table_name").agg(
        F.sum("n_events").alias("n_appends"), F.max("time").alias("last_append")
    )
    return per_run.join(_run_attributes(windows, ["job_id", "result_state"]), "run_id").select(
        "run_id", "table_name", "job_id", "result_state", "n_appends", "last_append"
    )


UPSERT_CUT = "2026-03-16T00:00:00Z"


def lineage_incremental_upsert(spark: SparkSession, data_dir: str, cut: str = UPSERT_CUT) -> DataFrame:
    """Keep a stored lineage table current by merging the lineage of newly ingested rows.

    The stored table starts as the lineage of rows ingested before `cut`;
    the lineage of rows ingested at or after `cut` is then merged into it by
    key. Only those newer rows are scanned for the update (the ingest time
    filter reaches the Parquet scan).
    """
    inputs = LogInputs(spark, data_dir)
    since = F.lit(cut).cast("timestamp")
    clusters, keys = inputs.job_clusters(), inputs.catalog_keys()

    def lineage_of(condition) -> DataFrame:
        events = access.table_access_events(inputs.read_logs().where(condition), inputs.write_logs().where(condition))
        return lineage.job_table_lineage(events, clusters, keys)

    path = tables.new_scratch_dir(spark, "lineage_incremental_upsert") + "/lineage"
    lineage.write_keyed_lineage(lineage_of(F.col("processing_time") < since), path)
    lineage.upsert_lineage(spark, path, lineage_of(F.col("processing_time") >= since))
    return spark.table(tables.register_table(spark, "job_table_lineage_incremental", path)).select(*lineage.LINEAGE_COLUMNS)


def job_access_signature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely job for each cluster that belongs to no successful run.

    Signatures (events per location and job) are learned from events of
    known job clusters; each event of an unknown cluster votes for the job
    that touched its location most, and the cluster gets the majority job.
    Returns clusterId, job_id (NULL if no event hit a known location),
    n_events, n_votes and confidence (n_votes / n_events).
    """
    from tracklake.operators import signatures

    inputs = LogInputs(spark, data_dir)
    events = inputs.events()
    clusters = inputs.job_clusters()
    known = lineage.attribute_to_jobs(events, clusters)
    unknown = events.join(clusters.select(F.col("cluster_id").alias("clusterId")).distinct(), "clusterId", "left_anti")
    top = signatures.top_job_per_location(signatures.location_job_counts(known))
    return signatures.assign_clusters(unknown, top)
