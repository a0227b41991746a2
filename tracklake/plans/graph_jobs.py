"""Dependency reports over the lineage: table and job edges, migration
waves, cycles, connected groups and transitive upstream tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import graph
from tracklake.plans.inputs import LogInputs


def _lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage computed once and checkpointed: both sides of a join and every graph round reuse it."""
    return graph.checkpointed(LogInputs(spark, data_dir).lineage())


def table_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table A feeds table B when a job reads A and writes B."""
    return graph.table_dependencies(_lineage(spark, data_dir))


def job_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job A feeds job B when A writes a catalog table that B reads."""
    return graph.job_dependencies(_lineage(spark, data_dir))


def migration_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the length of its longest upstream job chain; NULL on or below a cycle."""
    lineage = _lineage(spark, data_dir)
    return graph.longest_path_waves(
        lineage.select("job_id"), graph.job_dependencies(lineage), "job_id", "upstream_job", "downstream_job"
    ).select("job_id", "wave")


def table_migration_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, the length of its longest upstream table chain; NULL on or below a cycle."""
    lineage = _lineage(spark, data_dir)
    return graph.longest_path_waves(
        lineage.select("table_name"), graph.table_dependencies(lineage),
        "table_name", "upstream_table", "downstream_table",
    ).select("table_name", "wave")


def upstream_table_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (table, transitive upstream table) with the fewest job hops between them."""
    deps = graph.table_dependencies(_lineage(spark, data_dir))
    closure = graph.transitive_closure(deps, "upstream_table", "downstream_table")
    return closure.select(F.col("downstream_table").alias("table_name"), "upstream_table", "min_hops")


def job_dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs in dependency cycles, grouped: cycle_id is the least job id of the group."""
    deps = graph.job_dependencies(_lineage(spark, data_dir)).select(
        F.col("upstream_job").alias("src"), F.col("downstream_job").alias("dst")
    )
    nodes = deps.select(F.col("src").alias("node")).unionByName(deps.select(F.col("dst").alias("node")))
    scc = graph.strongly_connected_components(nodes, deps)
    return scc.select(
        F.col("node").alias("job_id"), F.col("component").alias("cycle_id"), F.col("size").alias("cycle_size")
    )


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent migration groups: jobs linked through any shared table."""
    lineage = _lineage(spark, data_dir)
    labels = graph.connected_components(lineage, "job_id", "table_name")
    jobs = labels.select(F.col("node").alias("job_id"), F.col("label").alias("group_id"))
    n_jobs = jobs.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_jobs"))
    n_tables = (
        lineage.select("job_id", "table_name").join(jobs, "job_id")
        .groupBy("group_id").agg(F.countDistinct("table_name").alias("n_tables"))
    )
    return jobs.join(n_jobs, "group_id").join(n_tables, "group_id").select("job_id", "group_id", "n_jobs", "n_tables")


def multi_writer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tables written by two or more jobs."""
    writes = LogInputs(spark, data_dir).lineage().where(F.col("access") == "WRITE")
    return (
        writes.groupBy("table_name")
        .agg(
            F.countDistinct("job_id").alias("n_writer_jobs"),
            F.array_sort(F.collect_set("job_id")).alias("writer_jobs"),
            F.sum("n_events").alias("n_events"),
        )
        .where(F.col("n_writer_jobs") >= 2)
    )


def job_fan_in_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: tables read and written, jobs upstream and downstream."""
    lineage = _lineage(spark, data_dir)
    tables_io = lineage.groupBy("job_id").agg(
        F.countDistinct(F.when(F.col("access") == "READ", F.col("table_name"))).alias("n_tables_read"),
        F.countDistinct(F.when(F.col("access") == "WRITE", F.col("table_name"))).alias("n_tables_written"),
    )
    deps = graph.job_dependencies(lineage)
    ups = deps.groupBy(F.col("downstream_job").alias("job_id")).agg(F.countDistinct("upstream_job").alias("n_up"))
    downs = deps.groupBy(F.col("upstream_job").alias("job_id")).agg(F.countDistinct("downstream_job").alias("n_down"))
    return tables_io.join(ups, "job_id", "left").join(downs, "job_id", "left").select(
        "job_id", "n_tables_read", "n_tables_written",
        F.coalesce("n_up", F.lit(0)).alias("n_upstream_jobs"),
        F.coalesce("n_down", F.lit(0)).alias("n_downstream_jobs"),
    )


def job_migration_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per job with what its migration is scheduled by: its wave, the
    cycle group it must move with (NULL if none), the tables it reads and
    writes, and how many jobs feed it or depend on it."""
    lineage = _lineage(spark, data_dir)
    deps = graph.job_dependencies(lineage)
    waves = graph.longest_path_waves(lineage.select("job_id"), deps, "job_id", "upstream_job", "downstream_job")
    edges = deps.select(F.col("upstream_job").alias("src"), F.col("downstream_job").alias("dst"))
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    cycles = graph.strongly_connected_components(nodes, edges).select(
        F.col("node").alias("job_id"), F.col("component").alias("cycle_id"), F.col("size").alias("cycle_size")
    )
    tables_io = lineage.groupBy("job_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("access") == "READ", F.col("table_name")))).alias("tables_read"),
        F.array_sort(F.collect_set(F.when(F.col("access") == "WRITE", F.col("table_name")))).alias("tables_written"),
    )
    ups = deps.groupBy(F.col("downstream_job").alias("job_id")).agg(F.count(F.lit(1)).alias("n_up"))
    downs = deps.groupBy(F.col("upstream_job").alias("job_id")).agg(F.count(F.lit(1)).alias("n_down"))
    return (
        waves.join(cycles, "job_id", "left")
        .join(tables_io, "job_id")
        .join(ups, "job_id", "left")
        .join(downs, "job_id", "left")
        .select(
            "job_id", "wave", "cycle_id", "cycle_size", "tables_read", "tables_written",
            F.coalesce("n_up", F.lit(0)).alias("n_upstream_jobs"),
            F.coalesce("n_down", F.lit(0)).alias("n_downstream_jobs"),
        )
    )
