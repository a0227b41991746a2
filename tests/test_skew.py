"""Jobs whose plans guard against hot keys, on a copy of the logs where one
cluster issues more than a third of all rows (the copy is built here by
repeating that cluster's rows with shifted times)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_helpers import assert_same_rows, data_dir, duck_for
from tracklake.plans import access_jobs, lineage_jobs, log_jobs, table_jobs
from tracklake.plans import reference_sql as R
from tracklake.plans.inputs import LogInputs

SKEW_CASES = {
    "job_table_lineage": (lineage_jobs.job_table_lineage, R.JOB_TABLE_LINEAGE_SQL),
    "run_window_lineage": (lineage_jobs.run_window_lineage, R.RUN_WINDOW_LINEAGE_SQL),
    "cluster_activity_sessions": (log_jobs.cluster_activity_sessions, R.CLUSTER_ACTIVITY_SESSIONS_SQL),
    "operation_latency_percentiles": (log_jobs.operation_latency_percentiles, R.OPERATION_LATENCY_PERCENTILES_SQL),
    "access_summary": (access_jobs.access_summary, R.ACCESS_SUMMARY_SQL),
    "table_access_stats": (table_jobs.table_access_stats, R.TABLE_ACCESS_STATS_SQL),
    "uncataloged_table_paths": (lineage_jobs.uncataloged_table_paths, R.UNCATALOGED_TABLE_PATHS_SQL),
}


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    src = data_dir("sf0.01")
    out = str(tmp_path_factory.mktemp("skewed"))
    inputs = LogInputs(spark, src)
    hot = (
        inputs.events().groupBy("clusterId").count().orderBy(F.desc("count"), "clusterId").first()["clusterId"]
    )
    for name in ("storage_reads", "storage_writes"):
        logs = inputs.table(name)
        is_hot = F.coalesce(F.col("properties.clientRequestId").startswith(hot), F.lit(False))
        copies = [logs]
        for k in range(1, 9):
            shifted = F.date_format(
                F.col("time").try_cast("timestamp") + F.expr(f"INTERVAL {7 * k} MINUTES"),
                "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'0Z'",
            )
            copies.append(logs.where(is_hot).withColumn("time", shifted))
        skewed = copies[0]
        for c in copies[1:]:
            skewed = skewed.unionByName(c)
        skewed.coalesce(1).write.parquet(os.path.join(out, f"{name}.parquet"))
    for name in ("job_runs", "metastore_inventory", "table_filters", "log_lines"):
        inputs.table(name).write.parquet(os.path.join(out, f"{name}.parquet"))
    reads = spark.read.parquet(os.path.join(out, "storage_reads.parquet"))
    share = reads.where(F.col("properties.clientRequestId").startswith(hot)).count() / reads.count()
    assert share > 1 / 3
    return out


@pytest.mark.parametrize("name", sorted(SKEW_CASES))
def test_jobs_on_hot_cluster_copy(spark, skewed_dir, name):
    job, sql = SKEW_CASES[name]
    assert_same_rows(job(spark, skewed_dir), duck_for(skewed_dir), sql)


def test_lineage_without_broadcasts(spark, monkeypatch):
    """Dimensions above the broadcast bound take the shuffle-join path; same result."""
    import contextlib
    import io

    from tracklake.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    auto = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        d = data_dir("sf0.01")
        result = LogInputs(spark, d).lineage()
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            result.explain()
        assert "BroadcastHashJoin" not in buf.getvalue() and "SortMergeJoin" in buf.getvalue()
        assert_same_rows(result, duck_for(d), R.JOB_TABLE_LINEAGE_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", auto)
        if adaptive is None:
            spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        else:
            spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", adaptive)
