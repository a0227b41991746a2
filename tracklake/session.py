"""Spark settings for running the jobs on large log volumes.

The jobs are plain DataFrame plans, so the settings that matter are the
ones that size partitions and let adaptive execution re-plan at run time:

* input splits of 256 MB keep scan tasks few but memory-safe;
* adaptive execution coalesces small shuffle partitions towards 256 MB,
  splits skewed join partitions (a hot shared cluster or a hot table) and
  turns sort-merge joins into broadcast joins once a side is measured small;
* the initial shuffle partition count is a multiple of the cores, and AQE
  shrinks it where the data is small;
* the session time zone is UTC, since event days and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_settings(total_cores: int) -> dict[str, str]:
    """Settings for a cluster with `total_cores` executor cores."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.shuffle.partitions": str(max(8, 4 * total_cores)),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_settings(spark: SparkSession, total_cores: int | None = None) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    cores = total_cores or spark.sparkContext.defaultParallelism
    for key, value in recommended_settings(cores).items():
        if key == "spark.sql.streaming.stateStore.providerClass":
            continue
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str, total_cores: int | None = None) -> SparkSession:
    """A session with the recommended settings (state store included).

    An already running session is returned as it is: its owner chose its
    settings.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if total_cores:
        for key, value in recommended_settings(total_cores).items():
            builder = builder.config(key, value)
        return builder.getOrCreate()
    return apply_settings(builder.getOrCreate())
