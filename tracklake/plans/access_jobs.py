"""Jobs over the raw access logs: cluster-id checks, access summaries,
parsed previews and URI parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions import identifiers as ids
from tracklake.functions import paths
from tracklake.functions.sql_functions import register_uri_functions
from tracklake.operators import access, summary
from tracklake.plans.inputs import LogInputs


def cluster_id_check(spark: SparkSession, data_dir: str, since: str = "2023-01-01") -> DataFrame:
    """Request id and pattern-matched cluster id of cluster reads since a cutoff."""
    return access.cluster_id_check(LogInputs(spark, data_dir).read_logs(), since)


def access_summary(spark: SparkSession, data_dir: str, since: str = "2023-06-07") -> DataFrame:
    """Sorted access times per account, container, cluster, operation and URI, per feed."""
    inputs = LogInputs(spark, data_dir)
    return summary.access_summary(inputs.read_logs(), inputs.write_logs(), since)


def read_access_times(spark: SparkSession, data_dir: str, since: str = "2023-06-07") -> DataFrame:
    """Access-time sets of cluster ReadFile requests of the read feed."""
    return summary.read_access_times(LogInputs(spark, data_dir).read_logs(), since)


def write_access_times(spark: SparkSession, data_dir: str, since: str = "2023-06-07") -> DataFrame:
    """Access-time sets of cluster requests of the write feed, all operations."""
    return summary.write_access_times(LogInputs(spark, data_dir).write_logs(), since)


def filtered_access_summary(spark: SparkSession, data_dir: str, since: str = "2023-06-07") -> DataFrame:
    """Access summary restricted to URIs containing a listed table name."""
    inputs = LogInputs(spark, data_dir)
    full = summary.access_summary(inputs.read_logs(), inputs.write_logs(), since)
    return summary.filtered_access_summary(full, inputs.table_filters())


def parsed_read_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Up to n parsed cluster ReadFile events, unresolved paths included."""
    return access.parsed_read_preview(LogInputs(spark, data_dir).read_logs(), n)


def regex_read_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Up to n cluster ReadFile events parsed with the pattern-based rules."""
    return access.regex_read_preview(LogInputs(spark, data_dir).read_logs(), n)


def uri_location_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct logged URI parsed into account, container and table path."""
    inputs = LogInputs(spark, data_dir)
    return access.uri_location_parts(inputs.read_logs(), inputs.write_logs())


def sql_uri_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the URI parsers as SQL functions and parse every distinct URI in SQL."""
    inputs = LogInputs(spark, data_dir)
    register_uri_functions(spark)
    inputs.read_logs().select("uri").createOrReplaceTempView("tracklake_read_uris")
    inputs.write_logs().select("uri").createOrReplaceTempView("tracklake_write_uris")
    return spark.sql(
        """
        SELECT uri,
               parse_storage_account(uri) AS storage_account,
               parse_storage_container(uri) AS storage_container,
               parse_table_path(uri) AS table_path
        FROM (SELECT DISTINCT uri
              FROM (SELECT uri FROM tracklake_read_uris UNION ALL SELECT uri FROM tracklake_write_uris)
              WHERE uri IS NOT NULL)
        """
    )


def cluster_id_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pattern rule and the prefix rule for cluster ids disagree, with counts."""
    logs = LogInputs(spark, data_dir).logs_with_feed()
    rid = F.col("properties.clientRequestId")
    rows = access.filter_user_agent(logs).where(rid.isNotNull()).select(
        "feed",
        ids.cluster_id_by_pattern(rid).alias("pattern_id"),
        ids.cluster_id_by_prefix(rid).alias("prefix_id"),
    )
    return (
        rows.where(F.col("pattern_id") != F.col("prefix_id"))
        .groupBy("feed", "pattern_id", "prefix_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def table_path_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker-rule table path against the access summary's prefix rule, per URI."""
    parts = uri_location_parts(spark, data_dir)
    prefix = paths.uri_table_prefix("uri")
    prefix_path = F.when(prefix != "", paths.strip_scheme_authority_container(prefix))
    out = parts.select("uri", F.col("table_path").alias("marker_path"), prefix_path.alias("prefix_path"))
    agree = F.col("marker_path").eqNullSafe(F.col("prefix_path"))
    return out.withColumn("agree", agree)
