"""Access summary: the set of access times per account, container, cluster,
operation and URI, per feed, with the URI's table prefix.

The location columns are derived before grouping and are grouping keys,
so the summary can carry them; the cluster id appears once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions import identifiers as ids
from tracklake.functions import paths
from tracklake.operators import access
from tracklake.operators.joins import contains_join

SUMMARY_KEYS = ("storageAccountName", "container", "category", "operationName", "clusterId", "uri")
SUMMARY_COLUMNS = (
    "storageAccountName", "container", "clusterId", "table_path",
    "category", "operationName", "uri", "accessTimes",
)


def access_times(logs: DataFrame, since: str, operations: Sequence[str] | None) -> DataFrame:
    """Distinct, ascending access times per summary key for one feed.

    collect_set is combined map-side, so repeated deliveries and repeated
    reads collapse before the shuffle.
    """
    rows = access.filter_user_agent(access.filter_since(logs, since))
    if operations is not None:
        rows = access.filter_operations(rows, operations)
    keyed = rows.select(
        paths.account_with_fallback(F.col("properties.accountName"), F.col("properties.objectKey")).alias(
            "storageAccountName"
        ),
        paths.object_key_field(F.col("properties.objectKey"), 3).alias("container"),
        "category",
        "operationName",
        ids.cluster_id_by_pattern(F.col("properties.clientRequestId")).alias("clusterId"),
        "uri",
        ids.event_time("time").alias("ts"),
    )
    return keyed.groupBy(*SUMMARY_KEYS).agg(F.array_sort(F.collect_set("ts")).alias("accessTimes"))


def read_access_times(read_logs: DataFrame, since: str = "2023-06-07") -> DataFrame:
    """Cluster ReadFile accesses of the read feed."""
    return access_times(read_logs, since, access.READ_OPERATIONS)


def write_access_times(write_logs: DataFrame, since: str = "2023-06-07") -> DataFrame:
    """Cluster accesses of the write feed, all operations."""
    return access_times(write_logs, since, None)


def union_access_times(reads: DataFrame, writes: DataFrame) -> DataFrame:
    """UNION ALL of both feeds' summaries; the feeds are not merged."""
    return reads.unionByName(writes)


def access_summary(read_logs: DataFrame, write_logs: DataFrame, since: str = "2023-06-07") -> DataFrame:
    summary = union_access_times(read_access_times(read_logs, since), write_access_times(write_logs, since))
    return summary.select(
        "storageAccountName",
        "container",
        "clusterId",
        paths.uri_table_prefix("uri").alias("table_path"),
        "category",
        "operationName",
        "uri",
        "accessTimes",
    )


def filtered_access_summary(summary: DataFrame, table_filters: DataFrame, name_col: str = "col1") -> DataFrame:
    """Summary rows whose URI contains a listed name literally, one row per name."""
    return contains_join(summary, "uri", table_filters, name_col).select(*SUMMARY_COLUMNS, name_col)
