"""Filters over the access logs and the table-access event stream.

All operators are DataFrame -> DataFrame and work on batch and streaming
frames alike. They are narrow (no shuffle): a scan, filters that reach
the Parquet reader where the column is stored as is, and projections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions import identifiers as ids
from tracklake.functions import paths
from tracklake.sources.schemas import LOG_COLUMNS

# Operations that the lineage counts as reading and as writing a table.
READ_OPERATIONS = ("ReadFile",)
WRITE_OPERATIONS = ("AppendFile",)
TABLE_OPERATIONS = READ_OPERATIONS + WRITE_OPERATIONS

EVENT_COLUMNS = (
    "time", "category", "operationName", "clusterId", "uri",
    "storage_account", "storage_container", "table_path",
)

READ_FEED = "read"
WRITE_FEED = "write"


def filter_since(logs: DataFrame, since: str, time_col: str = "time") -> DataFrame:
    """Keep events at or after a cutoff; events with no parsable time are dropped.

    When the table stores the parsed time as `event_time` (an ingest
    option), the comparison uses it and reaches the Parquet reader.
    """
    cutoff = F.lit(since).cast("timestamp")
    if "event_time" in logs.columns:
        return logs.where(F.col("event_time") >= cutoff)
    return logs.where(ids.event_time(time_col) >= cutoff)


def filter_user_agent(logs: DataFrame, token: str = ids.CLUSTER_AGENT_TOKEN) -> DataFrame:
    """Keep requests whose user agent contains the token in any case."""
    return logs.where(ids.is_cluster_agent(F.col("properties.userAgentHeader"), token))


def filter_operations(logs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named operations, case-sensitive; pushed to the scan as IN."""
    return logs.where(F.col("operationName").isin(list(names)))


def filter_has_cluster_id(logs: DataFrame, strict: bool = True) -> DataFrame:
    """Keep requests that carry a cluster id (see identifiers.has_cluster_id)."""
    return logs.where(ids.has_cluster_id(F.col("properties.clientRequestId"), strict))


def filter_resolved_path(events: DataFrame) -> DataFrame:
    """Drop events whose table path is NULL; '' survives."""
    return events.where(F.col("table_path").isNotNull())


def union_logs(read_logs: DataFrame, write_logs: DataFrame, with_feed: bool = False) -> DataFrame:
    """UNION ALL of the two log tables by column name.

    with_feed adds a `feed` column ('read' or 'write') telling the sides apart.
    """
    if with_feed:
        read_logs = read_logs.withColumn("feed", F.lit(READ_FEED))
        write_logs = write_logs.withColumn("feed", F.lit(WRITE_FEED))
    return read_logs.unionByName(write_logs, allowMissingColumns=True)


def parse_events(rows: DataFrame, cluster_rule: str = "prefix") -> DataFrame:
    """Log rows to event columns, splitting each URI into authority and path once.

    The split is its own projection: its outputs feed many expressions, so
    the optimizer keeps it separate and the regex runs once per row.
    """
    rid = F.col("properties.clientRequestId")
    cluster = ids.cluster_id_by_prefix(rid) if cluster_rule == "prefix" else ids.cluster_id_by_pattern(rid)
    split = rows.select(
        ids.event_time("time").alias("time"),
        "category",
        "operationName",
        cluster.alias("clusterId"),
        "uri",
        paths.uri_authority("uri").alias("_authority"),
        paths.uri_path("uri").alias("_path"),
    )
    return split.select(
        "time", "category", "operationName", "clusterId", "uri",
        F.split_part(F.col("_authority"), F.lit("."), F.lit(1)).alias("storage_account"),
        F.split_part(F.col("_path"), F.lit("/"), F.lit(2)).alias("storage_container"),
        paths.path_table_dirs(F.col("_path")).alias("table_path"),
    )


def cluster_requests(logs: DataFrame, operations: Sequence[str] | None, strict: bool = True) -> DataFrame:
    """Requests made by the cluster runtime that carry a cluster id.

    Cheapest tests first: the operation set (also pushed to the Parquet
    reader), then the user agent, then the cluster-id regex.
    """
    out = filter_operations(logs, operations) if operations is not None else logs
    return filter_has_cluster_id(filter_user_agent(out), strict)


def log_access_events(logs: DataFrame, operations: Sequence[str] = TABLE_OPERATIONS, strict: bool = True) -> DataFrame:
    """Cluster read and append events of a log table that resolve to a table path.

    One row per qualifying log row, repeats kept. Column pruning and the
    operation filter reach the scan. Rows without a table path are dropped by
    one regex test on the URI before any parsing, so the parsers run only on
    rows that are kept.
    """
    return parse_events(cluster_requests(logs, operations, strict).where(paths.uri_has_table_marker("uri")))


def table_access_events(
    read_logs: DataFrame,
    write_logs: DataFrame,
    operations: Sequence[str] = TABLE_OPERATIONS,
    strict: bool = True,
) -> DataFrame:
    """The access events of both feeds (see log_access_events)."""
    return log_access_events(union_logs(read_logs, write_logs), operations, strict)


def parsed_read_preview(read_logs: DataFrame, n: int = 100, strict: bool = True) -> DataFrame:
    """Up to n parsed cluster ReadFile events; NULL table paths stay visible."""
    return parse_events(cluster_requests(read_logs, READ_OPERATIONS, strict)).limit(n)


def regex_read_preview(read_logs: DataFrame, n: int = 100, strict: bool = True) -> DataFrame:
    """Up to n cluster ReadFile events parsed by the pattern-based variant."""
    rows = cluster_requests(read_logs, READ_OPERATIONS, strict)
    file_key = paths.regex_file_key("uri")
    out = rows.select(
        ids.event_time("time").alias("time"),
        "category",
        "operationName",
        ids.cluster_id_by_prefix(F.col("properties.clientRequestId")).alias("clusterId"),
        "uri",
        paths.regex_account("uri").alias("storage_account"),
        paths.regex_container("uri").alias("storage_container"),
        file_key.alias("file_key_raw"),
        paths.regex_table_path(file_key).alias("table_path"),
        F.col("properties.objectKey").alias("objectKey"),
    )
    return out.limit(n)


def cluster_id_check(read_logs: DataFrame, since: str = "2023-01-01") -> DataFrame:
    """Request id and the cluster id found in it, for cluster reads since a cutoff."""
    rows = filter_user_agent(filter_since(read_logs, since))
    rid = F.col("properties.clientRequestId")
    return rows.select(rid.alias("clientRequestId"), ids.cluster_id_by_pattern(rid).alias("clusterId"))


def uri_location_parts(read_logs: DataFrame, write_logs: DataFrame) -> DataFrame:
    """Every distinct logged URI with its account, container and table path.

    The distinct runs before parsing, so each URI is parsed once.
    """
    uris = union_logs(read_logs.select("uri"), write_logs.select("uri"))
    return (
        uris.where(F.col("uri").isNotNull())
        .distinct()
        .select(
            "uri",
            paths.uri_account("uri").alias("storage_account"),
            paths.uri_container("uri").alias("storage_container"),
            paths.uri_table_path("uri").alias("table_path"),
        )
    )


def all_null_log_row(prefix: str = "") -> Column:
    """True when all 22 log columns of a row are NULL (an undecodable line)."""
    return F.greatest(*[F.col(prefix + c).isNotNull().cast("int") for c in LOG_COLUMNS]) == 0
