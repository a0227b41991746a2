"""Single steps of the pipeline run on their own over the whole input tables.

Each job applies one operator (a scalar parser, a filter, a union, a scan,
a sink, a join) to the full tables of a data directory, so the step can be
inspected, tested and timed in isolation. Scalar parsers are applied to the
distinct input values, since their result depends on the value only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions import identifiers as ids
from tracklake.functions import paths
from tracklake.operators import access, lineage, logfiles, runs, summary
from tracklake.plans.inputs import LogInputs
from tracklake.sources import schemas, tables
from tracklake.streaming import ingest
from tracklake.streaming import jobs as streaming


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return LogInputs(spark, data_dir).logs_with_feed()


def _apply_distinct(values: DataFrame, out: str, fn: Callable[..., Column], *cols: str) -> DataFrame:
    """Distinct input values with the function's result beside them."""
    return values.select(*cols).distinct().select(*cols, fn(*[F.col(c) for c in cols]).alias(out))


# Scans, sources and sinks -------------------------------------------------

def log_schema_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every landed line with the fixed all-string log schema."""
    return logfiles.decoded_lines(LogInputs(spark, data_dir).log_lines())


def log_time_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """y, m, d, h and min of every log row, derived from its event time (UTC)."""
    t = ids.event_time("time")
    return _logs(spark, data_dir).select(
        "feed", "time", *[F.date_format(t, fmt).alias(name) for name, fmt in ingest.HOUR_FIELD_FORMATS.items()]
    )


def log_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the read log table, read as a stream, to a new table path and read it back."""
    LogInputs(spark, data_dir)
    work = tables.new_scratch_dir(spark, "log_table_sink")
    stream = streaming.stream_table(spark, data_dir, tables.READ_LOGS)
    streaming.run_to_completion(ingest.log_table_sink(stream, f"{work}/table", f"{work}/progress"))
    return spark.read.parquet(f"{work}/table")


def register_log_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both log tables in the catalog and scan them by name."""
    LogInputs(spark, data_dir)
    read_name, write_name = ingest.register_log_tables(
        spark, tables.table_path(data_dir, tables.READ_LOGS), tables.table_path(data_dir, tables.WRITE_LOGS)
    )
    with tables.selected_schema(spark, tables.RESULT_DATABASE):
        read_logs, write_logs = (spark.table(name.split(".")[-1]) for name in (read_name, write_name))
    return access.union_logs(read_logs, write_logs, with_feed=True)


def catalog_table_scan(spark: SparkSession, data_dir: str, name: str = tables.JOB_RUNS) -> DataFrame:
    """Register an input table under its name and read it through the catalog."""
    LogInputs(spark, data_dir)
    qualified = tables.register_table(spark, name, tables.table_path(data_dir, name))
    return spark.table(qualified)


def inline_table_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-column relation of table names to restrict summaries to."""
    return LogInputs(spark, data_dir).table_filters().select("col1").where(F.col("col1").isNotNull()).distinct()


# Projections and filters --------------------------------------------------

def add_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded landed lines with the file they were read from and the read time."""
    decoded = log_schema_decode(spark, data_dir)
    return decoded.select(*schemas.LOG_COLUMNS, "source_file", F.current_timestamp().alias("processing_time"))


def nested_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fields selected from nested structs by dotted path (only those leaves are read)."""
    return LogInputs(spark, data_dir).runs().select(
        "job_id", "run_id", "cluster_instance.cluster_id", "state.life_cycle_state", "state.result_state"
    )


def derive_and_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed event fields in front of all original log columns."""
    logs = _logs(spark, data_dir)
    return logs.select(
        ids.event_time("time").alias("event_time"),
        ids.cluster_id_by_prefix(F.col("properties.clientRequestId")).alias("clusterId"),
        paths.uri_account("uri").alias("storage_account"),
        paths.uri_container("uri").alias("storage_container"),
        paths.uri_table_path("uri").alias("table_path"),
        "*",
    )


def typed_log_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both log tables in the documented schema: longs for numbers, nested identity."""
    logs = _logs(spark, data_dir)
    typed = schemas.typed_log_schema()
    props = typed["properties"].dataType
    cols = []
    for field in typed.fields:
        name = field.name
        if name == "identity":
            cols.append(F.from_json(F.col("identity"), field.dataType).alias(name))
        elif name == "properties":
            leaves = [
                (ids.integer_or_null(F.col(f"properties.{p.name}")) if p.name in schemas.LONG_PROPERTY_FIELDS
                 else F.col(f"properties.{p.name}")).alias(p.name)
                for p in props.fields
            ]
            cols.append(F.when(F.col("properties").isNotNull(), F.struct(*leaves)).alias(name))
        elif name in schemas.LONG_FIELDS:
            cols.append(ids.integer_or_null(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return logs.select("feed", *cols)


def filter_since(spark: SparkSession, data_dir: str, since: str = "2023-06-07") -> DataFrame:
    """Log rows at or after the cutoff."""
    return access.filter_since(_logs(spark, data_dir), since)


def filter_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows sent by the cluster runtime's storage client."""
    return access.filter_user_agent(_logs(spark, data_dir))


def filter_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows of the table read and append operations."""
    return access.filter_operations(_logs(spark, data_dir), access.TABLE_OPERATIONS)


def filter_has_cluster_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose request id carries a cluster id."""
    return access.filter_has_cluster_id(_logs(spark, data_dir), strict=True)


def filter_successful_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-run rows that succeeded, all columns."""
    return runs.filter_successful_runs(LogInputs(spark, data_dir).runs())


def filter_resolved_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed cluster events of both feeds, keeping those with a table path."""
    inputs = LogInputs(spark, data_dir)
    logs = access.union_logs(inputs.read_logs(), inputs.write_logs())
    parsed = access.parse_events(access.cluster_requests(logs, access.TABLE_OPERATIONS))
    return access.filter_resolved_path(parsed)


# Joins, unions and limits -------------------------------------------------

def join_access_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table access events with the catalog table their location resolves to."""
    inputs = LogInputs(spark, data_dir)
    events = lineage.with_match_path(inputs.events())
    return lineage.match_catalog(events, inputs.catalog_keys()).select(*access.EVENT_COLUMNS, "table_name")


def union_access_times(spark: SparkSession, data_dir: str, since: str = "2023-06-07") -> DataFrame:
    """Read-feed and write-feed access-time sets, one after the other."""
    inputs = LogInputs(spark, data_dir)
    return summary.union_access_times(
        summary.read_access_times(inputs.read_logs(), since), summary.write_access_times(inputs.write_logs(), since)
    )


def union_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw log tables as one, with a feed column."""
    return _logs(spark, data_dir)


def preview_limit(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first n table access events in a total order (time, then all fields)."""
    events = LogInputs(spark, data_dir).events()
    return events.orderBy(*[F.col(c).asc_nulls_first() for c in access.EVENT_COLUMNS]).limit(n)


# Scalar parsers over distinct inputs ---------------------------------------

def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct log time text with its parsed UTC timestamp."""
    return _apply_distinct(_logs(spark, data_dir), "event_time", ids.event_time, "time")


def cluster_id_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request id with the first cluster id found in it by pattern."""
    rows = _logs(spark, data_dir).select(F.col("properties.clientRequestId").alias("clientRequestId"))
    return _apply_distinct(rows, "clusterId", ids.cluster_id_by_pattern, "clientRequestId")


def cluster_id_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request id with its text before the first '--'."""
    rows = _logs(spark, data_dir).select(F.col("properties.clientRequestId").alias("clientRequestId"))
    return _apply_distinct(rows, "clusterId", ids.cluster_id_by_prefix, "clientRequestId")


def account_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (accountName, objectKey) with the account, falling back to the key."""
    rows = _logs(spark, data_dir).select(
        F.col("properties.accountName").alias("accountName"), F.col("properties.objectKey").alias("objectKey")
    )
    return _apply_distinct(rows, "storageAccountName", paths.account_with_fallback, "accountName", "objectKey")


def container_from_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct objectKey with the container segment it names."""
    rows = _logs(spark, data_dir).select(F.col("properties.objectKey").alias("objectKey"))
    return _apply_distinct(rows, "container", lambda k: paths.object_key_field(k, 3), "objectKey")


def table_uri_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct URI with its prefix up to '/_delta' or '/part-'."""
    return _apply_distinct(_logs(spark, data_dir), "table_path", paths.uri_table_prefix, "uri")


def location_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct catalog Location with its storage account."""
    return _apply_distinct(LogInputs(spark, data_dir).inventory(), "storage_account", paths.location_account, "Location")


def location_container(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct catalog Location with its container."""
    return _apply_distinct(LogInputs(spark, data_dir).inventory(), "storage_container", paths.location_container,
                           "Location")


def location_table_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct catalog Location with its table path."""
    return _apply_distinct(LogInputs(spark, data_dir).inventory(), "table_path", paths.location_table_path, "Location")


def uri_account_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct URI with its account by the pattern-based rule."""
    return _apply_distinct(_logs(spark, data_dir), "storage_account", paths.regex_account, "uri")


def uri_container_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct URI with its container by the pattern-based rule."""
    return _apply_distinct(_logs(spark, data_dir), "storage_container", paths.regex_container, "uri")


def uri_file_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct URI with the file key below its container."""
    return _apply_distinct(_logs(spark, data_dir), "file_key_raw", paths.regex_file_key, "uri")


def uri_table_path_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct URI with its table path by the pattern-based rule."""
    return _apply_distinct(
        _logs(spark, data_dir), "table_path", lambda u: paths.regex_table_path(paths.regex_file_key(u)), "uri"
    )


def uri_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct URI with its storage account (authority up to the first dot)."""
    return _apply_distinct(_logs(spark, data_dir), "storage_account", paths.uri_account, "uri")


def uri_container(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct URI with its container (first path segment)."""
    return _apply_distinct(_logs(spark, data_dir), "storage_container", paths.uri_container, "uri")


def uri_table_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct URI with its table path by the marker rules."""
    return _apply_distinct(_logs(spark, data_dir), "table_path", paths.uri_table_path, "uri")
