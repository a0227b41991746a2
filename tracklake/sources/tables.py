"""Reading the input tables and writing result tables.

Inputs live as Parquet tables, one folder or file per name under a data
directory: the two ingested log tables, the job-run listing, the
metastore inventory and optional table-name filters. Results are written
as new Parquet folders and registered as external tables, so that no
earlier output is ever deleted or rewritten in place.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

READ_LOGS = "storage_reads"
WRITE_LOGS = "storage_writes"
LOG_LINES = "log_lines"
JOB_RUNS = "job_runs"
INVENTORY = "metastore_inventory"
TABLE_FILTERS = "table_filters"

RESULT_DATABASE = "tracklake"


@contextmanager
def selected_schema(spark: SparkSession, schema: str) -> Iterator[None]:
    """Make a schema the current one, so that tables are found by their bare names, and then go back."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(schema)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(before)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table under a data directory."""
    base = data_dir.rstrip("/")
    single_file = f"{base}/{name}.parquet"
    if "://" not in base and not os.path.exists(single_file) and os.path.isdir(f"{base}/{name}"):
        return f"{base}/{name}"
    return single_file


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a named Parquet table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def path_table_scan(spark: SparkSession, path: str, column: str, value, fmt: str = "parquet") -> DataFrame:
    """Read a table by its storage path and keep rows whose column equals a value.

    The equality reaches the file scan as a pushed filter, so row groups
    whose statistics exclude the value are skipped.
    """
    from pyspark.sql import functions as F

    return spark.read.format(fmt).load(path).where(F.col(column) == F.lit(value))


def batch_append(rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append a batch to a table path; existing files are left untouched."""
    rows.write.format(fmt).mode("append").save(path)


def _run_tag() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and stream progress.

    It is the folder the cluster names in spark.checkpoint.dir. Only when
    that is unset and Spark runs in local mode is a local folder chosen.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        import tempfile

        configured = tempfile.mkdtemp(prefix="tracklake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared scratch root."""
    return f"{scratch_root(spark).rstrip('/')}/{label}-{_run_tag()}"


def results_root(spark: SparkSession) -> str:
    """Folder for result tables: the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + f"/{RESULT_DATABASE}"


def write_result_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    database: str = RESULT_DATABASE,
) -> DataFrame:
    """Write a result as a new folder and point the catalog table `name` at it.

    Each run writes its own folder, so readers of an earlier version keep
    working and nothing is deleted. Returns a scan of the written table.
    """
    location = f"{results_root(spark)}/{database}/{name}/{_run_tag()}"
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    return spark.table(register_table(spark, name, location, fmt, database))


def register_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                   database: str = RESULT_DATABASE) -> str:
    """Create the database if needed and point an external table at a location.

    An existing table is re-pointed in one catalog change (its schema is
    kept, so a new version must have the same columns); no files are
    removed either way. Partitions are looked up again each time.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING {fmt} LOCATION '{location}'")
    if any(column.isPartition for column in spark.catalog.listColumns(f"{database}.{name}")):
        spark.catalog.recoverPartitions(f"{database}.{name}")
    spark.catalog.refreshTable(f"{database}.{name}")
    return f"{database}.{name}"
