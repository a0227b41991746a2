"""Shared inputs of the jobs: the tables under one data directory and the
derived frames most jobs start from (events, catalog keys, job clusters).

The frames are lazy. The only work done while a plan is built is the
bounded row count that decides whether a dimension is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators import access, catalog, history, lineage, runs
from tracklake.sources import tables


def use_utc(spark: SparkSession) -> None:
    """Event days and hours are UTC; pin the session time zone to match."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


class LogInputs:
    """The input tables of one deployment, read from `data_dir`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    def read_logs(self) -> DataFrame:
        return self.table(tables.READ_LOGS)

    def write_logs(self) -> DataFrame:
        return self.table(tables.WRITE_LOGS)

    def log_lines(self) -> DataFrame:
        return self.table(tables.LOG_LINES)

    def runs(self) -> DataFrame:
        return self.table(tables.JOB_RUNS)

    def inventory(self) -> DataFrame:
        return self.table(tables.INVENTORY)

    def table_filters(self) -> DataFrame:
        return self.table(tables.TABLE_FILTERS)

    def logs_with_feed(self) -> DataFrame:
        return access.union_logs(self.read_logs(), self.write_logs(), with_feed=True)

    def events(self) -> DataFrame:
        return access.table_access_events(self.read_logs(), self.write_logs())

    def history(self) -> DataFrame:
        """Daily access history of all log rows."""
        return history.daily_history(self.events())

    def catalog_keys(self) -> DataFrame:
        return catalog.catalog_match_keys(self.inventory())

    def job_clusters(self) -> DataFrame:
        return runs.job_clusters(self.runs())

    def lineage(self) -> DataFrame:
        return lineage.job_table_lineage(self.events(), self.job_clusters(), self.catalog_keys())


@dataclass(frozen=True)
class TableNames:
    """Names of the input tables in one schema of the catalog."""

    schema: str
    read_logs: str = tables.READ_LOGS
    write_logs: str = tables.WRITE_LOGS
    runs: str = tables.JOB_RUNS
    inventory: str = tables.INVENTORY
    history: str = "access_history"


class CatalogInputs(LogInputs):
    """The input tables of one deployment, read from the catalog by name."""

    def __init__(self, spark: SparkSession, names: TableNames):
        use_utc(spark)
        self.spark = spark
        self.names = {tables.READ_LOGS: names.read_logs, tables.WRITE_LOGS: names.write_logs,
                      tables.JOB_RUNS: names.runs, tables.INVENTORY: names.inventory}
        self.schema = names.schema
        self.history_table = f"{names.schema}.{names.history}"

    def table(self, name: str) -> DataFrame:
        with tables.selected_schema(self.spark, self.schema):
            return self.spark.table(self.names.get(name, name))

    def history(self) -> DataFrame:
        """The stored access history."""
        return history.read_history(self.spark, self.history_table)
