"""Jobs on existing catalog tables, found by schema and table name."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.operators import history
from tracklake.operators.logfiles import feed_of_path, line_problem
from tracklake.plans.inputs import CatalogInputs, TableNames
from tracklake.sources import tables
from tracklake.streaming import ingest


def add_landed_files(names: TableNames, lines: DataFrame) -> None:
    """Append landed files (source_file, line) to the log table of their feed, unless it has them."""
    spark = lines.sparkSession
    with tables.selected_schema(spark, names.schema):
        for feed, table in _log_tables(names):
            ingest.append_new_files(lines.where(feed_of_path("source_file") == F.lit(feed)), table)


RECORD_KEY = ("source_file", "time", "correlationId", "operationName", "uri")


def _missing_records(lines: DataFrame, held: DataFrame) -> DataFrame:
    """Log rows of landed records beyond the copies that a log table holds of each."""
    files = lines.select("source_file").distinct()
    copies = held.join(files, "source_file", "left_semi").groupBy(*RECORD_KEY).agg(F.count("*").alias("held"))
    copies = copies.select("held", *[F.col(c).alias(f"_{c}") for c in RECORD_KEY])
    copy = F.row_number().over(Window.partitionBy(*RECORD_KEY).orderBy("processing_time"))
    rows = ingest.log_rows(lines.where(line_problem("line").isNull())).withColumn("copy", copy)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RECORD_KEY]
    return rows.join(copies, same, "left").where(F.col("copy") > F.coalesce("held", F.lit(0))).select(*held.columns)


def catch_up_grown_files(spark: SparkSession, names: TableNames, lines: DataFrame) -> DataFrame:
    """Add the records that landed files hold and their feed's log table lacks, and report them per file.

    Hourly files can grow after they were ingested. Records are equal if they
    agree in RECORD_KEY; of one that a file holds more often than the table,
    the missing copies are added. Malformed lines are no records. Returns
    source_file, feed, n_records, n_added and is_new (the table did not have
    the file before).
    """
    inputs = CatalogInputs(spark, names)
    reports = []
    for feed, table in _log_tables(names):
        held, landed = inputs.table(table), lines.where(feed_of_path("source_file") == F.lit(feed))
        known = held.select("source_file").distinct().withColumn("known", F.lit(True))
        files = landed.groupBy("source_file").agg(F.count_if(line_problem("line").isNull()).alias("n_records"))
        # Stored before the table grows: both the report and the append read them.
        work = tables.new_scratch_dir(spark, f"grown-{feed}")
        _missing_records(landed, held).write.parquet(f"{work}/missing")
        files.join(known, "source_file", "left").write.parquet(f"{work}/files")
        missing = spark.read.schema(held.schema).parquet(f"{work}/missing")
        with tables.selected_schema(spark, names.schema):
            missing.write.insertInto(table)
        added = missing.groupBy("source_file").agg(F.count("*").alias("n_added"))
        reports.append(spark.read.parquet(f"{work}/files").join(added, "source_file", "left").select(
            "source_file", F.lit(feed).alias("feed"), "n_records", F.coalesce("n_added", F.lit(0)).alias("n_added"),
            F.col("known").isNull().alias("is_new")))
    return reports[0].unionByName(reports[1])


def refresh_lineage(spark: SparkSession, names: TableNames, lines: DataFrame) -> DataFrame:
    """Bring the log tables up to date with landed files, then derive job-to-table lineage.

    All four inputs are read by name; the lineage is written as table
    `job_table_lineage` of the same schema. A run that stopped half-way can
    be repeated: files that are in a log table are not added again.
    """
    inputs = CatalogInputs(spark, names)
    add_landed_files(names, lines)
    return tables.write_result_table(spark, inputs.lineage(), "job_table_lineage", database=names.schema)


def _log_tables(names: TableNames) -> tuple[tuple[str, str], ...]:
    return ("read", names.read_logs), ("write", names.write_logs)


def update_history(spark: SparkSession, names: TableNames, until: datetime | None = None) -> DataFrame:
    """Add log rows ingested before `until` (all if None) to the stored access history, and return it."""
    inputs = CatalogInputs(spark, names)
    for feed, table in _log_tables(names):
        history.add_to_history(inputs.history_table, feed, inputs.table(table), until)
    return inputs.history()


def expire_logs(spark: SparkSession, names: TableNames, expiry: datetime) -> None:
    """Remove log rows ingested before `expiry` from the log tables, as far as the history has them.

    The rows that stay are written to a new folder, to which the table then
    points. The old files are left to the storage's own retention rules.
    """
    inputs = CatalogInputs(spark, names)
    for feed, table in _log_tables(names):
        kept = history.not_in_history(inputs.history_table, feed, inputs.table(table), expiry)
        partitions = [c.name for c in spark.catalog.listColumns(f"{names.schema}.{table}") if c.isPartition]
        tables.write_result_table(spark, kept, table, partitions, database=names.schema)
