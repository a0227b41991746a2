"""Jobs on named catalog tables: refreshed lineage, and the access history that outlives the logs."""

from __future__ import annotations

import itertools
from datetime import datetime, timezone

import pytest

from table_helpers import assert_same_rows, data_dir, duck_for, rows_of_spark
from tracklake.operators import lineage
from tracklake.plans import named_tables, table_jobs
from tracklake.plans import reference_sql as R
from tracklake.plans.inputs import CatalogInputs, LogInputs, TableNames

_numbers = itertools.count()


def _tables(spark, scale, **names):
    """The inputs as catalog tables of a new schema; the log tables are copies that can change."""
    names = TableNames(f"lake_{next(_numbers)}", **names)
    inputs = LogInputs(spark, data_dir(scale))
    spark.sql(f"CREATE DATABASE {names.schema}")
    for name, rows in ((names.read_logs, inputs.read_logs()), (names.write_logs, inputs.write_logs()),
                       (names.runs, inputs.runs()), (names.inventory, inputs.inventory())):
        rows.write.saveAsTable(f"{names.schema}.{name}")
    return names, inputs.log_lines()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_adds_each_landed_file_once(spark, scale):
    names, lines = _tables(spark, scale, read_logs="reads", write_logs="writes", runs="runs", inventory="inventory")
    before = spark.catalog.currentDatabase()
    for _ in range(2):
        refreshed = named_tables.refresh_lineage(spark, names, lines)
        assert_same_rows(refreshed, duck_for(data_dir(scale)), R.REFRESHED_LINEAGE_SQL)
        assert spark.table(f"{names.schema}.job_table_lineage").count() == refreshed.count()
    assert spark.catalog.currentDatabase() == before


def test_refresh_without_landed_files(spark):
    names, lines = _tables(spark, "sf0.01")
    assert_same_rows(named_tables.refresh_lineage(spark, names, lines.limit(0)), duck_for(data_dir()), R.JOB_TABLE_LINEAGE_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_grown_files_are_caught_up(spark, scale):
    names, lines = _tables(spark, scale)
    duck = duck_for(data_dir(scale))
    assert_same_rows(named_tables.catch_up_grown_files(spark, names, lines), duck, R.GROWN_LOG_FILES_SQL)
    again = named_tables.catch_up_grown_files(spark, names, lines)
    assert again.where("n_added > 0 or (is_new and n_records > 0)").count() == 0


def test_copies_missing_from_a_grown_file_are_added(spark):
    names, lines = _tables(spark, "sf0.01")
    record = lines.where("line like '{%' and source_file like '%storageread%'").first()
    # Made up: the same record three times in one file, and in between a cut-off line.
    grown = spark.createDataFrame([("insights-logs-storageread/x", t) for t in (record.line, record.line[:40], record.line, record.line)], "source_file string, line string")
    first = named_tables.catch_up_grown_files(spark, names, grown.where("line like '%}'").limit(1)).collect()
    assert [tuple(r)[1:] for r in first] == [("read", 1, 1, True)]
    assert [tuple(r)[1:] for r in named_tables.catch_up_grown_files(spark, names, grown).collect()] == [("read", 3, 2, False)]


@pytest.mark.parametrize("scale, expiry", [("sf0.01", (2026, 3, 16)), ("odd", (2026, 3, 9, 7)), ("sf0.01", (2020, 1, 1)), ("sf0.01", (2030, 1, 1))])
def test_history_keeps_what_expires_from_the_logs(spark, scale, expiry):
    expiry = datetime(*expiry, tzinfo=timezone.utc)
    names, _ = _tables(spark, scale)
    duck = duck_for(data_dir(scale))
    for _ in range(2):
        named_tables.update_history(spark, names, expiry)
        named_tables.expire_logs(spark, names, expiry)
        history = named_tables.update_history(spark, names)
        assert_same_rows(history, duck, R.ACCESS_HISTORY_SQL)
    inputs = CatalogInputs(spark, names)
    left = inputs.table("storage_reads")
    assert left.count() == LogInputs(spark, data_dir(scale)).read_logs().where(f"processing_time >= '{expiry:%Y-%m-%d %H:%M:%S}'").count()
    # Reports need the history only, not the logs.
    groups = lineage.with_match_path(inputs.history())
    assert_same_rows(lineage.lineage_of_groups(groups, inputs.job_clusters(), inputs.catalog_keys()), duck, R.JOB_TABLE_LINEAGE_SQL)
    assert_same_rows(table_jobs.access_stats(inputs), duck, R.TABLE_ACCESS_STATS_SQL)
    assert_same_rows(table_jobs.daily_activity(inputs), duck, R.DAILY_TABLE_ACTIVITY_SQL)


def test_rows_leave_the_logs_only_once_they_are_in_the_history(spark):
    names, _ = _tables(spark, "sf0.01")
    named_tables.update_history(spark, names, datetime(2026, 3, 9, tzinfo=timezone.utc))
    before = sorted(rows_of_spark(CatalogInputs(spark, names).read_logs().where("processing_time >= '2026-03-09'")), key=str)
    named_tables.expire_logs(spark, names, datetime(2026, 3, 20, tzinfo=timezone.utc))
    assert sorted(rows_of_spark(CatalogInputs(spark, names).read_logs()), key=str) == before
