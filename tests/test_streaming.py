"""Ingest of real JSON files and streaming jobs across restarts."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from table_helpers import assert_same_rows, data_dir, duck_for, rows_of_spark
from tracklake.operators import access
from tracklake.plans import reference_sql as R
from tracklake.plans import streaming_jobs
from tracklake.plans.inputs import LogInputs
from tracklake.sources import tables
from tracklake.sources.schemas import LOG_COLUMNS, PROPERTY_FIELDS, ingested_log_schema
from tracklake.streaming import ingest, jobs

# A made-up access-log record in the shape the storage service writes.
RECORD = {
    "time": "2024-01-02T03:04:05.1234567Z",
    "category": "StorageRead",
    "operationName": "ReadFile",
    "statusCode": 200,
    "durationMs": 12,
    "uri": "https://acct.dfs.core.windows.net/c/db/t/part-0.parquet?timeout=90",
    "identity": {"type": "OAuth", "authorization": [{"principals": [{"id": "p1"}]}]},
    "properties": {"clientRequestId": "0102-030405-abc12345--1", "userAgentHeader": "x Databricks/1"},
}


def _write(path, lines, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, encoding="utf-8") as fh:
        for line in lines:
            fh.write(line + "\n")


def test_ingest_runs_take_each_file_once(spark, tmp_path):
    root = tmp_path / "landing"
    hour_dir = root / "y=2024" / "m=01" / "d=02" / "h=03" / "m=00"
    first = str(hour_dir / "PT1H.json")
    _write(first, [json.dumps(RECORD), '{"time": "2024-01-02T03:'])
    feed = ingest.FeedPaths(str(root), str(tmp_path / "table"), str(tmp_path / "progress"))

    def run():
        jobs.run_to_completion(ingest.ingest_feed(spark, feed))
        return spark.read.parquet(feed.table_path)

    first_table = run()
    assert first_table.schema.simpleString() == ingested_log_schema().simpleString()
    rows = first_table.collect()
    assert len(rows) == 2
    good = [r for r in rows if r.time is not None][0]
    broken = [r for r in rows if r.time is None][0]
    assert good.statusCode == "200" and json.loads(good.identity)["type"] == "OAuth"
    assert (good.y, good.m, good.d, good.h, good["min"]) == ("2024", "01", "02", "03", "04")
    assert good.source_file.endswith("PT1H.json") and good.processing_time is not None
    assert all(broken[c] is None for c in ("category", "uri", "properties"))
    assert run().count() == 2
    _write(first, [json.dumps(RECORD)], mode="a")
    assert run().count() == 2
    _write(str(root / "y=2024" / "m=01" / "d=02" / "h=04" / "m=00" / "PT1H.json"), [json.dumps(RECORD)])
    table = run()
    assert table.count() == 3
    name = ingest.register_log_tables(spark, feed.table_path, feed.table_path)[0]
    spark.catalog.refreshTable(name)
    assert spark.table(name).count() == 3


def _split_copy(spark, src_dir, dst, name, cut):
    """Copy a log table into a folder in two appends (before and after a cut)."""
    df = LogInputs(spark, src_dir).table(name)
    path = str(dst / name)
    df.where(F.col("processing_time") < F.lit(cut).cast("timestamp")).write.parquet(path)
    return df, path


def _append_rest(df, path, cut):
    df.where(~(F.col("processing_time") < F.lit(cut).cast("timestamp"))).write.mode("append").parquet(path)


def test_streaming_lineage_survives_restart(spark, tmp_path):
    src = data_dir("sf0.01")
    cut = "2026-03-16T00:00:00Z"
    inputs = LogInputs(spark, src)
    reads, reads_path = _split_copy(spark, src, tmp_path, "storage_reads", cut)
    writes, writes_path = _split_copy(spark, src, tmp_path, "storage_writes", cut)

    def run():
        return jobs.streaming_job_table_lineage(
            spark,
            jobs.stream_table(spark, str(tmp_path), "storage_reads"),
            jobs.stream_table(spark, str(tmp_path), "storage_writes"),
            inputs.job_clusters(), inputs.catalog_keys(),
            str(tmp_path / "lineage"), str(tmp_path / "progress"),
        )

    run()
    _append_rest(reads, reads_path, cut)
    _append_rest(writes, writes_path, cut)
    result = run()
    assert_same_rows(result, duck_for(src), R.JOB_TABLE_LINEAGE_SQL)
    again = run()
    assert sorted(rows_of_spark(again), key=str) == sorted(rows_of_spark(result), key=str)


def test_streaming_events_and_dedup_emit_each_row_once(spark, tmp_path):
    src = data_dir("sf0.01")
    cut = "2026-03-10T00:00:00Z"
    reads, reads_path = _split_copy(spark, src, tmp_path, "storage_reads", cut)
    writes, writes_path = _split_copy(spark, src, tmp_path, "storage_writes", cut)

    def streams():
        return (jobs.stream_table(spark, str(tmp_path), "storage_reads"),
                jobs.stream_table(spark, str(tmp_path), "storage_writes"))

    jobs.streaming_table_access_events(spark, *streams(), str(tmp_path / "events"), str(tmp_path / "p1"))
    jobs.streaming_record_dedup(spark, *streams(), str(tmp_path / "records"), str(tmp_path / "p2"))
    _append_rest(reads, reads_path, cut)
    _append_rest(writes, writes_path, cut)
    events = jobs.streaming_table_access_events(spark, *streams(), str(tmp_path / "events"), str(tmp_path / "p1"))
    records = jobs.streaming_record_dedup(spark, *streams(), str(tmp_path / "records"), str(tmp_path / "p2"))
    duck = duck_for(src)
    assert_same_rows(events, duck, R.TABLE_ACCESS_EVENTS_SQL)
    assert_same_rows(records, duck, R.STREAMING_RECORD_DEDUP_SQL)


def _formatted_plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_batch_events_plan_stays_in_the_jvm(spark):
    inputs = LogInputs(spark, data_dir("sf0.01"))
    events_plan = _formatted_plan(inputs.events())
    lineage_plan = _formatted_plan(inputs.lineage())
    for plan in (events_plan, lineage_plan):
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    pushed = [line for line in events_plan.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 2 and all("In(operationName, [AppendFile,ReadFile])" in line for line in pushed)
    read_schemas = [line for line in events_plan.splitlines() if line.startswith("ReadSchema")]
    assert all("callerIpAddress" not in line and "identity" not in line for line in read_schemas)
    assert "BroadcastHashJoin" in lineage_plan


def test_partitioned_ingest_prunes_by_ingest_date(spark, tmp_path):
    root = tmp_path / "landing"
    _write(str(root / "y=2024" / "m=01" / "d=02" / "h=03" / "m=00" / "PT1H.json"), [json.dumps(RECORD)] * 3)
    feed = ingest.FeedPaths(str(root), str(tmp_path / "table"), str(tmp_path / "progress"))
    jobs.run_to_completion(ingest.ingest_feed(spark, feed, partition_by_ingest_date=True))
    table = spark.read.parquet(feed.table_path)
    assert table.count() == 3 and "ingest_date" in table.columns
    assert any(name.startswith("ingest_date=") for name in os.listdir(feed.table_path))


def test_keyed_table_snapshots_keep_latest_rows(spark, tmp_path):
    # Made-up keyed updates: key "a" changes in several batches, "b" once.
    table = jobs.KeyedTable(spark, str(tmp_path / "t"), ["k"], ["k", "v"], snapshot_every=2)
    batches = [[("a", 1), ("b", 5)], [("a", 2)], [("c", 7)], [("a", 3), ("c", 8)], [("b", 6)]]
    for batch_id, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, "k string, v long"), batch_id)
        table.upsert(spark.createDataFrame(rows, "k string, v long"), batch_id)
    assert sorted(map(tuple, table.read().collect())) == [("a", 3), ("b", 6), ("c", 8)]
    assert sorted(map(tuple, table._current(upto=2).collect())) == [("a", 2), ("b", 5), ("c", 7)]


def test_hourly_counts_take_late_records_in_later_runs(spark, tmp_path):
    src = data_dir("sf0.01")
    cut = "2026-03-20T00:00:00Z"
    inputs = LogInputs(spark, src)
    reads, reads_path = _split_copy(spark, src, tmp_path, "storage_reads", cut)
    writes, writes_path = _split_copy(spark, src, tmp_path, "storage_writes", cut)

    def run():
        return jobs.streaming_hourly_table_access(
            spark,
            jobs.stream_table(spark, str(tmp_path), "storage_reads"),
            jobs.stream_table(spark, str(tmp_path), "storage_writes"),
            inputs.catalog_keys(), str(tmp_path / "hourly"), str(tmp_path / "progress"),
        )

    run()
    late_rows = reads.where(
        (F.col("processing_time") >= F.lit(cut).cast("timestamp"))
        & (F.col("time").try_cast("timestamp") < F.lit(cut).cast("timestamp"))
    ).count()
    assert late_rows > 0
    _append_rest(reads, reads_path, cut)
    _append_rest(writes, writes_path, cut)
    assert_same_rows(run(), duck_for(src), R.STREAMING_HOURLY_TABLE_ACCESS_SQL)


def test_stored_event_time_is_pushed_to_the_scan(spark, tmp_path):
    root = tmp_path / "landing"
    _write(str(root / "y=2024" / "m=01" / "d=02" / "h=03" / "m=00" / "PT1H.json"), [json.dumps(RECORD)] * 2)
    feed = ingest.FeedPaths(str(root), str(tmp_path / "table"), str(tmp_path / "progress"))
    jobs.run_to_completion(ingest.ingest_feed(spark, feed, add_event_time=True))
    table = spark.read.parquet(feed.table_path)
    kept = access.filter_since(table, "2024-01-02T03:00:00Z")
    assert kept.count() == 2 and access.filter_since(table, "2024-01-03").count() == 0
    plan = _formatted_plan(kept)
    assert any(line.startswith("PushedFilters") and "event_time" in line for line in plan.splitlines())


def test_record_copies_are_counted_without_shuffling_all_columns(spark, tmp_path):
    """Made-up records that differ only in a column that the result does not show."""
    def row(status_text, properties, source_file):
        values = dict.fromkeys(LOG_COLUMNS) | {"time": "t", "statusText": status_text, "properties": properties}
        return (*[values[c] for c in LOG_COLUMNS], source_file, None)

    no_values = (None,) * len(PROPERTY_FIELDS)
    rows = [row("a", None, "f1"), row("a", None, "f1"), row("a", None, "f2"), row("a", None, None), row("b", None, "f1"), row("a", no_values, "f1")]
    for table, kept in ((tables.READ_LOGS, rows), (tables.WRITE_LOGS, rows[:1])):
        spark.createDataFrame(kept, ingested_log_schema()).write.parquet(tables.table_path(str(tmp_path), table))
    found = streaming_jobs.log_record_dedup(spark, str(tmp_path))
    assert sorted((r.feed, r.n_copies, r.n_files) for r in found.collect()) == [("read", 1, 1), ("read", 1, 1), ("read", 4, 2), ("write", 1, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    grouped = [line for line in plan if "Aggregate [" in line]
    assert grouped and not any("statusText#" in line or "properties#" in line for line in grouped)
