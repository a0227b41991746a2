"""Operators on small rows built here, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracklake.operators import logfiles, runs


def test_line_problems(spark):
    # Made-up log lines, including broken and blank ones.
    cases = [
        ('{"time": "2026-03-02T00:00:00.0000000Z", "uri": "https://a/c/t/part-0"}', None),
        ('{"unknownField": 1}', None),
        ('  {"a": {"b": [1, 2]}}  ', None),
        ("", "empty"),
        ("   \t ", "empty"),
        ('{"time": "2026-03-02T00:00:00.00', "malformed"),
        ('{"a": 1} trailing', "malformed"),
        ("[1, 2]", "malformed"),
        ('"just text"', "malformed"),
        ("null", "malformed"),
    ]
    df = spark.createDataFrame([(line,) for line, _ in cases], "line string")
    got = [r.p for r in df.select(logfiles.line_problem("line").alias("p")).collect()]
    assert got == [want for _, want in cases]


def test_record_time_of_valid_lines(spark):
    df = spark.createDataFrame(
        [('{"time": "2026-03-02T01:02:03.1234567Z"}',), ('{"time": "nope"}',), ("{}",)], "line string"
    )
    got = [r.t for r in df.select(logfiles.record_time("line").alias("t")).collect()]
    assert str(got[0]) == "2026-03-02 01:02:03.123456" and got[1] is None and got[2] is None


def test_file_hour_and_feed(spark):
    # Made-up log file paths in the hourly layout (the second m= is the minute).
    paths = [
        ("abfss://insights-logs-storageread@x/resourceId=/A/STORAGEACCOUNTS/ACCT1/y=2026/m=03/d=02/h=05/m=00/PT1H.json",
         "read", "acct1", "2026-03-02 05:00:00"),
        ("abfss://insights-logs-storagewrite@x/resourceId=/A/storageAccounts/Acct2/y=2026/m=12/d=31/h=23/m=00/PT1H.json",
         "write", "acct2", "2026-12-31 23:00:00"),
        ("file:/elsewhere/log.json", None, None, None),
    ]
    df = spark.createDataFrame([(p,) for p, *_ in paths], "p string")
    rows = df.select(
        logfiles.feed_of_path("p").alias("feed"),
        logfiles.monitored_account("p").alias("account"),
        F.date_format(logfiles.file_hour("p"), "yyyy-MM-dd HH:mm:ss").alias("hour"),
    ).collect()
    assert [(r.feed, r.account, r.hour) for r in rows] == [tuple(x[1:]) for x in paths]


def test_latest_run_state_prefers_finished_listing(spark):
    # Made-up run listings: a stale running copy, a repeat, ties on end time.
    schema = (
        "job_id bigint, run_id bigint, cluster_instance struct<cluster_id:string,spark_context_id:string>, "
        "state struct<life_cycle_state:string,result_state:string,state_message:string>, "
        "start_time bigint, end_time bigint, run_name string"
    )
    rows = [
        (1, 10, ("c1", None), ("RUNNING", None, None), 100, None, "r"),
        (1, 10, ("c1", None), ("TERMINATED", "SUCCESS", None), 100, 200, "r"),
        (1, 10, ("c1", None), ("TERMINATED", "SUCCESS", None), 100, 200, "r"),
        (2, 20, None, ("SKIPPED", None, None), 300, None, "s"),
        (3, 30, ("c3", None), ("TERMINATED", "FAILED", None), 400, 450, "t"),
        (4, 30, ("c3", None), ("TERMINATED", "FAILED", None), 400, 450, "t"),
        (5, 50, ("c5", None), ("INTERNAL_ERROR", "FAILED", None), 500, 510, "u"),
        (5, 50, ("c5", None), ("TERMINATED", "SUCCESS", None), 500, 600, "u"),
    ]
    latest = runs.runs_latest_state(spark.createDataFrame(rows, schema))
    got = {r.run_id: (r.job_id, r.life_cycle_state, r.result_state, r.end_time, r.n_listings) for r in latest.collect()}
    assert got == {
        10: (1, "TERMINATED", "SUCCESS", 200, 3),
        20: (2, "SKIPPED", None, None, 1),
        30: (3, "TERMINATED", "FAILED", 450, 2),
        50: (5, "TERMINATED", "SUCCESS", 600, 2),
    }


def test_joined_or_loose_json_is_malformed(spark):
    from tracklake.operators.logfiles import line_problem

    # Deliberately broken lines, made up for this test.
    lines = ['{"a":1}', '{"a":1}{"b":2}', '{"a":1} x}', '{"a":1},{"b":2}', "{'a':1}", '{"a":1}],[{"b":2}', ""]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [r[0] for r in rows.orderBy("i").select(line_problem("line")).collect()]
    assert got == [None, "malformed", "malformed", "malformed", "malformed", "malformed", "empty"]


def test_numbers_of_any_length_and_impossible_hours(spark):
    from tracklake.functions.identifiers import integer_or_null
    from tracklake.operators.logfiles import file_hour

    rows = spark.createDataFrame([("9223372036854775807",), ("00000000000000000000042",), ("9223372036854775808",)], "v string")
    assert [r[0] for r in rows.select(integer_or_null("v")).collect()] == [9223372036854775807, 42, None]
    path = spark.createDataFrame([("x/y=2026/m=13/d=01/h=00/PT1H.json",)], "p string")
    assert path.select(file_hour("p")).first()[0] is None
