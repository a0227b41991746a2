"""Quiet hours, partitions, notebooks, run intervals and feed names on small made-up rows."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tracklake.functions import paths
from tracklake.operators import lineage, runs
from tracklake.operators.logfiles import MonitoredAccount, with_feed_names
from tracklake.plans.table_jobs import longest_quiet_run
from tracklake.streaming.ingest import account_feed


def _longest_quiet(busy):
    """Start and length of the longest run of other hours, tried from every hour of the week."""
    lengths = {}
    for start in range(168):
        n = 0
        while n < 168 and (start + n) % 168 not in busy:
            n += 1
        lengths[start] = n
    best = max(lengths.values())
    return (min(s for s, n in lengths.items() if n == best) if best else None, best)


def test_quiet_runs_go_around_the_end_of_the_week(spark):
    rng = random.Random(1)
    cases = [{0, 100}, {5}, {167}, {0}, set(range(168)), set(range(1, 168)), {3, 87}, {10, 60, 110, 160}]
    cases += [set(rng.sample(range(168), rng.randint(1, 160))) for _ in range(60)]
    rows = spark.createDataFrame([(i, sorted(c)) for i, c in enumerate(cases)], "i int, busy array<int>")
    got = {r.i: (r.q.quiet_start, r.q.quiet_hours) for r in rows.select("i", longest_quiet_run(F.col("busy")).alias("q")).collect()}
    assert got == {i: _longest_quiet(c) for i, c in enumerate(cases)}


def test_partition_paths_are_decoded(spark):
    root = "https://a.dfs.core.windows.net"
    cases = {
        "/c/db/t/dt%3D2026-03-04/part-0": "dt=2026-03-04", "/c/db/t/dt=2026-03-04/h=1/part-0?x=y": "dt=2026-03-04/h=1",
        "/c/db/t/part-0": "", "/c/db/t/_delta_log/0.json": "", "/c/x=a%20b+c/f.csv": "x=a b+c", "/c/t/x=%FF/part-0": "x=%FF",
        "/c/t/x=1/other/y=2/part-0": "x=1", "/c/t/x=1": "x=1", "/c/t/x=": "x=", "/c/t/file": None,
    }
    rows = spark.createDataFrame([(root + path,) for path in cases], "uri string")
    got = {r.uri: r.p for r in rows.select("uri", paths.uri_partition_path("uri").alias("p")).collect()}
    assert got == {root + path: expected for path, expected in cases.items()}


def test_notebooks_come_from_valid_tasks_only(spark):
    tasks = [json.dumps({"notebook_task": {"notebook_path": p}}) for p in ("/a", "/a", "", None, 5)]
    tasks += [None, "", "{}", '{"notebook_task": {"notebook_path": "/a"}', '{"notebook_task": "/a"}', "[]"]
    rows = [(i, None if i % 2 else "w", t, ("c",), ("SUCCESS",)) for i, t in enumerate(tasks)] + [
        (90, "w", tasks[0], (None,), ("SUCCESS",)), (91, "w", tasks[0], ("c",), ("FAILED",)), (92, "w", tasks[0], ("c",), ("SUCCESS",))]
    frame = spark.createDataFrame(rows, "job_id long, workspace string, task string, cluster_instance struct<cluster_id: string>, "
                                        "state struct<result_state: string>")
    got = {(r.workspace, r.notebook_path, r.cluster_id): sorted(r.job_ids) for r in runs.notebook_clusters(frame).collect()}
    assert got == {("w", "/a", "c"): [0, 92], (None, "/a", "c"): [1]}


def test_run_intervals_are_disjoint_and_cover_the_same_times(spark):
    rng, start = random.Random(2), datetime(2026, 3, 2)
    spans = [(rng.randrange(3), rng.choice("ab"), t := rng.randrange(200), t + rng.randrange(-2, 30)) for _ in range(60)]
    windows = spark.createDataFrame(
        [(j, c, start + timedelta(minutes=a), start + timedelta(minutes=b)) for j, c, a, b in spans + spans[:5]],
        "job_id int, cluster_id string, run_start timestamp, run_end timestamp")
    covered = {}
    for r in lineage.run_intervals(windows, ["job_id"]).collect():
        for minute in range(240):
            if r.run_start <= start + timedelta(minutes=minute) <= r.run_end:
                key = (r.job_id, r.cluster_id, minute)
                covered[key] = covered.get(key, 0) + 1
    assert covered == {(j, c, m): 1 for j, c, a, b in spans for m in range(a, b + 1)}


def test_feeds_are_found_in_any_letter_case(spark):
    account = MonitoredAccount("LogStore", "Sub-1", "RG", "LakeOne")
    roots = [account.feed_root("read"), account.feed_root("read").upper(), account.feed_root("write").lower()]
    files = [root + "y=2026/PT1H.json" for root in roots] + ["abfss://other@x/y", account.feed_root("read")[5:]]
    got = with_feed_names(spark.createDataFrame([(f,) for f in files], "source_file string")).collect()
    expected = MonitoredAccount("logstore", "sub-1", "rg", "lakeone")
    assert {r.source_file: r.feed_root for r in got} == dict(zip(files, [expected.feed_root(f) for f in ("read", "read", "write")]))
    assert {(r.feed, r.log_account, r.subscription, r.resource_group, r.monitored_account) for r in got} == {
        (f, "logstore", "sub-1", "rg", "lakeone") for f in ("read", "write")}
    assert account_feed(account, "read", "/tables", "/progress").landing_root == roots[0]
