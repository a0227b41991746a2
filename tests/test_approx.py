"""Approximate jobs checked against exact answers within their stated bounds."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from table_helpers import data_dir
from tracklake.operators.sketches import heavy_hitters
from tracklake.plans import table_jobs
from tracklake.plans.inputs import LogInputs


def test_distinct_clusters_within_five_percent(spark):
    d = data_dir("sf0.1")
    est = table_jobs.approx_distinct_clusters_per_location(spark, d)
    exact = LogInputs(spark, d).events().groupBy("storage_account", "storage_container", "table_path").agg(
        F.countDistinct("clusterId").alias("exact")
    )
    rows = est.join(exact, ["storage_account", "storage_container", "table_path"], "full").collect()
    assert rows
    for r in rows:
        assert r.exact is not None and r.n_clusters_est is not None
        assert abs(r.n_clusters_est - r.exact) <= 0.05 * r.exact, r


def test_latency_quantiles_rank_error(spark):
    d = data_dir("sf0.1")
    logs = LogInputs(spark, d).logs_with_feed()
    values = logs.select(
        "feed", "operationName", F.col("properties.serverLatencyMs").alias("v")
    ).where(F.col("v").rlike("^[0-9]+$")).select("feed", "operationName", F.col("v").cast("long").alias("v"))
    groups = {}
    for r in values.collect():
        groups.setdefault((r.feed, r.operationName), []).append(r.v)
    approx = {(r.feed, r.operationName): r for r in table_jobs.approx_latency_quantiles(spark, d).collect()}
    assert set(approx) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        row = approx[key]
        assert row.n == n
        for q, pct in ((row.q50, 50), (row.q95, 95), (row.q99, 99)):
            target = -(-n * pct // 100)
            assert q in vals
            lo = vals.index(q) + 1
            hi = n - vals[::-1].index(q)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (key, pct, q)


def _check_heavy(result_rows, rows, support, error):
    by_group = {}
    for g, item in rows:
        if item is not None:
            by_group.setdefault(g, Counter())[item] += 1
    got = {(r[0], r[1]): r[2] for r in result_rows}
    for g, counts in by_group.items():
        n = sum(counts.values())
        for item, c in counts.items():
            if c > support * n:
                assert (g, item) in got, (g, item, c, n)
            if (g, item) in got:
                assert c >= error * n
                assert c - error * n <= got[(g, item)] <= c + error * n


def test_heavy_uris_bounds(spark):
    d = data_dir("sf0.1")
    logs = LogInputs(spark, d).logs_with_feed()
    rows = [(r.feed, r.uri) for r in logs.select("feed", "uri").collect()]
    result = [(r.feed, r.uri, r.est_count) for r in table_jobs.approx_heavy_uris(spark, d).collect()]
    _check_heavy(result, rows, 0.001, 0.0005)


def test_heavy_hitters_skewed_many_partitions(spark):
    # Made-up items with a skewed distribution, spread over many partitions
    # so that every partition's summary has to drop counters.
    rnd = random.Random(7)
    rows = []
    for i in range(60000):
        g = "a" if i % 3 else "b"
        item = f"hot{rnd.randint(0, 4)}" if rnd.random() < 0.3 else f"x{int(rnd.paretovariate(1.1)) % 5000}"
        rows.append((g, item))
    rows += [("a", None)] * 50
    df = spark.createDataFrame(rows, "g string, item string").repartition(24)
    support, error = 0.01, 0.002
    result = [(r.g, r.item, r.est_count) for r in heavy_hitters(df, "g", "item", support, error).collect()]
    _check_heavy(result, rows, support, error)


def test_heavy_hitters_close_support_and_error(spark):
    # Made-up items where support is less than twice the error bound.
    rows = [("g", f"i{j % 40}") for j in range(4000)] + [("g", "hot")] * 300
    df = spark.createDataFrame(rows, "g string, item string").repartition(12)
    result = [(r.g, r.item, r.est_count) for r in heavy_hitters(df, "g", "item", 0.03, 0.02).collect()]
    _check_heavy(result, rows, 0.03, 0.02)
