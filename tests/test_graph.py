"""Graph algorithms against brute-force versions on small graphs built here."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tracklake.operators import graph


def reach(edges):
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    closure = {}
    for start in {x for e in edges for x in e}:
        seen, stack, hops = {}, [(start, 0)], {}
        frontier, d = {start}, 0
        while frontier:
            d += 1
            nxt = set()
            for n in frontier:
                for m in out[n]:
                    if m not in hops:
                        hops[m] = d
                        nxt.add(m)
            frontier = nxt
        closure[start] = hops
    return closure


def brute_waves(nodes, edges):
    closure = reach(edges)
    on_cycle = {n for n in nodes if n in closure.get(n, {})}
    ups = defaultdict(set)
    for a, b in edges:
        ups[b].add(a)
    memo = {}

    def wave(n):
        if n in memo:
            return memo[n]
        tainted = any(n in closure.get(c, {}) or c == n for c in on_cycle)
        if tainted:
            memo[n] = None
            return None
        w = 0
        for u in ups[n]:
            wu = wave(u)
            w = max(w, wu + 1)
        memo[n] = w
        return w

    return {n: wave(n) for n in nodes}


def random_graph(seed, n=9, p=0.18):
    rnd = random.Random(seed)
    return [(a, b) for a in range(n) for b in range(n) if a != b and rnd.random() < p]


def test_waves_examples(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,), (4,)], "job_id bigint")
    acyclic = spark.createDataFrame([(1, 2), (2, 3), (1, 3)], "upstream_job bigint, downstream_job bigint")
    got = {r.job_id: r.wave for r in graph.longest_path_waves(nodes, acyclic, "job_id", "upstream_job", "downstream_job").collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 0}
    cyclic = spark.createDataFrame([(1, 2), (2, 1), (2, 3)], "upstream_job bigint, downstream_job bigint")
    got = {r.job_id: r.wave for r in graph.longest_path_waves(nodes, cyclic, "job_id", "upstream_job", "downstream_job").collect()}
    assert got == {1: None, 2: None, 3: None, 4: 0}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_waves_random(spark, seed):
    edges = random_graph(seed)
    nodes = list(range(9))
    n_df = spark.createDataFrame([(n,) for n in nodes], "node bigint")
    e_df = spark.createDataFrame(edges or [(0, 0)], "src bigint, dst bigint")
    got = {r.node: r.wave for r in graph.longest_path_waves(n_df, e_df, "node", "src", "dst").collect()}
    assert got == brute_waves(nodes, edges)


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_strongly_connected_components_random(spark, seed):
    edges = random_graph(seed, p=0.2)
    closure = reach(edges)
    nodes = sorted({x for e in edges for x in e})
    want = {}
    for n in nodes:
        comp = [m for m in nodes if m == n or (m in closure[n] and n in closure.get(m, {}))]
        if len(comp) >= 2:
            want[n] = (min(comp), len(comp))
    n_df = spark.createDataFrame([(n,) for n in nodes], "node bigint")
    e_df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: (r.component, r.size) for r in graph.strongly_connected_components(n_df, e_df).collect()}
    assert got == want


@pytest.mark.parametrize("seed", [7, 8])
def test_transitive_closure_random(spark, seed):
    edges = random_graph(seed, p=0.15)
    want = {(a, b, h) for a, hops in reach(edges).items() for b, h in hops.items()}
    e_df = spark.createDataFrame(edges, "s1 bigint, d1 bigint")
    got = {(r.s1, r.d1, r.min_hops) for r in graph.transitive_closure(e_df, "s1", "d1").collect()}
    assert got == want


def test_connected_components_bipartite(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (6, "d"), (6, "e"), (7, "e")]
    df = spark.createDataFrame(rows, "job_id bigint, table_name string")
    got = {r.node: r.label for r in graph.connected_components(df, "job_id", "table_name").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 5}


def test_dependency_edges_have_no_self_edges(spark):
    lineage = spark.createDataFrame(
        [(1, "t1", "READ"), (1, "t1", "WRITE"), (1, "t2", "WRITE"), (2, "t2", "READ"), (2, "t1", "READ")],
        "job_id bigint, table_name string, access string",
    )
    tables = {(r.upstream_table, r.downstream_table) for r in graph.table_dependencies(lineage).collect()}
    jobs = {(r.upstream_job, r.downstream_job) for r in graph.job_dependencies(lineage).collect()}
    assert tables == {("t1", "t2")}
    assert jobs == {(1, 2)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_graph_jobs_on_lineage(spark, scale):
    from table_helpers import data_dir
    from tracklake.plans import graph_jobs
    from tracklake.plans.inputs import LogInputs

    d = data_dir(scale)
    lineage = [(r.job_id, r.table_name, r.access) for r in LogInputs(spark, d).lineage().collect()]
    jobs = sorted({j for j, _, _ in lineage})
    tables_all = sorted({t for _, t, _ in lineage})
    job_edges = sorted({(w, r) for w, t, a in lineage if a == "WRITE" for r, t2, a2 in lineage
                        if a2 == "READ" and t2 == t and r != w})
    table_edges = sorted({(t, t2) for j, t, a in lineage if a == "READ" for j2, t2, a2 in lineage
                          if j2 == j and a2 == "WRITE" and t2 != t})

    waves = {r.job_id: r.wave for r in graph_jobs.migration_waves(spark, d).collect()}
    assert waves == brute_waves(jobs, job_edges)
    table_waves = {r.table_name: r.wave for r in graph_jobs.table_migration_waves(spark, d).collect()}
    assert table_waves == brute_waves(tables_all, table_edges)

    closure = reach(table_edges)
    want = {(b, a, h) for a, hops in closure.items() for b, h in hops.items()}
    got = {(r.table_name, r.upstream_table, r.min_hops) for r in graph_jobs.upstream_table_closure(spark, d).collect()}
    assert got == want

    job_reach = reach(job_edges)
    nodes = sorted({x for e in job_edges for x in e})
    want_scc = {}
    for n in nodes:
        comp = [m for m in nodes if m == n or (m in job_reach[n] and n in job_reach.get(m, {}))]
        if len(comp) >= 2:
            want_scc[n] = (min(comp), len(comp))
    got_scc = {r.job_id: (r.cycle_id, r.cycle_size) for r in graph_jobs.job_dependency_cycles(spark, d).collect()}
    assert got_scc == want_scc

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for j, t, _ in lineage:
        parent[find(("j", j))] = find(("t", t))
    groups = {}
    for j in jobs:
        groups.setdefault(find(("j", j)), []).append(j)
    want_cc = {}
    for members in groups.values():
        root = find(("j", members[0]))
        n_tables = len({t for j2, t, _ in lineage if find(("j", j2)) == root})
        for j in members:
            want_cc[j] = (min(members), len(members), n_tables)
    got_cc = {r.job_id: (r.group_id, r.n_jobs, r.n_tables) for r in graph_jobs.lineage_components(spark, d).collect()}
    assert got_cc == want_cc


def test_strongly_connected_components_of_acyclic_string_graph(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    edges = spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")
    out = graph.strongly_connected_components(nodes, edges)
    assert out.count() == 0 and dict(out.dtypes)["component"] == "string"


def test_job_migration_plan_agrees_with_its_parts(spark):
    from table_helpers import data_dir
    from tracklake.plans import graph_jobs

    d = data_dir("sf0.01")
    plan = {r.job_id: r for r in graph_jobs.job_migration_plan(spark, d).collect()}
    waves = {r.job_id: r.wave for r in graph_jobs.migration_waves(spark, d).collect()}
    cycles = {r.job_id: (r.cycle_id, r.cycle_size) for r in graph_jobs.job_dependency_cycles(spark, d).collect()}
    fan = {r.job_id: r for r in graph_jobs.job_fan_in_out(spark, d).collect()}
    assert set(plan) == set(waves) == set(fan)
    for job, row in plan.items():
        assert row.wave == waves[job]
        assert (row.cycle_id, row.cycle_size) == cycles.get(job, (None, None))
        assert len(row.tables_read) == fan[job].n_tables_read
        assert len(row.tables_written) == fan[job].n_tables_written
        assert (row.n_upstream_jobs, row.n_downstream_jobs) == (fan[job].n_upstream_jobs, fan[job].n_downstream_jobs)
