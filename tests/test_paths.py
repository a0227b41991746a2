"""URI, location and identifier parsing on hand-written edge cases, plus a
property test of the table-path rule against a direct model of it."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tracklake.functions import identifiers as ids
from tracklake.functions import paths
from tracklake.functions.sql_functions import register_uri_functions

HOST = "https://a.dfs.core.windows.net"

# (path after the host, expected table path)
TABLE_PATH_CASES = [
    ("/c/db/t/_delta_log/0001.json", "db/t"),
    ("/c/db/t/part-0.snappy.parquet", "db/t"),
    ("/c/db/t/dt%3D1/part-0.parquet", "db/t"),
    ("/c/db/t/dt=1/hr=2/part-0.parquet", "db/t"),
    ("/c/db/t/a=1/b%3D2/part-0", "db/t/a=1"),
    ("/c/db/t/dt%3d1/part-0", "db/t/dt%3d1"),
    ("/c/t/x.json", "t"),
    ("/c/t/x.csv?timeout=90", "t"),
    ("/c/t/_committed_7", "t"),
    ("/c/t/.x.crc", "t"),
    ("/c/t/x.parquet", "t"),
    ("/c/t/_SUCCESS", None),
    ("/c/t/x.orc", None),
    ("/c?resource=filesystem", None),
    ("/c/part-0.parquet", ""),
    ("/c/db/spare-part-sales/part-0", "db"),
    ("/c/db/spare-part-sales/_delta_log/1.json", "db/spare-part-sales"),
    ("/c/t/_change_data/cdc-0.parquet", "t/_change_data"),
    ("/c/t/_temporary/0/part-0", "t/_temporary/0"),
    ("/c/my t/part-0", "my t"),
]


def _one(spark, column_expr, value):
    return spark.createDataFrame([(value,)], "v string").select(column_expr(F.col("v")).alias("r")).first()["r"]


def test_table_path_cases(spark):
    rows = [(HOST + p, want) for p, want in TABLE_PATH_CASES] + [(None, None)]
    df = spark.createDataFrame(rows, "uri string, want string")
    got = df.select("want", paths.uri_table_path("uri").alias("got")).collect()
    assert [(r.want, r.got) for r in got] == [(r.want, r.want) for r in got]


def test_sql_functions_equal_column_expressions(spark):
    register_uri_functions(spark)
    rows = [(HOST + p,) for p, _ in TABLE_PATH_CASES] + [(None,), ("no scheme",), ("https://host",)]
    df = spark.createDataFrame(rows, "uri string")
    df.createOrReplaceTempView("uri_cases")
    by_sql = spark.sql(
        "SELECT uri, parse_storage_account(uri) a, parse_storage_container(uri) c, parse_table_path(uri) t FROM uri_cases"
    ).collect()
    by_col = df.select(
        "uri", paths.uri_account("uri").alias("a"), paths.uri_container("uri").alias("c"),
        paths.uri_table_path("uri").alias("t"),
    ).collect()
    assert sorted(map(tuple, by_sql), key=str) == sorted(map(tuple, by_col), key=str)


def test_account_and_container(spark):
    assert _one(spark, paths.uri_account, "https://myhdfsstore.dfs.core.windows.net/c/x") == "myhdfsstore"
    assert _one(spark, paths.uri_container, "https://a.dfs.core.windows.net/c/x") == "c"
    assert _one(spark, paths.uri_container, "https://a.dfs.core.windows.net") == ""
    assert _one(spark, paths.uri_account, None) is None


def test_catalog_location_parts(spark):
    cases = [
        ("abfss://c@a.dfs.core.windows.net/db/t", ("a", "c", "db/t")),
        ("abfss://c@myhdfsstore.dfs.core.windows.net/t/", ("myhdfsstore", "c", "t/")),
        ("file:/warehouse/t", ("", "", "")),
        (None, (None, None, None)),
    ]
    for loc, want in cases:
        got = (
            _one(spark, paths.location_account, loc),
            _one(spark, paths.location_container, loc),
            _one(spark, paths.location_table_path, loc),
        )
        assert got == want, loc


def test_cluster_id_rules(spark):
    # Request ids below are made up for the test.
    cases = [
        ("0102-000007-c7--55", "0102-000007-c7", "0102-000007-c7", True, True),
        ("x-0102-000007-c7--55", "0102-000007-c7", "x-0102-000007-c7", True, True),
        ("req-19", "", "req-19", False, True),
        (None, None, None, False, False),
    ]
    for rid, by_pattern, by_prefix, strict, loose in cases:
        assert _one(spark, ids.cluster_id_by_pattern, rid) == by_pattern
        assert _one(spark, ids.cluster_id_by_prefix, rid) == by_prefix
        assert _one(spark, lambda c: ids.has_cluster_id(c, True), rid) == strict
        assert _one(spark, lambda c: ids.has_cluster_id(c, False), rid) == loose


def test_match_path_decoding(spark):
    assert _one(spark, paths.event_match_path, "shared%20data/t/") == "shared data/t"
    assert _one(spark, paths.event_match_path, "a+b") == "a+b"
    assert _one(spark, paths.event_match_path, "bad%ZZ") == "bad%ZZ"


MARKERS = ["%3D", "=", "_delta_log", "part-", ".json", ".csv", "_committed", ".crc", ".parquet"]


def model_table_path(path: str):
    """Direct model of the marker rule over path segments."""
    parts = path.split("/")
    for marker in MARKERS:
        for idx, part in enumerate(parts):
            if marker in part:
                return "/".join(parts[2:idx])
    return None


segment = st.lists(
    st.sampled_from(["db", "t", "x", "a=1", "b%3D2", "part-0", "_delta_log", "f.json", "g.csv",
                     "_committed_1", "h.crc", "i.parquet", "my t", "p", "%3d"]),
    min_size=1, max_size=6,
)


@settings(max_examples=40, deadline=None)
@given(st.lists(segment, min_size=1, max_size=8))
def test_table_path_matches_model(spark, paths_list):
    uris = ["/" + "/".join(s) for s in paths_list]
    df = spark.createDataFrame([(HOST + u, u) for u in uris], "uri string, path string")
    for r in df.select("path", paths.uri_table_path("uri").alias("got")).collect():
        assert r.got == model_table_path(r.path), r.path


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(segment, st.sampled_from(["", "?a=1", "?x=part-1", "#f", "?k=.json"])), min_size=1, max_size=8))
def test_marker_test_equals_table_path_present(spark, cases):
    uris = [HOST + "/" + "/".join(s) + q for s, q in cases] + ["https://h", "https://h?x=1", None]
    df = spark.createDataFrame([(u,) for u in uris], "uri string")
    rows = df.select(
        paths.uri_has_table_marker("uri").alias("fast"), paths.uri_table_path("uri").isNotNull().alias("full")
    ).collect()
    assert all(r.fast == r.full for r in rows)


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_names_in_texts_equal_brute_force(spark, monkeypatch, broadcast_rows):
    from tracklake.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", broadcast_rows)
    # Made-up URIs and table names, with '%' and '_' that must match literally.
    texts = ["https://a/c/sales_2024/part-0", "https://a/c/sales%2024/x", "https://a/c/ab/cd", None, "", "ab",
             "https://a/c/sales_2024/sales_2024/x", "https://a/c/ab/cd", "é日本", "https://a/sales_202"]
    names = ["sales_2024", "sales%2024", "ab", "c/ab", None, "ab", "", "日本", "x", "sales_2024/x"]
    left = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, uri string")
    got = joins.contains_join(left, "uri", spark.createDataFrame([(n,) for n in names], "col1 string"), "col1")
    expected = [(i, t, n) for i, t in enumerate(texts) for n in set(names) if t is not None and n is not None and n in t]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert joins.contains_join(left, "uri", spark.createDataFrame([(None,)], "col1 string"), "col1").count() == 0


def model_pattern_id(rid):
    import re

    if rid is None:
        return None
    m = re.search(r"[0-9]{4}-[0-9]{6}-[a-z0-9]+", rid)
    return m.group(0) if m else ""


def model_prefix_id(rid):
    return None if rid is None else rid.split("--", 1)[0]


# Request ids assembled from made-up pieces: digit runs, separators, letters.
rid_piece = st.sampled_from(["0102", "030405", "-", "--", "abc9", "X", "z", "12", "", "--", "0301-231237-01xdjoee"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(rid_piece, max_size=7).map("".join)), min_size=1, max_size=10))
def test_cluster_id_rules_match_models(spark, rids):
    df = spark.createDataFrame([(r,) for r in rids], "rid string")
    rows = df.select(
        "rid", ids.cluster_id_by_pattern("rid").alias("p"), ids.cluster_id_by_prefix("rid").alias("q")
    ).collect()
    for r in rows:
        assert r.p == model_pattern_id(r.rid) and r.q == model_prefix_id(r.rid), r.rid
