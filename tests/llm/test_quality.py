"""Quality rules of documents and hosts, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tracklake.llm import host_quality

SCHEMA = "doc_id long, text string, source string, n_words string"


def _counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_counts_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "a b c d", "a b c d e", "a a a a a a a", "x\nx\n \n \nx ", "\x0b*é* $1\r\n|a|\n|a|", "日本 語 " * 30, "one two\xa0three " * 4000]
    texts += [rng.choice(["", " ", "\n"]).join(rng.choice(["a", "b ", "c\n", " dd ", "#"]) for _ in range(n)) for n in range(0, 200, 3)]
    rows = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)], SCHEMA)
    got = host_quality.judge_documents(rows).collect()
    expected = {i: _counts(t) for i, t in enumerate(texts)}
    assert {r.doc_id: tuple(r)[1:6] for r in got} == expected
    failed = {i: n < 10 or 100 * repeated > 20 * n for i, (n, _, _, _, repeated) in expected.items()}
    assert {r.doc_id: (r.base_failed, r.kept) for r in got} == {i: (f, not f) for i, f in failed.items()}


def test_failing_hosts_lose_good_documents_too(spark):
    good = " ".join(f"word{i}" for i in range(20))
    hosts = {f"fine{i}": (95, 5) for i in range(8)} | {"bad": (10, 90), "small": (0, 1)}
    rows = [(0, text, host, None) for host, (passing, failing) in hosts.items() for text in [good] * passing + ["short"] * failing]
    got = host_quality.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert Counter(r.host_documents for r in got if r.kept) == {100: 8 * 95}
    rates = {r.host_documents: r.host_failure_rate for r in got}
    # One failure alone says little about a host.
    assert 0.1 < rates[1] < 0.9


def test_hosts_that_do_not_differ_share_one_rate(spark):
    rows = spark.createDataFrame([("a", 100, 10), ("b", 50, 5)], "source string, n long, failed long")
    assert host_quality.failure_prior(rows) == (0.1, float("inf"))
    assert host_quality.failure_prior(rows.limit(0)) == (0.0, float("inf"))
    assert host_quality.judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
