"""Allow and block lists for web addresses, with many pattern rules.

A rule is a host and the start of a path, such as `example.com/en/`; `*`
stands for any characters. It fits its host and all subdomains. Running each
rule's regular expression on each address would take rules times addresses.
Instead each rule is filed under the one of its literal words that is rarest
in the addresses at hand, and an address only tries the rules filed under
its own words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = "[A-Za-z0-9]+"

#: Verdict and pattern of the rules for the crawled sites.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def rule_regex(pattern: str) -> str:
    """Regular expression of a rule, for a host followed by a path."""
    return r"^(?:[^/]*\.)?" + ".*".join(re.escape(part) for part in pattern.split("*"))


def whole_words(pattern: str) -> list[str]:
    """Words that every fitting address holds as whole words: cut off neither by `*` nor by the end."""
    found = []
    for m in re.finditer(_WORD, pattern):
        before, after = pattern[m.start() - 1:m.start()], pattern[m.end():m.end() + 1]
        if before != "*" and after not in ("", "*"):
            found.append(m[0])
    return sorted(set(found))


def address_parts(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty without `://`."""
    rest = F.when(F.instr(url_column, "://") > 0, F.regexp_replace(F.col(url_column), r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return pages.withColumns({
        "host": F.coalesce(F.translate(host, upper, lower), F.lit("")),
        "path": F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")),
    })


def judge_addresses(pages: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow",
                    url_column: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row.

    The longest fitting rule decides (of equally long ones the greater
    text); without one, rule is null and the verdict is the default. Null
    addresses and those without `://` fit no rule. The pages' own columns
    of those four names are replaced.
    """
    spark = pages.sparkSession
    parsed = address_parts(pages, url_column).drop("rule", "verdict")
    addresses = parsed.select("host", "path").distinct()
    words = addresses.select("host", "path", F.explode(F.array_distinct(
        F.concat(F.array(F.lit("")), F.regexp_extract_all(F.concat("host", "path"), F.lit(f"({_WORD})"))))).alias("word"))
    table = [(verdict, pattern, rule_regex(pattern), whole_words(pattern) or [""]) for verdict, pattern in rules]
    table = spark.createDataFrame(table, "verdict string, rule string, regex string, words array<string>")
    filed = table.withColumn("word", F.explode("words")).drop("words")
    counts = words.join(filed.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    rarest = filed.join(counts, "word", "left").groupBy("rule", "verdict", "regex").agg(
        F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word"))
    fitting = words.join(rarest, "word").where(F.expr("concat(host, path) rlike regex"))
    longest = fitting.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
    judged = parsed.join(longest, ["host", "path"], "left")
    return judged.select(
        *[parsed[c] for c in parsed.columns if c not in ("host", "path")], "host", "path",
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Verdict of the site rules for every crawled page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_addresses(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")
