"""Quality rules for documents and for the hosts that they come from.

Each document is tested on its own first. The failures are then counted by
host. Rates of small hosts say little, so each host's rate is drawn towards
the rate of all hosts by a beta prior, whose strength comes from how much the
hosts differ. A document stays if it passes its own test and its host does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.components import stored

#: Fewest words of a document, and the greatest share of its words in repeated windows.
FEWEST_WORDS = 10
MOST_REPEATED = 0.2
#: Words of a window.
WINDOW = 5
#: A host fails when at least this share of its documents is expected to fail.
FAILING_HOST = 0.5

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value worked out once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words of a text: what stands between spaces, tabs and line ends."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[ \t\n\x0B\f\r]+")).otherwise(F.array().cast("array<string>"))


def _without(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACE) != "")
    return _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _covered(starts: Column, window: int) -> Column:
    """Number of words in windows with these ascending starts."""
    steps = F.transform(starts, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - x, F.lit(window))))
    return F.aggregate(steps, F.lit(0), lambda total, x: total + x)


def _at_repeats(hashes: Column) -> Column:
    """Ascending positions of the values that occur more than once."""
    def repeats(ordered: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))

        return F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))

    ordered = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    return F.sort_array(F.transform(_bound(ordered, repeats), lambda x: x["at"]))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a window of words which occurs twice or more, the first time included.

    Windows are compared by 64-bit hashes.
    """
    def count(hashes: Column) -> Column:
        none = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(none, F.lit(0)).otherwise(_bound(_at_repeats(hashes), lambda starts: _covered(starts, window)))

    def hashed(x: Column) -> Column:
        last = F.slice(x, F.lit(window), F.greatest(F.size(x), F.lit(1)))
        return F.transform(last, lambda _, i: F.xxhash64(*[F.get(x, i + k) for k in range(window)]))

    return _bound(words, lambda x: _bound(hashed(x), count))


def document_checks(documents: DataFrame) -> DataFrame:
    """Counts and own verdict of every document, with its id and host."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = words_of(text)
    counted = documents.select(
        "doc_id", "source",
        _bound(words, lambda x: F.struct(F.size(x).alias("n_words"), repeated_words(x).alias("n_repeat_words"))).alias("w"),
        F.length(_without(text, SPACE)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"))
    n_words, repeated = F.col("w.n_words").cast("long"), F.col("w.n_repeat_words").cast("long")
    share = F.lit(round(100 * MOST_REPEATED))
    return counted.select(
        "doc_id", "source", n_words.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"),
        ((n_words < FEWEST_WORDS) | (repeated * 100 > n_words * share)).alias("base_failed"))


def failure_prior(hosts: DataFrame) -> tuple[float, float]:
    """Mean and strength, in documents, of the beta prior of hosts' failure rates.

    hosts has n documents and `failed` failures of each host. The strength
    follows from the hosts' variance beyond that of drawing n documents
    (method of moments). It is infinite if they don't differ beyond that.
    """
    n, failed = F.col("n").cast("double"), F.col("failed").cast("double")
    s = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(failed).alias("failed"),
                  F.sum(n * n).alias("squares"), F.sum(failed * failed / n).alias("spread")).first()
    if not s.hosts:
        return 0.0, float("inf")
    mean = s.failed / s.n
    drawn = mean * (1 - mean)
    room = drawn * (s.n - s.squares / s.n - (s.hosts - 1))
    beyond = s.spread - s.n * mean * mean - drawn * (s.hosts - 1)
    if room <= 0 or beyond <= 0:
        return mean, float("inf")
    alike = min(1.0, beyond / room)
    return mean, (1 - alike) / alike


def judge_documents(documents: DataFrame, failing_host: float = FAILING_HOST) -> DataFrame:
    """Quality of every document by its own text and by its host (column source).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (few words, or many repeated ones), kept,
    host_documents and host_failure_rate (the expected share of failures
    among documents of the host). A host from failing_host on loses all its
    documents.

    Rows count one by one, also where they repeat. A null text has no words
    and fails. Documents without a source are judged by their own text alone
    and have null host columns. Other columns are ignored.
    """
    checked = stored(document_checks(documents), "document-checks")
    hosts = checked.where("source is not null").groupBy("source").agg(
        F.count("*").alias("n"), F.count_if("base_failed").alias("failed"))
    mean, strength = failure_prior(hosts)
    rate = F.lit(mean) if strength == float("inf") else (F.col("failed") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength))
    rates = hosts.select("source", F.col("n").alias("host_documents"), rate.alias("host_failure_rate"))
    failing = F.coalesce(F.col("host_failure_rate") >= failing_host, F.lit(False))
    return checked.join(rates, "source", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~failing).alias("kept"), "host_documents", "host_failure_rate")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Verdicts on all documents."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
