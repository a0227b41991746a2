"""Finding and removing benchmark passages in training documents.

All runs of 13 consecutive words of the benchmark go to every task as a table
of hashes. Tasks scan their documents for these hashes and compare the words
themselves where one is found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.words import byte_table, window_hashes, word_blocks
from tracklake.sources.tables import new_scratch_dir

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD_BYTES = byte_table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)

#: Benchmark text, in bytes, whose windows are sent to the tasks at once. Larger benchmarks take several scans.
TABLE_BYTES = 16 << 20

_MARKS = 1 << 22

_SPANS = "array<struct<start:int,end:int>>"


class _Windows:
    """Windows of some benchmark items by width: marks of their hashes, and the words and items behind each hash."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        found: dict[int, dict[int, dict[tuple, set]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        texts = pa.array([text for _, text in items], pa.large_string())
        for block in word_blocks(texts, WORD_BYTES):
            for i in range(len(block.row_bounds) - 1):
                start, end = block.row_bounds[i], block.row_bounds[i + 1]
                size = min(width, end - start)
                if size == 0:
                    continue
                words = [block.word(k) for k in range(start, end)]
                for k, h in enumerate(window_hashes(block.hashes[start:end], size).tolist()):
                    found[int(size)][h][tuple(words[k:k + size])].add(items[block.first_row + i][0])
        self.by_width = {size: (_marked(x), {h: dict(w) for h, w in x.items()}) for size, x in found.items()}


def _marked(hashes) -> np.ndarray:
    """A table of marks at the low bits of some hashes, to rule out most others at once."""
    marks = np.zeros(_MARKS, dtype=bool)
    marks[np.array(list(hashes), dtype=np.uint64) & np.uint64(_MARKS - 1)] = True
    return marks


def _scan(windows: _Windows):
    """Add the hits of these windows to rows of (..., text, n_words, spans, items)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = {name: i for i, name in enumerate(batch.schema.names)}
            n_words = np.zeros(len(batch), dtype=np.int64)
            hits: dict[int, list] = defaultdict(list)
            items: dict[int, set] = defaultdict(set)
            for block in word_blocks(batch.column(at["text"]), WORD_BYTES):
                bounds = block.row_bounds
                n_words[block.first_row:block.first_row + len(bounds) - 1] = np.diff(bounds)
                for size, (marks, behind) in windows.by_width.items():
                    here = window_hashes(block.hashes, size)
                    for k in np.flatnonzero(marks[here & np.uint64(_MARKS - 1)]).tolist():
                        known = behind.get(int(here[k]))
                        if known is None:
                            continue
                        row = int(np.searchsorted(bounds, k, side="right")) - 1
                        if k + size > bounds[row + 1]:
                            continue
                        owners = known.get(tuple(block.word(j) for j in range(k, k + size)))
                        if owners:
                            hits[block.first_row + row].append((k - int(bounds[row]), k - int(bounds[row]) + size))
                            items[block.first_row + row] |= owners
            columns = list(batch.columns)
            columns[at["n_words"]] = pa.array(n_words)
            earlier = zip(batch.column(at["spans"]).to_pylist(), batch.column(at["items"]).to_pylist())
            spans_out, items_out = [], []
            for row, (spans, names) in enumerate(earlier):
                spans_out.append(_joined([(s["start"], s["end"]) for s in spans] + hits.get(row, [])))
                items_out.append(sorted(items.get(row, set()) | set(names)))
            columns[at["spans"]] = pa.array(spans_out, batch.column(at["spans"]).type)
            columns[at["items"]] = pa.array(items_out, batch.column(at["items"]).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return run


def _joined(spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping and touching spans as one, in order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [{"start": a, "end": b} for a, b in out]


def _remove(spark: SparkSession, scratch_dir: str) -> None:
    """Delete a folder that new_scratch_dir made."""
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, width: int = 13, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Add n_words, spans and items: where documents hold benchmark passages.

    Texts are compared by words with A-Z lower-cased. A window is a run of
    `width` words of an item, or all words of a shorter item. spans are the
    runs of document words inside windows, as word positions from 0; items
    the ids (as strings, sorted) of the benchmark items they come from.

    Null texts and texts without words have no hits. Benchmark rows that
    repeat an id count as one item; those without an id have the id ''.
    Document columns named n_words, spans or items are replaced. A benchmark of
    more than table_bytes is scanned for in parts, with the documents stored
    in between.
    """
    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // table_bytes
    out = documents.withColumns({
        "n_words": F.lit(0).cast("long"), "spans": F.array().cast(_SPANS), "items": F.array().cast("array<string>")})
    earlier = None
    for part in range(parts):
        if part > 0:
            # Ends the work with the windows of the part before, so that only those of one part are held.
            path = new_scratch_dir(out.sparkSession, "scanned")
            out.write.parquet(path)
            out = out.sparkSession.read.schema(out.schema).parquet(path)
            if earlier:
                _remove(out.sparkSession, earlier)
            earlier = path
        rows = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        out = out.mapInArrow(_scan(_Windows([(r.item, r.text) for r in rows.collect()], width)), out.schema)
    return out


def words_hit() -> Column:
    """Number of document words inside benchmark windows."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(percent: int = 5) -> Column:
    """Whether at least this share of the words, and at least one, is benchmark text."""
    return (words_hit() > 0) & (words_hit() * 100 >= F.col("n_words") * percent)


def contamination_report(spark, data_dir: str) -> DataFrame:
    """Benchmark text found in every document."""
    found = find_benchmark_text(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", words_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
