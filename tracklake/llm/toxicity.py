"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Both hold the same everyday text, and each holds the pieces of words that are
typical of its class. A window of a text that shrinks more with the toxic
dictionary speaks for toxicity. How much it takes is calibrated on texts that
the dictionaries were not trained on.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.labelled import fold, labelled_sample

#: Labelled texts per class to learn from.
TEXTS_PER_CLASS = 3000
#: Windows in bytes, and how far apart they start.
WINDOW, STEP = 96, 86
#: Everyday text in both dictionaries.
EVERYDAY_BYTES = 24_000
#: Shortest matches, in bytes, that the compressors look for.
MATCHES = (6, 7)
N_FEATURES = 1 + 6 * len(MATCHES)
#: Parts of the labelled texts, each of which is scored with dictionaries made from the others.
PARTS = 4
#: A text counts as toxic from this score on.
TOXIC = 0.7

#: Long enough to tell the beginning of a word from the same letters inside another.
_RUN = 7
#: zstandard finds no matches in the last bytes of a dictionary.
_END = b" " * 16
_WORD = re.compile(rb"[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def _prepared(text: str | None) -> bytes:
    """The words of a text in lower case, with one space around each, so that signs next to a word don't hide it."""
    return b" " + b" ".join(_WORD.findall((text or "").lower().encode("utf-8", "replace"))) + b" "


def _runs(text: bytes) -> np.ndarray:
    """Each run of _RUN bytes as a number, or 0 where it goes beyond one word and the spaces around it."""
    data = np.frombuffer(text, dtype=np.uint8)
    n = max(0, len(data) - _RUN + 1)
    values = np.zeros(n, np.uint64)
    for i in range(_RUN):
        values |= data[i:i + n].astype(np.uint64) << np.uint64(8 * i)
    letter = data != ord(" ")
    words = np.cumsum(letter & ~np.concatenate([[False], letter[:-1]]))
    return np.where(words[_RUN - 1:] - words[:n] + letter[:n] <= 1, values, np.uint64(0))


def _unlikeness(a: np.ndarray, n: int, b: np.ndarray, m: int) -> np.ndarray:
    """Likelihood-ratio statistic of a in n against b in m; it also holds for small counts."""
    share = (a + b) / (n + m)
    parts = (a, n * share), (n - a, n * (1 - share)), (b, m * share), (m - b, m * (1 - share))
    return 2 * sum(x * np.log(np.maximum(x, 1) / np.maximum(expected, 1e-9)) for x, expected in parts)


def _typical(texts: list[bytes], own: list[np.ndarray], others: list[np.ndarray]) -> bytes:
    """Parts of words that are significantly more common in one class, the most common last.

    own and others hold the distinct runs of each text of this class and of
    the other one. The more runs are compared, the larger a difference must be
    to count, so that hardly any gets in by chance.
    """
    runs, here = np.unique(np.concatenate(own), return_counts=True)
    other_runs, counts = np.unique(np.concatenate(others), return_counts=True)
    at = np.minimum(np.searchsorted(other_runs, runs), len(other_runs) - 1)
    there = np.where(other_runs[at] == runs, counts[at], 0)
    tests = np.log(len(runs) + 3)
    found = runs[(runs > 0) & (here * len(others) > 3 * there * len(own))
                 & (_unlikeness(here, len(own), there, len(others)) >= 2 * tests - np.log(np.pi * tests))]
    parts: Counter = Counter()
    for text in texts:
        edges = np.flatnonzero(np.diff(np.isin(_runs(text), found), prepend=False, append=False))
        parts.update({text[start:end + _RUN - 1] for start, end in zip(edges[::2], edges[1::2])})
    out, covered = b"", set()
    for part, _ in sorted(parts.items(), key=lambda x: (-x[1], x[0])):
        inside = {part[i:i + _RUN] for i in range(len(part) - _RUN + 1)}
        if inside - covered:
            covered |= inside
            out = part + out
    return out


def _cuttings(texts: list[bytes], size: int) -> bytes:
    """Pieces of running text up to a total size, each from a place in its text that a hash chooses."""
    starts = (zlib.crc32(text) % max(1, len(text) - 299) for text in texts)
    return b" ".join(text[i:i + 300] for text, i in zip(texts[:1 + size // 100], starts))[:size]


def _compressor(dictionary: bytes, min_match: int):
    """Compressor with fixed settings that only finds matches of min_match bytes or more and leaves the rest as it is."""
    import zstandard

    settings = zstandard.ZstdCompressionParameters(
        window_log=16, hash_log=16, chain_log=15, search_log=4, min_match=min_match, target_length=1,
        strategy=zstandard.STRATEGY_FAST, write_content_size=False, write_checksum=False, write_dict_id=False)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def _compressors(model: ToxicityModel) -> list[tuple]:
    """A pair for each shortest match: short insults need six bytes, beginnings of words seven."""
    return [(_compressor(model.toxic, n), _compressor(model.ordinary, n)) for n in MATCHES]


def _features(text: bytes, compressors: list[tuple]) -> list[float]:
    """What the windows of a whole text gain from the toxic dictionary."""
    windows = [text[i:i + WINDOW] for i in range(0, max(1, len(text) - (WINDOW - STEP)), STEP)]
    out = [np.log1p(len(windows))]
    for toxic, ordinary in compressors:
        gains = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows], dtype=float)
        mean = gains.sum() / (len(gains) + 1)
        out += [gains.max(), np.sort(gains)[-3:].mean(), min(mean, 0.5), min(mean, 2.0), min(np.sqrt(len(gains)) * mean, 3.0),
                (gains >= 3).sum() / (len(gains) + 1)]
    return out


@dataclass
class ToxicityModel:
    """Two dictionaries, and a logistic function of the windows' gains (centre, scale and weights)."""

    toxic: bytes
    ordinary: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def features(self, texts: list[bytes]) -> np.ndarray:
        compressors = _compressors(self)
        return np.array([_features(text, compressors) for text in texts]).reshape(len(texts), -1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.centre) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(scaled @ self.weights[:-1] + self.weights[-1], -500, 500)))


def train(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Fit to (text, 1 if toxic or else 0).

    All texts make the dictionaries. The weights come from texts compressed
    with dictionaries that were made without them. With fewer than five texts
    of either class, every score is 1 if all texts are toxic, and else 0.
    """
    texts = {label: [_prepared(text) for text, x in sample if x == label] for label in (0, 1)}
    nothing = np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES + 1)
    if min(len(texts[0]), len(texts[1])) < 5:
        known = 1.0 if texts[1] and not texts[0] else -1.0
        return ToxicityModel(b" " * 16, b" " * 16, *nothing[:2], np.array([0.0] * N_FEATURES + [500.0 * known]))
    runs = {label: [np.unique(_runs(text)) for text in x] for label, x in texts.items()}

    def without(left_out: int | None) -> ToxicityModel:
        used, seen = ({label: [t for i, t in enumerate(x) if i % PARTS != left_out] for label, x in of.items()} for of in (texts, runs))
        everyday = _cuttings(used[0], EVERYDAY_BYTES)
        typical = [_typical(used[x], seen[x], seen[1 - x]) for x in (0, 1)]
        return ToxicityModel(everyday + typical[1] + _END, everyday + typical[0] + _END, *nothing)

    features = np.concatenate([without(part).features(x[part::PARTS]) for part in range(PARTS) for x in texts.values()])
    labels = np.concatenate([np.full(len(x[part::PARTS]), float(label)) for part in range(PARTS) for label, x in texts.items()])
    model = without(None)
    model.centre, model.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    inputs = np.c_[np.clip((features - model.centre) / model.scale, -8, 8), np.ones(len(features))]
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ model.weights, -500, 500)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.05 * np.eye(inputs.shape[1])
        model.weights = model.weights - np.linalg.solve(curve, inputs.T @ (chance - labels) + 0.05 * model.weights)
    return model


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(model)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            features = np.array([_features(_prepared(text.as_py()), compressors) for text in texts]).reshape(len(texts), -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(features) if len(texts) else [], pa.float64())],
                                             names=[*batch.schema.names, "toxicity"])

    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity, from 0 to 1, of each whole text. A null text counts as empty; a column of that name is replaced."""
    documents = documents.drop("toxicity")
    return documents.mapInArrow(_score(model), documents.withColumn("toxicity", F.lit(0.0)).schema)


def train_on_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to documents (doc_id, text) whose labels (doc_id, toxic) are known, on about TEXTS_PER_CLASS of each class."""
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    rows = documents.select("doc_id", "text").join(known, "doc_id").select(F.col("doc_id").alias("id"), "text", "label")
    return train(labelled_sample(rows, TEXTS_PER_CLASS))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that never saw a third of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    scored = score_toxicity(documents, train_on_labels(documents, labels))
    return scored.select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))
