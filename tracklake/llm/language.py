"""Language identification with averaged subword embeddings.

Every run of two to four bytes of a text is hashed to one of a fixed number of
embeddings. Their average goes through a linear softmax. Both are trained by
stochastic gradient descent in numpy on a bounded sample of labelled texts.
A prediction is accepted above a confidence that is set on texts kept aside.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.labelled import fold, labelled_sample
from tracklake.llm.words import byte_table, word_blocks

BUCKETS = 1 << 16
DIMENSIONS = 16
#: Labelled texts per language to train on.
TEXTS_PER_LANGUAGE = 500
#: Accepted predictions should be right at least this often.
PRECISION = 0.99
UNKNOWN = "und"

_LETTER_BYTES = byte_table(lambda b: 0x61 <= b <= 0x7A or b >= 0x80)
_LETTER = re.compile(r"[^\W\d_]")


def subwords(data: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of all runs of 2, 3 and 4 bytes, everything but letters counting as space."""
    spaced = np.where(_LETTER_BYTES[data], data, 0x20).astype(np.uint32)
    runs = spaced
    for size in (2, 3, 4):
        if len(runs) < 2:
            return
        runs = (runs[:-1] << np.uint32(8)) | spaced[size - 1:]
        yield ((runs * np.uint32(0x9E3779B1) + np.uint32(size * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(16)).astype(np.int32)


@dataclass
class LanguageModel:
    """Languages, the score of each subword for each of them, and the least accepted confidence."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    accepted: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row of probabilities per text, over the whole text."""
        out = np.zeros((len(texts), len(self.languages)))
        for block in word_blocks(texts, _LETTER_BYTES):
            bounds = block.byte_bounds
            sums, counts = np.zeros((len(bounds) - 1, out.shape[1])), np.zeros(len(bounds) - 1)
            for size, found in enumerate(subwords(block.data), 2):
                first, last = np.minimum(bounds[:-1], len(found)), np.clip(bounds[1:] - size + 1, 0, len(found))
                last = np.maximum(first, last)
                for c in range(out.shape[1]):
                    total = np.concatenate([[0], np.cumsum(self.scores[c][found], dtype=np.float64)])
                    sums[:, c] += total[last] - total[first]
                counts += last - first
            logits = sums / np.maximum(counts, 1)[:, None] + self.bias
            out[block.first_row:block.first_row + len(logits)] = logits
        out = np.exp(out - out.max(axis=1, keepdims=True, initial=-np.inf))
        return out / out.sum(axis=1, keepdims=True)


def train(sample: list[tuple[str, str]], steps: int = 4, pieces: int = 3, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax to (text, language) pairs.

    Each text is also used in the form of short cuttings, so that short texts
    get sensible confidences. A fifth of the texts is kept aside to set the
    least confidence at which predictions are right PRECISION of the time.
    """
    languages = sorted({language for _, language in sample})
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((1, BUCKETS), np.float32), np.zeros(1), 1.0)
    rng = np.random.default_rng(seed)
    number = {language: i for i, language in enumerate(languages)}
    aside, used = sample[::5], [x for i, x in enumerate(sample) if i % 5] or sample
    examples = []
    for text, language in used:
        data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
        cuts = [data] + [data[a:a + n] for a, n in zip(rng.integers(0, max(1, len(data) - 20), pieces), rng.integers(20, 200, pieces))]
        for cut in cuts:
            found = list(subwords(cut))
            if found:
                buckets, counts = np.unique(np.concatenate(found), return_counts=True)
                examples.append((buckets, (counts / counts.sum()).astype(np.float32), number[language]))
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    weights += rng.normal(0, 0.1, weights.shape).astype(np.float32)
    total, done = steps * len(examples), 0
    for _ in range(steps):
        for i in rng.permutation(len(examples)):
            buckets, shares, language = examples[i]
            rate = np.float32(1 - done / total)
            hidden = shares @ embeddings[buckets]
            logits = hidden @ weights + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[language] -= 1
            back = weights @ error
            weights -= rate * np.outer(hidden, error)
            bias -= rate * np.float32(0.01) * error
            embeddings[buckets] -= (rate * 20 * shares)[:, None] * back
            done += 1
    model = LanguageModel(languages, np.ascontiguousarray((embeddings @ weights).T), bias.astype(float), 0.0)
    chances = model.probabilities(pa.array([text for text, _ in aside], pa.large_string()))
    model.accepted = _least_confidence(chances.max(axis=1), chances.argmax(axis=1) == np.array([number[x] for _, x in aside]))
    return model


def _least_confidence(confidence: np.ndarray, right: np.ndarray) -> float:
    order = np.argsort(-confidence)
    precision = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(precision >= PRECISION)
    return float(confidence[order][good[-1]]) if len(good) else 1.0


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            chances = model.probabilities(texts)
            best = chances.argmax(axis=1)
            known = np.array([x.is_valid and _LETTER.search(x.as_py()) is not None for x in texts], dtype=bool)
            score = np.where(known, chances[np.arange(len(best)), best], 0.0)
            names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(best.tolist(), known.tolist())]
            others = [c for n, c in zip(batch.schema.names, batch.columns) if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array(names, pa.string()), pa.array(score), pa.array(known & (score >= model.accepted))],
                names=[n for n in batch.schema.names if n != "text"] + ["lang_pred", "score", "accepted"])

    return run


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text; keeps the id column doc_id.

    Returns doc_id, lang_pred, score (the model's probability) and accepted
    (whether it reaches the calibrated confidence). Null texts and texts
    without a letter are `und` with score 0. Other columns are ignored.
    """
    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(_predict(model), f"doc_id {dict(rows.dtypes)['doc_id']}, lang_pred string, score double, accepted boolean")


def document_languages(spark, data_dir: str) -> DataFrame:
    """Languages of all documents, by a model that never saw a quarter of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    known = documents.where(fold("doc_id", 4) != 2).select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label"))
    model = train(labelled_sample(known, TEXTS_PER_LANGUAGE))
    return identify_languages(documents, model).select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")
