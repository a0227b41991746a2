"""Encoding text into SentencePiece tokens, and back.

An Aho-Corasick automaton over all pieces reads a text once. At each
character it lists the pieces that end there, longest first, by following its
output links, and each of them may improve the best score of the text so far
(Viterbi). The best path is the encoding.

No piece spans from a word into the next space, so the best path of a text is
that of its words one after another. Words are encoded once and remembered.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"

#: Words that a task remembers before it lets go of those not seen lately, which are at most as many again.
REMEMBERED_WORDS = 100_000
#: Moves of the automaton that a task remembers.
REMEMBERED_MOVES = 500_000
#: Most tokens in one batch of results.
_BATCH_TOKENS = 1 << 20


class _Encoded(dict):
    """Token ids (as packed 32-bit integers) of words, worked out on first use.

    When it is full, its words become the older ones. Those that come up again
    are taken back from there; the others go when it is full once more.
    """

    def __init__(self, pieces: "Pieces"):
        self.pieces = pieces
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self.older.pop(word, None)
        if ids is None:
            ids = array("i", self.pieces.best_path(word)).tobytes()
        self[word] = ids
        return ids


class Automaton:
    """Aho-Corasick automaton over the pieces.

    moves[s] leads from state s to the next one for a character, fails[s] to
    the state of the longest proper suffix, and outputs[s] lists all pieces
    (length, score, (length, id)) that end in s, the longest first: its own,
    then those of the suffix states. moves[s] also remembers where characters
    led over suffixes.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        self.moves: list[dict[str, int]] = [{}]
        self.outputs: list[tuple] = [()]
        for text, (piece, score) in pieces.items():
            state = 0
            for char in text:
                if char not in self.moves[state]:
                    self.moves[state][char] = len(self.moves)
                    self.moves.append({})
                    self.outputs.append(())
                state = self.moves[state][char]
            self.outputs[state] = ((len(text), score, (len(text), piece)),)
        self.fails = [0] * len(self.moves)
        waiting = deque(self.moves[0].values())
        while waiting:
            state = waiting.popleft()
            self.outputs[state] += self.outputs[self.fails[state]]
            for char, child in self.moves[state].items():
                suffix = self.fails[state]
                while suffix and char not in self.moves[suffix]:
                    suffix = self.fails[suffix]
                self.fails[child] = self.moves[suffix].get(char, 0)
                waiting.append(child)
        self.remembered = 0

    def move(self, state: int, char: str) -> int:
        """The state after one more character: that of the longest suffix which some piece starts with."""
        suffix = state
        while suffix and char not in self.moves[suffix]:
            suffix = self.fails[suffix]
        after = self.moves[suffix].get(char, 0)
        if self.remembered < REMEMBERED_MOVES:
            self.moves[state][char] = after
            self.remembered += 1
        return after


#: A character that is written as bytes, in place of a piece.
_BYTES = (1, -1)


@dataclass
class Pieces:
    """A vocabulary: texts and scores of the pieces that match text, and the ids of single bytes."""

    texts: dict[str, tuple[int, float]]
    byte_ids: list[int]
    unknown_id: int
    size: int

    def __reduce__(self):
        return _same_pieces, (self.texts, self.byte_ids, self.unknown_id, self.size)

    @cached_property
    def automaton(self) -> "Automaton":
        return Automaton(self.texts)

    @cached_property
    def fallback_score(self) -> float:
        """Score of a character that is written as bytes: worse than any piece."""
        return min((score for _, score in self.texts.values()), default=0.0) - 10

    @cached_property
    def words(self) -> re.Pattern:
        """Parts of a text that no piece reaches across."""
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", text) for text in self.texts)
        return re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def best_path(self, text: str) -> list[int]:
        """Ids of the pieces with the greatest total score; of equal ones, those with the longest last piece."""
        n, missing = len(text), self.fallback_score
        moves, outputs = self.automaton.moves, self.automaton.outputs
        best, back, state = [0.0], [_BYTES], 0
        for char in text:
            after = moves[state].get(char)
            state = self.automaton.move(state, char) if after is None else after
            most, via = best[-1] + missing, _BYTES
            for length, score, piece in outputs[state]:
                score += best[-length]
                if score > most:
                    most, via = score, piece
            best.append(most)
            back.append(via)
        ids: list[int] = []
        while n:
            length, piece = back[n]
            if piece >= 0:
                ids.append(piece)
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in reversed(text[n - 1].encode("utf-8", "replace")))
            else:
                ids.append(self.unknown_id)
            n -= length
        return ids[::-1]

    @cached_property
    def encoded(self) -> _Encoded:
        return _Encoded(self)

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.encoded.__getitem__, words)), dtype=np.int32)

    @cached_property
    def spellings(self) -> list[bytes]:
        out = [b""] * self.size
        out[self.unknown_id] = " ⁇ ".encode()
        for text, (piece, _) in self.texts.items():
            out[piece] = text.replace(SPACE, " ").encode()
        for value, piece in enumerate(self.byte_ids):
            out[piece] = bytes([value])
        return out

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spellings.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_last: list[Pieces] = []


def _same_pieces(*fields) -> Pieces:
    """The vocabulary that this process used last if it is equal, with the words it remembers."""
    pieces = Pieces(*fields)
    if not _last or _last[0] != pieces:
        _last[:] = [pieces]
    return _last[0]


def load_pieces(model_file: str) -> Pieces:
    """Read the vocabulary of a SentencePiece model.

    A unigram model scores pieces by log-probability. A BPE model has merge
    ranks (whole numbers from 0 down) instead; a piece then counts with the
    probability that Zipf's law gives its rank, and pieces without a rank
    count as the last.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    byte_ids = [i for i in ids if model.is_byte(i)]
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    if all(score == int(score) <= 0 for score in scores.values()):
        scores = {i: -math.log(min(-score, len(ids)) + 2) - math.log(math.log(len(ids) + 2)) for i, score in scores.items()}
    return Pieces({model.id_to_piece(i): (i, scores[i]) for i in plain}, byte_ids, model.unk_id(), len(ids))


def _encode(pieces: Pieces, text: str, result: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index(text)
            first, found, held = 0, [], 0
            for row in range(len(batch)):
                value = batch.column(column)[row].as_py()
                found.append(None if value is None else pieces.encode(value))
                held += 0 if value is None else len(found[-1])
                if held > _BATCH_TOKENS or row == len(batch) - 1:
                    lengths = [0 if ids is None else len(ids) for ids in found]
                    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                    ids = pa.ListArray.from_arrays(
                        pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *(x for x in found if x is not None)])),
                        mask=pa.array([x is None for x in found]))
                    part = batch.slice(first, len(found))
                    yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*batch.schema.names, result])
                    first, found, held = row + 1, [], 0

    return run


def _decode(pieces: Pieces, tokens: str, result: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(tokens))
            texts = [pieces.decode(x.values.to_numpy()) if x.is_valid else None for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, result])

    return run


def encode_texts(documents: DataFrame, pieces: Pieces, text: str = "text", result: str = "token_ids") -> DataFrame:
    """Add the token ids of a text column; null for null and none for an empty text.

    As usual for these models, a space goes in front of the text first. A
    character that no piece covers is written as its bytes, or as the unknown
    token if the model has no bytes. An existing result column is replaced.
    """
    documents = documents.drop(result)
    return documents.mapInArrow(_encode(pieces, text, result), _with(documents, f"{result} array<int>"))


def decode_tokens(encoded: DataFrame, pieces: Pieces, tokens: str = "token_ids", result: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for. It equals the encoded text, but for the sign U+2581, which becomes a space."""
    encoded = encoded.drop(result)
    return encoded.mapInArrow(_decode(pieces, tokens, result), _with(encoded, f"{result} string"))


def _with(df: DataFrame, column: str):
    from pyspark.sql.types import StructType

    return StructType([*df.schema.fields, *StructType.fromDDL(column).fields])


def default_model() -> str:
    """The BPE model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether decoding them gives its text back."""
    pieces = load_pieces(default_model())
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_tokens(encode_texts(documents, pieces), pieces)
    return decoded.select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
        F.col("decoded").eqNullSafe(F.replace(F.col("text"), F.lit(SPACE), F.lit(" "))).alias("restored"))
