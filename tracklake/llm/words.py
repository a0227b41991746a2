"""Hashed words of whole Arrow columns of text, a block of rows at a time.

The functions work on the UTF-8 bytes of a column directly, so that a task
needs a fixed amount of memory per block however many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text hashed at once, in bytes. The working memory is about 50 times as much, in each Python worker.
BLOCK_BYTES = 1 << 17


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)
_BYTE_VALUES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd number modulo 2^64, kept for the next block."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def byte_table(is_word) -> np.ndarray:
    """A lookup table that says for each byte whether it belongs to a word."""
    return np.array([bool(is_word(b)) for b in range(256)])


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class WordBlock:
    """Words of consecutive rows: row_bounds[i]:row_bounds[i + 1] are those of row first_row + i.

    data holds the lower-cased bytes of the rows, which end at byte_bounds.
    """

    first_row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    row_bounds: np.ndarray
    byte_bounds: np.ndarray

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def word_blocks(texts: pa.Array, word_bytes: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Split texts into words and hash each word, with A-Z lower-cased.

    A word is a run of bytes that word_bytes marks. A null text has no words.
    Blocks end between rows; a row longer than block_bytes is its own block.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        after = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block_bytes, side="right")) - 1)
        yield _words_of(data, bounds[row:after + 1], row, word_bytes)
        row = after


def _words_of(data: np.ndarray, bounds: np.ndarray, first_row: int, word_bytes: np.ndarray) -> WordBlock:
    text = _LOWER[data[bounds[0]:bounds[-1]]]
    bounds = bounds - bounds[0]
    n = len(text)
    inside = word_bytes[text]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < n)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1

    sums = np.zeros(n + 1, dtype=np.uint64)
    np.multiply(_BYTE_VALUES[text], _powers_of(_STEP, n), out=sums[1:])
    np.cumsum(sums, out=sums)
    hashes = (sums[ends] - sums[starts]) * _powers_of(_UNSTEP, n + 1)[starts]
    hashes = _mixed(hashes + (ends - starts).astype(np.uint64))
    return WordBlock(first_row, text, starts, ends, hashes, np.searchsorted(starts, bounds), bounds)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of `width` consecutive words."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(_powers_of(_STEP, width + 1)[1:]):
        out += hashes[i:i + n] * factor
    return _mixed(out)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for every ordered pair of hashes."""
    return _mixed(first * np.uint64(_STEP) + second)
