"""Vectorised word segmentation of Arrow text columns.

A word is a maximal run of characters other than space and ``\\t\\n\\v\\f\\r``. These
separators are single bytes that never occur inside a UTF-8 sequence, so numpy finds
word edges on the raw bytes of a whole column at once. Words, lines and word windows are
compared by 64-bit hashes, which leaves a chance of about n^2 / 2^65 that any two of n
different strings meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\v\f\r"
#: Text taken into numpy at once; a longer single document is taken alone.
CHUNK_BYTES = 4 << 20
_HASH_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[list(SEPARATORS)] = False
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Words of a text column: ``start``/``end`` byte ranges in ``data``; text i has words ``bounds[i]:bounds[i+1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        """For each word, the position of its text in the column."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.offsets, self.start, self.end)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the finaliser of the splitmix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (NULL as empty) and each text's offsets in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, body = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(body or b"", np.uint8)[offsets[0] : offsets[-1]]
    return (_LOWER[data] if lower else data), offsets - offsets[0]


def segment(texts: pa.Array, lower: bool = False, word_byte: np.ndarray = _WORD_BYTE) -> Words:
    """Find the words of every text; ``lower`` folds A-Z first. ``word_byte`` says for each byte whether words hold it."""
    data, offsets = text_bytes(texts, lower)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_byte[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    full = offsets[:-1][np.diff(offsets) > 0]
    begins[full] = inside[full + 1]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = inside[last + 1]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, _HASH_BLOCK + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def hash_ranges(data: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, which are in order and lie within one text each."""
    out = np.empty(len(start), np.uint64)
    inverse = pow(_BASE, -1, 2**64)
    at = 0
    while at < len(offsets) - 1:
        # Whole texts up to a block, so that the sums over bytes stay small.
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _HASH_BLOCK, "right")) - 1)
        low, high = offsets[at], offsets[to]
        a = np.searchsorted(start, low)
        b = len(start) if to == len(offsets) - 1 else np.searchsorted(start, high)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[low:high]] * _power(_BASE, high - low), out=sums[1:], dtype=np.uint64)
        s, e = start[a:b] - low, end[a:b] - low
        out[a:b] = mix((sums[e] - sums[s]) * _power(inverse, high - low + 1)[s] + (e - s).astype(np.uint64))
        at = to
    return out


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the position of each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = np.zeros(n, np.uint64)
    for k in range(size):
        joined = joined * np.uint64(_BASE) + hashes[k : k + n]
    whole = np.ones(len(hashes), bool)
    for k in range(1, size):  # runs that begin in the last words of a text would leave it
        near = bounds[1:] - k
        whole[near[near >= bounds[:-1]]] = False
    first = np.flatnonzero(whole[:n])
    return mix(joined[first]), first


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text at most (one row at least)."""
    for batch in batches:
        _, offsets = text_bytes(batch[column])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
