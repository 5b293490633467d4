"""Ascending integers in Elias-Fano form, with numpy access to many places at once.

The lower bits of each number are packed side by side. The upper bits are written in unary:
a one for each number, and a zero wherever the upper bits grow by one. n numbers below u take
about ``2 + log2(u / n)`` bits each, plus half a bit for counts that speed up access.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BLOCK = 1 << 16
_ONE = np.uint64(1)


def search(low: np.ndarray, high: np.ndarray, wanted: np.ndarray, key_at) -> np.ndarray:
    """The first place of each wanted key among the ascending keys at ``low`` to ``high``, or -1.

    ``key_at`` gives the keys at an array of places.
    """
    low, end, high = low.astype(np.int64), high.astype(np.int64), high.astype(np.int64)
    seek = np.flatnonzero(low < high)
    while len(seek):
        middle = (low[seek] + high[seek]) >> 1
        less = key_at(middle) < wanted[seek]
        low[seek[less]], high[seek[~less]] = middle[less] + 1, middle[~less]
        seek = seek[low[seek] < high[seek]]
    hit = np.flatnonzero(low < end)
    found = np.full(len(low), -1)
    hit = hit[key_at(low[hit]) == wanted[hit]]
    found[hit] = low[hit]
    return found


def _select(words: np.ndarray, before: np.ndarray, rank: np.ndarray, flip: bool = False) -> np.ndarray:
    """The bit position of the one (or zero, with ``flip``) of each ``rank``; ``before`` counts those ahead of each word."""
    at = np.searchsorted(before, rank, "right") - 1
    word = ~words[at] if flip else words[at]
    left, place = rank - before[at], np.zeros(len(rank), np.uint64)
    for width in (32, 16, 8, 4, 2, 1):
        ones = np.bitwise_count((word >> place) & np.uint64((1 << width) - 1))
        on = left >= ones
        left = left - np.where(on, ones, 0)
        place += np.where(on, np.uint64(width), np.uint64(0))
    return at * 64 + place.astype(np.int64)


@dataclass(frozen=True)
class EliasFano:
    """``lower`` holds packed bits, ``upper`` unary ones, ``ones`` their number before each word, ``shape`` length and lower width."""

    lower: np.ndarray
    upper: np.ndarray
    ones: np.ndarray
    shape: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """From ascending numbers; repeats are allowed."""
        values = values.astype(np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, ((top + 1) // max(n, 1)).bit_length() - 1)
        packed = []
        for at in range(0, n if width else 0, _BLOCK):  # a whole block fills whole words
            bits = np.unpackbits(values[at : at + _BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            packed.append(np.packbits(bits[:, :width].ravel(), bitorder="little"))
        body = np.concatenate([*packed, np.zeros(16, np.uint8)])
        lower = body[: len(body) // 8 * 8].view("<u8")
        places = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        # At least one zero follows the last number.
        unary = np.zeros(((top >> width) + n + 64) // 64 * 64, np.uint8)
        unary[places] = 1
        upper = np.packbits(unary, bitorder="little").view("<u8")
        ones = np.cumsum(np.bitwise_count(upper), dtype=np.int64) - np.bitwise_count(upper)
        return cls(lower, upper, ones.astype(np.uint32), np.array([n, width]))

    def __len__(self) -> int:
        return int(self.shape[0])

    def _lower(self, at: np.ndarray) -> np.ndarray:
        width = int(self.shape[1])
        if not width:
            return np.zeros(len(at), np.uint64)
        bit = at.astype(np.int64) * width
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        both = (self.lower[word] >> shift) | ((self.lower[word + 1] << _ONE) << (np.uint64(63) - shift))
        return both & np.uint64((1 << width) - 1)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The numbers at an array of places."""
        upper = _select(self.upper, self.ones.astype(np.int64), at.astype(np.int64)) - at
        return (upper.astype(np.uint64) << np.uint64(self.shape[1])) | self._lower(at)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The first place of each wanted number, or -1.

        The zeros around a number's upper bits bound its place; only lower bits are compared.
        """
        n, width = self.shape.tolist()
        found = np.full(len(wanted), -1)
        if not n:
            return found
        upper = (wanted >> np.uint64(width)).astype(np.int64)
        zeros = np.arange(len(self.upper)) * 64 - self.ones
        inside = np.flatnonzero((upper >= 0) & (upper < len(self.upper) * 64 - n))
        upper = upper[inside]
        low = np.where(upper > 0, _select(self.upper, zeros, np.maximum(upper - 1, 0), flip=True) + 1 - upper, 0)
        high = _select(self.upper, zeros, upper, flip=True) - upper
        found[inside] = search(low, high, wanted[inside] & np.uint64((1 << width) - 1), self._lower)
        return found
