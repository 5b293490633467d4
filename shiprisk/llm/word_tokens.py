"""Tokenizing whole texts by way of their distinct pieces.

The tokenizer folds case, drops white space and splits letters from punctuation, and never
joins characters across such a border. A text's ids are therefore those of its pieces in a
row. Most pieces repeat, so each is encoded once per chunk of text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from shiprisk.llm.words import Words, segment, slices, text_bytes

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = True
#: Special tokens begin so; a chunk of text that holds it is cut at white space only.
_SPECIAL = b"<|"
#: Byte-level models write each byte as one printable character: itself if printable, else the next free one from U+0100.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_CHARS = {byte: 256 + k for k, byte in enumerate(_UNPRINTABLE)}
#: Pieces whose ids are kept for later chunks.
KNOWN_PIECES = 400_000


def _merged(places: np.ndarray, more: np.ndarray, n: int) -> np.ndarray:
    flags = np.zeros(n + 1, bool)
    flags[places] = flags[more] = True
    return np.flatnonzero(flags)


def _pieces(texts: pa.Array) -> Words:
    """Words cut further between Latin letters and punctuation; A-Z in lower case."""
    w = segment(texts, lower=True)
    letter, mark = _LETTER[w.data], _MARK[w.data]
    lead = np.flatnonzero(w.data[:-1] == 0xC3)  # U+00C0 to U+00FF, all letters but two signs
    lead = lead[(w.data[lead + 1] != 0x97) & (w.data[lead + 1] != 0xB7)]
    letter[lead] = letter[lead + 1] = True
    border = letter[:-1] & mark[1:] | mark[:-1] & letter[1:]
    inner = w.offsets[(w.offsets > 0) & (w.offsets < len(w.data))]
    border[inner - 1] = False
    border = np.flatnonzero(border) + 1
    start = _merged(w.start, border, len(w.data))
    return Words(w.data, w.offsets, start, _merged(w.end, border, len(w.data)), np.searchsorted(start, w.offsets))


def in_place(encoded: list[bytes], kind: np.ndarray, w: Words, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and each text's bounds, from the ids of the distinct pieces and each piece's kind."""
    size = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    flat = np.frombuffer(b"".join(encoded), np.uint32)
    at = np.cumsum(size) - size
    # Each piece's ids go to its place; the end ids shift what follows them.
    sizes = size[kind]
    ends = end_id is not None
    goal = np.concatenate([[0], np.cumsum(sizes)])
    bounds = goal[w.bounds] + ends * np.arange(len(w.bounds))
    goal = goal[:-1] + ends * w.text_of_word()
    out = np.full(int(bounds[-1]), end_id if ends else 0, np.uint32)
    source, left = at[kind], sizes
    while len(left := left[more := left > 0]):
        goal, source = goal[more], source[more]
        out[goal] = flat[source]
        goal, source, left = goal + 1, source + 1, left - 1
    return out, bounds


class WordTokenizer:
    """A lower-casing tokenizer of the ``tokenizers`` library that splits at white space and punctuation."""

    def __init__(self, path: str, plain_specials: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: With ``plain_specials``, special tokens' strings in a text count as ordinary text.
        self.tokenizer.encode_special_tokens = self.plain_specials = plain_specials
        #: The bare model, for pieces that need no normalising and splitting.
        self.model = self.tokenizer.model
        self.known: dict[int, bytes] = {}

    def _encode_pieces(self, keys: list[int], pieces: Callable) -> list[bytes]:
        """The ids of each piece, by its hash from earlier chunks if it occurred there."""
        found = [self.known.get(k) for k in keys]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        rest = []
        for i, piece in pieces([i for i, ids in enumerate(found) if ids is None]):
            if piece.islower() and piece.isalpha() and max(piece) <= "\u00ff":
                tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(_BYTE_CHARS))
                found[i] = self.known[keys[i]] = array("I", [t.id for t in tokens]).tobytes()
            else:
                rest.append((i, piece))
        for (i, _), e in zip(rest, self.tokenizer.encode_batch_fast([p for _, p in rest], add_special_tokens=False), strict=True):
            found[i] = self.known[keys[i]] = array("I", e.ids).tobytes()
        return found

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (uint32) and each text's bounds; ``end_id`` follows each text."""
        plain = self.plain_specials or _SPECIAL not in text_bytes(texts)[0].tobytes()
        w = _pieces(texts) if plain else segment(texts)
        kind, hashes = pd.factorize(w.hashes())
        first = np.flatnonzero(np.diff(np.maximum.accumulate(kind), prepend=-1))
        body, start, end = w.data.tobytes(), w.start[first], w.end[first]
        flat = self._encode_pieces(hashes.tolist(), lambda new: ((i, body[start[i] : end[i]].decode("utf-8", "replace")) for i in new))
        return in_place(flat, kind, w, end_id)

    def encode_batches(self, batches: Iterator[pa.RecordBatch], end_id: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode the ``text`` column of record batches, some megabytes at a time."""
        for part in slices(batches, limit=4 << 20):
            yield part, *self.encode(part["text"], end_id)


@lru_cache(maxsize=2)
def word_tokenizer(path: str, plain_specials: bool = False) -> WordTokenizer:
    """One tokenizer for each Python process, so that later tasks find its known pieces."""
    return WordTokenizer(path, plain_specials)
