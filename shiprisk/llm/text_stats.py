"""Statistics of whole texts that the quality operators judge documents by."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.words import SEPARATORS, Words, hash_ranges, mix, segment, slices, windows

#: Characters that mark leftover markup, tables and symbol noise.
SYMBOLS = b"#*$%&|<>"
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_shouts", "n_digits", "n_same_as_last",
)
WINDOW = 5


def _byte_set(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SEPARATOR = _byte_set(SEPARATORS)
_SYMBOL, _SHOUT = _byte_set(SYMBOLS), _byte_set(b"!")
_UPPER, _DIGIT = _byte_set(bytes(range(65, 91))), _byte_set(bytes(range(48, 58)))


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def _lines(w: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines that hold a word, and those among them that equal an earlier one."""
    breaks = np.flatnonzero(w.data == 10)
    edge = np.unique(np.concatenate([w.offsets[:-1], breaks + 1]))
    edge = edge[edge < len(w.data)]
    following = np.append(edge[1:], len(w.data))
    end = following - (w.data[following - 1] == 10)
    full = np.searchsorted(w.start, end) > np.searchsorted(w.start, edge)
    start, end = edge[full], end[full]
    text = np.searchsorted(w.offsets, start, "right") - 1
    key = hash_ranges(w.data, w.offsets, start, end) ^ mix(text.astype(np.uint64))
    again = pd.Series(key).duplicated().to_numpy()
    n = len(w.offsets) - 1
    return np.bincount(text, minlength=n), np.bincount(text[again], minlength=n)


def _repeated(w: Words, hashes: np.ndarray) -> np.ndarray:
    """Per text: words inside runs of ``WINDOW`` words that occur twice or more in the text."""
    runs, first = windows(hashes, w.bounds, WINDOW)
    text = np.searchsorted(w.bounds, first, "right") - 1
    twice = first[pd.Series(runs ^ mix(text.astype(np.uint64))).duplicated(keep=False).to_numpy()]
    inside = np.zeros(len(hashes), bool)
    for k in range(WINDOW):
        inside[twice + k] = True
    return _per_text(inside, w.bounds)


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text; NULL counts as empty."""
    w = segment(texts)
    hashes = w.hashes()
    lines, dup_lines = _lines(w, hashes)
    # Characters of words: bytes that begin a character, less the separators.
    chars = _per_text((w.data & 0xC0) != 0x80, w.offsets) - _per_text(_SEPARATOR[w.data], w.offsets)
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    firsts = w.bounds[:-1][w.counts > 0]
    same[firsts] = False
    return {
        "n_words": w.counts,
        "word_chars": chars,
        "n_symbols": _per_text(_SYMBOL[w.data], w.offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": _repeated(w, hashes),
        "n_lines": lines,
        "n_upper": _per_text(_UPPER[w.data], w.offsets),
        "n_shouts": _per_text(_SHOUT[w.data], w.offsets),
        "n_digits": _per_text(_DIGIT[w.data], w.offsets),
        "n_same_as_last": _per_text(same, w.bounds),
    }



def with_counts(df: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of ``df`` and the ``COUNTS`` of its ``text``, all long.

    One row per input row, repeated rows included; a NULL text counts as an empty one, whose
    counts are all 0. Other columns are left out, so their names cannot clash.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts = count_texts(part["text"])
            columns = [part[c] for c in keep] + [pa.array(counts[c], pa.int64()) for c in COUNTS]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, *COUNTS])

    kinds = dict(df.select(*keep).dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), *(f"{c} bigint" for c in COUNTS)])
    return df.select(*keep, "text").mapInArrow(count, schema)


def ratios() -> dict[str, Column]:
    """Length-free statistics over the ``COUNTS``, 0 for texts without words; a high value is suspicious."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "shouts_per_word": F.col("n_shouts") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "stutter_share": F.col("n_same_as_last") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)).cast("double"),
        "upper_share": F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1)).cast("double"),
        "digit_share": F.col("n_digits") / F.greatest(F.col("word_chars"), F.lit(1)).cast("double"),
        "chars_per_word": F.col("word_chars") / words,
    }


def rows_with_counts(df: DataFrame) -> DataFrame:
    """Each row of ``df`` as the struct ``row``, and the ``COUNTS`` of its ``text`` beside it."""
    return with_counts(df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), "text"), ("row",))
