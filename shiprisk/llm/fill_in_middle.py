"""Fill-in-the-middle training texts: a text is cut twice and its middle moved to the end.

A unit is a word with the white space before it, or white space at the end of a text. One
match of ``(unit)*`` over the whole text keeps the end of every repetition. Their number and
the two ends at which to cut are read from that list, so no code runs for each unit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.tables import read_table
from shiprisk.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Possessive repeats never go back, so that the match takes linear time.
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")


def rearrange(text: str, draws: tuple[int, int, int, int], moved_percent: int, suffix_first_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, characters of prefix and middle, and the rearranged text.

    The first two draws place the cuts, the third decides whether the text is rearranged at
    all, the fourth whether its suffix comes first.
    """
    ends = UNITS.fullmatch(text).ends(1)
    n = len(ends)
    if not text or draws[2] % 100 >= moved_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = (ends[units - 1] if units else 0 for units in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first_percent:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(documents: DataFrame, seed: int = 42, moved_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for each row of ``documents``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` for texts
    left as they are: those not drawn, empty ones and those that hold one of the marks. A NULL
    text counts as empty. All draws follow from ``seed`` and ``doc_id`` (NULL: as an empty
    one), so reruns agree and repeated rows are cut alike. Other columns are left out. A task
    holds one text and some 50 bytes for each of its units at a time.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for key, text in zip(part["key"].to_pylist(), part["text"].to_pylist(), strict=True):
                digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
                draws = tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))
                rows.append(rearrange(text or "", draws, moved_percent, suffix_first_percent))
            n, form, prefix, middle, output = zip(*rows, strict=True)
            columns = [part["doc_id"], pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), "text")
    return rows.mapInArrow(cut, f"doc_id {dict(documents.dtypes)['doc_id']}, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that a rearranged one was made from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    moved = F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(moved)


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of the rearranged text and of the text rebuilt from it."""
    rows = fill_in_middle(read_table(spark, tables_dir, "documents"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(original_text(), 256).alias("restored_sha256")]
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
