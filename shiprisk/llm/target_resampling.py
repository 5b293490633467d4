"""Drawing documents so that their words follow those of a target collection.

Words fall into a fixed number of buckets. A bucket's gain is the logarithm of how much more
often the target uses it. The mean gain of a document's words is its weight, and a draw without
replacement by weight is a top-k by weight plus random noise (the Gumbel trick).

The k-th score is found without sorting the table. Each task finds the median of its open keys.
The median of these medians, weighted by how many keys each stands for, has at least a quarter
of all open keys on either side, so each round closes a fixed share of them, until the cutoff
is among a few. Only the winners are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiprisk.llm.tables import read_table, written
from shiprisk.llm.words import segment, slices

#: Words are runs of letters a-z, digits and characters beyond ASCII.
WORD_BYTE = np.array([b >= 128 or chr(b).isdigit() or "a" <= chr(b) <= "z" for b in range(256)])
#: Open keys that the driver sorts at the end of a search.
LAST_KEYS = 4096
#: Bytes of a word that all words of a batch are hashed by together; the rest of a longer one is hashed alone.
COMMON_BYTES = 48
ORDER = ("low", "no_id", "doc_id", "row")


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _crc_more(state: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Running CRC-32 states (before the final inversion) after the bytes of each word."""
    length = end - start
    order = np.argsort(-np.minimum(length, COMMON_BYTES), kind="stable")
    out, at, length = state[order], start[order], length[order]
    for k in range(min(COMMON_BYTES, int(length.max(initial=0)))):
        live = np.searchsorted(-np.minimum(length, COMMON_BYTES), -k)
        out[:live] = _CRC[(out[:live] ^ data[at[:live] + k]) & 255] ^ out[:live] >> 8
    for i in np.flatnonzero(length > COMMON_BYTES):
        rest = data[at[i] + COMMON_BYTES : at[i] + length[i]].tobytes()
        out[i] = zlib.crc32(rest, int(out[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    state = np.empty_like(out)
    state[order] = out
    return state


def word_features(texts: pa.Array, buckets: int, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every run of 1 to ``longest`` words, and the number of words of each text.

    The words of a run are joined by one space, with A-Z in lower case; repeats count.
    """
    w = segment(texts, lower=True, word_byte=WORD_BYTE)
    text, first = w.text_of_word(), np.arange(len(w.start))
    state, found = np.full(len(first), 0xFFFFFFFF, np.uint32), []
    for k in range(longest):
        if k:
            inside = first + k < w.bounds[1:][text[first]]
            first, state = first[inside], state[inside]
            state = _CRC[(state ^ np.uint32(32)) & 255] ^ state >> 8
        state = _crc_more(state, w.data, w.start[first + k], w.end[first + k])
        found.append(((state ^ np.uint32(0xFFFFFFFF)) % np.uint32(buckets), text[first]))
    bucket, text = (np.concatenate(x) for x in zip(*found, strict=True))
    return bucket, text, w.counts


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for part in slices(batches):
            counts += np.bincount(word_features(part["text"], buckets, longest)[0], minlength=buckets)
        bucket = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(counts[bucket])], names=["bucket", "n"])

    table = texts.select("text").mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm of each bucket's share of the target over its share of the source, with one more feature in each bucket."""
    n, s, t = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(source.tolist(), target.tolist(), strict=True)])


def with_weights(documents: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each row; a text without words has weight 0."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            bucket, text, words = word_features(part["text"], len(gains), longest)
            n = np.bincount(text, minlength=part.num_rows)
            sums = np.bincount(text, gains[bucket], minlength=part.num_rows).astype(np.int64)
            columns = [part["doc_id"], *(pa.array(x, pa.int64()) for x in (words, n, sums // np.maximum(n, 1)))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {dict(documents.dtypes)['doc_id']}, n_words long, n_features long, weight long")


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The median key of a task on each side of the pivot, with the number of keys it stands for."""
    parts = [b for b in batches if b.num_rows]
    if parts:
        table = pa.Table.from_batches(parts)
        table = table.sort_by([(c, "ascending") for c in table.column_names])
        above = table["above"].to_numpy()
        edge = int(np.searchsorted(above, 1))
        sides = [(a, b) for a, b in ((0, edge), (edge, len(above))) if b > a]
        found = table.take(pa.array([(a + b - 1) // 2 for a, b in sides]))
        yield from found.append_column("n", pa.array([b - a for a, b in sides], pa.int64())).combine_chunks().to_batches()


def nth_key(keys: DataFrame, n: int) -> dict:
    """The ``n``-th smallest row of ``keys`` (from 1), compared by its columns in order; no two rows may be equal.

    Tables of open keys are written anew whenever an eighth is left, so that all rounds
    together read a small multiple of the first one.
    """
    columns, kinds = keys.columns, dict(keys.dtypes)
    key, above = F.struct(*columns), F.lit(0)
    schema = ", ".join(["above int", *(f"{c} {kinds[c]}" for c in columns), "n long"])
    stored = None
    while True:
        found = keys.select(above.alias("above"), *columns).mapInArrow(_medians, schema).collect()
        side = int(n > sum(r.n for r in found if not r.above))
        if side:
            n -= sum(r.n for r in found if not r.above)
        medians = sorted((tuple(r[c] for c in columns), r.n) for r in found if r.above == side)
        size = sum(count for _, count in medians)
        keys = keys.where(above == side)
        if size <= LAST_KEYS:
            return dict(zip(columns, sorted(tuple(r) for r in keys.collect())[n - 1], strict=True))
        stored = stored or size
        if 8 * size <= stored:
            keys, stored = written(keys, "open-keys"), size
        half = np.searchsorted(np.cumsum([count for _, count in medians]), size / 2)
        pivot = dict(zip(columns, medians[half][0], strict=True))
        above = (key > _literal(pivot, kinds)).cast("int")


def _literal(key: dict, kinds: dict[str, str]) -> F.Column:
    return F.struct(*[F.lit(value).cast(kinds[c]).alias(c) for c, value in key.items()])


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``rank`` by ``ORDER``, from 1, numbered range by range."""
    spark = rows.sparkSession
    rows = written(rows.repartitionByRange(*ORDER).withColumn("range", F.spark_partition_id()), "winners")
    sizes = sorted(rows.groupBy("range").count().collect())
    before = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    offsets = spark.createDataFrame([(r.range, b) for r, b in zip(sizes, before[:-1], strict=True)], "range int, before long")
    place = F.row_number().over(Window.partitionBy("range").orderBy(*ORDER))
    return rows.join(F.broadcast(offsets), "range").withColumn("rank", F.col("before") + place)


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000, longest: int = 1, seed: int = 2024) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of each row of ``documents``; undrawn ones have no rank.

    Draws ``percent`` of the documents with at least ``min_words`` words, by the likeness of
    their words to the ``text`` of ``target``. Ties go to the smaller id, then to any. NULL texts
    count as empty and are never drawn. Repeated rows are drawn one by one, and rows without an
    id share their noise and come last among ties. Other columns are left out. An empty target
    favours rare words.
    """
    gains = bucket_gains(bucket_counts(documents, buckets, longest), bucket_counts(target, buckets, longest))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    rows = with_weights(documents, gains, longest).withColumn("score", F.col("weight") + noise)
    rows = rows.withColumns({"low": -F.col("score"), "no_id": F.isnull("doc_id").cast("int"), "row": F.monotonically_increasing_id()})
    rows = written(rows, "weighted-documents")
    large = rows.where(F.col("n_words") >= min_words)
    columns = ("doc_id", "n_features", "weight", "score", "rank")
    undrawn = rows.withColumn("rank", F.lit(None).cast("long"))
    drawn = percent * large.count() // 100
    if not drawn:
        return undrawn.select(*columns)
    last = _literal(nth_key(large.select(*ORDER), drawn), dict(rows.dtypes))
    wins = (F.col("n_words") >= min_words) & (F.struct(*ORDER) <= last)
    return ranked(rows.where(wins)).select(*columns).unionByName(undrawn.where(~wins).select(*columns))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, score and rank of every document for a draw that resembles the benchmark texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
