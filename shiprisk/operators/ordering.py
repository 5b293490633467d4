"""Exact ordered selection and gap-free numbering without a global sort.

A global ``orderBy().limit(n)`` or an unpartitioned window funnels every row
through one task. The operators here stay distributed:

* Identical rows are interchangeable, so rows are first collapsed into
  ``(distinct row, count)`` pairs by a partial aggregation. A copy group holding a
  third of all rows becomes one row before any shuffle, and is expanded again at
  the end in bounded chunks spread over tasks.
* Rows are cut into order-preserving buckets: the high 16 bits of a uniform
  32-bit hash, or approximate quantiles of a numeric key. Per-bucket counts are a
  small table (at most a few tens of thousands of rows) whose running totals the
  driver computes. A cut by hash is narrowed to one bucket, then to one hash value, and
  only the few rows with that value are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.session import ensure_checkpoint_dir

HASH_BUCKET_SHIFT = 16  # 32-bit hash >> 16: 65,536 order-preserving buckets
EXPAND_CHUNK = 1 << 16  # rows generated per chunk when expanding counts
ROWS_PER_BUCKET = 500_000  # target distinct rows per bucket when numbering


def _spread(chunks: DataFrame) -> DataFrame:
    """Spread chunk descriptors of large counts over the cluster's task slots.

    The partition count is explicit, so adaptive execution keeps it although the
    descriptors themselves are tiny.
    """
    return chunks.repartition(chunks.sparkSession.sparkContext.defaultParallelism, "_chunk")


def expand(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK, most: int | None = None) -> DataFrame:
    """Emit each row ``count_col`` times (0 drops it); ``most`` is the largest count, if known.

    Rows with at most ``chunk`` copies expand in place. Larger counts are cut into
    chunks of at most ``chunk`` copies that are spread over tasks first, so one huge
    count does not make one task generate all of its copies.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col).cast("long")
    small = df.where((n > 0) & (n <= chunk)).select(
        *cols, F.explode(F.array_repeat(F.lit(0), n.cast("int"))).alias("_r")).drop("_r")
    if most is not None and most <= chunk:
        return small
    chunks = df.where(n > chunk).select(
        *cols, n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / chunk).cast("long") - 1)).alias("_chunk"))
    size = F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_chunk") * chunk)
    large = _spread(chunks).select(*cols, F.explode(F.array_repeat(F.lit(0), size.cast("int"))).alias("_r")).drop("_r")
    return small.unionByName(large)


def expand_numbered(df: DataFrame, start_col: str, count_col: str, index_col: str,
                    chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Emit each row ``count`` times numbered ``start .. start + count - 1`` (large counts spread as in ``expand``)."""
    cols = [c for c in df.columns if c not in (start_col, count_col)]
    n = F.col(count_col).cast("long")
    start = F.col(start_col).cast("long")
    small = df.where((n > 0) & (n <= chunk)).select(
        F.explode(F.sequence(start, start + n - 1)).alias(index_col), *cols)
    chunks = df.where(n > chunk).select(
        *cols, start.alias("_s"), n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / chunk).cast("long") - 1)).alias("_chunk"))
    lo = F.col("_s") + F.col("_chunk") * chunk
    hi = F.least(lo + chunk, F.col("_s") + F.col("_n")) - 1
    large = _spread(chunks).select(F.explode(F.sequence(lo, hi)).alias(index_col), *cols)
    return small.unionByName(large)


def collapse(df: DataFrame, count_col: str = "_count") -> DataFrame:
    """Distinct rows with their multiplicity (partial aggregation collapses copies map-side)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def _cut(bucket_counts: list[tuple[int, int]], n: int) -> tuple[int, int]:
    """Bucket holding the n-th row in order, and how many rows to take from it.

    Returns ``(bucket, remaining)``: all buckets below ``bucket`` are taken whole and
    ``remaining`` rows come from ``bucket`` itself.
    """
    seen = 0
    for bucket, count in sorted(bucket_counts):
        if seen + count >= n:
            return bucket, n - seen
        seen += count
    last = max((b for b, _ in bucket_counts), default=-1)
    return last + 1, 0


def quantile_buckets(df: DataFrame, col: str, out_col: str, buckets: int) -> DataFrame:
    """Add ``out_col``: an order-preserving bucket number from approximate quantiles of ``col``.

    Only the ``buckets - 1`` cut points reach the driver; rows are bucketed by a
    binary search in the JVM (``Bucketizer``).
    """
    cuts = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(df.approxQuantile(col, probs, 1 / (4 * buckets))))
    if not cuts:
        return df.withColumn(out_col, F.lit(0.0))
    bucketed = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol=col, outputCol=out_col,
                          handleInvalid="keep").transform(df)
    # NULL keys come first, as in an ascending sort.
    return bucketed.withColumn(out_col, F.when(F.col(col).isNull(), -1.0).otherwise(F.col(out_col)))


def first_rows_by_hash(df: DataFrame, n: int, hash_col: str, tiebreak: Sequence[str],
                       shift: int = HASH_BUCKET_SHIFT) -> tuple[Column, DataFrame]:
    """Plan for taking the first ``n`` rows ordered by ``(hash_col, *tiebreak)``.

    ``hash_col`` must hold a uniform unsigned 32-bit hash. Returns a predicate that is true
    for rows with a hash wholly inside the first ``n``, and the distinct rows of the hash at
    which the cut falls with a ``_take`` count (copies to take). Those are few and are
    checkpointed, so a plan that uses both reads ``df`` once.
    """
    bucket = F.shiftright(F.col(hash_col), shift)
    counts = [(r["_b"], r["_c"]) for r in
              df.groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_c")).collect()]
    return first_rows_from_counts(df, n, hash_col, tiebreak, counts, shift)


def first_rows_from_counts(df: DataFrame, n: int, hash_col: str, tiebreak: Sequence[str],
                           counts: list[tuple[int, int]], shift: int = HASH_BUCKET_SHIFT) -> tuple[Column, DataFrame]:
    """``first_rows_by_hash`` with the per-bucket row counts already known."""
    bucket, remaining = _cut(counts, n)
    cut = bucket << shift
    if not remaining:
        return F.col(hash_col) < cut, df.where(F.lit(False)).withColumn("_take", F.lit(0).cast("long"))
    inside = df.where(F.shiftright(F.col(hash_col), shift) == bucket)
    hashes = inside.groupBy(F.col(hash_col).alias("_b")).agg(F.count(F.lit(1)).alias("_c")).collect()  # 2^shift at most
    cut, remaining = _cut([(r["_b"], r["_c"]) for r in hashes], remaining)
    order = [F.col(c) for c in (*tiebreak, *[c for c in df.columns if c not in (hash_col, *tiebreak)])]
    before = F.coalesce(F.sum("_count").over(
        Window.partitionBy(hash_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    take = F.greatest(F.lit(0), F.least(F.col("_count"), F.lit(remaining) - before))
    edge = collapse(df.where(F.col(hash_col) == cut)).withColumn("_take", take).drop("_count")
    ensure_checkpoint_dir(df.sparkSession)
    return F.col(hash_col) < cut, edge.checkpoint(eager=True)


def first_rows(df: DataFrame, n: int, hash_col: str, tiebreak: Sequence[str]) -> DataFrame:
    """Exactly the first ``n`` rows ordered by ``(hash_col, *tiebreak)`` (all rows when fewer)."""
    whole, edge = first_rows_by_hash(df, n, hash_col, tiebreak)
    return df.where(whole).unionByName(expand(edge, "_take"))


def row_index(df: DataFrame, order_by: str, index_col: str = "row_index",
              rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Number rows ``0 .. N-1`` along a numeric column, ascending, NULLs first; ties in any order.

    Distinct rows are checkpointed once, cut into quantile buckets of about
    ``rows_per_bucket`` rows, and numbered within each bucket by a window whose
    offsets come from the bucket totals.
    """
    ensure_checkpoint_dir(df.sparkSession)
    distinct = collapse(df).checkpoint(eager=True)
    k = distinct.count()
    parts = max(1, min(65_536, math.ceil(k / rows_per_bucket)))
    bucketed = quantile_buckets(distinct.withColumn("_k", F.col(order_by).cast("double")), "_k", "_b", parts).drop("_k")
    totals = sorted((r["_b"], r["_c"]) for r in
                    bucketed.groupBy("_b").agg(F.sum("_count").alias("_c")).collect())
    offsets, seen = [], 0
    for b, c in totals:
        offsets.append((b, seen))
        seen += c
    # At most 65,536 bucket offsets: a bounded table, safe to broadcast.
    offset_table = df.sparkSession.createDataFrame(offsets, "_b double, _off long")
    others = [F.col(c) for c in df.columns if c != order_by]
    w = Window.partitionBy("_b").orderBy(F.col(order_by), *others).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_off") + F.coalesce(F.sum("_count").over(w), F.lit(0))
    numbered = bucketed.join(F.broadcast(offset_table), "_b").withColumn("_start", start).drop("_b", "_off")
    return expand_numbered(numbered, "_start", "_count", index_col)


def prefix_sum(df: DataFrame, order_col: str, value_col: str, out_col: str,
               buckets: int | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be numeric and distinct per row (aggregate first). The rows are
    checkpointed, cut into approximate-quantile buckets of about ``rows_per_bucket``
    rows (unless ``buckets`` is given), and summed within each bucket by a window;
    bucket totals (a bounded table) supply the offsets.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.withColumn("_k", F.col(order_col).cast("double")).checkpoint(eager=True)
    if buckets is None:
        buckets = max(1, min(65_536, math.ceil(rows.count() / rows_per_bucket)))
    bucketed = quantile_buckets(rows, "_k", "_b", buckets).drop("_k")
    totals = sorted((r["_b"], r["_t"] or 0) for r in
                    bucketed.groupBy("_b").agg(F.sum(value_col).alias("_t")).collect())
    offsets, seen = [], 0
    for b, t in totals:
        offsets.append((b, seen))
        seen += t
    # At most ``buckets`` offsets: a bounded table, safe to broadcast.
    value_type = df.schema[value_col].dataType.simpleString()
    offset_table = df.sparkSession.createDataFrame(offsets, f"_b double, _off {value_type}")
    w = Window.partitionBy("_b").orderBy(F.col(order_col)).rowsBetween(Window.unboundedPreceding, -1)
    running = F.col("_off") + F.coalesce(F.sum(value_col).over(w), F.lit(0))
    return bucketed.join(F.broadcast(offset_table), "_b").withColumn(out_col, running).drop("_b", "_off")
