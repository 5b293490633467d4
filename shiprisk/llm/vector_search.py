"""Exact search for the vectors with the largest inner product, over Voronoi cells.

Each vector belongs to its nearest pivot, and to a shell around that pivot by its distance.
For a query q and a vector x at distance d from pivot p, the score q.x lies within |q| d of
q.p. From the size and radius of each shell alone, a query thus learns a score that its
``k`` best surely reach, and which shells can hold such scores. It travels to those only.
Shells are packed into blocks of bounded size (a large one, such as many copies of one
vector, is split), each block is solved by a matrix product, and the best of all blocks win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprisk.llm.tables import read_table, written

SHELLS = 8
PIVOT_ROWS = 5000
BLOCK_ROWS = 16_384
#: Queries that one task compares with a block.
QUERY_ROWS = 100_000
SCALE = 64.0


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(SCALE * x); shorter ones are padded with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def best_of(queries: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of each query as (query, row, score), without rows that carry the query's own id.

    ``row_ids`` ascend, so that among equal scores the first rows win.
    """
    small = np.abs(queries).sum(1).max(initial=0) * np.abs(rows).max(initial=0) * len(rows) < 2**52
    scores = (queries @ rows.T if small else queries.astype(np.int64) @ rows.astype(np.int64).T).astype(np.int64)
    allowed = own[:, None] != row_ids
    if small:  # the row's place joins the score in one number, so that a partial sort settles ties
        key = np.where(allowed, scores * len(rows) - np.arange(len(rows)), -(2**62))
        top = np.argpartition(-key, k - 1, axis=1)[:, :k] if len(rows) > k else np.tile(np.arange(len(rows)), (len(queries), 1))
    else:
        top = np.stack([np.lexsort((np.arange(len(rows)), -s, ~a))[:k] for s, a in zip(scores, allowed, strict=True)])
    query = np.repeat(np.arange(len(queries)), top.shape[1])
    row = top.ravel()
    keep = allowed[query, row]
    return query[keep], row[keep], scores[query[keep], row[keep]]


def search(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int | None = None) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best candidates of each query.

    ``vectors`` has ``vec_id`` and ``embedding``. Every row is a candidate for all queries but
    those of the same id; equal scores rank by smaller id. Rows with a NULL id or an unusable
    vector take no part; vectors of different lengths compare on what they share; repeated
    queries are answered once; without usable vectors the result is empty. Pivots are a bounded
    sample and only steer the work: one for each ``PIVOT_ROWS`` rows, 64 to 1024, unless given.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    kind = dict(rows.dtypes)["embedding"]
    total, width = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not total:
        return rows.selectExpr("vec_id query_id", "0 rank", "vec_id", "0L score")
    pivots = pivots or min(1024, max(64, total // PIVOT_ROWS))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toArrow()
    centers = np.unique(matrix(sample["embedding"], width), axis=0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["embedding"], width)
            squares = (x * x).sum(1)[:, None] - 2 * x @ centers.T + (centers * centers).sum(1)
            cell = squares.argmin(1)
            far = np.sqrt(((x - centers[cell]) ** 2).sum(1))
            # Shells widen by a fixed factor, so that any scale of distances uses them.
            shell = np.clip(np.log2(far + 1), 0, SHELLS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["embedding"], pa.array(cell * SHELLS + shell), pa.array(far)], names=["vec_id", "embedding", "shell", "far"]
            )

    rows = written(rows.mapInArrow(assign, f"vec_id bigint, embedding {kind}, shell bigint, far double"), "vector-cells")
    summary = rows.groupBy("shell").agg(F.count("*").alias("n"), F.max("far").alias("radius")).orderBy("shell").toArrow().to_pydict()
    shells, counts, radii = (np.array(summary[c]) for c in ("shell", "n", "radius"))
    parts = -(-counts // BLOCK_ROWS)
    first, block, room = np.zeros(len(centers) * SHELLS, np.int64), 0, BLOCK_ROWS
    for shell, n, m in zip(shells, counts, parts, strict=True):
        if n > room:
            block, room = block + 1, BLOCK_ROWS
        first[shell] = block
        block, room = (block, room - n) if m == 1 else (block + m, BLOCK_ROWS)
    split = np.ones(len(first), np.int64)
    split[shells] = parts

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(first[shells], kind="stable")
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                q = matrix(part["embedding"], width)
                near = (q @ centers.T)[:, shells // SHELLS]
                slack = np.linalg.norm(q, axis=1)[:, None] * radii * (1 + 1e-9) + 1e-6
                low = near - slack
                best = np.argsort(-low, axis=1)
                enough = (np.cumsum(counts[best], axis=1) > k).argmax(1)  # one more than k: the query may be among them
                floor = np.take_along_axis(low, best, 1)[np.arange(len(q)), enough] if counts.sum() > k else np.full(len(q), -np.inf)
                query, shell = np.nonzero((near + slack >= floor[:, None])[:, order])
                shell = shells[order[shell]]
                times = split[shell]
                query = np.repeat(query, times)
                goal = np.repeat(first[shell], times) + np.arange(len(query)) - np.repeat(np.cumsum(times) - times, times)
                pairs = np.unique(np.stack([query, goal]), axis=1)
                sent = part.take(pa.array(pairs[0]))
                yield pa.RecordBatch.from_arrays([pa.array(pairs[1]), sent["vec_id"], sent["embedding"]], names=["block", "vec_id", "embedding"])

    def solve(data: pa.Table, asked: pa.Table) -> pa.Table:
        data = data.sort_by("vec_id")
        x, ids, own = matrix(data["embedding"], width), data["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        found = []
        for at in range(0, len(asked) if len(data) else 0, 256):
            q, row, score = best_of(matrix(asked["embedding"].slice(at, 256), width), x, ids, own[at : at + 256], k)
            found.append(np.stack([own[at + q], ids[row], score]))
        found = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2]})

    blocks = rows.withColumn("block", F.get(F.lit(first.tolist()), F.col("shell").cast("int")) + F.pmod(F.xxhash64("vec_id"), F.get(F.lit(split.tolist()), F.col("shell").cast("int"))))
    queries = rows.where(is_query).select("vec_id", "embedding").dropDuplicates(["vec_id", "embedding"])
    turns = -(-queries.count() // QUERY_ROWS) or 1
    turn = F.pmod(F.xxhash64("vec_id", F.lit("turn")), F.lit(turns).cast("bigint"))
    asked = queries.mapInArrow(route, f"block bigint, vec_id bigint, embedding {kind}").withColumn("turn", turn)
    blocks = blocks.select("block", "vec_id", "embedding", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(turns - 1).cast("bigint"))).alias("turn"))
    found = blocks.groupBy("block", "turn").cogroup(asked.groupBy("block", "turn")).applyInArrow(solve, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
