"""Mixing document sources to target weights.

Every source gets a share of the mix by its weight, but no more than ``max_epochs`` times
its own words. What a capped source cannot supply goes to the others, again by weight,
until no source is above its cap. A source then supplies whole repetitions of all its
documents, and a seeded part of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprisk.llm.tables import read_table, written

WORD = r"[^\x20\x09-\x0D]+"
#: Documents draw a number of 63 bits; its leading 16 bits choose a bucket.
_BUCKET_BITS = 47


def draw(seed: int) -> Column:
    """A document's place in the seeded order of its source, from its id and text."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of sources with ``size`` and ``weight``.

    Each round is one small aggregation: it clamps the sources that reached their cap and
    raises the level (words per unit of weight) for the rest.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        r = sources.agg(
            F.sum(F.when(full, cap)).alias("filled"), F.sum(F.when(~full, F.col("weight"))).alias("free"), F.count_if(full).alias("n")
        ).first()
        if r.n == clamped or not r.free:
            break
        clamped, level = r.n, (total - (r.filled or 0.0)) / r.free
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")) if r.free else cap)


def plan_mix(sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """What each source supplies: ``source, source_size, target, whole, cut``.

    ``sizes`` has ``source, size, draw`` for each document, ``weights`` has ``source, weight``
    (positive). A document goes into the mix ``whole`` times, and once more if its ``draw`` is
    at most ``cut``; the words taken differ from the target by half a document at most (but
    for copies with the same id and text, which share a draw and so go together).
    """
    buckets = written(
        sizes.groupBy("source", F.shiftright("draw", _BUCKET_BITS).alias("bucket")).agg(F.sum("size").alias("words")), "mix-buckets"
    )
    sources = buckets.groupBy("source").agg(F.sum("words").alias("size"))
    sources = sources.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source")).select("s.source", "size", "weight")
    sources = written(sources, "mix-sources")
    total = share * (sources.agg(F.sum("size")).first()[0] or 0)
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0)
    plan = water_fill(sources, total, max_epochs).select(
        "source", F.col("size").alias("source_size"), "target", F.floor(rate).alias("whole"), ((rate - F.floor(rate)) * F.col("size")).alias("part")
    )
    # The bucket in which the running sum passes the part, then the last document before it.
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    edge = buckets.withColumn("before", before).alias("b").join(plan.alias("p"), F.expr("b.source <=> p.source"))
    edge = edge.where("before < part and part <= before + words").select(F.col("b.source").alias("source"), "bucket", "before", "part")
    rows = sizes.alias("s").join(edge.alias("e"), F.expr("s.source <=> e.source and shiftright(s.draw, 47) = e.bucket"))
    run = F.sum("size").over(Window.partitionBy("e.source").orderBy("draw")) - F.col("size") / 2
    cuts = (
        rows.select("e.source", "bucket", "draw", (F.col("before") + run <= F.col("part")).alias("taken"))
        .groupBy("source")
        .agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("draw"))), F.min(F.shiftleft("bucket", _BUCKET_BITS)) - 1).alias("cut"))
    )
    cuts = cuts.withColumnRenamed("source", "cut_source")
    plan = plan.join(cuts, F.expr("source <=> cut_source"), "left")
    return written(plan.select("source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")), "mix-plan")


def cycle_weights(documents: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weights that repeat ``cycle`` over the sources in code-point order, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(order) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return documents.select("source").distinct().select("source", F.get(weights, F.pmod(place, F.lit(len(cycle)))).alias("weight"))


def mix(documents: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """``doc_id, source, draw, size`` of each row of ``documents``, and the plan for its sources.

    ``share`` is the size of the mix as a part of all words. NULL and empty texts have size 0;
    a NULL source is a source of its own; an empty table gives an empty result.
    """
    sizes = documents.select("doc_id", "source", draw(seed).alias("draw"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = written(sizes, "mix-sizes")
    plan = plan_mix(sizes, cycle_weights(sizes, cycle), share, max_epochs)
    return sizes, plan.select(F.struct("*").alias("plan"))


def copies(drawn: Column) -> Column:
    """How often a row goes into the mix by its source's plan."""
    return F.col("plan.whole") + (drawn <= F.col("plan.cut")).cast("long")


def mixed_rows(documents: DataFrame, seed: int = 11) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as the plan takes it, or not at all."""
    _, plan = mix(documents, seed=seed)
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    rows = documents.select(row, "source", draw(seed).alias("drawn")).join(plan, F.expr("source <=> plan.source"))
    again = F.sequence(F.lit(1).cast("long"), copies(F.col("drawn")))
    return rows.where(copies(F.col("drawn")) > 0).select("row", F.explode(again).alias("copy")).select("row.*")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and its source's target."""
    sizes, plan = mix(read_table(spark, tables_dir, "documents"))
    rows = sizes.join(plan, sizes["source"].eqNullSafe(F.col("plan.source")))
    return rows.select("doc_id", "size", "plan.source_size", "plan.target", (F.col("size") * copies(F.col("draw"))).alias("taken"))
