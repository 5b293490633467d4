"""Quality rules whose cutoffs keep the share of wrongly rejected good documents small.

A document is rejected when one of its statistics exceeds the cutoff of its stratum (its
language). Cutoffs come from labelled documents, in two halves. One half proposes a ladder
of cutoff sets, from lenient to strict. The other half tests the sets in this order: a set
passes if an exact binomial bound says that it rejects at most ``max_false_rejection`` of
the good documents, and testing stops at the first set that fails. Testing in a fixed order
needs no correction along the ladder; across strata the error chance is shared out evenly
(Bonferroni). So with a chance of at least ``1 - error`` all strata hold their limit at once.
In a stratum without a set that passed, only the fixed base rule rejects documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.tables import read_table, written
from shiprisk.llm.text_stats import ratios, rows_with_counts, with_counts

#: Statistics that rules may cut off from above.
RULES = ("symbols_per_word", "shouts_per_word", "stutter_share", "dup_line_share", "upper_share")
#: Share of good documents above each rule's cutoff, for each rung of the ladder.
LADDER = (0.0, 0.001, 0.002, 0.005, 0.01)


def binomial_cdf(hits: int, n: int, p: float) -> float:
    """P(X <= hits) for X ~ Binomial(n, p)."""
    if hits >= n:
        return 1.0
    logs = [
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
        for k in range(hits + 1)
    ]
    return min(1.0, math.fsum(map(math.exp, logs)))


def within_limit(hits: int, n: int, limit: float, error: float) -> bool:
    """Whether the exact upper confidence bound of a rate, seen as ``hits`` of ``n``, is at most ``limit``."""
    return n > 0 and hits < n * limit and binomial_cdf(hits, n, limit) <= error


def base_failed() -> Column:
    """Too short, or over a fifth of the words in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def fit_cutoffs(
    stats: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05
) -> dict[str, dict[str, float]]:
    """Cutoffs by stratum: ``{stratum: {rule: cutoff}}``.

    ``stats`` has ``doc_id``, ``stratum`` and the ``RULES``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; other values are ignored, and so are ids with both labels).
    Among the sets that pass, the most lenient one with the most bad documents rejected wins.
    A stratum without a passing set is left out, as are those with too few labelled
    documents for any test.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
    rows = (
        stats.join(known.where("quality = most"), "doc_id")
        .withColumn("proposes", F.pmod(F.crc32(F.concat(F.lit("half "), F.col("doc_id").cast("string"))), F.lit(2)) == 0)
        .withColumn("stratum", F.coalesce("stratum", F.lit("")))
    )
    rungs = F.array(*[F.lit(1.0 - share) for share in LADDER])
    ladder = rows.where("quality = 1").groupBy("stratum").agg(
        F.count_if(~F.col("proposes")).alias("tests"),
        *[F.percentile_approx(F.when(F.col("proposes"), F.col(rule)), rungs, F.lit(100_000)).alias(f"cut_{rule}") for rule in RULES]
    )
    fewest = math.ceil(math.log(error) / math.log1p(-max_false_rejection))
    cuts = {r.stratum: r for r in ladder.where(F.col("tests") >= fewest).collect() if r[f"cut_{RULES[0]}"]}
    if not cuts:
        return {}
    cut = {rule: F.create_map(*[F.lit(x) for name, r in cuts.items() for x in (name, r[f"cut_{rule}"])])[F.col("stratum")] for rule in RULES}
    rejects = [F.sum(F.greatest(*[F.col(rule) > cut[rule][k] for rule in RULES]).cast("long")).alias(f"r{k}") for k in range(len(LADDER))]
    tested = rows.where(F.col("stratum").isin(list(cuts))).groupBy("stratum", "quality", "proposes").agg(F.count("*").alias("n"), *rejects)
    counts = {(r.stratum, r.quality, r.proposes): r for r in tested.collect()}

    chosen = {}
    for stratum, cut in cuts.items():
        good, bad = counts.get((stratum, 1, False)), counts.get((stratum, 0, True))
        best = None
        for k in range(len(LADDER)):
            if not good or not within_limit(good[f"r{k}"], good.n, max_false_rejection, error / len(cuts)):
                break
            caught = bad[f"r{k}"] if bad else 0
            if best is None or caught > best[0]:
                best = caught, k
        if best:
            chosen[stratum] = {rule: float(cut[f"cut_{rule}"][best[1]]) for rule in RULES}
    return chosen


def verdict(cutoffs: dict[str, dict[str, float]], stratum: Column) -> Column:
    """Whether a row with counts and ratios is kept, by the base rule and its stratum's cutoffs."""

    def over(cuts: dict[str, float]) -> Column:
        return F.greatest(*[F.col(rule) > F.lit(cut) for rule, cut in cuts.items()])

    rejected = F.lit(False)
    for name, cuts in cutoffs.items():
        rejected = F.when(F.coalesce(stratum, F.lit("")) == name, over(cuts)).otherwise(rejected)
    return ~base_failed() & ~rejected


def judge(documents: DataFrame, labels: DataFrame, **limits: float) -> tuple[DataFrame, dict[str, dict[str, float]]]:
    """Counts and verdict of every row (``doc_id``, the counts, ``base_failed``, ``kept``), and the cutoffs behind them.

    NULL and empty texts have no words and fail the base rule. Rows repeat as often as in the
    input. An empty label table certifies no cutoff, so the base rule alone decides.
    """
    rows = documents.select("doc_id", "text", F.col("lang").cast("string").alias("stratum"))
    stats = written(with_counts(rows, ("doc_id", "stratum")), "text-stats")
    stats = stats.withColumn("base_failed", base_failed()).withColumns(ratios())
    cutoffs = fit_cutoffs(stats.where("not base_failed"), labels, **limits)
    return stats.withColumn("kept", verdict(cutoffs, F.col("stratum"))), cutoffs


def keep_by_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with all their columns.

    NULL and empty texts fail the base rule and go.
    """
    _, cutoffs = judge(documents, labels)
    return rows_with_counts(documents).withColumns(ratios()).where(verdict(cutoffs, F.col("row.lang").cast("string"))).select("row.*")


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the quality rules on every document."""
    judged, _ = judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
