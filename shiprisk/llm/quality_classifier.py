"""A quality score from a sparse ensemble of rules over text statistics.

A small random forest finds conjunctions of thresholds that tell good from bad documents;
each path from a root to a node becomes a rule. Logistic regression with an L1 penalty
weighs the rules and drops most of them. The rest compiles into one Spark column, so
scoring is part of an ordinary projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.tables import read_table, written
from shiprisk.llm.text_stats import ratios, rows_with_counts, with_counts

#: One condition: statistic, True for "at most" and False for "above", threshold.
Condition = tuple[str, bool, float]
FEATURES = (
    "n_words", "symbols_per_word", "shouts_per_word", "repeat_share", "stutter_share",
    "dup_line_share", "upper_share", "digit_share", "chars_per_word",
)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctions and an intercept on the log-odds scale."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...] = ()

    def score(self) -> Column:
        """Probability that a document is good, from its statistics."""
        odds = reduce(lambda a, b: a + b, [F.lit(w) * holds(rule).cast("double") for rule, w in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def holds(rule: tuple[Condition, ...]) -> Column:
    """Whether all conditions of a rule hold."""
    return reduce(lambda a, b: a & b, [F.col(name) <= cut if low else F.col(name) > cut for name, low, cut in rule])


def tree_rules(tree, features: tuple[str, ...]) -> set[tuple[Condition, ...]]:
    """The conjunction that leads to each node below the root of a fitted decision tree."""
    found, open_nodes = set(), [(tree._java_obj.rootNode(), {})]
    while open_nodes:
        node, path = open_nodes.pop()
        if path:
            found.add(tuple(sorted((name, low, cut) for (name, low), cut in path.items())))
        if node.subtreeDepth() == 0:
            continue
        name, cut = features[node.split().featureIndex()], node.split().threshold()
        # A second threshold on the same side only narrows the first.
        open_nodes.append((node.leftChild(), path | {(name, True): min(cut, path.get((name, True), cut))}))
        open_nodes.append((node.rightChild(), path | {(name, False): max(cut, path.get((name, False), cut))}))
    return found


def fit_rules(
    stats: DataFrame, labels: DataFrame, max_rows: int = 100_000, trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 7
) -> RuleEnsemble:
    """Learn an ensemble from the labelled rows of ``stats``.

    ``stats`` has ``doc_id`` and the ``FEATURES``; ``labels`` has ``doc_id`` and ``quality``
    (other values than 0 and 1 are ignored). Learning uses about ``max_rows`` labelled rows,
    chosen by a hash of their id. Without rows of both kinds the score is constant: the share
    of good rows, or 0.5 without any rows.
    """
    known = stats.join(labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label")).distinct(), "doc_id")
    n = known.count()
    if n > max_rows:
        share = int(1_000_000 * max_rows / n)
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < share)
    known = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known).select("label", "features", *FEATURES)
    known = known.repartition(2).cache()
    try:
        sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
        if len(sizes) < 2:
            return RuleEnsemble(60.0 * (1.0 if 1.0 in sizes else -1.0) if sizes else 0.0)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, maxBins=64, featureSubsetStrategy="onethird").fit(known)
        rules = sorted(set().union(*(tree_rules(tree, FEATURES) for tree in forest.trees)))
        if not rules:
            return RuleEnsemble(_log_odds(sizes))
        # A penalty above the share of the rarer kind would drop every rule.
        penalty = min(penalty, 0.1 * min(sizes.values()) / sum(sizes.values()))
        truth = F.array(*[holds(rule).cast("double") for rule in rules])
        table = known.select("label", array_to_vector(truth).alias("rules"))
        fit = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=penalty, maxIter=40, standardization=False).fit(table)
        weights = fit.coefficients.toArray()
        return RuleEnsemble(float(fit.intercept), tuple((r, float(w)) for r, w in zip(rules, weights, strict=True) if w))
    finally:
        known.unpersist()


def _log_odds(sizes: dict[float, int]) -> float:
    return math.log(sizes[1.0] / sizes[0.0])


def held_out(fold: int = 0) -> Column:
    """The fifth of all documents that learning never sees."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == fold, F.lit(False))


#: Scores below this mean a bad document.
THRESHOLD = 0.3


def classify(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, RuleEnsemble]:
    """``doc_id``, ``held_out`` and ``score`` of every row of ``documents``, and the model behind them.

    Scores depend on the text alone. NULL texts count as empty and get a score like any
    other; repeated rows get equal scores; rows with a NULL id are scored but teach nothing.
    """
    stats = written(with_counts(documents), "text-stats").withColumns(ratios()).withColumn("held_out", held_out())
    model = fit_rules(stats.where("not held_out"), labels)
    return stats.select("doc_id", "held_out", model.score().alias("score")), model


def keep_by_score(documents: DataFrame, labels: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """The rows of ``documents`` that score well, with all their columns.

    The model learns from the labelled rows of ``examples``, by default ``documents`` itself.
    Documents that an earlier filter left over hold few bad ones to learn from, or none.
    """
    _, model = classify(documents if examples is None else examples, labels)
    return rows_with_counts(documents).withColumns(ratios()).where(model.score() >= THRESHOLD).select("row.*")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and the decision at ``THRESHOLD``."""
    scored, _ = classify(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
