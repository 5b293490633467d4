"""Classification metrics computed as Spark aggregations.

For class c: ``n_c`` rows are labelled c, ``p_c`` are predicted c, ``tp_c`` are both,
``N`` is the row count and ``w_c = n_c / N``. A ratio with a zero denominator
counts as 0. All confusion-based metrics come from one aggregation of four
counters; only one row per model reaches the driver, if any. A comparison of models first
counts the rows with equal label, score and prediction, so each model scores them once.

The exact ROC AUC groups rows by distinct score and sums
``pos * (neg_below + neg / 2) / (P * N)``, with ``neg_below`` a distributed prefix
sum; ties get half credit. The binned AUC is Spark ML's evaluator with at most
1,000 thresholds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.operators.ordering import prefix_sum
from shiprisk.session import ensure_checkpoint_dir

METRIC_COLUMNS = ("auc", "accuracy", "f1", "weighted_precision", "weighted_recall")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def _count(condition: Column, weight: str | None) -> Column:
    """Rows that meet ``condition``, each counted ``weight`` times if that column is given."""
    return F.count_if(condition) if weight is None else F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0))


def confusion_summary(df: DataFrame, label: str, prediction: str, weight: str | None = None) -> DataFrame:
    """``tp0``, ``tp1``, ``n0``, ``n1``, ``p0``, ``p1`` and ``total``, from one pass."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    aggs = [
        _count((y == 0) & (p == 0), weight).alias("tp0"), _count((y == 1) & (p == 1), weight).alias("tp1"),
        _count(y == 0, weight).alias("n0"), _count(y == 1, weight).alias("n1"),
        _count(p == 0, weight).alias("p0"), _count(p == 1, weight).alias("p1"),
        _count(F.lit(True), weight).alias("total"),
    ]
    return df.agg(*aggs)


def accuracy_expr() -> Column:
    return _ratio(F.col("tp0") + F.col("tp1"), F.col("total"))


def weighted(term0: Column, term1: Column) -> Column:
    w0, w1 = _ratio(F.col("n0"), F.col("total")), _ratio(F.col("n1"), F.col("total"))
    return w0 * term0 + w1 * term1


def f1_expr() -> Column:
    return weighted(_ratio(2 * F.col("tp0"), F.col("n0") + F.col("p0")),
                    _ratio(2 * F.col("tp1"), F.col("n1") + F.col("p1")))


def precision_expr() -> Column:
    return weighted(_ratio(F.col("tp0"), F.col("p0")), _ratio(F.col("tp1"), F.col("p1")))


def recall_expr() -> Column:
    return weighted(_ratio(F.col("tp0"), F.col("n0")), _ratio(F.col("tp1"), F.col("n1")))


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row per (label, prediction) pair in {0, 1} x {0, 1}, zero counts included."""
    s = confusion_summary(df, label, prediction)
    cells = F.array(
        F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), F.col("tp0").alias("n")),
        F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), (F.col("n0") - F.col("tp0")).alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), (F.col("n1") - F.col("tp1")).alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), F.col("tp1").alias("n")),
    )
    return s.select(F.explode(cells).alias("c")).select("c.label", "c.prediction", "c.n")


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return confusion_summary(df, label, prediction).select(accuracy_expr().alias("accuracy"))


def weighted_f1(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return confusion_summary(df, label, prediction).select(f1_expr().alias("f1"))


def weighted_precision(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return confusion_summary(df, label, prediction).select(precision_expr().alias("weighted_precision"))


def weighted_recall(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return confusion_summary(df, label, prediction).select(recall_expr().alias("weighted_recall"))


def roc_auc(df: DataFrame, label: str, score: str, weight: str | None = None) -> DataFrame:
    """Exact ROC AUC of ``score`` for class 1, ties counting 1/2; NULL when a class is absent."""
    y = F.col(label).cast("double")
    by_score = df.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("_s")).agg(
        _count(y == 1, weight).alias("_pos"), _count(y == 0, weight).alias("_neg"))
    ranked = prefix_sum(by_score, "_s", "_neg", "_neg_below")
    pos, neg = F.sum("_pos"), F.sum("_neg")
    credit = F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0))
    return ranked.agg(F.when((pos > 0) & (neg > 0), credit / (pos.cast("double") * neg)).alias("auc"))


def roc_auc_by(df: DataFrame, group: str, label: str, score: str, weight: str) -> DataFrame:
    """``auc`` of each ``group`` (small whole numbers) for scores from 0 to 1, each row counted ``weight`` times.

    All groups share one prefix sum, in which they follow each other. With one class only,
    the area is that of Spark ML's evaluator: 1 without negatives, 0 without positives.
    """
    y = F.col(label).cast("double")
    by_score = df.groupBy(group, (2 * F.col(group) + F.col(score)).alias("_s")).agg(
        _count(y == 1, weight).alias("_pos"), _count(y == 0, weight).alias("_neg"))
    ranked = prefix_sum(by_score, "_s", "_neg", "_neg_below")
    pos, neg = F.sum("_pos"), F.sum("_neg")
    # The first row of a group has the negatives of all earlier groups below it.
    credit = F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)) - F.min("_neg_below") * pos
    auc = F.when(neg == 0, 1.0).when(pos == 0, 0.0).otherwise(credit / (pos.cast("double") * neg))
    return ranked.groupBy(group).agg(auc.alias("auc"))


def roc_auc_binned(df: DataFrame, label: str, score: str, num_bins: int = 1000) -> DataFrame:
    """ROC AUC from Spark ML's evaluator down-sampled to ``num_bins`` thresholds; NULL when a class is absent."""
    rows = df.where(F.col(score).isNotNull()).select(
        F.col(label).cast("double").alias("_y"), F.col(score).cast("double").alias("_s"))
    classes = rows.agg(F.count_if(F.col("_y") == 1).alias("p"), F.count_if(F.col("_y") == 0).alias("n")).first()
    spark = df.sparkSession
    if not classes or not classes["p"] or not classes["n"]:
        return spark.createDataFrame([(None,)], "auc double")
    ev = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y", metricName="areaUnderROC",
                                       numBins=num_bins)
    return spark.createDataFrame([(float(ev.evaluate(rows)),)], "auc double")


def model_metrics(df: DataFrame, label: str, score: str, prediction: str, weight: str | None = None) -> DataFrame:
    """One row: ``auc`` (exact), ``accuracy``, ``f1``, ``weighted_precision``, ``weighted_recall``."""
    auc = roc_auc(df, label, score, weight)
    s = confusion_summary(df, label, prediction, weight).select(
        accuracy_expr().alias("accuracy"), f1_expr().alias("f1"),
        precision_expr().alias("weighted_precision"), recall_expr().alias("weighted_recall"))
    # Two one-row results side by side: stack them and keep each column's value.
    both = auc.unionByName(s, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in METRIC_COLUMNS])


def compare_models(scored: Mapping[str, DataFrame], label: str, score: str, prediction: str) -> DataFrame:
    """Five metrics per model, one row per model, from each model's scored rows."""
    counted = None
    for name, df in scored.items():
        rows = df.select(F.lit(name).alias("model"), *[F.col(c).cast("double").alias(c) for c in (label, score, prediction)])
        counted = rows if counted is None else counted.unionByName(rows)
    ensure_checkpoint_dir(counted.sparkSession)
    counted = counted.groupBy(*counted.columns).agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    out = None
    for name in scored:
        rows = counted.where(F.col("model") == name)
        row = model_metrics(rows, label, score, prediction, "_n").select(F.lit(name).alias("model"), *METRIC_COLUMNS)
        out = row if out is None else out.unionByName(row)
    return out
