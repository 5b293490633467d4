"""Metrics against hand-computed values and Spark ML's evaluators."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator

from shiprisk.operators import metrics


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (1, 2.0), (1, 3.0)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first().auc == pytest.approx(0.875)
    assert metrics.roc_auc_binned(df, "y", "s").first().auc == pytest.approx(0.875)


def test_auc_null_when_a_class_is_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first().auc is None
    assert metrics.roc_auc_binned(df, "y", "s").first().auc is None


def confusion_rows(spark):
    # TP 3, FN 1, FP 2, TN 4
    rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
    return spark.createDataFrame(rows, "y int, p int")


def test_weighted_metrics(spark):
    df = confusion_rows(spark)
    assert metrics.accuracy(df, "y", "p").first().accuracy == pytest.approx(0.7)
    assert metrics.weighted_recall(df, "y", "p").first().weighted_recall == pytest.approx(0.7)
    assert metrics.weighted_precision(df, "y", "p").first().weighted_precision == pytest.approx(0.72)
    assert metrics.weighted_f1(df, "y", "p").first().f1 == pytest.approx(0.703030, abs=1e-6)
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_counts(df, "y", "p").collect()}
    assert cells == {(0, 0): 4, (0, 1): 2, (1, 0): 1, (1, 1): 3}


def test_metrics_agree_with_spark_evaluators(spark):
    import random
    rnd = random.Random(11)
    rows = [(float(rnd.randint(0, 1)), float(rnd.randint(0, 40)), float(rnd.randint(0, 1))) for _ in range(500)]
    df = spark.createDataFrame(rows, "y double, s double, p double")
    exact = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", numBins=0).evaluate(df)
    assert metrics.roc_auc(df, "y", "s").first().auc == pytest.approx(exact, abs=1e-12)
    m = metrics.model_metrics(df, "y", "s", "p").first()
    for name, col in [("accuracy", "accuracy"), ("f1", "f1"), ("weightedPrecision", "weighted_precision"),
                      ("weightedRecall", "weighted_recall")]:
        ev = MulticlassClassificationEvaluator(labelCol="y", predictionCol="p", metricName=name)
        assert getattr(m, col) == pytest.approx(ev.evaluate(df), abs=1e-12)
