"""Backtests by year: what is trained on, what is tested, and years that cannot be judged."""

import os

import pytest
from pyspark.sql import functions as F

from shiprisk.operators import models as ml
from shiprisk.operators.metrics import roc_auc
from shiprisk.plans.backtest import backtest, backtest_by_year
from shiprisk.plans.training import fit_balanced, model_rows


def test_each_year_is_judged_by_a_model_of_earlier_ones(spark, small_tables):
    rows = model_rows(spark, small_tables).withColumn("order_year", F.expr("2000 + order_item_id % 3"))
    found = {r.year: r for r in backtest(rows, ml.logistic()).collect()}
    sizes = {r.order_year: r["count"] for r in rows.groupBy("order_year").count().collect()}
    assert {y: (r.n_train, r.n_test) for y, r in found.items()} == {2001: (sizes[2000], sizes[2001]), 2002: (sizes[2000] + sizes[2001], sizes[2002])}
    model = fit_balanced(rows.where("order_year = 2000").drop("order_year"), ml.logistic())
    expected = roc_auc(ml.score(model, rows.where("order_year = 2001")), "late_delivery_risk", "probability").first().auc
    assert found[2001].auc == pytest.approx(expected, abs=1e-6)
    assert all(r.weighted_recall == pytest.approx(r.accuracy) for r in found.values())
    # One class only before 2001: no metrics for that year. One year only: no rows.
    one_class = rows.where("order_year > 2000 or late_delivery_risk = 1").where("order_year < 2002")
    assert [(r.year, r.auc, r.accuracy) for r in backtest(one_class, ml.logistic()).collect()] == [(2001, None, None)]
    assert backtest(rows.where("order_year = 2000"), ml.logistic()).count() == 0


def test_years_come_from_the_order_time(spark, data_dir):
    found = backtest_by_year(spark, os.path.join(data_dir, "sf0.001"), ml.logistic()).orderBy("year").collect()
    assert found and all(a.n_train + a.n_test == b.n_train for a, b in zip(found, found[1:], strict=False))
