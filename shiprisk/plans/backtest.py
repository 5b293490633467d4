"""How well late deliveries of a coming year are predicted from all orders before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.functions.dates import order_month, order_year
from shiprisk.operators import metrics
from shiprisk.operators import models as ml
from shiprisk.operators.filters import exclude_canceled
from shiprisk.operators.prepare import TRAINING_COLUMNS, drop_incomplete
from shiprisk.plans.training import KEY, LABEL, fit_balanced
from shiprisk.sources.tables import order_lines

SCHEMA = "year int, n_train long, n_test long, " + ", ".join(f"{c} double" for c in metrics.METRIC_COLUMNS)


def backtest(rows: DataFrame, classifier, year: str = "order_year") -> DataFrame:
    """One row for each ``year`` but the first: a model of all earlier rows, judged by that year's.

    ``rows`` are keyed training rows without NULL inputs. Training rows are balanced, test rows
    stay as they are; those with a category that the model does not know are left out of the
    metrics. The metrics are NULL where the earlier rows have one class only. Later rows
    never change a year's result.
    """
    rows = rows.persist()
    try:
        sizes = {(r[year], r[LABEL]): r["count"] for r in rows.groupBy(year, LABEL).count().collect()}
        years, scored = sorted({y for y, _ in sizes}), {}
        for y in years[1:]:
            if len({label for z, label in sizes if z < y}) == 2:
                model = fit_balanced(rows.where(F.col(year) < y).drop(year), classifier)
                scored[str(y)] = ml.score(model, rows.where(F.col(year) == y)).where("probability is not null")
        compared = metrics.compare_models(scored, LABEL, "probability", "prediction").collect() if scored else []
    finally:
        rows.unpersist()
    found = {r["model"]: [r[c] for c in metrics.METRIC_COLUMNS] for r in compared}
    result = [(y, sum(n for (z, _), n in sizes.items() if z < y), sum(n for (z, _), n in sizes.items() if z == y),
               *found.get(str(y), [None] * len(metrics.METRIC_COLUMNS))) for y in years[1:]]
    return rows.sparkSession.createDataFrame(result, SCHEMA)


def backtest_by_year(spark: SparkSession, tables_dir: str, classifier=None) -> DataFrame:
    """Boosted trees fitted anew for each order year on all orders before it, and their metrics in that year."""
    lines = exclude_canceled(order_lines(spark, tables_dir)).withColumn("order_month", order_month("order_date"))
    rows = drop_incomplete(lines.select(KEY, *TRAINING_COLUMNS, order_year("order_date").alias("order_year")))
    return backtest(rows, classifier or ml.boosted_trees())
