"""Boosted trees fitted together: the models of Spark ML, in about as many jobs as one of them."""

import pytest

from shiprisk.operators import metrics
from shiprisk.operators import models as ml
from shiprisk.operators.sampling import assign_folds
from shiprisk.plans import training
from shiprisk.spec import DEFAULT_SPEC as SPEC


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    train, _ = training.train_test(spark, f"{data_dir}/sf0.001")
    return ml.labelled(assign_folds(train, SPEC.key, 3)).persist()


def test_areas_by_group(spark):
    data = [(0, 1, 0.5, 2), (0, 0, 0.5, 1), (0, 0, 0.1, 3), (1, 1, 0.0, 1), (1, 0, 1.0, 2), (2, 1, 0.3, 1), (3, 0, 0.3, 1)]
    df = spark.createDataFrame(data, "g int, y int, s double, n long")
    found = {r.g: r.auc for r in metrics.roc_auc_by(df, "g", "y", "s", "n").collect()}
    assert found == pytest.approx({0: 0.875, 1: 0.0, 2: 1.0, 3: 0.0})
