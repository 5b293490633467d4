"""Model jobs: encodings, laws of trained models, save and reload, and the grid search."""

import os

import pytest
from pyspark.sql import functions as F

from shiprisk.operators import features as feat
from shiprisk.operators import models as ml
from shiprisk.plans import training


def test_indexing_order_and_one_hot(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",)], "t string")
    ranks = {r.value: r.category_index for r in feat.index_categories(df, ["t"]).collect()}
    assert ranks == {"a": 0, "b": 1, "c": 2}
    spec = ml.FeatureSpec(numeric=(), categorical=("t",), label="y")
    model = feat.fit_features(df, spec)
    vectors = {r.t: r.features.toArray().tolist() for r in model.transform(df).collect()}
    assert vectors == {"a": [1.0, 0.0], "b": [0.0, 1.0], "c": [0.0, 0.0]}


def test_strict_encoding_rejects_unseen_categories(spark):
    df = spark.createDataFrame([("a",), ("b",)], "t string")
    spec = ml.FeatureSpec(numeric=(), categorical=("t",), label="y")
    model = feat.fit_features(df, spec)
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([("z",)], "t string")).collect()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_slot_layout_has_one_slot_per_non_last_category(spark, tables):
    layout = training.fit_scoring_model(spark, tables).orderBy("slot").collect()
    assert [r.slot for r in layout] == list(range(len(layout)))
    assert [r.source_column for r in layout[:4]] == list(ml.DEFAULT_SPEC.numeric)
    assert all(r.category is None for r in layout[:4]) and all(r.category for r in layout[4:])


def test_trained_models_meet_their_laws(spark, tables):
    for job in (training.train_random_forest, training.train_logistic):
        scored = job(spark, tables)
        rows = scored.collect()
        assert all(0.0 <= r.probability <= 1.0 for r in rows if r.probability is not None)
        assert all(r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in rows if r.probability is not None)
        from shiprisk.operators.metrics import roc_auc
        assert roc_auc(scored, "late_delivery_risk", "probability").first().auc >= 0.6


def test_importances_sum_to_one(spark, tables):
    rows = training.feature_importance(spark, tables).collect()
    assert {r.feature for r in rows} == set(ml.DEFAULT_SPEC.inputs)
    assert sum(r.importance for r in rows) == pytest.approx(1.0, abs=1e-9)
    assert all(r.importance >= 0 for r in rows)


def test_unseen_category_rows_get_null_scores(spark, tables):
    model, test = training.fit_on_train(spark, tables, ml.logistic())
    odd = test.limit(3).withColumn("order_region", F.lit("Atlantis"))
    scored = ml.score(model, test.limit(3).unionByName(odd)).collect()
    assert sum(r.probability is None for r in scored) == 3


def test_saved_search_is_loaded_and_refit_adds_another(spark, tables):
    grid = {"maxDepth": [2], "maxIter": [1, 2]}
    first, test = training.tuned_search(spark, tables, "boosted", refit=True, grid=grid)
    loaded, _ = training.tuned_search(spark, tables, "boosted", grid=grid)
    assert loaded.uid == first.uid
    second, _ = training.tuned_search(spark, tables, "boosted", refit=True, grid=grid)
    assert second.uid != first.uid
    assert second.avgMetrics == pytest.approx(first.avgMetrics, abs=1e-9)


def test_stored_search_needs_no_balancing(spark, tables, monkeypatch):
    grid = {"maxDepth": [2], "maxIter": [1]}
    first, _ = training.tuned_search(spark, tables, "boosted", refit=True, grid=grid)
    monkeypatch.setattr(training, "oversample_minority", None)
    assert training.tuned_search(spark, tables, "boosted", grid=grid)[0].uid == first.uid


def test_screen_features_candidates_and_importances(spark, tables):
    rows = {r.feature: r.importance for r in training.screen_features(spark, tables).collect()}
    assert sum(rows.values()) == pytest.approx(1.0, abs=1e-9) and min(rows.values()) >= 0
    for left_out in ("late_delivery_risk", "days_for_shipping_real", "delivery_status", "order_status",
                     "order_item_id", "customer_id", "product_card_id", "customer_email", "shipping_date",
                     "customer_street"):
        assert left_out not in rows
    assert {"category_id", "department_id", "order_date", "shipping_mode", "type"} <= set(rows)


def test_screening_encodes_rows_once(spark, tables, monkeypatch):
    from pyspark.ml.classification import RandomForestClassifier
    kept, fit = [], RandomForestClassifier._fit
    monkeypatch.setattr(RandomForestClassifier, "_fit", lambda self, df: kept.append(df.is_cached) or fit(self, df))
    training.screen_features(spark, tables)
    assert kept == [True]


def test_screening_counts_values_of_all_rows(spark):
    # Both columns have few values among the first rows.
    rows = spark.range(0, 30_000, 1, 1).selectExpr("cast(greatest(id, 29899) as string) as most", "cast(greatest(id, 29900) as string) as fits")
    assert rows.distinct().count() == 101
    assert training.screen_candidates(rows) == (["order_date"], ["fits"])


def test_saved_model_reloads_with_identical_probabilities(spark, tables):
    rows = training.save_fitted_model(spark, tables).collect()
    assert rows and all(r.probability == r.reloaded_probability for r in rows)


def test_weights_stand_for_copies(spark, tables):
    from shiprisk.operators.sampling import split_sides
    train, test = split_sides(training.model_rows(spark, tables), "order_item_id")
    copies = ml.fit_pipeline(training.balanced_split(training.model_rows(spark, tables))[0], ml.logistic())
    weighted = training.fit_balanced(train, ml.logistic())
    assert feat.vocabularies(weighted) == feat.vocabularies(copies)
    a, b = ([r.probability for r in ml.score(m, test).orderBy("order_item_id", "order_month").collect()] for m in (copies, weighted))
    assert a == pytest.approx(b, abs=1e-6)


def test_large_vocabularies_are_joined(spark, monkeypatch, tables):
    model, test = training.fit_on_train(spark, tables, ml.logistic())
    rows = test.unionByName(test.limit(2).withColumn("type", F.lit("never seen"))).orderBy("order_item_id")
    inline = sorted(map(str, ml.score(model, rows).collect()))
    monkeypatch.setattr(feat.with_known_categories, "__defaults__", (3,))
    assert sorted(map(str, ml.score(model, rows).collect())) == inline


SMALL_BOOSTED = {"maxDepth": [2], "maxBins": [32], "maxIter": [2, 5], "stepSize": [0.1]}
SMALL_FOREST = {"numTrees": [3, 5], "maxDepth": [3], "maxBins": [16]}
