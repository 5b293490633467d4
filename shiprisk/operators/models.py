"""Classifiers, scoring, importances and hyperparameter search with Spark ML.

A scoring model is one ``PipelineModel``: the fitted encoding stages followed by a
classifier, so vocabularies always come from the training rows and travel with
the model. Every learner gets an explicit seed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.operators.features import feature_stages, fit_features, slot_rows, vocabularies, with_known_categories
from shiprisk.spec import DEFAULT_SPEC, FeatureSpec

SEED = 42

# Hyperparameter grids: each parameter's values ascending, parameters in search order.
FOREST_GRID = {"numTrees": [50, 100, 200], "maxDepth": [5, 20], "maxBins": [16, 64]}
BOOSTED_GRID = {"maxDepth": [3, 5, 10], "maxBins": [32, 64], "maxIter": [10, 30, 40], "stepSize": [0.05, 0.1, 0.2]}


def random_forest(spec: FeatureSpec = DEFAULT_SPEC, num_trees: int = 20, max_depth: int = 5, max_bins: int = 32,
                  seed: int = SEED) -> RandomForestClassifier:
    """Bootstrapped Gini forest with automatic feature subsets.

    ``cacheNodeIds`` keeps each row's current node between levels instead of walking
    every tree from its root again, and with more memory for statistics a pass over the
    rows splits more nodes. Both change the cost of deep trees, not the model.
    """
    return RandomForestClassifier(featuresCol=spec.features_col, labelCol=spec.label, numTrees=num_trees,
                                  maxDepth=max_depth, maxBins=max_bins, impurity="gini", bootstrap=True,
                                  featureSubsetStrategy="auto", seed=seed, cacheNodeIds=True,
                                  maxMemoryInMB=1024)


def logistic(spec: FeatureSpec = DEFAULT_SPEC, max_iter: int = 50) -> LogisticRegression:
    """Unpenalised binary logistic regression with an intercept."""
    return LogisticRegression(featuresCol=spec.features_col, labelCol=spec.label, maxIter=max_iter,
                              regParam=0.0, elasticNetParam=0.0, fitIntercept=True, family="binomial")


def boosted_trees(spec: FeatureSpec = DEFAULT_SPEC, max_iter: int = 50, max_depth: int = 5, max_bins: int = 32,
                  step_size: float = 0.1, seed: int = SEED) -> GBTClassifier:
    """Gradient-boosted trees with logistic loss."""
    return GBTClassifier(featuresCol=spec.features_col, labelCol=spec.label, maxIter=max_iter, maxDepth=max_depth,
                         maxBins=max_bins, stepSize=step_size, lossType="logistic", seed=seed)


def labelled(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Cast the label to double, as Spark ML classifiers expect."""
    return df.withColumn(spec.label, F.col(spec.label).cast("double"))


def fit_pipeline(train: DataFrame, classifier, spec: FeatureSpec = DEFAULT_SPEC, weight: str | None = None) -> PipelineModel:
    """Fit encoding stages and ``classifier`` as one unit on the training rows.

    With ``weight``, a column, a row stands for that many equal ones.
    """
    train = labelled(train, spec)
    if weight is None:
        return Pipeline(stages=feature_stages(spec) + [classifier]).fit(train)
    features = fit_features(train, spec, weight)
    fitted = classifier.copy({classifier.weightCol: weight}).fit(features.transform(train))
    return PipelineModel(stages=[*features.stages, fitted])


def score(model: PipelineModel, df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
          keep: Sequence[str] | None = None) -> DataFrame:
    """Append ``raw_score``, ``probability`` (class 1) and ``prediction`` (1.0 when probability > 0.5).

    Rows with a category the model never saw cannot be encoded: such a category is
    replaced by a known one for the pass through the model, and the row's three
    scores are NULL. One pass over the input; its columns come back unchanged.
    """
    keep = list(keep if keep is not None else df.columns)
    vocab = vocabularies(model, spec)
    originals = {c: f"_orig_{c}" for c in keep}
    prepared, known = with_known_categories(df.select(*[F.col(c).alias(a) for c, a in originals.items()], *spec.inputs), vocab)
    prepared = prepared.select(*originals.values(),
                               *[F.col(c) for c in spec.inputs if c not in spec.categorical],
                               *[F.when(known[c], F.col(c)).otherwise(F.lit(vocab[c][0])).alias(c) for c in spec.categorical],
                               reduce(lambda a, b: a & b, known.values(), F.lit(True)).alias("_known"))
    scored = model.transform(prepared)
    p = F.when(F.col("_known"), vector_to_array(F.col("probability")).getItem(1))
    raw = F.when(F.col("_known"), vector_to_array(F.col("rawPrediction")).getItem(1))
    return scored.select(*[F.col(a).alias(c) for c, a in originals.items()], raw.alias("raw_score"),
                         p.alias("probability"), F.when(p.isNotNull(), F.when(p > 0.5, 1.0).otherwise(0.0)).alias("prediction"))


def classifier_of(model: PipelineModel):
    return model.stages[-1]


def feature_importance(spark: SparkSession, model: PipelineModel, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Impurity importance per input column, summing the slots each column occupies."""
    importances = classifier_of(model).featureImportances.toArray()
    totals: dict[str, float] = {c: 0.0 for c in spec.inputs}
    for slot, col, _ in slot_rows(model, spec):
        totals[col] += float(importances[slot])
    return spark.createDataFrame(list(totals.items()), "feature string, importance double")


def auc_evaluator(spec: FeatureSpec = DEFAULT_SPEC) -> BinaryClassificationEvaluator:
    """Exact AUC of the class-1 probability (no threshold down-sampling)."""
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=spec.label,
                                         metricName="areaUnderROC", numBins=0)


def search_report(cv_model: CrossValidatorModel, params: dict[str, str]) -> list[tuple]:
    """Rows of (param values..., mean_auc, is_best) for every candidate, in grid order."""
    metrics = list(cv_model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = []
    for i, pmap in enumerate(cv_model.getEstimatorParamMaps()):
        values = {p.name: v for p, v in pmap.items()}
        rows.append((*[values[name] for name in params], float(metrics[i]), i == best))
    return rows


def best_model(cv_model: CrossValidatorModel) -> PipelineModel:
    """The refitted best pipeline, flattened to encoding stages plus classifier."""
    model = cv_model.bestModel
    stages = []
    for stage in model.stages:
        stages.extend(stage.stages if isinstance(stage, PipelineModel) else [stage])
    return PipelineModel(stages=stages)
