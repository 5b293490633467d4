"""Model jobs: encode, train, score, explain, tune, publish and serve late-delivery models.

Training rows are the non-cancelled order lines with every model input present,
split by a hash of the order item id (about 20% test). Only the training side is
balanced, so no copy of a row ever reaches the test side. Where a learner takes row
weights, copies are never written out: equal rows become one with their number, so its
input stops growing once most combinations of the inputs have occurred. Forests draw
single rows at random and get the copies. Tuned searches are kept
in a model store below the work folder, keyed by a fingerprint of the training
rows that Spark computes in one pass; jobs that serve a model load it from there.
"""

from __future__ import annotations

import hashlib
import math
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.functions.dates import order_month
from shiprisk.functions.hashing import hash_sql
from shiprisk.functions.verdict import risk_verdict
from shiprisk.operators import features as feat
from shiprisk.operators import metrics
from shiprisk.operators import models as ml
from shiprisk.operators.prepare import drop_incomplete, training_rows
from shiprisk.operators.sampling import assign_folds, balancing_copies, oversample_minority, split_sides
from shiprisk.operators.tuning import cross_validate
from shiprisk.operators.validate import conform_orders, domain_vocabulary, reject_reason, validate_orders
from shiprisk.plans.sampling import KEYED_TRAINING_ROWS_SQL, oversample_sql
from shiprisk.session import ensure_checkpoint_dir, work_path
from shiprisk.sources.models import load_pipeline, load_search, save_pipeline, save_search
from shiprisk.sources.records import add_records, read_records
from shiprisk.sources.tables import order_lines, read_table
from shiprisk.sources.versions import current, publish
from shiprisk.spec import DEFAULT_SPEC, FeatureSpec

SPEC = DEFAULT_SPEC
KEY, LABEL = SPEC.key, SPEC.label
STORE_VERSION = "v3"
SCORE_COLUMNS = (KEY, LABEL, "probability", "prediction")
FOREST_PARAMS = {"numTrees": "num_trees", "maxDepth": "max_depth", "maxBins": "max_bins"}
BOOSTED_PARAMS = {"maxDepth": "max_depth", "maxBins": "max_bins", "maxIter": "max_iter", "stepSize": "step_size"}


def model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed training-table rows with every model input present."""
    return drop_incomplete(training_rows(order_lines(spark, tables_dir), with_key=True), SPEC)


def balanced_split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(balanced training rows, test rows) of keyed model rows: split first, balance the training side only."""
    train, test = split_sides(rows, KEY)
    return oversample_minority(train, LABEL, KEY), test


def train_test(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(balanced training rows, test rows) of the order lines in ``tables_dir``."""
    return balanced_split(model_rows(spark, tables_dir))


ROWS_PER_PARTITION = 100_000


def sized(df: DataFrame, rows: int | None = None, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` in about ``rows / rows_per_partition`` partitions, at least one.

    Iterative learners run one job per step; partitions sized by rows keep every task
    worth scheduling, while large inputs still spread over the whole cluster.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(max(1, math.ceil(rows / rows_per_partition)))


def rows_per_partition(classifier) -> int:
    """Forests are CPU-bound per tree level and gain from smaller partitions; others are step-bound."""
    return ROWS_PER_PARTITION // 4 if isinstance(classifier, RandomForestClassifier) else ROWS_PER_PARTITION


WEIGHT = "_copies"


def weighted_training_rows(train: DataFrame) -> DataFrame:
    """The distinct training rows without their key, balanced by the weight ``WEIGHT``."""
    rows, _ = balancing_copies(train, LABEL, KEY, copies_col=WEIGHT)
    return rows.groupBy(*SPEC.inputs, LABEL).agg(F.sum(WEIGHT).cast("double").alias(WEIGHT))


def fit_balanced(train: DataFrame, classifier) -> PipelineModel:
    """Encoding and ``classifier`` fitted on the balanced rows of ``train``."""
    forest = isinstance(classifier, RandomForestClassifier)
    rows = oversample_minority(train, LABEL, KEY) if forest else weighted_training_rows(train)
    rows = sized(rows, rows_per_partition=rows_per_partition(classifier)).persist()
    try:
        return ml.fit_pipeline(rows, classifier, SPEC, None if forest else WEIGHT)
    finally:
        rows.unpersist()


def fit_on_train(spark: SparkSession, tables_dir: str, classifier) -> tuple[PipelineModel, DataFrame]:
    """Fit encoding and ``classifier`` on the balanced training rows; return the model and the test rows.

    The narrow modelling table is cached while the split, the balancing counts and
    the fit read it several times, then released.
    """
    rows = model_rows(spark, tables_dir).persist()
    try:
        train, test = split_sides(rows, KEY)
        return fit_balanced(train, classifier), test
    finally:
        rows.unpersist()


def _scored(model: PipelineModel, test: DataFrame) -> DataFrame:
    return ml.score(model, test, SPEC).select(*SCORE_COLUMNS)


# Encoding --------------------------------------------------------------------------------------


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of each category of the three categorical inputs, by descending frequency."""
    return feat.index_categories(training_rows(order_lines(spark, tables_dir)), list(SPEC.categorical))


_STACKED_CATEGORIES_SQL = """
SELECT order_item_id, 'type' AS column_name, type AS value FROM t
UNION ALL SELECT order_item_id, 'customer_segment', customer_segment FROM t
UNION ALL SELECT order_item_id, 'order_region', order_region FROM t
"""
INDEX_CATEGORIES_SQL = f"""
WITH t AS ({KEYED_TRAINING_ROWS_SQL}),
c AS (SELECT column_name, value, count(*) AS n FROM ({_STACKED_CATEGORIES_SQL}) WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS category_index
FROM c
"""
ONE_HOT_ENCODE_SQL = f"""
WITH t AS ({KEYED_TRAINING_ROWS_SQL}),
i AS ({INDEX_CATEGORIES_SQL}),
k AS (SELECT column_name, CAST(count(*) - 1 AS INTEGER) AS width FROM i GROUP BY 1)
SELECT s.order_item_id, s.column_name,
       CASE WHEN i.category_index < k.width THEN i.category_index END AS slot, k.width
FROM ({_STACKED_CATEGORIES_SQL}) s JOIN i USING (column_name, value) JOIN k USING (column_name)
"""
ASSEMBLE_FEATURES_SQL = f"""
WITH t AS ({KEYED_TRAINING_ROWS_SQL}),
o AS ({ONE_HOT_ENCODE_SQL}),
v AS (SELECT order_item_id, column_name,
             list_transform(range(width), lambda j: CASE WHEN j = slot THEN 1.0 ELSE 0.0 END) AS block,
             row_number() OVER (PARTITION BY order_item_id, column_name) AS copy
      FROM o),
r AS (SELECT order_item_id, days_for_shipment_scheduled, category_id, order_item_quantity, order_month, type,
             row_number() OVER (PARTITION BY order_item_id) AS copy
      FROM t WHERE type IS NOT NULL AND days_for_shipment_scheduled IS NOT NULL AND category_id IS NOT NULL
        AND customer_segment IS NOT NULL AND order_item_quantity IS NOT NULL AND order_region IS NOT NULL
        AND order_month IS NOT NULL)
SELECT r.order_item_id,
       list_concat([r.days_for_shipment_scheduled::DOUBLE, r.category_id::DOUBLE, r.order_item_quantity::DOUBLE,
                    r.order_month::DOUBLE], a.block, b.block, c.block) AS features
FROM r
JOIN v a ON a.order_item_id = r.order_item_id AND a.copy = r.copy AND a.column_name = 'type'
JOIN v b ON b.order_item_id = r.order_item_id AND b.copy = r.copy AND b.column_name = 'customer_segment'
JOIN v c ON c.order_item_id = r.order_item_id AND c.copy = r.copy AND c.column_name = 'order_region'
"""


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row and categorical column: the one-hot slot set (NULL for the last-ranked category) and block width."""
    rows = training_rows(order_lines(spark, tables_dir), with_key=True)
    indexer = feat.feature_stages(SPEC)[0].fit(rows)
    indexed = indexer.transform(rows)
    widths = {c: len(labels) - 1 for c, labels in zip(SPEC.categorical, indexer.labelsArray)}
    cells = F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        F.when(F.col(SPEC.index_col(c)) < widths[c], F.col(SPEC.index_col(c)).cast("int")).alias("slot"),
        F.lit(widths[c]).alias("width")) for c in SPEC.categorical])
    return indexed.select(KEY, F.explode(cells).alias("c")).select(KEY, "c.column_name", "c.slot", "c.width")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete training row's feature vector: numerics, then one-hot blocks."""
    rows = training_rows(order_lines(spark, tables_dir), with_key=True)
    encoding = _encoding_from_all_rows(rows)
    assembled = encoding.transform(drop_incomplete(rows, SPEC))
    return assembled.select(KEY, vector_to_array(F.col(SPEC.features_col)).alias("features"))


def _encoding_from_all_rows(rows: DataFrame) -> PipelineModel:
    """Encoding whose vocabulary counts all training-table rows, incomplete ones included."""
    stages = feat.feature_stages(SPEC)
    indexer = stages[0].fit(rows)
    # The encoder sizes its blocks from the indexer's column metadata.
    encoder = stages[1].fit(indexer.transform(rows))
    return PipelineModel(stages=[indexer, encoder, stages[2]])


FIT_SCORING_MODEL_SQL = f"""
WITH c AS (SELECT * FROM ({KEYED_TRAINING_ROWS_SQL}) WHERE type IS NOT NULL AND days_for_shipment_scheduled IS NOT NULL
             AND category_id IS NOT NULL AND customer_segment IS NOT NULL AND order_item_quantity IS NOT NULL
             AND order_region IS NOT NULL AND order_month IS NOT NULL),
b AS ({oversample_sql(f"SELECT order_item_id, late_delivery_risk FROM c WHERE {hash_sql('split', 'order_item_id')} % 100 < 80")}),
f AS (SELECT DISTINCT order_item_id, type, customer_segment, order_region FROM c),
t AS (SELECT f.* FROM b JOIN f USING (order_item_id)),
n AS (SELECT column_name, value, count(*) AS n FROM ({_STACKED_CATEGORIES_SQL}) GROUP BY 1, 2),
r AS (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS idx,
             count(*) OVER (PARTITION BY column_name) AS k FROM n),
w AS (SELECT DISTINCT column_name, k - 1 AS width,
             CASE column_name WHEN 'type' THEN 0 WHEN 'customer_segment' THEN 1 ELSE 2 END AS ord FROM r),
o AS (SELECT column_name, 4 + coalesce(sum(width) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS start FROM w)
SELECT CAST(i AS INTEGER) AS slot, col AS source_column, CAST(NULL AS VARCHAR) AS category
FROM (VALUES (0, 'days_for_shipment_scheduled'), (1, 'category_id'), (2, 'order_item_quantity'), (3, 'order_month')) v(i, col)
UNION ALL
SELECT CAST(o.start + r.idx AS INTEGER), r.column_name, r.value FROM r JOIN o USING (column_name) WHERE r.idx < r.k - 1
"""


def fit_scoring_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted slot layout of a forest scoring unit fitted on balanced training rows only."""
    model, _ = fit_on_train(spark, tables_dir, ml.random_forest(SPEC))
    return feat.slot_layout(spark, model, SPEC)


# Training and scoring --------------------------------------------------------------------------


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by a 20-tree, depth-5 Gini forest fitted on the balanced training rows."""
    return _scored(*fit_on_train(spark, tables_dir, ml.random_forest(SPEC)))


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by an unpenalised logistic regression fitted on the balanced training rows."""
    return _scored(*fit_on_train(spark, tables_dir, ml.logistic(SPEC)))


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by 50 boosted trees of depth 5 fitted on the balanced training rows."""
    return _scored(*fit_on_train(spark, tables_dir, ml.boosted_trees(SPEC)))


def score_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with raw score, probability and prediction from the boosted-tree model."""
    model, test = fit_on_train(spark, tables_dir, ml.boosted_trees(SPEC))
    return ml.score(model, test, SPEC).select(KEY, LABEL, "raw_score", "probability", "prediction")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training forest's impurity importance per input column."""
    model, _ = fit_on_train(spark, tables_dir, ml.random_forest(SPEC))
    return ml.feature_importance(spark, model, SPEC)


def save_fitted_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-tree model saved, reloaded, and both versions' probabilities side by side."""
    model, test = fit_on_train(spark, tables_dir, ml.boosted_trees(SPEC))
    path = publish(spark, work_path(spark, "models", "boosted_trees"), lambda folder: save_pipeline(model, folder))
    reloaded = load_pipeline(path)
    first = ml.score(model, test, SPEC, keep=[KEY, *SPEC.inputs]).select(
        KEY, *SPEC.inputs, F.col("probability").alias("_p"))
    both = ml.score(reloaded, first, SPEC, keep=[KEY, "_p"])
    return both.select(KEY, F.col("_p").alias("probability"), F.col("probability").alias("reloaded_probability"))


# Tuning and publishing -------------------------------------------------------------------------


def fingerprint(rows: DataFrame) -> str:
    """Digest of a table's content: row count and a sum of row hashes, from one aggregation."""
    h = F.xxhash64(*[F.col(c) for c in rows.columns])
    r = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("s")).first()
    return hashlib.sha1(f"{STORE_VERSION}|{r['n']}|{r['s']}".encode()).hexdigest()[:16]


SEARCH_SCHEMA = "folder string, saved_at double"


def tuned_search(spark: SparkSession, tables_dir: str, kind: str, refit: bool = False,
                 grid: dict[str, list] | None = None) -> tuple[CrossValidatorModel, DataFrame]:
    """The tuned search of ``kind`` (``forest`` or ``boosted``) and the test rows.

    The latest search of the same rows and grid is loaded from the model store. If there
    is none, or with ``refit``, a search runs first and is saved there, in a folder of its
    own. Fits of a search that was interrupted before it was saved are not repeated.
    """
    ensure_checkpoint_dir(spark)
    rows = model_rows(spark, tables_dir)
    train, test = split_sides(rows, KEY)
    classifier, full_grid = ((ml.random_forest(SPEC), ml.FOREST_GRID) if kind == "forest"
                             else (ml.boosted_trees(SPEC), ml.BOOSTED_GRID))
    grid = grid or full_grid
    # The store key covers the training rows, the grid and the search settings.
    settings = hashlib.sha1(repr((kind, sorted(grid.items()), ml.SEED, 5)).encode()).hexdigest()[:8]
    store = work_path(spark, "models", fingerprint(rows), f"tuned_{kind}_{settings}")
    saved = read_records(spark, f"{store}/saved", SEARCH_SCHEMA)
    if refit or not saved:
        # Balancing reads the training rows several times. A stored search needs none of it.
        train.persist()
        try:
            cv_model = cross_validate(assign_folds(oversample_minority(train, LABEL, KEY), KEY, 5), classifier, grid, SPEC,
                                      progress=f"{store}/fits-{len(saved)}")
        finally:
            train.unpersist()
        folder = f"{store}/search-{uuid.uuid4().hex}"
        save_search(cv_model, folder)
        saved = [(folder, time.time())]
        add_records(spark, f"{store}/saved", saved, SEARCH_SCHEMA)
    return load_search(max(saved, key=lambda r: r[1])[0]), test


def _test_auc(model: PipelineModel, test: DataFrame) -> float | None:
    return metrics.roc_auc(ml.score(model, test, SPEC), LABEL, "probability").first()["auc"]


def tune_random_forest(spark: SparkSession, tables_dir: str, grid: dict[str, list] | None = None) -> DataFrame:
    """Best forest of the grid by 5-fold mean AUC, and its refit's AUC on the test rows.

    Runs the whole search (every candidate on every fold), going on from an interrupted
    one, and adds it to the model store.
    """
    cv_model, test = tuned_search(spark, tables_dir, "forest", refit=True, grid=grid)
    best = next(r for r in ml.search_report(cv_model, FOREST_PARAMS) if r[-1])
    row = (*[int(v) for v in best[:3]], best[3], _test_auc(ml.best_model(cv_model), test))
    return spark.createDataFrame([row], "num_trees int, max_depth int, max_bins int, mean_auc double, test_auc double")


def tune_boosted_trees(spark: SparkSession, tables_dir: str, grid: dict[str, list] | None = None) -> DataFrame:
    """Best boosted-tree model of the grid by 5-fold mean AUC, and its refit's AUC on the test rows.

    Runs the whole search (every candidate on every fold), going on from an interrupted
    one, and adds it to the model store.
    """
    cv_model, test = tuned_search(spark, tables_dir, "boosted", refit=True, grid=grid)
    best = next(r for r in ml.search_report(cv_model, BOOSTED_PARAMS) if r[-1])
    row = (int(best[0]), int(best[1]), int(best[2]), float(best[3]), best[4],
           _test_auc(ml.best_model(cv_model), test))
    return spark.createDataFrame(
        [row], "max_depth int, max_bins int, max_iter int, step_size double, mean_auc double, test_auc double")


REPORT_SCHEMA = "max_depth int, max_bins int, max_iter int, step_size double, mean_auc double, is_best boolean"


def _report(spark: SparkSession, cv_model: CrossValidatorModel) -> DataFrame:
    rows = [(int(r[0]), int(r[1]), int(r[2]), float(r[3]), r[4], r[5])
            for r in ml.search_report(cv_model, BOOSTED_PARAMS)]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def tuning_report(spark: SparkSession, tables_dir: str, grid: dict[str, list] | None = None) -> DataFrame:
    """Every boosted-tree candidate with its mean cross-validated AUC; the winner marked."""
    cv_model, _ = tuned_search(spark, tables_dir, "boosted", grid=grid)
    return _report(spark, cv_model)


def save_tuned_search(spark: SparkSession, tables_dir: str, grid: dict[str, list] | None = None) -> DataFrame:
    """The boosted-tree search saved to a folder, reloaded, and reported from the reloaded copy."""
    cv_model, _ = tuned_search(spark, tables_dir, "boosted", grid=grid)
    path = publish(spark, work_path(spark, "searches", "tuned_boosted_trees"), lambda folder: save_search(cv_model, folder))
    reloaded = load_search(path)
    return _report(spark, reloaded)


def train_and_publish(spark: SparkSession, tables_dir: str, grid: dict[str, list] | None = None,
                      forest_grid: dict[str, list] | None = None) -> DataFrame:
    """Three baselines and two tuned models compared on the held-out orders; searches saved."""
    rows = model_rows(spark, tables_dir).persist()
    try:
        train, test = split_sides(rows, KEY)
        baselines = {
            "random_forest": fit_balanced(train, ml.random_forest(SPEC)),
            "logistic_regression": fit_balanced(train, ml.logistic(SPEC)),
            "boosted_trees": fit_balanced(train, ml.boosted_trees(SPEC)),
        }
    finally:
        rows.unpersist()
    forest, _ = tuned_search(spark, tables_dir, "forest", grid=forest_grid)
    boosted, _ = tuned_search(spark, tables_dir, "boosted", grid=grid)
    models = {**baselines, "tuned_random_forest": ml.best_model(forest), "tuned_boosted_trees": ml.best_model(boosted)}
    scored = {name: ml.score(m, test, SPEC) for name, m in models.items()}
    return metrics.compare_models(scored, LABEL, "probability", "prediction").select(
        "model", "auc", "accuracy", "f1", "weighted_precision", "weighted_recall")


def published_model(spark: SparkSession, tables_dir: str, grid: dict[str, list] | None = None) -> tuple[PipelineModel, DataFrame]:
    """The tuned boosted-tree search's best model, loaded from the model store (searched if absent)."""
    cv_model, test = tuned_search(spark, tables_dir, "boosted", grid=grid)
    return ml.best_model(cv_model), test


def promote_if_better(spark: SparkSession, store: str, candidate: PipelineModel,
                      test: DataFrame) -> dict[str, tuple[float | None, bool]]:
    """Let ``candidate`` replace the model published at the path ``store`` if it predicts ``test`` better.

    Returns the AUC and whether the model is served from now on, for ``published`` and
    ``candidate``. Both are judged by the rows whose categories both know. Scorers that load
    the current version always find a whole model.
    """
    published = load_pipeline(current(spark, store))
    keep = [LABEL, *SPEC.inputs]
    first = ml.score(published, test, SPEC, keep=keep).select(*keep, F.col("probability").alias("_published"))
    both = ml.score(candidate, first, SPEC, keep=[LABEL, "_published"]).where("_published is not null and probability is not null")
    both = both.select(LABEL, "_published", "probability").persist()
    try:
        old, new = (metrics.roc_auc(both, LABEL, c).first()["auc"] for c in ("_published", "probability"))
    finally:
        both.unpersist()
    better = old is not None and new > old
    if better:
        publish(spark, store, lambda path: save_pipeline(candidate, path))
    return {"published": (old, not better), "candidate": (new, better)}


def load_model_and_score(spark: SparkSession, tables_dir: str, grid: dict[str, list] | None = None) -> DataFrame:
    """Test rows scored by the best model of the saved boosted-tree search."""
    model, test = published_model(spark, tables_dir, grid)
    return _scored(model, test)


def score_form_orders(spark: SparkSession, tables_dir: str, grid: dict[str, list] | None = None) -> DataFrame:
    """Hand-entered requests scored by the published model, with a verdict; invalid ones rejected."""
    model, _ = published_model(spark, tables_dir, grid)
    requests = conform_orders(read_table(spark, tables_dir, "form_orders"), key=("request_id",))
    vocab = domain_vocabulary(read_table(spark, tables_dir, "order_domains"))
    checked = validate_orders(requests, vocab, SPEC)
    # A valid entry the model cannot encode (a category absent from its training rows)
    # is rejected too, naming the fields the model does not know.
    checked, known = feat.with_known_categories(checked, feat.vocabularies(model, SPEC))
    unknown = reject_reason([(c, ~known[c]) for c in SPEC.categorical])
    checked = checked.withColumn("reject_reason", F.coalesce(F.col("reject_reason"), unknown))
    valid = checked.where(F.col("reject_reason").isNull())
    scored = ml.score(model, valid, SPEC, keep=["request_id", "reject_reason"]).select(
        "request_id", "prediction", "reject_reason")
    rejected = checked.where(F.col("reject_reason").isNotNull()).select(
        "request_id", F.lit(None).cast("double").alias("prediction"), "reject_reason")
    out = scored.unionByName(rejected)
    return out.select("request_id", "prediction", risk_verdict("prediction").alias("verdict"), "reject_reason")


# Screening -------------------------------------------------------------------------------------

SCREEN_EXCLUDED = ("late_delivery_risk", "days_for_shipping_real", "delivery_status", "order_status",
                   "customer_email", "customer_password", "product_description", "order_zipcode", "shipping_date")
SCREEN_KEPT_IDS = ("category_id", "department_id")
MAX_SCREEN_CARDINALITY = 100
#: Columns with many values are mostly known from so many rows.
FIRST_LOOK_ROWS = 10_000


def _with_few_values(raw: DataFrame, cols: list[str]) -> list[str]:
    """Those string ``cols`` of ``raw`` that have at most ``MAX_SCREEN_CARDINALITY`` distinct values."""
    if not cols:
        return []
    pairs = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
    ])).alias("p")).select("p.column_name", "p.value").where(F.col("value").isNotNull())
    counts = {r["column_name"]: r["n"] for r in
              pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [c for c in cols if counts.get(c, 0) <= MAX_SCREEN_CARDINALITY]


def screen_candidates(raw: DataFrame) -> tuple[list[str], list[str]]:
    """(numeric, categorical) candidate columns for screening; ``order_date`` enters as its month.

    String columns with more than 100 distinct values are left out. A column that has more
    among the first rows has more among all, so only the others are counted over the whole
    table, exactly and in one pass.
    """
    cols = [c for c in raw.columns if c not in SCREEN_EXCLUDED
            and not (c.endswith("_id") and c not in SCREEN_KEPT_IDS) and c != "order_date"]
    types = dict(raw.dtypes)
    strings = [c for c in cols if types[c] == "string"]
    numeric = [c for c in cols if types[c] != "string"] + ["order_date"]
    return numeric, _with_few_values(raw, _with_few_values(raw.limit(FIRST_LOOK_ROWS), strings))


def screen_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order columns ranked by a forest's impurity importance for late delivery."""
    raw = order_lines(spark, tables_dir)
    numeric, categorical = screen_candidates(raw)
    # The order time enters as its month, under the column's own name.
    rows = raw.withColumn("order_date", order_month("order_date")).select(*numeric, *categorical, LABEL)
    spec = FeatureSpec(numeric=tuple(numeric), categorical=tuple(categorical), label=LABEL)
    complete = ml.labelled(drop_incomplete(rows, spec), spec)
    encoding = feat.fit_features(complete, spec)
    n, cores = complete.count(), spark.sparkContext.defaultParallelism
    # Each level of the forest shuffles between all pairs of partitions. Once every core has some, they grow with the table.
    size = min(max(n // (3 * cores), ROWS_PER_PARTITION // 4), 3 * ROWS_PER_PARTITION)
    # The forest reads its input several times, so the encoded rows are kept. Its few levels are soon walked again.
    encoded = encoding.transform(sized(complete, n, size)).select(spec.features_col, LABEL).persist()
    try:
        forest = ml.random_forest(spec).setCacheNodeIds(False).fit(encoded)
    finally:
        encoded.unpersist()
    return ml.feature_importance(spark, PipelineModel(stages=[*encoding.stages, forest]), spec)
