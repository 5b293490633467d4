"""Feature encoding with stock Spark ML stages.

Categories are indexed by descending frequency, ties by ascending text
(``StringIndexer``, ``frequencyDesc``), one-hot encoded into k-1 slots with the
last-ranked category all zeros (``OneHotEncoder``, ``dropLast``), and appended after
the unscaled numeric inputs (``VectorAssembler``). The stages are strict: a NULL or
a category the fit never saw raises, so callers route such rows aside first.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprisk.spec import DEFAULT_SPEC, FeatureSpec

MAX_INLINE_CATEGORIES = 10_000  # larger vocabularies are joined instead of written into the plan


def category_counts(df: DataFrame, cols: list[str], weight: str | None = None) -> DataFrame:
    """``(column_name, value, n)`` for every non-NULL value of several columns, in one pass.

    ``n`` counts rows, or sums the column ``weight``.
    """
    stacked = df.select((F.col(weight) if weight else F.lit(1)).alias("_n"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("_n", "kv.column_name", "kv.value").where(F.col("value").isNotNull())
    return stacked.groupBy("column_name", "value").agg(F.sum("_n").alias("n"))


def index_categories(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value, n, category_index)``: rank by descending count, ties by text."""
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return category_counts(df, cols).withColumn("category_index", (F.row_number().over(w) - 1).cast("int"))


def feature_stages(spec: FeatureSpec = DEFAULT_SPEC) -> list:
    """Indexer, encoder and assembler for ``spec`` (unfitted)."""
    cats = list(spec.categorical)
    indexer = StringIndexer(inputCols=cats, outputCols=[spec.index_col(c) for c in cats],
                            stringOrderType="frequencyDesc", handleInvalid="error")
    encoder = OneHotEncoder(inputCols=[spec.index_col(c) for c in cats],
                            outputCols=[spec.onehot_col(c) for c in cats], dropLast=True, handleInvalid="error")
    assembler = VectorAssembler(inputCols=list(spec.numeric) + [spec.onehot_col(c) for c in cats],
                                outputCol=spec.features_col, handleInvalid="error")
    return [indexer, encoder, assembler]


def fit_features(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, weight: str | None = None) -> PipelineModel:
    """Fit the encoding stages on ``df`` (vocabularies come from these rows only).

    With ``weight``, a column, each row counts so often towards its categories' frequencies.
    """
    stages = feature_stages(spec)
    if weight is not None:
        counts = category_counts(df, list(spec.categorical), weight).orderBy(F.col("n").desc(), "value").collect()
        stages[:1] = [StringIndexerModel.from_labels([r.value for r in counts if r.column_name == c], inputCol=c,
                                                     outputCol=spec.index_col(c), handleInvalid="error")
                      for c in spec.categorical]
    return Pipeline(stages=stages).fit(df)


def indexers(model: PipelineModel) -> Iterator[StringIndexerModel]:
    """The fitted indexers among the stages of ``model`` and of pipelines within it."""
    for stage in model.stages:
        if isinstance(stage, PipelineModel):
            yield from indexers(stage)
        elif isinstance(stage, StringIndexerModel):
            yield stage


def vocabularies(model: PipelineModel, spec: FeatureSpec = DEFAULT_SPEC) -> dict[str, list[str]]:
    """Fitted categories per categorical column, index order."""
    found = {}
    for indexer in indexers(model):
        cols = indexer.getInputCols() if indexer.isSet(indexer.inputCols) else [indexer.getInputCol()]
        found |= {c: list(labels) for c, labels in zip(cols, indexer.labelsArray)}
    return {c: found[c] for c in spec.categorical}


def slot_layout(spark: SparkSession, model: PipelineModel, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per feature slot: ``slot``, ``source_column`` and the ``category`` it marks."""
    return spark.createDataFrame(slot_rows(model, spec), "slot int, source_column string, category string")


def slot_rows(model: PipelineModel, spec: FeatureSpec = DEFAULT_SPEC) -> list[tuple[int, str, str | None]]:
    rows: list[tuple[int, str, str | None]] = [(i, c, None) for i, c in enumerate(spec.numeric)]
    for col, labels in vocabularies(model, spec).items():
        for label in labels[:-1]:
            rows.append((len(rows), col, label))
    return rows


def with_known_categories(df: DataFrame, vocabulary: dict[str, list[str]],
                          max_inline: int = MAX_INLINE_CATEGORIES) -> tuple[DataFrame, dict[str, F.Column]]:
    """``df``, and for each column of ``vocabulary`` whether its value is one of the fitted categories.

    Large vocabularies are joined, which adds a column to ``df`` for each. NULL is never known.
    """
    flags = {}
    for i, (col, labels) in enumerate(vocabulary.items()):
        if len(labels) <= max_inline:
            flags[col] = F.coalesce(F.col(col).isin(labels), F.lit(False))
            continue
        side = df.sparkSession.createDataFrame([(v, True) for v in labels], f"_value{i} string, _known{i} boolean")
        df = df.join(side, F.col(col) == F.col(f"_value{i}"), "left").drop(f"_value{i}")
        flags[col] = F.coalesce(F.col(f"_known{i}"), F.lit(False))
    return df, flags
