"""Profiles of a table: counts, NULL counts, domains and previews.

Every profile is one aggregation: Spark computes partial aggregates in each task
and merges them after a shuffle of at most one row per task and group, so the
cost is one scan whatever the table size. Several measures share that scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.functions.dates import order_month


def row_count(df: DataFrame, predicates: dict[str, Column] | None = None) -> DataFrame:
    """One row: ``n_rows`` and one count per named predicate (NULL does not count)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name, pred in (predicates or {}).items():
        aggs.append(F.count_if(F.coalesce(pred, F.lit(False))).alias(name))
    return df.agg(*aggs)


def null_profile(df: DataFrame) -> DataFrame:
    """One row, one bigint per column: the number of NULLs. NaN and empty text are not NULL."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value; a NULL label forms its own group."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def monthly_counts(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Rows per month of year, all years pooled; counts the month itself, so NULL reports 0."""
    m = df.select(order_month(date_col).alias("order_month"))
    return m.groupBy("order_month").agg(F.count("order_month").alias("n"))


def column_min(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """Least non-NULL value of a column; NULL only when all are NULL."""
    return df.agg(F.min(col).alias(alias or f"min_{col}"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct (column_name, value) pairs of several text columns, in one scan."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.column_name", "kv.value")
    return stacked.distinct()


def preview_rows(df: DataFrame, order_by: Sequence[str] | str, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a defined order (a bounded top-n, not a full sort)."""
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*[F.col(c).asc() for c in order_by]).limit(n)


def _role(name: str, dtype: T.DataType, label: str | None) -> str:
    if label is not None and name == label:
        return "label"
    return "numeric" if isinstance(dtype, T.NumericType) else "categorical"


def column_roles(spark: SparkSession, df: DataFrame, label: str | None, include_label: bool = False) -> DataFrame:
    """Each column's position, Spark SQL type and role (numeric, categorical or label).

    Built from the schema alone: no data is read.
    """
    rows = [
        (i, f.name, f.dataType.simpleString(), _role(f.name, f.dataType, label))
        for i, f in enumerate(df.schema.fields)
        if include_label or f.name != label
    ]
    schema = "position int, column_name string, dtype string, role string"
    return spark.createDataFrame(rows, schema)


def profile_columns(spark: SparkSession, df: DataFrame, label: str | None) -> DataFrame:
    """Position, type, role and NULL count of every column, from a single scan.

    Names, types and roles come from the schema and enter the plan as literals
    around the one-row NULL count aggregate: no join and no second pass.
    """
    cells = [
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("dtype"), F.lit(_role(f.name, f.dataType, label)).alias("role"),
                 F.col(f"`{f.name}`").alias("null_count"))
        for i, f in enumerate(df.schema.fields)
    ]
    return null_profile(df).select(F.explode(F.array(*cells)).alias("c")).select(
        "c.position", "c.column_name", "c.dtype", "c.role", "c.null_count")
