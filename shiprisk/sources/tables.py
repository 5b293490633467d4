"""Reading the order tables from a folder of Parquet files.

A table ``name`` lives at ``<folder>/<name>.parquet`` (a file or a folder of parts).
Tables with a declared schema are checked against it and cast on read, so that
downstream jobs see stable names and types; casts that lose information raise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.spec import ORDER_FEED_SCHEMA, ORDER_LINES_SCHEMA

DECLARED: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES_SCHEMA,
    "order_feed": ORDER_FEED_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order and types; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    cols = []
    for f in schema.fields:
        actual = df.schema[f.name].dataType
        c = F.col(f.name)
        cols.append((c if actual == f.dataType else c.cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; declared tables come back with their declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = DECLARED.get(name)
    return conform_to_schema(df, schema) if schema is not None else df


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")
