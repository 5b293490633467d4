"""Shared steps of the text operators: reading tables and writing intermediate results once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiprisk.session import fresh_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared work folder and read from there.

    This keeps costly steps from running again for each use, and a lost executor costs no
    more than the tasks it ran. The folder is new on each call and belongs to the caller.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
