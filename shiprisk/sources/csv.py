"""CSV edges: reading exports by inference or by declared schema, and writing CSV folders.

Text is never trimmed on either side (Spark's CSV writer trims by default), NULL is
an unquoted empty field and empty text a quoted one, so a write followed by a read
gives back the same rows. Writes are parallel, one part per task; a single part
file is opt-in because it funnels the table through one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.session import fresh_path
from shiprisk.spec import EXPORT_HEADINGS, ORDER_LINE_COLUMNS

KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# On read, an unquoted empty field becomes this marker and then NULL, while a quoted
# empty field stays empty text. With Spark's default (empty) marker both become NULL.
NULL_MARKER = "\u0000null\u0000"
READ_OPTIONS = {**KEEP_SPACES, "nullValue": NULL_MARKER, "header": "true"}
# Text may hold line breaks, so files are read whole; the writer keeps each file small.
WHOLE_FILES = {**READ_OPTIONS, "multiLine": "true"}
ROWS_PER_FILE = 500_000
CORRUPT_COLUMN = "_corrupt_line"


def snake_name(heading: str, known: dict[str, str] = EXPORT_HEADINGS) -> str:
    """Column name for an export heading: the declared name, else lower snake case."""
    if heading in known:
        return known[heading]
    return re.sub(r"[^0-9a-z]+", "_", heading.lower()).strip("_")


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headered CSV folder; infer types unless a schema is given; snake-case the headings."""
    reader = spark.read.options(**WHOLE_FILES)
    df = reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", "true").csv(path)
    return df.toDF(*[snake_name(c) for c in df.columns])


def write_csv(df: DataFrame, path: str, single_file: bool = False, headings: dict[str, str] | None = None) -> None:
    """Write a headered CSV folder, replacing earlier output, keeping leading and trailing spaces."""
    out = df.coalesce(1) if single_file else df
    if headings:
        out = out.toDF(*[headings.get(c, c) for c in out.columns])
    limit = {} if single_file else {"maxRecordsPerFile": ROWS_PER_FILE}
    out.write.mode("overwrite").options(header="true", **KEEP_SPACES, **limit).csv(path)


def read_csv_as(spark: SparkSession, path: str, like: T.StructType) -> DataFrame:
    """Read a headered CSV folder back with the column names and types of ``like``."""
    return spark.read.options(**WHOLE_FILES).schema(like).csv(path)


def declared_headings() -> list[str]:
    return [h for _, _, h in ORDER_LINE_COLUMNS]


def check_header(spark: SparkSession, path: str, expected: list[str]) -> None:
    """Fail fast when an export's heading row differs from the declared one."""
    found = spark.read.options(**READ_OPTIONS).csv(path).columns
    if found != expected:
        raise ValueError(f"unexpected CSV header: {found[:5]}... expected {expected[:5]}...")


def ingest_export(spark: SparkSession, csv_path: str, table_path: str, quarantine_path: str,
                  schema: T.StructType | None = None, headings: list[str] | None = None) -> DataFrame:
    """Load an order export with its declared schema, quarantining lines that do not fit.

    Good lines are written as Parquet to ``table_path`` and returned from there; a
    line with any field that does not parse as its declared type goes, as raw text,
    to ``quarantine_path``.
    """
    from shiprisk.spec import ORDER_LINES_SCHEMA

    schema = schema or ORDER_LINES_SCHEMA
    check_header(spark, csv_path, headings or declared_headings())
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
    raw = (spark.read.options(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_COLUMN, **READ_OPTIONS)
           .schema(with_corrupt).csv(csv_path))
    # All columns are parsed once: a query for some of them would check only those.
    staged = fresh_path(spark, "staging", "export")
    raw.write.parquet(staged)
    raw = spark.read.parquet(staged)
    good = raw.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    bad = raw.where(F.col(CORRUPT_COLUMN).isNotNull()).select(
        F.col(schema.fields[0].name).alias("first_field"), F.col(CORRUPT_COLUMN).alias("line"))
    good.write.mode("overwrite").parquet(table_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(table_path)
