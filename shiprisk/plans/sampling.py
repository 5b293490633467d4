"""Numbering, splitting, sampling and balancing jobs over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.functions.hashing import hash_sql
from shiprisk.operators import sampling
from shiprisk.operators.ordering import row_index as number_rows
from shiprisk.operators.prepare import training_rows
from shiprisk.plans.cleaning import KEPT_SQL, MONTH_SQL
from shiprisk.sources.tables import order_lines

KEY = "order_item_id"
LABEL = "late_delivery_risk"

KEYED_TRAINING_ROWS_SQL = (
    "SELECT order_item_id, type, days_for_shipment_scheduled, category_id, customer_segment, order_item_quantity, "
    f"order_region, {MONTH_SQL} AS order_month, late_delivery_risk FROM order_lines WHERE {KEPT_SQL}"
)


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free 0-based index of order lines along ascending order item id."""
    rows = order_lines(spark, tables_dir).select(KEY)
    return number_rows(rows, KEY, "row_index").select("row_index", KEY)


ROW_INDEX_SQL = "SELECT row_number() OVER (ORDER BY order_item_id) - 1 AS row_index, order_item_id FROM order_lines"


def index_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four indexed order lines as ``head`` and the others as ``rest``."""
    rows = order_lines(spark, tables_dir).select(KEY)
    indexed = number_rows(rows, KEY, "row_index").select("row_index", KEY)
    return sampling.with_side(indexed, 4)


INDEX_HOLDOUT_SQL = f"""
SELECT row_index, order_item_id, CASE WHEN row_index < 4 THEN 'head' ELSE 'rest' END AS side
FROM ({ROW_INDEX_SQL})
"""


def sample_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly 1000 order lines drawn reproducibly without replacement."""
    rows = order_lines(spark, tables_dir).select(KEY, LABEL)
    return sampling.sample_exact(rows, 1000, KEY)


SAMPLE_EXACT_SQL = f"""
SELECT order_item_id, late_delivery_risk FROM order_lines
ORDER BY {hash_sql('sample', 'order_item_id')}, order_item_id LIMIT 1000
"""


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line tagged ``train`` (about 80%) or ``test``, by a hash of its id."""
    rows = order_lines(spark, tables_dir).select(KEY)
    return sampling.train_test_split(rows, KEY)


TRAIN_TEST_SPLIT_SQL = f"""
SELECT order_item_id, CASE WHEN {hash_sql('split', 'order_item_id')} % 100 >= 80 THEN 'test' ELSE 'train' END AS split
FROM order_lines
"""


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late lines, on-time lines and cancelled lines concatenated, duplicates kept."""
    rows = order_lines(spark, tables_dir).select(KEY, LABEL, "order_status")
    late = rows.where(F.col(LABEL) == 1)
    on_time = rows.where(F.col(LABEL) == 0)
    canceled = rows.where(F.col("order_status") == F.lit("CANCELED"))
    return sampling.union_all(late, on_time, canceled)


UNION_ALL_SQL = """
SELECT order_item_id, late_delivery_risk, order_status FROM order_lines WHERE late_delivery_risk = 1
UNION ALL SELECT order_item_id, late_delivery_risk, order_status FROM order_lines WHERE late_delivery_risk = 0
UNION ALL SELECT order_item_id, late_delivery_risk, order_status FROM order_lines WHERE order_status = 'CANCELED'
"""


def replicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line three times."""
    return sampling.replicate_rows(order_lines(spark, tables_dir).select(KEY, LABEL), 3)


REPLICATE_ROWS_SQL = "SELECT order_item_id, late_delivery_risk FROM order_lines, range(3)"


def assign_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line's cross-validation fold, 0-4, by a hash of its id."""
    return sampling.assign_folds(order_lines(spark, tables_dir).select(KEY), KEY, 5)


ASSIGN_FOLDS_SQL = f"SELECT order_item_id, CAST({hash_sql('fold', 'order_item_id')} % 5 AS INTEGER) AS fold FROM order_lines"


def oversample_minority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows balanced by repeating the minority class up to the majority's size."""
    rows = training_rows(order_lines(spark, tables_dir), with_key=True).select(KEY, LABEL)
    return sampling.oversample_minority(rows, LABEL, KEY)


def oversample_sql(source: str) -> str:
    return f"""
WITH t AS ({source}),
c AS (SELECT late_delivery_risk AS y, count(*) AS n FROM t GROUP BY 1),
mm AS (SELECT arg_min(y, n * 2 + y) AS minor, max(n) AS big, min(n) AS small FROM c),
mi AS (SELECT t.*, row_number() OVER (ORDER BY {hash_sql('sample', 'order_item_id')}, order_item_id) AS rn
       FROM t, mm WHERE late_delivery_risk = minor)
SELECT order_item_id, late_delivery_risk FROM t, mm WHERE late_delivery_risk <> minor
UNION ALL SELECT order_item_id, late_delivery_risk FROM mi, mm, range(big // small)
UNION ALL SELECT order_item_id, late_delivery_risk FROM mi, mm WHERE rn <= big % small
"""


OVERSAMPLE_MINORITY_SQL = oversample_sql(f"SELECT order_item_id, late_delivery_risk FROM ({KEYED_TRAINING_ROWS_SQL})")


def balance_training_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split first, then balance only the training side; test rows stay as they are."""
    rows = training_rows(order_lines(spark, tables_dir), with_key=True).select(KEY, LABEL)
    return sampling.balance_training_split(rows, LABEL, KEY)


BALANCE_TRAINING_SPLIT_SQL = f"""
WITH s AS (SELECT order_item_id, late_delivery_risk,
             {hash_sql('split', 'order_item_id')} % 100 >= 80 AS is_test FROM ({KEYED_TRAINING_ROWS_SQL}))
SELECT order_item_id, late_delivery_risk, 'train' AS split FROM ({oversample_sql("SELECT order_item_id, late_delivery_risk FROM s WHERE NOT is_test")})
UNION ALL SELECT order_item_id, late_delivery_risk, 'test' FROM s WHERE is_test
"""
