"""Cleaning, profiling and reporting jobs over the raw order lines.

Each job reads ``order_lines`` from a folder of Parquet tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.functions import dates
from shiprisk.operators import filters, profile
from shiprisk.operators.prepare import training_rows, with_order_month
from shiprisk.sources.tables import order_lines, read_table
from shiprisk.spec import DOMAIN_FIELDS, ORDER_LINE_COLUMNS, SPARSE_SENSITIVE_COLUMNS

# DuckDB form of the order-month rule, shared by the reference SQL below.
MONTH_SQL = (
    "CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') "
    "THEN CAST(month(try_strptime(order_date, '%m/%d/%Y %H:%M')) AS INTEGER) END"
)
TS_SQL = (
    "CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') "
    "THEN try_strptime(order_date, '%m/%d/%Y %H:%M') END"
)
KEPT_SQL = "order_status IS NOT NULL AND order_status <> 'CANCELED'"
TRAINING_ROWS_SQL = (
    "SELECT type, days_for_shipment_scheduled, category_id, customer_segment, order_item_quantity, "
    f"order_region, {MONTH_SQL} AS order_month, late_delivery_risk FROM order_lines WHERE {KEPT_SQL}"
)


def prepare_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-feature training table with its label, cancelled orders left out."""
    return training_rows(order_lines(spark, tables_dir))


PREPARE_TRAINING_TABLE_SQL = TRAINING_ROWS_SQL


def late_rate_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of non-cancelled order lines delivered late, per order region and order month."""
    rows = training_rows(order_lines(spark, tables_dir))
    return rows.groupBy("order_region", "order_month").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("late_delivery_risk") == 1).alias("n_late"),
    ).withColumn("late_rate", F.col("n_late") / F.col("n_lines"))


LATE_RATE_BY_REGION_MONTH_SQL = f"""
SELECT order_region, order_month, count(*) AS n_lines,
       count(*) FILTER (WHERE late_delivery_risk = 1) AS n_late,
       (count(*) FILTER (WHERE late_delivery_risk = 1))::DOUBLE / count(*) AS late_rate
FROM ({TRAINING_ROWS_SQL}) GROUP BY order_region, order_month
"""


def late_rate_by_shipping_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late share and mean scheduled and real days per shipping mode, Same Day folded into First Class."""
    raw = filters.exclude_canceled(order_lines(spark, tables_dir))
    rows = filters.fold_same_day(raw.select("shipping_mode", "late_delivery_risk",
                                            "days_for_shipment_scheduled", "days_for_shipping_real"))
    return rows.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("late_delivery_risk") == 1).alias("n_late"),
        F.avg("days_for_shipment_scheduled").alias("avg_days_scheduled"),
        F.avg("days_for_shipping_real").alias("avg_days_real"),
    ).select("shipping_mode", "n_lines", "n_late", (F.col("n_late") / F.col("n_lines")).alias("late_rate"),
             "avg_days_scheduled", "avg_days_real")


LATE_RATE_BY_SHIPPING_MODE_SQL = f"""
SELECT CASE WHEN shipping_mode = 'Same Day' THEN 'First Class' ELSE shipping_mode END AS shipping_mode,
       count(*) AS n_lines, count(*) FILTER (WHERE late_delivery_risk = 1) AS n_late,
       (count(*) FILTER (WHERE late_delivery_risk = 1))::DOUBLE / count(*) AS late_rate,
       avg(days_for_shipment_scheduled) AS avg_days_scheduled, avg(days_for_shipping_real) AS avg_days_real
FROM order_lines WHERE {KEPT_SQL} GROUP BY 1
"""


def exclude_canceled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines without cancelled orders (status exactly CANCELED, or NULL)."""
    return filters.exclude_canceled(order_lines(spark, tables_dir))


EXCLUDE_CANCELED_SQL = f"SELECT * FROM order_lines WHERE {KEPT_SQL}"


def filter_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The on-time class: order lines whose late-delivery label is 0."""
    return filters.filter_equal(order_lines(spark, tables_dir), "late_delivery_risk", 0)


FILTER_EQUAL_SQL = "SELECT * FROM order_lines WHERE late_delivery_risk = 0"


def recode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with shipping mode Same Day folded into First Class."""
    return filters.fold_same_day(order_lines(spark, tables_dir))


RECODE_VALUES_SQL = (
    "SELECT * REPLACE (CASE WHEN shipping_mode = 'Same Day' THEN 'First Class' ELSE shipping_mode END "
    "AS shipping_mode) FROM order_lines"
)


def constant_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose product status, meant to be always 0, holds another value."""
    return filters.constant_violations(order_lines(spark, tables_dir), "product_status", 0)


CONSTANT_VIOLATIONS_SQL = "SELECT * FROM order_lines WHERE product_status IS NOT NULL AND product_status <> 0"


def drop_sparse_sensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines without the two mostly-NULL columns and the two credential columns."""
    return filters.drop_columns(order_lines(spark, tables_dir), SPARSE_SENSITIVE_COLUMNS)


DROP_SPARSE_SENSITIVE_SQL = (
    "SELECT * EXCLUDE (order_zipcode, product_description, customer_email, customer_password) FROM order_lines"
)


def prune_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines cut to the training preset: seven feature sources and the label."""
    return filters.prune_columns(order_lines(spark, tables_dir), "training")


PRUNE_COLUMNS_SQL = (
    "SELECT type, days_for_shipment_scheduled, category_id, customer_segment, order_item_quantity, "
    "order_region, order_date, late_delivery_risk FROM order_lines"
)


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with the model's columns under short names."""
    return filters.project_rename(order_lines(spark, tables_dir), filters.SHORT_NAMES)


PROJECT_RENAME_SQL = (
    "SELECT order_item_id, type AS payment_type, days_for_shipment_scheduled AS days_scheduled, category_id, "
    "customer_segment, order_item_quantity AS quantity, order_region, late_delivery_risk AS late FROM order_lines"
)


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and numeric/categorical role of each order-line column except the label."""
    return profile.column_roles(spark, order_lines(spark, tables_dir), "late_delivery_risk")


def profile_raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, role and NULL count of every order-line column, from one scan."""
    return profile.profile_columns(spark, order_lines(spark, tables_dir), "late_delivery_risk")


def _sql_role(name: str, dtype) -> str:
    if name == "late_delivery_risk":
        return "label"
    return "categorical" if dtype.simpleString() == "string" else "numeric"


COLUMN_ROLES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i}, '{n}', '{t.simpleString()}', '{_sql_role(n, t)}')" for i, (n, t, _) in enumerate(ORDER_LINE_COLUMNS)
    if n != "late_delivery_risk") + ") t(position, column_name, dtype, role)"
NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {n} IS NULL) AS {n}" for n, _, _ in ORDER_LINE_COLUMNS) + " FROM order_lines"
PROFILE_RAW_ORDERS_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{n}' AS column_name, '{t.simpleString()}' AS dtype, '{_sql_role(n, t)}' AS role, "
    f"count(*) FILTER (WHERE {n} IS NULL) AS null_count FROM order_lines"
    for i, (n, t, _) in enumerate(ORDER_LINE_COLUMNS))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All order lines, and those still marked exactly CANCELED."""
    return profile.row_count(order_lines(spark, tables_dir),
                             {"n_canceled": F.col("order_status") == F.lit("CANCELED")})


ROW_COUNT_SQL = "SELECT count(*) AS n_rows, count(*) FILTER (WHERE order_status = 'CANCELED') AS n_canceled FROM order_lines"


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every order-line column, in one row."""
    return profile.null_profile(order_lines(spark, tables_dir))


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines per late-delivery class."""
    return profile.class_counts(order_lines(spark, tables_dir), "late_delivery_risk")


CLASS_COUNTS_SQL = "SELECT late_delivery_risk, count(*) AS n FROM order_lines GROUP BY 1"


def monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines per month of the order date, all years pooled."""
    return profile.monthly_counts(order_lines(spark, tables_dir), "order_date")


MONTHLY_COUNTS_SQL = f"SELECT order_month, count(order_month) AS n FROM (SELECT {MONTH_SQL} AS order_month FROM order_lines) GROUP BY 1"


def column_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest category id among all order lines."""
    return profile.column_min(order_lines(spark, tables_dir), "category_id", "min_category_id")


COLUMN_MIN_SQL = "SELECT min(category_id) AS min_category_id FROM order_lines"


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value domain of each categorical model input."""
    return profile.distinct_values(order_lines(spark, tables_dir), list(DOMAIN_FIELDS))


DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'type' AS column_name, type AS value FROM order_lines
UNION SELECT DISTINCT 'customer_segment', customer_segment FROM order_lines
UNION SELECT DISTINCT 'order_region', order_region FROM order_lines
"""


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 order lines with the smallest order item ids."""
    return profile.preview_rows(order_lines(spark, tables_dir), "order_item_id", 20)


PREVIEW_ROWS_SQL = "SELECT * FROM order_lines ORDER BY order_item_id LIMIT 20"


def parse_order_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line's raw order time text and its parsed timestamp (UTC wall clock)."""
    df = order_lines(spark, tables_dir)
    return df.select("order_item_id", "order_date", dates.parse_order_time(F.col("order_date")).alias("order_ts"))


PARSE_ORDER_TIME_SQL = f"SELECT order_item_id, order_date, {TS_SQL} AS order_ts FROM order_lines"


def extract_order_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line's month of order, both date texts dropped."""
    df = order_lines(spark, tables_dir).select("order_item_id", "order_date", "shipping_date")
    return with_order_month(df, "order_date", ("order_date", "shipping_date"))


EXTRACT_ORDER_MONTH_SQL = f"SELECT order_item_id, {MONTH_SQL} AS order_month FROM order_lines"


def conform_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-entered requests renamed and cast to the seven-field order schema."""
    from shiprisk.operators.validate import conform_orders as conform
    return conform(read_table(spark, tables_dir, "form_orders"), key=("request_id",))


CONFORM_ORDERS_SQL = """
SELECT request_id, type,
  CASE WHEN days_for_shipment_scheduled BETWEEN -2147483648 AND 2147483647 THEN days_for_shipment_scheduled::INTEGER END AS days_for_shipment_scheduled,
  CASE WHEN category_id BETWEEN -2147483648 AND 2147483647 THEN category_id::INTEGER END AS category_id,
  customer_segment,
  CASE WHEN order_item_quantity BETWEEN -2147483648 AND 2147483647 THEN order_item_quantity::INTEGER END AS order_item_quantity,
  order_region,
  CASE WHEN order_month BETWEEN -2147483648 AND 2147483647 THEN order_month::INTEGER END AS order_month
FROM form_orders
"""

