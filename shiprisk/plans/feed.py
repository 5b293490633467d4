"""Jobs over the order wire format: decoding, encoding, validation and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.functions.hashing import hash_sql
from shiprisk.functions.orders_json import decode_orders, encode_orders
from shiprisk.operators.prepare import training_rows
from shiprisk.operators.sampling import split_sides
from shiprisk.operators.validate import domain_vocabulary
from shiprisk.operators.validate import validate_orders as validate
from shiprisk.plans.sampling import KEYED_TRAINING_ROWS_SQL
from shiprisk.session import fresh_path
from shiprisk.sources.tables import order_lines, read_table
from shiprisk.spec import DOMAIN_FIELDS


def decoded_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_orders(read_table(spark, tables_dir, "order_feed"), "value", keep=("feed_seq",))


def decode_order_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed line decoded into the seven typed order fields and a ``corrupt`` flag."""
    return decoded_feed(spark, tables_dir)


def _int_sql(member: str) -> str:
    path = f"'$.\"{member}\"'"
    return (f"CASE WHEN json_type(value, {path}) IN ('BIGINT', 'UBIGINT') AND json_extract(value, {path})::BIGINT "
            f"BETWEEN -2147483648 AND 2147483647 THEN json_extract(value, {path})::INTEGER END")


def _int_bad_sql(member: str) -> str:
    path = f"'$.\"{member}\"'"
    return (f"(json_type(value, {path}) IS NOT NULL AND json_type(value, {path}) <> 'NULL' AND "
            f"NOT (json_type(value, {path}) IN ('BIGINT', 'UBIGINT') AND json_extract(value, {path})::BIGINT "
            f"BETWEEN -2147483648 AND 2147483647))")


def _text_sql(member: str) -> str:
    path = f"'$.\"{member}\"'"
    return f"CASE WHEN json_type(value, {path}) <> 'NULL' THEN json_extract_string(value, {path}) END"


_INT_MEMBERS = ("Days for shipment (scheduled)", "Category Id", "Order Item Quantity", "order_month")

# DuckDB statement of the decoding rules, over objects only.
DECODE_ORDER_JSON_SQL = f"""
WITH f AS (
  SELECT feed_seq, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object,
         trim(value, ' ' || chr(9) || chr(10) || chr(13)) = '' AS is_blank
  FROM order_feed)
SELECT feed_seq,
  CASE WHEN is_object THEN {_text_sql('Type')} END AS type,
  CASE WHEN is_object THEN {_int_sql('Days for shipment (scheduled)')} END AS days_for_shipment_scheduled,
  CASE WHEN is_object THEN {_int_sql('Category Id')} END AS category_id,
  CASE WHEN is_object THEN {_text_sql('Customer Segment')} END AS customer_segment,
  CASE WHEN is_object THEN {_int_sql('Order Item Quantity')} END AS order_item_quantity,
  CASE WHEN is_object THEN {_text_sql('Order Region')} END AS order_region,
  CASE WHEN is_object THEN {_int_sql('order_month')} END AS order_month,
  CASE WHEN is_blank THEN false WHEN NOT is_object THEN true
       ELSE ({' OR '.join(_int_bad_sql(m) for m in _INT_MEMBERS)}) END AS corrupt
FROM f
"""


def encode_order_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hand-entered request as one wire-format JSON line."""
    return encode_orders(read_table(spark, tables_dir, "form_orders"), keep=("request_id",))


ENCODE_ORDER_JSON_SQL = """
SELECT request_id, json_object('Type', type, 'Days for shipment (scheduled)', days_for_shipment_scheduled,
  'Category Id', category_id, 'Customer Segment', customer_segment, 'Order Item Quantity', order_item_quantity,
  'Order Region', order_region, 'order_month', order_month)::VARCHAR AS value
FROM form_orders
"""


def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed line's validity and the order-entry rules it breaks."""
    vocab = domain_vocabulary(read_table(spark, tables_dir, "order_domains"))
    return validate(decoded_feed(spark, tables_dir), vocab).select("feed_seq", "valid", "reject_reason")


def _domain_sql(col: str) -> str:
    return (f"{col} IN (SELECT value FROM order_domains WHERE field = '{DOMAIN_FIELDS[col]}')")


VALIDATE_ORDERS_SQL = f"""
WITH d AS ({DECODE_ORDER_JSON_SQL}),
r AS (SELECT feed_seq, concat_ws(',',
  CASE WHEN type IS NULL OR NOT {_domain_sql('type')} THEN 'type' END,
  CASE WHEN days_for_shipment_scheduled IS NULL OR days_for_shipment_scheduled < 1 THEN 'days_for_shipment_scheduled' END,
  CASE WHEN category_id IS NULL OR category_id < 1 THEN 'category_id' END,
  CASE WHEN customer_segment IS NULL OR NOT {_domain_sql('customer_segment')} THEN 'customer_segment' END,
  CASE WHEN order_item_quantity IS NULL OR order_item_quantity < 1 THEN 'order_item_quantity' END,
  CASE WHEN order_region IS NULL OR NOT {_domain_sql('order_region')} THEN 'order_region' END,
  CASE WHEN order_month IS NULL OR order_month NOT BETWEEN 1 AND 12 THEN 'order_month' END) AS reasons FROM d)
SELECT feed_seq, reasons = '' AS valid, nullif(reasons, '') AS reject_reason FROM r
"""


QUARANTINE_SQL = f"""
SELECT v.feed_seq, f.value, d.corrupt, v.reject_reason
FROM ({VALIDATE_ORDERS_SQL}) v JOIN order_feed f USING (feed_seq) JOIN ({DECODE_ORDER_JSON_SQL}) d USING (feed_seq)
WHERE NOT v.valid
"""


def replay_orders_as_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical (non-cancelled) order lines as wire-format feed lines.

    The lines are also written as text files below the work folder, where a file
    stream can pick them up and replay history through the stream scorer.
    """
    rows = training_rows(order_lines(spark, tables_dir), with_key=True)
    lines = encode_orders(rows, keep=("order_item_id",))
    lines.select("value").write.mode("overwrite").text(fresh_path(spark, "feeds", "replay"))
    return lines


def unseen_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical values in the feed that the training rows never contained, with line counts.

    The feed side is aggregated to one row per (column, value) before the anti join,
    so the join sees at most the number of distinct values, never the feed's size.
    """
    train, _ = split_sides(training_rows(order_lines(spark, tables_dir), with_key=True), "order_item_id")
    cats = list(DOMAIN_FIELDS)

    def stack(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cats
        ])).alias("kv")).select("kv.column_name", "kv.value").where(F.col("value").isNotNull())

    vocabulary = stack(train).distinct()
    counts = stack(decoded_feed(spark, tables_dir)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_lines"))
    return counts.join(vocabulary, ["column_name", "value"], "left_anti")


UNSEEN_CATEGORIES_SQL = f"""
WITH d AS ({DECODE_ORDER_JSON_SQL}),
t AS (SELECT * FROM ({KEYED_TRAINING_ROWS_SQL}) WHERE {hash_sql('split', 'order_item_id')} % 100 < 80),
v AS (SELECT DISTINCT 'type' AS column_name, type AS value FROM t
      UNION SELECT DISTINCT 'customer_segment', customer_segment FROM t
      UNION SELECT DISTINCT 'order_region', order_region FROM t),
s AS (SELECT 'type' AS column_name, type AS value FROM d
      UNION ALL SELECT 'customer_segment', customer_segment FROM d
      UNION ALL SELECT 'order_region', order_region FROM d)
SELECT column_name, value, count(*) AS n_lines FROM s
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM v WHERE v.column_name = s.column_name AND v.value = s.value)
GROUP BY 1, 2
"""


