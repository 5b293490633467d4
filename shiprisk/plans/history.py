"""Jobs over the order history as it grows: merging new exports, drift of the live feed, customers' records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprisk.functions.dates import parse_order_time
from shiprisk.functions.hashing import hash_sql
from shiprisk.operators.filters import exclude_canceled
from shiprisk.operators.sampling import split_sides
from shiprisk.operators.validate import domain_vocabulary, validate_orders
from shiprisk.plans.cleaning import KEPT_SQL, TS_SQL
from shiprisk.plans.feed import DECODE_ORDER_JSON_SQL, VALIDATE_ORDERS_SQL, decoded_feed
from shiprisk.plans.sampling import KEYED_TRAINING_ROWS_SQL
from shiprisk.plans.training import model_rows
from shiprisk.sources.tables import order_lines, read_table
from shiprisk.sources.versions import current, publish
from shiprisk.spec import DEFAULT_SPEC

KEY, LABEL, INPUTS = DEFAULT_SPEC.key, DEFAULT_SPEC.label, DEFAULT_SPEC.inputs
#: So many repeated keys are sent to all tasks at most.
MOST_REPEATED = 1_000_000


def merge_export(spark: SparkSession, store: str, export: DataFrame, key: str = KEY) -> DataFrame:
    """Bring the table stored at the path ``store`` up to date with ``export`` and return it as stored.

    The result has one row for each ``key`` found in either. A key in the export takes its
    whole row from there, NULLs included; repeated rows count as one. Readers see the old
    table until the new one is complete, and merging the same export again changes nothing.
    """
    once, repeated = _one_per_key(export, key)
    if folder := current(spark, store):
        # Only the keys of the export are needed to find the stored rows that stay.
        keys = export.select(F.col(key).alias("_key")).distinct().hint("shuffle_hash")
        stored = spark.read.parquet(folder).select(*export.columns)
        once = once.unionByName(stored.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_anti"))
    try:
        return spark.read.parquet(publish(spark, store, lambda path: once.write.parquet(path)))
    finally:
        repeated.unpersist()


def _one_per_key(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """One of the ``rows`` for each ``key``, and the cached keys that occur repeatedly.

    Rows whose key occurs once stay where they are. The others are grouped, or all rows if
    more than ``MOST_REPEATED`` keys are repeated.
    """
    repeated = rows.groupBy(F.col(key).alias("_key")).count().where("count > 1").select("_key").persist()
    few, same = repeated.count() <= MOST_REPEATED, F.col(key).eqNullSafe(F.col("_key"))
    # Repeats collapse before the shuffle, so a key with very many of them is no burden.
    grouped = rows.join(F.broadcast(repeated), same, "left_semi") if few else rows
    row = F.struct(*[F.col(c) for c in rows.columns])
    collapsed = grouped.groupBy(F.col(key).alias("_key")).agg(F.first(row).alias("_row")).select("_row.*")
    return rows.join(F.broadcast(repeated), same, "left_anti").unionByName(collapsed) if few else collapsed, repeated


def _values(rows: DataFrame, live: bool) -> DataFrame:
    """``feature, value`` of each model input of each row."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in INPUTS])
    return rows.select(F.explode(pairs).alias("v")).select("v.feature", "v.value", F.lit(live).alias("live"))


def drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """``feature, n_history, n_feed, drift`` for each model input of two tables without NULL inputs.

    ``drift`` is half the summed difference between the shares of each value: 0 for equal
    shares, 1 if the tables have no value in common, NULL if one is empty.
    """
    values = _values(history, False).unionByName(_values(live, True))
    counts = values.groupBy("feature", "value").agg(
        F.count_if(~F.col("live")).alias("h"), F.count_if("live").alias("f"))
    # What is left has one row for each distinct value, so a window per input is small.
    whole = Window.partitionBy("feature")
    shares = counts.select("feature", "h", "f", F.sum("h").over(whole).alias("n_h"), F.sum("f").over(whole).alias("n_f"))
    found = shares.groupBy("feature").agg(
        F.max("n_h").alias("n_history"), F.max("n_f").alias("n_feed"),
        (F.sum(F.abs(F.try_divide("h", "n_h") - F.try_divide("f", "n_f"))) / 2).alias("drift"))
    features = history.sparkSession.createDataFrame([(c,) for c in INPUTS], "feature string")
    zero = F.lit(0).cast("long")
    return features.join(found, "feature", "left").select(
        "feature", F.coalesce("n_history", zero).alias("n_history"), F.coalesce("n_feed", zero).alias("n_feed"), "drift")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the valid lines of the order feed have moved from the model's training rows, by input."""
    train, _ = split_sides(model_rows(spark, tables_dir), KEY)
    vocabulary = domain_vocabulary(read_table(spark, tables_dir, "order_domains"))
    return drift(train, validate_orders(decoded_feed(spark, tables_dir), vocabulary).where("valid"))


def _stacked_sql(table: str) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value FROM {table}" for c in INPUTS)


FEATURE_DRIFT_SQL = f"""
WITH t AS (SELECT * FROM ({KEYED_TRAINING_ROWS_SQL})
           WHERE {hash_sql('split', KEY)} % 100 < 80 AND {' AND '.join(f'{c} IS NOT NULL' for c in INPUTS)}),
l AS (SELECT d.* FROM ({DECODE_ORDER_JSON_SQL}) d JOIN ({VALIDATE_ORDERS_SQL}) v USING (feed_seq) WHERE v.valid),
h AS (SELECT feature, value, count(*) / (SELECT count(*) FROM t) AS share FROM ({_stacked_sql('t')}) GROUP BY 1, 2),
f AS (SELECT feature, value, count(*) / (SELECT count(*) FROM l) AS share FROM ({_stacked_sql('l')}) GROUP BY 1, 2)
SELECT feature, (SELECT count(*) FROM t) AS n_history, (SELECT count(*) FROM l) AS n_feed,
       sum(abs(coalesce(h.share, 0) - coalesce(f.share, 0))) / 2 AS drift
FROM h FULL JOIN f USING (feature, value) GROUP BY feature
"""


def customer_history(lines: DataFrame) -> DataFrame:
    """``order_item_id, n_earlier, n_shipped, n_late, late_rate``: what was known of the customer at each order line's time.

    ``n_earlier`` counts the customer's lines of earlier minutes, ``n_shipped`` those of them
    that had also been shipped by then, and ``n_late`` the late ones among these. Lines equal
    in their id count once. A line without an order time has NULLs and counts for no other.

    Running sums go over the distinct minutes of a customer, not over lines, so a customer
    with very many lines stays small; lines then join on customer and minute.
    """
    lines = lines.select(KEY, "customer_id", LABEL, F.unix_seconds(parse_order_time("order_date")).alias("ordered"),
                         F.unix_seconds(parse_order_time("shipping_date")).alias("shipped")).dropDuplicates([KEY])
    # An outcome is known once the line has been both ordered and shipped.
    known = F.when(F.col("shipped").isNotNull(), F.greatest("ordered", "shipped"))
    events = F.array(F.struct(F.col("ordered").alias("at"), F.lit(1).alias("line"), F.lit(0).alias("out"), F.lit(0).alias("late")),
                     F.struct(known.alias("at"), F.lit(0).alias("line"), F.lit(1).alias("out"), (F.col(LABEL) == 1).cast("int").alias("late")))
    minutes = lines.where("ordered is not null").select("customer_id", F.explode(events).alias("e")).where("e.at is not null")
    minutes = minutes.groupBy("customer_id", F.col("e.at").alias("ordered")).agg(
        F.sum("e.line").alias("line"), F.sum("e.out").alias("out"), F.sum("e.late").alias("late"))
    before = Window.partitionBy("customer_id").orderBy("ordered").rowsBetween(Window.unboundedPreceding, -1)
    sums = {name: F.coalesce(F.sum(c).over(before), F.lit(0).cast("long")) for name, c in
            (("n_earlier", "line"), ("n_shipped", "out"), ("n_late", "late"))}
    minutes = minutes.select("customer_id", "ordered", *[c.alias(name) for name, c in sums.items()])
    return lines.join(minutes, ["customer_id", "ordered"], "left").select(
        KEY, *sums, F.try_divide("n_late", "n_shipped").alias("late_rate"))


def customer_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept order line with its customer's earlier lines and how many of those came late."""
    return customer_history(exclude_canceled(order_lines(spark, tables_dir)))


CUSTOMER_HISTORY_FEATURES_SQL = f"""
WITH l AS (SELECT DISTINCT order_item_id, customer_id, late_delivery_risk, {TS_SQL} AS ordered,
                  {TS_SQL.replace('order_date', 'shipping_date')} AS shipped FROM order_lines WHERE {KEPT_SQL}),
c AS (SELECT a.order_item_id, any_value(a.ordered) AS ordered, count(b.order_item_id) AS n_earlier,
             count(*) FILTER (WHERE b.shipped < a.ordered) AS n_shipped,
             count(*) FILTER (WHERE b.shipped < a.ordered AND b.late_delivery_risk = 1) AS n_late
      FROM l a LEFT JOIN l b ON b.customer_id = a.customer_id AND b.ordered < a.ordered GROUP BY a.order_item_id)
SELECT order_item_id, CASE WHEN ordered IS NOT NULL THEN n_earlier END AS n_earlier,
       CASE WHEN ordered IS NOT NULL THEN n_shipped END AS n_shipped, CASE WHEN ordered IS NOT NULL THEN n_late END AS n_late,
       CASE WHEN ordered IS NOT NULL AND n_shipped > 0 THEN n_late / n_shipped END AS late_rate
FROM c
"""
