"""Jobs that write the cleaned order tables as CSV and read them back.

An export has one place below the work folder. Each run adds a whole new version there and
then makes it the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiprisk.operators.prepare import training_rows, with_order_month
from shiprisk.session import work_path
from shiprisk.sources.csv import read_csv_as, write_csv
from shiprisk.sources.tables import order_lines
from shiprisk.sources.versions import publish
from shiprisk.plans.cleaning import MONTH_SQL, TRAINING_ROWS_SQL

EXPORT_COLUMNS = ("days_for_shipment_scheduled", "category_id", "customer_segment", "order_region",
                  "late_delivery_risk", "order_month")


def export_csv(rows: DataFrame, name: str) -> DataFrame:
    """Replace the export ``name`` by ``rows``; returns them as read back from it."""
    spark = rows.sparkSession
    path = publish(spark, work_path(spark, "exports", name), lambda folder: write_csv(rows, folder))
    return read_csv_as(spark, path, rows.schema)


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table written as a headered CSV folder and read back with its types."""
    return export_csv(training_rows(order_lines(spark, tables_dir)), "training")


CSV_SINK_SQL = TRAINING_ROWS_SQL


def export_cleaned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-column cleaned table, cancelled orders included, written as CSV and read back."""
    raw = order_lines(spark, tables_dir).select(*EXPORT_COLUMNS[:-1], "order_date", "shipping_date")
    return export_csv(with_order_month(raw, "order_date", ("order_date", "shipping_date")).select(*EXPORT_COLUMNS), "cleaned")


EXPORT_CLEANED_TABLE_SQL = f"""
SELECT days_for_shipment_scheduled, category_id, customer_segment, order_region, late_delivery_risk,
       {MONTH_SQL} AS order_month FROM order_lines
"""
