"""From raw order lines to the seven-feature training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.dates import order_month
from shiprisk.operators.filters import exclude_canceled, prune_columns
from shiprisk.spec import DEFAULT_SPEC, FeatureSpec

TRAINING_COLUMNS = (
    "type", "days_for_shipment_scheduled", "category_id", "customer_segment",
    "order_item_quantity", "order_region", "order_month", "late_delivery_risk",
)


def with_order_month(df: DataFrame, date_col: str = "order_date", drop_dates: tuple[str, ...] = ()) -> DataFrame:
    """Add ``order_month`` from the order time text and drop the named date columns."""
    out = df.withColumn("order_month", order_month(date_col))
    return out.drop(*drop_dates) if drop_dates else out


def training_rows(raw: DataFrame, with_key: bool = False) -> DataFrame:
    """Non-cancelled rows with the seven features and the label (optionally the row key first).

    One narrow stage: status filter, column pruning and month derivation fuse into a
    single projection over the scan, which reads only the nine columns it needs.
    """
    kept = exclude_canceled(raw)
    cols = (["order_item_id"] if with_key else []) + list(
        prune_columns(kept, "training").columns
    )
    pruned = kept.select(*cols)
    out = pruned.withColumn("order_month", order_month("order_date")).drop("order_date")
    return out.select(*(["order_item_id"] if with_key else []), *TRAINING_COLUMNS)


def drop_incomplete(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows with every model input present (a NULL input cannot be encoded)."""
    cond = None
    for c in spec.inputs:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)
