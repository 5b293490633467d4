"""Row filters, recodes and projections over order lines.

All of these are narrow transformations: Catalyst pushes the predicates and the
column selection into the Parquet scan, and no operator here shuffles.
Text is compared exactly: case and spaces matter, and nothing is trimmed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.spec import CANCELED_STATUS, PRUNE_PRESETS, SPARSE_SENSITIVE_COLUMNS


def not_canceled(status_col: str = "order_status", value: str = CANCELED_STATUS) -> Column:
    """True when the status is present and is not exactly ``value``."""
    s = F.col(status_col)
    return s.isNotNull() & (s != F.lit(value))


def exclude_canceled(df: DataFrame, status_col: str = "order_status", value: str = CANCELED_STATUS) -> DataFrame:
    """Remove cancelled orders; a NULL status is removed too, ``canceled`` is kept."""
    return df.where(not_canceled(status_col, value))


def filter_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose ``col`` equals ``value``; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def constant_violations(df: DataFrame, col: str, expected=0) -> DataFrame:
    """Rows where a column meant to be constant holds another, non-NULL value."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != F.lit(expected)))


def recode_values(df: DataFrame, col: str, mapping: Mapping) -> DataFrame:
    """Replace exact values of ``col`` by ``mapping``; other values and NULL pass through."""
    c = F.col(col)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None else expr.when(c == F.lit(old), F.lit(new)))
    if expr is None:
        return df
    return df.withColumn(col, expr.otherwise(c))


SHIPPING_MODE_RECODE = {"Same Day": "First Class"}


def fold_same_day(df: DataFrame, col: str = "shipping_mode") -> DataFrame:
    """Fold shipping mode ``Same Day`` into ``First Class``."""
    return recode_values(df, col, SHIPPING_MODE_RECODE)


def drop_columns(df: DataFrame, cols: Sequence[str] = SPARSE_SENSITIVE_COLUMNS) -> DataFrame:
    """Drop named columns; naming a column the table lacks is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns: {missing}")
    return df.select(*[c for c in df.columns if c not in set(cols)])


def prune_columns(df: DataFrame, preset: str | Sequence[str] = "training") -> DataFrame:
    """Keep exactly the columns of a named preset (or an explicit list), in that order."""
    keep = PRUNE_PRESETS[preset] if isinstance(preset, str) else tuple(preset)
    missing = [c for c in keep if c not in df.columns]
    if missing:
        raise ValueError(f"preset names columns the table lacks: {missing}")
    return df.select(*keep)


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``source`` columns as ``alias``, in mapping order: ``{alias: source}``."""
    missing = [s for s in mapping.values() if s not in df.columns]
    if missing:
        raise ValueError(f"missing source columns: {missing}")
    return df.select(*[F.col(src).alias(alias) for alias, src in mapping.items()])


SHORT_NAMES = {
    "order_item_id": "order_item_id",
    "payment_type": "type",
    "days_scheduled": "days_for_shipment_scheduled",
    "category_id": "category_id",
    "customer_segment": "customer_segment",
    "quantity": "order_item_quantity",
    "order_region": "order_region",
    "late": "late_delivery_risk",
}


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Promote the fields of struct column ``col`` to top-level columns, in its place."""
    out = []
    for c in df.columns:
        out.append(F.col(f"`{c}`.*") if c == col else F.col(f"`{c}`"))
    return df.select(*out)


def pack_struct(df: DataFrame, cols: Sequence[str], name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Pack ``cols`` into one struct column ``name`` next to ``keep``."""
    return df.select(*keep, F.struct(*cols).alias(name))
