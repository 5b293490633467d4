"""Column names, declared schemas and the feature layout of the order data."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw order export: (column name, Spark type, heading used by the CSV export).
# The headings are the export's own column titles, spaces and parentheses included.
ORDER_LINE_COLUMNS: tuple[tuple[str, T.DataType, str], ...] = (
    ("order_item_id", T.LongType(), "Order Item Id"),
    ("order_id", T.LongType(), "Order Id"),
    ("order_item_cardprod_id", T.LongType(), "Order Item Cardprod Id"),
    ("product_card_id", T.LongType(), "Product Card Id"),
    ("order_customer_id", T.LongType(), "Order Customer Id"),
    ("customer_id", T.LongType(), "Customer Id"),
    ("type", T.StringType(), "Type"),
    ("days_for_shipping_real", T.IntegerType(), "Days for shipping (real)"),
    ("days_for_shipment_scheduled", T.IntegerType(), "Days for shipment (scheduled)"),
    ("benefit_per_order", T.DoubleType(), "Benefit per order"),
    ("sales_per_customer", T.DoubleType(), "Sales per customer"),
    ("delivery_status", T.StringType(), "Delivery Status"),
    ("late_delivery_risk", T.IntegerType(), "Late_delivery_risk"),
    ("category_id", T.IntegerType(), "Category Id"),
    ("category_name", T.StringType(), "Category Name"),
    ("customer_city", T.StringType(), "Customer City"),
    ("customer_country", T.StringType(), "Customer Country"),
    ("customer_email", T.StringType(), "Customer Email"),
    ("customer_fname", T.StringType(), "Customer Fname"),
    ("customer_lname", T.StringType(), "Customer Lname"),
    ("customer_password", T.StringType(), "Customer Password"),
    ("customer_segment", T.StringType(), "Customer Segment"),
    ("customer_state", T.StringType(), "Customer State"),
    ("customer_street", T.StringType(), "Customer Street"),
    ("customer_zipcode", T.IntegerType(), "Customer Zipcode"),
    ("department_id", T.IntegerType(), "Department Id"),
    ("department_name", T.StringType(), "Department Name"),
    ("latitude", T.DoubleType(), "Latitude"),
    ("longitude", T.DoubleType(), "Longitude"),
    ("market", T.StringType(), "Market"),
    ("order_city", T.StringType(), "Order City"),
    ("order_country", T.StringType(), "Order Country"),
    ("order_date", T.StringType(), "order date (DateOrders)"),
    ("order_item_discount", T.DoubleType(), "Order Item Discount"),
    ("order_item_discount_rate", T.DoubleType(), "Order Item Discount Rate"),
    ("order_item_product_price", T.DoubleType(), "Order Item Product Price"),
    ("order_item_profit_ratio", T.DoubleType(), "Order Item Profit Ratio"),
    ("order_item_quantity", T.IntegerType(), "Order Item Quantity"),
    ("sales", T.DoubleType(), "Sales"),
    ("order_item_total", T.DoubleType(), "Order Item Total"),
    ("order_profit_per_order", T.DoubleType(), "Order Profit Per Order"),
    ("order_region", T.StringType(), "Order Region"),
    ("order_state", T.StringType(), "Order State"),
    ("order_status", T.StringType(), "Order Status"),
    ("order_zipcode", T.IntegerType(), "Order Zipcode"),
    ("product_category_id", T.IntegerType(), "Product Category Id"),
    ("product_description", T.StringType(), "Product Description"),
    ("product_image", T.StringType(), "Product Image"),
    ("product_name", T.StringType(), "Product Name"),
    ("product_price", T.DoubleType(), "Product Price"),
    ("product_status", T.IntegerType(), "Product Status"),
    ("shipping_date", T.StringType(), "shipping date (DateOrders)"),
    ("shipping_mode", T.StringType(), "Shipping Mode"),
)

ORDER_LINES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in ORDER_LINE_COLUMNS])
EXPORT_HEADINGS: dict[str, str] = {h: n for n, _, h in ORDER_LINE_COLUMNS}
COLUMN_HEADINGS: dict[str, str] = {n: h for n, _, h in ORDER_LINE_COLUMNS}

ORDER_FEED_SCHEMA = T.StructType([
    T.StructField("feed_seq", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("client_id", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

# The seven order fields: (column name, Spark type, member name in the JSON wire format).
ORDER_FIELDS: tuple[tuple[str, T.DataType, str], ...] = (
    ("type", T.StringType(), "Type"),
    ("days_for_shipment_scheduled", T.IntegerType(), "Days for shipment (scheduled)"),
    ("category_id", T.IntegerType(), "Category Id"),
    ("customer_segment", T.StringType(), "Customer Segment"),
    ("order_item_quantity", T.IntegerType(), "Order Item Quantity"),
    ("order_region", T.StringType(), "Order Region"),
    ("order_month", T.IntegerType(), "order_month"),
)
ORDER_FIELD_NAMES: tuple[str, ...] = tuple(n for n, _, _ in ORDER_FIELDS)
ORDER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in ORDER_FIELDS])

# Vocabulary table: its `field` column names each categorical field by its export heading.
DOMAIN_FIELDS: dict[str, str] = {
    "type": "Type",
    "customer_segment": "Customer Segment",
    "order_region": "Order Region",
}

CANCELED_STATUS = "CANCELED"

# Export columns removed before modelling or export: two mostly-NULL columns and two credentials.
SPARSE_SENSITIVE_COLUMNS = ("order_zipcode", "product_description", "customer_email", "customer_password")

# Named column presets for prune_columns.
PRUNE_PRESETS: dict[str, tuple[str, ...]] = {
    "training": (
        "type", "days_for_shipment_scheduled", "category_id", "customer_segment",
        "order_item_quantity", "order_region", "order_date", "late_delivery_risk",
    ),
    "export": (
        "days_for_shipment_scheduled", "category_id", "customer_segment",
        "order_region", "order_date", "late_delivery_risk",
    ),
}

VERDICT_LATE = "High risk of late delivery"
VERDICT_ON_TIME = "Delivery on time"


@dataclass(frozen=True)
class FeatureSpec:
    """The model's inputs: numeric columns, categorical columns, label and row key.

    Numerics enter the feature vector unscaled and first, in the order given; each
    categorical column then adds a one-hot block of k-1 slots for k categories.
    """

    numeric: tuple[str, ...] = ("days_for_shipment_scheduled", "category_id", "order_item_quantity", "order_month")
    categorical: tuple[str, ...] = ("type", "customer_segment", "order_region")
    label: str = "late_delivery_risk"
    key: str = "order_item_id"
    features_col: str = "features"
    # Order-entry rules: smallest allowed value per numeric field, and the month range.
    minimums: tuple[tuple[str, int], ...] = field(
        default=(("days_for_shipment_scheduled", 1), ("category_id", 1), ("order_item_quantity", 1))
    )
    month_col: str = "order_month"

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def index_col(self, c: str) -> str:
        return f"{c}_index"

    def onehot_col(self, c: str) -> str:
        return f"{c}_onehot"


DEFAULT_SPEC = FeatureSpec()
