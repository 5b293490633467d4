"""Column expressions shared by batch and streaming jobs."""

from shiprisk.functions.dates import order_month, parse_order_time
from shiprisk.functions.hashing import key_hash

__all__ = [ "key_hash", "order_month", "parse_order_time"]
