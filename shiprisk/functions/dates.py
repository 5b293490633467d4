"""Parsing of the export's month-first order timestamps.

The export writes order times as ``M/d/yyyy H:mm``: month, day and hour in one or
two digits, a four-digit year and a two-digit minute. Anything else (ISO text,
seconds, two-digit years, surrounding spaces, impossible dates, empty text) is not
an order time and parses to NULL; parsing never fails the job.

The exact shape is checked by a regular expression, and the calendar by Spark's
own parser (``try_to_timestamp``), which runs inside whole-stage code generation.
The wall-clock time is read as UTC whatever the session time zone is, and the
month comes from the text itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_TIME_REGEX = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
ORDER_TIME_FORMAT = "M/d/yyyy H:mmX"


def _col(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def parse_order_time(text: Column | str) -> Column:
    """Timestamp of a month-first order time taken as UTC, or NULL when the text is not one."""
    text = _col(text)
    # With the zone in the text, times that the session's zone skips or repeats keep their hour.
    return F.when(text.rlike(ORDER_TIME_REGEX), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(ORDER_TIME_FORMAT)))


def order_month(text: Column | str) -> Column:
    """Month 1-12 of a month-first order time, NULL when the text does not parse."""
    text = _col(text)
    return F.when(parse_order_time(text).isNotNull(), F.substring_index(text, "/", 1).cast("int"))


def order_year(text: Column | str) -> Column:
    """Year of a month-first order time, NULL when the text does not parse."""
    text = _col(text)
    return F.when(parse_order_time(text).isNotNull(), F.substring(F.substring_index(text, "/", -1), 1, 4).cast("int"))
