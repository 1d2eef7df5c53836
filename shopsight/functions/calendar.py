"""Calendar parts of a purchase timestamp.

The timestamps are ``timestamp_ntz``: parts are taken from the value as
stored, with no time-zone shift. Every part is NULL when the timestamp is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the parts each report needs.
SALES_PARTS = ("year_month", "year", "quarter")
PAYMENT_PARTS = ("year_month", "year", "month", "day_of_week", "hour")
ALL_PARTS = ("year_month", "year", "quarter", "month", "day_of_week", "hour")


def calendar_part(ts: Column, part: str) -> Column:
    if part == "year_month":
        return F.date_format(ts, "yyyy-MM")
    if part == "year":
        return F.year(ts)
    if part == "quarter":
        return F.quarter(ts)
    if part == "month":
        return F.month(ts)
    if part == "day_of_week":
        return F.dayofweek(ts)  # Sunday = 1 ... Saturday = 7
    if part == "hour":
        return F.hour(ts)
    raise ValueError(f"unknown calendar part {part!r}")


def calendar_columns(ts: str | Column, parts=ALL_PARTS) -> list[Column]:
    col = F.col(ts) if isinstance(ts, str) else ts
    return [calendar_part(col, p).alias(p) for p in parts]
