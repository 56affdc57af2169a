"""Calendar features of a date column."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def calendar_columns(date_col: str = "date") -> list[Column]:
    """month 1-12, day_of_week Monday 0 to Sunday 6, ISO week_of_year, day_of_year, and the sine and
    cosine of 2 * pi * day_of_year / 365.25."""
    d = F.col(date_col)
    doy = F.dayofyear(d)
    angle = F.lit(2 * math.pi) * doy / F.lit(DAYS_PER_YEAR)
    return [
        F.month(d).alias("month"),
        F.weekday(d).alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"),
        doy.alias("day_of_year"),
        F.sin(angle).alias("doy_sin"),
        F.cos(angle).alias("doy_cos"),
    ]


def utc_date(ts_col: str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / 86400).cast("int"))


def date_text(date_col: Column) -> Column:
    return F.date_format(date_col, "yyyy-MM-dd")
