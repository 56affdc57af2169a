"""Forecast ranges from a property's own earlier errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def error_ranges(forecasts: DataFrame, percent: int = 90) -> DataFrame:
    """``forecasts`` of every fold but the first, with a range meant to hold ``percent`` times in a hundred.

    The half width is the k-th smallest absolute error of the hotel's n forecasts in earlier folds, where k is
    ``percent`` % of n + 1, rounded up; it is NULL where k exceeds n. If errors of a hotel come in no particular order, a new
    one stays within it that often. A hotel has one forecast a day at most, so the calendar bounds the errors of a group.
    """
    errors = forecasts.select("hotel_id", "fold", F.abs(F.col("prediction") - F.col("occupancy_rate")).alias("error"))
    first, last = forecasts.agg(F.min("fold"), F.max("fold")).first()
    later = F.explode(F.sequence(F.col("fold") + 1, F.lit(last))).alias("fold")
    earlier = errors.where(F.col("fold") < F.lit(last)).select("hotel_id", later, "error")
    earlier = earlier.groupBy("hotel_id", "fold").agg(F.array_sort(F.collect_list("error")).alias("errors"))
    n = F.size("errors")
    place = F.ceil((n + 1) * percent / 100).cast("int")
    widths = earlier.select("hotel_id", "fold", n.cast("long").alias("earlier_rows"), F.get("errors", place - 1).alias("half_width"))
    ranged = forecasts.where(F.col("fold") > F.lit(first)).join(widths, ["hotel_id", "fold"], "left")
    lower, upper = F.col("prediction") - F.col("half_width"), F.col("prediction") + F.col("half_width")
    return ranged.select(
        "hotel_id", "date", F.col("fold").cast("int").alias("fold"), "occupancy_rate", "prediction",
        F.coalesce("earlier_rows", F.lit(0)).cast("long").alias("earlier_rows"), "half_width", lower.alias("lower"), upper.alias("upper"),
        F.col("occupancy_rate").between(lower, upper).alias("inside"),
    )
