"""Forecasts that use only what had arrived when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import utc_date
from panelcast.operators.ingest import usable_rate
from panelcast.operators.panel import target_lags


def as_of_persistence(reports: DataFrame, observations: DataFrame) -> DataFrame:
    """Error per hotel of repeating the latest rate known at 00:00 UTC of the day forecast.

    The rate is that of the latest earlier stay date reported by then, as last reported by then. Days without such a
    report are left out. ``hindsight_rmse`` is the error of the previous observation's final rate on the same days.

    A report first counts on the day after both its stay date and its arrival, so reports are reduced to one row per
    hotel and day before the running maximum; a hotel's series is then as long as its calendar, however often it reports.
    """
    latest = F.struct("stay_date", "received_at", "report_id", "occupancy_rate")
    known = (
        reports.where(usable_rate())
        .groupBy("hotel_id", F.date_add(F.greatest("stay_date", utc_date("received_at")), 1).alias("day"))
        .agg(F.max(latest).alias("known"))
    )
    days = target_lags(observations, (1,)).select(
        "hotel_id", F.col("stay_date").alias("day"), F.col("occupancy_rate").alias("actual"), "occupancy_lag_1"
    )
    so_far = Window.partitionBy("hotel_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    forecasts = (
        days.unionByName(known, allowMissingColumns=True)
        .withColumn("known", F.max("known").over(so_far))
        .where("actual is not null and known is not null")
    )

    def rmse(forecast: str) -> F.Column:
        return F.sqrt(F.avg(F.pow(F.col(forecast) - F.col("actual"), 2)))

    return forecasts.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("forecasts"),
        rmse("known.occupancy_rate").alias("as_of_rmse"),
        rmse("occupancy_lag_1").alias("hindsight_rmse"),
        F.avg(F.datediff("day", "known.stay_date")).alias("mean_age_days"),
    )
