"""Forecast scores: metrics per run, per hotel, per month and across folds, plus rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import date_text
from panelcast.functions.stats import regression_metric_aggs

METRICS = ["MAE", "RMSE", "R2"]


def run_metrics(predictions: DataFrame, keys: list[str], train_rows: DataFrame | None = None) -> DataFrame:
    """Per run: test_rows, first and last test date as text, MAE, RMSE, R2; train_rows joined when given."""
    agg = predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("test_rows"),
        date_text(F.min("date")).alias("test_start_date"),
        date_text(F.max("date")).alias("test_end_date"),
        *regression_metric_aggs(),
    )
    if train_rows is not None:
        agg = agg.join(train_rows, keys, "left")
    else:
        agg = agg.withColumn("train_rows", F.lit(None).cast("long"))
    return agg.select(*keys, "train_rows", "test_rows", "test_start_date", "test_end_date", *METRICS)


def entity_metrics(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """Per run and hotel: test_rows, MAE, RMSE and R2 about the hotel's own mean."""
    return predictions.groupBy(*keys, "hotel_id").agg(F.count(F.lit(1)).alias("test_rows"), *regression_metric_aggs())


def fold_summary(results: DataFrame, keys=("dataset", "model")) -> DataFrame:
    """Distinct folds and the unweighted mean and sample deviation of each metric across folds."""
    aggs = [F.countDistinct("fold").alias("folds")]
    for m in METRICS:
        aggs += [F.avg(m).alias(f"mean_{m}"), F.stddev_samp(m).alias(f"std_{m}")]
    return results.groupBy(*keys).agg(*aggs)


def rank_by(df: DataFrame, metric: str, ties=("dataset", "model")) -> DataFrame:
    """Adds rank: 1-based order by ``metric`` ascending, ties by ``ties``; the window runs over run results."""
    w = Window.orderBy(F.asc_nulls_last(metric), *[F.asc(t) for t in ties])
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def pivot_fold_metric(results: DataFrame, labels: list[str], metric: str = "RMSE") -> DataFrame:
    """Fold-by-run matrix of ``metric``; a run label repeated within a fold is averaged."""
    labelled = results.withColumn("_label", F.concat_ws("_", "dataset", "model"))
    return labelled.groupBy("fold").pivot("_label", labels).agg(F.avg(metric))


def monthly_error(predictions: DataFrame) -> DataFrame:
    """Per dataset and month of the test period: rows, hotels, MAE, RMSE and bias."""
    e = F.col("prediction") - F.col("occupancy_rate")
    return predictions.groupBy("dataset", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("test_rows"), F.countDistinct("hotel_id").alias("hotels"),
        F.avg(F.abs(e)).alias("MAE"), F.sqrt(F.avg(e * e)).alias("RMSE"), F.avg(e).alias("bias"),
    )
