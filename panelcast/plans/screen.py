"""Screening jobs: which search signals lead occupancy, and by how much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import partial, screening
from panelcast.operators.features import feature_panel
from panelcast.operators.shift_test import shift_test, with_adjusted_p
from panelcast.plans.workflow import Workflow


def run_same_day_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Same-day Pearson and Spearman correlation of each signal with occupancy, with p-values."""
    wf = Workflow(spark, folder, name="same_day_screen")
    return screening.same_day_screen(wf.observations, wf.signals, axis=wf.axis)


def run_lag_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of occupancy with each signal 7, 14, 21 and 28 axis positions earlier."""
    return Workflow(spark, folder, name="lag_correlations").sweep


def run_best_lag_per_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Per signal, the lag with the largest signed correlation."""
    return screening.best_lag_per_signal(Workflow(spark, folder, name="best_lag_per_signal").sweep)


def run_rank_lags(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked lag table, written for the modelling jobs."""
    return Workflow(spark, folder, name="rank_lags").ranked


def run_select_top_lags(spark: SparkSession, folder: str) -> DataFrame:
    """The eight highest-ranked signal lags with their feature column names."""
    return Workflow(spark, folder, name="select_top_lags").top_lags


def run_top_lag_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten signal lags with the highest signed correlation."""
    return screening.top_lag_correlations(Workflow(spark, folder, name="top_lag_correlations").sweep)


def run_entity_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy z-scored over each hotel's full history."""
    return screening.entity_zscore(Workflow(spark, folder, name="entity_zscore").observations)


def run_same_day_robustness(spark: SparkSession, folder: str) -> DataFrame:
    """Same-day correlation against raw and per-hotel z-scored occupancy."""
    wf = Workflow(spark, folder, name="same_day_robustness")
    out = screening.robustness(wf.observations, wf.signals, lags=(0,), axis=wf.axis)
    return out.drop("lag_days")


def run_lag_robustness(spark: SparkSession, folder: str) -> DataFrame:
    """Raw versus z-scored correlation for every signal at lags 7, 14, 21 and 28."""
    wf = Workflow(spark, folder, name="lag_robustness")
    return screening.robustness(wf.observations, wf.signals, lags=screening.SIGNAL_LAGS, axis=wf.axis)


def run_normalized_best_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Each signal's best lag by correlation with per-hotel z-scored occupancy, to confirm the raw ranking.

    Also writes the same-day correlations, those of every lag, and the 20 highest ones.
    """
    wf = Workflow(spark, folder, name="normalized_best_lags")
    wf.materialize(screening.target_correlations(wf.observations, wf.signals, axis=wf.axis), "same_day_correlations")
    lagged = screening.target_correlations(wf.observations, wf.signals, lags=screening.SIGNAL_LAGS, axis=wf.axis)
    lagged = wf.materialize(lagged, "lag_correlations")
    wf.materialize(lagged.orderBy(F.desc_nulls_last("pearson_hotel_z"), "feature", "lag_days").limit(20), "top_correlations")
    return screening.best_normalized_lags(lagged)


def run_best_lag_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean occupancy beside the top-ranked lagged signal, both standardized."""
    wf = Workflow(spark, folder, name="best_lag_overlay")
    return screening.best_lag_overlay(wf.observations, wf.signals, wf.ranked, axis=wf.axis)


def run_per_hotel_lag_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each signal and lag (0 to 28) with each hotel's own occupancy."""
    wf = Workflow(spark, folder, name="per_hotel_lag_screen")
    return screening.per_hotel_lag_screen(wf.observations, wf.signals, axis=wf.axis)


def run_signal_screen(spark: SparkSession, folder: str) -> DataFrame:
    """The whole screening job: writes the same-day screen, lag sweep, best lag per signal and ranked lag
    table, and returns one row per (signal, lag) with its rank, best-lag flag and same-day results."""
    wf = Workflow(spark, folder, name="signal_screen")
    same_day = wf.materialize(screening.same_day_screen(wf.observations, wf.signals, axis=wf.axis), "same_day_screen")
    best = wf.materialize(screening.best_lag_per_signal(wf.sweep), "best_lag_per_signal")
    ranked = wf.ranked
    out = (
        wf.sweep.select("feature", "lag_days", "n", "pearson_r")
        .join(ranked.select("feature", "lag_days", "rank"), ["feature", "lag_days"], "left")
        .join(best.select("feature", "lag_days", F.lit(True).alias("_best")), ["feature", "lag_days"], "left")
        .join(same_day.select("feature", F.col("pearson_r").alias("same_day_r"), "spearman_rho"), "feature", "left")
    )
    return out.select(
        "feature", "lag_days", "n", "pearson_r", "rank",
        F.coalesce(F.col("_best"), F.lit(False)).alias("is_best"), "same_day_r", "spearman_rho",
    )


def run_train_period_rank_lags(spark: SparkSession, folder: str, test_frac: float = 0.2) -> DataFrame:
    """Rank signal lags on the training period only: observations dated before the holdout cut of the
    panel's date axis (position floor(n * (1 - test_frac)), clamped). Lagged signal values still come from
    the full axis, which only reaches back in time, so no test-period target enters the ranking."""
    from panelcast.operators.splits import cut_date

    wf = Workflow(spark, folder, name="train_period_rank_lags")
    cd = cut_date(wf.observations.select(F.col("stay_date").alias("date")), test_frac)
    train_obs = wf.observations.where(F.col("stay_date") < F.lit(cd))
    sweep = screening.lag_sweep(train_obs, wf.signals, axis=wf.axis)
    return screening.rank_lags(sweep)


def run_market_lead_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per market and own-country signal, the lag at which the signal best leads the market's occupancy."""
    wf = Workflow(spark, folder, name="market_lead_summary")
    screen_df = screening.market_signal_screen(wf.observations, wf.hotels, wf.markets, wf.signals)
    return screening.best_market_leads(screen_df)


def run_signal_lag_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Signal-lag ranking within each walk-forward fold, from observations up to the fold's last training
    date only, to see whether the lead found on all dates holds over time. Lags still count positions on the
    whole panel's date axis."""
    from panelcast.operators.splits import walk_forward_folds

    wf = Workflow(spark, folder, name="signal_lag_stability")
    return screening.fold_lag_ranks(wf.observations, wf.axis, wf.signals, walk_forward_folds(wf.feature_table))


def run_partial_lag_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Which signals lead occupancy beyond what season, hotel and past occupancy explain: the plain and the partial
    correlation of every (signal, lag), ranked by the partial one. A signal that only follows the season drops out here."""
    wf = Workflow(spark, folder, name="partial_lag_screen")
    rows = wf.materialize(feature_panel(wf.observations, wf.axis, wf.signals, []).drop("signal_lags"), "controls")
    rows = rows.where("occupancy_lag_28 is not null")
    sweep = screening.lag_sweep(rows.withColumnRenamed("date", "stay_date"), wf.signals, axis=wf.axis)
    partial_r = partial.partial_correlations(rows, wf.axis, wf.signals)
    return wf.materialize(partial.rank_partial(sweep, partial_r), "partial_lag_screen")


def run_signal_shift_test(spark: SparkSession, folder: str) -> DataFrame:
    """Per ranked signal, how often it correlates as strongly with occupancy when moved around the date axis: the p-value of
    its lead, and the same allowing for the number of signals tried."""
    wf = Workflow(spark, folder, name="signal_shift_test")
    return with_adjusted_p(wf.materialize(shift_test(wf.observations, wf.axis, wf.signals, wf.ranked), "signal_shifts"))
