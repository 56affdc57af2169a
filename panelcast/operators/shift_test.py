"""Is a signal's lead over occupancy more than two seasonal series show by chance?

The signal is moved around the date axis by every possible shift, which keeps its season and its autocorrelation but
breaks any true link with occupancy. The share of shifts that correlate as strongly is the p-value. Occupancy enters as sums
per date, so all shifts of one signal are a few circular correlations of calendar length, found by Fourier transform.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.panel import SIGNAL_LAGS
from panelcast.operators.screening import MIN_PAIRS, date_target_stats

# A side that keeps no more than this share of its variation over the pairs of a shift counts as constant.
CONSTANT = 1e-12
# Strengths this close count as equal.
TIE = 1e-9


def shifted_strengths(values: np.ndarray, stats: np.ndarray, lags=SIGNAL_LAGS, min_n: int = MIN_PAIRS) -> np.ndarray:
    """Largest absolute lagged correlation of a signal after each shift from 0 to n - 1 positions.

    ``values`` holds the signal by position of the date axis (NaN where missing), ``stats`` the count, sum and sum of squares
    of the target by position. A shift without any correlation has strength 0.
    """
    n = len(values)
    there = ~np.isnan(values)
    if not there.any():
        return np.zeros(n)
    x = np.where(there, values - values[there].mean(), 0.0)
    x /= np.abs(x).max() or 1.0
    count, total, squares = stats.T
    centre = total.sum() / count.sum()
    y, yy = total - count * centre, squares - 2 * centre * total + count * centre**2
    moved = np.conj(np.fft.rfft([there.astype(float), x, x * x]))
    best = np.zeros(n)
    for lag in lags:
        seen = np.arange(n) >= lag
        counts, sums, square_sums = np.fft.rfft([count * seen, y * seen, yy * seen])
        products = [moved[0] * counts, moved[1] * counts, moved[2] * counts, moved[0] * sums, moved[0] * square_sums, moved[1] * sums]
        # Entry m pairs each date with the value m positions earlier, around the end of the axis.
        pairs, sx, sxx, sy, syy, sxy = np.roll(np.fft.irfft(products, n), -lag, axis=1)
        pairs = np.rint(pairs)
        some = np.maximum(pairs, 1)
        vx, vy = sxx - sx * sx / some, syy - sy * sy / some
        usable = (pairs >= min_n) & (vx > CONSTANT * (x * x).sum() * count.max()) & (vy > CONSTANT * yy.sum())
        r = (sxy - sx * sy / some) / np.sqrt(np.where(usable, vx * vy, 1.0))
        best = np.maximum(best, np.where(usable, np.minimum(np.abs(r), 1.0), 0.0))
    return best


def with_adjusted_p(rows: DataFrame) -> DataFrame:
    """``rows``, one per signal, with the Benjamini-Hochberg adjustment of their ``shift_p`` as ``adjusted_p``."""
    placed = rows.withColumn("_place", F.row_number().over(Window.orderBy("shift_p", "feature")))
    raised = F.col("shift_p") * F.count("*").over(Window.partitionBy()) / F.col("_place")
    from_above = Window.orderBy(F.desc("_place"))
    return placed.withColumn("_raised", raised).select(*rows.columns, F.least(F.lit(1.0), F.min("_raised").over(from_above)).alias("adjusted_p"))


def shift_test(observations: DataFrame, axis: DataFrame, signals: DataFrame, ranked: DataFrame) -> DataFrame:
    """feature, lag_days, strength and shift_p of every signal in ``ranked``, the ranked lag table.

    strength is the signal's largest absolute correlation there and lag_days its lag. shift_p is the share of all shifts,
    the unmoved signal included, that reach it. A group holds one signal, a value a day at most.
    """
    per_date = date_target_stats(observations).join(F.broadcast(axis), "date").orderBy("position")
    # One row per date of the calendar.
    stats = per_date.select(*[F.col(f"occupancy_rate__{part}").cast("double") for part in ("n", "s", "ss")]).toPandas().to_numpy()
    order = F.struct(F.col("abs_pearson").alias("strength"), (-F.col("lag_days")).alias("lag"))
    best = ranked.groupBy("feature").agg(F.max(order).alias("best"))
    best = best.select("feature", (-F.col("best.lag")).cast("int").alias("lag_days"), F.col("best.strength").alias("strength"))
    placed = signals.join(F.broadcast(axis), signals["obs_date"] == axis["date"]).join(best, "feature")

    def test(signal: pd.DataFrame) -> pd.DataFrame:
        values = np.full(len(stats), np.nan)
        values[signal["position"]] = signal["value"]
        first = signal[["feature", "lag_days", "strength"]].iloc[:1]
        reached = shifted_strengths(values, stats)[1:] >= first["strength"].iloc[0] - TIE
        return first.assign(shift_p=(1 + reached.sum()) / len(stats))

    tested = placed.select("feature", "lag_days", "strength", "position", "value").groupBy("feature")
    return tested.applyInPandas(test, "feature string, lag_days int, strength double, shift_p double")
