"""Sums over (observation, signal) pairs as matrix products along the date axis.

A signal has one value per date, so pairing it with every observation repeats the same numbers for each property. Here the
observations of a block of properties, or of a range of values, become a matrix with one column per date, and so do the
signals of a block; products of the two give the sums of all pairs, and no pair is ever a row. Blocks bound the memory of
a task; their number grows with properties and signals, and the axis is bounded by the calendar.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions travel to Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGNALS_PER_BLOCK = 200
HOTELS_PER_BLOCK = 500
VALUE_RANGES = 32
# Entries of one dense block of distinct values by dates.
CHUNK_CELLS = 1_000_000

HOTEL_SUMS = "feature string, lag_days int, n long, sx double, sy double, sxx double, syy double, sxy double"
RANK_SUMS = "feature string, part int, n long, distinct_values long, sx double, sr double, srr double, sxr double"


def _blocks(df: DataFrame, column: str, size: int) -> int:
    return max(1, -(-df.select(column).distinct().count() // size))


def _copies(df: DataFrame, column: str, count: int) -> DataFrame:
    return df.withColumn(column, F.explode(F.sequence(F.lit(0), F.lit(count - 1))))


def _series(signals: DataFrame, blocks: int, columns: list[str]) -> DataFrame:
    """One row per signal with its positions and values; a series is bounded by the calendar."""
    lists = F.collect_list(F.struct("position", *columns)).alias("_s")
    series = signals.groupBy("feature").agg(lists)
    return series.select(
        F.pmod(F.hash("feature"), F.lit(blocks)).alias("signal_block"), "feature",
        *[F.col(f"_s.{c}").alias(c) for c in ["position", *columns]],
    )


def _positions_and_values(series: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number of the series, position and value of every entry of the series' lists."""
    lists = series["position"].combine_chunks()
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return owner, lists.flatten().to_numpy(), series[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _dense(shape: tuple[int, int], rows: np.ndarray, columns: np.ndarray, *weights) -> list[np.ndarray]:
    """A matrix per weight; entries at the same place add up."""
    flat = rows.astype(np.int64) * shape[1] + columns
    return [np.bincount(flat, w, shape[0] * shape[1]).astype(float).reshape(shape) for w in weights]


def _codes(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whole numbers that are equal within an owner exactly where its values are, so that their sums are exact."""
    order = np.lexsort((values, owner))
    o, v = owner[order], values[order]
    step = np.r_[0, np.cumsum(v[1:] != v[:-1])]
    first = np.r_[True, o[1:] != o[:-1]]
    codes = np.empty(len(values))
    codes[order] = step - np.maximum.accumulate(np.where(first, step, 0))
    return codes


def _varies(n: np.ndarray, s: np.ndarray, ss: np.ndarray) -> np.ndarray:
    return n * ss > s * s


def hotel_signal_sums(observations: DataFrame, signals: DataFrame, axis: DataFrame, lags: tuple[int, ...], min_n: int) -> DataFrame:
    """Moments of the pairs of each property with each signal and lag: hotel_id and the columns of ``HOTEL_SUMS``.

    Kept are those with at least ``min_n`` pairs over which both sides vary.
    """
    lags = tuple(int(k) for k in lags)
    places = F.broadcast(axis.select("date", "position"))
    obs = observations.where("occupancy_rate is not null").join(places, F.col("stay_date") == F.col("date"))
    values = signals.where("value is not null").join(places, F.col("obs_date") == F.col("date"))
    signal_blocks, hotel_blocks = _blocks(signals, "feature", SIGNALS_PER_BLOCK), _blocks(observations, "hotel_id", HOTELS_PER_BLOCK)
    left = obs.select(F.pmod(F.hash("hotel_id"), F.lit(hotel_blocks)).alias("hotel_block"), "hotel_id", "position",
                      F.col("occupancy_rate").cast("double").alias("y"))
    left = _copies(left, "signal_block", signal_blocks)
    right = _copies(_series(values, signal_blocks, ["value"]), "hotel_block", hotel_blocks)
    id_type = observations.schema["hotel_id"].dataType.simpleString()

    def sums(hotels: pa.Table, series: pa.Table) -> pa.Table:
        if not len(hotels) or not len(series):
            return empty
        ids = hotels["hotel_id"].combine_chunks().dictionary_encode("encode")
        hotel, day, y = ids.indices.to_numpy(), hotels["position"].to_numpy(), hotels["y"].to_numpy()
        days = int(day.max()) + 1
        code = _codes(hotel, y)
        shape = (len(ids.dictionary), days)
        count, sy, syy, cy, cyy = _dense(shape, hotel, day, np.ones(len(y)), y, y * y, code, code * code)
        owner, position, x = _positions_and_values(series, "value")
        code = _codes(owner, x)
        parts = []
        for lag in lags:
            inside = position + lag < days
            at = (position + lag)[inside]
            xs = [w[inside] for w in (np.ones(len(x)), x, x * x, code, code * code)]
            known, sx, sxx, cx, cxx = (m.T for m in _dense((len(series), days), owner[inside], at, *xs))
            n = count @ known
            keep = (n >= min_n) & _varies(n, count @ cx, count @ cxx) & _varies(n, cy @ known, cyy @ known)
            row, column = np.nonzero(keep)
            parts.append(pa.table({
                "hotel_id": ids.dictionary.take(pa.array(row)), "feature": series["feature"].combine_chunks().take(pa.array(column)),
                "lag_days": pa.array(np.full(len(row), lag, "int32")), "n": pa.array(n[keep].astype("int64")),
                "sx": (count @ sx)[keep], "sy": (sy @ known)[keep], "sxx": (count @ sxx)[keep],
                "syy": (syy @ known)[keep], "sxy": (sy @ sx)[keep],
            }))
        return pa.concat_tables(parts)

    empty = observations.select("hotel_id").limit(0).selectExpr(
        "hotel_id", *[f"cast(null as {c.split()[1]}) as {c.split()[0]}" for c in HOTEL_SUMS.split(", ")]).toArrow()
    keys = ["hotel_block", "signal_block"]
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(sums, f"hotel_id {id_type}, {HOTEL_SUMS}")


def target_rank_sums(histogram: DataFrame, ranked: DataFrame, bounds: list[float]) -> DataFrame:
    """Per signal and range of target values, the sums that rank correlation needs (the columns of ``RANK_SUMS``).

    ``histogram`` counts the observations (c) of each position and target value (y); ``ranked`` holds each signal's rank
    (x_rank) on the positions it covers. Ranks r of the target count from the start of the range, within the signal's own
    pairs. ``bounds`` split the values into ranges and only decide how even the tasks are.
    """
    blocks = _blocks(ranked, "feature", SIGNALS_PER_BLOCK)
    part = F.size(F.filter(F.lit(bounds), lambda b: b < F.col("y"))) if bounds else F.lit(0)
    left = _copies(histogram.select(part.alias("part"), "position", F.col("y").cast("double").alias("y"), "c"), "signal_block", blocks)
    right = _copies(_series(ranked, blocks, ["x_rank"]), "part", len(bounds) + 1)

    def sums(key, values: pa.Table, series: pa.Table) -> pa.Table:
        width = len(series) if len(values) else 0
        n, distinct, sx, sr, srr, sxr = np.zeros((6, width))
        if width:
            day, c = values["position"].to_numpy(), values["c"].to_numpy().astype(float)
            value = np.unique(values["y"].to_numpy(), return_inverse=True)[1]
            order = np.argsort(value, kind="stable")
            day, c, value = day[order], c[order], value[order]
            owner, position, rank = _positions_and_values(series, "x_rank")
            days = int(max(day.max(), position.max())) + 1
            known, ranks = (m.T for m in _dense((width, days), owner, position, np.ones(len(rank)), rank))
            step = max(1, CHUNK_CELLS // max(days, width))
            for start in range(0, int(value[-1]) + 1, step):
                a, b = np.searchsorted(value, [start, start + step])
                (counts,) = _dense((int(value[b - 1]) - start + 1, days), value[a:b] - start, day[a:b], c[a:b])
                ties, x = counts @ known, counts @ ranks
                r = n + np.cumsum(ties, axis=0) - ties + (ties + 1) / 2
                n, distinct, sx = n + ties.sum(axis=0), distinct + (ties > 0).sum(axis=0), sx + x.sum(axis=0)
                sr, srr, sxr = sr + (ties * r).sum(axis=0), srr + (ties * r * r).sum(axis=0), sxr + (x * r).sum(axis=0)
        return pa.table({
            "feature": series["feature"].combine_chunks().slice(0, width), "part": pa.array(np.full(width, key[0].as_py(), "int32")),
            "n": pa.array(n.astype("int64")), "distinct_values": pa.array(distinct.astype("int64")),
            "sx": sx, "sr": sr, "srr": srr, "sxr": sxr,
        })

    keys = ["part", "signal_block"]
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(sums, RANK_SUMS)
