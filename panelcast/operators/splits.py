"""Time-ordered splits of a modelling table: holdout cut, expanding walk-forward folds, fraction folds.

Splits are defined on the table's own sorted distinct dates. Only the fold boundaries (a handful of dates)
reach the driver; rows are labelled with column expressions against those dates, so no join is needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def sorted_dates(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Distinct dates with a zero-based position (one row per calendar day at most)."""
    dates = df.select(F.col(date_col).alias("date")).distinct()
    return dates.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("position"))


def _dates_at(df: DataFrame, positions: list[int]) -> tuple[int, dict[int, object]]:
    """Number of distinct dates and the dates at the given positions."""
    axis = sorted_dates(df)
    n = axis.count()
    wanted = sorted({p for p in positions if 0 <= p < n} | ({n - 1} if n else set()))
    rows = axis.where(F.col("position").isin(wanted)).collect() if wanted else []
    return n, {int(r["position"]): r["date"] for r in rows}


def holdout_cut(n: int, test_frac: float = 0.2) -> int:
    """Position of the first test date: floor(n * (1 - test_frac)) clamped to [1, n - 1]."""
    cut = math.floor(n * (1.0 - test_frac))
    return max(1, min(cut, n - 1))


def cut_date(df: DataFrame, test_frac: float = 0.2):
    n, dates = _dates_at(df, [])
    if n < 2:
        raise ValueError(f"a holdout split needs at least 2 dates, found {n}")
    cut = holdout_cut(n, test_frac)
    return _dates_at(df, [cut])[1][cut]


def time_split(df: DataFrame, test_frac: float = 0.2) -> DataFrame:
    """Adds role ('train' before the cut date, else 'test') and cut_date to every row."""
    cd = cut_date(df, test_frac)
    return df.withColumn("role", F.when(F.col("date") < F.lit(cd), "train").otherwise("test")).withColumn(
        "cut_date", F.lit(cd)
    )


@dataclass(frozen=True)
class Fold:
    fold: object
    train_start: object
    train_end: object
    test_start: object
    test_end: object
    train_dates: int
    test_dates: int


def walk_forward_bounds(n: int, n_folds: int = 4, min_train_frac: float = 0.5, min_train: int = 30,
                        min_dates: int = 40) -> list[tuple[int, int, int]]:
    """(train_end_exclusive, test_start, test_end_exclusive) positions of expanding folds.

    The first train block is max(floor(n * min_train_frac), min_train) dates; the rest is cut into
    ``n_folds`` consecutive test blocks whose sizes differ by at most one, larger blocks first.
    """
    if n < min_dates:
        raise ValueError(f"walk-forward validation needs at least {min_dates} dates, found {n}")
    first = max(math.floor(n * min_train_frac), min_train)
    rest = n - first
    if rest < n_folds:
        raise ValueError(f"only {rest} dates remain after the first train block; need {n_folds}")
    base, extra = divmod(rest, n_folds)
    bounds, start = [], first
    for i in range(n_folds):
        size = base + (1 if i < extra else 0)
        bounds.append((start, start, start + size))
        start += size
    return bounds


def walk_forward_folds(df: DataFrame, n_folds: int = 4, min_train_frac: float = 0.5) -> list[Fold]:
    n, _ = _dates_at(df, [])
    bounds = walk_forward_bounds(n, n_folds, min_train_frac)
    positions = [0] + [p for b in bounds for p in (b[0] - 1, b[1], b[2] - 1)]
    _, d = _dates_at(df, positions)
    return [
        Fold(i + 1, d[0], d[te - 1], d[ts], d[e - 1], te, e - ts) for i, (te, ts, e) in enumerate(bounds)
    ]


def fraction_folds(df: DataFrame, cuts=(0.6, 0.8)) -> list[Fold]:
    """Expanding folds 'fold1', 'fold2', ...: fold i trains before floor(c_i n) and tests up to the next cut."""
    n, _ = _dates_at(df, [])
    starts = [math.floor(c * n) for c in cuts]
    ends = starts[1:] + [n]
    if n < 2 or any(s < 1 or e <= s for s, e in zip(starts, ends)):
        raise ValueError(f"{n} dates are too few for fraction folds at {cuts}")
    positions = [0] + [p for s, e in zip(starts, ends) for p in (s - 1, s, e - 1)]
    _, d = _dates_at(df, positions)
    return [Fold(f"fold{i + 1}", d[0], d[s - 1], d[s], d[e - 1], s, e - s) for i, (s, e) in enumerate(zip(starts, ends))]


def folds_frame(spark: SparkSession, folds: list[Fold], fold_type: str = "int") -> DataFrame:
    rows = [(f.fold, f.train_start, f.train_end, f.test_start, f.test_end, f.train_dates, f.test_dates) for f in folds]
    return spark.createDataFrame(
        rows,
        f"fold {fold_type}, train_start_date date, train_end_date date, test_start_date date, test_end_date date, "
        "train_dates int, test_dates int",
    )


def assign_folds(df: DataFrame, folds: list[Fold]) -> DataFrame:
    """One row per input row and fold whose train or test block holds its date, with role."""
    d = F.col("date")
    tags = [
        F.when((d >= F.lit(f.train_start)) & (d <= F.lit(f.train_end)), F.struct(F.lit(f.fold).alias("fold"), F.lit("train").alias("role")))
        .when((d >= F.lit(f.test_start)) & (d <= F.lit(f.test_end)), F.struct(F.lit(f.fold).alias("fold"), F.lit("test").alias("role")))
        for f in folds
    ]
    exploded = df.select("*", F.explode(F.array(*tags)).alias("_tag")).where(F.col("_tag").isNotNull())
    return exploded.select(*df.columns, F.col("_tag.fold").alias("fold"), F.col("_tag.role").alias("role"))


def fold_rows(df: DataFrame, fold: Fold, role: str) -> DataFrame:
    d = F.col("date")
    if role == "train":
        return df.where((d >= F.lit(fold.train_start)) & (d <= F.lit(fold.train_end)))
    return df.where((d >= F.lit(fold.test_start)) & (d <= F.lit(fold.test_end)))
