"""The entity-by-date panel, its date axis, and positional lags.

Lags count rows, not days. A target lag of k reaches the property's k-th earlier observation, whatever
the gap in between; a signal lag of k reaches the signal's value k positions earlier on the panel's date
axis (the sorted distinct observation dates). Signals are shared by all properties on a date, so signal
lags are built once per date in long form and joined to the panel by date; they never fan out over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest date-level side the panel join broadcasts; beyond it the join shuffles on date.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Rough bytes per map entry (key string, double, offsets) used for the size check.
_ENTRY_BYTES = 64

TARGET_LAGS = (1, 7, 14, 28)
SIGNAL_LAGS = (7, 14, 21, 28)


def signal_names(signals: DataFrame) -> list[str]:
    """Sorted distinct signal features. One string per search series, collected to name map keys."""
    return sorted(r[0] for r in signals.select("feature").distinct().collect())


def _complete_map(names: list[str], partial: str) -> F.Column:
    """A map holding every name in ``names`` (sorted), with the value from ``partial`` or NULL."""
    keys = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    values = F.transform(keys, lambda k: F.try_element_at(F.col(partial), k))
    return F.map_from_arrays(keys, values.cast("array<double>"))


def _null_map(names: list[str]) -> F.Column:
    keys = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    return F.map_from_arrays(keys, F.transform(keys, lambda k: F.lit(None).cast("double")))


def pivot_signals(signals: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One row per signal date; ``signals`` maps every feature to that date's value or NULL.

    A date collects at most one entry per feature, so no group grows with the data volume.
    """
    names = signal_names(signals) if names is None else names
    per_date = signals.groupBy("obs_date").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "value"))).alias("_partial")
    )
    return per_date.select("obs_date", _complete_map(names, "_partial").alias("signals"))


def broadcast_if_small(df: DataFrame, rows: int, bytes_per_row: int) -> DataFrame:
    """``df`` with a broadcast hint when ``rows`` (a measured or proven bound) times ``bytes_per_row`` is
    under the limit; otherwise unchanged, so the join shuffles."""
    return F.broadcast(df) if rows * bytes_per_row <= BROADCAST_LIMIT_BYTES else df


def with_signals(df: DataFrame, signals: DataFrame, names: list[str], keep_order: bool = False) -> DataFrame:
    """``df`` with ``signals``, the map of its date's values; all NULL on dates without signals.

    The date-level side is broadcast only when its measured size (dates x signals) is under the limit, or when rows must
    stay where they are (``keep_order``).
    """
    date_level = pivot_signals(signals, names).withColumnRenamed("obs_date", "date")
    dates = signals.select("obs_date").distinct().count()
    small = broadcast_if_small(date_level, dates, 16 + _ENTRY_BYTES * max(len(names), 1))
    date_level = F.broadcast(date_level) if keep_order else small
    joined = df.join(date_level, "date", "left")
    return joined.select(*df.columns, F.coalesce(F.col("signals"), _null_map(names)).alias("signals"))


def build_master_panel(observations: DataFrame, signals: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Observations with every signal attached by date: (date, hotel_id, occupancy_rate, signals).

    Left join: observations on dates without signals keep an all-NULL map; signal-only dates add nothing.
    """
    names = signal_names(signals) if names is None else names
    return with_signals(observations.select(F.col("stay_date").alias("date"), "hotel_id", "occupancy_rate"), signals, names)


def date_axis(observations: DataFrame, date_col: str = "stay_date") -> DataFrame:
    """Sorted distinct panel dates with a zero-based position.

    The numbering window has no partition key, but it runs over distinct dates only, which the calendar
    bounds (a few thousand per decade) whatever the number of rows.
    """
    dates = observations.select(F.col(date_col).alias("date")).distinct()
    return dates.select("date", (F.row_number().over(Window.orderBy("date")) - 1).cast("int").alias("position"))


def signal_lags(axis: DataFrame, signals: DataFrame, lags=SIGNAL_LAGS) -> DataFrame:
    """Every signal shifted k positions along the axis, long form: (date, feature, lag_days, lagged_value).

    A signal value on a date off the axis is never used; rows exist only where the lagged value does.
    The axis is bounded by the calendar, so both joins broadcast it.
    """
    ax = F.broadcast(axis)
    on_axis = signals.join(ax, signals["obs_date"] == ax["date"]).select("position", "feature", "value")
    shifted = on_axis.select(
        F.explode(F.array(*[F.lit(int(k)) for k in lags])).alias("lag_days"), "position", "feature", "value"
    ).select((F.col("position") + F.col("lag_days")).alias("target_position"), "feature", "lag_days", "value")
    target = F.broadcast(axis.select(F.col("date"), F.col("position").alias("target_position")))
    return shifted.join(target, "target_position").select(
        "date", "feature", F.col("lag_days").cast("int").alias("lag_days"), F.col("value").alias("lagged_value")
    )


def target_lags(observations: DataFrame, lags=TARGET_LAGS, entity: str = "hotel_id", date_col: str = "stay_date",
                target: str = "occupancy_rate") -> DataFrame:
    """Adds occupancy_lag_k: the target of the entity's k-th earlier observation (rows, not days).

    All lags share one window partitioned by entity, so Catalyst plans a single sort per entity; a
    property's series is bounded by the calendar, so no partition grows with the number of properties.
    """
    w = Window.partitionBy(entity).orderBy(date_col)
    return observations.select(
        "*", *[F.lag(target, int(k)).over(w).alias(f"occupancy_lag_{int(k)}") for k in lags]
    )


def hotel_day_index(observations: DataFrame) -> DataFrame:
    """Each property's series in date order with its zero-based position and the gap since the last date."""
    w = Window.partitionBy("hotel_id").orderBy("stay_date")
    return observations.select(
        "hotel_id",
        "stay_date",
        "occupancy_rate",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.datediff("stay_date", F.lag("stay_date", 1).over(w)).cast("int").alias("gap_days"),
    )


def lagged_signal_map(axis: DataFrame, signals: DataFrame, selected: list[tuple[str, int, str]]) -> DataFrame:
    """Date-level map of the selected signal lags: (date, signal_lags) with one entry per feature_name.

    ``selected`` holds (feature, lag_days, feature_name) in rank order; a pair selected twice is kept once.
    """
    pairs, names = [], []
    for feature, lag, name in selected:
        if name not in names:
            pairs.append((feature, int(lag), name))
            names.append(name)
    if not pairs:
        return axis.select("date", _null_map([]).alias("signal_lags"))
    lags = sorted({p[1] for p in pairs})
    features = sorted({p[0] for p in pairs})
    wanted = signals.where(F.col("feature").isin(features))
    long = signal_lags(axis, wanted, lags)
    chosen = F.concat(F.col("feature"), F.lit("_lag_"), F.col("lag_days").cast("string"))
    long = long.withColumn("feature_name", chosen).where(F.col("feature_name").isin(names))
    per_date = long.groupBy("date").agg(
        F.map_from_entries(F.collect_list(F.struct("feature_name", "lagged_value"))).alias("_partial")
    )
    full = axis.select("date").join(per_date, "date", "left")
    return full.select("date", _complete_map(names, "_partial").alias("signal_lags"))


def attach_signal_lags(panel: DataFrame, axis: DataFrame, signals: DataFrame,
                       selected: list[tuple[str, int, str]]) -> DataFrame:
    """Panel rows with ``signal_lags``: every property on a date gets the same lagged values.

    The date-level map holds one row per axis date and at most eight entries, so it is broadcast.
    """
    lagged = F.broadcast(lagged_signal_map(axis, signals, selected))
    return panel.join(lagged, "date", "left")
