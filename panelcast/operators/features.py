"""Modelling features: calendar parts, autoregressive lags and the selected signal lags, per panel row.

Every feature is computed on the full panel before any row is dropped, so a lag always reaches the true
previous observation; feature sets then keep their own complete rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns
from panelcast.operators import panel as panel_ops

CALENDAR = ["month", "day_of_week", "week_of_year", "doy_sin", "doy_cos"]
TARGET_LAG_FEATURES = ["occupancy_lag_7", "occupancy_lag_14", "occupancy_lag_28"]
BASELINE_NUMERIC = CALENDAR + TARGET_LAG_FEATURES
BASELINE = "baseline_calendar_autoreg"
AUGMENTED = "baseline_plus_trends"

FEATURE_TABLE_COLUMNS = [
    "hotel_id", "date", "occupancy_rate", "month", "day_of_week", "week_of_year", "day_of_year", "doy_sin",
    "doy_cos", "occupancy_lag_1", "occupancy_lag_7", "occupancy_lag_14", "occupancy_lag_28", "signal_lags",
]


def entity_codes(observations: DataFrame) -> DataFrame:
    """Zero-based code of each hotel_id in ascending order.

    The numbering runs over distinct properties only, one row each.
    """
    ids = observations.select("hotel_id").distinct()
    return ids.select("hotel_id", (F.row_number().over(Window.orderBy("hotel_id")) - 1).cast("int").alias("hotel_code"))


def feature_panel(observations: DataFrame, axis: DataFrame, signals: DataFrame,
                  selected: list[tuple[str, int, str]]) -> DataFrame:
    """Every panel row with calendar, target-lag and selected signal-lag features, before dropping rows."""
    lagged = panel_ops.target_lags(observations)
    base = lagged.select(
        "hotel_id", F.col("stay_date").alias("date"), "occupancy_rate", *calendar_columns("stay_date"),
        "occupancy_lag_1", "occupancy_lag_7", "occupancy_lag_14", "occupancy_lag_28",
    )
    with_signals = panel_ops.attach_signal_lags(base, axis, signals, selected)
    return with_signals.select(*FEATURE_TABLE_COLUMNS)


def signals_complete() -> F.Column:
    return F.forall(F.map_values(F.col("signal_lags")), lambda v: v.isNotNull())


def complete_for(numeric: list[str], signal_names: list[str] | None = None) -> F.Column:
    """Rows with a target and every numeric feature; ``signal_names`` are map entries of signal_lags."""
    cond = F.col("occupancy_rate").isNotNull()
    for c in numeric:
        cond = cond & F.col(c).isNotNull()
    for name in signal_names or []:
        cond = cond & F.col("signal_lags")[name].isNotNull()
    return cond


def feature_table(features: DataFrame) -> DataFrame:
    """Rows complete for both feature sets: target, lags 7, 14, 28 and every selected signal lag."""
    return features.where(complete_for(TARGET_LAG_FEATURES) & signals_complete())


def benchmark_feature_table(table: DataFrame) -> DataFrame:
    """Feature-table rows where the persistence rule can also predict (lag 1 present)."""
    return table.where(F.col("occupancy_lag_1").isNotNull())


def flatten_signals(df: DataFrame, names: list[str]) -> DataFrame:
    """Turn the selected signal-lag map entries into columns named by feature_name."""
    return df.select("*", *[F.col("signal_lags")[n].alias(n) for n in names])


def complete_case_counts(features: DataFrame, signal_names: list[str]) -> DataFrame:
    """Rows, dates and date range kept by each feature set when it drops its own incomplete rows.

    A set that keeps nothing has a row with zero counts.
    """
    sets = {
        BASELINE: complete_for(BASELINE_NUMERIC),
        AUGMENTED: complete_for(BASELINE_NUMERIC, signal_names),
    }
    sets["common"] = sets[BASELINE] & sets[AUGMENTED]
    counts = [
        F.struct(
            F.lit(name).alias("dataset"),
            F.count_if(cond).alias("rows"),
            F.countDistinct(F.when(cond, F.col("date"))).alias("dates"),
            F.min(F.when(cond, F.col("date"))).alias("first_date"),
            F.max(F.when(cond, F.col("date"))).alias("last_date"),
        )
        for name, cond in sets.items()
    ]
    return features.agg(F.array(*counts).alias("sets")).select(F.inline("sets"))
