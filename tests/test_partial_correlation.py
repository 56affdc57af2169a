"""Partial correlations against least squares over explicit hotel indicators, on tables and on made-up rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators.features import BASELINE_NUMERIC
from panelcast.operators.panel import date_axis, signal_lags
from panelcast.plans import screen
from panelcast.plans.workflow import Workflow
from tests.helpers import data_dir

CONTROLS = ["season", "earlier"]


def expected_partial(pairs: pd.DataFrame, controls: list[str]) -> float:
    """Correlation of the residuals of target and signal over the pairs."""
    known = np.column_stack([pd.get_dummies(pairs["hotel_id"]).to_numpy(float), pairs[controls].to_numpy(float)])
    known = known / np.maximum(np.abs(known).max(axis=0), 1e-300)
    sides = pairs[["occupancy_rate", "lagged_value"]].to_numpy(float)
    left = sides - known @ np.linalg.lstsq(known, sides, rcond=None)[0]
    return float(left[:, 0] @ left[:, 1] / np.sqrt((left[:, 0] ** 2).sum() * (left[:, 1] ** 2).sum()))


@pytest.fixture(scope="module")
def made_up(spark):
    """Three hotels over 60 dates and three signals: a noisy lead, the season itself, and one that is known on few dates."""
    rng = np.random.default_rng(8)
    dates = pd.date_range("2024-01-01", periods=60).date
    season = np.sin(np.arange(60) / 5)
    lead = rng.normal(size=60)
    rows = []
    for hotel, level in ((1, 40.0), (2, 60.0), (None, 50.0)):
        for i, date in enumerate(dates):
            if rng.random() < 0.9:
                rate = level + 5 * season[i] + (2 * lead[i - 7] if i >= 7 else 0.0) + rng.normal()
                rows.append((hotel, date, float(rate), float(season[i]), float(rng.normal())))
    rows.append((1, dates[5], None, 0.0, 0.0))
    panel = spark.createDataFrame(rows, "hotel_id long, date date, occupancy_rate double, season double, earlier double")
    values = [(date, "lead", float(lead[i])) for i, date in enumerate(dates)]
    values += [(date, "rare", float(rng.normal())) for date in dates[::6]]
    values += [(date, "scaled", float(100 + 3 * lead[i])) for i, date in enumerate(dates)]
    return panel, spark.createDataFrame(values, "obs_date date, feature string, value double")


def test_screen_matches_least_squares_on_tables(spark):
    got = screen.run_partial_lag_screen(spark, data_dir("odd")).toPandas()
    assert got["rank"].tolist() and sorted(got["rank"]) == list(range(1, len(got) + 1))
    ordered = got.sort_values("rank")["partial_r"].abs().dropna()
    assert ordered.is_monotonic_decreasing and len(ordered)
    wf = Workflow(spark, data_dir("odd"), name="partial_check")
    rows = wf.feature_panel.where("occupancy_lag_28 is not null")
    top = got[got["rank"] == 1].iloc[0]
    lagged = signal_lags(wf.axis, wf.signals, (int(top["lag_days"]),)).where(F.col("feature") == top["feature"])
    pairs = rows.join(lagged, "date").toPandas()
    assert len(pairs) == top["n"]
    assert top["partial_r"] == pytest.approx(expected_partial(pairs, BASELINE_NUMERIC), abs=1e-7)
