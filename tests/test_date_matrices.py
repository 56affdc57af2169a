"""Sums over pairs by matrix products: equal to the pairs taken one by one, which never become rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from panelcast.operators import date_matrices, screening

START = dt.date(2024, 1, 1)


@pytest.fixture
def tables(spark, monkeypatch):
    """Made-up rates and signals with ties, gaps, repeated rows, constant series and a missing hotel id; small blocks."""
    monkeypatch.setattr(date_matrices, "SIGNALS_PER_BLOCK", 2)
    monkeypatch.setattr(date_matrices, "HOTELS_PER_BLOCK", 2)
    monkeypatch.setattr(date_matrices, "CHUNK_CELLS", 300)
    rng = np.random.default_rng(5)
    obs = [(h, i, float(rng.integers(0, 40)) / 10 if h != 4 else 7.1) for h in (None, 2**60 + 1, 2, 3, 4) for i in range(60) if rng.random() < 0.8]
    obs += obs[:25]
    sig = [(f, i, 3.3 if f == "flat" else float(rng.integers(0, 9)) / 7) for f in ("a", "b", "c", "d", "flat") for i in range(60) if rng.random() < 0.7]
    day = lambda i: START + dt.timedelta(days=i)
    observations = spark.createDataFrame([(h, day(i), y) for h, i, y in obs], "hotel_id long, stay_date date, occupancy_rate double")
    signals = spark.createDataFrame([(day(i), f, x) for f, i, x in sig], "obs_date date, feature string, value double")
    frames = pd.DataFrame([(str(h), i, y) for h, i, y in obs], columns=["hotel", "day", "y"]), pd.DataFrame(sig, columns=["feature", "day", "x"])
    return observations, signals, *frames


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_per_hotel_correlations_equal_those_of_the_pairs(spark, tables):
    observations, signals, obs, sig = tables
    got = screening.per_hotel_lag_screen(observations, signals, lags=(0, 7))
    assert "CoGroup" in _plan(got)
    expected = {}
    for lag in (0, 7):
        pairs = obs.merge(sig.assign(day=sig.day + lag), on="day")
        for (hotel, feature), g in pairs.groupby(["hotel", "feature"]):
            if len(g) >= 11 and g.x.nunique() > 1 and g.y.nunique() > 1:
                expected[hotel, feature, lag] = (len(g), np.corrcoef(g.x, g.y)[0, 1])
    rows = {(str(r.hotel_id), r.feature, r.lag_days): (r.n, r.pearson_r) for r in got.collect()}
    assert rows.keys() == expected.keys() and len(rows) == 4 * 4 * 2
    assert all(rows[k] == pytest.approx(v, abs=1e-9) for k, v in expected.items())


def test_rank_correlation_equals_that_of_the_pairs(spark, tables):
    observations, signals, obs, sig = tables
    got = screening.spearman_same_day(observations, signals)
    assert "CoGroup" in _plan(got)
    rows = {r.feature: r.spearman_rho for r in got.collect()}
    pairs = obs.merge(sig, on="day")
    assert rows.pop("flat") is None and len(rows) == 4
    for feature, rho in rows.items():
        g = pairs[pairs.feature == feature]
        assert rho == pytest.approx(np.corrcoef(g.x.rank(), g.y.rank())[0, 1], abs=1e-9)
