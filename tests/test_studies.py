"""Forecasts ahead and studies of models and horizons, on planted tables and made-up rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from panelcast.operators.features import feature_panel
from panelcast.operators.hotel_models import own_ridge
from panelcast.operators.panel import date_axis
from panelcast.plans.backtest import FOREST, RIDGE, ModelSettings
from tests.planted import write_planted_tables

FEW = ModelSettings(trees=3, max_depth=3)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("planted"))
    write_planted_tables(spark, folder, days=200)
    return folder


def hotel_rows(seed: int) -> pd.DataFrame:
    """Made-up rows of four hotels; hotel 3 has no training rows, and ``b`` never varies for hotel 1."""
    rng = np.random.default_rng(seed)
    rows = pd.DataFrame({"hotel_id": np.repeat([1, 2, 3, 4], 40), "a": rng.normal(size=160), "b": rng.normal(size=160)})
    rows.loc[rows["hotel_id"] == 1, "b"] = 0.1
    rows["date"] = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)] * 4
    rows["role"] = np.where((np.tile(np.arange(40), 4) < 30) & (rows["hotel_id"] != 3), "train", "test")
    rows["occupancy_rate"] = 50 + rows["a"] * rows["hotel_id"] + rng.normal(size=160)
    rows.loc[3, "a"] = None
    return rows


def test_own_models_equal_their_closed_form(spark):
    rows = hotel_rows(1)
    got = own_ridge(spark.createDataFrame(rows), ["a", "b"], alpha=2.0).toPandas()
    assert sorted(got["hotel_id"].unique()) == [1, 2, 4] and set(got["train_rows"]) == {30}
    for hotel, found in got.groupby("hotel_id"):
        part = rows[rows["hotel_id"] == hotel]
        train = part[part["role"] == "train"]
        middle = train["a"].median()
        x, new = (p[["a", "b"]].fillna({"a": middle}) for p in (train, part[part["role"] == "test"]))
        scale = x.std(ddof=0).where(x.nunique() > 1, 1.0)
        z, new = (x - x.mean()) / scale, (new - x.mean()) / scale
        known = np.column_stack([np.ones(len(z)), z])
        weights = np.linalg.solve(known.T @ known + np.diag([0, 2.0, 2.0]), known.T @ train["occupancy_rate"])
        expected = np.column_stack([np.ones(len(new)), new]) @ weights
        assert found.sort_values("date")["prediction"].to_numpy() == pytest.approx(expected, abs=1e-9)


def test_other_hotels_never_change_an_own_model(spark):
    rows = hotel_rows(2)
    changed = rows.assign(occupancy_rate=rows["occupancy_rate"].where(rows["hotel_id"] == 2, 7.0))
    one, other = (own_ridge(spark.createDataFrame(r), ["a", "b"]).where("hotel_id = 2").orderBy("date").toPandas() for r in (rows, changed))
    assert one.equals(other)


def test_a_resumed_run_reads_finished_tables_and_fits(spark, planted, scratch, monkeypatch):
    from panelcast.plans import backtest, forecast

    settings = ModelSettings(models=(RIDGE, FOREST), trees=2, max_depth=2)
    first = sorted(map(str, forecast.stage_scoreboard(spark, planted, scratch, settings).collect()))
    assert len(first) == 5
    # Another folder with the same work but no stage results: all that is expensive must come from the tables.
    monkeypatch.setattr(forecast, "is_finished", lambda spark, path: False)
    monkeypatch.setattr(backtest, "fit_grid", lambda *args, **kwargs: pytest.fail("fitted again"))
    assert sorted(map(str, forecast.stage_scoreboard(spark, planted, scratch, settings).collect())) == first
