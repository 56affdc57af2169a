"""Forecast ranges, unseen hotels, importances by target and ablation folds, on made-up forecasts and planted tables."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from panelcast.operators.ranges import error_ranges
from panelcast.plans import forecast
from panelcast.plans.backtest import ModelSettings
from tests.planted import write_planted_tables


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("planted"))
    write_planted_tables(spark, folder, days=200)
    return folder


def made_up_forecasts(seed: int = 1) -> pd.DataFrame:
    """Forecasts of four folds; hotel 2 starts in fold 3, hotel 3 has eight, nine and ten earlier errors, some equal."""
    rng, rows = np.random.default_rng(seed), []
    sizes = {1: (30, 30, 30, 30), 2: (0, 0, 40, 40), 3: (8, 1, 1, 5), 4: (20, 0, 0, 3)}
    for hotel, folds in sizes.items():
        day = dt.date(2024, 1, 1)
        for fold, n in enumerate(folds, start=1):
            for _ in range(n):
                rows.append((hotel, day, fold, 50.0, 50.0 + int(rng.integers(-9, 10))))
                day += dt.timedelta(days=1)
    return pd.DataFrame(rows, columns=["hotel_id", "date", "fold", "occupancy_rate", "prediction"])


def test_ranges_equal_brute_force(spark):
    made_up = made_up_forecasts()
    got = error_ranges(spark.createDataFrame(made_up)).toPandas()
    assert len(got) == (made_up["fold"] > 1).sum()
    for row in got.itertuples():
        earlier = made_up[(made_up["hotel_id"] == row.hotel_id) & (made_up["fold"] < row.fold)]
        errors = sorted((earlier["prediction"] - earlier["occupancy_rate"]).abs())
        k = next(k for k in range(len(errors) + 3) if 10 * k >= 9 * (len(errors) + 1))
        assert row.earlier_rows == len(errors)
        if k > len(errors):
            assert np.isnan(row.half_width) and row.inside is None
        else:
            assert row.half_width == errors[k - 1] and row.lower == row.prediction - row.half_width
            assert row.inside == (abs(row.prediction - 50) <= row.half_width)


def test_later_errors_never_widen_a_range(spark):
    made_up = made_up_forecasts()
    changed = made_up.assign(prediction=made_up["prediction"].where(made_up["fold"] < 3, 1000.0))
    one, other = (
        error_ranges(spark.createDataFrame(df)).where("fold <= 3").orderBy("hotel_id", "date").toPandas()["half_width"] for df in (made_up, changed)
    )
    assert one.equals(other)


def test_ablation_folds_average_to_the_ablation(spark, planted):
    folds = forecast.run_feature_ablation_folds(spark, planted, sizes=(0, 3), trees=3).toPandas()
    assert folds.groupby("feature_set")["fold"].apply(sorted).tolist() == [["fold1", "fold2"]] * 2
    assert (folds["test_start"] <= folds["test_end"]).all() and (folds["train_rows"] > folds["test_rows"]).all()
    whole = forecast.run_feature_ablation(spark, planted, sizes=(0, 3), trees=3).toPandas().set_index("feature_set")
    assert folds.groupby("feature_set")["RMSE"].mean().to_dict() == pytest.approx(whole["avg_RMSE"].to_dict())
