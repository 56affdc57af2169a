"""Outputs without a single exact SQL statement: approximations within their stated bounds, map columns
by their laws, and Ridge on the real tables against a closed-form solve."""

import math

import numpy as np
from panelcast.plans import forecast
from panelcast.plans.workflow import Workflow
from tests.helpers import data_dir

SMALL = "sf0.001"


def _long(df, key, col):
    return sorted((r[key], k, v) for r in df.collect() for k, v in r[col].items() if v is not None)


def test_ridge_forecast_equals_closed_form(spark):
    from panelcast.operators import preprocess
    from panelcast.plans.backtest import Backtest

    folder = data_dir(SMALL)
    preds = {(r.hotel_id, r.date): r.prediction for r in forecast.run_ridge_forecast(spark, folder).collect()}
    wf = Workflow(spark, folder, name="ridge_check")
    bt = Backtest(wf)
    train, test = bt.split(bt.modelling_frame(wf.feature_table))
    prep = preprocess.Preprocessor(wf.feature_sets()["baseline_plus_trends"]).fit(train)
    tr = prep.transform(train).select("features", "occupancy_rate").collect()
    X = np.array([r.features.toArray() for r in tr])
    y = np.array([r.occupancy_rate for r in tr])
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + np.eye(X.shape[1]), Xc.T @ yc)
    b = y.mean() - X.mean(0) @ w
    te = prep.transform(test).select("hotel_id", "date", "features").collect()
    assert len(te) == len(preds)
    worst = max(abs(preds[(r.hotel_id, r.date)] - (b + r.features.toArray() @ w)) for r in te)
    assert worst < 1e-6
