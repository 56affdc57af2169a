"""Fits that don't need each other run side by side."""

import threading

import pytest

from panelcast.plans import backtest
from panelcast.plans.workflow import Workflow
from tests.helpers import data_dir


@pytest.mark.parametrize("stage", ["holdout", "same_window", "normalized_target"])
def test_both_feature_sets_are_fitted_at_once(spark, monkeypatch, stage):
    both, fit_grid = threading.Barrier(2, timeout=60), backtest.fit_grid

    def met(*args, **kwargs):
        both.wait()
        return fit_grid(*args, **kwargs)

    monkeypatch.setattr(backtest, "fit_grid", met)
    settings = backtest.ModelSettings(models=(backtest.RIDGE,))
    results = getattr(backtest.Backtest(Workflow(spark, data_dir("sf0.001"), name="at_once"), settings), stage)()[0]
    assert {row.dataset for row in results.collect()} == {backtest.BASELINE, backtest.AUGMENTED}
