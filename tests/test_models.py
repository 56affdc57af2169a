"""End to end on planted data: the screen finds the planted lead, Ridge gains from it, forests behave."""

import pytest
from pyspark.sql import functions as F

from panelcast.plans.backtest import Backtest, ModelSettings, uplift
from panelcast.plans.workflow import Workflow
from tests.planted import write_planted_tables


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("planted"))
    write_planted_tables(spark, folder)
    return folder


def test_screen_ranks_the_planted_lag_first(spark, planted):
    wf = Workflow(spark, planted, name="planted_screen")
    top = wf.ranked.where(F.col("rank") == 1).collect()[0]
    assert (top.feature, top.lag_days) == ("trends_velmoria_lead_signal", 14)
    assert "trends_velmoria_flat" not in {r.feature for r in wf.sweep.collect()}


def test_signals_help_ridge(spark, planted):
    wf = Workflow(spark, planted, name="planted_ridge")
    results, preds, _ = Backtest(wf, ModelSettings(models=("Ridge",))).same_window()
    gain = uplift(results).collect()[0]
    assert gain.uplift > 0
    assert gain.uplift == pytest.approx(gain.best_baseline_rmse - gain.best_trends_rmse, abs=0)
    rows = results.collect()
    assert len({(r.train_rows, r.test_rows, r.test_start_date, r.test_end_date) for r in rows}) == 1


def test_forest_range_importances_and_repeatability(spark, planted):
    wf = Workflow(spark, planted, name="planted_forest")
    settings = ModelSettings(models=("RandomForest",), trees=20)
    results, preds, imps = Backtest(wf, settings).same_window()
    # A second run from scratch, in its own workspace, must give the same trees.
    again = Backtest(Workflow(spark, planted, name="planted_forest_again"), settings).same_window()[1]
    a = {(r.dataset, r.hotel_id, r.date): r.prediction for r in preds.collect()}
    b = {(r.dataset, r.hotel_id, r.date): r.prediction for r in again.collect()}
    assert a == b
    bt = Backtest(wf, settings)
    train, _ = bt.split(bt.modelling_frame(wf.feature_table))
    lo, hi = train.agg(F.min("occupancy_rate"), F.max("occupancy_rate")).collect()[0]
    assert all(lo <= v <= hi for v in a.values())
    sums = imps.groupBy("dataset").agg(F.sum("importance").alias("s"), F.min("importance").alias("m")).collect()
    assert all(r.s == pytest.approx(1.0) and r.m >= 0 for r in sums)


def test_walk_forward_refits_per_fold(spark, planted):
    wf = Workflow(spark, planted, name="planted_walk_forward")
    results, _, _ = Backtest(wf, ModelSettings(models=("Ridge",))).walk_forward(with_rules=True)
    rows = results.collect()
    assert {r.fold for r in rows} == {1, 2, 3, 4}
    assert {r.model for r in rows} == {"Ridge", "RuleBased"}
    for r in rows:
        assert r.test_rows > 0 and r.train_rows > 0


def test_scoreboard_resumes_at_first_unwritten_stage(spark, planted, scratch, monkeypatch):
    from panelcast.plans import forecast

    calls = []
    real = forecast._stage_results

    def flaky(bt, stage):
        calls.append(stage)
        if stage == "walk_forward" and calls.count("walk_forward") == 1:
            raise RuntimeError("stopped for the test")
        return real(bt, stage)

    monkeypatch.setattr(forecast, "_stage_results", flaky)
    settings = ModelSettings(models=("Ridge",))
    with pytest.raises(RuntimeError):
        forecast.stage_scoreboard(spark, planted, scratch, settings)
    board = {r.stage: r for r in forecast.stage_scoreboard(spark, planted, scratch, settings).collect()}
    assert calls == ["holdout", "same_window", "walk_forward", "walk_forward", "same_window_benchmark",
                     "walk_forward_benchmark"]
    assert set(board) == set(forecast.STAGES)
    assert board["holdout"].best_naive_rmse is None and board["same_window_benchmark"].best_naive_rmse is not None
    for r in board.values():
        assert r.uplift == r.best_baseline_rmse - r.best_trends_rmse


def test_depth_sweep_sizes_and_rows(spark, planted):
    wf = Workflow(spark, planted, name="planted_depth_sweep")
    bt = Backtest(wf, ModelSettings(trees=20))
    rows = sorted(bt.depth_sweep(depths=(2, 4)).collect(), key=lambda r: r.max_depth)
    assert [r.max_depth for r in rows] == [2, 4]
    train, test = bt.split(bt.modelling_frame(wf.feature_table))
    n_train, n_test = train.count(), test.count()
    for r in rows:
        assert (r.train_rows, r.test_rows) == (n_train, n_test)
        assert 20 <= r.total_nodes <= 20 * (2 ** (r.max_depth + 1) - 1)
        assert r.fit_seconds > 0 and r.RMSE >= r.MAE >= 0
    assert rows[0].total_nodes <= rows[1].total_nodes
