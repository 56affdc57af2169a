"""Per-fold lag selection: each fold's ranking equals a brute-force ranking of its own training dates, never
moves when later targets change, and the fold-selected backtest finds the planted lead. Home-market signals:
the lead choice per market and the planted market's uplift."""

import pytest
from pyspark.sql import functions as F

from panelcast.operators import screening, splits
from panelcast.plans.backtest import AUGMENTED, BASELINE, FOLD_SELECTED, Backtest, fold_selection_uplift
from panelcast.plans.workflow import Workflow
from tests.helpers import data_dir
from tests.planted import write_planted_tables


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("planted_folds"))
    write_planted_tables(spark, folder)
    return folder


def _ranking(rows):
    return [(r.feature, r.lag_days, r.n, round(r.pearson, 9), r.rank) for r in rows]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_fold_ranks_like_a_sweep_of_its_training_dates(spark, scale):
    wf = Workflow(spark, data_dir(scale), name="fold_ranks_brute_force")
    folds = splits.walk_forward_folds(wf.feature_table)
    ranks = screening.fold_lag_ranks(wf.observations, wf.axis, wf.signals, folds)
    for f in folds:
        own = wf.observations.where(F.col("stay_date") <= F.lit(f.train_end))
        brute = screening.rank_lags(screening.lag_sweep(own, wf.signals, axis=wf.axis))
        expected = _ranking(brute.orderBy("rank").collect())
        got = _ranking(ranks.where(F.col("fold") == f.fold).orderBy("rank").collect())
        assert got == expected


def test_later_targets_never_move_a_folds_ranking(spark, planted):
    wf = Workflow(spark, planted, name="fold_ranks_no_look_ahead")
    folds = splits.walk_forward_folds(wf.feature_table)
    first = folds[0]
    # Scramble every target after the first fold's training block.
    late = F.col("stay_date") > F.lit(first.train_end)
    changed = wf.observations.withColumn(
        "occupancy_rate", F.when(late, 100.0 - F.col("occupancy_rate") * 0.5).otherwise(F.col("occupancy_rate"))
    )
    before = screening.fold_lag_ranks(wf.observations, wf.axis, wf.signals, folds).where(F.col("fold") == first.fold)
    after = screening.fold_lag_ranks(changed, wf.axis, wf.signals, folds).where(F.col("fold") == first.fold)
    assert _ranking(before.orderBy("rank").collect()) == _ranking(after.orderBy("rank").collect())
    last = screening.fold_lag_ranks(changed, wf.axis, wf.signals, folds).where(F.col("fold") == folds[-1].fold)
    assert _ranking(last.orderBy("rank").collect()) != _ranking(
        screening.fold_lag_ranks(wf.observations, wf.axis, wf.signals, folds)
        .where(F.col("fold") == folds[-1].fold).orderBy("rank").collect()
    )


def test_fold_selection_finds_the_planted_lead_and_helps(spark, planted):
    wf = Workflow(spark, planted, name="fold_selection_planted")
    results, ranks, by_fold = Backtest(wf).fold_selection()
    assert set(by_fold) == {1, 2, 3, 4}
    for picks in by_fold.values():
        assert picks[0][:2] == ("trends_velmoria_lead_signal", 14)
        assert len(picks) <= 8
    rows = results.collect()
    assert {r.dataset for r in rows} == {BASELINE, AUGMENTED, FOLD_SELECTED}
    per_fold = {}
    for r in rows:
        per_fold.setdefault(r.fold, set()).add((r.train_rows, r.test_rows, r.test_start_date, r.test_end_date))
    assert all(len(v) == 1 for v in per_fold.values())  # every feature set scores the same rows
    shared = spark.createDataFrame([(f, 0) for f in by_fold], "fold int, shared_lags int")
    for u in fold_selection_uplift(results, shared).collect():
        assert u.fold_uplift > 0
        assert u.fold_uplift == u.baseline_rmse - u.fold_trends_rmse
        assert u.all_dates_uplift == u.baseline_rmse - u.all_dates_trends_rmse


def test_market_home_lead_prefers_signed_r_then_smaller_lag(spark):
    screen = spark.createDataFrame(
        [("AA", "trends_a_x", 0, 0.99), ("AA", "trends_a_x", 14, 0.5), ("AA", "trends_a_y", 7, 0.5),
         ("AA", "trends_a_y", 28, -0.9), ("BB", "trends_b_x", 0, 0.8), ("CC", "trends_c_x", 7, None)],
        "market_code string, feature string, lag_days int, pearson_r double",
    )
    rows = {r.market_code: (r.feature, r.lag_days) for r in screening.market_home_leads(screen).collect()}
    # Same-day values are not leads; the tie at r = 0.5 goes to the smaller lag.
    assert rows == {"AA": ("trends_a_y", 7)}


def test_home_signal_helps_the_planted_market(spark, planted):
    from panelcast.plans.backtest import market_uplift

    wf = Workflow(spark, planted, name="home_signal_planted")
    preds, leads = Backtest(wf).home_signal()
    rows = market_uplift(preds, leads).collect()
    # Only Velmöria has search data; hotel 103's market has none, so it has no row.
    assert [(r.market_code, r.home_feature, r.lag_days, r.hotels) for r in rows] == [
        ("VL", "trends_velmoria_lead_signal", 14, 2)
    ]
    assert rows[0].uplift > 0
    assert rows[0].uplift == rows[0].baseline_rmse - rows[0].home_signal_rmse
    assert preds.where(F.col("hotel_id") == 103).count() == 0


def test_no_market_with_own_search_data_gives_no_rows(spark, tmp_path):
    from panelcast.plans.backtest import market_uplift
    from panelcast.sources import MARKETS_SCHEMA

    folder = str(tmp_path / "no_home_data")
    write_planted_tables(spark, folder)
    # Made-up country names that match none of the planted search series.
    markets = [("VL", "Nordavia", "North"), ("OS", "Ostrland", "North")]
    spark.createDataFrame(markets, MARKETS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/markets.parquet")
    preds, leads = Backtest(Workflow(spark, folder, name="no_home_data")).home_signal()
    assert leads.count() == 0 and preds.count() == 0
    assert market_uplift(preds, leads).count() == 0
