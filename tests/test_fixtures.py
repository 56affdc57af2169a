"""Hand-built inputs for each hazard of the panel semantics: gaps, shared signals, calendar parts, ties,
guards, signed versus absolute ranking, cut positions, folds, z-scores, preprocessing and metrics."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns
from panelcast.functions.stats import regression_metric_aggs
from panelcast.operators import panel, preprocess, screening, splits

D = dt.date


def _obs(spark, rows):
    return spark.createDataFrame(rows, "hotel_id long, stay_date date, occupancy_rate double")


def _sig(spark, rows):
    return spark.createDataFrame(rows, "obs_date date, feature string, value double")


def gap_panel(spark):
    return _obs(spark, [(1, D(2024, 1, 1), 10.0), (1, D(2024, 1, 2), 20.0), (1, D(2024, 4, 1), 30.0),
                        (2, D(2024, 1, 2), 5.0), (2, D(2024, 4, 1), 6.0)])


def test_target_lags_count_rows_not_days(spark):
    out = panel.target_lags(gap_panel(spark), lags=(1,)).collect()
    got = {(r.hotel_id, r.stay_date): r.occupancy_lag_1 for r in out}
    assert got == {(1, D(2024, 1, 1)): None, (1, D(2024, 1, 2)): 10.0, (1, D(2024, 4, 1)): 20.0,
                   (2, D(2024, 1, 2)): None, (2, D(2024, 4, 1)): 5.0}


def test_signal_lags_use_the_panel_axis(spark):
    obs = gap_panel(spark)
    sig = _sig(spark, [(D(2024, 1, 1), "s", 1.0), (D(2024, 1, 2), "s", 2.0), (D(2024, 3, 31), "s", 9.0),
                       (D(2024, 4, 1), "s", 3.0)])
    axis = panel.date_axis(obs)
    lagged = {r.date: r.lagged_value for r in panel.signal_lags(axis, sig, (1,)).collect()}
    # 2024-03-31 is not a panel date, so its 9 is never used.
    assert lagged == {D(2024, 1, 2): 1.0, D(2024, 4, 1): 2.0}
    attached = panel.attach_signal_lags(obs.withColumnRenamed("stay_date", "date"), axis, sig, [("s", 1, "s_lag_1")])
    got = {(r.hotel_id, r.date): r.signal_lags["s_lag_1"] for r in attached.collect()}
    assert got == {(1, D(2024, 1, 1)): None, (1, D(2024, 1, 2)): 1.0, (1, D(2024, 4, 1)): 2.0,
                   (2, D(2024, 1, 2)): 1.0, (2, D(2024, 4, 1)): 2.0}


def test_calendar_parts(spark):
    df = spark.createDataFrame([(D(2024, 12, 30),), (D(2023, 1, 1),), (D(2021, 1, 3),)], "date date")
    got = [(r.day_of_week, r.week_of_year, r.day_of_year) for r in df.select("date", *calendar_columns("date")).orderBy("date").collect()]
    assert got == [(6, 53, 3), (6, 52, 1), (0, 1, 365)]


def _betainc_p(r, n):
    """Two-sided t-test p-value of r over n pairs by Simpson integration of the t density (test oracle)."""
    df = n - 2
    t = abs(r) * math.sqrt(df / (1 - r * r))
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)

    def f(x):
        return c * (1 + x * x / df) ** (-(df + 1) / 2)

    steps = 20000
    h = t / steps
    s = f(0) + f(t) + sum((4 if i % 2 else 2) * f(i * h) for i in range(1, steps))
    return 1 - 2 * s * h / 3


def tie_panel(spark):
    x = [1, 2, 2, 3, 4, 4, 4, 5, 6, 7, 8, 9]
    y = [10, 12, 11, 15, 15, 18, 17, 22, 21, 30, 28, 35]
    obs = _obs(spark, [(i, D(2024, 1, 1) + dt.timedelta(days=i), float(v)) for i, v in enumerate(y)])
    sig = _sig(spark, [(D(2024, 1, 1) + dt.timedelta(days=i), "s", float(v)) for i, v in enumerate(x)])
    return obs, sig


def test_pearson_spearman_and_p_values_with_ties(spark):
    obs, sig = tie_panel(spark)
    row = screening.same_day_screen(obs, sig).collect()[0]
    assert row.n == 12
    assert row.pearson_r == pytest.approx(0.972741, abs=1e-6)
    assert row.spearman_rho == pytest.approx(0.971756, abs=1e-6)
    assert row.pearson_p == pytest.approx(1.13234e-7, rel=1e-4)
    assert row.spearman_p == pytest.approx(1.35005e-7, rel=1e-4)
    assert row.pearson_p == pytest.approx(_betainc_p(row.pearson_r, 12), rel=1e-6)


def test_p_values_of_published_correlations(spark):
    from panelcast.functions.stats import t_test_p_value

    df = spark.createDataFrame([(0.399829, 1131), (0.255002, 1204), (0.282470, 1229), (0.148717, 1229)], "r double, n long")
    got = [r.p for r in df.select(t_test_p_value(F.col("r"), F.col("n")).alias("p")).collect()]
    assert got == pytest.approx([1.16762e-44, 2.51628e-19, 5.58934e-24, 1.62815e-7], rel=1e-3)


def test_guards_never_raise(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(10)]
    obs = _obs(spark, [(1, d, float(i * i % 7)) for i, d in enumerate(days)])
    sig = _sig(spark, [(d, "ok", float(i)) for i, d in enumerate(days)] + [(d, "const", 5.0) for d in days])
    assert screening.same_day_screen(obs, sig, min_n=11).count() == 0
    kept = {r.feature: r for r in screening.same_day_screen(obs, sig, min_n=10).collect()}
    assert set(kept) == {"ok"}
    rob = {r.feature: r for r in screening.robustness(obs, sig).collect()}
    assert rob["const"].pearson_raw is None and rob["ok"].pearson_raw is not None


def test_signed_best_lag_and_absolute_rank(spark):
    sweep = spark.createDataFrame([("s", 7, -0.9, 100), ("s", 14, 0.2, 100)],
                                  "feature string, lag_days int, pearson_r double, n long")
    best = screening.best_lag_per_signal(sweep).collect()[0]
    assert best.lag_days == 14
    ranked = screening.rank_lags(sweep).orderBy("rank").collect()
    assert [r.lag_days for r in ranked] == [7, 14]


def test_holdout_cut_positions():
    assert splits.holdout_cut(10, 0.2) == 8
    assert splits.holdout_cut(90, 0.3) == 62
    assert splits.holdout_cut(2, 0.9) == 1


def test_walk_forward_bounds():
    with pytest.raises(ValueError):
        splits.walk_forward_bounds(39)

    def sizes(bounds):
        return [e - s for _, s, e in bounds]

    b40 = splits.walk_forward_bounds(40)
    assert b40[0][0] == 30 and sizes(b40) == [3, 3, 2, 2]
    b547 = splits.walk_forward_bounds(547)
    assert b547[0][0] == 273 and sizes(b547) == [69, 69, 68, 68]


def test_assign_folds_tiles_the_test_dates(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(45)]
    df = spark.createDataFrame([(1, d) for d in days], "hotel_id long, date date")
    folds = splits.walk_forward_folds(df)
    tagged = splits.assign_folds(df, folds)
    tests = tagged.where(F.col("role") == "test").groupBy("date").count().collect()
    assert len(tests) == 45 - 30 and all(r["count"] == 1 for r in tests)
    for f in folds:
        assert f.train_end < f.test_start


def test_zscore_round_trip_and_unseen_hotel(spark):
    train = spark.createDataFrame([(1, 10.0), (1, 20.0), (1, 30.0)], "hotel_id long, occupancy_rate double")
    test = spark.createDataFrame([(1, 40.0), (2, 50.0)], "hotel_id long, occupancy_rate double")
    stats = preprocess.entity_train_stats(train)
    z = preprocess.normalize_target(test, stats).collect()
    assert len(z) == 1 and z[0].occupancy_z == pytest.approx(2.0)
    assert z[0]["mean"] + z[0].occupancy_z * z[0]["std"] == pytest.approx(40.0)


def test_numeric_fill_and_population_scale(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    s = preprocess.numeric_stats(train, ["x"])[0]
    assert s.median == 2.5 and s.mean == 2.5 and s.scale == pytest.approx(1.118034, abs=1e-6)
    const = preprocess.numeric_stats(spark.createDataFrame([(3.0,), (3.0,)], "x double"), ["x"])[0]
    assert const.scale == 1.0


def test_one_hot_levels_unseen_and_missing(spark):
    train = spark.createDataFrame([(2, 1.0), (1, 1.0), (2, 1.0)], "hotel_id long, x double")
    # hotel 9 is unseen in training; NULL is filled with the most frequent training hotel (2).
    test = spark.createDataFrame([(1, 1.0, 1), (2, 1.0, 2), (9, 1.0, 3), (None, 1.0, 4)], "hotel_id long, x double, k int")
    prep = preprocess.Preprocessor(["x"]).fit(train)
    rows = {r.k: r.features.toArray()[1:].tolist() for r in prep.transform(test).collect()}
    assert rows == {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, 0.0], 4: [0.0, 1.0]}
    assert prep.slot_names() == ["num__x", "cat__hotel_id_1", "cat__hotel_id_2"]


def test_metrics(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 41.0)], "occupancy_rate double, prediction double")
    r = df.agg(*regression_metric_aggs()).collect()[0]
    assert r.MAE == pytest.approx(2.0) and r.RMSE == pytest.approx(2.121320, abs=1e-6) and r.R2 == pytest.approx(0.964)
    const = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "occupancy_rate double, prediction double")
    assert const.agg(*regression_metric_aggs()).collect()[0].R2 == 1.0
    one = spark.createDataFrame([(5.0, 4.0)], "occupancy_rate double, prediction double")
    assert one.agg(*regression_metric_aggs()).collect()[0].R2 is None


def test_fold_summary_is_unweighted_mean_of_fold_rmse(spark):
    from panelcast.operators.metrics import fold_summary

    rmse = [2.857974, 6.073973, 3.083353, 4.664986]
    df = spark.createDataFrame([(i + 1, "r", "m", 0.0, v, 0.0) for i, v in enumerate(rmse)],
                               "fold int, dataset string, model string, MAE double, RMSE double, R2 double")
    row = fold_summary(df).collect()[0]
    assert row.folds == 4
    assert row.mean_RMSE == pytest.approx(4.17007, abs=1e-5) and row.std_RMSE == pytest.approx(1.50248, abs=1e-5)


def test_ridge_matches_closed_form(spark):
    from panelcast.operators.models import fit_ridge

    rng = np.random.default_rng(7)
    n, hotels = 200, [11, 12, 13]
    x = rng.normal(size=(n, 2))
    h = rng.choice(hotels, size=n)
    y = 3 + x @ np.array([2.0, -1.0]) + np.array([hotels.index(v) for v in h]) * 1.5 + rng.normal(scale=0.3, size=n)
    rows = [(int(h[i]), float(x[i, 0]), float(x[i, 1]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "hotel_id long, a double, b double, occupancy_rate double")
    prep = preprocess.Preprocessor(["a", "b"]).fit(df)
    tr = prep.transform(df)
    model = fit_ridge(tr, alpha=1.0)
    got = np.array([r.prediction for r in model.transform(tr).orderBy("a").collect()])
    X = np.array([r.features.toArray() for r in tr.orderBy("a").collect()])
    Y = np.array([r.occupancy_rate for r in tr.orderBy("a").collect()])
    Xc, Yc = X - X.mean(0), Y - Y.mean()
    w = np.linalg.solve(Xc.T @ Xc + np.eye(X.shape[1]), Xc.T @ Yc)
    b = Y.mean() - X.mean(0) @ w
    assert np.max(np.abs(got - (b + X @ w))) < 1e-6


def test_ridge_single_feature_fixture(spark):
    from panelcast.operators.models import fit_ridge

    df = spark.createDataFrame([(1.0, 10.0), (2.0, 20.0), (3.0, 30.0), (4.0, 40.0)], "x double, occupancy_rate double")
    prep = preprocess.Preprocessor(["x"], entity=None).fit(df)
    tr = prep.transform(df)
    model = fit_ridge(tr, alpha=1.0)
    assert model.coefficients[0] == pytest.approx(8.944272, abs=1e-5)
    preds = [r.prediction for r in model.transform(tr).orderBy("x").collect()]
    assert preds == pytest.approx([13.0, 21.0, 29.0, 37.0], abs=1e-6)
