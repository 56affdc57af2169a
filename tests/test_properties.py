"""Properties: lags never cross hotels, splits never leak, folds tile the dates, and non-forest results do
not depend on row order or partitioning."""

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.operators import panel, splits


@given(st.integers(min_value=40, max_value=5000))
def test_walk_forward_bounds_tile_the_remaining_dates(n):
    bounds = splits.walk_forward_bounds(n)
    first = max(n // 2, 30)
    assert bounds[0][0] == first
    sizes = [e - s for _, s, e in bounds]
    assert sum(sizes) == n - first and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    for (train_end, start, end), nxt in zip(bounds, bounds[1:] + [(None, n, None)]):
        assert train_end == start and end == nxt[1]


@given(st.integers(min_value=2, max_value=10000), st.floats(min_value=0.01, max_value=0.99))
def test_holdout_cut_keeps_both_sides(n, frac):
    cut = splits.holdout_cut(n, frac)
    assert 1 <= cut <= n - 1


def _brute_force_lags(rows, k):
    df = pd.DataFrame(rows, columns=["hotel_id", "stay_date", "occupancy_rate"]).sort_values(["hotel_id", "stay_date"])
    df["lag"] = df.groupby("hotel_id")["occupancy_rate"].shift(k)
    return {(h, d): (None if pd.isna(v) else v) for h, d, v in df[["hotel_id", "stay_date", "lag"]].itertuples(index=False)}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 60), st.floats(0, 150, allow_nan=False)), min_size=1,
                max_size=60, unique_by=lambda t: (t[0], t[1])))
def test_target_lags_match_brute_force(spark, cells):
    rows = [(h, dt.date(2024, 1, 1) + dt.timedelta(days=d), float(y)) for h, d, y in cells]
    df = spark.createDataFrame(rows, "hotel_id long, stay_date date, occupancy_rate double").repartition(3)
    got = panel.target_lags(df, lags=(1, 7)).collect()
    for k in (1, 7):
        expected = _brute_force_lags(rows, k)
        assert {(r.hotel_id, r.stay_date): r[f"occupancy_lag_{k}"] for r in got} == expected


def test_time_split_never_leaks(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(50)]
    df = spark.createDataFrame([(h, d) for h in (1, 2) for d in days if (h, d.day) != (2, 3)], "hotel_id long, date date")
    labelled = splits.time_split(df).collect()
    train = [r.date for r in labelled if r.role == "train"]
    test = [r.date for r in labelled if r.role == "test"]
    assert max(train) < min(test) == labelled[0].cut_date


def test_ridge_ignores_row_order_and_partitioning(spark):
    from panelcast.operators import preprocess
    from panelcast.operators.models import fit_ridge

    rng = np.random.default_rng(11)
    rows = [(int(h), float(a), float(3 * a + h + rng.normal())) for h, a in zip(rng.integers(1, 4, 300), rng.normal(size=300))]
    base = spark.createDataFrame(rows, "hotel_id long, a double, occupancy_rate double")
    outputs = []
    for df in (base, base.orderBy("occupancy_rate").repartition(7), base.repartition(1)):
        prep = preprocess.Preprocessor(["a"]).fit(df)
        model = fit_ridge(prep.transform(df))
        outputs.append(np.array([model.intercept, *model.coefficients.toArray()]))
    assert np.allclose(outputs[0], outputs[1], atol=1e-9) and np.allclose(outputs[0], outputs[2], atol=1e-9)
