"""Shift tests of a signal's lead, and exports brought to a common scale, against brute force on made-up rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from panelcast.operators.ingest import current_signals
from panelcast.operators.shift_test import shifted_strengths, with_adjusted_p
from panelcast.operators.stitching import solve_factors, stitch_signals
from panelcast.plans import screen
from panelcast.plans.workflow import Workflow
from panelcast.sources import SEARCH_SCHEMA
from tests.helpers import data_dir
from tests.planted import write_planted_tables


def plain_strengths(values: np.ndarray, rates: list[np.ndarray], lags=(7, 14, 21, 28)) -> list[float]:
    """Strength after every shift, from the pairs themselves."""
    found = []
    for shift in range(len(values)):
        moved, best = np.roll(values, shift), 0.0
        for lag in lags:
            pairs = [(moved[p - lag], y) for p in range(lag, len(values)) for y in rates[p] if not np.isnan(moved[p - lag])]
            x, y = np.array(pairs).reshape(-1, 2).T
            if len(x) >= 11 and np.ptp(x) > 0 and np.ptp(y) > 0:
                best = max(best, abs(np.corrcoef(x, y)[0, 1]))
        found.append(best)
    return found


@pytest.mark.parametrize("kind", ["plain", "gaps", "one date", "constant", "empty", "few"])
def test_strengths_of_all_shifts_equal_brute_force(kind):
    rng = np.random.default_rng(5)
    n = 61
    rates = [rng.uniform(0, 100, rng.integers(1, 4)) for _ in range(n)]
    values = rng.integers(0, 101, n).astype(float)
    values = {
        "plain": values, "gaps": np.where(rng.random(n) < 0.4, np.nan, values), "one date": np.where(np.arange(n) == 40, 100.0, 0.0),
        "constant": np.full(n, 7.3), "empty": np.full(n, np.nan), "few": np.where(np.arange(n) % 12 == 0, values, np.nan),
    }[kind]
    stats = np.array([[len(r), r.sum(), (r * r).sum()] for r in rates])
    assert shifted_strengths(values, stats) == pytest.approx(plain_strengths(values, rates), abs=1e-9)
    assert shifted_strengths(values * 0.013, stats) == pytest.approx(shifted_strengths(values, stats), abs=1e-10)


def test_adjusted_p_values(spark):
    rows = spark.createDataFrame([("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", 0.9), ("e", 0.03)], "feature string, shift_p double")
    got = {r.feature: r.adjusted_p for r in with_adjusted_p(rows).collect()}
    assert got == pytest.approx({"a": 0.05, "b": 0.05, "c": 0.05, "d": 0.9, "e": 0.05})


def test_planted_lead_beats_chance(spark, tmp_path):
    write_planted_tables(spark, str(tmp_path), days=200)
    got = screen.run_signal_shift_test(spark, str(tmp_path)).toPandas().set_index("feature")
    lead = got.loc["trends_velmoria_lead_signal"]
    # Moved by 7 or 14 dates, the signal leads by one of the other lags instead; no other shift should come close.
    assert lead["lag_days"] == 14 and lead["shift_p"] <= 4 / 200
    assert (got.drop("trends_velmoria_lead_signal")["shift_p"] > 4 / 200).all() and (got["adjusted_p"] >= got["shift_p"]).all()


def test_shift_test_agrees_with_the_ranked_lags(spark):
    wf = Workflow(spark, data_dir("odd"), name="shifts")
    got = screen.run_signal_shift_test(spark, data_dir("odd")).toPandas()
    best = wf.ranked.toPandas().sort_values("rank").groupby("feature").first()
    assert got.set_index("feature")["strength"].to_dict() == pytest.approx(best["abs_pearson"].to_dict())


def made_up_exports(scale: dict[int, float]) -> list[tuple]:
    """One series seen through exports of different scales: 1, 2 and 5 overlap, 3 stands alone, 4 has only zeros."""
    rng = np.random.default_rng(2)
    level = rng.uniform(10, 90, 40)
    spans = {1: (0, 15), 2: (10, 25), 5: (20, 30), 3: (32, 36), 4: (36, 40)}
    start, rows = dt.date(2024, 1, 1), []
    for export, (first, last) in spans.items():
        for i in range(first, last):
            score = 0.0 if export == 4 else float(level[i]) * scale.get(export, 1.0) * (1 + 0.1 * float(rng.standard_normal()))
            rows.append((export, "Velmöria", "made up", start + dt.timedelta(days=i), score, dt.datetime(2024, 3, export)))
    rows += rows[:5] + [(1, "Velmöria", "made up", start, None, None), (2, "Velmöria", "made up", start, float("nan"), None)]
    return rows


def stitched(spark, scale: dict[int, float]) -> pd.DataFrame:
    search = spark.createDataFrame(made_up_exports(scale), SEARCH_SCHEMA)
    return stitch_signals(search, current_signals(search)).orderBy("obs_date").toPandas()


def test_scales_of_exports_do_not_matter(spark):
    one, other = stitched(spark, {}), stitched(spark, {1: 0.2, 2: 7.0})
    assert one["value"].to_numpy() == pytest.approx(other["value"].to_numpy(), rel=1e-9)
    assert one.groupby("export_id")["scale_group"].first().to_dict() == {1: 5, 2: 5, 3: 3, 4: 4, 5: 5}
    assert set(one[one["export_id"].isin([3, 4, 5])]["factor"]) == {1.0} and len(one) == 38


def test_factors_minimize_the_squares():
    rng = np.random.default_rng(4)
    levels = np.where(rng.random((5, 12)) < 0.6, rng.normal(size=(5, 12)), np.nan)
    pairs = [(a, b, np.nansum(~np.isnan(levels[a] - levels[b])), np.nansum(levels[a] - levels[b])) for a in range(5) for b in range(a, 5)]
    a, b, dates, gap = (np.array(c) for c in zip(*[p for p in pairs if p[2]], strict=True))
    factors, groups = solve_factors(np.arange(5), a, b, dates, gap)
    assert set(groups) == {4} and factors[4] == 1
    rows, right = [], []
    for i in range(5):
        for j in range(i + 1, 5):
            for d in np.flatnonzero(~np.isnan(levels[i] - levels[j])):
                rows.append(np.eye(5)[i][:4] - np.eye(5)[j][:4])
                right.append(levels[j, d] - levels[i, d])
    expected = np.linalg.lstsq(np.array(rows), np.array(right), rcond=None)[0]
    assert np.log(factors[:4]) == pytest.approx(expected)
