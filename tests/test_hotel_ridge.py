"""Ridge with a weight per hotel equals the closed form over explicit indicators."""

import numpy as np
import pandas as pd
import pytest

from panelcast.operators.models import fit_hotel_ridge
from panelcast.operators.preprocess import Preprocessor


def closed_form(train: pd.DataFrame, test: pd.DataFrame, alpha: float) -> np.ndarray:
    """Predictions of sum (y - b - x.w - u[hotel])^2 + alpha (|w|^2 + |u|^2), solved with b and w after u."""
    mean, scale = train[["a", "b"]].mean(), train[["a", "b"]].std(ddof=0)
    x, new = (((t[["a", "b"]] - mean) / scale).to_numpy() for t in (train, test))
    x, new = (np.column_stack([np.ones(len(t)), t]) for t in (x, new))
    ids, codes = np.unique(train["hotel_id"], return_inverse=True)
    n = np.bincount(codes)
    sums = np.stack([np.bincount(codes, column) for column in x.T], axis=1)
    totals = np.bincount(codes, train["occupancy_rate"])
    system = x.T @ x - sums.T @ (sums / (n + alpha)[:, None]) + np.diag([0, alpha, alpha])
    weights = np.linalg.solve(system, x.T @ train["occupancy_rate"] - sums.T @ (totals / (n + alpha)))
    effects = dict(zip(ids, (totals - sums @ weights) / (n + alpha), strict=True))
    return new @ weights + test["hotel_id"].map(effects).fillna(0).to_numpy()


@pytest.mark.parametrize(("hotels", "rows"), [(1, 40), (7, 300), (5200, 16000)])
def test_matches_closed_form(spark, hotels, rows):
    random = np.random.default_rng(hotels)
    table = pd.DataFrame({"hotel_id": random.integers(hotels, size=rows), "a": random.normal(50, 5, rows), "b": random.random(rows)})
    table["occupancy_rate"] = 40 + table["a"] * 0.3 - 5 * table["b"] + table["hotel_id"] % 9 + random.normal(0, 2, rows)
    test = table.head(40).assign(row=range(40))
    test.loc[:4, "hotel_id"] = hotels + 1
    train = spark.createDataFrame(table)
    model = fit_hotel_ridge(train, Preprocessor(["a", "b"]).fit(train), alpha=1.0)
    found = model.transform(spark.createDataFrame(test)).toPandas().sort_values("row")["prediction"]
    assert found.to_numpy() == pytest.approx(closed_form(table, test, 1.0), abs=1e-6)
