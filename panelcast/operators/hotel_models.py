"""One Ridge model per property, all fitted at once on the executors.

After ingestion a property has one row per day at most, so the calendar bounds its rows, whatever its share of the
reports. Each property's small system is solved where its rows are; no Spark job runs per property.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ridge_predictions(train: np.ndarray, target: np.ndarray, test: np.ndarray, alpha: float) -> np.ndarray:
    """Ridge fitted on ``train`` and applied to ``test``: median fill, centred and scaled inputs, free intercept."""
    known = ~np.isnan(train)
    medians = np.array([np.median(column[there]) if there.any() else 0.0 for column, there in zip(train.T, known.T, strict=True)])
    train, test = np.where(known, train, medians), np.where(np.isnan(test), medians, test)
    mean, scale = train.mean(axis=0), train.std(axis=0)
    # The deviation of a constant column may differ from 0 by rounding.
    scale = np.where(train.max(axis=0) > train.min(axis=0), scale, 1.0)
    x, centre = (train - mean) / scale, target.mean()
    weights = np.linalg.solve(x.T @ x + alpha * np.eye(x.shape[1]), x.T @ (target - centre))
    return centre + (test - mean) / scale @ weights


def own_ridge(rows: DataFrame, features: list[str], alpha: float = 1.0, target: str = "occupancy_rate") -> DataFrame:
    """Predictions (hotel_id, date, target, prediction, train_rows) of the rows with role 'test' by a model of each
    property's own rows with role 'train'. Properties without rows of both roles get none; rows without a target are
    not trained on."""
    if alpha <= 0:
        raise ValueError("alpha must be positive")

    def forecast(hotel: pd.DataFrame) -> pd.DataFrame:
        train, test = hotel[(hotel["role"] == "train") & hotel[target].notna()], hotel[hotel["role"] == "test"]
        result = test[["hotel_id", "date", target]].assign(prediction=np.nan, train_rows=len(train))
        if train.empty or test.empty:
            return result.iloc[:0]
        values = (part[features].to_numpy(float) for part in (train, test))
        first, second = values
        return result.assign(prediction=ridge_predictions(first, train[target].to_numpy(float), second, alpha))

    inputs = rows.select("hotel_id", "date", "role", F.col(target).cast("double").alias(target), *[F.col(c).cast("double").alias(c) for c in features])
    schema = f"hotel_id {inputs.schema['hotel_id'].dataType.simpleString()}, date date, {target} double, prediction double, train_rows long"
    return inputs.groupBy("hotel_id").applyInPandas(forecast, schema)
