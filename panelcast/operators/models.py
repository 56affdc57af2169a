"""Ridge, random-forest and other regressors' forecasts.

Ridge minimizes sum (y - b - x.w)^2 + alpha * |w|^2 with an unpenalized intercept. MLlib's normal-equation
solver standardizes the label internally and scales the penalty by n, so the same minimizer is reached with
regParam = alpha * stddev_pop(y_train) / n_train and feature standardization off. The Gram matrix is summed
across executors; only a p x p system reaches the driver. Hotel indicators are eliminated first, so p is the
number of numeric inputs however many hotels there are.

Forests are grown by ``forest``. Regressors of MLlib are fitted on rows dealt by a hash of hotel and date and sorted, so
a fixed seed gives the same model on every run regardless of how the input arrived.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, Regressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.forest import Forest, grow_forest
from panelcast.operators.preprocess import Preprocessor
from panelcast.session import new_workspace


def ridge_reg_param(train: DataFrame, label: str, alpha: float) -> float:
    row = train.agg(F.count(F.col(label)).alias("n"), F.stddev_pop(label).alias("sd")).collect()[0]
    n, sd = int(row["n"]), row["sd"] or 0.0
    return alpha * sd / n if n else 0.0


def fit_ridge(train: DataFrame, label: str = "occupancy_rate", alpha: float = 1.0, intercept: bool = True):
    """Exact Ridge on the vector column ``features``, which MLlib's solver limits to 4096 inputs."""
    lr = LinearRegression(
        featuresCol="features", labelCol=label, predictionCol="prediction", fitIntercept=intercept,
        standardization=False, elasticNetParam=0.0, regParam=ridge_reg_param(train, label, alpha), solver="normal",
    )
    return lr.fit(train)


@dataclass
class HotelRidge:
    """Ridge over numeric inputs and one indicator per hotel: weights of the inputs, and (hotel, effect) rows."""

    prep: Preprocessor
    weights: list[float]
    intercept: float
    effects: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with ``prediction``; a hotel not seen in training has no effect of its own."""
        known = sum((x * w for x, w in zip(self.prep.numeric_inputs(), self.weights, strict=True)), F.lit(self.intercept))
        joined = df.withColumn("_hotel", self.prep.entity_key()).join(self.effects, "_hotel", "left")
        return joined.withColumn("prediction", known + F.coalesce("_effect", F.lit(0.0))).drop("_hotel", "_effect")


def fit_hotel_ridge(train: DataFrame, prep: Preprocessor, label: str = "occupancy_rate", alpha: float = 1.0) -> HotelRidge:
    """Ridge with an indicator per hotel, solved exactly for any number of hotels.

    Given the other weights, a hotel's best weight is the sum of its residuals / (rows + alpha). Putting that back
    leaves a Ridge problem in the numeric inputs alone: each value loses a share of its hotel's mean, and the
    intercept drops out with the hotels' weighted mean. ``alpha`` must be positive.
    """
    if alpha <= 0:
        raise ValueError("alpha must be positive")
    names = ["_y", *(f"_x{i}" for i in range(len(prep.stats)))]
    values = [F.col(label).cast("double"), *prep.numeric_inputs()]
    rows = train.where(F.col(label).isNotNull()).select(
        prep.entity_key().alias("_hotel"), *[value.alias(name) for name, value in zip(names, values, strict=True)]
    )
    means = [F.avg(name).alias(f"{name}_mean") for name in names]
    hotels = rows.groupBy("_hotel").agg(F.count(F.lit(1)).alias("_n"), *means)
    path = new_workspace(train.sparkSession, "hotel_means")
    hotels.write.parquet(path)
    hotels = train.sparkSession.read.schema(hotels.schema).parquet(path)
    left = F.lit(alpha) / (F.col("_n") + alpha)
    pull = F.col("_n") * left
    centre = hotels.agg(*[(F.sum(pull * F.col(f"{name}_mean")) / F.sum(pull)).alias(name) for name in names]).collect()[0]

    def reduced(name: str) -> F.Column:
        return F.col(name) - centre[name] - (1 - F.sqrt(left)) * (F.col(f"{name}_mean") - centre[name])

    inputs = VectorAssembler(inputCols=names[1:], outputCol="features")
    small = inputs.transform(rows.join(hotels, "_hotel").select(*[reduced(name).alias(name) for name in names]))
    weights = [float(w) for w in fit_ridge(small, "_y", alpha, intercept=False).coefficients]
    intercept = centre["_y"] - sum(w * centre[name] for name, w in zip(names[1:], weights, strict=True))
    expected = sum((F.col(f"{name}_mean") * w for name, w in zip(names[1:], weights, strict=True)), F.lit(intercept))
    effect = F.col("_n") / (F.col("_n") + alpha) * (F.col("_y_mean") - expected)
    return HotelRidge(prep, weights, intercept, hotels.select("_hotel", effect.alias("_effect")))


def stable_order(train: DataFrame, keys=("hotel_id", "date"), rows_per_task: int = 50_000) -> DataFrame:
    """The same partitions and row order on every run, for seeded, order-sensitive learners.

    Rows are dealt by a hash of ``keys``; the row count alone sets the number of partitions.
    """
    partitions = max(8, -(-train.count() // rows_per_task))
    return train.repartition(partitions, *keys).sortWithinPartitions(*keys)


def fit_forest(train: DataFrame, prep: Preprocessor, label: str = "occupancy_rate", trees: int = 400, min_leaf: int = 3,
               seed: int = 42, max_depth: int = 8, max_bins: int = 16) -> Forest:
    """Regression forest: every numeric input and hotel considered at each split, bootstrap rows, fixed seed."""
    return grow_forest(
        train, prep.numeric_inputs(), prep.entity_key(), prep.level_ids, label, trees, min_leaf, seed, max_depth, max_bins
    )


def fit_regressor(regressor: Regressor, train: DataFrame, label: str = "occupancy_rate"):
    """Any pyspark.ml regressor, fitted on the vector column ``features`` with rows in the same order on every run."""
    columns = {regressor.featuresCol: "features", regressor.labelCol: label, regressor.predictionCol: "prediction"}
    return regressor.fit(stable_order(train), columns)


def importances(model, names: list[str]) -> list[tuple[str, float]]:
    """(input name, impurity importance) pairs, largest first; the values sum to 1."""
    vec = model.featureImportances.toArray()
    pairs = [(names[i], float(vec[i])) for i in range(len(names))]
    return sorted(pairs, key=lambda p: (-p[1], p[0]))
