"""Train-only preprocessing: target statistics per hotel, numeric fill and scaling, hotel one-hot.

Statistics are SQL aggregates over the training rows; only the constants (one median, mean and scale per
feature, one slot per hotel) leave the executors. MLlib's Imputer and StandardScaler are not used because
they differ from the intended rules (Imputer's approximate median; StandardScaler's sample deviation).
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def entity_train_stats(train: DataFrame) -> DataFrame:
    """Per hotel: training rows, mean and sample deviation of occupancy (NULL deviation for one row)."""
    y = F.col("occupancy_rate")
    return train.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("train_rows"), F.avg(y).alias("mean"), F.stddev_samp(y).alias("std")
    )


def usable_stats(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("std").isNotNull() & (F.col("std") != 0)).select("hotel_id", "mean", "std")


def normalize_target(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Adds occupancy_z = (occupancy_rate - mean) / std with the hotel's train statistics, plus mean and std.

    Rows of hotels without usable statistics (unseen in training, one row, or zero deviation) are dropped.
    """
    joined = df.join(usable_stats(stats), "hotel_id")
    return joined.withColumn("occupancy_z", (F.col("occupancy_rate") - F.col("mean")) / F.col("std"))


def denormalize(pred_z: F.Column) -> F.Column:
    return F.col("mean") + pred_z * F.col("std")


@dataclass
class NumericStats:
    feature: str
    median: float | None
    mean: float | None
    scale: float


def numeric_stats(train: DataFrame, features: list[str]) -> list[NumericStats]:
    """Exact median of non-NULL train values, then mean and population deviation after filling with it.

    Spark's exact ``median`` keeps one count per distinct value, so it merges partial results and stays
    bounded by the number of distinct values, not rows.
    """
    if not features:
        return []
    medians = train.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in features]).collect()[0]
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(medians[c])).alias(c) for c in features]
    moments = train.select(*filled).agg(
        *[F.avg(c).alias(f"{c}__mean") for c in features], *[F.stddev_pop(c).alias(f"{c}__sd") for c in features]
    ).collect()[0]
    out = []
    for c in features:
        sd = moments[f"{c}__sd"]
        out.append(NumericStats(c, medians[c], moments[f"{c}__mean"], 1.0 if not sd else float(sd)))
    return out


def stats_frame(spark: SparkSession, stats: list[NumericStats]) -> DataFrame:
    return spark.createDataFrame(
        [(s.feature, s.median, s.mean, s.scale) for s in stats], "feature string, median double, mean double, scale double"
    )


def category_levels(train: DataFrame, entity: str = "hotel_id") -> DataFrame:
    """Train hotels in indicator order: slot = zero-based rank of hotel_id, with train row counts.

    The numbering window runs over distinct hotels only.
    """
    counts = train.where(F.col(entity).isNotNull()).groupBy(entity).agg(F.count(F.lit(1)).alias("train_rows"))
    return counts.select(entity, (F.row_number().over(Window.orderBy(entity)) - 1).cast("int").alias("slot"), "train_rows")


def mode_entity(levels: DataFrame, entity: str = "hotel_id"):
    """Most frequent train hotel, smallest id on ties; fills a missing hotel."""
    row = levels.orderBy(F.desc("train_rows"), F.asc(entity)).select(entity).limit(1).collect()
    return row[0][0] if row else None


class Preprocessor:
    """Numeric block (median fill, centre, scale) followed by a hotel one-hot block, fitted on train rows.

    An unseen hotel gets an all-zero indicator block; the vector is built by MLlib's encoder and assembler.
    """

    def __init__(self, numeric: list[str], entity: str | None = "hotel_id"):
        self.numeric = list(numeric)
        self.entity = entity

    def fit(self, train: DataFrame) -> "Preprocessor":
        self.stats = numeric_stats(train, self.numeric)
        if self.entity:
            self.levels = category_levels(train, self.entity)
            self.mode = mode_entity(self.levels, self.entity)
        return self

    def restricted(self, numeric: list[str]) -> "Preprocessor":
        """This fit with only the numeric inputs ``numeric``, without another pass over the training rows."""
        part, stats = copy(self), {s.feature: s for s in self.stats}
        part.numeric, part.stats = list(numeric), [stats[c] for c in numeric]
        return part

    @cached_property
    def level_ids(self) -> list:
        """Train hotels in indicator order; only learners that need indicators ask for them."""
        return [r[0] for r in self.levels.orderBy("slot").select(self.entity).collect()]

    @cached_property
    def encoder(self):
        slots = self.levels.select(F.col("slot").cast("double").alias("_slot"))
        return OneHotEncoder(inputCols=["_slot"], outputCols=["_entity_vec"], dropLast=True, handleInvalid="keep").fit(slots)

    def numeric_inputs(self) -> list[F.Column]:
        """The filled, centred and scaled numeric inputs."""
        return [
            (F.coalesce(F.col(s.feature).cast("double"), F.lit(s.median)) - F.lit(s.mean)) / F.lit(s.scale) for s in self.stats
        ]

    def entity_key(self) -> F.Column:
        """The row's hotel, or the most frequent train hotel where it is missing."""
        return F.coalesce(F.col(self.entity), F.lit(self.mode))

    def _slots(self, df: DataFrame) -> DataFrame:
        keyed = df.withColumn("_entity_key", self.entity_key())
        levels = self.levels.select(F.col(self.entity).alias("_entity_key"), "slot")
        joined = keyed.join(levels, "_entity_key", "left")
        return joined.withColumn("_slot", F.coalesce(F.col("slot"), F.lit(len(self.level_ids))).cast("double")).drop(
            "slot", "_entity_key"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        scaled = [x.alias(f"_num_{i}") for i, x in enumerate(self.numeric_inputs())]
        out = df.select("*", *scaled)
        inputs = [f"_num_{i}" for i in range(len(self.stats))]
        if self.entity:
            out = self.encoder.transform(self._slots(out))
            inputs.append("_entity_vec")
        assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(out)
        return assembled.drop(*inputs, "_slot")

    def slot_names(self) -> list[str]:
        names = [f"num__{s.feature}" for s in self.stats]
        if self.entity:
            names += [f"cat__{self.entity}_{v}" for v in self.level_ids]
        return names
