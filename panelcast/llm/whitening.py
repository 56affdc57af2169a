"""Whitening of embeddings: centred, rotated onto their principal components and scaled to unit variance.

Equal vectors are counted once. Their multiplicities (or one, if copies shall not count) weigh the fit, and each
distinct vector is whitened once and joined back to its rows. Means come from exact integer sums, and every product is
taken of centred values. Only sums over the dimensions reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import join_counted, read_table, stored

GRID = 64
SHIFT = 1_000_000
# Entries are put on the grid as long integers; a vector with an entry beyond this size counts as unusable.
LARGEST = 1e9
COMPONENTS = 32


def on_grid(vectors: DataFrame, vector: str) -> DataFrame:
    """The usable rows of ``vectors`` with ``_x``, the entries as long integers in steps of 1 / ``GRID``.

    Null and empty vectors, those with null, non-finite or huge entries, and those of another length than most have are
    left out (of equally common lengths, the largest stays).
    """
    entries = F.col(vector).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False))) & (F.size(vector) > 0)
    kept = vectors.where(usable)
    sizes = kept.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    size = sizes[0]["size"] if sizes else 0
    grid = F.transform(entries, lambda c: F.floor(c * GRID).cast("long") + SHIFT)
    return kept.where(F.size(vector) == size).withColumn("_x", grid)


def matrix(column: pd.Series) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 0))


def summed(vectors: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of ``part(values, weights)``, a matrix whose size depends on the dimensions alone.

    ``vectors`` has the columns ``values`` and ``weight``.
    """

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(matrix(batch["values"]), batch["weight"].to_numpy())
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"row": range(len(total)), "cells": list(total)})

    rows = vectors.mapInPandas(parts, f"row int, cells array<{kind}>").select("row", F.posexplode("cells").alias("at", "cell"))
    totals = rows.groupBy("row", "at").agg(F.sum("cell").alias("cell")).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("at", "cell"))).getField("cell").alias("cells")
    )
    return np.array([row["cells"] for row in totals.orderBy("row").collect()])


def covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Weighted covariance (divisor ``n``) of ``values`` about ``mean``; values are centred before they are multiplied."""

    def products(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = values - mean
        return (centred * weights[:, None]).T @ centred

    return summed(vectors, products, "double") / n


@dataclass
class Whitening:
    """A fitted whitening: ``project`` turns centred grid vectors into whitened ones."""

    n: int
    sums: np.ndarray
    project: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening fitted on distinct grid vectors ``values`` and their ``weight``; None without any.

    Components are ordered by falling variance. Those without variance, up to rounding, are left out.
    """
    n = distinct.agg(F.sum("weight")).collect()[0][0]
    if not n:
        return None
    sums = summed(distinct, lambda values, weights: (values * weights[:, None]).sum(axis=0)[None], "long")[0]
    spread = covariance(distinct, sums / n, n)
    variances, directions = np.linalg.eigh((spread + spread.T) / 2)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > 1e-12 * max(variances.max(), 0) * len(variances)]
    return Whitening(n, sums, directions[:, order] / np.sqrt(variances[order]), variances[order] / np.trace(spread))


def squared_deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Sum over the dimensions of (n * x - sum)^2, exactly; None where that is no long integer."""
    about = np.abs(x - model.mean).max(initial=0) * model.n
    if about**2 * x.shape[1] < 2**62 and np.abs(x).max(initial=0) * float(model.n) < 2**62:
        return ((x * model.n - model.sums) ** 2).sum(axis=1).tolist()
    exact = ((x.astype(object) * model.n - model.sums.astype(object)) ** 2).sum(axis=1)
    return [int(value) if value < 2**63 else None for value in exact]


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS, copies_count: bool = True) -> DataFrame:
    """The usable rows of ``vectors`` with ``whitened`` (an array), ``explained`` (likewise), ``n``, ``deviation`` and ``identity_error``.

    ``n`` is the number of fitted vectors, ``deviation`` the exact sum of (n * x - sum of x)^2 over the grid vector x, and
    ``identity_error`` how far the covariance of all whitened vectors is from the identity at most. With
    ``copies_count`` off, equal vectors weigh as one in the fit. See :func:`on_grid` for the rows that are left out;
    an empty table gives an empty result. Columns of these names in ``vectors`` are replaced.
    """
    names = ["whitened", "explained", "n", "deviation", "identity_error"]
    rows = stored(on_grid(vectors.drop(*names), vector), "grid-vectors")
    copies = rows.groupBy(F.col("_x").alias("values")).agg(F.count("*").alias("copies"))
    distinct = stored(copies.withColumn("weight", F.col("copies") if copies_count else F.lit(1).cast("long")), "distinct-vectors")
    model = fit(distinct, components)
    if model is None:
        empty = "array<double>", "array<double>", "long", "long", "double"
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in zip(names, empty, strict=True)]
        return rows.drop("_x").select("*", *nothing)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = matrix(batch["values"])
                batch["whitened"] = list((x - model.mean) @ model.project)
                batch["deviation"] = pd.array(squared_deviations(x, model), "Int64")
            else:
                batch["whitened"], batch["deviation"] = [], []
            yield batch

    kinds = "values array<long>, copies long, weight long, whitened array<double>, deviation long"
    done = stored(distinct.mapInPandas(project, kinds), "whitened-vectors")
    error = 0.0
    if len(model.explained):
        values = done.select(F.col("whitened").alias("values"), "weight")
        centre = summed(values, lambda y, weights: (y * weights[:, None]).sum(axis=0)[None], "double")[0] / model.n
        error = float(np.abs(covariance(values, centre, model.n) - np.eye(len(centre))).max())

    result = done.select(F.col("values").alias("_x"), "whitened", "deviation", F.col("copies").alias("_copies"))
    joined = join_counted(rows, result, "_x", "_copies").drop("_x", "_copies")
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return joined.select(
        "*", explained.alias("explained"), F.lit(model.n).cast("long").alias("n"), F.lit(error).alias("identity_error")
    )


def run_whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding, one row per component."""
    rows = whiten(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return rows.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )
