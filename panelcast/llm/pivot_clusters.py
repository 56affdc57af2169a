"""Centroid clustering of embeddings in exact integers, with a table of distances to fixed pivots.

The distances of every vector to a few fixed pivots are stored once. In each round the same distances are taken for the
centroids, and the triangle inequality turns their differences into lower bounds: a centroid whose bound lies beyond
one known distance can't be the nearest. Only the centroids that are left get their exact distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_table, stored

DIMENSIONS = 64
GRID = 64
CLUSTERS = 16
ROUNDS = 3
PIVOTS = 8
SEED = 1
# Vectors with entries beyond this size are left out: their squared distances might not fit a long integer.
LARGEST = float(1 << 20)


def on_grid(vectors: DataFrame, vector: str, dimensions: int = DIMENSIONS) -> DataFrame:
    """The rows whose vector has ``dimensions`` finite entries, with ``_x``, the entries as integers in steps of 1 / ``GRID``."""
    entries = F.col(vector).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False))) & (F.size(vector) == dimensions)
    return vectors.where(usable).withColumn("_x", F.transform(entries, lambda c: F.floor(c * GRID).cast("long")))


def starts(rows: DataFrame, key: str, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors of the ``clusters`` rows with the smallest SHA-256 of ``seed:key``, in this order; fewer if there are fewer."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = rows.select("_x", order.alias("order")).orderBy(F.asc_nulls_last("order"), "_x").limit(clusters).collect()
    return np.array([row["_x"] for row in first], np.int64)


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``x`` to all ``points``, whose squares are exact integers."""
    return np.sqrt(np.stack([((x - point) ** 2).sum(axis=1) for point in points], axis=1))


def spread_pivots(points: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` of ``points`` that lie far apart: each next one is the farthest from those before."""
    chosen = [0]
    while len(chosen) < min(n, len(points)):
        near = distances(points, points[chosen]).min(axis=1)
        if near.max() == 0:
            break
        chosen.append(int(near.argmax()))
    return points[chosen]


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid (the smallest of equally near ones), its squared distance, and the distances computed."""
    bounds = np.zeros((len(x), len(centroids)))
    for pivot, centroid_distances in enumerate(distances(centroids, pivots).T):
        np.maximum(bounds, np.abs(to_pivots[:, pivot, None] - centroid_distances), out=bounds)
    guess = bounds.argmin(axis=1)
    guessed = ((x - centroids[guess]) ** 2).sum(axis=1)
    # Roots are rounded, so a bound must be clearly beyond the known distance to rule a centroid out.
    left = bounds * (1 - 1e-9) - 1e-6 <= np.sqrt(guessed)[:, None]
    best, number, computed = guessed.copy(), guess.copy(), len(x)
    for centroid in range(len(centroids)):
        rows = np.flatnonzero(left[:, centroid] & (guess != centroid))
        exact = ((x[rows] - centroids[centroid]) ** 2).sum(axis=1)
        computed += len(rows)
        better = (exact < best[rows]) | ((exact == best[rows]) & (centroid < number[rows]))
        best[rows[better]], number[rows[better]] = exact[better], centroid
    return number, best, computed


def pivot_table(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``rows`` with ``_to_pivots``, stored for all rounds."""

    @F.pandas_udf("array<double>")
    def measure(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(distances(np.stack(vectors.to_numpy()), pivots)) if len(vectors) else [], dtype=object)

    return stored(rows.withColumn("_to_pivots", measure("_x")), "pivot-table")


def moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Centroids after one round: the exact floor of each cluster's mean; a centroid without vectors stays."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if len(batch):
                x = np.stack(batch["_x"].to_numpy())
                number, _, _ = nearest(x, np.stack(batch["_to_pivots"].to_numpy()), centroids, pivots)
                count += np.bincount(number, minlength=len(centroids))
                np.add.at(total, number, x)
        yield pd.DataFrame({"cluster": range(len(count)), "sums": list(np.column_stack([count, total]))})

    parts = table.select("_x", "_to_pivots").mapInPandas(sums, "cluster int, sums array<long>")
    totals = parts.select("cluster", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(F.sum("part").alias("sum"))
    result = np.column_stack([np.ones(len(centroids), np.int64), centroids])
    found = {(row["cluster"], row["at"]): row["sum"] for row in totals.collect()}  # clusters x (dimensions + 1) numbers
    for cluster in range(len(result)):
        if found.get((cluster, 0)):
            result[cluster] = [found[cluster, at] for at in range(result.shape[1])]
    return result[:, 1:] // result[:, :1]


def cluster(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS,
            n_pivots: int = PIVOTS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """The usable rows of ``vectors`` with ``cluster`` and ``distance`` (squared, on the grid), and the final centroids.

    Vectors are put on a grid of integers, see :func:`on_grid` for those left out. Ties go to the smaller centroid
    number. Repeated rows are all kept and count each; rows without a key are never preferred as starts. Tables without
    usable vectors give an empty result. Columns named ``cluster`` and ``distance`` are replaced.
    """
    rows = on_grid(vectors.drop("cluster", "distance"), vector)
    centroids = starts(rows, key, clusters, seed)
    if not len(centroids):
        return rows.drop("_x").select("*", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    pivots = spread_pivots(centroids, n_pivots)
    table = pivot_table(rows, pivots)
    for _ in range(rounds):
        centroids = moved(table, centroids, pivots)

    @F.pandas_udf("struct<cluster: int, distance: long>")
    def assign(x: pd.Series, to_pivots: pd.Series) -> pd.DataFrame:
        if not len(x):
            return pd.DataFrame({"cluster": [], "distance": []})
        number, distance, _ = nearest(np.stack(x.to_numpy()), np.stack(to_pivots.to_numpy()), centroids, pivots)
        return pd.DataFrame({"cluster": number.astype(np.int32), "distance": distance})

    assigned = table.withColumn("_nearest", assign("_x", "_to_pivots")).drop("_x", "_to_pivots")
    return assigned.select(*[c for c in assigned.columns if c != "_nearest"], "_nearest.*"), centroids


def run_embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding with its cluster, the sums of squared distances, and a checksum of the cluster's centroid."""
    assigned, centroids = cluster(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    assigned = stored(assigned.select("vec_id", "cluster", "distance"), "embedding-clusters")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    checksums = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    rows = [(number, inertia.get(number, 0), sum(inertia.values()), checksum) for number, checksum in enumerate(checksums)]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
