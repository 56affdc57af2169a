"""Approximate nearest neighbours with a permutation index.

Every vector is represented by the order in which it sees a few pivots, nearest first. An inverted file per pivot
lists the vectors that count it among their nearest. A query reads the files of its own nearest pivots, ranks what it
finds there by the footrule distance between the two orders, and compares the best by their true cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_table, stored

PIVOTS = 64
PROBES = 10
# The share of each file, nearest orders first, that is compared by cosine.
RERANKED = 0.5
# Rows of one file, and queries to it, that one task compares at a time.
FILE_ROWS, FILE_QUERIES = 16_384, 2_048


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of the vectors that have a direction: no null or non-finite parts, not zero."""
    as_double = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return as_double.where(~bad & F.exists("embedding", lambda x: x != 0))


def choose_pivots(vectors: DataFrame, most: int = PIVOTS) -> np.ndarray:
    """Unit vectors of up to ``most`` different rows, one for every four rows in small tables.

    The rows are a sample by a hash of the id, read from at most ``8 * most`` rows.
    """
    wanted = max(1, min(most, vectors.count() // 4))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * most).toPandas()
    if sample.empty:
        return np.zeros((0, 0))
    width = sample["embedding"].map(len).mode()[0]
    rows = np.stack(sample["embedding"][sample["embedding"].map(len) == width])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    _, first = np.unique(rows.round(6), axis=0, return_index=True)
    return rows[np.sort(first)[:wanted]]


def pivot_orders(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Pivot numbers of each row, nearest first; equally near pivots in their own order."""
    return np.argsort(-(rows @ pivots.T), axis=1, kind="stable")


def post(vectors: DataFrame, pivots: np.ndarray, probes: int = PROBES) -> DataFrame:
    """The inverted files: a row per vector and nearest pivot. Vectors of another width than the pivots have none."""

    @F.pandas_udf("array<int>")
    def nearest(batch: pd.Series) -> pd.Series:
        return pd.Series(list(pivot_orders(np.stack(batch), pivots)[:, :probes].astype(np.int32)))

    return vectors.where(F.size("embedding") == pivots.shape[1]).withColumn("file", F.explode(nearest("embedding")))


def cosines(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with the query; equal rows get equal values."""
    return (rows * query).sum(axis=1) / (np.sqrt((rows * rows).sum(axis=1)) * np.sqrt((query * query).sum()))


def search(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest other vectors found for each row of ``vectors`` (vec_id, embedding) that ``is_query`` holds for.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double precision; ties go to the smaller
    vec_id. Unusable vectors (see ``usable``) take no part, nor do those of another width than most. Large files and
    many queries are split into blocks, so no task grows with the table. In tables with fewer pivots than
    ``probes``, every row is found.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    points = choose_pivots(rows, pivots)
    if not len(points):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    posted = stored(post(rows.withColumn("is_query", is_query), points, probes), "pivot-files")
    sizes = posted.groupBy("file").agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries")).collect()

    def blocks(column: str, most: int) -> Column:
        return F.create_map(*[F.lit(x) for row in sizes for x in (row["file"], -(-row[column] // most) or 1)])[F.col("file")]

    n_rows, n_queries = blocks("n", FILE_ROWS), blocks("queries", FILE_QUERIES)
    own = F.xxhash64("vec_id")
    files = posted.select(
        "file", F.pmod(own, n_rows).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), n_queries - 1)).alias("query_part"), "vec_id", "embedding"
    )
    queries = posted.where("is_query").select(
        "file", F.explode(F.sequence(F.lit(0), n_rows - 1)).alias("part"), F.pmod(own, n_queries).cast("int").alias("query_part"), "vec_id", "embedding"
    )

    def compare(asked: pd.DataFrame, file: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(file):
            ids, data = file["vec_id"].to_numpy(), np.stack(file["embedding"])
            places = np.argsort(pivot_orders(data, points), axis=1).astype(np.int16)
            asked_data = np.stack(asked["embedding"])
            asked_places = np.argsort(pivot_orders(asked_data, points), axis=1).astype(np.int16)
            kept = min(len(ids), max(k + 1, int(len(ids) * RERANKED)))
            for query, vector, order in zip(asked["vec_id"], asked_data, asked_places, strict=True):
                footrule = np.abs(places - order).sum(axis=1, dtype=np.int32)
                near = np.flatnonzero(footrule <= np.partition(footrule, kept - 1)[kept - 1])
                near = near[ids[near] != query]
                scores = cosines(data[near], vector)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["file", "part", "query_part"]
    found = queries.groupBy(keys).cogroup(files.groupBy(keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit"))
    return ranked.select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.far")).alias("score")
    )


def run_embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
