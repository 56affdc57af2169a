"""Shard assignment by jump consistent hashing: no ring table, and appended shards take only their own share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import numbered, read_table


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard in ``[0, shards)`` of each 64-bit key (Lamping and Veach's jump consistent hash).

    A key's shard jumps forward through ever larger shard counts; its place is the last one below ``shards``.
    With one more shard, a key either stays or moves to the new shard.
    """
    state = keys.astype(np.uint64)
    place, jump = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        place[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((place[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return place


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Shard, slot and shard after growth of every row of ``docs`` (the key column and ``text``).

    The key and the shard count alone decide ``shard``; ``grown_shard`` is the place with one more shard. Null
    keys share one shard, and so do repeated keys. ``slot`` numbers the rows of a shard from 0 without gaps: rows
    are counted per written partition first, so no task ever holds a whole shard. ``size`` is the UTF-8 length
    of the text (null: 0) plus 8.
    """

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        now, grown = (jump_hash(keys.to_numpy(np.int64), n) for n in (shards, shards + 1))
        return pd.Series(list(np.stack([now, grown], axis=1).astype(np.int32)))

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    placed = docs.select(
        F.col(key),
        (F.length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        places(F.xxhash64(key)).alias("place"),
    )
    placed = placed.select("*", F.col("place")[0].alias("shard"), F.col("place")[1].alias("grown_shard")).drop("place")
    return numbered(placed, "shard", "slot")


def run_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards by their id, with the place each would have among 25."""
    docs = assign_shards(read_table(spark, folder, "documents"), 24)
    return docs.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
