"""Near-duplicate texts by improved consistent weighted sampling over TF-IDF shingles.

A text is the set of its five-word shingles, repeats told apart, each weighted by how rare it is in the corpus. Equal
samples of two texts are as likely as their weighted Jaccard similarity is high; texts that agree in a band of samples
share a bucket. In each bucket, all texts are compared with a well-connected one, which links most copies. Wherever texts
are still apart after that, every pair of them is compared, block by block. Buckets too crowded for this, as around a passage
that a great many texts quote, are first dealt anew by the texts' rarest shingles, of which similar texts always share one.
Only pairs of true similarity count as links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.shingles import mixed, shingle_hashes
from panelcast.llm.tables import read_table, stored

BANDS, ROWS = 12, 3
# Texts in a block; a task compares two blocks at a time.
BLOCK = 256
# Buckets with more texts than this are dealt anew by rare shingles: each text is sent once per block of its bucket.
CROWDED = 1 << 14
# Document frequencies are counted in so many hash cells: a table of fixed size that resolves frequent shingles.
CELLS = 1 << 18
CELL_BLOCKS = 64
# How much rarity counts beside presence. Small, so that a few edits don't outweigh what copies share.
IDF_SHARE = 1 / 16

_random = np.random.default_rng(42)
_POOL_BITS = 13
_POOL = 1 << _POOL_BITS
_R = _random.gamma(2, 1, _POOL).astype(np.float32)
_LOG_C = np.log(_random.gamma(2, 1, _POOL)).astype(np.float32)
_BETA = _random.random(_POOL).astype(np.float32)
_FACTORS = _random.integers(1 << 62, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def elements(hashes: np.ndarray) -> np.ndarray:
    """32-bit elements of a text's shingles: the cell in the low bits, the n-th repeat told apart in the high ones."""
    hashes = np.sort(hashes)
    again = hashes[1:] == hashes[:-1]
    high = hashes
    if again.any():
        places = np.arange(len(hashes))
        firsts = np.maximum.accumulate(np.where(np.concatenate([[False], again]), 0, places))
        high = mixed(hashes + (places - firsts).astype(np.uint64))
    return (high >> np.uint64(32) & np.uint64(0xFFFFFFFF - (CELLS - 1)) | hashes & np.uint64(CELLS - 1)).astype(np.uint32)


def cell_weights(docs: DataFrame) -> np.ndarray:
    """Weight of the shingles in each cell, from the share of all texts that have a shingle there."""
    size = CELLS // CELL_BLOCKS

    def rows(counts: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"block": range(CELL_BLOCKS), "counts": list(counts.reshape(CELL_BLOCKS, size))})

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for hashes in shingle_hashes(batch["text"]):
                counts[np.unique(hashes & np.uint64(CELLS - 1)).astype(np.int64)] += 1
        yield rows(counts)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"], batch["counts"], strict=True):
                sums[block] = sums.get(block, 0) + counts
        if sums:
            yield pd.DataFrame({"block": list(sums), "counts": list(sums.values())})

    schema = "block int, counts array<long>"
    texts = docs.select("text").where("text is not null")
    total = texts.count()
    sums = texts.mapInPandas(tally, schema).repartition(CELL_BLOCKS, "block").mapInPandas(add, schema).toPandas()
    counts = np.concatenate([np.zeros(0), *sums.sort_values("block")["counts"]]) if len(sums) else np.zeros(CELLS)
    return (1 + IDF_SHARE * np.log(max(total, 1) / np.maximum(counts, 1))).astype(np.float32)


def band_keys(items: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One key per band of samples: each sample is an element and its quantised weight (Ioffe's scheme)."""
    hashes, logs = mixed(items.astype(np.uint64)), np.log(weights[items & np.uint32(CELLS - 1)])
    least = np.full(len(_FACTORS), np.inf, np.float32)
    samples = np.zeros(len(_FACTORS), np.uint64)
    rows = np.arange(len(_FACTORS))
    for at in range(0, len(items), 512):
        part = hashes[at : at + 512]
        draw = ((_FACTORS[:, None] * part) >> np.uint64(64 - _POOL_BITS)).view(np.int64)
        r, beta = _R.take(draw), _BETA.take(draw)
        level = np.floor(logs[at : at + 512] / r + beta)
        order = _LOG_C.take(draw) - r * (level - beta + 1)
        best = order.argmin(axis=1)
        found = order[rows, best]
        better = found < least
        keys = mixed(part[best] + level[rows, best].astype(np.int64).astype(np.uint64))
        samples[better], least[better] = keys[better], found[better]
    bands = samples.reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mixed(keys * np.uint64(3) + bands[:, i])
    return keys.view(np.int64)


def weighted_jaccard(a: bytes, b: bytes, weights: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts' elements."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    mask = np.uint32(CELLS - 1)
    shared = weights[np.intersect1d(x, y, assume_unique=True) & mask].sum()
    return float(shared / (weights[x & mask].sum() + weights[y & mask].sum() - shared))


def similar_pairs(one: list[bytes], other: list[bytes], weights: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``one`` and ``other`` of all pairs whose weighted Jaccard similarity is ``least`` or more."""
    sides = []
    for texts in (one, other):
        parts = [np.frombuffer(text, np.uint32) for text in texts]
        sides.append((np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(part) for part in parts])))
    common = np.intersect1d(sides[0][0], sides[1][0])
    cells = weights[common & np.uint32(CELLS - 1)]
    totals, places = [], []
    for (items, owners), texts in zip(sides, (one, other), strict=True):
        totals.append(np.bincount(owners, weights[items & np.uint32(CELLS - 1)], len(texts)))
        known = np.isin(items, common)
        columns = np.searchsorted(common, items[known])
        order = np.argsort(columns, kind="stable")
        places.append((columns[order], owners[known][order]))
    shared = np.zeros((len(one), len(other)))
    for at in range(0, len(common), 4096):
        width = min(4096, len(common) - at)
        has = []
        for (columns, owners), texts in zip(places, (one, other), strict=True):
            part = slice(*np.searchsorted(columns, [at, at + width]))
            has.append(np.zeros((len(texts), width), np.float32))
            has[-1][owners[part], columns[part] - at] = 1
        shared += (has[0] * cells[at : at + width]) @ has[1].T
    ratio = shared / (totals[0][:, None] + totals[1] - shared)
    # Sums in another order differ in the last digits, so close cases are decided one by one.
    for i, j in np.argwhere(np.abs(ratio - least) < 1e-4):
        ratio[i, j] = least if weighted_jaccard(one[i], other[j], weights) >= least else 0
    return np.nonzero(ratio >= least)


def rarest(items: np.ndarray, weights: np.ndarray, least: float) -> np.ndarray:
    """The elements, rarest first, before which a text must share one with every text of similarity ``least`` or more.

    Similar texts share at least ``least`` of each one's weight, so the first shared element comes before less than
    that is left.
    """
    cells = weights[items & np.uint32(CELLS - 1)].astype(np.float64)
    order = np.lexsort((items, -cells))
    left = np.cumsum(cells[order][::-1])[::-1]
    return items[order][left >= least * cells.sum() - 1e-6].astype(np.int64)


def block_pairs(members: DataFrame) -> DataFrame:
    """``members`` (bucket, node, part) once per pair of blocks (low, high) to compare; ``block`` is the row's own one.

    Together, the pairs of blocks hold every pair of texts in a bucket that are in different parts. Texts of the
    largest part have blocks of their own, which are not compared with each other.
    """
    sizes = members.groupBy("bucket", "part").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("bucket").agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    blocks = sizes.select(
        "bucket",
        F.col("main.part").alias("main"),
        F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("others"),
        F.ceil(F.col("main.n") / BLOCK).alias("mains"),
    )
    in_main, drawn = F.col("part") == F.col("main"), F.xxhash64("node")
    own = F.when(in_main, F.col("others") + F.pmod(drawn, "mains")).otherwise(F.pmod(drawn, "others"))
    last = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    dealt = members.join(blocks, "bucket").withColumn("block", own).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return dealt.select(*members.columns, "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))


def components(links: DataFrame) -> DataFrame:
    """(node, part) of every node in ``links`` (a, b): the smallest node that a path of links leads to."""
    both = stored(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("part")).withColumnRenamed("a", "node"), "parts")
    while True:
        nearby = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("part").alias("near"))
        nearby = labels.join(nearby, labels.node == nearby.a).select("node", "part", F.least("part", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("part").alias("beyond"))
        moved = stored(nearby.join(jump, "next").select("node", F.least("next", "beyond").alias("part"), F.col("part").alias("old")), "parts")
        labels = moved.select("node", "part")
        if moved.where("part != old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Class of every row of ``docs`` (doc_id, text): (doc_id, class_id, class_size).

    ``class_id`` is the smallest doc_id among texts that links of weighted Jaccard similarity ``least`` or more
    connect. Equal texts are always together. Null and empty texts are classes of their own, as are rows with a
    null doc_id and no equal or similar text. Texts under five words are compared as a whole.
    """
    weights = cell_weights(docs)

    @F.pandas_udf("struct<items: binary, bands: array<long>>")
    def signature(texts: pd.Series) -> pd.DataFrame:
        items = [elements(hashes) for hashes in shingle_hashes(texts)]
        bands = [band_keys(x, weights) if len(x) else np.zeros(0, np.int64) for x in items]
        return pd.DataFrame({"items": [x.tobytes() for x in items], "bands": bands})

    @F.pandas_udf("double")
    def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([weighted_jaccard(x, y, weights) for x, y in zip(a, b, strict=True)], dtype=float)

    @F.pandas_udf("array<long>")
    def rare(items: pd.Series) -> pd.Series:
        return items.map(lambda x: rarest(np.frombuffer(x, np.uint32), weights, least))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        one, other = rows[rows["block"] == rows["low"]], rows[rows["block"] == rows["high"]]
        if one.empty or other.empty:
            return pd.DataFrame({"a": [], "b": []})
        i, j = similar_pairs(list(one["items"]), list(other["items"]), weights, least)
        links = pd.DataFrame({"a": one["part"].to_numpy()[i], "b": other["part"].to_numpy()[j]})
        return links[links["a"] != links["b"]].drop_duplicates()

    own = F.when(F.length("text") > 0, F.unhex(F.sha2("text", 256)))
    texts = stored(docs.select("doc_id", own.alias("node"), signature("text").alias("s")).select("doc_id", "node", "s.*"), "signatures")
    bands = texts.where("node is not null").groupBy("node").agg(F.first("bands").alias("bands"))
    members = bands.select("node", F.posexplode("bands").alias("band", "key")).select("node", F.xxhash64("band", "key").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    ranks = members.groupBy("node").agg(F.sum("size").alias("degree"))
    items = stored(texts.select("node", "items").join(ranks, "node", "left_semi").dropDuplicates(["node"]), "items")

    hubs = members.join(ranks, "node").groupBy("bucket").agg(F.max(F.struct("degree", "node"))["node"].alias("hub"))
    members = stored(members.join(hubs, "bucket").where("node != hub").select("bucket", "node", "hub"), "hubs")
    pairs = members.select("node", "hub").distinct()
    compared = pairs.join(items.toDF("node", "x"), "node").join(items.toDF("hub", "y"), "hub")
    parts = components(compared.where(similarity("x", "y") >= least).select(F.col("node").alias("a"), F.col("hub").alias("b")))

    # A hub has been compared with its whole bucket; among the other texts, only those of different parts can still gain a link.
    members = members.join(parts, "node", "left").select("bucket", "node", F.coalesce("part", "node").alias("part"))
    apart = members.groupBy("bucket").agg(F.min("part").alias("first"), F.max("part").alias("last"), F.count("*").alias("size"))
    members = stored(members.join(apart.where("first != last").select("bucket", "size"), "bucket"), "open-buckets")
    crowded = members.where(F.col("size") > CROWDED).select("node", "part").distinct().join(items, "node")
    dealt = crowded.select(F.explode(rare("items")).alias("bucket"), "node", "part")
    members = stored(members.where(F.col("size") <= CROWDED).select("bucket", "node", "part").union(dealt), "groups")
    # The number of tasks is fixed: the rows are few, but each takes long.
    tasks, keys = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["bucket", "low", "high"]
    blocks = block_pairs(members).join(items, "node").repartition(tasks, *keys).groupBy(*keys)
    joined = components(blocks.applyInPandas(compare, "a binary, b binary")).toDF("part", "joined")

    classed = texts.select("doc_id", "node").join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    classed = classed.join(joined, "part", "left").select("doc_id", F.coalesce("joined", "part").alias("part"), "node")
    classes = classed.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return classed.join(classes, "part", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near duplicates, that with the smallest doc_id; null comes last.

    Rows are told apart by a number of their own (``_row``), so a doc_id may be null or occur several times.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    classes = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = rows.select("_row", "doc_id").join(classes, "_row").groupBy("class_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def run_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
