"""Removal of long byte strings that occur more than once in a corpus, by suffix arrays over shards.

Texts are first cut into cells: runs of places whose strings have the same landmark, the smallest hash in the string,
at nearly the same distance. Equal strings lie in cells with an equal core, so only cells that share their core with
another one can hold a repeat. Where all such cells are equal, all of their strings repeat. The others are laid end to
end in shards, one suffix array each, and neighbours with a long common prefix are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.suffix_array import RollingHash, repeated
from panelcast.llm.tables import join_counted, read_table, stored

LENGTH = 400
GRAM = 32
# Distances to the landmark that share a cell, at first and for cores that too many different cells share.
WIDTHS = (185, 16, 1)
CROWDED = 500
SHARD_BYTES = 1 << 19
SEPARATOR = b"\xff"  # never part of UTF-8


def landmark_distances(hashes: RollingHash, n: int, length: int) -> np.ndarray:
    """Distance from each place to the smallest hash of ``GRAM`` bytes within its ``length`` bytes, the first if equal."""
    window = length - GRAM + 1
    places = np.arange(n - GRAM + 1)
    found = []
    for at in range(0, n - length + 1, 1 << 20):
        part = places[at : at + (1 << 20) + window - 1]
        keys = hashes.of(part, part + GRAM) >> np.uint64(22) << np.uint64(22) | (part - at).astype(np.uint64)
        keys = np.concatenate([keys, np.full(-len(part) % window, ~np.uint64(0))]).reshape(-1, window)
        ahead = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(keys, axis=1).ravel()
        n_part = len(part) - window + 1
        least = np.minimum(ahead[:n_part], behind[window - 1 : window - 1 + n_part])
        found.append((least & np.uint64((1 << 22) - 1)).astype(np.int64) - np.arange(n_part))
    return np.concatenate(found)


def cut_cells(hashes: RollingHash, distances: np.ndarray, width: int, length: int) -> dict[str, np.ndarray]:
    """Cells of consecutive places: hash of the core, hash of all bytes, first and last place, distance of the first."""
    places = np.arange(len(distances))
    bins = distances // width
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(bins) != 0) | (np.diff(distances + places) != 0)]))
    ends = np.concatenate([starts[1:], [len(distances)]]) - 1
    landmark, far = starts + distances[starts], np.minimum((bins[starts] + 1) * width, length - GRAM + 1) - 1
    core = hashes.of(landmark - bins[starts] * width, landmark - far + length)
    whole = hashes.of(starts, ends + length) * np.uint64(3) + distances[starts].astype(np.uint64)
    return {
        "core": core.view(np.int64), "whole": whole.view(np.int64),
        "first": starts, "last": ends, "distance": distances[starts],
    }


def find_cells(texts: DataFrame, length: int) -> DataFrame:
    """Cells of all texts (row, text) of at least ``length`` bytes."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                cells = []
                for row, text in zip(batch["row"][at : at + 500], batch["text"][at : at + 500], strict=True):
                    data = np.frombuffer(text.encode(), np.uint8)
                    if len(data) >= length:
                        hashes = RollingHash(data)
                        found = cut_cells(hashes, landmark_distances(hashes, len(data), length), WIDTHS[0], length)
                        cells.append({"row": np.full(len(found["core"]), row), **found})
                if cells:
                    yield pd.DataFrame({name: np.concatenate([cell[name] for cell in cells]) for name in cells[0]})

    return texts.mapInPandas(cut, "row long, core long, whole long, first int, last int, distance int")


def refine(pieces: DataFrame, width: int, length: int) -> DataFrame:
    """``pieces`` cut into narrower cells, which have longer cores."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for piece in batch.itertuples():
                data = np.frombuffer(piece.data, np.uint8)
                distances = piece.distance - np.arange(len(data) - length + 1)
                cells = cut_cells(RollingHash(data), distances, width, length)
                for core, first, last, distance in zip(*(cells[c] for c in ("core", "first", "last", "distance")), strict=True):
                    part = piece.data[first : last + length]
                    rows.append((core, piece.cell, piece.at + first, distance, piece.n, part))
            yield pd.DataFrame(rows, columns=["core", "cell", "at", "distance", "n", "data"])

    finer = stored(pieces.mapInPandas(cut, pieces.schema), "finer-cells")
    shared = finer.groupBy("core").agg(F.sum("n").alias("total")).where("total > 1").select("core")
    return finer.join(shared, "core")


def search_shards(pieces: DataFrame, length: int) -> DataFrame:
    """Runs of repeated strings in ``pieces``: (cell, first, last), places relative to the cell.

    Pieces with the same core are in the same shard. A piece that stands for several cells repeats as a whole.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []

        def finish(shard: pd.DataFrame) -> pd.DataFrame:
            sizes = shard["data"].map(len).to_numpy()
            found = repeated(np.frombuffer(SEPARATOR.join(shard["data"]), np.uint8), length)
            starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
            left = np.repeat(starts + sizes, sizes + 1)[:-1] - np.arange(len(found))
            found &= left >= length  # strings that reach beyond their piece don't count
            for start, size in zip(starts[shard["n"] > 1], sizes[shard["n"] > 1], strict=True):
                found[start : start + size - length + 1] = True
            edges = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
            first, last = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0) - 1
            piece = np.searchsorted(starts, first, side="right") - 1
            offset = shard["at"].to_numpy()[piece] - starts[piece]
            return pd.DataFrame({"cell": shard["cell"].to_numpy()[piece], "first": first + offset, "last": last + offset})

        for batch in batches:
            waiting.append(batch)
            rows = pd.concat(waiting)
            size = rows["data"].map(len).cumsum().to_numpy()
            cores = rows["core"].to_numpy()
            changes = np.flatnonzero(cores[1:] != cores[:-1]) + 1  # a core's pieces may go on in the next batch
            done = 0
            for change in changes:
                if size[change - 1] - (size[done - 1] if done else 0) >= SHARD_BYTES:
                    yield finish(rows[done:change])
                    done = change
            waiting = [rows[done:]]
        if waiting and len(waiting[0]):
            yield finish(waiting[0])

    sorted_pieces = pieces.repartition("core").sortWithinPartitions("core")
    return sorted_pieces.mapInPandas(search, "cell long, first int, last int")


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges of ``texts`` (row, text) covered by a ``length``-byte string that repeats: row, spans (start, stop).

    Texts without such a string have no row. Ranges may overlap.
    """
    cells = stored(find_cells(texts, length), "cells")
    groups = cells.groupBy("core").agg(
        F.count("*").alias("n"), F.min("whole").alias("least"), F.max("whole").alias("most")
    )
    groups = stored(groups.where("n > 1").select("core", "n", (F.col("least") != F.col("most")).alias("mixed")), "cores")
    shared = join_counted(cells, groups, "core").withColumn("cell", F.xxhash64("core", "whole"))
    shared = stored(shared.drop("whole", "n"), "shared-cells")

    kinds = shared.where("mixed").groupBy("cell").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "first", "last", "distance", "core")).alias("one")
    )
    wanted = kinds.groupBy("one.row").agg(F.collect_list(F.struct("cell", "n", "one")).alias("cells"))
    found = texts.join(wanted, "row").select(F.col("text").cast("binary").alias("data"), F.explode("cells").alias("c"))
    pieces = found.select(
        "c.one.core", "c.cell", F.lit(0).alias("at"), "c.one.distance", "c.n",
        F.substring("data", F.col("c.one.first") + 1, F.col("c.one.last") - F.col("c.one.first") + length).alias("data"),
    )
    pieces = stored(pieces, "pieces")
    ready = None
    for width in WIDTHS[1:]:
        crowded = pieces.groupBy("core").count().where(F.col("count") > CROWDED).select("core")
        calm = pieces.join(crowded, "core", "left_anti")
        ready = calm if ready is None else ready.union(calm)
        pieces = stored(refine(pieces.join(crowded, "core"), width, length), "pieces")
    # Cells of one place are single strings: those left have an equal one.
    single = pieces.select("cell", F.col("at").alias("first"), F.col("at").alias("last"))
    # One row per cell with all of its runs, which are fewer than it has places.
    runs = search_shards(ready, length).union(single).groupBy("cell").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    runs = stored(runs.join(kinds.select("cell", "n"), "cell"), "runs")

    def span(first: Column, last: Column) -> Column:
        return F.struct((F.col("first") + first).alias("start"), (F.col("first") + last + length).alias("stop"))

    partly = join_counted(shared.where("mixed"), runs, "cell").select("row", F.transform("runs", lambda run: span(run["first"], run["last"])).alias("spans"))
    whole = shared.where("not mixed").select("row", F.array(span(F.lit(0), F.col("last") - F.col("first"))).alias("spans"))
    return partly.union(whole).groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept`` (the bytes left of the text), ``n_bytes``, ``n_removed`` and ``n_spans``, replacing columns of these names.

    Every byte goes that lies in a ``length``-byte string of the UTF-8 texts which also starts elsewhere, in the same
    text or another; each text is judged as it was. Null and short texts lose nothing. ``doc_id`` tells rows apart;
    rows that repeat it with the same text are copies, and rows without one are told apart by their text.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    row = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    spans = repeated_spans(docs.select(row.alias("row"), "text").where(F.octet_length("text") >= length), length)
    spans = spans.withColumnRenamed("spans", "_spans")

    @F.pandas_udf("struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long>")
    def cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(texts, starts, stops, strict=True):
            data = np.frombuffer((text or "").encode(), np.uint8)
            if first is None or not len(first):
                rows.append((data.tobytes(), len(data), 0, 0))
                continue
            cover = np.zeros(len(data) + 1, np.int64)
            np.add.at(cover, first, 1)
            np.add.at(cover, last, -1)
            gone = np.cumsum(cover[:-1]) > 0
            n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), n_spans))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = docs.withColumn("_row", row).join(spans.withColumnRenamed("row", "_row"), "_row", "left")
    result = joined.withColumn("_cut", cut("text", F.col("_spans.start"), F.col("_spans.stop")))
    return result.select(*docs.columns, "_cut.*")


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without passages of 400 bytes or more that repeat."""
    left = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
