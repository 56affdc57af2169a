"""Regression forests over numeric inputs and one indicator per hotel, grown one level of all trees at a time.

A learner that is given a column per hotel does work for every hotel at every row. Here a row adds only to its own hotel:
the rows of a hotel stay in one block, so the block alone finds the best indicator split of each node. Numeric inputs are
cut into bins, whose counts and sums of all blocks are added up before the best split is chosen. Inputs that share few joint
values, such as all that follow from the date, are counted in one pass. The driver keeps only the trees.

Targets are counted in whole steps of their range / 2^24, so sums are exact, and a fixed seed gives the same trees however
the rows arrive.
"""

from __future__ import annotations

import pickle
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Functions travel to Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 500_000
CACHED_ROWS = 16_384
JOINT_VALUES = 4_096
PROBED_ROWS = 50_000
LOOKED_UP = 1 << 24
STEPS = 1 << 24
# A row adds its count and its target in one number: the target's sum in the low bits, the count above them. Neither can
# run over while fewer than 2^20 draws are added up.
COUNT = 44
SUMMED_ROWS = 900_000
NEVER = 1 << 40
# How often a row is drawn into a tree: Poisson with mean 1, looked up by 16 random bits.
_TIMES = np.arange(12)
_CHANCE = np.exp(-1) / np.cumprod(np.maximum(_TIMES, 1))
DRAWN = np.searchsorted(np.cumsum(_CHANCE), (np.arange(65536) + 0.5) / 65536).astype(np.uint8)
# The least bits with which a row is drawn once, twice, and so on.
AT_LEAST = [np.uint16(np.argmax(times <= DRAWN)) for times in range(1, int(DRAWN.max()) + 1)]


def _into_bins(columns: list[np.ndarray], cuts: list[np.ndarray]) -> np.ndarray:
    """Rows x inputs: how many of the input's cuts lie below the value."""
    return np.stack([np.searchsorted(c, x) for x, c in zip(columns, cuts, strict=True)], axis=1).astype(np.uint8)


def _children(node, level, feature, value, bins, hotels):
    """The nodes of the next level that rows in ``node`` move to. A node without a split sends all rows to the left."""
    level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
    inputs = bins.shape[1]
    f, v = feature[level_nodes], value[level_nodes]
    cell = np.minimum(f, inputs - 1).take(node)
    cell += np.arange(0, bins.size, inputs)
    right = bins.ravel().take(cell) > v.take(node)
    by_hotel = f == inputs
    if by_hotel.any():
        at = np.flatnonzero(by_hotel.take(node))
        right[at] = hotels(at) == v.take(node[at])
    return 2 * node + right


@dataclass
class Forest:
    """Complete binary trees: per inner node the input (their number: a hotel) and its bin or hotel, per leaf the mean."""

    inputs: list[Column]
    hotel: Column
    hotels: list
    cuts: list[np.ndarray]
    feature: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    leaves: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with ``prediction``, the mean of all trees."""
        cuts, feature, value, leaves = self.cuts, self.feature, self.value, self.leaves
        depth = leaves.shape[1].bit_length() - 1

        @F.pandas_udf("double")
        def predict(rows: pd.DataFrame) -> pd.Series:
            columns = [rows.iloc[:, i].to_numpy() for i in range(len(cuts) + 1)]
            bins, hotels, total = _into_bins(columns[:-1], cuts), columns[-1], np.zeros(len(rows))
            for tree in range(len(leaves)):
                node = np.zeros(len(rows), np.int64)
                for level in range(depth):
                    node = _children(node, level, feature[tree], value[tree], bins, hotels.take)
                total += leaves[tree].take(node)
            return pd.Series(total / len(leaves))

        columns = [x.alias(f"x{i}") for i, x in enumerate(self.inputs)]
        return df.withColumn("prediction", predict(F.struct(*columns, self.hotel.alias("hotel"))))

    @property
    def totalNumNodes(self) -> int:
        return int(len(self.feature) + 2 * (self.gain > 0).sum())

    @property
    def featureImportances(self) -> DenseVector:
        """Share of the squared error removed by each input, then by each of ``hotels``; every tree weighs the same."""
        places = {h: len(self.inputs) + i for i, h in enumerate(self.hotels)}
        out = np.zeros(len(self.inputs) + len(self.hotels))
        for feature, value, gain in zip(self.feature, self.value, self.gain, strict=True):
            used = np.flatnonzero(gain > 0)
            slots = [int(feature[i]) if feature[i] < len(self.inputs) else places[int(value[i])] for i in used]
            np.add.at(out, slots, gain[used] / max(gain.sum(), 1e-300))
        return DenseVector(out / (out.sum() or 1.0))


def _cuts(rows: DataFrame, names: list[str], max_bins: int) -> list[np.ndarray]:
    """Where each input is cut: between all values if they are few, else at exact quantiles."""
    shares = F.array(*[F.lit(i / max_bins) for i in range(1, max_bins)])
    stats = rows.agg(
        *[F.approx_count_distinct(c).alias(f"{c}_values") for c in names], *[F.max(c).alias(f"{c}_max") for c in names],
        *[F.percentile(c, shares).alias(c) for c in names],
    ).collect()[0]
    few = [c for c in names if stats[f"{c}_values"] <= 2 * max_bins]
    values = rows.agg(F.lit(0), *[F.collect_set(c).alias(c) for c in few]).collect()[0]
    out = []
    for c in names:
        exact = np.sort(values[c]) if c in few else ()
        if c in few and len(exact) <= max_bins:
            out.append((exact[1:] + exact[:-1]) / 2)
        else:
            out.append(np.unique([q for q in stats[c] if q < stats[f"{c}_max"]]))
    return out


def _numbered(keys: np.ndarray) -> np.ndarray:
    """Each key's place among the different keys in ascending order; keys that span a moderate range need no sorting."""
    if keys.max() >= LOOKED_UP:
        return np.unique(keys, return_inverse=True)[1]
    seen = np.zeros(keys.max() + 1, bool)
    seen[keys] = True
    return (np.cumsum(seen, dtype=np.int32) - 1).take(keys).astype(np.int64)


def _together(bins: np.ndarray) -> list[list[int]]:
    """Groups of inputs to be counted in one pass: first those that share few joint values, as inputs that follow from the
    date do, then pairs. Groups only save work; they never change a sum."""
    some = bins[:: -(-len(bins) // PROBED_ROWS)].astype(np.int64)
    left, first, code = list(range(bins.shape[1])), [], np.zeros(len(some), np.int64)
    while left:
        joint = {i: int(_numbered(code * 256 + some[:, i]).max()) + 1 for i in left}
        best = min(left, key=joint.get)
        if first and joint[best] > JOINT_VALUES:
            break
        code = _numbered(code * 256 + some[:, best])
        first.append(best)
        left.remove(best)
    return [group for group in (first, *(left[i : i + 2] for i in range(0, len(left), 2))) if group]


def _joint_codes(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's number among the different rows of ``columns``, and those different rows."""
    code = np.zeros(len(columns), np.int64)
    for column in columns.T:
        code = _numbered(code * 256 + column)
    at = np.zeros(code.max() + 1, np.int64)
    at[code] = np.arange(len(code))
    return code, columns[at]


def _pack(cuts, low, width):
    """One row per block: its rows' targets, hotels and groups of inputs. Which row is drawn how often goes by an order set by
    their content; they are stored by the first group, so that neighbours add to neighbouring sums."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        bins = _into_bins([rows[f"x{i}"].to_numpy() for i in range(len(cuts))], cuts)
        y = np.rint((rows["y"].to_numpy() - low) / width * STEPS).astype(np.int32) - STEPS // 2
        hotels = rows["hotel"].to_numpy()
        order = np.lexsort([*bins.T, y, hotels])
        groups = [(inputs, *_joint_codes(bins[order][:, inputs])) for inputs in _together(bins[order])]
        stored = np.argsort(groups[0][1], kind="stable") if groups else np.arange(len(y))
        ids, codes = np.unique(hotels[order][stored], return_inverse=True)
        groups = [(inputs, code[stored].astype(np.int32), values) for inputs, code, values in groups]
        data = pickle.dumps((stored.astype(np.int32), y[order][stored], codes.astype(np.int32), ids, groups))
        return pd.DataFrame([(int(rows["block"].iloc[0]), data)], columns=["block", "data"])

    return pack


class _Block:
    """The rows of one block: targets, and a code per row for the hotel and for each group of inputs."""

    def __init__(self, number: int, data: bytes, bins: int):
        self.number = number
        order, y, codes, self.ids, groups = pickle.loads(data)
        self.order = order.astype(np.int64)
        self.y = y.astype(np.int64)
        self.codes = [codes, *(code for _, code, _ in groups)]
        self.groups = [(inputs, values) for inputs, _, values in groups]
        # Per joint value, a one at the bin of each of its inputs: a product with it turns joint sums into those of bins.
        self.ones = [(values[:, :, None] == np.arange(bins)).reshape(len(values), -1).astype(np.float64) for _, values in self.groups]

    def drawn(self, tree: int, seed: int) -> np.ndarray:
        """How often one tree has drawn each row."""
        size = len(self.y)
        raw = np.random.SFC64([seed, tree, self.number]).random_raw(-(-size // 4)).astype("<u8")
        bits = raw.view("<u2")[:size]
        times = np.zeros(size, np.uint8)
        for least in AT_LEAST:
            times += bits >= least
        return times.take(self.order, mode="clip")

    def ways(self, level: int, feature, value, inputs: int) -> list[np.ndarray]:
        """Per hotel, and per joint value of each group: the nodes of ``level`` that its own splits leave open, one bit each,
        64 to a word. A row's node is the only one that its hotel and all its groups leave open."""
        words = -(-(2**level) // 64)
        place = {i: (g, j) for g, (members, _) in enumerate(self.groups, 1) for j, i in enumerate(members)}
        out = [np.full((words, n), _bits(0, min(2**level, 64))) for n in (len(self.ids), *(len(values) for _, values in self.groups))]
        for above in range(level):
            half = 2 ** (level - above - 1)
            for node in range(2**above):
                f, v = int(feature[2**above - 1 + node]), value[2**above - 1 + node]
                g, j = place[f] if f < inputs else (0, 0)
                right = self.groups[g - 1][1][:, j] > v if g else self.ids == v
                first = 2 * node * half
                for word in range(first // 64, (first + 2 * half - 1) // 64 + 1):
                    to_left, to_right = (_bits(start - 64 * word, half) for start in (first, first + half))
                    out[g][word] &= np.where(right, ~to_left, ~to_right)
        return out

    def tables(self, times, ways: list[np.ndarray], place: np.ndarray):
        """For the hotel and each group, the drawn rows' count and sum of targets per code and place. ``place`` belongs to a
        node. Worked out for as many rows at once as a processor's cache holds."""
        # A power of two as a float shows the number of its bit in the exponent; no bit means that another word has the node.
        at = np.zeros((len(ways[0]), 1023 + 64), np.int64)
        at[:, 1023 : 1023 + len(place)] = place.reshape(len(at), -1)
        width = int(place.max()) + 1
        sizes = [len(self.ids), *(len(values) for _, values in self.groups)]
        out = [np.zeros((2, size, width)) for size in sizes]
        for first in range(0, len(times), SUMMED_ROWS):
            added = [np.zeros(size * width, np.int64) for size in sizes]
            end = min(first + SUMMED_ROWS, len(times))
            for start in range(first, end, CACHED_ROWS):
                part = slice(start, min(start + CACHED_ROWS, end))
                rows = np.flatnonzero(times[part] != 0)
                weight = self.y[part].take(rows, mode="clip")
                weight += 1 << COUNT
                weight *= times[part].take(rows, mode="clip")
                codes = [code[part].take(rows, mode="clip").astype(np.int64) for code in self.codes]
                node = np.zeros(len(rows), np.int64)
                for word, places in enumerate(at):
                    left = ways[0][word].take(codes[0], mode="clip")
                    for way, code in zip(ways[1:], codes[1:], strict=True):
                        left &= way[word].take(code, mode="clip")
                    bit = left.astype(np.float64).view(np.int64)
                    bit >>= 52
                    bit &= 2047
                    node += places.take(bit, mode="clip")
                for table, code in zip(added, codes, strict=True):
                    code *= width
                    code += node
                    np.add.at(table, code, weight)
            for total, table in zip(out, added, strict=True):
                counts = (table + (1 << COUNT - 1)) >> COUNT
                total[0] += counts.reshape(total[0].shape)
                total[1] += (table - (counts << COUNT)).reshape(total[1].shape)
        return out


def _bits(start: int, count: int) -> np.int64:
    """A word with ones at ``count`` places from ``start``, as far as they lie in it."""
    ones = ((1 << count) - 1) << start if start >= 0 else ((1 << count) - 1) >> -start
    return np.uint64(ones & (1 << 64) - 1).astype(np.int64)


def _blocks(frames, bins: int):
    """{first tree of the task's share: its blocks}."""
    out: dict[int, list] = {}
    for frame in frames:
        for row in frame.itertuples():
            out.setdefault(row.share, []).append(_Block(row.block, row.data, bins))
    return out.items()


def _score(n, s, all_n, all_s, min_leaf):
    """Sum of squares that a split into (n, s) and the rest explains; -inf where a side has too few rows."""
    with np.errstate(divide="ignore", invalid="ignore"):
        score = s * s / n + (all_s - s) ** 2 / (all_n - n)
    return np.where((n >= min_leaf) & (all_n - n >= min_leaf), score, -np.inf)


def _add_up(level, trees, shares, seed, min_leaf, inputs, bins, feature, value, n, s, by_hotel=True):
    """Per tree, over the task's blocks: counts and sums of every open node's bins, and its best hotel."""

    def run(frames):
        for share, blocks in _blocks(frames, bins):
            for tree in range(share, trees, shares):
                opened = np.flatnonzero(n[tree] >= 2 * min_leaf)
                if not len(opened):
                    continue
                k = len(opened)
                # Rows in closed nodes add to one more place, which is left out.
                place = np.full(2**level, k)
                place[opened] = np.arange(k)
                all_n, all_s = n[tree][opened], s[tree][opened]
                totals = np.zeros((2, k, inputs, bins))
                best = np.zeros((4, k))
                best[0] = -np.inf
                for block in blocks:
                    ways = block.ways(level, feature[tree], value[tree], inputs)
                    own, *others = block.tables(block.drawn(tree, seed), ways, place)
                    for (members, _), ones, tables in zip(block.groups, block.ones, others, strict=True):
                        for total, table in zip(totals, tables, strict=True):
                            total[:, members] += (table[:, :k].T @ ones).reshape(k, len(members), bins)
                    if not by_hotel:
                        continue
                    own_n, own_s = (table[:, :k].T for table in own)
                    score = _score(own_n, own_s, all_n[:, None], all_s[:, None], min_leaf)
                    at = np.arange(k), score.argmax(axis=1)
                    found = np.stack([score[at], block.ids[at[1]], own_n[at], own_s[at]])
                    better = (found[0] > best[0]) | ((found[0] == best[0]) & (found[1] < best[1]))
                    best = np.where(better, found, best)
                arrays = totals[0].astype(np.int32), totals[1].astype(np.int64), best
                yield pd.DataFrame([(tree, *[a.tobytes() for a in arrays])], columns=["tree", "counts", "sums", "hotels"])

    return run


def _choose(min_leaf, inputs, bins, n, s):
    """Per tree, the best split of every open node, with the rows and targets that go to the right."""

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        tree = int(rows["tree"].iloc[0])
        opened = np.flatnonzero(n[tree] >= 2 * min_leaf)
        k = len(opened)
        all_n, all_s = n[tree][opened], s[tree][opened]
        counts = sum(np.frombuffer(x, np.int32).astype(np.float64) for x in rows["counts"]).reshape(k, inputs, bins)
        sums = sum(np.frombuffer(x, np.int64).astype(np.float64) for x in rows["sums"]).reshape(k, inputs, bins)
        left_n, left_s = (x.cumsum(axis=2)[:, :, :-1].reshape(k, -1) for x in (counts, sums))
        score = _score(left_n, left_s, all_n[:, None], all_s[:, None], min_leaf)
        at = np.arange(k), score.argmax(axis=1)
        found = np.stack([score[at], at[1] // (bins - 1), at[1] % (bins - 1), all_n - left_n[at], all_s - left_s[at]])
        hotels = np.stack([np.frombuffer(x).reshape(4, k) for x in rows["hotels"]])
        first = np.lexsort([hotels[:, 1], -hotels[:, 0]], axis=0)[0]
        best, hotel, own_n, own_s = hotels[first, :, np.arange(k)].T
        found = np.where(best > found[0], np.stack([best, np.full(k, inputs), hotel, own_n, own_s]), found)
        plain = all_s * all_s / all_n
        gain = found[0] - plain
        out = pd.DataFrame({"tree": tree, "node": opened, "gain": gain, "feature": found[1], "value": found[2], "n": found[3], "s": found[4]})
        return out[gain > 1e-10 * (plain + 1)]

    return choose


def _drawn_totals(trees, shares, seed, bins):
    def run(frames):
        for share, blocks in _blocks(frames, bins):
            for tree in range(share, trees, shares):
                n = s = 0.0
                for block in blocks:
                    times = block.drawn(tree, seed)
                    n, s = n + times.sum(dtype=np.int64), s + (block.y * times).sum()
                yield pd.DataFrame({"tree": [tree], "n": [n], "s": [s]})

    return run


def grow_forest(train: DataFrame, inputs: list[Column], hotel: Column | None = None, hotels: list | None = None,
                label: str = "occupancy_rate", trees: int = 400, min_leaf: int = 3, seed: int = 42, max_depth: int = 8,
                max_bins: int = 16) -> Forest:
    """Forest of ``trees`` trees, each on rows drawn with replacement, every input and hotel considered at each split.

    ``hotel`` is the numeric id whose indicators are inputs too, ``hotels`` their order among the importances.
    """
    by_hotel = hotel is not None
    spark, names = train.sparkSession, [f"x{i}" for i in range(len(inputs))]
    hotel = F.lit(0).cast("long") if hotel is None else hotel.cast("long")
    columns = [x.cast("double").alias(c) for x, c in zip(inputs, names, strict=True)]
    rows = train.where(F.col(label).isNotNull()).select(*columns, hotel.alias("hotel"), F.col(label).cast("double").alias("y"))
    size, low, high = rows.agg(F.count("y"), F.min("y"), F.max("y")).collect()[0]
    if not size:
        raise ValueError("no training rows")
    width = (high - low) or 1.0
    cuts = _cuts(rows, names, max_bins)
    blocks = -(-size // BLOCK_ROWS)
    # Few tasks share the rows of a tree, as each adds a table of sums; the trees are shared out between more of them.
    parts = max(min(blocks, 8), -(-blocks // 8))
    shares = min(trees, -(-4 * spark.sparkContext.defaultParallelism // parts))
    dealt_by = ["hotel"] if by_hotel else rows.columns
    stored = rows.withColumn("block", F.pmod(F.xxhash64(*dealt_by), F.lit(blocks)).cast("int")).groupBy("block").applyInPandas(
        _pack(cuts, low, width), "block int, data binary"
    ).persist()
    packed = stored.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    task = F.col("block") % parts * shares + F.col("share")
    packed = packed.repartitionByRange(parts * shares, task).persist()

    feature = np.zeros((trees, 2**max_depth - 1), np.int64)
    value, gain = np.full(feature.shape, NEVER), np.zeros(feature.shape)
    totals = packed.mapInPandas(_drawn_totals(trees, shares, seed, max_bins), "tree int, n double, s double")
    totals = totals.groupBy("tree").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).toPandas().sort_values("tree")
    stored.unpersist()
    n, s = (totals[[c]].to_numpy() for c in ("n", "s"))
    for level in range(max_depth):
        sums = packed.mapInPandas(
            _add_up(level, trees, shares, seed, min_leaf, len(inputs), max_bins, feature, value, n, s, by_hotel),
            "tree int, counts binary, sums binary, hotels binary",
        )
        found = sums.groupBy("tree").applyInPandas(
            _choose(min_leaf, len(inputs), max_bins, n, s),
            "tree int, node int, gain double, feature int, value long, n double, s double",
        ).toPandas()
        at = found["tree"].to_numpy(), found["node"].to_numpy()
        inner = at[0], at[1] + 2**level - 1
        feature[inner], value[inner], gain[inner] = found["feature"], found["value"], found["gain"]
        right_n, right_s = np.zeros_like(n), np.zeros_like(s)
        right_n[at], right_s[at] = found["n"], found["s"]
        n, s = (np.stack([all_ - right, right], axis=2).reshape(trees, -1) for all_, right in ((n, right_n), (s, right_s)))
    packed.unpersist()
    means = low + (s / np.maximum(n, 1) / STEPS + 0.5) * width
    return Forest(inputs, hotel, hotels or [], cuts, feature, value, gain, np.clip(means, low, high))
