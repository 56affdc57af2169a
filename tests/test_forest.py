"""Forests that take the hotel as inputs: their splits, their order of work, and many hotels."""

import os
import subprocess
import sys
import time

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from panelcast.operators import forest
from panelcast.operators.models import fit_forest, importances
from panelcast.operators.preprocess import Preprocessor


def made_up_rows(spark, hotels: int, days: int):
    """Occupancy made up from one input and one odd hotel."""
    rows = spark.range(hotels * days).select((F.col("id") % hotels + 1000).alias("hotel_id"), (F.col("id") * 7919 % 101).cast("double").alias("a"))
    return rows.withColumn("occupancy_rate", F.when(F.col("a") > 50, 60.0).otherwise(40.0) + F.when(F.col("hotel_id") == 1003, 25.0).otherwise(0.0))


def fit(rows, **settings):
    prep = Preprocessor(["a"]).fit(rows)
    return prep, fit_forest(rows, prep, **settings)


def test_splits_on_inputs_and_on_single_hotels(spark):
    rows = made_up_rows(spark, 7, 300)
    prep, model = fit(rows, trees=10, max_depth=3)
    found = {(r.occupancy_rate, round(r.prediction, 1)) for r in model.transform(rows).collect() if not 45 <= r.a <= 55}
    assert found == {(y, y) for y in (40.0, 60.0, 65.0, 85.0)}
    shares = dict(importances(model, prep.slot_names()))
    assert set(shares) == {"num__a", *(f"cat__hotel_id_{i}" for i in range(1000, 1007))}
    assert sum(shares.values()) == pytest.approx(1) and shares["cat__hotel_id_1003"] > 0.3 > 0.05 > shares["cat__hotel_id_1001"]


def test_order_and_number_of_tasks_leave_the_trees_alone(spark, monkeypatch):
    monkeypatch.setattr(forest, "BLOCK_ROWS", 100)
    rows = made_up_rows(spark, 40, 30)
    trees = [fit(df, trees=6, max_depth=4)[1] for df in (rows, rows.orderBy(F.rand(1)).repartition(5))]
    for part in ("feature", "value", "leaves"):
        assert np.array_equal(*(getattr(t, part) for t in trees))


def test_inputs_that_follow_from_the_date_are_counted_together():
    day = np.arange(20_000) % 900
    own = np.random.default_rng(5).integers(0, 16, (3, len(day)))
    bins = np.stack([own[0], day % 7, own[1], day // 60, day * 31 % 16, own[2]], axis=1).astype(np.uint8)
    first, *pairs = forest._together(bins)
    assert set(first) == {1, 3, 4} and pairs == [[0, 2], [5]]


def test_without_hotels_rows_are_spread_and_only_inputs_split(spark, monkeypatch):
    rows = made_up_rows(spark, 7, 300).select("a", "occupancy_rate", (F.col("hotel_id") == 1003).cast("int").alias("odd")).cache()
    pack = forest._pack
    monkeypatch.setattr(forest, "BLOCK_ROWS", 300)
    counted = spark.sparkContext.accumulator(0)

    def counting(*args):
        inner = pack(*args)

        def run(frame):
            counted.add(1)
            return inner(frame)

        return run

    monkeypatch.setattr(forest, "_pack", counting)
    model = forest.grow_forest(rows, [F.col("a"), F.col("odd")], trees=10, max_depth=3)
    assert counted.value >= 7
    assert (model.feature[model.gain > 0] < 2).all()
    found = {(r.occupancy_rate, round(r.prediction, 1)) for r in model.transform(rows).collect() if not 45 <= r.a <= 55}
    assert found == {(y, y) for y in (40.0, 60.0, 65.0, 85.0)}


def test_a_hotel_more_is_not_an_input_more_at_every_row(spark):
    rows = made_up_rows(spark, 3000, 10).cache()
    start = time.perf_counter()
    _, model = fit(rows, trees=100)
    assert time.perf_counter() - start < 60
    assert model.totalNumNodes > 100


def test_trees_grow_on_executors_without_this_package(scratch):
    tasks = [
        forest._pack([], 0.0, 1.0), forest._drawn_totals(1, 1, 42, 1), forest._choose(3, 1, 16, None, None),
        forest._add_up(0, 1, 1, 42, 3, 1, 16, None, None, None, None),
    ]
    load = "import pickle, sys; pickle.load(sys.stdin.buffer)"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", load], input=cloudpickle.dumps(tasks), cwd=scratch, env=env, capture_output=True)
    assert not done.returncode, done.stderr.decode()[-500:]


def test_counts_and_targets_of_a_block_are_exact(monkeypatch):
    """Each drawn row adds its count and target at once; parts of any length give the sums of a plain loop."""
    rng = np.random.default_rng(3)
    size, cuts = 5000, [np.arange(15) + 0.5] * 3
    rows = pd.DataFrame(rng.integers(0, 16, (size, 3)).astype(float), columns=["x0", "x1", "x2"])
    rows = rows.assign(y=rng.uniform(0, 100, size), hotel=rng.integers(0, 40, size), block=0)
    block = forest._Block(0, forest._pack(cuts, 0.0, 100.0)(rows)["data"][0], 16)
    times = block.drawn(0, 42)
    feature, value = np.zeros(3, np.int64), np.full(3, 7)
    ways, place = block.ways(1, feature, value, 3), np.arange(2)
    group, at = next((g, members.index(0)) for g, (members, _) in enumerate(block.groups) if 0 in members)
    node = (block.groups[group][1][block.codes[group + 1], at] > 7).astype(int)
    for summed in (900_000, 700):
        monkeypatch.setattr(forest, "SUMMED_ROWS", summed)
        for code, (counts, sums) in zip(block.codes, block.tables(times, ways, place), strict=True):
            expected = np.zeros((2, *counts.shape))
            np.add.at(expected, (slice(None), code, node), np.stack([times, times * block.y]))
            assert np.array_equal(expected, [counts, sums])


def test_numbers_of_different_keys_follow_their_order(monkeypatch):
    keys = np.random.default_rng(4).integers(0, 9000, 3000)
    expected = np.unique(keys, return_inverse=True)[1]
    for looked_up in (1 << 24, 100):
        monkeypatch.setattr(forest, "LOOKED_UP", looked_up)
        assert np.array_equal(forest._numbered(keys), expected)
