"""Feature sets of one grid share their training statistics, and fits read plain columns instead of signal maps."""

from pyspark.sql import functions as F

from panelcast.operators import preprocess
from panelcast.plans.backtest import RIDGE, ModelSettings, fit_grid


def test_sets_of_a_grid_share_one_pass_of_statistics(spark, monkeypatch):
    passes = []
    whole = preprocess.numeric_stats
    monkeypatch.setattr(preprocess, "numeric_stats", lambda train, features: passes.append(features) or whole(train, features))
    # Made-up rows of three hotels; one value of input b is missing.
    rows = spark.range(60).select(
        (F.col("id") % 3).alias("hotel_id"), F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("date"),
        (F.col("id") * 7 % 11).cast("double").alias("occupancy_rate"), (F.col("id") * 5 % 13).cast("double").alias("a"),
        F.when(F.col("id") != 5, F.col("id") * 3 % 17).cast("double").alias("b"),
    )
    sets, settings = {"one": ["a"], "two": ["b", "a"]}, ModelSettings(models=(RIDGE,))
    together = fit_grid(rows, rows, sets, settings)
    assert passes == [["a", "b"]]
    for (name, numeric), got in zip(sets.items(), together.predictions, strict=True):
        alone = fit_grid(rows, rows, {name: numeric}, settings).predictions[0]
        both = [{r.date: round(r.prediction, 9) for r in frame.collect()} for frame in (got, alone)]
        assert both[0] == both[1] and len(both[0]) == 60
