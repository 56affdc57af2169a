"""Bring overlapping exports of one search series, each scored on its own scale, to a common scale.

Every export gets a factor. Where two exports cover the same dates, their scaled scores should agree; the factors are the
least-squares solution in logarithms. Exports that share no dates, not even through others, stay on scales of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.ingest import with_signal_feature


def export_overlaps(search: DataFrame) -> DataFrame:
    """Per feature and pair of exports (``export_id`` < ``other_id``): the dates both score above 0, and the sum over them of
    ln(score) - ln(other score). An export paired with itself stands for its own positive scores.

    Exports of a feature that cover one date are few: one a year, and their repeats.
    """
    positive = with_signal_feature(search).where("score > 0 and not isnan(score)")
    # Exact repeats count once; of different scores for one day in an export, the largest counts.
    logs = positive.groupBy("feature", "obs_date", "export_id").agg(F.log(F.max("score")).alias("level"))
    dates = logs.groupBy("feature", "obs_date").agg(F.array_sort(F.collect_list(F.struct("export_id", "level"))).alias("exports"))
    rest = F.transform("exports", lambda a, i: F.struct(a.alias("a"), F.slice("exports", i + 1, F.size("exports")).alias("others")))
    pairs = dates.select("feature", F.explode(rest).alias("rest")).select("feature", "rest.a", F.explode("rest.others").alias("b"))
    return pairs.groupBy("feature", F.col("a.export_id").alias("export_id"), F.col("b.export_id").alias("other_id")).agg(
        F.count("*").alias("dates"), F.sum(F.col("a.level") - F.col("b.level")).alias("difference")
    )


def solve_factors(exports: np.ndarray, a: np.ndarray, b: np.ndarray, dates: np.ndarray, difference: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factor and scale group of each of ``exports`` (sorted ids), given the overlaps of pairs of them.

    A group is named by its largest export, whose factor is 1.
    """
    one, other = np.searchsorted(exports, a), np.searchsorted(exports, b)
    group = np.arange(len(exports))
    while True:
        joined = group.copy()
        np.maximum.at(joined, one, group[other])
        np.maximum.at(joined, other, group[one])
        joined = joined[joined]
        if (joined == group).all():
            break
        group = joined
    logs = np.zeros(len(exports))
    for top in np.unique(group):
        members = np.flatnonzero(group == top)
        if len(members) == 1:
            continue
        inside = (group[one] == top) & (one != other)
        p, q, weight, gap = np.searchsorted(members, one[inside]), np.searchsorted(members, other[inside]), dates[inside], difference[inside]
        normal, right = np.zeros((len(members), len(members))), np.zeros(len(members))
        for i, j, sign in ((p, p, 1), (q, q, 1), (p, q, -1), (q, p, -1)):
            np.add.at(normal, (i, j), sign * weight)
        np.add.at(right, p, -gap)
        np.add.at(right, q, gap)
        # The last member is the largest export; its logarithm stays 0.
        logs[members[:-1]] = np.linalg.solve(normal[:-1, :-1], right[:-1])
    return np.exp(logs), exports[group]


def export_factors(search: DataFrame) -> DataFrame:
    """(feature, export_id, factor, scale_group) of every export with a positive score."""

    def solve(pairs: pd.DataFrame) -> pd.DataFrame:
        exports = np.unique(pairs[["export_id", "other_id"]])
        factors, groups = solve_factors(exports, *(pairs[c].to_numpy() for c in ("export_id", "other_id", "dates", "difference")))
        return pd.DataFrame({"feature": pairs["feature"].iloc[0], "export_id": exports, "factor": factors, "scale_group": groups})

    schema = "feature string, export_id long, factor double, scale_group long"
    return export_overlaps(search).groupBy("feature").applyInPandas(solve, schema)


def stitch_signals(search: DataFrame, signals: DataFrame) -> DataFrame:
    """The current ``signals`` with ``value`` on the common scale of their ``scale_group``, beside the raw ``score``.

    An export without positive scores overlaps with none, so its factor is 1 and it forms a group of its own.
    """
    scaled = signals.withColumnRenamed("value", "score").join(export_factors(search), ["feature", "export_id"], "left")
    factor = F.coalesce("factor", F.lit(1.0))
    return scaled.select(
        "obs_date", "feature", "score", "export_id", factor.alias("factor"), (F.col("score") * factor).alias("value"),
        F.coalesce("scale_group", "export_id").alias("scale_group"),
    )
