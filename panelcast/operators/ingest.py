"""Ingestion of the raw feeds into clean observations and signals.

Both feeds deliver revisions and repeated files. The current value of a key is the usable row with the
latest arrival time, ties to the larger id. It is taken with one hash-partitioned ``max`` over a struct
ordered (time, id, value): the aggregate is idempotent and commutative, so exact repeats and arrival
order never change the result, and map-side partial aggregation collapses a property that reports many
times a day before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.text import signal_feature

OBSERVATION_COLUMNS = ["hotel_id", "stay_date", "occupancy_rate", "report_id", "received_at"]
SIGNAL_COLUMNS = ["obs_date", "feature", "value", "export_id"]


def usable_rate(col: str = "occupancy_rate") -> Column:
    """A rate is usable when it is present, a number and not negative; values above 100 are overbooking."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (c >= 0)


def reject_reason(col: str = "occupancy_rate") -> Column:
    c = F.col(col)
    return F.when(c.isNull() | F.isnan(c), F.lit("missing_rate")).when(c < 0, F.lit("negative_rate"))


def _id_shift() -> F.Column:
    return F.lit(str(2**63)).cast("decimal(38,0)")


def _id_span() -> F.Column:
    return F.lit(str(10**20)).cast("decimal(38,0)")


def arrival_order(ts: str, ident: str) -> F.Column:
    """(timestamp, long id) packed into one decimal(38,0) that orders like the pair.

    A fixed-width ordering key keeps keyed max/min aggregates in Spark's hash aggregate (a struct key
    would force a sort-based aggregate that sorts every input row).
    """
    micros = F.unix_micros(F.col(ts)).cast("decimal(38,0)")
    return micros * _id_span() + (F.col(ident).cast("decimal(38,0)") + _id_shift())


def arrival_time(packed: F.Column) -> F.Column:
    return F.timestamp_micros(F.floor(packed / _id_span()).cast("long"))


def arrival_id(packed: F.Column) -> F.Column:
    return (F.pmod(packed, _id_span()) - _id_shift()).cast("long")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """One row per ``keys``: the ``order`` and ``carry`` values of the row that is largest in ``order``.

    For the usual (arrival time, id) order the pair is packed into one fixed-width key and the aggregate
    stays hash-based with map-side partial aggregation; other orders use a max over a struct.
    """
    types = dict(df.dtypes)
    if len(order) == 2 and types.get(order[0]) == "timestamp" and types.get(order[1]) in ("bigint", "int"):
        packed = arrival_order(*order)
        agg = df.groupBy(*keys).agg(F.max(packed).alias("_o"), *[F.max_by(c, packed).alias(c) for c in carry])
        return agg.select(
            *keys, arrival_time(F.col("_o")).alias(order[0]), arrival_id(F.col("_o")).alias(order[1]), *carry
        )
    best = F.max(F.struct(*[F.col(c) for c in order + carry])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + carry])


def current_observations(reports: DataFrame) -> DataFrame:
    """Clean observations: per (hotel_id, stay_date) the current usable report.

    Columns hotel_id, stay_date, occupancy_rate, report_id, received_at. hotel_name is never read, so its
    spelling cannot affect the result.
    """
    usable = reports.where(usable_rate()).select(*OBSERVATION_COLUMNS)
    current = latest_per_key(usable, ["hotel_id", "stay_date"], ["received_at", "report_id"], ["occupancy_rate"])
    return current.select(*OBSERVATION_COLUMNS)


def current_rates(reports: DataFrame) -> DataFrame:
    """The rate of every clean observation: hotel_id, stay_date, occupancy_rate.

    Arrival times and ids differ on nearly every row; here they are compared and then left behind.
    """
    latest = F.max_by("occupancy_rate", arrival_order("received_at", "report_id"))
    return reports.where(usable_rate()).groupBy("hotel_id", "stay_date").agg(latest.alias("occupancy_rate"))


def rejected_reports(reports: DataFrame) -> DataFrame:
    """Quarantine: one row per report_id whose rate is unusable, with the reason.

    Rows equal in report_id are copies, so one copy per id is kept.
    """
    bad = reports.where(~usable_rate()).select(
        "report_id", "hotel_id", "stay_date", "received_at", "source", reject_reason().alias("reason")
    )
    return bad.dropDuplicates(["report_id"])


def with_signal_feature(search: DataFrame) -> DataFrame:
    """Adds ``feature`` = 'trends_' + slug(country) + '_' + slug(keyword)."""
    return search.withColumn("feature", signal_feature("country", "keyword"))


def current_signals(search: DataFrame) -> DataFrame:
    """Signals: per (obs_date, feature) the score of the latest usable export (ties to the larger id)."""
    usable = with_signal_feature(search).where(F.col("score").isNotNull() & ~F.isnan("score"))
    current = latest_per_key(usable, ["obs_date", "feature"], ["fetched_at", "export_id"], ["score"])
    return current.select("obs_date", "feature", F.col("score").alias("value"), "export_id")
