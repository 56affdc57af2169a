"""Incremental maintenance obeys the batch laws: any order, replays and restarts give the ingestion result."""

import datetime as dt
import os

from pyspark.sql import functions as F

from panelcast.operators.ingest import current_observations, current_signals
from panelcast.sources import OCCUPANCY_SCHEMA, read_hotels, read_occupancy_reports, read_search_interest, table_path
from panelcast.streaming import occupancy, signals
from tests.helpers import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def hand_reports(spark):
    t = dt.datetime
    d = dt.date(2024, 5, 1)
    # Made-up reports: a revision, a tie broken by report_id, an exact repeat, a NaN, a negative rate and a late
    # revision arriving weeks after the stay date.
    rows = [
        (1, 7, "A", d, 50.0, None, t(2024, 5, 1, 9), "pms"),
        (2, 7, "a ", d, 55.0, None, t(2024, 5, 2, 9), "pms"),
        (3, 7, None, d, 56.0, None, t(2024, 5, 2, 9), "pms"),
        (3, 7, None, d, 56.0, None, t(2024, 5, 2, 9), "pms"),
        (4, 7, "A", d, float("nan"), None, t(2024, 5, 3, 9), "manual_upload"),
        (5, 8, "B", d, -1.0, None, t(2024, 5, 3, 9), "manual_upload"),
        (6, 8, "B", d, 101.5, None, t(2024, 5, 1, 9), "pms"),
        (7, 8, "B", d, 99.0, None, t(2024, 7, 20, 9), "manual_upload"),
    ]
    return spark.createDataFrame(rows, OCCUPANCY_SCHEMA)


def test_batches_in_any_order_and_twice(spark, scratch):
    reports = hand_reports(spark)
    expected = _rows(current_observations(reports))
    day = F.to_date("received_at")
    days = [r[0] for r in reports.select(day).distinct().collect()]
    for trial, order in enumerate([sorted(days), sorted(days, reverse=True)]):
        table, quarantine = f"{scratch}/t{trial}", f"{scratch}/q{trial}"
        for d in order + order[:1]:
            occupancy.merge_report_batch(reports.where(day == F.lit(d)), table, quarantine, str(d))
        assert _rows(occupancy.current_table(spark, table)) == expected
        assert sorted(r.report_id for r in spark.read.parquet(quarantine).collect()) == [4, 5]


def test_daily_backfill_equals_ingestion_on_odd_rows(spark, scratch):
    reports = read_occupancy_reports(spark, table_path(data_dir("odd"), "occupancy_reports"))
    occupancy.merge_daily_batches(reports, f"{scratch}/obs", f"{scratch}/quarantine")
    assert _rows(occupancy.current_table(spark, f"{scratch}/obs")) == _rows(current_observations(reports))


def _split_files(spark, df, folder, column, parts):
    keyed = df.withColumn("_part", F.abs(F.hash(column)) % parts)
    for p in range(parts):
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/p{p}")
    return [f"{folder}/p{p}" for p in range(parts)]


def _stage(spark, src_dirs, landing):
    """Copy staged parts into the landing folder the stream watches, one Parquet file each."""
    os.makedirs(landing, exist_ok=True)
    for src in src_dirs:
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                with open(f"{src}/{name}", "rb") as a, open(f"{landing}/{os.path.basename(src)}-{name}", "wb") as b:
                    b.write(a.read())


def test_stream_resumes_without_loss_or_double_apply(spark, scratch):
    folder = data_dir("odd")
    reports = read_occupancy_reports(spark, table_path(folder, "occupancy_reports"))
    parts = _split_files(spark, reports, f"{scratch}/parts", "received_at", 4)
    landing, table, quar, ckpt = (f"{scratch}/{x}" for x in ("landing", "obs", "quarantine", "ckpt"))
    hotels = read_hotels(spark, table_path(folder, "hotels"))
    _stage(spark, parts[:2], landing)
    q = occupancy.start_market_stream(spark, landing, hotels, table, quar, f"{scratch}/market", ckpt, files_per_trigger=1)
    q.awaitTermination()
    _stage(spark, parts[2:], landing)
    for _ in range(2):  # the second restart finds nothing new and must change nothing
        q = occupancy.start_market_stream(spark, landing, hotels, table, quar, f"{scratch}/market", ckpt, files_per_trigger=1)
        q.awaitTermination()
    current = occupancy.current_table(spark, table)
    assert _rows(current) == _rows(current_observations(reports))
    expected_market = occupancy.market_daily(current_observations(reports), hotels)
    got_market = occupancy.current_market_table(spark, f"{scratch}/market")
    assert _rows(got_market.select("market_code", "stay_date", "hotels", F.round("mean_occupancy", 9).alias("m"))) == _rows(
        expected_market.select("market_code", "stay_date", F.col("hotels").cast("long"), F.round("mean_occupancy", 9).alias("m"))
    )


def test_signal_stream_equals_ingestion(spark, scratch):
    search = read_search_interest(spark, table_path(data_dir("odd"), "search_interest"))
    parts = _split_files(spark, search, f"{scratch}/parts", "export_id", 3)
    landing = f"{scratch}/landing"
    _stage(spark, parts, landing)
    q = signals.start_signal_stream(spark, landing, f"{scratch}/signals", f"{scratch}/ckpt", files_per_trigger=1)
    q.awaitTermination()
    assert _rows(signals.current_signal_table(spark, f"{scratch}/signals")) == _rows(current_signals(search))
