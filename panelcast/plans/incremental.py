"""Incremental jobs: batch upserts of reports and streaming maintenance of observations and signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import new_workspace
from panelcast.sources import read_hotels, read_occupancy_reports, read_search_interest, table_path
from panelcast.streaming import occupancy, signals


def run_upsert_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the reports, batched by UTC arrival date, into a fresh observations table and return it.

    The history arrives all at once here, so it is merged as a backfill (one segment per arrival month);
    daily runs merge each new day with ``occupancy.merge_report_batch``.
    """
    ws = new_workspace(spark, "upsert_occupancy")
    reports = read_occupancy_reports(spark, table_path(folder, "occupancy_reports"))
    occupancy.merge_daily_batches(reports, f"{ws}/observations", f"{ws}/quarantine")
    return occupancy.current_table(spark, f"{ws}/observations")


def run_stream_occupancy_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the report table as a stream into a checkpointed observations table and return it."""
    ws = new_workspace(spark, "stream_occupancy_latest")
    read_occupancy_reports(spark, table_path(folder, "occupancy_reports"))
    q = occupancy.start_occupancy_stream(spark, table_path(folder, "occupancy_reports"), f"{ws}/observations",
                                         f"{ws}/quarantine", f"{ws}/checkpoint")
    q.awaitTermination()
    return occupancy.current_table(spark, f"{ws}/observations")


def run_stream_market_daily_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Market daily mean occupancy kept current from the report stream."""
    ws = new_workspace(spark, "stream_market_daily_occupancy")
    hotels = read_hotels(spark, table_path(folder, "hotels"))
    q = occupancy.start_market_stream(spark, table_path(folder, "occupancy_reports"), hotels, f"{ws}/observations",
                                      f"{ws}/quarantine", f"{ws}/market_daily", f"{ws}/checkpoint")
    q.awaitTermination()
    return occupancy.current_market_table(spark, f"{ws}/market_daily")


def run_stream_signal_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current value per day and signal kept from the export stream."""
    ws = new_workspace(spark, "stream_signal_latest")
    read_search_interest(spark, table_path(folder, "search_interest"))
    q = signals.start_signal_stream(spark, table_path(folder, "search_interest"), f"{ws}/signals", f"{ws}/checkpoint")
    q.awaitTermination()
    return signals.current_signal_table(spark, f"{ws}/signals")
