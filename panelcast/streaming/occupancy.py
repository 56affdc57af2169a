"""Keeping the observations current as occupancy reports arrive: batch upserts and streaming queries.

Every path ends in the same table layout (see ``segments``) and the same reduction as batch ingestion,
so the current rows equal ``ingest.current_observations`` over all reports merged so far, whatever the
arrival order; a revision received months after its stay date still replaces the older report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.calendar import utc_date
from panelcast.operators.ingest import (
    OBSERVATION_COLUMNS, current_observations, latest_per_key, rejected_reports, reject_reason, usable_rate,
)
from panelcast.sources.tables import OCCUPANCY_SCHEMA, SEARCH_SCHEMA
from panelcast.streaming import segments

OBS_KEYS = ["hotel_id", "stay_date"]
OBS_ORDER = ["received_at", "report_id"]
OBS_CARRY = ["occupancy_rate"]
OBS_SCHEMA = T.StructType(
    [
        T.StructField("hotel_id", T.LongType()),
        T.StructField("stay_date", T.DateType()),
        T.StructField("occupancy_rate", T.DoubleType()),
        T.StructField("report_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def merge_report_batch(batch: DataFrame, table_path: str, quarantine_path: str, batch_key: str) -> None:
    """Merge one batch of raw reports: its current usable rows into the observations table and its
    unusable reports into the quarantine table, both under segment ``batch_key``."""
    segments.write_segment(current_observations(batch), table_path, batch_key, cluster_by="stay_date")
    segments.write_segment(rejected_reports(batch), quarantine_path, batch_key)


def merge_daily_batches(reports: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Backfill: merge reports split into daily batches by the UTC date of arrival.

    Merging is an associative, idempotent max per key, so the daily batches of one arrival month can be
    merged together; each month lands in its own segment ('yyyy-MM') in one distributed job, which gives the
    same table as merging the days one after another while writing tens of segments instead of thousands.
    Re-running the backfill rewrites identical segments. Day-by-day merges (``merge_report_batch``) can
    follow on the same table.
    """
    month = F.date_format(utc_date("received_at"), "yyyy-MM")
    keyed = reports.withColumn("_batch", month)
    usable = keyed.where(usable_rate())
    per_batch = latest_per_key(usable, ["_batch", "hotel_id", "stay_date"], ["received_at", "report_id"],
                               ["occupancy_rate"])
    segments.write_segment(per_batch, table_path, segment_col="_batch", cluster_by="stay_date")
    bad = keyed.where(~usable_rate()).select(
        "report_id", "hotel_id", "stay_date", "received_at", "source", reject_reason().alias("reason"), "_batch"
    ).dropDuplicates(["report_id"])
    segments.write_segment(bad, quarantine_path, segment_col="_batch")


def current_table(spark: SparkSession, table_path: str, where: F.Column | None = None) -> DataFrame:
    """The current observations of a merged table: hotel_id, stay_date, occupancy_rate, report_id, received_at.

    ``where`` restricts the keys read (it must only test key columns) and is applied before the reduction.
    """
    cur = segments.read_current(spark, table_path, OBS_KEYS, OBS_ORDER, OBS_CARRY, OBS_SCHEMA, where)
    return cur.select(*OBSERVATION_COLUMNS)


def _stream_files(spark: SparkSession, schema, path: str, files_per_trigger: int | None, file_glob: str | None) -> DataFrame:
    """A stream of the Parquet files in folder ``path``. Streams watch folders, so a single file is found by its name
    among those of the folder it lies in."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isFile():
        path, file_glob = location.getParent().toString(), location.getName()
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def report_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                  file_glob: str | None = None) -> DataFrame:
    """Raw reports read as a stream, with the explicit schema, from the Parquet files of a folder (optionally those
    matching ``file_glob``) or from a single file; new files are picked up as they land."""
    return _stream_files(spark, OCCUPANCY_SCHEMA, path, files_per_trigger, file_glob)


def signal_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                  file_glob: str | None = None) -> DataFrame:
    """Raw search-interest exports, read like :func:`report_stream`."""
    return _stream_files(spark, SEARCH_SCHEMA, path, files_per_trigger, file_glob)


def start_occupancy_stream(spark: SparkSession, source_path: str, table_path: str, quarantine_path: str,
                           checkpoint_path: str, files_per_trigger: int | None = None, available_now: bool = True,
                           file_glob: str | None = None):
    """Start a streaming query that merges every micro-batch of reports into the observations table.

    Progress lives in ``checkpoint_path``; a micro-batch replayed after a stop rewrites its own segment
    (named after the batch id), so nothing is lost or applied twice.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_report_batch(batch, table_path, quarantine_path, f"b{batch_id:012d}")

    writer = report_stream(spark, source_path, files_per_trigger, file_glob).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- market daily occupancy, kept up to date from the stream --------------------------------------------------
MARKET_KEYS = ["market_code", "stay_date"]


def market_daily(observations: DataFrame, hotels: DataFrame) -> DataFrame:
    """Per (market_code, stay_date): distinct reporting hotels and their mean current occupancy."""
    joined = observations.join(hotels.select("hotel_id", "market_code"), "hotel_id")
    return joined.groupBy("market_code", "stay_date").agg(
        F.countDistinct("hotel_id").alias("hotels"), F.avg("occupancy_rate").alias("mean_occupancy")
    )


def start_market_stream(spark: SparkSession, source_path: str, hotels: DataFrame, table_path: str,
                        quarantine_path: str, market_path: str, checkpoint_path: str,
                        files_per_trigger: int | None = None, available_now: bool = True,
                        file_glob: str | None = None):
    """Streaming query that merges reports and then refreshes the market rows of the stay dates they touch.

    The refreshed rows are recomputed from the current observations, so a revision replaces the earlier
    value of its hotel and date instead of adding to it. They are written as the batch's segment with the
    batch id as version; the market table's current row per (market, date) is the highest version.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        key = f"b{batch_id:012d}"
        merge_report_batch(batch, table_path, quarantine_path, key)
        # Stay dates touched by the batch: at most one per calendar day, so they travel as a literal list
        # and the filter reaches the Parquet scan, where date-clustered row groups are skipped.
        touched = [r[0] for r in batch.select("stay_date").distinct().collect()]
        current = current_table(spark, table_path, F.col("stay_date").isin(touched))
        refreshed = market_daily(current, hotels).withColumn("version", F.lit(batch_id).cast("long"))
        segments.write_segment(refreshed, market_path, key)

    writer = report_stream(spark, source_path, files_per_trigger, file_glob).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_market_table(spark: SparkSession, market_path: str) -> DataFrame:
    cur = segments.read_current(spark, market_path, MARKET_KEYS, ["version"], ["hotels", "mean_occupancy"])
    return cur.select("market_code", "stay_date", F.col("hotels").cast("long"), "mean_occupancy")
