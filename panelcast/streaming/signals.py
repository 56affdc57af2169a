"""Keeping the signals current as search-interest exports arrive, read as a stream.

Same table layout and reduction as the occupancy stream: a re-fetched export that arrives later replaces
earlier values for the days it covers, and exact repeats have no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.ingest import SIGNAL_COLUMNS, latest_per_key, with_signal_feature
from panelcast.streaming import segments
from panelcast.streaming.occupancy import signal_stream

SIG_KEYS = ["obs_date", "feature"]
SIG_ORDER = ["fetched_at", "export_id"]
SIG_CARRY = ["value"]
SIG_SCHEMA = T.StructType(
    [
        T.StructField("obs_date", T.DateType()),
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def merge_export_batch(batch: DataFrame, table_path: str, batch_key: str) -> None:
    """Merge one batch of raw exports: its current usable value per (obs_date, feature), with fetch time."""
    usable = with_signal_feature(batch).where(F.col("score").isNotNull() & ~F.isnan("score"))
    best = latest_per_key(usable, SIG_KEYS, SIG_ORDER, ["score"]).withColumnRenamed("score", "value")
    segments.write_segment(best, table_path, batch_key)


def current_signal_table(spark: SparkSession, table_path: str) -> DataFrame:
    cur = segments.read_current(spark, table_path, SIG_KEYS, SIG_ORDER, SIG_CARRY, SIG_SCHEMA)
    return cur.select(*SIGNAL_COLUMNS)


def start_signal_stream(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
                        files_per_trigger: int | None = None, available_now: bool = True,
                        file_glob: str | None = None):
    """Streaming query merging every micro-batch of exports into the signals table (checkpointed)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_export_batch(batch, table_path, f"b{batch_id:012d}")

    writer = signal_stream(spark, source_path, files_per_trigger, file_glob).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

