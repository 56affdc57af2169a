"""Keyed tables maintained by merging batches, without a transactional table format.

A table is a Parquet folder partitioned by ``segment``: each merged batch writes its own reduction (the
current row per key within the batch) into the segment named after the batch. Writing uses dynamic
partition overwrite, so re-running a batch after a failure replaces exactly its own segment with the same
rows and leaves the table unchanged. The current row of a key is the largest row by (time, id) across
segments; that reduction is commutative and idempotent, so batches merged in any order, or twice, give
the same table. ``compact`` folds the segments into one when a table has accumulated many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.ingest import latest_per_key

SEGMENT = "segment"


def write_segment(df: DataFrame, path: str, segment: str | None = None, segment_col: str | None = None,
                  cluster_by: str | None = None) -> None:
    """Replace segment(s) of the table at ``path`` with ``df``: either the one segment named ``segment``, or
    every segment named by the values of column ``segment_col``. ``cluster_by`` sorts rows within each
    file so Parquet row-group statistics let readers skip on that column."""
    if segment_col is not None:
        # One writer per segment: a many-segment backfill then leaves one file per segment.
        tagged = df.withColumnRenamed(segment_col, SEGMENT).withColumn(SEGMENT, F.col(SEGMENT).cast("string"))
        tagged = tagged.repartition(SEGMENT)
    else:
        tagged = df.withColumn(SEGMENT, F.lit(segment))
    if cluster_by:
        tagged = tagged.sortWithinPartitions(cluster_by)
    (
        tagged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SEGMENT)
        .parquet(path)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def read_current(spark: SparkSession, path: str, keys: list[str], order: list[str], carry: list[str],
                 schema=None, where: F.Column | None = None) -> DataFrame:
    """The current row per key across all segments, or an empty frame when nothing was merged yet.
    ``where`` (on key columns only) is applied to the scan, before the reduction."""
    if schema is not None and not _exists(spark, path):
        return spark.createDataFrame([], schema)
    table = spark.read.parquet(path).drop(SEGMENT)
    if where is not None:
        table = table.where(where)
    return latest_per_key(table, keys, order, carry)


def compact(spark: SparkSession, path: str, out_path: str, keys: list[str], order: list[str], carry: list[str]) -> None:
    """Write the current rows of ``path`` as a single-segment table at ``out_path``."""
    write_segment(read_current(spark, path, keys, order, carry), out_path, "compacted")
