"""Streams read tables that are folders of part files; forests see their rows in the same order on every run."""

from pyspark.sql import functions as F

from panelcast.operators.models import stable_order


def test_forest_rows_keep_their_partition_and_order(spark):
    rows = spark.range(60_000).select((F.col("id") % 50).alias("hotel_id"), F.expr("date_add(date'2020-01-01', int(id div 50))").alias("date"))
    first, second = (
        stable_order(rows.orderBy(F.rand(seed))).withColumn("place", F.monotonically_increasing_id()) for seed in (1, 2)
    )
    assert first.exceptAll(second).isEmpty()
