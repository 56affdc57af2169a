"""Reading source tables and writing intermediate ones for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.session import new_workspace
from panelcast.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: a fixed copy that outlives lost executors."""
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, name: str) -> DataFrame:
    """``df`` with ``name``, which numbers the rows of each ``group`` from 0 without gaps.

    Rows are written first and numbered within their partition; the counts of earlier partitions are added. So
    a group of any size stays spread over many tasks. The columns ``_row`` and ``_part`` are used on the way.
    """
    row = F.monotonically_increasing_id()
    kept = stored(df.withColumns({"_row": row, "_part": F.shiftright(row, 33)}), "numbered")
    in_part = Window.partitionBy("_part", group).orderBy("_row")
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = kept.groupBy("_part", group).agg(F.count("*").alias("_n"))
    starts = starts.select("_part", group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    numbers = kept.withColumn("_place", F.row_number().over(in_part) - 1).join(starts, ["_part", group])
    return numbers.withColumn(name, F.col("_start") + F.col("_place")).select(*df.columns, name)


def join_counted(rows: DataFrame, groups: DataFrame, key: str, n: str = "n", share: float = 0.001) -> DataFrame:
    """``rows`` joined with ``groups``, which has one row per ``key`` and ``n``, the number of rows that have it.

    A key with more than ``share`` of all rows is joined by broadcast, where its rows lie: there are at most 1 / ``share``
    such keys. So no key, however frequent, sends its rows to one task. Both tables are read twice and should be stored.
    """
    total = groups.agg(F.sum(n)).first()[0] or 0
    frequent = F.col(n) > share * total
    hot, others = F.broadcast(groups.where(frequent)), groups.where(~frequent)
    rest = rows.join(F.broadcast(groups.where(frequent).select(key)), key, "left_anti").join(others, key)
    return rows.join(hot, key).unionByName(rest)
