"""Readers for the four source tables.

Each reader applies an explicit schema, so a drifted file fails loudly instead of silently changing types,
and checks that the columns a job cannot work without are present in the file before any task runs.
Only the footers are read for that check; the scan itself stays lazy, so Catalyst prunes columns and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OCCUPANCY_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("hotel_id", T.LongType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("stay_date", T.DateType()),
        T.StructField("occupancy_rate", T.DoubleType()),
        T.StructField("rooms_sold", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

HOTELS_SCHEMA = T.StructType(
    [
        T.StructField("hotel_id", T.LongType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("market_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("chain", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

MARKETS_SCHEMA = T.StructType(
    [
        T.StructField("market_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

# Columns without which a table cannot be used at all.
REQUIRED = {
    "occupancy_reports": ("hotel_id", "stay_date", "occupancy_rate"),
    "search_interest": ("country", "keyword", "obs_date", "score"),
    "hotels": ("hotel_id", "market_code"),
    "markets": ("market_code", "country_name"),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType, required: tuple[str, ...]) -> DataFrame:
    present = set(spark.read.parquet(path).schema.fieldNames())
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_occupancy_reports(spark: SparkSession, path: str) -> DataFrame:
    """Raw occupancy reports: one row per report a feed delivered about one property and stay date."""
    return _read(spark, path, OCCUPANCY_SCHEMA, REQUIRED["occupancy_reports"])


def read_search_interest(spark: SparkSession, path: str) -> DataFrame:
    """Raw search-interest exports: one row per day of one export of one country and keyword series."""
    return _read(spark, path, SEARCH_SCHEMA, REQUIRED["search_interest"])


def read_hotels(spark: SparkSession, path: str) -> DataFrame:
    """The property registry."""
    return _read(spark, path, HOTELS_SCHEMA, REQUIRED["hotels"])


def read_markets(spark: SparkSession, path: str) -> DataFrame:
    """The source-country markets."""
    return _read(spark, path, MARKETS_SCHEMA, REQUIRED["markets"])
