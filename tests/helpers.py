"""Test helpers: the test-data folder, DuckDB evaluation of expected-result SQL, and frame comparison."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("occupancy_reports", "search_interest", "hotels", "markets")


def data_dir(scale: str) -> str:
    """Folder of one scale (e.g. 'sf0.01') or of the odd-rows copy ('odd') below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits, is_date=False):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes, pd.Timestamp)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return round(float(v), digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if is_date else v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int = 6, date_columns=()) -> list[tuple]:
    flags = [c in date_columns for c in columns]
    out = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits, f) for v, f in zip(rec, flags)))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    """Unordered comparison of a Spark result with expected rows, doubles rounded to ``digits``."""
    columns = spark_df.columns
    got = spark_df.toPandas()
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    dates = [f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"]
    a, b = rows_of(got, columns, digits, dates), rows_of(expected, columns, digits, dates)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if not _close_rows(x, y, digits)]
    assert not diffs, diffs[:5]


def _close_rows(x: tuple, y: tuple, digits: int) -> bool:
    """Equal rows, doubles within one unit of the last kept digit (half-way values may round either way)."""
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if abs(u - v) > 10 ** -digits * max(1.0, abs(u)) * 1.5:
                return False
        elif u != v:
            return False
    return True
