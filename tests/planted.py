"""Made-up source tables for tests: three hotels whose occupancy follows one search signal 14 days later,
plus two decoy signals and a constant one. All names and values are invented for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np

from panelcast.sources import HOTELS_SCHEMA, MARKETS_SCHEMA, OCCUPANCY_SCHEMA, SEARCH_SCHEMA


def write_planted_tables(spark, folder: str, days: int = 400, seed: int = 3) -> None:
    rng = np.random.default_rng(seed)
    start = dt.date(2022, 1, 1)
    dates = [start + dt.timedelta(days=i) for i in range(days)]
    lead = rng.uniform(0, 100, size=days)
    decoys = {"decoy one": rng.uniform(0, 100, size=days), "decoy two": rng.uniform(0, 100, size=days)}
    base = dt.datetime(2022, 1, 1, 6, 0, 0)
    reports, rid = [], 1
    for h, level in zip((101, 102, 103), (40.0, 55.0, 70.0)):
        for i, d in enumerate(dates):
            y = level + (0.3 * lead[i - 14] if i >= 14 else 0.0) + rng.normal(scale=1.0)
            received = base + dt.timedelta(days=i + 1)
            reports.append((rid, h, f"Hotel {h}", d, float(y), None, received, "pms"))
            rid += 1
    search = []
    for eid, (keyword, series) in enumerate([("lead signal", lead), *decoys.items()], start=1):
        for i, d in enumerate(dates):
            search.append((eid, "Velmöria", keyword, d, float(round(series[i])), dt.datetime(2023, 6, 1)))
    for i, d in enumerate(dates):
        search.append((9, "Velmöria", "flat", d, 0.0, dt.datetime(2023, 6, 1)))
    hotels = [(101, "Hotel 101", "VL", "Town", 100, None, None), (102, "Hotel 102", "VL", "Town", 100, None, None),
              (103, "Hotel 103", "OS", "Town", 100, None, None)]
    markets = [("VL", "Velmöria", "North"), ("OS", "Ostrland", "North")]
    for name, rows, schema in [("occupancy_reports", reports, OCCUPANCY_SCHEMA), ("search_interest", search, SEARCH_SCHEMA),
                               ("hotels", hotels, HOTELS_SCHEMA), ("markets", markets, MARKETS_SCHEMA)]:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
