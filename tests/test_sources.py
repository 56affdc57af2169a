"""Scans fail loudly on missing columns; result sinks round-trip exactly."""

import pytest

from panelcast.sources import read_occupancy_reports, read_table, write_table


def test_missing_required_column_fails_before_running(spark, scratch):
    # A made-up report file without its rate column.
    spark.createDataFrame([(1, 2)], "report_id long, hotel_id long").write.parquet(f"{scratch}/bad.parquet")
    with pytest.raises(ValueError, match="stay_date, occupancy_rate"):
        read_occupancy_reports(spark, f"{scratch}/bad.parquet")


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_results_round_trip(spark, scratch, fmt):
    rows = [(1, "baseline_calendar_autoreg", "Ridge", 7.25, None), (2, "baseline_plus_trends", "RandomForest", 6.5, 0.81)]
    schema = "fold int, dataset string, model string, RMSE double, R2 double"
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch}/results_{fmt}"
    write_table(df, path, fmt=fmt, partition_by=["dataset", "fold"])
    back = read_table(spark, path, fmt=fmt, schema="model string, RMSE double, R2 double, dataset string, fold int")
    got = sorted((r.fold, r.dataset, r.model, r.RMSE, r.R2) for r in back.collect())
    assert got == sorted(rows)
    # Re-writing one run replaces only its own partition; the other run stays.
    write_table(df.where("fold = 1"), path, fmt=fmt, partition_by=["dataset", "fold"])
    again = read_table(spark, path, fmt=fmt, schema="model string, RMSE double, R2 double, dataset string, fold int")
    assert sorted((r.fold, r.dataset, r.model, r.RMSE, r.R2) for r in again.collect()) == sorted(rows)
