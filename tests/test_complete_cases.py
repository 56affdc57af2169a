"""Every feature set is counted, also one that keeps no row."""

from panelcast.operators.features import BASELINE_NUMERIC, complete_case_counts


def test_set_without_complete_rows_has_zero_counts(spark):
    numbers = ", ".join(f"1.0D AS {name}" for name in BASELINE_NUMERIC)
    rows = spark.sql(f"SELECT DATE'2024-01-01' AS date, 50.0D AS occupancy_rate, {numbers}, map('s', CAST(NULL AS DOUBLE)) AS signal_lags")
    counts = {r.dataset: (r.rows, r.dates) for r in complete_case_counts(rows, ["s"]).collect()}
    assert sorted(counts.values()) == [(0, 0), (0, 0), (1, 1)] and counts["common"] == (0, 0)
    assert {r.rows for r in complete_case_counts(rows.where("false"), ["s"]).collect()} == {0}
