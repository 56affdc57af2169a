"""Shared, materialized intermediates of one job run.

A ``Workflow`` reads the source tables from a folder and builds each intermediate (observations, signals,
panel, lag sweep, feature table, ...) at most once, writing it as a Parquet table below the run's workspace
folder and reading it back. The write cuts lineage, so a lost executor re-reads a finished table instead of
recomputing the chain, and later stages of the same run reuse it. A run with a workspace of its own can be resumed:
it then reads every table that an earlier run has finished there.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import ingest, panel, screening
from panelcast.session import new_workspace
from panelcast.sources import (
    is_finished,
    read_hotels,
    read_markets,
    read_occupancy_reports,
    read_search_interest,
    table_path,
    write_table,
)


class Workflow:
    def __init__(self, spark: SparkSession, folder: str, workspace: str | None = None, name: str = "run", resume: bool = False):
        self.spark = spark
        self.folder = folder
        self.resume = resume
        self.workspace = workspace or new_workspace(spark, name)

    # -- storage -----------------------------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.workspace}/{name}"

    def finished(self, name: str) -> DataFrame | None:
        """Table ``name`` if this run resumes an earlier one that finished writing it, else None."""
        if self.resume and is_finished(self.spark, self.path(name)):
            return self.spark.read.parquet(self.path(name))
        return None

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return the table read back.

        The schema is known from ``df``, so the read skips footer inference (a Spark job per table);
        partitioned tables are read back with partition discovery.
        """
        write_table(df, self.path(name), partition_by=partition_by)
        if partition_by:
            return self.spark.read.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def materialize(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Table ``name`` of this run: read if it is finished, else written from ``df``."""
        found = self.finished(name)
        return self.write(df, name, partition_by) if found is None else found

    # -- sources -------------------------------------------------------------------------------------
    @cached_property
    def reports(self) -> DataFrame:
        return read_occupancy_reports(self.spark, table_path(self.folder, "occupancy_reports"))

    @cached_property
    def search(self) -> DataFrame:
        return read_search_interest(self.spark, table_path(self.folder, "search_interest"))

    @cached_property
    def hotels(self) -> DataFrame:
        return read_hotels(self.spark, table_path(self.folder, "hotels"))

    @cached_property
    def markets(self) -> DataFrame:
        return read_markets(self.spark, table_path(self.folder, "markets"))

    # -- clean inputs ---------------------------------------------------------------------------------
    @cached_property
    def observations(self) -> DataFrame:
        """Rate of the current usable report per (hotel_id, stay_date), which is all that later steps read."""
        return self.materialize(ingest.current_rates(self.reports), "observations")

    @cached_property
    def rejects(self) -> DataFrame:
        """Quarantined reports with the reason; written as the quarantine table."""
        return self.materialize(ingest.rejected_reports(self.reports), "occupancy_rejects")

    @cached_property
    def signals(self) -> DataFrame:
        """Current value per (obs_date, feature); written as the signals table."""
        return self.materialize(ingest.current_signals(self.search), "signals")

    @cached_property
    def signal_names(self) -> list[str]:
        return panel.signal_names(self.signals)

    @cached_property
    def axis(self) -> DataFrame:
        return self.materialize(panel.date_axis(self.observations), "date_axis")

    @cached_property
    def panel(self) -> DataFrame:
        """The master panel, written as a table."""
        return self.materialize(panel.build_master_panel(self.observations, self.signals, self.signal_names), "panel")

    # -- screening ------------------------------------------------------------------------------------
    @cached_property
    def sweep(self) -> DataFrame:
        return self.materialize(screening.lag_sweep(self.observations, self.signals, axis=self.axis), "lag_sweep")

    @cached_property
    def ranked(self) -> DataFrame:
        """The ranked lag table that feature selection reads."""
        return self.materialize(screening.rank_lags(self.sweep), "ranked_lags")

    @cached_property
    def top_lags(self) -> DataFrame:
        return screening.select_top_lags(self.ranked)

    @cached_property
    def selected(self) -> list[tuple[str, int, str]]:
        """(feature, lag_days, feature_name) of the top pairs, in rank order; at most eight rows."""
        rows = self.top_lags.orderBy("rank").collect()
        return [(r["feature"], int(r["lag_days"]), r["feature_name"]) for r in rows]

    @cached_property
    def selected_names(self) -> list[str]:
        names: list[str] = []
        for _, _, name in self.selected:
            if name not in names:
                names.append(name)
        return names

    def observation_panel(self) -> DataFrame:
        """Panel keys and target without the signal map: (date, hotel_id, occupancy_rate)."""
        return self.observations.select(F.col("stay_date").alias("date"), "hotel_id", "occupancy_rate")

    # -- features -------------------------------------------------------------------------------------
    @cached_property
    def feature_panel(self) -> DataFrame:
        """Every panel row with all features, computed before any row is dropped."""
        from panelcast.operators.features import feature_panel

        return self.materialize(feature_panel(self.observations, self.axis, self.signals, self.selected), "feature_panel")

    @cached_property
    def feature_table(self) -> DataFrame:
        """Rows complete for both feature sets; written as the modelling export."""
        from panelcast.operators.features import feature_table

        return self.materialize(feature_table(self.feature_panel), "feature_table")

    @cached_property
    def benchmark_table(self) -> DataFrame:
        from panelcast.operators.features import benchmark_feature_table

        return benchmark_feature_table(self.feature_table)

    def feature_sets(self) -> dict[str, list[str]]:
        """Numeric inputs of the two feature sets; the hotel is added as a categorical block."""
        from panelcast.operators.features import AUGMENTED, BASELINE, BASELINE_NUMERIC

        return {BASELINE: list(BASELINE_NUMERIC), AUGMENTED: list(BASELINE_NUMERIC) + list(self.selected_names)}
