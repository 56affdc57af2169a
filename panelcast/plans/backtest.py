"""Forecast backtests: holdout, normalized-target, same-window and walk-forward comparisons of Ridge and
random-forest models against naive rules, with their scores, importances and scoreboards.

Each run fits its preprocessing on its own training rows only. Predictions of all runs go to one long table
(written once per job), and every score is an aggregate of that table.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.ml.regression import Regressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.stats import regression_metric_aggs
from panelcast.operators import metrics as M
from panelcast.operators import models, preprocess, screening, splits
from panelcast.operators.panel import broadcast_if_small
from panelcast.operators.features import (
    AUGMENTED, BASELINE, BASELINE_NUMERIC, TARGET_LAG_FEATURES, complete_for, feature_panel, flatten_signals,
)
from panelcast.plans.workflow import Workflow

RIDGE = "Ridge"
FOREST = "RandomForest"
RULE = "RuleBased"
PERSISTENCE = "NaivePersistence"
SEASONAL = "SeasonalNaive7"
FOLD_SELECTED = "fold_selected_trends"
HOME_SIGNAL = "baseline_plus_home_signal"
KEYS = ["hotel_id", "date", "occupancy_rate"]


@dataclass
class ModelSettings:
    """Models, rules and hyper-parameters of a backtest.

    ``models`` names what is fitted: Ridge, RandomForest, or any label in ``regressors``, which holds pyspark.ml
    regressors of the user's own. ``rules`` maps the label of a naive rule to the column that is its prediction.
    """

    models: tuple[str, ...] = (RIDGE, FOREST)
    regressors: dict[str, Regressor] = field(default_factory=dict)
    rules: dict[str, str | Column] = field(default_factory=lambda: {PERSISTENCE: "occupancy_lag_1", SEASONAL: "occupancy_lag_7"})
    alpha: float = 1.0
    trees: int = 400
    min_leaf: int = 3
    seed: int = 42
    max_depth: int = 8
    # Independent fits (folds x feature sets) submitted concurrently; each is its own Spark job, so the
    # forests' many short stages overlap instead of leaving executors idle between them.
    parallel_fits: int = 4


@dataclass
class RunOutput:
    predictions: list[DataFrame] = field(default_factory=list)
    importances: list[tuple] = field(default_factory=list)
    train_rows: list[tuple] = field(default_factory=list)


def _with_labels(df: DataFrame, dataset: str, model: str, fold) -> DataFrame:
    out = df.withColumn("dataset", F.lit(dataset)).withColumn("model", F.lit(model))
    if fold is not None:
        out = out.withColumn("fold", F.lit(fold))
    return out


def fit_grid(train: DataFrame, test: DataFrame, sets: dict[str, list[str]], settings: ModelSettings,
             fold=None, label: str = "occupancy_rate", suffix: str = "", carry: tuple[str, ...] = ()) -> RunOutput:
    """Fit every (feature set, model) on ``train`` and predict ``test``; sets share the statistics of common inputs."""
    out = RunOutput()
    shared = preprocess.Preprocessor(list(dict.fromkeys(c for numeric in sets.values() for c in numeric))).fit(train)
    n_train = train.count()
    for dataset, numeric in sets.items():
        name = dataset + suffix
        prep = shared.restricted(numeric)
        if any(model not in (RIDGE, FOREST) for model in settings.models):
            tr, te = prep.transform(train), prep.transform(test)
        for model_name in settings.models:
            if model_name == RIDGE:
                model = models.fit_hotel_ridge(train, prep, label, settings.alpha)
            elif model_name == FOREST:
                model = models.fit_forest(train, prep, label, settings.trees, settings.min_leaf, settings.seed, settings.max_depth)
            elif model_name in settings.regressors:
                model = models.fit_regressor(settings.regressors[model_name], tr, label)
            else:
                raise ValueError(f"unknown model {model_name}; name it in regressors")
            if hasattr(model, "featureImportances"):
                for feat, imp in models.importances(model, prep.slot_names()):
                    out.importances.append((fold, name, model_name, feat, imp))
            pred = model.transform(test if model_name in (RIDGE, FOREST) else te).select(*KEYS, *carry, "prediction")
            out.predictions.append(_with_labels(pred, name, model_name, fold))
            out.train_rows.append((fold, name, model_name, n_train))
    return out


def rule_predictions(test: DataFrame, fold=None, rules: dict[str, str | Column] | None = None) -> list[DataFrame]:
    """Forecasts of naive rules, by default persistence (previous observed row) and seasonal naive (seven observed rows
    earlier)."""
    rules = ModelSettings().rules if rules is None else rules
    columns = {name: F.col(rule) if isinstance(rule, str) else rule for name, rule in rules.items()}
    return [_with_labels(test.select(*KEYS, c.alias("prediction")), name, RULE, fold) for name, c in columns.items()]


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def train_rows_frame(spark: SparkSession, rows: list[tuple], with_fold: bool) -> DataFrame:
    df = spark.createDataFrame(rows, "fold int, dataset string, model string, train_rows long")
    return df if with_fold else df.drop("fold")


def importances_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "fold int, dataset string, model string, feature string, importance double")


class Backtest:
    """Modelling stages of one run, sharing the workflow's materialized tables."""

    def __init__(self, wf: Workflow, settings: ModelSettings | None = None):
        self.wf = wf
        self.spark = wf.spark
        self.settings = settings or ModelSettings()
        self._fits: dict[tuple, RunOutput] = {}

    # -- fits, shared between stages that train on the same rows -------------------------------------------
    def _rows_kind(self, table: DataFrame | None) -> str:
        """'feature_table' when ``table`` holds exactly the feature-table rows (the benchmark table is a
        filter of it, so equal counts mean equal rows), else 'benchmark_table'."""
        if table is None or table is self.wf.feature_table:
            return "feature_table"
        return "feature_table" if table.count() == self.wf.feature_table.count() else "benchmark_table"

    def _fit(self, kind: str, fold, train: DataFrame, test: DataFrame, dataset: str, settings: ModelSettings,
             suffix: str = "") -> RunOutput:
        """Fit one feature set's models, or read what an earlier fit on the same rows, split and models has written."""
        key = (kind, fold, dataset, settings.models, settings.trees, settings.max_depth)
        if key not in self._fits:
            name = "fits/" + "-".join([kind, str(fold), dataset, *settings.models, str(settings.trees), str(settings.max_depth)])
            self._fits[key] = self._stored_fit(
                name, lambda: fit_grid(train, test, {dataset: self.wf.feature_sets()[dataset]}, settings, fold=fold)
            )
        r = self._fits[key]
        if not suffix:
            return r
        return RunOutput(
            [p.withColumn("dataset", F.concat(F.col("dataset"), F.lit(suffix))) for p in r.predictions],
            [(f, d + suffix, m, feat, imp) for f, d, m, feat, imp in r.importances],
            [(f, d + suffix, m, n) for f, d, m, n in r.train_rows],
        )

    def _stored_fit(self, name: str, fit) -> RunOutput:
        """What ``fit`` returns, written below ``name``; a resumed run reads it and fits nothing. Row counts are written
        last, so they mark a finished fit."""
        wf = self.wf
        parts = {part: wf.finished(f"{name}/{part}") for part in ("predictions", "importances", "train_rows")}
        if parts["train_rows"] is None:
            r = fit()
            parts = {
                "predictions": wf.write(union_all(r.predictions), f"{name}/predictions"),
                "importances": wf.write(importances_frame(self.spark, r.importances), f"{name}/importances"),
                "train_rows": wf.write(train_rows_frame(self.spark, r.train_rows, with_fold=True), f"{name}/train_rows"),
            }
            return RunOutput([parts["predictions"]], r.importances, r.train_rows)
        return RunOutput([parts["predictions"]], *([tuple(row) for row in parts[p].collect()] for p in ("importances", "train_rows")))

    def _at_once(self, fit, tasks: list[tuple]) -> list[RunOutput]:
        """``fit`` of every task, in their order. Several run at once, as one fit's smaller stages leave executors idle."""
        with ThreadPoolExecutor(max_workers=max(1, self.settings.parallel_fits)) as pool:
            return list(pool.map(lambda task: fit(*task), tasks))

    @staticmethod
    def _add(out: RunOutput, r: RunOutput) -> None:
        out.predictions += r.predictions
        out.importances += r.importances
        out.train_rows += r.train_rows

    # -- inputs ---------------------------------------------------------------------------------------
    @cached_property
    def _modelling_rows(self) -> DataFrame:
        """The feature table with a column per signal lag, written once: every fit reads it many times."""
        rows = flatten_signals(self.wf.feature_table, self.wf.selected_names).drop("signal_lags")
        return self.wf.materialize(rows, "modelling_rows")

    def modelling_frame(self, df: DataFrame) -> DataFrame:
        return self._modelling_rows if df is self.wf.feature_table else flatten_signals(df, self.wf.selected_names)

    def split(self, df: DataFrame, test_frac: float = 0.2) -> tuple[DataFrame, DataFrame]:
        labelled = splits.time_split(df, test_frac)
        return labelled.where(F.col("role") == "train"), labelled.where(F.col("role") == "test")

    def own_rows(self, dataset: str) -> DataFrame:
        """Rows complete for one feature set only, from the panel before dropping."""
        names = self.wf.selected_names if dataset == AUGMENTED else []
        return self.modelling_frame(self.wf.feature_panel.where(complete_for(BASELINE_NUMERIC, names)))

    # -- stages ---------------------------------------------------------------------------------------
    def holdout(self, models_: tuple[str, ...] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Each feature set on its own complete rows and own cut. Returns (metrics, predictions, importances)."""
        settings = self._settings(models_)
        out, tasks = RunOutput(), []
        for dataset in self.wf.feature_sets():
            train, test = self.split(self.own_rows(dataset))
            # The augmented set's own complete rows are exactly the feature-table rows.
            kind = "feature_table" if dataset == AUGMENTED else "baseline_rows"
            tasks.append((kind, None, train, test, dataset, settings))
        for r in self._at_once(self._fit, tasks):
            self._add(out, r)
        return self._finish(out, "holdout", folds=False)

    def same_window(self, table: DataFrame | None = None, with_rules: bool = False,
                    models_: tuple[str, ...] | None = None, name: str = "same_window"):
        """Both feature sets on the same rows and cut; optionally the naive rules on the same test rows."""
        kind = self._rows_kind(table)
        table = self.wf.feature_table if table is None else table
        train, test = self.split(self.modelling_frame(table))
        r, settings = RunOutput(), self._settings(models_)
        for fitted in self._at_once(self._fit, [(kind, None, train, test, dataset, settings) for dataset in self.wf.feature_sets()]):
            self._add(r, fitted)
        if with_rules:
            n_train = train.count()
            r.predictions += rule_predictions(test, rules=self.settings.rules)
            r.train_rows += [(None, rule, RULE, n_train) for rule in self.settings.rules]
        return self._finish(r, name, folds=False)

    def walk_forward(self, table: DataFrame | None = None, with_rules: bool = False, suffix: str = "_walk_forward",
                     models_: tuple[str, ...] | None = None, name: str = "walk_forward",
                     datasets: tuple[str, ...] | None = None):
        """Refit preprocessing and models on each expanding fold's train rows and score its test rows, for all feature
        sets or those named in ``datasets``."""
        kind = self._rows_kind(table)
        table = self.modelling_frame(self.wf.feature_table if table is None else table)
        folds = splits.walk_forward_folds(table)
        out = RunOutput()
        settings = self._settings(models_)
        tasks = [
            (f.fold, splits.fold_rows(table, f, "train"), splits.fold_rows(table, f, "test"), dataset)
            for f in folds for dataset in datasets or self.wf.feature_sets()
        ]
        with ThreadPoolExecutor(max_workers=max(1, settings.parallel_fits)) as pool:
            fits = list(pool.map(lambda t: self._fit(kind, t[0], t[1], t[2], t[3], settings, suffix), tasks))
        for r in fits:
            self._add(out, r)
        for f in folds:
            train, test = splits.fold_rows(table, f, "train"), splits.fold_rows(table, f, "test")
            if with_rules:
                n_train = train.count()
                out.predictions += rule_predictions(test, f.fold, settings.rules)
                out.train_rows += [(f.fold, rule, RULE, n_train) for rule in settings.rules]
        return self._finish(out, name, folds=True)

    def normalized_target(self, models_: tuple[str, ...] | None = None):
        """Holdout on per-hotel z-scored occupancy with train-only statistics, scored on both scales. Returns (metrics,
        predictions, importances)."""
        settings = self._settings(models_)
        out = RunOutput()

        def fit(dataset: str, numeric: list[str], rows: DataFrame) -> RunOutput:
            train, test = self.split(rows)
            stats = preprocess.entity_train_stats(train)
            train_z = preprocess.normalize_target(train, stats)
            test_z = preprocess.normalize_target(test, stats)
            return fit_grid(train_z, test_z, {dataset: numeric}, settings, label="occupancy_z",
                            carry=("occupancy_z", "mean", "std"))

        for r in self._at_once(fit, [(dataset, numeric, self.own_rows(dataset)) for dataset, numeric in self.wf.feature_sets().items()]):
            self._add(out, r)
        both = union_all(out.predictions).withColumnRenamed("prediction", "prediction_z").withColumn(
            "prediction", preprocess.denormalize(F.col("prediction_z"))
        )
        preds = self.wf.materialize(both, "normalized_target_predictions")
        keys = ["dataset", "model"]
        z = regression_metric_aggs("occupancy_z", "prediction_z", "_hotel_z")
        raw = regression_metric_aggs("occupancy_rate", "prediction", "_raw_backtransformed")
        agg = preds.groupBy(*keys).agg(F.count(F.lit(1)).alias("test_rows"), *z, *raw)
        tr = train_rows_frame(self.spark, out.train_rows, with_fold=False)
        result = agg.join(tr, keys, "left").select(
            *keys, "train_rows", "test_rows",
            "MAE_hotel_z", "RMSE_hotel_z", "R2_hotel_z",
            "MAE_raw_backtransformed", "RMSE_raw_backtransformed", "R2_raw_backtransformed",
        )
        by_hotel = preds.groupBy(*keys, "hotel_id").agg(F.count(F.lit(1)).alias("test_rows"), *z, *raw)
        self.wf.materialize(by_hotel, "normalized_target_by_hotel")
        imps = self.wf.materialize(importances_frame(self.spark, out.importances).drop("fold"), "normalized_target_importances")
        return self.wf.materialize(result, "normalized_target_results"), preds, imps

    def fold_selection(self, k: int = 8, models_: tuple[str, ...] = (RIDGE,), name: str = "fold_selection"):
        """Walk-forward folds scored with three feature sets on the same rows: the baseline, the baseline
        plus the top ``k`` signal lags ranked on all dates, and the baseline plus the top ``k`` lags ranked
        on the fold's own training dates only. The last one never lets test-period targets choose features,
        so the gap between the two signal sets measures how much of the uplift came from that look-ahead.

        Returns (results, fold ranking, {fold: [(feature, lag_days, feature_name), ...]}).
        """
        wf = self.wf
        folds = splits.walk_forward_folds(wf.feature_table)
        ranks = wf.materialize(screening.fold_lag_ranks(wf.observations, wf.axis, wf.signals, folds), "fold_lag_ranks")
        # At most folds x k rows reach the driver: the chosen column names, not data.
        chosen = screening.select_fold_top_lags(ranks, k).orderBy("fold", "rank").collect()
        by_fold = {f.fold: [(r.feature, int(r.lag_days), r.feature_name) for r in chosen if r.fold == f.fold]
                   for f in folds}
        union = list(wf.selected)
        for picks in by_fold.values():
            union += [p for p in picks if p[2] not in {u[2] for u in union}]
        # One panel carries every lag any feature set needs, so all sets of a fold score the same rows.
        panel = flatten_signals(feature_panel(wf.observations, wf.axis, wf.signals, union), list(dict.fromkeys(u[2] for u in union)))
        panel = wf.materialize(panel.drop("signal_lags"), f"{name}_panel")
        settings = self._settings(models_)
        tasks = []
        for f in folds:
            fold_names = list(dict.fromkeys(p[2] for p in by_fold[f.fold]))
            needed = list(dict.fromkeys(wf.selected_names + fold_names))
            rows = panel.where(complete_for([*TARGET_LAG_FEATURES, *needed]))
            sets = {
                BASELINE: list(BASELINE_NUMERIC),
                AUGMENTED: list(BASELINE_NUMERIC) + list(wf.selected_names),
                FOLD_SELECTED: list(BASELINE_NUMERIC) + fold_names,
            }
            tasks.append((f.fold, splits.fold_rows(rows, f, "train"), splits.fold_rows(rows, f, "test"), sets))
        out = RunOutput()
        with ThreadPoolExecutor(max_workers=max(1, settings.parallel_fits)) as pool:
            for r in pool.map(lambda t: fit_grid(t[1], t[2], t[3], settings, fold=t[0]), tasks):
                self._add(out, r)
        results, _, _ = self._finish(out, name, folds=True)
        return results, ranks, by_fold

    def depth_sweep(self, depths: tuple[int, ...] = (4, 6, 8), dataset: str = AUGMENTED,
                    name: str = "forest_depth_sweep") -> DataFrame:
        """Forests of the backtest's settings at each maximum depth, on the same-window split of the feature
        table: test MAE, RMSE and R2, total tree nodes and wall-clock fit seconds per depth.

        Preprocessing is fitted once on the training rows and both splits are written, so every depth trains on
        identical rows. Fits run one after another so their times are comparable.
        """
        s = self.settings
        train, test = self.split(self.modelling_frame(self.wf.feature_table))
        prep = preprocess.Preprocessor(self.wf.feature_sets()[dataset]).fit(train)
        tr = self.wf.materialize(train, f"{name}_train")
        te = self.wf.materialize(test, f"{name}_test")
        n_train = tr.count()
        preds, sizes = [], []
        for depth in depths:
            start = time.perf_counter()
            model = models.fit_forest(tr, prep, "occupancy_rate", s.trees, s.min_leaf, s.seed, int(depth))
            sizes.append((int(depth), dataset, n_train, int(model.totalNumNodes), time.perf_counter() - start))
            preds.append(model.transform(te).select(*KEYS, "prediction").withColumn("max_depth", F.lit(int(depth))))
        scored = self.wf.materialize(union_all(preds), f"{name}_predictions")
        metrics = scored.groupBy("max_depth").agg(F.count(F.lit(1)).alias("test_rows"), *regression_metric_aggs())
        info = self.spark.createDataFrame(
            sizes, "max_depth int, dataset string, train_rows long, total_nodes long, fit_seconds double"
        )
        return info.join(metrics, "max_depth", "left").select(
            "max_depth", "dataset", "train_rows", "test_rows", "MAE", "RMSE", "R2", "total_nodes", "fit_seconds"
        )

    def home_signal_rows(self, name: str = "home_signal") -> tuple[DataFrame, DataFrame]:
        """Feature-table rows with market_code and ``home_signal``, and the lead chosen per market."""
        wf = self.wf
        screen = screening.market_signal_screen(wf.observations, wf.hotels, wf.markets, wf.signals)
        leads = wf.materialize(screening.market_home_leads(screen), f"{name}_leads")
        values = screening.home_signal_values(wf.axis, wf.signals, leads)
        # The value table holds at most (markets with a lead) x (axis dates) rows; with that bound measured it
        # is broadcast to the feature rows instead of shuffling them. The hotel join is left to the planner.
        values = broadcast_if_small(values, leads.count() * wf.axis.count(), 64)
        rows = (
            self.modelling_frame(wf.feature_table)
            .join(wf.hotels.select("hotel_id", "market_code"), "hotel_id")
            .join(values, ["market_code", "date"])
        )
        return rows, leads

    def home_signal(self, models_: tuple[str, ...] = (RIDGE,), name: str = "home_signal"):
        """Walk-forward folds of the feature table with two feature sets on the same rows: the baseline, and
        the baseline plus ``home_signal``, the value of the hotel's own market's strongest leading search
        signal at its lead lag. Rows are those whose market has such a signal with a value on the row's date.

        Returns (predictions with market_code, leads per market).
        """
        wf = self.wf
        rows, leads = self.home_signal_rows(name)
        table = wf.materialize(rows, f"{name}_rows")
        folds = splits.walk_forward_folds(wf.feature_table)
        sets = {BASELINE: list(BASELINE_NUMERIC), HOME_SIGNAL: list(BASELINE_NUMERIC) + ["home_signal"]}
        settings = self._settings(models_)
        tasks = [(f.fold, splits.fold_rows(table, f, "train"), splits.fold_rows(table, f, "test")) for f in folds]
        # A fold without home-signal rows on either side has nothing to fit or score.
        tasks = [t for t in tasks if t[1].limit(1).count() and t[2].limit(1).count()]
        out = RunOutput()
        with ThreadPoolExecutor(max_workers=max(1, settings.parallel_fits)) as pool:
            fits = pool.map(lambda t: fit_grid(t[1], t[2], sets, settings, fold=t[0], carry=("market_code",)), tasks)
            for r in fits:
                self._add(out, r)
        if not out.predictions:
            empty = table.select(*KEYS, "market_code", F.lit(None).cast("double").alias("prediction")).limit(0)
            out.predictions = [_with_labels(empty, BASELINE, RIDGE, 0)]
        preds = wf.materialize(union_all(out.predictions), f"{name}_predictions")
        return preds, leads

    # -- helpers --------------------------------------------------------------------------------------
    def _settings(self, models_):
        if models_ is None:
            return self.settings
        s = ModelSettings(**{**self.settings.__dict__, "models": tuple(models_)})
        return s

    def _finish(self, out: RunOutput, name: str, folds: bool):
        keys = (["fold"] if folds else []) + ["dataset", "model"]
        preds = self.wf.materialize(union_all(out.predictions), f"{name}_predictions")
        tr = train_rows_frame(self.spark, out.train_rows, with_fold=folds)
        results = self.wf.materialize(M.run_metrics(preds, keys, tr), f"{name}_results")
        self.wf.materialize(M.entity_metrics(preds, keys), f"{name}_by_hotel")
        imps = importances_frame(self.spark, out.importances)
        imps = imps if folds else imps.drop("fold")
        imps = self.wf.materialize(imps, f"{name}_importances")
        return results, preds, imps


def uplift(results: DataFrame, metric: str = "RMSE") -> DataFrame:
    """best_baseline_rmse - best_trends_rmse over a result table; positive means the signals helped."""
    base = F.min(F.when(F.col("dataset").startswith(BASELINE), F.col(metric)))
    aug = F.min(F.when(F.col("dataset").startswith(AUGMENTED), F.col(metric)))
    agg = results.agg(base.alias("best_baseline_rmse"), aug.alias("best_trends_rmse"))
    return agg.withColumn("uplift", F.col("best_baseline_rmse") - F.col("best_trends_rmse"))


def fold_selection_uplift(results: DataFrame, shared: DataFrame) -> DataFrame:
    """Per fold: best RMSE of each feature set over models, and the uplift of each signal set over the
    baseline (positive means the signals helped). ``shared`` holds (fold, shared_lags)."""
    best = results.groupBy("fold").agg(
        F.min("test_start_date").alias("test_start_date"), F.max("test_end_date").alias("test_end_date"),
        F.max("test_rows").alias("test_rows"),
        F.min(F.when(F.col("dataset") == BASELINE, F.col("RMSE"))).alias("baseline_rmse"),
        F.min(F.when(F.col("dataset") == AUGMENTED, F.col("RMSE"))).alias("all_dates_trends_rmse"),
        F.min(F.when(F.col("dataset") == FOLD_SELECTED, F.col("RMSE"))).alias("fold_trends_rmse"),
    )
    return best.join(shared, "fold", "left").select(
        "fold", "test_start_date", "test_end_date", "test_rows", "baseline_rmse", "all_dates_trends_rmse",
        "fold_trends_rmse",
        (F.col("baseline_rmse") - F.col("all_dates_trends_rmse")).alias("all_dates_uplift"),
        (F.col("baseline_rmse") - F.col("fold_trends_rmse")).alias("fold_uplift"),
        F.coalesce(F.col("shared_lags"), F.lit(0)).cast("int").alias("shared_lags"),
    )


def market_uplift(predictions: DataFrame, leads: DataFrame) -> DataFrame:
    """Per market: its home signal and lag, hotels and test rows, RMSE over every fold's test rows without
    and with the home signal (best over models), and the uplift; positive means the home signal helped."""
    per_run = predictions.groupBy("market_code", "dataset", "model").agg(
        F.countDistinct("hotel_id").alias("hotels"), F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg((F.col("prediction") - F.col("occupancy_rate")) ** 2)).alias("RMSE"),
    )
    best = per_run.groupBy("market_code").agg(
        F.max("hotels").alias("hotels"), F.max("test_rows").alias("test_rows"),
        F.min(F.when(F.col("dataset") == BASELINE, F.col("RMSE"))).alias("baseline_rmse"),
        F.min(F.when(F.col("dataset") == HOME_SIGNAL, F.col("RMSE"))).alias("home_signal_rmse"),
    )
    return leads.join(best, "market_code").select(
        "market_code", F.col("feature").alias("home_feature"), "lag_days", "pearson_r", "hotels", "test_rows",
        "baseline_rmse", "home_signal_rmse", (F.col("baseline_rmse") - F.col("home_signal_rmse")).alias("uplift"),
    )
