"""Forecasting jobs: modelling tables, splits, train-only statistics, naive rules and model comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.stats import regression_metric_aggs
from panelcast.operators.as_of import as_of_persistence
from panelcast.operators import features as feats
from panelcast.operators import metrics as M
from panelcast.operators import preprocess, splits
from panelcast.operators.forest import grow_forest
from panelcast.plans.backtest import (
    AUGMENTED, BASELINE, FOREST, PERSISTENCE, RIDGE, RULE, SEASONAL, Backtest, ModelSettings, fit_grid,
    fold_selection_uplift, market_uplift, rule_predictions, union_all, uplift,
)
from panelcast.plans.workflow import Workflow
from panelcast.sources import is_finished

RULE_LABELS = [f"{PERSISTENCE}_{RULE}", f"{SEASONAL}_{RULE}"]


# -- modelling tables -------------------------------------------------------------------------------------
def run_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The aligned modelling table, written as an export of keys, target and features."""
    return Workflow(spark, folder, name="feature_table").feature_table


def run_benchmark_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Modelling rows where the persistence rule can also predict."""
    bt = Workflow(spark, folder, name="benchmark_feature_table").benchmark_table
    return bt.select("hotel_id", "date", "occupancy_rate", "occupancy_lag_1", "occupancy_lag_7")


def run_complete_case_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, dates and date range kept by each feature set."""
    wf = Workflow(spark, folder, name="complete_case_counts")
    return feats.complete_case_counts(wf.feature_panel, wf.selected_names)


# -- splits -----------------------------------------------------------------------------------------------
def run_time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout role of every modelling row: the last fifth of its dates is the test period."""
    table = Workflow(spark, folder, name="time_split").feature_table
    return splits.time_split(table).select("hotel_id", "date", "role", "cut_date")


def run_walk_forward_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Boundaries of the four expanding walk-forward folds."""
    table = Workflow(spark, folder, name="walk_forward_folds").feature_table
    return splits.folds_frame(spark, splits.walk_forward_folds(table))


def run_assign_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Each modelling row's role in every walk-forward fold it belongs to."""
    table = Workflow(spark, folder, name="assign_folds").feature_table
    folds = splits.walk_forward_folds(table)
    return splits.assign_folds(table, folds).select("hotel_id", "date", F.col("fold").cast("int"), "role")


def run_fraction_folds(spark: SparkSession, folder: str) -> DataFrame:
    """The two expanding folds cut at 60% and 80% of the dates."""
    table = Workflow(spark, folder, name="fraction_folds").feature_table
    return splits.folds_frame(spark, splits.fraction_folds(table), "string")


# -- train-only statistics --------------------------------------------------------------------------------
def _holdout(wf: Workflow) -> DataFrame:
    return splits.time_split(feats.flatten_signals(wf.feature_table, wf.selected_names))


def run_entity_train_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel mean and sample deviation of occupancy over the training rows."""
    labelled = _holdout(Workflow(spark, folder, name="entity_train_stats"))
    return preprocess.entity_train_stats(labelled.where(F.col("role") == "train"))


def run_normalize_target(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy z-scored with each hotel's training statistics, train and test rows."""
    labelled = _holdout(Workflow(spark, folder, name="normalize_target"))
    stats = preprocess.entity_train_stats(labelled.where(F.col("role") == "train"))
    z = preprocess.normalize_target(labelled, stats)
    return z.select("hotel_id", "date", "role", "occupancy_rate", "occupancy_z")


def run_preprocess_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Training median, mean and scale of each numeric model input."""
    wf = Workflow(spark, folder, name="preprocess_stats")
    train = _holdout(wf).where(F.col("role") == "train")
    stats = preprocess.numeric_stats(train, wf.feature_sets()[AUGMENTED])
    return preprocess.stats_frame(spark, stats)


def run_category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Training hotels in one-hot slot order with their row counts."""
    train = _holdout(Workflow(spark, folder, name="category_levels")).where(F.col("role") == "train")
    return preprocess.category_levels(train)


# -- naive rules ------------------------------------------------------------------------------------------
def _rule_split(wf: Workflow):
    labelled = splits.time_split(wf.benchmark_table)
    return labelled.where(F.col("role") == "train"), labelled.where(F.col("role") == "test")


def _rules(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    wf = Workflow(spark, folder, name=name)
    train, test = _rule_split(wf)
    return train, union_all(rule_predictions(test))


def run_naive_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout test rows predicted by the previous observed occupancy."""
    _, preds = _rules(spark, folder, "naive_persistence")
    return preds.where(F.col("dataset") == PERSISTENCE)


def run_seasonal_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout test rows predicted by the occupancy seven observed rows earlier."""
    _, preds = _rules(spark, folder, "seasonal_naive")
    return preds.where(F.col("dataset") == SEASONAL)


def run_as_of_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Error per hotel of the persistence forecast when it may only use reports that had arrived in time."""
    wf = Workflow(spark, folder, name="as_of_persistence")
    return as_of_persistence(wf.reports, wf.observations)


def run_rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, RMSE and R2 of both naive rules on the holdout period."""
    train, preds = _rules(spark, folder, "rule_metrics")
    n_train = train.count()
    tr = spark.createDataFrame([(PERSISTENCE, RULE, n_train), (SEASONAL, RULE, n_train)],
                               "dataset string, model string, train_rows long")
    return M.run_metrics(preds, ["dataset", "model"], tr)


def run_rule_entity_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Naive-rule metrics per hotel on the holdout period."""
    _, preds = _rules(spark, folder, "rule_entity_metrics")
    return M.entity_metrics(preds, ["dataset", "model"]).select(
        "dataset", "model", "hotel_id", "test_rows", "MAE", "RMSE", "R2"
    )


def run_rule_dual_scale_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Persistence scored on the per-hotel z scale (train statistics) and back on the raw scale."""
    wf = Workflow(spark, folder, name="rule_dual_scale_metrics")
    train, test = _rule_split(wf)
    stats = preprocess.usable_stats(preprocess.entity_train_stats(train))
    scored = test.join(stats, "hotel_id").select(
        "hotel_id",
        ((F.col("occupancy_rate") - F.col("mean")) / F.col("std")).alias("actual_z"),
        ((F.col("occupancy_lag_1") - F.col("mean")) / F.col("std")).alias("pred_z"),
        "occupancy_rate",
        "mean",
        "std",
    ).withColumn("back", preprocess.denormalize(F.col("pred_z")))
    aggs = [
        F.count(F.lit(1)).alias("test_rows"),
        *regression_metric_aggs("actual_z", "pred_z", "_hotel_z"),
        *regression_metric_aggs("occupancy_rate", "back", "_raw_backtransformed"),
    ]
    pooled = scored.agg(*aggs).select(F.lit("pooled").alias("scope"), F.lit(None).cast("long").alias("hotel_id"), "*")
    per_hotel = scored.groupBy("hotel_id").agg(*aggs).select(F.lit("hotel").alias("scope"), "*")
    return pooled.unionByName(per_hotel)


def _rule_fold_metrics(wf: Workflow) -> DataFrame:
    """Rules in every walk-forward fold of the benchmark table, scored in one pass over the fold labels."""
    table = wf.benchmark_table
    folds = splits.walk_forward_folds(table)
    tagged = splits.assign_folds(table, folds)
    train_rows = tagged.where(F.col("role") == "train").groupBy("fold").agg(F.count(F.lit(1)).alias("train_rows"))
    test = tagged.where(F.col("role") == "test")
    preds = test.select(
        "fold", *["hotel_id", "date", "occupancy_rate"],
        F.explode(F.array(
            F.struct(F.lit(PERSISTENCE).alias("dataset"), F.col("occupancy_lag_1").alias("prediction")),
            F.struct(F.lit(SEASONAL).alias("dataset"), F.col("occupancy_lag_7").alias("prediction")),
        )).alias("_r"),
    ).select("fold", "hotel_id", "date", "occupancy_rate", "_r.dataset", F.lit(RULE).alias("model"), "_r.prediction")
    tr = train_rows.select("fold", F.explode(F.array(F.lit(PERSISTENCE), F.lit(SEASONAL))).alias("dataset"),
                           F.lit(RULE).alias("model"), "train_rows")
    out = M.run_metrics(preds, ["fold", "dataset", "model"], tr)
    return out.withColumn("fold", F.col("fold").cast("int"))


def run_rule_fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Naive-rule metrics in each walk-forward fold."""
    return _rule_fold_metrics(Workflow(spark, folder, name="rule_fold_metrics"))


def run_rule_fold_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation of the naive-rule metrics across folds."""
    return M.fold_summary(_rule_fold_metrics(Workflow(spark, folder, name="rule_fold_summary")))


def run_pivot_fold_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Fold-by-run RMSE matrix of the naive rules."""
    results = _rule_fold_metrics(Workflow(spark, folder, name="pivot_fold_metric"))
    return M.pivot_fold_metric(results, RULE_LABELS)


def run_forecast_error_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Naive-rule error and bias per calendar month of the test period."""
    _, preds = _rules(spark, folder, "forecast_error_by_month")
    return M.monthly_error(preds)


def _all_present(names: list[str]) -> F.Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


# -- learned models ---------------------------------------------------------------------------------------
def _single_model(spark: SparkSession, folder: str, model: str, name: str):
    wf = Workflow(spark, folder, name=name)
    bt = Backtest(wf)
    train, test = bt.split(bt.modelling_frame(wf.feature_table))
    sets = {AUGMENTED: wf.feature_sets()[AUGMENTED]}
    return fit_grid(train, test, sets, ModelSettings(models=(model,)))


def run_ridge_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge forecast of the holdout test rows from the signal-augmented features."""
    return _single_model(spark, folder, RIDGE, "ridge_forecast").predictions[0]


def run_forest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest forecast of the holdout test rows from the signal-augmented features."""
    return _single_model(spark, folder, FOREST, "forest_forecast").predictions[0]


def run_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importance of each input of the holdout random forest."""
    out = _single_model(spark, folder, FOREST, "feature_importances")
    rows = [(ds, feat, imp) for _, ds, _, feat, imp in out.importances]
    return spark.createDataFrame(rows, "dataset string, feature string, importance double")


def run_holdout_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature set on its own rows and cut; writes predictions, per-hotel metrics, importances, uplift."""
    wf = Workflow(spark, folder, name="holdout_comparison")
    results, _, _ = Backtest(wf).holdout()
    wf.materialize(uplift(results), "holdout_uplift")
    return results


def run_normalized_target_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout grid trained on per-hotel z-scores, scored on both scales."""
    results, _, _ = Backtest(Workflow(spark, folder, name="normalized_target_comparison")).normalized_target()
    return results


def run_same_window_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge and forest on both feature sets, all on the same rows and cut."""
    results, _, _ = Backtest(Workflow(spark, folder, name="same_window_comparison")).same_window()
    return results


def run_walk_forward_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge and forest grid refitted in each walk-forward fold; writes the fold summary."""
    wf = Workflow(spark, folder, name="walk_forward_comparison")
    results, _, _ = Backtest(wf).walk_forward()
    wf.materialize(M.fold_summary(results), "walk_forward_summary")
    return results


def run_same_window_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Learned models and naive rules ranked by RMSE on the same holdout rows."""
    wf = Workflow(spark, folder, name="same_window_benchmark")
    results, _, _ = Backtest(wf).same_window(wf.benchmark_table, with_rules=True, name="same_window_benchmark")
    return wf.materialize(M.rank_by(results, "RMSE"), "same_window_benchmark_ranked")


def run_walk_forward_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward summary of learned models and naive rules, ranked by mean RMSE."""
    wf = Workflow(spark, folder, name="walk_forward_benchmark")
    results, _, _ = Backtest(wf).walk_forward(wf.benchmark_table, with_rules=True, suffix="",
                                              name="walk_forward_benchmark")
    labels = [f"{d}_{m}" for d in (BASELINE, AUGMENTED) for m in (RIDGE, FOREST)] + RULE_LABELS
    wf.materialize(M.pivot_fold_metric(results, labels), "walk_forward_benchmark_rmse_matrix")
    return M.rank_by(M.fold_summary(results), "mean_RMSE")


def run_signal_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Best baseline RMSE minus best signal-augmented RMSE in the same-window comparison."""
    results, _, _ = Backtest(Workflow(spark, folder, name="signal_uplift")).same_window()
    return uplift(results)


def run_fold_signal_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward uplift of the signals when each fold picks its top eight signal lags from its own
    training dates, next to the uplift of the lags picked on all dates, with Ridge on the same rows.

    One row per fold: test period and rows, baseline RMSE, RMSE with the all-dates and the fold's own
    selection, both uplifts, and how many of the fold's eight lags the all-dates selection shares. Writes
    the per-run results, predictions and the fold ranking below the run's workspace.
    """
    wf = Workflow(spark, folder, name="fold_signal_uplift")
    results, _, by_fold = Backtest(wf).fold_selection()
    overall = set(wf.selected_names)
    shared = spark.createDataFrame(
        [(int(fold), sum(1 for p in picks if p[2] in overall)) for fold, picks in by_fold.items()],
        "fold int, shared_lags int",
    )
    return wf.materialize(fold_selection_uplift(results, shared), "fold_signal_uplift")


def run_forest_depth_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Forest error, size and fit time at maximum depths 4, 6 and 8 on the same-window split with the
    signal-augmented features (400 trees, at least 3 rows per leaf, seed 42), to choose the depth that
    large panels can afford: split statistics and trees grow about twice per extra level."""
    wf = Workflow(spark, folder, name="forest_depth_sensitivity")
    return wf.materialize(Backtest(wf).depth_sweep(), "forest_depth_sensitivity")


def run_market_signal_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Per home market, whether its own country's search data improves walk-forward Ridge forecasts of its
    hotels: the strongest own signal at a 7-28 position lead (from the market screen on all dates) is added
    to the baseline features, one pooled model per fold, and each market's test rows are scored with and
    without it. One row per market that has such a signal."""
    wf = Workflow(spark, folder, name="market_signal_uplift")
    preds, leads = Backtest(wf).home_signal()
    return wf.materialize(market_uplift(preds, leads), "market_signal_uplift")


def run_best_model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test series of the lowest-RMSE signal-augmented run of the same-window comparison."""
    results, preds, _ = Backtest(Workflow(spark, folder, name="best_model_predictions")).same_window()
    best = results.where(F.col("dataset") == AUGMENTED).orderBy(F.asc_nulls_last("RMSE"), "model").limit(1)
    chosen = preds.join(best.select("dataset", "model"), ["dataset", "model"], "left_semi")
    return chosen.select("hotel_id", "date", "occupancy_rate", "prediction", "model")


def run_walk_forward_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Forest importances refitted in each walk-forward fold."""
    _, _, imps = Backtest(Workflow(spark, folder, name="walk_forward_importances")).walk_forward()
    return imps.where(F.col("model") == FOREST).select(F.col("fold").cast("int"), "dataset", "feature", "importance")


def run_feature_ablation_folds(spark: SparkSession, folder: str, sizes=(0, 3, 5, 8), trees: int = 100) -> DataFrame:
    """Forest error in each fold as the baseline gains the top 0, 3, 5 or 8 signal lags; hotel as a numeric code.

    Each set keeps its own complete rows and its own two fraction folds; no preprocessing.
    """
    wf = Workflow(spark, folder, name="feature_ablation")
    codes = feats.entity_codes(wf.observations)
    frame = feats.flatten_signals(wf.feature_panel, wf.selected_names).join(codes, "hotel_id")
    rows = []
    for k in sizes:
        names = wf.selected_names[:k]
        label = "baseline" if k == 0 else f"baseline_top{k}"
        cols = ["hotel_code"] + feats.BASELINE_NUMERIC + names
        data = frame.where(feats.complete_for(feats.BASELINE_NUMERIC, []) & _all_present(names))
        for f in splits.fraction_folds(data):
            train, test = splits.fold_rows(data, f, "train"), splits.fold_rows(data, f, "test")
            model = grow_forest(train, [F.col(c) for c in cols], trees=trees, min_leaf=3, seed=42)
            pred = model.transform(test).select("occupancy_rate", "prediction")
            m = pred.agg(F.count("*").alias("n"), *regression_metric_aggs()).collect()[0]
            rows.append((label, f.fold, str(f.test_start), str(f.test_end), train.count(), m["n"], m["MAE"], m["RMSE"], m["R2"]))
    schema = (
        "feature_set string, fold string, test_start string, test_end string, train_rows long, test_rows long, "
        "MAE double, RMSE double, R2 double"
    )
    return wf.materialize(spark.createDataFrame(rows, schema), "feature_ablation_folds")


def run_feature_ablation(spark: SparkSession, folder: str, sizes=(0, 3, 5, 8), trees: int = 100) -> DataFrame:
    """Forest error as the baseline gains signal lags, averaged over the folds of ``run_feature_ablation_folds``."""
    return run_feature_ablation_folds(spark, folder, sizes, trees).groupBy("feature_set").agg(
        F.avg("MAE").alias("avg_MAE"), F.avg("RMSE").alias("avg_RMSE"), F.avg("R2").alias("avg_R2")
    )


# -- all stages -------------------------------------------------------------------------------------------
STAGES = ("holdout", "same_window", "walk_forward", "same_window_benchmark", "walk_forward_benchmark")


def _stage_results(bt: Backtest, stage: str) -> DataFrame:
    """(dataset, model, RMSE) of one stage; walk-forward stages report the mean of fold RMSEs."""
    wf = bt.wf
    if stage == "holdout":
        results = bt.holdout()[0]
    elif stage == "same_window":
        results = bt.same_window()[0]
    elif stage == "walk_forward":
        results = M.fold_summary(bt.walk_forward()[0]).withColumnRenamed("mean_RMSE", "RMSE")
    elif stage == "same_window_benchmark":
        results = bt.same_window(wf.benchmark_table, with_rules=True, name="same_window_benchmark")[0]
    else:
        folds = bt.walk_forward(wf.benchmark_table, with_rules=True, suffix="", name="walk_forward_benchmark")[0]
        results = M.fold_summary(folds).withColumnRenamed("mean_RMSE", "RMSE")
    return results.select("dataset", "model", "RMSE")


def stage_scoreboard(spark: SparkSession, folder: str, out: str, settings: ModelSettings | None = None) -> DataFrame:
    """Run every modelling stage in order, writing each stage's results under ``out``; a rerun resumes at
    the first stage without written results and reads the tables and fits that were finished for it. Returns per
    stage the best baseline, augmented and naive RMSE."""
    wf = Workflow(spark, folder, workspace=f"{out}/work", resume=True)
    bt = Backtest(wf, settings)
    for stage in STAGES:
        path = f"{out}/stages/{stage}"
        if not is_finished(spark, path):
            _stage_results(bt, stage).withColumn("stage", F.lit(stage)).write.mode("overwrite").parquet(path)
    stages = spark.read.parquet(*[f"{out}/stages/{s}" for s in STAGES])
    best = stages.groupBy("stage").agg(
        F.min(F.when(F.col("dataset").startswith(BASELINE), F.col("RMSE"))).alias("best_baseline_rmse"),
        F.min(F.when(F.col("dataset").startswith(AUGMENTED), F.col("RMSE"))).alias("best_trends_rmse"),
        F.min(F.when(F.col("model") == RULE, F.col("RMSE"))).alias("best_naive_rmse"),
    )
    return best.withColumn("uplift", F.col("best_baseline_rmse") - F.col("best_trends_rmse"))


def run_stage_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every modelling stage in order with the best baseline, augmented and naive RMSE."""
    from panelcast.session import new_workspace

    return stage_scoreboard(spark, folder, new_workspace(spark, "stage_scoreboard"))
