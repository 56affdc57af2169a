"""Signal screening: same-day and lagged correlations of search signals with occupancy.

A signal has one value per date, shared by every property reporting that date. Pooled moments over
(property, date) pairs therefore factor through per-date sums of the target: the panel is reduced to one
row per date *before* it meets the signals, and the join fans out over dates x signals x lags instead of
rows x signals x lags. The result is exact, and the shuffle no longer grows with the number of properties.
Sums that differ per property, or need the target's ranks, are matrix products along the date axis
(``date_matrices``), so the pairs themselves never become rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.stats import pearson_from_moments, t_test_p_value
from panelcast.operators.date_matrices import VALUE_RANGES, hotel_signal_sums, target_rank_sums
from panelcast.operators.panel import SIGNAL_LAGS, date_axis, signal_lags

MIN_PAIRS = 11
ROBUST_MIN_PAIRS = 10


def date_target_stats(observations: DataFrame, targets=("occupancy_rate",), date_col: str = "stay_date") -> DataFrame:
    """Per date: count, sum, sum of squares, min and max of each target (NULLs skipped)."""
    aggs = []
    for t in targets:
        c = F.col(t)
        aggs += [
            F.count(c).alias(f"{t}__n"),
            F.sum(c).alias(f"{t}__s"),
            F.sum(c * c).alias(f"{t}__ss"),
            F.min(c).alias(f"{t}__min"),
            F.max(c).alias(f"{t}__max"),
        ]
    return observations.groupBy(F.col(date_col).alias("date")).agg(*aggs)


def axis_signals(axis: DataFrame, signals: DataFrame) -> DataFrame:
    """Same-day signal values on axis dates, in the long lag form with lag_days 0."""
    ax = F.broadcast(axis.select("date"))
    return signals.join(ax, signals["obs_date"] == ax["date"]).select(
        "date", "feature", F.lit(0).cast("int").alias("lag_days"), F.col("value").alias("lagged_value")
    )


def pooled_moments(stats: DataFrame, lagged: DataFrame, keys: list[str], target: str = "occupancy_rate",
                   broadcast_stats: bool = True) -> DataFrame:
    """Moments of (target, lagged signal) pairs pooled over properties, per ``keys``.

    ``stats`` is date_target_stats (one row per date, bounded by the calendar, so it is broadcast; with
    extra grouping columns such as a fold it may be larger, and the planner decides); ``lagged`` is long
    form (date, keys..., lagged_value).
    """
    n_d = F.col(f"{target}__n")
    x = F.col("lagged_value")
    joined = lagged.join(F.broadcast(stats) if broadcast_stats else stats, "date").where(n_d > 0)
    return joined.groupBy(*keys).agg(
        F.sum(n_d).alias("n"),
        F.sum(n_d * x).alias("sx"),
        F.sum(n_d * x * x).alias("sxx"),
        F.sum(f"{target}__s").alias("sy"),
        F.sum(f"{target}__ss").alias("syy"),
        F.sum(x * F.col(f"{target}__s")).alias("sxy"),
        F.min(x).alias("xmin"),
        F.max(x).alias("xmax"),
        F.min(f"{target}__min").alias("ymin"),
        F.max(f"{target}__max").alias("ymax"),
    )


def pooled_r():
    return pearson_from_moments(
        "n", "sx", "sy", "sxx", "syy", "sxy", F.col("xmin") < F.col("xmax"), F.col("ymin") < F.col("ymax")
    )


def lag_sweep(observations: DataFrame, signals: DataFrame, lags=SIGNAL_LAGS, min_n: int = MIN_PAIRS,
              axis: DataFrame | None = None) -> DataFrame:
    """lag_days, feature, n, pearson_r, pearson_p for every signal and lag with at least ``min_n`` pairs
    and a signal that varies over them; pearson_r is NULL when the target does not vary."""
    axis = date_axis(observations) if axis is None else axis
    stats = date_target_stats(observations)
    lagged = signal_lags(axis, signals, lags)
    m = pooled_moments(stats, lagged, ["feature", "lag_days"])
    m = m.where((F.col("n") >= min_n) & (F.col("xmin") < F.col("xmax")))
    r = pooled_r()
    return m.select(
        F.col("lag_days").cast("int").alias("lag_days"),
        "feature",
        F.col("n").cast("long").alias("n"),
        r.alias("pearson_r"),
        t_test_p_value(r, F.col("n")).alias("pearson_p"),
    )


def _average_ranks(df: DataFrame, group: str, value: str, weight: str) -> DataFrame:
    """Average rank of each distinct ``value`` within ``group``, rows weighted by ``weight`` (ties share
    their mean rank). Returns (group, value, rank)."""
    counts = df.groupBy(group, value).agg(F.sum(weight).alias("_w"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_w").over(w), F.lit(0))
    return counts.select(group, value, (below + (F.col("_w") + F.lit(1)) / F.lit(2.0)).alias(f"{value}_rank"))


def spearman_same_day(observations: DataFrame, signals: DataFrame, axis: DataFrame | None = None) -> DataFrame:
    """feature and spearman_rho of same-day (occupancy, signal) pairs pooled over properties.

    A signal's own ranks follow from one row per date. The target's ranks differ between signals that cover different
    dates; their sums come from products of the counts per value and date with each signal's dates, range by range.
    """
    axis = date_axis(observations) if axis is None else axis
    rated = observations.where(F.col("occupancy_rate").isNotNull())
    places = F.broadcast(axis.select("date", "position"))
    hist = rated.groupBy(F.col("stay_date").alias("date"), F.col("occupancy_rate").alias("y")).agg(F.count(F.lit(1)).alias("c"))
    per_date = rated.groupBy(F.col("stay_date").alias("date")).agg(F.count(F.lit(1)).alias("c"))
    xs = axis_signals(axis, signals).where("lagged_value is not null").select("date", "feature", F.col("lagged_value").alias("x"))
    xs = xs.join(F.broadcast(per_date), "date")
    ranked = xs.join(_average_ranks(xs, "feature", "x", "c"), ["feature", "x"]).join(places, "date")
    shares = [i / VALUE_RANGES for i in range(1, VALUE_RANGES)]
    bounds = sorted(set(rated.approxQuantile("occupancy_rate", shares, 0.005)))
    parts = target_rank_sums(hist.join(places, "date"), ranked, bounds)
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("double")
    b, n = F.col("below"), F.col("n")
    y = parts.withColumn("below", below).groupBy("feature").agg(
        F.sum(n).alias("n"),
        F.sum("sx").alias("sx"),
        F.sum(n * b + F.col("sr")).alias("sy"),
        F.sum(n * b * b + 2 * b * F.col("sr") + F.col("srr")).alias("syy"),
        F.sum(F.col("sx") * b + F.col("sxr")).alias("sxy"),
        F.sum("distinct_values").alias("ymax"),
    )
    a, c = F.col("x_rank"), F.col("c")
    x = ranked.groupBy("feature").agg(F.sum(c * a * a).alias("sxx"), F.min(a).alias("xmin"), F.max(a).alias("xmax"))
    return y.withColumn("ymin", F.lit(1)).join(x, "feature").select("feature", pooled_r().alias("spearman_rho"))


def same_day_screen(observations: DataFrame, signals: DataFrame, min_n: int = MIN_PAIRS,
                    axis: DataFrame | None = None) -> DataFrame:
    """Same-day Pearson and Spearman correlation of each signal with occupancy, pooled over properties.

    A signal gets no row with fewer than ``min_n`` pairs or when it is constant over its pairs. The
    p-values treat pooled, autocorrelated daily pairs as independent, so read them as a screen, not a test.
    """
    axis = date_axis(observations) if axis is None else axis
    stats = date_target_stats(observations)
    m = pooled_moments(stats, axis_signals(axis, signals), ["feature"])
    m = m.where((F.col("n") >= min_n) & (F.col("xmin") < F.col("xmax")))
    r = pooled_r()
    pearson = m.select("feature", F.col("n").cast("long").alias("n"), r.alias("pearson_r"))
    rho = spearman_same_day(observations, signals, axis)
    out = pearson.join(rho, "feature", "left")
    return out.select(
        "feature",
        "n",
        "pearson_r",
        t_test_p_value(F.col("pearson_r"), F.col("n")).alias("pearson_p"),
        "spearman_rho",
        t_test_p_value(F.col("spearman_rho"), F.col("n")).alias("spearman_p"),
    )


def best_lag_per_signal(sweep: DataFrame) -> DataFrame:
    """Per signal, the lag with the largest signed r (ties to the smaller lag)."""
    w = Window.partitionBy("feature").orderBy(F.desc("pearson_r"), F.asc("lag_days"))
    best = sweep.where(F.col("pearson_r").isNotNull()).withColumn("_rn", F.row_number().over(w))
    return best.where(F.col("_rn") == 1).select("feature", "lag_days", "pearson_r", "n")


def rank_lags(sweep: DataFrame) -> DataFrame:
    """Every (signal, lag) with an r, ranked by |r| descending, then feature and lag ascending.

    The ranking window is global, but it runs over the sweep result (signals x lags rows), not over data.
    """
    rows = sweep.where(F.col("pearson_r").isNotNull()).select(
        "feature", "lag_days", F.col("pearson_r").alias("pearson"), F.abs("pearson_r").alias("abs_pearson"), "n"
    )
    w = Window.orderBy(F.desc("abs_pearson"), F.asc("feature"), F.asc("lag_days"))
    return rows.withColumn("rank", F.row_number().over(w).cast("int"))


def lag_feature_name() -> F.Column:
    """Column name of a (signal, lag) pair among the forecasting features: '<feature>_lag_<lag_days>'."""
    return F.concat(F.col("feature"), F.lit("_lag_"), F.col("lag_days").cast("string")).alias("feature_name")


def select_top_lags(ranked: DataFrame, k: int = 8) -> DataFrame:
    """The first ``k`` ranked pairs with the column name the forecasting features use."""
    top = ranked.where(F.col("rank") <= k)
    return top.select("rank", "feature", "lag_days", lag_feature_name(), "abs_pearson")


def top_lag_correlations(sweep: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with the highest signed r (NULLs last), ranked 1..k."""
    w = Window.orderBy(F.desc_nulls_last("pearson_r"), F.asc("feature"), F.asc("lag_days"))
    ranked = sweep.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rank", "feature", "lag_days", "pearson_r", "n")


def entity_zscore(observations: DataFrame) -> DataFrame:
    """occupancy_z over each property's full history; NULL for one observation or zero deviation."""
    w = Window.partitionBy("hotel_id")
    z = F.try_divide(F.col("occupancy_rate") - F.avg("occupancy_rate").over(w), F.stddev_samp("occupancy_rate").over(w))
    return observations.select("hotel_id", "stay_date", "occupancy_rate", z.alias("occupancy_z"))


def _robust_r(m: DataFrame, prefix: str, min_n: int):
    r = pearson_from_moments(
        f"{prefix}n", f"{prefix}sx", f"{prefix}sy", f"{prefix}sxx", f"{prefix}syy", f"{prefix}sxy",
        F.col(f"{prefix}xmin") < F.col(f"{prefix}xmax"), F.col(f"{prefix}ymin") < F.col(f"{prefix}ymax"),
    )
    return F.when(F.col(f"{prefix}n") >= min_n, r)


def target_correlations(observations: DataFrame, signals: DataFrame, lags=(0,), min_n: int = MIN_PAIRS,
                        axis: DataFrame | None = None) -> DataFrame:
    """Correlation of every signal and lag (0 = same day) with occupancy and with full-history per-property
    z-scores, each with its p-value; ``n`` counts the z-score pairs. Every (signal, lag) gets a row."""
    axis = date_axis(observations) if axis is None else axis
    z = entity_zscore(observations)
    stats = date_target_stats(z, ("occupancy_rate", "occupancy_z"))
    same = [k for k in lags if k == 0]
    shifted = [k for k in lags if k != 0]
    parts = []
    if same:
        parts.append(axis_signals(axis, signals))
    if shifted:
        parts.append(signal_lags(axis, signals, shifted))
    lagged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    keys = ["feature", "lag_days"]
    raw = pooled_moments(stats, lagged, keys, "occupancy_rate")
    zm = pooled_moments(stats, lagged, keys, "occupancy_z")
    raw = raw.select(*keys, *[F.col(c).alias(f"r_{c}") for c in raw.columns if c not in keys])
    zm = zm.select(*keys, *[F.col(c).alias(f"z_{c}") for c in zm.columns if c not in keys])
    grid = signals.select("feature").distinct().select(
        "feature", F.explode(F.array(*[F.lit(int(k)) for k in lags])).alias("lag_days")
    )
    out = grid.join(raw, keys, "left").join(zm, keys, "left")
    pr, pz = _robust_r(out, "r_", min_n), _robust_r(out, "z_", min_n)
    return out.select(
        "feature",
        F.col("lag_days").cast("int").alias("lag_days"),
        F.col("z_n").cast("long").alias("n"),
        pr.alias("pearson_raw"),
        t_test_p_value(pr, F.col("r_n")).alias("pearson_p_raw"),
        pz.alias("pearson_hotel_z"),
        t_test_p_value(pz, F.col("z_n")).alias("pearson_p_hotel_z"),
        (F.abs(pz) - F.abs(pr)).alias("abs_change"),
    )


def robustness(observations: DataFrame, signals: DataFrame, lags=(0,), min_n: int = ROBUST_MIN_PAIRS,
               axis: DataFrame | None = None) -> DataFrame:
    """Raw against z-scored correlation of every signal and lag; abs_delta = |z r| - |raw r|."""
    both = target_correlations(observations, signals, lags, min_n, axis)
    return both.select("feature", "lag_days", "pearson_raw", "pearson_hotel_z", F.col("abs_change").alias("abs_delta"))


def best_normalized_lags(correlations: DataFrame) -> DataFrame:
    """Per signal, the lag with the largest signed z-score correlation (ties to the smaller lag), ranked."""
    best = Window.partitionBy("feature").orderBy(F.desc("pearson_hotel_z"), "lag_days")
    rows = correlations.where("pearson_hotel_z is not null").withColumn("_rn", F.row_number().over(best)).where("_rn = 1")
    place = F.row_number().over(Window.orderBy(F.desc("pearson_hotel_z"), "feature")).cast("int")
    return rows.select(place.alias("rank"), *correlations.columns)


def best_lag_overlay(observations: DataFrame, signals: DataFrame, ranked: DataFrame,
                     axis: DataFrame | None = None) -> DataFrame:
    """Daily mean occupancy beside the rank-1 lagged signal, both z-scored over the returned rows.

    The statistics windows have no partition key; they run over one row per axis date.
    """
    axis = date_axis(observations) if axis is None else axis
    top = ranked.where(F.col("rank") == 1).select("feature", "lag_days").collect()
    daily = observations.groupBy(F.col("stay_date").alias("date")).agg(F.avg("occupancy_rate").alias("mean_occupancy"))
    if top:
        feature, lag = top[0]["feature"], int(top[0]["lag_days"])
        lagged = signal_lags(axis, signals.where(F.col("feature") == feature), (lag,)).select(
            "date", F.col("lagged_value").alias("lagged_signal")
        )
        daily = daily.join(lagged, "date", "left")
    else:
        daily = daily.withColumn("lagged_signal", F.lit(None).cast("double"))
    w = Window.partitionBy()

    def z(c):
        return F.try_divide(F.col(c) - F.avg(c).over(w), F.stddev_samp(c).over(w))

    return daily.select("date", "mean_occupancy", "lagged_signal", z("mean_occupancy").alias("target_z"),
                        z("lagged_signal").alias("signal_z"))


def per_hotel_lag_screen(observations: DataFrame, signals: DataFrame, lags=(0,) + tuple(SIGNAL_LAGS),
                         min_n: int = MIN_PAIRS, axis: DataFrame | None = None) -> DataFrame:
    """Correlation of each signal and lag with each property's own occupancy, for at least ``min_n`` pairs on which both
    vary; the sums over pairs are matrix products, so no pair becomes a row."""
    axis = date_axis(observations) if axis is None else axis
    m = hotel_signal_sums(observations, signals, axis, lags, min_n)
    r = pearson_from_moments("n", "sx", "sy", "sxx", "syy", "sxy", F.lit(True), F.lit(True))
    return m.select("hotel_id", "feature", "lag_days", "n", r.alias("pearson_r"))


def _feature_prefixes(features: DataFrame) -> DataFrame:
    """(feature, prefix) for every prefix of a feature name that ends at an underscore, from 'trends_x_' on."""
    parts = F.split(F.col("feature"), "_")
    prefixes = F.transform(
        F.sequence(F.lit(2), F.greatest(F.size(parts) - 1, F.lit(2))),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "_"), F.lit("_")),
    )
    return features.select("feature", F.explode(prefixes).alias("prefix"))


def market_signal_screen(observations: DataFrame, hotels: DataFrame, markets: DataFrame, signals: DataFrame,
                         lags=(0,) + tuple(SIGNAL_LAGS), min_n: int = MIN_PAIRS) -> DataFrame:
    """Correlate each market's daily mean occupancy with its own country's signals at several lags.

    Each market has its own date axis (its sorted series dates); lag k takes the signal k positions
    earlier on it. A signal belongs to a market when its name starts with 'trends_' + slug(country) + '_';
    the match is an equi-join on the candidate prefixes of each signal name.
    """
    from panelcast.functions.text import slug

    series = (
        observations.join(hotels.select("hotel_id", "market_code"), "hotel_id")
        .groupBy("market_code", F.col("stay_date").alias("date"))
        .agg(F.avg("occupancy_rate").alias("y"))
    )
    w = Window.partitionBy("market_code").orderBy("date")
    axis = series.select("market_code", "date", "y", (F.row_number().over(w) - 1).alias("position"))
    prefixes = _feature_prefixes(signals.select("feature").distinct())
    own = markets.select("market_code", F.concat(F.lit("trends_"), slug("country_name"), F.lit("_")).alias("prefix"))
    feature_market = prefixes.join(F.broadcast(own), "prefix").select("market_code", "feature").distinct()
    sig = signals.join(feature_market, "feature").join(
        axis.select("market_code", F.col("date").alias("obs_date"), "position"), ["market_code", "obs_date"]
    )
    shifted = sig.select(
        "market_code", "feature", "value",
        F.explode(F.array(*[F.lit(int(k)) for k in lags])).alias("lag_days"), "position",
    ).withColumn("position", F.col("position") + F.col("lag_days"))
    pairs = shifted.join(axis.select("market_code", "position", "y"), ["market_code", "position"])
    x, y = F.col("value"), F.col("y")
    m = pairs.groupBy("market_code", "feature", "lag_days").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"), F.min(x).alias("xmin"), F.max(x).alias("xmax"),
        F.min(y).alias("ymin"), F.max(y).alias("ymax"),
    )
    m = m.where((F.col("n") >= min_n) & (F.col("xmin") < F.col("xmax")) & (F.col("ymin") < F.col("ymax")))
    return m.select("market_code", "feature", F.col("lag_days").cast("int").alias("lag_days"),
                    F.col("n").cast("long").alias("n"), pooled_r().alias("pearson_r"))


def best_market_leads(market_screen: DataFrame) -> DataFrame:
    """Per market and own signal, the lag with the largest signed r (ties to the smaller lag)."""
    w = Window.partitionBy("market_code", "feature").orderBy(F.desc("pearson_r"), F.asc("lag_days"))
    best = market_screen.where(F.col("pearson_r").isNotNull()).withColumn("_rn", F.row_number().over(w))
    return best.where(F.col("_rn") == 1).drop("_rn")


def fold_lag_ranks(observations: DataFrame, axis: DataFrame, signals: DataFrame, folds) -> DataFrame:
    """Signal-lag ranking per walk-forward fold from observations dated up to the fold's last training date.

    The observations are reduced to one row of target sums per date first; each date row is then tagged
    with every fold whose training block reaches it, so the fan-out is folds x dates x signals x lags and
    the observation scan is aggregated once. Lags still count positions on the whole panel's date axis,
    which only reaches back in time: no target dated after a fold's training block enters its ranking.
    """
    per_date = date_target_stats(observations)
    tags = [F.when(F.col("date") <= F.lit(f.train_end), F.lit(f.fold)) for f in folds]
    stats = per_date.select("*", F.explode(F.array(*tags)).alias("fold")).where(F.col("fold").isNotNull())
    lagged = signal_lags(axis, signals)
    m = pooled_moments(stats, lagged, ["fold", "feature", "lag_days"], broadcast_stats=False)
    m = m.where((F.col("n") >= MIN_PAIRS) & (F.col("xmin") < F.col("xmax")))
    rows = m.select("fold", "feature", F.col("lag_days").cast("int"), F.col("n").cast("long"), pooled_r().alias("pearson"))
    rows = rows.where(F.col("pearson").isNotNull()).withColumn("abs_pearson", F.abs("pearson"))
    w = Window.partitionBy("fold").orderBy(F.desc("abs_pearson"), F.asc("feature"), F.asc("lag_days"))
    return rows.select(F.col("fold").cast("int"), "feature", "lag_days", "pearson", "abs_pearson", "n",
                       F.row_number().over(w).cast("int").alias("rank"))


def select_fold_top_lags(fold_ranks: DataFrame, k: int = 8) -> DataFrame:
    """Per fold, the first ``k`` ranked pairs with their forecasting column names (folds x k rows at most)."""
    top = fold_ranks.where(F.col("rank") <= k)
    return top.select("fold", "rank", "feature", "lag_days", lag_feature_name(), "abs_pearson")


def market_home_leads(market_screen: DataFrame, lags=SIGNAL_LAGS) -> DataFrame:
    """Per market, the one own-country signal and lead lag (from ``lags``) with the largest signed r; ties go
    to the smaller lag, then the feature name. One row per market with a usable own signal."""
    leads = market_screen.where(F.col("pearson_r").isNotNull() & F.col("lag_days").isin(*[int(k) for k in lags]))
    w = Window.partitionBy("market_code").orderBy(F.desc("pearson_r"), F.asc("lag_days"), F.asc("feature"))
    best = leads.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return best.select("market_code", "feature", "lag_days", "pearson_r")


def home_signal_values(axis: DataFrame, signals: DataFrame, leads: DataFrame) -> DataFrame:
    """(market_code, date, home_signal) from each market's chosen signal shifted by its lead lag on the panel's
    date axis. The result has at most markets x dates rows, bounded by the calendar and the market list."""
    lagged = signal_lags(axis, signals.join(leads.select("feature").distinct(), "feature", "left_semi"))
    return lagged.join(leads.select("market_code", "feature", "lag_days"), ["feature", "lag_days"]).select(
        "market_code", "date", F.col("lagged_value").alias("home_signal")
    )
