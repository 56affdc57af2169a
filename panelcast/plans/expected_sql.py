"""Plain SQL statements of what the jobs return, over the source tables registered as views under their
own names (occupancy_reports, search_interest, hotels, markets). They are written for DuckDB and serve as
independent statements of the expected results: the tests run each job and the matching statement over the
same tables and compare the rows.

They restate the semantics the slow, obvious way (window ranking for current rows, row-level joins for
lags, built-in ``corr``), so they share no code path with the Spark jobs.
"""

from __future__ import annotations


def _slug(col: str) -> str:
    return (
        f"trim(regexp_replace(lower(strip_accents(replace(replace({col}, 'ø', 'o'), 'Ø', 'o'))), "
        f"'[^a-z0-9]+', '_', 'g'), '_')"
    )


USABLE_REPORTS = """usable AS (
  SELECT DISTINCT report_id, hotel_id, stay_date, occupancy_rate, timezone('UTC', received_at) AS received_at
  FROM occupancy_reports
  WHERE occupancy_rate IS NOT NULL AND NOT isnan(occupancy_rate) AND occupancy_rate >= 0)"""

OBSERVATIONS = USABLE_REPORTS + """,
obs AS (
  SELECT hotel_id, stay_date, occupancy_rate, report_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY hotel_id, stay_date ORDER BY received_at DESC, report_id DESC) AS rn
    FROM usable) WHERE rn = 1)"""

SIGNALS = f"""sig AS (
  SELECT obs_date, feature, value, export_id FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_date, feature ORDER BY fetched_at DESC, export_id DESC) AS rn
    FROM (SELECT DISTINCT obs_date, 'trends_' || {_slug('country')} || '_' || {_slug('keyword')} AS feature,
                 score AS value, export_id, fetched_at
          FROM search_interest WHERE score IS NOT NULL AND NOT isnan(score))) WHERE rn = 1)"""

AXIS = """axis AS (
  SELECT d AS date, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS position
  FROM (SELECT DISTINCT stay_date AS d FROM obs))"""

SIGNAL_LAGS = """slags AS (
  SELECT a2.date, s.feature, CAST(k.lag_days AS INTEGER) AS lag_days, s.value AS lagged_value
  FROM sig s JOIN axis a1 ON s.obs_date = a1.date
  JOIN (VALUES (7), (14), (21), (28)) AS k(lag_days) ON TRUE
  JOIN axis a2 ON a2.position = a1.position + k.lag_days)"""

BASE = "WITH " + OBSERVATIONS + ",\n" + SIGNALS + ",\n" + AXIS + ",\n" + SIGNAL_LAGS

CURRENT_OBSERVATIONS = "WITH " + OBSERVATIONS + "\nSELECT * FROM obs"

QUARANTINED_REPORTS = """
SELECT report_id, any_value(hotel_id) AS hotel_id, any_value(stay_date) AS stay_date,
       any_value(timezone('UTC', received_at)) AS received_at, any_value(source) AS source,
       any_value(CASE WHEN occupancy_rate IS NULL OR isnan(occupancy_rate) THEN 'missing_rate'
                      ELSE 'negative_rate' END) AS reason
FROM occupancy_reports
WHERE occupancy_rate IS NULL OR isnan(occupancy_rate) OR occupancy_rate < 0
GROUP BY report_id"""

CURRENT_SIGNALS = "WITH " + SIGNALS + "\nSELECT * FROM sig"

PANEL_DATE_AXIS = BASE + "\nSELECT date, position FROM axis"

OCCUPANCY_TARGET_LAGS = "WITH " + OBSERVATIONS + """
SELECT hotel_id, stay_date AS date, occupancy_rate,
  lag(occupancy_rate, 1) OVER w AS occupancy_lag_1, lag(occupancy_rate, 7) OVER w AS occupancy_lag_7,
  lag(occupancy_rate, 14) OVER w AS occupancy_lag_14, lag(occupancy_rate, 28) OVER w AS occupancy_lag_28
FROM obs WINDOW w AS (PARTITION BY hotel_id ORDER BY stay_date)"""

LONG_SIGNAL_LAGS = BASE + "\nSELECT date, feature, lag_days, lagged_value FROM slags"

HOTEL_DAY_POSITIONS = "WITH " + OBSERVATIONS + """
SELECT hotel_id, stay_date, occupancy_rate,
  CAST(row_number() OVER w - 1 AS INTEGER) AS position,
  CAST(stay_date - lag(stay_date) OVER w AS INTEGER) AS gap_days
FROM obs WINDOW w AS (PARTITION BY hotel_id ORDER BY stay_date)"""

OBSERVATION_CALENDAR = "WITH " + OBSERVATIONS + """
SELECT hotel_id, stay_date AS date, CAST(month(stay_date) AS INTEGER) AS month,
  CAST(isodow(stay_date) - 1 AS INTEGER) AS day_of_week, CAST(weekofyear(stay_date) AS INTEGER) AS week_of_year,
  CAST(dayofyear(stay_date) AS INTEGER) AS day_of_year,
  sin(2 * pi() * dayofyear(stay_date) / 365.25) AS doy_sin, cos(2 * pi() * dayofyear(stay_date) / 365.25) AS doy_cos
FROM obs"""

HOTEL_CODES = "WITH " + OBSERVATIONS + """
SELECT hotel_id, CAST(row_number() OVER (ORDER BY hotel_id) - 1 AS INTEGER) AS hotel_code
FROM (SELECT DISTINCT hotel_id FROM obs)"""

HOTEL_FILE_SLUGS = """
SELECT hotel_id, hotel_name, replace(replace(lower(hotel_name), ' ', '_'), '/', '_') AS slug FROM hotels"""

LAG_PEARSON = BASE + """,
sweep AS (
  SELECT l.lag_days, l.feature, count(*) AS n,
    CASE WHEN min(o.occupancy_rate) < max(o.occupancy_rate) THEN corr(o.occupancy_rate, l.lagged_value) END AS pearson_r
  FROM obs o JOIN slags l ON l.date = o.stay_date
  GROUP BY l.lag_days, l.feature
  HAVING count(*) >= 11 AND min(l.lagged_value) < max(l.lagged_value))"""

BEST_LAG_PER_SIGNAL = LAG_PEARSON + """
SELECT feature, lag_days, pearson_r, n FROM (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY pearson_r DESC, lag_days) AS rn
  FROM sweep WHERE pearson_r IS NOT NULL) WHERE rn = 1"""

RANKED = LAG_PEARSON + """,
ranked AS (
  SELECT feature, lag_days, pearson_r AS pearson, abs(pearson_r) AS abs_pearson, n,
    CAST(row_number() OVER (ORDER BY abs(pearson_r) DESC, feature, lag_days) AS INTEGER) AS rank
  FROM sweep WHERE pearson_r IS NOT NULL)"""

RANKED_LAGS = RANKED + "\nSELECT * FROM ranked"

TOP_LAG_FEATURES = RANKED + """
SELECT rank, feature, lag_days, feature || '_lag_' || CAST(lag_days AS VARCHAR) AS feature_name, abs_pearson
FROM ranked WHERE rank <= 8"""

TOP_SIGNED_LAGS = LAG_PEARSON + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY pearson_r DESC NULLS LAST, feature, lag_days) AS INTEGER) AS rank,
    feature, lag_days, pearson_r, n FROM sweep) WHERE rank <= 10"""

ZSCORED = """zobs AS (
  SELECT hotel_id, stay_date, occupancy_rate,
    CASE WHEN stddev_samp(occupancy_rate) OVER h > 0
         THEN (occupancy_rate - avg(occupancy_rate) OVER h) / stddev_samp(occupancy_rate) OVER h END AS occupancy_z
  FROM obs WINDOW h AS (PARTITION BY hotel_id))"""

HOTEL_ZSCORES = "WITH " + OBSERVATIONS + ",\n" + ZSCORED + "\nSELECT * FROM zobs"


def _robust(lagged: str, keys: str, grid: str) -> str:
    return BASE + ",\n" + ZSCORED + f""",
pairs AS (SELECT {keys}, z.occupancy_rate AS y, z.occupancy_z AS yz, l.lagged_value AS x
          FROM zobs z JOIN {lagged} l ON l.date = z.stay_date),
raw AS (SELECT {keys}, CASE WHEN count(*) >= 10 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS r
        FROM pairs GROUP BY {keys}),
zz AS (SELECT {keys}, CASE WHEN count(*) >= 10 AND min(x) < max(x) AND min(yz) < max(yz) THEN corr(yz, x) END AS r
       FROM pairs WHERE yz IS NOT NULL GROUP BY {keys}),
grid AS ({grid})
SELECT g.*, raw.r AS pearson_raw, zz.r AS pearson_hotel_z, abs(zz.r) - abs(raw.r) AS abs_delta
FROM grid g LEFT JOIN raw USING ({keys}) LEFT JOIN zz USING ({keys})"""


SAME_DAY_ROBUSTNESS = _robust(
    "(SELECT a.date, s.feature, s.value AS lagged_value FROM sig s JOIN axis a ON a.date = s.obs_date)",
    "feature",
    "SELECT DISTINCT feature FROM sig",
)

LAG_ROBUSTNESS = _robust(
    "slags",
    "feature, lag_days",
    "SELECT DISTINCT s.feature, CAST(k.lag_days AS INTEGER) AS lag_days FROM sig s "
    "JOIN (VALUES (7), (14), (21), (28)) AS k(lag_days) ON TRUE",
)

BEST_LAG_OVERLAY = RANKED + """,
top AS (SELECT feature, lag_days FROM ranked WHERE rank = 1),
daily AS (SELECT stay_date AS date, avg(occupancy_rate) AS mean_occupancy FROM obs GROUP BY stay_date),
joined AS (
  SELECT d.date, d.mean_occupancy, l.lagged_value AS lagged_signal FROM daily d
  LEFT JOIN (SELECT l.date, l.lagged_value FROM slags l JOIN top t ON l.feature = t.feature AND l.lag_days = t.lag_days) l
  ON l.date = d.date)
SELECT date, mean_occupancy, lagged_signal,
  (mean_occupancy - avg(mean_occupancy) OVER ()) / stddev_samp(mean_occupancy) OVER () AS target_z,
  (lagged_signal - avg(lagged_signal) OVER ()) / stddev_samp(lagged_signal) OVER () AS signal_z
FROM joined"""

PER_HOTEL_LAG_PEARSON = BASE + """,
all_lags AS (
  SELECT date, feature, lag_days, lagged_value FROM slags
  UNION ALL
  SELECT a.date, s.feature, 0, s.value FROM sig s JOIN axis a ON a.date = s.obs_date)
SELECT o.hotel_id, l.feature, CAST(l.lag_days AS INTEGER) AS lag_days, count(*) AS n,
  corr(o.occupancy_rate, l.lagged_value) AS pearson_r
FROM obs o JOIN all_lags l ON l.date = o.stay_date
GROUP BY o.hotel_id, l.feature, l.lag_days
HAVING count(*) >= 11 AND min(l.lagged_value) < max(l.lagged_value) AND min(o.occupancy_rate) < max(o.occupancy_rate)"""

SCREEN_SUMMARY = RANKED + """,
pairs AS (SELECT s.feature, s.value AS x, o.occupancy_rate AS y FROM sig s JOIN obs o ON o.stay_date = s.obs_date),
kept AS (SELECT feature FROM pairs GROUP BY feature HAVING count(*) >= 11 AND min(x) < max(x)),
ranks AS (
  SELECT p.feature,
    rank() OVER (PARTITION BY p.feature ORDER BY x) + (count(*) OVER (PARTITION BY p.feature, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY p.feature ORDER BY y) + (count(*) OVER (PARTITION BY p.feature, y) - 1) / 2.0 AS ry,
    x, y
  FROM pairs p JOIN kept USING (feature)),
sd AS (
  SELECT feature, CASE WHEN min(y) < max(y) THEN corr(y, x) END AS same_day_r,
         CASE WHEN min(y) < max(y) THEN corr(ry, rx) END AS spearman_rho
  FROM ranks GROUP BY feature),
best AS (
  SELECT feature, lag_days FROM (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY pearson_r DESC, lag_days) AS rn
    FROM sweep WHERE pearson_r IS NOT NULL) WHERE rn = 1)
SELECT w.feature, w.lag_days, w.n, w.pearson_r, r.rank, (b.feature IS NOT NULL) AS is_best, sd.same_day_r, sd.spearman_rho
FROM sweep w LEFT JOIN ranked r USING (feature, lag_days)
LEFT JOIN best b USING (feature, lag_days) LEFT JOIN sd USING (feature)"""

# -- profiles -------------------------------------------------------------------------------------------------

REPORT_REVISIONS = "WITH " + USABLE_REPORTS + """
SELECT hotel_id, stay_date, count(DISTINCT report_id) AS reports,
  arg_min(occupancy_rate, (received_at, report_id)) AS first_rate,
  arg_max(occupancy_rate, (received_at, report_id)) AS current_rate,
  max(occupancy_rate) - min(occupancy_rate) AS rate_range,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM usable GROUP BY hotel_id, stay_date"""

LATE_ARRIVALS = """
WITH r AS (
  SELECT source, report_id, hotel_id,
    CAST(CAST(timezone('UTC', received_at) AS DATE) - stay_date AS INTEGER) AS delay
  FROM occupancy_reports)
SELECT source,
  CASE WHEN delay <= 1 THEN '0-1' WHEN delay <= 7 THEN '2-7' WHEN delay <= 30 THEN '8-30' ELSE '31+' END AS lateness,
  count(DISTINCT report_id) AS reports, count(DISTINCT hotel_id) AS hotels, max(delay) AS max_delay
FROM r GROUP BY ALL"""

_NAME_KEY = "lower(regexp_replace(trim({c}), '\\s+', ' ', 'g'))"

HOTEL_NAME_CONFLICTS = f"""
WITH ids AS (SELECT DISTINCT hotel_id FROM occupancy_reports),
typed AS (SELECT DISTINCT hotel_id, hotel_name, {_NAME_KEY.format(c='hotel_name')} AS norm
          FROM occupancy_reports WHERE hotel_name IS NOT NULL),
reg AS (SELECT hotel_id, {_NAME_KEY.format(c='hotel_name')} AS reg FROM hotels),
shared AS (SELECT reg, count(*) AS name_shared_by FROM reg GROUP BY reg),
per_id AS (
  SELECT t.hotel_id, count(DISTINCT t.hotel_name) AS spellings, count(DISTINCT t.norm) AS normalized_spellings,
    bool_and(t.norm = r.reg) AS m
  FROM typed t LEFT JOIN reg r USING (hotel_id) GROUP BY t.hotel_id)
SELECT ids.hotel_id, coalesce(p.spellings, 0) AS spellings, coalesce(p.normalized_spellings, 0) AS normalized_spellings,
  CASE WHEN r.reg IS NOT NULL THEN p.m END AS matches_registry, s.name_shared_by
FROM ids LEFT JOIN per_id p USING (hotel_id) LEFT JOIN reg r USING (hotel_id) LEFT JOIN shared s ON s.reg = r.reg"""

PANEL_PROFILE = "WITH " + OBSERVATIONS + ",\n" + SIGNALS + """
SELECT count(*) AS rows, CAST(3 + (SELECT count(DISTINCT feature) FROM sig) AS INTEGER) AS columns,
  count(DISTINCT hotel_id) AS hotels, count(DISTINCT stay_date) AS dates, min(stay_date) AS first_date,
  max(stay_date) AS last_date,
  count(*) FILTER (WHERE stay_date NOT IN (SELECT obs_date FROM sig)) AS rows_without_signals
FROM obs"""

PANEL_NULL_COUNTS = "WITH " + OBSERVATIONS + ",\n" + SIGNALS + """,
n AS (SELECT count(*) AS rows FROM obs),
cols AS (
  SELECT 'date' AS column_name, count(*) FILTER (WHERE stay_date IS NULL) AS nulls FROM obs
  UNION ALL SELECT 'hotel_id', count(*) FILTER (WHERE hotel_id IS NULL) FROM obs
  UNION ALL SELECT 'occupancy_rate', count(*) FILTER (WHERE occupancy_rate IS NULL) FROM obs
  UNION ALL
  SELECT f.feature, (SELECT rows FROM n) - count(s.obs_date)
  FROM (SELECT DISTINCT feature FROM sig) f CROSS JOIN obs o
  LEFT JOIN sig s ON s.feature = f.feature AND s.obs_date = o.stay_date GROUP BY f.feature)
SELECT column_name, nulls, nulls / (SELECT rows FROM n) AS share FROM cols"""

RAW_DUPLICATES = """
SELECT count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM occupancy_reports)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT hotel_id, stay_date FROM occupancy_reports)) AS distinct_keys,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT hotel_id, stay_date FROM occupancy_reports)) AS duplicate_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM occupancy_reports)) AS exact_repeats,
  (SELECT count(*) FROM (SELECT hotel_id, stay_date FROM occupancy_reports GROUP BY ALL
                         HAVING count(DISTINCT report_id) > 1)) AS keys_with_revisions
FROM occupancy_reports"""

HOTEL_DATE_COVERAGE = "WITH " + OBSERVATIONS + ",\n" + SIGNALS + """
SELECT hotel_id, min(stay_date) AS first_date, max(stay_date) AS last_date, count(DISTINCT stay_date) AS days,
  count(DISTINCT stay_date) FILTER (WHERE stay_date IN (SELECT obs_date FROM sig)) AS days_with_signals,
  count(DISTINCT stay_date) - count(DISTINCT stay_date) FILTER (WHERE stay_date IN (SELECT obs_date FROM sig))
    AS days_without_signals,
  CAST(max(stay_date) - min(stay_date) + 1 AS INTEGER) AS span_days
FROM obs GROUP BY hotel_id"""

HOTEL_SUMMARY = "WITH " + OBSERVATIONS + """
SELECT hotel_id, count(occupancy_rate) AS count, avg(occupancy_rate) AS mean, median(occupancy_rate) AS median,
  stddev_samp(occupancy_rate) AS std, min(occupancy_rate) AS min, max(occupancy_rate) AS max
FROM obs GROUP BY hotel_id"""

HOTEL_MONTHLY_MEAN = "WITH " + OBSERVATIONS + """
SELECT hotel_id, CAST(date_trunc('month', stay_date) AS DATE) AS month, avg(occupancy_rate) AS mean_occupancy,
  count(*) AS days
FROM obs GROUP BY ALL"""

SIGNAL_PROFILE = "WITH " + SIGNALS + f""",
raw AS (SELECT DISTINCT export_id, obs_date, score, 'trends_' || {_slug('country')} || '_' || {_slug('keyword')} AS feature
        FROM search_interest),
rs AS (SELECT feature, count(DISTINCT export_id) AS exports,
         count(DISTINCT (export_id, obs_date)) FILTER (WHERE score IS NULL OR isnan(score)) AS missing_scores
       FROM raw GROUP BY feature),
st AS (SELECT feature, count(*) AS days, min(obs_date) AS first_date, max(obs_date) AS last_date,
         count(*) FILTER (WHERE value = 0) AS zero_days, min(value) AS min_value, max(value) AS max_value
       FROM sig GROUP BY feature)
SELECT st.feature, days, first_date, last_date, zero_days, min_value, max_value, min_value = max_value AS constant,
  coalesce(exports, 0) AS exports, coalesce(missing_scores, 0) AS missing_scores
FROM st LEFT JOIN rs USING (feature)"""

MARKET_SIGNAL_SCREEN = "WITH " + OBSERVATIONS + ",\n" + SIGNALS + f""",
series AS (SELECT h.market_code, o.stay_date AS date, avg(o.occupancy_rate) AS y
           FROM obs o JOIN hotels h USING (hotel_id) GROUP BY ALL),
ax AS (SELECT *, row_number() OVER (PARTITION BY market_code ORDER BY date) - 1 AS position FROM series),
own AS (SELECT DISTINCT m.market_code, f.feature FROM markets m
        JOIN (SELECT DISTINCT feature FROM sig) f ON starts_with(f.feature, 'trends_' || {_slug('m.country_name')} || '_')),
pairs AS (
  SELECT own.market_code, own.feature, k.lag_days, s.value AS x, t.y
  FROM own JOIN sig s ON s.feature = own.feature
  JOIN ax a ON a.market_code = own.market_code AND a.date = s.obs_date
  JOIN (VALUES (0), (7), (14), (21), (28)) AS k(lag_days) ON TRUE
  JOIN ax t ON t.market_code = own.market_code AND t.position = a.position + k.lag_days)
SELECT market_code, feature, CAST(lag_days AS INTEGER) AS lag_days, count(*) AS n, corr(y, x) AS pearson_r
FROM pairs GROUP BY ALL
HAVING count(*) >= 11 AND min(x) < max(x) AND min(y) < max(y)"""

# -- modelling tables, splits and naive rules -------------------------------------------------------------------

FEATURE_ROWS = RANKED + """,
sel AS (SELECT DISTINCT feature, lag_days FROM ranked WHERE rank <= 8),
complete_dates AS (
  SELECT l.date FROM slags l JOIN sel USING (feature, lag_days) GROUP BY l.date
  HAVING count(*) = (SELECT count(*) FROM sel)),
lagged AS (
  SELECT hotel_id, stay_date AS date, occupancy_rate,
    lag(occupancy_rate, 1) OVER w AS occupancy_lag_1, lag(occupancy_rate, 7) OVER w AS occupancy_lag_7,
    lag(occupancy_rate, 14) OVER w AS occupancy_lag_14, lag(occupancy_rate, 28) OVER w AS occupancy_lag_28
  FROM obs WINDOW w AS (PARTITION BY hotel_id ORDER BY stay_date)),
base_rows AS (
  SELECT * FROM lagged
  WHERE occupancy_lag_7 IS NOT NULL AND occupancy_lag_14 IS NOT NULL AND occupancy_lag_28 IS NOT NULL),
ft AS (SELECT * FROM base_rows WHERE date IN (SELECT date FROM complete_dates)),
bench AS (SELECT * FROM ft WHERE occupancy_lag_1 IS NOT NULL)"""


def _holdout(table: str) -> str:
    return f""",
dts AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos, count(*) OVER () AS n
        FROM (SELECT DISTINCT date FROM {table})),
cut AS (SELECT date AS cut_date FROM dts
        WHERE pos = greatest(1, least(CAST(floor(n * CAST(0.8 AS DOUBLE)) AS BIGINT), n - 1))),
split AS (SELECT t.*, CASE WHEN t.date < c.cut_date THEN 'train' ELSE 'test' END AS role, c.cut_date
          FROM {table} t CROSS JOIN cut c)"""


def _walk_forward(table: str) -> str:
    return f""",
dts AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos FROM (SELECT DISTINCT date FROM {table})),
p AS (SELECT n, t, (n - t) // 4 AS base, (n - t) % 4 AS extra FROM (
        SELECT count(*) AS n, greatest(CAST(floor(count(*) * CAST(0.5 AS DOUBLE)) AS BIGINT), 30) AS t FROM dts)),
fb AS (SELECT CAST(i AS INTEGER) AS fold, t + (i - 1) * base + least(i - 1, extra) AS ts,
         base + CASE WHEN i <= extra THEN 1 ELSE 0 END AS sz
       FROM p CROSS JOIN range(1, 5) r(i)),
folds AS (
  SELECT fb.fold, (SELECT date FROM dts WHERE pos = 0) AS train_start_date,
    d1.date AS train_end_date, d2.date AS test_start_date, d3.date AS test_end_date,
    CAST(fb.ts AS INTEGER) AS train_dates, CAST(fb.sz AS INTEGER) AS test_dates
  FROM fb JOIN dts d1 ON d1.pos = fb.ts - 1 JOIN dts d2 ON d2.pos = fb.ts JOIN dts d3 ON d3.pos = fb.ts + fb.sz - 1),
tagged AS (
  SELECT t.*, f.fold, CASE WHEN t.date <= f.train_end_date THEN 'train' ELSE 'test' END AS role
  FROM {table} t JOIN folds f ON t.date BETWEEN f.train_start_date AND f.test_end_date)"""


def _r2(y: str = "y", e: str = "e") -> str:
    return (f"CASE WHEN count(*) < 2 THEN NULL WHEN var_pop({y}) = 0 THEN "
            f"CASE WHEN sum({e} * {e}) = 0 THEN 1.0 ELSE 0.0 END "
            f"ELSE 1 - sum({e} * {e}) / (var_pop({y}) * count(*)) END")


_METRICS = f"avg(abs(e)) AS MAE, sqrt(avg(e * e)) AS RMSE, {_r2()} AS R2"

_RULE_PREDS = """,
preds AS (
  SELECT hotel_id, date, occupancy_rate, occupancy_lag_1 AS prediction, 'NaivePersistence' AS dataset,
    'RuleBased' AS model FROM split WHERE role = 'test'
  UNION ALL
  SELECT hotel_id, date, occupancy_rate, occupancy_lag_7, 'SeasonalNaive7', 'RuleBased' FROM split WHERE role = 'test'),
scored AS (SELECT *, prediction - occupancy_rate AS e, occupancy_rate AS y FROM preds)"""

BENCHMARK_ROWS = FEATURE_ROWS + "\nSELECT hotel_id, date, occupancy_rate, occupancy_lag_1, occupancy_lag_7 FROM bench"

FEATURE_SET_COUNTS = FEATURE_ROWS + """
SELECT 'baseline_calendar_autoreg' AS dataset, count(*) AS rows, count(DISTINCT date) AS dates,
  min(date) AS first_date, max(date) AS last_date FROM base_rows
UNION ALL SELECT 'baseline_plus_trends', count(*), count(DISTINCT date), min(date), max(date) FROM ft
UNION ALL SELECT 'common', count(*), count(DISTINCT date), min(date), max(date) FROM ft"""

HOLDOUT_ROLES = FEATURE_ROWS + _holdout("ft") + "\nSELECT hotel_id, date, role, cut_date FROM split"

WALK_FORWARD_FOLDS = FEATURE_ROWS + _walk_forward("ft") + "\nSELECT * FROM folds"

FOLD_ROLES = FEATURE_ROWS + _walk_forward("ft") + "\nSELECT hotel_id, date, fold, role FROM tagged"

FRACTION_FOLDS = FEATURE_ROWS + """,
dts AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos FROM (SELECT DISTINCT date FROM ft)),
p AS (SELECT count(*) AS n, CAST(floor(count(*) * CAST(0.6 AS DOUBLE)) AS BIGINT) AS s1,
        CAST(floor(count(*) * CAST(0.8 AS DOUBLE)) AS BIGINT) AS s2 FROM dts),
fb AS (SELECT 'fold1' AS fold, s1 AS s, s2 AS e FROM p UNION ALL SELECT 'fold2', s2, n FROM p)
SELECT fb.fold, (SELECT date FROM dts WHERE pos = 0) AS train_start_date, d1.date AS train_end_date,
  d2.date AS test_start_date, d3.date AS test_end_date, CAST(fb.s AS INTEGER) AS train_dates,
  CAST(fb.e - fb.s AS INTEGER) AS test_dates
FROM fb JOIN dts d1 ON d1.pos = fb.s - 1 JOIN dts d2 ON d2.pos = fb.s JOIN dts d3 ON d3.pos = fb.e - 1"""

TRAIN_HOTEL_STATS = FEATURE_ROWS + _holdout("ft") + """
SELECT hotel_id, count(*) AS train_rows, avg(occupancy_rate) AS mean, stddev_samp(occupancy_rate) AS std
FROM split WHERE role = 'train' GROUP BY hotel_id"""

TRAIN_NORMALIZED_TARGET = FEATURE_ROWS + _holdout("ft") + """,
st AS (SELECT hotel_id, avg(occupancy_rate) AS mean, stddev_samp(occupancy_rate) AS std
       FROM split WHERE role = 'train' GROUP BY hotel_id)
SELECT s.hotel_id, s.date, s.role, s.occupancy_rate, (s.occupancy_rate - st.mean) / st.std AS occupancy_z
FROM split s JOIN st USING (hotel_id) WHERE st.std IS NOT NULL AND st.std <> 0"""

TRAIN_CATEGORY_LEVELS = FEATURE_ROWS + _holdout("ft") + """
SELECT hotel_id, CAST(row_number() OVER (ORDER BY hotel_id) - 1 AS INTEGER) AS slot, train_rows FROM (
  SELECT hotel_id, count(*) AS train_rows FROM split WHERE role = 'train' GROUP BY hotel_id)"""

PERSISTENCE_FORECAST = FEATURE_ROWS + _holdout("bench") + _RULE_PREDS + """
SELECT hotel_id, date, occupancy_rate, prediction, dataset, model FROM preds WHERE dataset = 'NaivePersistence'"""

SEASONAL_FORECAST = FEATURE_ROWS + _holdout("bench") + _RULE_PREDS + """
SELECT hotel_id, date, occupancy_rate, prediction, dataset, model FROM preds WHERE dataset = 'SeasonalNaive7'"""

RULE_METRICS = FEATURE_ROWS + _holdout("bench") + _RULE_PREDS + f"""
SELECT dataset, model, (SELECT count(*) FROM split WHERE role = 'train') AS train_rows, count(*) AS test_rows,
  strftime(min(date), '%Y-%m-%d') AS test_start_date, strftime(max(date), '%Y-%m-%d') AS test_end_date, {_METRICS}
FROM scored GROUP BY dataset, model"""

RULE_HOTEL_METRICS = FEATURE_ROWS + _holdout("bench") + _RULE_PREDS + f"""
SELECT dataset, model, hotel_id, count(*) AS test_rows, {_METRICS} FROM scored GROUP BY dataset, model, hotel_id"""

RULE_MONTHLY_ERROR = FEATURE_ROWS + _holdout("bench") + _RULE_PREDS + """
SELECT dataset, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS test_rows,
  count(DISTINCT hotel_id) AS hotels, avg(abs(e)) AS MAE, sqrt(avg(e * e)) AS RMSE, avg(e) AS bias
FROM scored GROUP BY ALL"""

_DUAL = (
    "avg(abs(pz - az)) AS MAE_hotel_z, sqrt(avg((pz - az) * (pz - az))) AS RMSE_hotel_z, "
    + _r2("az", "(pz - az)") + " AS R2_hotel_z, "
    "avg(abs(back - y)) AS MAE_raw_backtransformed, sqrt(avg((back - y) * (back - y))) AS RMSE_raw_backtransformed, "
    + _r2("y", "(back - y)") + " AS R2_raw_backtransformed"
)

RULE_DUAL_SCALE_METRICS = FEATURE_ROWS + _holdout("bench") + f""",
st AS (SELECT hotel_id, avg(occupancy_rate) AS mean, stddev_samp(occupancy_rate) AS std
       FROM split WHERE role = 'train' GROUP BY hotel_id HAVING stddev_samp(occupancy_rate) <> 0),
z AS (SELECT s.hotel_id, s.occupancy_rate AS y, (s.occupancy_rate - st.mean) / st.std AS az,
        (s.occupancy_lag_1 - st.mean) / st.std AS pz,
        st.mean + (s.occupancy_lag_1 - st.mean) / st.std * st.std AS back
      FROM split s JOIN st USING (hotel_id) WHERE s.role = 'test')
SELECT 'pooled' AS scope, CAST(NULL AS BIGINT) AS hotel_id, count(*) AS test_rows, {_DUAL} FROM z
UNION ALL
SELECT 'hotel', hotel_id, count(*), {_DUAL} FROM z GROUP BY hotel_id"""

_FOLD_RULES = """,
preds AS (
  SELECT fold, hotel_id, date, occupancy_rate AS y, occupancy_lag_1 - occupancy_rate AS e, 'NaivePersistence' AS dataset
  FROM tagged WHERE role = 'test'
  UNION ALL
  SELECT fold, hotel_id, date, occupancy_rate, occupancy_lag_7 - occupancy_rate, 'SeasonalNaive7'
  FROM tagged WHERE role = 'test'),
fold_metrics AS (
  SELECT p.fold, p.dataset, 'RuleBased' AS model,
    (SELECT count(*) FROM tagged t WHERE t.fold = p.fold AND t.role = 'train') AS train_rows, count(*) AS test_rows,
    strftime(min(date), '%Y-%m-%d') AS test_start_date, strftime(max(date), '%Y-%m-%d') AS test_end_date, """ + _METRICS + """
  FROM preds p GROUP BY p.fold, p.dataset)"""

RULE_FOLD_METRICS = FEATURE_ROWS + _walk_forward("bench") + _FOLD_RULES + "\nSELECT * FROM fold_metrics"

RULE_FOLD_SUMMARY = FEATURE_ROWS + _walk_forward("bench") + _FOLD_RULES + """
SELECT dataset, model, count(DISTINCT fold) AS folds, avg(MAE) AS mean_MAE, stddev_samp(MAE) AS std_MAE,
  avg(RMSE) AS mean_RMSE, stddev_samp(RMSE) AS std_RMSE, avg(R2) AS mean_R2, stddev_samp(R2) AS std_R2
FROM fold_metrics GROUP BY dataset, model"""

RULE_FOLD_RMSE_MATRIX = FEATURE_ROWS + _walk_forward("bench") + _FOLD_RULES + """
SELECT fold, avg(RMSE) FILTER (WHERE dataset = 'NaivePersistence') AS NaivePersistence_RuleBased,
  avg(RMSE) FILTER (WHERE dataset = 'SeasonalNaive7') AS SeasonalNaive7_RuleBased
FROM fold_metrics GROUP BY fold"""

MARKET_DAILY_OCCUPANCY = "WITH " + OBSERVATIONS + """
SELECT h.market_code, o.stay_date, count(DISTINCT o.hotel_id) AS hotels, avg(o.occupancy_rate) AS mean_occupancy
FROM obs o JOIN hotels h USING (hotel_id) GROUP BY ALL"""

TRAIN_PREPROCESS_STATS = FEATURE_ROWS + _holdout("ft") + """,
train AS (SELECT * FROM split WHERE role = 'train'),
long AS (
  SELECT 'month' AS feature, CAST(month(date) AS DOUBLE) AS v FROM train
  UNION ALL SELECT 'day_of_week', CAST(isodow(date) - 1 AS DOUBLE) FROM train
  UNION ALL SELECT 'week_of_year', CAST(weekofyear(date) AS DOUBLE) FROM train
  UNION ALL SELECT 'doy_sin', sin(2 * pi() * dayofyear(date) / 365.25) FROM train
  UNION ALL SELECT 'doy_cos', cos(2 * pi() * dayofyear(date) / 365.25) FROM train
  UNION ALL SELECT 'occupancy_lag_7', occupancy_lag_7 FROM train
  UNION ALL SELECT 'occupancy_lag_14', occupancy_lag_14 FROM train
  UNION ALL SELECT 'occupancy_lag_28', occupancy_lag_28 FROM train
  UNION ALL
  SELECT sel.feature || '_lag_' || CAST(sel.lag_days AS VARCHAR), l.lagged_value
  FROM train t JOIN slags l ON l.date = t.date JOIN sel ON sel.feature = l.feature AND sel.lag_days = l.lag_days),
med AS (SELECT feature, median(v) AS median FROM long GROUP BY feature)
SELECT l.feature, m.median, avg(coalesce(l.v, m.median)) AS mean,
  CASE WHEN stddev_pop(coalesce(l.v, m.median)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(l.v, m.median)) END AS scale
FROM long l JOIN med m USING (feature) GROUP BY l.feature, m.median"""


def _t_test_p(keys: str, source: str) -> str:
    """Two-sided t-test p-value of (r, n) rows of ``source``, integrating the t density by Simpson's rule
    from 0 to min(t, 40) in 4000 steps (beyond t = 40 the tail is below 1e-10 for n >= 11)."""
    return f""",
pt AS (SELECT {keys}, r, n, CAST(n - 2 AS DOUBLE) AS df,
         least(abs(r) * sqrt((n - 2) / greatest(1 - r * r, 1e-300)), 40.0) AS t FROM {source}),
grid AS (SELECT i FROM range(0, 4001) g(i)),
pint AS (
  SELECT {keys}, greatest(0.0, 1 - 2 * (max(t) / 4000 / 3) * sum(
      CASE WHEN i = 0 OR i = 4000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END *
      exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi()) *
      power(1 + (i * t / 4000) * (i * t / 4000) / df, -(df + 1) / 2))) AS p
  FROM pt CROSS JOIN grid WHERE r IS NOT NULL AND abs(r) < 1 GROUP BY {keys}),
pvals AS (
  SELECT pt.{keys.replace(', ', ', pt.')}, CASE WHEN r IS NULL THEN NULL WHEN abs(r) >= 1 THEN 0.0 ELSE pint.p END AS p
  FROM pt LEFT JOIN pint USING ({keys}))"""


LAG_CORRELATIONS = LAG_PEARSON + """,
rn AS (SELECT feature, lag_days, pearson_r AS r, n FROM sweep)""" + _t_test_p("feature, lag_days", "rn") + """
SELECT s.lag_days, s.feature, s.n, s.pearson_r, pv.p AS pearson_p
FROM sweep s JOIN pvals pv USING (feature, lag_days)"""

SAME_DAY_SCREEN = "WITH " + OBSERVATIONS + ",\n" + SIGNALS + """,
pairs AS (SELECT s.feature, s.value AS x, o.occupancy_rate AS y FROM sig s JOIN obs o ON o.stay_date = s.obs_date),
kept AS (SELECT feature FROM pairs GROUP BY feature HAVING count(*) >= 11 AND min(x) < max(x)),
ranks AS (
  SELECT p.feature, x, y,
    rank() OVER (PARTITION BY p.feature ORDER BY x) + (count(*) OVER (PARTITION BY p.feature, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY p.feature ORDER BY y) + (count(*) OVER (PARTITION BY p.feature, y) - 1) / 2.0 AS ry
  FROM pairs p JOIN kept USING (feature)),
sd AS (
  SELECT feature, count(*) AS n, CASE WHEN min(y) < max(y) THEN corr(y, x) END AS pearson_r,
    CASE WHEN min(y) < max(y) THEN corr(ry, rx) END AS spearman_rho
  FROM ranks GROUP BY feature),
both_r AS (SELECT feature || '|p' AS k, pearson_r AS r, n FROM sd UNION ALL SELECT feature || '|s', spearman_rho, n FROM sd)""" \
    + _t_test_p("k", "both_r") + """
SELECT sd.feature, sd.n, sd.pearson_r, pp.p AS pearson_p, sd.spearman_rho, ps.p AS spearman_p
FROM sd JOIN pvals pp ON pp.k = sd.feature || '|p' JOIN pvals ps ON ps.k = sd.feature || '|s'"""

TRAIN_PERIOD_RANKED_LAGS = BASE + """,
ax_n AS (SELECT date, position, count(*) OVER () AS n FROM axis),
cut AS (SELECT date AS cut_date FROM ax_n
        WHERE position = greatest(1, least(CAST(floor(n * CAST(0.8 AS DOUBLE)) AS BIGINT), n - 1))),
sweep AS (
  SELECT l.lag_days, l.feature, count(*) AS n,
    CASE WHEN min(o.occupancy_rate) < max(o.occupancy_rate) THEN corr(o.occupancy_rate, l.lagged_value) END AS pearson_r
  FROM obs o JOIN slags l ON l.date = o.stay_date
  WHERE o.stay_date < (SELECT cut_date FROM cut)
  GROUP BY l.lag_days, l.feature
  HAVING count(*) >= 11 AND min(l.lagged_value) < max(l.lagged_value))
SELECT feature, lag_days, pearson_r AS pearson, abs(pearson_r) AS abs_pearson, n,
  CAST(row_number() OVER (ORDER BY abs(pearson_r) DESC, feature, lag_days) AS INTEGER) AS rank
FROM sweep WHERE pearson_r IS NOT NULL"""

MARKET_LEAD_SUMMARY = MARKET_SIGNAL_SCREEN.replace(
    "SELECT market_code, feature, CAST(lag_days AS INTEGER) AS lag_days, count(*) AS n, corr(y, x) AS pearson_r\nFROM pairs GROUP BY ALL\nHAVING count(*) >= 11 AND min(x) < max(x) AND min(y) < max(y)",
    """, screened AS (
  SELECT market_code, feature, CAST(lag_days AS INTEGER) AS lag_days, count(*) AS n, corr(y, x) AS pearson_r
  FROM pairs GROUP BY ALL HAVING count(*) >= 11 AND min(x) < max(x) AND min(y) < max(y))
SELECT market_code, feature, lag_days, n, pearson_r FROM (
  SELECT *, row_number() OVER (PARTITION BY market_code, feature ORDER BY pearson_r DESC, lag_days) AS rn
  FROM screened WHERE pearson_r IS NOT NULL) WHERE rn = 1""",
)

FOLD_LAG_RANKS = FEATURE_ROWS + _walk_forward("ft") + """,
fsweep AS (
  SELECT f.fold, l.feature, l.lag_days, count(*) AS n,
    CASE WHEN min(o.occupancy_rate) < max(o.occupancy_rate) THEN corr(o.occupancy_rate, l.lagged_value) END AS pearson
  FROM folds f JOIN obs o ON o.stay_date <= f.train_end_date JOIN slags l ON l.date = o.stay_date
  GROUP BY f.fold, l.feature, l.lag_days
  HAVING count(*) >= 11 AND min(l.lagged_value) < max(l.lagged_value))
SELECT fold, feature, lag_days, pearson, abs(pearson) AS abs_pearson, n,
  CAST(row_number() OVER (PARTITION BY fold ORDER BY abs(pearson) DESC, feature, lag_days) AS INTEGER) AS rank
FROM fsweep WHERE pearson IS NOT NULL"""

BEST_NORMALIZED_LAGS = BASE + ",\n" + ZSCORED + """,
pairs AS (SELECT feature, lag_days, z.occupancy_rate AS y, z.occupancy_z AS yz, l.lagged_value AS x
          FROM zobs z JOIN slags l ON l.date = z.stay_date),
rs AS (
  SELECT feature, lag_days, 'raw' AS side, count(*) AS n,
    CASE WHEN count(*) >= 11 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS r
  FROM pairs GROUP BY feature, lag_days
  UNION ALL
  SELECT feature, lag_days, 'z', count(*),
    CASE WHEN count(*) >= 11 AND min(x) < max(x) AND min(yz) < max(yz) THEN corr(yz, x) END
  FROM pairs WHERE yz IS NOT NULL GROUP BY feature, lag_days)""" + _t_test_p("feature, lag_days, side", "rs") + """,
sides AS (SELECT * FROM rs JOIN pvals USING (feature, lag_days, side)),
best AS (
  SELECT * FROM sides WHERE side = 'z' AND r IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feature ORDER BY r DESC, lag_days) = 1)
SELECT CAST(row_number() OVER (ORDER BY z.r DESC, feature) AS INTEGER) AS rank, feature, CAST(lag_days AS INTEGER) AS lag_days,
  z.n, w.r AS pearson_raw, w.p AS pearson_p_raw, z.r AS pearson_hotel_z, z.p AS pearson_p_hotel_z, abs(z.r) - abs(w.r) AS abs_change
FROM best z JOIN (SELECT * FROM sides WHERE side = 'raw') w USING (feature, lag_days)"""

AS_OF_PERSISTENCE = "WITH " + OBSERVATIONS + """,
actual AS (
  SELECT hotel_id, stay_date, occupancy_rate, lag(occupancy_rate) OVER (PARTITION BY hotel_id ORDER BY stay_date) AS previous
  FROM obs),
forecasts AS (
  SELECT a.hotel_id, a.occupancy_rate AS y, a.previous, u.occupancy_rate AS known, a.stay_date - u.stay_date AS age
  FROM actual a JOIN usable u ON u.hotel_id = a.hotel_id AND u.stay_date < a.stay_date
    AND u.received_at < CAST(a.stay_date AS TIMESTAMP)
  QUALIFY row_number() OVER (
    PARTITION BY a.hotel_id, a.stay_date ORDER BY u.stay_date DESC, u.received_at DESC, u.report_id DESC) = 1)
SELECT hotel_id, count(*) AS forecasts, sqrt(avg(power(known - y, 2))) AS as_of_rmse,
  sqrt(avg(power(previous - y, 2))) AS hindsight_rmse, avg(age) AS mean_age_days
FROM forecasts GROUP BY hotel_id"""
