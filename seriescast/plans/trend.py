"""Named jobs for the least-squares trend models: fits, forecasts, holdout accuracy and backtests.

The fits are per-store aggregates over the prepared frame, which is already
hash-partitioned by store, so fitting, joining the fits back to holdout
rows and scoring add no shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.functions.dates import iso_weekday, offsets
from seriescast.functions.fourier import WEEKLY_ORDER, WEEKLY_PERIOD, YEARLY_ORDER, YEARLY_PERIOD, fourier_terms
from seriescast.functions.metrics import error_aggregates
from seriescast.operators import forecast, linear, prepare
from seriescast.operators.keys import join_null_safe
from seriescast.plans.series import _LABELLED_CTE, HORIZON, KEYS, _facts, clean_frame, prepared_series

_FIT_CTE = _LABELLED_CTE + """
, fit AS (
  SELECT store, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope, COUNT(*) AS n_fit,
    MIN(ds) AS first_ds, MAX(ds) AS last_ds,
    sqrt(greatest(regr_syy(y, x) - regr_sxy(y, x) * regr_sxy(y, x) / regr_sxx(y, x), 0) / COUNT(*)) AS sigma
  FROM (SELECT store, date AS ds, CAST(sales AS DOUBLE) AS y, CAST(date - DATE '1970-01-01' AS DOUBLE) AS x FROM clean)
  GROUP BY store HAVING COUNT(*) >= 2)
"""

FIT_TREND_ONLY_SQL = _FIT_CTE + """
SELECT CAST(store AS INTEGER) AS store, intercept, slope, CAST(n_fit AS BIGINT) AS n_fit, first_ds, last_ds, sigma FROM fit
"""


def fitted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.fit_line(clean_frame(spark, data_dir), KEYS)


def fit_trend_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """A least-squares line per store over its cleaned series: intercept, slope per day, sigma."""
    return fitted_lines(spark, data_dir).select("store", "intercept", "slope", "n_fit", "first_ds", "last_ds", "sigma")


_WEEKLY_FIT_CTE = _LABELLED_CTE + """
, cx AS (SELECT store, CAST(isodow(date) AS INTEGER) AS weekday, CAST(sales AS DOUBLE) AS y,
              CAST(date - DATE '1970-01-01' AS DOUBLE) AS x FROM clean),
wd AS (SELECT store, weekday, COUNT(*) AS n, AVG(x) AS mx, AVG(y) AS my,
              COALESCE(regr_sxx(y, x), 0) AS sxx, COALESCE(regr_sxy(y, x), 0) AS sxy FROM cx GROUP BY store, weekday),
st AS (SELECT store, SUM(sxy) / SUM(sxx) AS slope, SUM(n) AS n_fit FROM wd GROUP BY store HAVING SUM(sxx) > 0),
wfit AS (SELECT wd.store, wd.weekday, wd.my - st.slope * wd.mx AS level, st.slope, st.n_fit
         FROM wd JOIN st ON wd.store IS NOT DISTINCT FROM st.store)
"""

FIT_TREND_WEEKLY_SQL = _WEEKLY_FIT_CTE + """
SELECT CAST(store AS INTEGER) AS store, weekday, level, slope, CAST(n_fit AS BIGINT) AS n_fit FROM wfit
"""


def fit_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store one level per weekday and a shared slope: the trend-and-weekly special case of the additive model."""
    return linear.fit_weekday_line(clean_frame(spark, data_dir), KEYS).select("store", "weekday", "level", "slope", "n_fit")


STORE_TEN_DAY_FORECAST_SQL = _FIT_CTE + f"""
SELECT CAST(store AS INTEGER) AS store, CAST(last_ds + h AS DATE) AS ds,
  intercept + slope * CAST((last_ds + h) - DATE '1970-01-01' AS DOUBLE) AS yhat
FROM fit, (SELECT CAST(unnest(range(1, {HORIZON + 1})) AS INTEGER) AS h)
"""


def store_ten_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each store, the fitted line over the 10 days after its cleaned training data ends."""
    fits = fitted_lines(spark, data_dir)
    return (
        forecast.horizon_days(fits, HORIZON)
        .withColumn("yhat", linear.line_at())
        .select("store", "ds", "yhat")
    )


_HOLDOUT_METRICS = """
SELECT CAST(store AS INTEGER) AS store, CAST(COUNT(err) AS BIGINT) AS n_eval, AVG(ABS(err)) AS mae, AVG(err * err) AS mse,
  sqrt(AVG(err * err)) AS rmse, AVG(ABS(err) / greatest(ABS(y), 2.220446049250313e-16)) AS mape
"""

HOLDOUT_ACCURACY_TREND_ONLY_SQL = _FIT_CTE + _HOLDOUT_METRICS + f"""
FROM (SELECT f.store, CAST(l.sales AS DOUBLE) AS y,
        CAST(l.sales AS DOUBLE) - (f.intercept + f.slope * CAST(l.date - DATE '1970-01-01' AS DOUBLE)) AS err
      FROM fit f LEFT JOIN labelled l ON f.store IS NOT DISTINCT FROM l.store AND l.rank <= {HORIZON})
GROUP BY store
"""


def _holdout_rows(prepared: DataFrame) -> DataFrame:
    return prepare.holdout_split(prepared).select("store", F.col("date").alias("ds"), F.col("sales").cast("double").alias("y"))


def holdout_accuracy_trend_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store MAE, MSE, RMSE and MAPE of the fitted line at each holdout row's own date."""
    lined = linear.add_series_line(prepared_series(spark, data_dir), KEYS)
    holdout = lined.where(F.col("is_fitted") & F.col("is_holdout")).select(
        "store", F.col("date").alias("ds"), F.col("sales").cast("double").alias("y"), "intercept", "slope"
    )
    return holdout.withColumn("yhat", linear.line_at()).groupBy("store").agg(*error_aggregates())


HOLDOUT_ACCURACY_TREND_WEEKLY_SQL = _WEEKLY_FIT_CTE + _HOLDOUT_METRICS + f"""
FROM (SELECT s.store, CAST(l.sales AS DOUBLE) AS y,
        CAST(l.sales AS DOUBLE) - (w.level + w.slope * CAST(l.date - DATE '1970-01-01' AS DOUBLE)) AS err
      FROM st s
      LEFT JOIN labelled l ON s.store IS NOT DISTINCT FROM l.store AND l.rank <= {HORIZON}
      LEFT JOIN wfit w ON w.store IS NOT DISTINCT FROM l.store AND w.weekday = CAST(isodow(l.date) AS INTEGER))
GROUP BY store
"""


def holdout_accuracy_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store holdout accuracy of the weekday-levels-plus-slope fit; weekdays unseen in training are skipped."""
    prepared = prepared_series(spark, data_dir)
    fits = linear.fit_weekday_line(prepare.to_model_frame(prepared, KEYS), KEYS)
    stores = fits.select("store").distinct()
    holdout = _holdout_rows(prepared).withColumn("weekday", iso_weekday("ds"))
    matched = join_null_safe(holdout, fits, KEYS + ["weekday"], "inner").withColumn(
        "yhat", linear.weekday_line_at()
    )
    scored = join_null_safe(stores, matched.select("store", "y", "yhat"), KEYS, "left")
    return scored.groupBy("store").agg(*error_aggregates())


FORECAST_FROM_HOLDOUT_START_SQL = _FIT_CTE + f"""
, dates AS (
  SELECT c.store, c.date AS ds FROM clean c
  UNION ALL
  SELECT f.store, CAST(f.last_ds + h AS DATE) FROM fit f, (SELECT CAST(unnest(range(1, {HORIZON + 1})) AS INTEGER) AS h)),
hs AS (SELECT store, MIN(date) AS start FROM labelled WHERE rank <= {HORIZON} GROUP BY store)
SELECT CAST(f.store AS INTEGER) AS store, d.ds, f.intercept + f.slope * CAST(d.ds - DATE '1970-01-01' AS DOUBLE) AS yhat
FROM fit f JOIN dates d ON f.store IS NOT DISTINCT FROM d.store
JOIN hs ON hs.store IS NOT DISTINCT FROM f.store
WHERE d.ds >= hs.start
"""


def forecast_from_holdout_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line forecasts over cleaned days and the horizon, kept from each store's first holdout day on."""
    w = Window.partitionBy(*KEYS)
    lined = (
        linear.add_series_line(prepared_series(spark, data_dir), KEYS)
        .where(F.col("is_fitted"))
        .withColumn("_start", F.min(F.when(F.col("is_holdout"), F.col("date"))).over(w))
        .withColumn("_last", F.max(F.when(F.col("is_clean"), F.col("date"))).over(w))
    )
    history = lined.where(F.col("is_clean")).select("store", F.col("date").alias("ds"), "intercept", "slope", "_start")
    ahead = lined.where(F.col("date") == F.col("_last")).select(
        "store", F.explode(offsets(1, HORIZON)).alias("_h"), "_last", "intercept", "slope", "_start"
    ).select("store", F.date_add("_last", F.col("_h")).alias("ds"), "intercept", "slope", "_start")
    out = history.unionByName(ahead).where(F.col("ds") >= F.col("_start"))
    return out.withColumn("yhat", linear.line_at()).select("store", "ds", "yhat")


FUTURE_DATES_SQL = _LABELLED_CTE + f"""
, last AS (SELECT store, MAX(date) AS last_ds FROM clean GROUP BY store)
SELECT CAST(store AS INTEGER) AS store, date AS ds, false AS is_future FROM clean
UNION ALL
SELECT CAST(store AS INTEGER) AS store, CAST(last_ds + h AS DATE) AS ds, true AS is_future
FROM last, (SELECT CAST(unnest(range(1, {HORIZON + 1})) AS INTEGER) AS h)
"""


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store prediction dates: its cleaned training days plus the 10 following days."""
    return forecast.future_dates(clean_frame(spark, data_dir), KEYS, HORIZON).select("store", "ds", "is_future")


SEASONAL_FEATURES_SQL = _LABELLED_CTE + """
SELECT CAST(store AS INTEGER) AS store, ds,
  [""" + ", ".join(f"{f}(2 * pi() * {n} * d / 7.0)" for n in range(1, WEEKLY_ORDER + 1) for f in ("sin", "cos")) + """] AS weekly,
  [""" + ", ".join(f"{f}(2 * pi() * {n} * d / 365.25)" for n in range(1, YEARLY_ORDER + 1) for f in ("sin", "cos")) + """] AS yearly
FROM (SELECT store, date AS ds, CAST(date - DATE '1970-01-01' AS DOUBLE) AS d FROM clean)
"""


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (order 3) and yearly (order 10) Fourier terms for every cleaned (store, ds)."""
    frame = clean_frame(spark, data_dir)
    return frame.select(
        "store",
        "ds",
        fourier_terms("ds", WEEKLY_PERIOD, WEEKLY_ORDER).alias("weekly"),
        fourier_terms("ds", YEARLY_PERIOD, YEARLY_ORDER).alias("yearly"),
    )


CUTOFFS = 4

ROLLING_ORIGIN_BACKTEST_SQL = f"""
WITH daily AS (
  SELECT store, CAST(date AS DATE) AS date, SUM(sales) AS sales
  FROM sales_facts WHERE date IS NOT NULL GROUP BY store, CAST(date AS DATE)),
labelled AS (SELECT *, row_number() OVER (PARTITION BY store ORDER BY date DESC) AS rank FROM daily),
cut AS (SELECT l.*, c AS cutoff FROM labelled l, (SELECT unnest(range(0, {CUTOFFS})) AS c) WHERE l.rank > 10 * c),
bounds AS (
  SELECT store, cutoff, CAST(quantile_disc(sales, 0.25) AS DOUBLE) AS q1, CAST(quantile_disc(sales, 0.75) AS DOUBLE) AS q3
  FROM cut WHERE rank > 10 * cutoff + 10 AND sales IS NOT NULL GROUP BY store, cutoff),
train AS (SELECT c.store, c.cutoff, c.date, c.sales, b.q3 + 1.5 * (b.q3 - b.q1) AS upper
  FROM cut c LEFT JOIN bounds b ON c.store IS NOT DISTINCT FROM b.store AND c.cutoff = b.cutoff
  WHERE c.rank > 10 * c.cutoff + 10),
tail AS (SELECT store, cutoff, MAX(date) AS cutoff_ds FROM train GROUP BY store, cutoff),
fit AS (
  SELECT store, cutoff, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
  FROM (SELECT store, cutoff, CAST(sales AS DOUBLE) AS y, CAST(date - DATE '1970-01-01' AS DOUBLE) AS x
        FROM train WHERE sales > 0 AND sales <= upper)
  GROUP BY store, cutoff HAVING COUNT(*) >= 2),
hold AS (SELECT store, cutoff, date, CAST(sales AS DOUBLE) AS y FROM cut WHERE rank <= 10 * cutoff + 10)
SELECT CAST(f.store AS INTEGER) AS store, CAST(f.cutoff AS INTEGER) AS cutoff, t.cutoff_ds,
  CAST(COUNT(h.y) AS BIGINT) AS n_eval,
  AVG(ABS(h.y - (f.intercept + f.slope * CAST(h.date - DATE '1970-01-01' AS DOUBLE)))) AS mae,
  sqrt(AVG((h.y - (f.intercept + f.slope * CAST(h.date - DATE '1970-01-01' AS DOUBLE))) ** 2)) AS rmse
FROM fit f
JOIN tail t ON t.store IS NOT DISTINCT FROM f.store AND t.cutoff = f.cutoff
JOIN hold h ON h.store IS NOT DISTINCT FROM f.store AND h.cutoff = f.cutoff
GROUP BY f.store, f.cutoff, t.cutoff_ds
"""


def backtest_series(spark: SparkSession, data_dir: str, cutoffs: int) -> DataFrame:
    """Prepared daily rows of every store and cutoff: each row once per cutoff that it takes part in."""
    daily = prepare.daily_totals(_facts(spark, data_dir), KEYS)
    ranked = prepare.label_holdout(daily, KEYS, HORIZON)
    cut = (
        ranked.withColumn("cutoff", F.explode(offsets(0, cutoffs - 1)))
        .where(F.col("rank") > F.col("cutoff") * HORIZON)
        .withColumn("is_holdout", F.col("rank") <= F.col("cutoff") * HORIZON + HORIZON)
    )
    keys = KEYS + ["cutoff"]
    return prepare.add_cleaning(prepare.add_outlier_bounds(cut, keys))


def rolling_origin_backtest(spark: SparkSession, data_dir: str, cutoffs: int = CUTOFFS) -> DataFrame:
    """Trend-only train-and-score at four successive 10-row cutoffs per store.

    Each daily row is replicated once per cutoff it takes part in, and the
    usual preparation runs with ``(store, cutoff)`` as the series key. The
    replicas stay in the store partition, so the windows and fits of all
    cutoffs run without another shuffle.
    """
    keys = KEYS + ["cutoff"]
    prepared = backtest_series(spark, data_dir, cutoffs)
    lined = linear.add_series_line(prepared, keys).withColumn(
        "cutoff_ds", F.max(F.when(~F.col("is_holdout"), F.col("date"))).over(Window.partitionBy(*keys))
    )
    scored = lined.where(F.col("is_fitted") & F.col("is_holdout")).select(
        *keys, "cutoff_ds", F.col("date").alias("ds"), F.col("sales").cast("double").alias("y"), "intercept", "slope"
    ).withColumn("yhat", linear.line_at())
    return (
        scored.groupBy(*keys, "cutoff_ds")
        .agg(*error_aggregates(which=("n_eval", "mae", "rmse")))
        .select("store", F.col("cutoff").cast("int").alias("cutoff"), "cutoff_ds", "n_eval", "mae", "rmse")
    )
