"""Named jobs over stored model parameters: forecasts, bands, components and accuracy reports.

Stored model rows are scored with the model formula as JVM column
expressions (see ``seriescast.functions.model``); no Python runs on the
executors. Reports that compare versions aggregate per version after one
join to the daily totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.functions.dates import iso_midnight_text
from seriescast.functions.metrics import error_aggregates
from seriescast.operators import evaluate, forecast, prepare, registry
from seriescast.operators.keys import join_null_safe
from seriescast.sources import tables

DEFAULT_MODEL = "retail.forecasting.sales_forecast"
PERIODS = forecast.DEFAULT_PERIODS
KEYS = ["store"]
ID = ["model_name", "version", "store"]
CHART_DAYS_BEFORE = 60


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.usable_models(tables.model_params(spark, data_dir))


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.sales_facts(spark, data_dir).select("date", "store", "sales")


def version_models(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, version: str | None = None) -> DataFrame:
    """Usable model rows of one version of a model; the latest listed version when none is given."""
    chosen = registry.resolve_version(tables.model_versions(spark, data_dir), model_name, version)
    return _usable(spark, data_dir).join(chosen, ["model_name", "version"], "left_semi")


# --- forecasts from stored rows --------------------------------------------

def predict_from_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point forecasts for the 10 days after training of every usable stored model row."""
    rows = forecast.add_prediction(forecast.horizon_days(_usable(spark, data_dir), PERIODS))
    return rows.select("model_name", "version", "store", "ds", F.col("h").cast("int").alias("h"), "yhat")


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10-day forecasts of every usable stored row with its uncertainty band at the row's width."""
    rows = forecast.add_prediction(forecast.horizon_days(_usable(spark, data_dir), PERIODS), band=True)
    return rows.select("model_name", "version", "store", "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, weekly, yearly and daily parts of the 10-day forecasts of every usable stored row."""
    rows = forecast.add_components(forecast.horizon_days(_usable(spark, data_dir), PERIODS))
    return rows.select(
        "model_name", "version", "store", "ds", "trend", "weekly", "yearly", "daily", "additive_terms", "yhat"
    )


def forecast_from_registered_model(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, version: str | None = None, periods: int = PERIODS
) -> DataFrame:
    """From a stored version alone: every store's history span plus ``periods`` days, with the band."""
    rows = forecast.add_prediction(forecast.span_days(version_models(spark, data_dir, model_name, version), periods), band=True)
    return rows.select("store", "ds", "yhat", "yhat_upper", "yhat_lower")


def forecast_to_json_predictions(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, version: str | None = None
) -> DataFrame:
    """Per store of a stored version, its forecast as the scoring service's ``predictions`` payload.

    A store's records are gathered with ``collect_list``; the group is
    bounded by the model's calendar span plus the horizon, not by data size.
    """
    rows = forecast.add_prediction(forecast.span_days(version_models(spark, data_dir, model_name, version), PERIODS), band=True)
    record = F.struct(
        iso_midnight_text("ds").alias("ds"),
        F.col("yhat"),
        F.col("yhat_upper"),
        F.col("yhat_lower"),
    )
    grouped = rows.groupBy("store").agg(F.sort_array(F.collect_list(record)).alias("predictions"))
    return grouped.select(
        "store",
        F.size("predictions").cast("bigint").alias("n_records"),
        F.to_json(F.struct("predictions")).alias("payload"),
    )


# --- accuracy after the training end ---------------------------------------

def _scored(spark: SparkSession, data_dir: str, models: DataFrame, band: bool = False, how: str = "inner") -> DataFrame:
    return evaluate.horizon_with_actuals(models, _facts(spark, data_dir), KEYS, PERIODS, band=band, how=how)


def align_holdout_predictions(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, version: str | None = None) -> DataFrame:
    """Actual totals of the 10 days after a stored version's training end, paired by date with its forecasts."""
    scored = _scored(spark, data_dir, version_models(spark, data_dir, model_name, version))
    return scored.select("store", "ds", "y", "yhat")


def model_version_holdout_metrics(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, version: str | None = None
) -> DataFrame:
    """Per store MAE, MSE, RMSE and MAPE of a stored version over the 10 days after its training end."""
    scored = _scored(spark, data_dir, version_models(spark, data_dir, model_name, version), how="left")
    return scored.groupBy("store").agg(*error_aggregates())


def forecast_vs_actual(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, version: str | None = None) -> DataFrame:
    """Chart data: a stored version's forecast and band over the last 60 training days and the horizon, with actuals."""
    models = version_models(spark, data_dir, model_name, version)
    rows = forecast.add_prediction(forecast.window_days(models, CHART_DAYS_BEFORE, PERIODS), band=True)
    daily = prepare.daily_totals(_facts(spark, data_dir), KEYS).select(
        "store", F.col("date").alias("ds"), F.col("sales").alias("y")
    )
    return rows.join(daily, KEYS + ["ds"], "left").select("store", "ds", "yhat", "yhat_lower", "yhat_upper", "y")


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored version: evaluation rows after training end and the share inside the band."""
    usable = _usable(spark, data_dir)
    scored = _scored(spark, data_dir, usable, band=True).where(F.col("y").isNotNull())
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    per_version = scored.groupBy("model_name", "version").agg(
        F.count(F.lit(1)).alias("n_eval"), F.avg(inside.cast("double")).alias("covered")
    )
    versions = usable.select("model_name", "version").distinct()
    return (
        versions.join(per_version, ["model_name", "version"], "left")
        .select("model_name", "version", F.coalesce("n_eval", F.lit(0)).cast("bigint").alias("n_eval"), "covered")
    )


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored version and days ahead ``h``: evaluated rows, MAE and MAPE over all its stores."""
    scored = _scored(spark, data_dir, _usable(spark, data_dir)).where(F.col("y").isNotNull())
    return (
        scored.groupBy("model_name", "version", F.col("h").cast("int").alias("h"))
        .agg(*error_aggregates(which=("n", "mae", "mape")))
    )


def worst_series_by_mape(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Per stored version the five stores with the highest MAPE after training end."""
    scored = _scored(spark, data_dir, _usable(spark, data_dir)).where(F.col("y").isNotNull())
    per_store = scored.groupBy("model_name", "version", "store").agg(*error_aggregates(which=("mape",)))
    w = Window.partitionBy("model_name", "version").orderBy(F.col("mape").desc(), F.col("store").asc())
    return (
        per_store.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("model_name", "version", "rank", "store", "mape")
    )


def version_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model name its versions ranked by pooled RMSE after training end (ties: newer version first)."""
    scored = _scored(spark, data_dir, _usable(spark, data_dir)).where(F.col("y").isNotNull())
    per_version = scored.groupBy("model_name", "version").agg(*error_aggregates(which=("n", "mae", "rmse")))
    w = Window.partitionBy("model_name").orderBy(F.col("rmse").asc(), registry.version_number().desc())
    return per_version.withColumn("position", F.row_number().over(w)).select(
        "model_name", "version", "n", "mae", "rmse", "position"
    )


def version_forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and store: mean absolute change of the 10-day forecast from the previous usable version to the newest."""
    usable = _usable(spark, data_dir).withColumn("_num", registry.version_number())
    ranked_versions = (
        usable.select("model_name", "version", "_num")
        .distinct()
        .withColumn("_vr", F.dense_rank().over(Window.partitionBy("model_name").orderBy(F.col("_num").desc())))
        .where(F.col("_vr") <= 2)
    )
    rows = usable.join(ranked_versions, ["model_name", "version", "_num"])
    new = forecast.horizon_days(rows.where(F.col("_vr") == 1), PERIODS)
    new = forecast.add_prediction(new).select(
        "model_name", "store", "ds", F.col("version").alias("new_version"), F.col("yhat").alias("_yhat_new")
    )
    old = rows.where(F.col("_vr") == 2)
    pairs = join_null_safe(new, old, ["model_name", "store"])
    pairs = forecast.add_prediction(pairs)
    return pairs.groupBy("model_name", "store", "new_version", F.col("version").alias("old_version")).agg(
        F.avg(F.abs(F.col("_yhat_new") - F.col("yhat"))).alias("mean_abs_diff")
    ).select("model_name", "store", "new_version", "old_version", "mean_abs_diff")


# --- checks on stored rows ----------------------------------------------------

def validate_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model rows that cannot be used, with the first failing check."""
    params = tables.model_params(spark, data_dir)
    ready = (
        tables.model_versions(spark, data_dir)
        .where(F.col("status") == "READY")
        .select("model_name", "version")
        .distinct()
        .withColumn("_ready", F.lit(True))
    )
    p = params.join(ready, ["model_name", "version"], "left")
    fitted = F.col("status").isin("ok", "not_converged")
    missing = (
        F.col("y_scale").isNull()
        | F.col("k").isNull()
        | F.col("m").isNull()
        | F.col("sigma").isNull()
        | F.col("changepoints").isNull()
        | F.col("deltas").isNull()
        | F.col("seasonalities").isNull()
    )
    bad_season = F.exists(
        "seasonalities",
        lambda s: s.getField("period").isNull()
        | (s.getField("period") <= 0)
        | s.getField("beta").isNull()
        | (F.size(s.getField("beta")) == 0)
        | (F.pmod(F.size(s.getField("beta")), F.lit(2)) == 1),
    )
    reason = (
        F.when(fitted & missing, F.lit("missing_coefficients"))
        .when(fitted & (F.col("last_ds") <= F.col("first_ds")), F.lit("bad_dates"))
        .when(fitted & (F.size("changepoints") != F.size("deltas")), F.lit("changepoint_count"))
        .when(fitted & bad_season, F.lit("bad_seasonality"))
        .when(F.col("_ready").isNull(), F.lit("unregistered"))
    )
    return p.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("model_name", "version", "store", "reason")


def stores_missing_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores an earlier version of a model covered but its newest READY version does not."""
    newest = registry.newest_ready_versions(tables.model_versions(spark, data_dir))
    usable = _usable(spark, data_dir).select("model_name", "version", "store").withColumn("_num", registry.version_number())
    rows = usable.join(newest, "model_name")
    per_store = rows.groupBy("model_name", "store", "newest").agg(
        F.max(F.col("_num") == F.col("newest_num")).alias("_covered"),
        F.max_by(F.when(F.col("_num") < F.col("newest_num"), F.col("version")), F.when(F.col("_num") < F.col("newest_num"), F.col("_num"))).alias("last_version"),
    )
    return per_store.where(~F.col("_covered") & F.col("last_version").isNotNull()).select(
        "model_name", "store", "newest", "last_version"
    )


# --- the same results in SQL -------------------------------------------------

_YHAT_SQL = """y_scale * (m + k * t
    + COALESCE(list_sum(list_transform(range(1, len(changepoints) + 1), lambda j: deltas[j] * greatest(t - changepoints[j], 0.0))), 0.0)
    + COALESCE(list_sum(list_transform(seasonalities, lambda s:
        COALESCE(list_sum(list_transform(range(1, len(s.beta) // 2 + 1), lambda n:
          s.beta[2 * n - 1] * sin(2 * pi() * n * d / s.period) + s.beta[2 * n] * cos(2 * pi() * n * d / s.period))), 0.0))), 0.0))"""

_USABLE_SQL = """
SELECT * FROM model_params WHERE status IN ('ok', 'not_converged') AND y_scale IS NOT NULL AND k IS NOT NULL
  AND m IS NOT NULL AND sigma IS NOT NULL AND changepoints IS NOT NULL AND deltas IS NOT NULL AND seasonalities IS NOT NULL
"""

_FORECAST_CTE = f"""
WITH u AS ({_USABLE_SQL}),
r AS (SELECT u.*, CAST(h AS INTEGER) AS h, CAST(last_ds + CAST(h AS INTEGER) AS DATE) AS ds
      FROM u, (SELECT unnest(range(1, {PERIODS + 1})) AS h)),
x AS (SELECT *, CAST(ds - first_ds AS DOUBLE) / CAST(last_ds - first_ds AS DOUBLE) AS t,
             CAST(ds - DATE '1970-01-01' AS DOUBLE) AS d FROM r),
p AS (SELECT model_name, version, store, ds, h, last_ds, {_YHAT_SQL} AS yhat FROM x),
daily AS (
  SELECT store, CAST(date AS DATE) AS date, CAST(SUM(sales) AS BIGINT) AS sales
  FROM sales_facts WHERE date IS NOT NULL GROUP BY store, CAST(date AS DATE)),
scored AS (SELECT p.*, dl.sales AS y FROM p JOIN daily dl ON dl.store = p.store AND dl.date = p.ds)
"""

_CHOSEN_SQL = f"""
, chosen AS (SELECT model_name, arg_max(version, TRY_CAST(version AS BIGINT)) AS version
             FROM model_versions WHERE model_name = '{DEFAULT_MODEL}' GROUP BY model_name)
"""

PREDICT_FROM_PARAMS_SQL = _FORECAST_CTE + "SELECT model_name, version, store, ds, h, yhat FROM p"

ALIGN_HOLDOUT_PREDICTIONS_SQL = _FORECAST_CTE + _CHOSEN_SQL + """
SELECT s.store, s.ds, s.y, s.yhat FROM scored s JOIN chosen c ON s.model_name = c.model_name AND s.version = c.version
"""

_METRIC_COLUMNS_SQL = """CAST(COUNT(y) AS BIGINT) AS n_eval, AVG(ABS(y - yhat)) AS mae, AVG((y - yhat) * (y - yhat)) AS mse,
  sqrt(AVG((y - yhat) * (y - yhat))) AS rmse, AVG(ABS(y - yhat) / greatest(ABS(y), 2.220446049250313e-16)) AS mape"""

MODEL_VERSION_HOLDOUT_METRICS_SQL = _FORECAST_CTE + _CHOSEN_SQL + f"""
SELECT p.store, {_METRIC_COLUMNS_SQL}
FROM p JOIN chosen c ON p.model_name = c.model_name AND p.version = c.version
LEFT JOIN (SELECT store, ds, model_name, version, CAST(y AS DOUBLE) AS y FROM scored) s
  ON s.store = p.store AND s.ds = p.ds AND s.model_name = p.model_name AND s.version = p.version
GROUP BY p.store
"""

ERROR_BY_HORIZON_SQL = _FORECAST_CTE + """
SELECT model_name, version, h, CAST(COUNT(*) AS BIGINT) AS n, AVG(ABS(y - yhat)) AS mae,
  AVG(ABS(y - yhat) / greatest(ABS(y), 2.220446049250313e-16)) AS mape
FROM scored WHERE y IS NOT NULL GROUP BY model_name, version, h
"""

WORST_SERIES_BY_MAPE_SQL = _FORECAST_CTE + """
SELECT model_name, version, rank, store, mape FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY model_name, version ORDER BY mape DESC, store ASC) AS INTEGER) AS rank FROM (
    SELECT model_name, version, store, AVG(ABS(y - yhat) / greatest(ABS(y), 2.220446049250313e-16)) AS mape
    FROM scored WHERE y IS NOT NULL GROUP BY model_name, version, store))
WHERE rank <= 5
"""

VERSION_LEADERBOARD_SQL = _FORECAST_CTE + """
SELECT model_name, version, n, mae, rmse,
  CAST(row_number() OVER (PARTITION BY model_name ORDER BY rmse ASC, TRY_CAST(version AS BIGINT) DESC) AS INTEGER) AS position
FROM (SELECT model_name, version, CAST(COUNT(*) AS BIGINT) AS n, AVG(ABS(y - yhat)) AS mae, sqrt(AVG((y - yhat) * (y - yhat))) AS rmse
      FROM scored WHERE y IS NOT NULL GROUP BY model_name, version)
"""

VERSION_FORECAST_DRIFT_SQL = f"""
WITH u AS ({_USABLE_SQL}),
vr AS (SELECT model_name, version, dense_rank() OVER (PARTITION BY model_name ORDER BY TRY_CAST(version AS BIGINT) DESC) AS vr
       FROM (SELECT DISTINCT model_name, version FROM u)),
nw AS (SELECT u.* FROM u JOIN vr USING (model_name, version) WHERE vr = 1),
od AS (SELECT u.* FROM u JOIN vr USING (model_name, version) WHERE vr = 2),
days AS (SELECT nw.model_name, nw.store, nw.version AS new_version, CAST(nw.last_ds + CAST(h AS INTEGER) AS DATE) AS ds
         FROM nw, (SELECT unnest(range(1, {PERIODS + 1})) AS h)),
xn AS (SELECT dd.model_name, dd.store, dd.new_version, dd.ds,
         CAST(dd.ds - nw.first_ds AS DOUBLE) / CAST(nw.last_ds - nw.first_ds AS DOUBLE) AS t, CAST(dd.ds - DATE '1970-01-01' AS DOUBLE) AS d,
         nw.y_scale, nw.m, nw.k, nw.changepoints, nw.deltas, nw.seasonalities
       FROM days dd JOIN nw ON dd.model_name = nw.model_name AND dd.store = nw.store),
xo AS (SELECT dd.model_name, dd.store, dd.ds, od.version AS old_version,
         CAST(dd.ds - od.first_ds AS DOUBLE) / CAST(od.last_ds - od.first_ds AS DOUBLE) AS t, CAST(dd.ds - DATE '1970-01-01' AS DOUBLE) AS d,
         od.y_scale, od.m, od.k, od.changepoints, od.deltas, od.seasonalities
       FROM days dd JOIN od ON dd.model_name = od.model_name AND dd.store = od.store),
pn AS (SELECT model_name, store, new_version, ds, {_YHAT_SQL} AS yhat FROM xn),
po AS (SELECT model_name, store, old_version, ds, {_YHAT_SQL} AS yhat FROM xo)
SELECT pn.model_name, pn.store, pn.new_version, po.old_version, AVG(ABS(pn.yhat - po.yhat)) AS mean_abs_diff
FROM pn JOIN po ON pn.model_name = po.model_name AND pn.store = po.store AND pn.ds = po.ds
GROUP BY pn.model_name, pn.store, pn.new_version, po.old_version
"""

VALIDATE_MODEL_PARAMS_SQL = """
WITH ready AS (SELECT DISTINCT model_name, version FROM model_versions WHERE status = 'READY'),
p AS (SELECT mp.*, r.model_name IS NOT NULL AS is_ready, mp.status IN ('ok', 'not_converged') AS fitted
      FROM model_params mp LEFT JOIN ready r ON mp.model_name = r.model_name AND mp.version = r.version),
q AS (SELECT model_name, version, store, CASE
  WHEN fitted AND (y_scale IS NULL OR k IS NULL OR m IS NULL OR sigma IS NULL OR changepoints IS NULL OR deltas IS NULL OR seasonalities IS NULL) THEN 'missing_coefficients'
  WHEN fitted AND last_ds <= first_ds THEN 'bad_dates'
  WHEN fitted AND len(changepoints) <> len(deltas) THEN 'changepoint_count'
  WHEN fitted AND list_bool_or(list_transform(seasonalities, lambda s: s.period IS NULL OR s.period <= 0 OR s.beta IS NULL OR len(s.beta) = 0 OR len(s.beta) % 2 = 1)) THEN 'bad_seasonality'
  WHEN NOT is_ready THEN 'unregistered' END AS reason FROM p)
SELECT * FROM q WHERE reason IS NOT NULL
"""

STORES_MISSING_MODELS_SQL = f"""
WITH u AS ({_USABLE_SQL}),
newest AS (SELECT model_name, max(TRY_CAST(version AS BIGINT)) AS newest_num, arg_max(version, TRY_CAST(version AS BIGINT)) AS newest
           FROM (SELECT DISTINCT model_name, version FROM model_versions WHERE status = 'READY') GROUP BY model_name),
r AS (SELECT u.model_name, u.store, u.version, TRY_CAST(u.version AS BIGINT) AS num, n.newest, n.newest_num
      FROM u JOIN newest n ON u.model_name = n.model_name),
g AS (SELECT model_name, store, newest, bool_or(num = newest_num) AS covered,
        arg_max(version, num) FILTER (WHERE num < newest_num) AS last_version FROM r GROUP BY model_name, store, newest)
SELECT model_name, store, newest, last_version FROM g WHERE NOT covered AND last_version IS NOT NULL
"""
