"""Named jobs that fit the full additive model per store and forecast with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.functions.metrics import error_aggregates
from seriescast.operators import additive, forecast, prepare
from seriescast.operators.keys import join_null_safe
from seriescast.plans.series import KEYS, clean_frame
from seriescast.plans.trend import CUTOFFS, backtest_series

PERIODS = forecast.DEFAULT_PERIODS
# Quartiles of the cleaning step come from the quantile sketch with this rank error.
RELATIVE_ERROR = prepare.DEFAULT_RELATIVE_ERROR


def fitted_models(spark: SparkSession, data_dir: str, spec: additive.ModelSpec = additive.ModelSpec()) -> DataFrame:
    """One additive model row per store with cleaned rows (status ok, not_converged or too_short)."""
    return additive.fit_additive(clean_frame(spark, data_dir, RELATIVE_ERROR), KEYS, spec)


def fit_full_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: piecewise-linear trend with changepoints, weekly and yearly seasonality, priors and noise scale."""
    return fitted_models(spark, data_dir)


def forecast_all_stores_full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 10 days with a 95% band for every store the additive model could fit."""
    models = forecast.usable_models(fitted_models(spark, data_dir))
    rows = forecast.add_prediction(forecast.horizon_days(models, PERIODS), band=True)
    return rows.select("store", "ds", "yhat", "yhat_lower", "yhat_upper")


#: Changepoints at fixed shares of the training span, so that the fit follows from the cleaned rows alone.
EVEN = additive.ModelSpec(even_changepoints=True, best_mode=True, min_sigma=0.01)


def forecast_all_stores_exact_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 10 days of every store, cleaned with exact quartiles and fitted with evenly spaced changepoints.

    Nothing in it is approximate, so two runs can be compared value by value.
    """
    models = forecast.usable_models(additive.fit_additive(clean_frame(spark, data_dir), KEYS, EVEN))
    rows = forecast.add_prediction(forecast.horizon_days(models, PERIODS), band=True)
    return rows.select("store", "ds", "yhat", "yhat_lower", "yhat_upper")


def backtest_full_model(spark: SparkSession, data_dir: str, cutoffs: int = CUTOFFS) -> DataFrame:
    """The additive model trained and scored at successive 10-row cutoffs of every store.

    Per store and cutoff: its last training day, scored holdout rows, MAE,
    RMSE and the share of the rows inside the band. Each fit is a group of its
    own, so the cutoffs of one store run in parallel.
    """
    keys = [*KEYS, "cutoff"]
    prepared = backtest_series(spark, data_dir, cutoffs)
    last = Window.partitionBy(*keys)
    prepared = prepared.withColumn("cutoff_ds", F.max(F.when(~F.col("is_holdout"), F.col("date"))).over(last))
    fitted = forecast.usable_models(additive.fit_additive(prepare.to_model_frame(prepared, keys), keys))
    holdout = prepare.holdout_split(prepared).select(
        *keys, "cutoff_ds", F.col("date").alias("ds"), F.col("sales").cast("double").alias("y")
    )
    scored = forecast.add_prediction(join_null_safe(holdout, fitted, keys), band=True)
    inside = F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper"))
    return (
        scored.groupBy(*keys, "cutoff_ds")
        .agg(*error_aggregates(which=("n_eval", "mae", "rmse")), F.avg(inside.cast("double")).alias("coverage"))
        .select("store", F.col("cutoff").cast("int").alias("cutoff"), "cutoff_ds", "n_eval", "mae", "rmse", "coverage")
    )
