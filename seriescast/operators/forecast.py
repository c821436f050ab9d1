"""Prediction dates and forecasts from stored model rows.

Forecast rows are made by exploding a short day sequence per model row, so
the work grows with (series x horizon) and never joins a calendar table.
Stored models are joined to actual totals on ``(series, day)``; the daily
totals come out of an aggregate hash-partitioned on exactly those columns,
so that join reuses the aggregate's partitioning instead of reshuffling the
large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.dates import offsets
from seriescast.functions.model import band_half_width, has_coefficients, model_components, model_yhat

DEFAULT_KEYS = ("store",)
DEFAULT_PERIODS = 10
MODEL_COLUMNS = (
    "first_ds",
    "last_ds",
    "y_scale",
    "k",
    "m",
    "sigma",
    "interval_width",
    "changepoints",
    "deltas",
    "seasonalities",
)


def usable_models(params: DataFrame) -> DataFrame:
    """Stored model rows with every coefficient present (status ok or not_converged)."""
    return params.where(has_coefficients())


def future_dates(
    frame: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    periods: int = DEFAULT_PERIODS,
    include_history: bool = True,
) -> DataFrame:
    """Prediction dates per series: its training days (gaps kept) plus ``periods`` following days.

    ``is_future`` marks the added days. The last day comes from a window over
    the series partition, so no aggregate-and-join round trip is needed.
    """
    w = Window.partitionBy(*keys)
    with_last = frame.withColumn("_last", F.max("ds").over(w))
    hist = with_last.select(*keys, "ds", F.lit(False).alias("is_future"))
    ahead = (
        with_last.withColumn("_rn", F.row_number().over(w.orderBy(F.col("ds").desc())))
        .where("_rn = 1")
        .select(*keys, F.explode(offsets(1, periods)).alias("_h"), "_last")
        .select(*keys, F.date_add("_last", F.col("_h")).alias("ds"), F.lit(True).alias("is_future"))
    )
    return hist.unionByName(ahead) if include_history else ahead


def horizon_days(models: DataFrame, periods: int = DEFAULT_PERIODS, anchor: str = "last_ds") -> DataFrame:
    """One row per model row and ``h = 1..periods`` with ``ds = anchor + h``."""
    return models.withColumn("h", F.explode(offsets(1, periods))).withColumn("ds", F.date_add(F.col(anchor), F.col("h")))


def span_days(models: DataFrame, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """One row per model row and day from ``first_ds`` through ``last_ds + periods``."""
    stop = F.date_add("last_ds", F.lit(periods))
    return models.withColumn("ds", F.explode(F.sequence(F.col("first_ds"), stop)))


def window_days(models: DataFrame, before: int, after: int, anchor: str = "last_ds") -> DataFrame:
    """One row per model row and day from ``anchor - before`` through ``anchor + after``."""
    return models.withColumn(
        "ds", F.explode(F.sequence(F.date_sub(F.col(anchor), before), F.date_add(F.col(anchor), after)))
    )


def add_prediction(df: DataFrame, ds: str = "ds", band: bool = False) -> DataFrame:
    """Adds ``yhat`` (and the band ``yhat_lower, yhat_upper``) from the model columns in the row."""
    out = df.withColumn("yhat", model_yhat(F.col(ds)))
    if band:
        half = band_half_width(F.col(ds))
        out = out.withColumn("yhat_lower", F.col("yhat") - half).withColumn("yhat_upper", F.col("yhat") + half)
    return out


def add_components(df: DataFrame, ds: str = "ds") -> DataFrame:
    """Adds ``trend, weekly, yearly, daily, additive_terms, yhat`` (yhat = trend + additive terms)."""
    comps = model_components(F.col(ds))
    out = df
    for name in ("trend", "weekly", "yearly", "daily", "additive_terms"):
        out = out.withColumn(name, comps[name])
    return out.withColumn("yhat", F.col("trend") + F.col("additive_terms"))
