"""Least-squares trend fits expressed as aggregates.

The trend-only line and the trend-plus-weekday-levels model have closed
forms in per-series moments, so they are fitted by Spark's own
aggregates (``regr_*`` keep centred moments, which avoids the cancellation
of raw sums on epoch-day abscissas) with no Python on the executors. Both
run on the series partitioning of the prepared frame and need no shuffle of
their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.dates import epoch_day, iso_weekday

DEFAULT_KEYS = ("store",)


def fit_line(frame: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Ordinary least squares of ``y`` on days since 1970-01-01, one row per series.

    Columns: ``intercept, slope, n_fit, first_ds, last_ds, sigma`` with
    ``sigma = sqrt(RSS / n_fit)``. Series with fewer than two distinct days
    are left out: their slope is undefined.
    """
    x = epoch_day("ds").cast("double")
    fitted = frame.withColumn("_x", x).groupBy(*keys).agg(
        F.regr_intercept("y", "_x").alias("intercept"),
        F.regr_slope("y", "_x").alias("slope"),
        F.count(F.lit(1)).alias("n_fit"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.regr_sxx("y", "_x").alias("_sxx"),
        F.regr_sxy("y", "_x").alias("_sxy"),
        F.regr_syy("y", "_x").alias("_syy"),
    )
    rss = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    return (
        fitted.where((F.col("n_fit") >= 2) & (F.col("_sxx") > 0))
        .withColumn("sigma", F.sqrt(rss / F.col("n_fit")))
        .drop("_sxx", "_sxy", "_syy")
    )


def line_at(intercept: str = "intercept", slope: str = "slope", ds: str = "ds") -> F.Column:
    """The fitted line evaluated at a date column."""
    return F.col(intercept) + F.col(slope) * epoch_day(ds).cast("double")


def fit_weekday_line(frame: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Least squares with one intercept per ISO weekday and one shared slope.

    The slope is ``sum_w Sxy_w / sum_w Sxx_w`` over weekday groups (moments
    centred within each weekday); each level is ``mean_y_w - slope * mean_x_w``.
    A series is fitted when some weekday has two distinct days. One row per
    fitted series and weekday present: ``weekday, level, slope, n_fit``.
    """
    keys = list(keys)
    x = epoch_day("ds").cast("double")
    by_day = frame.withColumn("_x", x).withColumn("weekday", iso_weekday("ds")).groupBy(*keys, "weekday").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("_x").alias("_mx"),
        F.avg("y").alias("_my"),
        F.coalesce(F.regr_sxx("y", "_x"), F.lit(0.0)).alias("_sxx"),
        F.coalesce(F.regr_sxy("y", "_x"), F.lit(0.0)).alias("_sxy"),
    )
    w = Window.partitionBy(*keys)
    sxx = F.sum("_sxx").over(w)
    sxy = F.sum("_sxy").over(w)
    n_fit = F.sum("_n").over(w)
    return (
        by_day.withColumn("_sxx_all", sxx)
        .withColumn("slope", sxy / F.col("_sxx_all"))
        .withColumn("n_fit", n_fit.cast("bigint"))
        .where(F.col("_sxx_all") > 0)
        .withColumn("level", F.col("_my") - F.col("slope") * F.col("_mx"))
        .select(*keys, "weekday", "level", "slope", "n_fit")
    )


def weekday_line_at(level: str = "level", slope: str = "slope", ds: str = "ds") -> F.Column:
    return F.col(level) + F.col(slope) * epoch_day(ds).cast("double")


def add_series_line(prepared: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, value: str = "sales") -> DataFrame:
    """Adds the least-squares line of each series' clean rows to every row of the series.

    Columns ``intercept, slope, n_fit`` and ``is_fitted`` (two distinct clean
    days). The moments are window aggregates over the series partition, so
    scoring holdout rows needs neither a join back to a fit table nor a
    second pass over the prepared rows.
    """
    w = Window.partitionBy(*keys)
    y = F.when(F.col("is_clean"), F.col(value).cast("double"))
    x = F.when(F.col("is_clean"), epoch_day("date").cast("double"))
    return (
        prepared.withColumn("intercept", F.regr_intercept(y, x).over(w))
        .withColumn("slope", F.regr_slope(y, x).over(w))
        .withColumn("n_fit", F.regr_count(y, x).over(w))
        .withColumn("is_fitted", (F.col("n_fit") >= 2) & (F.regr_sxx(y, x).over(w) > 0))
    )
