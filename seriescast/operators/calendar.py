"""Evenly spaced series, gap filling and calendar features.

Missing days are produced without a calendar join: each daily row expands
into itself plus the gap days before the series' next row (``lead`` over the
series window, then ``explode(sequence(...))``). The expansion and all the
look-backs run inside the series partition, so nothing here shuffles beyond
the one exchange by series that the window needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.dates import epoch_day, iso_weekday, week_start

DEFAULT_KEYS = ("store",)


def _expand_gaps(daily: DataFrame, keys: Sequence[str], date: str = "date") -> DataFrame:
    """Each row plus the calendar days up to (not including) the series' next row.

    Adds ``day`` (the produced calendar day) and ``filled`` (true for an added day).
    """
    w = Window.partitionBy(*keys).orderBy(date)
    nxt = F.lead(date).over(w)
    last_day = F.coalesce(F.date_sub(nxt, 1), F.col(date))
    return (
        daily.withColumn("_last_day", last_day)
        .withColumn("day", F.explode(F.sequence(F.col(date), F.col("_last_day"))))
        .withColumn("filled", F.col("day") != F.col(date))
        .drop("_last_day")
    )


def fill_missing_days(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, value: str = "sales") -> DataFrame:
    """One row per calendar day between a series' first and last day; added days have a NULL value."""
    out = _expand_gaps(daily, keys)
    return out.select(
        *keys,
        F.col("day").alias("date"),
        F.when(~F.col("filled"), F.col(value)).alias(value),
        F.col("filled"),
    )


def impute_previous(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, value: str = "sales") -> DataFrame:
    """Evenly spaced series where a missing day or total takes the latest earlier known total."""
    w = Window.partitionBy(*keys).orderBy("date")
    known_so_far = F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = _expand_gaps(daily.withColumn("_known", known_so_far), keys)
    own = F.when(~F.col("filled"), F.col(value))
    filled_value = F.coalesce(own, F.col("_known"))
    return out.select(
        *keys,
        F.col("day").alias("date"),
        filled_value.alias(value),
        (own.isNull() & F.col("_known").isNotNull()).alias("imputed"),
    )


def interpolate_linear(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, value: str = "sales") -> DataFrame:
    """Evenly spaced series; a missing day or total is interpolated on a straight line.

    The line joins the nearest earlier and later days with a known total;
    the value stays NULL when either side has none.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    known = F.when(F.col(value).isNotNull(), F.struct(F.col("date").alias("d"), F.col(value).cast("double").alias("v")))
    df = (
        daily.withColumn("_k", known)
        .withColumn("_prev", F.last("_k", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_next", F.first("_k", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)))
    )
    out = _expand_gaps(df, keys)
    own = F.when(~F.col("filled"), F.col(value).cast("double"))
    p_day = epoch_day(F.col("_prev.d"))
    n_day = epoch_day(F.col("_next.d"))
    x = epoch_day(F.col("day"))
    line = F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v")) * (x - p_day).cast("double") / (n_day - p_day).cast("double")
    return out.select(*keys, F.col("day").alias("date"), F.coalesce(own, line).alias("value"))


def lag_features(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, value: str = "sales") -> DataFrame:
    """7-day rolling mean over calendar days, 1- and 7-day lags, ISO weekday and month.

    Range frames on the epoch day make the look-backs calendar-based, so a
    gap is never mistaken for the previous day.
    """
    x = epoch_day("date")
    w = Window.partitionBy(*keys).orderBy(x)
    return daily.select(
        *keys,
        "date",
        value,
        F.avg(F.col(value).cast("double")).over(w.rangeBetween(-6, 0)).alias("avg_7d"),
        F.max(value).over(w.rangeBetween(-1, -1)).alias("lag_1"),
        F.max(value).over(w.rangeBetween(-7, -7)).alias("lag_7"),
        iso_weekday("date").alias("weekday"),
        F.month("date").alias("month"),
    )


def weekly_totals(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, value: str = "sales") -> DataFrame:
    """Daily totals rolled up to weeks starting Monday, with the number of daily rows."""
    return daily.groupBy(*keys, week_start("date").alias("week_start")).agg(
        F.sum(value).alias(value), F.count(F.lit(1)).alias("n_days")
    )
