"""Preparing daily series: roll-up, holdout split, outlier bounds and cleaning.

Plan shape. Raw facts are aggregated per (series, day) with a map-side
partial sum, so a hot series (one store may hold a third of all facts) is
spread over the reducers by day and shrinks to at most one row per day
before anything is keyed by series alone. Everything after that -- the
newest-first rank, the quartiles, the bounds, the cleaning flags -- is a
window over the series partition, so the whole preparation costs one
shuffle of raw facts and one shuffle of daily rows, and a series partition
is bounded by the number of calendar days it spans, not by its fact count.

Default parameters follow the forecasting workflow this package serves: a
10-row holdout, an upper fence of ``q3 + 1.5 * iqr`` and a strict lower bound
of zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.dates import calendar_day

DEFAULT_KEYS = ("store",)
DEFAULT_HORIZON = 10
DEFAULT_MULTIPLIER = 1.5
DEFAULT_LOWER = 0.0
DEFAULT_RELATIVE_ERROR = 0.05


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def daily_totals(
    facts: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    date: str = "date",
    value: str = "sales",
    count_facts: bool = False,
) -> DataFrame:
    """One row per series and calendar day with the sum of ``value``.

    Rows without a date are skipped. NULL values are skipped by the sum and a
    day whose values are all NULL keeps a NULL total. A NULL key is a series
    of its own. With ``count_facts`` a ``n_facts`` column counts the rows.
    """
    aggs = [F.sum(value).alias(value)]
    if count_facts:
        aggs.append(F.count(F.lit(1)).alias("n_facts"))
    return (
        facts.where(F.col(date).isNotNull())
        .groupBy(*keys, calendar_day(date).alias("date"))
        .agg(*aggs)
    )


def current_facts(
    facts: DataFrame,
    id_col: str = "fact_id",
    arrival: str = "ingested_at",
    value: str = "sales",
) -> DataFrame:
    """The current version of every fact: latest arrival, then greatest value (NULL lowest).

    ``row_number() = 1`` plans as a window group limit, which Spark also
    applies before the shuffle, so repeated deliveries are thinned map-side.
    """
    w = Window.partitionBy(id_col).orderBy(F.col(arrival).desc(), F.col(value).desc_nulls_last())
    return facts.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def label_holdout(
    daily: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    horizon: int = DEFAULT_HORIZON,
    date: str = "date",
) -> DataFrame:
    """Adds ``rank`` (1 = newest row of the series) and ``is_holdout`` (rank <= horizon).

    The cut counts rows, not days, so gaps in the calendar do not move it.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(date).desc())
    return daily.withColumn("rank", F.row_number().over(w)).withColumn(
        "is_holdout", F.col("rank") <= F.lit(horizon)
    )


def train_split(labelled: DataFrame) -> DataFrame:
    return labelled.where(~F.col("is_holdout"))


def holdout_split(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("is_holdout"))


def add_outlier_bounds(
    labelled: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    value: str = "sales",
    multiplier: float = DEFAULT_MULTIPLIER,
    lower: float = DEFAULT_LOWER,
    relative_error: float = 0.0,
) -> DataFrame:
    """Adds per-series ``n_valid, q1, q3, iqr, lower, upper`` computed over non-NULL training totals.

    ``relative_error = 0`` gives exact quartiles: the value of ascending rank
    ``ceil(p * n)``. A positive value uses Spark's quantile sketch with that
    rank error, which is cheaper for long series. Zero and negative totals
    take part in the quartiles; only NULLs and holdout rows are left out.
    """
    w = Window.partitionBy(*keys)
    train_value = "_train_value"
    df = labelled.withColumn(
        train_value, F.when(~F.col("is_holdout"), F.col(value).cast("double"))
    )
    n_valid = F.count(train_value).over(w)
    if relative_error and relative_error > 0:
        accuracy = max(1, int(round(1.0 / relative_error)))
        qs = F.percentile_approx(train_value, F.array(F.lit(0.25), F.lit(0.75)), accuracy).over(w)
        df = df.withColumn("_qs", qs)
        q1 = F.col("_qs")[0]
        q3 = F.col("_qs")[1]
    else:
        q1 = F.expr(f"percentile_disc(0.25) WITHIN GROUP (ORDER BY {_q(train_value)})").over(w)
        q3 = F.expr(f"percentile_disc(0.75) WITHIN GROUP (ORDER BY {_q(train_value)})").over(w)
    df = (
        df.withColumn("n_valid", n_valid)
        .withColumn("q1", q1.cast("double"))
        .withColumn("q3", q3.cast("double"))
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("lower", F.lit(float(lower)))
        .withColumn("upper", F.col("q3") + F.lit(float(multiplier)) * F.col("iqr"))
    )
    return df.drop(train_value, "_qs")


def rejection_reason(value: Column, lower: Column, upper: Column) -> Column:
    """Why cleaning drops a training total, or NULL when it is kept.

    The lower bound is strict and the upper bound inclusive.
    """
    v = value.cast("double")
    return (
        F.when(value.isNull() | F.isnan(v), F.lit("missing"))
        .when(v <= lower, F.lit("not_positive"))
        .when(v > upper, F.lit("above_upper"))
    )


def add_cleaning(bounded: DataFrame, value: str = "sales") -> DataFrame:
    """Adds ``reason`` (NULL for holdout rows and kept rows) and ``is_clean`` (a kept training row)."""
    reason = F.when(~F.col("is_holdout"), rejection_reason(F.col(value), F.col("lower"), F.col("upper")))
    return bounded.withColumn("reason", reason).withColumn(
        "is_clean", ~F.col("is_holdout") & F.col("reason").isNull()
    )


def prepare_series(
    facts: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    horizon: int = DEFAULT_HORIZON,
    relative_error: float = 0.0,
    multiplier: float = DEFAULT_MULTIPLIER,
    lower: float = DEFAULT_LOWER,
    date: str = "date",
    value: str = "sales",
) -> DataFrame:
    """Daily totals labelled with rank, holdout flag, bounds and cleaning outcome.

    One lazy plan: aggregate, rank, window quartiles. Callers select the
    slice they need (training rows, holdout rows, clean rows, rejects).
    """
    daily = daily_totals(facts, keys, date, value)
    labelled = label_holdout(daily, keys, horizon, "date")
    bounded = add_outlier_bounds(labelled, keys, value, multiplier, lower, relative_error)
    return add_cleaning(bounded, value)


def to_model_frame(prepared: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, value: str = "sales") -> DataFrame:
    """Clean training rows as ``keys, ds, y`` (``y`` a double), the shape the models consume."""
    return prepared.where(F.col("is_clean")).select(
        *keys, F.col("date").alias("ds"), F.col(value).cast("double").alias("y")
    )


def winsorize(prepared: DataFrame, value: str = "sales") -> DataFrame:
    """Training rows with a non-NULL total capped into ``[lower, upper]``, with a ``capped`` flag."""
    v = F.col(value).cast("double")
    capped_value = F.least(F.greatest(v, F.col("lower")), F.col("upper"))
    return (
        prepared.where(~F.col("is_holdout") & F.col(value).isNotNull())
        .withColumn("value", capped_value)
        .withColumn("capped", F.col("value") != v)
    )
