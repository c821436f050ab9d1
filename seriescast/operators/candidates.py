"""Several kinds of forecasting models per series, all written as rows of the stored additive model.

* ``last_week`` repeats the newest total of the same weekday.
* ``trend`` is the least-squares line.
* ``trend_weekly`` has one level per weekday and a shared slope.
* ``additive`` is the full additive model.

Three weekly harmonics take any seven weekday levels exactly, so the first
three need no formula of their own: what scores, serves or draws one kind of
model does so with every kind.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.functions.dates import epoch_day, iso_weekday
from seriescast.functions.fourier import WEEKLY_ORDER, WEEKLY_PERIOD
from seriescast.operators import additive, forecast, linear
from seriescast.operators.keys import join_null_safe

#: In the order in which the first of equally good ones is taken.
KINDS = ("last_week", "trend", "trend_weekly", "additive")
INTERVAL_WIDTH = 0.95


def _weekly_terms(levels: list[Column]) -> Column:
    """The weekly seasonality with these deviations on the days 0 to 6 of each epoch week."""

    def part(wave, n: int) -> Column:
        return F.lit(2 / 7) * reduce(lambda a, b: a + b, [level * F.lit(wave(2 * math.pi * n * r / 7)) for r, level in enumerate(levels)])

    betas = [part(wave, n) for n in range(1, WEEKLY_ORDER + 1) for wave in (math.sin, math.cos)]
    return F.array(F.struct(F.lit("weekly").alias("name"), F.lit(WEEKLY_PERIOD).alias("period"), F.array(*betas).alias("beta")))


def _model_row(keys: Sequence[str], kind: str, slope: Column, start: Column, seasonalities: Column, weekdays: Column) -> list[Column]:
    """The columns of a stored model without changepoints, from its daily slope and its level on ``first_ds``."""
    nothing = F.array().cast("array<double>")
    return [
        *keys, F.lit(kind).alias("kind"), F.lit("ok").alias("status"), F.col("n_obs").cast("bigint").alias("n_obs"), "first_ds", "last_ds",
        F.lit(1.0).alias("y_scale"), (slope * F.datediff("last_ds", "first_ds")).alias("k"), start.alias("m"),
        F.lit(0.0).alias("sigma"), F.lit(INTERVAL_WIDTH).alias("interval_width"), nothing.alias("changepoints"), nothing.alias("deltas"),
        seasonalities.alias("seasonalities"), weekdays.alias("weekdays"),
    ]


def _by_weekday(spans: DataFrame, levels: DataFrame, keys: Sequence[str], kind: str) -> DataFrame:
    """Models from ``levels`` (keys, weekday, level, slope), whose level counts from day 0 of the epoch on.

    A weekday without a level gets the mean of the others; ``weekdays`` lists those that have one.
    """
    entries = F.map_from_entries(F.collect_list(F.struct("weekday", "level")))
    models = join_null_safe(levels.groupBy(*keys).agg(entries.alias("level"), F.max("slope").alias("slope")), spans, keys)
    held = F.map_values("level")
    mean = F.aggregate(held, F.lit(0.0), lambda a, b: a + b) / F.size(held)
    weekday_of = [(r + 3) % 7 + 1 for r in range(7)]  # day 0 was a Thursday
    days = [F.coalesce(F.try_element_at("level", F.lit(w)), F.col("mean")) for w in weekday_of]
    middle = reduce(lambda a, b: a + b, days) / 7
    models = models.withColumn("mean", mean).withColumn("middle", middle)
    start = F.col("middle") + F.col("slope") * epoch_day("first_ds")
    terms = _weekly_terms([day - F.col("middle") for day in days])
    return models.select(*_model_row(keys, kind, F.col("slope"), start, terms, F.map_keys("level")))


def fit_candidates(frame: DataFrame, keys: Sequence[str] = ("store",), spec: additive.ModelSpec = additive.ModelSpec()) -> DataFrame:
    """A model row of each kind for every series of a ``keys, ds, y`` frame that determines it.

    ``weekdays`` lists the weekdays that a model can forecast; NULL means all.
    """
    keys = list(keys)
    first = F.least(F.min("ds"), F.date_sub(F.max("ds"), 1))  # a single day still spans a scale
    spans = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_obs"), first.alias("first_ds"), F.max("ds").alias("last_ds"))
    newest = frame.groupBy(*keys, iso_weekday("ds").alias("weekday")).agg(F.max_by("y", "ds").alias("level")).withColumn("slope", F.lit(0.0))
    lines = join_null_safe(linear.fit_line(frame, keys).select(*keys, "intercept", "slope"), spans, keys)
    every_day = F.lit(None).cast("array<int>")
    no_terms = F.filter(_weekly_terms([F.lit(0.0)] * 7), lambda season: F.lit(False))
    start = F.col("intercept") + F.col("slope") * epoch_day("first_ds")
    full = forecast.usable_models(additive.fit_additive(frame, keys, spec)).withColumns({"kind": F.lit("additive"), "weekdays": every_day})
    fitted = [
        _by_weekday(spans, newest, keys, "last_week"),
        lines.select(*_model_row(keys, "trend", F.col("slope"), start, no_terms, every_day)),
        _by_weekday(spans, linear.fit_weekday_line(frame, keys), keys, "trend_weekly"),
        full,
    ]
    return reduce(DataFrame.unionByName, fitted)


def candidate_errors(candidates: DataFrame, holdout: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    """The rmse of each kind over the ``holdout`` rows (keys, ds, y); NULL where a row's weekday has no forecast."""
    scored = forecast.add_prediction(join_null_safe(holdout, candidates, keys))
    able = F.coalesce(F.array_contains("weekdays", iso_weekday("ds")), F.lit(True))
    rmse = F.sqrt(F.avg((F.col("y") - F.col("yhat")) * (F.col("y") - F.col("yhat"))))
    return scored.groupBy(*keys, "kind").agg(F.when(F.bool_and(able), rmse).alias("rmse"))
