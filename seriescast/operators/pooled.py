"""One forecasting model for all series together, fitted in a single aggregation.

The model is linear on the logarithmic scale, where stores of every size look
alike. A row's inputs come from older blocks of its own series -- its level, its
latest change, its weekday's habit -- and from the calendar. Blocks are as long
as the forecast horizon, so that every training row is predicted from as far
back as the days to be forecast will be. A series without a past has only the
calendar and what such series have in common.

The normal equations are sums over all rows, so any number of series is fitted
in one pass, and only these sums reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.dates import iso_weekday
from seriescast.functions.fourier import YEARLY_PERIOD, fourier_terms

#: Blocks of the past that make up a level, and those that make up a weekday's habit.
LEVEL_BLOCKS, WEEKDAY_BLOCKS = 4, 8
YEARLY_WAVES = 2
RIDGE = 1e-3
WEIGHTS_SCHEMA = "feature string, weight double"


def add_past(labelled: DataFrame, horizon: int, keys: Sequence[str] = ("store",)) -> DataFrame:
    """Adds ``size`` (the row's own logarithm) and what is known of its series before its block; needs ``rank`` (1 = newest).

    Rows of the newest block are predicted from older blocks alone.
    """
    size = F.log1p(F.greatest(F.col("sales").cast("double"), F.lit(0.0)))
    rows = labelled.withColumns({"size": size, "weekday": iso_weekday("date"), "block": F.floor((F.col("rank") - 1) / horizon)})
    series, habit = Window.partitionBy(*keys).orderBy("block"), Window.partitionBy(*keys, "weekday").orderBy("block")
    return rows.withColumns({
        "level": F.avg("size").over(series.rangeBetween(1, LEVEL_BLOCKS)),
        "latest": F.avg("size").over(series.rangeBetween(1, 1)),
        "usual": F.avg("size").over(habit.rangeBetween(1, WEEKDAY_BLOCKS)),
    })


def features() -> dict[str, Column]:
    """The model's inputs by name, from the columns of ``add_past``; all are numbers."""
    has_past = F.col("level").isNotNull()
    waves = fourier_terms("date", YEARLY_PERIOD, YEARLY_WAVES)
    past = {
        "has_past": has_past.cast("double"),
        "level": F.coalesce("level", F.lit(0.0)),
        "latest_change": F.coalesce(F.col("latest") - F.col("level"), F.lit(0.0)),
        "weekday_habit": F.coalesce(F.col("usual") - F.col("level"), F.lit(0.0)),
    }
    weekdays = {f"weekday_{d}": (F.col("weekday") == d).cast("double") for d in range(1, 8)}
    return past | weekdays | {f"yearly_{i}": waves[i] for i in range(2 * YEARLY_WAVES)}


def fit_pooled(rows: DataFrame) -> DataFrame:
    """Least squares over all ``rows`` of ``add_past`` with a ``size``: (feature, weight). Without rows all weights are 0."""
    names = list(features())
    data = rows.where("size IS NOT NULL").select("size", *[column.alias(name) for name, column in features().items()])
    pairs = [(a, b) for i, a in enumerate(names) for b in [*names[i:], "size"]]
    sums = data.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs]).first()
    of = {pair: value or 0.0 for pair, value in zip(pairs, sums)}
    gram = np.array([[of.get((a, b), of.get((b, a))) for b in names] for a in names])
    weights = np.linalg.solve(gram + RIDGE * np.eye(len(names)), np.array([of[a, "size"] for a in names]))
    return rows.sparkSession.createDataFrame(list(zip(names, weights.tolist())), WEIGHTS_SCHEMA)


def predict_pooled(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """``rows`` of ``add_past`` with ``yhat`` by stored ``weights``; never NULL, never negative."""
    known = {r.feature: r.weight for r in weights.select("feature", "weight").collect()}
    size = reduce(lambda a, b: a + b, [column * F.lit(known[name]) for name, column in features().items()])
    return rows.withColumn("yhat", F.greatest(F.expm1(size), F.lit(0.0)))
