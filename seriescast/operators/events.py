"""Promotions and holidays: which days they cover, and what they add to a series' sales."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.functions.dates import day_range, epoch_day, iso_weekday
from seriescast.session import ship_by_value

#: Kinds of calendar entries, each a flag of a day.
KINDS = ("promotion", "holiday")


def add_event_flags(days: DataFrame, calendar: DataFrame, ds: str = "ds") -> DataFrame:
    """``days`` (store, ds, ...) with a flag per kind: whether a ``calendar`` entry covers the store's day.

    An entry without a store is for every store, one without ``last_ds`` for its
    first day only. Entries are turned into their days, of which there are as
    many as they cover, and met by equality, so no day is compared with all
    entries. Overlapping and repeated entries count once.
    """
    covered = calendar.select("store", "kind", F.explode(day_range(F.col("first_ds"), F.coalesce("last_ds", "first_ds"))).alias("_day"))
    flags = lambda prefix: [F.bool_or(F.col("kind") == kind).alias(f"{prefix}{kind}") for kind in KINDS]
    everywhere = covered.where("store IS NULL").groupBy("_day").agg(*flags("_all_"))
    local = covered.where("store IS NOT NULL").groupBy(F.col("store").alias("_store"), F.col("_day").alias("_own_day")).agg(*flags("_own_"))
    flagged = days.join(local, (days["store"] == F.col("_store")) & (days[ds] == F.col("_own_day")), "left")
    flagged = flagged.join(everywhere, F.col(ds) == F.col("_day"), "left")
    either = {kind: F.coalesce(F.col(f"_own_{kind}"), F.lit(False)) | F.coalesce(F.col(f"_all_{kind}"), F.lit(False)) for kind in KINDS}
    return flagged.withColumns(either).select(*days.columns, *KINDS)


def _fit_series(pdf: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    """Least squares of one series on its weekdays, its day and the flags that vary in it."""
    day = pdf["day"].to_numpy(float)
    last, weekday = day.max(), pdf["weekday"].to_numpy()
    present = np.unique(weekday)
    varying = [kind for kind in KINDS if pdf[kind].nunique() > 1]
    span = max(last - day.min(), 1.0)
    x = np.column_stack([weekday[:, None] == present, (day - last) / span, pdf[varying].to_numpy(float)]).astype(float)
    found, _, rank, _ = np.linalg.lstsq(x, pdf["y"].to_numpy(float), rcond=1e-10)
    levels = np.full(7, np.nan)
    levels[present - 1] = found[: len(present)]
    effects = dict(zip(varying, found[len(present) + 1 :]))
    row = {k: pdf[k].iloc[0] for k in keys}
    row |= {"status": "ok" if rank == x.shape[1] else "not_unique", "n_fit": len(pdf), "last_day": int(last)}
    row |= {"levels": [None if np.isnan(v) else float(v) for v in levels], "slope": float(found[len(present)] / span)}
    return pd.DataFrame([row | {f"{kind}_effect": float(effects.get(kind, 0.0)) for kind in KINDS}])


def fit_with_events(frame: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    """Per series of a ``keys, ds, y`` frame with flags: weekday levels on its last day, slope and an effect per flag.

    A flag that never changes in a series has no effect. A series whose fit is
    not unique has status 'not_unique'. A group is one series' daily rows.
    """
    keys = list(keys)
    ship_by_value(__name__)
    types = {f.name: f.dataType.simpleString() for f in frame.schema.fields}
    effects = ", ".join(f"{kind}_effect double" for kind in KINDS)
    schema = ", ".join(f"{k} {types[k]}" for k in keys) + f", status string, n_fit long, last_day int, levels array<double>, slope double, {effects}"
    rows = frame.select(*keys, epoch_day("ds").alias("day"), iso_weekday("ds").alias("weekday"), "y", *KINDS)
    return rows.groupBy(*keys).applyInPandas(lambda pdf: _fit_series(pdf, keys), schema)


def predict_with_events(days: DataFrame) -> DataFrame:
    """Adds ``event_effect`` and ``yhat`` to flagged days joined to their fit; a weekday that was not fitted gives NULL."""
    effect = sum((F.when(F.col(kind), F.col(f"{kind}_effect")).otherwise(0.0) for kind in KINDS), F.lit(0.0))
    level = F.element_at("levels", iso_weekday("ds"))
    trend = F.col("slope") * (epoch_day("ds") - F.col("last_day"))
    return days.withColumn("event_effect", effect).withColumn("yhat", level + trend + F.col("event_effect"))
