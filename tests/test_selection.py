"""Model selection from a catalog table and promotion of retrained models."""

from __future__ import annotations

import math
import tempfile
import uuid

import duckdb
import pytest
from seriescast.plans import series


def test_stored_winners_forecast_what_their_kind_says(spark, sf_mid):
    """The newest total of the same weekday, whatever formula it is stored in."""
    from seriescast.operators import candidates, forecast

    frame = series.clean_frame(spark, sf_mid).cache()
    models = candidates.fit_candidates(frame).where("kind = 'last_week'")
    got = forecast.add_prediction(forecast.horizon_days(models, 7)).select("store", "ds", "yhat", "weekdays").collect()
    newest = {}
    for r in frame.orderBy("ds").collect():
        newest[r.store, r.ds.isoweekday()] = r.y
    checked = [(r.yhat, newest[r.store, r.ds.isoweekday()]) for r in got if r.ds.isoweekday() in r.weekdays]
    assert len(checked) > 50 and all(a == pytest.approx(b, rel=1e-9) for a, b in checked)
