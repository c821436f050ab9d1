"""Jobs over stored models against their formula, worked out row by row."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from seriescast.plans import series, stored, trend
from tests.oracle import duckdb_rows, stored_forecast, stored_parts

DAY = dt.timedelta(1)


def rows_of(data_dir, sql):
    columns, rows = duckdb_rows(data_dir, sql)
    return [dict(zip(columns, row)) for row in rows]


@pytest.fixture(scope="module")
def newest(sf_mid):
    """The usable rows of the default model's highest listed version, by store."""
    version = f"SELECT MAX(CAST(version AS INT)) FROM model_versions WHERE model_name = '{stored.DEFAULT_MODEL}'"
    sql = f"SELECT * FROM model_params WHERE model_name = '{stored.DEFAULT_MODEL}' AND CAST(version AS INT) = ({version}) AND k IS NOT NULL"
    return {r["store"]: r for r in rows_of(sf_mid, sql)}


@pytest.fixture(scope="module")
def totals(sf_mid):
    return {(store, ds): sales for store, ds, sales in duckdb_rows(sf_mid, series.DAILY_TOTALS_SQL)[1]}


def days(row, first, after=10):
    return [first + i * DAY for i in range((row["last_ds"] - first).days + after + 1)]


@pytest.mark.parametrize("periods", [10, 0])
def test_forecast_from_a_registered_model(spark, sf_mid, newest, periods):
    got = stored.forecast_from_registered_model(spark, sf_mid, periods=periods).collect()
    wanted = {(s, d): stored_forecast(r, d) for s, r in newest.items() for d in days(r, r["first_ds"], periods)}
    assert {(r.store, r.ds): r.yhat for r in got} == pytest.approx(wanted, rel=1e-7) and len(got) == len(wanted)
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in got)
    assert stored.forecast_from_registered_model(spark, sf_mid, "no.such.model").count() == 0


def test_predictions_payload(spark, sf_mid, newest):
    got = stored.forecast_to_json_predictions(spark, sf_mid).collect()
    assert {r.store for r in got} == set(newest)
    for r in got:
        payload = json.loads(r.payload)
        expected = days(newest[r.store], newest[r.store]["first_ds"])
        assert list(payload) == ["predictions"] and r.n_records == len(expected)
        assert [p["ds"] for p in payload["predictions"]] == [f"{d}T00:00:00" for d in expected]
        assert [p["yhat"] for p in payload["predictions"]] == pytest.approx([stored_forecast(newest[r.store], d) for d in expected], rel=1e-7)


def test_forecast_beside_actual_totals(spark, sf_mid, newest, totals):
    got = stored.forecast_vs_actual(spark, sf_mid).collect()
    wanted = {(s, d) for s, r in newest.items() for d in days(r, r["last_ds"] - 60 * DAY)}
    assert {(r.store, r.ds) for r in got} == wanted and len(got) == len(wanted)
    for r in got:
        assert r.y == totals.get((r.store, r.ds)) and r.yhat == pytest.approx(stored_forecast(newest[r.store], r.ds), rel=1e-7)
    assert any(r.y is not None for r in got)


def test_components_are_trend_and_each_seasonality(spark, sf_mid):
    rows = {(r["model_name"], r["version"], r["store"]): r for r in rows_of(sf_mid, "SELECT * FROM model_params WHERE k IS NOT NULL")}
    got = stored.forecast_components(spark, sf_mid).collect()
    assert len(got) == 10 * len(rows)
    for r in got:
        parts = stored_parts(rows[r.model_name, r.version, r.store], r.ds)
        assert [r.trend, r.weekly, r.yearly, r.daily] == pytest.approx([parts["trend"], parts["weekly"], parts.get("yearly", 0), 0], rel=1e-6, abs=1e-6)


def test_coverage_counts_the_totals_inside_the_band(spark, sf_mid, totals):
    inside = {}
    for r in stored.prediction_intervals(spark, sf_mid).collect():
        found = inside.setdefault((r.model_name, r.version), [])
        if (y := totals.get((r.store, r.ds))) is not None:
            found.append(r.yhat_lower <= y <= r.yhat_upper)
    got = {(r.model_name, r.version): (r.n_eval, r.covered) for r in stored.interval_coverage(spark, sf_mid).collect()}
    assert got.keys() == inside.keys()
    for key, found in inside.items():
        assert got[key] == (len(found), pytest.approx(sum(found) / len(found)) if found else None)
