"""Small series built in the test, checked against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F
from seriescast.operators import audit, forecast, linear, prepare, registry
from seriescast.plans.series import fit_status

D = dt.date


def _facts(spark, rows, sales_type="bigint"):
    schema = f"date timestamp_ntz, store int, sales {sales_type}"
    data = [(dt.datetime.combine(d, dt.time()) if isinstance(d, dt.date) and not isinstance(d, dt.datetime) else d, s, v) for d, s, v in rows]
    return spark.createDataFrame(data, schema)


HAND_ROWS = [
    (D(2024, 1, 1), 1, 4), (D(2024, 1, 1), 1, 6),
    (D(2024, 1, 2), 1, 12),
    (D(2024, 1, 3), 1, None),
    (D(2024, 1, 4), 1, 16), (D(2024, 1, 4), 1, None),
    (D(2024, 1, 5), 1, 0),
    (D(2024, 1, 6), 1, 20),
    (D(2024, 1, 7), 1, 500),
    (D(2024, 1, 8), 1, 24),
    (D(2024, 1, 9), 1, -3),
    (D(2024, 1, 10), 1, 28),
    (D(2024, 1, 11), 1, 31),
    (D(2024, 1, 12), 1, 29),
]


def test_edge_cases_get_a_status_and_leave_other_stores_alone(spark):
    rows = []
    # Store 10: fewer rows than the horizon.
    rows += [(D(2024, 1, d), 10, 5.0) for d in range(1, 4)]
    # Store 11: one training row once the 10 holdout rows are cut.
    rows += [(D(2024, 1, d), 11, 5.0) for d in range(1, 12)]
    # Store 12: constant positive series, every row kept.
    rows += [(D(2024, 1, d), 12, 7.0) for d in range(1, 31)]
    # Store 13: NaN among a day's facts, and two timestamps on one day.
    rows += [(D(2024, 2, d), 13, float(d)) for d in range(1, 29)]
    rows += [(D(2024, 2, 3), 13, float("nan")), (dt.datetime(2024, 2, 4, 15, 30), 13, 1.0)]
    # A NULL store is a series of its own.
    rows += [(D(2024, 3, d), None, float(d)) for d in range(1, 31)]
    facts = _facts(spark, rows, "double")
    prepared = prepare.prepare_series(facts, ["store"], horizon=10).cache()
    status = {r.store: r.status for r in fit_status(prepared).collect()}
    assert status == {10: "holdout_only", 11: "too_short", 12: "ok", 13: "ok", None: "ok"}
    store12 = prepared.where("store = 12").select("iqr").distinct().collect()
    assert [r.iqr for r in store12] == [0.0]
    assert prepared.where("store = 12 AND NOT is_holdout AND NOT is_clean").count() == 0
    nan_day = prepared.where((F.col("store") == 13) & (F.col("date") == D(2024, 2, 3))).collect()[0]
    assert nan_day.reason == "missing"
    assert prepared.where((F.col("store") == 13) & (F.col("date") == D(2024, 2, 4))).count() == 1
    fits = linear.fit_line(prepare.to_model_frame(prepared, ["store"]), ["store"])
    flat = forecast.horizon_days(fits.where("store = 12"), 3).withColumn("yhat", linear.line_at()).collect()
    assert [r.yhat for r in flat] == pytest.approx([7.0, 7.0, 7.0])
    assert forecast.horizon_days(fits, 0).count() == 0
    assert sorted(r.store for r in fits.collect() if r.store is not None) == [12, 13]
    alone = linear.fit_line(prepare.to_model_frame(prepare.prepare_series(facts.where("store = 13"), ["store"]), ["store"]), ["store"])
    assert alone.collect()[0].slope == pytest.approx(fits.where("store = 13").collect()[0].slope)


def test_latest_version_is_numeric_and_unknown_names_give_nothing(spark):
    versions = spark.createDataFrame(
        [("a.b.x", "1", "r1", "READY"), ("a.b.x", "2", "r2", "READY"), ("a.b.x", "10", "r3", "FAILED_REGISTRATION"),
         ("a.b.x", "10", "r3", "FAILED_REGISTRATION"), ("a.b.y", "3", "r4", "READY")],
        "model_name string, version string, run_id string, status string",
    )
    latest = {r.model_name: (r.latest_version, r.n_versions) for r in registry.latest_versions(versions).collect()}
    assert latest == {"a.b.x": (10, 3), "a.b.y": (3, 1)}
    assert [r.version for r in registry.resolve_version(versions, "a.b.x").collect()] == ["10"]
    assert registry.resolve_version(versions, "a.b.z").count() == 0
    assert registry.resolve_version(versions, "a.b.x", "7").count() == 0


def test_future_dates_keep_gaps_and_add_the_horizon(spark):
    frame = spark.createDataFrame(
        [(1, D(2024, 1, 1), 1.0), (1, D(2024, 1, 4), 2.0), (2, D(2024, 1, 2), 3.0)], "store int, ds date, y double"
    )
    out = {(r.store, r.ds, r.is_future) for r in forecast.future_dates(frame, ["store"], 2).collect()}
    assert out == {
        (1, D(2024, 1, 1), False), (1, D(2024, 1, 4), False), (1, D(2024, 1, 5), True), (1, D(2024, 1, 6), True),
        (2, D(2024, 1, 2), False), (2, D(2024, 1, 3), True), (2, D(2024, 1, 4), True),
    }
    assert forecast.future_dates(frame, ["store"], 0).where("is_future").count() == 0


def test_longer_fact_logs_are_checked_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(audit, "TASK_ROWS", 10)
    rows = [(i % 100, dt.datetime(2024, 1, 1), 1, i % 100) for i in range(200)]
    report = audit.fact_quality(spark.createDataFrame(rows, "fact_id long, date timestamp_ntz, store int, sales long"))
    assert re.search(r"RepartitionByExpression \[store#\d+, fact_id#\d+L\], 20\b", report._jdf.queryExecution().optimizedPlan().toString())
    assert [(r.n_rows, r.zero_sales, r.repeats, r.n_facts, r.corrected) for r in report.collect()] == [(200, 2, 100, 100, 0)]
