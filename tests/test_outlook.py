"""Forecasts with planned events, from all stores together, and a backtest without hindsight."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from seriescast.operators import as_of, events, prepare
from seriescast.plans import outlook, series
from tests.oracle import assert_close, assert_same, duckdb_rows

D = dt.date


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_backtest_without_hindsight_equals_its_sql(spark, data_root, size):
    assert_same(outlook.as_of_backtest(spark, f"{data_root}/{size}"), f"{data_root}/{size}", outlook.AS_OF_BACKTEST_SQL, digits=5)


def test_totals_follow_what_was_known(spark):
    """A made-up log: fact 1 is corrected in March and moves to store 2 in May, fact 2 has no sales, fact 3 comes twice."""
    t = dt.datetime
    log = [
        (1, t(2024, 1, 5), 1, 10, t(2024, 1, 5, 9)), (1, t(2024, 1, 5), 1, 12, t(2024, 3, 1)), (1, t(2024, 1, 5), 2, 12, t(2024, 5, 2)),
        (2, t(2024, 1, 5), 1, None, t(2024, 1, 6)), (3, t(2024, 2, 9, 15), 1, 7, t(2024, 2, 10)), (3, t(2024, 2, 9, 15), 1, 7, t(2024, 2, 10)),
    ]
    facts = spark.createDataFrame(log, "fact_id long, date timestamp_ntz, store int, sales long, ingested_at timestamp_ntz")
    got = {tuple(r) for r in as_of.known_totals(facts).collect()}
    assert got == {
        (1, D(2024, 1, 5), 10, D(2024, 2, 1), D(2024, 4, 1)), (1, D(2024, 1, 5), 12, D(2024, 4, 1), D(2024, 6, 1)),
        (1, D(2024, 1, 5), None, D(2024, 6, 1), None), (2, D(2024, 1, 5), 12, D(2024, 6, 1), None), (1, D(2024, 2, 9), 7, D(2024, 3, 1), None),
    }


def test_events_are_told_apart_from_weekdays_and_trend(spark):
    """A made-up series with known effects; only entries for its store or for all stores count."""
    days = [D(2024, 1, 1) + dt.timedelta(i) for i in range(120)]
    promoted = lambda d: D(2024, 2, 5) <= d <= D(2024, 2, 12) or d == D(2024, 5, 3)
    holiday = lambda d: d in (D(2024, 1, 17), D(2024, 3, 8), D(2024, 5, 1))
    y = lambda d: 100.0 + 5 * d.isoweekday() + 0.25 * (d - days[0]).days + 30 * promoted(d) - 12 * holiday(d)
    frame = [(1, d, y(d)) for d in days] + [(None, d, y(d) if not promoted(d) else y(d) - 30) for d in days] + [(3, days[0], 5.0)]
    entries = [
        (1, "promotion", 1, D(2024, 2, 5), D(2024, 2, 10)), (2, "promotion", 1, D(2024, 2, 8), D(2024, 2, 12)), (3, "promotion", 1, D(2024, 5, 3), None),
        (4, "promotion", 2, D(2024, 4, 1), D(2024, 4, 9)), (5, "promotion", 1, D(2024, 4, 9), D(2024, 4, 1)),
        *[(10 + i, "holiday", None, d, None) for i, d in enumerate([D(2024, 1, 17), D(2024, 3, 8), D(2024, 3, 8), D(2024, 5, 1)])],
    ]
    calendar = spark.createDataFrame(entries, "entry_id long, kind string, store int, first_ds date, last_ds date")
    flagged = events.add_event_flags(spark.createDataFrame(frame, "store int, ds date, y double"), calendar)
    assert flagged.count() == len(frame)
    fits = events.fit_with_events(flagged).cache()
    found = {r.store: r for r in fits.collect()}
    assert found[1].promotion_effect == pytest.approx(30) and found[1].holiday_effect == pytest.approx(-12)
    assert found[None].promotion_effect == 0 and found[None].holiday_effect == pytest.approx(-12)
    assert found[3].status == "not_unique"
    ahead = fits.where("store = 1").withColumn("ds", F.explode(F.sequence(F.lit(D(2024, 4, 30)), F.lit(D(2024, 5, 9)))))
    for r in events.predict_with_events(events.add_event_flags(ahead, calendar)).collect():
        assert r.yhat == pytest.approx(y(r.ds)) and r.event_effect == pytest.approx(30 * promoted(r.ds) - 12 * holiday(r.ds))


def test_every_store_is_forecast_or_reported(spark, sf_mid):
    report = tempfile.mkdtemp(prefix="unfitted-test-") + "/stores"
    got = outlook.forecast_with_promotions(spark, sf_mid, report)
    assert got.columns == ["store", "ds", "promotion", "holiday", "event_effect", "yhat"]
    reported = {r.store for r in spark.read.parquet(report).collect()}
    fitted = {r.store for r in got.select("store").distinct().collect()}
    assert not fitted & reported and fitted | reported == {r[0] for r in duckdb_rows(sf_mid, series.SERIES_EXTENT_SQL)[1]}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_one_model_for_all_stores_beats_repeating_the_newest_total(spark, data_root, size):
    rows = outlook.forecast_global_model(spark, f"{data_root}/{size}").collect()
    newest = {}
    for store, ds, sales in duckdb_rows(f"{data_root}/{size}", series.DROP_MISSING_TOTALS_SQL)[1]:
        newest[store] = max(newest.get(store, (ds, sales)), (ds, sales))
    held = duckdb_rows(f"{data_root}/{size}", series.HOLDOUT_SPLIT_SQL)[1]
    assert {(r.store, r.ds, r.y) for r in rows} == {(store, ds, sales) for store, ds, sales, _ in held}
    assert all(r.yhat is not None and r.yhat >= 0 for r in rows)
    judged = [r for r in rows if r.y is not None and r.store in newest]
    assert sum(abs(r.y - r.yhat) for r in judged) < sum(abs(r.y - newest[r.store][1]) for r in judged)


def test_holdout_totals_do_not_reach_the_forecast(spark, sf_small):
    from seriescast.operators import pooled

    daily = prepare.label_holdout(series.daily_totals(spark, sf_small)).cache()
    changed = daily.withColumn("sales", F.when(F.col("is_holdout"), F.lit(10**6)).otherwise(F.col("sales")))
    found = []
    for rows in (pooled.add_past(d, 10) for d in (daily, changed)):
        weights = pooled.fit_pooled(prepare.train_split(rows))
        found.append({(r.store, r.date): r.yhat for r in pooled.predict_pooled(prepare.holdout_split(rows), weights).collect()})
    assert found[0] == pytest.approx(found[1]) and len(found[0]) > 10


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_calibrated_bands_equal_their_sql(spark, data_root, size):
    folder, report = f"{data_root}/{size}", tempfile.mkdtemp(prefix="coverage-test-") + "/coverage"
    bands = outlook.calibrated_forecast_bands(spark, folder, report)
    assert_close(bands, folder, outlook.CALIBRATED_FORECAST_BANDS_SQL, n_keys=3)
    assert all(r.coverage > 0.85 for r in spark.read.parquet(report).collect())
