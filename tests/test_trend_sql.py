"""Trend-model jobs against their SQL statements, run in DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from seriescast.plans import trend
from tests.oracle import assert_same

CASES = [
    (trend.fit_trend_only, trend.FIT_TREND_ONLY_SQL),
    (trend.fit_trend_weekly, trend.FIT_TREND_WEEKLY_SQL),
    (trend.store_ten_day_forecast, trend.STORE_TEN_DAY_FORECAST_SQL),
    (trend.holdout_accuracy_trend_only, trend.HOLDOUT_ACCURACY_TREND_ONLY_SQL),
    (trend.holdout_accuracy_trend_weekly, trend.HOLDOUT_ACCURACY_TREND_WEEKLY_SQL),
    (trend.forecast_from_holdout_start, trend.FORECAST_FROM_HOLDOUT_START_SQL),
    (trend.future_dates, trend.FUTURE_DATES_SQL),
    (trend.rolling_origin_backtest, trend.ROLLING_ORIGIN_BACKTEST_SQL),
    (trend.seasonal_features, trend.SEASONAL_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql, digits=5)
