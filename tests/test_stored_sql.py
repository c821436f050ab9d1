"""Stored-model jobs against their SQL statements, run in DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from seriescast.plans import stored
from tests.oracle import assert_same

CASES = [
    (stored.predict_from_params, stored.PREDICT_FROM_PARAMS_SQL),
    (stored.align_holdout_predictions, stored.ALIGN_HOLDOUT_PREDICTIONS_SQL),
    (stored.model_version_holdout_metrics, stored.MODEL_VERSION_HOLDOUT_METRICS_SQL),
    (stored.error_by_horizon, stored.ERROR_BY_HORIZON_SQL),
    (stored.worst_series_by_mape, stored.WORST_SERIES_BY_MAPE_SQL),
    (stored.version_leaderboard, stored.VERSION_LEADERBOARD_SQL),
    (stored.version_forecast_drift, stored.VERSION_FORECAST_DRIFT_SQL),
    (stored.validate_model_params, stored.VALIDATE_MODEL_PARAMS_SQL),
    (stored.stores_missing_models, stored.STORES_MISSING_MODELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql, digits=5)
