"""Registry and serving jobs against their SQL statements, run in DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from seriescast.plans import registry
from tests.oracle import assert_same

CASES = [
    (registry.latest_model_version, registry.LATEST_MODEL_VERSION_SQL),
    (registry.latest_run_metrics, registry.LATEST_RUN_METRICS_SQL),
    (registry.best_version_by_rmse, registry.BEST_VERSION_BY_RMSE_SQL),
    (registry.version_metric_table, registry.VERSION_METRIC_TABLE_SQL),
    (registry.orphan_runs, registry.ORPHAN_RUNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql, digits=5)
