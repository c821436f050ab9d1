"""Series preparation jobs against their SQL statements, run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from seriescast.plans import series
from tests.oracle import assert_same

CASES = [
    (series.daily_totals, series.DAILY_TOTALS_SQL),
    (series.corrected_daily_totals, series.CORRECTED_DAILY_TOTALS_SQL),
    (series.fact_quality_report, series.FACT_QUALITY_REPORT_SQL),
    (series.late_fact_report, series.LATE_FACT_REPORT_SQL),
    (series.series_extent, series.SERIES_EXTENT_SQL),
    (series.train_split, series.TRAIN_SPLIT_SQL),
    (series.holdout_split, series.HOLDOUT_SPLIT_SQL),
    (series.drop_missing_totals, series.DROP_MISSING_TOTALS_SQL),
    (series.outlier_quartiles_exact, series.OUTLIER_QUARTILES_EXACT_SQL),
    (series.cleaning_rejects, series.CLEANING_REJECTS_SQL),
    (series.clean_model_frame, series.CLEAN_MODEL_FRAME_SQL),
    (series.series_fit_status, series.SERIES_FIT_STATUS_SQL),
    (series.select_store_series, series.SELECT_STORE_SERIES_SQL),
    (series.model_input_example, series.MODEL_INPUT_EXAMPLE_SQL),
    (series.fill_missing_days, series.FILL_MISSING_DAYS_SQL),
    (series.impute_previous_value, series.IMPUTE_PREVIOUS_VALUE_SQL),
    (series.interpolate_missing_days, series.INTERPOLATE_MISSING_DAYS_SQL),
    (series.winsorize_series, series.WINSORIZE_SERIES_SQL),
    (series.rolling_lag_features, series.ROLLING_LAG_FEATURES_SQL),
    (series.weekly_totals, series.WEEKLY_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    import os

    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)
