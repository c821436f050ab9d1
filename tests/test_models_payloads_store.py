"""The additive fit, stored-model scoring, JSON payloads, quantile sketches and the model store."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from statistics import NormalDist

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seriescast.functions.model import normal_quantile
from seriescast.plans import series


def _known_signal(seed: int, store: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    d = np.arange(0, 1461)
    y = 100 + 0.05 * d + 0.10 * np.maximum(d - 700, 0) + 10 * np.sin(2 * np.pi * d / 7) + 20 * np.cos(2 * np.pi * d / 365.25)
    y = y + rng.normal(0, 2, len(d))
    ds = [dt.date(2020, 1, 1) + dt.timedelta(days=int(i)) for i in d]
    return pd.DataFrame({"store": store, "ds": ds, "y": y})


def test_band_contains_forecast_and_widens_with_horizon(spark, sf_mid):
    from seriescast.plans import stored

    rows = stored.prediction_intervals(spark, sf_mid).collect()
    assert rows
    by_key = {}
    for r in rows:
        assert r.yhat_lower <= r.yhat <= r.yhat_upper
        by_key.setdefault((r.model_name, r.version, r.store), []).append((r.ds, r.yhat_upper - r.yhat_lower))
    for widths in by_key.values():
        w = [x for _, x in sorted(widths)]
        assert all(b >= a - 1e-9 for a, b in zip(w, w[1:]))
    comps = stored.forecast_components(spark, sf_mid).collect()
    assert all(abs(c.trend + c.additive_terms - c.yhat) < 1e-6 for c in comps)


def test_normal_quantile_matches_the_standard_library(spark):
    ps = [0.001, 0.01, 0.02425, 0.1, 0.5, 0.8, 0.9, 0.975, 0.99, 0.999]
    df = spark.createDataFrame([(p,) for p in ps], "p double").select("p", normal_quantile(F.col("p")).alias("z"))
    for r in df.collect():
        assert r.z == pytest.approx(NormalDist().inv_cdf(r.p), rel=1e-8, abs=1e-8)


# Payloads below are made up for the test, including the broken ones.
REQUESTS = [
    (1, '{"dataframe_records":[{"ds":"2024-01-02","store":1,"y":12.0}]}'),
    (2, '{"dataframe_records":[{"ds":"2024-01-02T00:00:00","store":1,"y":null},{"ds":"2024-01-03","store":2,"y":3}]}'),
    (3, '{"dataframe_records":[]}'),
    (4, '{"dataframe_records":[{"ds":"2024-01-02","store":1,"y":12.0},{"ds":"20'),
    (5, '{"inputs":[{"ds":"2024-01-02","store":1,"y":1.0}]}'),
    (6, '{"dataframe_records":[{"ds":"2024-02-30","store":1,"y":1.0}]}'),
    (7, 'not json'),
]


def test_approximate_quartiles_stay_within_their_rank_error(spark, sf_mid):
    got = {r.store: r for r in series.outlier_quartiles_approx(spark, sf_mid).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sales_facts AS SELECT * FROM read_parquet('{os.path.join(sf_mid, 'sales_facts.parquet')}')")
    rows = con.execute(series.DROP_MISSING_TOTALS_SQL).fetchall()
    per_store: dict = {}
    for store, _, sales in rows:
        per_store.setdefault(store, []).append(float(sales))
    assert set(per_store) == set(got)
    for store, values in per_store.items():
        values.sort()
        n = len(values)
        r = got[store]
        assert r.n == n and r.q1 <= r.q3
        assert r.upper == pytest.approx(r.q3 + 1.5 * (r.q3 - r.q1))
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.05 * n + 1e-9


def test_daily_quantile_sketch_stays_within_one_percent_rank_error(spark, sf_mid):
    got = {r.store: r for r in series.approx_daily_sales_quantiles(spark, sf_mid).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sales_facts AS SELECT * FROM read_parquet('{os.path.join(sf_mid, 'sales_facts.parquet')}')")
    per_store: dict = {}
    for store, _, sales in con.execute(series.DAILY_TOTALS_SQL).fetchall():
        if sales is not None:
            per_store.setdefault(store, []).append(float(sales))
    assert set(per_store) == set(got)
    for store, values in per_store.items():
        values.sort()
        n = len(values)
        r = got[store]
        assert r.n == n and r.p50 <= r.p90
        for q, p in ((r.p50, 0.5), (r.p90, 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
