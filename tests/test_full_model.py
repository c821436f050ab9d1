"""The additive model: optimal fits, growing bands, and jobs on series with a known answer."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from seriescast.plans import models


def _least_value_by_signs(q, l, lasso, penalty):
    """The least value over every way to give the penalised coefficients a sign or none."""
    best = np.inf
    for signs in itertools.product((-1, 0, 1), repeat=int(lasso.sum())):
        sign = np.zeros(len(l))
        sign[lasso] = signs
        used = np.flatnonzero(~lasso | (sign != 0))
        x = np.zeros(len(l))
        x[used] = np.linalg.solve(q[np.ix_(used, used)], l[used] - penalty * sign[used])
        best = min(best, x @ q @ x / 2 - l @ x + penalty * np.abs(x[lasso]).sum())
    return best


def test_every_store_has_an_optimal_fit(spark, data_root):
    status = models.fit_full_additive(spark, f"{data_root}/sf0.1").groupBy("status").count().collect()
    assert {r.status for r in status} <= {"ok", "too_short"}


@pytest.mark.parametrize("job", [models.forecast_all_stores_full_model, models.forecast_all_stores_exact_bounds])
def test_bands_grow_every_day(spark, sf_mid, job):
    widths = {}
    for r in job(spark, sf_mid).orderBy("ds").collect():
        assert r.yhat_lower <= r.yhat <= r.yhat_upper
        widths.setdefault(r.store, []).append(r.yhat_upper - r.yhat_lower)
    assert widths
    for w in widths.values():
        assert len(w) == 10 and all(b > a for a, b in zip(w, w[1:])) and w[-1] > w[0] * (1 + 1e-6)


def test_backtest_finds_a_line_with_weekday_levels(spark, tmp_path):
    first = dt.datetime(2022, 1, 3)
    days = [(store, first + dt.timedelta(n), 500 + n + 20 * (n % 7)) for n in range(730) for store in (1, None)]
    facts = spark.createDataFrame([*days, (2, first, 5)], "store int, date timestamp_ntz, sales bigint")
    facts = facts.withColumn("fact_id", F.monotonically_increasing_id()).withColumn("ingested_at", F.col("date"))
    facts.write.parquet(str(tmp_path / "sales_facts.parquet"))
    rows = models.backtest_full_model(spark, str(tmp_path)).collect()
    assert sorted((str(r.store), r.cutoff) for r in rows) == [(s, c) for s in ("1", "None") for c in range(4)]
    for r in rows:
        assert r.n_eval == 10 and r.mae < 0.05 * 900 and r.rmse >= r.mae and 0 <= r.coverage <= 1
        assert r.cutoff_ds == (first + dt.timedelta(729 - 10 * (r.cutoff + 1))).date()
