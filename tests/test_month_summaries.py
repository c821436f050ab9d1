"""Outlier bounds merged from stored monthly summaries, against all totals of each window."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from seriescast.plans import maintenance, series
from seriescast.sources import month_summaries
from tests.oracle import duckdb_rows


def months_back(month: dt.date, n: int) -> dt.date:
    at = month.year * 12 + month.month - 1 - n
    return dt.date(at // 12, at % 12 + 1, 1)


def check(rows, data_dir):
    by_month: dict = {}
    for store, date, sales in duckdb_rows(data_dir, series.DAILY_TOTALS_SQL)[1]:
        by_month.setdefault(store, {}).setdefault(date.replace(day=1), []).append(sales)
    wanted = set()
    for store, months in by_month.items():
        month = max(months)
        while month >= min(months):
            if any(v is not None for i in range(12) for v in months.get(months_back(month, i), [])):
                wanted.add((store, month))
            month = months_back(month, 1)
    assert {(r.store, r.month) for r in rows} == wanted and len(rows) == len(wanted)
    for r in rows:
        months = by_month[r.store]
        values = sorted(v for i in range(12) for v in months.get(months_back(r.month, i), []) if v is not None)
        assert r.n == len(values) and r.q1 <= r.q3 and r.upper == pytest.approx(r.q3 + 1.5 * (r.q3 - r.q1))
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            ranks = [i for i, v in enumerate(values, 1) if v == q]
            assert ranks and min(abs(i - math.ceil(p * r.n)) for i in ranks) <= 0.05 * r.n
        assert r.n_outliers == sum(v <= 0 or v > r.upper for v in months.get(r.month, []) if v is not None)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_bounds_are_those_of_each_window(spark, data_root, size):
    check(maintenance.outlier_bounds_by_month(spark, f"{data_root}/{size}").collect(), f"{data_root}/{size}")


def test_deliveries_renew_only_the_months_they_touch(spark, sf_small):
    path = tempfile.mkdtemp(prefix="summaries-test-") + "/months"
    facts = spark.read.parquet(f"{sf_small}/sales_facts.parquet")
    for until in (dt.datetime(2023, 3, 1), dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 20), dt.datetime(2030, 1, 1)):
        month_summaries.refresh(spark, path, facts.where(F.col("ingested_at") <= F.lit(until)))
    check(month_summaries.outlier_bounds(month_summaries.read(spark, path)).collect(), sf_small)
    written = {r.batch: r.n for r in spark.read.parquet(path).groupBy("batch").agg(F.countDistinct("month").alias("n")).collect()}
    assert written[2] < 10 < written[1]
