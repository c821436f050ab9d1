"""Scoring jobs on small made-up requests: what is scored, what is rejected and why; tables read by name."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from seriescast.plans import series
from seriescast.sources import tables

MODEL = "shop.sales.daily"
REQUESTS = [  # made up for the test
    (1, MODEL, "1", json.dumps({"dataframe_records": [{"ds": "2024-01-21", "store": 1, "y": 0}, {"ds": "2024-01-31T00:00:00", "store": 2, "y": 0}]})),
    (2, MODEL, None, json.dumps({"dataframe_records": [{"ds": "2024-01-21", "store": 1, "y": 0}]})),
    (3, MODEL, None, json.dumps({"dataframe_records": [{"ds": "2024-01-21", "store": 1}]})),
    (4, MODEL, "7", json.dumps({"dataframe_records": []})),
    (5, "shop.sales.none", None, json.dumps({"dataframe_records": []})),
    (6, MODEL, "1", '{"dataframe_records": [{'),
    (7, MODEL, "1", json.dumps({"dataframe_records": [{"ds": "2024-02-30", "store": 1, "y": 0}]})),
    (8, MODEL, "1", json.dumps({"rows": []})),
]


@pytest.fixture(scope="module")
def folder(spark, data_root):
    root = tempfile.mkdtemp(prefix="serving-test-")
    spark.createDataFrame(REQUESTS, "request_id bigint, model_name string, model_version string, payload string").write.parquet(f"{root}/score_requests.parquet")
    versions = [(MODEL, "1", None), (MODEL, "10", "struct<ds: date, store: int, y: double>"), (MODEL, "9", None)]
    spark.createDataFrame(versions, "model_name string, version string, input_schema string").write.parquet(f"{root}/model_versions.parquet")
    schema = tables.model_params(spark, os.path.join(data_root, "sf0.001")).schema
    # yhat = 100 * (0.5 + 0.2 t), with t = 1 on 21 January, for version 1; ten times that for version 10.
    rows = [
        {"model_name": MODEL, "version": v, "store": 1, "status": "ok", "n_obs": 20, "first_ds": dt.date(2024, 1, 1), "last_ds": dt.date(2024, 1, 21),
         "y_scale": scale, "k": 0.2, "m": 0.5, "sigma": 0.1, "interval_width": 0.95, "changepoints": [0.5], "deltas": [0.0],
         "seasonalities": [{"name": "weekly", "period": 7.0, "beta": [0.0] * 6}]}
        for v, scale in (("1", 100.0), ("10", 1000.0))
    ]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{root}/model_params.parquet")
    return root


def test_jobs_read_catalog_tables_by_name(spark, sf_small):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS shop_test LOCATION '{tempfile.mkdtemp(prefix='catalog-test-')}'")
    tables.sales_facts(spark, sf_small).write.saveAsTable("shop_test.sales_facts")
    named, read = series.daily_totals(spark, "catalog:spark_catalog.shop_test"), series.daily_totals(spark, sf_small)
    assert named.count() > 0 and named.exceptAll(read).count() == 0 and read.exceptAll(named).count() == 0
    spark.sql("DROP DATABASE shop_test CASCADE")
    with pytest.raises(ValueError):
        tables.qualified_name("shop", "", "daily")


SERVED_ACCURACY_SQL = """
WITH first AS (SELECT request_id, arg_min(payload, (responded_at, response_id)) AS payload FROM score_responses WHERE status_code = 200 GROUP BY 1),
record AS (SELECT request_id, unnest(CAST(json_extract(payload, '$.predictions') AS JSON[])) AS j FROM first WHERE json_valid(payload)),
daily AS (SELECT store, CAST(date AS DATE) AS ds, SUM(sales) AS y FROM sales_facts WHERE date IS NOT NULL GROUP BY ALL),
e AS (SELECT model_name, y - CAST(j->>'yhat' AS DOUBLE) AS err FROM record JOIN score_requests USING (request_id)
      JOIN daily ON daily.store = CAST(j->>'store' AS INTEGER) AND ds = CAST(left(j->>'ds', 10) AS DATE) WHERE y IS NOT NULL)
SELECT model_name, COUNT(*) AS n, AVG(abs(err)) AS mae, sqrt(AVG(err * err)) AS rmse FROM e GROUP BY 1
"""
