"""Named jobs over the model registry listing and the training-run metric log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.operators import registry
from seriescast.sources import tables

LATEST_MODEL_VERSION_SQL = """
SELECT model_name, max(TRY_CAST(version AS BIGINT)) AS latest_version, CAST(COUNT(*) AS BIGINT) AS n_versions
FROM (SELECT DISTINCT model_name, version FROM model_versions) GROUP BY model_name
"""


def latest_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered model name its newest version by number and how many versions it lists."""
    return registry.latest_versions(tables.model_versions(spark, data_dir)).select("model_name", "latest_version", "n_versions")


_LATEST_METRICS_CTE = """
WITH lm AS (SELECT run_id, metric, value, step, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, metric ORDER BY step DESC, logged_at DESC, value DESC) AS rn
  FROM run_metrics) WHERE rn = 1)
"""

LATEST_RUN_METRICS_SQL = _LATEST_METRICS_CTE + "SELECT * FROM lm"


def latest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current value of every metric of every run, later step, then later time, winning."""
    return registry.latest_metric_values(tables.run_metrics(spark, data_dir))


BEST_VERSION_BY_RMSE_SQL = _LATEST_METRICS_CTE + """
, cand AS (SELECT DISTINCT v.model_name, v.version, v.run_id, lm.value AS rmse
  FROM model_versions v JOIN lm ON lm.run_id = v.run_id AND lm.metric = 'rmse'
  WHERE v.status = 'READY' AND NOT isnan(lm.value))
SELECT model_name, version, run_id, rmse FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY rmse ASC, TRY_CAST(version AS BIGINT) DESC) AS rn FROM cand)
WHERE rn = 1
"""


def best_version_by_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model name the READY version whose run reported the lowest RMSE (ties: newer version)."""
    listed = registry.listed_versions(tables.model_versions(spark, data_dir)).where(F.col("status") == "READY")
    rmse = (
        registry.latest_metric_values(tables.run_metrics(spark, data_dir))
        .where((F.col("metric") == "rmse") & ~F.isnan("value"))
        .select("run_id", F.col("value").alias("rmse"))
    )
    cand = listed.join(rmse, "run_id")
    w = Window.partitionBy("model_name").orderBy(F.col("rmse").asc(), registry.version_number().desc())
    return cand.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("model_name", "version", "run_id", "rmse")


VERSION_METRIC_TABLE_SQL = _LATEST_METRICS_CTE + """
, v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY created_at) AS rn FROM model_versions) WHERE rn = 1)
SELECT v.model_name, v.version, v.run_id, v.status, v.created_at,
  max(CASE WHEN lm.metric = 'mae' THEN lm.value END) AS mae,
  max(CASE WHEN lm.metric = 'mse' THEN lm.value END) AS mse,
  max(CASE WHEN lm.metric = 'rmse' THEN lm.value END) AS rmse,
  max(CASE WHEN lm.metric = 'mape' THEN lm.value END) AS mape
FROM v LEFT JOIN lm ON lm.run_id = v.run_id
GROUP BY v.model_name, v.version, v.run_id, v.status, v.created_at
"""


def version_metric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registered version with its status and its run's latest MAE, MSE, RMSE and MAPE."""
    listed = registry.listed_versions(tables.model_versions(spark, data_dir))
    wide = registry.metrics_wide(registry.latest_metric_values(tables.run_metrics(spark, data_dir)))
    return listed.join(wide, "run_id", "left").select(
        "model_name", "version", "run_id", "status", "created_at", "mae", "mse", "rmse", "mape"
    )


ORPHAN_RUNS_SQL = """
SELECT run_id, CAST(COUNT(*) AS BIGINT) AS n_rows, MIN(logged_at) AS first_logged_at, MAX(logged_at) AS last_logged_at
FROM run_metrics WHERE run_id NOT IN (SELECT run_id FROM model_versions) GROUP BY run_id
"""


def orphan_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that logged metrics but never registered a model version."""
    versions = tables.model_versions(spark, data_dir).select("run_id")
    metrics = tables.run_metrics(spark, data_dir)
    return (
        metrics.join(versions, "run_id", "left_anti")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
