"""Model registry lookups over the versions listing and the run metric log.

Version numbers are text; they are compared as integers (``"10"`` is newer
than ``"9"``), and text that is not a number never matches. All lookups are
joins and aggregates, so resolving "the latest version" never pulls a value
back to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("mae", "mse", "rmse", "mape")


def version_number(col: str | Column = "version") -> Column:
    """A version text as a BIGINT, NULL when it is not a whole number."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("bigint")


def listed_versions(versions: DataFrame) -> DataFrame:
    """One row per listed (model_name, version); repeated listing rows are copies."""
    return versions.dropDuplicates(["model_name", "version"])


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per model name: the greatest version number, whatever its status, and the count of versions."""
    listed = listed_versions(versions).withColumn("_num", version_number())
    return listed.groupBy("model_name").agg(
        F.max("_num").alias("latest_version"),
        F.count(F.lit(1)).alias("n_versions"),
    )


def resolve_version(versions: DataFrame, model_name: str, version: str | None = None) -> DataFrame:
    """The single (model_name, version) a request means: the given version if listed, else the latest.

    Returns no row for an unknown name or version, never a default.
    """
    listed = listed_versions(versions).where(F.col("model_name") == F.lit(model_name)).withColumn("_num", version_number())
    if version is not None:
        return listed.where(F.col("_num") == version_number(F.lit(str(version)))).select("model_name", "version")
    return listed.groupBy("model_name").agg(F.max_by("version", "_num").alias("version"))


def newest_ready_versions(versions: DataFrame) -> DataFrame:
    """Per model name the greatest version number with status READY."""
    listed = listed_versions(versions).where(F.col("status") == "READY").withColumn("_num", version_number())
    return listed.groupBy("model_name").agg(F.max("_num").alias("newest_num"), F.max_by("version", "_num").alias("newest"))


def latest_metric_values(run_metrics: DataFrame) -> DataFrame:
    """Current value of each (run_id, metric): greatest step, then latest time, then greatest value.

    NaN sorts above every number in Spark, so a NaN among equals wins, and
    exact repeats collapse because they tie on every ordering column.
    """
    w = Window.partitionBy("run_id", "metric").orderBy(
        F.col("step").desc(), F.col("logged_at").desc(), F.col("value").desc()
    )
    return (
        run_metrics.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("run_id", "metric", "value", "step", "logged_at")
    )


def metrics_wide(latest: DataFrame, metrics=METRICS) -> DataFrame:
    """One row per run with one column per metric (NULL when never logged)."""
    return latest.groupBy("run_id").pivot("metric", list(metrics)).agg(F.first("value"))
