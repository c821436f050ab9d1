"""Training runs number their versions from the registry, and the band keeps its first-day width."""

import tempfile

import pytest
from pyspark.sql import functions as F

from seriescast.plans import stored


def test_first_day_has_the_residual_width(spark, data_root):
    folder = f"{data_root}/sf0.1"
    params = spark.read.parquet(f"{folder}/model_params.parquet").where("interval_width = 0.95")
    bands = stored.prediction_intervals(spark, folder).join(params.drop("ds"), ["model_name", "version", "store"])
    first = bands.where(F.col("ds") == F.date_add("last_ds", 1))
    off = F.abs((F.col("yhat_upper") - F.col("yhat_lower")) / (2 * 1.959964 * F.abs("y_scale") * F.col("sigma")) - 1)
    assert first.count() > 0
    assert first.where("sigma > 0 AND y_scale <> 0").where(off > 0.01).count() == 0
