"""Tables written on the way, in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    This cuts the lineage: whatever reads the result again after an executor
    is lost reads files, and does not repeat the work behind them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """``df``, to be sent to every executor only if it is counted to have ``most_rows`` or fewer.

    Give it a written table, whose count costs next to nothing.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
