"""Reading the input tables.

Tables come from a folder or a catalog, with the projection left to Catalyst:
the scans below are lazy, so later ``select`` and ``where`` calls reach the
Parquet reader as pruned columns and pushed filters.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

#: Opens the name of a catalog's schema where a folder could stand.
CATALOG = "catalog:"

SALES_FACTS = "sales_facts"
MODEL_VERSIONS = "model_versions"
MODEL_PARAMS = "model_params"
RUN_METRICS = "run_metrics"
SCORE_REQUESTS = "score_requests"
SCORE_RESPONSES = "score_responses"
SALES_CALENDAR = "sales_calendar"


def table_path(data_dir: str, name: str) -> str:
    """Location of a table named ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables or, given ``catalog:<catalog>.<schema>``, of a catalog's schema."""
    if data_dir.startswith(CATALOG):
        return spark.table(qualified_name(*data_dir.removeprefix(CATALOG).split("."), name))
    return spark.read.parquet(table_path(data_dir, name))


def qualified_name(*parts: str) -> str:
    """The name of a table or model from those of its catalog, its schema and itself."""
    if not all(parts) or any("." in part or "`" in part for part in parts):
        raise ValueError(f"not the parts of a name: {parts}")
    return ".".join(parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names; ``*`` stands for any name."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found))


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file unless there is one; of several callers at once only one gets True."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getScheme() == "file":  # Hadoop's local writer looks first and creates later
        local = found.toUri().getPath()
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            with open(local, "x", encoding="utf-8") as f:
                f.write(text)
            return True
        except FileExistsError:
            return False
    try:
        out = store.create(found, False)
    except Py4JJavaError:
        if store.exists(found):
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


def small_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Names and texts of the small files directly in ``folder``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(path):
        return {}
    found = [f.getPath() for f in store.listStatus(path) if f.isFile()]
    return {f.getName(): jvm.org.apache.commons.io.IOUtils.toString(store.open(f), "UTF-8") for f in found}


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALES_CALENDAR)


def sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALES_FACTS)


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_VERSIONS)


def model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_PARAMS)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RUN_METRICS)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORE_REQUESTS)


def score_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORE_RESPONSES)


def read_stream(spark: SparkSession, folder: str, like: DataFrame, max_files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, with the schema of ``like``.

    Files are taken oldest first, ``max_files_per_batch`` per micro-batch.
    """
    return (
        spark.readStream.schema(like.schema)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(folder)
    )
