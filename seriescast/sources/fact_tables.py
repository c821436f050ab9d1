"""Maintained tables derived from the fact log: current facts and daily totals.

Both only ever grow by appended files, and the newest entry of a key wins
when they are read. So a batch costs its own size and not the table's, a job
that stops at any point loses no stored rows, and a batch applied twice
changes nothing. The compaction jobs write a table with one row per key to a
new folder, which takes over once it is whole; the old one is left as it is.

* Current facts: the row of each ``fact_id`` that arrived last (then the one
  with the greatest value). Progress -- the latest arrival time applied -- is
  stored beside it, so a stopped job resumes where it stopped.
* Daily totals: each refresh or micro-batch appends the whole totals of the
  (store, day) pairs it touches, under its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.functions.dates import calendar_day
from seriescast.operators.evaluate import daily_totals_for
from seriescast.sources.tables import path_exists

FACT_SCHEMA = "fact_id bigint, date timestamp_ntz, store int, sales bigint, ingested_at timestamp_ntz"
FACT_COLUMNS = ("fact_id", "date", "store", "sales", "ingested_at")
PROGRESS_SCHEMA = "applied_through timestamp_ntz"
TOTALS_SCHEMA = "store int, date date, sales bigint, batch bigint"


def _progress_path(table_path: str) -> str:
    return table_path.rstrip("/") + "_progress"


def applied_through(spark: SparkSession, table_path: str):
    """The latest ``ingested_at`` already merged into the current-facts table (None when empty)."""
    path = _progress_path(table_path)
    if not path_exists(spark, path):
        return None
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path).agg(F.max("applied_through")).first()[0]


def upsert_facts(table_path: str, batch: DataFrame) -> None:
    """Add a batch of fact rows to the current-facts table, then record the progress."""
    batch.select(*FACT_COLUMNS).write.mode("append").parquet(table_path)
    record_progress(batch, table_path)


def record_progress(batch: DataFrame, table_path: str) -> None:
    """Note that the facts up to the latest of ``batch`` are in the table."""
    through = batch.agg(F.max("ingested_at").alias("applied_through"))
    through.write.mode("append").parquet(_progress_path(table_path))


def apply_fact_log(spark: SparkSession, table_path: str, log: DataFrame) -> DataFrame:
    """Apply what the log holds since the last arrival applied, in one pass; returns the current facts.

    Rows that arrived at that very moment, or without a time, are applied again, which is harmless.
    """
    done = applied_through(spark, table_path)
    if done is not None:
        log = log.where((F.col("ingested_at") >= F.lit(done)) | F.col("ingested_at").isNull())
    upsert_facts(table_path, log)
    return read_current_facts(spark, table_path)


def read_current_facts(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per ``fact_id``: the latest arrival, then the greatest value."""
    newest = F.max(F.struct("ingested_at", "sales", "date", "store")).alias("newest")
    rows = spark.read.schema(FACT_SCHEMA).parquet(table_path).groupBy("fact_id").agg(newest)
    return rows.select("fact_id", "newest.date", "newest.store", "newest.sales", "newest.ingested_at")


def compact_current_facts(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Write the table with one row per fact to ``new_path``, which must not exist, and go on from there.

    Its progress is noted last. Until then the new table counts as empty, and applying the log to it loses nothing.
    """
    done = applied_through(spark, table_path)
    read_current_facts(spark, table_path).write.parquet(new_path)
    if done is not None:
        spark.createDataFrame([(done,)], PROGRESS_SCHEMA).write.parquet(_progress_path(new_path))


def write_daily_totals(daily: DataFrame, table_path: str, batch: int = 0) -> None:
    """Append whole totals (``store, date, sales``); those of the greatest ``batch`` count."""
    daily.select("store", "date", "sales").write.mode("append").parquet(f"{table_path}/batch={batch:012d}")


def refresh_daily_totals(spark: SparkSession, table_path: str, facts: DataFrame, watermark) -> DataFrame:
    """Bring a stored daily-totals table up to date with facts that arrived after ``watermark``.

    Only the (store, day) pairs those facts touch are recomputed -- from the
    whole log, so repeated or overlapping refreshes are harmless.
    """
    fresh = facts.where((F.col("ingested_at") > F.lit(watermark)) & F.col("date").isNotNull())
    touched = fresh.select("store", calendar_day("date").alias("ds")).dropDuplicates()
    last = spark.read.schema(TOTALS_SCHEMA).parquet(table_path).agg(F.max("batch")).first()[0] or 0
    write_daily_totals(daily_totals_for(facts, touched, ["store"]), table_path, last + 1)
    return read_daily_totals(spark, table_path)


def read_daily_totals(spark: SparkSession, table_path: str) -> DataFrame:
    stored = spark.read.schema(TOTALS_SCHEMA).parquet(table_path)
    return stored.groupBy("store", "date").agg(F.max_by("sales", "batch").alias("sales"))


def compact_daily_totals(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Write the table with one row per store and day to ``new_path``, which must not exist."""
    last = spark.read.schema(TOTALS_SCHEMA).parquet(table_path).agg(F.max("batch")).first()[0] or 0
    read_daily_totals(spark, table_path).write.parquet(f"{new_path}/batch={last:012d}")
