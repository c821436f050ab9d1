"""Stored monthly summaries of daily totals, from which quartiles of any run of months are merged.

A summary is a quantile sketch of the month's totals, with the totals
themselves, 31 at most, to tell which of them are outliers. The table only grows by appended files, and a month's newest summary counts; facts
that arrive late add new summaries of the months that they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.functions.dates import calendar_day, offsets
from seriescast.operators import prepare
from seriescast.operators.keys import join_null_safe
from seriescast.sources.fact_tables import applied_through, record_progress

SUMMARY_SCHEMA = "store int, month date, n long, sketch binary, totals array<long>, batch long"
WINDOW_MONTHS = 12
MULTIPLIER = prepare.DEFAULT_MULTIPLIER


def summarise(daily: DataFrame) -> DataFrame:
    """(store, month, n, sketch, totals) of daily totals; a month without a total has no sketch."""
    by_month = daily.groupBy("store", F.trunc("date", "MM").alias("month"))
    found = by_month.agg(
        F.count("sales").alias("n"), F.kll_sketch_agg_bigint("sales").alias("sketch"), F.collect_list("sales").alias("totals")
    )
    return found.withColumn("sketch", F.when(F.col("n") > 0, F.col("sketch")))


def refresh(spark: SparkSession, path: str, facts: DataFrame) -> None:
    """Sum up again the months touched by facts that arrived since the last refresh; all months the first time.

    Facts that arrived at the very moment of the last ones are taken again, which is harmless.
    """
    done, batch = applied_through(spark, path), 0
    month = F.trunc(calendar_day("date"), "MM").alias("month")
    needed = facts.where("date IS NOT NULL")
    if done is not None:
        batch = 1 + spark.read.schema(SUMMARY_SCHEMA).parquet(path).agg(F.max("batch")).first()[0]
        touched = needed.where(F.col("ingested_at") >= F.lit(done)).select("store", month).distinct()
        needed = join_null_safe(needed.withColumn("month", month), touched, ["store", "month"], "left_semi")
    summarise(prepare.daily_totals(needed)).write.mode("append").parquet(f"{path}/batch={batch:012d}")
    record_progress(facts, path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The newest summary of each store and month."""
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    newest = F.max_by(F.struct("n", "sketch", "totals"), "batch").alias("newest")
    return stored.groupBy("store", "month").agg(newest).select("store", "month", "newest.*")


def outlier_bounds(summaries: DataFrame, months: int = WINDOW_MONTHS, multiplier: float = MULTIPLIER) -> DataFrame:
    """(store, month, n, q1, q3, upper, n_outliers) for each month whose last ``months`` have a total.

    Each summary counts in the windows of its own and the following months, up
    to the store's last. A month's outliers are its totals that are not
    positive or above the bound.
    """
    last = F.max("month").over(Window.partitionBy("store"))
    spread = summaries.withColumn("last", last).withColumn("later", F.explode(offsets(0, months - 1)))
    spread = spread.withColumn("window_month", F.add_months("month", F.col("later"))).where("window_month <= last")
    # A month without any row has no summary, hence no totals of its own.
    own = F.coalesce(F.max(F.when(F.col("later") == 0, F.col("totals"))), F.array().cast("array<long>"))
    merged = spread.groupBy("store", F.col("window_month").alias("month")).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("all"), own.alias("own")
    ).where("n > 0")
    quartile = lambda p: F.kll_sketch_get_quantile_bigint("all", F.lit(p)).cast("double")
    bounds = merged.withColumns({"q1": quartile(0.25), "q3": quartile(0.75)})
    bounds = bounds.withColumn("upper", F.col("q3") + multiplier * (F.col("q3") - F.col("q1")))
    outliers = F.size(F.filter("own", lambda total: (total <= 0) | (total > F.col("upper")))).cast("bigint")
    return bounds.select("store", "month", "n", "q1", "q3", "upper", outliers.alias("n_outliers"))
