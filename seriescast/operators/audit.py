"""Audits of the raw fact log: validation counts, lateness and extent.

All reports are aggregates with map-side partial aggregation, so a hot
series costs one partial row per map task instead of its raw facts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.functions.dates import calendar_day, is_midnight

DEFAULT_KEYS = ("store",)

#: Rows of the fact log that one task groups at a time; what it holds in memory depends on them.
TASK_ROWS = 500_000


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def fact_quality(facts: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, id_col: str = "fact_id") -> DataFrame:
    """Per series: rows, NULL/zero/negative values, undated and timed rows, repeats, facts and corrections.

    Repeats are rows minus distinct rows; a corrected fact has more than one
    distinct row. The facts are hash-partitioned once by (series, fact id),
    which spreads a hot series over all tasks and already clusters both the
    distinct-row and the per-fact aggregation, so those two need no shuffle
    of their own. A longer log is dealt over more tasks, not larger ones; for
    this its rows are counted first.
    """
    keys = list(keys)
    cols = facts.columns
    usual = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_rows = (
        facts.repartition(max(usual, math.ceil(facts.count() / TASK_ROWS)), *keys, id_col)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    flags = distinct_rows.select(
        *keys,
        id_col,
        "_copies",
        (F.col("_copies") * F.col("sales").isNull().cast("int")).alias("_null_sales"),
        (F.col("_copies") * (F.col("sales") == 0).cast("int")).alias("_zero"),
        (F.col("_copies") * (F.col("sales") < 0).cast("int")).alias("_neg"),
        (F.col("_copies") * F.col("date").isNull().cast("int")).alias("_null_date"),
        (F.col("_copies") * (~is_midnight("date")).cast("int")).alias("_timed"),
    )
    per_fact = flags.groupBy(*keys, id_col).agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum("_null_sales").alias("_null_sales"),
        F.sum("_zero").alias("_zero"),
        F.sum("_neg").alias("_neg"),
        F.sum("_null_date").alias("_null_date"),
        F.sum(F.coalesce(F.col("_timed"), F.lit(0))).alias("_timed"),
    )
    return per_fact.groupBy(*keys).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_null_sales").cast("bigint").alias("null_sales"),
        F.sum(F.coalesce(F.col("_zero"), F.lit(0))).cast("bigint").alias("zero_sales"),
        F.sum(F.coalesce(F.col("_neg"), F.lit(0))).cast("bigint").alias("negative_sales"),
        F.sum("_null_date").cast("bigint").alias("null_date"),
        F.sum("_timed").cast("bigint").alias("timed"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("repeats"),
        F.count(id_col).cast("bigint").alias("n_facts"),
        _count_if(F.col("_distinct") > 1).alias("corrected"),
    )


def late_facts(
    facts: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    allowed_delay_days: int = 2,
    date: str = "date",
    arrival: str = "ingested_at",
) -> DataFrame:
    """Per series: dated rows, rows later than the allowed delay, the greatest delay and the late share."""
    delay = F.datediff(calendar_day(arrival), calendar_day(date))
    return (
        facts.where(F.col(date).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            _count_if(delay > F.lit(allowed_delay_days)).alias("n_late"),
            F.max(delay).cast("int").alias("max_delay"),
        )
        .withColumn("p_late", F.col("n_late") / F.col("n_rows"))
    )


def series_extent(daily_with_counts: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, value: str = "sales") -> DataFrame:
    """Per series: daily rows, daily rows with a NULL total, dated facts, first and last day.

    Expects daily totals built with ``count_facts=True``.
    """
    return daily_with_counts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        _count_if(F.col(value).isNull()).alias("n_null_days"),
        F.sum("n_facts").cast("bigint").alias("n_facts"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
