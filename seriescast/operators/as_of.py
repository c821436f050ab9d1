"""Daily totals as they were known at each month start, from a log of facts that arrive late and get corrected.

The log is not read once per month. A delivery of a fact counts from the month
start after its arrival until the month start at which a later one replaces
it. Summed up per store and day, these changes give a total for every stretch
of months in which nothing new arrived for that day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.dates import calendar_day
from seriescast.operators.keys import join_null_safe


def next_month(day: Column) -> Column:
    """The first month start after a date or time."""
    return F.add_months(F.trunc(day, "MM"), 1)


def known_totals(facts: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    """(keys, date, sales, known_from, known_until): each day's total between two month starts.

    ``known_until`` is exclusive, and NULL for the totals that hold to this
    day. Only the latest delivery of a fact counts, of equals the greatest
    value; deliveries replaced before a month start are never seen.
    """
    keys = list(keys)
    latest = F.max(F.struct("ingested_at", "sales", "date", *keys)).alias("latest")
    seen = facts.groupBy("fact_id", next_month(F.col("ingested_at")).alias("month")).agg(latest)
    seen = seen.withColumn("replaced", F.lead("month").over(Window.partitionBy("fact_id").orderBy("month")))
    seen = seen.where("latest.date IS NOT NULL").select("latest.*", "month", "replaced")
    change = F.explode(F.array(F.struct(F.col("month"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("month"), F.lit(-1).alias("sign"))))
    changes = seen.select(*keys, calendar_day("date").alias("date"), "sales", change.alias("change")).where("change.month IS NOT NULL")
    sign, valued = F.col("change.sign"), F.col("sales").isNotNull()
    by_month = changes.groupBy(*keys, "date", "change.month").agg(
        F.sum(sign).alias("n"), F.sum(F.when(valued, sign).otherwise(0)).alias("n_valued"), F.sum(F.coalesce("sales", F.lit(0)) * sign).alias("sales")
    )
    day = Window.partitionBy(*keys, "date").orderBy("month")
    until_now = day.rowsBetween(Window.unboundedPreceding, 0)
    running = {c: F.sum(c).over(until_now) for c in ("n", "n_valued", "sales")}
    totals = by_month.select(*keys, "date", F.col("month").alias("known_from"), F.lead("month").over(day).alias("known_until"), *[e.alias(c) for c, e in running.items()])
    return totals.where("n > 0").select(*keys, "date", F.when(F.col("n_valued") > 0, F.col("sales")).alias("sales"), "known_from", "known_until")


def totals_at_month_starts(known: DataFrame, last: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    """(keys, cutoff, date, sales): at each month start the totals known of earlier days, up to a series' ``last`` cutoff."""
    months = F.sequence("first", "end", F.expr("INTERVAL 1 MONTH"))
    spans = join_null_safe(known, last, keys).select(
        *keys, "date", "sales", F.greatest("known_from", next_month(F.col("date"))).alias("first"),
        F.least(F.add_months("known_until", -1), F.col("last_cutoff")).alias("end"),
    )
    return spans.where("first <= end").select(*keys, F.explode(months).alias("cutoff"), "date", "sales")
