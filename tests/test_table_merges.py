"""Merge laws of the maintained fact tables, on small fact logs built in the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from seriescast.operators import prepare
from seriescast.sources import fact_tables

T = dt.datetime

# A made-up fact log: fact 1 is corrected twice, fact 2 is delivered twice
# unchanged, fact 3 arrives weeks late, fact 4 has NULL sales and fact 5 a NULL store.
LOG = [
    (1, T(2024, 1, 1), 1, 10, T(2024, 1, 1, 9)),
    (1, T(2024, 1, 1), 1, 12, T(2024, 1, 3, 9)),
    (1, T(2024, 1, 1), 1, 11, T(2024, 2, 1, 9)),
    (2, T(2024, 1, 2, 15, 30), 1, 5, T(2024, 1, 2, 18)),
    (2, T(2024, 1, 2, 15, 30), 1, 5, T(2024, 1, 2, 18)),
    (3, T(2024, 1, 2), 2, 7, T(2024, 3, 1, 8)),
    (4, T(2024, 1, 5), 2, None, T(2024, 1, 6, 8)),
    (5, T(2024, 1, 5), None, 4, T(2024, 1, 6, 9)),
]
SCHEMA = "fact_id bigint, date timestamp_ntz, store int, sales bigint, ingested_at timestamp_ntz"


def _rows(df):
    def key(row):
        return tuple((v is None, v if v is not None else 0) for v in row)

    return sorted((tuple(r) for r in df.collect()), key=key)


def test_fact_log_in_any_split_gives_one_current_row_per_fact(spark):
    log = spark.createDataFrame(LOG, SCHEMA)
    root = tempfile.mkdtemp(prefix="facts-test-")
    whole = fact_tables.apply_fact_log(spark, os.path.join(root, "a"), log)
    for until in (T(2024, 1, 2), T(2024, 1, 15), T(2024, 2, 15), T(2024, 12, 31)):
        split = fact_tables.apply_fact_log(spark, os.path.join(root, "b"), log.where(F.col("ingested_at") <= F.lit(until)))
    assert _rows(whole) == _rows(split)
    current = {r.fact_id: r for r in whole.collect()}
    assert len(current) == 5 and current[1].sales == 11 and current[2].sales == 5
    assert current[4].sales is None and current[5].store is None
    # Applying a range again, or resuming with nothing new, changes nothing.
    fact_tables.upsert_facts(os.path.join(root, "b"), log.where(F.col("fact_id") == 1))
    again = fact_tables.apply_fact_log(spark, os.path.join(root, "b"), log)
    assert _rows(again) == _rows(whole)


def test_daily_totals_refresh_does_not_depend_on_the_watermark(spark):
    log = spark.createDataFrame(LOG, SCHEMA)
    want = _rows(prepare.daily_totals(log, ["store"]).select("store", "date", "sales"))
    for watermark in (T(2024, 1, 1), T(2024, 1, 2, 20), T(2024, 2, 15), T(2024, 12, 31)):
        path = os.path.join(tempfile.mkdtemp(prefix="daily-test-"), "t")
        old = log.where(F.col("ingested_at") <= F.lit(watermark))
        fact_tables.write_daily_totals(prepare.daily_totals(old, ["store"]).select("store", "date", "sales"), path)
        got = fact_tables.refresh_daily_totals(spark, path, log, watermark)
        assert _rows(got) == want
        # A rerun with the same watermark changes nothing.
        assert _rows(fact_tables.refresh_daily_totals(spark, path, log, watermark)) == want


def test_compacted_tables_have_one_row_per_key_and_go_on(spark):
    log = spark.createDataFrame(LOG, SCHEMA)
    root = tempfile.mkdtemp(prefix="compact-test-")
    facts, days = os.path.join(root, "facts"), os.path.join(root, "days")
    early = log.where(F.col("ingested_at") <= F.lit(T(2024, 1, 15)))
    fact_tables.apply_fact_log(spark, facts, early)
    fact_tables.upsert_facts(facts, early)
    fact_tables.write_daily_totals(prepare.daily_totals(early, ["store"]), days)
    fact_tables.refresh_daily_totals(spark, days, early, T(2024, 1, 1))
    fact_tables.compact_current_facts(spark, facts, facts + "-new")
    fact_tables.compact_daily_totals(spark, days, days + "-new")
    stored = spark.read.parquet(facts + "-new")
    assert stored.count() == stored.select("fact_id").distinct().count() == 4 < spark.read.parquet(facts).count()
    assert spark.read.parquet(days + "-new").groupBy("store", "date").count().where("count > 1").count() == 0
    assert _rows(fact_tables.apply_fact_log(spark, facts + "-new", log)) == _rows(fact_tables.apply_fact_log(spark, facts, log))
    got = fact_tables.refresh_daily_totals(spark, days + "-new", log, T(2024, 1, 15))
    assert _rows(got) == _rows(prepare.daily_totals(log, ["store"]).select("store", "date", "sales"))
