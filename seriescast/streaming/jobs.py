"""Structured Streaming jobs over arriving facts and scoring requests.

Every job keeps its progress in a checkpoint folder, and every sink write is
keyed by the micro-batch id or holds absolute values, so a batch replayed
after a restart overwrites exactly what it wrote before: nothing is lost
and nothing is counted twice.

* ``start_daily_totals`` -- a stateful per-(store, day) sum in update mode
  with no watermark, so facts arriving weeks late still update their day.
  The state holds one row per (store, day), the same size as the output
  table, in the RocksDB state store. Each batch appends the totals it
  changed and reads nothing that is stored.
* ``start_fact_validation`` -- stateless: usable rows go to a clean table,
  the rest to a quarantine table with the first failing reason.
* ``start_request_scoring`` -- each request is parsed, resolved against the
  registry and scored with stream-static joins; predictions and one outcome
  row per request are written per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriescast.functions.dates import calendar_day
from seriescast.operators import serving
from seriescast.sources import payloads
from seriescast.sources.fact_tables import write_daily_totals

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_daily_totals(
    facts: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain per-(store, day) totals of a fact stream in a table that ``read_daily_totals`` reads."""
    use_rocksdb_state(facts.sparkSession)
    totals = (
        facts.where(F.col("date").isNotNull())
        .groupBy("store", calendar_day("date").alias("date"))
        .agg(F.sum("sales").alias("sales"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_daily_totals(batch, table_path, batch_id)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _run(writer, available_now)


def validation_reason() -> F.Column:
    """First failing check of a fact row: NULL date, then NULL store, then NULL sales."""
    return (
        F.when(F.col("date").isNull(), F.lit("null_date"))
        .when(F.col("store").isNull(), F.lit("null_store"))
        .when(F.col("sales").isNull(), F.lit("null_sales"))
    )


def start_fact_validation(
    facts: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Split a fact stream into a clean table and a quarantine table with reasons."""

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", validation_reason())
        checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            _batch_folder(clean_path, batch_id)
        )
        checked.where(F.col("reason").isNotNull()).select("fact_id", "ingested_at", "reason").write.mode(
            "overwrite"
        ).parquet(_batch_folder(quarantine_path, batch_id))

    writer = facts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
    return _run(writer, available_now)


def start_request_scoring(
    requests: DataFrame,
    versions: DataFrame,
    params: DataFrame,
    predictions_path: str,
    outcomes_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Score arriving requests against fixed registry and parameter tables; one outcome row per request."""

    def score(batch: DataFrame, batch_id: int) -> None:
        parsed = payloads.parse_requests(batch)
        resolved = serving.resolve_requests(parsed, versions).persist()
        valid = resolved.where(F.col("reason").isNull() & F.col("resolution").isNull())
        records = payloads.request_records(valid, keep=("request_id", "model_name", "version"))
        scored = serving.score_records(records, params)
        scored.write.mode("overwrite").parquet(_batch_folder(predictions_path, batch_id))
        n_scored = scored.groupBy("request_id").agg(F.count(F.when(F.col("status") == "ok", F.lit(1))).alias("n_scored"))
        status = (
            F.when(F.col("reason").isNotNull(), F.lit("invalid_payload"))
            .when(F.col("resolution").isNotNull(), F.lit("unknown_model"))
            .otherwise(F.lit("scored"))
        )
        outcome = resolved.join(n_scored, "request_id", "left").select(
            "request_id",
            status.alias("status"),
            F.coalesce("model_version", "version").alias("version"),
            "n_records",
            F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        )
        outcome.write.mode("overwrite").parquet(_batch_folder(outcomes_path, batch_id))
        resolved.unpersist()

    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(score)
    return _run(writer, available_now)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batch folders of a per-batch sink as one table (without the batch column)."""
    return spark.read.parquet(path).drop("batch")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which spills to local disk and scales past executor memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
