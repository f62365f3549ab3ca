"""Streaming request counters per service, method, path and status.

Spark's streaming deduplication drops repeated event ids (however late), a
streaming aggregation keeps the counts in the checkpointed state store, and each
micro-batch upserts the counters it changed into the counters table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.streaming.common import read_request_stream

KEYS = ["service", "method", "route", "status"]


def counter_updates(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["event_id"]).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("requests"))


def run_request_metrics(spark: SparkSession, landing_dir: str, out_dir: str, files_per_trigger: int = 1) -> None:
    updates = counter_updates(read_request_stream(spark, landing_dir, files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, "counter_updates", f"batch_id={batch_id}"))

    stream = updates.writeStream.outputMode("update")
    query = (
        stream.foreachBatch(upsert)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counters table: each key's value from its latest upsert."""
    log = spark.read.parquet(os.path.join(out_dir, "counter_updates"))
    latest = log.groupBy(*KEYS).agg(F.max(F.struct("batch_id", "requests")).alias("v"))
    return latest.select(*KEYS, F.col("v.requests").alias("requests"))


def request_metrics_stream(spark: SparkSession, landing_dir: str, out_dir: str, files_per_trigger: int = 1) -> DataFrame:
    run_request_metrics(spark, landing_dir, out_dir, files_per_trigger)
    return current_counters(spark, out_dir)

