"""Shared pieces of the request-log streams.

Streams read ``api_requests`` files with the declared schema, a few files per trigger, in
arrival order. What they remember lies in Spark's keyed state, in the checkpoint. Outputs
are written per micro-batch into ``<table>/batch_id=<n>`` with overwrite: a batch that is
replayed after a restart rewrites the same files, so nothing is emitted twice.

The event clock (Spark's watermark) is the largest ts of all earlier micro-batches minus a
delay, in whole milliseconds. A row is late if its ts lies below the clock as it arrives.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import SCHEMAS

REQUESTS_SCHEMA = SCHEMAS["api_requests"]
DEFAULT_DELAY_SECONDS = 7 * 3600
#: Event time at which a closed log ends, in microseconds. Pandas can't hold times after 2262.
END_OF_LOG = 7_258_118_400_000_000
REDEFINITION = "spark.sql.streaming.statefulOperator.allowMultiple"


def read_request_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(REQUESTS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)


def on_event_clock(requests: DataFrame, delay_seconds: int, wanted: Column) -> DataFrame:
    """The ``wanted`` requests with ``at``, their ts in microseconds; all requests move the clock.

    Keyed state never sees rows below the watermark of their latest watermark column. To
    set late rows aside instead of losing them, rows get a second such column that is never
    late. The clock is the lower of both, so it still follows ts.
    """
    never = F.when(F.col("ts").isNotNull(), F.timestamp_micros(F.lit(END_OF_LOG)))
    clock = requests.withWatermark("ts", f"{delay_seconds} seconds").withColumn("never_late", never)
    rows = clock.withColumn("at", F.unix_micros("ts")).drop("ts").withWatermark("never_late", "0 seconds")
    # Spark moves a filter below the watermarks unless it reads their column, and rows that are
    # filtered out there would not count for the clock. So filter here, and not afterwards.
    return rows.where(F.when(F.col("never_late").isNotNull(), wanted))


def sort_out(waiting: list[list], frames: Iterator[pd.DataFrame], clock: int, fields: int, same: int = 1) -> tuple[list[list], list[list], list[list]]:
    """Late rows, rows that are due in (at, event_id) order, and rows that have to wait.

    Rows are the first ``fields`` columns, which begin with at and event_id. They wait until the clock has passed them, as only then
    no earlier row can come. Rows that agree in event_id, or in the ``same`` columns from there
    on, count once.
    """
    late, held = [], {tuple(row[1 : 1 + same]): row for row in waiting}
    for frame in frames:
        for row in frame.itertuples(index=False, name=None):
            if row[0] < clock:
                late.append(list(row[:fields]))
            else:
                held.setdefault(row[1 : 1 + same], list(row[:fields]))
    rows = sorted(held.values(), key=lambda row: row[:2])
    due = [row for row in rows if row[0] < clock]
    return late, due, rows[len(due) :]


def run_to_end(stream: DataFrame, out_dir: str, name: str, tables: dict[str, Column | Callable[[DataFrame], DataFrame]], second_clock: bool = False) -> None:
    """Process everything available now, batch by batch, then stop.

    ``tables`` says which rows of the stream go to which table of ``out_dir``, or what to
    make of each batch for it. Streams from
    ``on_event_clock`` set ``second_clock``, as Spark allows it only with a setting of its own.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for table, rows in tables.items():
            chosen = batch.where(rows) if isinstance(rows, Column) else rows(batch)
            chosen.write.mode("overwrite").parquet(os.path.join(out_dir, table, f"batch_id={batch_id}"))
        batch.unpersist()

    spark = stream.sparkSession
    before = spark.conf.get(REDEFINITION)
    if second_clock:
        spark.conf.set(REDEFINITION, "false")
    try:
        query = stream.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", os.path.join(out_dir, "checkpoint", name))
        query.trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(REDEFINITION, before)


def read_output(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, table)).drop("batch_id")


def close_log(spark: SparkSession, landing_dir: str) -> None:
    """Land a last row beyond END_OF_LOG, for a log that has ended.

    It moves the clock past everything, so that no request, window or outage stays open.
    """
    after = dt.datetime(2250, 1, 1, tzinfo=dt.timezone.utc)
    row = {"event_id": -1, "ts": after, "received_at": after}
    values = tuple(row.get(name) for name in REQUESTS_SCHEMA.names)
    spark.createDataFrame([values], REQUESTS_SCHEMA).coalesce(1).write.mode("append").parquet(landing_dir)
