"""Merging time intervals and counting events in them, with no key whole in one task."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
HOUR = 3_600


def _bucket(at: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(at) / F.lit(seconds * 1_000_000)).cast("long")


def running_max(df: DataFrame, keys: list[str], order: list[str], value: Column, out: str, with_ties: bool, bucket_seconds: int = DAY) -> DataFrame:
    """Add ``out``: the largest ``value`` of earlier rows of the same ``keys``.

    ``order`` starts with a timestamp. ``with_ties`` includes the row itself and all of the
    same timestamp. Rows are compared within a time bucket; one row per bucket carries the
    maximum on to later buckets.
    """
    rows = df.withColumn("_bucket", _bucket(F.col(order[0]), bucket_seconds)).withColumn("_value", value)
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, "_bucket").agg(F.max("_value").alias("_top")).withColumn("_before", F.max("_top").over(across)).drop("_top")
    within = Window.partitionBy(*keys, "_bucket")
    if with_ties:
        within = within.orderBy(order[0]).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        within = within.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_inside", F.max("_value").over(within))
    return inside.join(carried, [*keys, "_bucket"]).withColumn(out, F.greatest("_inside", "_before")).drop("_bucket", "_value", "_inside", "_before")


def merge_intervals(df: DataFrame, keys: list[str], start: str, end: str, out: str) -> DataFrame:
    """Add ``out``, the start of the merged interval that each row belongs to.

    Closed intervals of the same ``keys`` that overlap or touch, directly or through others,
    form one. Keys must not be null.
    """
    reached = running_max(df, keys, [start, end], F.col(end), "_reached", with_ties=False)
    opens = F.when(F.col("_reached").isNull() | (F.col(start) > F.col("_reached")), F.col(start))
    return running_max(reached, keys, [start], opens, out, with_ties=True).drop("_reached")


def count_within(intervals: DataFrame, events: DataFrame, keys: list[str], start: str, end: str, at: str, counts: list[str], bucket_seconds: int = HOUR) -> DataFrame:
    """``intervals`` with the sum of each of ``counts`` over the events from start to end.

    Both bounds count. The intervals of one key must not overlap. They meet the events by
    key and hour, so that a long interval or a busy key is spread over many tasks.
    """
    hours = F.sequence(_bucket(F.col(start), bucket_seconds), _bucket(F.col(end), bucket_seconds))
    spread = intervals.select(*keys, start, end, F.explode(hours).alias("_bucket"))
    placed = events.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col(at).alias("_at"), _bucket(F.col(at), bucket_seconds).alias("_hour"), *counts)
    same = reduce(and_, [F.col(k) == F.col(f"_{k}") for k in keys], F.col("_bucket") == F.col("_hour"))
    found = spread.join(placed, same & F.col("_at").between(F.col(start), F.col(end)))
    sums = found.groupBy(*keys, start).agg(*[F.sum(c).alias(c) for c in counts])
    return intervals.join(sums, [*keys, start], "left").fillna(0, counts)
