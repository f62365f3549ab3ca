"""Exact medians per group without holding a group's values in one buffer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grouped_median(df: DataFrame, keys: list[str], value: str, step: float) -> DataFrame:
    """The median of ``value`` per group: the keys and ``median``; nulls are ignored.

    Rows are counted per range of ``step``; running counts over the ranges show which of them
    hold the middle rows, and only the values in these are put in order. Choose a step that
    cuts the values into some thousand ranges. For an even count the median is the mean of
    the two middle values. Keys must not be null.
    """
    ranged = df.select(*keys, F.col(value).alias("_value"), F.floor(F.col(value) / step).alias("_range")).where("_value is not null")
    counts = ranged.groupBy(*keys, "_range").agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    counts = counts.select(
        *keys,
        "_range",
        (F.sum("_n").over(group.orderBy("_range")) - F.col("_n")).alias("_before"),
        "_n",
        F.sum("_n").over(group).alias("_total"),
    )
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    middle = counts.where((F.col("_before") < high) & (F.col("_before") + F.col("_n") >= low)).drop("_n")
    values = ranged.join(middle, [*keys, "_range"]).groupBy(*keys, "_range", "_before", "_total", "_value").agg(F.count("*").alias("_n"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("_value"))
    placed = values.withColumn("_upto", upto)

    def holds(place):
        return (F.col("_upto") >= place) & (F.col("_upto") - F.col("_n") < place)

    at_low, at_high = (F.max(F.when(holds(place), F.col("_value"))) for place in (low, high))
    return placed.groupBy(*keys).agg(((at_low + at_high) / 2).alias("median"))
