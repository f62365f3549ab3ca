"""Exact ranking metrics that stay distributed: ROC AUC and equal-count tiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import new_output_dir


def in_ranges(df: DataFrame, order: list[str]) -> DataFrame:
    """Deal rows to tasks by ranges of ``order`` and add ``_range``, which ascends along it.

    The ranges follow a sample, so they are saved: what is counted and what is numbered
    afterwards must agree. Rows that tie on the first column are split by the others.
    """
    path = os.path.join(new_output_dir(df.sparkSession, "ranges"), "rows")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running_total(df: DataFrame, order: list[str], amount: str, out: str) -> DataFrame:
    """Add ``out``, the sum of ``amount`` over all rows before this one in ``order``.

    Only one sum per range is ordered in a single task. ``order`` must tell rows apart.
    """
    rows = in_ranges(df, order)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("_range").agg(F.sum(amount).alias("_sum"))
    offsets = sums.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(amount).over(within), F.lit(0))
    return rows.withColumn("_inside", inside).join(offsets, "_range").withColumn(out, F.col("_offset") + F.col("_inside")).drop("_range", "_offset", "_inside")


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half; null if a class is empty.

    Rows are first reduced to positive and negative counts per score. Each score then needs
    the number of negatives ranked below it.
    """
    per_score = df.groupBy(score).agg(F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg"))
    total = running_total(per_score, [score], "neg", "neg_below").agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("hits"),
    )
    return total.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("hits") / (F.col("P") * F.col("N"))).alias("auc")
    )


def global_rank(df: DataFrame, score: str, key: str) -> DataFrame:
    """Add ``rank`` 1..n by (score asc, key asc) without a single-partition sort."""
    ranked = running_total(df.withColumn("_one", F.lit(1)), [score, key], "_one", "rank")
    return ranked.withColumn("rank", F.col("rank") + 1).drop("_one")


def alternating_tile(rank: F.Column, n: F.Column, tiles: int = 10) -> F.Column:
    """Tile of rank r among n: 1 when n = 1, else max(1, ((r-1)*tiles + n-2) div (n-1)).

    Group sizes differ by at most one and alternate along the ranking.
    """
    return F.when(n == 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.floor(((rank - 1) * tiles + n - 2) / (n - 1)).cast("int"))
    ).cast("int")
