"""Ranked top-k and first-row-per-group operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a complete tie-break), ranked 1..k.

    The sort runs as a distributed TakeOrderedAndProject; only the k winners
    reach the single-partition window that numbers them.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_per_group(df: DataFrame, keys: list[str], order: list[Column], value_cols: list[str]) -> DataFrame:
    """For each group of ``keys``, the values of the row that sorts first by ``order``.

    ``order`` entries must be ascending sort keys (negate numbers for descending).
    Expressed as ``min(struct(order..., values...))`` so that it aggregates
    map-side before the shuffle: a hot group is reduced per task, never held whole.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in value_cols])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols])
