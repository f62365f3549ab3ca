"""Consecutive numbers within groups, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame, groups: list[str], order: list[str], out: str, rows_per_cell: int = 100_000, cell: Column | None = None
) -> DataFrame:
    """Add ``out``: 0, 1, 2, … within each combination of ``groups``.

    Rows are spread over cells by a hash of ``order``, numbered inside their cell and moved
    up by the rows of the cells before it. A cell holds about ``rows_per_cell`` rows however
    large its group is. The order within a group is pseudo-random, and the same on a rerun
    as long as rows that tie on ``order`` are equal. ``df`` is read twice: pass saved data.

    To number a group in ``order`` itself, pass ``cell``: a value that never falls along
    ``order`` and that few enough rows share for one task.
    """
    if cell is None:
        cell = F.pmod(F.xxhash64(*order), F.lit(max(1, -(-df.count() // rows_per_cell))))
    placed = df.withColumn("_cell", cell)
    keys = [F.col(g) for g in groups]
    sizes = placed.groupBy(*groups, "_cell").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_cell").orderBy(*order)
    numbered = placed.withColumn("_in_cell", F.row_number().over(inside))
    same = F.col("n._cell") == F.col("o._cell")
    for g in groups:
        same = same & F.col(f"n.{g}").eqNullSafe(F.col(f"o.{g}"))
    return (
        numbered.alias("n")
        .join(offsets.alias("o"), same, "left")
        .select(*[F.col(f"n.{c}") for c in df.columns], (F.col("o._before") + F.col("n._in_cell") - 1).alias(out))
    )
