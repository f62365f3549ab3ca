"""Per-key ordered context (previous row, next row, last value so far) without
holding a key's whole history in one task.

A plain ``Window.partitionBy(key).orderBy(ts)`` sorts every row of a key in a
single task, which breaks down when one key (an instance, a device) holds a
large share of the log. Here rows are cut into time buckets per key: neighbours
and running values are computed inside each (key, bucket) cell, and what
crosses a cell edge comes from a per-bucket summary table (one row per key and
non-empty bucket) scanned in bucket order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def _bucket(ts: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def ordered_context(
    df: DataFrame,
    keys: list[str],
    ts: str,
    tiebreak: str,
    carry: dict[str, Column] | None = None,
    neighbour: Column | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Adds, per row, in (ts, tiebreak) order within ``keys``:

    - for each ``carry`` name: the last non-null value of that expression at or
      before the row (inclusive);
    - ``prev`` / ``next``: the ``neighbour`` value of the previous / next row
      (null at the key's first / last row). ``neighbour`` must never be null
      itself; wrap values in a struct.
    """
    carry = carry or {}
    order = [F.col(ts), F.col(tiebreak)]
    base = df.withColumn("_b", _bucket(ts, bucket_seconds))
    for name, expr in carry.items():
        base = base.withColumn(f"_c_{name}", expr)
    if neighbour is not None:
        base = base.withColumn("_nb", neighbour)
    cell = Window.partitionBy(*keys, "_b").orderBy(*order)
    upto = cell.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name in carry:
        base = base.withColumn(f"_in_{name}", F.last(f"_c_{name}", ignorenulls=True).over(upto))
    if neighbour is not None:
        base = base.withColumn("_prev_in", F.lag("_nb").over(cell)).withColumn("_next_in", F.lead("_nb").over(cell))

    # One row per (key, bucket): what a later bucket needs to know about this one.
    ordkey = F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("e"))
    aggs = []
    for name in carry:
        aggs.append(
            F.max(F.when(F.col(f"_c_{name}").isNotNull(), F.struct(ordkey.alias("o"), F.col(f"_c_{name}").alias("v")))).alias(f"_s_{name}")
        )
    if neighbour is not None:
        aggs.append(F.min(F.struct(ordkey.alias("o"), F.col("_nb").alias("v"))).alias("_s_first"))
        aggs.append(F.max(F.struct(ordkey.alias("o"), F.col("_nb").alias("v"))).alias("_s_last"))
    summary = base.groupBy(*keys, "_b").agg(*aggs)
    across = Window.partitionBy(*keys).orderBy("_b")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    cols = [*keys, "_b"]
    for name in carry:
        summary = summary.withColumn(f"_before_{name}", F.last(F.col(f"_s_{name}.v"), ignorenulls=True).over(before))
        cols.append(f"_before_{name}")
    if neighbour is not None:
        summary = summary.withColumn("_prev_b", F.lag(F.col("_s_last.v")).over(across)).withColumn(
            "_next_b", F.lead(F.col("_s_first.v")).over(across)
        )
        cols += ["_prev_b", "_next_b"]
    out = base.join(summary.select(*cols), [*keys, "_b"], "inner")
    for name in carry:
        out = out.withColumn(name, F.coalesce(F.col(f"_in_{name}"), F.col(f"_before_{name}")))
    if neighbour is not None:
        # A null lag/lead inside a cell marks the cell's edge; the summary supplies the neighbour there.
        out = out.withColumn("prev", F.coalesce("_prev_in", "_prev_b")).withColumn("next", F.coalesce("_next_in", "_next_b"))
    drop = [c for c in out.columns if c.startswith("_")]
    return out.drop(*drop)
