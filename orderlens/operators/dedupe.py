"""Deduplication of raw exports whose copies are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for tables where rows equal on ``keys`` are exact copies.

    Hashing only the key columns is cheaper than a full-row distinct and leaves
    the result hash-partitioned by the key, so a following join or aggregate on
    the same key needs no further shuffle.
    """
    return df.dropDuplicates(keys)
