"""Shipment tracking upsert: merge partial updates into a saved shipments table.

The table lives under ``state_dir`` as appended versions (partition ``version``)
together with a log of applied patch event ids. Each run merges only patches not
yet in the log, so a rerun or a restart after a failure never applies a patch
twice. Every field keeps the (ts, event_id) of its last write, which makes the
merge order-independent: patches arriving late still lose to newer writes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.events import TRACKED_FIELDS, shipment_patches
from orderlens.sources.paths import try_read

VERSIONS, APPLIED, REJECTS = "versions", "applied", "rejects"


def _initial_state(shipments: DataFrame) -> DataFrame:
    cols = [F.col("shipment_id")]
    for n in TRACKED_FIELDS:
        cols.append(F.struct(F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("long").alias("event_id"), F.col(n).alias("v")).alias(f"w_{n}"))
    return shipments.select(*cols, F.lit(None).cast("timestamp").alias("updated_at"), F.lit(0).cast("bigint").alias("patches_applied"))


def merge_patches(state: DataFrame, patches: DataFrame) -> DataFrame:
    """New state: per field the newer of the stored write and the latest new patch."""
    aggs = [F.count(F.lit(1)).alias("_n"), F.max("ts").alias("_ts")]
    for n in TRACKED_FIELDS:
        aggs.append(F.max(F.when(F.col(f"has_{n}"), F.struct("ts", "event_id", F.col(n).alias("v")))).alias(f"_p_{n}"))
    latest = patches.groupBy("shipment_id").agg(*aggs)
    merged = state.join(latest, "shipment_id", "left")
    cols = [F.col("shipment_id")]
    for n in TRACKED_FIELDS:
        stored, new = F.col(f"w_{n}"), F.col(f"_p_{n}")
        newer = new.isNotNull() & (stored["ts"].isNull() | (F.struct(new["ts"], new["event_id"]) > F.struct(stored["ts"], stored["event_id"])))
        cols.append(F.when(newer, new).otherwise(stored).alias(f"w_{n}"))
    cols.append(F.greatest("updated_at", "_ts").alias("updated_at"))
    cols.append((F.col("patches_applied") + F.coalesce(F.col("_n"), F.lit(0))).alias("patches_applied"))
    return merged.select(*cols)


def current_view(state: DataFrame) -> DataFrame:
    return state.select(
        "shipment_id", *[F.col(f"w_{n}.v").alias(n) for n in TRACKED_FIELDS], "updated_at", "patches_applied"
    )


def upsert_shipments(spark: SparkSession, shipments: DataFrame, events: DataFrame, state_dir: str) -> DataFrame:
    """Apply new patches from ``events`` to the table in ``state_dir``; return the current table."""
    versions = try_read(spark, "parquet", os.path.join(state_dir, VERSIONS))
    applied = try_read(spark, "parquet", os.path.join(state_dir, APPLIED))
    state, version = _initial_state(shipments), 1
    if versions is not None:
        version = versions.agg(F.max("version")).first()[0] + 1
    if applied is not None:
        complete = applied.agg(F.max("version")).first()[0]
        old = versions.where(F.col("version") == complete).drop("version")
        state = old.unionByName(state.join(old, "shipment_id", "left_anti"))
    patches = shipment_patches(events)
    if applied is not None:
        patches = patches.join(applied, "event_id", "left_anti")
    known = state.select("shipment_id")
    accepted = patches.join(known, "shipment_id", "left_semi")
    rejected = patches.join(known, "shipment_id", "left_anti")
    # The log of applied patches comes last and completes the version. A run that stops
    # earlier leaves a version that nobody reads; the next run starts from the one before.
    rejected.select("event_id", "ts", "shipment_id", *TRACKED_FIELDS).write.parquet(
        os.path.join(state_dir, REJECTS, f"version={version}")
    )
    merge_patches(state, accepted).write.parquet(os.path.join(state_dir, VERSIONS, f"version={version}"))
    done = accepted.select("event_id").unionByName(rejected.select("event_id"))
    marker = spark.range(1).select(F.lit(None).cast("long").alias("event_id"))  # a run without patches counts too
    done.unionByName(marker).write.parquet(os.path.join(state_dir, APPLIED, f"version={version}"))
    saved = spark.read.parquet(os.path.join(state_dir, VERSIONS)).where(F.col("version") == version).drop("version")
    return current_view(saved)


def rejected_patches(spark: SparkSession, state_dir: str) -> DataFrame:
    """Patches to unknown shipments, from complete runs only."""
    complete = spark.read.parquet(os.path.join(state_dir, APPLIED)).select("version").distinct()
    return spark.read.parquet(os.path.join(state_dir, REJECTS)).join(complete, "version", "left_semi").drop("version")
