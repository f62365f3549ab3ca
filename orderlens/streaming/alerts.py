"""Streaming service alerts: high 5xx rate, services down and missing health samples.

Error rates are counted in sliding windows, which Spark drops once the event clock has passed
their end. Outages and gaps follow from the checks of one instance in order: its state holds
the last check, the open outage and the checks that the clock has not passed yet.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orderlens.plans.events import DOWN_SECONDS, GAP_SECONDS, error_rate_alerts, is_health_check, rate_feed
from orderlens.streaming.common import (
    DEFAULT_DELAY_SECONDS,
    END_OF_LOG,
    on_event_clock,
    read_output,
    read_request_stream,
    run_to_end,
    sort_out,
)

SEEN = "late boolean, event_id long, alert_name string, service string, instance string, start long, end long, severity string"


def watch_instance(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Follow the checks of an instance that are due; report outages and gaps that have ended."""
    clock = state.getCurrentWatermarkMs() * 1000
    last, outage, waiting = json.loads(state.get[0]) if state.exists else (None, None, [])
    late, due, waiting = sort_out(waiting, frames, clock, 3)
    rows = [(True, row[1], None, *key, None, None, None) for row in late]

    def end_outage() -> None:
        if outage and outage[1] - outage[0] > DOWN_SECONDS * 1_000_000:
            rows.append((False, None, "ServiceDown", *key, *outage, "critical"))

    for at, _, healthy in due:
        if last is not None and at - last > GAP_SECONDS * 1_000_000:
            rows.append((False, None, "ScrapeGap", *key, last, at, "warning"))
        if healthy:
            end_outage()
            outage = None
        else:
            outage = [outage[0] if outage else at, at]
        last = at
    if clock >= END_OF_LOG:
        end_outage()
        state.remove()
    else:
        state.update((json.dumps([last, outage, waiting]),))
        state.setTimeoutTimestamp((waiting[0][0] if waiting else END_OF_LOG - 1) // 1000)
    numbers = {"event_id": "Int64", "start": "Int64", "end": "Int64"}
    yield pd.DataFrame(rows, columns=[field.split()[0] for field in SEEN.split(", ")]).astype(numbers)


def run_service_alerts(spark: SparkSession, landing_dir: str, out_dir: str, delay_seconds: int = DEFAULT_DELAY_SECONDS, files_per_trigger: int = 1) -> None:
    """Take in what has landed, and report every window, outage and gap that is over."""
    requests = read_request_stream(spark, landing_dir, files_per_trigger)
    distinct = requests.withWatermark("ts", f"{delay_seconds} seconds").dropDuplicates(["event_id", "ts"])
    run_to_end(rate_feed(error_rate_alerts(distinct)), out_dir, "rates", {"rate_alerts": F.lit(True)})

    checks = on_event_clock(requests, delay_seconds, is_health_check())
    healthy = F.coalesce(F.col("status") == 200, F.lit(False)).alias("healthy")
    seen = checks.select("at", "event_id", healthy, "service", "instance", "never_late").groupBy("service", "instance")
    seen = seen.applyInPandasWithState(watch_instance, SEEN, "held string", "append", GroupStateTimeout.EventTimeTimeout)
    run_to_end(seen, out_dir, "instances", {"instance_alerts": ~F.col("late"), "late_checks": F.col("late")}, second_clock=True)


def alert_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts so far in one feed."""
    rates = read_output(spark, out_dir, "rate_alerts")
    seen = read_output(spark, out_dir, "instance_alerts")
    seen = seen.withColumn("starts_at", F.timestamp_micros("start")).withColumn("ends_at", F.timestamp_micros("end"))
    return rates.unionByName(seen.select(*rates.columns))
