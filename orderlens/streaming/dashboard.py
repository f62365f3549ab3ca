"""Live table of each service's request rate, 5xx share and healthy instances per minute.

The state of an instance holds the requests of its open minutes. A minute closes for all
instances in the same micro-batch, the first whose event clock has passed its end, so the
row of the service is complete when it is written.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orderlens.plans.events import is_5xx, is_health_check
from orderlens.streaming.common import DEFAULT_DELAY_SECONDS, on_event_clock, read_output, read_request_stream, run_to_end

WINDOW_SECONDS = 60
MICROS = WINDOW_SECONDS * 1_000_000
#: A closed minute of an instance, or the event_id of a request that came after its minute had closed.
CLOSED = "event_id long, service string, instance string, start long, requests long, errors long, healthy boolean"


def close_minutes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add requests to the open minutes of an instance and report those that the clock has passed."""
    clock = state.getCurrentWatermarkMs() * 1000
    minutes = {int(start): rows for start, rows in json.loads(state.get[0]).items()} if state.exists else {}
    out = []
    for frame in frames:
        for at, event_id, failed, health in frame[["at", "event_id", "failed", "health"]].itertuples(index=False, name=None):
            start = at // MICROS * MICROS
            if start + MICROS <= clock:
                out.append((event_id, *key, None, None, None, None))
            else:
                minutes.setdefault(start, {})[str(event_id)] = (at, event_id, failed, health)
    for start in sorted(start for start in minutes if start + MICROS <= clock):
        rows = minutes.pop(start).values()
        last = max((row for row in rows if row[3]), default=None)
        out.append((None, *key, start, len(rows), sum(row[2] for row in rows), last and last[3] == 2))
    if minutes:
        state.update((json.dumps(minutes),))
        state.setTimeoutTimestamp((min(minutes) + MICROS) // 1000 - 1)
    elif state.exists:
        state.remove()
    numbers = dict.fromkeys(("event_id", "start", "requests", "errors"), "Int64") | {"healthy": "boolean"}
    yield pd.DataFrame(out, columns=[field.split()[0] for field in CLOSED.split(", ")]).astype(numbers)


def per_service(minutes: DataFrame) -> DataFrame:
    """Add up the instances (``start`` in microseconds; ``healthy`` is null without a check)."""
    return minutes.groupBy("service", "start").agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"),
        F.count("healthy").alias("checked_instances"), F.count_if("healthy").alias("healthy_instances"),
    ).select(
        "service",
        F.timestamp_micros("start").alias("window_start"),
        F.timestamp_micros(F.col("start") + MICROS).alias("window_end"),
        "requests",
        (F.col("requests") / F.lit(float(WINDOW_SECONDS))).alias("requests_per_second"),
        (F.col("errors") / F.col("requests")).alias("error_share"),
        "checked_instances",
        "healthy_instances",
    )


def service_dashboard(events: DataFrame) -> DataFrame:
    """The same table over distinct ``events`` at once."""
    at = F.unix_micros("ts")
    check = F.when(is_health_check(), F.struct("ts", "event_id", F.coalesce(F.col("status") == 200, F.lit(False)).alias("ok")))
    minutes = events.groupBy("service", "instance", (at - F.pmod(at, F.lit(MICROS))).alias("start")).agg(
        F.count("*").alias("requests"), F.count_if(is_5xx()).alias("errors"), F.max(check).getField("ok").alias("healthy")
    )
    return per_service(minutes)


def run_service_dashboard(spark: SparkSession, landing_dir: str, out_dir: str, delay_seconds: int = DEFAULT_DELAY_SECONDS, files_per_trigger: int = 1) -> None:
    """Take in what has landed and write the minutes that are over; late requests go to ``late_requests``."""
    requests = on_event_clock(read_request_stream(spark, landing_dir, files_per_trigger), delay_seconds, F.col("service").isNotNull())
    health = F.when(~is_health_check(), 0).when(F.col("status") == 200, 2).otherwise(1).alias("health")
    seen = requests.select("at", "event_id", is_5xx().alias("failed"), health, "service", "instance", "never_late").groupBy("service", "instance")
    closed = seen.applyInPandasWithState(close_minutes, CLOSED, "minutes string", "append", GroupStateTimeout.EventTimeTimeout)
    late = F.col("event_id").isNotNull()
    tables = {"service_minutes": lambda batch: per_service(batch.where(~late)), "late_requests": lambda batch: batch.where(late).select("event_id", "service", "instance")}
    run_to_end(closed, out_dir, "dashboard", tables, second_clock=True)


def dashboard_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """All minutes written so far."""
    return read_output(spark, out_dir, "service_minutes")
