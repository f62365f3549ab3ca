"""Streaming device monitor: one alert each time a device's heartbeat timer expires.

The state of a device holds its registration, its running deadline and the events that the
event clock has not passed yet. A timer on event time wakes it when the next of them is due,
so a quiet device costs nothing until then. Late events go to an output of their own.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orderlens.plans.events import PAUSE, REGISTER, is_monitor_call, monitor_fields
from orderlens.streaming.common import DEFAULT_DELAY_SECONDS, on_event_clock, read_output, read_request_stream, run_to_end, sort_out

FIRED = "late boolean, at long, event_id long, device_id string, timeout_seconds int, alert_email string"


def watch_device(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Replay the events of a device that are due; fire each deadline that none came before."""
    clock = state.getCurrentWatermarkMs() * 1000
    settings, deadline, waiting = json.loads(state.get[0]) if state.exists else (None, None, [])
    late, due, waiting = sort_out(waiting, frames, clock, 5)
    rows = [(True, at, event_id, key[0], None, None) for at, event_id, *_ in late]
    for at, _, kind, timeout, email in due:
        if deadline is not None and deadline <= at:
            rows.append((False, deadline, None, key[0], *settings))
        if kind == REGISTER:
            settings = (timeout, email)
        deadline = None if settings is None or kind == PAUSE else at + settings[0] * 1_000_000
    if deadline is not None and deadline <= clock:
        rows.append((False, deadline, None, key[0], *settings))
        deadline = None
    if settings is None and not waiting:
        state.remove()
    else:
        state.update((json.dumps([settings, deadline, waiting]),))
        # A timer fires once the clock lies beyond it: after the next event, or at the deadline.
        wake = [row[0] // 1000 for row in waiting[:1]] + ([-(-deadline // 1000) - 1] if deadline is not None else [])
        if wake:
            state.setTimeoutTimestamp(max(1, min(wake)))
    yield pd.DataFrame(rows, columns=[field.split()[0] for field in FIRED.split(", ")]).astype({"event_id": "Int64", "timeout_seconds": "Int32"})


def run_heartbeat_monitor(spark: SparkSession, landing_dir: str, out_dir: str, delay_seconds: int = DEFAULT_DELAY_SECONDS, files_per_trigger: int = 1) -> None:
    """Take in what has landed, and fire all deadlines up to the event clock."""
    calls = on_event_clock(read_request_stream(spark, landing_dir, files_per_trigger), delay_seconds, is_monitor_call())
    events = monitor_fields(calls, "at", "never_late")
    events = events.select("at", "event_id", "kind", F.coalesce("timeout_seconds", F.lit(0)).alias("timeout"), "alert_email", "device_id", "never_late")
    fired = events.groupBy("device_id").applyInPandasWithState(watch_device, FIRED, "held string", "append", GroupStateTimeout.EventTimeTimeout)
    run_to_end(fired, out_dir, "heartbeats", {"alerts": ~F.col("late"), "late_events": F.col("late")}, second_clock=True)


def emitted_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_output(spark, out_dir, "alerts").select("device_id", F.timestamp_micros("at").alias("alert_time"), "timeout_seconds", "alert_email")
