"""Streams with short delays, quiet spells and empty files against their batch rules."""

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderlens.plans.events import alert_feed, heartbeat_alerts, monitor_events, payment_retry_classes
from orderlens.sources.tables import read_table
from orderlens.streaming.alerts import alert_table, run_service_alerts
from orderlens.streaming.common import REQUESTS_SCHEMA, close_log, sort_out
from orderlens.streaming.dashboard import dashboard_table, run_service_dashboard, service_dashboard
from orderlens.streaming.heartbeats import emitted_alerts, run_heartbeat_monitor

START = dt.datetime(2018, 10, 1, 12)


def at(minute):
    return None if minute is None else START + dt.timedelta(minutes=minute)


def request(event_id, minute, key=None, amount=None, received=None):
    """A made-up request: a payment when it has a key, else a health check."""
    arrived = at(minute if received is None else received)
    if key is None:
        return (event_id, at(minute), arrived, "order-service", "a", "GET", "/health", 200, 5, None, None, None)
    body = f'{{"amount": {amount}, "currency": "GHS"}}'
    return (event_id, at(minute), arrived, "payment-gateway", "a", "POST", "/process-payment", 200, 5, key, body, None)


def land(df, folder, number):
    """Add one file to a landing folder, newer than those with smaller numbers."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{number:03}.parquet")
    pq.write_table(df.toArrow(), path)
    os.utime(path, (1_600_000_000 + number, 1_600_000_000 + number))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rows_wait_for_the_clock():
    frame = lambda *rows: pd.DataFrame(rows, columns=["at", "event_id", "body", "key"])
    late, due, waiting = sort_out([[7, 2, "b"], [12, 9, "z"]], [frame((7, 1, "a", "k"), (7, 2, "b", "k")), frame((5, 3, "c", "k"), (10, 4, "d", "k"))], 6, 3)
    assert late == [[5, 3, "c"]] and due == [] and waiting == [[7, 1, "a"], [7, 2, "b"], [10, 4, "d"], [12, 9, "z"]]
    assert sort_out(waiting, [], 10, 3) == ([], waiting[:2], waiting[2:])


def monitor_call(event_id, minute, device, action=None, timeout=None, received=None):
    """A made-up call of the device monitor: a registration unless ``action`` is given."""
    route = "/monitors" if action is None else f"/monitors/{device}/{action}"
    body = None if action else f'{{"id": "{device}", "timeout": {timeout}, "alert_email": "{device}@example.com"}}'
    arrived = at(minute if received is None else received)
    return (event_id, at(minute), arrived, "pulse-monitor", "a", "POST", route, 200, 5, None, body, None)


def test_heartbeat_timers_fire_once_across_restarts(spark, tmp_path):
    files = [
        [monitor_call(1, 0, "d1", timeout=600), monitor_call(2, 0, "d2", timeout=300), monitor_call(3, 1, "d3", "heartbeat")],
        [monitor_call(4, 9, "d1", "heartbeat", received=14), monitor_call(5, 5, "d2", "heartbeat"), monitor_call(5, 5, "d2", "heartbeat")],
        [monitor_call(6, 15, "d2", "pause"), request(7, 40)],
        [monitor_call(8, 41, "d1", timeout=60), monitor_call(9, 12, "d1", "heartbeat", received=41)],
        [request(10, 60)],
    ]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for number, content in enumerate(files):
        land(spark.createDataFrame(content, REQUESTS_SCHEMA), landing, number)
        if number in (1, 2):
            run_heartbeat_monitor(spark, landing, out, delay_seconds=600)
    run_heartbeat_monitor(spark, landing, out, delay_seconds=600)
    in_time = spark.createDataFrame([r for r in {r[0]: r for f in files for r in f}.values() if r[0] != 9], REQUESTS_SCHEMA)
    expected = heartbeat_alerts(monitor_events(in_time), spark.createDataFrame([(at(50),)], "as_of timestamp"))
    assert rows(emitted_alerts(spark, out)) == rows(expected) and expected.count() == 4
    assert [r.event_id for r in spark.read.parquet(os.path.join(out, "late_events")).collect()] == [9]


def test_alerts_come_once_over_many_batches(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "api_requests").dropDuplicates(["event_id"]).withColumn("received_at", F.col("ts")).cache()
    first, last = log.agg(F.min("ts"), F.max("ts")).first()
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    step = (last - first) / 4
    for number in range(5):
        land(log.where((F.col("ts") >= first + number * step) & (F.col("ts") < first + (number + 1) * step)), landing, number)
        if number == 1:
            run_service_alerts(spark, landing, out, delay_seconds=60)
    close_log(spark, landing)
    run_service_alerts(spark, landing, out, delay_seconds=60)
    expected = rows(alert_feed(log))
    assert expected and rows(alert_table(spark, out)) == expected


def test_dashboard_minutes_are_written_once_and_late_requests_set_aside(spark, tmp_path):
    """Made-up requests of two instances; number 7 comes after its minute has closed."""
    def call(event_id, minute, instance="a", status=200, route="/health"):
        return (event_id, at(minute), at(minute), "order-service", instance, "GET", route, status, 5, None, None, None)

    files = [
        [call(1, 0), call(2, 0.5, status=503), call(3, 0.5, "b"), call(3, 0.5, "b"), call(4, 1.2, "b", 500, "/orders")],
        [call(5, 0.7), call(3, 0.5, "b"), call(6, 8, "b", None)],
        [call(7, 0.9), call(8, 9, "b")],
        [],
    ]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for number, content in enumerate(files):
        land(spark.createDataFrame(content, REQUESTS_SCHEMA), landing, number)
        if number == 1:
            run_service_dashboard(spark, landing, out, delay_seconds=120)
    close_log(spark, landing)
    run_service_dashboard(spark, landing, out, delay_seconds=120)
    run_service_dashboard(spark, landing, out, delay_seconds=120)
    in_time = {r[0]: r for content in files for r in content if r[0] != 7}
    got = rows(dashboard_table(spark, out))
    assert got == rows(service_dashboard(spark.createDataFrame(list(in_time.values()), REQUESTS_SCHEMA)))
    assert [r[3:] for r in got] == [(4, 4 / 60, 0.25, 2, 2), (1, 1 / 60, 1.0, 0, 0), (1, 1 / 60, 0.0, 1, 0), (1, 1 / 60, 0.0, 1, 1)]
    assert [r.event_id for r in spark.read.parquet(os.path.join(out, "late_requests")).collect()] == [7]
