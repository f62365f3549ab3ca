"""Merged intervals, events within them, and service incidents, against plain replays."""

import datetime as dt
import random

from orderlens.operators.intervals import count_within, merge_intervals
from orderlens.plans.events import alert_feed, distinct_events, error_logs
from orderlens.plans.incidents import service_incidents, service_incidents_job
from orderlens.sources.tables import read_table

START = dt.datetime(2020, 1, 1)


def at(hours):
    return START + dt.timedelta(hours=hours)


def merged(intervals):
    """(key, start, end) of the unions of closed intervals per key."""
    out = []
    for key, start, end in sorted(intervals):
        if out and out[-1][0] == key and start <= out[-1][2]:
            out[-1] = (key, out[-1][1], max(end, out[-1][2]))
        else:
            out.append((key, start, end))
    return out


def test_merged_intervals_and_their_events(spark):
    rng = random.Random(4)
    spans = [(rng.choice("ab"), s, s + rng.choice([0, 1, 2, 5, 90])) for s in (rng.randrange(0, 900) for _ in range(120))]
    # Touching, nested and equal intervals, and one that begins days before the next.
    spans += [("c", 0, 10), ("c", 10, 20), ("c", 12, 13), ("c", 12, 13), ("c", 21, 200), ("c", 150, 160), ("c", 200, 201), ("c", 203, 203)]
    frame = spark.createDataFrame([(k, at(s), at(e)) for k, s, e in spans], "k string, s timestamp, e timestamp")
    rows = merge_intervals(frame, ["k"], "s", "e", "first").collect()
    got = {}
    for r in rows:
        got[r.k, r["first"]] = max(r.e, got.get((r.k, r["first"]), r.e))
    want = merged(spans)
    assert len(rows) == len(spans)
    assert sorted((k, s, e) for (k, s), e in got.items()) == [(k, at(s), at(e)) for k, s, e in want]

    events = [(rng.choice("abc"), rng.randrange(0, 1000), 1, rng.randrange(3)) for _ in range(500)]
    intervals = spark.createDataFrame([(k, at(s), at(e)) for k, s, e in want], "k string, s timestamp, e timestamp")
    log = spark.createDataFrame([(k, at(t), n, m) for k, t, n, m in events], "k string, t timestamp, n long, m long")
    counted = {(r.k, r.s): (r.n, r.m) for r in count_within(intervals, log, ["k"], "s", "e", "t", ["n", "m"]).collect()}
    inside = lambda k, s, e: [x for x in events if x[0] == k and s <= x[1] <= e]
    assert counted == {(k, at(s)): (len(inside(k, s, e)), sum(x[3] for x in inside(k, s, e))) for k, s, e in want}


def test_incidents_of_a_log(spark, sf001):
    log = distinct_events(read_table(spark, sf001, "api_requests")).cache()
    alerts, errors = alert_feed(log).collect(), {r.event_id for r in error_logs(log).collect()}
    requests = log.select("event_id", "service", "ts", "method", "route", "status").collect()
    want = []
    for service, start, end in merged({(a.service, a.starts_at, a.ends_at) for a in alerts}):
        own = [a for a in alerts if a.service == service and start <= a.starts_at <= end]
        meanwhile = [r for r in requests if r.service == service and start <= r.ts <= end]
        failed = [r for r in meanwhile if 500 <= (r.status or 0) <= 599 and (r.method, r.route) != ("GET", "/health")]
        severity = "critical" if any(a.severity == "critical" for a in own) else "warning"
        want.append((service, start, end, severity, len(own), len(failed), sum(r.event_id in errors for r in meanwhile)))
    got = sorted(map(tuple, service_incidents_job(spark, sf001).collect()))
    assert got == want and any(row[5] for row in want)


def test_no_alerts(spark):
    alerts = spark.createDataFrame([], "alert_name string, service string, instance string, starts_at timestamp, ends_at timestamp, severity string")
    events = spark.createDataFrame([("a", START, True, True)], "service string, ts timestamp, failed boolean, logged boolean")
    assert service_incidents(alerts, events).collect() == []
