"""Request-log alerts checked against plain Python replays of the same rules.

The logs here are made up for the tests: a few instances and devices with
hand-placed failures, gaps, ties and cross-bucket runs.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from orderlens.plans import events as E
from orderlens.sources.tables import SCHEMAS

T0 = dt.datetime(2018, 10, 1, tzinfo=dt.timezone.utc)


def naive(rows: set) -> set:
    """Spark returns timestamps as naive UTC datetimes (the session and process run in UTC)."""
    return {tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows}


def _log(spark, rows):
    cols = [f.name for f in SCHEMAS["api_requests"].fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["api_requests"])


def _health_rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows, eid = [], 0
    for inst in ["a-1", "a-2", "b-1"]:
        t = T0
        for _ in range(n):
            t += dt.timedelta(seconds=rnd.choice([5, 15, 15, 15, 30, 200, 3700]))
            status = rnd.choice([200, 200, 200, 503, None, 500])
            eid += 1
            rows.append({"event_id": eid, "ts": t, "received_at": t, "service": inst[0], "instance": inst,
                         "method": "GET", "route": "/health", "status": status})
            if rnd.random() < 0.05:  # a tie on ts
                eid += 1
                rows.append({"event_id": eid, "ts": t, "received_at": t, "service": inst[0], "instance": inst,
                             "method": "GET", "route": "/health", "status": 200})
    return rows


def _by_instance(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["event_id"])):
        out.setdefault((r["service"], r["instance"]), []).append(r)
    return out


def test_service_down_alerts_match_replay(spark):
    rows = _health_rows()
    want = set()
    for (svc, inst), checks in _by_instance(rows).items():
        run = []
        for c in checks + [None]:
            failed = c is not None and (c["status"] is None or c["status"] != 200)
            if failed:
                run.append(c)
                continue
            if run and (run[-1]["ts"] - run[0]["ts"]).total_seconds() > 60:
                want.add((svc, inst, run[0]["ts"], run[-1]["ts"], len(run)))
            run = []
    got = E.service_down_alerts(_log(spark, rows)).collect()
    assert {(r.service, r.instance, r.down_start, r.down_end, r.failed_checks) for r in got} == naive(want)
    assert want


def test_scrape_gap_alerts_match_replay(spark):
    rows = _health_rows(seed=11)
    want = set()
    for (svc, inst), checks in _by_instance(rows).items():
        for a, b in zip(checks, checks[1:]):
            if (b["ts"] - a["ts"]).total_seconds() > 120:
                want.add((svc, inst, a["ts"], b["ts"], (b["ts"] - a["ts"]).total_seconds()))
    got = E.scrape_gap_alerts(_log(spark, rows)).collect()
    assert {(r.service, r.instance, r.gap_start, r.gap_end, r.gap_seconds) for r in got} == naive(want)
    assert want


def _monitor_rows(seed=3):
    rnd = random.Random(seed)
    rows, eid = [], 0
    devices = ["d1", "d2", "d3", "ghost"]
    t = T0
    for _ in range(600):
        t += dt.timedelta(seconds=rnd.choice([1, 5, 20, 40, 90, 400, 4000]))
        dev = rnd.choice(devices)
        kind = rnd.choices(["reg", "hb", "pause"], [1, 8, 1])[0]
        if dev == "ghost" and kind == "reg":
            kind = "hb"
        eid += 1
        status = rnd.choice([200, 200, 200, 200, 503])
        if kind == "reg":
            timeout = rnd.choice([30, 60, 120])
            body = f'{{"id": "{dev}", "timeout": {timeout}, "alert_email": "ops-{dev}@example.test"}}'
            rows.append({"event_id": eid, "ts": t, "received_at": t, "service": "pulse-monitor", "instance": "p",
                         "method": "POST", "route": "/monitors", "status": 201 if status == 200 else status, "body": body})
        else:
            suffix = "heartbeat" if kind == "hb" else "pause"
            rows.append({"event_id": eid, "ts": t, "received_at": t, "service": "pulse-monitor", "instance": "p",
                         "method": "POST", "route": f"/monitors/{dev}/{suffix}", "status": status})
    return rows


def _replay_heartbeats(rows, as_of):
    events = []
    for r in rows:
        if r["status"] is None or r["status"] >= 500:
            continue
        if r["route"] == "/monitors":
            import json
            b = json.loads(r["body"])
            events.append((r["ts"], r["event_id"], b["id"], "reg", b["timeout"], b["alert_email"]))
        elif r["route"].endswith("/heartbeat"):
            events.append((r["ts"], r["event_id"], r["route"].split("/")[2], "hb", None, None))
        else:
            events.append((r["ts"], r["event_id"], r["route"].split("/")[2], "pause", None, None))
    alerts = set()
    state = {}
    for ts, _, dev, kind, timeout, email in sorted(events):
        st = state.get(dev)
        if st and st.get("deadline") is not None and ts >= st["deadline"]:
            if st["deadline"] <= as_of:
                alerts.add((dev, st["deadline"], st["timeout"], st["email"]))
            st["deadline"] = None
        if kind == "reg":
            state[dev] = {"timeout": timeout, "email": email, "deadline": ts + dt.timedelta(seconds=timeout)}
        elif st is None:
            continue
        elif kind == "hb":
            st["deadline"] = ts + dt.timedelta(seconds=st["timeout"])
        else:
            st["deadline"] = None
    for dev, st in state.items():
        if st.get("deadline") is not None and st["deadline"] <= as_of:
            alerts.add((dev, st["deadline"], st["timeout"], st["email"]))
    return alerts


def test_heartbeat_alerts_match_replay(spark):
    rows = _monitor_rows()
    log = E.distinct_events(_log(spark, rows))
    as_of = E.default_as_of(log)
    as_of_value = as_of.first()["as_of"].replace(tzinfo=dt.timezone.utc)
    got = E.heartbeat_alerts(E.monitor_events(log), as_of).collect()
    want = _replay_heartbeats(rows, as_of_value)
    assert {(r.device_id, r.alert_time, r.timeout_seconds, r.alert_email) for r in got} == naive(want)
    assert want


def test_monitor_status_rules(spark):
    rows = [
        {"event_id": 1, "ts": T0, "route": "/monitors", "status": 201, "body": '{"id": "x", "timeout": 60, "alert_email": "a@example.test"}'},
        {"event_id": 2, "ts": T0 + dt.timedelta(seconds=30), "route": "/monitors/x/heartbeat", "status": 200},
        {"event_id": 3, "ts": T0, "route": "/monitors", "status": 201, "body": '{"id": "y", "timeout": 10, "alert_email": "b@example.test"}'},
        {"event_id": 4, "ts": T0 + dt.timedelta(seconds=5), "route": "/monitors/y/pause", "status": 200},
        {"event_id": 5, "ts": T0, "route": "/monitors", "status": 201, "body": '{"id": "z", "timeout": 10, "alert_email": "c@example.test"}'},
        {"event_id": 6, "ts": T0 + dt.timedelta(seconds=50), "route": "/monitors/ghost/heartbeat", "status": 200},
    ]
    for r in rows:
        r.update({"received_at": r["ts"], "service": "pulse-monitor", "instance": "p", "method": "POST"})
    log = _log(spark, rows)
    as_of = spark.range(1).select(F.lit(T0 + dt.timedelta(seconds=60)).alias("as_of"))
    got = {r.device_id: r for r in E.monitor_status(E.monitor_events(log), as_of).collect()}
    assert set(got) == {"x", "y", "z"}
    assert got["x"].status == "up" and got["x"].deadline == T0.replace(tzinfo=None) + dt.timedelta(seconds=90)
    assert got["y"].status == "paused" and got["y"].deadline is None
    assert got["z"].status == "down"
