"""Service request log jobs: request counters, payload validation, error-rate,
outage and missing-sample alerts, uptime, error logs, payment idempotency,
device heartbeat monitoring and shipment tracking updates.

All jobs read ``api_requests``; rows sharing an event_id are exact copies and
count once. Event time is ``ts``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import json_fields as J
from orderlens.operators.dedupe import distinct_by_key
from orderlens.operators.sequence import ordered_context
from orderlens.session import new_output_dir
from orderlens.sources.tables import Tables

HEALTH_ROUTE = "/health"
#: An outage or a gap between samples counts from more than this.
DOWN_SECONDS = 60
GAP_SECONDS = 120
CONFLICT_RESPONSE = "Idempotency key already used for a different request body."

# Required fields of the validated routes, in checking order.
REQUIRED_FIELDS = {"/orders": ["item", "quantity"], "/notify": ["recipient", "message"]}


def distinct_events(requests: DataFrame) -> DataFrame:
    return distinct_by_key(requests, ["event_id"])


def is_5xx() -> Column:
    return F.coalesce(F.col("status").between(500, 599), F.lit(False))


def is_health_check() -> Column:
    return (F.col("method") == "GET") & (F.col("route") == HEALTH_ROUTE)


def is_payment() -> Column:
    """A payment request that names an idempotency key."""
    return (F.col("method") == "POST") & (F.col("route") == "/process-payment") & F.col("idempotency_key").isNotNull()


def is_monitor_event() -> Column:
    """A request that the device monitor took in."""
    return (F.col("service") == "pulse-monitor") & F.col("status").isNotNull() & (F.col("status") < 500)


# ---------------------------------------------------------------- counters and validation
def request_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("service", "method", "route", "status").agg(F.count(F.lit(1)).alias("requests"))


def payload_validation(events: DataFrame) -> DataFrame:
    posts = events.where((F.col("method") == "POST") & F.col("route").isin(list(REQUIRED_FIELDS)))
    v = J.parse(F.col("body"))
    reason = F.when(~J.is_object(v), F.lit("invalid_json"))
    for route, fields in REQUIRED_FIELDS.items():
        for name in fields:
            reason = reason.when((F.col("route") == route) & J.field_fails(v, name), F.lit(f"missing:{name}"))
    return posts.select("event_id", "service", "route", reason.alias("reason")).select(
        "event_id", "service", "route", F.col("reason").isNull().alias("accepted"), "reason"
    )


# ---------------------------------------------------------------- rates and alerts
def request_rates(events: DataFrame, window_seconds: int = 60) -> DataFrame:
    w = F.window("ts", f"{window_seconds} seconds")
    return (
        events.groupBy("service", w.alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_5xx()).alias("errors"))
        .select(
            "service",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "requests",
            (F.col("requests") / F.lit(float(window_seconds))).alias("requests_per_second"),
            "errors",
            (F.col("errors") / F.col("requests")).alias("error_share"),
        )
    )


def error_rate_alerts(events: DataFrame, size_seconds: int = 300, slide_seconds: int = 60, threshold: float = 0.05) -> DataFrame:
    w = F.window("ts", f"{size_seconds} seconds", f"{slide_seconds} seconds")
    return (
        events.groupBy("service", w.alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_5xx()).alias("errors"))
        .withColumn("error_share", F.col("errors") / F.col("requests"))
        .where(F.col("error_share") > threshold)
        .select(
            "service",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "requests",
            "errors",
            "error_share",
            F.lit("warning").alias("severity"),
        )
    )


def health_checks(events: DataFrame) -> DataFrame:
    return events.where(is_health_check()).select(
        "service", "instance", "ts", "event_id", "status"
    )


def service_down_alerts(events: DataFrame, duration_seconds: int = DOWN_SECONDS) -> DataFrame:
    """Runs of consecutive failed checks per instance lasting longer than ``duration``.

    A failed check belongs to the run that follows the last healthy check
    before it, so each run is keyed by that check (carried forward in order).
    """
    checks = health_checks(events).withColumn("failed", F.coalesce(F.col("status") != 200, F.lit(True)))
    ctx = ordered_context(
        checks,
        ["service", "instance"],
        "ts",
        "event_id",
        carry={"last_ok": F.when(~F.col("failed"), F.struct("ts", "event_id"))},
    )
    runs = (
        ctx.where(F.col("failed"))
        .groupBy("service", "instance", "last_ok")
        .agg(F.min("ts").alias("down_start"), F.max("ts").alias("down_end"), F.count(F.lit(1)).alias("failed_checks"))
    )
    span = F.unix_micros("down_end") - F.unix_micros("down_start")
    return runs.where(span > F.lit(duration_seconds * 1_000_000)).select(
        "service", "instance", "down_start", "down_end", "failed_checks", F.lit("critical").alias("severity")
    )


def scrape_gap_alerts(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    checks = health_checks(events)
    ctx = ordered_context(checks, ["service", "instance"], "ts", "event_id", neighbour=F.struct(F.col("ts").alias("ts")))
    micros = F.unix_micros(F.col("next.ts")) - F.unix_micros(F.col("ts"))
    return ctx.where(F.col("next").isNotNull() & (micros > F.lit(gap_seconds * 1_000_000))).select(
        "service",
        "instance",
        F.col("ts").alias("gap_start"),
        F.col("next.ts").alias("gap_end"),
        (micros / F.lit(1e6)).alias("gap_seconds"),
        F.lit("warning").alias("severity"),
    )


FEED_COLS = ["alert_name", "service", "instance", "starts_at", "ends_at", "severity"]


def rate_feed(alerts: DataFrame) -> DataFrame:
    """Error-rate alerts in the columns of the common feed. They concern no single instance."""
    return alerts.select(
        F.lit("HighErrorRate").alias("alert_name"), "service", F.lit(None).cast("string").alias("instance"),
        F.col("window_start").alias("starts_at"), F.col("window_end").alias("ends_at"), "severity",
    )


def alert_feed(events: DataFrame) -> DataFrame:
    """High error rates, outages and missing samples in one table."""
    down = service_down_alerts(events).withColumns({"alert_name": F.lit("ServiceDown"), "starts_at": F.col("down_start"), "ends_at": F.col("down_end")})
    gaps = scrape_gap_alerts(events).withColumns({"alert_name": F.lit("ScrapeGap"), "starts_at": F.col("gap_start"), "ends_at": F.col("gap_end")})
    return rate_feed(error_rate_alerts(events)).unionByName(down.select(*FEED_COLS)).unionByName(gaps.select(*FEED_COLS))


def service_uptime(events: DataFrame, window_seconds: int = 86400) -> DataFrame:
    w = F.window("ts", f"{window_seconds} seconds")
    return (
        health_checks(events)
        .groupBy("service", "instance", w.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.avg(F.coalesce(F.col("status") == 200, F.lit(False)).cast("int")).alias("healthy_share"),
            F.max(F.struct("ts", "event_id", "status")).alias("latest"),
        )
        .select(
            "service",
            "instance",
            F.col("w.start").alias("window_start"),
            "checks",
            "healthy_share",
            F.col("latest.ts").alias("latest_ts"),
            F.col("latest.status").alias("latest_status"),
        )
    )


def is_error_line() -> Column:
    """The log line is a JSON object of level error, in any letter case."""
    v = J.parse(F.col("log_line"))
    level = J.as_string(J.field(v, "level"))
    return J.is_object(v) & F.coalesce(F.lower(F.trim(level)) == "error", F.lit(False))


def error_logs(events: DataFrame, service: str | None = None) -> DataFrame:
    v = J.parse(F.col("log_line"))
    text = lambda name: J.as_string(J.field(v, name)).alias(name)
    out = events.where(is_error_line()).select("event_id", "ts", text("service"), text("level"), text("msg"))
    return out if service is None else out.where(F.col("service") == service)


# ---------------------------------------------------------------- payment idempotency
def payment_requests(events: DataFrame) -> DataFrame:
    return events.where(is_payment()).select("event_id", "ts", "idempotency_key", "body")


def charge_response(body: Column) -> tuple[Column, Column, Column]:
    """(amount, currency, 'Charged <amount> <currency>') from a payment body."""
    v = J.parse(body)
    ok = J.is_object(v)
    amount = F.when(ok, F.try_variant_get(J.field(v, "amount"), "$", "decimal(18,2)"))
    currency = F.when(ok, F.try_variant_get(J.field(v, "currency"), "$", "string"))
    response = F.concat(F.lit("Charged "), J.plain_number(amount.cast("string")), F.lit(" "), currency)
    return amount, currency, response


def first_payment_per_key(payments: DataFrame) -> DataFrame:
    """The first request per key by (ts, event_id): a map-side-combinable min, no window."""
    first = payments.groupBy("idempotency_key").agg(F.min(F.struct("ts", "event_id", "body")).alias("f"))
    return first.select("idempotency_key", F.col("f.event_id").alias("event_id"), F.col("f.ts").alias("ts"), F.col("f.body").alias("body"))


def deduplicated_payments(events: DataFrame) -> DataFrame:
    first = first_payment_per_key(payment_requests(events))
    amount, currency, response = charge_response(F.col("body"))
    return first.select("idempotency_key", "event_id", "ts", amount.alias("amount"), currency.alias("currency"), response.alias("response"))


def with_outcome(requests: DataFrame) -> DataFrame:
    """Add outcome (processed, replayed or conflict) and response, given first_event_id and first_body."""
    _, _, response = charge_response(F.col("first_body"))
    outcome = (
        F.when(F.col("event_id") == F.col("first_event_id"), F.lit("processed"))
        .when(J.canonical_body(F.col("body")) == J.canonical_body(F.col("first_body")), F.lit("replayed"))
        .otherwise(F.lit("conflict"))
    )
    answer = F.when(F.col("outcome") == "conflict", F.lit(CONFLICT_RESPONSE)).otherwise(response)
    return requests.withColumn("outcome", outcome).withColumn("response", answer)


def classify_payments(payments: DataFrame, first: DataFrame) -> DataFrame:
    """processed / replayed / conflict for each request against its key's first request."""
    f = first.select("idempotency_key", F.col("event_id").alias("first_event_id"), F.col("body").alias("first_body"))
    classified = with_outcome(payments.join(f, "idempotency_key", "inner"))
    return classified.select("event_id", "idempotency_key", "ts", "outcome", "response", "first_event_id")


def payment_retry_classes(events: DataFrame) -> DataFrame:
    payments = payment_requests(events)
    return classify_payments(payments, first_payment_per_key(payments))


# ---------------------------------------------------------------- device heartbeats
REGISTER, HEARTBEAT, PAUSE = "register", "heartbeat", "pause"


HEARTBEAT_ROUTE = r"^/monitors/([^/]+)/heartbeat$"
PAUSE_ROUTE = r"^/monitors/([^/]+)/pause$"


def registration() -> tuple[Column, Column, Column]:
    """Device id, timeout and e-mail address from the body of a registration."""
    v = J.parse(F.col("body"))
    return J.as_string(J.field(v, "id")), F.try_variant_get(J.field(v, "timeout"), "$", "int"), J.as_string(J.field(v, "alert_email"))


def monitor_kind() -> Column:
    device, timeout, _ = registration()
    return (
        F.when((F.col("route") == "/monitors") & device.isNotNull() & timeout.isNotNull(), F.lit(REGISTER))
        .when(F.col("route").rlike(HEARTBEAT_ROUTE), F.lit(HEARTBEAT))
        .when(F.col("route").rlike(PAUSE_ROUTE), F.lit(PAUSE))
    )


def is_monitor_call() -> Column:
    """A registration, heartbeat or pause that succeeded."""
    return is_monitor_event() & (F.col("method") == "POST") & monitor_kind().isNotNull()


def monitor_fields(calls: DataFrame, *times: str) -> DataFrame:
    """kind, device_id, timeout_seconds and alert_email of monitor calls, beside event_id and ``times``."""
    device, timeout, email = registration()
    registers = F.col("route") == "/monitors"
    named = F.coalesce(*(F.nullif(F.regexp_extract("route", r, 1), F.lit("")) for r in (HEARTBEAT_ROUTE, PAUSE_ROUTE)))
    return calls.select(
        "event_id",
        *times,
        monitor_kind().alias("kind"),
        F.when(registers, device).otherwise(named).alias("device_id"),
        F.when(registers, timeout).alias("timeout_seconds"),
        F.when(registers, email).alias("alert_email"),
    )


def monitor_events(events: DataFrame) -> DataFrame:
    return monitor_fields(events.where(is_monitor_call()), "ts")


def default_as_of(events: DataFrame) -> DataFrame:
    """One row: the latest ts of the monitor service's successful events."""
    return events.where(is_monitor_event()).agg(F.max("ts").alias("as_of"))


def _as_of_frame(spark: SparkSession, events: DataFrame, as_of: str | None) -> DataFrame:
    if as_of is None:
        return default_as_of(events)
    return spark.range(1).select(F.lit(as_of).cast("timestamp").alias("as_of"))


def heartbeat_deadlines(monitor: DataFrame) -> DataFrame:
    """Each deadline set by a registration or registered heartbeat, with the next event's ts."""
    reg = F.when(F.col("kind") == REGISTER, F.struct("timeout_seconds", "alert_email"))
    ctx = ordered_context(
        monitor, ["device_id"], "ts", "event_id", carry={"reg": reg}, neighbour=F.struct(F.col("ts").alias("ts"))
    )
    setting = ctx.where(F.col("reg").isNotNull() & F.col("kind").isin(REGISTER, HEARTBEAT))
    deadline = F.timestamp_micros(F.unix_micros("ts") + F.col("reg.timeout_seconds").cast("long") * 1_000_000)
    return setting.select(
        "device_id",
        deadline.alias("deadline"),
        F.col("next.ts").alias("next_ts"),
        F.col("reg.timeout_seconds").alias("timeout_seconds"),
        F.col("reg.alert_email").alias("alert_email"),
    )


def heartbeat_alerts(monitor: DataFrame, as_of: DataFrame) -> DataFrame:
    """A deadline fires unless the device's next event comes strictly before it."""
    d = heartbeat_deadlines(monitor).crossJoin(F.broadcast(as_of))
    fired = (F.col("deadline") <= F.col("as_of")) & (F.col("next_ts").isNull() | (F.col("next_ts") >= F.col("deadline")))
    return d.where(fired).select(
        "device_id", F.col("deadline").alias("alert_time"), F.col("timeout_seconds").cast("int"), "alert_email"
    )


def monitor_status(monitor: DataFrame, as_of: DataFrame) -> DataFrame:
    """Per registered device at ``as_of``: paused, down (deadline passed) or up.

    A registered device's last event is never before its first registration,
    so two per-device maxima (last event, last registration) suffice.
    """
    upto = monitor.crossJoin(F.broadcast(as_of)).where(F.col("ts") <= F.col("as_of"))
    per_device = upto.groupBy("device_id").agg(
        F.max(F.struct("ts", "event_id", "kind")).alias("last"),
        F.max(F.when(F.col("kind") == REGISTER, F.struct("ts", "event_id", "timeout_seconds"))).alias("reg"),
        F.first("as_of").alias("as_of"),
    )
    registered = per_device.where(F.col("reg").isNotNull())
    deadline = F.timestamp_micros(F.unix_micros("last.ts") + F.col("reg.timeout_seconds").cast("long") * 1_000_000)
    status = (
        F.when(F.col("last.kind") == PAUSE, F.lit("paused"))
        .when(F.col("_deadline") <= F.col("as_of"), F.lit("down"))
        .otherwise(F.lit("up"))
    )
    return (
        registered.withColumn("_deadline", deadline)
        .withColumn("status", status)
        .select(
            "device_id",
            "status",
            F.when(F.col("status") == "up", F.col("_deadline")).alias("deadline"),
            F.col("last.ts").alias("last_event_ts"),
        )
    )


# ---------------------------------------------------------------- shipment tracking
TRACKED_FIELDS = ["status", "location"]


def shipment_patches(events: DataFrame) -> DataFrame:
    """Successful partial updates with the fields they carry (an explicit null counts as present)."""
    v = J.parse(F.col("body"))
    patches = events.where(
        (F.col("method") == "PATCH") & F.col("route").startswith("/track/") & (F.col("status") == 200)
    ).select("event_id", "ts", F.substr(F.col("route"), F.lit(len("/track/") + 1)).alias("shipment_id"), v.alias("v"))
    patches = patches.where(J.is_object(F.col("v")))
    cols = []
    for name in TRACKED_FIELDS:
        fv = J.field(F.col("v"), name)
        cols.append(fv.isNotNull().alias(f"has_{name}"))
        cols.append(F.when(J.kind(fv) == "VOID", F.lit(None).cast("string")).otherwise(F.try_variant_get(fv, "$", "string")).alias(name))
    return patches.select("event_id", "ts", "shipment_id", *cols)


# ---------------------------------------------------------------- jobs
def _events(spark: SparkSession, data_dir: str, only: Column | None = None) -> DataFrame:
    """Distinct events. Copies are equal, so ``only`` filters them at the scan, before the shuffle."""
    requests = Tables(spark, data_dir)("api_requests")
    return distinct_events(requests if only is None else requests.where(only))


def request_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_counts(_events(spark, data_dir))


def payload_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_validation(_events(spark, data_dir, (F.col("method") == "POST") & F.col("route").isin(list(REQUIRED_FIELDS))))


def request_rates_job(spark: SparkSession, data_dir: str, window_seconds: int = 60) -> DataFrame:
    return request_rates(_events(spark, data_dir), window_seconds)


def error_rate_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_rate_alerts(_events(spark, data_dir))


def service_down_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_down_alerts(_events(spark, data_dir, is_health_check()))


def scrape_gap_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scrape_gap_alerts(_events(spark, data_dir, is_health_check()))


def service_uptime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_uptime(_events(spark, data_dir, is_health_check()))


def error_logs_job(spark: SparkSession, data_dir: str, service: str | None = None) -> DataFrame:
    return error_logs(_events(spark, data_dir, F.col("log_line").isNotNull()), service)


def deduplicated_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicated_payments(_events(spark, data_dir, is_payment()))


def payment_retry_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_retry_classes(_events(spark, data_dir, is_payment()))


def heartbeat_alerts_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    events = _events(spark, data_dir, is_monitor_event())
    return heartbeat_alerts(monitor_events(events), _as_of_frame(spark, events, as_of))


def monitor_status_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    events = _events(spark, data_dir, is_monitor_event())
    return monitor_status(monitor_events(events), _as_of_frame(spark, events, as_of))


def shipment_tracking_upsert_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge patches into a saved shipments table; see ``streaming.shipments`` for reruns."""
    from orderlens.streaming.shipments import upsert_shipments

    tables = Tables(spark, data_dir)
    state_dir = state_dir or new_output_dir(spark, "shipments")
    return upsert_shipments(spark, tables("shipments"), _events(spark, data_dir, F.col("method") == "PATCH"), os.path.join(state_dir, "state"))
