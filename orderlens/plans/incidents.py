"""Service incidents: alerts that belong together, and what failed meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.intervals import count_within, merge_intervals
from orderlens.plans.events import alert_feed, distinct_events, is_5xx, is_error_line, is_health_check
from orderlens.session import new_output_dir
from orderlens.sources.tables import Tables

COUNTS = ["failed_requests", "error_log_lines"]


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """One row per incident: alerts of a service that overlap or touch, whatever their kind."""
    grouped = merge_intervals(alerts, ["service"], "starts_at", "ends_at", "incident_start").groupBy("service", "incident_start")
    return grouped.agg(
        F.max("ends_at").alias("incident_end"),
        F.when(F.bool_or(F.col("severity") == "critical"), "critical").otherwise("warning").alias("severity"),
        F.count("*").alias("alerts"),
    )


def service_incidents(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Incidents with the customer requests that failed and the errors logged from start to end.

    ``events`` are distinct: service, ts, failed (a request other than a health check got a
    5xx answer) and logged (its log line is an error).
    """
    troubles = events.where(F.col("failed") | F.col("logged")).select(
        "service", "ts", F.col("failed").cast("long").alias("failed_requests"), F.col("logged").cast("long").alias("error_log_lines")
    )
    incidents = count_within(merge_alerts(alerts), troubles, ["service"], "incident_start", "incident_end", "ts", COUNTS)
    return incidents.select("service", "incident_start", "incident_end", "severity", "alerts", *COUNTS)


def service_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the log once: the few columns that alerts and counts need are saved in between."""
    events = distinct_events(Tables(spark, data_dir)("api_requests")).select(
        "event_id", "ts", "service", "instance", "method", "route", "status",
        (is_5xx() & ~is_health_check()).alias("failed"), is_error_line().alias("logged"),
    )
    path = new_output_dir(spark, "incident_events")
    events.write.parquet(path)
    saved = spark.read.schema(events.schema).parquet(path)
    return service_incidents(alert_feed(saved), saved)
