"""The six audit summaries as headed CSV files, and reading them back.

They are the hand-off from the audit batch to dashboards; each is small (one
row per status, state, region, delay bin or category).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.paths import try_read

# Declared schema of each saved summary, in column order.
SUMMARY_SCHEMAS = {
    "delivery_status_summary": "delivery_status string, orders bigint, share_of_all_orders double",
    "state_performance": "customer_state string, region string, delivered_orders bigint, late_orders bigint, "
    "super_late_orders bigint, avg_days_difference double, median_days_difference double, avg_review_score double, "
    "avg_actual_lead_days double, avg_promised_lead_days double, late_rate double, super_late_rate double",
    "region_performance": "region string, delivered_orders bigint, late_rate double, super_late_rate double, "
    "avg_days_difference double, avg_actual_lead_days double, avg_promised_lead_days double, avg_review_score double",
    "review_by_delay_bin": "delay_bin string, bin_order int, orders bigint, avg_review_score double",
    "review_by_status": "delivery_status string, status_order int, orders bigint, avg_review_score double",
    "category_performance": "category_english string, delivered_orders bigint, late_rate double, "
    "super_late_rate double, avg_review_score double, avg_days_difference double",
}


class MissingSummariesError(FileNotFoundError):
    """Raised once, naming every summary that is missing."""


def write_summaries(tables: dict[str, DataFrame], out_dir: str) -> None:
    for name, df in tables.items():
        df.coalesce(1).write.mode("errorifexists").option("header", True).csv(os.path.join(out_dir, name))


def load_summaries(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    found = {}
    for name, ddl in SUMMARY_SCHEMAS.items():
        df = spark.read.option("header", True).schema(ddl).csv(os.path.join(out_dir, name)) if try_read(
            spark, "csv", os.path.join(out_dir, name)
        ) is not None else None
        found[name] = df
    missing = [n for n, df in found.items() if df is None]
    if missing:
        raise MissingSummariesError(f"audit summaries missing in {out_dir}: {', '.join(missing)}")
    return found
