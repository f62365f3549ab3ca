"""Orders whose payments do not add up to their items plus freight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import orders as O
from orderlens.sources.tables import MONEY, Tables

SUM = "decimal(28,2)"


def order_payment_reconciliation(tables: Tables) -> DataFrame:
    """Orders with an amount due that differs from the amount paid, and why.

    Lines and payments are each added up per order before they meet, so they never multiply
    each other. Orders with only one of both count as differing.
    """
    lines = O.distinct_lines(tables("order_lines", ["order_id", "order_item_id", "price", "freight_value"]))
    due = lines.groupBy("order_id").agg(
        F.sum(F.col("price") + F.coalesce("freight_value", F.lit(0).cast(MONEY))).cast(SUM).alias("due"),
        F.bool_or(F.col("freight_value").isNull()).alias("no_freight"),
    )
    paid = tables("order_payments", ["order_id", "payment_value"]).groupBy("order_id").agg(F.sum("payment_value").cast(SUM).alias("paid"))
    zero = F.lit(0).cast(SUM)
    issue = (
        F.when(F.col("due").isNull(), "no lines")
        .when(F.col("paid").isNull(), "no payment")
        .when(F.col("no_freight"), "freight missing")
        .when(F.col("paid") < F.col("due"), "underpaid")
        .otherwise("overpaid")
    )
    return due.join(paid, "order_id", "full").where(~F.col("due").eqNullSafe(F.col("paid"))).select(
        "order_id", "due", "paid", (F.coalesce("paid", zero) - F.coalesce("due", zero)).cast(SUM).alias("difference"), issue.alias("issue")
    )


def order_payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_payment_reconciliation(Tables(spark, data_dir))
