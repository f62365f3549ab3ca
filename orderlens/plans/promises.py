"""Promised lead times that earlier deliveries would have kept, checked on later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.regions import OTHER_REGION
from orderlens.plans import orders as O
from orderlens.plans.risk import risk_features
from orderlens.sources.tables import Tables

GROUP = ["customer_state", "crosses_state"]


def promise_recalibration(orders: DataFrame, target: float = 0.95) -> DataFrame:
    """Per state and crossing: the fewest days that ``target`` of the train orders needed.

    ``orders`` are counted per group and day first. All that follows runs on these counts,
    so the quantile is exact and no group of orders is ever sorted.
    """
    train, test = F.col("split") == "train", F.col("split") == "test"
    days = orders.groupBy(*GROUP, F.greatest("actual_lead_days", F.lit(0)).alias("days")).agg(
        F.count_if(train).alias("train"), F.count_if(test).alias("test"),
        F.sum(F.when(test, F.col("promised_lead_days"))).alias("promised"), F.count_if(test & F.col("is_late")).alias("late"),
    )
    group = Window.partitionBy(*GROUP)
    done = F.sum("train").over(group.orderBy("days")) / F.sum("train").over(group)
    kept = days.withColumn("done", F.when(F.sum("train").over(group) > 0, done))
    chosen = kept.withColumn("recommended", F.min(F.when(F.col("done") >= target, F.col("days"))).over(group))
    missed = F.sum(F.when(F.col("days") > F.col("recommended"), F.col("test")).otherwise(0))
    share = lambda part: F.try_divide(part, F.sum("test")).cast("double")
    return chosen.groupBy(*GROUP).agg(
        F.sum("train").alias("train_orders"), F.sum("test").alias("test_orders"),
        F.first("recommended").cast("int").alias("recommended_lead_days"),
        share(F.sum("promised")).alias("avg_promised_lead_days"), share(F.sum("late")).alias("promised_late_rate"),
        F.when(F.first("recommended").isNotNull(), share(missed)).alias("recommended_late_rate"),
    )


def promise_recalibration_job(spark: SparkSession, data_dir: str, target: float = 0.95) -> DataFrame:
    tables = Tables(spark, data_dir)
    facts = risk_features(tables, extra=("customer_state", "actual_lead_days")).where(F.col("region") != OTHER_REGION)
    lines = O.primary_lines(O.distinct_lines(tables("order_lines", O.LINE_COLS)))
    orders = facts.join(lines.select("order_id", "seller_id"), "order_id").join(tables("sellers", ["seller_id", "seller_state"]), "seller_id")
    return promise_recalibration(orders.withColumn("crosses_state", F.col("seller_state") != F.col("customer_state")), target)
