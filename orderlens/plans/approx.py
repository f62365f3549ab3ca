"""Approximate aggregates for large scans: HyperLogLog distinct counts and
quantile sketches whose memory does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import delivery as D
from orderlens.functions.regions import region_of
from orderlens.plans import orders as O
from orderlens.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch (1% keeps months within 5%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_customers(tables: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    orders = O.distinct_orders(tables("purchases", ["order_id", "customer_id", D.PURCHASE]))
    buyers = tables("buyers", ["customer_id", "customer_unique_id"])
    return (
        orders.join(buyers, "customer_id", "left")
        .groupBy(F.date_format(D.PURCHASE, "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("customers_estimate"),
        )
    )


def approx_state_centers(geo: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    return (
        geo.where(F.col("geolocation_lat").between(-34, 6) & F.col("geolocation_lng").between(-74, -32))
        .groupBy(F.col("geolocation_state").alias("customer_state"))
        .agg(
            F.percentile_approx("geolocation_lat", 0.5, accuracy).alias("lat"),
            F.percentile_approx("geolocation_lng", 0.5, accuracy).alias("lng"),
        )
    )


def approx_delay_quantiles(master: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("days_difference", [0.1, 0.5, 0.9], accuracy)
    agg = (
        O.delivered_orders(master)
        .where(F.col("region").isNotNull())
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), q.alias("q"))
    )
    return agg.select(
        "customer_state",
        "delivered_orders",
        F.col("q")[0].cast("double").alias("p10_days"),
        F.col("q")[1].cast("double").alias("p50_days"),
        F.col("q")[2].cast("double").alias("p90_days"),
    )


def approx_monthly_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_monthly_customers(Tables(spark, data_dir))


def approx_state_centers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_state_centers(Tables(spark, data_dir)("geo_points"))


def approx_delay_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    buyers = tables("buyers", ["customer_id", "customer_state"])
    facts = O.order_facts(tables("purchases", O.ORDER_COLS), None, buyers, delivered_only=True)
    master = facts.withColumn("region", region_of("customer_state"))
    return approx_delay_quantiles(master)
