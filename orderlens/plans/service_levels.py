"""How sellers, support and services perform: deliveries, answers, freight and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import delivery as D
from orderlens.functions.regions import region_of
from orderlens.operators.topk import first_per_group
from orderlens.plans import orders as O
from orderlens.plans.events import distinct_events
from orderlens.sources.tables import Tables

OTHER = "Other"


def seller_performance(tables: Tables) -> DataFrame:
    """Delivered orders, late rate and mean review per seller of an order's dearest line."""
    lines = O.distinct_lines(tables("order_lines", ["order_id", "order_item_id", "product_id", "seller_id", "price"]))
    order = [-F.col("price"), F.col("order_item_id"), F.col("product_id"), F.col("seller_id")]
    seller = first_per_group(lines, ["order_id"], order, ["seller_id"])
    delivered = O.distinct_orders(tables("purchases", O.ORDER_COLS)).where(D.is_delivered())
    reviews = O.collapse_reviews(tables("order_reviews")).select("order_id", "review_score")
    return (
        delivered.join(seller, "order_id")
        .join(reviews, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("delivered_orders"),
            D.rate(D.days_difference() < 0).alias("late_rate"),
            F.avg("review_score").alias("avg_review_score"),
        )
    )


def order_regions(tables: Tables) -> DataFrame:
    """Each order's customer region; 'Other' when buyer or state is unknown."""
    purchases = O.distinct_orders(tables("purchases", ["order_id", "customer_id"]))
    buyers = tables("buyers", ["customer_id", "customer_state"])
    return purchases.join(buyers, "customer_id", "left").select("order_id", region_of("customer_state", OTHER).alias("region"))


def review_response_time(tables: Tables) -> DataFrame:
    """Days until a review is answered, per score and customer region."""
    reviews = tables("order_reviews").distinct().join(order_regions(tables), "order_id", "left")
    days = F.datediff("review_answer_timestamp", "review_creation_date")
    return reviews.groupBy("review_score", F.coalesce("region", F.lit(OTHER)).alias("region")).agg(
        F.count("*").alias("reviews"),
        F.count("review_answer_timestamp").alias("answered"),
        F.avg(days).alias("avg_response_days"),
        F.median(days).alias("median_response_days"),
    )


def category_freight_share(tables: Tables) -> DataFrame:
    """Freight as a share of item value, per product category and customer region."""
    lines = O.enriched_lines(tables).join(order_regions(tables), "order_id", "left")
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
    sums = lines.groupBy("category_english", F.coalesce("region", F.lit(OTHER)).alias("region")).agg(
        money("price").alias("item_value"), money("freight_value").alias("freight_value")
    )
    share = F.when(F.col("item_value") != 0, F.col("freight_value").cast("double") / F.col("item_value").cast("double"))
    return sums.withColumn("freight_share", share)


def endpoint_latency(events: DataFrame) -> DataFrame:
    """Requests, timeouts and latency percentiles per endpoint, with ids in routes masked."""
    endpoint = F.regexp_replace("route", r"(?s)^(/orders/|/track/).+$", "$1{id}")
    endpoint = F.regexp_replace(endpoint, r"(?s)^/monitors/.+/(heartbeat|pause)$", "/monitors/{id}/$1")
    level = lambda p: F.expr(f"percentile_disc({p / 100}) within group (order by latency_ms)").cast("int").alias(f"p{p}_ms")
    return events.groupBy("service", "method", endpoint.alias("endpoint")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("latency_ms").isNull()).alias("timeouts"), level(50), level(95), level(99)
    )


def seller_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_performance(Tables(spark, data_dir))


def review_response_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_response_time(Tables(spark, data_dir))


def category_freight_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_freight_share(Tables(spark, data_dir))


def endpoint_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoint_latency(distinct_events(Tables(spark, data_dir)("api_requests")))
