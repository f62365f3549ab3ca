"""Order-level building blocks shared by the audit, commerce and risk jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import delivery as D
from orderlens.functions.regions import OTHER_REGION, region_of
from orderlens.operators.dedupe import distinct_by_key
from orderlens.operators.topk import first_per_group
from orderlens.sources.tables import Tables

ORDER_COLS = ["order_id", "customer_id", "order_status", D.PURCHASE, D.CARRIER, D.ARRIVAL, D.PROMISED]
LINE_COLS = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]
UNKNOWN_CATEGORY = "unknown"


def distinct_orders(purchases: DataFrame) -> DataFrame:
    """One row per order_id (repeated purchase rows are exact copies)."""
    return distinct_by_key(purchases, ["order_id"])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id) (repeated lines are exact copies)."""
    return distinct_by_key(lines, ["order_id", "order_item_id"])


def collapse_reviews(reviews: DataFrame) -> DataFrame:
    """Per order: mean of non-null scores, distinct review rows and latest review date.

    Exact repeated rows count once; rows differing in any column are separate reviews.
    """
    return (
        reviews.distinct()
        .groupBy("order_id")
        .agg(
            F.avg("review_score").alias("review_score"),
            F.count(F.lit(1)).alias("review_rows"),
            F.max("review_creation_date").alias("last_review_date"),
        )
    )


def order_facts(
    purchases: DataFrame, reviews_by_order: DataFrame | None, buyers: DataFrame | None, delivered_only: bool = False
) -> DataFrame:
    """Distinct orders with delivery timing, optional per-order review and buyer.

    The review summary joins first: both sides are already hash-partitioned by
    order_id, so that join adds no shuffle of the order table. With
    ``delivered_only`` the delivered predicate is applied before deduplication
    (repeated rows are exact copies, so the result is the same) and reaches the
    Parquet scan as a pushed filter.
    """
    raw = purchases.select(*ORDER_COLS)
    if delivered_only:
        raw = raw.where(D.is_delivered())
    df = distinct_orders(raw)
    if reviews_by_order is not None:
        df = df.join(reviews_by_order, "order_id", "left")
    if buyers is not None:
        df = df.join(buyers, "customer_id", "left")
    delivered = D.is_delivered()
    dd = D.days_difference()
    return (
        df.withColumn("delivered", delivered)
        .withColumn("days_difference", dd)
        .withColumn("actual_lead_days", D.days_between(D.PURCHASE, D.ARRIVAL))
        .withColumn("promised_lead_days", D.days_between(D.PURCHASE, D.PROMISED))
        .withColumn("delivery_status", D.delivery_status(F.col("delivered"), F.col("days_difference")))
        .withColumn("is_late", F.col("delivered") & (F.col("days_difference") < 0))
    )


def audit_master(tables: Tables, delivered_only: bool = False, with_state: bool = True) -> DataFrame:
    """One audited row per order: buyer state, region, review, delay and status.

    ``delivered_only`` builds it for delivered orders alone (for reports that
    never look at the others), filtering at the scan. Without ``with_state`` the state and
    region columns are absent, which saves the join with buyers.
    """
    reviews = collapse_reviews(tables("order_reviews"))
    buyers = tables("buyers", ["customer_id", "customer_state"]) if with_state else None
    facts = order_facts(tables("purchases", ORDER_COLS), reviews.drop("last_review_date"), buyers, delivered_only)
    return facts.select(
        "order_id",
        "customer_id",
        *(["customer_state", region_of("customer_state").alias("region")] if with_state else []),
        "review_score",
        F.coalesce(F.col("review_rows"), F.lit(0)).cast("bigint").alias("review_rows"),
        "days_difference",
        "delivery_status",
        F.col("is_late").cast("boolean").alias("is_late"),
        "actual_lead_days",
        "promised_lead_days",
        F.col(D.PURCHASE).alias("purchase_ts"),
    )


def delivered_orders(master: DataFrame) -> DataFrame:
    return master.where(F.col("delivery_status") != D.NOT_DELIVERED)


def category_lookup(tables: Tables) -> DataFrame:
    """product_id -> English category; 'unknown' when the slug or translation is missing.

    Spark broadcasts the small translation table by itself.
    """
    products = tables("catalog_products", ["product_id", "product_category_name"])
    names = tables("category_names")
    return products.join(names, "product_category_name", "left").select(
        "product_id", F.col("product_category_name_english").alias("category_english")
    )


def with_category(tables: Tables, lines: DataFrame) -> DataFrame:
    """Order lines with their English category ('unknown' when missing)."""
    category = F.coalesce(F.col("category_english"), F.lit(UNKNOWN_CATEGORY)).alias("category_english")
    return lines.join(category_lookup(tables), "product_id", "left").select(*lines.columns, category)


def enriched_lines(tables: Tables) -> DataFrame:
    """Distinct order lines with their English category."""
    return with_category(tables, distinct_lines(tables("order_lines", LINE_COLS)))


def primary_lines(lines: DataFrame) -> DataFrame:
    """Each order's highest-priced line; ties by lowest order_item_id, product_id, seller_id."""
    return first_per_group(
        lines,
        ["order_id"],
        [-F.col("price"), F.col("order_item_id"), F.col("product_id"), F.col("seller_id")],
        ["order_item_id", "product_id", "seller_id", "price", "freight_value"],
    )


def primary_items(tables: Tables) -> DataFrame:
    """Each order's primary line with its category. Only chosen lines look up their product."""
    return with_category(tables, primary_lines(distinct_lines(tables("order_lines", LINE_COLS))))


def order_value(lines: DataFrame) -> DataFrame:
    """Sum of item price per order over distinct lines; freight excluded."""
    return lines.groupBy("order_id").agg(F.sum("price").alias("order_value"))


def commerce_frame(tables: Tables) -> DataFrame:
    """One row per order for dashboards: period, region, value, lateness, review, category."""
    reviews = collapse_reviews(tables("order_reviews")).select("order_id", "review_score")
    buyers = tables("buyers", ["customer_id", "customer_unique_id", "customer_state"])
    value = order_value(distinct_lines(tables("order_lines", LINE_COLS)))
    primary = primary_items(tables).select("order_id", F.col("category_english").alias("category"))
    facts = order_facts(tables("purchases", ORDER_COLS), reviews, None)
    facts = facts.join(value, "order_id", "left").join(primary, "order_id", "left").join(buyers, "customer_id", "left")
    return facts.select(
        "order_id",
        F.date_format(D.PURCHASE, "yyyy-MM").alias("month"),
        F.year(D.PURCHASE).alias("year"),
        region_of("customer_state", OTHER_REGION).alias("region"),
        "customer_state",
        "customer_unique_id",
        F.coalesce(F.col("order_value"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("price"),
        F.when(F.col("delivered"), F.col("days_difference") < 0).alias("is_late"),
        F.when(F.col("delivered"), F.col("actual_lead_days")).alias("actual_days"),
        "review_score",
        "category",
    )
