"""Commerce figures: revenue, orders, customers, reviews and delivery speed,
from the raw tables or from the saved order-level commerce frame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import delivery as D
from orderlens.operators.topk import top_k
from orderlens.plans import orders as O
from orderlens.session import new_output_dir
from orderlens.sources.saved import FRAME_COLUMNS, SavedCommerce, load_saved_commerce, save_commerce
from orderlens.sources.paths import try_read
from orderlens.sources.tables import Tables


def valid_payments(payments: DataFrame) -> DataFrame:
    """Payment records with a defined type (neither 'not_defined' nor null)."""
    return payments.where(F.col("payment_type").isNotNull() & (F.col("payment_type") != "not_defined"))


def commerce_kpis(tables: Tables) -> DataFrame:
    """Headline figures from the raw tables; each is one aggregate at its own grain."""
    lines = O.distinct_lines(tables("order_lines", ["order_id", "order_item_id", "price"]))
    line_kpis = lines.agg(F.sum("price").alias("revenue"), F.count_distinct("order_id").alias("_line_orders"))
    facts = O.order_facts(tables("purchases", O.ORDER_COLS), None, None)
    order_kpis = facts.agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.when(F.col("delivered"), F.col("actual_lead_days"))).alias("avg_delivery_days"),
        D.rate(F.when(F.col("delivered"), F.col("days_difference") < 0)).alias("late_rate"),
    )
    customers = tables("buyers", ["customer_unique_id"]).agg(F.count_distinct("customer_unique_id").alias("customers"))
    reviews = tables("order_reviews").distinct().agg(F.avg("review_score").alias("avg_review"))
    one = line_kpis.crossJoin(order_kpis).crossJoin(customers).crossJoin(reviews)
    return one.select(
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        "orders",
        "customers",
        F.try_divide(F.col("revenue").cast("double"), F.col("_line_orders")).alias("avg_order_value"),
        "avg_review",
        "avg_delivery_days",
        "late_rate",
    )


def frame_kpis(frame: DataFrame) -> DataFrame:
    """The same figures over the order frame: every order counts, 0 value when no items.

    Orders are summed up per person first, so one pass also gives the repeat rate.
    """
    totals = {"price": "revenue", "review_score": "reviews", "actual_days": "days"}
    people = frame.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.sum(c).alias(name) for c, name in totals.items()),
        *(F.count(c).alias(f"{name}_n") for c, name in totals.items()),
        F.count_if(F.col("is_late")).alias("late"),
        F.count("is_late").alias("late_n"),
    )
    known = F.col("customer_unique_id").isNotNull()
    mean = lambda name: F.try_divide(F.sum(name), F.sum(f"{name}_n")).cast("double")
    one = people.agg(
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("orders"),
        F.count_if(known).alias("customers"),
        mean("reviews").alias("avg_review"),
        mean("days").alias("avg_delivery_days"),
        mean("late").alias("late_rate"),
        D.rate(F.when(known, F.col("n") > 1)).alias("repeat_rate"),
    )
    return one.select(
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        "orders",
        "customers",
        F.try_divide(F.col("revenue").cast("double"), F.col("_line_orders")).alias("avg_order_value"),
        "avg_review",
        "avg_delivery_days",
        "late_rate",
    )


def frame_kpis(frame: DataFrame) -> DataFrame:
    """The same figures over the order frame: every order counts, 0 value when no items.

    Orders are summed up per person first, so one pass also gives the repeat rate.
    """
    per_customer = (
        frame.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count(F.lit(1)).alias("customers"), D.rate(F.col("n") > 1).alias("repeat_rate"))
    )
    totals = frame.agg(
        F.sum("price").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.avg("review_score").alias("avg_review"),
        F.avg("actual_days").alias("avg_delivery_days"),
        D.rate(F.col("is_late")).alias("late_rate"),
    )
    one = totals.crossJoin(per_customer)
    return one.select(
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        "orders",
        "customers",
        F.try_divide(F.col("revenue").cast("double"), F.col("orders")).alias("avg_order_value"),
        "avg_review",
        "avg_delivery_days",
        "late_rate",
        "repeat_rate",
    )


def repeat_customer_rate(buyers: DataFrame) -> DataFrame:
    return (
        buyers.groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("customer_unique_id").isNotNull())
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") > 1).alias("repeat_customers"))
        .withColumn("repeat_rate", F.try_divide(F.col("repeat_customers"), F.col("customers")).cast("double"))
    )


def _delivered_reviewed(tables: Tables) -> DataFrame:
    reviews = O.collapse_reviews(tables("order_reviews")).select("order_id", "review_score")
    facts = O.order_facts(tables("purchases", O.ORDER_COLS), reviews, None, delivered_only=True)
    return facts.where(F.col("review_score").isNotNull())


def weak_review_split(tables: Tables) -> DataFrame:
    df = _delivered_reviewed(tables)
    weak = F.col("review_score") <= 2
    late = F.col("days_difference") < 0
    agg = df.agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        F.count_if(weak).alias("weak_orders"),
        F.count_if(late).alias("late_reviewed"),
        F.count_if(late & weak).alias("_late_weak"),
        F.count_if(~late).alias("on_time_reviewed"),
        F.count_if(~late & weak).alias("_on_time_weak"),
    )

    def ratio(a: str, b: str):
        return F.try_divide(F.col(a), F.col(b)).cast("double")

    return agg.select(
        "reviewed_orders",
        "weak_orders",
        ratio("weak_orders", "reviewed_orders").alias("weak_rate"),
        "late_reviewed",
        ratio("_late_weak", "late_reviewed").alias("late_weak_rate"),
        "on_time_reviewed",
        ratio("_on_time_weak", "on_time_reviewed").alias("on_time_weak_rate"),
        ratio("_on_time_weak", "weak_orders").alias("weak_on_time_share"),
    )


def stage_breakdown(tables: Tables) -> DataFrame:
    facts = O.order_facts(tables("purchases", O.ORDER_COLS), None, None, delivered_only=True)
    staged = facts.where(F.col(D.CARRIER).isNotNull())
    is_late = (F.col("days_difference") < 0).alias("is_late")
    return staged.groupBy(is_late).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(D.days_between(D.PURCHASE, D.CARRIER)).alias("handling_days"),
        F.avg(D.days_between(D.CARRIER, D.ARRIVAL)).alias("transit_days"),
    ).select(
        "is_late",
        F.when(F.col("is_late"), F.lit("Late")).otherwise(F.lit("On time")).alias("group"),
        "orders",
        "handling_days",
        "transit_days",
    )


def monthly_commerce(tables: Tables, start: str = "2017-01", end: str = "2018-08") -> DataFrame:
    """Per purchase month in [start, end]: orders, item revenue, late rate, weak share.

    One grouped pass over orders (with their value and review pre-aggregated per
    order) replaces four separate monthly aggregates.
    """
    lines = O.distinct_lines(tables("order_lines", ["order_id", "order_item_id", "price"]))
    value = O.order_value(lines)
    reviews = O.collapse_reviews(tables("order_reviews")).select("order_id", "review_score")
    facts = O.order_facts(tables("purchases", O.ORDER_COLS), reviews, None).join(value, "order_id", "left")
    month = F.date_format(D.PURCHASE, "yyyy-MM")
    delivered = F.col("delivered")
    return (
        facts.withColumn("month", month)
        .where(F.col("month").between(start, end))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("order_value"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
            D.rate(F.when(delivered, F.col("days_difference") < 0)).alias("late_rate"),
            D.rate(F.when(delivered & F.col("review_score").isNotNull(), F.col("review_score") <= 2)).alias(
                "negative_share"
            ),
        )
    )


def review_score_distribution(reviews: DataFrame) -> DataFrame:
    return (
        reviews.distinct()
        .where(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def orders_by_state(tables: Tables) -> DataFrame:
    orders = O.distinct_orders(tables("purchases", ["order_id", "customer_id"]))
    buyers = tables("buyers", ["customer_id", "customer_state"])
    return (
        orders.join(buyers, "customer_id", "inner")
        .where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def payment_mix(payments: DataFrame) -> DataFrame:
    return valid_payments(payments).groupBy("payment_type").agg(F.count(F.lit(1)).alias("records"))


def top_categories(tables: Tables, k: int = 8) -> DataFrame:
    revenue = O.enriched_lines(tables).groupBy("category_english").agg(
        F.sum("price").cast("decimal(28,2)").alias("revenue")
    )
    ranked = top_k(revenue, k, [F.col("revenue").desc(), F.col("category_english").asc()])
    return ranked.select("rank", "category_english", "revenue")


# ---------------------------------------------------------------- the saved frame
def build_commerce_frame(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[str, DataFrame]:
    """Build the order frame, items with category and payments; save all three.

    Returns the folder and the frame read back from it, so later stages start
    from the written table instead of recomputing the joins.
    """
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_output_dir(spark, "commerce_frame")
    frame = O.commerce_frame(tables).select(*FRAME_COLUMNS)
    items = O.enriched_lines(tables)
    payments = tables("order_payments")
    save_commerce(out_dir, frame, items, payments)
    return out_dir, load_saved_commerce(spark, out_dir).frame


def saved_commerce_summary(saved: SavedCommerce) -> DataFrame:
    """Rows, revenue and promise keeping of each saved table, to check a load at a glance."""
    none = F.lit(None).cast("long")
    frame = saved.frame.agg(
        F.lit("commerce_frame").alias("table_name"),
        F.count("*").alias("rows"),
        F.sum("price").cast("decimal(28,2)").alias("revenue"),
        F.count_if("is_late").alias("late_orders"),
        F.count_if(~F.col("is_late")).alias("on_time_orders"),
    )
    items = saved.items.agg(F.count("*"), F.sum("price").cast("decimal(28,2)")).select(F.lit("commerce_items"), "*", none, none)
    payments = valid_payments(saved.payments).agg(F.count("*"))
    return frame.union(items).union(payments.select(F.lit("commerce_payments"), "*", F.lit(None).cast("decimal(28,2)"), none, none))


# ---------------------------------------------------------------- jobs
def order_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = O.distinct_lines(Tables(spark, data_dir)("order_lines", ["order_id", "order_item_id", "price"]))
    return O.order_value(lines)


def commerce_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce_kpis(Tables(spark, data_dir))


def frame_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_kpis(O.commerce_frame(Tables(spark, data_dir)))


def repeat_customer_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_customer_rate(Tables(spark, data_dir)("buyers", ["customer_unique_id"]))


def weak_review_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weak_review_split(Tables(spark, data_dir))


def stage_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_breakdown(Tables(spark, data_dir))


def monthly_commerce_job(spark: SparkSession, data_dir: str, start: str = "2017-01", end: str = "2018-08") -> DataFrame:
    return monthly_commerce(Tables(spark, data_dir), start, end)


def review_score_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_score_distribution(Tables(spark, data_dir)("order_reviews"))


def orders_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_by_state(Tables(spark, data_dir))


def payment_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_mix(Tables(spark, data_dir)("order_payments", ["payment_type"]))


def top_categories_job(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return top_categories(Tables(spark, data_dir), k)


def commerce_frame_build_job(spark: SparkSession, data_dir: str, saved_dir: str | None = None) -> DataFrame:
    """Build and save the order frame; without raw tables, read the one in ``saved_dir``."""
    if try_read(spark, "parquet", os.path.join(data_dir, "purchases.parquet")) is None:
        if saved_dir is None:
            raise FileNotFoundError("no raw order tables and no saved commerce frame")
        return load_saved_commerce(spark, saved_dir).frame
    return build_commerce_frame(spark, data_dir)[1]


def saved_commerce_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the order frame with its items and payments, then summarise what is read back."""
    return saved_commerce_summary(load_saved_commerce(spark, build_commerce_frame(spark, data_dir)[0]))
