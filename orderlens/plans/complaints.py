"""What customers complain about: weak reviews by product, seller, price and word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import delivery as D
from orderlens.plans import orders as O
from orderlens.session import new_output_dir
from orderlens.sources.tables import Tables

WORD = r"\p{L}[\p{L}\p{M}]*"


def is_weak() -> Column:
    return (F.col("review_score") <= 2).alias("weak")


def stored(counts: DataFrame, label: str) -> DataFrame:
    """Write ``counts`` once, as they are read both for their totals and row by row."""
    path = new_output_dir(counts.sparkSession, label)
    counts.write.parquet(path)
    return counts.sparkSession.read.schema(counts.schema).parquet(path)


def on_time_complaint_drivers(tables: Tables) -> DataFrame:
    """Weak reviews of punctual orders per category, seller and price quarter of the primary line.

    Orders are counted per value first. A price's quarter follows from the orders with lower
    prices, so equal prices share a quarter, and only distinct prices are put in order.
    """
    reviews = O.collapse_reviews(tables("order_reviews")).where("review_score is not null").select("order_id", "review_score")
    on_time = O.order_facts(tables("purchases", O.ORDER_COLS), None, None, delivered_only=True).where(~F.col("is_late"))
    base = on_time.select("order_id").join(reviews, "order_id").join(O.primary_items(tables), "order_id")
    factors = F.create_map(
        F.lit("category"), F.col("category_english"), F.lit("seller"), F.col("seller_id"), F.lit("price"), F.col("price").cast("string")
    )
    counts = stored(
        base.select(F.explode(factors).alias("factor", "value"), is_weak())
        .groupBy("factor", "value")
        .agg(F.count("*").alias("reviewed_orders"), F.count_if("weak").alias("weak_orders")),
        "complaint_drivers",
    )
    is_price = F.col("factor") == "price"
    total = counts.where(is_price).agg(F.sum("reviewed_orders").alias("_orders"), F.sum("weak_orders").alias("_weak"))
    by_price = Window.orderBy(F.col("value").cast("decimal(18,2)"))
    cheaper = F.sum("reviewed_orders").over(by_price) - F.col("reviewed_orders")
    priced = counts.where(is_price).withColumn("_cheaper", cheaper).crossJoin(total)  # one row
    quarter = F.lit(1) + sum((F.col("_cheaper") * 4 >= F.col("_orders") * i).cast("int") for i in (1, 2, 3))
    quarters = priced.groupBy("factor", quarter.cast("string").alias("value")).agg(
        F.sum("reviewed_orders").alias("reviewed_orders"), F.sum("weak_orders").alias("weak_orders")
    )
    rate = F.col("weak_orders") / F.col("reviewed_orders")
    return (
        counts.where(~is_price)
        .unionByName(quarters)
        .crossJoin(total)
        .select("factor", "value", "reviewed_orders", "weak_orders", rate.alias("weak_rate"), F.try_divide(rate, F.col("_weak") / F.col("_orders")).alias("lift"))
    )


def complaint_terms(tables: Tables) -> DataFrame:
    """Per word, how much likelier a review with it is weak, for late and on-time deliveries.

    A review counts once per word. The totals are counted in the same pass as the words, under
    an empty word.
    """
    delivered = O.order_facts(tables("purchases", O.ORDER_COLS), None, None, delivered_only=True).select("order_id", "is_late")
    text = F.concat_ws(" ", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))
    reviews = tables("order_reviews").where("review_score is not null").distinct().select("order_id", is_weak(), words.alias("words"))
    counts = stored(
        reviews.where(F.size("words") > 0)
        .join(delivered, "order_id")
        .select("is_late", "weak", F.explode(F.array_append("words", F.lit(""))).alias("word"))
        .groupBy("is_late", "word")
        .agg(F.count_if("weak").alias("weak_reviews"), F.count_if(~F.col("weak")).alias("other_reviews")),
        "complaint_terms",
    )
    share = F.col("weak_reviews") / (F.col("weak_reviews") + F.col("other_reviews"))
    totals = counts.where("word = ''").select("is_late", share.alias("_share"))  # two rows at most
    return counts.where("word <> ''").join(F.broadcast(totals), "is_late").select(
        "is_late", "word", "weak_reviews", "other_reviews", F.try_divide(share, F.col("_share")).alias("lift")
    )


def on_time_complaint_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_time_complaint_drivers(Tables(spark, data_dir))


def complaint_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaint_terms(Tables(spark, data_dir))
