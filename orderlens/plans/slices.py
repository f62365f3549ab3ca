"""Dashboard slices: figures and small tables for a region, year and delivery choice.

Every table is written once over *tagged* rows, which carry the filter values they
belong to (``region_filter``, ``year_filter``, ``delivery_filter``). Orders are first
added up per region, year and lateness. For one selection these sums are filtered and
tagged with literals; for the whole cube each sum, not each order, is expanded into the
(at most eight) cells it belongs to, so all 72 slices come out of the same grouped plans.

*scoped* orders match region and year; *view* orders are scoped orders that also
match the delivery choice ('On time' = is_late false, 'Late' = true; a null
is_late matches neither). Tables over *scoped* ignore the delivery choice. A
slice whose view is empty has no rows at all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.regions import REGIONS
from orderlens.plans.commerce import valid_payments

ALL_REGIONS, ALL_YEARS, ALL_ORDERS = "All regions", "All years", "All orders"
ON_TIME, LATE = "On time", "Late"
REGION_FILTERS = [ALL_REGIONS, *REGIONS]
YEAR_FILTERS = [ALL_YEARS, "2016", "2017", "2018"]
DELIVERY_FILTERS = [ALL_ORDERS, ON_TIME, LATE]
MONTH_RANGE = ("2017-01", "2018-08")

R = ["region_filter", "year_filter"]
K = [*R, "delivery_filter"]
#: What decides in which slices an order counts.
CELL = ["region", "year", "is_late"]


# ---------------------------------------------------------------- tagging
def selected(orders: DataFrame, region: str | None, year: str | None) -> DataFrame:
    """Rows of one region and year choice. None, like the 'All' choices, keeps every row."""
    if region not in (None, ALL_REGIONS):
        orders = orders.where(F.col("region") == region)
    if year not in (None, ALL_YEARS):
        orders = orders.where(F.col("year") == int(year))
    return orders


def tag_region(df: DataFrame, region: str | None = None) -> DataFrame:
    if region is not None:
        return df.withColumn("region_filter", F.lit(region))
    own = F.when(F.col("region").isin(REGIONS), F.col("region"))
    return df.withColumn("region_filter", F.explode(F.filter(F.array(F.lit(ALL_REGIONS), own), lambda x: x.isNotNull())))


def tag_scoped(frame: DataFrame, region: str | None = None, year: str | None = None) -> DataFrame:
    """Scoped rows tagged with their region and year filter values.

    With ``region``/``year`` given, one selection; with None, every cell.
    """
    df = tag_region(selected(frame, region, year), region)
    if year is not None:
        return df.withColumn("year_filter", F.lit(year))
    own = F.when(F.col("year").between(2016, 2018), F.col("year").cast("string"))
    return df.withColumn("year_filter", F.explode(F.filter(F.array(F.lit(ALL_YEARS), own), lambda x: x.isNotNull())))


def tag_view(scoped: DataFrame, delivery: str | None = None) -> DataFrame:
    if delivery is not None:
        if delivery == ON_TIME:
            scoped = scoped.where(~F.col("is_late"))
        elif delivery == LATE:
            scoped = scoped.where(F.col("is_late"))
        return scoped.withColumn("delivery_filter", F.lit(delivery))
    own = F.when(F.col("is_late"), F.lit(LATE)).when(~F.col("is_late"), F.lit(ON_TIME))
    return scoped.withColumn("delivery_filter", F.explode(F.filter(F.array(F.lit(ALL_ORDERS), own), lambda x: x.isNotNull())))


def order_measures(orders: DataFrame) -> DataFrame:
    """What each order adds to a slice. Means are one sum divided by another."""
    one = lambda condition: F.coalesce(condition.cast("long"), F.lit(0).cast("long"))
    measures = {
        "orders": F.lit(1).cast("long"),
        "revenue": F.col("price"),
        "delivered": one(F.col("is_late").isNotNull()),
        "late": one(F.col("is_late")),
        "timed": one(F.col("actual_days").isNotNull()),
        "days": F.col("actual_days"),
        "reviewed": one(F.col("review_score").isNotNull()),
        "score": F.col("review_score"),
        "weak": one(F.col("review_score") <= 2),
    }
    return orders.withColumns(measures)


MEASURES = ["orders", "revenue", "delivered", "late", "timed", "days", "reviewed", "score", "weak"]


def order_totals(orders: DataFrame, *by: str) -> DataFrame:
    """The measures summed per region, year and lateness, and per value of ``by``."""
    return order_measures(orders).groupBy(*CELL, *by).agg(*[F.sum(m).alias(m) for m in MEASURES])


def addends(orders: DataFrame, region: str | None, *by: str) -> DataFrame:
    """Rows to add up per slice and ``by``: the orders of one selection, or totals for the cube."""
    return order_totals(orders, *by) if region is None else order_measures(orders)


def _mean(total: str | Column, count: str | Column) -> Column:
    """Mean over summed rows; null when nothing was counted."""
    return F.try_divide(F.sum(total), F.sum(count))


@dataclass
class Tagged:
    """Orders and their totals, tagged with the slices they count in.

    The rows of ``scoped`` and ``view`` have measures to add up. For one selection they are its
    orders. The cube puts each row into several slices, so there they are totals by month and
    state, which stay few at any number of orders. ``nonempty`` has the keys of slices whose
    view has rows. ``orders`` are the selected orders, not tagged.
    """

    orders: DataFrame
    scoped: DataFrame
    view: DataFrame
    nonempty: DataFrame
    region: str | None
    year: str | None
    delivery: str | None

    def in_scope(self, rows: DataFrame) -> DataFrame:
        """Tag ``rows`` that have a region, year and lateness with region and year choices."""
        return tag_scoped(rows, self.region, self.year)

    def in_view(self, rows: DataFrame) -> DataFrame:
        """Tag such rows with the slices they count in."""
        return tag_view(self.in_scope(rows), self.delivery)

    def per_slice(self, scoped_result: DataFrame) -> DataFrame:
        """Spread a scoped-level result (keyed by region/year) to its non-empty slices."""
        return F.broadcast(self.nonempty).join(scoped_result, R, "inner")

    def only_nonempty(self, view_result: DataFrame) -> DataFrame:
        return view_result.join(F.broadcast(self.nonempty), K, "left_semi")


def tagged(frame: DataFrame, region: str | None = None, year: str | None = None, delivery: str | None = None) -> Tagged:
    orders = selected(frame, region, year)
    scoped = tag_scoped(addends(orders, region, "month", "customer_state"), region, year)
    view = tag_view(scoped, delivery)
    return Tagged(orders, scoped, view, _keys(view), region, year, delivery)


def _keys(view: DataFrame) -> DataFrame:
    """At most 72 keys: the cube's cells."""
    return view.select(*K).distinct()


def with_saved_totals(t: Tagged, save: Callable[[DataFrame], DataFrame]) -> Tagged:
    """``t`` with its totals passed through ``save``, so that many tables read them and not the orders."""
    scoped = save(t.scoped)
    view = save(tag_view(scoped, t.delivery))
    return replace(t, scoped=scoped, view=view, nonempty=save(_keys(view)))


def _rank_within(df: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """Top ``k`` rows per slice; runs on already-aggregated (small) tables."""
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rn.cast("int")).where(F.col("rank") <= k)


# ---------------------------------------------------------------- tables
def slice_customers(t: Tagged) -> DataFrame:
    """Distinct customers of each slice, and the share of them with more than one order in it.

    A customer's orders are counted for all years and delivery choices side by side, so that
    no row per choice has to be shuffled.
    """
    years = YEAR_FILTERS if t.year is None else [t.year]
    deliveries = DELIVERY_FILTERS if t.delivery is None else [t.delivery]
    in_year = {y: F.lit(True) if y == ALL_YEARS else F.col("year") == int(y) for y in years}
    in_delivery = {ALL_ORDERS: F.lit(True), ON_TIME: ~F.col("is_late"), LATE: F.col("is_late")}
    choices = [(y, d) for y in years for d in deliveries]
    known = tag_region(t.orders.where(F.col("customer_unique_id").isNotNull()), t.region)
    per_customer = known.groupBy("region_filter", "customer_unique_id").agg(
        *[F.count_if(in_year[y] & in_delivery[d]).alias(f"n{i}") for i, (y, d) in enumerate(choices)]
    )
    counts = per_customer.groupBy("region_filter").agg(
        *[F.count_if(F.col(f"n{i}") > 0).alias(f"some{i}") for i in range(len(choices))],
        *[F.count_if(F.col(f"n{i}") > 1).alias(f"more{i}") for i in range(len(choices))],
    )
    rows = [
        F.struct(
            F.lit(y).alias("year_filter"),
            F.lit(d).alias("delivery_filter"),
            F.col(f"some{i}").alias("customers"),
            F.try_divide(f"more{i}", f"some{i}").alias("repeat_rate"),
        )
        for i, (y, d) in enumerate(choices)
    ]
    return counts.select("region_filter", F.inline(F.array(*rows)))


def slice_kpis(t: Tagged) -> DataFrame:
    on_time, late = ~F.col("is_late"), F.col("is_late")
    totals = t.view.groupBy(*K).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        _mean("score", "reviewed").alias("avg_review"),
        _mean("days", "timed").alias("avg_delivery_days"),
        _mean(F.when(on_time, F.col("score")), F.when(on_time, F.col("reviewed"))).alias("on_time_score"),
        _mean(F.when(late, F.col("score")), F.when(late, F.col("reviewed"))).alias("late_score"),
    )
    late_rate = t.scoped.groupBy(*R).agg(_mean("late", "delivered").alias("late_rate"))
    out = totals.join(slice_customers(t), K, "left").join(late_rate, R, "left")
    return out.select(
        *K,
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        "orders",
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.try_divide(F.col("revenue").cast("double"), F.col("orders")).alias("avg_order_value"),
        "avg_review",
        "avg_delivery_days",
        "repeat_rate",
        "on_time_score",
        "late_score",
        "late_rate",
    )


def slice_regions(t: Tagged) -> DataFrame:
    known = F.col("region").isin(REGIONS)
    view = t.view.where(known).groupBy(*K, "region").agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    scoped = (
        t.scoped.where(known & F.col("is_late").isNotNull())
        .groupBy(*R, "region")
        .agg(F.sum("orders").alias("delivered_orders"), _mean("late", "delivered").alias("late_rate"))
    )
    joined = t.only_nonempty(view).join(t.per_slice(scoped), [*K, "region"], "full")
    return joined.select(
        *K,
        "region",
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        "orders",
        "delivered_orders",
        "late_rate",
    )


def slice_top_states(t: Tagged, k: int = 8) -> DataFrame:
    states = (
        t.scoped.where(F.col("is_late").isNotNull() & F.col("customer_state").isNotNull())
        .groupBy(*R, "customer_state")
        .agg(F.sum("orders").alias("delivered_orders"), _mean("late", "delivered").alias("late_rate"))
    )
    ranked = _rank_within(states, R, [F.col("delivered_orders").desc(), F.col("customer_state").asc()], k)
    return t.per_slice(ranked).select(*K, "rank", "customer_state", "delivered_orders", "late_rate")


def slice_promise_split(t: Tagged) -> DataFrame:
    is_late = F.col("is_late")
    groups = [(ON_TIME, ~is_late), (LATE, is_late), ("No arrival", is_late.isNull())]
    agg = t.view.groupBy(*K).agg(
        *[F.sum(F.when(cond, F.col("revenue"))).alias(f"r{i}") for i, (_, cond) in enumerate(groups)],
        *[F.sum(F.when(cond, F.col("orders"))).alias(f"n{i}") for i, (_, cond) in enumerate(groups)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("promise"),
                F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("orders"),
            )
            for i, (name, _) in enumerate(groups)
        ]
    )
    return agg.select(*K, F.inline(rows))


def slice_by_year(t: Tagged) -> DataFrame:
    return t.view.groupBy(*K, "year").agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))


def slice_trip_length(t: Tagged) -> DataFrame:
    trips = (
        t.scoped.where(F.col("timed") > 0)
        .groupBy(*R, "region")
        .agg(_mean("days", "timed").alias("avg_days"), F.sum("timed").alias("orders"))
    )
    return t.per_slice(trips).select(*K, "region", "avg_days", "orders")


def slice_region_scores(t: Tagged) -> DataFrame:
    scores = (
        t.scoped.where(F.col("reviewed") > 0)
        .groupBy(*R, "region")
        .agg(_mean("score", "reviewed").alias("avg_review"), F.sum("reviewed").alias("orders"))
    )
    return t.per_slice(scores).select(*K, "region", "avg_review", "orders")


def slice_weak_reviews(t: Tagged) -> DataFrame:
    reviewed = t.scoped.where(F.col("reviewed") > 0)
    measures = [_mean("weak", "reviewed").alias("weak_rate"), F.sum("reviewed").alias("orders")]
    per_region = reviewed.groupBy(*R, "region").agg(*measures)
    overall = reviewed.groupBy(*R).agg(*measures).withColumn("region", F.lit(ALL_REGIONS))
    both = per_region.unionByName(overall)
    return t.per_slice(both).select(*K, "region", "weak_rate", "orders")


def _month_rule(start: str, end: str) -> Column:
    return (F.col("year_filter") != ALL_YEARS) | F.col("month").between(start, end)


def slice_monthly(t: Tagged, start: str = MONTH_RANGE[0], end: str = MONTH_RANGE[1]) -> DataFrame:
    return (
        t.view.where(_month_rule(start, end))
        .groupBy(*K, "month")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    )


def slice_trend(t: Tagged, start: str = MONTH_RANGE[0], end: str = MONTH_RANGE[1]) -> DataFrame:
    trend = (
        t.scoped.where(_month_rule(start, end))
        .groupBy(*R, "month")
        .agg(_mean("late", "delivered").alias("late_rate"), _mean("weak", "reviewed").alias("weak_share"))
        .where(F.col("late_rate").isNotNull() & F.col("weak_share").isNotNull())
    )
    return t.per_slice(trend).select(*K, "month", "late_rate", "weak_share")


def slice_top_categories(t: Tagged, items: DataFrame, k: int = 8) -> DataFrame:
    lines = items.select("order_id", "price", "category_english")
    sold = t.orders.select("order_id", *CELL).join(lines, "order_id", "inner")
    if t.region is None:
        sold = sold.groupBy(*CELL, "category_english").agg(F.sum("price").alias("price"))
    revenue = t.in_view(sold).groupBy(*K, "category_english").agg(F.sum("price").cast("decimal(28,2)").alias("revenue"))
    ranked = _rank_within(revenue, K, [F.col("revenue").desc(), F.col("category_english").asc()], k)
    return ranked.select(*K, "rank", "category_english", "revenue")


def slice_late_categories(t: Tagged, min_orders: int = 100, k: int = 8) -> DataFrame:
    cats = (
        t.in_scope(addends(t.orders, t.region, "category"))
        .where(F.col("is_late").isNotNull() & F.col("category").isNotNull())
        .groupBy(*R, "category")
        .agg(
            F.sum("orders").alias("orders"),
            _mean("late", "delivered").alias("late_rate"),
            _mean("score", "reviewed").alias("avg_review"),
        )
        .where(F.col("orders") >= min_orders)
    )
    ranked = _rank_within(cats, R, [F.col("late_rate").desc(), F.col("orders").desc(), F.col("category").asc()], k)
    return t.per_slice(ranked).select(*K, "rank", "category", "orders", "late_rate", "avg_review")


def slice_score_histogram(t: Tagged) -> DataFrame:
    stars = F.least(F.greatest(F.bround(F.col("review_score"), 0), F.lit(1.0)), F.lit(5.0)).cast("int")
    rated = t.orders.where(F.col("review_score").isNotNull()).withColumn("stars", stars)
    return t.in_view(addends(rated, t.region, "stars")).groupBy(*K, "stars").agg(F.sum("orders").alias("orders"))


def _paid(t: Tagged, payments: DataFrame) -> DataFrame:
    """Payment records of the orders, with ``records`` to add up per slice and payment type."""
    pays = valid_payments(payments).select("order_id", "payment_type")
    paid = t.orders.select("order_id", *CELL).join(pays, "order_id", "inner")
    if t.region is None:
        return paid.groupBy(*CELL, "payment_type").agg(F.count(F.lit(1)).alias("records"))
    return paid.withColumn("records", F.lit(1).cast("long"))


def slice_payment_mix(t: Tagged, payments: DataFrame) -> DataFrame:
    return t.in_view(_paid(t, payments)).groupBy(*K, "payment_type").agg(F.sum("records").alias("records"))


def slice_payment_late_rate(t: Tagged, payments: DataFrame) -> DataFrame:
    # Not filtered by lateness before the sums, so that the join is the one of slice_payment_mix.
    late = F.when(F.col("is_late"), F.col("records")).when(~F.col("is_late"), 0)
    delivered = F.when(F.col("is_late").isNotNull(), F.col("records"))
    rates = (
        t.in_scope(_paid(t, payments))
        .groupBy(*R, "payment_type")
        .agg(F.sum(delivered).alias("records"), _mean(late, delivered).alias("late_rate"))
        .where(F.col("records").isNotNull())
    )
    return t.per_slice(rates).select(*K, "payment_type", "records", "late_rate")


def slice_highlights(regions: DataFrame, min_orders: int = 100) -> DataFrame:
    """Top region by revenue and its share; worst late rate among regions with enough deliveries."""
    agg = regions.groupBy(*K).agg(
        F.sum("revenue").alias("_total"),
        F.min(F.struct(-F.col("revenue"), F.col("region"), F.col("revenue").alias("rev"))).alias("_top"),
        F.min(
            F.when(
                F.col("delivered_orders") >= min_orders,
                F.struct(-F.col("late_rate"), F.col("region"), F.col("late_rate").alias("rate")),
            )
        ).alias("_worst"),
    )
    return agg.where(F.col("_total") > 0).select(
        *K,
        F.col("_top.region").alias("top_region"),
        (F.col("_top.rev").cast("double") / F.col("_total").cast("double")).alias("top_region_share"),
        F.col("_worst.region").alias("worst_region"),
        F.col("_worst.rate").alias("worst_late_rate"),
    )


# ---------------------------------------------------------------- the cube's headline row
CUBE_MEASURES = [
    "revenue", "orders", "customers", "avg_order_value", "avg_review", "avg_delivery_days", "repeat_rate", "late_rate",
]


def slice_grid(spark) -> DataFrame:
    """The 72 filter combinations (a fixed parameter grid, not data)."""
    rows = [(r, y, d) for r in REGION_FILTERS for y in YEAR_FILTERS for d in DELIVERY_FILTERS]
    return spark.createDataFrame(rows, "region_filter string, year_filter string, delivery_filter string")


def cube_headlines(spark, t: Tagged) -> DataFrame:
    """Headline figures for all 72 cells; empty cells are kept with null measures."""
    out = F.broadcast(slice_grid(spark)).join(slice_kpis(t).select(*K, *CUBE_MEASURES), K, "left")
    return out.select(*K, F.col("orders").isNull().alias("is_empty"), *CUBE_MEASURES)
