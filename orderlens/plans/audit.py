"""Delivery audit: promised versus actual arrival by status, state, region,
delay bin and product category, and how late deliveries relate to reviews.

DataFrame functions take the audit master (``orders.audit_master``) or raw
tables; ``*_job(spark, data_dir)`` functions read a data folder and run one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import delivery as D
from orderlens.functions.labels import category_label, payment_label
from orderlens.functions.regions import region_of
from orderlens.operators.median import grouped_median
from orderlens.operators.topk import top_k
from orderlens.plans import orders as O
from orderlens.sources.tables import Tables


def _late(col: str = "days_difference"):
    return F.col(col) < 0


def _super_late(col: str = "days_difference"):
    return F.col(col) < -5


def _share(flag) -> F.Column:
    return D.rate(flag)


# ---------------------------------------------------------------- summaries
def status_summary(master: DataFrame) -> DataFrame:
    """Orders per delivery status and share of all orders; always four rows.

    One global aggregate with a conditional count per status, then unpivoted:
    a single partial aggregation whatever the data size.
    """
    counts = master.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.col("delivery_status") == s).alias(f"_s{i}") for i, s in enumerate(D.STATUS_ORDER)],
    )
    stacked = counts.select(
        "_all",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("delivery_status"), F.col(f"_s{i}").alias("n"), F.lit(i).alias("o"))
                    for i, s in enumerate(D.STATUS_ORDER)
                ]
            )
        ),
    )
    orders = F.when(F.col("n") > 0, F.col("n"))
    return stacked.select(
        "delivery_status",
        orders.cast("bigint").alias("orders"),
        F.try_divide(orders, F.col("_all")).cast("double").alias("share_of_all_orders"),
    )


def national_delivery_stats(master: DataFrame) -> DataFrame:
    delivered = O.delivered_orders(master)
    return delivered.agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        _share(_late()).alias("late_rate"),
        _share(_super_late()).alias("super_late_rate"),
        F.median("days_difference").cast("double").alias("median_days_difference"),
    )


def _mapped_delivered(master: DataFrame) -> DataFrame:
    return O.delivered_orders(master).where(F.col("region").isNotNull())


def state_performance(master: DataFrame) -> DataFrame:
    """Per mapped state. Exact medians use Spark's value-count buffer, so memory
    grows with distinct day counts (a few hundred), not with orders."""
    agg = (
        _mapped_delivered(master)
        .groupBy("customer_state", "region")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if(_late()).alias("late_orders"),
            F.count_if(_super_late()).alias("super_late_orders"),
            F.avg("days_difference").alias("avg_days_difference"),
            F.median("days_difference").cast("double").alias("median_days_difference"),
            F.avg("review_score").alias("avg_review_score"),
            F.avg("actual_lead_days").alias("avg_actual_lead_days"),
            F.avg("promised_lead_days").alias("avg_promised_lead_days"),
        )
    )
    return agg.withColumn("late_rate", F.col("late_orders") / F.col("delivered_orders")).withColumn(
        "super_late_rate", F.col("super_late_orders") / F.col("delivered_orders")
    )


def region_performance(master: DataFrame) -> DataFrame:
    return (
        _mapped_delivered(master)
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            _share(_late()).alias("late_rate"),
            _share(_super_late()).alias("super_late_rate"),
            F.avg("days_difference").alias("avg_days_difference"),
            F.avg("actual_lead_days").alias("avg_actual_lead_days"),
            F.avg("promised_lead_days").alias("avg_promised_lead_days"),
            F.avg("review_score").alias("avg_review_score"),
        )
    )


def _reviewed_delivered(master: DataFrame) -> DataFrame:
    return O.delivered_orders(master).where(F.col("review_score").isNotNull())


def review_by_delay_bin(master: DataFrame) -> DataFrame:
    label, order = D.delay_bin(F.col("days_difference"))
    return (
        _reviewed_delivered(master)
        .groupBy(label.alias("delay_bin"), order.cast("int").alias("bin_order"))
        .agg(F.count(F.lit(1)).alias("orders"), F.avg("review_score").alias("avg_review_score"))
    )


def review_by_status(master: DataFrame) -> DataFrame:
    return (
        _reviewed_delivered(master)
        .groupBy("delivery_status")
        .agg(F.count(F.lit(1)).alias("orders"), F.avg("review_score").alias("avg_review_score"))
        .select(
            "delivery_status",
            D.status_order(F.col("delivery_status")).cast("int").alias("status_order"),
            "orders",
            "avg_review_score",
        )
    )


def order_categories(master: DataFrame, tables: Tables) -> DataFrame:
    """Delivered orders with the English category of their primary line ('unknown' if none)."""
    primary = O.primary_items(tables).select("order_id", "category_english")
    return O.delivered_orders(master).join(primary, "order_id", "left").withColumn(
        "category_english", F.coalesce(F.col("category_english"), F.lit(O.UNKNOWN_CATEGORY))
    )


def category_performance(master: DataFrame, tables: Tables, min_orders: int = 200) -> DataFrame:
    return (
        order_categories(master, tables)
        .groupBy("category_english")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            _share(_late()).alias("late_rate"),
            _share(_super_late()).alias("super_late_rate"),
            F.avg("review_score").alias("avg_review_score"),
            F.avg("days_difference").alias("avg_days_difference"),
        )
        .where(F.col("delivered_orders") >= min_orders)
    )


def promise_bias(master: DataFrame) -> DataFrame:
    return (
        _mapped_delivered(master)
        .groupBy("region")
        .agg(
            F.avg("promised_lead_days").alias("avg_promised_lead_days"),
            F.avg("actual_lead_days").alias("avg_actual_lead_days"),
        )
        .withColumn("buffer_days", F.col("avg_promised_lead_days") - F.col("avg_actual_lead_days"))
    )


def national_figures(master: DataFrame) -> DataFrame:
    """Headline figures of the status and review summaries in one pass.

    late_score weights the Late and Super Late scores by their reviewed counts,
    i.e. it is the mean per-order review over all reviewed late orders.
    """
    st = F.col("delivery_status")
    rs = F.col("review_score")
    delivered = F.count_if(st != D.NOT_DELIVERED)
    late = F.count_if(st.isin(D.LATE, D.SUPER_LATE))
    return master.agg(
        delivered.alias("delivered_orders"),
        F.try_divide(late, delivered).cast("double").alias("late_rate"),
        F.try_divide(F.count_if(st == D.SUPER_LATE), delivered).cast("double").alias("super_late_rate"),
        F.nullif(F.count_if(st == D.NOT_DELIVERED), F.lit(0)).alias("not_delivered"),
        F.avg(F.when(st == D.ON_TIME, rs)).alias("on_time_score"),
        F.avg(F.when(st == D.SUPER_LATE, rs)).alias("super_late_score"),
        F.avg(F.when(st.isin(D.LATE, D.SUPER_LATE), rs)).alias("late_score"),
    )


def median_points(geo: DataFrame, key: str) -> DataFrame:
    """place (a value of ``key``) with the exact median lat and lng of its points inside the country's bounding box."""
    inside = geo.where(F.col("geolocation_lat").between(-34, 6) & F.col("geolocation_lng").between(-74, -32))
    # Join keys must not be null, so a flag marks points without a place.
    axes = inside.select(
        F.coalesce(key, F.lit("")).alias("place"),
        F.col(key).isNull().alias("nowhere"),
        F.explode(F.create_map(F.lit("lat"), "geolocation_lat", F.lit("lng"), "geolocation_lng")).alias("axis", "degrees"),
    )
    medians = grouped_median(axes, ["place", "nowhere", "axis"], "degrees", step=0.01)
    return medians.groupBy(F.when(~F.col("nowhere"), F.col("place")).alias("place")).agg(
        *(F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis) for axis in ("lat", "lng"))
    )


def state_centers(geo: DataFrame) -> DataFrame:
    """The median point of each state, for maps."""
    return median_points(geo, "geolocation_state").withColumnRenamed("place", "customer_state")


def state_rates(master: DataFrame) -> DataFrame:
    """Late rate per mapped state beside that of all deliveries, in one pass over the orders.

    The national rate adds up the counts of all states, unmapped ones included: one row each.
    """
    counts = O.delivered_orders(master).groupBy("customer_state", "region").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(_late()).alias("_late")
    )
    every = Window.partitionBy()
    national = F.sum("_late").over(every) / F.sum("delivered_orders").over(every)
    rates = counts.withColumn("national_late_rate", national).withColumn("late_rate", F.col("_late") / F.col("delivered_orders"))
    return rates.where(F.col("region").isNotNull()).drop("_late")


def states_above_national(master: DataFrame, region: str | None = None) -> DataFrame:
    """States whose late rate is strictly above the national rate."""
    out = state_rates(master).where(F.col("late_rate") > F.col("national_late_rate"))
    if region is not None:
        out = out.where(F.col("region") == region)
    return out.select("customer_state", "region", "delivered_orders", "late_rate", "national_late_rate")


SNAPSHOT_REGIONS = {"north": "North", "southeast": "Southeast"}


def audit_snapshot(master: DataFrame) -> DataFrame:
    """One row from one pass over the orders: counts and sums per state, then over all states."""
    st, score = F.col("delivery_status"), F.col("review_score")
    delivered = st != D.NOT_DELIVERED
    scores = {"on_time": D.ON_TIME, "late": D.LATE, "super_late": D.SUPER_LATE}
    states = master.groupBy("customer_state", "region").agg(
        F.count_if(delivered).alias("n"),
        F.count_if(_late()).alias("late"),
        F.count_if(_super_late()).alias("super_late"),
        F.count_if(~delivered).alias("open"),
        F.sum(F.when(delivered, F.col("promised_lead_days"))).alias("promised"),
        F.sum(F.when(delivered, F.col("actual_lead_days"))).alias("actual"),
        *(F.sum(F.when(st == status, score)).alias(f"{name}_sum") for name, status in scores.items()),
        *(F.count(F.when(st == status, score)).alias(f"{name}_n") for name, status in scores.items()),
    )
    rate = F.col("late") / F.nullif(F.col("n"), F.lit(0))
    ranked = F.col("region").isNotNull() & (F.col("n") > 0)
    state = lambda key: F.min(F.when(ranked, F.struct(key.alias("key"), F.col("customer_state").alias("state"), rate.alias("rate"), F.col("n").alias("n"))))
    ratio = lambda part, whole: F.try_divide(F.sum(part), F.sum(whole)).cast("double")
    inside = lambda name, column: F.when(F.col("region") == name, F.col(column))
    picked = [part for short, name in SNAPSHOT_REGIONS.items() for part in (
        ratio(inside(name, "late"), inside(name, "n")).alias(f"{short}_late_rate"),
        ratio(inside(name, "promised"), inside(name, "n")).alias(f"{short}_promised_lead_days"),
        ratio(inside(name, "actual"), inside(name, "n")).alias(f"{short}_actual_lead_days"),
    )]
    one = states.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("delivered_orders"),
        ratio("late", "n").alias("late_rate"),
        ratio("super_late", "n").alias("super_late_rate"),
        F.nullif(F.sum("open"), F.lit(0)).alias("not_delivered"),
        state(-rate).alias("worst"),
        state(rate).alias("best"),
        *(ratio(f"{name}_sum", f"{name}_n").alias(f"{name}_score") for name in scores),
        *picked,
    )
    ends = [F.col(f"{end}.{field}").alias(f"{end}_state{suffix}") for end in ("worst", "best") for field, suffix in (("state", ""), ("rate", "_late_rate"), ("n", "_orders"))]
    return one.select("delivered_orders", "late_rate", "super_late_rate", "not_delivered", *ends, *one.columns[6:])


def worst_states(master: DataFrame, k: int = 8) -> DataFrame:
    ranked = top_k(
        state_performance(master),
        k,
        [F.col("late_rate").desc(), F.col("delivered_orders").desc(), F.col("customer_state").asc()],
    )
    return ranked.select("rank", "customer_state", "region", "delivered_orders", "late_rate")


def worst_categories(master: DataFrame, tables: Tables, k: int = 10, min_orders: int = 200) -> DataFrame:
    ranked = top_k(
        category_performance(master, tables, min_orders),
        k,
        [F.col("late_rate").desc(), F.col("delivered_orders").desc(), F.col("category_english").asc()],
    )
    return ranked.select("rank", "category_english", "delivered_orders", "late_rate", "avg_review_score")


def category_extremes(master: DataFrame, tables: Tables, k: int = 8, min_orders: int = 200) -> DataFrame:
    """First and last ``k`` categories by late rate; with few categories one comes under both labels.

    Both places are counted on the finished category table, which has a few dozen rows.
    """
    cats = category_performance(master, tables, min_orders).select("category_english", "delivered_orders", "late_rate")
    high = F.row_number().over(Window.orderBy(F.col("late_rate").desc(), F.col("category_english").asc()))
    low = F.row_number().over(Window.orderBy(F.col("late_rate").asc(), F.col("category_english").desc()))
    labels = F.array(F.when(F.col("_high") <= k, "Highest late rate"), F.when(F.col("_low") <= k, "Lowest late rate"))
    placed = cats.withColumn("_high", high).withColumn("_low", low)
    return placed.select(F.explode(F.array_compact(labels)).alias("label"), "category_english", "delivered_orders", "late_rate")


def state_map_points(master: DataFrame, geo: DataFrame) -> DataFrame:
    above = (F.col("late_rate") > F.col("national_late_rate")).alias("above_national")
    points = state_rates(master).join(state_centers(geo), "customer_state")
    return points.select("customer_state", "region", "delivered_orders", "late_rate", "lat", "lng", above)


def dimension_labels(category_names: DataFrame, payments: DataFrame) -> DataFrame:
    cats = (
        category_names.select(F.col("product_category_name_english").alias("raw_value"))
        .where(F.col("raw_value").isNotNull())
        .distinct()
        .select(F.lit("category").alias("dimension"), "raw_value", category_label(F.col("raw_value")).alias("label"))
    )
    pays = (
        payments.select(F.col("payment_type").alias("raw_value"))
        .where(F.col("raw_value").isNotNull())
        .distinct()
        .select(F.lit("payment_type").alias("dimension"), "raw_value", payment_label(F.col("raw_value")).alias("label"))
    )
    return cats.unionByName(pays)


def late_severity(master: DataFrame) -> DataFrame:
    """Days late per region and overall ('All regions' includes unmapped states)."""
    late = O.delivered_orders(master).where(_late()).withColumn("days_late", -F.col("days_difference"))
    rolled = late.rollup("region").agg(
        F.grouping("region").alias("_g"),
        F.count(F.lit(1)).alias("late_orders"),
        F.avg("days_late").alias("mean_days_late"),
        F.median("days_late").cast("double").alias("median_days_late"),
        F.max("days_late").cast("int").alias("max_days_late"),
        F.count_if(F.col("days_late") >= 10).alias("orders_10_plus_days_late"),
    )
    return rolled.where((F.col("_g") == 1) | F.col("region").isNotNull()).select(
        F.when(F.col("_g") == 1, F.lit("All regions")).otherwise(F.col("region")).alias("region"),
        "late_orders",
        "mean_days_late",
        "median_days_late",
        "max_days_late",
        "orders_10_plus_days_late",
    )


def cross_state_lateness(master: DataFrame, tables: Tables) -> DataFrame:
    """Late rate when the primary line's seller shares the buyer's state, or not."""
    primary = O.primary_lines(O.distinct_lines(tables("order_lines", O.LINE_COLS)))
    sellers = tables("sellers", ["seller_id", "seller_state"])
    df = (
        O.delivered_orders(master)
        .where(F.col("customer_state").isNotNull())
        .join(primary.select("order_id", "seller_id"), "order_id", "inner")
        .join(sellers, "seller_id", "inner")
    )
    return df.groupBy((F.col("seller_state") == F.col("customer_state")).alias("same_state")).agg(
        F.count(F.lit(1)).alias("orders"), _share(_late()).alias("late_rate")
    )


def state_priority(master: DataFrame, min_orders: int = 100) -> DataFrame:
    per_state = (
        _mapped_delivered(master)
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if(_late()).alias("late_orders"),
            F.count(F.col("review_score")).alias("reviewed_orders"),
            F.count_if(F.col("review_score") <= 2).alias("_weak"),
        )
        .withColumn("weak_share", F.try_divide(F.col("_weak"), F.col("reviewed_orders")).cast("double"))
        .withColumn("priority", F.col("late_orders") * F.col("weak_share"))
        .withColumn("low_confidence", F.col("delivered_orders") < min_orders)
    )
    # At most one row per mapped state (27), so a global ranking window is cheap.
    rank = F.rank().over(Window.orderBy(F.col("priority").desc_nulls_last()))
    return per_state.select(
        "customer_state", "delivered_orders", "late_orders", "reviewed_orders", "weak_share", "priority",
        "low_confidence", rank.cast("int").alias("priority_rank"),
    )


# ---------------------------------------------------------------- raw-table checks
def order_review_summary(reviews: DataFrame) -> DataFrame:
    return O.collapse_reviews(reviews)


def key_profile(tables: Tables) -> DataFrame:
    """Rows, distinct keys and repeated keys for each order table's key columns."""
    pairs = [
        ("purchases", "order_id"),
        ("buyers", "customer_id"),
        ("buyers", "customer_unique_id"),
        ("order_reviews", "order_id"),
        ("order_reviews", "review_id"),
        ("order_lines", "order_id"),
        ("order_payments", "order_id"),
        ("catalog_products", "product_id"),
        ("sellers", "seller_id"),
    ]
    parts = []
    for table, key in pairs:
        per_key = tables(table, [key]).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.sum("n").cast("bigint").alias("rows"),
                F.count(F.col(key)).alias("distinct_keys"),
                F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
            ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "rows", "distinct_keys", "repeated_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "key_column", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "distinct_keys", "repeated_keys"
    )


class JoinValidationError(ValueError):
    """Raised in strict mode when the order joins are not one-to-one."""


def order_join_validation(tables: Tables) -> DataFrame:
    """The four join checks of the audit, one row each, also when the count is 0."""
    purchases = tables("purchases", ["order_id", "customer_id"])
    buyers = tables("buyers", ["customer_id", "customer_state"])
    rep_orders = purchases.groupBy("order_id").count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("v"))
    rep_customers = buyers.groupBy("customer_id").count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("v"))
    orders = O.distinct_orders(purchases)
    no_buyer = orders.join(buyers, "customer_id", "left_anti").agg(F.count(F.lit(1)).alias("v"))
    null_state = (
        orders.join(buyers.where(F.col("customer_state").isNull()), "customer_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("v"))
    )
    checks = [
        ("order_id_repeated", rep_orders),
        ("customer_id_repeated", rep_customers),
        ("order_without_buyer", no_buyer),
        ("null_state", null_state),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"), F.col("v").cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("violations") == 0)


def review_join_validation(tables: Tables) -> DataFrame:
    """Check that the review summary has one row per order, as its join to orders needs."""
    summary = O.collapse_reviews(tables("order_reviews"))
    repeated = summary.groupBy("order_id").count().where("count > 1").agg(F.count(F.lit(1)).alias("violations"))
    return repeated.select(F.lit("review_order_repeated").alias("check_name"), "violations", (F.col("violations") == 0).alias("passed"))


def enforce_join_validation(violations: DataFrame) -> None:
    """Raise when any check fails; the violations table is tiny (four rows)."""
    failed = [r["check_name"] for r in violations.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise JoinValidationError("order joins are not one-to-one: " + ", ".join(failed))


def data_quality_report(tables: Tables) -> DataFrame:
    purchases = tables("purchases", ORDER_QUALITY_COLS)
    per_order = purchases.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.first(D.PROMISED, ignorenulls=False).alias("promised"),
        F.first("order_status").alias("status"),
        F.first(D.ARRIVAL).alias("arrival"),
        F.first(D.PURCHASE).alias("purchase"),
    )
    orders = per_order.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("n") > 1).alias("repeated_order_ids"),
        F.count_if(F.col("promised").isNull()).alias("missing_promised_date"),
        F.count_if((F.col("status") == "delivered") & F.col("arrival").isNull()).alias("delivered_without_arrival"),
        F.count_if(F.col("arrival") < F.col("purchase")).alias("arrival_before_purchase"),
        F.min("purchase").alias("first_purchase"),
        F.max("purchase").alias("last_purchase"),
    )
    reviews = tables("order_reviews").distinct()
    review_rows = reviews.agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count_if(F.col("review_score").isNotNull() & ~F.col("review_score").between(1, 5)).alias("score_out_of_range"),
        F.count_if(F.col("review_score").isNull()).alias("null_scores"),
    )
    by_order = reviews.groupBy("order_id").count().agg(
        F.count(F.lit(1)).alias("reviewed_orders"), F.count_if(F.col("count") >= 2).alias("orders_with_several_reviews")
    )
    by_id = reviews.groupBy("review_id").count().agg(F.count_if(F.col("count") >= 2).alias("repeated_review_ids"))
    one = orders.crossJoin(review_rows).crossJoin(by_order).crossJoin(by_id)
    return one.select(
        "orders", "repeated_order_ids", "missing_promised_date", "delivered_without_arrival", "arrival_before_purchase",
        "review_rows", "reviewed_orders", "orders_with_several_reviews", "repeated_review_ids", "score_out_of_range",
        "null_scores", "first_purchase", "last_purchase",
    )


ORDER_QUALITY_COLS = ["order_id", "order_status", D.PURCHASE, D.ARRIVAL, D.PROMISED]


# ---------------------------------------------------------------- projections of the master
MASTER_COLUMNS = [
    "order_id", "customer_id", "customer_state", "region", "review_score", "review_rows", "days_difference",
    "delivery_status", "is_late", "actual_lead_days", "promised_lead_days",
]

STATE_PERFORMANCE_COLUMNS = [
    "customer_state", "region", "delivered_orders", "late_orders", "super_late_orders", "avg_days_difference",
    "median_days_difference", "avg_review_score", "avg_actual_lead_days", "avg_promised_lead_days", "late_rate",
    "super_late_rate",
]

REGION_PERFORMANCE_COLUMNS = [
    "region", "delivered_orders", "late_rate", "super_late_rate", "avg_days_difference", "avg_actual_lead_days",
    "avg_promised_lead_days", "avg_review_score",
]


# ---------------------------------------------------------------- jobs
def _master(spark: SparkSession, data_dir: str, delivered_only: bool = True, with_state: bool = True) -> tuple[Tables, DataFrame]:
    """Tables and the audit master; reports over delivered orders only filter at the scan."""
    tables = Tables(spark, data_dir)
    return tables, O.audit_master(tables, delivered_only, with_state)


def order_review_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_review_summary(Tables(spark, data_dir)("order_reviews"))


def order_join_validation_job(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The join checks; with ``strict``, an error that names every check that fails."""
    violations = order_join_validation(Tables(spark, data_dir))
    if strict:
        enforce_join_validation(violations)
    return violations


def key_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_profile(Tables(spark, data_dir))


def status_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    facts = O.order_facts(tables("purchases", O.ORDER_COLS), None, None)
    return status_summary(facts)


def national_delivery_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return national_delivery_stats(O.order_facts(tables("purchases", O.ORDER_COLS), None, None, delivered_only=True))


def state_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_performance(_master(spark, data_dir)[1]).select(*STATE_PERFORMANCE_COLUMNS)


def region_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_performance(_master(spark, data_dir)[1]).select(*REGION_PERFORMANCE_COLUMNS)


def review_by_delay_bin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_by_delay_bin(_master(spark, data_dir, with_state=False)[1])


def review_by_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_by_status(_master(spark, data_dir, with_state=False)[1])


def category_performance_job(spark: SparkSession, data_dir: str, min_orders: int = 200) -> DataFrame:
    tables, master = _master(spark, data_dir, with_state=False)
    return category_performance(master, tables, min_orders)


def promise_bias_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return promise_bias(_master(spark, data_dir)[1])


def national_figures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return national_figures(_master(spark, data_dir, delivered_only=False, with_state=False)[1])


def state_centers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_centers(Tables(spark, data_dir)("geo_points"))


def states_above_national_job(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    return states_above_national(_master(spark, data_dir)[1], region)


def audit_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_snapshot(_master(spark, data_dir, delivered_only=False)[1])


def enriched_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.enriched_lines(Tables(spark, data_dir))


def primary_item_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.primary_items(Tables(spark, data_dir)).select("order_id", *O.LINE_COLS[1:], "category_english")


def worst_states_job(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return worst_states(_master(spark, data_dir)[1], k)


def worst_categories_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    tables, master = _master(spark, data_dir, with_state=False)
    return worst_categories(master, tables, k)


def category_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, master = _master(spark, data_dir, with_state=False)
    return category_extremes(master, tables)


def state_map_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, master = _master(spark, data_dir)
    return state_map_points(master, tables("geo_points"))


def dimension_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return dimension_labels(tables("category_names"), tables("order_payments", ["payment_type"]))


def late_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_severity(_master(spark, data_dir)[1])


def cross_state_lateness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, master = _master(spark, data_dir)
    return cross_state_lateness(master, tables)


def state_priority_job(spark: SparkSession, data_dir: str, min_orders: int = 100) -> DataFrame:
    return state_priority(_master(spark, data_dir)[1], min_orders)


def data_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality_report(Tables(spark, data_dir))


# ---------------------------------------------------------------- end-to-end batch
def delivery_audit_batch_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Check the joins, build the audit master once, write six summaries and a snapshot.

    The master is written and read back so that the six summaries and the
    snapshot start from a saved table instead of re-running the joins.
    """
    import os

    from orderlens.session import new_output_dir
    from orderlens.sources.summaries import write_summaries

    out_dir = out_dir or new_output_dir(spark, "delivery_audit")
    tables = Tables(spark, data_dir)
    violations = order_join_validation(tables).unionByName(review_join_validation(tables))
    violations.coalesce(1).write.mode("errorifexists").option("header", True).csv(os.path.join(out_dir, "join_violations"))
    if strict:
        enforce_join_validation(spark.read.option("header", True).schema("check_name string, violations bigint, passed boolean").csv(os.path.join(out_dir, "join_violations")))
    O.audit_master(tables).write.mode("errorifexists").parquet(os.path.join(out_dir, "audit_master"))
    master = spark.read.parquet(os.path.join(out_dir, "audit_master"))
    summaries = {
        "delivery_status_summary": status_summary(master),
        "state_performance": state_performance(master).select(*STATE_PERFORMANCE_COLUMNS),
        "region_performance": region_performance(master).select(*REGION_PERFORMANCE_COLUMNS),
        "review_by_delay_bin": review_by_delay_bin(master),
        "review_by_status": review_by_status(master),
        "category_performance": category_performance(master, tables),
    }
    write_summaries(summaries, out_dir)
    audit_snapshot(master).coalesce(1).write.mode("errorifexists").option("ignoreNullFields", False).json(
        os.path.join(out_dir, "audit_snapshot")
    )
    return master.select(*MASTER_COLUMNS)


def audit_summaries_load(spark: SparkSession, out_dir: str) -> DataFrame:
    """Row count of each saved summary, read with its declared schema."""
    from functools import reduce

    from orderlens.sources.summaries import load_summaries

    loaded = load_summaries(spark, out_dir)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("summary"), "rows") for name, df in loaded.items()]
    return reduce(lambda a, b: a.unionByName(b), counts)


def audit_summaries_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit batch into a fresh folder, then read only what it saved."""
    import os

    from orderlens.session import new_output_dir

    out_dir = new_output_dir(spark, "delivery_audit")
    delivery_audit_batch_job(spark, data_dir, out_dir)
    return audit_summaries_load(spark, out_dir)
