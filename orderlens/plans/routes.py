"""Where parcels lose time: handovers, days on the road and distance per route between states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import delivery as D
from orderlens.operators.topk import first_per_group
from orderlens.plans import orders as O
from orderlens.plans.audit import median_points
from orderlens.sources.tables import Tables

EARTH_RADIUS_KM = 6371


def great_circle_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Distance on a sphere between two points in degrees; null if a point is."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def routed_orders(tables: Tables) -> DataFrame:
    """Delivered orders with the states and zip prefixes of the buyer and the primary line's seller."""
    lines = O.distinct_lines(tables("order_lines", ["order_id", "order_item_id", "product_id", "seller_id", "price", "shipping_limit_date"]))
    order = [-F.col("price"), F.col("order_item_id"), F.col("product_id"), F.col("seller_id")]
    primary = first_per_group(lines, ["order_id"], order, ["seller_id", "shipping_limit_date"])
    buyers = tables("buyers", ["customer_id", "customer_state", "customer_zip_code_prefix"]).where("customer_state is not null")
    sellers = tables("sellers", ["seller_id", "seller_state", "seller_zip_code_prefix"])
    orders = O.order_facts(tables("purchases", O.ORDER_COLS), None, None, delivered_only=True)
    return orders.join(primary, "order_id").join(buyers, "customer_id").join(sellers, "seller_id")


def route_performance(tables: Tables) -> DataFrame:
    """Late orders, missed handovers, transit days and distance per seller and customer state.

    Orders are reduced to counts per pair of zip prefixes before these are located, so the
    points never meet single orders.
    """
    missed = F.coalesce(F.col(D.CARRIER) > F.col("shipping_limit_date"), F.lit(False))
    transit = D.days_between(D.CARRIER, D.ARRIVAL)
    ends = ["seller_state", "customer_state", "seller_zip_code_prefix", "customer_zip_code_prefix"]
    pairs = routed_orders(tables).groupBy(*ends).agg(
        F.count("*").alias("delivered_orders"), F.count_if("is_late").alias("late_orders"),
        F.count_if(missed).alias("missed_handovers"), F.count_if(missed & F.col("is_late")).alias("late_missed_handovers"),
        F.count(transit).alias("_handed"), F.sum(transit).alias("_days"),
    )
    points = median_points(tables("geo_points"), "geolocation_zip_code_prefix")
    place = lambda end: points.select(F.col("place").alias(f"{end}_zip_code_prefix"), F.col("lat").alias(f"{end}_lat"), F.col("lng").alias(f"{end}_lng"))
    located = pairs.join(place("seller"), "seller_zip_code_prefix", "left").join(place("customer"), "customer_zip_code_prefix", "left")
    km = great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    total = lambda name: F.sum(name).alias(name)
    found = F.coalesce(F.sum(F.when(F.col("_km").isNotNull(), F.col("delivered_orders"))), F.lit(0))
    return located.withColumn("_km", km).groupBy("seller_state", "customer_state").agg(
        total("delivered_orders"), total("late_orders"), total("missed_handovers"), total("late_missed_handovers"),
        F.try_divide(F.sum("_days"), F.sum("_handed")).alias("avg_transit_days"),
        found.alias("located_orders"),
        F.try_divide(F.sum(F.col("_km") * F.col("delivered_orders")), found).alias("avg_distance_km"),
    )


def route_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_performance(Tables(spark, data_dir))
