"""Display labels and approximate state centres."""

from pyspark.sql import functions as F

from orderlens.plans import approx, audit
from orderlens.sources.tables import Tables


def test_dimension_labels(spark):
    cats = spark.createDataFrame(
        [("a", "health_beauty"), ("b", "food_and_drink"), ("c", "AUTO"), ("d", None)],
        "product_category_name string, product_category_name_english string",
    )
    pays = spark.createDataFrame([("credit_card",), ("boleto",), ("not_defined",), ("Voucher",), (None,)], "payment_type string")
    got = {(r.dimension, r.raw_value): r.label for r in audit.dimension_labels(cats, pays).collect()}
    assert got == {
        ("category", "health_beauty"): "Health Beauty",
        ("category", "food_and_drink"): "Food & Drink",
        ("category", "AUTO"): "Auto",
        ("payment_type", "credit_card"): "Credit card",
        ("payment_type", "boleto"): "Boleto",
        ("payment_type", "not_defined"): "not_defined",
        ("payment_type", "Voucher"): "Voucher",
    }


def test_approx_state_centres_within_rank_bound(spark, sf001):
    geo = Tables(spark, sf001)("geo_points")
    kept = geo.where(F.col("geolocation_lat").between(-34, 6) & F.col("geolocation_lng").between(-74, -32))
    values = {}
    for r in kept.select("geolocation_state", "geolocation_lat", "geolocation_lng").collect():
        values.setdefault(r[0], ([], []))
        values[r[0]][0].append(r[1])
        values[r[0]][1].append(r[2])
    for row in approx.approx_state_centers(geo).collect():
        for xs, v in zip(values[row.customer_state], (row.lat, row.lng)):
            xs = sorted(xs)
            n = len(xs)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(rk - n / 2) for rk in ranks) <= max(0.01 * n, 1)
