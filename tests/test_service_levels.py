"""Service-level reports against plain pandas calculations over the odd tables."""

import os

import pandas as pd
import pytest

from orderlens.functions.regions import region_of
from orderlens.plans import service_levels as S


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def regions(spark, folder):
    buyers = spark.read.parquet(os.path.join(folder, "buyers.parquet"))
    known = buyers.select("customer_id", region_of("customer_state", "Other").alias("region")).toPandas()
    orders = table(folder, "purchases").drop_duplicates("order_id")
    return orders.merge(known, on="customer_id", how="left").set_index("order_id").region.fillna("Other")


def test_seller_performance(spark, odd):
    orders = table(odd, "purchases").drop_duplicates("order_id")
    arrival, promised = orders.order_delivered_customer_date, orders.order_estimated_delivery_date
    orders["late"] = arrival.dt.normalize() > promised.dt.normalize()
    orders = orders[(orders.order_status == "delivered") & arrival.notna() & promised.notna()]
    lines = table(odd, "order_lines").drop_duplicates(["order_id", "order_item_id"])
    lines = lines.sort_values(["price", "order_item_id"], ascending=[False, True]).drop_duplicates("order_id")
    score = table(odd, "order_reviews").drop_duplicates().groupby("order_id").review_score.mean()
    both = orders.merge(lines[["order_id", "seller_id"]], on="order_id")
    both["score"] = both.order_id.map(score)
    want = both.groupby("seller_id").agg(n=("late", "size"), late=("late", "mean"), score=("score", "mean"))
    got = S.seller_performance_job(spark, odd).toPandas().set_index("seller_id").sort_index()
    assert got.delivered_orders.to_dict() == want.n.to_dict()
    assert got.late_rate.to_numpy() == pytest.approx(want.late.to_numpy())
    assert got.avg_review_score.to_numpy(float) == pytest.approx(want.score.to_numpy(float), nan_ok=True)


def test_review_response_time(spark, odd):
    reviews = table(odd, "order_reviews").drop_duplicates()
    reviews["region"] = reviews.order_id.map(regions(spark, odd)).fillna("Other")
    reviews["days"] = (reviews.review_answer_timestamp.dt.normalize() - reviews.review_creation_date.dt.normalize()).dt.days
    reviews["score"] = reviews.review_score.fillna(-1).astype(int)
    want = {k: (len(g), g.days.count(), g.days.median()) for k, g in reviews.groupby(["score", "region"])}
    rows = S.review_response_time_job(spark, odd).collect()
    got = {(-1 if r.review_score is None else r.review_score, r.region): (r.reviews, r.answered, r.median_response_days) for r in rows}
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    assert all(got[k][2] == v[2] for k, v in want.items() if v[1])


def test_category_freight_share(spark, odd):
    lines = table(odd, "order_lines").drop_duplicates(["order_id", "order_item_id"])
    got = S.category_freight_share_job(spark, odd).toPandas()
    assert got.item_value.sum() == lines.price.sum()
    assert got.freight_value.sum() == lines.freight_value.dropna().sum()
    by_region = lines.groupby(lines.order_id.map(regions(spark, odd)).fillna("Other")).price.sum()
    assert got.groupby("region").item_value.sum().to_dict() == by_region.to_dict()
    assert not got.duplicated(["category_english", "region"]).any()


def test_endpoint_latency(spark, odd):
    log = table(odd, "api_requests").drop_duplicates("event_id")
    end = log.route.str.replace(r"^(/orders/|/track/).+$", r"\1{id}", regex=True)
    log["endpoint"] = end.str.replace(r"^/monitors/.+/(heartbeat|pause)$", r"/monitors/{id}/\1", regex=True)
    want = {}
    for key, group in log.groupby(["service", "method", "endpoint"]):
        known = sorted(group.latency_ms.dropna())
        levels = [int(known[-(-len(known) * p // 100) - 1]) if known else None for p in (50, 95, 99)]
        want[key] = (len(group), len(group) - len(known), *levels)
    assert {tuple(r[:3]): tuple(r[3:]) for r in S.endpoint_latency_job(spark, odd).collect()} == want
