"""Audit batch outputs, summary loading, shipment reruns, nutrition rules and sketches."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlens.plans import approx, audit, commerce, events, nutrition
from orderlens.session import new_output_dir
from orderlens.sources.summaries import MissingSummariesError, load_summaries
from orderlens.sources.tables import Tables
from orderlens.streaming.shipments import rejected_patches, upsert_shipments


def test_audit_batch_writes_summaries_with_report_counts(spark, sf0001):
    out = new_output_dir(spark, "test_audit")
    master = audit.delivery_audit_batch_job(spark, sf0001, out)
    assert master.columns == audit.MASTER_COLUMNS
    counts = {r.summary: r.rows for r in audit.audit_summaries_load(spark, out).collect()}
    assert counts["delivery_status_summary"] == 4
    assert counts["state_performance"] == audit.state_performance_job(spark, sf0001).count()
    assert counts["category_performance"] == audit.category_performance_job(spark, sf0001).count()


def test_missing_summaries_named_together(spark, tmp_path):
    with pytest.raises(MissingSummariesError) as err:
        load_summaries(spark, str(tmp_path))
    for name in ["delivery_status_summary", "state_performance", "category_performance"]:
        assert name in str(err.value)


def test_strict_join_validation_raises(spark, sf0001):
    violations = audit.order_join_validation(Tables(spark, sf0001))
    if violations.where(~F.col("passed")).count():
        with pytest.raises(audit.JoinValidationError):
            audit.enforce_join_validation(violations)


def test_status_counts_sum_to_orders(spark, sf001):
    rows = audit.status_summary_job(spark, sf001).collect()
    assert [r.delivery_status for r in rows] == ["On Time", "Late", "Super Late", "Not Delivered"]
    total = spark.read.parquet(f"{sf001}/purchases.parquet").select("order_id").distinct().count()
    assert sum(r.orders or 0 for r in rows) == total


def test_shipment_upsert_rerun_applies_nothing_twice(spark):
    t = dt.datetime(2018, 10, 1)
    ships = spark.createDataFrame([("PKG-1", "created", "A", t), ("PKG-2", "created", None, t)], "shipment_id string, status string, location string, seeded_at timestamp")
    patches = [
        (1, t + dt.timedelta(seconds=1), "/track/PKG-1", '{"status": "in_transit"}'),
        (2, t + dt.timedelta(seconds=3), "/track/PKG-1", '{"location": null}'),
        (3, t + dt.timedelta(seconds=2), "/track/PKG-1", '{"status": "pending", "location": "B"}'),
        (4, t + dt.timedelta(seconds=1), "/track/PKG-9", '{"status": "lost"}'),
        (5, t + dt.timedelta(seconds=1), "/track/PKG-2", "{truncated"),
    ]
    log = spark.createDataFrame(patches, "event_id long, ts timestamp, route string, body string").select(
        "*", F.lit("PATCH").alias("method"), F.lit(200).alias("status")
    )
    state_dir = os.path.join(new_output_dir(spark, "test_ship"), "state")
    first = {r.shipment_id: r for r in upsert_shipments(spark, ships, log.where("event_id <= 2"), state_dir).collect()}
    assert first["PKG-1"].status == "in_transit" and first["PKG-1"].location is None
    second = {r.shipment_id: r for r in upsert_shipments(spark, ships, log, state_dir).collect()}
    again = {r.shipment_id: r for r in upsert_shipments(spark, ships, log, state_dir).collect()}
    for got in (second, again):
        assert got["PKG-1"].status == "pending" and got["PKG-1"].location is None
        assert got["PKG-1"].patches_applied == 3
        assert got["PKG-2"].patches_applied == 0 and got["PKG-2"].status == "created"
    rejects = spark.read.parquet(os.path.join(state_dir, "rejects"))
    assert [r.event_id for r in rejects.collect()] == [4]


def test_food_rules(spark):
    rows = [
        ("1", " Bar ", "en:Protein-Bars, fr:", "whey, Soya, egg", 1.0, 20.0, 5.0, 30.0),
        ("2", "Milk", "en:dairies", "milk, milk", 4.0, 12.0, 1.0, 5.0),
        ("3", "  ", "en:snacks", None, 1.0, 1.0, 1.0, 1.0),
        ("4", "Juice", "en:beverages", None, None, 1.0, 1.0, 1.0),
        ("5", "Odd", "en:snacks", None, 50.0, 40.0, 20.0, None),
        ("6", "Nuts", "en:nuts", "peanuts, peas, pea", 2.0, 25.0, 50.0, 10.0),
        ("7", "Plain", None, "water", 0.0, 0.0, None, None),
        ("7", "Plain", None, "water", 0.0, 0.0, None, None),
        ("8", "Neg", "en:meals", None, -1.0, 5.0, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "code string, product_name string, categories_tags string, ingredients_text string, sugars_100g double, proteins_100g double, fat_100g double, carbohydrates_100g double")
    clean = nutrition.clean_food_products(df)
    kept = {r.code: r.product_name for r in clean.collect()}
    assert kept == {"1": "Bar", "2": "Milk", "6": "Nuts", "7": "Plain"}
    cats = {r.code: r.category for r in nutrition.food_categories(clean).collect()}
    assert cats == {"1": "Snacks", "2": "Dairy", "6": "Plant-based", "7": "Other"}
    quads = nutrition.nutrient_quadrants(clean).collect()
    assert len(quads) == 4 * 4
    top = [(r["rank"], r.source, r.products) for r in nutrition.top_protein_sources(clean, k=10).collect()]
    assert top == [(1, "egg", 1), (2, "milk", 1), (3, "pea", 1), (4, "peanut", 1), (5, "soy", 1), (6, "whey", 1)]


def test_approx_delay_quantiles_within_rank_bound(spark, sf001):
    from orderlens.plans import orders as O

    tables = Tables(spark, sf001)
    facts = O.order_facts(tables("purchases", O.ORDER_COLS), None, tables("buyers", ["customer_id", "customer_state"]))
    from orderlens.functions.regions import region_of

    delivered = facts.withColumn("region", region_of("customer_state")).where(F.col("delivered") & F.col("region").isNotNull())
    values = {}
    for r in delivered.select("customer_state", "days_difference").collect():
        values.setdefault(r.customer_state, []).append(r.days_difference)
    for row in approx.approx_delay_quantiles_job(spark, sf001).collect():
        xs = sorted(values[row.customer_state])
        n = len(xs)
        for q, v in [(0.1, row.p10_days), (0.5, row.p50_days), (0.9, row.p90_days)]:
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(0.01 * n, 1)


def test_approx_monthly_customers_within_5_percent(spark, sf001):
    got = {r.month: r for r in approx.approx_monthly_customers_job(spark, sf001).collect()}
    p = spark.read.parquet(f"{sf001}/purchases.parquet").dropDuplicates(["order_id"])
    b = spark.read.parquet(f"{sf001}/buyers.parquet")
    exact = p.join(b, "customer_id", "left").groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("m")).agg(F.count_distinct("customer_unique_id").alias("c"))
    for r in exact.collect():
        assert abs(got[r.m].customers_estimate - r.c) <= 0.05 * r.c


def test_error_logs_levels(spark):
    rows = [(1, '{"level":"ERROR","service":"a","msg":"x"}'), (2, '{"level":" error ","service":"b"}'), (3, '{"level":"info"}'), (4, '{"level":'), (5, None), (6, '{"level": 5}')]
    df = spark.createDataFrame(rows, "event_id long, log_line string").withColumn("ts", F.current_timestamp())
    assert sorted(r.event_id for r in events.error_logs(df).collect()) == [1, 2]
    assert [r.event_id for r in events.error_logs(df, "b").collect()] == [2]


def test_shipment_upsert_after_an_unfinished_run(spark, monkeypatch):
    """The state is written but its log isn't: the next run counts the patch once."""
    from pyspark.sql import DataFrameWriter

    t = dt.datetime(2018, 10, 1)
    columns = "shipment_id string, status string, location string, seeded_at timestamp"
    ships = spark.createDataFrame([("PKG-1", "created", None, t)], columns)
    body = '{"status": "in_transit"}'
    log = spark.createDataFrame(
        [(1, t, "/track/PKG-1", body, "PATCH", 200), (2, t, "/track/PKG-9", body, "PATCH", 200)],
        "event_id long, ts timestamp, route string, body string, method string, status int",
    )
    state_dir = os.path.join(new_output_dir(spark, "test_unfinished"), "state")
    write = DataFrameWriter.parquet

    def stop_at_log(self, path, *args, **kwargs):
        if "applied" in path:
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop_at_log)
    with pytest.raises(RuntimeError):
        upsert_shipments(spark, ships, log, state_dir)
    monkeypatch.undo()
    added = ships.union(spark.createDataFrame([("PKG-2", "created", "A", t)], columns))
    got = {r.shipment_id: r for r in upsert_shipments(spark, added, log, state_dir).collect()}
    assert got["PKG-1"].patches_applied == 1 and got["PKG-2"].location == "A"
    assert [r.event_id for r in rejected_patches(spark, state_dir).collect()] == [2]


def test_saved_frame_replaces_missing_tables(spark, sf0001, tmp_path):
    saved_dir, frame = commerce.build_commerce_frame(spark, sf0001)
    assert commerce.commerce_frame_build_job(spark, str(tmp_path), saved_dir).count() == frame.count()
    with pytest.raises(FileNotFoundError):
        commerce.commerce_frame_build_job(spark, str(tmp_path))


def test_strict_join_validation_names_the_failed_check(spark):
    row = spark.createDataFrame([("null_state", 2, False), ("order_id_repeated", 0, True)], "check_name string, violations long, passed boolean")
    with pytest.raises(audit.JoinValidationError, match="null_state"):
        audit.enforce_join_validation(row)
